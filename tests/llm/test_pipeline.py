"""Test the corpus pipeline from documents to packed pieces, using synthetic documents."""

import pytest

import corpus_pipeline
from tests.llm.corpus import read_input_rows, generate_text, with_conflicting_columns
from tests.llm.packed import assert_pieces_cover
from tests.support import assert_same_rows, make_df, collect_tuples, write_parquet_file

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
FOOTER = "This is the footer of every page on the site."
# Synthetic samples: Italian, Dutch, Finnish, placeholder text and gibberish.
UNSEEN_LANGUAGE_TEXTS = [
    "Il gatto dorme sul divano mentre la nonna prepara la cena per tutta la famiglia.",
    "De kat slaapt op de bank terwijl oma het avondeten voor het hele gezin klaarmaakt.",
    "Kissa nukkuu sohvalla samalla kun isoäiti valmistaa illallista koko perheelle.",
    "Lorem ipsum dolor sit amet, consectetur adipiscing elit, sed do eiusmod tempor incididunt.",
    "asdf jkl qwer uiop zxcv bnm sdfg hjkl wert yuio",
]


def document(doc_id, text, lang="en"):
    return doc_id, text, lang, None, None if text is None else len(text)


def test_pipeline_applies_every_stage(spark, tmp_path):
    first, second, third = (generate_text(seed, 300) for seed in range(3))
    texts = {1: f"{first}\n{FOOTER}", 2: f"{second}\n{FOOTER}", 3: third, 4: third}
    texts |= {
        5: f"{third} more",
        6: None,
        7: "too short",
        8: generate_text(4, 100).upper(),
    }
    cyrillic_text = generate_text(5, 100).translate(
        {code_point: code_point + 975 for code_point in range(97, 123)}
    )
    rows = [
        *map(document, texts, texts.values()),
        document(9, f"{cyrillic_text} a a a a a a", None),
    ]
    write_parquet_file(tmp_path / "documents.parquet", rows, DOCUMENTS_SCHEMA)

    pieces_df = corpus_pipeline.run(spark, str(tmp_path))

    assert_pieces_cover(pieces_df, {1: texts[1], 2: second, 3: third})


XFAIL_PROFILE_CONTAMINATION = pytest.mark.xfail(
    reason="a long mislabelled text enters a small profile", strict=True
)


@pytest.mark.parametrize(
    "long_label", [None, pytest.param("es", marks=XFAIL_PROFILE_CONTAMINATION)]
)
def test_filters_out_unseen_languages_in_same_script(spark, data_root, long_label):
    known_language_docs = read_input_rows(data_root, "sf0.01", "documents")
    rows = [
        document(doc["doc_id"], doc["text"], doc["lang"]) for doc in known_language_docs
    ]
    texts = [*UNSEEN_LANGUAGE_TEXTS, " ".join(UNSEEN_LANGUAGE_TEXTS)]
    unseen_rows = [document(-1, text, lang) for text in texts for lang in (None, "es")]
    unseen_rows += [
        document(-1, " ".join(UNSEEN_LANGUAGE_TEXTS[:1] * 50), lang)
        for lang in (None, long_label)
    ]
    docs_df = make_df(spark, rows + unseen_rows, DOCUMENTS_SCHEMA)

    assert_same_rows(
        corpus_pipeline.keep_known_languages(spark, docs_df, "unused"), rows
    )


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", [0, 3, 3, 4, 5]),
        ("quality_rules", [0, 3, 3, 4, 5]),
        ("line_dedup", [0, 1, 2, 3, 3, 5]),
        ("jaccard_join", [0, 1, 2, 3, 5]),
    ],
)
def test_stage_preserves_schema_and_handles_edge_case_rows(spark, name, kept):
    rows = [
        document(None, generate_text(0, 50), None),
        document(1, None),
        document(2, ""),
    ]
    rows += [
        document(3, generate_text(1, 50)),
        document(4, generate_text(1, 50)),
        document(5, generate_text(2, 50_000)),
    ]

    def make_docs_df(row_indices):
        docs_df = make_df(spark, [rows[i] for i in row_indices], DOCUMENTS_SCHEMA)
        return with_conflicting_columns(
            docs_df, "score", "kept", "removed_spans", "class_id"
        )

    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, make_docs_df([0, 1, 2, 3, 3, 4, 5]), "unused"
    )

    assert result_df.dtypes == make_docs_df([]).dtypes
    assert_same_rows(result_df, make_docs_df(kept))


def test_empty_input_returns_no_pieces(spark, tmp_path):
    write_parquet_file(tmp_path / "documents.parquet", [], DOCUMENTS_SCHEMA)
    assert not collect_tuples(corpus_pipeline.run(spark, str(tmp_path)))
