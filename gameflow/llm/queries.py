"""Predefined jobs that apply each operator to a directory of corpus tables.

The directory contains ``documents.parquet``, ``labels.parquet`` and ``pages.parquet``.
"""

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gameflow.llm import (
    jaccard_join,
    language_id,
    line_dedup,
    packing,
    quality_classifier,
    quality_rules,
    sentence_pieces,
    url_filter,
    warc,
)
from gameflow.llm.url_filter import ALLOW, BLOCK, Rule
from gameflow.plans.defaults import resolve_output_folder

PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
PIECE_MODEL = "piece_bpe_32k.model"
MIN_QUALITY_SCORE = 0.3
SITE_RULES = (
    Rule("org", "/", ALLOW),
    Rule("example.org", "/es/", BLOCK),
    Rule("example.org", "/en/1", BLOCK),
    Rule("com", "/fr/", ALLOW),
    Rule("com", "/de/", BLOCK),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer file's path in ``tokenizer_dir``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def build_packing_report(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack ``docs`` into 2,048-token sequences and return each piece's position and checksum."""
    tokenizer_path = get_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    pieces = packing.explode_pieces(packing.pack(docs, tokenizer_path, END_OF_DOCUMENT))
    return pieces.selectExpr(
        *("doc_id", "start", "length", "crc32(token_ids) AS ids_crc32", "doc_tokens"),
        *("sequence_id", "offset", "size_class"),
    )


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents it is linked to."""
    return jaccard_join.cluster_near_duplicates(
        read_table(spark, data_dir, "documents")
    )


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into training sequences and return the position of each piece."""
    return build_packing_report(read_table(spark, data_dir, "documents"), tokenizer_dir)


def archive_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives in ``output``, then read back and list their records."""
    output_dir = resolve_output_folder(spark, output)
    now = f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}"
    warc.write_archives(
        warc.pages_to_chunks(read_table(spark, data_dir, "pages"), now), output_dir
    )
    return warc.chunks_to_records(warc.read_chunks(spark, output_dir)).select(
        warc.extract_page_id("record_id").alias("page_id"),
        *("payload_bytes", "payload_digest", "record_type"),
        warc.extract_page_id("refers_to").alias("refers_to"),
        "is_intact",
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier with one of five folds ``held_out``, then score all documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(5) == 0
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    model = quality_classifier.fit(quality_classifier.join_labels(docs, labels))
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    return quality_classifier.score(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def classify_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its matching site ``rule``, falling back to hostname keywords."""
    rules = url_filter.create_rules_df(
        spark, [*SITE_RULES, *url_filter.build_host_word_rules(priority=-1)]
    )
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.classify_urls(pages, rules).selectExpr(
        "page_id", "host", "path", "IF(priority = 0, rule, NULL) AS rule", "verdict"
    )


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen spans of lines from each document and report what was removed."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs).selectExpr(
        *("doc_id", "text", "removed_spans"),
        "aggregate(removed_spans, 0L, (total, span) -> total + span.n_lines) AS removed_lines",
    )


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train profiles with one of four folds ``held_out``, then predict each document's language."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _assign_fold(4) == 2
    )
    profiles = language_id.train_profiles(docs.filter("NOT held_out"))
    return language_id.identify_language(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def tokenize_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    model_path = get_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return sentence_pieces.round_trip(docs, model_path).selectExpr(
        *(
            "doc_id",
            "token_ids",
            "CAST(array_size(token_ids) AS bigint) AS n_tokens",
            "parity",
        ),
        "decoded <=> text AS round_trip",
    )


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the prose thresholds."""
    evaluated = quality_rules.evaluate_quality(read_table(spark, data_dir, "documents"))
    base_metrics = F.lit(
        [threshold.measure for threshold in quality_rules.BASE_THRESHOLDS]
    )
    return evaluated.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *(F.arrays_overlap("failed", base_metrics).alias("base_failed"), "kept"),
        F.array_join("failed", ",").alias("failed"),
    )


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
