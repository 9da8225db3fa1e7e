"""Test the suffix array and line deduplication against brute-force implementations."""

import random
from collections import defaultdict
from os.path import commonprefix

from gameflow.llm import queries, suffix_array
from gameflow.llm.line_dedup import drop_repeated_lines
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    read_input_rows,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows, make_df, collect_tuples


def brute_force_line_dedup(rows):
    seen, results = defaultdict(list), []
    for doc_id, text in sorted(rows):
        lines = (text or "").split("\n")
        line_numbers = [i for i, line in enumerate(lines) if words_of(line)]
        non_blank_lines, removed = [lines[i] for i in line_numbers], set()
        for start, line in enumerate(non_blank_lines):
            matches = [
                commonprefix([non_blank_lines[start:], previous])
                for previous in seen[line]
            ]
            longest_match = max(matches, key=len, default=[])
            if longest_match:
                removed |= set(
                    range(
                        line_numbers[start],
                        line_numbers[start + len(longest_match) - 1] + 1,
                    )
                )
            seen[line].append(non_blank_lines[start:])
        cleaned_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        results.append((doc_id, text and cleaned_text, sorted(removed)))
    return results


def collect_with_line_numbers(cleaned_df):
    return [
        (
            doc_id,
            text,
            [span["first_line"] + n for span in spans for n in range(span["n_lines"])],
        )
        for doc_id, text, spans in collect_tuples(
            cleaned_df.select("doc_id", "text", "removed_spans")
        )
    ]


def test_ranks_lcps_and_previous_matches_are_exact(spark, small_slices, tiny_batches):
    rng = random.Random(0)
    long_sequence = rng.choices(range(3), k=70)
    sequences = [rng.choices(range(2), k=rng.randrange(1, 20)) for _ in range(30)]
    sequences += [
        long_sequence,
        long_sequence[:64],
        long_sequence[3:] + [9],
        long_sequence,
        [0] * 17,
        [7],
        [-1, 7],
    ]
    rows = [((i,), symbols) for i, symbols in enumerate(sequences)]
    suffixes = {
        (i, offset): symbols[offset:]
        for i, symbols in enumerate(sequences)
        for offset in range(len(symbols))
    }
    sorted_suffixes = sorted(suffixes.values())

    array = suffix_array.build(
        make_df(spark, rows, "sequence struct<n: int>, symbols array<bigint>")
    )
    matches_df = suffix_array.find_longest_previous_matches(array, block_size=8)

    ranks = [
        (*position, sorted_suffixes.index(suffix))
        for position, suffix in suffixes.items()
    ]
    assert_same_rows(array.suffixes.select("sequence.n", "offset", "rank"), ranks)
    adjacent_suffixes = {
        rank: [[], *sorted_suffixes][rank : rank + 2] for *_, rank in ranks
    }
    lcps = [(rank, len(commonprefix(pair))) for rank, pair in adjacent_suffixes.items()]
    assert_same_rows(array.entries.select("rank", "lcp"), lcps)
    previous_suffixes, expected_matches = [[]], []
    for position, suffix in suffixes.items():
        expected_matches.append(
            (
                *position,
                max(len(commonprefix([suffix, other])) for other in previous_suffixes),
            )
        )
        previous_suffixes.append(suffix)
    assert_same_rows(
        matches_df.select("sequence.n", "offset", "length"), expected_matches
    )


def test_removes_only_later_occurrences_of_repeated_spans(
    spark, small_slices, no_broadcasts
):
    rng = random.Random(1)
    lines = [
        "a",
        "é",
        "a ",
        "",
        " ",
        "ten bytes.",
        "a line of twenty b..",
        generate_text(0, 60),
    ]
    texts = [
        "\n".join(
            rng.choice([*lines, f"own {n} {i}"]) for i in range(rng.randrange(25))
        )
        for n in range(80)
    ]
    rows = list(
        zip(rng.sample(range(-200, 200), 200), texts + texts[:9] + EDGE_CASE_TEXTS * 2)
    )

    cleaned_df = drop_repeated_lines(make_df(spark, rows, DOCS_SCHEMA).repartition(3))

    assert_same_rows(
        collect_with_line_numbers(cleaned_df), brute_force_line_dedup(rows)
    )


def test_removes_short_repeated_footer_between_unique_lines(spark):
    rows = [
        (doc_id, f"above {doc_id}\nFooter.\nbelow {doc_id}") for doc_id in range(12)
    ]
    rows += [(12, "x\nonly here\nx")]

    cleaned_df = drop_repeated_lines(make_df(spark, rows, DOCS_SCHEMA))

    rows_without_footer = [
        (doc_id, f"above {doc_id}\nbelow {doc_id}", [1]) for doc_id in range(1, 12)
    ]
    expected = [(*rows[0], []), *rows_without_footer, (12, "x\nonly here", [2])]
    assert_same_rows(collect_with_line_numbers(cleaned_df), expected)


def test_handles_edge_case_ids_duplicate_rows_extra_columns_and_long_text(spark):
    first = "This line is long enough to count."
    second = "So is the second line, which follows."
    long_text = "\n".join(f"line {i}" for i in range(20_000))
    rows = [
        (None, f"{first}\nown"),
        (-9, f"mine\n{first}"),
        (2, second),
        (2, second),
        (3, second),
    ]
    rows += [(4, long_text), (5, f"before\n{long_text}\nafter")]
    docs_df = with_conflicting_columns(
        make_df(spark, rows, DOCS_SCHEMA), "runs", "removed_spans", "line"
    )

    cleaned_df = drop_repeated_lines(docs_df)

    assert sorted(cleaned_df.columns) == sorted(docs_df.columns)
    expected = [
        rows[0],
        (-9, "mine"),
        *rows[2:4],
        (3, ""),
        (4, long_text),
        (5, "before\nafter"),
    ]
    assert_same_rows(
        cleaned_df.select("doc_id", "text", "runs"),
        [(*row, "runs") for row in expected],
    )


def test_matches_brute_force_on_input_documents(spark, data_root):
    rows = [
        (doc["doc_id"], doc["text"])
        for doc in read_input_rows(data_root, "sf0.01", "documents")
    ]
    cleaned_df = queries.deduplicate_lines(spark, f"{data_root}/sf0.01")
    assert_same_rows(
        collect_with_line_numbers(cleaned_df), brute_force_line_dedup(rows)
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_lines(make_df(spark, [], DOCS_SCHEMA)).count() == 0
