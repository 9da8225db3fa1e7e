"""Rule-based quality filtering with thresholds on text length, symbols, stop words and lines.

The thresholds are compiled into one expression of built-in functions. It runs as a single
projection over the scan, with no shuffle and no Python UDFs. The metrics follow Rae et al.,
"Scaling Language Models" (2021), appendix A.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gameflow.llm.documents import with_struct_fields

_WINDOW_DOUBLINGS = 3
WINDOW_WORDS = 2**_WINDOW_DOUBLINGS

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    the of and to a in is that it was for on with as be by at this are from have not or
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine als auch
    de la le et les en un du une que est pour qui dans par pas au sur ne se avec
    el y los del las por con no una su para es al lo como más
    """.split())

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOLS = "#*$%&|<>"

# Ratio metrics available to thresholds, mapped to their (numerator, denominator) counts.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "letter_word_share": ("n_letter_words", "n_words"),
    "capital_word_share": ("n_capital_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "dup_line_char_share": ("dup_line_chars", "line_chars"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
}


@dataclass(frozen=True)
class Threshold:
    """The allowed range for a count from ``compute_text_stats`` or a ratio from ``RATIOS``.

    Bounds are inclusive. A ratio with a zero denominator always passes.
    """

    measure: str
    least: float | None = None
    most: float | None = None

    def is_broken(self, stats: Column) -> Column:
        """Return whether the ``stats`` struct violates this threshold."""
        if self.measure in RATIOS:
            value = F.try_divide(*[stats[name] for name in RATIOS[self.measure]])
        else:
            value = stats[self.measure]
        return F.coalesce(
            (value < F.lit(self.least)) | (value > F.lit(self.most)), F.lit(False)
        )


# Minimum requirements for any training text, followed by the additional requirements for prose.
BASE_THRESHOLDS = (
    Threshold("n_words", least=20),
    Threshold("repeat_word_share", most=0.3),
)
PROSE_THRESHOLDS = (
    *BASE_THRESHOLDS,
    Threshold("mean_word_length", least=3, most=12),
    Threshold("symbols_per_word", most=0.1),
    Threshold("stop_word_share", least=0.04),
    Threshold("letter_word_share", least=0.7),
    Threshold("capital_word_share", most=0.5),
    Threshold("dup_line_share", most=0.5),
    Threshold("dup_line_char_share", most=0.2),
    Threshold("bullet_line_share", most=0.9),
    Threshold("ellipsis_line_share", most=0.3),
)


def evaluate_quality(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = PROSE_THRESHOLDS,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add the ``compute_text_stats`` counts, the ``failed`` metric names and a ``kept`` flag.

    Each row is evaluated only on its full, untruncated ``text``, so duplicate rows get the same
    result and nulls in other columns have no effect. Null texts are treated as empty, with all
    counts 0. Existing columns with the same names are overwritten. Empty input yields empty output.
    """
    return with_struct_fields(docs, verdict(F.col("text"), thresholds, stop_words))


def filter_by_quality(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = PROSE_THRESHOLDS,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, unchanged."""
    return docs.filter(verdict(F.col("text"), thresholds, stop_words)["kept"])


def verdict(
    text: Column, thresholds: Sequence[Threshold], stop_words: Collection[str]
) -> Column:
    """Compile ``thresholds`` into one struct expression with the stats, ``failed`` and ``kept``."""

    def apply_thresholds(stats: Column) -> Column:
        violations = [
            F.when(threshold.is_broken(stats), threshold.measure)
            for threshold in thresholds
        ]
        failed = F.array_compact(F.array(*violations).cast("array<string>"))
        return _let(
            failed,
            lambda names: stats.withField("failed", names).withField(
                "kept", F.size(names) == 0
            ),
        )

    return _let(compute_text_stats(text, stop_words), apply_thresholds)


def compute_text_stats(
    text: Column, stop_words: Collection[str] = STOP_WORDS
) -> Column:
    """Return a struct of counts for ``text``. Words are delimited by ASCII whitespace.

    - ``n_words`` and ``word_chars``: the number of words and their total length in code points.
    - ``n_symbols``: occurrences of ``# * $ % & | < >``.
    - ``n_stop_words``: stop words, matched case-insensitively.
    - ``n_letter_words``: words that contain a letter.
    - ``n_capital_words``: words that start with two uppercase letters.
    - ``n_repeat_words``: words covered by an 8-word window that occurs more than once.
    - ``n_lines`` and ``line_chars``: non-blank lines and their total length.
    - ``n_dup_lines`` and ``dup_line_chars``: the same, for duplicates of an earlier line.
    - ``n_bullet_lines``: lines that start with a bullet.
    - ``n_ellipsis_lines``: lines that end with an ellipsis.
    """
    text = F.coalesce(text.cast("string"), F.lit(""))

    def build_stats(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        distinct_lines = F.array_distinct(lines)
        stats = {
            "n_words": F.size(words),
            "word_chars": _count_chars(words),
            "n_symbols": F.regexp_count(text, F.lit(f"[{_SYMBOLS}]")),
            "n_stop_words": _match_word_list(words, stop_words),
            "n_letter_words": _count_matches(words, r"\p{L}"),
            "n_capital_words": _count_matches(words, r"\A\p{Lu}{2}"),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "line_chars": _count_chars(lines),
            "n_dup_lines": F.size(lines) - F.size(distinct_lines),
            "dup_line_chars": _count_chars(lines) - _count_chars(distinct_lines),
            "n_bullet_lines": _count_matches(lines, r"\A\s*+[-*•‣◦▪]"),
            "n_ellipsis_lines": _count_matches(lines, r"(?:\.\.\.|…)\s*+\z"),
        }
        return F.struct(
            *[value.cast("bigint").alias(name) for name, value in stats.items()]
        )

    words = F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
    return _let(F.struct(words.alias("words"), lines.alias("lines")), build_stats)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated windows.

    Most texts have none, which a cheap hash check detects. Only the remaining texts need a sort.
    """
    num_windows = F.size(words) - WINDOW_WORDS + 1
    hashes = F.transform(words, lambda word: F.xxhash64(word))
    hashes = _sliding_windows(
        hashes, lambda width, left, right: F.shiftleft(left, width).bitwiseXOR(right)
    )
    window_texts = _sliding_windows(
        words, lambda _, left, right: F.concat_ws(" ", left, right)
    )
    windows = F.transform(
        window_texts,
        lambda text, index: F.struct(text.alias("text"), index.alias("start")),
    )
    return (
        F.when(num_windows < 2, 0)
        .when(F.size(F.array_distinct(hashes)) == num_windows, 0)
        .otherwise(
            _let(
                _let(F.sort_array(windows), _find_repeated_window_starts),
                _count_covered_words,
            )
        )
    )


def _sliding_windows(
    words: Column, combine: Callable[[int, Column, Column], Column]
) -> Column:
    """Compute one value per sliding window by combining adjacent spans of 1, 2, then 4 words.

    ``combine(width, left, right)`` merges two spans of ``width`` words. A ``slice`` per window
    would be simpler, but is much slower on an executor that runs many concurrent tasks.
    """

    def double_width(width: int, spans: Column) -> Column:
        count = F.size(spans) - width
        left_spans = F.slice(spans, 1, count)
        right_spans = F.slice(spans, 1 + width, count)
        return F.zip_with(
            left_spans, right_spans, lambda left, right: combine(width, left, right)
        )

    for level in range(_WINDOW_DOUBLINGS):
        words = _let(words, partial(double_width, 2**level))
    return words


def _find_repeated_window_starts(windows: Column) -> Column:
    def is_duplicate(window: Column, index: Column) -> Column:
        return window["text"].isin(
            *[F.get(windows, index + offset)["text"] for offset in (-1, 1)]
        )

    return F.sort_array(F.filter(windows, is_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    def count_newly_covered(start: Column, index: Column) -> Column:
        return F.least(start - F.get(starts, index - 1), F.lit(WINDOW_WORDS))

    return F.aggregate(
        F.transform(starts, count_newly_covered), F.lit(0), lambda total, n: total + n
    )


def _match_word_list(words: Column, word_list: Collection[str]) -> Column:
    """Count the words whose lowercase form is in ``word_list``.

    Lowercasing never shortens a word, so words longer than the longest entry are skipped.
    """
    max_length = max(map(len, word_list), default=0)
    return F.size(
        F.filter(
            words,
            lambda word: (F.length(word) <= max_length)
            & F.lower(word).isin(*word_list),
        )
    )


def _count_matches(texts: Column, pattern: str) -> Column:
    return F.size(F.filter(texts, lambda text: text.rlike(pattern)))


def _count_chars(texts: Column) -> Column:
    return F.length(F.concat_ws("", texts))


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row however often it is referenced."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]
