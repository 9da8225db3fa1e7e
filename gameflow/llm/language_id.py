"""Language identification using rank-ordered character n-gram profiles.

Based on Cavnar and Trenkle, "N-Gram-Based Text Categorization" (1994). A profile lists a text's
most frequent n-grams of one to three characters, with ties broken by code point. Letters are
lowercased, and each run of non-letters is one word boundary. The distance from a document to a
language is the out-of-place measure: the sum of n-gram rank differences between their profiles.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gameflow.llm.batches import (
    Batches,
    map_batches,
    map_column,
    concat_ranges,
    slice_by_bytes,
)
from gameflow.llm.documents import with_struct_fields

UNDETERMINED = "und"

# Exceeds the number of real languages. Caps how many profiles are collected and broadcast.
MAX_LANGUAGES = 10_000

_MAX_NGRAM_LENGTH = 3
_CODE_POINT_BITS = 21
# Unicode has under 2**18 letters, so an n-gram and a group id below this limit fit in 63 bits.
_MAX_TEXTS_PER_BATCH = 512
_MAX_TEXT_BYTES_PER_BATCH = 1 << 18
_RANKING_SHARDS = 64
_PREDICTION_FIELDS = {
    "lang_pred": "string",
    "score": "double",
    "band": "bigint",
    "needed": "double",
}

# Scores are compared within length bands: two bands per doubling of the distinct n-gram count.
_NUM_LENGTH_BANDS = 40
_MIN_EXAMPLES_PER_MEDIAN = 15
# Text that only shares a language's script scores about 50% of baseline; clean text nearly 100%.
_MIN_BASELINE_RATIO = 0.7


@dataclass(frozen=True)
class LanguageProfiles:
    """The ``size`` most frequent n-grams of each language, in rank order.

    Each n-gram is packed into an integer as three left-aligned 21-bit code points, with a space for
    a word boundary. ``calibrate`` sets ``usual_scores``, the median per language and length band.
    """

    grams: Mapping[str, Sequence[int]]
    size: int
    usual_scores: Mapping[str, Sequence[float]] = field(default_factory=dict)


def train_profiles(examples: DataFrame, size: int = 400) -> LanguageProfiles:
    """Build a ranked n-gram profile for each ``lang`` from the full ``text`` of its examples.

    Rows with a null ``lang`` or no letters are ignored, and duplicate rows are counted each time.
    Counts are pre-aggregated before the shuffle, and ranking is sharded to avoid hot keys.
    """
    labelled = examples.filter("lang IS NOT NULL").selectExpr(
        "CAST(lang AS string) AS lang", "CAST(text AS string) AS text"
    )
    partial_counts = map_batches(
        labelled, _count_by_language, "lang string, gram bigint, n bigint"
    )
    counts = partial_counts.groupBy("lang", "gram").agg((-F.sum("n")).alias("rarity"))
    shard_window = Window.partitionBy(
        "lang", F.pmod(F.xxhash64("gram"), F.lit(_RANKING_SHARDS))
    )
    ranked = counts.withColumn(
        "rank", F.row_number().over(shard_window.orderBy("rarity", "gram"))
    )
    sorted_ngrams = F.sort_array(F.collect_list(F.struct("rarity", "gram")))["gram"]
    profiles = (
        ranked.filter(F.col("rank") <= size)
        .groupBy("lang")
        .agg(F.slice(sorted_ngrams, 1, size))
    )
    profile_rows = profiles.orderBy("lang").take(MAX_LANGUAGES + 1)
    if len(profile_rows) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has over {MAX_LANGUAGES} values, so it does not name languages"
        )
    return LanguageProfiles(dict(profile_rows), size)


def calibrate(profiles: LanguageProfiles, examples: DataFrame) -> LanguageProfiles:
    """Add baseline scores per language and length band for use by ``filter_by_language``.

    Only correctly classified examples are used. Bands with few examples fall back to the trend
    across all languages, so that an outlier cannot determine its own baseline.
    """
    labelled = examples.filter("lang IS NOT NULL")
    predictions = labelled.select(
        F.col("lang").cast("string"), _predict_language(labelled, profiles).alias("it")
    )
    # Rounding limits the exact median aggregation to about a thousand distinct values.
    band_stats = (
        predictions.filter("it.lang_pred = lang AND round(it.score, 3) > 0")
        .groupBy("lang", "it.band")
        .agg(F.expr("median(round(it.score, 3)) AS median"), F.expr("count(*) AS n"))
    )
    language_stats = (
        band_stats.groupBy("lang")
        .agg(F.collect_list(F.struct("median", "band", "n")))
        .collect()
    )
    if not language_stats:
        return profiles
    trend = _pooled_medians([band for _, stats in language_stats for band in stats])
    return replace(
        profiles,
        usual_scores={
            lang: _compute_baseline_scores(stats, trend)
            for lang, stats in language_stats
        },
    )


def identify_language(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add ``lang_pred``, the language predicted from the full ``text``, and its ``score``.

    The score is ``1 - distance / max_distance``, with ties broken by language name. Texts that are
    null or have no letters get ``und`` with score 0, as do all texts if there are no profiles. Rows
    are scored independently and no other column is read. Existing columns with the same names are
    overwritten. Empty input produces empty output.
    """
    return with_struct_fields(
        docs, _predict_language(docs, profiles, ["lang_pred", "score"])
    )


def filter_by_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    languages: Collection[str] | None = None,
    min_score: float = 0.2,
) -> DataFrame:
    """Return the rows classified as one of ``languages`` (default: all trained ones), unchanged.

    With profiles from ``calibrate``, a text must reach 70% of the baseline score for its language
    and length. That ratio is reduced by ``1 / sqrt(n)`` for ``n`` compared n-grams, as short texts
    vary more. Every text must also reach ``min_score``, which by itself mostly rejects other scripts.

    Texts without letters are dropped. With no profiles or ``languages``, only those are dropped.
    """
    if not profiles.grams and languages is None:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    allowed_languages = sorted(profiles.grams if languages is None else languages)
    predictions = docs.select(
        F.struct("*").alias("doc"), _predict_language(docs, profiles).alias("it")
    )
    meets_threshold = F.col("it.score") >= F.greatest("it.needed", F.lit(min_score))
    return predictions.filter(
        F.col("it.lang_pred").isin(allowed_languages) & meets_threshold
    ).select("doc.*")


def _predict_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    field_names: Collection[str] = _PREDICTION_FIELDS,
) -> Column:
    """Return a struct column of the requested ``_RankIndex.nearest`` fields for each ``text``."""
    broadcast_index = docs.sparkSession.sparkContext.broadcast(_RankIndex(profiles))

    def predict(texts: pa.Array) -> pa.Array:
        chunks = slice_by_bytes(texts, _MAX_TEXT_BYTES_PER_BATCH, _MAX_TEXTS_PER_BATCH)
        predictions = pa.concat_batches(
            [broadcast_index.value.nearest(texts[chunk]) for chunk in chunks]
        )
        return predictions.select(list(field_names)).to_struct_array()

    schema = ", ".join(f"{name} {_PREDICTION_FIELDS[name]}" for name in field_names)
    return map_column(predict, schema, F.col("text").cast("string"))


def _compute_baseline_scores(
    band_stats: Sequence[tuple[float, int, int]], trend: np.ndarray
) -> list[float]:
    """Return a language's median score per band, using a rescaled ``trend`` for sparse bands."""
    medians, bands, counts = map(np.array, zip(*sorted(band_stats)))
    baselines = np.minimum(
        trend * np.average(medians / trend[bands], weights=counts), 1
    )
    has_enough_examples = counts >= _MIN_EXAMPLES_PER_MEDIAN
    baselines[bands[has_enough_examples]] = medians[has_enough_examples]
    return baselines.tolist()


def _pooled_medians(band_stats: Sequence[tuple[float, int, int]]) -> np.ndarray:
    """Pool ``(median, band, count)`` rows into a weighted median per band, widening sparse bands."""
    medians, bands, counts = np.array(sorted(band_stats)).T
    min_examples = min(_MIN_EXAMPLES_PER_MEDIAN, counts.sum())
    pooled = []
    for band in range(_NUM_LENGTH_BANDS):
        totals_by_radius = (
            np.cumsum(counts * (abs(bands - band) <= radius))
            for radius in range(_NUM_LENGTH_BANDS)
        )
        totals = next(
            totals for totals in totals_by_radius if totals[-1] >= min_examples
        )
        pooled.append(medians[np.searchsorted(totals, totals[-1] / 2)])
    return np.array(pooled)


class _RankIndex:
    """A sorted inverted index from each n-gram to its rank in each language profile."""

    def __init__(self, profiles: LanguageProfiles) -> None:
        self.size = profiles.size
        self.names = [*sorted(profiles.grams), UNDETERMINED]
        entries = sorted(
            (ngram, language_id, rank)
            for language_id, name in enumerate(self.names[:-1])
            for rank, ngram in enumerate(profiles.grams[name])
        )
        self.grams, self.languages, self.ranks = (
            np.array(entries, np.int64).reshape(-1, 3).T.copy()
        )
        baselines = [
            profiles.usual_scores.get(name, [0.0] * _NUM_LENGTH_BANDS)
            for name in self.names
        ]
        # Text mixing trained languages scores no higher with length, so the threshold must not rise.
        self.usual = np.minimum.accumulate(baselines, axis=1)

    def nearest(self, texts: pa.Array) -> pa.RecordBatch:
        """Return each text's nearest language, score, length band and threshold (``needed``)."""
        counts = _NgramCounts(texts, np.arange(len(texts)))
        text_ids, ngrams, ranks = counts.most_frequent(self.size)
        match_starts = np.searchsorted(self.grams, ngrams)
        match_counts = np.searchsorted(self.grams, ngrams, "right") - match_starts
        entry_idx = concat_ranges(match_starts, match_counts)
        # An n-gram missing from a profile incurs the maximum penalty (size), so it contributes 0.
        weights = self.size - np.abs(
            self.ranks[entry_idx] - np.repeat(ranks, match_counts)
        )
        flat_idx = (
            np.repeat(text_ids, match_counts) * len(self.names)
            + self.languages[entry_idx]
        )
        raw_scores = np.bincount(
            flat_idx, weights, len(texts) * len(self.names)
        ).reshape(len(texts), -1)
        lengths = np.bincount(text_ids, minlength=len(texts))
        predicted_ids = np.where(
            lengths, raw_scores.argmax(axis=1), len(self.names) - 1
        )
        scores = raw_scores.max(axis=1) / (self.size * np.maximum(lengths, 1))
        distinct_counts = np.maximum(
            np.bincount(counts.owners, minlength=len(texts)), 1
        )
        bands = np.minimum(2 * np.log2(distinct_counts), _NUM_LENGTH_BANDS - 1).astype(
            np.int64
        )
        thresholds = self.usual[predicted_ids, bands] * (
            _MIN_BASELINE_RATIO - np.maximum(lengths, 1) ** -0.5
        )
        columns = [pa.array(self.names).take(predicted_ids), scores, bands, thresholds]
        return pa.record_batch(columns, names=list(_PREDICTION_FIELDS))


class _NgramCounts:
    """N-gram counts per group (``owners``), where a group is a single text or a language."""

    def __init__(self, texts: pa.Array, group_ids: np.ndarray) -> None:
        raw_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        padded_texts = [f" {text.decode(errors='replace')}" for text in raw_texts]
        code_points = np.frombuffer(
            f"{''.join(padded_texts)}  ".encode("utf-32-le"), np.uint32
        )
        self._alphabet, symbols = _encode_code_points(code_points)
        self._bits = bits = (len(self._alphabet) - 1).bit_length()
        self._gram_bits = bits * _MAX_NGRAM_LENGTH
        # 32-bit keys sort twice as fast as 64-bit keys.
        fits_32_bits = self._gram_bits + int(group_ids.max()).bit_length() < 32
        symbols = symbols.astype(np.int32 if fits_32_bits else np.int64, copy=False)
        char_group_ids = np.repeat(
            group_ids.astype(symbols.dtype), [len(text) for text in padded_texts]
        )
        unigrams = (char_group_ids << self._gram_bits) | (symbols[:-2] << 2 * bits)
        bigrams = unigrams | (symbols[1:-1] << bits)
        trigrams = bigrams | symbols[2:]
        starts_with_letter = symbols[:-2] > 1
        next_is_letter = symbols[1:-1] > 1
        keys = [
            unigrams[starts_with_letter],
            bigrams[starts_with_letter | next_is_letter],
            trigrams[next_is_letter],
        ]
        self._keys, self.counts = np.unique(np.concatenate(keys), return_counts=True)
        self.owners = (self._keys >> self._gram_bits).astype(np.int64)

    def grams(self, indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return the n-grams in the packed integer format used by ``LanguageProfiles``."""
        keys = self._keys[indices]
        mask = (1 << self._bits) - 1
        return sum(
            self._alphabet[(keys >> self._bits * position) & mask]
            << _CODE_POINT_BITS * position
            for position in range(_MAX_NGRAM_LENGTH)
        )

    def most_frequent(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the group ids, n-grams and ranks of the top ``size`` n-grams in each group."""
        order = np.argsort((self.owners << 32) - self.counts, kind="stable")
        lengths = np.bincount(self.owners)
        ranks = concat_ranges(np.zeros_like(lengths), lengths)
        top_idx = order[ranks < size]
        return self.owners[top_idx], self.grams(top_idx), ranks[ranks < size]


def _encode_code_points(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a sorted alphabet and each code point's index in it (0 is padding, 1 a boundary)."""
    observed = np.flatnonzero(np.bincount(code_points))
    normalized = [
        ord(char.lower()[0] if char.isalpha() else " ") for char in map(chr, observed)
    ]
    alphabet = np.array(sorted({0, *normalized}), np.int64)
    lookup = np.zeros(observed[-1] + 1, np.int32)
    lookup[observed] = np.searchsorted(alphabet, normalized)
    return alphabet, lookup.take(code_points)


def _count_by_language(batches: Batches) -> Batches:
    for batch in batches:
        for chunk in slice_by_bytes(batch["text"], max_rows=_MAX_TEXTS_PER_BATCH):
            languages = batch["lang"][chunk].dictionary_encode()
            ngram_counts = _NgramCounts(
                batch["text"][chunk], languages.indices.to_numpy()
            )
            columns = [
                languages.dictionary.take(ngram_counts.owners),
                ngram_counts.grams(),
                ngram_counts.counts,
            ]
            yield pa.record_batch(columns, names=["lang", "gram", "n"])
