"""Text quality classifier: a support vector machine over naive Bayes features (NBSVM).

Based on Wang and Manning, "Baselines and Bigrams" (2012). Each text is represented as a set of
hashed n-grams, each scaled by its log-count ratio between high- and low-quality texts. A linear
model with hinge loss is fitted to these vectors by dual coordinate descent (Hsieh et al., 2008).

There are two feature groups. Token n-grams cover words and runs of punctuation. Shape n-grams cover
each token's capitalization and whether it repeats earlier text. Shape features generalize to words
that do not appear in the training data.
"""

import zlib
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gameflow.llm.batches import (
    Batches,
    map_batches,
    map_column,
    owners,
    slice_by_bytes,
)
from gameflow.llm.documents import select_id_and_text, with_struct_fields
from gameflow.llm.words import (
    BY_SPACE_AND_PUNCTUATION,
    TokenizedTexts,
    mix64,
    ngram_hashes,
    split_words,
)
from gameflow.operators.joins import join_flag
from gameflow.sources.scratch import stage

_TOKEN_FEATURES = 1 << 19
_SHAPE_FEATURES = 1 << 16
_NUM_FEATURES = _TOKEN_FEATURES + _SHAPE_FEATURES
_TOKEN_GRAMS, _SHAPE_GRAMS = (1, 2), (1, 3)
_REPEAT_TOKENS = 8
# Each task sees most features, so shuffle counts as compressed blocks, not one row per feature.
_COUNT_BLOCKS = 1024
_COUNTS = "block bigint, counts binary"
# Scales the margin before the sigmoid, so that a margin of 1 maps to a score of 0.95.
_SHARPNESS = 3.0


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters: ``smoothing`` is added to every count, and ``cost`` weights the hinge loss.

    Log-count ratios are computed over all labelled texts. The SVM is fitted on a random sample of
    at most ``sample_rows`` texts, cut off after the text that brings its size to ``sample_bytes``.
    """

    smoothing: float = 1.0
    cost: float = 1.0
    sample_rows: int = 20_000
    sample_bytes: int = 24 << 20
    max_epochs: int = 30
    tolerance: float = 0.05


@dataclass(frozen=True)
class QualityModel:
    """A fitted linear model: feature weights, scaled by log-count ratios, and an intercept."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return a score between 0 and 1 for each text."""
        text_ids, feature_ids, values = _vectorize(texts)
        margins = (
            np.bincount(text_ids, values * self.weights[feature_ids], len(texts))
            + self.bias
        )
        return (1 + np.tanh(_SHARPNESS * margins / 2)) / 2


def join_labels(
    docs: DataFrame, labels: DataFrame, label_col: str = "quality"
) -> DataFrame:
    """Join documents to the 0/1 labels in ``label_col`` and return ``text`` and ``label``.

    The join key is ``doc_id``. Other label values, null ids and ids with conflicting labels are
    dropped. The join moves the labels, so very few texts are shuffled.
    """
    typed_labels = labels.select(
        F.col("doc_id").cast("bigint"), F.col(label_col).cast("int").alias("label")
    )
    doc_labels = typed_labels.filter("doc_id IS NOT NULL AND label IN (0, 1)").groupBy(
        "doc_id"
    )
    doc_labels = doc_labels.agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    doc_labels = stage(
        doc_labels.filter("label = highest").selectExpr(
            "doc_id", "label = 1 AS is_good"
        )
    )
    labelled = join_flag(select_id_and_text(docs), doc_labels, "doc_id", "is_good")
    return labelled.selectExpr("text", "int(is_good) AS label")


def fit(examples: DataFrame, config: TrainingConfig = TrainingConfig()) -> QualityModel:
    """Train a model on the full ``text`` of rows whose ``label`` is 0 or 1.

    No other column is read. Null texts are treated as empty, and duplicate rows add to the feature
    counts. With examples of only one class, all scores lean toward that class; with no examples,
    every text scores 0.5. The model is independent of row order and partitioning.
    """
    examples = stage(
        examples.filter("label IN (0, 1)").selectExpr(
            "CAST(label AS int) AS label",
            "CAST(text AS string) AS text",
            "coalesce(octet_length(text), 0) AS bytes",
            "xxhash64(text, label) AS lot",
        )
    )
    ratios = _log_count_ratios(examples, config.smoothing)
    weights, bias = _fit_dual_coordinate_descent(
        _sample_examples(examples, config), ratios, config
    )
    return QualityModel((weights * ratios).astype(np.float32), bias)


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` between 0 and 1 for the full ``text``; above 0.5 predicts class 1.

    Null and empty texts are scored on the intercept alone. Rows are scored independently and no
    other column is read. An existing ``score`` is overwritten. Empty input yields empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> pa.Array:
        chunk_scores = [
            broadcast_model.value.scores(texts[chunk])
            for chunk in slice_by_bytes(texts)
        ]
        return pa.array(np.concatenate(chunk_scores))

    score_col = map_column(score_batch, "double", F.col("text").cast("string"))
    return with_struct_fields(docs, F.struct(score_col.alias("score")))


def _vectorize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse features as (text index, feature index, value) arrays, sorted by text.

    Each feature group is L2-normalized per text.
    """
    tokens = split_words(texts, BY_SPACE_AND_PUNCTUATION)
    hashes, flat_indices = tokens.hashes(), []
    for items, ngram_sizes, feature_offset, num_buckets in (
        (hashes, _TOKEN_GRAMS, 0, _TOKEN_FEATURES),
        (_token_shapes(tokens, hashes), _SHAPE_GRAMS, _TOKEN_FEATURES, _SHAPE_FEATURES),
    ):
        for n in ngram_sizes:
            ngrams, offsets = ngram_hashes(items, tokens.offsets, n)
            flat_indices.append(
                owners(offsets) * _NUM_FEATURES
                + feature_offset
                + (ngrams.view(np.int64) & num_buckets - 1)
            )
    text_ids, feature_ids = np.divmod(
        np.unique(np.concatenate(flat_indices), return_counts=True)[0], _NUM_FEATURES
    )
    group_ids = 2 * text_ids + (feature_ids >= _TOKEN_FEATURES)
    return text_ids, feature_ids, np.bincount(group_ids)[group_ids] ** -0.5


def _token_shapes(tokens: TokenizedTexts, hashes: np.ndarray) -> np.ndarray:
    """Hash each token's shape: its casing (for punctuation, the token itself) and repeat flags."""
    distinct = tokens.distinct.view(pa.large_string())
    predicates = (
        pc.ascii_is_lower,
        pc.ascii_is_upper,
        pc.ascii_is_title,
        pc.ascii_is_decimal,
    )
    flags = [predicate(distinct) for predicate in predicates] + [
        pc.invert(pc.string_is_ascii(distinct))
    ]
    case_bits = sum(
        flag.cast(pa.uint64()).to_numpy() << bit for bit, flag in enumerate(flags)
    )
    case_bits = case_bits[tokens.codes]

    text_ids = owners(tokens.offsets)
    equals_previous, is_repeat = np.zeros((2, len(hashes)), np.uint64)
    equals_previous[1:] = (hashes[1:] == hashes[:-1]) & (text_ids[1:] == text_ids[:-1])
    ngrams, offsets = ngram_hashes(
        hashes + text_ids.view(np.uint64), tokens.offsets, _REPEAT_TOKENS
    )
    order = np.argsort(ngrams, kind="stable")
    duplicates = order[1:][np.diff(ngrams[order]) == 0]
    is_repeat[duplicates + (tokens.offsets - offsets)[owners(offsets)[duplicates]]] = 1
    return mix64(
        np.where(case_bits, case_bits, hashes) * np.uint64(4)
        + equals_previous * np.uint64(2)
        + is_repeat
    )


def _log_count_ratios(examples: DataFrame, smoothing: float) -> np.ndarray:
    partial_counts = map_batches(
        examples.select("label", "text"), _count_features, _COUNTS
    )
    by_block = partial_counts.repartition("block")
    # Collects at most one row per block, regardless of the number of texts.
    totals = map_batches(
        by_block, lambda batches: _compress_counts(_sum_counts(batches)), _COUNTS
    ).toArrow()
    return _ratios_from_counts(
        _sum_counts(iter(totals.to_batches())).reshape(_NUM_FEATURES, 2).T, smoothing
    )


def _ratios_from_counts(counts: np.ndarray, smoothing: float) -> np.ndarray:
    # Smooth in proportion to class size, so that unseen features get a log ratio of 0.
    class_totals = counts.sum(axis=1, keepdims=True) + 1
    negative_freq, positive_freq = (
        counts / class_totals + 2 * smoothing / class_totals.sum()
    )
    return np.log(positive_freq / negative_freq)


def _count_features(batches: Batches) -> Batches:
    counts = np.zeros(2 * _NUM_FEATURES, np.int64)
    for batch in batches:
        for chunk in slice_by_bytes(batch["text"]):
            text_ids, feature_ids, _ = _vectorize(batch["text"][chunk])
            np.add.at(
                counts, 2 * feature_ids + batch["label"][chunk].to_numpy()[text_ids], 1
            )
    yield from _compress_counts(counts.reshape(_COUNT_BLOCKS, -1))


def _compress_counts(counts: np.ndarray) -> Batches:
    blocks = np.flatnonzero(counts.any(axis=1))
    compressed = pa.array(
        [zlib.compress(counts[block], 1) for block in blocks], pa.binary()
    )
    yield pa.record_batch({"block": blocks, "counts": compressed})


def _sum_counts(batches: Batches) -> np.ndarray:
    counts = np.zeros(2 * _NUM_FEATURES, np.int64).reshape(_COUNT_BLOCKS, -1)
    for batch in batches:
        for block, compressed in zip(
            batch["block"].to_pylist(), batch["counts"].to_pylist()
        ):
            counts[block] += np.frombuffer(zlib.decompress(compressed), np.int64)
    return counts


def _sample_examples(examples: DataFrame, config: TrainingConfig) -> pa.Table:
    """Sample the distinct examples with the smallest hashes, up to the limits in ``config``."""
    candidates = (
        examples.select("lot", "bytes")
        .distinct()
        .orderBy("lot")
        .take(config.sample_rows)
    )
    byte_offsets = accumulate((size for _, size in candidates), initial=0)
    sampled_hashes = [
        row_hash
        for (row_hash, _), offset in zip(candidates, byte_offsets)
        if offset < config.sample_bytes
    ]
    sample = examples.filter(F.col("lot") <= F.lit(max(sampled_hashes, default=None)))
    return sample.distinct().toArrow().sort_by("lot")


def _fit_dual_coordinate_descent(
    sample: pa.Table, ratios: np.ndarray, config: TrainingConfig
) -> tuple[np.ndarray, float]:
    """Solve the SVM dual problem one multiplier at a time and return the weights and intercept."""
    rows = []
    for batch in sample.to_batches():
        for chunk in slice_by_bytes(batch["text"]):
            text_ids, feature_ids, values = _vectorize(batch["text"][chunk])
            feature_ids, values = feature_ids.astype(np.int32), (
                values * ratios[feature_ids]
            ).astype(np.float32)
            bounds = np.searchsorted(text_ids, np.arange(chunk.stop - chunk.start + 1))
            rows += [
                (feature_ids[start:stop], values[start:stop])
                for start, stop in pairwise(bounds)
            ]
    signs = [2 * label - 1 for label in sample["label"].to_pylist()]
    # The intercept is treated as the weight of an extra feature with constant value 1.
    squared_norms = [float(values @ values) + 1 for _, values in rows]

    weights = np.zeros(_NUM_FEATURES)
    bias = 0.0
    multipliers = [0.0] * len(rows)
    shuffle_indices = partial(np.random.default_rng(0).permutation, len(rows))
    for _ in range(config.max_epochs):
        max_gradient = 0.0
        for i in shuffle_indices():
            feature_ids, values = rows[i]
            gradient = signs[i] * (float(weights[feature_ids] @ values) + bias) - 1
            new_multiplier = min(
                max(multipliers[i] - gradient / squared_norms[i], 0.0), config.cost
            )
            if step := signs[i] * (new_multiplier - multipliers[i]):
                weights[feature_ids] += step * values
                bias += step
                multipliers[i], max_gradient = new_multiplier, max(
                    max_gradient, abs(gradient)
                )
        if max_gradient < config.tolerance:
            break
    return weights, bias
