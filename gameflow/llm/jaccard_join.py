"""Near-duplicate detection using a MinHash LSH similarity join on word n-grams.

Based on Broder, "On the Resemblance and Containment of Documents" (1997), and chapter 3 of
Leskovec, Rajaraman and Ullman, "Mining of Massive Datasets".

1. Compute LSH band hashes for each text, and collapse exact duplicates into one row with a count.
2. Shuffle texts by band hash. Large buckets are split into blocks, and each pair of blocks forms a
   tile, which bounds task memory regardless of bucket size.
3. Generate each candidate pair only in its first matching band. Tile members are pruned using the
   hashes alone, so full texts are shuffled only to the tiles that need them.
4. Verify each tile's candidates against their full n-gram sets. Emit one row per text rather than
   per pair, with its match count and the root of its connected component within the tile.

Counting all matches among ``n`` distinct near-duplicates takes ``n * n / 2`` comparisons of a few
machine words each. These are distributed across the cluster and never materialized as rows.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from gameflow.llm.batches import (
    Batches,
    map_batches,
    map_groups,
    owners,
    slice_by_bytes,
)
from gameflow.llm.documents import DOC_KEY_TYPE, doc_key, select_id_and_text
from gameflow.llm.words import mix64, ngram_hashes, split_words
from gameflow.operators.graphs import connected_components
from gameflow.operators.joins import salted_join, split_by_candidate_keys
from gameflow.sources.scratch import stage

_TILE_KEY = ("bucket", "low_block", "high_block")
_SKETCH_SCHEMA = (
    f"doc {DOC_KEY_TYPE}, digest binary, n_grams bigint, bands array<bigint>"
)
_TILE_MEMBER_SCHEMA = f"""
    bucket bigint, low_block bigint, high_block bigint, band int, block bigint,
    doc {DOC_KEY_TYPE}, copies bigint, bands array<bigint>
"""
_TILE_LINKS_SCHEMA = (
    f"doc {DOC_KEY_TYPE}, root {DOC_KEY_TYPE}, links bigint, similarity double"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts whose word ``n``-gram Jaccard similarity reaches ``threshold``.

    ``recall`` is the probability of finding a pair at the threshold; it is higher for more similar
    pairs. ``block_texts`` and ``block_grams`` are approximate caps on texts and n-grams per block.
    """

    n: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 128
    block_texts: int = 512
    block_grams: int = 1_000_000

    def __post_init__(self) -> None:
        if self.n < 1 or not 0 < self.threshold <= 1 or not 0 < self.recall < 1:
            raise ValueError(
                "n must be positive, threshold in (0, 1] and recall in (0, 1)"
            )

    def banding(self) -> tuple[int, int]:
        """Return the number of LSH bands and the number of rows per band.

        More rows per band reduce false positives but require more bands to reach the target recall.
        Uses the largest row count that fits within ``max_hashes``, falling back to one.
        """

        def required_bands(rows_per_band: int) -> int:
            if self.threshold == 1:
                return 1
            return math.ceil(
                math.log1p(-self.recall) / math.log1p(-(self.threshold**rows_per_band))
            )

        rows_per_band = 1
        while (rows_per_band + 1) * required_bands(
            rows_per_band + 1
        ) <= self.max_hashes:
            rows_per_band += 1
        return required_bands(rows_per_band), rows_per_band


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicates, returning one row per input row with its ``doc_id`` and:

    - ``class_id``: the smallest document id in its connected component.
    - ``n_links``: the number of other rows it matches, and ``n_copies``, how many of those have an
      identical word sequence.
    - ``similarity``: the highest Jaccard similarity among its matches, or null if it has none.

    Texts are split on ASCII whitespace without truncation, and words are compared exactly. A text
    with fewer than ``n`` words is a single n-gram. Null or blank texts never match. Duplicate rows
    count as exact copies, null ids sort first, and other columns are ignored. Empty input produces
    empty output.
    """
    return _assign_clusters(docs, similarity).selectExpr(
        "doc.doc_id", "root.doc_id AS class_id", "n_links", "n_copies", "similarity"
    )


def keep_one_per_class(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate ``docs``, keeping the lowest-id row of each ``cluster_near_duplicates`` cluster.

    Rows are unchanged. Ties on id and text are broken arbitrarily. Null or blank texts are kept.
    """
    matched_docs = _assign_clusters(docs, similarity).filter("n_links > 0")
    matched_docs = stage(
        matched_docs.selectExpr("doc", "doc = root AS is_first").distinct()
    )
    keyed_rows = docs.select(doc_key().alias("doc"), F.struct("*").alias("row"))
    candidates, non_candidates = split_by_candidate_keys(
        keyed_rows, matched_docs, "doc"
    )
    false_positives = salted_join(candidates, matched_docs, "doc", how="left_anti")
    representatives = salted_join(
        candidates, matched_docs.filter("is_first"), "doc", how="left_semi"
    )
    return (
        non_candidates.union(false_positives)
        .union(representatives.dropDuplicates(["doc"]))
        .select("row.*")
    )


def _assign_clusters(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    keyed_docs = select_id_and_text(docs).select(doc_key().alias("doc"), "text")
    sketches = stage(
        map_batches(keyed_docs, partial(_compute_sketches, similarity), _SKETCH_SCHEMA)
    )
    unique_sketches = stage(
        sketches.filter("n_grams > 0")
        .groupBy("digest", "n_grams", "bands")
        .agg(F.min("doc").alias("doc"), F.count("*").alias("copies"))
    )
    members = stage(
        map_groups(
            _assign_tiles(unique_sketches, similarity),
            _TILE_KEY,
            _prune_tile_members,
            _TILE_MEMBER_SCHEMA,
        )
    )
    candidate_docs, _ = split_by_candidate_keys(keyed_docs, members, "doc")
    members_with_text = members.join(candidate_docs.distinct(), "doc")
    matches = stage(
        map_groups(
            members_with_text,
            _TILE_KEY,
            partial(_verify_candidates, similarity),
            _TILE_LINKS_SCHEMA,
            ["doc"],
        )
    )

    roots = connected_components(matches.select("doc", "root")).withColumnRenamed(
        "node", "doc"
    )
    match_stats = matches.groupBy("doc").agg(
        F.expr("sum(links) links"), F.expr("max(similarity) top")
    )
    matched_docs = unique_sketches.join(
        match_stats.join(roots, "doc", "left"), "doc", "left"
    )
    matched_docs = matched_docs.filter("copies > 1 OR links > 0").selectExpr(
        "digest",
        "coalesce(root, doc) AS root",
        "copies - 1 AS n_copies",
        "links",
        "top",
    )
    return salted_join(
        sketches.select("doc", "digest"), matched_docs, "digest"
    ).selectExpr(
        "doc",
        "coalesce(root, doc) AS root",
        "coalesce(n_copies, 0) + coalesce(links, 0) AS n_links",
        "coalesce(n_copies, 0) AS n_copies",
        "IF(n_copies > 0, 1D, top) AS similarity",
    )


def _assign_tiles(sketches: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Replicate each sketch to every tile that includes its block, skipping singleton buckets."""
    entries = sketches.select(
        "doc", "n_grams", F.posexplode("bands").alias("band", "bucket")
    )
    load_factor = F.greatest(
        F.count("*") / similarity.block_texts, F.sum("n_grams") / similarity.block_grams
    )
    buckets = entries.groupBy("bucket").agg(
        F.expr("count(*) size"), F.ceil(load_factor).alias("blocks")
    )
    buckets = stage(
        buckets.filter("size > 1").selectExpr("bucket", "least(blocks, size) AS blocks")
    )
    candidates, _ = split_by_candidate_keys(entries.drop("n_grams"), buckets, "bucket")
    assignments = salted_join(candidates, buckets, "bucket", how="inner").join(
        sketches, "doc"
    )
    assignments = assignments.selectExpr(
        "*",
        "pmod(xxhash64(doc), blocks) AS block",
        "explode(sequence(0, blocks - 1)) AS other",
    )
    return assignments.selectExpr(
        *(
            "bucket",
            "least(block, other) AS low_block",
            "greatest(block, other) AS high_block",
        ),
        *("band", "block", "doc", "copies", "bands"),
    )


def _hash_shingles(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts)
    return ngram_hashes(words.hashes(), words.offsets, n)


def _compute_sketches(similarity: SimilarityConfig, batches: Batches) -> Batches:
    num_bands, rows_per_band = similarity.banding()
    # Multiplying by an odd number permutes the odd 32-bit numbers.
    multipliers = (
        mix64(
            mix64(np.arange(1, num_bands * rows_per_band + 1, dtype=np.uint64))
        ).astype(np.uint32)
        | 1
    )
    for batch in batches:
        for chunk in slice_by_bytes(batch["text"]):
            shingles, offsets = _hash_shingles(batch["text"][chunk], similarity.n)
            sizes = np.diff(offsets)
            values, starts = shingles.astype(np.uint32) | 1, offsets[:-1][sizes > 0]
            signatures = np.zeros((len(multipliers), len(sizes)), np.uint64)
            signatures[:, sizes > 0] = [
                np.minimum.reduceat(values * multiplier, starts)
                for multiplier in multipliers
            ]
            band_hashes = mix64(np.arange(num_bands, dtype=np.uint64))[:, None]
            for row in signatures.reshape(rows_per_band, num_bands, -1):
                band_hashes = mix64(band_hashes + row)
            digests = [
                xxh3_128_digest(shingles[start:stop])
                for start, stop in pairwise(offsets)
            ]
            band_offsets = np.arange(len(sizes) + 1, dtype=np.int32) * num_bands
            band_lists = pa.ListArray.from_arrays(
                band_offsets, band_hashes.T.ravel().view(np.int64)
            )
            columns = [batch["doc"][chunk], pa.array(digests), sizes, band_lists]
            yield pa.record_batch(columns, names=["doc", "digest", "n_grams", "bands"])


class _CandidatePairs:
    """The candidate pairs assigned to each tile in a batch."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        self._bands = batch["bands"].flatten().to_numpy().reshape(len(batch), -1)
        self._band = batch["band"].to_numpy()
        self._block = batch["block"].to_numpy()
        self._is_one_block = (
            batch["low_block"].to_numpy() == batch["high_block"].to_numpy()
        )

    def of(self, start: int, stop: int) -> np.ndarray:
        """Return a symmetric mask of candidate pairs for the tile in rows ``start:stop``."""
        earlier_bands = self._bands[start:stop, : self._band[start]]
        block = self._block[start:stop]
        join_side = np.arange(stop - start) if self._is_one_block[start] else block
        return (join_side[:, None] != join_side) & (
            earlier_bands[:, None] != earlier_bands
        ).all(axis=2)


def _prune_tile_members(batch: pa.RecordBatch, bounds: np.ndarray) -> pa.RecordBatch:
    candidates = _CandidatePairs(batch)
    has_candidate = [
        candidates.of(*tile).any(axis=1) for tile in pairwise(bounds.tolist())
    ]
    return batch.filter(np.concatenate(has_candidate))


def _verify_candidates(
    similarity: SimilarityConfig, batch: pa.RecordBatch, bounds: np.ndarray
) -> pa.RecordBatch:
    candidates = _CandidatePairs(batch)
    copy_counts = batch["copies"].to_numpy()
    roots, match_counts, max_scores = [], [], []
    for start, stop in pairwise(bounds.tolist()):
        shingles, offsets = _hash_shingles(batch["text"][start:stop], similarity.n)
        scores = _jaccard(shingles, offsets, candidates.of(start, stop))
        is_match = scores >= similarity.threshold
        roots.append(start + _label_components(is_match))
        match_counts.append(is_match @ copy_counts[start:stop])
        max_scores.append(scores.max(axis=1))
    roots, match_counts, max_scores = map(
        np.concatenate, (roots, match_counts, max_scores)
    )
    columns = [batch["doc"], batch["doc"].take(roots), match_counts, max_scores]
    return pa.record_batch(
        columns, names=["doc", "root", "links", "similarity"]
    ).filter(match_counts > 0)


def _jaccard(
    shingles: np.ndarray, offsets: np.ndarray, is_candidate: np.ndarray
) -> np.ndarray:
    """Compute the Jaccard similarity of each candidate pair using bitmaps of shared n-grams."""
    num_texts = len(offsets) - 1
    order = np.argsort(shingles, kind="stable")
    shingles = shingles[order]
    text_ids = owners(offsets)[order]
    is_new_shingle = np.concatenate([[True], shingles[1:] != shingles[:-1]])
    is_first_in_text = is_new_shingle | (np.diff(text_ids, prepend=0) != 0)
    shingle_ids = np.cumsum(is_new_shingle)[is_first_in_text]
    text_ids = text_ids[is_first_in_text]
    sizes = np.bincount(text_ids)
    is_shared = np.bincount(shingle_ids) > 1
    width = int(is_shared.sum()) // 64 + 1
    bit_idx = (text_ids * width * 64 + np.cumsum(is_shared)[shingle_ids])[
        is_shared[shingle_ids]
    ]
    bitmaps = np.zeros((num_texts, width), np.uint64)
    np.add.at(
        bitmaps.reshape(-1),
        bit_idx >> 6,
        np.uint64(1) << (bit_idx & 63).astype(np.uint64),
    )

    scores = np.zeros((num_texts, num_texts))
    for i in range(1, num_texts):
        candidates = np.flatnonzero(is_candidate[i, :i])
        intersection = np.bitwise_count(bitmaps[candidates] & bitmaps[i]).sum(
            axis=1, dtype=np.int64
        )
        scores[i, candidates] = scores[candidates, i] = intersection / (
            sizes[i] + sizes[candidates] - intersection
        )
    return scores


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a small graph with the lowest node index in its connected component."""
    labels = np.arange(len(adjacency))
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if np.array_equal(min_labels, labels):
            return labels
        labels = min_labels[min_labels]
