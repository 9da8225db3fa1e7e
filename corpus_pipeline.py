"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the input columns: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars`` and
any others. See each operator for how it handles nulls, duplicate rows and long texts. Empty input
produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gameflow.llm import jaccard_join, language_id, line_dedup, quality_rules, queries
from gameflow.sources.scratch import release, stage_result


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language profiles on the ``lang`` labels and drop documents that match none of them.

    A document is dropped if it scores far below labelled texts of similar length in its closest
    language, or if its text is null or has no letters. A null ``lang`` does not cause a row to be
    dropped, and is left null.
    """
    profiles = language_id.calibrate(language_id.train_profiles(docs), docs)
    return language_id.filter_by_language(docs, profiles)


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality threshold, including null, empty and very short texts."""
    return quality_rules.filter_by_quality(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate spans of lines, keeping the first occurrence, and recompute ``n_chars``.

    Documents left blank by deduplication are dropped. Those that were already blank are kept.
    """
    packed = docs.select("doc_id", "text", F.struct("*").alias("doc"))
    deduplicated = line_dedup.drop_repeated_lines(packed)
    doc = F.col("doc").withField("text", F.col("text"))
    doc = doc.withField("n_chars", F.length("text").cast("bigint"))
    should_keep = (F.size("removed_spans") == 0) | F.col("text").rlike(r"\S")
    return deduplicated.filter(should_keep).select(doc.alias("doc")).select("doc.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each cluster of near or exact duplicates."""
    return jaccard_join.keep_one_per_class(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all texts into 2,048-token sequences and return one row per document chunk."""
    return queries.build_packing_report(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_prose),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents.parquet`` in ``sf_dir``.

    Each result is written as Parquet to the shared folder and read again by the next stage. What a
    stage stored on its way, and the result before its own, are then removed.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    for stage_index, (_, stage_fn) in enumerate(STAGES):
        previous_docs = docs
        docs = stage_result(spark, partial(stage_fn, spark, docs, sf_dir))
        if stage_index:
            release(previous_docs)
    return docs
