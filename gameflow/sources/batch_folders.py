"""Exactly-once output for ``foreachBatch``: one Parquet folder per batch, compacted over time.

Each folder is written to a hidden staging path and then renamed, so readers never see partial
output. Commits are idempotent: a batch retried after a failure finds its folder and skips the
write. Like Spark's own checkpoints, this requires a file system with atomic renames.
"""

import re
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gameflow.sources import files

_FOLDER_NAME_PATTERN = re.compile(r"(?:batch|merged-(\d+))-(-?\d+)(?:_(.+))?")


@dataclass(frozen=True)
class BatchFolder:
    """A folder of batches ``first_id`` through ``batch_id``. ``tag`` is a writer-defined label."""

    first_id: int
    batch_id: int
    path: str
    tag: str | None


def listed(spark: SparkSession, root: str) -> list[BatchFolder]:
    """List all committed folders under ``root``, including those superseded by compaction."""
    matches = filter(
        None, map(_FOLDER_NAME_PATTERN.fullmatch, files.list_folder(spark, root))
    )
    return [
        BatchFolder(int(m[1] or m[2]), int(m[2]), f"{root}/{m[0]}", m[3])
        for m in matches
    ]


def select_active(
    folders: Iterable[BatchFolder], before: int | None = None
) -> list[BatchFolder]:
    """Return the fewest ``folders`` covering all batches, or all below ``before``, oldest first."""
    active: list[BatchFolder] = []
    past_cutoff: list[BatchFolder] = []
    for folder in sorted(
        folders, key=lambda folder: (folder.first_id, -folder.batch_id)
    ):
        if before is not None and folder.batch_id >= before:
            past_cutoff.append(folder)
        elif not active or folder.first_id > active[-1].batch_id:
            active.append(folder)
    active_first_ids = {folder.first_id for folder in active}
    for folder in past_cutoff:
        if folder.first_id < before and folder.first_id not in active_first_ids:
            raise ValueError(
                f"the state before batch {before} has been merged into {folder.path}"
            )
    return active


def list_committed(
    spark: SparkSession, root: str, before: int | None = None
) -> list[BatchFolder]:
    """List the active folders under ``root``, as determined by ``select_active``."""
    return select_active(listed(spark, root), before)


def next_batch_id(spark: SparkSession, root: str) -> int:
    """Return the latest batch ID under ``root`` plus one, or 0 if there are no batches."""
    return max((folder.batch_id + 1 for folder in listed(spark, root)), default=0)


def find_batch(folders: Iterable[BatchFolder], batch_id: int) -> BatchFolder | None:
    """Return the folder of the batch about to be written, if an earlier attempt committed it."""
    for latest in select_active(folders)[-1:]:
        if latest.batch_id > batch_id:
            raise ValueError(
                f"{latest.path} is ahead of batch {batch_id}: it has another checkpoint"
            )
        if latest.batch_id == batch_id:
            return latest
    return None


def commit(
    df: DataFrame,
    root: str,
    batch_id: int,
    tag: str | None = None,
    **options: int | str,
) -> BatchFolder:
    """Write ``df`` as batch ``batch_id`` under ``root``, unless that batch is already committed."""
    existing = find_batch(listed(df.sparkSession, root), batch_id)
    return existing or write(df, root, batch_id, batch_id, tag, **options)


def write(
    df: DataFrame,
    root: str,
    first_id: int,
    batch_id: int,
    tag: str | None,
    **options: int | str,
) -> BatchFolder:
    """Write ``df`` to a new single-batch or compacted folder with the given Parquet ``options``."""
    pending_path = new_pending_path(root)
    df.write.options(**options).parquet(pending_path)
    prefix = "batch" if first_id == batch_id else f"merged-{first_id:010d}"
    path = f"{root}/{prefix}-{batch_id:010d}" + (f"_{tag}" if tag else "")
    files.rename(df.sparkSession, pending_path, path)
    return BatchFolder(first_id, batch_id, path, tag)


def new_pending_path(root: str) -> str:
    """Return a unique staging path under ``root`` that readers ignore."""
    return f"{root}/_pending-{uuid.uuid4().hex}"
