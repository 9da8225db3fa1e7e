"""Parquet tables that support incremental appends and upserts, one batch at a time.

Both table types can be read as of the state before the last batch. A batch that is retried after a
failure therefore starts from the same state and produces the same rows.

Folders use tiered compaction: ten batches are merged into one folder, ten of those into one, and so
on. The folder count and write amplification therefore grow only logarithmically with the batch id,
and a compaction leaves all older folders untouched.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import KW_ONLY, dataclass, field
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gameflow.sources import batch_folders, files, tables
from gameflow.sources.batch_folders import BatchFolder

_NUM_BUCKETS = 1 << 14
# Data skipping works on whole row groups, so small ones reduce the unneeded rows that are scanned.
_PARQUET_OPTIONS = {"parquet.block.size": 8 << 20}


@dataclass(frozen=True)
class _LiveTable(ABC):
    """Base class for tables stored as batch folders that are periodically compacted.

    A superseded folder is retained for ``merge_every`` batches so that in-flight reads can finish.
    It is then deleted if this instance wrote it. The few left by an earlier run are just ignored.
    """

    spark: SparkSession
    path: str
    schema: str
    _: KW_ONLY
    merge_every: int = 10
    _written: set[BatchFolder] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    def next_batch_id(self) -> int:
        """Return the next batch id, for writes that do not get one from a stream."""
        return batch_folders.next_batch_id(self.spark, self.path)

    @abstractmethod
    def _merged(self, folders: Sequence[BatchFolder], are_oldest: bool) -> DataFrame:
        """Return the compacted rows that replace the consecutive ``folders``."""

    def _commit(
        self, batch_id: int, df: DataFrame, max_micros: int | None = None
    ) -> BatchFolder:
        folders = batch_folders.listed(self.spark, self.path)
        if committed := batch_folders.find_batch(folders, batch_id):
            return committed
        active = batch_folders.select_active(folders)
        for _, group in groupby(active, lambda folder: self._age(folder, batch_id)):
            if len(to_merge := list(group)) > 1:
                tags = [folder.tag for folder in to_merge]
                merged_df = self._merged(to_merge, are_oldest=to_merge[0] == active[0])
                max_tag = max(map(int, tags)) if all(tags) else None
                self._write(
                    merged_df, to_merge[0].first_id, to_merge[-1].batch_id, max_tag
                )
                self._retire(set(folders) - set(active))
        return self._write(df, batch_id, batch_id, max_micros)

    def _age(self, folder: BatchFolder, batch_id: int) -> tuple[int, int]:
        """Return the folder's compaction group as (tier size, index within the tier).

        The tier is set by the highest base-``merge_every`` digit in which the folder's id differs
        from ``batch_id``.
        """
        size = 1
        while folder.batch_id // (size * self.merge_every) < batch_id // (
            size * self.merge_every
        ):
            size *= self.merge_every
        return size, folder.batch_id // size

    def _write(
        self, df: DataFrame, first_id: int, last_id: int, max_micros: int | None
    ) -> BatchFolder:
        tag = None if max_micros is None else str(max_micros)
        folder = batch_folders.write(
            df, self.path, first_id, last_id, tag, **_PARQUET_OPTIONS
        )
        self._written.add(folder)
        return folder

    def _retire(self, superseded: set[BatchFolder]) -> None:
        for folder in sorted(
            self._written & superseded, key=lambda folder: folder.first_id
        ):
            fs, hadoop_path = files.resolve_hadoop_path(self.spark, folder.path)
            fs.delete(hadoop_path, True)
            self._written.remove(folder)

    def _read(self, batches: Sequence[BatchFolder], *extra_columns: str) -> DataFrame:
        schema = ", ".join([self.schema, *extra_columns])
        if not batches:
            return tables.empty(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *[batch.path for batch in batches]
        )

    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names


@dataclass(frozen=True)
class AppendTable(_LiveTable):
    """An append-only table. Each batch can record its maximum timestamp for data skipping."""

    def append(
        self, batch_id: int, df: DataFrame, newest_micros: int | None = None
    ) -> DataFrame:
        """Append a batch with no rows later than ``newest_micros``, and return the stored rows."""
        return self._read(
            [self._commit(batch_id, df.select(self._columns()), newest_micros)]
        )

    def read(
        self, before: int | None = None, since_micros: int | None = None
    ) -> DataFrame:
        """Read batches with ids below ``before``, skipping folders older than ``since_micros``."""
        batches = batch_folders.list_committed(self.spark, self.path, before)
        if since_micros is not None:
            batches = [b for b in batches if not b.tag or int(b.tag) >= since_micros]
        return self._read(batches)

    def _merged(self, folders: Sequence[BatchFolder], are_oldest: bool) -> DataFrame:
        return self._read(folders)


@dataclass(frozen=True)
class KeyedTable(_LiveTable):
    """A merge-on-read table with one row per ``key``. Each batch writes only its changed rows.

    Reads return the latest version of each key. Files are sorted by bucket, a hash of the first key
    column, so a lookup of a few keys scans only the row groups that contain them.
    Set ``only_inserts`` if no key is ever written twice, to avoid a shuffle on each read.
    """

    key: Sequence[str]
    only_inserts: bool = False

    def begin_with(self, df: DataFrame) -> None:
        """Initialize the table with ``df`` as batch 0. Do nothing if it already has a batch."""
        if self.next_batch_id() == 0:
            self._commit(0, self._in_bucket_order(self._as_changes(df, 0)))

    def upsert(
        self, batch_id: int, df: DataFrame, removed: DataFrame | None = None
    ) -> None:
        """Delete ``removed`` (full rows or just keys), then upsert the rows in ``df``."""
        changes_df = self._as_changes(df.select(self._columns()), batch_id)
        if removed is not None:
            tombstones_df = self._as_changes(removed, batch_id, is_removal=True)
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._commit(batch_id, changes_df.sortWithinPartitions("_bucket"))

    def read(
        self,
        before: int | None = None,
        matching: DataFrame | None = None,
        lasting: Column | None = None,
    ) -> DataFrame:
        """Read the snapshot preceding batch ``before``, or the latest snapshot by default.

        Two filters are pushed down to the scan. ``matching`` holds lookup values for the first key
        column and, optionally, others. ``lasting`` is a predicate that, once true for a key, must
        hold for all its later versions, including tombstones.
        """
        batches = batch_folders.list_committed(self.spark, self.path, before)
        df = self._changes(batches)
        if lasting is not None:
            df = df.filter(lasting)
        if matching is not None and batches:
            buckets = matching.select(
                F.array_join(F.collect_set(self._bucket()), ",")
            ).first()[0]
            # An IN list covering much of the table skips nothing and is slow to plan and evaluate.
            if buckets.count(",") < _NUM_BUCKETS // 8:
                df = df.filter(f"_bucket IN ({buckets or 'NULL'})")
            df = df.join(matching.distinct(), matching.columns, "left_semi")
        if len(batches) > 1:
            df = self._newest(df)
        return df.filter("NOT _removed").select(self._columns())

    def _merged(self, folders: Sequence[BatchFolder], are_oldest: bool) -> DataFrame:
        latest_df = self._newest(self._in_bucket_order(self._changes(folders)))
        return latest_df.filter("NOT _removed") if are_oldest else latest_df

    def _bucket(self) -> Column:
        return F.pmod(F.hash(self.key[0]), F.lit(_NUM_BUCKETS))

    def _as_changes(
        self, df: DataFrame, batch_id: int, is_removal: bool = False
    ) -> DataFrame:
        return df.select(
            *[name for name in self._columns() if name in df.columns],
            F.lit(is_removal).alias("_removed"),
            F.expr(f"{batch_id}L AS _batch_id"),
            self._bucket().alias("_bucket"),
        )

    def _changes(self, batches: Sequence[BatchFolder]) -> DataFrame:
        return self._read(
            batches, "_removed boolean", "_batch_id bigint", "_bucket int"
        )

    def _in_bucket_order(self, changes_df: DataFrame) -> DataFrame:
        sort_columns = ["_bucket", *self.key]
        return changes_df.repartitionByRange(*sort_columns).sortWithinPartitions(
            *sort_columns
        )

    def _newest(self, changes_df: DataFrame) -> DataFrame:
        if self.only_inserts:
            return changes_df
        window = Window.partitionBy("_bucket", *self.key).orderBy(
            F.desc("_batch_id"), "_removed"
        )
        ranked_df = changes_df.withColumn("_age", F.row_number().over(window))
        return ranked_df.filter("_age = 1").drop("_age")
