"""Helpers for building test tables and comparing results."""

import uuid
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gameflow import game, schemas

RAW_TABLES = {
    "api_requests": schemas.API_REQUESTS,
    "request_arrivals": schemas.REQUEST_ARRIVALS,
    "topic_records": schemas.TOPIC_RECORDS,
    "user_records": schemas.USER_RECORDS,
    "session_records": schemas.SESSION_RECORDS,
    "store_entries": schemas.STORE_ENTRIES,
    "access_log": schemas.ACCESS_LOG,
    "item_catalog": schemas.ITEM_CATALOG,
}
CATALOG = [(item,) for item in game.STOCKED_ITEMS]


def make_arrow_table(rows, schema):
    """Build an Arrow table from tuples and a Spark DDL ``schema``."""
    schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(spark, rows, schema):
    """Build a DataFrame from tuples."""
    return spark.createDataFrame(make_arrow_table(rows, schema))


def write_parquet_file(path, rows, schema):
    """Write tuples to a single Parquet file and return its path."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)
    return str(path)


def write_raw_tables(output_dir, base=None, **rows_by_table):
    """Write every raw table to ``output_dir``, appending ``rows_by_table`` to the data from ``base``.

    Without ``base``, the item catalog defaults to ``CATALOG`` and other tables default to empty.
    """
    Path(output_dir).mkdir(exist_ok=True)
    if not base:
        rows_by_table.setdefault("item_catalog", CATALOG)
    for name, schema in RAW_TABLES.items():
        table = make_arrow_table(rows_by_table.get(name, []), schema)
        if base:
            base_table = pq.read_table(f"{base}/{name}.parquet").cast(table.schema)
            table = pa.concat_tables([base_table, table])
        pq.write_table(table, f"{output_dir}/{name}.parquet")
    return str(output_dir)


def run_sql(query, data_dir):
    """Run ``query`` in DuckDB over the raw tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in RAW_TABLES:
            connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return connection.sql(query).to_arrow_table()


def collect_tuples(result):
    """Collect the rows of a DataFrame or Arrow table as tuples, with timestamps in UTC."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*[map(_to_utc, column.to_pylist()) for column in table.columns]))


def records(result):
    """Collect rows like ``collect_tuples``, but as dictionaries."""
    column_names = (
        result.column_names if isinstance(result, pa.Table) else result.columns
    )
    return [dict(zip(column_names, row)) for row in collect_tuples(result)]


def assert_same_rows(actual, expected):
    """Assert that both inputs contain the same rows, including duplicates, in any order.

    Each input may be a DataFrame, an Arrow table or a list of tuples.
    """
    actual_counts = _to_multiset(actual)
    expected_counts = _to_multiset(expected)
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not unexpected and not missing
    ), f"surplus: {unexpected[:5]}\nmissing: {missing[:5]}"


def get_physical_plan(df):
    """Return the physical plan as text. This is the final plan if ``df`` has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


def collect_stage_metrics(spark, action):
    """Run ``action`` and sum the shuffle write and output metrics across its stages."""
    sc, job_tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(job_tag)
    try:
        action()
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc = sc._jsc.sc()
    tracker = sc.statusTracker()
    totals = Counter()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    for stage_id in {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        # Spark evicts skipped stages from its status store first, so their info may be missing.
        if tracker.getStageInfo(stage_id):
            stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
            totals["shuffled_bytes"] += stage.shuffleWriteBytes()
            totals["shuffled_rows"] += stage.shuffleWriteRecords()
            totals["written_bytes"] += stage.outputBytes()
            totals["written_rows"] += stage.outputRecords()
    return totals


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session config values, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _to_utc(value):
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _normalize_for_comparison(value):
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_for_comparison, value))
    if isinstance(value, dict):
        return _normalize_for_comparison(sorted(value.items()))
    return round(value, 9) if isinstance(value, float) else value


def _to_multiset(rows):
    return Counter(
        map(
            _normalize_for_comparison,
            rows if isinstance(rows, list) else collect_tuples(rows),
        )
    )
