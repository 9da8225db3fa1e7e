"""Register Parquet folders in the Spark catalog so they can be queried by name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gameflow.sources import files

FILES_SUFFIX = "_files"


def to_sql_name(column: str) -> str:
    """Normalize a column name for unquoted use in SQL, e.g. ``User-Agent`` to ``user_agent``."""
    return column.lower().replace("-", "_")


def register(spark: SparkSession, name: str, path: str, schema: StructType) -> None:
    """Register the Parquet folder ``path`` as ``name``, replacing any existing definition.

    Parquet columns are resolved by name, so a table that declared ``user_agent`` would not find the
    stored ``User-Agent``. The external table ``<name>_files`` therefore uses the stored names, and
    ``name`` is a view that aliases them. Query through ``sql`` to include rows appended later.
    """
    external_table = name + FILES_SUFFIX
    _drop_table_or_view(spark, name)
    _drop_table_or_view(spark, external_table)
    location = files.qualify_path(spark, path)
    spark.catalog.createTable(
        external_table, location, "parquet", schema, recursiveFileLookup="true"
    )
    select_list = ", ".join(
        f"`{column}` AS `{to_sql_name(column)}`" for column in schema.names
    )
    spark.sql(f"CREATE VIEW `{name}` AS SELECT {select_list} FROM `{external_table}`")


def list_registered_tables(spark: SparkSession) -> list[str]:
    """List the names defined by ``register`` in the current database."""
    table_names = {table.tableName for table in spark.sql("SHOW TABLES").collect()}
    return sorted(name for name in table_names if name + FILES_SUFFIX in table_names)


def sql(
    spark: SparkSession, statement: str, arguments: dict | None = None
) -> DataFrame:
    """Refresh the registered tables to pick up all committed batches, then run ``statement``.

    Spark caches a table's file listing on first use, unless the session was started with
    ``DEFAULT_SETTINGS``. Refreshing makes this work in any session. The returned DataFrame is a
    snapshot of the files listed at call time.
    """
    for name in list_registered_tables(spark):
        spark.catalog.refreshTable(name + FILES_SUFFIX)
    return spark.sql(statement, arguments)


def describe_table(spark: SparkSession, name: str) -> DataFrame:
    """Return the name, data type and non-null count of each column in a table."""
    column_stats = [
        f"struct('{name}', '{column}', '{data_type}', count(`{column}`))"
        for column, data_type, _ in spark.sql(f"DESCRIBE TABLE `{name}`").collect()
    ]
    stats_df = spark.table(name).selectExpr(
        f"array({', '.join(column_stats)}) AS described"
    )
    return stats_df.selectExpr(
        "inline(described) AS (table_name, column_name, data_type, filled_rows)"
    )


def _drop_table_or_view(spark: SparkSession, name: str) -> None:
    spark.catalog.dropTempView(name)
    if not spark.catalog.tableExists(name):
        return
    table_type = spark.catalog.getTable(name).tableType
    if table_type == "MANAGED":
        raise ValueError(
            f"{name} is a managed table, and dropping it would delete its files"
        )
    spark.sql(f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} `{name}`")
