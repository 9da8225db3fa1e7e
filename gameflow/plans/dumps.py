"""Jobs that process a game store dump, alone or combined with the requests and the topic."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gameflow.functions.clock import timestamp_literal
from gameflow.operators import store, store_recovery, user_table
from gameflow.operators.routing import route
from gameflow.plans.defaults import DUMP_TIME, resolve_output_folder
from gameflow.sources import scratch, tables


def load_user_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the dump's JSON user records as a typed table without passwords."""
    users = store.with_inventory_text(
        _load_users(spark, data_dir).drop("password_digest")
    )
    return tables.save(users, f"{resolve_output_folder(spark, output)}/typed_users")


def status_report(
    spark: SparkSession, data_dir: str, as_of: datetime = DUMP_TIME
) -> DataFrame:
    """List all registered users, and mark each session as active or inactive at ``as_of``."""
    sessions = tables.session_records(spark, data_dir)
    return store.status_report(_load_users(spark, data_dir), sessions, as_of)


def validate_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each purchase and guild join independently against the dump."""
    routed = route(tables.api_requests(spark, data_dir))
    dump = store.Store.from_dump(
        _load_users(spark, data_dir), tables.session_records(spark, data_dir)
    )
    return store.validate_against_store(
        dump, routed, tables.item_catalog(spark, data_dir)
    )


def store_integrity_audit(
    spark: SparkSession, data_dir: str, as_of: datetime = DUMP_TIME
) -> DataFrame:
    """Find referential integrity violations and invalid records in the dump taken at ``as_of``."""
    sessions = tables.session_records(spark, data_dir)
    return store.find_integrity_violations(
        _load_users(spark, data_dir), sessions, as_of
    )


def reconcile_store_with_topic(
    spark: SparkSession, data_dir: str, as_of: datetime = DUMP_TIME
) -> DataFrame:
    """Reconcile each user's dumped inventory and guild with the topic events before ``as_of``."""
    prior_records = tables.topic_records(spark, data_dir).filter(
        F.col("msg_ts") < timestamp_literal(as_of)
    )
    return user_table.reconcile(_load_users(spark, data_dir), prior_records)


def upsert_user_records(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = DUMP_TIME,
) -> DataFrame:
    """Seed a user table from the dump, then merge purchases and guild joins from ``as_of`` on."""
    table = user_table.open_user_table(
        spark, f"{resolve_output_folder(spark, output)}/merged_users"
    )
    user_table.initialize(table, _load_users(spark, data_dir))
    new_records = tables.topic_records(spark, data_dir).filter(
        F.col("msg_ts") >= timestamp_literal(as_of)
    )
    user_table.merge_events(table, new_records)
    return store.with_inventory_text(table.read()).select(
        "username", "last_active", "guild", "inventory", "inventory_size", "row_source"
    )


def split_store_dump(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split a raw dump into user and session tables, correctly handling all-digit usernames."""
    dump = store_recovery.split_entries(tables.store_entries(spark, data_dir))
    return store_recovery.describe_split(
        dump.save(resolve_output_folder(spark, output))
    )


def restore_store_from_topic(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild a lost store's users, sessions and recoverable passwords from the topic alone."""
    output = resolve_output_folder(spark, output)
    with scratch.scope(spark):
        dump, unmatched_logins = store_recovery.restore(
            tables.topic_records(spark, data_dir)
        )
        tables.save(unmatched_logins, f"{output}/unclaimed_logins")
        return store_recovery.describe_restored(dump.save(output))


def _load_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return store.typed_users(tables.user_records(spark, data_dir))
