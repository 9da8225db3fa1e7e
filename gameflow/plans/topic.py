"""Jobs that read, clean and audit the event topic."""

from pyspark.sql import DataFrame, SparkSession

from gameflow.operators import audits, events
from gameflow.operators.event_tables import QUARANTINE
from gameflow.plans.defaults import resolve_output_folder
from gameflow.sources.tables import item_catalog, save, topic_records


def dump_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every topic record as text, with the end offset of its partition."""
    return events.dump(topic_records(spark, data_dir))


def parse_topic_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all event types into one typed table, including fields that the event tables drop."""
    return events.read_typed_events(topic_records(spark, data_dir))


def unrouted_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine records not routed to any typed table and return them with the reason."""
    unrouted_df = QUARANTINE.select(topic_records(spark, data_dir))
    return save(
        unrouted_df, f"{resolve_output_folder(spark, output)}/{QUARANTINE.name}"
    ).drop("msg_value")


def redact_user_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write signup and login events with passwords hashed and the raw payload removed."""
    redacted_df = events.redact_account_events(topic_records(spark, data_dir))
    return save(
        redacted_df, f"{resolve_output_folder(spark, output)}/events_user_redacted"
    )


def validate_event_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate events against the game server's format for their type and return each violation."""
    return audits.find_field_rule_violations(
        topic_records(spark, data_dir), item_catalog(spark, data_dir)
    )


def event_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON keys observed per event type and flag those stored in the typed tables."""
    return audits.profile_fields(topic_records(spark, data_dir))


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing offsets and late records per partition."""
    return audits.audit_offsets(topic_records(spark, data_dir))


def inventory_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchases whose reported inventory indicates a lost event, duplicate or write race."""
    return audits.find_inventory_mismatches(topic_records(spark, data_dir))
