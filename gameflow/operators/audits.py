"""Data quality checks for the validity, completeness and ordering of topic events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType

from gameflow import game, schemas
from gameflow.functions.clock import MICROS_PER_SECOND
from gameflow.functions.text import matching_labels
from gameflow.operators import events
from gameflow.operators.event_tables import STORED_USER_INFO, TYPED_TABLES
from gameflow.operators.joins import with_membership_flag
from gameflow.operators.ordered import greatest, latest, aggregate_preceding_rows
from gameflow.operators.routing import with_session_id
from gameflow.schemas import EVENT_ORDER

# The game server's data contract: rule name -> (applicable event types, violation condition).
_FIELD_RULES = {
    "missing_username": (game.PLAY_ACTIONS, "username IS NULL"),
    "missing_session": (game.PLAY_ACTIONS, "session_id IS NULL"),
    "unknown_item": ([game.BUY], "NOT is_stocked"),
    "bad_quality": ([game.BUY], f"item_quality IS DISTINCT FROM '{game.ITEM_QUALITY}'"),
    "bad_inventory": ([game.BUY], "last_held IS NULL OR last_held != item_type"),
    "missing_guild": ([game.JOIN], "guild_name IS NULL OR guild_name = ''"),
    "missing_user_info": (game.ACCOUNT_ACTIONS, "user_info IS NULL"),
    "bad_return_code": (
        [game.SIGNUP],
        f"return_code IS DISTINCT FROM '{game.SIGNUP_ACCEPTED}'",
    ),
}


def find_field_rule_violations(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Validate events against the rules for their type and return one row per violation."""
    fields = ["username", "cookie", "item_type", "item_quality", "inventory"]
    fields += ["guild_name", "user_info", "return_code"]
    parsed = with_session_id(events.read_events(records, *fields))
    parsed = parsed.withColumn("last_held", F.expr("try_element_at(inventory, -1)"))
    violation_exprs = {
        rule: f"event_type IN ({', '.join(map(repr, event_types))}) AND ({condition})"
        for rule, (event_types, condition) in _FIELD_RULES.items()
    }
    return with_membership_flag(parsed, "is_stocked", "item_type", catalog).select(
        "msg_partition",
        "msg_offset",
        "event_type",
        F.explode(matching_labels(violation_exprs)).alias("rule"),
    )


def profile_fields(records: DataFrame) -> DataFrame:
    """Count events per event type and JSON key, and flag the keys stored in a typed table."""
    schema = schemas.select_fields(schemas.EVENT, ["event_type"])
    schema.add("user_info", MapType(StringType(), StringType()))
    # Nearly all events share a few key sets, so aggregate by key set before exploding the keys.
    key_set_counts = (
        events.filter_events(records, schema)
        .groupBy(
            "event.event_type",
            F.expr("json_object_keys(string(msg_value)) AS outer_keys"),
            F.expr("map_keys(event.user_info) AS inner_keys"),
        )
        .agg(F.expr("count(*) AS events"))
    )
    unpivot_expr = (
        "stack(2, 'event', outer_keys, 'user_info', inner_keys) AS (scope, keys)"
    )
    is_stored = F.expr(
        f"array(event_type, scope, field_name) IN ({', '.join(_stored_fields_sql())})"
    )
    return (
        key_set_counts.selectExpr("event_type", "events", unpivot_expr)
        .selectExpr("*", "explode(array_distinct(keys)) AS field_name")
        .groupBy("event_type", "scope", "field_name")
        .agg(F.expr("sum(events) AS events"))
        .withColumn("is_stored", is_stored)
    )


def audit_offsets(
    records: DataFrame, late_after_seconds: int = game.TRIGGER_SECONDS
) -> DataFrame:
    """Report missing offsets and late, out-of-order records for each partition."""
    offsets = records.selectExpr(
        "msg_partition", "msg_offset", "unix_micros(msg_ts) AS at"
    )
    allowed_lateness_micros = late_after_seconds * MICROS_PER_SECOND
    aggregates = {"previous_offset": greatest("msg_offset"), "newest": greatest("at")}
    return (
        aggregate_preceding_rows(
            offsets, "msg_partition", ["msg_offset"], aggregates, is_stored=True
        )
        .groupBy("msg_partition")
        .agg(
            F.expr("count(*) AS records"),
            F.expr("min(msg_offset) AS first_offset"),
            F.expr("max(msg_offset) AS last_offset"),
            F.expr(
                "max(msg_offset) - min(msg_offset) - count(*) + 1 AS missing_offsets"
            ),
            F.expr("count_if(msg_offset - previous_offset > 1) AS gaps"),
            F.expr(
                f"count_if(newest - at > {allowed_lateness_micros}) AS late_records"
            ),
            F.expr("max(greatest(newest - at, 0)) AS max_late_micros"),
        )
    )


def find_inventory_mismatches(records: DataFrame) -> DataFrame:
    """Find purchases whose inventory is not the player's previous inventory plus the new item.

    Inventories are compared by SHA-256 digest to avoid shuffling the arrays.
    """
    purchases = events.purchases(records, "inventory").filter("inventory IS NOT NULL")
    digest_sql = "unhex(sha2(to_json({}), 256))".format
    prefix_digest = digest_sql("slice(inventory, 1, size(inventory) - 1)")
    digests = purchases.selectExpr(
        "username",
        *EVENT_ORDER,
        "bigint(size(inventory)) AS reported_size",
        f"{digest_sql('inventory')} AS digest",
        f"IF(try_element_at(inventory, -1) = item_type, {prefix_digest}, NULL) AS extends",
    )
    aggregates = {"previous": latest(F.struct("reported_size", "digest"))}
    return (
        aggregate_preceding_rows(digests, "username", EVENT_ORDER, aggregates)
        .filter(
            f"extends IS DISTINCT FROM coalesce(previous.digest, {digest_sql('array()')})"
        )
        .selectExpr("*", "coalesce(previous.reported_size, 0) + 1 AS expected_size")
        .selectExpr(
            "msg_partition",
            "msg_offset",
            "username",
            """CASE WHEN digest = previous.digest THEN 'repeat'
                    WHEN reported_size > expected_size THEN 'gap'
                    ELSE 'rewritten' END AS kind""",
            "expected_size",
            "reported_size",
        )
    )


def _stored_fields_sql() -> list[str]:
    """Return a SQL ``array(event_type, scope, key)`` literal for each field in a typed table."""
    literals = []
    for table in TYPED_TABLES:
        keys = [("event", name) for name in table.fields]
        if "user_info" in table.fields:
            keys += [("user_info", name) for name in STORED_USER_INFO.names]
        literals += [
            f"array{(event_type, *key)}"
            for event_type in table.event_types
            for key in keys
        ]
    return literals
