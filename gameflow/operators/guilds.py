"""Guild membership over time, derived from join events. A join replaces the player's guild."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gameflow.functions.clock import utc_date
from gameflow.operators.graphs import page_rank
from gameflow.operators.ordered import latest, aggregate_preceding_rows, total
from gameflow.schemas import EVENT_ORDER
from gameflow.sources.scratch import stage

_LAST_JOIN_AGG = f"max(struct({', '.join(EVENT_ORDER)}, guild_name)) AS last_join"


def get_current_guilds(join_events: DataFrame) -> DataFrame:
    """Return each player's latest join. As a single aggregation, this also supports streaming."""
    return (
        join_events.groupBy("username")
        .agg(F.expr(_LAST_JOIN_AGG))
        .selectExpr("username", "last_join.guild_name", "last_join.msg_ts AS joined_ts")
    )


def guild_sizes(memberships: DataFrame) -> DataFrame:
    """Return each guild's member count and latest join time from ``get_current_guilds`` output."""
    return memberships.groupBy("guild_name").agg(
        F.expr("count(*) AS members"), F.expr("max(joined_ts) AS newest_join_ts")
    )


def summarize_membership(join_events: DataFrame) -> DataFrame:
    """Return each player's current guild, join count and distinct guild count."""
    return (
        join_events.groupBy("username", "guild_name")
        .agg(F.expr(_LAST_JOIN_AGG), F.expr("count(*) AS joins"))
        .groupBy("username")
        .agg(
            F.expr("max(last_join).guild_name AS guild_name"),
            F.expr("max(last_join).msg_ts AS joined_ts"),
            F.expr("sum(joins) AS joins"),
            F.expr("count(*) AS guilds_tried"),
        )
    )


def build_membership_history(join_events: DataFrame) -> DataFrame:
    """Build each player's numbered membership periods (SCD Type 2); the last is open-ended.

    Each period is emitted from the row that ends it: the first join to another guild, or a sentinel
    row with a null timestamp that sorts after the player's last join.
    """
    join_events = stage(join_events)
    sentinel_rows = (
        join_events.select("username").distinct().withColumn("is_closing", F.lit(True))
    )
    join_rows = join_events.withColumn("is_closing", F.lit(False))
    events = join_rows.unionByName(sentinel_rows, allowMissingColumns=True)
    order_cols = ["is_closing", *EVENT_ORDER]
    aggregates = {"left_guild": latest("guild_name"), "joins_before": total(F.lit(1))}
    transitions = aggregate_preceding_rows(
        events, "username", order_cols, aggregates, is_stored=True
    ).filter("guild_name IS DISTINCT FROM left_guild")
    aggregates = {
        "began": latest(F.struct("msg_ts", "joins_before")),
        "period_no": total(F.lit(1)),
    }
    return (
        aggregate_preceding_rows(transitions, "username", order_cols, aggregates)
        .filter("began IS NOT NULL")
        .selectExpr(
            "username",
            "period_no",
            "left_guild AS guild_name",
            "began.msg_ts AS valid_from",
            "msg_ts AS valid_to",
            "joins_before - began.joins_before AS joins",
        )
    )


def daily_guild_sizes(join_events: DataFrame) -> DataFrame:
    """Return each guild's end-of-day size, gains and losses for every day with any join event.

    Only membership changes are counted per player. Guild sizes are then forward-filled over the
    report days rather than a calendar range, so a join with a bad timestamp adds only one day.
    """
    daily_memberships = stage(
        join_events.groupBy("username", utc_date("msg_ts").alias("day"))
        .agg(F.expr(_LAST_JOIN_AGG))
        .select("username", "day", "last_join.guild_name")
    )
    report_days = daily_memberships.agg(F.sort_array(F.collect_set("day"))).scalar()
    guild_window = "(PARTITION BY guild_name ORDER BY day)"
    changes = (
        daily_memberships.selectExpr(
            "*", "lag(guild_name) OVER (PARTITION BY username ORDER BY day) AS was"
        )
        .filter("guild_name IS DISTINCT FROM was")
        .selectExpr(
            "day", "stack(2, guild_name, 1, 0, was, 0, 1) AS (guild_name, gained, lost)"
        )
        .filter("guild_name IS NOT NULL")
        .groupBy("guild_name", "day")
        .agg(F.expr("sum(gained) AS gained"), F.expr("sum(lost) AS lost"))
        .withColumn("day_no", F.array_position(report_days, F.col("day")))
        .selectExpr(
            "*",
            f"sum(gained - lost) OVER {guild_window} AS members",
            f"lead(day_no) OVER {guild_window} - day_no AS days_to_change",
        )
    )
    days_to_fill = F.coalesce(
        F.expr("IF(members > 0, days_to_change, 1)"), F.size(report_days)
    )
    fill_ranges = changes.withColumn(
        "days", F.slice(report_days, F.col("day_no"), days_to_fill)
    )
    return fill_ranges.withColumn("event_date", F.explode("days")).selectExpr(
        "event_date",
        "guild_name",
        "members",
        "IF(event_date = day, gained, 0) AS gained",
        "IF(event_date = day, lost, 0) AS lost",
    )


def count_guild_switches(join_events: DataFrame, is_stored: bool = False) -> DataFrame:
    """Count switches and distinct players for each pair of source and destination guilds."""
    aggregates = {"from_guild": latest("guild_name")}
    return (
        aggregate_preceding_rows(
            join_events, "username", EVENT_ORDER, aggregates, is_stored
        )
        .filter("from_guild != guild_name")
        .groupBy("from_guild", F.expr("guild_name AS to_guild"))
        .agg(
            F.expr("count(*) AS switches"),
            F.expr("count(DISTINCT username) AS players"),
        )
    )


def compute_net_switch_flows(join_events: DataFrame) -> DataFrame:
    """Return ``count_guild_switches`` with the net flow: switches minus reverse switches."""
    guild_pair_window = (
        "(PARTITION BY least(from_guild, to_guild), greatest(from_guild, to_guild))"
    )
    net_switches = (
        f"2 * switches - sum(switches) OVER {guild_pair_window} AS net_switches"
    )
    return count_guild_switches(join_events).selectExpr("*", net_switches)


def compute_guild_pagerank(join_events: DataFrame) -> DataFrame:
    """Compute each guild's PageRank and number of source guilds in the guild switch graph."""
    join_events = stage(join_events)
    switches = count_guild_switches(join_events, is_stored=True)
    ranked = page_rank(
        join_events.selectExpr("guild_name AS node").distinct(),
        switches.selectExpr(
            "from_guild AS source", "to_guild AS target", "players AS weight"
        ),
    )
    return ranked.selectExpr(
        "node AS guild_name", "score", "in_degree AS source_guilds"
    )
