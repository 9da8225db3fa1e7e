"""Player churn prediction.

The model is trained on a snapshot taken one horizon before the cutoff, so its labels are known by
the cutoff. No data from the cutoff onwards leaks into the scores.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gameflow import game
from gameflow.functions.clock import SECONDS_PER_DAY, timestamp_literal
from gameflow.models import classifier
from gameflow.sources.scratch import stage

# Activity counts use a one-horizon lookback window to stay consistent between training and scoring.
_FEATURES = (
    f"ln(1 + idle_seconds / {SECONDS_PER_DAY})",
    f"idle_seconds / {SECONDS_PER_DAY}",
    "ln(1 + recent_days)",
    "ln(1 + recent_purchases)",
    "ln(1 + recent_joins)",
)


def churn_scores(
    actions: DataFrame, cutoff: datetime, horizon: timedelta = timedelta(days=14)
) -> DataFrame:
    """Score each player seen before ``cutoff`` for the risk of no activity in the next ``horizon``.

    ``churned`` is the ground-truth label, for evaluation. The horizon is truncated to whole days.
    """
    seconds_from_cutoff = F.unix_seconds("msg_ts") - F.unix_seconds(
        timestamp_literal(cutoff)
    )
    daily_activity = stage(
        actions.withColumn("second", seconds_from_cutoff)
        .groupBy("username", F.expr(f"floor(second / {SECONDS_PER_DAY}) AS day"))
        .agg(
            F.expr("max(second) AS last_second"),
            F.expr(f"count_if(event_type = '{game.BUY}') AS purchases"),
            F.expr(f"count_if(event_type = '{game.JOIN}') AS joins"),
        )
    )
    training_data = _build_player_snapshot(daily_activity, -horizon.days, horizon.days)
    model = classifier.train(training_data, _FEATURES, "churned", classes=2)
    return model.with_probabilities(
        _build_player_snapshot(daily_activity, 0, horizon.days)
    ).selectExpr("username", "idle_seconds", "churned", "probabilities[1] AS score")


def _build_player_snapshot(
    daily_activity: DataFrame, as_of_day: int, horizon_days: int
) -> DataFrame:
    """Compute player features and labels at the start of ``as_of_day``, in days from the cutoff."""
    in_lookback = f"day >= {as_of_day - horizon_days} AND day < {as_of_day}"
    last_second = f"max(last_second) FILTER (WHERE day < {as_of_day})"
    return (
        daily_activity.groupBy("username")
        .agg(
            F.expr(f"{as_of_day * SECONDS_PER_DAY} - {last_second} AS idle_seconds"),
            F.expr(f"count_if({in_lookback}) AS recent_days"),
            F.expr(f"sum(IF({in_lookback}, purchases, 0)) AS recent_purchases"),
            F.expr(f"sum(IF({in_lookback}, joins, 0)) AS recent_joins"),
            F.expr(
                f"count_if(day >= {as_of_day} AND day < {as_of_day + horizon_days}) = 0 AS churned"
            ),
        )
        .filter("idle_seconds IS NOT NULL")
    )
