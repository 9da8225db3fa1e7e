"""Streaming jobs must produce the same tables regardless of batch boundaries or crashes."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from gameflow import schemas
from gameflow.operators.replay import replay_as_arrived, with_arrival_ts
from gameflow.operators.routing import route
from gameflow.plans import live, live_sql
from gameflow.sources import tables
from gameflow.sources.scratch import stage
from gameflow.sources.topic import FolderTopic, stream_folder
from gameflow.streaming import live_reports
from gameflow.streaming.live_game import LiveGame
from tests import samples
from tests.game_model import Game
from tests.samples import Request, at, record
from tests.support import (
    CATALOG,
    assert_same_rows,
    make_df,
    records,
    run_sql,
    collect_stage_metrics,
    collect_tuples,
    write_parquet_file,
    write_raw_tables,
)


def run_batches(job, base_dir, schema, batches, crash_in=None):
    """Run ``job`` once per batch. Batch ``crash_in`` fails before checkpointing and is retried."""
    original_apply = job.apply

    def apply_and_crash(batch_df, batch_id):
        original_apply(batch_df, batch_id)
        raise RuntimeError("crashed on purpose")

    def run(batch_function):
        job.apply = batch_function
        job.catch_up(
            stream_folder(job.spark, f"{base_dir}/inbox", schema),
            f"{base_dir}/checkpoint",
        )

    for batch_index, rows in enumerate(batches):
        write_parquet_file(f"{base_dir}/inbox/{batch_index}.parquet", rows, schema)
        if batch_index == crash_in:
            with pytest.raises(StreamingQueryException, match="on purpose"):
                run(apply_and_crash)
        run(original_apply)


def split_into_thirds(rows):
    size = len(rows) // 3
    return [rows[:size], rows[size : 2 * size], rows[2 * size :]]


def test_live_game_recovers_from_crash_and_deduplicates_batches(
    spark, tmp_path, small_slices
):
    requests = sorted(
        samples.generate_request_log(seed=7), key=lambda r: (r.request_ts, r.request_id)
    )
    first, second, third = split_into_thirds(requests)
    model = Game().play(requests)
    topic = FolderTopic(f"{tmp_path}/topic")
    game = LiveGame(
        spark, str(tmp_path), make_df(spark, CATALOG, schemas.ITEM_CATALOG), topic
    )

    batches = [first, first[-20:] + second, first[::7] + third]
    run_batches(game, tmp_path, schemas.API_REQUESTS, batches, crash_in=1)

    assert_same_rows(game.outcomes.read(), model.outcomes)
    model.assert_same_state(game.store.read())
    model.assert_same_events(topic.read(spark))


def test_batch_of_new_requests_is_not_staged_twice(spark, tmp_path):
    game = LiveGame(spark, str(tmp_path), make_df(spark, CATALOG, schemas.ITEM_CATALOG))
    requests = [Request(n, at(n), url="/") for n in range(500)]
    batch_df = stage(game.prepare(make_df(spark, requests, schemas.API_REQUESTS)))

    metrics = collect_stage_metrics(spark, lambda: game.apply(batch_df, 0))

    assert metrics["written_rows"] == game.outcomes.read().count() == 500


def test_arrival_order_replay_adds_only_one_materialization(spark):
    # These credentials are fake test data.
    requests = [
        Request(
            0, at(0), url="/signup?username=ann&password=pw", offered_session_id="1"
        )
    ]
    requests += [
        Request(n, at(n), url="/buy/sword", cookie="session_id=1")
        for n in range(1, 500)
    ]
    arrivals = make_df(
        spark, [(n, at(n + 1)) for n in range(500)], schemas.REQUEST_ARRIVALS
    )
    routed = route(make_df(spark, requests, schemas.API_REQUESTS))
    catalog = make_df(spark, CATALOG, schemas.ITEM_CATALOG)

    def run_replay():
        replay_as_arrived(with_arrival_ts(routed, arrivals), catalog)

    # Requests are written after routing, after resolving accounts and after flagging late arrivals.
    assert collect_stage_metrics(spark, run_replay)["written_rows"] // 500 == 3


def test_late_requests_are_flagged_across_batches(spark, mixed_dir):
    requests_df = tables.api_requests(spark, mixed_dir).drop("extra_headers")
    arrivals = collect_tuples(tables.request_arrivals(spark, mixed_dir))
    model = Game(as_arrived=True).play(
        [Request(**row) for row in records(requests_df)], arrivals
    )

    without_path_arg = [row[:3] + row[4:] for row in model.outcomes]
    assert "late" in {outcome for *_, outcome in model.outcomes}
    assert_same_rows(live.stream_late_requests(spark, mixed_dir), without_path_arg)


@pytest.mark.parametrize(
    ("job_class", "result", "statement"),
    [
        (
            live_reports.HourlyPurchases,
            lambda job: job.counts.read(),
            live_sql.STREAM_ITEM_WINDOWS,
        ),
        (
            live_reports.GuildRoster,
            lambda job: job.sizes(),
            live_sql.STREAM_GUILD_SIZES,
        ),
        (
            live_reports.PlaySessions,
            lambda job: job.sessions.read(),
            live_sql.STREAM_PLAY_SESSIONS,
        ),
        (
            live_reports.PurchasesAfterJoins,
            lambda job: job.joins.read(),
            live_sql.STREAM_JOIN_THEN_BUY,
        ),
        (
            live_reports.DeduplicatedEvents,
            lambda job: job.events.read().drop("msg_partition", "msg_offset"),
            f"SELECT * EXCLUDE (msg_partition, msg_offset) FROM ({live_sql.STREAM_DROP_RESENDS})",
        ),
    ],
    ids=[
        "hourly purchases",
        "roster",
        "play sessions",
        "joins then purchases",
        "unique events",
    ],
)
def test_report_handles_out_of_order_data_and_crash(
    spark, tmp_path, job_class, result, statement
):
    rng = random.Random(0)
    topic = samples.topic(seed=3)
    topic.sort(key=lambda row: row.msg_ts.timestamp() + rng.uniform(0, 86_400))
    job = job_class(spark, str(tmp_path))

    run_batches(
        job, tmp_path, schemas.TOPIC_RECORDS, split_into_thirds(topic), crash_in=1
    )

    expected = run_sql(
        statement, write_raw_tables(tmp_path / "raw", topic_records=topic)
    )
    assert_same_rows(result(job), expected)


@pytest.mark.parametrize(
    ("job_class", "total", "expected"),
    [
        (
            live_reports.HourlyPurchases,
            lambda job: job.counts.read().groupBy().sum("purchases"),
            18,
        ),
        (
            live_reports.DeduplicatedEvents,
            lambda job: job.events.read().groupBy().count(),
            12,
        ),
    ],
    ids=["hourly purchases", "unique events"],
)
def test_future_timestamp_does_not_drop_later_arrivals(
    spark, tmp_path, job_class, total, expected
):
    hours_by_batch = [[0, 30 * 24], [0, 1, 2, 3, 4, 5], [1, 2, 3, 4, 5, 6, 7, 8, 9, 10]]
    batches = [
        [
            record(1000 * batch_id + hour, hour * 3600, {"event_type": "buy_item"})
            for hour in hours
        ]
        for batch_id, hours in enumerate(hours_by_batch)
    ]
    job = job_class(spark, str(tmp_path))

    run_batches(job, tmp_path, schemas.TOPIC_RECORDS, batches)

    assert collect_tuples(total(job)) == [(expected,)]


def test_late_event_merges_two_sessions(spark, tmp_path):
    purchase = {"event_type": "buy_item", "username": "ann"}
    job = live_reports.PlaySessions(spark, str(tmp_path))
    first_batch = [record(1, 0, purchase), record(2, 14_400.5, purchase)]

    run_batches(
        job,
        tmp_path,
        schemas.TOPIC_RECORDS,
        [first_batch, [record(3, 7200.9, purchase)]],
    )

    assert collect_tuples(job.sessions.read()) == [("ann", at(0), at(14_400.5), 3, 0)]
