"""End-to-end tests for the CLI commands, from argument parsing to output tables."""

from bisect import bisect
from itertools import groupby

import pytest

from gameflow import schemas
from gameflow.cli import main
from gameflow.plans import ingest_sql, live_sql, topic_sql
from gameflow.plans.registry import JOBS
from gameflow.sources.topic import FolderTopic
from gameflow.streaming.live_game import LiveStore
from tests import samples
from tests.game_model import Game
from tests.support import assert_same_rows, run_sql, write_parquet_file


def run(command, *extra_args):
    main([*command.split(), *extra_args])


def test_lists_all_jobs_with_descriptions(capsys):
    run("jobs")
    listed_jobs = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert listed_jobs.keys() == JOBS.keys()


def test_status_report_uses_as_of_timestamp(spark, mixed_dir, tmp_path):
    run(
        f"run status_report {mixed_dir} --as-of 2025-03-31T00:00:01 --save {tmp_path}/report"
    )
    sessions_df = spark.read.parquet(f"{tmp_path}/report").filter(
        "entry_key IN ('s0', 's1')"
    )
    assert_same_rows(
        sessions_df.select("entry_key", "status"),
        [("s0", "active"), ("s1", "inactive")],
    )


def test_rejects_unsupported_job_option():
    with pytest.raises(SystemExit, match="item_counts takes no --as-of"):
        run("run item_counts anywhere --as-of 2025-01-01")


def test_ingests_queries_and_compacts_topic(spark, mixed_dir, tmp_path, capsys):
    topic_path = f"{mixed_dir}/topic_records.parquet"
    tables_dir = f"{tmp_path}/tables"
    sword_count_query = "SELECT count(*) FROM events_buy WHERE item_type = 'sword'"

    run(
        f"ingest {topic_path} {tables_dir} --checkpoint {tmp_path}/c --table events_buy --until-caught-up"
    )
    run(f"sql --save {tmp_path}/swords {tables_dir}", sword_count_query)
    for _ in range(2):
        run(f"compact {tables_dir} events_buy {tmp_path}/by_day")

    expected = run_sql(ingest_sql.SWORD_PURCHASE_COUNT, mixed_dir)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/swords"), expected)
    partition_count = len(list(tmp_path.glob("by_day/event_date=*")))
    assert capsys.readouterr().out.splitlines() == [
        f"days rewritten: {partition_count}",
        "days rewritten: 0",
    ]


def test_widens_tables_and_erases_restored_player(spark, tmp_path):
    # The accounts and their password are synthetic.
    login = {"event_type": "login", "user_info": {"password": "pw", "guild": "owls"}}
    events = [{"event_type": "join_guild", "username": "ann", "Cookie": "session_id=1"}]
    events += [login | {"Cookie": f"session_id={session_id}"} for session_id in (1, 2)]
    records = [
        samples.record(offset, offset, event) for offset, event in enumerate(events)
    ]
    topic_path = write_parquet_file(
        tmp_path / "topic.parquet", records, schemas.TOPIC_RECORDS
    )
    users_path, sessions_path = [
        f"{tmp_path}/store/{name}_records.parquet" for name in ("user", "session")
    ]

    run(f"restore {topic_path} {tmp_path}/store")
    stream_options = f"--checkpoint {tmp_path}/c --table events_user --until-caught-up"
    run(f"ingest {topic_path} {tmp_path}/a {stream_options}")
    run(f"widen {tmp_path}/a {tmp_path}/b")
    run(
        f"erase {tmp_path}/b {tmp_path}/d --players {users_path} --sessions {sessions_path}"
    )
    query = "SELECT cookie, user_info.guild FROM events_user"
    run(f"sql --save {tmp_path}/left {tmp_path}/d", query)

    expected_user_json = (
        '{"password":"pw","session_datetime":"2025-03-29 00:00:01","inventory":[]}'
    )
    assert_same_rows(spark.read.parquet(users_path), [("ann", expected_user_json)])
    unattributed_df = spark.read.parquet(f"{tmp_path}/store/unclaimed_logins")
    assert_same_rows(unattributed_df, [(samples.at(2), 0, 2, "2")])
    assert_same_rows(spark.read.parquet(f"{tmp_path}/left"), [("session_id=2", "owls")])


def test_split_dump_preserves_values(spark, tmp_path):
    entries = samples.store_entries()
    run(
        f"split-dump {write_parquet_file(tmp_path / 'raw', entries, schemas.STORE_ENTRIES)} {tmp_path}"
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/user_records.parquet"), entries[:5]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/session_records.parquet"), entries[5:]
    )


def test_dumps_and_backfills_topic(spark, mixed_dir, tmp_path, capsys):
    run(f"dump {mixed_dir}/topic_records.parquet --save {tmp_path}/dump")
    run(f"backfill {mixed_dir}/topic_records.parquet {tmp_path}/events --show 1")

    expected = run_sql(topic_sql.DUMP_TOPIC, mixed_dir)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/dump"), expected)
    assert "rows_added" in capsys.readouterr().out


def test_replays_log_incrementally_then_resumes_as_stream(
    spark, tmp_path, stored_tables
):
    requests = sorted(
        samples.generate_request_log(seed=8), key=lambda request: request.request_ts
    )
    model = Game(3600, forgets_days=True).play(requests)
    split_timestamps = [requests[300].request_ts, requests[600].request_ts]
    for batch_index, batch in groupby(
        requests, lambda request: bisect(split_timestamps, request.request_ts)
    ):
        write_parquet_file(
            f"{tmp_path}/log{batch_index}/requests.parquet", batch, schemas.API_REQUESTS
        )
    common_options = f"--idle-limit 3600 --forget-days --publish-to {tmp_path}/topic"
    stream_options = (
        f"--resume-from {tmp_path}/second --checkpoint {tmp_path}/c --until-caught-up"
    )

    run(f"replay {tmp_path}/log0 {tmp_path}/first {common_options}")
    run(
        f"replay {tmp_path}/log1 {tmp_path}/second {common_options} --resume-from {tmp_path}/first"
    )
    for _ in range(2):
        run(
            f"validate {tmp_path}/log2 {tmp_path}/live {common_options} {stream_options}"
        )

    outcome_paths = ["first/outcomes", "second/outcomes", "live/outcomes/batch-*"]
    outcomes_df = spark.read.parquet(*[f"{tmp_path}/{path}" for path in outcome_paths])
    assert_same_rows(outcomes_df, model.outcomes)
    model.assert_same_state(LiveStore(spark, f"{tmp_path}/live").read())
    model.assert_same_events(FolderTopic(f"{tmp_path}/topic").read(spark))
    assert stored_tables() == []


def test_validates_requests_as_stream(spark, tmp_path):
    requests = samples.generate_request_log(seed=9)
    write_parquet_file(f"{tmp_path}/inbox/0.parquet", requests, schemas.API_REQUESTS)

    run(
        f"validate {tmp_path}/inbox {tmp_path}/game --checkpoint {tmp_path}/c --until-caught-up"
    )

    outcomes_df = spark.read.parquet(f"{tmp_path}/game/outcomes/batch-*")
    assert_same_rows(outcomes_df, Game().play(requests).outcomes)


@pytest.mark.parametrize("is_live", [False, True], ids=["replayed", "live"])
def test_reports_status_of_new_game(spark, tmp_path, is_live):
    # The account and its password are synthetic.
    urls = [
        "/signup?username=ann&password=pw",
        "/buy/sword",
        "/join_guild/owls",
        "/buy/potion",
    ]
    requests = [
        samples.Request(
            i, samples.at(i), url=url, cookie="session_id=s", offered_session_id="s"
        )
        for i, url in enumerate(urls)
    ]
    write_parquet_file(f"{tmp_path}/log/0.parquet", requests, schemas.API_REQUESTS)
    command = (
        f"validate --checkpoint {tmp_path}/c --until-caught-up" if is_live else "replay"
    )
    status_command = (
        f"status {tmp_path}/game --as-of 2025-03-30T01:00:00 --save {tmp_path}/report"
    )

    run(f"{command} {tmp_path}/log {tmp_path}/game")
    run(f"{status_command} --live" if is_live else status_command)

    user_fields = ("ann", samples.at(3), "sword,potion", "owls")
    expected = [
        ("user", "ann", *user_fields, None, None),
        ("session", "s", *user_fields, "inactive", "active"),
    ]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/report"), expected)


def test_attributes_logins_only_when_sessions_are_provided(spark, mixed_dir, tmp_path):
    follow_command = (
        f"follow attributed-logins {mixed_dir}/topic_records.parquet {tmp_path}"
    )
    follow_command += f" --checkpoint {tmp_path}/c --until-caught-up"
    with pytest.raises(SystemExit, match="needs --sessions"):
        run(follow_command)

    run(f"{follow_command} --sessions {mixed_dir}/session_records.parquet")

    expected = run_sql(live_sql.STREAM_ATTRIBUTE_LOGINS, mixed_dir)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/logins/batch-*"), expected)
