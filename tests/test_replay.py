"""Compare replay results with a sequential reference model. All credentials are fake."""

import re
import time
from datetime import UTC, datetime
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from gameflow import schemas
from gameflow.operators import outcome_reports, publishing
from gameflow.operators.expiry import DAY_WRAP_RULE, INTENDED_RULE, IdleTimeoutRule
from gameflow.operators.replay import (
    attribute_requests,
    replay,
    replay_as_arrived,
    with_arrival_ts,
)
from gameflow.operators.routing import route
from gameflow.operators.store import Store, typed_users
from tests import samples
from tests.game_model import Account, Game
from tests.samples import Request, at
from tests.support import (
    CATALOG,
    assert_same_rows,
    make_df,
    get_physical_plan,
    records,
    collect_tuples,
    write_parquet_file,
)

SIGNUP = "/signup?username=ann&password=pw"
LOGIN = "/login?username=ann&password=pw"


def make_replay_inputs(spark, requests):
    routed = route(make_df(spark, requests, schemas.API_REQUESTS))
    return routed, make_df(spark, CATALOG, schemas.ITEM_CATALOG)


def make_single_player_requests(*steps):
    return [
        Request(
            request_id,
            at(seconds),
            url=url,
            cookie="session_id=s",
            offered_session_id="s",
        )
        for request_id, (seconds, url, *_) in enumerate(steps)
    ]


@pytest.mark.parametrize("seed", [2, 3])
def test_outcomes_state_and_events_match_reference_model(spark, small_slices, seed):
    requests = samples.generate_request_log(seed)
    model = Game().play(requests)
    routed, catalog = make_replay_inputs(spark, requests)

    replayed = replay(routed, catalog)

    assert len({outcome for *_, outcome in model.outcomes}) == 11
    assert_same_rows(replayed.outcomes, model.outcomes)
    model.assert_same_state(replayed.end())
    model.assert_same_events(publishing.build_event_records(routed, replayed))


@pytest.mark.parametrize(
    "rules",
    [
        [IdleTimeoutRule(0)],
        [DAY_WRAP_RULE],
        [IdleTimeoutRule(60_000, forgets_days=True)],
        [
            IdleTimeoutRule(599),
            IdleTimeoutRule(1800, forgets_days=True),
            INTENDED_RULE,
            IdleTimeoutRule(100_000),
        ],
    ],
    ids=["no pause", "day wrap", "long day wrap", "several at once"],
)
def test_idle_timeout_rules_match_reference_model(spark, rules):
    requests = samples.generate_request_log(seed=4, size=4000)
    rules_by_name = {f"rule_{i}": rule for i, rule in enumerate(rules)}

    outcomes = records(
        attribute_requests(*make_replay_inputs(spark, requests)).compare(rules_by_name)
    )

    for name, rule in rules_by_name.items():
        model = Game(rule.limit_seconds, rule.forgets_days).play(requests)
        expected = {
            request_id: outcome
            for request_id, _, action, *_, outcome in model.outcomes
            if action not in ("default", "status", "none")
        }
        assert {row["request_id"]: row[name] for row in outcomes} == expected


def test_idle_timeout_counts_whole_seconds_since_last_success(spark):
    day = 86_400
    steps = [
        (0.0, SIGNUP, "ok", "ok"),
        (7200.9, "/buy/sword", "ok", "ok"),
        (14_000, "/buy/rope", "not_in_stock", "not_in_stock"),
        (14_401, "/buy/rope", "expired", "expired"),
        (14_401, "/join_guild/owls", "expired", "expired"),
        (14_402, "/buy/sword", "expired", "expired"),
        (14_402, LOGIN, "ok", "ok"),
        (14_402, "/buy/sword", "ok", "ok"),
        (14_401 + day, "/buy/sword", "expired", "expired"),
        (14_402 + day, "/buy/sword", "expired", "ok"),
    ]
    rules = {"intended": INTENDED_RULE, "wrapped": DAY_WRAP_RULE}

    outcomes = attribute_requests(
        *make_replay_inputs(spark, make_single_player_requests(*steps))
    ).compare(rules)

    assert collect_tuples(outcomes.orderBy("request_id").select(*rules)) == [
        step[2:] for step in steps
    ]


def test_replay_scales_to_60k_time_slots_for_one_account(spark):
    idle_gaps = [86_400 - 200 if i % 5000 == 4999 else 60 for i in range(60_000)]
    requests = make_single_player_requests(
        (0, SIGNUP), *[(ts, "/join_guild/a") for ts in accumulate(idle_gaps)]
    )
    model = Game(60, forgets_days=True).play(requests)
    start_time = time.monotonic()

    replayed = replay(
        *make_replay_inputs(spark, requests),
        rule=IdleTimeoutRule(60, forgets_days=True),
    )

    assert "expired" in {outcome for *_, outcome in model.outcomes}
    assert_same_rows(replayed.outcomes, model.outcomes)
    # Re-aggregating the full history for every time slot would take several minutes.
    assert time.monotonic() - start_time < 90


def test_rejects_negative_idle_timeout():
    with pytest.raises(ValueError, match="negative"):
        IdleTimeoutRule(-1)


def test_replay_resumes_from_dump_with_malformed_records(spark, small_slices):
    users, sessions = samples.generate_store_dump()
    initial_store = Store.from_dump(
        typed_users(make_df(spark, users[:6], schemas.USER_RECORDS)),
        make_df(spark, sessions, schemas.SESSION_RECORDS),
    )
    accounts = {
        "tester": Account("pw", at(171_000), ["relic", "sword"], "owls"),
        "ann": Account("pw", at(165_600), guild="7"),
        "Ann": Account("pw", at(165_599)),
        "ann ": Account("pw", datetime(2025, 4, 2, 0, 0, 1, tzinfo=UTC)),
        "": Account("pw"),
        "12345": Account(None),
    }
    requests = [
        r for r in samples.generate_request_log(seed=5) if r.request_ts >= at(172_800)
    ]
    requests += [
        Request(
            request_id, at(172_800), url="/buy/sword", cookie=f"session_id={session_id}"
        )
        for request_id, (session_id, _) in enumerate(sessions)
    ]
    model = Game(accounts=accounts, sessions=dict(sessions)).play(requests)
    routed, catalog = make_replay_inputs(spark, requests)

    replayed = replay(routed, catalog, initial_store)

    assert {"never_active", "invalid_username"} <= {
        outcome for *_, outcome in model.outcomes
    }
    assert_same_rows(replayed.outcomes, model.outcomes)
    model.assert_same_state(replayed.end())
    model.assert_same_events(publishing.build_event_records(routed, replayed))


def test_arrival_order_replay_marks_out_of_order_requests_as_late(spark, small_slices):
    requests = samples.generate_request_log(seed=6)
    model = Game(as_arrived=True).play(requests)

    replayed = replay_as_arrived(*make_replay_inputs(spark, requests))

    assert "late" in {outcome for *_, outcome in model.outcomes}
    assert_same_rows(replayed.outcomes, model.outcomes)
    model.assert_same_state(replayed.end())


def replay_in_arrival_order(spark, requests, deliveries):
    routed, catalog = make_replay_inputs(spark, requests)
    routed_with_arrival = with_arrival_ts(
        routed, make_df(spark, deliveries, schemas.REQUEST_ARRIVALS)
    )
    return replay_as_arrived(routed_with_arrival, catalog)


def test_requests_are_processed_in_first_delivery_order(spark, small_slices):
    requests = samples.generate_request_log(seed=8)
    deliveries = samples.generate_arrivals(requests)
    model = Game(as_arrived=True).play(requests, deliveries)

    replayed = replay_in_arrival_order(spark, requests, deliveries)

    assert set(model.outcomes) != set(Game(as_arrived=True).play(requests).outcomes)
    assert_same_rows(replayed.outcomes, model.outcomes)


def test_login_renews_session_only_for_later_arrivals_when_timestamps_tie(spark):
    buy = "/buy/sword"
    requests = make_single_player_requests(
        (0, SIGNUP), (9000, buy), (9000, LOGIN), (9000, buy), (8999, buy)
    )
    arrivals = map(at, [0, 9003, 9002, 9001, 9004])
    deliveries = [
        (request.request_id, arrival) for request, arrival in zip(requests, arrivals)
    ]

    outcomes = replay_in_arrival_order(spark, requests, deliveries).outcomes

    actual = [row.outcome for row in outcomes.orderBy("request_id").collect()]
    assert actual == ["ok", "ok", "ok", "expired", "late"]


def test_colliding_session_id_is_reassigned_on_each_signup(spark, small_slices):
    steps = []
    for i in range(60):
        steps += [(i, f"/signup?username=p{i}&password=pw"), (i, "/buy/sword")]
    requests = make_single_player_requests(*steps)
    requests += [requests[51]] * 100

    assert_same_rows(
        replay(*make_replay_inputs(spark, requests)).outcomes,
        Game().play(requests).outcomes,
    )


def test_large_inventories_are_not_truncated(spark):
    items = [("sword", "potion", "shield")[i * i % 3] for i in range(600)]
    requests = make_single_player_requests(
        (0, SIGNUP), *[(1, f"/buy/{item}") for item in items]
    )

    inventory = outcome_reports.running_inventory(
        replay(*make_replay_inputs(spark, requests)).bought_items()
    )

    expected = [(n, "ann", items[n - 1], ",".join(items[:n]), n) for n in range(1, 601)]
    assert_same_rows(inventory, expected)
    assert not re.search(
        r"keys=\[username#\d+\], functions=.*collect_list", get_physical_plan(inventory)
    )


def test_replay_and_publish_scan_request_log_once(spark, tmp_path):
    requests = make_single_player_requests((0, SIGNUP), (1, "/buy/sword"), (2, "/"))
    log_path = write_parquet_file(
        tmp_path / "log.parquet", requests, schemas.API_REQUESTS
    )
    catalog = make_df(spark, CATALOG, schemas.ITEM_CATALOG)
    rows_read = spark.sparkContext.accumulator(0)
    count_row_udf = F.udf(
        lambda: rows_read.add(1) or True, "boolean"
    ).asNondeterministic()
    routed = route(spark.read.parquet(log_path).filter(count_row_udf()))

    replayed = replay(routed, catalog, keep=publishing.SENT_COLUMNS)

    Game().play(requests).assert_same_events(
        publishing.build_event_records(replayed.requests, replayed)
    )
    assert rows_read.value == len(requests)


def test_headers_can_override_every_event_field(spark):
    request = Request(
        1, at(0), url="/", extra_headers=[("event_type", "a"), ("event_type", "b")]
    )
    routed, catalog = make_replay_inputs(spark, [request])

    event_records = publishing.build_event_records(routed, replay(routed, catalog))

    assert_same_rows(event_records.select("msg_value"), [(b'{"event_type":"b"}',)])


def test_final_store_plans_avoid_collect_list(spark):
    store = replay(
        *make_replay_inputs(
            spark, make_single_player_requests((0, SIGNUP), (1, "/buy/sword"))
        )
    ).end()
    for table in (store.users, store.sessions, store.items):
        assert "collect_list" not in get_physical_plan(table)
