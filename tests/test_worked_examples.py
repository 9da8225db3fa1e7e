"""Test job boundary cases on small inputs with hand-calculated expected results.

All names, passwords, addresses and malformed records are synthetic test data.
"""

from datetime import date

import pytest

from gameflow.plans.registry import JOBS
from tests.samples import Request, at, record
from tests.support import assert_same_rows, write_raw_tables

SECONDS_PER_DAY = 86_400
SATURDAY = date(2025, 3, 29)
SUNDAY = date(2025, 3, 30)


@pytest.fixture
def run(spark, tmp_path):
    return lambda job_name, **tables: JOBS[job_name](
        spark, write_raw_tables(tmp_path, **tables)
    )


def signup(seconds, username, session_id=None):
    url = f"/signup?username={username}&password=pw"
    return Request(0, at(seconds), url=url, offered_session_id=session_id or username)


def login(seconds, username, password="pw", address=None):
    return Request(
        0, at(seconds), address, f"/login?username={username}&password={password}"
    )


def play(seconds, session_id, url="/buy/sword", **kwargs):
    return Request(0, at(seconds), url=url, cookie=f"session_id={session_id}", **kwargs)


def join(seconds, session_id):
    return play(seconds, session_id, "/join_guild/owls")


def assign_request_ids(*requests):
    return [request._replace(request_id=i) for i, request in enumerate(requests)]


def topic(*payloads):
    return [record(offset, offset, payload) for offset, payload in enumerate(payloads)]


def log(*entries):
    return [
        (
            i,
            server,
            f'{address} - - [{day}/Mar/2025 {time_of_day}] "GET {url} HTTP/1.1" {status} -',
        )
        for i, (server, address, day, time_of_day, url, status) in enumerate(entries)
    ]


def test_failed_login_burst_allows_gaps_of_exactly_five_minutes(run):
    def make_failed_logins(address, *timestamps):
        return [login(seconds, "ann", "guess", address) for seconds in timestamps]

    requests = assign_request_ids(
        signup(-1, "ann"),
        *make_failed_logins("a", 0, 300, 600, 900),
        *[login(1200, "nobody", address="a"), login(1500, "ann", address="a")],
        *make_failed_logins("b", 0, 1, 2, 3, 303.000001),
        *[
            *make_failed_logins("c", 0, 0, 0, 0, 0),
            login(300.000001, "ann", address="c"),
        ],
        *make_failed_logins(None, 0, 1, 2, 3, 4),
    )
    actual = run("failed_login_bursts", api_requests=requests + requests[7:9])
    assert_same_rows(
        actual, [("a", at(0), at(1200), 5, 2, True), ("c", at(0), at(0), 5, 1, False)]
    )


def test_signup_funnel_enforces_step_order_and_uses_lower_median(run):
    requests = assign_request_ids(
        *[signup(0.9, username) for username in "abcde"],
        *[play(1.1, "a"), join(2, "a"), login(3, "a")],
        *[play(20, "b"), login(21, "b"), join(22, "b")],
        *[join(5, "c"), play(30, "c"), login(31, "c")],
        *[play(40, "d"), play(1, "e", "/buy/rope"), signup(SECONDS_PER_DAY, "f")],
    )
    expected = [(SATURDAY, 5, 4, 2, 1, 20), (SUNDAY, 1, 0, 0, 0, None)]
    assert_same_rows(run("signup_funnel", api_requests=requests), expected)


def test_retention_weeks_start_at_midnight_on_monday(run):
    monday = 2 * SECONDS_PER_DAY
    requests = assign_request_ids(
        *[signup(0, "a"), signup(monday - 0.000001, "b"), signup(monday, "c")],
        *[play(monday, "a"), play(monday, "b"), login(monday, "a", "guess")],
        *[
            login(monday + 14 * SECONDS_PER_DAY, "a"),
            login(monday + 15 * SECONDS_PER_DAY, "a"),
        ],
    )
    first_week = date(2025, 3, 24)
    second_week = date(2025, 3, 31)
    expected = [
        (first_week, 0, 2, 2, 1),
        (first_week, 1, 2, 1, 0.5),
        (first_week, 3, 2, 1, 0.5),
    ]
    expected.append((second_week, 0, 1, 1, 1))
    assert_same_rows(run("retention_cohorts", api_requests=requests), expected)


def test_only_successful_login_recovers_expired_session(run):
    requests = assign_request_ids(
        *[
            signup(0, "a"),
            play(7200, "a"),
            play(14_401, "a"),
            login(14_402, "a", "guess"),
        ],
        *[join(14_403, "a"), play(14_404, "a", "/buy/rope"), login(14_404, "a")],
        *[play(14_404, "a"), join(30_000, "a")],
    )
    expected = [
        (2, "a", at(14_401), 2, 1, at(14_404)),
        (8, "a", at(30_000), 0, 1, None),
    ]
    assert_same_rows(run("expired_session_recovery", api_requests=requests), expected)


def test_colliding_session_id_resolves_to_owner_as_of_each_request(run):
    requests = assign_request_ids(
        *[play(0, "s"), signup(0, "a", "s"), play(5, "s"), signup(5, "b", "s")],
        *[signup(5, "a", "s"), join(5, "s"), play(6, "")],
    )
    expected = [
        (0, "s", None, None, None),
        (2, "s", "a", at(0), None),
        (5, "s", "b", at(5), "a"),
    ]
    expected.append((6, None, None, None, None))
    assert_same_rows(run("resolve_sessions", api_requests=requests), expected)


def test_duplicate_headers_keep_last_value(run):
    headers = [
        ("item_type", "x"),
        ("Host", ""),
        ("item_type", "y"),
        ("item_type", None),
    ]
    headers.append(("host", "z"))
    requests = assign_request_ids(
        play(0, "s", host="h", extra_headers=headers),
        Request(0, at(0), url="/"),
        Request(0, at(0), url="/status"),
    )
    fields = "Cookie=session_id=s Host= event_type=buy_item host=z item_quality=common item_type=y"
    expected = [(0, fields.replace(" ", "\n"), 6, 1), (1, "event_type=default", 1, 0)]
    assert_same_rows(run("merge_request_headers", api_requests=requests), expected)


def test_only_changed_fields_of_published_events_are_flagged_as_spoofed(run):
    headers = [("username", "b"), ("item_type", "sword"), ("guild_name", "spies")]
    requests = assign_request_ids(
        signup(0, "a"),
        *[play(1, session_id, extra_headers=headers) for session_id in "ax"],
    )
    expected = [
        (1, at(1), "a", "username", "a", "b"),
        (1, at(1), "a", "guild_name", None, "spies"),
    ]
    assert_same_rows(run("spoofed_event_fields", api_requests=requests), expected)


def test_event_validation_reports_every_rule_violation(run):
    valid_event = {"event_type": "buy_item", "username": "", "Cookie": "session_id=s"}
    valid_event |= {
        "item_type": "sword",
        "item_quality": "common",
        "inventory": ["sword", None],
    }
    events = topic(
        *[
            valid_event,
            valid_event | {"inventory": ["sword", "potion"]},
            valid_event | {"item_type": None},
        ],
        valid_event
        | {"item_quality": "Common", "inventory": [], "Cookie": "session_id="},
        {"event_type": "join_guild", "guild_name": "", "Cookie": "session_id=s"},
        {"event_type": "signup", "user_info": [], "return_code": "1"},
        *[
            {"event_type": "signup", "user_info": {}, "return_code": 0},
            {"event_type": "default"},
        ],
    )
    violations = {
        (1, "buy_item"): "bad_inventory",
        (2, "buy_item"): "unknown_item",
        (3, "buy_item"): "bad_quality bad_inventory missing_session",
        (4, "join_guild"): "missing_username missing_guild",
        (5, "signup"): "missing_user_info bad_return_code",
    }
    expected = [
        (0, *event, rule)
        for event, rules in violations.items()
        for rule in rules.split()
    ]
    assert_same_rows(run("validate_event_fields", topic_records=events), expected)


def test_field_profile_counts_key_once_per_event_even_if_null(run):
    events = topic(
        b'{"event_type": "login", "a": 1, "a": null, "user_info": {"guild": {"deep": 1}}}',
        {"event_type": "login", "user_info": {"password": None}},
        *[{"Host": "h"}, b'{"cut": '],
    )
    expected = [
        *[
            ("login", "event", "event_type", 2, True),
            ("login", "event", "user_info", 2, True),
        ],
        *[
            ("login", "user_info", "guild", 1, False),
            ("login", "user_info", "password", 1, True),
        ],
        *[("login", "event", "a", 1, False), (None, "event", "Host", 1, False)],
    ]
    assert_same_rows(run("event_field_profile", topic_records=events), expected)


def test_record_is_late_only_when_delay_exceeds_ten_seconds(run):
    seconds_by_offset = {3: 100, 4: 90, 7: 89.999999, 8: 200, 10: 150}
    records = [
        record(offset, seconds, None) for offset, seconds in seconds_by_offset.items()
    ]
    actual = run(
        "topic_offset_audit", topic_records=[*records, record(5, 0, b"{}", partition=1)]
    )
    assert_same_rows(
        actual, [(0, 5, 3, 10, 3, 2, 2, 50_000_000), (1, 1, 5, 5, 0, 0, 0, 0)]
    )


def test_item_holdings_use_latest_inventory_even_if_smaller(run):
    inventories = [
        ("b", ["x"] * 5),
        ("b", ["x", None, "x"]),
        ("b", None),
        ("B", ["y", "x", "x"]),
    ]
    inventories += [(None, ["z"]), ("c", ["z"]), ("c", [])]
    events = topic(
        *[
            {"event_type": "buy_item", "username": user, "inventory": items}
            for user, items in inventories
        ]
    )
    expected = [("x", 2, 4, 2, "B"), ("y", 1, 1, 1, "B")]
    assert_same_rows(run("item_holdings", topic_records=events), expected)


LOG_LINES = log(
    *[
        ("one", "a", 29, "10:00:05", "/buy/x", 399),
        ("one", "a", 29, "10:00:05", "/buy/x", 400),
    ],
    *[
        ("one", "b", 29, "10:59:59", "/buy/y", 499),
        ("one", "b", 29, "10:59:59", "/?a=b", 500),
    ],
    *[
        ("one", "b", 29, "11:00:00", "/", 599),
        ("two", "c", 29, "10:59:59", "/buy/z", 600),
    ],
    *[
        ("two", "c", 30, "00:00:00", "/nowhere", 404),
        ("two", "c", 32, "00:00:00", "/", 200),
    ],
)


def test_server_peak_throughput_breaks_ties_by_earliest_second(run):
    expected = [
        ("one", at(36_000), 4, 2, 2, 1, 2, at(36_005)),
        ("one", at(39_600), 1, 1, 0, 1, 1, at(39_600)),
        ("two", at(36_000), 1, 1, 0, 0, 1, at(39_599)),
        ("two", at(SECONDS_PER_DAY), 1, 1, 1, 0, 1, at(SECONDS_PER_DAY)),
    ]
    assert_same_rows(run("access_log_throughput", access_log=LOG_LINES), expected)


def test_endpoint_throughput_is_aggregated_across_servers(run):
    expected = [
        (SATURDAY, "buy_item", 4, 3, 2, 0, 2, at(36_005)),
        (SATURDAY, "default", 2, 1, 0, 2, 1, at(39_599)),
        (SUNDAY, "none", 1, 1, 1, 0, 1, at(SECONDS_PER_DAY)),
    ]
    assert_same_rows(run("endpoint_throughput", access_log=LOG_LINES), expected)


def test_reset_is_required_only_when_current_password_is_logged(run):
    queries = [
        "a&password=p%77",
        "a&password=pw",
        "a&password=old",
        "b&password=old",
        "c",
    ]
    queries.append("unknown&password=pw")
    lines = log(
        *[
            ("one", "a", 29, "10:00:00", f"/login?username={query}", 200)
            for query in queries
        ]
    )
    users = [(username, '{"password": "pw"}') for username in "abc"]
    actual = run("exposed_passwords", access_log=lines, user_records=users)
    assert_same_rows(actual, [("a", 3, 2, True), ("b", 1, 1, False)])
