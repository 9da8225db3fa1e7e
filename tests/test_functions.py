"""Tests for URL, cookie, JSON and timestamp parsing. All malformed inputs are synthetic."""

import random
from datetime import UTC, date, datetime

from pyspark.sql import functions as F

from gameflow import schemas
from gameflow.functions import clock
from gameflow.functions.http import host_domain
from gameflow.functions.strict_json import with_json_object
from gameflow.operators.routing import route
from tests import samples
from tests.game_model import ParsedRequest, parse_request
from tests.samples import Request, at
from tests.support import assert_same_rows, make_df, collect_tuples


def evaluate_expression(spark, expression, values, data_type="string"):
    df = make_df(spark, [(value,) for value in values], f"value {data_type}")
    return dict(collect_tuples(df.select("value", expression(F.col("value")))))


def parse_event_texts(spark, texts):
    schema = schemas.select_fields(
        schemas.EVENT, ["username", "inventory", "user_info"]
    )
    df = make_df(spark, [(text,) for text in texts], "text string")
    df = with_json_object(df, "event", F.col("text"), schema)
    return dict(collect_tuples(df.select("text", F.to_json("event"))))


def test_request_parsing_matches_standard_library(spark):
    rng = random.Random(0)
    tokens = [
        *"/?&=+%é a",
        "%2",
        "%2F",
        "%3F",
        "%26",
        "%20",
        "%25",
        "username",
        "password",
    ]
    tokens += [
        "%C3",
        "%A9",
        "%E2",
        "%82",
        "%ED",
        "%A0",
        "%F0",
        "%9F",
        "%f4",
        "%90",
        "%C0",
    ]
    prefixes = ["", "/buy/", "/join_guild/", "/login?", "/signup?username="]
    urls = [
        rng.choice(prefixes) + "".join(rng.choices(tokens, k=6)) for _ in range(4000)
    ]
    requests = [
        Request(
            request_id, at(0), url=url, cookie=rng.choice(samples.EDGE_CASE_COOKIES)
        )
        for request_id, url in enumerate([*samples.EDGE_CASE_URLS, *urls])
    ]

    routed = route(make_df(spark, requests, schemas.API_REQUESTS))

    expected = [(request.url, *parse_request(request)) for request in requests]
    assert_same_rows(routed.select("url", *ParsedRequest._fields), expected)


def test_extracts_domain_from_host(spark):
    domains = {
        "A.B.Example.COM:8080": "example.com",
        "localhost:": "localhost:",
        "É.example": "É.example",
        "a.b.c.": "c.",
        "": "",
        None: None,
    }
    assert evaluate_expression(spark, host_domain, domains) == domains


def test_accepts_only_a_single_valid_json_object(spark):
    texts = [
        None,
        "",
        " ",
        "{",
        "}",
        "[]",
        "[{}]",
        "1",
        "null",
        '"{}"',
        "{}{}",
        "{},{}",
        "{},",
    ]
    texts += [
        "{}]}",
        "{} x",
        "{'username': 'a'}",
        '{"a": NaN}',
        '{"a": 1,}',
        '{"a": 01}',
    ]
    texts += [
        '{"a": "raw\nline"}',
        '{"inventory": 5, "a": }',
        '{}, {"_end_of_text": ""}]}',
    ]
    texts += [
        '],"values":[{"username":"a"}',
        '{"username":"a"}],"values":[{"username":"b"}',
    ]
    assert parse_event_texts(spark, texts) == dict.fromkeys(texts)


def test_type_mismatch_does_not_affect_other_fields(spark):
    expected = {
        " {\n} ": "{}",
        '{"username": "a", "username": "b", "USERNAME": "c"}': '{"username":"b"}',
        '{"username": {"a": [1, true]}}': '{"username":"{\\"a\\":[1,true]}"}',
        '{"inventory": "sword", "username": "a"}': '{"username":"a"}',
        '{"inventory": {"username": "b"}, "username": "a"}': '{"username":"a"}',
        '{"inventory": ["x"], "inventory": 5}': "{}",
        '{"inventory": ["x"], "inventory": "[x]"}': "{}",
        '{"inventory": ["x"], "inventory": "\\u005b\\"x\\"]"}': "{}",
        '{"user_info": {"guild": "g"}, "user_info": "{}", "username": "[a"}': '{"username":"[a"}',
        '{"user_info": {"inventory": ["x"], "inventory": "[]"}}': '{"user_info":{}}',
        '{"inventory": 5, "inventory": ["x", 1]}': '{"inventory":["x","1"]}',
        '{"user_info": [{"guild": "g"}], "username": "a"}': '{"username":"a"}',
        '{"user_info": "{}", "inventory": "[]", "username": "a"}': '{"username":"a"}',
        '{"user_info": "", "inventory": "", "username": ""}': '{"username":""}',
        '{"user_info": {"inventory": 1}}': '{"user_info":{}}',
        '{"user_info": {"inventory": 1, "guild": "g"}}': '{"user_info":{"guild":"g"}}',
    }
    assert parse_event_texts(spark, expected) == expected


def test_formats_and_truncates_timestamps_in_utc(spark):
    sunday_night = datetime(2025, 3, 9, 23, 59, 59, 120_000, tzinfo=UTC)
    monday = datetime(2025, 3, 10, tzinfo=UTC)

    def evaluate(expression):
        results = evaluate_expression(
            spark, expression, [sunday_night, monday], "timestamp"
        )
        return results[sunday_night], results[monday]

    assert evaluate(clock.utc_text) == ("2025-03-09 23:59:59.12", "2025-03-10 00:00:00")
    assert evaluate(clock.utc_date) == (date(2025, 3, 9), date(2025, 3, 10))
    assert evaluate(clock.utc_week) == (date(2025, 3, 3), date(2025, 3, 10))
    assert evaluate(clock.utc_hour) == (datetime(2025, 3, 9, 23, tzinfo=UTC), monday)


def test_parses_only_valid_timestamps_in_exact_format(spark):
    invalid = [
        "2025-02-29 00:00:00",
        "2025-03-09 24:00:00",
        "2025-03-09 02:30:60",
        "2025-3-9",
        "",
    ]
    invalid += [
        "2025-03-09T02:30:00",
        "2025-03-09 02:30:00.5",
        "2025-03-09 02:30:00\n",
        None,
    ]
    expected = {"2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30, tzinfo=UTC)}
    expected |= dict.fromkeys(invalid)
    assert evaluate_expression(spark, clock.parse_utc_text, expected) == expected
