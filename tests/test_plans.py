"""Check physical plans for column pruning, pushdown, redundant parsing and extra shuffles."""

import re

import pytest

from gameflow.plans.registry import JOBS
from tests.support import get_physical_plan, settings


@pytest.fixture
def plan_of(spark, mixed_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        yield lambda name: get_physical_plan(JOBS[name](spark, mixed_dir))


@pytest.mark.parametrize(
    ("name", "columns", "shuffles"),
    [
        ("parse_topic_events", "msg_offset msg_partition msg_value msg_ts", 0),
        ("play_sessions", "msg_value msg_ts", 2),
        ("client_breakdown", "msg_value", 2),
        ("route_requests", "request_id request_ts url cookie", 1),
        ("approx_heavy_clients", "client_ip host cookie", 2),
    ],
)
def test_plan_has_single_pruned_scan_and_expected_shuffles(
    plan_of, name, columns, shuffles
):
    plan = plan_of(name)
    (read_schema,) = re.findall("ReadSchema: (.*)", plan)
    assert re.findall(r"(\w+):", read_schema) == columns.split()
    assert plan.count("Exchange hashpartitioning") == shuffles
    assert "SinglePartition" not in plan


@pytest.mark.parametrize("name", ["parse_topic_events", "route_requests"])
def test_plan_is_independent_of_input_size(spark, data_root, name):
    small_input_operators, large_input_operators = [
        re.findall(
            r"\+- (\w+)", get_physical_plan(JOBS[name](spark, f"{data_root}/{scale}"))
        )
        for scale in ("sf0.01", "sf0.1")
    ]
    assert small_input_operators == large_input_operators


def test_filters_on_parsed_fields_do_not_reparse_json(plan_of):
    assert plan_of("guild_membership").count("from_json(") == 1


def test_timestamp_filter_is_pushed_down(plan_of):
    assert "LessThan(msg_ts," in plan_of("reconcile_store_with_topic")


def test_dump_topic_does_not_shuffle(plan_of):
    assert "Exchange hashpartitioning" not in plan_of("dump_topic")


def test_top_buyers_uses_partial_window_group_limit(plan_of):
    assert re.search("WindowGroupLimit .* Partial", plan_of("top_buyers"))
