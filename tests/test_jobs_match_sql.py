"""Compare each job that has a SQL equivalent with the result of that query in DuckDB."""

import importlib
import importlib.util

import pytest

from gameflow.plans.registry import JOBS
from tests.support import assert_same_rows, get_physical_plan, run_sql

_UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "NestedLoopJoin",
    "EvalPython",
    "ExistingRDD",
)


def _find_sql_statement(job_name):
    module_name = f"{JOBS[job_name].__module__}_sql"
    if importlib.util.find_spec(module_name):
        return getattr(importlib.import_module(module_name), job_name.upper(), None)
    return None


STATEMENTS = {
    name: statement for name in JOBS if (statement := _find_sql_statement(name))
}


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(spark, mixed_dir, small_slices, name):
    result = JOBS[name](spark, mixed_dir)
    expected = run_sql(STATEMENTS[name], mixed_dir)

    assert expected.num_rows > 0
    assert result.columns == expected.column_names
    assert_same_rows(result, expected)
    assert not [
        operator
        for operator in _UNSCALABLE_OPERATORS
        if operator in get_physical_plan(result)
    ]


@pytest.mark.parametrize(
    "name",
    ["publish_events", "validate_sessions", "linked_accounts", "store_integrity_audit"],
)
def test_job_matches_reference_sql_with_salted_joins(
    spark, mixed_dir, small_slices, no_broadcasts, name
):
    assert_same_rows(JOBS[name](spark, mixed_dir), run_sql(STATEMENTS[name], mixed_dir))
