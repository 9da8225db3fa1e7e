"""Jobs that sample, train, iterate or stream must handle empty input tables."""

import pytest

from gameflow.plans.registry import JOBS
from tests.support import assert_same_rows

_ZERO_EVENT_COUNTS = [
    (name, 0, 0, 0, 0, 0) for name in ("events_buy", "events_guild", "events_user")
]
EXPECTED_RESULTS = {
    "sword_purchase_count": [(0,)],
    "restart_event_streams": _ZERO_EVENT_COUNTS,
    "stream_ingest_progress": _ZERO_EVENT_COUNTS,
    "session_timeout_sweep": [
        (limit, 0, 0, 0, 0, 0) for limit in (1800, 7200, 28_800, 86_400)
    ],
    "query_live_tables": [
        (n, name, 0, 0, None) for n in (1, 2, 3) for name, *_ in _ZERO_EVENT_COUNTS
    ],
    "migrate_event_tables": [],
    "erase_deleted_players": [],
    "restore_store_from_topic": [],
    "compact_buy_table": [],
    "requests_to_event_tables": [],
    "stream_publish_events": [],
    "stream_item_windows": [],
    "purchase_cube": [],
    "approx_heavy_clients": [],
    "linked_accounts": [],
    "guild_rank": [],
    "churn_scores": [],
    "next_item_prediction": [],
    "player_segments": [],
    "guild_recommendations": [],
}


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_job_runs_on_empty_tables(spark, empty_dir, name):
    assert_same_rows(JOBS[name](spark, empty_dir), EXPECTED_RESULTS[name])
