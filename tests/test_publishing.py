"""Tests for event publishing: shuffle volume, payloads and compression. Credentials are fake."""

import json

import pyarrow.parquet as pq

from gameflow import schemas
from gameflow.operators import publishing
from gameflow.operators.replay import replay
from gameflow.operators.routing import route
from gameflow.sources.topic import FolderTopic
from tests.samples import Request, at, record
from tests.support import CATALOG, make_df, collect_stage_metrics, collect_tuples


def played(spark, urls, catalog=CATALOG):
    requests = [
        Request(
            0, at(0), url="/signup?username=ann&password=pw", offered_session_id="1"
        )
    ]
    requests += [
        Request(n, at(n), url=url, cookie="session_id=1")
        for n, url in enumerate(urls, 1)
    ]
    routed = route(make_df(spark, requests, schemas.API_REQUESTS))
    return routed, replay(routed, make_df(spark, catalog, schemas.ITEM_CATALOG))


def test_events_without_inventory_avoid_extra_shuffles(spark, no_broadcasts):
    routed, replayed = played(spark, ["/buy/sword", *["/join_guild/owls"] * 1000])

    metrics = collect_stage_metrics(
        spark, lambda: publishing.build_event_records(routed, replayed).toArrow()
    )

    # One shuffle for session expiry, one for account history and one per side of the header join.
    assert metrics["shuffled_rows"] // 1000 == 4


def test_inventories_preserve_items_with_json_special_characters(spark):
    items = ["a,b", '","', "[", "\\", "\\u002c", "\\,", "é]"]
    urls = [*[f"/buy/{item}" for item in items], "/login?username=ann&password=pw"]

    records_df = publishing.build_event_records(
        *played(spark, urls, [(item,) for item in items])
    )

    events = [json.loads(row[4]) for row in sorted(collect_tuples(records_df))]
    inventories = [event.get("user_info", event)["inventory"] for event in events]
    assert inventories == [*[items[:count] for count in range(len(items) + 1)], items]


def test_folder_topic_uses_zstd_compression(spark, tmp_path):
    records_df = make_df(
        spark, [record(1, 0, {"event_type": "default"})], schemas.TOPIC_RECORDS
    )

    FolderTopic(str(tmp_path)).publish(records_df.coalesce(1), "test")

    (path,) = tmp_path.rglob("*.parquet")
    assert pq.read_metadata(path).row_group(0).column(4).compression == "ZSTD"
