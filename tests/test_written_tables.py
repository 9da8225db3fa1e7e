"""Tests for the output tables written by jobs. All passwords are fake."""

import pyarrow.parquet as pq
import pytest

from gameflow.operators.access_log import get_rejected_lines
from gameflow.operators.event_tables import QUARANTINE
from gameflow.plans.registry import JOBS
from tests import samples
from tests.samples import Request, at, record
from tests.support import assert_same_rows, write_raw_tables

SECRET = "made-up-secret"
URL = f"/signup?username=ann&password={SECRET}"
LOG_LINE = f'192.0.2.1 - - [29/Mar/2025 10:00:00] "GET {URL} HTTP/1.1" 200 -'


@pytest.fixture(scope="module")
def secret_dir(spark, tmp_path_factory):
    """Write raw tables that each contain the same plaintext password and return their directory."""
    return write_raw_tables(
        tmp_path_factory.mktemp("secret"),
        api_requests=[Request(1, at(0), url=URL, offered_session_id="s")],
        topic_records=[
            record(1, 0, {"event_type": "signup", "user_info": {"password": SECRET}})
        ],
        user_records=[("ann", f'{{"password": "{SECRET}"}}')],
        access_log=[(1, "api", LOG_LINE), (2, "api", LOG_LINE[:-9]), (3, "api", None)],
    )


@pytest.mark.parametrize(
    "name",
    [
        "redact_user_events",
        "load_user_records",
        "upsert_user_records",
        "parse_access_log",
        "replay_requests",
    ],
)
def test_output_contains_no_plaintext_passwords(spark, secret_dir, tmp_path, name):
    assert JOBS[name](spark, secret_dir, output=str(tmp_path)).count() == 1

    file_contents = [
        pq.ParquetFile(path).read().to_pylist() for path in tmp_path.rglob("*.parquet")
    ]
    assert any(file_contents) and SECRET not in str(file_contents)


def test_unparseable_log_lines_are_stored_as_rejected(spark, secret_dir, tmp_path):
    JOBS["parse_access_log"](spark, secret_dir, output=str(tmp_path))

    lines = spark.read.parquet(f"{tmp_path}/log_lines")
    lines = lines.withColumn("is_request", lines.is_request.cast("boolean"))
    truncated_line = '192.0.2.1 - - [29/Mar/2025 10:00:00] "GET /signup HTTP/1'
    assert_same_rows(
        get_rejected_lines(lines), [(2, "api", truncated_line), (3, "api", None)]
    )


def test_quarantine_preserves_raw_payload_bytes(spark, tmp_path):
    payloads = samples.EDGE_CASE_PAYLOADS[:15]
    records = [record(offset, 0, payload) for offset, payload in enumerate(payloads)]
    raw_dir = write_raw_tables(tmp_path / "raw", topic_records=records)

    JOBS["unrouted_events"](spark, raw_dir, output=str(tmp_path))

    quarantined = QUARANTINE.read(spark, str(tmp_path)).select(
        "msg_offset", "msg_value"
    )
    assert_same_rows(quarantined, list(enumerate(payloads)))
