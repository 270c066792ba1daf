"""Status feed jobs against DuckDB, and the JSON round trip of exported messages."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from tests.oracle import assert_same
from wayfarer.operators import status
from wayfarer.plans import status_reports as jobs
from wayfarer.schema import STATUS_FEED

CASES = [
    (jobs.load_status_json, status.LOAD_STATUS_JSON_SQL),
    (jobs.status_board, status.STATUS_BOARD_SQL),
    (jobs.upload_summary, status.UPLOAD_SUMMARY_SQL),
    (jobs.stalled_uploads, status.STALLED_UPLOADS_SQL),
    (jobs.upload_queue_rate, status.UPLOAD_QUEUE_RATE_SQL),
]


@pytest.mark.parametrize("scale_dir", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, scale_dir, job, sql):
    folder = f"{data_dir}/{scale_dir}"
    assert_same(job(spark, folder), folder, sql)


def test_export_round_trip(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    out = jobs.export_status_json(spark, folder).collect()
    events = {(r.id, r.status, r["count"]) for r in jobs.load_status_json(spark, folder).collect() if r.valid}
    assert {(r.id, r.status, r["count"]) for r in out} == events
    assert len(out) == len(events)
    for r in out:
        msg = json.loads(r.json)
        assert list(msg) == ["start_date", "id", "count", "status", "end_date"]
        assert " " not in r.json.replace(msg["id"], "").replace(msg["status"], "")
        assert len(msg["start_date"]) == 26
        if msg["end_date"] is not None:
            assert len(msg["end_date"]) == 26


def test_nested_encodings_and_out_of_order(spark):
    event = {"start_date": "2024-01-01T10:00:00", "id": "u", "count": 5, "status": "Processing",
             "end_date": None}
    once = json.dumps(json.dumps(event))
    thrice = json.dumps(json.dumps(once))
    done = dict(event, count=9, status="Finished", end_date="2024-01-01T10:00:01.5")
    t0 = dt.datetime(2024, 1, 1, 10, 0, 2)
    feed = spark.createDataFrame(
        [("ws-1", t0 + dt.timedelta(seconds=5), json.dumps(event)),
         ("ws-2", t0, once),
         ("ws-3", t0 + dt.timedelta(seconds=1), thrice),
         ("ws-1", t0 + dt.timedelta(seconds=2), json.dumps(done)),
         ("ws-1", t0 + dt.timedelta(seconds=3), json.dumps(done)[:20])],
        STATUS_FEED,
    )
    parsed = status.load_status_json(feed).collect()
    assert [r.valid for r in parsed] == [True, True, True, True, False]
    assert {r["count"] for r in parsed if r.valid} == {5, 9}
    board = status.status_board(feed).collect()
    assert len(board) == 1 and board[0].status == "Finished" and board[0]["count"] == 9
    assert board[0].updated_at == t0 + dt.timedelta(seconds=5)
    assert board[0].end_date == dt.datetime(2024, 1, 1, 10, 0, 1, 500000)
    rate = status.upload_queue_rate(feed).first()
    assert rate.duration_seconds == 1.5 and rate.lines_per_second == 6.0
