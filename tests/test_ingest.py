"""Batch ingest: trips equal the accepted lines, ids unique and stable, status reconciles."""

from __future__ import annotations

import pytest

from tests.oracle import rows
from wayfarer.operators import bulk, ranking
from wayfarer.schema import UPLOAD_LINES


def test_ids_are_reproducible(spark, data_dir, monkeypatch):
    lines = spark.read.schema(UPLOAD_LINES).parquet(f"{data_dir}/sf0.01/upload_lines.parquet")
    keys = lines.select("upload_id", "line_no")

    def ids(df, **options):
        return {(r.upload_id, r.line_no): r.id for r in ranking.assign_ids(df, ["upload_id"], "line_no", **options).collect()}

    first = ids(keys)
    assert sorted(first.values()) == list(range(1, len(first) + 1))
    assert ids(keys.repartition(5).orderBy("line_no")) == first
    assert ids(keys, base=1000) == {key: 1000 + n for key, n in first.items()}
    monkeypatch.setattr(ranking, "BROADCAST_SOURCES", 0)
    assert ids(keys.repartition(3)) == first


def test_ids_are_unique_whatever_the_positions(spark):
    rows = [("a", 5), ("a", 7), (None, 1), (None, 3), ("b", 10**12), ("c", -4), ("c", 2)]
    found = ranking.assign_ids(spark.createDataFrame(rows, "source string, at long"), ["source"], "at").collect()
    assert len({r.id for r in found}) == len(rows) and min(r.id for r in found) == 1
    assert max(r.id for r in found) == 3 + 3 + 1 + 7


def test_only_one_row_for_each_upload_is_shuffled_for_ids(spark, data_dir):
    lines = spark.read.schema(UPLOAD_LINES).parquet(f"{data_dir}/sf0.01/upload_lines.parquet")
    plan = ranking.assign_ids(lines, ["upload_id"], "line_no")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert "hashpartitioning(upload_id" not in plan and "rangepartitioning" not in plan


def test_bulk_csv_rules(spark):
    lines = spark.createDataFrame(
        [("u", 1, "anything at all"),
         ("u", 2, '"Turin, IT",POINT (1 2),POINT (3 4),2024-01-01 09:30:00,s'),
         ("u", 3, ""),
         ("u", 4, ",POINT (1 2),POINT (3 4),2024-01-01 09:30:00,s"),
         ("u", 5, "A,POINT (1 2),POINT (3 4),2024-01-01 09:30:00"),
         ("u", 6, "A,POINT (1 2),POINT (3 4),2024-13-01 09:30:00,s\r"),
         ("u", 7, "A,POINT (1 2),POINT (3 4),2024-01-01 09:30:00,s\r")],
        UPLOAD_LINES,
    )
    judged = {r.line_no: r for r in bulk.judge_csv_records(lines).collect()}
    assert sorted(judged) == [2, 4, 5, 6, 7]
    assert judged[2].reject_reason is None and judged[2].region == "Turin, IT"
    assert judged[4].reject_reason == "missing_value"
    assert judged[5].reject_reason == "field_count"
    assert judged[6].reject_reason == "datetime"
    assert judged[7].reject_reason is None and judged[7].datasource == "s"
