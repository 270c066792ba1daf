"""Physical plans: pushdown, pruning, broadcast of bounded sides, no Python UDFs."""

from __future__ import annotations

import pytest

from wayfarer.plans import line_reports, status_reports, trip_reports


def _plan(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_box_filter_reaches_the_scan(spark, data_dir):
    plan = _plan(trip_reports.trips_in_bbox(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters" in plan
    assert "GreaterThan(origin_coord.lon,12.3)" in plan
    assert "LessThan(destination_coord.lat,48.0)" in plan


def test_flagship_broadcasts_the_top_regions(spark, data_dir):
    df = trip_reports.latest_datasource_top_regions(spark, f"{data_dir}/sf0.001")
    plan = _plan(df)
    assert "BroadcastExchange" in plan and "TakeOrderedAndProject" in plan
    assert "SortMergeJoin" not in plan


def test_scans_read_only_needed_columns(spark, data_dir):
    plan = _plan(trip_reports.region_trip_counts(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<region:string>" in plan


JOBS = [
    trip_reports.latest_datasource_top_regions, trip_reports.similar_trip_groups,
    trip_reports.weekly_average_areas, trip_reports.trips_in_bbox, trip_reports.scale_out_trips,
    line_reports.validate_trips, line_reports.upload_running_count,
    status_reports.status_board, status_reports.upload_summary,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_udf(spark, data_dir, job):
    plan = _plan(job(spark, f"{data_dir}/sf0.001"))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


LINE_JOBS = [
    line_reports.validate_trips, line_reports.reject_report, line_reports.with_trip_timestamps,
    line_reports.with_trip_points, line_reports.upload_reject_rates,
]


@pytest.mark.parametrize("job", LINE_JOBS, ids=[j.__name__ for j in LINE_JOBS])
def test_lines_are_parsed_once(spark, data_dir, job):
    plan = _plan(job(spark, f"{data_dir}/sf0.001"))
    assert plan.count("regexp_replace(") <= 3
