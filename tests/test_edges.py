"""Inputs at the edge of what the jobs accept.  All rows are made up for the tests."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tests.oracle import assert_same
from wayfarer.functions.times import with_trip_time
from wayfarer.operators import bulk, coverage, lengths, scale, uploads, weekly
from wayfarer.plans import trip_reports
from wayfarer.schema import AREAS, TRIP

POINTS = "POINT (1 2),POINT (3 4),2026-01-05 10:00:00"


def test_times_with_a_line_end_are_refused(spark):
    texts = ["2026-01-05 10:00:00", "2026-01-05 10:00:00\r", "2026-01-05\n"]
    judged = with_trip_time(spark.createDataFrame([(t,) for t in texts], "t string"), "t", "at").collect()
    assert [r["at"] is not None for r in judged] == [True, False, False]


def test_bulk_load_of_long_and_empty_quoted_fields(spark):
    values = ["header", f'"{"x" * 300_000}",{POINTS},a', f'"",{POINTS},a', f",{POINTS},a", f'"a, b",{POINTS},a']
    lines = spark.createDataFrame([("u", i + 1, v) for i, v in enumerate(values)], "upload_id string, line_no long, value string")
    found = {r.line_no: (r.reject_reason, r.region) for r in bulk.judge_csv_records(lines).collect()}
    assert found[2][0] == "too_long"
    assert found[3] == (None, "") and found[4] == ("missing_value", None) and found[5] == (None, "a, b")


def test_published_bytes_equal_stored_bytes(spark):
    lines = spark.createDataFrame([(bytearray(b"a\xffb"),)], "v binary").select(
        F.lit("u").alias("upload_id"), F.lit(1).alias("line_no"), F.col("v").cast("string").alias("value")
    )
    assert bytes(uploads.trip_messages_for_lines(lines).first()["value"]) == b"a\xffb"


def _trips(spark, spans, region="r", first_id=1):
    return spark.createDataFrame(
        [(first_id + i, region, None, None, None, None, "d", a, b) for i, (a, b) in enumerate(spans)], TRIP
    )


def test_any_id_can_be_jittered_and_few_trips_grow_over_many_tasks(spark):
    trips = _trips(spark, [((1.0, 2.0), (3.0, 4.0))], first_id=2**63 - 1)
    assert 1.002 <= scale.jitter_coordinates(trips).first()["origin_lon"] <= 1.01
    grown = scale.scale_out_trips(trips, 50_000)
    assert grown.select("id").distinct().count() == 50_000
    assert grown.select(F.spark_partition_id()).distinct().count() > 1


def test_growing_tenfold_reads_the_trips_only_to_sort_them(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    trips = _trips(spark, [((1.0, 2.0), None)] * 40).mapInArrow(counted, TRIP)
    grown = scale.scale_out_trips(trips).collect()
    assert sorted(r.id for r in grown) == list(range(1, 401))
    assert read.value == 80  # once to find the ranges of ids, once to sort by them


def test_no_trips_grow_to_none(spark):
    nothing = _trips(spark, [])
    for target in (None, 0, 5):
        grown = scale.scale_out_trips(nothing, target)
        assert grown.count() == 0 and grown.dtypes == spark.createDataFrame([], scale.SCALED_SCHEMA).dtypes


def test_a_huge_box_holds_all_trips(spark):
    trips = _trips(spark, [((179.0, 2.0), (3.0, 4.0))]).withColumn("datetime", F.current_timestamp())
    box = spark.createDataFrame([(1, "all", None, -1e10, -1e10, 1e10, 1e10)], AREAS)
    assert weekly.weekly_average_areas(trips, box).first()["trip_count"] == 1


def test_trip_lengths(spark, data_dir):
    degree = math.pi * lengths.EARTH_RADIUS_KM / 180
    trips = _trips(spark, [((179.5, 0.0), (-179.5, 0.0)), ((0.0, 0.0), (0.0, 3.0)), ((0.0, 0.0), (200.0, 0.0)), ((0.0, 0.0), None)])
    got = lengths.region_trip_lengths(trips).first()
    assert got["trip_count"] == 2
    for name, want in {"mean_km": 2, "median_km": 2, "p90_km": 2.8}.items():
        assert math.isclose(got[name], want * degree, rel_tol=1e-9)
    assert trip_reports.region_trip_lengths(spark, f"{data_dir}/sf0.001").count() > 1


def test_datasource_coverage(spark, data_dir):
    assert_same(trip_reports.datasource_coverage(spark, f"{data_dir}/sf0.01"), f"{data_dir}/sf0.01", coverage.DATASOURCE_COVERAGE_SQL)
