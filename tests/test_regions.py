"""Region reports against DuckDB, plus the tie and null rules of the flagship."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.oracle import assert_same
from wayfarer.operators import regions
from wayfarer.plans import trip_reports
from wayfarer.schema import TRIP

CASES = [
    (trip_reports.region_trip_counts, regions.REGION_TRIP_COUNTS_SQL),
    (trip_reports.region_latest_time, regions.REGION_LATEST_TIME_SQL),
    (trip_reports.distinct_regions, regions.DISTINCT_REGIONS_SQL),
    (trip_reports.rank_regions, regions.RANK_REGIONS_SQL),
    (trip_reports.top_regions, regions.TOP_REGIONS_SQL),
    (trip_reports.trips_in_top_regions, regions.TRIPS_IN_TOP_REGIONS_SQL),
    (trip_reports.latest_trips_per_region, regions.LATEST_TRIPS_PER_REGION_SQL),
    (trip_reports.latest_datasource_top_regions, regions.LATEST_DATASOURCE_TOP_REGIONS_SQL),
    (trip_reports.latest_datasource_all_regions, regions.LATEST_DATASOURCE_ALL_REGIONS_SQL),
    (trip_reports.filter_datasource, regions.FILTER_DATASOURCE_SQL),
    (trip_reports.regions_for_datasource, regions.REGIONS_FOR_DATASOURCE_SQL),
    (trip_reports.regions_for_all_datasources, regions.REGIONS_FOR_ALL_DATASOURCES_SQL),
    (trip_reports.region_datasource_counts, regions.REGION_DATASOURCE_COUNTS_SQL),
    (trip_reports.scan_trips, trip_reports.SCAN_TRIPS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, scale, job, sql):
    folder = f"{data_dir}/{scale}"
    assert_same(job(spark, folder), folder, sql)


def _trip(i, region, day, source):
    when = None if day is None else dt.datetime(2024, 1, day, 12, 0, 0)
    return (i, region, None, None, None, when, source, None, None)


def test_flagship_ties_and_null_times(spark):
    rows = [
        _trip(1, "A", 1, "old"), _trip(2, "A", 3, "x"), _trip(3, "A", 3, "x"), _trip(4, "A", 3, "y"),
        _trip(5, "B", 2, "z"), _trip(6, "B", None, "n"),
        _trip(7, "C", 4, "p"), _trip(8, "C", 5, "q"),
    ]
    trips = spark.createDataFrame(rows, TRIP)
    got = sorted(tuple(r) for r in regions.latest_datasource_top_regions(trips).collect())
    assert got == [("x", "A"), ("x", "A"), ("y", "A"), ("z", "B")]


def test_top_region_with_only_null_times_yields_nothing(spark):
    rows = [_trip(1, "A", None, "a"), _trip(2, "A", None, "b"), _trip(3, "B", 1, "c"), _trip(4, "C", 2, "d")]
    trips = spark.createDataFrame(rows, TRIP)
    got = sorted(tuple(r) for r in regions.latest_datasource_top_regions(trips).collect())
    assert got == [("c", "B")]


def test_rank_positions_are_gap_free_across_partitions(spark):
    rows = [_trip(i, f"r{i % 37:02d}", 1, "s") for i in range(2000)]
    trips = spark.createDataFrame(rows, TRIP).repartition(7)
    ranked = regions.rank_regions(trips).orderBy("pos").collect()
    assert [r.pos for r in ranked] == list(range(1, 38))
    counts = [r.trip_count for r in ranked]
    assert counts == sorted(counts, reverse=True)
