"""Trip jobs beyond the region reports, checked against DuckDB and by their laws."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.oracle import assert_same, rows, sql_rows
from wayfarer.operators import areas, enrich, groups, scale, spatial, weekly
from wayfarer.plans import trip_reports as jobs
from wayfarer.schema import AREAS, TRIP

CASES = [
    (jobs.with_hour_of_day, enrich.WITH_HOUR_OF_DAY_SQL),
    (jobs.with_spatial_cells, enrich.WITH_SPATIAL_CELLS_SQL),
    (jobs.flatten_coordinates, enrich.FLATTEN_COORDINATES_SQL),
    (jobs.pending_enrichment, enrich.PENDING_ENRICHMENT_SQL),
    (jobs.backfill_enrichment, enrich.BACKFILL_ENRICHMENT_SQL),
    (jobs.trips_in_bbox, spatial.TRIPS_IN_BBOX_SQL),
    (jobs.similar_trip_groups, groups.SIMILAR_TRIP_GROUPS_SQL),
    (jobs.top_similar_groups, groups.TOP_SIMILAR_GROUPS_SQL),
    (jobs.hourly_trip_profile, groups.HOURLY_TRIP_PROFILE_SQL),
    (jobs.trip_content_duplicates, groups.TRIP_CONTENT_DUPLICATES_SQL),
    (jobs.weekly_trip_counts, weekly.WEEKLY_TRIP_COUNTS_SQL),
    (jobs.weekly_hourly_trip_counts, weekly.WEEKLY_HOURLY_TRIP_COUNTS_SQL),
    (jobs.weekly_average_bbox, weekly.WEEKLY_AVERAGE_BBOX_SQL),
    (jobs.weekly_average_region, weekly.WEEKLY_AVERAGE_REGION_SQL),
    (jobs.weekly_average_areas, weekly.WEEKLY_AVERAGE_AREAS_SQL),
    (jobs.area_flow_matrix, areas.AREA_FLOW_MATRIX_SQL),
    (jobs.jitter_coordinates, scale.JITTER_COORDINATES_SQL),
    (jobs.scale_out_trips, scale.SCALE_OUT_TRIPS_SQL),
]


@pytest.mark.parametrize("scale_dir", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, scale_dir, job, sql):
    folder = f"{data_dir}/{scale_dir}"
    assert_same(job(spark, folder), folder, sql)


@pytest.mark.parametrize("scale_dir", ["sf0.01", "odd"])
def test_approx_distinct_within_bounds(spark, data_dir, scale_dir):
    folder = f"{data_dir}/{scale_dir}"
    exact_cells = dict(sql_rows(folder, f"""
        SELECT region, count(DISTINCT {enrich.CELL_SQL.format(p='origin_coord')})
        FROM trip WHERE origin_coord IS NOT NULL GROUP BY region"""))
    got = dict(rows(jobs.approx_distinct_cells_per_region(spark, folder)))
    assert got.keys() == exact_cells.keys()
    for region, exact in exact_cells.items():
        assert abs(got[region] - exact) <= 0.05 * exact
        if exact <= 100:
            assert got[region] == exact
    exact_groups = dict(sql_rows(folder, f"""
        SELECT region, count(DISTINCT (origin_cell, destination_cell, hour_day))
        FROM ({groups._KEYS_SQL}) GROUP BY region"""))
    got = dict(rows(jobs.approx_similar_group_count(spark, folder)))
    assert got.keys() == exact_groups.keys()
    for region, exact in exact_groups.items():
        assert abs(got[region] - exact) <= 0.05 * exact


def _trip(i, o, d, when=None):
    return (i, "R", None, None, None, when, "s", o, d)


def test_box_edges_are_outside(spark):
    rows_in = [
        _trip(1, (10.5, 10.5), (10.1, 10.9)),
        _trip(2, (10.0, 10.5), (10.5, 10.5)),
        _trip(3, (10.5, 10.5), (11.0, 11.0)),
        _trip(4, (10.5, 10.5), (12.0, 10.5)),
        _trip(5, None, (10.5, 10.5)),
    ]
    trips = spark.createDataFrame(rows_in, TRIP)
    got = [r.id for r in spatial.trips_in_bbox(trips, (10, 10, 11, 11)).collect()]
    assert got == [1]
    with pytest.raises(ValueError):
        spatial.trips_in_bbox(trips, (11, 10, 10, 11))


def test_weeks_across_a_year_end(spark):
    days = [dt.datetime(2024, 12, 29, 8), dt.datetime(2024, 12, 30, 8),
            dt.datetime(2025, 1, 5, 8), dt.datetime(2025, 1, 13, 8)]
    trips = spark.createDataFrame(
        [_trip(i, (10.5, 10.5), (10.5, 10.6), d) for i, d in enumerate(days)], TRIP
    )
    row = weekly.weekly_average_bbox(trips, (10, 10, 11, 11)).first()
    assert (row.trip_count, row.weeks, row.active_weeks) == (4, 4, 3)
    assert row.avg_weekly_trips == 1.0
    assert abs(row.avg_active_weekly_trips - 4 / 3) < 1e-12
    weeks = sorted((r.week_start, r.trip_count) for r in weekly.weekly_trip_counts(trips).collect())
    assert weeks == [(dt.date(2024, 12, 23), 1), (dt.date(2024, 12, 30), 2), (dt.date(2025, 1, 13), 1)]


def test_weekly_average_areas_kinds(spark):
    trips = spark.createDataFrame(
        [_trip(1, (10.5, 10.5), (10.6, 10.6), dt.datetime(2024, 1, 1)),
         _trip(2, (179.5, 10.5), (179.9, 10.6), dt.datetime(2024, 1, 8)),
         _trip(3, (10.5, 10.5), (10.6, 10.6), None)],
        TRIP,
    )
    areas = spark.createDataFrame(
        [(1, "box", None, 10.0, 10.0, 11.0, 11.0), (2, "region", "R", None, None, None, None),
         (3, "inverted", None, 11.0, 10.0, 10.0, 11.0), (4, "half", None, 10.0, None, 11.0, 11.0),
         (5, "world", None, -180.0, -90.0, 180.0, 90.0), (6, "nobody", "Q", None, None, None, None)],
        AREAS,
    )
    got = {r.area_id: (r.trip_count, r.weeks, r.avg_weekly_trips)
           for r in weekly.weekly_average_areas(trips, areas).collect()}
    assert got == {1: (1, 2, 0.5), 2: (2, 2, 1.0), 3: (None, 2, None), 4: (None, 2, None),
                   5: (2, 2, 1.0), 6: (0, 2, 0.0)}


def test_backfill_is_idempotent(spark):
    when = dt.datetime(2024, 1, 1, 9, 30)
    rows_in = [
        (1, "R", None, None, None, when, "s", (10.5, 10.5), (10.6, 10.6)),
        (2, "R", 7, 8, 3, when, "s", (10.5, 10.5), (10.6, 10.6)),
        (3, "R", None, None, 9, when, "s", (10.5, 10.5), (10.6, 10.6)),
        (4, "R", None, None, None, when, "s", None, (10.6, 10.6)),
    ]
    trips = spark.createDataFrame(rows_in, TRIP)
    once = enrich.backfill_enrichment(trips)
    twice = enrich.backfill_enrichment(once)
    assert sorted(once.collect()) == sorted(twice.collect())
    got = {r.id: (r.origin_cell, r.destination_cell, r.hour_day) for r in once.collect()}
    cell = (int(10.5 * 50) + 4500) * 18001 + int(10.5 * 50) + 9000
    cell2 = (int(10.6 * 50) + 4500) * 18001 + int(10.6 * 50) + 9000
    assert got == {1: (cell, cell2, 9), 2: (7, 8, 3), 3: (cell, cell2, 9), 4: (None, cell2, 9)}
    pending = {r.id for r in enrich.pending_enrichment(trips).collect()}
    assert pending == {1, 4}


def test_scale_out_partial_copy(spark):
    trips = spark.createDataFrame(
        [_trip(i, (1.0, 2.0), None, None) for i in (30, 10, 20)], TRIP
    )
    out = scale.scale_out_trips(trips, 7).collect()
    assert len(out) == 7
    assert sorted(r.id for r in out) == list(range(1, 8))
    keys = sorted((r.source_id, r.copy) for r in out)
    assert keys == [(10, 0), (10, 1), (10, 2), (20, 0), (20, 1), (30, 0), (30, 1)]
    for r in out:
        if r.copy == 0:
            assert (r.origin_lon, r.origin_lat) == (1.0, 2.0)
        else:
            for shift in (r.origin_lon - 1.0, r.origin_lat - 2.0):
                assert 0.0020 - 1e-12 <= shift <= 0.0100 + 1e-12
                assert abs(shift * 10000 - round(shift * 10000)) < 1e-6
        assert r.destination_lon is None


def test_project_trips_reads_only_projected_columns(spark, data_dir):
    from wayfarer.sources.tables import read_table

    trips = read_table(spark, f"{data_dir}/sf0.001", "trip")
    out = enrich.project_trips(
        trips, keep=["id", "region", "origin_coord.lon", "datasource"], rename={"lon": "origin_lon"},
        drop=["datasource"],
    )
    assert out.columns == ["id", "region", "origin_lon"]
    jvm = spark.sparkContext._jvm
    plan = jvm.PythonSQLUtils.explainString(out._jdf.queryExecution(), "formatted")
    assert "ReadSchema: struct<id:bigint,region:string,origin_coord:struct<lon:double>>" in plan
    assert out.count() == trips.count()
