"""Landed upload files and the JDBC projection."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from wayfarer.schema import TRIP
from wayfarer.sources import files, jdbc


@pytest.mark.parametrize("broadcast", [files.BROADCAST_STRETCHES, 0])
def test_lines_keep_their_numbers_when_a_file_is_split(spark, scratch_dir, monkeypatch, broadcast):
    monkeypatch.setattr(files, "BROADCAST_STRETCHES", broadcast)
    texts = {f"{i}.csv": [f"{i} {n}" + "x" * (n * 7 % 40) for n in range(i * 90)] for i in range(4)}
    for name, lines in texts.items():
        with open(os.path.join(scratch_dir, name), "w") as out:
            out.write("\n".join(lines))
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "500")
    try:
        read = files.read_upload_files(spark, scratch_dir)
        assert read.rdd.getNumPartitions() > 8 or broadcast == 0
        found = sorted((r.filename, r.line_no, r.value) for r in read.collect())
    finally:
        spark.conf.set(setting, before)
    assert found == sorted((name, n + 1, line) for name, lines in texts.items() for n, line in enumerate(lines))


def test_jdbc_rows_are_flat(spark):
    when = dt.datetime(2024, 1, 1, 9, 30, 0, 123456)
    trips = spark.createDataFrame(
        [(1, "R ", 5, 6, 9, when, "s\r", (7.6, 45.0), None), (2, "", None, None, None, None, "", None, None)],
        TRIP,
    )
    rows = {r.id: r for r in jdbc.flat_trips(trips).collect()}
    assert list(jdbc.flat_trips(trips).columns) == jdbc.JDBC_COLUMNS
    assert (rows[1].region, rows[1].datasource, rows[1].origin_lon, rows[1].destination_lat) == ("R ", "s\r", 7.6, None)
    assert rows[1].datetime == when
    assert (rows[2].region, rows[2].datasource) == ("", "")


def test_trip_table_create_append_scan(spark, scratch_dir):
    from wayfarer.sources import tables

    path = os.path.join(scratch_dir, "trip.parquet")
    tables.create_trip_table(spark, path)
    assert tables.scan_trips(spark, scratch_dir).count() == 0
    row = (1, "R", None, None, None, dt.datetime(2024, 1, 1), "s", (1.0, 2.0), None)
    trips = spark.createDataFrame([row, row], TRIP)
    tables.append_trips(trips, path)
    tables.append_trips(trips, path)
    assert tables.scan_trips(spark, scratch_dir).count() == 4
    tables.create_trip_table(spark, path)
    assert tables.scan_trips(spark, scratch_dir).count() == 0
