"""Line jobs against DuckDB, and the edge cases of time, point and field rules."""

from __future__ import annotations

import datetime as dt

import pytest
from wayfarer.operators import lines as line_ops
from wayfarer.plans import line_reports as jobs
from wayfarer.schema import UPLOAD_LINES


HEADER = "region,origin_coord,destination_coord,datetime,datasource"

# Made-up lines for the test, each paired with the expected outcome.
EDGE_LINES = [
    ("A,POINT (1 2),POINT (3 4),2024-01-01 09:30:00,s", None),
    (HEADER, "header"),
    ("# " + HEADER, "header"),
    ("﻿" + HEADER, "header"),
    (",POINT (1 2),POINT (3 4),2024-01-01 09:30:00,", None),
    ("A,point(-1.5 2e0),SRID=4326;POINT(3 4),2024-01-01,s", None),
    ("A,POINT (1 2),POINT (3 4),2024-01-01T09:30+02:00,s", None),
    ("A,POINT (1 2),POINT (3 4),2024-01-01 09:30:00", "field_count"),
    ('"A,B",POINT (1 2),POINT (3 4),2024-01-01 09:30:00,s', "field_count"),
    ("A,POINT (1 2),POINT (3 4),2024-02-30 09:30:00,s", "datetime"),
    ("A,POINT (1 2),POINT (3 4),09:30:00,s", "datetime"),
    ("A,POINT (1 2),POINT (3 4),2024-01-01T09:30:00Z,s", "datetime"),
    ("A,POINT (1 2),POINT (3 4),2024/01/01 09:30:00,s", "datetime"),
    ("A,POINT (1 2),POINT (3 4),2024-01-01 9:30:00,s", "datetime"),
    ("A,POINT (1 2),POINT (3 4),2024-01-01 09:30:00.12,s", "datetime"),
    ("A,,POINT (3 4),2024-01-01 09:30:00,s", "origin_coord"),
    ("A,POINT (1 2 3),POINT (3 4),2024-01-01 09:30:00,s", "origin_coord"),
    ("A,POINT EMPTY,POINT (3 4),2024-01-01 09:30:00,s", "origin_coord"),
    ("A,0101000020E6100000000000000000F03F0000000000000040,POINT (3 4),2024-01-01 09:30:00,s",
     "origin_coord"),
    ("A,POINT (1 2),POINT (3 91),2024-01-01 09:30:00,s", "destination_coord"),
    ("", "field_count"),
    ("R" * 255 + ",POINT (1 2),POINT (3 4),2024-01-01 09:30:00,s", None),
    ("R" * 256 + ",POINT (1 2),POINT (3 4),2024-01-01 09:30:00,s", "too_long"),
    ("A,POINT (1 2),POINT (3 4),2024-01-01 09:30:00,s\r", None),
]


def test_time_forms(spark):
    from pyspark.sql import functions as F

    from wayfarer.functions.times import parse_trip_time

    cases = {
        "2024-05-28T09:03+02:00": dt.datetime(2024, 5, 28, 7, 3),
        "2024-05-28 09:03:04.123": dt.datetime(2024, 5, 28, 9, 3, 4, 123000),
        "2024-05-28 09:03:04.123456-05:30": dt.datetime(2024, 5, 28, 14, 33, 4, 123456),
        "2024-05-28 09": dt.datetime(2024, 5, 28, 9),
        "2024-05-28x09:03:04+01:00:30": dt.datetime(2024, 5, 28, 8, 2, 34),
        "2018": None,
        "2018-5-1 1:2:3": None,
        "2024-05-28 24:00": None,
        "2024-05-28 09:03:04.1234": None,
        "": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.ts for r in df.select("t", parse_trip_time(F.col("t")).alias("ts")).collect()}
    assert got == cases


def test_running_count_skips_headers(spark):
    rows = [("a", 1, HEADER), ("a", 2, "x"), ("a", 3, ""), ("a", 4, HEADER), ("a", 5, "y"),
            ("b", 7, "z"), ("b", 9, "w")]
    df = spark.createDataFrame(rows, UPLOAD_LINES).repartition(3)
    got = sorted(tuple(r) for r in line_ops.upload_running_count(df).collect())
    assert got == [("a", 2, 1), ("a", 3, 2), ("a", 5, 3), ("b", 7, 1), ("b", 9, 2)]
