"""Streams equal batch, survive restarts and replays, and report status."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.oracle import rows
from wayfarer.operators import groups, regions, status, weekly
from wayfarer.sources.tables import read_table, stream_folder
from wayfarer.streaming import aggregates


# --- landing folders built by the tests ---------------------------------------

HEADER = "region,origin_coord,destination_coord,datetime,datasource"
GOOD = "A,POINT (1 2),POINT (3 4),2024-01-01 09:30:00,s"


def _land_lines(folder, name, upload_id, values):
    table = pa.table({
        "upload_id": pa.array([upload_id] * len(values), pa.string()),
        "line_no": pa.array(range(1, len(values) + 1), pa.int64()),
        "value": pa.array(values, pa.string()),
    })
    pq.write_table(table, os.path.join(folder, name))


def _final_status(spark, out):
    events = spark.read.parquet(f"{out}/status").where("stage = 'final'").collect()
    return {(e.id, e.batch_id): e for e in events}


def _land_records(folder, name, offsets, partition=0, upload="u9", total=4):
    n = len(offsets)
    values = [f"A,POINT (1 2),POINT (3 4),2024-01-0{1 + o % 9} 09:30:00,s".encode() for o in offsets]
    header_type = pa.struct([("key", pa.string()), ("value", pa.binary())])
    headers = [[{"key": "upload_id", "value": upload.encode()}, {"key": "line_total", "value": str(total).encode()}]] * n
    table = pa.table({
        "key": pa.array([None] * n, pa.binary()),
        "value": pa.array(values, pa.binary()),
        "topic": pa.array(["trips-in"] * n),
        "partition": pa.array([partition] * n, pa.int32()),
        "offset": pa.array(offsets, pa.int64()),
        "timestamp": pa.array([dt.datetime(2026, 1, 5, 10, 0, o) for o in offsets], pa.timestamp("us", tz="UTC")),
        "timestampType": pa.array([0] * n, pa.int32()),
        "headers": pa.array(headers, pa.list_(header_type)),
    })
    pq.write_table(table, os.path.join(folder, name))


def _land_trips(folder, name, trips_df):
    trips_df.toPandas().pipe(lambda pdf: pq.write_table(
        pa.Table.from_pandas(pdf, schema=_TRIP_ARROW, preserve_index=False), os.path.join(folder, name)))


_POINT_ARROW = pa.struct([("lon", pa.float64()), ("lat", pa.float64())])
_TRIP_ARROW = pa.schema([
    ("id", pa.int64()), ("region", pa.string()), ("origin_cell", pa.int64()),
    ("destination_cell", pa.int64()), ("hour_day", pa.int16()),
    ("datetime", pa.timestamp("us", tz="UTC")), ("datasource", pa.string()),
    ("origin_coord", _POINT_ARROW), ("destination_coord", _POINT_ARROW),
])


def test_trip_streams_over_batches_and_restarts(spark, data_dir, scratch_dir):
    from pyspark.sql import functions as F

    folder = f"{data_dir}/odd"
    trips = read_table(spark, folder, "trip")
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    for part in range(3):
        _land_trips(landing, f"trip-{part}.parquet", trips.where(F.pmod("id", F.lit(3)) == part))
    out = os.path.join(scratch_dir, "out")

    def stream():
        return stream_folder(spark, landing, "trip", max_files_per_trigger=1)

    flagship = aggregates.run_flagship(stream(), f"{out}/flagship")
    assert rows(flagship) == rows(regions.latest_datasource_top_regions(trips))
    groups_now = aggregates.run_keyed_aggregate(
        aggregates.similar_groups(stream()), f"{out}/groups", ["origin_cell", "destination_cell", "hour_day"]
    )
    assert rows(groups_now) == rows(groups.similar_trip_groups(trips))
    again = aggregates.run_keyed_aggregate(
        aggregates.similar_groups(stream()), f"{out}/groups", ["origin_cell", "destination_cell", "hour_day"]
    )
    assert rows(again) == rows(groups_now)
    weekly_now = aggregates.run_keyed_aggregate(
        aggregates.weekly_counts(stream()), f"{out}/weekly", ["region", "week_start"]
    )
    assert rows(weekly_now) == rows(weekly.weekly_trip_counts(trips))
    assert rows(aggregates.run_flagship(stream(), f"{out}/flagship")) == rows(flagship)
