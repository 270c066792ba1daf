"""Bounding-box filters.

A trip is inside a box when both its origin and its destination lie strictly
inside: a point on an edge or a corner is outside, and a null point fails.
The test is planar and does not wrap at the antimeridian.  Written as plain
comparisons on the point struct's fields, the predicate reaches the Parquet
scan as pushed filters on nested columns, so row groups outside the box are
skipped.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.functions.points import flat_coordinates


class Box(NamedTuple):
    xmin: float
    ymin: float
    xmax: float
    ymax: float


DEFAULT_BOX = Box(12.3, 47.8, 12.5, 48.0)


def check_box(box: Box | tuple) -> Box:
    box = Box(*box)
    if not (box.xmin < box.xmax and box.ymin < box.ymax):
        raise ValueError(f"a box needs xmin < xmax and ymin < ymax, got {tuple(box)}")
    return box


def point_inside(point: Column, box: Box) -> Column:
    return (
        (point["lon"] > F.lit(box.xmin))
        & (point["lon"] < F.lit(box.xmax))
        & (point["lat"] > F.lit(box.ymin))
        & (point["lat"] < F.lit(box.ymax))
    )


def trip_inside(box: Box) -> Column:
    """True when both ends are strictly inside ``box``; null/false otherwise."""
    return point_inside(F.col("origin_coord"), box) & point_inside(F.col("destination_coord"), box)


def trips_in_bbox(trips: DataFrame, box: Box | tuple = DEFAULT_BOX) -> DataFrame:
    """Trips with both ends strictly inside the box, points flattened."""
    box = check_box(box)
    return trips.where(trip_inside(box)).select(
        "id",
        "region",
        "datetime",
        "datasource",
        *flat_coordinates("origin", F.col("origin_coord")),
        *flat_coordinates("destination", F.col("destination_coord")),
    )


def inside_sql(p: str, box: Box) -> str:
    return (
        f"{p}.lon > {box.xmin} AND {p}.lon < {box.xmax} "
        f"AND {p}.lat > {box.ymin} AND {p}.lat < {box.ymax}"
    )


TRIPS_IN_BBOX_SQL = f"""
SELECT id, region, datetime, datasource, origin_coord.lon AS origin_lon, origin_coord.lat AS origin_lat,
       destination_coord.lon AS destination_lon, destination_coord.lat AS destination_lat
FROM trip
WHERE {inside_sql('origin_coord', DEFAULT_BOX)} AND {inside_sql('destination_coord', DEFAULT_BOX)}
"""
