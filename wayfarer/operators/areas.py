"""Trips matched with many boxes at once.

Boxes may overlap and differ in size from a street to the world.  Each box is
listed under the one-degree cells that it touches, and a point is tested only
against the boxes of its own cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.functions.points import flat_coordinates

BOUNDS = ["xmin", "ymin", "xmax", "ymax"]

# Upper bound on the rows of the table of boxes by one-degree cell that is
# broadcast; beyond it the join shuffles on the cell instead.
BROADCAST_CELL_LIMIT = 2_000_000


def is_box() -> Column:
    """Whether an area is a box: no region, and four bounds in order.  Null counts as not."""
    return F.coalesce(F.col("region").isNull() & (F.col("xmin") < F.col("xmax")) & (F.col("ymin") < F.col("ymax")), F.lit(False))


def is_region() -> Column:
    """Whether an area is a region: its name and no bounds."""
    unbounded = F.coalesce(*BOUNDS).isNull()
    return F.col("region").isNotNull() & unbounded


def _degree(coordinate: str, most: int) -> Column:
    """The one-degree cell of a coordinate; all beyond ``most`` share the outermost."""
    return F.floor(F.greatest(F.least(F.col(coordinate), F.lit(float(most))), F.lit(float(-most))))


def boxes_by_degree(boxes: DataFrame) -> DataFrame:
    """Each box once for every one-degree cell that it touches, broadcast if that is few rows."""
    cells = boxes.select(
        "area_id", *BOUNDS,
        F.explode(F.sequence(_degree("xmin", 180), _degree("xmax", 180))).alias("_x"),
        _degree("ymin", 90).alias("_from"), _degree("ymax", 90).alias("_to"),
    ).select("area_id", *BOUNDS, "_x", F.explode(F.sequence("_from", "_to")).alias("_y"))
    return F.broadcast(cells) if cells.count() <= BROADCAST_CELL_LIMIT else cells


def inside(end: str) -> Column:
    """Whether an end is strictly inside the row's bounds."""
    lon, lat = F.col(f"{end}_lon"), F.col(f"{end}_lat")
    return (lon > F.col("xmin")) & (lon < F.col("xmax")) & (lat > F.col("ymin")) & (lat < F.col("ymax"))


def with_boxes_of(trips: DataFrame, by_degree: DataFrame, end: str) -> DataFrame:
    """``trips`` once for every box that the given end, ``origin`` or ``destination``, is strictly inside of."""
    keyed = trips.withColumns({"_x": _degree(f"{end}_lon", 180), "_y": _degree(f"{end}_lat", 90)})
    return keyed.join(by_degree, ["_x", "_y"]).where(inside(end)).drop("_x", "_y")


def end_points(trips: DataFrame) -> DataFrame:
    """The four coordinates of each trip as plain columns."""
    return trips.select(
        *flat_coordinates("origin", F.col("origin_coord")), *flat_coordinates("destination", F.col("destination_coord"))
    )


def area_flow_matrix(trips: DataFrame, areas: DataFrame) -> DataFrame:
    """Trips from each box to each box, for pairs with at least one.

    A trip counts for every box around its origin together with every box
    around its destination, also where both are the same.  Edges are outside.
    With the boxes broadcast, one pass over the trips counts all pairs, and
    only one row for each pair and task is shuffled.
    """
    by_degree = boxes_by_degree(areas.where(is_box()))
    from_area = with_boxes_of(end_points(trips), by_degree, "origin").select(
        F.col("area_id").alias("origin_area_id"), "destination_lon", "destination_lat"
    )
    return (
        with_boxes_of(from_area, by_degree, "destination")
        .groupBy("origin_area_id", F.col("area_id").alias("destination_area_id"))
        .agg(F.count(F.lit(1)).alias("trip_count"))
    )


AREA_FLOW_MATRIX_SQL = """
WITH box AS (
  SELECT * FROM areas WHERE region IS NULL AND xmin < xmax AND ymin < ymax
)
SELECT a.area_id AS origin_area_id, b.area_id AS destination_area_id, count(*) AS trip_count
FROM trip t
JOIN box a ON t.origin_coord.lon > a.xmin AND t.origin_coord.lon < a.xmax
          AND t.origin_coord.lat > a.ymin AND t.origin_coord.lat < a.ymax
JOIN box b ON t.destination_coord.lon > b.xmin AND t.destination_coord.lon < b.xmax
          AND t.destination_coord.lat > b.ymin AND t.destination_coord.lat < b.ymax
GROUP BY ALL
"""
