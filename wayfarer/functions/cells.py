"""Spatial cells: a square longitude/latitude grid.

The grid has ``n`` cells per degree (50 by default, about 2.2 km by 1.4 km at
50 degrees north).  A point's cell id is

    (floor(lat * n) + 90 n) * (360 n + 1) + floor(lon * n) + 180 n

with the products taken in double precision, so two points share a cell
exactly when both floors agree.  Ids are non-negative and fit in 64 bits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CELLS_PER_DEGREE = 50


def grid_cell(point: Column, per_degree: int = CELLS_PER_DEGREE) -> Column:
    """Grid cell id of a ``struct(lon, lat)``; null for a null point."""
    n = float(per_degree)
    lat_index = F.floor(point["lat"] * F.lit(n)) + F.lit(90 * per_degree)
    lon_index = F.floor(point["lon"] * F.lit(n)) + F.lit(180 * per_degree)
    return (lat_index * F.lit(360 * per_degree + 1) + lon_index).cast("long")
