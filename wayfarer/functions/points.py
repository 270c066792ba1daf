"""WKT points and their flat coordinates.

A point is accepted when it is, case-insensitively, an optional
``SRID=4326;`` prefix, ``POINT``, and two decimal numbers (optionally signed,
optionally with an exponent) in parentheses, with spaces allowed around the
parts.  The first number is the longitude.  3-D points, ``POINT EMPTY``, hex
WKB, empty text and coordinates beyond +-180 / +-90 degrees are refused.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.functions.times import MATCH_MARK, is_marked

WKT_POINT_PATTERN = (
    r"(?i)^\s*(?:SRID=4326;)?POINT\s*\(\s*([-+.\de]+)\s+([-+.\de]+)\s*\)\s*\z"
)


def point_from_parts(parts: Column, matched: Column) -> Column:
    """``struct(lon, lat)`` from the materialized number texts; null unless valid."""
    lon = F.get(parts, 0).try_cast("double")
    lat = F.get(parts, 1).try_cast("double")
    in_range = (F.abs(lon) <= 180.0) & (F.abs(lat) <= 90.0)
    point = F.struct(lon.alias("lon"), lat.alias("lat"))
    # The casts run only on matched text, which is almost always numeric.
    return F.when(matched, F.when(F.coalesce(in_range, F.lit(False)), point))


_NUMBERS = MATCH_MARK + "$1 $2"


def with_wkt_point(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add ``out``: the point parsed from column ``text`` (null when refused).

    One regular-expression pass per row: a match is rewritten to a marker
    and the two numbers (see :data:`wayfarer.functions.times.MATCH_MARK`).
    """
    staged = df.withColumn("_point_rewritten", F.regexp_replace(F.col(text), WKT_POINT_PATTERN, _NUMBERS))
    staged = staged.withColumns(
        {
            "_point_parts": F.split(F.substring("_point_rewritten", 2, 1 << 30), " ", -1),
            "_point_ok": is_marked(F.col("_point_rewritten"), F.col(text)),
        }
    )
    return staged.withColumn(
        out, point_from_parts(F.col("_point_parts"), F.col("_point_ok"))
    ).drop("_point_rewritten", "_point_parts", "_point_ok")


def flat_coordinates(prefix: str, point: Column) -> list[Column]:
    """``<prefix>_lon`` and ``<prefix>_lat``; both null for a null point."""
    return [point["lon"].alias(f"{prefix}_lon"), point["lat"].alias(f"{prefix}_lat")]
