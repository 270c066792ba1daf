"""How long the trips of each region are, in a straight line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.operators.ranking import positions

EARTH_RADIUS_KM = 6371.0088
QUANTILES = {"median_km": 0.5, "p90_km": 0.9}


def great_circle_km(a: str, b: str) -> Column:
    """Distance between two points on a sphere, the same in both directions."""
    lat_a, lat_b = F.radians(f"{a}.lat"), F.radians(f"{b}.lat")
    half_lat = F.sin(F.abs(lat_a - lat_b) / 2)
    half_lon = F.sin(F.radians(F.abs(F.col(f"{a}.lon") - F.col(f"{b}.lon"))) / 2)
    part = half_lat * half_lat + F.cos(lat_a) * F.cos(lat_b) * half_lon * half_lon
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(part, F.lit(1.0))))


def _on_earth(point: str) -> Column:
    lon, lat = F.col(f"{point}.lon"), F.col(f"{point}.lat")
    return lon.between(-180.0, 180.0) & lat.between(-90.0, 90.0)  # false for NaN


def region_trip_lengths(trips: DataFrame) -> DataFrame:
    """Per region: trips with two valid points, and mean, median and 0.9 quantile of their length.

    Quantiles are exact, interpolated between neighbours.  The lengths are
    ranked side by side, so a region with most trips isn't gathered anywhere.
    """
    lengths = trips.where(_on_earth("origin_coord") & _on_earth("destination_coord")).select(
        "region", "id", great_circle_km("origin_coord", "destination_coord").alias("km")
    )
    totals = lengths.groupBy("region").agg(F.count(F.lit(1)).alias("trip_count"), F.avg("km").alias("mean_km"))
    ranked = positions(lengths, ["km", "id"], "_rank", ["region"]).join(totals, "region")

    def share(quantile: float) -> Column:
        """How much of a length the quantile takes: all between neighbours add up to 1."""
        place = 1 + F.lit(quantile) * (F.col("trip_count") - 1)
        return F.greatest(1 - F.abs(F.col("_rank") - place), F.lit(0.0))

    return ranked.groupBy("region").agg(
        F.first("trip_count").alias("trip_count"),
        F.first("mean_km").alias("mean_km"),
        *[F.sum(share(q) * F.col("km")).alias(name) for name, q in QUANTILES.items()],
    )
