"""Delivering stored trips to an external SQL database over JDBC.

The points are flattened to four numeric columns, text is sent byte for byte
(case, spaces and a trailing CR kept, empty strings stay empty) and times keep
their UTC instant to the microsecond.  Rows are appended in batches by every
task in parallel; a retried task may repeat its rows, so delivery is
at-least-once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.functions.points import flat_coordinates

JDBC_COLUMNS = [
    "id", "region", "origin_cell", "destination_cell", "hour_day", "datetime", "datasource",
    "origin_lon", "origin_lat", "destination_lon", "destination_lat",
]


def flat_trips(trips: DataFrame) -> DataFrame:
    """Stored trips with both points as plain numbers."""
    return trips.select(
        "id", "region", "origin_cell", "destination_cell", "hour_day", "datetime", "datasource",
        *flat_coordinates("origin", F.col("origin_coord")),
        *flat_coordinates("destination", F.col("destination_coord")),
    )


def write_trips_jdbc(
    trips: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    batch_size: int = 10_000,
) -> None:
    """Append ``trips`` to ``table`` at ``url``, points flattened."""
    options = {"batchsize": str(batch_size), **(properties or {})}
    flat_trips(trips).write.mode("append").jdbc(url, table, properties=options)
