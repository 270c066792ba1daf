"""Derived trip columns: hour of day, grid cells, flat coordinates, backfill.

The stored table keeps an origin cell, a destination cell and an hour per
trip so that similar trips share a key.  These are plain projections: no
join and no shuffle, so they run inside one whole-stage-codegen span and can
sit in front of a streaming sink as well as a batch write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.functions.cells import CELLS_PER_DEGREE, grid_cell
from wayfarer.functions.points import flat_coordinates
from wayfarer.functions.times import hour_of_day

CELL_SQL = "CAST((floor({p}.lat * 50) + 4500) * 18001 + floor({p}.lon * 50) + 9000 AS BIGINT)"


def with_hour_of_day(trips: DataFrame) -> DataFrame:
    """``(id, hour_day)`` recomputed from the UTC time; null for a null time."""
    return trips.select("id", hour_of_day(F.col("datetime")).alias("hour_day"))


WITH_HOUR_OF_DAY_SQL = """
SELECT id, CAST(hour(datetime AT TIME ZONE 'UTC') AS SMALLINT) AS hour_day FROM trip
"""


def with_spatial_cells(trips: DataFrame, per_degree: int = CELLS_PER_DEGREE) -> DataFrame:
    """``(id, origin_cell, destination_cell)`` on the square grid."""
    return trips.select(
        "id",
        grid_cell(F.col("origin_coord"), per_degree).alias("origin_cell"),
        grid_cell(F.col("destination_coord"), per_degree).alias("destination_cell"),
    )


WITH_SPATIAL_CELLS_SQL = f"""
SELECT id, {CELL_SQL.format(p='origin_coord')} AS origin_cell,
       {CELL_SQL.format(p='destination_coord')} AS destination_cell
FROM trip
"""


def enrich(trips: DataFrame, per_degree: int = CELLS_PER_DEGREE) -> DataFrame:
    """Replace hour and cells of every trip with recomputed values."""
    return trips.withColumns(
        {
            "hour_day": hour_of_day(F.col("datetime")),
            "origin_cell": grid_cell(F.col("origin_coord"), per_degree),
            "destination_cell": grid_cell(F.col("destination_coord"), per_degree),
        }
    )


def flatten_coordinates(trips: DataFrame) -> DataFrame:
    """Both points as four numeric columns; a null point gives two nulls."""
    return trips.select(
        "id",
        "region",
        "datasource",
        *flat_coordinates("origin", F.col("origin_coord")),
        *flat_coordinates("destination", F.col("destination_coord")),
    )


FLATTEN_COORDINATES_SQL = """
SELECT id, region, datasource, origin_coord.lon AS origin_lon, origin_coord.lat AS origin_lat,
       destination_coord.lon AS destination_lon, destination_coord.lat AS destination_lat
FROM trip
"""


def pending_enrichment(trips: DataFrame) -> DataFrame:
    """Trips still to enrich: a null origin, destination or hour.

    Null cells alone do not make a row pending, which keeps the test the
    stored table's own trigger used.
    """
    flags = trips.select(
        "id",
        F.col("origin_coord").isNull().alias("origin_missing"),
        F.col("destination_coord").isNull().alias("destination_missing"),
        F.col("hour_day").isNull().alias("hour_missing"),
    )
    return flags.where(
        F.col("origin_missing") | F.col("destination_missing") | F.col("hour_missing")
    )


PENDING_ENRICHMENT_SQL = """
SELECT id, origin_coord IS NULL AS origin_missing, destination_coord IS NULL AS destination_missing,
       hour_day IS NULL AS hour_missing
FROM trip
WHERE origin_coord IS NULL OR destination_coord IS NULL OR hour_day IS NULL
"""


def backfill_enrichment(trips: DataFrame, per_degree: int = CELLS_PER_DEGREE) -> DataFrame:
    """Fill hour and cells of pending rows; complete rows keep every value.

    A row is pending when a point, the hour or a cell is null.  Its three
    derived columns are recomputed (a null input gives null); other rows keep
    their stored cells, even those from an earlier index.  Running it on its
    own output changes nothing.  No join is needed: a per-column choice
    between the stored and the recomputed value replaces the self-join
    update.
    """
    pending = (
        F.col("origin_coord").isNull()
        | F.col("destination_coord").isNull()
        | F.col("hour_day").isNull()
        | F.col("origin_cell").isNull()
        | F.col("destination_cell").isNull()
    )
    fresh = {
        "hour_day": hour_of_day(F.col("datetime")),
        "origin_cell": grid_cell(F.col("origin_coord"), per_degree),
        "destination_cell": grid_cell(F.col("destination_coord"), per_degree),
    }
    return trips.withColumns(
        {name: F.when(pending, value).otherwise(F.col(name)) for name, value in fresh.items()}
    ).select(*trips.columns)


BACKFILL_ENRICHMENT_SQL = f"""
WITH p AS (
  SELECT *, (origin_coord IS NULL OR destination_coord IS NULL OR hour_day IS NULL
             OR origin_cell IS NULL OR destination_cell IS NULL) AS pending
  FROM trip
)
SELECT id, region,
       CASE WHEN pending THEN {CELL_SQL.format(p='origin_coord')} ELSE origin_cell END AS origin_cell,
       CASE WHEN pending THEN {CELL_SQL.format(p='destination_coord')} ELSE destination_cell END
         AS destination_cell,
       CASE WHEN pending THEN CAST(hour(datetime AT TIME ZONE 'UTC') AS SMALLINT) ELSE hour_day END
         AS hour_day,
       datetime, datasource, origin_coord, destination_coord
FROM p
"""


def project_trips(
    trips: DataFrame,
    keep: list[str] | None = None,
    rename: dict[str, str] | None = None,
    drop: list[str] | None = None,
) -> DataFrame:
    """Pick, rename and drop trip columns in one projection.

    ``keep`` selects columns (nested fields such as ``origin_coord.lon`` are
    allowed and named after their last part), ``rename`` maps old names to
    new ones and ``drop`` removes columns.  Only the projected columns are
    read from the scan.
    """
    projected = trips
    if keep is not None:
        projected = projected.select(*[F.col(c).alias(c.split(".")[-1]) for c in keep])
    if rename:
        projected = projected.withColumnsRenamed(rename)
    if drop:
        projected = projected.drop(*drop)
    return projected
