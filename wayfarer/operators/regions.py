"""Region-level analytics over the stored trips.

Regions and datasources are compared exactly as stored: case, spaces,
control characters and Unicode form all matter, and the empty string is a
value like any other.  Every aggregate here is algebraic (count, max), so
Spark combines partial results on the map side and a region holding a third
of all trips costs no more shuffle than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.operators.ranking import positions

DEFAULT_DATASOURCE = "cheap_mobile"
DEFAULT_TOP_K = 2


def region_stats(trips: DataFrame) -> DataFrame:
    """``(region, trip_count, max_date)`` in one aggregate over one scan."""
    return trips.groupBy("region").agg(
        F.count(F.lit(1)).alias("trip_count"), F.max("datetime").alias("max_date")
    )


def region_trip_counts(trips: DataFrame) -> DataFrame:
    """Trips per region, every row counted."""
    return trips.groupBy("region").agg(F.count(F.lit(1)).alias("trip_count"))


REGION_TRIP_COUNTS_SQL = """
SELECT region, count(*) AS trip_count FROM trip GROUP BY region
"""


def region_latest_time(trips: DataFrame) -> DataFrame:
    """Latest non-null trip time per region (null when all are null)."""
    return trips.groupBy("region").agg(F.max("datetime").alias("max_date"))


REGION_LATEST_TIME_SQL = """
SELECT region, max(datetime) AS max_date FROM trip GROUP BY region
"""


def distinct_regions(trips: DataFrame) -> DataFrame:
    """Each region value once."""
    return trips.select("region").distinct()


DISTINCT_REGIONS_SQL = """
SELECT DISTINCT region FROM trip
"""


def rank_regions(trips: DataFrame) -> DataFrame:
    """``(pos, region, trip_count)``: gap-free positions by falling count, ties by name."""
    ranked = positions(
        region_trip_counts(trips), [F.desc("trip_count"), F.asc("region")], "pos"
    )
    return ranked.select(F.col("pos").cast("int").alias("pos"), "region", "trip_count")


RANK_REGIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY trip_count DESC, region ASC) AS INTEGER) AS pos,
       region, trip_count
FROM (SELECT region, count(*) AS trip_count FROM trip GROUP BY region)
"""


def top_regions(trips: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """The ``k`` busiest regions with positions 1..k.

    Spark plans ``orderBy().limit(k)`` as a per-partition top-k followed by a
    merge of at most k rows per partition.  The numbering then runs over
    those k rows only.
    """
    top = region_stats(trips).orderBy(F.desc("trip_count"), F.asc("region")).limit(k)
    in_order = Window.orderBy(F.desc("trip_count"), F.asc("region"))
    return top.select(
        F.row_number().over(in_order).cast("int").alias("pos"), "region", "trip_count", "max_date"
    )


TOP_REGIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY trip_count DESC, region ASC) AS INTEGER) AS pos,
       region, trip_count
FROM (SELECT region, count(*) AS trip_count FROM trip GROUP BY region)
QUALIFY pos <= 2
"""


def trips_in_top_regions(trips: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Every trip of the ``k`` busiest regions, null times included.

    The top regions are at most ``k`` rows, so they are broadcast.
    """
    top = top_regions(trips, k).select("region")
    return trips.join(F.broadcast(top), "region").select("id", "region", "datetime", "datasource")


TRIPS_IN_TOP_REGIONS_SQL = """
WITH top AS (
  SELECT region FROM (SELECT region, count(*) AS trip_count FROM trip GROUP BY region)
  ORDER BY trip_count DESC, region ASC LIMIT 2
)
SELECT t.id, t.region, t.datetime, t.datasource FROM trip t JOIN top USING (region)
"""


def latest_trips_per_region(trips: DataFrame) -> DataFrame:
    """All trips at their region's latest time, ties included.

    One scan: the trips of a region are ranked by falling time and those of
    rank 1 stay.  Spark cuts each task's rows to those ranks before the shuffle,
    so a hot region moves a few rows for each task.
    """
    newest = Window.partitionBy("region").orderBy(F.desc("datetime"))
    return (
        trips.where(F.col("datetime").isNotNull())
        .select("id", "region", "datetime", "datasource", F.rank().over(newest).alias("_rank"))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


LATEST_TRIPS_PER_REGION_SQL = """
SELECT t.id, t.region, t.datetime, t.datasource
FROM trip t
JOIN (SELECT region, max(datetime) AS max_date FROM trip GROUP BY region) m
  ON t.region = m.region AND t.datetime = m.max_date
"""


def latest_datasource_top_regions(trips: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Datasource of the latest trip(s) in each of the ``k`` busiest regions.

    One aggregate gives each region's count and latest time together; the top
    ``k`` of it (at most k rows) are broadcast and joined back to the trips
    on ``(region, datetime)``.  Trips tied at the latest instant all appear,
    identical pairs repeated; a top region whose times are all null yields
    nothing and is not replaced.
    """
    top = (
        top_regions(trips, k)
        .where(F.col("max_date").isNotNull())
        .select("region", F.col("max_date").alias("datetime"))
    )
    return trips.join(F.broadcast(top), ["region", "datetime"]).select("datasource", "region")


LATEST_DATASOURCE_TOP_REGIONS_SQL = """
WITH stats AS (
  SELECT region, count(*) AS trip_count, max(datetime) AS max_date FROM trip GROUP BY region
), top AS (
  SELECT region, max_date FROM stats ORDER BY trip_count DESC, region ASC LIMIT 2
)
SELECT t.datasource, t.region
FROM trip t JOIN top ON t.region = top.region AND t.datetime = top.max_date
"""


def latest_datasource_all_regions(trips: DataFrame) -> DataFrame:
    """Datasource of the latest trip(s) of every region."""
    return latest_trips_per_region(trips).select("datasource", "region")


LATEST_DATASOURCE_ALL_REGIONS_SQL = """
SELECT t.datasource, t.region
FROM trip t
JOIN (SELECT region, max(datetime) AS max_date FROM trip GROUP BY region) m
  ON t.region = m.region AND t.datetime = m.max_date
"""


def filter_datasource(trips: DataFrame, name: str = DEFAULT_DATASOURCE) -> DataFrame:
    """Trips of one datasource, matched byte for byte."""
    return trips.where(F.col("datasource") == F.lit(name)).select(
        "id", "region", "datetime", "datasource"
    )


FILTER_DATASOURCE_SQL = """
SELECT id, region, datetime, datasource FROM trip WHERE datasource = 'cheap_mobile'
"""


def regions_for_datasource(trips: DataFrame, name: str = DEFAULT_DATASOURCE) -> DataFrame:
    """Distinct regions in which one datasource appears."""
    return trips.where(F.col("datasource") == F.lit(name)).select("region").distinct()


REGIONS_FOR_DATASOURCE_SQL = """
SELECT DISTINCT region FROM trip WHERE datasource = 'cheap_mobile'
"""


def regions_for_all_datasources(trips: DataFrame) -> DataFrame:
    """Every distinct ``(datasource, region)`` pair."""
    return trips.select("datasource", "region").distinct()


REGIONS_FOR_ALL_DATASOURCES_SQL = """
SELECT DISTINCT datasource, region FROM trip
"""


def region_datasource_counts(trips: DataFrame) -> DataFrame:
    """Trips and latest time per ``(region, datasource)``."""
    return trips.groupBy("region", "datasource").agg(
        F.count(F.lit(1)).alias("trip_count"), F.max("datetime").alias("latest")
    )


REGION_DATASOURCE_COUNTS_SQL = """
SELECT region, datasource, count(*) AS trip_count, max(datetime) AS latest
FROM trip GROUP BY region, datasource
"""
