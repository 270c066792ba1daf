"""Similar-trip groups, hourly profiles, duplicates and cheap distinct counts.

Trips are similar when they share the grid cell of the origin, the grid cell
of the destination and the UTC hour of day.  Direction matters; region, date
and datasource do not.  All groupings are partial-aggregated on the map side,
so a hot spot holding a large share of the trips shuffles one row per map
partition and key, not its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.functions.cells import grid_cell
from wayfarer.functions.times import hour_of_day
from wayfarer.operators.enrich import CELL_SQL
from wayfarer.session import ensure_checkpoint_dir

# log2 of the HLL sketch size: 2**14 buckets, a relative standard error of
# about 0.8 percent, so a 5 percent bound is over six standard errors.
SKETCH_LG_K = 14
# Groups whose estimate is at or below this are recounted exactly, which makes
# every true count up to 100 exact whatever the sketch's error.
EXACT_BELOW = 200
# Lists of small groups up to this length are broadcast.
BROADCAST_GROUPS = 100_000

_KEY = ["origin_cell", "destination_cell", "hour_day"]


def similar_trip_keys(trips: DataFrame) -> DataFrame:
    """Trips with both points and a time, keyed by grid cells and UTC hour."""
    return trips.where(
        F.col("origin_coord").isNotNull()
        & F.col("destination_coord").isNotNull()
        & F.col("datetime").isNotNull()
    ).select(
        "region",
        grid_cell(F.col("origin_coord")).alias("origin_cell"),
        grid_cell(F.col("destination_coord")).alias("destination_cell"),
        hour_of_day(F.col("datetime")).alias("hour_day"),
    )


def similar_trip_groups(trips: DataFrame) -> DataFrame:
    """Trips per (origin cell, destination cell, hour)."""
    return similar_trip_keys(trips).groupBy(*_KEY).agg(F.count(F.lit(1)).alias("trip_count"))


_KEYS_SQL = f"""
SELECT region, {CELL_SQL.format(p='origin_coord')} AS origin_cell,
       {CELL_SQL.format(p='destination_coord')} AS destination_cell,
       CAST(hour(datetime AT TIME ZONE 'UTC') AS SMALLINT) AS hour_day
FROM trip
WHERE origin_coord IS NOT NULL AND destination_coord IS NOT NULL AND datetime IS NOT NULL
"""

SIMILAR_TRIP_GROUPS_SQL = f"""
SELECT origin_cell, destination_cell, hour_day, count(*) AS trip_count
FROM ({_KEYS_SQL}) GROUP BY origin_cell, destination_cell, hour_day
"""


def top_similar_groups(trips: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` largest similar-trip groups of each region.

    The per-region numbering is a window with a rank filter, which Spark
    plans as a group limit applied before the shuffle: each map partition
    passes on at most ``k`` groups per region.
    """
    counts = similar_trip_keys(trips).groupBy("region", *_KEY).agg(
        F.count(F.lit(1)).alias("trip_count")
    )
    order = Window.partitionBy("region").orderBy(F.desc("trip_count"), *[F.asc(c) for c in _KEY])
    return (
        counts.withColumn("pos", F.row_number().over(order))
        .where(F.col("pos") <= k)
        .select("region", F.col("pos").cast("int").alias("pos"), *_KEY, "trip_count")
    )


TOP_SIMILAR_GROUPS_SQL = f"""
SELECT region, CAST(pos AS INTEGER) AS pos, origin_cell, destination_cell, hour_day, trip_count
FROM (
  SELECT *, row_number() OVER (PARTITION BY region ORDER BY trip_count DESC, origin_cell,
                                destination_cell, hour_day) AS pos
  FROM (SELECT region, origin_cell, destination_cell, hour_day, count(*) AS trip_count
        FROM ({_KEYS_SQL}) GROUP BY ALL)
)
WHERE pos <= 3
"""


def hourly_trip_profile(trips: DataFrame) -> DataFrame:
    """Trips per region and UTC hour, with each hour's share of the region."""
    counts = (
        trips.where(F.col("datetime").isNotNull())
        .groupBy("region", hour_of_day(F.col("datetime")).alias("hour_day"))
        .agg(F.count(F.lit(1)).alias("trip_count"))
    )
    region_total = F.sum("trip_count").over(Window.partitionBy("region"))
    return counts.withColumn("share", F.col("trip_count") / region_total)


HOURLY_TRIP_PROFILE_SQL = """
SELECT region, hour_day, trip_count, trip_count / sum(trip_count) OVER (PARTITION BY region) AS share
FROM (
  SELECT region, CAST(hour(datetime AT TIME ZONE 'UTC') AS SMALLINT) AS hour_day, count(*) AS trip_count
  FROM trip WHERE datetime IS NOT NULL GROUP BY ALL
)
"""


def sketched_distinct(rows: DataFrame, group: str, value, out: str) -> DataFrame:
    """Estimated distinct ``value`` count per ``group``.

    Each map task folds its rows into one HLL sketch per group (a few
    kilobytes, whatever the number of rows), and only the sketches shuffle.
    ``value`` must be a BIGINT, INT or STRING column.
    """
    return rows.groupBy(group).agg(F.hll_sketch_estimate(F.hll_sketch_agg(value, SKETCH_LG_K)).alias(out))


def approx_distinct_per_group(rows: DataFrame, group: str, value, out: str) -> DataFrame:
    """Distinct ``value`` count per ``group``: a sketch, made exact when small.

    Groups whose estimate is small are recounted exactly.  Only their rows pass
    the semi-join; the groups are broadcast unless there are very many.
    """
    keyed = rows.select(group, value.alias("_v"))
    ensure_checkpoint_dir(rows.sparkSession)
    sketched = sketched_distinct(keyed, group, F.col("_v"), "_approx").checkpoint()
    small = sketched.where(F.col("_approx") <= EXACT_BELOW).select(group)
    if small.count() <= BROADCAST_GROUPS:
        small = F.broadcast(small)
    exact = (
        keyed.join(small, group, "left_semi")
        .distinct()
        .groupBy(group)
        .agg(F.count(F.lit(1)).alias("_exact"))
    )
    return sketched.join(exact, group, "left").select(
        group, F.coalesce("_exact", "_approx").cast("long").alias(out)
    )


def approx_distinct_cells_per_region(trips: DataFrame) -> DataFrame:
    """Estimated distinct origin cells per region."""
    started = trips.where(F.col("origin_coord").isNotNull())
    return approx_distinct_per_group(
        started, "region", grid_cell(F.col("origin_coord")), "approx_cells"
    )


def packed_group_key(origin_cell, destination_cell, hour_day):
    """One BIGINT per similar-trip key, without collisions.

    Grid cells at 50 per degree are below 2**28 and hours below 2**5, so
    ``origin << 33 | destination << 5 | hour`` is a one-to-one packing.
    """
    return (
        F.shiftleft(origin_cell.cast("long"), 33)
        + F.shiftleft(destination_cell.cast("long"), 5)
        + hour_day.cast("long")
    )


def approx_similar_group_count(trips: DataFrame) -> DataFrame:
    """Estimated distinct similar-trip keys per region."""
    keys = similar_trip_keys(trips)
    packed = packed_group_key(F.col("origin_cell"), F.col("destination_cell"), F.col("hour_day"))
    return sketched_distinct(keys, "region", packed, "approx_groups").select(
        "region", F.col("approx_groups").cast("long")
    )


def trip_content_duplicates(trips: DataFrame) -> DataFrame:
    """Contents stored on two or more rows, with the smallest id and the copy count.

    Grouping treats null as equal to null, as content comparison requires.
    """
    content = ["region", "datetime", "datasource", "origin_coord", "destination_coord"]
    return (
        trips.groupBy(*content)
        .agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select("first_id", "region", "datasource", "datetime", "copies")
    )


TRIP_CONTENT_DUPLICATES_SQL = """
SELECT min(id) AS first_id, region, datasource, datetime, count(*) AS copies
FROM trip
GROUP BY region, datetime, datasource, origin_coord, destination_coord
HAVING count(*) >= 2
"""
