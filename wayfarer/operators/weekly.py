"""Weekly series and weekly averages of trips.

Weeks start on Monday 00:00 UTC and a partial week counts as a whole one.
By default the number of weeks spans the first to the last week of the whole
trips table, so a week without a trip in the area counts as zero; the
"active" variants divide by the weeks that hold a counted trip.  Trips
without a time are left out.  Weeks of different years are distinct.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.functions.times import week_start, weeks_between
from wayfarer.operators.areas import boxes_by_degree, end_points, inside, is_box, is_region, with_boxes_of
from wayfarer.operators.spatial import DEFAULT_BOX, Box, check_box, inside_sql, trip_inside
from wayfarer.session import ensure_checkpoint_dir

_WEEK_SQL = "CAST(date_trunc('week', datetime AT TIME ZONE 'UTC') AS DATE)"
_SPAN_SQL = f"""
(SELECT (date_diff('day', min({_WEEK_SQL}), max({_WEEK_SQL})) // 7 + 1) FROM trip)
"""


def weekly_trip_counts(trips: DataFrame) -> DataFrame:
    """Trips per region and calendar week."""
    return (
        trips.where(F.col("datetime").isNotNull())
        .groupBy("region", week_start(F.col("datetime")).alias("week_start"))
        .agg(F.count(F.lit(1)).alias("trip_count"))
    )


WEEKLY_TRIP_COUNTS_SQL = f"""
SELECT region, {_WEEK_SQL} AS week_start, count(*) AS trip_count
FROM trip WHERE datetime IS NOT NULL GROUP BY ALL
"""


def weekly_average_bbox(trips: DataFrame, box: Box | tuple = DEFAULT_BOX) -> DataFrame:
    """One row: trips inside the box, weeks, active weeks and both averages.

    One scan: trips are counted per week with the box test as a conditional
    count, which leaves a handful of rows per week; the span over all weeks
    and the active weeks come from those rows.
    """
    box = check_box(box)
    per_week = (
        trips.where(F.col("datetime").isNotNull())
        .groupBy(week_start(F.col("datetime")).alias("week"))
        .agg(F.count_if(F.coalesce(trip_inside(box), F.lit(False))).alias("n"))
    )
    totals = per_week.agg(
        F.sum("n").alias("trip_count"),
        weeks_between(F.min("week"), F.max("week")).alias("weeks"),
        F.count_if(F.col("n") > 0).alias("active_weeks"),
    )
    return totals.select(
        F.coalesce(F.col("trip_count"), F.lit(0)).cast("long").alias("trip_count"),
        F.coalesce(F.col("weeks"), F.lit(0)).cast("long").alias("weeks"),
        F.col("active_weeks").cast("long").alias("active_weeks"),
        F.try_divide(F.col("trip_count").cast("double"), F.col("weeks")).alias("avg_weekly_trips"),
        F.try_divide(F.col("trip_count").cast("double"), F.col("active_weeks")).alias(
            "avg_active_weekly_trips"
        ),
    )


_BOX_SQL = f"{inside_sql('origin_coord', DEFAULT_BOX)} AND {inside_sql('destination_coord', DEFAULT_BOX)}"

WEEKLY_AVERAGE_BBOX_SQL = f"""
WITH w AS (
  SELECT {_WEEK_SQL} AS week, count(*) FILTER (WHERE {_BOX_SQL}) AS n
  FROM trip WHERE datetime IS NOT NULL GROUP BY 1
), t AS (
  SELECT sum(n) AS trip_count, date_diff('day', min(week), max(week)) // 7 + 1 AS weeks,
         count(*) FILTER (WHERE n > 0) AS active_weeks
  FROM w
)
SELECT CAST(coalesce(trip_count, 0) AS BIGINT) AS trip_count, CAST(coalesce(weeks, 0) AS BIGINT) AS weeks,
       CAST(active_weeks AS BIGINT) AS active_weeks,
       CASE WHEN weeks > 0 THEN trip_count / weeks END AS avg_weekly_trips,
       CASE WHEN active_weeks > 0 THEN trip_count / active_weeks END AS avg_active_weekly_trips
FROM t
"""


def weekly_average_region(trips: DataFrame) -> DataFrame:
    """Per region: dated trips, the table's weeks, active weeks and both averages.

    The trips are read once; the span of weeks comes from the counts per week.
    """
    ensure_checkpoint_dir(trips.sparkSession)
    per_week = (
        trips.groupBy("region", week_start(F.col("datetime")).alias("week"))
        .agg(F.count(F.lit(1)).alias("n"))
        .checkpoint(eager=True)
    )
    per_region = per_week.groupBy("region").agg(
        F.sum(F.when(F.col("week").isNotNull(), F.col("n")).otherwise(0)).alias("trip_count"),
        F.count("week").alias("active_weeks"),
    )
    weeks = per_week.agg(weeks_between(F.min("week"), F.max("week")).alias("weeks")).scalar()
    return per_region.select(
        "region",
        F.col("trip_count").cast("long").alias("trip_count"),
        weeks.cast("long").alias("weeks"),
        F.col("active_weeks").cast("long").alias("active_weeks"),
        F.try_divide(F.col("trip_count").cast("double"), weeks).alias("avg_weekly_trips"),
        F.try_divide(F.col("trip_count").cast("double"), F.col("active_weeks")).alias(
            "avg_active_weekly_trips"
        ),
    )


WEEKLY_AVERAGE_REGION_SQL = f"""
WITH r AS (
  SELECT region, count(datetime) AS trip_count, count(DISTINCT {_WEEK_SQL}) AS active_weeks
  FROM trip GROUP BY region
)
SELECT region, CAST(trip_count AS BIGINT) AS trip_count, CAST({_SPAN_SQL} AS BIGINT) AS weeks,
       CAST(active_weeks AS BIGINT) AS active_weeks,
       trip_count / {_SPAN_SQL} AS avg_weekly_trips,
       CASE WHEN active_weeks > 0 THEN trip_count / active_weeks END AS avg_active_weekly_trips
FROM r
"""


def weekly_average_areas(trips: DataFrame, areas: DataFrame) -> DataFrame:
    """Weekly average trips of every named area, a box or a region.

    One pass counts the trips per box (see :mod:`wayfarer.operators.areas`), and
    one per region, which also gives the span of weeks.
    """
    boxes = areas.where(is_box())
    dated = trips.where(F.col("datetime").isNotNull())
    in_boxes = with_boxes_of(end_points(dated), boxes_by_degree(boxes), "origin").where(inside("destination"))
    ensure_checkpoint_dir(trips.sparkSession)
    regions = (
        dated.groupBy("region")
        .agg(F.count(F.lit(1)).alias("n"), F.min("datetime").alias("first"), F.max("datetime").alias("last"))
        .checkpoint(eager=True)
    )
    in_regions = areas.where(is_region()).join(regions, "region")
    counted = in_boxes.groupBy("area_id").agg(F.count(F.lit(1)).alias("n")).unionByName(in_regions.select("area_id", "n"))
    weeks = regions.agg(weeks_between(week_start(F.min("first")), week_start(F.max("last"))).alias("weeks")).scalar()
    valid = is_box() | is_region()
    return (
        areas.select("area_id", valid.alias("_valid"))
        .join(counted, "area_id", "left")
        .select(
            "area_id",
            F.when(F.col("_valid"), F.coalesce(F.col("n"), F.lit(0))).cast("long").alias("trip_count"),
            weeks.cast("long").alias("weeks"),
        )
        .withColumn("avg_weekly_trips", F.try_divide(F.col("trip_count").cast("double"), F.col("weeks")))
    )


WEEKLY_AVERAGE_AREAS_SQL = f"""
WITH kinds AS (
  SELECT *, CASE
    WHEN region IS NULL AND xmin IS NOT NULL AND ymin IS NOT NULL AND xmax IS NOT NULL
         AND ymax IS NOT NULL AND xmin < xmax AND ymin < ymax THEN 'box'
    WHEN region IS NOT NULL AND xmin IS NULL AND ymin IS NULL AND xmax IS NULL AND ymax IS NULL
         THEN 'region' END AS kind
  FROM areas
), counts AS (
  SELECT a.area_id, count(*) AS n FROM kinds a JOIN trip t
    ON a.kind = 'box' AND t.datetime IS NOT NULL
   AND t.origin_coord.lon > a.xmin AND t.origin_coord.lon < a.xmax
   AND t.origin_coord.lat > a.ymin AND t.origin_coord.lat < a.ymax
   AND t.destination_coord.lon > a.xmin AND t.destination_coord.lon < a.xmax
   AND t.destination_coord.lat > a.ymin AND t.destination_coord.lat < a.ymax
  GROUP BY a.area_id
  UNION ALL
  SELECT a.area_id, count(*) AS n FROM kinds a JOIN trip t
    ON a.kind = 'region' AND t.datetime IS NOT NULL AND t.region = a.region
  GROUP BY a.area_id
)
SELECT k.area_id,
       CAST(CASE WHEN k.kind IS NOT NULL THEN coalesce(c.n, 0) END AS BIGINT) AS trip_count,
       CAST({_SPAN_SQL} AS BIGINT) AS weeks,
       CASE WHEN k.kind IS NOT NULL THEN coalesce(c.n, 0) / {_SPAN_SQL} END AS avg_weekly_trips
FROM kinds k LEFT JOIN counts c USING (area_id)
"""


def weekly_hourly_trip_counts(trips: DataFrame) -> DataFrame:
    """Trips per region, calendar week and UTC hour: the series behind a weekly demand heat map."""
    from wayfarer.functions.times import hour_of_day

    return (
        trips.where(F.col("datetime").isNotNull())
        .groupBy(
            "region",
            week_start(F.col("datetime")).alias("week_start"),
            hour_of_day(F.col("datetime")).alias("hour_day"),
        )
        .agg(F.count(F.lit(1)).alias("trip_count"))
    )


WEEKLY_HOURLY_TRIP_COUNTS_SQL = f"""
SELECT region, {_WEEK_SQL} AS week_start, CAST(hour(datetime AT TIME ZONE 'UTC') AS SMALLINT) AS hour_day,
       count(*) AS trip_count
FROM trip WHERE datetime IS NOT NULL GROUP BY ALL
"""
