"""Where and when each datasource reports, to spot feeds that stop."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.functions.times import week_start


def datasource_coverage(trips: DataFrame) -> DataFrame:
    """Per datasource and region: trips, share of the region's trips, and weeks.

    ``weeks`` lists the Mondays (UTC) of weeks with a dated trip, ascending.
    ``silent_weeks`` counts the weeks from the last of them to the week of the
    latest trip in the table: 0 while the feed still reports, null without any
    dated trip.  Only one row for each pair and task is shuffled.
    """
    week = week_start(F.col("datetime")).cast("date")
    pairs = trips.groupBy("datasource", "region").agg(
        F.count(F.lit(1)).alias("trip_count"), F.sort_array(F.collect_set(week)).alias("weeks")
    )
    latest = trips.agg(F.max("datetime").alias("_latest"))
    region_total = F.sum("trip_count").over(Window.partitionBy("region"))
    silent = F.datediff(week_start(F.col("_latest")).cast("date"), F.array_max("weeks")) / 7
    return pairs.join(F.broadcast(latest)).select(
        "datasource",
        "region",
        "trip_count",
        (F.col("trip_count") / region_total).alias("region_share"),
        "weeks",
        silent.cast("long").alias("silent_weeks"),
    )


DATASOURCE_COVERAGE_SQL = """
WITH pairs AS (
  SELECT datasource, region, count(*) AS trip_count,
         list_sort(coalesce(list(DISTINCT CAST(date_trunc('week', datetime AT TIME ZONE 'UTC') AS DATE))
                            FILTER (WHERE datetime IS NOT NULL), [])) AS weeks
  FROM trip GROUP BY datasource, region
), latest AS (
  SELECT CAST(date_trunc('week', max(datetime) AT TIME ZONE 'UTC') AS DATE) AS week FROM trip
)
SELECT datasource, region, trip_count,
       trip_count / sum(trip_count) OVER (PARTITION BY region) AS region_share, weeks,
       CAST(date_diff('day', list_max(weeks), week) // 7 AS BIGINT) AS silent_weeks
FROM pairs, latest
"""
