"""Jobs over the stored trips table: region reports, the flagship, enrichment,
boxes, similar-trip groups, weekly averages and scale-out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayfarer.operators import areas, coverage, enrich, groups, lengths, regions, scale, spatial, weekly
from wayfarer.schema import TRIP
from wayfarer.session import new_run_dir, prepare
from wayfarer.sources.tables import read_table, scan_trips as scan_trip_table


def _trips(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(prepare(spark), folder, "trip")


def latest_datasource_top_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship: datasource of the latest trip in each of the two busiest regions."""
    return regions.latest_datasource_top_regions(_trips(spark, folder))


def latest_datasource_all_regions(spark: SparkSession, folder: str) -> DataFrame:
    return regions.latest_datasource_all_regions(_trips(spark, folder))


def latest_trips_per_region(spark: SparkSession, folder: str) -> DataFrame:
    return regions.latest_trips_per_region(_trips(spark, folder))


def trips_in_top_regions(spark: SparkSession, folder: str) -> DataFrame:
    return regions.trips_in_top_regions(_trips(spark, folder))


def region_trip_counts(spark: SparkSession, folder: str) -> DataFrame:
    return regions.region_trip_counts(_trips(spark, folder))


def region_latest_time(spark: SparkSession, folder: str) -> DataFrame:
    return regions.region_latest_time(_trips(spark, folder))


def distinct_regions(spark: SparkSession, folder: str) -> DataFrame:
    return regions.distinct_regions(_trips(spark, folder))


def rank_regions(spark: SparkSession, folder: str) -> DataFrame:
    return regions.rank_regions(_trips(spark, folder))


def top_regions(spark: SparkSession, folder: str) -> DataFrame:
    return regions.top_regions(_trips(spark, folder)).drop("max_date")


def filter_datasource(spark: SparkSession, folder: str) -> DataFrame:
    return regions.filter_datasource(_trips(spark, folder))


def regions_for_datasource(spark: SparkSession, folder: str) -> DataFrame:
    return regions.regions_for_datasource(_trips(spark, folder))


def regions_for_all_datasources(spark: SparkSession, folder: str) -> DataFrame:
    return regions.regions_for_all_datasources(_trips(spark, folder))


def region_datasource_counts(spark: SparkSession, folder: str) -> DataFrame:
    return regions.region_datasource_counts(_trips(spark, folder))


def scan_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The stored trips, every row and column as stored."""
    return scan_trip_table(prepare(spark), folder)


SCAN_TRIPS_SQL = """
SELECT id, region, origin_cell, destination_cell, hour_day, datetime, datasource,
       origin_coord, destination_coord
FROM trip
"""


# --- enrichment, boxes, groups, weeks and scale ----------------------------

def with_hour_of_day(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.with_hour_of_day(_trips(spark, folder))


def with_spatial_cells(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.with_spatial_cells(_trips(spark, folder))


def flatten_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.flatten_coordinates(_trips(spark, folder))


def pending_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.pending_enrichment(_trips(spark, folder))


def backfill_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Write the enriched trips as a new copy of the table and read it back."""
    out = f"{new_run_dir(spark, 'backfill_enrichment')}/trip"
    enrich.backfill_enrichment(_trips(spark, folder)).write.mode("overwrite").parquet(out)
    return spark.read.schema(TRIP).parquet(out)


def trips_in_bbox(spark: SparkSession, folder: str) -> DataFrame:
    return spatial.trips_in_bbox(_trips(spark, folder))


def similar_trip_groups(spark: SparkSession, folder: str) -> DataFrame:
    return groups.similar_trip_groups(_trips(spark, folder))


def top_similar_groups(spark: SparkSession, folder: str) -> DataFrame:
    return groups.top_similar_groups(_trips(spark, folder))


def hourly_trip_profile(spark: SparkSession, folder: str) -> DataFrame:
    return groups.hourly_trip_profile(_trips(spark, folder))


def approx_distinct_cells_per_region(spark: SparkSession, folder: str) -> DataFrame:
    return groups.approx_distinct_cells_per_region(_trips(spark, folder))


def approx_similar_group_count(spark: SparkSession, folder: str) -> DataFrame:
    return groups.approx_similar_group_count(_trips(spark, folder))


def trip_content_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return groups.trip_content_duplicates(_trips(spark, folder))


def weekly_trip_counts(spark: SparkSession, folder: str) -> DataFrame:
    return weekly.weekly_trip_counts(_trips(spark, folder))


def weekly_average_bbox(spark: SparkSession, folder: str) -> DataFrame:
    return weekly.weekly_average_bbox(_trips(spark, folder))


def weekly_average_region(spark: SparkSession, folder: str) -> DataFrame:
    return weekly.weekly_average_region(_trips(spark, folder))


def area_flow_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Trips from each named box to each other, for transport planning."""
    return areas.area_flow_matrix(_trips(spark, folder), read_table(spark, folder, "areas"))


def weekly_average_areas(spark: SparkSession, folder: str) -> DataFrame:
    return weekly.weekly_average_areas(_trips(spark, folder), read_table(spark, folder, "areas"))


def jitter_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    return scale.jitter_coordinates(_trips(spark, folder))


def scale_out_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Expand the trips tenfold, write the expanded table and read it back."""
    out = f"{new_run_dir(spark, 'scale_out_trips')}/trip"
    scale.scale_out_trips(_trips(spark, folder)).write.mode("overwrite").parquet(out)
    return spark.read.schema(scale.SCALED_SCHEMA).parquet(out)


def weekly_hourly_trip_counts(spark: SparkSession, folder: str) -> DataFrame:
    return weekly.weekly_hourly_trip_counts(_trips(spark, folder))


def datasource_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return coverage.datasource_coverage(_trips(spark, folder))


def region_trip_lengths(spark: SparkSession, folder: str) -> DataFrame:
    return lengths.region_trip_lengths(_trips(spark, folder))
