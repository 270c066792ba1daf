"""Jobs over uploaded lines: reading, headers, fields, parsing and validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayfarer.operators import lines as line_ops
from wayfarer.operators import validate
from wayfarer.session import new_run_dir, prepare
from wayfarer.sources.tables import read_table


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(prepare(spark), folder, "upload_lines")


def read_trip_lines(spark: SparkSession, folder: str) -> DataFrame:
    return line_ops.read_trip_lines(_lines(spark, folder))


def drop_header_lines(spark: SparkSession, folder: str) -> DataFrame:
    return line_ops.drop_header_lines(_lines(spark, folder))


def split_trip_fields(spark: SparkSession, folder: str) -> DataFrame:
    return line_ops.split_trip_fields(_lines(spark, folder))


def upload_running_count(spark: SparkSession, folder: str) -> DataFrame:
    return line_ops.upload_running_count(_lines(spark, folder))


def with_trip_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    return validate.with_trip_timestamps(_lines(spark, folder))


def with_trip_points(spark: SparkSession, folder: str) -> DataFrame:
    return validate.with_trip_points(_lines(spark, folder))


def validate_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every line, keep the rejected ones in a table, return the judgements."""
    out = new_run_dir(spark, "validate_trips")
    validate.write_judgements(_lines(spark, folder), out)
    return spark.read.parquet(f"{out}/judgements").select("upload_id", "line_no", "reject_reason")


def reject_report(spark: SparkSession, folder: str) -> DataFrame:
    return validate.reject_report(_lines(spark, folder))


def upload_reject_rates(spark: SparkSession, folder: str) -> DataFrame:
    return validate.upload_reject_rates(_lines(spark, folder))
