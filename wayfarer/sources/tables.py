"""Batch and streaming scans of the stored tables.

Every table is one Parquet dataset ``<folder>/<name>.parquet`` read with the
fixed schema from :mod:`wayfarer.schema`.  Column pruning and filter
pushdown are left to Catalyst: callers select and filter after the scan and
the Parquet reader sees only the columns and predicates they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayfarer import schema


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one stored table with its fixed schema."""
    return spark.read.schema(schema.TABLES[name]).parquet(table_path(folder, name))


def scan_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The stored trips table, every row and column as stored, in stored order."""
    return read_table(spark, folder, "trip").select(*schema.TRIP.fieldNames())


# Files that one micro-batch of a stored table reads at most.
FILES_PER_TRIGGER = 256


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    max_files_per_trigger: int = FILES_PER_TRIGGER,
) -> DataFrame:
    """Read a stored table, a single file or a folder of files, as a stream.

    The file source refuses the path of a single file but takes a pattern, so
    the table's path is written as a pattern that only it matches.
    """
    reader = spark.readStream.schema(schema.TABLES[name])
    return reader.option("maxFilesPerTrigger", str(max_files_per_trigger)).parquet(
        f"{folder.rstrip('/')}/{name}.parque[t]"
    )


def stream_folder(
    spark: SparkSession,
    folder: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a landing folder of Parquet files of one table as a stream."""
    reader = spark.readStream.schema(schema.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def create_trip_table(spark: SparkSession, path: str) -> None:
    """Replace whatever is at ``path`` with an empty trips table."""
    spark.createDataFrame([], schema.TRIP).write.mode("overwrite").parquet(path)


def append_trips(trips: DataFrame, path: str) -> None:
    """Append trips to the table at ``path``; repeated content is kept, only ids are unique."""
    trips.select(*schema.TRIP.fieldNames()).write.mode("append").parquet(path)
