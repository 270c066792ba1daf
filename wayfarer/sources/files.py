"""Uploaded files in a landing folder, read as tagged text lines.

Each file is one upload.  Its id is derived from the file's path and
modification time (a per-row ``uuid()`` would differ between tasks and
replays), so reading the same landed file again yields the same id, and a
file landed again under a new name is a new upload.  Lines keep everything
but the line feed; a carriage return stays and is removed by the ingest.

A large file is read by several tasks, each from its own stretch of bytes, so a
file may have any size.  The lines of each stretch are counted first; a line's
number is its place in its stretch plus the lines of the stretches before.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from wayfarer.session import ensure_checkpoint_dir

# Stretches whose line counts are sent to every task; beyond it they are joined
# by a shuffle.
BROADCAST_STRETCHES = 1_000_000


def _upload_id(path: Column, modified_at: Column) -> Column:
    return F.sha2(F.concat_ws("|", path, modified_at.cast("string")), 256)


def _file_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Every line with its file and the first byte of the stretch it was read from."""
    meta = F.col("_metadata")
    return reader.format("text").option("lineSep", "\n").load(path).select(
        meta["file_path"].alias("file_path"),
        meta["file_name"].alias("filename"),
        meta["file_modification_time"].alias("modified_at"),
        meta["file_block_start"].alias("first_byte"),
        "value",
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """``(upload_id, filename, line_no, value)`` of lines as read from whole files.

    The lines of a stretch are in one partition, in order.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    stretch = ["file_path", "first_byte"]
    placed = lines.withColumn("_place", F.monotonically_increasing_id())
    counts = placed.groupBy(*stretch, "filename", "modified_at").agg(
        F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_lines")
    ).checkpoint(eager=True)
    earlier = Window.partitionBy("file_path").orderBy("first_byte").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        *stretch,
        "filename",
        _upload_id(F.col("file_path"), F.col("modified_at")).alias("upload_id"),
        (F.coalesce(F.sum("_lines").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_start"),
    )
    if counts.count() <= BROADCAST_STRETCHES:
        starts = F.broadcast(starts)
    return placed.drop("filename").join(starts, stretch).select(
        "upload_id", "filename", (F.col("_start") + F.col("_place")).alias("line_no"), "value"
    )


def read_upload_files(spark: SparkSession, path: str) -> DataFrame:
    """``(upload_id, filename, line_no, value)`` for every line of every landed file."""
    return number_lines(_file_lines(spark.read, path))


def stream_upload_files(spark: SparkSession, path: str) -> DataFrame:
    """The lines of files as they land, for a function made by :func:`with_numbered_lines`."""
    return _file_lines(spark.readStream, path)


def with_numbered_lines(process: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function that numbers the lines first; a file lands in one batch as a whole."""
    return lambda batch, batch_id: process(number_lines(batch).drop("filename"), batch_id)


def tag_upload_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per landed file: its upload id and name, as returned to the uploader.  Contents aren't read."""
    meta = F.col("_metadata")
    return spark.read.format("binaryFile").load(path).select(
        _upload_id(meta["file_path"], meta["file_modification_time"]).alias("upload_id"),
        meta["file_name"].alias("filename"),
        meta["file_path"].alias("file_path"),
        meta["file_size"].alias("size_bytes"),
        meta["file_modification_time"].alias("modified_at"),
    )
