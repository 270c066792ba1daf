"""Jobs over the status feed received by listeners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.functions.status_json import STATUS_JSON_SCHEMA
from wayfarer.operators import status
from wayfarer.session import new_run_dir, prepare
from wayfarer.sources.tables import read_table


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(prepare(spark), folder, "status_feed")


def load_status_json(spark: SparkSession, folder: str) -> DataFrame:
    return status.load_status_json(_feed(spark, folder))


def status_board(spark: SparkSession, folder: str) -> DataFrame:
    return status.status_board(_feed(spark, folder))


def upload_summary(spark: SparkSession, folder: str) -> DataFrame:
    return status.upload_summary(_feed(spark, folder))


def stalled_uploads(spark: SparkSession, folder: str) -> DataFrame:
    return status.stalled_uploads(_feed(spark, folder))


def upload_queue_rate(spark: SparkSession, folder: str) -> DataFrame:
    return status.upload_queue_rate(_feed(spark, folder))


def export_status_json(spark: SparkSession, folder: str) -> DataFrame:
    """Write one JSON message per distinct event to a text sink and read it back."""
    out = f"{new_run_dir(spark, 'export_status_json')}/messages"
    status.status_messages(_feed(spark, folder)).select("json").write.mode("overwrite").text(out)
    sent = spark.read.text(out).select(F.col("value").alias("json"))
    event = F.from_json("json", STATUS_JSON_SCHEMA)
    return sent.select(
        event["id"].alias("id"), event["status"].alias("status"), event["count"].alias("count"), "json"
    )
