"""Upload bookkeeping: received uploads, per-upload status and topic messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.operators.lines import BROADCAST_UPLOADS, is_header
from wayfarer.session import ensure_checkpoint_dir

DEFAULT_TOPIC = "trips-in"


def tag_uploads(uploads: DataFrame) -> DataFrame:
    """Each received upload once, with its id, file name and arrival time.

    Listing rows of one upload are identical copies, so any one stands for it.
    """
    return uploads.dropDuplicates(["upload_id"]).select("upload_id", "filename", "received_at")


TAG_UPLOADS_SQL = """
SELECT DISTINCT upload_id, filename, received_at FROM uploads
"""


def upload_counts(judged: DataFrame) -> DataFrame:
    """Per upload: queued (non-header) lines as ``count``, accepted and rejected.

    Header lines are among the judged rows, so an upload made only of
    header lines appears with zeros.  ``count = accepted + rejected`` by
    construction.
    """
    queued = ~F.col("is_header")
    return judged.groupBy("upload_id").agg(
        F.count_if(queued).alias("count"),
        F.count_if(queued & F.col("reject_reason").isNull()).alias("accepted"),
        F.count_if(queued & F.col("reject_reason").isNotNull()).alias("rejected"),
    )


def status_rows(counts: DataFrame, uploads: DataFrame | None, status: Column, start: Column,
                end: Column, batch_id: int | None = None) -> DataFrame:
    """Status table rows from per-upload counts.

    File names come from the uploads listing, restricted first to the uploads
    being reported (a semi-join that adaptive execution broadcasts when the
    batch is small), so a micro-batch never deduplicates the whole listing.
    """
    if uploads is not None:
        reported = uploads.join(counts.select("upload_id"), "upload_id", "left_semi")
        names = reported.dropDuplicates(["upload_id"]).select("upload_id", "filename")
        counts = counts.join(names, "upload_id", "left")
    else:
        counts = counts.withColumn("filename", F.lit(None).cast("string"))
    return counts.select(
        start.alias("start_date"),
        F.col("upload_id").alias("id"),
        F.col("count").cast("long").alias("count"),
        status.alias("status"),
        end.alias("end_date"),
        "filename",
        F.col("count").cast("long").alias("lines"),
        F.col("accepted").cast("long").alias("accepted"),
        F.col("rejected").cast("long").alias("rejected"),
        F.lit(batch_id).cast("long").alias("batch_id"),
    )


def trip_messages_for_lines(lines: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Topic messages for every non-header line, tagged with upload and line total.

    The value is the line exactly as stored (a trailing CR kept).  The line
    totals, one row per upload, are added up first and sent to every task if
    they are few enough, so that the text isn't shuffled.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    sent = lines.where(~is_header(F.col("value")))
    totals = sent.groupBy("upload_id").agg(F.count(F.lit(1)).alias("_total")).checkpoint(eager=True)
    if totals.count() <= BROADCAST_UPLOADS:
        totals = F.broadcast(totals)
    headers = F.array(
        F.struct(F.lit("upload_id").alias("key"), F.encode("upload_id", "UTF-8").alias("value")),
        F.struct(
            F.lit("line_total").alias("key"),
            F.encode(F.col("_total").cast("string"), "UTF-8").alias("value"),
        ),
    )
    return sent.join(totals, "upload_id").select(
        "upload_id",
        "line_no",
        F.lit(None).cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        headers.alias("headers"),
    )
