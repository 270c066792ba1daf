"""Upload text as lines: line ends, header lines, fields and running counts.

A line is a header when it contains the header text anywhere, so a header
after a byte-order mark, behind a comment sign, with an extra column or
repeated mid-file is dropped too, and a file without a header loses nothing.
Fields are split on every comma: quotes protect nothing and nothing is
trimmed; empty fields are empty strings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.operators.ranking import positions
from wayfarer.schema import HEADER_TEXT, RAW_FIELDS
from wayfarer.session import ensure_checkpoint_dir

# Header lines of an upload that each of its lines is compared with.
MOST_HEADERS = 100

# Uploads whose header places are sent to every task; beyond it they are joined
# by a shuffle.
BROADCAST_UPLOADS = 500_000


def strip_cr(value: Column) -> Column:
    """Remove one trailing carriage return, if present."""
    return F.when(value.endswith("\r"), value.substr(F.lit(1), F.length(value) - 1)).otherwise(value)


def is_header(value: Column) -> Column:
    return value.contains(HEADER_TEXT)


def read_trip_lines(lines: DataFrame) -> DataFrame:
    """Lines with one trailing CR removed; everything else unchanged."""
    return lines.select("upload_id", "line_no", strip_cr(F.col("value")).alias("value"))


READ_TRIP_LINES_SQL = """
SELECT upload_id, line_no,
       CASE WHEN suffix(value, chr(13)) THEN value[1:length(value) - 1] ELSE value END AS value
FROM upload_lines
"""


def drop_header_lines(lines: DataFrame) -> DataFrame:
    """Every line that does not contain the header text, value unchanged."""
    return lines.where(~is_header(F.col("value"))).select("upload_id", "line_no", "value")


DROP_HEADER_LINES_SQL = f"""
SELECT upload_id, line_no, value FROM upload_lines WHERE NOT contains(value, '{HEADER_TEXT}')
"""


def field_parts(text: Column) -> Column:
    """The comma-separated pieces of a line, empty pieces kept."""
    return F.split(text, ",", -1)


def split_trip_fields(lines: DataFrame) -> DataFrame:
    """Non-header lines split into their five text fields and the piece count."""
    parts = field_parts(strip_cr(F.col("value")))
    return drop_header_lines(lines).select(
        "upload_id",
        "line_no",
        F.size(parts).cast("int").alias("field_count"),
        *[F.get(parts, i).alias(name) for i, name in enumerate(RAW_FIELDS)],
    )


_STRIPPED_SQL = "CASE WHEN suffix(value, chr(13)) THEN value[1:length(value) - 1] ELSE value END"

SPLIT_TRIP_FIELDS_SQL = f"""
WITH s AS (
  SELECT upload_id, line_no, string_split({_STRIPPED_SQL}, ',') AS p
  FROM upload_lines WHERE NOT contains(value, '{HEADER_TEXT}')
)
SELECT upload_id, line_no, CAST(len(p) AS INTEGER) AS field_count,
       p[1] AS region, p[2] AS origin_coord, p[3] AS destination_coord, p[4] AS datetime,
       p[5] AS datasource
FROM s
"""


def _header_places(lines: DataFrame) -> DataFrame:
    """Per upload, ``_headers``: the numbers of its header lines in order.

    Null for an upload whose line numbers have gaps or that has more than
    MOST_HEADERS of them.  Line numbers must not repeat within an upload.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    header, number = is_header(F.col("value")), F.col("line_no")
    complete = (F.min(number) == 1) & (F.max(number) == F.count(number)) & (2 * F.sum(number) == F.max(number) * (F.max(number) + 1))
    uploads = lines.groupBy("upload_id").agg((complete & (F.count_if(header) <= MOST_HEADERS)).alias("_simple"))
    found = lines.where(header).select("upload_id", "line_no").join(uploads.where("_simple"), "upload_id")
    places = found.groupBy("upload_id").agg(F.sort_array(F.collect_list("line_no")).alias("_found"))
    none = F.array().cast("array<long>")
    return (
        uploads.join(places, "upload_id", "left")
        .select("upload_id", F.when(F.col("_simple"), F.coalesce("_found", none)).alias("_headers"))
        .checkpoint(eager=True)
    )


def upload_running_count(lines: DataFrame) -> DataFrame:
    """For each queued (non-header) line, the lines queued so far in its upload.

    That is the line's number less the header lines before it.  Headers are few,
    so only they and one row per upload are shuffled.  Uploads where that
    doesn't hold are put in order by :func:`wayfarer.operators.ranking.positions`.
    """
    headers = _header_places(lines)
    few = headers.count() <= BROADCAST_UPLOADS
    queued = drop_header_lines(lines).select("upload_id", "line_no").join(F.broadcast(headers) if few else headers, "upload_id")
    before = F.size(F.filter("_headers", lambda place: place < F.col("line_no")))
    counted = queued.where(F.col("_headers").isNotNull()).select(
        "upload_id", "line_no", (F.col("line_no") - before).cast("long").alias("count")
    )
    if headers.where(F.col("_headers").isNull()).isEmpty():
        return counted
    others = queued.where(F.col("_headers").isNull()).select("upload_id", "line_no")
    ranked = positions(others, ["line_no"], "count", group=["upload_id"])
    return counted.unionByName(ranked.select("upload_id", "line_no", F.col("count").cast("long").alias("count")))


UPLOAD_RUNNING_COUNT_SQL = f"""
SELECT upload_id, line_no, row_number() OVER (PARTITION BY upload_id ORDER BY line_no) AS count
FROM upload_lines WHERE NOT contains(value, '{HEADER_TEXT}')
"""
