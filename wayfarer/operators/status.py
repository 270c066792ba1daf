"""Upload status events: parsing the listener feed and summarising uploads.

Listeners receive one JSON message per progress step,
``{"start_date", "id", "count", "status", "end_date"}``, some of them encoded
as JSON strings once or several times, a few cut short, some twice, and in no
particular order.  Per upload, the event "furthest along" is the current one:
``Finished`` or ``Error`` before ``Processing``, then the larger count, then
the later arrival.  Taking the maximum of that ordering is an algebraic
aggregate, so it combines on the map side and never moves an upload
backwards when events arrive late.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.functions.status_json import status_to_json, with_status_event
from wayfarer.operators.ranking import positions

EVENT_FIELDS = ["start_date", "id", "count", "status", "end_date"]


def load_status_json(feed: DataFrame) -> DataFrame:
    """Typed events, one per feed row; ``valid`` false (fields null) when unreadable."""
    parsed = with_status_event(feed.select("listener", "received_at", "payload"), "payload")
    return parsed.select("listener", "received_at", "valid", *EVENT_FIELDS)


def valid_events(feed: DataFrame) -> DataFrame:
    return load_status_json(feed).where(F.col("valid"))


def progress_order() -> Column:
    """Ordering key: final status first, then count, then arrival time."""
    final = F.col("status").isin("Finished", "Error").cast("int")
    return F.struct(final.alias("final"), F.col("count").alias("count"),
                    F.col("received_at").alias("received_at"))


def current_events(events: DataFrame) -> DataFrame:
    """Per upload: the event furthest along, and the latest arrival of any event."""
    best = F.max_by(
        F.struct(*[F.col(f) for f in ["start_date", "count", "status", "end_date"]]),
        progress_order(),
    )
    return events.groupBy("id").agg(
        best.alias("_cur"), F.max("received_at").alias("updated_at")
    ).select(
        "id",
        F.col("_cur.start_date").alias("start_date"),
        F.col("_cur.count").alias("count"),
        F.col("_cur.status").alias("status"),
        F.col("_cur.end_date").alias("end_date"),
        "updated_at",
    )


def status_board(feed: DataFrame) -> DataFrame:
    """Current state of every upload, most recently updated first."""
    board = positions(current_events(valid_events(feed)), [F.desc("updated_at"), F.asc("id")], "pos")
    return board.select(
        F.col("pos").cast("int").alias("pos"), "id", "start_date", "count", "status", "end_date",
        "updated_at",
    )


def upload_summary(feed: DataFrame) -> DataFrame:
    """Start, lines queued, outcome, end and distinct event count per upload."""
    per_event = valid_events(feed).groupBy("id", "status", "count").agg(
        F.min("start_date").alias("start_date"), F.max("end_date").alias("end_date")
    )
    return per_event.groupBy("id").agg(
        F.min("start_date").alias("start_date"),
        F.max("count").alias("count"),
        F.when(F.max((F.col("status") == "Error").cast("int")) == 1, F.lit("Error"))
        .when(F.max((F.col("status") == "Finished").cast("int")) == 1, F.lit("Finished"))
        .otherwise(F.lit("Processing"))
        .alias("status"),
        F.max("end_date").alias("end_date"),
        F.count(F.lit(1)).alias("events"),
    )


def stalled_uploads(feed: DataFrame) -> DataFrame:
    """Uploads with no Finished or Error event, how far they got and how long ago."""
    feed_end = feed.agg(F.max("received_at")).scalar()
    per_upload = valid_events(feed).groupBy("id").agg(
        F.max(F.col("status").isin("Finished", "Error").cast("int")).alias("_ended"),
        F.max("count").alias("last_count"),
        F.max("received_at").alias("last_received_at"),
    )
    silent = F.floor((F.unix_micros(feed_end) - F.unix_micros(F.col("last_received_at"))) / 1_000_000)
    return per_upload.where(F.col("_ended") == 0).select(
        "id", "last_count", "last_received_at", silent.cast("long").alias("silent_seconds")
    )


def upload_queue_rate(feed: DataFrame) -> DataFrame:
    """Lines per second of each finished upload, from its first Finished event."""
    finished = valid_events(feed).where(F.col("status") == "Finished")
    first = finished.groupBy("id").agg(
        F.min_by(F.struct("count", "start_date", "end_date"), F.col("received_at")).alias("_f")
    )
    duration = (F.unix_micros(F.col("_f.end_date")) - F.unix_micros(F.col("_f.start_date"))) / 1e6
    return first.select(
        "id",
        F.col("_f.count").alias("count"),
        duration.alias("duration_seconds"),
    ).withColumn(
        "lines_per_second",
        F.when(F.col("duration_seconds") > 0, F.col("count") / F.col("duration_seconds")),
    )


def status_messages(feed: DataFrame) -> DataFrame:
    """One JSON message per distinct (id, status, count) of the valid events."""
    distinct_events = valid_events(feed).groupBy("id", "status", "count").agg(
        F.min_by(F.struct("start_date", "end_date"), F.col("received_at")).alias("_t")
    )
    return distinct_events.select(
        "id",
        "status",
        "count",
        status_to_json(
            F.col("_t.start_date"), F.col("id"), F.col("count"), F.col("status"), F.col("_t.end_date")
        ).alias("json"),
    )


# --- the same rules in DuckDB SQL over status_feed ---------------------------

PARSED_FEED_SQL = """
WITH RECURSIVE raw AS (
  SELECT row_number() OVER () AS rid, listener, received_at, payload FROM status_feed
), unwrap(rid, p, depth) AS (
  SELECT rid, payload, 0 FROM raw
  UNION ALL
  SELECT rid, CASE WHEN json_valid(p) THEN json(p) ->> '$' END, depth + 1 FROM unwrap
  WHERE CASE WHEN json_valid(p) THEN json_type(json(p)) = 'VARCHAR' ELSE false END AND depth < 64
), deepest AS (
  SELECT rid, arg_max(p, depth) AS obj FROM unwrap GROUP BY rid
), checked AS (
  SELECT r.rid, r.listener, r.received_at, d.obj,
         coalesce(CASE WHEN json_valid(d.obj) AND json_type(json(d.obj)) = 'OBJECT'
           THEN json_exists(d.obj, '$.start_date') AND json_exists(d.obj, '$.id')
           AND json_exists(d.obj, '$.count') AND json_exists(d.obj, '$.status')
           AND json_exists(d.obj, '$.end_date') ELSE false END, false) AS valid
  FROM raw r JOIN deepest d USING (rid)
)
SELECT listener, received_at, valid,
  CASE WHEN valid THEN try_strptime(obj ->> '$.start_date',
       ['%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S']) AT TIME ZONE 'UTC' END AS start_date,
  CASE WHEN valid THEN obj ->> '$.id' END AS id,
  CASE WHEN valid THEN TRY_CAST(obj ->> '$.count' AS BIGINT) END AS count,
  CASE WHEN valid THEN obj ->> '$.status' END AS status,
  CASE WHEN valid THEN try_strptime(obj ->> '$.end_date',
       ['%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S']) AT TIME ZONE 'UTC' END AS end_date
FROM checked
"""

LOAD_STATUS_JSON_SQL = PARSED_FEED_SQL

_VALID_SQL = f"SELECT * FROM ({PARSED_FEED_SQL}) WHERE valid"
_ORDER_SQL = "(CASE WHEN status IN ('Finished', 'Error') THEN 1 ELSE 0 END, count, received_at)"

STATUS_BOARD_SQL = f"""
WITH cur AS (
  SELECT id, arg_max((start_date, count, status, end_date), {_ORDER_SQL}) AS c,
         max(received_at) AS updated_at
  FROM ({_VALID_SQL}) GROUP BY id
)
SELECT CAST(row_number() OVER (ORDER BY updated_at DESC, id ASC) AS INTEGER) AS pos, id,
       c[1] AS start_date, c[2] AS count, c[3] AS status, c[4] AS end_date, updated_at
FROM cur
"""

UPLOAD_SUMMARY_SQL = f"""
SELECT id, min(start_date) AS start_date, max(count) AS count,
       CASE WHEN bool_or(status = 'Error') THEN 'Error'
            WHEN bool_or(status = 'Finished') THEN 'Finished' ELSE 'Processing' END AS status,
       max(end_date) AS end_date, count(DISTINCT (status, count)) AS events
FROM ({_VALID_SQL}) GROUP BY id
"""

STALLED_UPLOADS_SQL = f"""
SELECT id, max(count) AS last_count, max(received_at) AS last_received_at,
       CAST(floor((epoch_us((SELECT max(received_at) FROM status_feed)) - epoch_us(max(received_at)))
                  / 1000000) AS BIGINT) AS silent_seconds
FROM ({_VALID_SQL}) GROUP BY id
HAVING NOT bool_or(status IN ('Finished', 'Error'))
"""

UPLOAD_QUEUE_RATE_SQL = f"""
WITH f AS (
  SELECT id, arg_min((count, start_date, end_date), received_at) AS e
  FROM ({_VALID_SQL}) WHERE status = 'Finished' GROUP BY id
)
SELECT id, e[1] AS count, (epoch_us(e[3]) - epoch_us(e[2])) / 1e6 AS duration_seconds,
       CASE WHEN (epoch_us(e[3]) - epoch_us(e[2])) > 0
            THEN e[1] / ((epoch_us(e[3]) - epoch_us(e[2])) / 1e6) END AS lines_per_second
FROM f
"""
