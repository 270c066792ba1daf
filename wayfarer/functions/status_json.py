"""Status messages as JSON text.

Listeners behind a relay may receive a message encoded as JSON more than
once: the object text becomes a JSON string, and that string may be encoded
again.  :func:`unwrap_json` decodes string layers until an object (or
something that is not a JSON string) remains.  Each layer at least doubles
the backslashes in front of the inner quotes, so a payload encoded ``k``
times carries ``2**k - 1`` of them; the 24 layers unwrapped here therefore
cover every payload shorter than 16 MiB.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNWRAP_LAYERS = 24

STATUS_FIELDS = ["start_date", "id", "count", "status", "end_date"]

STATUS_JSON_SCHEMA = (
    "start_date STRING, id STRING, count BIGINT, status STRING, end_date STRING"
)

# Time layout of status messages: ISO, 'T' separator, microseconds, no offset.
STATUS_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def _layer(acc: Column) -> Column:
    decoded = F.get(F.from_json(F.concat(F.lit("["), acc, F.lit("]")), "array<string>"), 0)
    return F.when(F.ltrim(acc).startswith('"'), decoded).otherwise(acc)


def unwrap_json(payload: Column) -> Column:
    """Decode up to :data:`UNWRAP_LAYERS` JSON string layers around a payload."""
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(UNWRAP_LAYERS)), payload, lambda acc, _layer_no: _layer(acc)
    )


def parse_status_time(text: Column) -> Column:
    """UTC instant of a status time: ISO text, optional fraction of 1-6 digits."""
    return F.coalesce(
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")),
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]")),
    )


def with_status_event(df: DataFrame, payload: str) -> DataFrame:
    """Add ``valid`` and the five typed status fields parsed from ``payload``.

    The two layers listeners commonly see are decoded by plain expressions;
    only payloads still wrapped after them go through the general loop.
    ``valid`` is true when the unwrapped payload is a JSON object with all
    five status fields; the fields are null otherwise.
    """
    staged = df.withColumn("_p1", _layer(F.col(payload)))
    staged = staged.withColumn("_p2", _layer(F.col("_p1")))
    staged = staged.withColumn(
        "_obj",
        F.when(F.ltrim("_p2").startswith('"'), unwrap_json(F.col("_p2"))).otherwise(F.col("_p2")),
    )
    staged = staged.withColumns(
        {"_keys": F.json_object_keys("_obj"), "_raw": F.from_json("_obj", STATUS_JSON_SCHEMA)}
    )
    valid = F.coalesce(
        F.forall(F.array(*[F.lit(k) for k in STATUS_FIELDS]), lambda k: F.array_contains(F.col("_keys"), k)),
        F.lit(False),
    )
    fields = {
        "start_date": parse_status_time(F.col("_raw.start_date")),
        "id": F.col("_raw.id"),
        "count": F.col("_raw.count"),
        "status": F.col("_raw.status"),
        "end_date": parse_status_time(F.col("_raw.end_date")),
    }
    staged = staged.withColumn("valid", valid)
    return staged.withColumns(
        {name: F.when(F.col("valid"), value) for name, value in fields.items()}
    ).drop("_p1", "_p2", "_obj", "_keys", "_raw")


def status_to_json(start_date: Column, id_: Column, count: Column, status: Column, end_date: Column) -> Column:
    """One compact JSON message; null end dates kept, times to the microsecond."""
    return F.to_json(
        F.struct(
            start_date.alias("start_date"),
            id_.alias("id"),
            count.alias("count"),
            status.alias("status"),
            end_date.alias("end_date"),
        ),
        {"ignoreNullFields": "false", "timestampFormat": STATUS_TIME_FORMAT},
    )
