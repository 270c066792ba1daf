"""One-step bulk load of uploads as headed, quote-aware CSV.

Unlike the line ingest, the bulk load follows CSV rules: the first line of
each upload is its header and is skipped whatever it holds, blank lines are
skipped, commas inside double quotes do not split, quotes are removed, and
an empty unquoted field is null.  The checks then run in the order
``field_count``, ``missing_value``, ``datetime``, ``origin_coord``,
``destination_coord``, ``too_long``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.functions.points import with_wkt_point
from wayfarer.functions.times import with_trip_time
from wayfarer.operators.lines import strip_cr
from wayfarer.schema import MAX_TEXT_LENGTH, RAW_FIELDS

CSV_SCHEMA = ", ".join(f"{name} STRING" for name in RAW_FIELDS)

# A null is written as a character that no line holds, so a quoted empty field
# stays an empty string while an unquoted one is null.
CSV_OPTIONS = {"escape": '"', "mode": "PERMISSIVE", "nullValue": "\u0002", "maxCharsPerColumn": "-1"}

# A quoted field at the start of a field: its commas do not separate fields.
# Possessive, so that a field of any length is matched without recursion.
_QUOTED_FIELD = r'(^|,)"(?:[^"]++|"")*+"'


def judge_csv_records(lines: DataFrame) -> DataFrame:
    """Data records of each upload with parsed fields and ``reject_reason``."""
    text = strip_cr(F.col("value"))
    records = lines.where((F.col("line_no") != 1) & (text != "")).withColumn("_text", text)
    fields = F.from_csv(F.col("_text"), CSV_SCHEMA, CSV_OPTIONS)
    field_count = F.size(F.split(F.regexp_replace("_text", _QUOTED_FIELD, "$1"), ",", -1))
    parsed = records.select(
        "upload_id",
        "line_no",
        "value",
        field_count.cast("int").alias("field_count"),
        *[fields[name].alias(f"_{name}") for name in RAW_FIELDS],
    ).select(
        "upload_id",
        "line_no",
        "value",
        "field_count",
        F.col("_region").alias("region"),
        F.col("_datasource").alias("datasource"),
        "_datetime",
        "_origin_coord",
        "_destination_coord",
    )
    parsed = with_trip_time(parsed, "_datetime", "datetime")
    parsed = with_wkt_point(parsed, "_origin_coord", "origin_coord")
    parsed = with_wkt_point(parsed, "_destination_coord", "destination_coord").drop(
        "_datetime", "_origin_coord", "_destination_coord"
    )
    reason = (
        F.when(F.col("field_count") != 5, F.lit("field_count"))
        .when(F.col("region").isNull() | F.col("datasource").isNull(), F.lit("missing_value"))
        .when(F.col("datetime").isNull(), F.lit("datetime"))
        .when(F.col("origin_coord").isNull(), F.lit("origin_coord"))
        .when(F.col("destination_coord").isNull(), F.lit("destination_coord"))
        .when(
            (F.length("region") > MAX_TEXT_LENGTH) | (F.length("datasource") > MAX_TEXT_LENGTH),
            F.lit("too_long"),
        )
    )
    return parsed.withColumns({"reject_reason": reason, "is_header": F.lit(False)})
