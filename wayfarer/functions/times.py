"""Trip time text, hours of day and calendar weeks.

The ingest accepts exactly the ISO forms a Python ``fromisoformat`` of the
3.9 series accepts: a full date, then optionally any one separator character,
an hour, optional minutes, optional seconds with an optional fraction of three
or six digits, and an optional numeric offset.  A ``Z`` suffix, slashes, a
bare time, one-digit parts and impossible dates are refused.  A bare Spark
``to_timestamp`` would accept several of those, so the text is matched first,
missing parts are filled with zeros, and only the rebuilt text is converted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Accepted time text.  Groups: 1 date, 2 hour, 3 minute, 4 second,
# 5 fraction, 6 offset sign, 7 offset hours, 8 offset minutes, 9 offset seconds.
TRIP_TIME_PATTERN = (
    r"(?s)^(\d{4}-\d{2}-\d{2})"
    r"(?:.(\d{2})(?::(\d{2})(?::(\d{2})(?:\.(\d{3}(?:\d{3})?))?)?)?"
    r"(?:([+-])(\d{2}):(\d{2})(?::(\d{2}))?)?)?\z"
)

# A match is rewritten to a marker character followed by the nine groups.
# Accepted text starts with a digit, so a result that starts with the marker
# tells a match from unmatched text (which comes back unchanged), and a single
# regular-expression pass both tests and extracts.
MATCH_MARK = "\u0001"
_PARTS = MATCH_MARK + "$1|$2|$3|$4|$5|$6|$7|$8|$9"


def is_marked(replaced: Column, text: Column) -> Column:
    """True when ``replaced`` came from a match of ``text``."""
    return replaced.startswith(MATCH_MARK) & ~text.startswith(MATCH_MARK)


def trip_time_parts(text: Column) -> Column:
    """The nine pattern groups of a time text, as an array of strings.

    Evaluate this once into a column (see :func:`with_trip_time`): every
    part of the instant refers to it, and an expression built from it
    directly would repeat the regular expression for each reference.
    """
    return F.split(F.substring(F.regexp_replace(text, TRIP_TIME_PATTERN, _PARTS), 2, 1 << 30), r"\|", -1)


def _int_part(parts: Column, i: int) -> Column:
    # A matched part is empty or all digits, so "0" + part always converts
    # and no conversion fails on the common path.  No plain cast is used:
    # code generation may evaluate a guarded branch early, and a plain cast
    # of unmatched text would then fail the job.
    return F.coalesce(F.concat(F.lit("0"), F.get(parts, i)).try_cast("int"), F.lit(0))


def trip_time_from_parts(parts: Column, matched: Column) -> Column:
    """UTC instant from the materialized parts; null unless ``matched``.

    Every conversion is a ``try_`` form, so the result is right whatever
    order the branches are evaluated in; matched text never fails one.
    """
    hh, mm, ss, frac = (F.get(parts, i) for i in (1, 2, 3, 4))

    def two(p: Column) -> Column:
        return F.when(p == "", F.lit("00")).otherwise(p)

    local_text = F.concat(
        F.get(parts, 0), F.lit(" "), two(hh), F.lit(":"), two(mm), F.lit(":"), two(ss),
        F.lit("."), F.rpad(frac, 6, "0"),
    )
    offset_seconds = (
        _int_part(parts, 6) * 3600 + _int_part(parts, 7) * 60 + _int_part(parts, 8)
    )
    signed = F.when(F.get(parts, 5) == "-", -offset_seconds).otherwise(offset_seconds)
    local = F.try_to_timestamp(local_text, F.lit("yyyy-MM-dd HH:mm:ss.SSSSSS"))
    instant = F.timestamp_micros(F.unix_micros(local) - signed.cast("long") * 1_000_000)
    return F.when(matched, F.when(offset_seconds < 86400, instant))


def with_trip_time(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add ``out``: the UTC instant of the time text in column ``text``.

    One regular-expression pass per row; the parts are a real column, so the
    rest reads them without re-parsing.
    """
    staged = df.withColumn("_time_rewritten", F.regexp_replace(F.col(text), TRIP_TIME_PATTERN, _PARTS))
    staged = staged.withColumns(
        {
            "_time_parts": F.split(F.substring("_time_rewritten", 2, 1 << 30), r"\|", -1),
            "_time_ok": is_marked(F.col("_time_rewritten"), F.col(text)),
        }
    )
    return staged.withColumn(
        out, trip_time_from_parts(F.col("_time_parts"), F.col("_time_ok"))
    ).drop("_time_rewritten", "_time_parts", "_time_ok")


def parse_trip_time(text: Column) -> Column:
    """Single-expression form of :func:`with_trip_time`, for one-off use."""
    return trip_time_from_parts(trip_time_parts(text), text.rlike(TRIP_TIME_PATTERN))


def hour_of_day(ts: Column) -> Column:
    """Hour 0-23 of a UTC instant (the session zone is pinned to UTC)."""
    return F.hour(ts).cast("short")


def week_start(ts: Column) -> Column:
    """Monday (UTC) of the calendar week holding ``ts``."""
    return F.to_date(F.date_trunc("week", ts))


def weeks_between(first_week: Column, last_week: Column) -> Column:
    """Number of Monday-starting weeks from ``first_week`` to ``last_week``."""
    return (F.datediff(last_week, first_week) / 7 + 1).cast("long")
