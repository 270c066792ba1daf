"""Fixed schemas of the tables the package reads and writes.

All schemas are explicit: nothing is inferred at read time, so a scan never
has to sample data and a stream can be started before any file lands.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The header line of an upload.  Any line containing this text anywhere is
# treated as a header and dropped, wherever it occurs in the file.
HEADER_TEXT = "region,origin_coord,destination_coord,datetime,datasource"

# Names of the five raw fields of a trip line, in file order.
RAW_FIELDS = ["region", "origin_coord", "destination_coord", "datetime", "datasource"]

# Longest region or datasource text the stored table accepts.
MAX_TEXT_LENGTH = 255

# Reject reasons, in the order in which they are tested.
REJECT_REASONS = [
    "encoding",
    "field_count",
    "missing_value",
    "datetime",
    "origin_coord",
    "destination_coord",
    "too_long",
]

POINT = StructType(
    [StructField("lon", DoubleType(), True), StructField("lat", DoubleType(), True)]
)

TRIP = StructType(
    [
        StructField("id", LongType(), True),
        StructField("region", StringType(), True),
        StructField("origin_cell", LongType(), True),
        StructField("destination_cell", LongType(), True),
        StructField("hour_day", ShortType(), True),
        StructField("datetime", TimestampType(), True),
        StructField("datasource", StringType(), True),
        StructField("origin_coord", POINT, True),
        StructField("destination_coord", POINT, True),
    ]
)

UPLOADS = StructType(
    [
        StructField("upload_id", StringType(), True),
        StructField("filename", StringType(), True),
        StructField("file_path", StringType(), True),
        StructField("size_bytes", LongType(), True),
        StructField("content_type", StringType(), True),
        StructField("worker", ShortType(), True),
        StructField("received_at", TimestampType(), True),
        StructField("modified_at", TimestampType(), True),
    ]
)

UPLOAD_LINES = StructType(
    [
        StructField("upload_id", StringType(), True),
        StructField("line_no", LongType(), True),
        StructField("value", StringType(), True),
    ]
)

TOPIC_HEADER = StructType(
    [StructField("key", StringType(), True), StructField("value", BinaryType(), True)]
)

TRIP_MESSAGES = StructType(
    [
        StructField("key", BinaryType(), True),
        StructField("value", BinaryType(), True),
        StructField("topic", StringType(), True),
        StructField("partition", IntegerType(), True),
        StructField("offset", LongType(), True),
        StructField("timestamp", TimestampType(), True),
        StructField("timestampType", IntegerType(), True),
        StructField("headers", ArrayType(TOPIC_HEADER, True), True),
    ]
)

STATUS_FEED = StructType(
    [
        StructField("listener", StringType(), True),
        StructField("received_at", TimestampType(), True),
        StructField("payload", StringType(), True),
    ]
)

AREAS = StructType(
    [
        StructField("area_id", LongType(), True),
        StructField("name", StringType(), True),
        StructField("region", StringType(), True),
        StructField("xmin", DoubleType(), True),
        StructField("ymin", DoubleType(), True),
        StructField("xmax", DoubleType(), True),
        StructField("ymax", DoubleType(), True),
    ]
)

# One status message as listeners receive it.
STATUS_EVENT = StructType(
    [
        StructField("start_date", TimestampType(), True),
        StructField("id", StringType(), True),
        StructField("count", LongType(), True),
        StructField("status", StringType(), True),
        StructField("end_date", TimestampType(), True),
    ]
)

TABLES = {
    "trip": TRIP,
    "uploads": UPLOADS,
    "upload_lines": UPLOAD_LINES,
    "trip_messages": TRIP_MESSAGES,
    "status_feed": STATUS_FEED,
    "areas": AREAS,
}
