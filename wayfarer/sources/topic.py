"""The trip topic: publishing lines and subscribing to records.

The sink and source format is a parameter.  With the Kafka connector on the
classpath, ``format="kafka"`` and the usual ``kafka.bootstrap.servers``
options publish to and read from a real topic.  Any file format works as a
stand-in that keeps Kafka's columns, which is how the jobs are exercised
where no broker runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayfarer.schema import TRIP_MESSAGES

KAFKA_COLUMNS = ["key", "value", "topic", "headers"]


def publish(messages: DataFrame, fmt: str = "kafka", path: str | None = None,
            options: dict[str, str] | None = None) -> None:
    """Write messages (``key, value, topic, headers`` plus any tags) to the sink.

    Kafka receives only its own columns; a file stand-in keeps the tags so
    that messages can be traced back to their lines.  Delivery is
    at-least-once: a retried task may send a message twice.
    """
    writer_df = messages.select(*KAFKA_COLUMNS) if fmt == "kafka" else messages
    writer = writer_df.write.format(fmt).options(**(options or {}))
    if fmt == "kafka":
        writer.option("includeHeaders", "true").save()
    else:
        writer.mode("append").save(path)


def subscribe(spark: SparkSession, fmt: str = "kafka", path: str | None = None,
              options: dict[str, str] | None = None, stream: bool = True) -> DataFrame:
    """Read topic records from the earliest offset, as a stream or a batch."""
    opts = dict(options or {})
    if fmt == "kafka":
        opts.setdefault("startingOffsets", "earliest")
        opts.setdefault("includeHeaders", "true")
        reader = spark.readStream if stream else spark.read
        return reader.format("kafka").options(**opts).load()
    reader = (spark.readStream if stream else spark.read).format(fmt).schema(TRIP_MESSAGES)
    return reader.options(**opts).load(path)
