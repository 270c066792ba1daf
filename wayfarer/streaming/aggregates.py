"""Running aggregates over a stream of stored trips, and the streamed flagship.

The keyed aggregates use Spark's state store in update mode: each micro-batch
hands its changed keys to ``foreachBatch``, which writes them to the batch's
own folder for those who follow the changes.  The current answer is read from
the state store itself, so it costs the same however old the stream is.  No
watermark is set, so late trips still count, and a restart on the same
checkpoint neither loses nor double counts a trip.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from wayfarer.functions.times import week_start
from wayfarer.operators.enrich import enrich
from wayfarer.operators.groups import similar_trip_keys
from wayfarer.operators.status import progress_order, valid_events
from wayfarer.streaming.batches import (
    read_batch,
    read_table_batches,
    run_available,
    use_rocksdb_state,
    write_batch,
    write_updates,
)


def enriched_trips(trips: DataFrame) -> DataFrame:
    """Hour and grid cells recomputed for every arriving trip."""
    return enrich(trips).select(
        "id", "region", "datetime", "datasource", "hour_day", "origin_cell", "destination_cell"
    )


ENRICHED_TRIPS_SQL = """
SELECT id, region, datetime, datasource, CAST(hour(datetime AT TIME ZONE 'UTC') AS SMALLINT) AS hour_day,
       CAST((floor(origin_coord.lat * 50) + 4500) * 18001 + floor(origin_coord.lon * 50) + 9000 AS BIGINT)
         AS origin_cell,
       CAST((floor(destination_coord.lat * 50) + 4500) * 18001 + floor(destination_coord.lon * 50) + 9000
         AS BIGINT) AS destination_cell
FROM trip
"""

REGION_COUNTS_SQL = """
SELECT region, count(*) AS trip_count, max(datetime) AS max_date FROM trip GROUP BY region
"""


def region_counts(trips: DataFrame) -> DataFrame:
    return trips.groupBy("region").agg(
        F.count(F.lit(1)).alias("trip_count"), F.max("datetime").alias("max_date")
    )


def similar_groups(trips: DataFrame) -> DataFrame:
    return similar_trip_keys(trips).groupBy("origin_cell", "destination_cell", "hour_day").agg(
        F.count(F.lit(1)).alias("trip_count")
    )


def weekly_counts(trips: DataFrame) -> DataFrame:
    return (
        trips.where(F.col("datetime").isNotNull())
        .groupBy("region", week_start(F.col("datetime")).alias("week_start"))
        .agg(F.count(F.lit(1)).alias("trip_count"))
    )


def latest_status(feed: DataFrame) -> DataFrame:
    """Per upload, the event furthest along; out-of-order events never move it back."""
    best = F.max_by(F.struct("start_date", "count", "status", "end_date"), progress_order())
    return valid_events(feed).groupBy("id").agg(best.alias("_cur")).select(
        "id",
        F.col("_cur.start_date").alias("start_date"),
        F.col("_cur.count").alias("count"),
        F.col("_cur.status").alias("status"),
        F.col("_cur.end_date").alias("end_date"),
    )


def _with_batch_id(schema: StructType) -> StructType:
    return StructType(schema.fields + [StructField("batch_id", LongType(), True)])


def current_state(spark: SparkSession, checkpoint: str, columns: list[str], keys: int) -> DataFrame:
    """What a stream's only aggregate holds now, as ``columns``, the first ``keys`` of which are its keys.

    The store has a field for each count, sum, least or greatest value, in the
    order of the columns.  For ``max_by`` it has the chosen value, a struct of
    all columns that aren't keys, and then what it was chosen by.
    """
    state = spark.read.format("statestore").load(checkpoint)
    value = state.schema["value"].dataType
    if isinstance(value[0].dataType, StructType):
        state = state.select("key.*", F.col("value")[value.names[0]].alias("_chosen"))
        state = state.select(*state.columns[:keys], "_chosen.*")
    else:
        state = state.select("key.*", "value.*")
    return state.toDF(*columns)


def run_keyed_aggregate(aggregated: DataFrame, out_dir: str, keys: list[str]) -> DataFrame:
    """Run an update-mode aggregate to completion; return the current row per key."""
    spark = aggregated.sparkSession
    use_rocksdb_state(spark)
    run_available(aggregated, f"{out_dir}/_checkpoint", write_updates(f"{out_dir}/updates"), output_mode="update")
    return current_state(spark, f"{out_dir}/_checkpoint", aggregated.columns, len(keys))


def run_enrich(trips: DataFrame, out_dir: str) -> DataFrame:
    """Append enriched trips to a Parquet sink (exactly once via the sink's log)."""
    spark = trips.sparkSession
    stream = enriched_trips(trips)
    sink = f"{out_dir}/trips"
    run_available(stream, f"{out_dir}/_checkpoint", sink=sink)
    return spark.read.schema(stream.schema).parquet(sink)


# --- the flagship as a stream ------------------------------------------------

STATS = StructType(
    [
        StructField("region", StringType(), True),
        StructField("trip_count", LongType(), True),
        StructField("max_date", TimestampType(), True),
    ]
)
LATEST = StructType(
    [
        StructField("region", StringType(), True),
        StructField("datetime", TimestampType(), True),
        StructField("datasource", StringType(), True),
        StructField("copies", LongType(), True),
    ]
)
ANSWER = StructType(
    [StructField("datasource", StringType(), True), StructField("region", StringType(), True)]
)


def flagship_batch(state_dir: str, answer_dir: str, k: int = 2):
    """foreachBatch function keeping the flagship answer current.

    State after batch N, written to its own folders: per region the count and
    latest time, and the (datasource, copies) of trips at that latest time.
    Batch N reads the state of batch N-1, merges its own partial aggregates
    and writes state N, so a replayed batch rewrites the same state.  The
    answer joins the top ``k`` regions (at most k rows, broadcast) with the
    tied latest trips.
    """
    stats_dir, latest_dir = f"{state_dir}/stats", f"{state_dir}/latest"

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch_stats = region_counts(batch)
        stats = (
            read_batch(spark, stats_dir, batch_id - 1, STATS)
            .unionByName(batch_stats)
            .groupBy("region")
            .agg(F.sum("trip_count").cast("long").alias("trip_count"), F.max("max_date").alias("max_date"))
        )
        write_batch(stats, stats_dir, batch_id)
        stats = read_batch(spark, stats_dir, batch_id, STATS)

        batch_latest = (
            batch.join(
                batch_stats.where(F.col("max_date").isNotNull()).select(
                    "region", F.col("max_date").alias("datetime")
                ),
                ["region", "datetime"],
            )
            .groupBy("region", "datetime", "datasource")
            .agg(F.count(F.lit(1)).alias("copies"))
        )
        current = stats.where(F.col("max_date").isNotNull()).select(
            "region", F.col("max_date").alias("datetime")
        )
        latest = (
            read_batch(spark, latest_dir, batch_id - 1, LATEST)
            .unionByName(batch_latest)
            .join(current, ["region", "datetime"])
            .groupBy("region", "datetime", "datasource")
            .agg(F.sum("copies").cast("long").alias("copies"))
        )
        write_batch(latest, latest_dir, batch_id)
        latest = read_batch(spark, latest_dir, batch_id, LATEST)

        top = (
            stats.orderBy(F.desc("trip_count"), F.asc("region"))
            .limit(k)
            .where(F.col("max_date").isNotNull())
            .select("region", F.col("max_date").alias("datetime"))
        )
        answer = latest.join(F.broadcast(top), ["region", "datetime"]).select(
            "datasource", "region", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("_copy")
        ).drop("_copy")
        write_batch(answer, answer_dir, batch_id)

    return process


def run_flagship(trips: DataFrame, out_dir: str, k: int = 2) -> DataFrame:
    """Run the streamed flagship to completion; return the answer of the last batch."""
    spark = trips.sparkSession
    state_dir, answer_dir = f"{out_dir}/state", f"{out_dir}/answer"
    run_available(trips, f"{out_dir}/_checkpoint", flagship_batch(state_dir, answer_dir, k))
    return last_answer(spark, out_dir)


def last_answer(spark: SparkSession, out_dir: str) -> DataFrame:
    try:
        batches = read_table_batches(spark, f"{out_dir}/state/stats", _with_batch_id(STATS))
        last = batches.agg(F.max("batch_id")).first()[0]
    except AnalysisException:
        last = None  # no batch has written state yet
    if last is None:
        return spark.createDataFrame([], ANSWER)
    return read_batch(spark, f"{out_dir}/answer", last, ANSWER)
