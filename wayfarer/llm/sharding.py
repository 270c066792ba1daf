"""Shards that all have the mixture of sources of the whole table.

Documents are shuffled by a seeded hash and ranked within their source.  A
rank divided by the size of its source says how far through the source a
document comes, and the documents are put in order of that fraction, which
interleaves the sources in proportion.  Cutting this order into runs of equal
length gives shards whose row counts differ by one at most and that each hold
every source in proportion.

Only identifiers, sizes and checksums are moved; ranks are numbered side by
side, so a source that holds most rows is no obstacle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.llm.common import read_documents, stage_rows
from wayfarer.operators.ranking import positions

SHARDS = 16
SEED = 17


def assign_shards(docs: DataFrame, shards: int = SHARDS, seed: int = SEED, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row for each row of ``docs`` (``doc_id``, ``source``, ``text``).

    Returns ``doc_id``, the columns in ``carry``, ``size`` (bytes of the text
    and one more), ``text_crc32``, ``law`` (what the shards keep equal),
    ``shard``, ``slot`` (the place in the shard, from 0) and ``grown_shard``,
    null because adding a shard deals all rows anew.  A null text is empty, and
    rows without a source are a source of their own.
    """
    text = F.coalesce("text", F.lit(""))
    slim = stage_rows(
        docs.select(
            "doc_id",
            *carry,
            F.col("source").alias("_source"),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
        )
        .withColumn("_shuffled", F.xxhash64(F.lit(seed), "doc_id", "text_crc32"))
        .withColumn("_row", F.monotonically_increasing_id())
    )
    order, total = ["_shuffled", "_row"], slim.count()
    sources = slim.groupBy(F.col("_source").alias("_of")).agg(F.count(F.lit(1)).alias("_n"))
    ranked = positions(slim, order, "_rank", ["_source"]).join(sources, F.col("_source").eqNullSafe(F.col("_of")))
    through = (F.col("_rank") - 0.5) / F.col("_n")
    mixed = positions(ranked.withColumn("_through", through), ["_through", *order], "_place")
    return (
        mixed.withColumn("shard", F.expr(f"int((_place - 1) * {shards} div {total})"))
        .withColumn("_first", F.expr(f"(shard * {total}L + {shards - 1}) div {shards}"))
        .select(
            "doc_id",
            *carry,
            "size",
            "text_crc32",
            F.lit("rows").alias("law"),
            "shard",
            (F.col("_place") - 1 - F.col("_first")).alias("slot"),
            F.lit(None).cast("int").alias("grown_shard"),
        )
    )


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS) -> None:
    """Write the texts to ``path``, a folder for each shard, in order of their slots."""
    dealt = assign_shards(docs, shards, carry=("text",)).drop("law", "grown_shard")
    dealt.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every stored document."""
    return assign_shards(read_documents(spark, folder))
