"""Gap-free positions and unique ids without funnelling rows into one task.

``row_number()`` over a window without a partition moves every row into a
single task, and a window partitioned by a hot key does the same for that
key.  The helpers here number rows in parallel instead:

* :func:`positions` range-partitions the rows by the ordering (a hot group is
  split across several partitions because the ordering columns are part of
  the range key), numbers each partition locally, and adds the number of rows
  of the same group in earlier partitions.  Only one row per (group,
  partition) pair takes part in the prefix sum.  The numbered rows are
  checkpointed first so that both uses see the same partitioning, even if an
  executor is lost and a stage is recomputed.
* :func:`assign_ids` gives unique 64-bit ids to rows that already have a
  position in their source, such as the line number in an upload.  An id is the
  start of the source plus that position, and the starts are a running sum of the
  sources' lengths, so only one row per source is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.session import ensure_checkpoint_dir

# Groups of sources whose lengths are added up side by side; one task then adds
# up the groups.
SOURCE_GROUPS = 4096

# Sources whose starts are sent to every task; beyond it the rows are joined with
# them by a shuffle.
BROADCAST_SOURCES = 1_000_000


def positions(
    df: DataFrame,
    order: list[Column | str],
    pos_col: str = "pos",
    group: list[str] | None = None,
    total_col: str | None = None,
) -> DataFrame:
    """Add ``pos_col`` = 1, 2, 3, ... in ``order`` (within each ``group``).

    ``order`` must be a total order within a group, or tied rows get an
    arbitrary but gap-free numbering.  ``total_col``, if named, is the number
    of rows (of the group), so callers need not count ``df`` themselves.
    """
    group = list(group or [])
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    sort_cols = [F.col(g) for g in group] + [F.col(c) if isinstance(c, str) else c for c in order]
    marked = (
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_seq", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    keys = group + ["_pid"]
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        marked.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first"))
        .withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    )
    if total_col:
        offsets = offsets.withColumn(total_col, F.sum("_n").over(Window.partitionBy(*group)))
    offsets = offsets.drop("_n")
    # One row per partition without groups: a proven bound, safe to broadcast.
    right = offsets if group else F.broadcast(offsets)
    # Null-safe keys, so a null group is numbered like any other.
    same_key = [marked[k].eqNullSafe(right[k]) for k in keys]
    joined = marked.join(right, same_key).drop(*[right[k] for k in keys])
    return joined.withColumn(
        pos_col, F.col("_before") + F.col("_seq") - F.col("_first") + 1
    ).drop("_pid", "_seq", "_first", "_before")


def source_starts(lengths: DataFrame, source: list[str]) -> DataFrame:
    """For each source, ``_start``: what to add to a position for ids from 1 on without overlaps.

    ``lengths`` has the ``_first`` position and the ``_length`` of each source.
    """
    grouped = lengths.withColumn("_group", F.pmod(F.xxhash64(*source), F.lit(SOURCE_GROUPS)))
    earlier = Window.orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    groups = grouped.groupBy("_group").agg(F.sum("_length").alias("_before")).withColumn(
        "_before", F.coalesce(F.sum("_before").over(earlier), F.lit(0))
    )
    in_group = Window.partitionBy("_group").orderBy(*source).rowsBetween(Window.unboundedPreceding, -1)
    own = F.coalesce(F.sum("_length").over(in_group), F.lit(0))
    # At most SOURCE_GROUPS rows: a proven bound, safe to broadcast.
    return (
        grouped.withColumn("_own", own)
        .join(F.broadcast(groups), "_group")
        .select(*source, (F.col("_before") + F.col("_own") - F.col("_first") + 1).alias("_start"))
    )


def assign_ids(df: DataFrame, source: list[str], position: str, id_col: str = "id", base: int = 0) -> DataFrame:
    """Add ids above ``base``, unique for each ``position`` in each ``source``.

    The same rows give the same ids however they are partitioned or how often
    the job is run again.  Positions without a row leave their ids unused.
    """
    ensure_checkpoint_dir(df.sparkSession)
    first, last = F.min(position), F.max(position)
    lengths = df.groupBy(*source).agg((last - first + 1).alias("_length"), first.alias("_first")).checkpoint(eager=True)
    starts = source_starts(lengths, source)
    right = F.broadcast(starts) if lengths.count() <= BROADCAST_SOURCES else starts
    same = [df[c].eqNullSafe(right[c]) for c in source]
    joined = df.join(right, same).drop(*[right[c] for c in source])
    return joined.withColumn(id_col, (F.lit(base) + F.col("_start") + F.col(position)).cast("long")).drop("_start")
