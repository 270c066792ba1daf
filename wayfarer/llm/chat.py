"""Dialogues as training text from each speaker's point of view.

A conversation between several people teaches a model to be any of them.  For
every speaker the dialogue is rendered once with that speaker as the assistant
and the others as users with their names.  The mask marks what the assistant
says, with the end of its turn, as what is to be learned.

Long conversations are rendered in parts of a fixed range of turns, so one that
holds most rows of a table is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Roles that take no part in the dialogue and keep their name in every version.
NARRATORS = ("system",)
NAMELESS = "unknown"

START, END = "<|im_start|>", "<|im_end|>\n"
PART_TURNS = 256


def rotate_speakers(turns: DataFrame, narrators: tuple[str, ...] = NARRATORS) -> DataFrame:
    """Render ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) for each speaker.

    Returns ``conv_id``, ``speaker`` (the one who is the assistant), ``part``
    (from 0; ordered by it, parts make up the dialogue), ``n_turns``, ``text``
    and ``learned``, the start and end of each passage to learn, in characters
    of ``text``.  Rows that repeat a turn exactly count once.  Rows of one turn
    that differ are all kept, ordered by role and text.  A null text is empty, a
    null role is a speaker called "unknown", and a null turn comes first.
    A conversation of narrators alone has no speaker and no row.
    """
    told = turns.select(
        "conv_id",
        F.coalesce(F.floor(F.col("turn") / PART_TURNS), F.lit(0)).cast("long").alias("part"),
        F.struct(
            "turn", F.coalesce("role", F.lit(NAMELESS)).alias("role"), F.coalesce("text", F.lit("")).alias("text")
        ).alias("said"),
    )
    speakers = (
        told.select(F.col("conv_id").alias("_conv"), F.col("said.role").alias("speaker"))
        .where(~F.col("speaker").isin(*narrators))
        .distinct()
    )
    parts = told.groupBy("conv_id", "part").agg(F.sort_array(F.collect_set("said")).alias("said"))
    rotated = parts.join(speakers, F.col("conv_id").eqNullSafe(F.col("_conv")))

    def head(said: Column) -> Column:
        return (
            F.when(said["role"] == F.col("speaker"), F.lit(f"{START}assistant\n"))
            .when(said["role"].isin(*narrators), F.concat(F.lit(START), said["role"], F.lit("\n")))
            .otherwise(F.concat(F.lit(f"{START}user name="), said["role"], F.lit("\n")))
        )

    def rendered(said: Column) -> Column:
        return F.struct(
            head(said).alias("head"),
            F.concat(said["text"], F.lit(END)).alias("body"),
            (said["role"] == F.col("speaker")).alias("own"),
        )

    # Lengths add up to where each turn ends; the spans follow from those.
    def next_end(ends: Column, turn: Column) -> Column:
        body = ends["at"] + F.length(turn["head"])
        end = body + F.length(turn["body"])
        span = F.struct(body.alias("start"), end.alias("end"))
        return F.struct(
            end.alias("at"), F.when(turn["own"], F.array_append(ends["spans"], span)).otherwise(ends["spans"]).alias("spans")
        )

    nothing = F.expr("named_struct('at', 0, 'spans', cast(array() as array<struct<start: int, end: int>>))")
    return rotated.withColumn("_turns", F.transform("said", rendered)).select(
        "conv_id",
        "speaker",
        "part",
        F.size("_turns").alias("n_turns"),
        F.array_join(F.transform("_turns", lambda t: F.concat(t["head"], t["body"])), "").alias("text"),
        F.aggregate("_turns", nothing, next_end)["spans"].alias("learned"),
    )


def rotated_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored conversation from each speaker's point of view."""
    return rotate_speakers(spark.read.parquet(f"{folder.rstrip('/')}/conversations.parquet"))
