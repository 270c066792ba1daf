"""Helpers shared by the text operators."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.session import ensure_checkpoint_dir


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def stage_rows(df: DataFrame) -> DataFrame:
    """Write narrow rows to the shared checkpoint folder and go on from there.

    Work done before is not repeated, also when an executor is lost.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file, by default in the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def row_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """A key that only rows with the same id and the same text share."""
    return F.concat_ws("/", F.col(doc_id), F.sha2(F.coalesce(F.col(text), F.lit("")), 256))


def keep_rows(docs: DataFrame, keys: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents whose ``row_key`` is in ``keys._key``; repeated rows stay once."""
    return (
        docs.withColumn("_key", row_key(doc_id, text))
        .join(keys.select("_key"), "_key", "left_semi")
        .dropDuplicates(["_key"])
        .select(*docs.columns)
    )
