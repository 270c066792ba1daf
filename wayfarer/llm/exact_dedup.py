"""Exact duplicates by recipes of content-defined chunks.

Each text, without its white space, is cut where a rolling hash of the last 32
bytes says so, so equal passages are cut alike wherever they stand.  Every
distinct chunk gets an identifier, which is verified: chunks are compared byte
by byte, and if two different ones share an identifier, all get longer ones.
After that a document is the ordered list of its chunk identifiers, its recipe,
and documents are equal exactly when their recipes are.  Chunk contents travel
once and long documents never do.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.llm.common import keep_rows, read_documents, row_key, stage_rows

WHITE_SPACE = b" \t\n\x0b\x0c\r"

# Chunk sizes in bytes; a cut comes after 2**CUT_BITS bytes on average.
LEAST_CHUNK = 512
MOST_CHUNK = 16_384
CUT_BITS = 11

# Bytes of a chunk identifier to begin with.
ID_BYTES = 16


def _random_words() -> np.ndarray:
    """A fixed pseudo-random 32-bit number for each byte value."""
    x = np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return (x >> np.uint64(32)).astype(np.uint32)


BYTE_WORDS = _random_words()


def cut(data: bytes) -> list[bytes]:
    """Cut into chunks at places that depend on the nearby content only."""
    if len(data) <= LEAST_CHUNK:
        return [data] if data else []
    rolling = BYTE_WORDS[np.frombuffer(data, dtype=np.uint8)]
    for span in (1, 2, 4, 8, 16):  # from hashes of `span` bytes to those of twice as many
        wider = rolling.copy()
        wider[span:] += rolling[:-span] << np.uint32(span)
        rolling = wider
    ends = [0]
    for end in (np.flatnonzero(rolling >> np.uint32(32 - CUT_BITS) == 0) + 1).tolist() + [len(data)]:
        while end - ends[-1] > MOST_CHUNK:
            ends.append(ends[-1] + MOST_CHUNK)
        if end - ends[-1] >= LEAST_CHUNK or end == len(data) > ends[-1]:
            ends.append(end)
    return [data[a:b] for a, b in zip(ends, ends[1:])]


def _solid_texts(batch: pa.RecordBatch) -> Iterator[bytes]:
    """The texts of a batch in UTF-8 without white space."""
    for text in batch.column("text").cast(pa.binary()):
        yield (text.as_py() or b"").translate(None, WHITE_SPACE)


def chunk_identifier(chunk: bytes, id_bytes: int) -> bytes:
    return hashlib.blake2b(chunk, digest_size=id_bytes).digest()


def distinct_chunks(docs: DataFrame, id_bytes: int = ID_BYTES) -> DataFrame:
    """Each distinct chunk of ``docs.text`` once: ``id``, ``content``."""

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {chunk for text in _solid_texts(batch) for chunk in cut(text)}
            ids = [chunk_identifier(chunk, id_bytes) for chunk in found]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.binary()), pa.array(list(found), pa.binary())], ["id", "content"]
            )

    return docs.select("text").mapInArrow(chunks, "id binary, content binary").distinct()


def recipes(docs: DataFrame, id_bytes: int = ID_BYTES) -> DataFrame:
    """Replace ``text`` by ``recipe`` (chunk identifiers in order) and ``text_sha256``."""
    others = {c: kind for c, kind in docs.dtypes if c != "text"}

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists, digests = [], []
            for text in _solid_texts(batch):
                lists.append(b"".join(chunk_identifier(chunk, id_bytes) for chunk in cut(text)))
                digests.append(hashlib.sha256(text).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in others), pa.array(lists, pa.binary()), pa.array(digests)],
                [*others, "recipe", "text_sha256"],
            )

    schema = ", ".join(f"`{c}` {kind}" for c, kind in others.items())
    return docs.mapInArrow(listed, f"{schema}, recipe binary, text_sha256 string")


def verified_id_bytes(docs: DataFrame, id_bytes: int = ID_BYTES) -> int:
    """The length at which no two different chunks of ``docs`` share an identifier."""
    while not (
        distinct_chunks(docs, id_bytes).groupBy("id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").isEmpty()
    ):
        id_bytes *= 2
    return id_bytes


def find_copies(docs: DataFrame, id_bytes: int = ID_BYTES) -> DataFrame:
    """One row for each row of ``docs`` (``doc_id``, ``text``), dropped ones too.

    Texts are equal when they differ in white space only; null counts as
    empty.  Of equal texts the one with the most characters stays, then the
    smallest id; a null id comes last, and of rows that are the same in both,
    one stays.  Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``,
    ``text_sha256`` and ``_key``, the row's key.
    """
    docs = docs.select("doc_id", "text")
    id_bytes = verified_id_bytes(docs, id_bytes)
    measured = docs.select(
        "doc_id",
        "text",
        row_key().alias("_key"),
        F.coalesce(F.length("text"), F.lit(0)).alias("n_points"),
        F.monotonically_increasing_id().alias("_row"),
    )
    listed = stage_rows(recipes(measured, id_bytes))
    best = F.max(F.struct("n_points", (-F.col("doc_id")).alias("order"), "_row"))
    groups = listed.groupBy("recipe").agg(best.alias("_best"), F.count(F.lit(1)).alias("group_size"))
    return listed.join(groups, "recipe").select(
        "doc_id",
        (-F.col("_best.order")).alias("keep_id"),
        "group_size",
        (F.col("_row") == F.col("_best._row")).alias("kept"),
        "text_sha256",
        "_key",
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every stored document, which copy of its text stays."""
    return find_copies(read_documents(spark, folder)).drop("_key")


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The documents that stay, with their own columns."""
    return keep_rows(docs, find_copies(docs).where("kept"))
