"""Near-duplicates by MinHash signatures of word shingles.

A text's set holds its distinct shingles, as 64-bit hashes.  Its signature is the
least value that each of many universal hash functions takes on the set, and two
sets share a minimum with a chance equal to their similarity.  Sets that share
all minima of a band meet in a bucket; with 28 bands of 5, a pair at the required
similarity never meets with a chance under one in ten million.  In a bucket,
signatures are compared first, then the full sets.

Equal sets are one member, and buckets with the same members are one bucket.  A
bucket yields only links that join groups not joined yet, never all pairs.  A
large bucket is dealt out in blocks; afterwards, the members outside its largest
group are compared with every block.  Groups are then joined by large-star and
small-star steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.llm.common import read_documents, row_key, stage_rows
from wayfarer.llm.components import connected

SHINGLE = 3
LEAST_SIMILAR = 85  # percent

BANDS = 28
ROWS = 5

# Signatures of a pair at the required similarity agree on 119 of 140 minima on
# average; fewer than this has a chance under one in a million.
LEAST_AGREEING = 95

# Members and shingles of a bucket that one task compares.
BLOCK_MEMBERS = 1000
BLOCK_SHINGLES = 4_000_000

SHINGLES_AT_ONCE = 4096


def _random_words(count: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 1 << 63, count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


FACTORS, SHIFTS = _random_words(BANDS * ROWS, 1)[:, None], _random_words(BANDS * ROWS, 2)[:, None]
BAND_FACTORS = _random_words(BANDS * ROWS, 3).reshape(BANDS, ROWS)


def shingle_set(text: bytes, shingle: int = SHINGLE) -> np.ndarray:
    """The distinct shingles of a UTF-8 text as sorted 64-bit hashes.

    A text of fewer words is one shingle; one without words has none.
    """
    words = text.lower().split()  # of bytes: A-Z and ASCII white space only
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(shingle, len(words))
    joined = np.zeros(len(words) - size + 1, np.uint64)
    for place, factor in enumerate(_random_words(size, 4)):
        joined += hashes[place : place + len(joined)] * factor
    return np.unique(joined)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least value of each hash function over a set that isn't empty."""
    values = (shingles ^ (shingles >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)
    least = np.full(BANDS * ROWS, np.iinfo(np.uint64).max)
    for i in range(0, len(values), SHINGLES_AT_ONCE):
        least = np.minimum(least, (FACTORS * values[i : i + SHINGLES_AT_ONCE] + SHIFTS).min(axis=1))
    return (least >> np.uint64(32)).astype(np.uint32)


def bands(minima: np.ndarray) -> np.ndarray:
    """A key for each band of a signature, different from band to band."""
    return ((minima.reshape(BANDS, ROWS) * BAND_FACTORS).sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def _texts(batch: pa.RecordBatch) -> Iterator[bytes]:
    for text in batch.column("text").cast(pa.binary()):
        yield text.as_py() or b""


def measured(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """Replace ``text`` by ``node`` (identifies its set, null if empty), ``n_shingles`` and ``bands``."""
    others = {c: kind for c, kind in docs.dtypes if c != "text"}

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, sizes, keys = [], [], []
            for text in _texts(batch):
                own = shingle_set(text, shingle)
                nodes.append(xxhash.xxh3_128_digest(own.tobytes()) if len(own) else None)
                sizes.append(len(own))
                keys.append(bands(signature(own)) if len(own) else [])
            columns = [pa.array(nodes, pa.binary()), pa.array(sizes, pa.int64()), pa.array(keys, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([*map(batch.column, others), *columns], [*others, "node", "n_shingles", "bands"])

    schema = ", ".join(f"`{c}` {kind}" for c, kind in others.items())
    return docs.mapInArrow(marked, f"{schema}, node binary, n_shingles long, bands array<long>")


def full_sets(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """Replace ``text`` by ``shingles`` and ``minima``, the set and its signature as bytes; keeps ``node``."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text, shingle) for text in _texts(batch)]
            yield pa.RecordBatch.from_pydict({
                "node": batch.column("node"),
                "shingles": pa.array([own.tobytes() for own in sets], pa.binary()),
                "minima": pa.array([signature(own).tobytes() for own in sets], pa.binary()),
            })

    return docs.select("node", "text").mapInArrow(listed, "node binary, shingles binary, minima binary")


def link_members(sets: list[np.ndarray], minima: np.ndarray, labels: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links between similar members that join all groups they can.

    Members with equal ``labels`` are joined already.
    """
    _, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    members = np.split(numbers, np.cumsum([len(own) for own in sets])[:-1])
    held = np.zeros(len(numbers), dtype=bool)
    for i, own in enumerate(members):
        others = i + 1 + np.flatnonzero(labels[i + 1 :] != labels[i])
        likely = others[(minima[others] == minima[i]).sum(axis=1) >= LEAST_AGREEING]
        held[own] = True
        for j in likely.tolist():
            if labels[j] != labels[i]:
                shared = int(np.count_nonzero(held[members[j]]))
                if 100 * shared >= LEAST_SIMILAR * (len(own) + len(members[j]) - shared):
                    yield i, j
                    labels[labels == labels[j]] = labels[i]
        held[own] = False


def _links(members: DataFrame, sets: DataFrame, block: list[str]) -> DataFrame:
    """The links within each ``block`` of ``members`` (``node``, ``root``)."""

    def linked(rows: pa.Table) -> pa.Table:
        nodes = rows.column("node").to_pylist()
        own = [np.frombuffer(x.as_py(), np.uint64) for x in rows.column("shingles")]
        minima = np.frombuffer(b"".join(rows.column("minima").to_pylist()), np.uint32).reshape(len(own), -1)
        labels = np.unique(np.array([x.hex() for x in rows.column("root").to_pylist()]), return_inverse=True)[1]
        ends = [(nodes[i], nodes[j]) for i, j in link_members(own, minima, labels)]
        return pa.table({"a": pa.array([a for a, _ in ends], pa.binary()), "b": pa.array([b for _, b in ends], pa.binary())})

    return members.join(sets, "node").groupBy(*block).applyInArrow(linked, "a binary, b binary")


def _share(parts: Column) -> Column:
    """Deal nodes out to so many parts, in another way for each bucket."""
    return F.pmod(F.xxhash64("node", "bucket"), parts)


def _left_over(members: DataFrame, links: DataFrame) -> DataFrame:
    """Members of buckets in several parts that must still be compared, in blocks.

    In each bucket these are the members outside its largest group, against
    every part.
    """
    roots = connected(links)
    split = stage_rows(
        members.where("parts > 1").drop("root").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    )
    groups = split.groupBy("bucket", "root").agg(F.count(F.lit(1)).alias("n"))
    largest = groups.groupBy("bucket").agg(F.max(F.struct("n", "root")).alias("largest"), F.sum("n").alias("n"))
    still = largest.where("n > largest.n").select(
        "bucket", F.col("largest.root").alias("most"), F.ceil((F.col("n") - F.col("largest.n")) / BLOCK_MEMBERS).alias("turns")
    )
    found = split.join(still, "bucket")
    each_turn = found.withColumn("turn", F.explode(F.sequence(F.lit(0).cast("long"), F.col("turns") - 1)))
    each_part = (
        found.where("root != most")
        .withColumn("turn", _share(F.col("turns")))
        .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    )
    columns = ["bucket", "part", "turn", "node", "root"]
    return each_turn.select(columns).union(each_part.select(columns)).distinct()


def similar_sets(docs: DataFrame, classes: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``node`` and ``root`` for each set in a group with others, but for the root itself.

    ``classes`` has each set once, with ``_key``, the row in ``docs`` to read it from.
    """
    entries = classes.select("node", "n_shingles", F.explode("bands").alias("bucket"))
    same = [F.bit_xor(F.xxhash64("node", F.lit(i))).alias(f"same{i}") for i in range(2)]
    buckets = (
        entries.groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("size"), *same)
        .where("n > 1")
        .groupBy("n", "size", "same0", "same1")
        .agg(F.min("bucket").alias("bucket"))
    )
    parts = F.greatest(F.ceil(F.col("n") / BLOCK_MEMBERS), F.ceil(F.col("size") / BLOCK_SHINGLES))
    members = stage_rows(
        entries.join(buckets.select("bucket", parts.alias("parts")), "bucket").select(
            "node", "bucket", "parts", _share(F.col("parts")).alias("part"), F.col("node").alias("root")
        )
    )
    wanted = classes.join(members.select("node").distinct(), "node", "left_semi").select("_key", "node")
    rows = docs.select("text", row_key().alias("_key")).join(wanted, "_key").dropDuplicates(["_key"])
    sets = stage_rows(full_sets(rows, shingle))
    links = stage_rows(_links(members, sets, ["bucket", "part"]))
    if not members.where("parts > 1").isEmpty():
        links = links.union(_links(_left_over(members, links), sets, ["bucket", "part", "turn"]))
    return connected(links)


def find_similar(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """One row for each row of ``docs`` (``doc_id``, ``text``) with its group.

    Texts are linked if their shingle sets are at least 85% similar.  Texts
    without words have an empty set and are linked with nothing.  Returns
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id of the group,
    null only if it has none) and ``kept`` (true for one row of each group, the
    one with the smallest id).  Other columns are left out.
    """
    docs = docs.select("doc_id", "text")
    marked = stage_rows(measured(docs.select("*", row_key().alias("_key"), F.monotonically_increasing_id().alias("_row")), shingle))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "_row")).alias("first")
    one = F.first(F.struct("_key", "n_shingles", "bands")).alias("one")
    classes = stage_rows(marked.where("node is not null").groupBy("node").agg(first, one).select("node", "first", "one.*"))
    groups = similar_sets(docs, classes, shingle)
    rooted = classes.select("node", "first").join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    firsts = rooted.groupBy("root").agg(F.min("first").alias("first"))
    found = rooted.select("node", "root").join(firsts, "root").select("node", "first")
    return marked.join(found, "node", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("component_id"),
        (F.col("node").isNull() | (F.col("_row") == F.col("first._row"))).alias("kept"),
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of every stored document, by shared shingles."""
    return find_similar(read_documents(spark, folder))
