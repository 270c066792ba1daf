"""Near-duplicates by SimHash fingerprints and an index of their bytes.

A fingerprint has 64 bits, in 8 bytes.  Two fingerprints that differ in at most
3 bits differ in at most 3 bytes, so at least 5 of the 8 positions hold equal
bytes.  The index lists each fingerprint under every choice of 5 positions and
the bytes there; fingerprints that meet under an entry have the guaranteed
number of matches, and only those are compared bit by bit.

Any 5 positions include one of 14 sets of 4, so fingerprints are sent to where
their bytes at these sets meet.  Those that meet others there are then listed
under the choices of 5.

Equal fingerprints are one entry.  An entry leaves 3 bytes open, which bounds
it to 2**24 fingerprints, and it yields only links to the first fingerprint of
each group within it, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfarer.llm.common import keep_rows, read_documents, row_key, stage_rows
from wayfarer.llm.components import connected

SHINGLE = 3
MOST_BITS = 3
SEED = 42

BYTES = 8
HASHES_AT_ONCE = 65_536


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """The SimHash of a UTF-8 text: a bit is set if it is in over half the hashes."""
    words = text.lower().split()  # of bytes: A-Z and ASCII white space only
    if not words:
        return 0
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()]
    last = (ends[min(shingle, len(words)) - 1 :] - 1).tolist()
    joined = b" ".join(words)
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, last)), np.uint64, len(last)
    )
    counts = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), HASHES_AT_ONCE):
        part = hashes[i : i + HASHES_AT_ONCE].astype("<u8").view(np.uint8).reshape(-1, BYTES)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """Replace ``text`` by ``print``, its fingerprint as a signed number; null is empty."""
    others = {c: kind for c, kind in docs.dtypes if c != "text"}

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py() or b"", shingle) for t in batch.column("text").cast(pa.binary())]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in others), pa.array(np.array(prints, np.uint64).view(np.int64))],
                [*others, "print"],
            )

    schema = ", ".join(f"`{c}` {kind}" for c, kind in others.items())
    return docs.mapInArrow(marked, f"{schema}, print long")


def _mask(positions: Iterable[int]) -> int:
    """The mask of the bytes at ``positions``, signed."""
    mask = sum(0xFF << 8 * position for position in positions)
    return mask - (1 << 64) if mask >> 63 else mask


def _byte_masks(most_bits: int) -> list[int]:
    """For each choice of positions that must match, the mask of their bytes."""
    return [_mask(chosen) for chosen in combinations(range(BYTES), BYTES - most_bits)]


def _meeting_places(most_bits: int) -> list[tuple[int, list[int]]]:
    """Few smaller sets of positions, so that each choice belongs to one that it includes.

    Gives the mask of each set and the numbers of its choices, in the order of
    ``_byte_masks``.
    """
    matches = BYTES - most_bits
    left = dict(enumerate(map(set, combinations(range(BYTES), matches))))
    smaller = [set(c) for c in combinations(range(BYTES), matches - 1 if matches > 1 else matches)]
    places = []
    while left:
        best = max(smaller, key=lambda few: sum(few <= chosen for chosen in left.values()))
        own = [number for number, chosen in left.items() if best <= chosen]
        places.append((_mask(best), own))
        left = {number: chosen for number, chosen in left.items() if number not in own}
    return places


def _changes(mask: int, most_bits: int) -> np.ndarray:
    """All ways to flip 1 to ``most_bits`` of the bits that ``mask`` leaves open."""
    free = [1 << i for i in range(64) if not mask >> i & 1]
    return np.array([sum(c) for n in range(1, most_bits + 1) for c in combinations(free, n)], dtype=np.uint64)


def link_entry(members: np.ndarray, mask: int, most_bits: int) -> list[tuple[int, int]]:
    """Link each fingerprint of an index entry to the first of its group there.

    Spreads from one fingerprint to all within ``most_bits`` bits, again and
    again.  Compares with the rest, or where that is longer, looks up every
    possible neighbour, so the work grows in proportion to the entry.
    """
    rest, links, changes = members, [], None
    while len(rest) > 1:
        first, reached, rest = rest[0], rest[:1], rest[1:]
        while len(reached) and len(rest):
            head, reached = reached[:64], reached[64:]
            if len(rest) <= 4096:
                near = (np.bitwise_count(rest[:, None] ^ head) <= most_bits).any(axis=1)
            else:
                changes = _changes(mask, most_bits) if changes is None else changes
                near = np.isin(rest, (head[:, None] ^ changes).ravel())
            new, rest = rest[near], rest[~near]
            links += [(x, first) for x in new.tolist()]
            reached = np.concatenate([reached, new])
    return links


def near_links(prints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Links ``a``, ``b`` that join all fingerprints within ``most_bits`` bits.

    ``prints`` has each fingerprint once, in column ``print``.  Fingerprints
    are in one group by these links exactly when they are by all near pairs.
    """
    masks, places = _byte_masks(most_bits), _meeting_places(most_bits)
    met = F.inline(
        F.array(*[F.struct(F.lit(i).alias("place"), F.col("print").bitwiseAND(F.lit(m)).alias("shared")) for i, (m, _) in enumerate(places)])
    )
    choices = F.array(
        *[F.array(*[F.struct(F.lit(i).alias("choice"), F.lit(masks[i]).alias("mask")) for i in own]) for _, own in places]
    )
    # The window sends rows by "shared"; the groups contain that key, so rows aren't sent again.
    index = (
        prints.select("print", met)
        .withColumn("meeting", F.count(F.lit(1)).over(Window.partitionBy("shared")))
        .where("meeting > 1")
        .select("print", "shared", F.inline(F.get(choices, F.col("place"))))
        .groupBy("shared", "choice", F.col("print").bitwiseAND(F.col("mask")).alias("bytes"))
        .agg(F.collect_list("print").alias("members"))
        .where(F.size("members") > 1)
        .select("choice", "members")
    )

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = set()
            for choice, members in zip(batch.column("choice").to_pylist(), batch.column("members")):
                own = np.sort(np.asarray(members.values).view(np.uint64))
                links.update(link_entry(own, masks[choice], most_bits))
            ends = np.array(list(links), dtype=np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])

    return index.mapInArrow(linked, "a long, b long")


def find_near_copies(docs: DataFrame, shingle: int = SHINGLE, most_bits: int = MOST_BITS) -> DataFrame:
    """One row for each row of ``docs`` (``doc_id``, ``text``) with its group.

    Texts without words have fingerprint zero and are linked like any other.
    Returns ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id`` (the
    smallest id of the group, null only if it has none), ``kept`` (true for
    one row of each group, the one with the smallest id) and ``_key``.
    """
    measured = docs.select("doc_id", "text", row_key().alias("_key"), F.monotonically_increasing_id().alias("_row"))
    marked = stage_rows(fingerprints(measured, shingle))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "_row"))
    classes = stage_rows(marked.groupBy("print").agg(first.alias("first")))
    groups = connected(near_links(classes.select("print"), most_bits))
    rooted = classes.join(groups.select(F.col("node").alias("print"), "root"), "print", "left").withColumn(
        "root", F.coalesce("root", "print")
    )
    firsts = rooted.groupBy("root").agg(F.min("first").alias("first"))
    found = rooted.select("print", "root").join(firsts, "root")
    return marked.join(found, "print").select(
        "doc_id",
        F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"),
        (F.col("_row") == F.col("first._row")).alias("kept"),
        "_key",
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of every stored document."""
    return find_near_copies(read_documents(spark, folder)).drop("_key")


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """One document of each group, with its own columns."""
    return keep_rows(docs, find_near_copies(docs).where("kept"))
