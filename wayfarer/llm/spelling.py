"""Grouping the spelling variants of a corpus's words.

Two words are near if one edit of one character makes them equal.  Every edit of
every word is generated, as a number: a word's hash is a sum over its
characters, so an edit only changes terms.  The numbers are looked up in Bloom
filters of the vocabulary, one for each word length, and only edits found there
are spelled out and joined with the vocabulary, which removes the false finds.

A filter consists of 64-bit blocks, and a word sets its bits in one of them.
Filters are sent to all tasks a bounded number of bytes at a time; a larger
vocabulary takes more rounds.

An insertion is a deletion seen from the other word, and a replacement works both
ways.  So only deletions and replacements by later characters are generated.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import islice
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.llm.common import read_documents, stage_rows

# Runs of letters; all of them are single bytes in Latin-1.
RUN = re.compile("[A-Za-zÀ-ÿ]+")
LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}

LEAST_LENGTH = 7
LEAST_COUNT = 2

# A word's form occurs at least so many times as often as the word.
FORM_RATIO = 10

# One run in so many, by its checksum, is read with a character missing, so that
# a clean corpus also shows how variants are grouped.
SLIP = 31

# Words whose counts a task gathers before it passes them on.
COUNTED_WORDS = 500_000

# Blocks in a part of a filter, which is built in one task, and parts sent to all
# tasks at once: 64 MB.
PART_BLOCKS = 1 << 13
ROUND_PARTS = 1024

WORDS_A_BLOCK = 4  # 16 bits for each
BITS_A_WORD = 4

# Characters of words whose edits are generated at once.
PLACES_AT_ONCE = 1 << 17


def runs(text: str, doc_id: int | None, slip: int | None = SLIP) -> Iterator[tuple[str, int]]:
    """The distinct words of a text with their counts, some with a slip."""
    prefix = crc32(f"{'' if doc_id is None else doc_id}:".encode())
    for word, n in Counter(RUN.findall(text.translate(LOWER))).items():
        if slip and (place := crc32(word.encode(), prefix)) % slip == 0:
            place %= len(word)
            word = word[:place] + word[place + 1 :]
        yield word, n


def count_words(docs: DataFrame, slip: int | None = SLIP) -> DataFrame:
    """``word`` and ``n`` of all words in ``docs`` that are long and frequent enough."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                for word, n in runs(text.as_py() or "", doc_id, slip):
                    if len(word) >= LEAST_LENGTH:
                        found[word] += n
                if len(found) >= COUNTED_WORDS:
                    yield pa.RecordBatch.from_pydict({"word": list(found), "n": list(found.values())})
                    found.clear()
        if found:
            yield pa.RecordBatch.from_pydict({"word": list(found), "n": list(found.values())})

    return (
        docs.select("doc_id", "text")
        .mapInArrow(counted, "word string, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") >= LEAST_COUNT)
    )


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers over their whole range."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(32))


CHARACTERS = _mixed(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
STEP = np.uint64(0xD6E8FEB86659FD93)


def _powers(length: int) -> np.ndarray:
    """What the character at each place is multiplied by."""
    return np.cumprod(np.full(length, STEP))


def word_hashes(words: np.ndarray) -> np.ndarray:
    """The sums of words of one length, given as rows of Latin-1 bytes."""
    return (CHARACTERS[words] * _powers(words.shape[1])).sum(axis=1, dtype=np.uint64)


def _blocks_and_bits(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of a filter that a hash belongs to, and its bits there."""
    spread = _mixed(hashes)
    block = (spread >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)
    bits = np.zeros_like(spread)
    for i in range(BITS_A_WORD):
        bits |= np.uint64(1) << (spread >> np.uint64(6 * i) & np.uint64(63))
    return block.astype(np.int64), bits


def _by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, where its words stand and the words as rows of Latin-1 bytes."""
    lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths):
        where = np.flatnonzero(lengths == length)
        text = "".join(words.take(pa.array(where)).to_pylist())
        yield where, np.frombuffer(text.encode("latin-1"), np.uint8).reshape(-1, length)


def filter_parts(words: DataFrame, blocks: dict[int, int]) -> DataFrame:
    """The filters of ``words`` in parts: ``length``, ``part`` and ``bits``.

    ``blocks`` has the number of blocks for each length.
    """

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, rows in _by_length(batch.column("word")):
                length = rows.shape[1]
                block, bits = _blocks_and_bits(word_hashes(rows), blocks[length])
                yield pa.RecordBatch.from_pydict({
                    "length": np.full(len(rows), length), "part": block // PART_BLOCKS, "block": block % PART_BLOCKS,
                    "bits": bits.view(np.int64),
                })

    def gathered(key: tuple, rows: pa.Table) -> pa.Table:
        length, part = (k.as_py() for k in key)
        bits = np.zeros(min(PART_BLOCKS, blocks[length] - part * PART_BLOCKS), np.int64)
        np.bitwise_or.at(bits, rows.column("block").to_numpy(), rows.column("bits").to_numpy())
        return pa.table({"length": [length], "part": [part], "bits": [bits.tobytes()]})

    return (
        words.mapInArrow(placed, "length long, part long, block long, bits long")
        .groupBy("length", "part")
        .applyInArrow(gathered, "length long, part long, bits binary")
    )


def _edits(rows: np.ndarray, letters: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Edits of words of one length: the letter put in, which rows, which places, and the hashes.

    A letter of zero stands for a deletion.  Of equal characters in a row only
    the last is deleted, as the result is the same for each.
    """
    powers = _powers(rows.shape[1])
    terms = CHARACTERS[rows] * powers
    total = terms.sum(axis=1, dtype=np.uint64)
    moved = np.zeros_like(terms)  # terms of the characters behind a place, moved up by one
    moved[:, :-1] = np.cumsum((CHARACTERS[rows[:, 1:]] * powers[:-1])[:, ::-1], axis=1, dtype=np.uint64)[:, ::-1]
    without = np.cumsum(terms, axis=1, dtype=np.uint64) - terms + moved
    last = np.ones_like(rows, dtype=bool)
    last[:, :-1] = rows[:, 1:] != rows[:, :-1]
    row, place = np.nonzero(last)
    yield 0, row, place, without[row, place]
    for letter in letters.tolist():
        row, place = np.nonzero(rows < letter)
        yield letter, row, place, total[row] - terms[row, place] + CHARACTERS[letter] * powers[place]


def _spelled(rows: np.ndarray, place: np.ndarray, letter: int) -> np.ndarray:
    """The words in ``rows`` with the character at ``place`` replaced, or deleted for letter zero."""
    if letter:
        rows = rows.copy()
        rows[np.arange(len(rows)), place] = letter
    else:
        rows = rows[np.arange(rows.shape[1]) != place[:, None]].reshape(len(rows), -1)
    return np.char.decode(rows.view(f"S{rows.shape[1]}").ravel(), "latin-1")


def likely_edits(words: DataFrame, filters: dict[int, tuple[int, bytes]], blocks: dict[int, int], letters: bytes) -> DataFrame:
    """The edits of ``words`` that ``filters`` may hold: ``edit``, and the ``word`` and ``n`` they come from.

    ``filters`` has a stretch of blocks for some lengths, with the first one's number.
    """
    sent = words.sparkSession.sparkContext.broadcast(filters)
    alphabet = np.frombuffer(letters, np.uint8)

    def probed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits_of = {length: (first, np.frombuffer(own, np.uint64)) for length, (first, own) in sent.value.items()}
        for batch in batches:
            for where, rows in _by_length(batch.column("word")):
                if not bits_of.keys() & {rows.shape[1], rows.shape[1] - 1}:
                    continue
                at_once = max(1, PLACES_AT_ONCE // rows.shape[1])
                for start in range(0, len(rows), at_once):
                    some = rows[start : start + at_once]
                    for letter, row, place, hashes in _edits(some, alphabet):
                        length = rows.shape[1] - (letter == 0)
                        if length not in bits_of:
                            continue
                        first, stored = bits_of[length]
                        block, bits = _blocks_and_bits(hashes, blocks[length])
                        if len(stored) < blocks[length]:
                            here = np.flatnonzero((block >= first) & (block < first + len(stored)))
                            row, place, block, bits = row[here], place[here], block[here] - first, bits[here]
                        found = np.flatnonzero(stored[block] & bits == bits)
                        if len(found):
                            source = batch.take(pa.array(where[start + row[found]]))
                            edits = pa.array(_spelled(some[row[found]], place[found], letter), pa.string())
                            yield pa.RecordBatch.from_arrays([edits, *source.columns], ["edit", *source.schema.names])

    return words.select("word", "n").mapInArrow(probed, "edit string, word string, n long")


def _in_order(length: int | Column, part: int | Column) -> int | Column:
    """A number by which all parts of filters are in order."""
    return length * (1 << 32) + part


def _rounds(blocks: dict[int, int]) -> Iterator[list[tuple[int, int]]]:
    """The parts of all filters, ``(length, part)`` in order, as many at a time as may be sent."""
    parts = iter([(length, part) for length in sorted(blocks) for part in range(-(-blocks[length] // PART_BLOCKS))])
    while some := list(islice(parts, ROUND_PARTS)):
        yield some


def near_words(words: DataFrame) -> DataFrame:
    """Each pair of near words in ``words`` (``word``, ``n``) once: ``word``, ``n``, ``other``, ``other_n``."""
    sizes = words.groupBy(F.length("word").alias("length")).agg(F.count(F.lit(1)).alias("n")).collect()
    blocks = {row.length: row.n // WORDS_A_BLOCK + 1 for row in sizes}
    used = words.select(F.explode(F.array_distinct(F.split("word", ""))).alias("letter")).where("letter != ''").distinct()
    letters = "".join(row.letter for row in used.collect()).encode("latin-1")  # 90 at most
    parts = stage_rows(filter_parts(words, blocks))
    pairs = words.select("word", "n", F.lit("").alias("other"), F.lit(0).cast("long").alias("other_n")).limit(0)
    for some in _rounds(blocks):
        lengths = {length for length, _ in some}
        wanted = parts.where(_in_order(F.col("length"), F.col("part")).between(_in_order(*some[0]), _in_order(*some[-1])))
        filters = {length: (PART_BLOCKS * min(part for own, part in some if own == length), b"") for length in lengths}
        for row in wanted.orderBy("length", "part").collect():
            first, bits = filters[row.length]
            filters[row.length] = first, bits + bytes(row.bits)
        other = words.select(F.col("word").alias("other"), F.col("n").alias("other_n"))
        found = likely_edits(words, filters, blocks, letters).withColumnRenamed("edit", "other")
        pairs = pairs.unionByName(found.join(other, "other"))
    return pairs


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow ``form`` from each ``word`` to the end: ``word``, ``root``.

    A form is always more frequent than its word, so there are no circles.
    Each step doubles the distance.
    """
    hops, open_ends = stage_rows(forms.select("word", F.col("form").alias("root"))), True
    while open_ends:
        further = hops.select(F.col("word").alias("root"), F.col("root").alias("next"))
        hops = stage_rows(
            hops.join(further, "root", "left").select(
                "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")
            )
        )
        open_ends = not hops.where("moved").isEmpty()
    return hops.select("word", "root")


def group_variants(docs: DataFrame, slip: int | None = SLIP) -> DataFrame:
    """The words of ``docs`` (``doc_id``, ``text``) with the words they are variants of.

    One row for each word of at least 7 letters that occurs twice or more:
    ``word``, ``form`` (its most frequent near word, of equal ones the first in
    code-point order, if it occurs at least 10 times as often; else null),
    ``root`` (the last form of the chain, or the word itself), ``n``, ``n_near``
    and ``form_n``.  Null texts have no words, and a null id counts as an empty
    one.  Repeated rows count again.
    """
    words = stage_rows(count_words(docs, slip))
    ends = [("word", "other", "other_n"), ("other", "word", "n")]
    both_ways = [
        F.struct(F.col(a).alias("word"), F.struct((-F.col(n)).alias("order"), F.col(b).alias("word")).alias("near"))
        for a, b, n in ends
    ]
    near = near_words(words).select(F.explode(F.array(*both_ways)).alias("pair"))
    most = near.groupBy("pair.word").agg(F.count(F.lit(1)).alias("n_near"), F.min("pair.near").alias("best"))
    enough = -F.col("best.order") >= FORM_RATIO * F.col("n")
    found = stage_rows(
        words.join(most, "word", "left").select(
            "word",
            F.when(enough, F.col("best.word")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
            F.when(enough, -F.col("best.order")).alias("form_n"),
        )
    )
    roots = last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def word_variants(spark: SparkSession, folder: str) -> DataFrame:
    """The words of all stored documents, grouped with their spelling variants."""
    return group_variants(read_documents(spark, folder))
