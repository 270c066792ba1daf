"""Scoring texts with a hierarchical Pitman-Yor model of words.

The model predicts each word from the one before it.  Every word is a context
with a restaurant of its own.  A restaurant seats each occurrence of a word at a
table that serves it, and every table is an occurrence in the parent restaurant
that all contexts share.  So what is rare in one context borrows from all of them.

Tables are drawn by Gibbs sampling, for all pairs of words side by side: each
pass uses the numbers of tables that the one before left in every restaurant.
The last pass takes the mean over all draws instead of one.

Texts are read once and kept as numbered words in blocks of some megabytes, so
that a task needs little memory for the pairs of its block.  Words are dealt into
groups, and pairs of words into cells, one for each two groups.  So a cell needs
the restaurants of two groups only, and the pairs of a frequent word are spread
over many cells.  Blocks send their distinct pairs to the cells as packed lists
and get back how often each occurs in all texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.llm.common import read_documents, stage_rows
from wayfarer.session import new_run_dir

# One document in so many is held out: those whose id's checksum it divides.
FOLDS = 10

# How strongly tables are favoured over the parent, in contexts and their parent.
DISCOUNT, STRENGTH = 0.8, 1.0
# The share of words not seen in training in the base distribution.
UNSEEN_SHARE = 0.5

PASSES = 3
SEED = 7

# Tables of up to so many occurrences of a word in a restaurant are drawn
# exactly; further occurrences are seated in steps of a tenth.
EXACT = 48
# Weights are worked out for so many places at once, each up to EXACT numbers.
WEIGHT_ROWS = 10_000

# Text for each block of documents, about: what a task holds at once grows with it.
BLOCK_BYTES = 12_000_000

# Tokens for each cell of word pairs, about.
CELL_TOKENS = 2_000_000

BASE_COUNT = 0.1


def _packed(numbers: np.ndarray) -> bytes:
    return pa.compress(numbers.astype("<u4").tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes, size: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, 4 * size, "zstd", asbytes=True), "<u4")


def pack(numbers: np.ndarray) -> bytes:
    """Compress numbers with their first bytes together, then their second ones, and so on."""
    size = numbers.itemsize
    data = np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, size).T.tobytes()
    return len(numbers).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def unpack(data: bytes, kind: type) -> np.ndarray:
    length, size = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    parts = np.frombuffer(pa.decompress(data[8:], length * size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(parts.reshape(size, length).T).view(kind).ravel()


def pack_sorted(numbers: np.ndarray) -> bytes:
    return pack(np.diff(numbers, prepend=np.int64(0)))


def unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data, np.int64))


def cut_batch(batch: pa.RecordBatch, most: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch between texts into parts of about equal size, each with ``most`` bytes of text or little more."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0), dtype=np.int64)
    parts = math.ceil(ends[-1] / most) if len(ends) else 0
    cuts = np.searchsorted(ends, [ends[-1] * i / parts for i in range(1, parts)])
    for start, end in pairwise([0, *cuts.tolist(), len(ends)]):
        if start < end:
            yield batch.slice(start, end - start)


def number_words(docs: DataFrame) -> DataFrame:
    """Turn ``docs`` (``doc_id``, ``held_out``, ``text``) into blocks of numbered words.

    A block has about ``BLOCK_BYTES`` of text at most, or one longer text.
    Columns: ``words``, the hashes of the block's distinct words, the first
    being the end of a text; ``tokens``, all texts as numbers of those words,
    each with an end; and for each document ``doc_ids``, ``held_out``, ``sizes``.
    """

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in cut_batch(whole, BLOCK_BYTES)):
            number: dict[bytes, int] = {b"": 0}
            texts = []
            for text in batch.column("text").cast(pa.binary()):
                words = (text.as_py() or b"").lower().split()  # of bytes: A-Z and ASCII white space only
                for word in set(words).difference(number):
                    number[word] = len(number)
                texts.append(np.array([*map(number.__getitem__, words), 0], np.uint32))
            tokens = np.concatenate(texts)
            hashes = np.array([xxhash.xxh64_intdigest(w) for w in number], np.uint64) - np.uint64(1 << 63)
            columns = {
                "words": [hashes.view(np.int64)],
                "tokens": [_packed(tokens)],
                "n_tokens": [len(tokens)],
                "doc_ids": [batch.column("doc_id").to_pylist()],
                "held_out": [batch.column("held_out").to_pylist()],
                "sizes": [[len(t) for t in texts]],
            }
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns.values(), kinds)], list(columns))

    kinds = [pa.list_(pa.int64()), pa.binary(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int64())]
    schema = "words array<long>, tokens binary, n_tokens long, doc_ids array<long>, held_out array<boolean>, sizes array<long>"
    return docs.select("doc_id", "held_out", "text").mapInArrow(numbered, schema)


class Block:
    """One row of ``number_words`` as arrays."""

    def __init__(self, rows: pa.RecordBatch | pa.Table, i: int) -> None:
        row = {name: rows.column(name)[i] for name in rows.schema.names}
        self.id = row["block"].as_py()
        self.words = np.asarray(row["words"].values)
        self.tokens = _unpacked(row["tokens"].as_py(), row["n_tokens"].as_py())
        self.doc_ids = row["doc_ids"].values
        self.held_out = np.asarray(row["held_out"].values.to_numpy(zero_copy_only=False), bool)
        self.sizes = np.asarray(row["sizes"].values)

    def trained(self) -> np.ndarray:
        return np.repeat(~self.held_out, self.sizes)


@dataclass
class Grid:
    """Words in ``groups``, each with a place below ``span`` there; pairs in a cell for each two groups.

    A word's id is ``place * groups + group``.
    """

    groups: int
    span: int = 0

    @property
    def cells(self) -> int:
        return self.groups**2


class Parted:
    """Keys dealt into parts, in rising order in each."""

    def __init__(self, part: np.ndarray, keys: np.ndarray) -> None:
        self.order = np.lexsort((keys, part))
        self.keys = keys[self.order]
        self.parts, starts = np.unique(part[self.order], return_index=True)
        self.bounds = [*zip(starts.tolist(), [*starts[1:].tolist(), len(keys)])]

    def messages(self, block: int, n: np.ndarray) -> pa.RecordBatch:
        """A row for each part with its keys and their numbers ``n``."""
        n = n[self.order].astype(np.uint32)
        return pa.RecordBatch.from_arrays(
            [
                pa.array(self.parts, pa.int64()),
                pa.array([block] * len(self.parts), pa.int64()),
                pa.array([pack_sorted(self.keys[a:b]) for a, b in self.bounds], pa.binary()),
                pa.array([pack(n[a:b]) for a, b in self.bounds], pa.binary()),
            ],
            ["part", "block", "keys", "n"],
        )

    def answers(self, lists: list[np.ndarray]) -> np.ndarray:
        """The numbers that came back for each part, in the order of the keys given at first."""
        found = np.concatenate(lists)
        back = np.empty_like(found)
        back[self.order] = found
        return back


MESSAGE = "part long, block long, keys binary, n binary"


def _added_up(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """The distinct keys of a part, their sums, and for each message where its keys are among them."""
    lists = [unpack_sorted(keys.as_py()) for keys in rows.column("keys")]
    keys, places = np.unique(np.concatenate(lists), return_inverse=True)
    n = np.bincount(places, np.concatenate([unpack(n.as_py(), np.uint32) for n in rows.column("n")]), len(keys))
    return keys, n.astype(np.int64), np.split(places, np.cumsum([*map(len, lists)])[:-1])


def _word_ids(blocks: DataFrame, grid: Grid) -> DataFrame:
    """For each block and part of its words their ids as ``keys`` and ``n`` in training texts.

    The first row of a part has how many of its words are ``known`` from training.
    """

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                block = Block(batch, i)
                n = np.bincount(block.tokens[block.trained()], minlength=len(block.words))
                yield Parted(block.words % grid.cells, block.words).messages(block.id, n)

    def numbered(rows: pa.Table) -> pa.Table:
        part = rows.column("part")[0].as_py()
        words, n, places = _added_up(rows)
        layer, group = divmod(part, grid.groups)
        ids = (np.arange(len(words)) * grid.groups + layer) * grid.groups + group
        return pa.table({
            "part": rows.column("part"),
            "block": rows.column("block"),
            "keys": pa.array([pack_sorted(ids[place]) for place in places], pa.binary()),
            "n": pa.array([pack(n[place].astype(np.uint32)) for place in places], pa.binary()),
            "known": pa.array([int((n > 0).sum()), *[0] * (len(places) - 1)], pa.int64()),
            "last": pa.array([int(ids[-1])] * len(places), pa.int64()),
        })

    return blocks.mapInArrow(listed, MESSAGE).groupBy("part").applyInArrow(numbered, f"{MESSAGE}, known long, last long")


class Pairs:
    """The distinct pairs of neighbours in a block, by the ids of its words."""

    def __init__(self, block: Block, ids: np.ndarray, grid: Grid) -> None:
        self.size = len(block.words)
        keys = block.tokens.astype(np.int64)
        keys[1:] += keys[:-1] * self.size  # before the first word of a text stands the end of another, which is word 0
        distinct, self.place = np.unique(keys, return_inverse=True)
        self.context, self.word = np.divmod(distinct, self.size)
        context, word = ids[self.context], ids[self.word]
        self.parted = Parted(
            context % grid.groups * grid.groups + word % grid.groups,
            context // grid.groups * grid.span + word // grid.groups,
        )


def _sorted_lists(rows: pa.Table, column: str, kind: type | None = None) -> list[np.ndarray]:
    """The lists of one block's parts, by part."""
    rows = rows.sort_by("part")
    return [unpack(x.as_py(), kind) if kind else unpack_sorted(x.as_py()) for x in rows.column(column)]


def _pair_counts(blocks: DataFrame, ids: DataFrame, grid: Grid) -> DataFrame:
    """Count all pairs of neighbours in training texts.

    Has a row for each block and cell with ``n`` of each of the block's pairs,
    and one for each cell, with no block: its pairs that occur repeatedly as
    ``keys``, their ``n``, and how many others each context and each word has.
    """

    def listed(own: pa.Table, numbers: pa.Table) -> pa.Table:
        block = Block(own, 0)
        words = Parted(block.words % grid.cells, block.words)
        pairs = Pairs(block, words.answers(_sorted_lists(numbers, "keys")), grid)
        n = np.bincount(pairs.place[block.trained()], minlength=len(pairs.word))
        return pa.Table.from_batches([pairs.parted.messages(block.id, n)])

    def counted(rows: pa.Table) -> pa.Table:
        part = rows.column("part")[0].as_py()
        keys, n, places = _added_up(rows)
        once, again = keys[n == 1], n > 1
        none = [None] * len(places)
        return pa.table({
            "part": pa.array([part] * (len(places) + 1), pa.int64()),
            "block": pa.array([*rows.column("block").to_pylist(), None], pa.int64()),
            "keys": pa.array([*none, pack_sorted(keys[again])], pa.binary()),
            "n": pa.array([*(pack(n[place].astype(np.uint32)) for place in places), pack(n[again].astype(np.uint32))], pa.binary()),
            "contexts": pa.array([*none, pack(np.bincount(once // grid.span).astype(np.uint32))], pa.binary()),
            "words": pa.array([*none, pack(np.bincount(once % grid.span).astype(np.uint32))], pa.binary()),
        })

    lists = blocks.groupBy("block").cogroup(ids.groupBy("block")).applyInArrow(listed, MESSAGE)
    return lists.groupBy("part").applyInArrow(counted, f"{MESSAGE}, contexts binary, words binary")


def _log_table_weights() -> np.ndarray:
    """At [n, t] the log of the weight of t tables for n occurrences."""
    weights = np.full((EXACT + 1, EXACT + 1), -np.inf)
    weights[0, 0] = 0.0
    for n in range(EXACT):
        same = weights[n] + np.log(np.maximum(n - DISCOUNT * np.arange(EXACT + 1), 1e-300))
        weights[n + 1, 1:] = np.logaddexp(weights[n, :-1], same[1:])
    return weights


LOG_WEIGHTS = _log_table_weights()


def _table_weights(size: int, new: np.ndarray) -> np.ndarray:
    """For each weight of opening a table those of 1, 2, ... tables for ``size`` occurrences."""
    weights = LOG_WEIGHTS[size, 1 : size + 1] + np.arange(1, size + 1) * np.log(new)[:, None]
    return np.exp(weights - weights.max(axis=1, keepdims=True))


def _of_equal_size(n: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each number above one with the places that have it, some at a time, as each place takes a row of weights."""
    for size in np.unique(n[n > 1]).tolist():
        rows = np.flatnonzero(n == size)
        for start in range(0, len(rows), WEIGHT_ROWS):
            yield size, rows[start : start + WEIGHT_ROWS]


def draw_tables(n: np.ndarray, new: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Draw the number of tables for each of ``n`` occurrences.

    ``new`` is the weight of opening a table.
    """
    tables = np.minimum(n, 1)
    for size, rows in _of_equal_size(np.minimum(n, EXACT)):
        sums = _table_weights(size, new[rows]).cumsum(axis=1)
        tables[rows] = 1 + (sums < random.random(len(rows))[:, None] * sums[:, -1:]).sum(axis=1)
    rows, seated = np.flatnonzero(n > EXACT), EXACT
    while len(rows):
        step = np.minimum(n[rows] - seated, max(1, seated // 10))
        opened = new[rows] / (new[rows] + seated - DISCOUNT * tables[rows])
        tables[rows] += random.binomial(step, opened)
        seated += max(1, seated // 10)
        rows = rows[n[rows] > seated]
    return tables


def mean_tables(n: np.ndarray, new: np.ndarray) -> np.ndarray:
    """The mean of what ``draw_tables`` draws."""
    tables = np.minimum(n, 1).astype(float)
    for size, rows in _of_equal_size(np.minimum(n, EXACT)):
        weights = _table_weights(size, new[rows])
        tables[rows] = weights @ np.arange(1, size + 1) / weights.sum(axis=1)
    rows, seated = np.flatnonzero(n > EXACT), EXACT
    while len(rows):
        step = np.minimum(n[rows] - seated, max(1, seated // 10))
        tables[rows] += step * new[rows] / (new[rows] + seated - DISCOUNT * tables[rows])
        seated += max(1, seated // 10)
        rows = rows[n[rows] > seated]
    return tables


@dataclass
class Parent:
    """The restaurant that all contexts share: its occurrences and tables, and how many words it serves."""

    customers: float
    tables: float
    vocabulary: int

    @property
    def openness(self) -> float:
        """Weight of a new table."""
        return STRENGTH + DISCOUNT * self.tables

    @property
    def seen_base(self) -> float:
        return (1 - UNSEEN_SHARE) / max(self.vocabulary, 1)

    def share(self, kept: np.ndarray) -> np.ndarray:
        """The probability of words with ``kept`` discounted occurrences; without any, of all unseen words."""
        base = np.where(kept > 0, self.seen_base, UNSEEN_SHARE)
        return (kept + self.openness * base) / (STRENGTH + self.customers)


def _padded(numbers: np.ndarray, size: int) -> np.ndarray:
    return np.pad(numbers, (0, size - len(numbers)))


def _seated(cells: DataFrame, restaurants: DataFrame | None, parent: Parent, grid: Grid, seed: int | None) -> DataFrame:
    """Seat all occurrences again, given the ``restaurants`` of the pass before; at first at one table for each pair.

    With a ``seed`` tables are drawn, else their mean is taken.  Returns a row
    for each group of words: ``opened``, the tables in each word's restaurant,
    ``kept``, each word's discounted occurrences in the parent, and the sums
    ``customers`` and ``tables`` there.
    """
    first = restaurants is None

    def seated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                context, word = np.divmod(unpack_sorted(row["keys"]), grid.span)
                n = unpack(row["n"], np.uint32).astype(np.int64)
                if first:
                    tables = np.minimum(n, 1)
                else:
                    openness = STRENGTH + DISCOUNT * unpack(row["opened"], np.float32)[context].astype(float)
                    new = openness * parent.share(unpack(row["kept"], np.float32)[word].astype(float))
                    tables = mean_tables(n, new) if seed is None else draw_tables(n, new, np.random.default_rng([seed, row["part"]]))
                sums = [
                    np.bincount(places, tables, grid.span) + _padded(unpack(row[others], np.uint32), grid.span)
                    for places, others in ((context, "contexts"), (word, "words"))
                ]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(divmod(row["part"], grid.groups), pa.int64()),
                        pa.array([True, False]),
                        pa.array([pack(x.astype(np.float32)) for x in sums], pa.binary()),
                    ],
                    ["group", "by_context", "tables"],
                )

    def added(rows: pa.Table) -> pa.Table:
        group = rows.column("group")[0].as_py()
        sums = np.zeros((2, grid.span))
        for by_context, tables in zip(rows.column("by_context").to_pylist(), rows.column("tables")):
            sums[int(by_context)] += unpack(tables.as_py(), np.float32)
        n = np.rint(sums[0]).astype(np.int64)
        new = np.full(grid.span, parent.openness * parent.seen_base)
        tables = mean_tables(n, new) if seed is None else draw_tables(n, new, np.random.default_rng([seed, group, 1]))
        tables = np.minimum(tables, sums[0])
        return pa.table({
            "group": [group],
            "opened": pa.array([pack(sums[1].astype(np.float32))], pa.binary()),
            "kept": pa.array([pack((sums[0] - DISCOUNT * tables).astype(np.float32))], pa.binary()),
            "customers": [float(sums[0].sum())],
            "tables": [float(tables.sum())],
        })

    if not first:
        cells = (
            cells.withColumn("group", F.expr(f"part div {grid.groups}"))
            .join(restaurants.select("group", "opened"), "group")
            .withColumn("group", F.expr(f"part % {grid.groups}"))
            .join(restaurants.select("group", "kept"), "group")
            .drop("group")
        )
    sums = cells.mapInArrow(seated, "group long, by_context boolean, tables binary")
    return stage_rows(sums.groupBy("group").applyInArrow(added, "group long, opened binary, kept binary, customers double, tables double"))


def _with_restaurants(ids: DataFrame, before: DataFrame, last: DataFrame, grid: Grid) -> DataFrame:
    """Look up each block's words in the restaurants of the last pass and of the one ``before``."""
    columns = ["opened_before", "kept_before", "opened", "kept"]

    def found(rows: pa.Table, restaurants: pa.Table) -> pa.Table:
        none = np.zeros(grid.span, np.float32)  # for words that no training text has
        known = [unpack(restaurants.column(c)[0].as_py(), np.float32) if len(restaurants) else none for c in columns]
        lists = [[] for _ in columns]
        for ids in rows.column("keys"):
            places = unpack_sorted(ids.as_py()) // grid.groups
            for numbers, values in zip(lists, known):
                numbers.append(pack(values[places]))
        return pa.table(
            {c: rows.column(c) for c in ("part", "block", "keys", "n")} | {c: pa.array(x, pa.binary()) for c, x in zip(columns, lists)}
        )

    both = last.join(before.select("group", F.col("opened").alias("opened_before"), F.col("kept").alias("kept_before")), "group")
    grouped = ids.withColumn("group", F.expr(f"(part % {grid.groups})")).groupBy("group")
    return grouped.cogroup(both.select("group", *columns).groupBy("group")).applyInArrow(
        found, f"{MESSAGE}, " + ", ".join(f"{c} binary" for c in columns)
    )


def score_texts(docs: DataFrame) -> DataFrame:
    """One row for each row of ``docs`` (``doc_id``, ``text``); a null text is empty.

    Learns from the documents that aren't held out and scores all.  Returns
    ``doc_id``, ``held_out``, ``n_tokens`` (words and the end), ``n_known``
    (those seen in training), ``train_tokens``, ``base_score`` by smoothed word
    counts alone, ``score`` by the model, both log10 probabilities of the text,
    and ``perplexity``, the model's by token.
    """
    spark = docs.sparkSession
    checksum = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    path = f"{new_run_dir(spark, 'word-model')}/blocks"
    number_words(docs.select("doc_id", (checksum % FOLDS == 0).alias("held_out"), "text")).withColumn(
        "block", F.monotonically_increasing_id()
    ).write.parquet(path)
    blocks = spark.read.parquet(path)
    sizes = blocks.select(F.explode(F.arrays_zip("held_out", "sizes")).alias("d"))
    trained = F.when(~F.col("d.held_out"), F.col("d.sizes"))
    size, total = sizes.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("d.sizes", trained))).first()
    grid = Grid(math.ceil(math.sqrt(max(size, 1) / CELL_TOKENS)))
    ids = stage_rows(_word_ids(blocks, grid))
    vocabulary, last_id = ids.agg(*(F.coalesce(c, F.lit(0)) for c in (F.sum("known"), F.max("last")))).first()
    grid = Grid(grid.groups, last_id // grid.groups + 1)

    counts = stage_rows(_pair_counts(blocks, ids, grid))
    cells = counts.where("block IS NULL")
    parent, before, restaurants = Parent(0, vocabulary, vocabulary), None, None
    for i in range(PASSES + 1):
        before, restaurants = restaurants, _seated(cells, restaurants, parent, grid, SEED + i if i < PASSES else None)
        sums = restaurants.agg(*(F.coalesce(F.sum(c), F.lit(0.0)) for c in ("customers", "tables"))).first()
        parent_before, parent = parent, Parent(*sums, vocabulary)
    words = _with_restaurants(ids, before, restaurants, grid)
    answers = words.unionByName(counts.where("block IS NOT NULL").select("part", "block", "n"), allowMissingColumns=True)
    return _scored(blocks, answers, parent_before, parent, grid, int(total))


def _scored(blocks: DataFrame, answers: DataFrame, parent_before: Parent, parent: Parent, grid: Grid, total: int) -> DataFrame:
    def scored(own: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(own, 0)
        of_pairs = pc.is_null(answers.column("keys"))
        words, counts = answers.filter(pc.invert(of_pairs)), answers.filter(of_pairs)
        parted = Parted(block.words % grid.cells, block.words)
        pairs = Pairs(block, parted.answers(_sorted_lists(words, "keys")), grid)
        n = parted.answers(_sorted_lists(words, "n", np.uint32)).astype(float)
        opened_before, kept_before, opened, kept = (
            parted.answers(_sorted_lists(words, c, np.float32)).astype(float) for c in ("opened_before", "kept_before", "opened", "kept")
        )

        # The same means as in the last pass, so that a context's probabilities add up to one.
        together = pairs.parted.answers(_sorted_lists(counts, "n", np.uint32)).astype(np.int64)
        again = np.flatnonzero(together > 1)
        new = (STRENGTH + DISCOUNT * opened_before)[pairs.context[again]] * parent_before.share(kept_before)[pairs.word[again]]
        tables = np.minimum(together, 1).astype(float)
        tables[again] = mean_tables(together[again], new)
        to_parent = (STRENGTH + DISCOUNT * opened) / (STRENGTH + n)  # a word is as often a context as it occurs
        chance = (together - DISCOUNT * tables) / (STRENGTH + n)[pairs.context]
        chance += to_parent[pairs.context] * parent.share(kept)[pairs.word]

        base = np.log10((n + BASE_COUNT) / (total + BASE_COUNT * (parent.vocabulary + 1)))
        starts = np.cumsum(block.sizes) - block.sizes
        score = np.add.reduceat(np.log10(chance)[pairs.place], starts)
        return pa.table({
            "doc_id": block.doc_ids,
            "held_out": block.held_out,
            "n_tokens": block.sizes,
            "n_known": np.add.reduceat((n > 0).astype(np.int64)[block.tokens], starts),
            "train_tokens": np.full(len(block.sizes), total),
            "base_score": np.add.reduceat(base[block.tokens], starts),
            "score": score,
            "perplexity": 10 ** (-score / block.sizes),
        })

    schema = (
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double,"
        " score double, perplexity double"
    )
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(scored, schema)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every stored document."""
    return score_texts(read_documents(spark, folder))
