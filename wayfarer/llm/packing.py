"""Packing documents into training sequences of a fixed number of tokens.

Documents become token ids with an end token.  One that is longer than a
sequence is first cut into full windows.  Then best-fit decreasing: the longest
piece first, each into the open window where it leaves the least room, which a
segment tree over the remaining room finds.

Packing runs side by side in groups of some ten thousand pieces, drawn at
random.  Each group leaves at most a few windows part empty, so the padding
stays the same share at any size.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.llm.common import read_documents, stage_rows, tokenizer_file
from wayfarer.session import new_run_dir

WINDOW = 4096
END_TOKEN = 2
TOKENIZER = "word_bpe_49k.json"

# Pieces packed together in one task.
GROUP_PIECES = 20_000

# Words whose ids a worker keeps, and words encoded in one call.
KEPT_WORDS = 1_500_000
WORDS_AT_ONCE = 100


class WordTokens:
    """Token ids of texts, encoded word by word and remembered.

    For tokenizers that never join characters across ASCII white space, so that
    a text's ids are those of its words one after the other.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[bytes, bytes] = {}

    def encode(self, texts: Iterable[bytes]) -> Iterator[bytes]:
        """The ids of each UTF-8 text as little-endian unsigned 32-bit numbers."""
        for text in texts:
            words = text.split()  # of bytes: at ASCII white space only
            known = self.known
            try:
                yield b"".join([known[w] for w in words])
            except KeyError:
                if len(known) > KEPT_WORDS:
                    known.clear()
                self._learn({w for w in words if w not in known})
                yield b"".join([known[w] for w in words])

    def _learn(self, words: Iterable[bytes]) -> None:
        words = iter(words)
        while part := list(islice(words, WORDS_AT_ONCE)):
            found = self.tokenizer.encode(b" ".join(part).decode(), add_special_tokens=False)
            ids = np.array(found.ids, dtype="<u4")
            word_starts = np.cumsum([0, *(len(w.decode()) + 1 for w in part)])
            ends = np.searchsorted([a for a, _ in found.offsets], word_starts).tolist()
            for word, a, b in zip(part, ends, ends[1:]):
                self.known[word] = ids[a:b].tobytes()


@lru_cache(maxsize=2)
def word_tokens(path: str) -> WordTokens:
    """One tokenizer for all tasks of a worker process."""
    return WordTokens(path)


def token_pieces(
    docs: DataFrame, tokenizer: str, window: int = WINDOW, end_token: int = END_TOKEN, with_ids: bool = False
) -> DataFrame:
    """Encode ``docs`` (``doc_id``, ``text``) and cut long ones into full windows.

    A null text is empty and has the end token alone.  One row for each piece:
    ``doc_id``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens`` and, if
    asked for, the ``ids`` themselves.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, end = word_tokens(tokenizer), np.array([end_token], dtype="<u4").tobytes()
        for batch in batches:
            rows = []
            texts = (t.as_py() or b"" for t in batch.column("text").cast(pa.binary()))
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), tokens.encode(texts)):
                ids += end
                total = len(ids) // 4
                for start in range(0, total, window):
                    own = ids[4 * start : 4 * (start + window)]
                    row = (doc_id, start, len(own) // 4, crc32(own), total)
                    rows.append((*row, np.frombuffer(own, "<i4")) if with_ids else row)
            columns = list(zip(*rows)) or [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"] + ["ids"] * with_ids
    kinds = [pa.int64()] * 5 + [pa.list_(pa.int32())] * with_ids
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long" + ", ids array<int>" * with_ids
    return docs.select("doc_id", "text").mapInArrow(pieces, schema)


class OpenWindows:
    """Open windows by remaining room, in a segment tree that finds the tightest fit."""

    def __init__(self, window: int) -> None:
        self.leaves = 1 << window.bit_length()
        self.count = [0] * (2 * self.leaves)  # of open windows below each node
        self.by_room: list[list[int]] = [[] for _ in range(window + 1)]

    def put(self, window: int, room: int) -> None:
        self.by_room[room].append(window)
        self._add(room, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """The window with the least room for ``size``, and its room."""
        node = size + self.leaves
        while not self.count[node]:
            while node & 1:  # a right child: nothing further right below its parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node *= 2
            node += not self.count[node]
        room = node - self.leaves
        self._add(room, -1)
        return self.by_room[room].pop(), room

    def _add(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += change
            node >>= 1


def best_fit_decreasing(lengths: list[int], window: int = WINDOW) -> tuple[list[int], list[int]]:
    """For each piece the number of its window and its offset there."""
    places, offsets = [0] * len(lengths), [0] * len(lengths)
    opened, windows = OpenWindows(window), 0
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = opened.take(lengths[i])
        if found is None:
            found, windows = (windows, window), windows + 1
        place, room = found
        places[i], offsets[i] = place, window - room
        if room > lengths[i]:
            opened.put(place, room - lengths[i])
    return places, offsets


def pack(pieces: DataFrame, window: int = WINDOW, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to each row of ``pieces``, which has a ``length``.

    Pieces fill their sequence from offset 0 without gaps.
    """
    numbered = stage_rows(pieces.withColumn("_row", F.monotonically_increasing_id()))
    groups = numbered.count() // group_pieces + 1

    def packed(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("_row")
        places, offsets = best_fit_decreasing(group["length"].tolist(), window)
        return group.drop(columns=["_row", "_group"]).assign(
            sequence_id=(group["_group"].to_numpy(np.int64) << 32) + np.array(places), offset=offsets
        )

    schema = ", ".join(f"`{c}` {kind}" for c, kind in pieces.dtypes)
    return (
        numbered.withColumn("_group", F.pmod(F.xxhash64("_row"), F.lit(groups)))
        .groupBy("_group")
        .applyInPandas(packed, f"{schema}, sequence_id long, offset long")
    )


def pack_documents(docs: DataFrame, tokenizer: str | None = None, with_ids: bool = False) -> DataFrame:
    """Where each piece of each document lies in the training sequences.

    With ``with_ids`` each piece has its token ``ids``.  They are stored while
    the lengths alone are packed, so a group of pieces needs little memory.
    """
    pieces = token_pieces(docs, tokenizer or tokenizer_file(TOKENIZER), with_ids=with_ids)
    if not with_ids:
        return pack(pieces)
    path = f"{new_run_dir(docs.sparkSession, 'packing')}/pieces"
    pieces.withColumn("_piece", F.monotonically_increasing_id()).write.parquet(path)
    stored = docs.sparkSession.read.parquet(path)
    return pack(stored.drop("ids")).join(stored.select("_piece", "ids"), "_piece").drop("_piece")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack every stored document."""
    return pack_documents(read_documents(spark, folder))
