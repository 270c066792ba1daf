"""Byte-pair encoding as a stream: bytes in, tokens out as soon as they are final.

A list of merges defines one split of every text into tokens.  Two facts make
it possible to find that split from left to right:

* The split of a text up to the end of one of its tokens is the split of that
  beginning alone.
* A row of tokens is such a split exactly when each two neighbours are, that
  is, when no merge would join pieces across their border.

So for a position the encoder finds the last token of the text up to there among
the tokens that end there, looking at earlier positions only where one begins.  Whatever follows, the next border lies
within the longest token's length, which is the merge list's lookahead.  Tokens
on which all splits ending there agree can't change any more and are emitted,
and only the undecided rest is kept.

Decoding is a state machine as well: it holds back the bytes of an unfinished
character until the next token completes it.
"""

from __future__ import annotations

import codecs
import hashlib
import json
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from wayfarer.llm.common import read_documents, tokenizer_file

TOKENIZER = "byte_bpe_50k.json"

# How texts are parted before any merge: words, numbers and signs, each with a
# space before it, and white space.
PARTS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)

# Parts whose tokens a worker keeps, and the longest that it keeps, in characters.
KEPT_PARTS = 1_500_000
LONGEST_KEPT = 64

IDS_AT_ONCE = 4096


def _byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Merges:
    """A vocabulary and its merges, ready to tell which tokens may be neighbours."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        characters = _byte_characters()
        self.special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        names = stored["model"]["vocab"]
        plain = {name: i for name, i in names.items() if name not in self.special}
        self.ids = {bytes(characters[c] for c in name): i for name, i in plain.items()}
        self.contents = {i: content for content, i in self.ids.items()} | {i: t.encode() for t, i in self.special.items()}
        self.lookahead = max(map(len, self.ids))
        self.ranks: dict[tuple[int, int], int] = {}
        self.halves: dict[int, tuple[int, int]] = {}
        for rank, (left, right) in enumerate(stored["model"]["merges"]):
            pair = names[left], names[right]
            self.ranks[pair] = rank
            self.halves.setdefault(names[left + right], pair)
        self.partners: dict[int, dict[int, int]] = {}  # of a left piece: right pieces and ranks
        for (left, right), rank in self.ranks.items():
            self.partners.setdefault(left, {})[right] = rank
        self.edges: tuple[dict, dict] = {}, {}
        self.known_pairs: dict[tuple[int, int], bool] = {}
        # Tokens that their own bytes aren't merged to never occur.
        for token, pair in self.halves.items():
            if not all(half in self.contents for half in pair) or self._joined(*pair, before=self.ranks[pair]):
                self.ids.pop(self.contents.pop(token, b""), None)

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The pieces that stand at a token's edge while it is merged.

        From the last to the first, each with the rank of the merge that
        replaces it, infinite for the token itself.
        """
        if token not in self.edges[side]:
            pieces, piece = [(token, float("inf"))], token
            while piece in self.halves:
                rank = self.ranks[self.halves[piece]]
                piece = self.halves[piece][side]
                pieces.append((piece, rank))
            self.edges[side][token] = pieces
        return self.edges[side][token]

    def _joined(self, left: int, right: int, before: float = float("inf")) -> bool:
        """Whether a merge ranked under ``before`` joins pieces of two neighbours.

        It does if both pieces still stand when its turn comes.  Merges of one
        rank are applied from left to right.
        """
        firsts = self._edge(right, 0)
        for a, until_a in self._edge(left, 1):
            partners = self.partners.get(a)
            for b, until_b in firsts if partners else ():
                rank = partners.get(b)
                if rank is not None and rank < until_a and rank <= until_b and rank < before:
                    return True
        return False

    def may_follow(self, left: int, right: int) -> bool:
        """Whether the two are left as they are when they are neighbours."""
        pair = left, right
        if pair not in self.known_pairs:
            if len(self.known_pairs) > KEPT_PARTS:
                self.known_pairs.clear()
            self.known_pairs[pair] = not self._joined(left, right)
        return self.known_pairs[pair]


# In place of a token: nothing stands before, or no split ends here because it
# would end inside a token that is final.
NOTHING, NO_SPLIT = -1, -2


class Encoder:
    """Takes the bytes of one part in pieces of any length and yields token ids."""

    def __init__(self, merges: Merges) -> None:
        self.merges = merges
        self.rest = b""  # bytes after the last emitted token
        self.last: dict[int, int] = {}  # last token of the split up to a position of the rest, where looked up
        self.before = NOTHING  # the last emitted token

    def feed(self, data: bytes) -> Iterator[int]:
        longest = self.merges.lookahead
        for start in range(0, len(data), longest):
            self.rest += data[start : start + longest]
            if len(self.rest) > 2 * longest:
                yield from self._emit(self._agreed_border())

    def finish(self) -> list[int]:
        tokens = self._emit(len(self.rest))
        self.before = NOTHING
        return tokens

    def _last_token(self, end: int) -> int:
        merges, rest, last = self.merges, self.rest, self.last
        ids, pairs = merges.ids, merges.known_pairs
        for start in range(max(0, end - merges.lookahead), end):
            token = ids.get(rest[start:end])
            if token is None:
                continue
            left = last.get(start) if start else self.before
            if left is None:
                left = self._last_token(start)
            if left != NO_SPLIT:
                fits = left == NOTHING or pairs.get((left, token))
                if fits or fits is None and merges.may_follow(left, token):
                    last[end] = token
                    return token
        last[end] = NO_SPLIT
        return NO_SPLIT

    def _agreed_border(self) -> int:
        """The last border that all splits share which may still go on."""
        end = len(self.rest)
        for position in range(1, end + 1):  # in order, so that none has to look far back
            if position not in self.last:
                self._last_token(position)
        borders = {i for i in range(end - self.merges.lookahead + 1, end + 1) if self.last[i] != NO_SPLIT}
        while len(borders) > 1:
            latest = max(borders)
            borders.remove(latest)
            borders.add(latest - len(self.merges.contents[self.last[latest]]))
        return borders.pop()

    def _emit(self, border: int) -> list[int]:
        tokens, at = [], border
        while at:
            token = self.last.get(at)
            if token is None:
                token = self._last_token(at)
            tokens.append(token)
            at -= len(self.merges.contents[token])
        if tokens:
            self.before = tokens[0]
            self.rest = self.rest[border:]
            self.last = {i - border: token for i, token in self.last.items() if i > border}
        return tokens[::-1]


class Transducer:
    """Texts to ids and back, remembering the tokens of common short parts."""

    def __init__(self, path: str) -> None:
        self.merges = Merges(path)
        self.special = regex.compile("|".join(map(regex.escape, self.merges.special)) or r"(?!)")
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers."""
        found, at = [], 0
        for special in self.special.finditer(text):
            found.append(self._encode_plain(text[at : special.start()]))
            found.append(np.array([self.merges.special[special[0]]], "<u4").tobytes())
            at = special.end()
        found.append(self._encode_plain(text[at:] if at else text))
        return b"".join(found)

    def _encode_plain(self, text: str) -> bytes:
        parts, known = PARTS.findall(text), self.known
        try:
            return b"".join([known[part] for part in parts])
        except KeyError:
            if len(known) > KEPT_PARTS:
                known.clear()
            return b"".join([known.get(part) or self._encode_part(part) for part in parts])

    def _encode_part(self, part: str) -> bytes:
        encoder = Encoder(self.merges)
        early = np.fromiter(encoder.feed(part.encode()), "<u4").tobytes()
        ids = early + np.array(encoder.finish(), "<u4").tobytes()
        if len(part) <= LONGEST_KEPT:
            self.known[part] = ids
        return ids

    def decode(self, ids: bytes) -> Iterator[str]:
        """The text of ids as ``encode`` returns them, in pieces."""
        contents, characters = self.merges.contents, codecs.getincrementaldecoder("utf-8")("replace")
        numbers = np.frombuffer(ids, "<u4")
        for start in range(0, len(numbers), IDS_AT_ONCE):
            yield characters.decode(b"".join([contents[i] for i in numbers[start : start + IDS_AT_ONCE].tolist()]))
        yield characters.decode(b"", final=True)


@lru_cache(maxsize=2)
def transducer(path: str) -> Transducer:
    """One transducer for all tasks of a worker process."""
    return Transducer(path)


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Replace ``text`` by ``ids``, little-endian unsigned 32-bit numbers; null is empty."""
    return _with_tokens(docs, "ids binary", lambda ids, _: [ids], tokenizer)


def _with_tokens(docs: DataFrame, added: str, describe, tokenizer: str) -> DataFrame:
    others = {c: kind for c, kind in docs.dtypes if c != "text"}
    names = [column.split()[0] for column in added.split(", ")]

    def encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = transducer(tokenizer)
        for batch in batches:
            rows = [describe(coder.encode(t.as_py() or ""), coder) for t in batch.column("text")]
            columns = [pa.array(c) for c in zip(*rows)] if rows else []
            if columns:
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), *columns], [*others, *names])

    schema = ", ".join([*(f"`{c}` {kind}" for c, kind in others.items()), added])
    return docs.mapInArrow(encoded, schema)


def _digests(ids: bytes, coder: Transducer) -> tuple[int, str, str]:
    text = hashlib.sha256()
    for piece in coder.decode(ids):
        text.update(piece.encode())
    return len(ids) // 4, hashlib.sha256(ids).hexdigest(), text.hexdigest()


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every stored document: token count and digests of both."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    added = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    return _with_tokens(docs, added, _digests, tokenizer_file(TOKENIZER))
