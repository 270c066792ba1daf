"""Encoding, decoding and packing against the tokenizers library."""

from __future__ import annotations

import random
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from wayfarer.llm import packing, streaming_bpe
from wayfarer.llm.common import tokenizer_file

LETTERS = "aAbBzÉéßİΣσ'’sTtre12½.,!<|>́  \t\n\r\x0b\x1c\x85中한😀\x00"


@pytest.fixture(scope="module")
def samples(texts):
    draw = random.Random(5)
    made = ["".join(draw.choices(LETTERS, k=draw.randint(0, 50))) for _ in range(1500)]
    return made + [t or "" for _, t, *_ in texts] + ["a" * 3000, "the" * 1500, " " * 2000 + "x", "-" * 900]


def test_streaming_encoder_equals_the_library_and_decodes_back(samples):
    path = tokenizer_file(streaming_bpe.TOKENIZER)
    library, own = Tokenizer.from_file(path), streaming_bpe.Transducer(path)
    for text in samples:
        ids = own.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        assert "".join(own.decode(ids)) == text


def test_long_parts_are_encoded_in_bounded_memory():
    merges = streaming_bpe.Merges(tokenizer_file(streaming_bpe.TOKENIZER))
    encoder = streaming_bpe.Encoder(merges)
    for _ in range(300):
        assert all(i >= 0 for i in encoder.feed(b"abracadabra"))
        assert len(encoder.rest) <= 4 * merges.lookahead


def test_words_encoded_alone_equal_whole_texts(samples):
    path = tokenizer_file(packing.TOKENIZER)
    library = Tokenizer.from_file(path)
    for text, ids in zip(samples, packing.word_tokens(path).encode(t.encode() for t in samples)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_best_fit_decreasing_takes_the_tightest_window():
    draw = random.Random(2)
    lengths = [draw.randint(1, 100) for _ in range(400)]
    rooms, want = [], {}
    for i in sorted(range(400), key=lambda i: -lengths[i]):
        fits = [r for r in rooms if r >= lengths[i]]
        room = min(fits) if fits else 100
        if fits:
            rooms.remove(room)
        rooms.append(room - lengths[i])
        want[i] = 100 - room
    places, offsets = packing.best_fit_decreasing(lengths, 100)
    assert offsets == [want[i] for i in range(400)] and len(set(places)) == len(rooms)


def test_packed_pieces_fill_sequences_without_gaps(docs, nothing, texts):
    pieces = packing.pack_documents(docs).toPandas().sort_values(["sequence_id", "offset"])
    ends = pieces.groupby("sequence_id")["length"].cumsum()
    assert (ends - pieces["length"] == pieces["offset"]).all() and ends.max() <= packing.WINDOW
    assert (pieces["start"] == 0).sum() == len(texts)
    assert packing.pack_documents(nothing).count() == 0


def test_packed_pieces_can_carry_their_token_ids(docs, nothing, texts):
    library = Tokenizer.from_file(tokenizer_file(packing.TOKENIZER))
    pieces = corpus_pipeline.packing(docs.sparkSession, docs, "").collect()
    found: dict = {}
    for p in sorted(pieces, key=lambda p: p.start):
        assert len(p.ids) == p.length and crc32(np.array(p.ids, "<u4").tobytes()) == p.ids_crc32
        found.setdefault(p.doc_id, []).extend(p.ids)
    for doc_id, text, *_ in texts[:4]:
        assert found[doc_id] == [*library.encode(text or "", add_special_tokens=False).ids, packing.END_TOKEN]
    assert len(pieces) == packing.pack_documents(docs).count()
    assert corpus_pipeline.packing(docs.sparkSession, nothing, "").count() == 0
