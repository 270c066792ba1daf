"""The word model on small texts whose probabilities are known."""

from __future__ import annotations

import tracemalloc
import zlib

import numpy as np
import pytest

from wayfarer.llm import word_model

HELD_OUT = [i for i in range(2000) if zlib.crc32(str(i).encode()) % word_model.FOLDS == 0]
TRAINED = [i for i in range(2000) if i not in HELD_OUT]


def _scores(spark, rows, partitions=3):
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(partitions)
    return {r.doc_id: r.score for r in word_model.score_texts(docs).collect()}


@pytest.mark.parametrize("cell_tokens", [10**6, 1])
def test_scores_match_a_count_by_hand(spark, monkeypatch, cell_tokens):
    monkeypatch.setattr(word_model, "CELL_TOKENS", cell_tokens)
    # Each of five words, the end among them, follows one other once, at one table.
    found = _scores(spark, [(TRAINED[0], "a b C d"), (HELD_OUT[0], "a c"), (HELD_OUT[1], "z")])
    parent, unseen = (0.2 + 5 * 0.5 / 5) / 6, 5 * 0.5 / 6
    seen_pair, other_pair = 0.2 / 2 + 1.8 / 2 * parent, 1.8 / 2 * parent
    want = {
        TRAINED[0]: 5 * np.log10(seen_pair),
        HELD_OUT[0]: np.log10(seen_pair) + 2 * np.log10(other_pair),
        HELD_OUT[1]: np.log10(1.8 / 2 * unseen) + np.log10(parent),
    }
    assert found == pytest.approx(want, abs=1e-6)


def test_rare_words_are_contexts_of_their_own(spark, monkeypatch):
    monkeypatch.setattr(word_model, "CELL_TOKENS", 4000)
    draw = np.random.default_rng(2)
    # 1,500 first words, each always before the same second word: none has a thousandth of all words.
    rows = [(i, " ".join(f"a{k} b{k}" for k in draw.integers(0, 1500, 40))) for i in range(600)]
    mixed = [(i, " ".join(f"a{k} b{(k + 7) % 1500}" for k in draw.integers(0, 1500, 40))) for i in HELD_OUT if i >= 600][:20]
    found = _scores(spark, rows + mixed)
    known = np.mean([found[i] for i in HELD_OUT if i < 600])
    assert known > np.mean([found[i] for i, _ in mixed]) + 40  # over a factor of ten for each of 40 pairs
    assert _scores(spark, rows + mixed, partitions=1) == pytest.approx(found, abs=1e-6)


def test_blocks_hold_little_text_however_long_the_documents(spark, monkeypatch):
    monkeypatch.setattr(word_model, "CELL_TOKENS", 4000)
    draw = np.random.default_rng(4)
    rows = [(i, " ".join(f"w{k}" for k in draw.integers(0, 900, n))) for i, n in enumerate([3000, 10, 0, *[400] * 30, 9000, 1])]
    rows += [(99, None), (100, "")]
    whole = _scores(spark, rows, partitions=1)
    monkeypatch.setattr(word_model, "BLOCK_BYTES", 8000)
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1).selectExpr("*", "false AS held_out")
    blocks = word_model.number_words(docs).collect()
    assert [i for b in blocks for i in b.doc_ids] == [i for i, _ in rows]
    # Two of these texts are longer than a block; no other has over 2,000 bytes.
    assert all(b.n_tokens < 2700 for b in blocks if max(b.sizes) < 2000) and len(blocks) > 8
    assert _scores(spark, rows, partitions=1) == pytest.approx(whole, abs=1e-6)


def test_means_match_draws():
    n, new = np.repeat([1, 2, 9, 48, 300], 4000), np.full(20_000, 0.7)
    drawn = word_model.draw_tables(n, new, np.random.default_rng(3)).reshape(5, -1).mean(axis=1)
    assert word_model.mean_tables(n, new).reshape(5, -1)[:, 0] == pytest.approx(drawn, rel=0.05)


def test_tables_of_many_frequent_pairs_take_little_memory():
    n, new = np.full(200_000, 60), np.linspace(0.1, 3, 200_000)
    for tables in (word_model.mean_tables, lambda *x: word_model.draw_tables(*x, np.random.default_rng(5))):
        tracemalloc.start()
        found = tables(n, new)
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert peak < 40e6  # 77 MB hold the weights of all at once
        assert found[:100].mean() < found[-100:].mean()
