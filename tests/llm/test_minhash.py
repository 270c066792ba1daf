"""Groups of similar shingle sets against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from wayfarer.llm import minhash


def _plain_set(text: str | None) -> frozenset:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    return frozenset(tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))) if words else frozenset()


def _plain(rows: list[tuple]) -> list[tuple]:
    sets = [_plain_set(text) for _, text in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    ids = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    return [(doc_id, len(own), ids[g]) for (doc_id, _), own, g in zip(rows, sets, group)]


@pytest.fixture(scope="module")
def copies() -> list[tuple]:
    """Made-up texts with chains of copies, each a little different from the one before."""
    random.seed(7)
    rows = []
    for _ in range(12):
        words = [f"w{random.randrange(500)}" for _ in range(random.choice([5, 40, 150]))]
        for _ in range(random.choice([1, 3, 25])):
            for _ in range(random.choice([0, 1, 2, 5])):
                words[random.randrange(len(words))] = f"x{random.randrange(10**6)}"
            rows.append((len(rows), " ".join(words)))
    random.shuffle(rows)
    return rows


@pytest.mark.parametrize("in_block", [1000, 3])
def test_groups_match_all_pairs(spark, copies, monkeypatch, in_block):
    monkeypatch.setattr(minhash, "BLOCK_MEMBERS", in_block)
    want = _plain(copies)
    found = minhash.find_similar(spark.createDataFrame(copies, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found) == sorted(want)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)
    assert 12 <= sum(r.kept for r in found) < len(copies)


def test_odd_rows(docs, texts, nothing):
    found = minhash.find_similar(docs).collect()
    assert sorted(repr((r.doc_id, r.n_shingles)) for r in found) == sorted(repr(row[:2]) for row in _plain([r[:2] for r in texts]))
    empty = [r for r in found if not r.n_shingles]
    assert len(empty) == 3 and all(r.component_id == r.doc_id and r.kept for r in empty)
    want = [c for _, n, c in _plain([r[:2] for r in texts]) if n]
    assert sorted(map(repr, (r.component_id for r in found if r.n_shingles))) == sorted(map(repr, want))
    assert minhash.find_similar(nothing).count() == 0


def test_signatures_agree_as_often_as_sets_are_similar():
    rng = np.random.default_rng(2)
    agreeing = []
    for _ in range(200):
        pool = np.unique(rng.integers(0, 1 << 63, 115, dtype=np.uint64))
        a, b = minhash.signature(np.sort(pool[:100])), minhash.signature(np.sort(pool[15:]))
        agreeing.append((a == b).mean())
    assert abs(np.mean(agreeing) - 85 / 115) < 0.02
