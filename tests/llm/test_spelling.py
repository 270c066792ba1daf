"""Spelling variants against a version that compares all words."""

from __future__ import annotations

import random
import re
from collections import Counter
from zlib import crc32

import pytest

from wayfarer.llm import spelling
from wayfarer.llm.spelling import group_variants


def _near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _plain(rows: list[tuple]) -> list[tuple]:
    counts = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = "".join(c.lower() if c.isascii() else c for c in run)
            h = crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
            counts[word[: h % len(word)] + word[h % len(word) + 1 :] if h % 31 == 0 else word] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    found = {}
    for word, n in counts.items():
        near = [w for w in counts if _near(w, word)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        found[word] = (best if best and counts[best] >= 10 * n else None), len(near)
    rows = []
    for word, (form, n_near) in found.items():
        root = word
        while found[root][0]:
            root = found[root][0]
        rows.append((word, form, root, counts[word], n_near, counts.get(form)))
    return rows


@pytest.fixture(scope="module")
def misspelt() -> list[tuple]:
    """Made-up words and their misspellings, in chains where each is much more frequent than the next."""
    random.seed(4)
    rows = []
    for i in range(30):
        word = "".join(random.choice("abcdéèÿ") for _ in range(random.randint(6, 12)))
        for share in (300, 25, 2, 2):
            rows += [(1000 * i + share, f"{word.upper() if share == 25 else word} × {word}s " * share)]
            place = random.randrange(len(word))
            word = random.choice([word[:place] + word[place + 1 :], word[:place] + "à" + word[place:], word[:place] + "e" + word[place + 1 :]])
    return rows + [(None, "aabbaabb aabbaabb aabbaab aabbaab"), (None, None), (5, ""), (6, "y" * 70_000), (7, "y" * 70_000 + "z"), (8, "y" * 70_000)]


@pytest.mark.parametrize("part, at_once", [(1 << 17, 64), (4, 3)])
def test_variants_match_brute_force(spark, misspelt, monkeypatch, part, at_once):
    monkeypatch.setattr(spelling, "PART_BLOCKS", part)
    monkeypatch.setattr(spelling, "ROUND_PARTS", at_once)
    docs = spark.createDataFrame(misspelt, "doc_id long, text string")
    want = _plain(misspelt)
    assert len(want) > 60 and any(form and root != form for _, form, root, *_ in want)
    assert sorted(map(repr, map(tuple, group_variants(docs).collect()))) == sorted(map(repr, want))


def test_odd_documents(docs, texts, nothing):
    assert sorted(map(repr, map(tuple, group_variants(docs).collect()))) == sorted(map(repr, _plain([row[:2] for row in texts])))
    assert group_variants(nothing).count() == 0
