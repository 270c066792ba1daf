"""Exact and near copies against brute force."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
import xxhash

from wayfarer.llm import exact_dedup, simhash
from wayfarer.llm.components import connected


def _solid(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


def test_exact_copies_match_brute_force(docs, texts, nothing):
    groups = defaultdict(list)
    for doc_id, text, *_ in texts:
        groups[_solid(text)].append((-len(text or ""), doc_id is None, doc_id))
    want = sorted(repr((doc_id, min(groups[_solid(t)])[2], len(groups[_solid(t)]))) for doc_id, t, *_ in texts)
    found = exact_dedup.find_copies(docs).collect()
    assert sorted(repr((r.doc_id, r.keep_id, r.group_size)) for r in found) == want
    assert sum(r.kept for r in found) == len(groups)
    kept = exact_dedup.drop_exact_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact_dedup.drop_exact_copies(nothing).count() == 0


def test_chunks_join_to_the_text_and_follow_the_content():
    text = random.Random(1).randbytes(60_000)
    chunks = exact_dedup.cut(text)
    assert b"".join(chunks) == text and len(chunks) > 5
    moved = exact_dedup.cut(b"something before it" + text)
    assert len(set(chunks) & set(moved)) >= len(chunks) - 2


def test_clashing_chunk_identifiers_are_made_longer(spark):
    docs = spark.createDataFrame([(i, f"text{i}") for i in range(600)], "doc_id long, text string")
    assert exact_dedup.verified_id_bytes(docs, 1) > 1
    assert exact_dedup.find_copies(docs, 1).where("kept").count() == 600


def test_fingerprint_is_the_majority_of_shingle_hashes():
    words = "the quick brown fox jumps over the quick brown dog".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(b"The  QUICK brown\nfox jumps over the quick brown dog") == want
    assert simhash.fingerprint(b"One two") == xxhash.xxh64_intdigest("one two", 42) and simhash.fingerprint(b" ") == 0


def test_near_links_join_what_all_pairs_join(spark):
    random.seed(3)
    prints = {random.getrandbits(64) for _ in range(60)}
    for value in list(prints)[:20]:  # chains of near fingerprints
        for _ in range(12):
            value ^= sum(1 << b for b in random.sample(range(64), random.randint(1, 4)))
            prints.add(value)
    values = np.array(sorted(prints), np.uint64).view(np.int64).tolist()
    root = {v: v for v in values}
    for _ in values:  # spread the smallest value over near pairs until nothing changes
        before = dict(root)
        for a in values:
            for b in values:
                if ((a ^ b) & (2**64 - 1)).bit_count() <= 3:
                    root[a] = root[b] = min(root[a], root[b])
        if root == before:
            break
    links = simhash.near_links(spark.createDataFrame([(v,) for v in values], "print long"))
    assert {r.node: r.root for r in connected(links).collect()} == {v: r for v, r in root.items() if v != r}


def test_each_choice_of_bytes_has_one_meeting_place():
    for most_bits in range(9):
        masks, places = simhash._byte_masks(most_bits), simhash._meeting_places(most_bits)
        assert sorted(i for _, own in places for i in own) == list(range(len(masks)))
        assert all(masks[i] & shared == shared for shared, own in places for i in own)
    assert len(simhash._meeting_places(3)) == 14


def test_fingerprints_are_sent_once_for_each_meeting_place(spark):
    links = simhash.near_links(spark.createDataFrame([(1,), (3,), (2**62 - 1,)], "print long"))
    plan = spark.sparkContext._jvm.PythonSQLUtils.explainString(links._jdf.queryExecution(), "simple")
    assert plan.count("Exchange ") == 1 and plan.rindex("collect_list") < plan.index("Exchange ")
    assert [tuple(r) for r in links.distinct().collect()] == [(3, 1)]


def test_large_index_entries_are_linked_by_looking_up_neighbours():
    mask = simhash._byte_masks(3)[0]
    members = np.unique(np.random.default_rng(1).integers(0, 1 << 13, 7000).astype(np.uint64) << np.uint64(40))
    links = simhash.link_entry(members, mask, 3)
    assert len(members) > 4096 and len(links) == len(members) - 1


def test_near_copies_of_odd_rows(docs, nothing):
    found = simhash.find_near_copies(docs).collect()
    assert {r.component_id for r in found if r.fingerprint == "0" * 16} == {0}
    assert simhash.drop_near_copies(docs).count() == sum(r.kept for r in found)
    assert simhash.drop_near_copies(nothing).count() == 0
