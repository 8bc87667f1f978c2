"""Near-duplicate grouping against all pairs compared directly."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from passlane.llm.linking import connected, in_blocks
from passlane.llm.near_duplicates import SLOTS, near_duplicates, super_minhash
from passlane.llm.words import mix


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def smallest_reachable(ids, linked):
    label = {i: i for i in ids}
    for _ in ids:
        for a, b in linked:
            label[a] = label[b] = min(label[a], label[b])
    return label


@pytest.fixture(scope="module")
def texts():
    """Made-up word salad: copies, edited copies of one base, chains of edits, odd rows."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7)))
    base = [word() for _ in range(150)]
    out = [" ".join(base)] * 5 + [None, "", " \n\t", "One two", "one TWO", "one  two ", "x", "É a", "é a"]
    for _ in range(60):
        copy = list(base)
        for _ in range(rng.randint(0, 6)):
            copy[rng.randrange(150)] = word()
        out.append("\n".join(copy))
    chain = [word() for _ in range(120)]
    for _ in range(25):
        chain[rng.randrange(120)] = word()
        out.append(" ".join(chain))
    out += [" ".join(word() for _ in range(rng.randint(3, 40))) for _ in range(40)]
    rng.shuffle(out)
    return out


def test_groups_equal_all_pairs(spark, texts):
    ids = [i * 7 - 20 for i in range(len(texts))]
    docs = spark.createDataFrame(list(zip(ids, texts, texts, ids)), "doc_id long, text string, bands string, id long")
    sets = dict(zip(ids, map(shingle_set, texts)))
    linked = [(a, b) for a in ids for b in ids if a < b and sets[a]
              and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    label = smallest_reachable(ids, linked)
    found = near_duplicates(docs.repartition(4)).collect()
    assert sorted(tuple(r) for r in found) == [(i, len(sets[i]), label[i], label[i] == i) for i in ids]


def test_no_documents(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_signature_agreement_estimates_similarity():
    rng = np.random.default_rng(1)
    for size in (3, 40, 900):
        agree = []
        for _ in range(60):
            pool = mix(rng.integers(0, 1 << 62, 4 * size // 3 + 1).astype(np.uint64))
            a, b = np.unique(pool[:size]), np.unique(pool[-size:])
            expected = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
            agree.append((super_minhash(a) == super_minhash(b)).mean() - expected)
        assert abs(np.mean(agree)) < 4 * 0.5 / np.sqrt(60 * SLOTS)


def test_connected_chain_and_star(spark):
    pairs = [(i, i + 1) for i in range(100, 140)] + [(1, i) for i in range(2, 30)] + [(7, 7), (50, 49), (49, 50)]
    ids = {i for p in pairs for i in p}
    found = {r.id: r.component for r in connected(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert found == smallest_reachable(ids, pairs)


def test_every_two_members_meet_in_a_block(spark):
    members = spark.range(40).selectExpr("id % 2 as bucket", "id").where("bucket = 0 or id < 6")
    groups = {}
    for r in in_blocks(members, ["bucket"], "id", 4).collect():
        groups.setdefault((r.bucket, r.left_block, r.right_block), set()).add(r.id)
    assert all(any({a, b} <= g for g in groups.values()) for a in range(0, 40, 2) for b in range(0, a, 2))
    assert groups[1, 0, 0] == {1, 3, 5}
