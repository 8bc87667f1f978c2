"""Contamination against every window of every item compared with every document."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from passlane.llm.decontamination import document_contamination, find_contamination
from testdata import tables_dir

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_hand(docs, items):
    windows = {}
    for item_id, text in items:
        words = split(text)
        n = min(13, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            windows.setdefault(tuple(words[i:i + n]), set()).add(item_id)
    out = []
    for doc_id, text in docs:
        words, hit, found = split(text), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(words) - n + 1):
                if ids := windows.get(tuple(words[i:i + n])):
                    found |= ids
                    hit |= set(range(i, i + n))
        ids = sorted(str(i) for i in found if i is not None)
        out.append((doc_id, len(words), len(hit), ids, 0 < len(hit) and 20 * len(hit) >= len(words)))
    return out


def test_hits_equal_all_windows(spark):
    """Made-up passages over a tiny vocabulary, so that runs repeat and overlap."""
    rng = random.Random(8)
    some = lambda n: " ".join(rng.choice(["a", "B", "c1", "É", "é", "d"]) for _ in range(n))
    items = [(i, some(rng.choice([1, 3, 5, 8, 12, 13, 14, 30, 45]) + 4)) for i in range(12)]
    items += [(90, None), (91, "?!"), (None, some(20)), (12, items[0][1]), (13, "unique words here")]
    docs = [(0, None), (1, ""), (2, "..."), (None, items[3][1]), (3, items[12][1] if items[12][1] else "x")]
    for i in range(10, 60):
        _, passage = rng.choice(items)
        cut = (passage or "").split(" ")
        cut = cut[rng.randint(0, 5):len(cut) - rng.randint(0, 5)]
        docs.append((i, f"{some(rng.randint(0, 60))}, {'  '.join(cut)}; {some(rng.randint(0, 20))}"))
    docs += [(99, "has unique, WORDS here too"), (100, " ".join(["z"] * 50_000) + " " + items[8][1])]
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, item_id string")
    found = find_contamination(table, spark.createDataFrame(items, "item_id long, text string")).collect()
    key = lambda r: (r[0] is None, r[0])
    assert sorted(map(tuple, found), key=key) == sorted(by_hand(docs, items), key=key)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    assert find_contamination(docs.limit(0), items).count() == 0
    assert [tuple(r) for r in find_contamination(docs, items.limit(0)).collect()] == [(1, 2, 0, [], False)]


def test_documents_table(spark):
    folder = tables_dir("sf0.01")
    rows = lambda name, *c: [tuple(r) for r in spark.read.parquet(f"{folder}/{name}.parquet").select(*c).collect()]
    expected = [(i, n, hit, len(ids), hashlib.sha256(",".join(ids).encode()).hexdigest(), bad) for i, n, hit, ids, bad
                in by_hand(rows("documents", "doc_id", "text"), rows("benchmark", "item_id", "text"))]
    found = document_contamination(spark, folder)
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected)
    assert found.where(F.col("contaminated")).count() > 0
