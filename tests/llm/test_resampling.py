"""Importance resampling against a plain version that handles one text after the other."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from passlane.llm import resampling
from passlane.llm.resampling import resample, text_features

TEXTS = ["The quick brown fox", "", None, "ÉCOLE école x1 22 -- z", "\x00a\nb\x7fc", "fox " * 30, "fox quick " * 15,
         "one two three four five " * 300, "lazy dog 7 " * 9, "... --- !!!"]


def features(text: str | None, longest: int) -> list[str]:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def bucket(feature: str, buckets: int) -> int:
    return zlib.crc32(feature.encode()) % buckets


def plainly(docs, target, percent, least_words, longest, buckets):
    def counts(texts):
        return Counter(bucket(f, buckets) for t in texts for f in features(t, longest))

    s, t = counts(text for _, text in docs), counts(target)
    all_s, all_t = s.total() + buckets, t.total() + buckets
    rows, eligible = [], []
    for doc_id, text in docs:
        found = [bucket(f, buckets) for f in features(text, longest)]
        gains = [math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((doc_id, len(found), weight, score))
        if len(features(text, 1)) >= least_words:
            eligible.append((-score, doc_id))
    ranks = {doc_id: i for i, (_, doc_id) in enumerate(sorted(eligible)[:percent * len(eligible) // 100], 1)}
    return {(*row, ranks.get(row[0])) for row in rows}


@pytest.mark.parametrize("longest", [1, 3])
def test_buckets_of_joined_texts_are_those_of_single_texts(monkeypatch, longest):
    monkeypatch.setattr(resampling, "BATCH_BYTES", 60)
    found = {}
    for first, words, rows, buckets in text_features(pa.array(TEXTS), longest, 1000):
        for i, n in enumerate(words):
            found[first + i] = n, sorted(buckets[rows == i].tolist())
    assert found == {i: (len(features(t, 1)), sorted(bucket(f, 1000) for f in features(t, longest)))
                     for i, t in enumerate(TEXTS)}


@pytest.mark.parametrize("longest", [1, 2])
def test_draw_equals_the_plain_version(spark, longest):
    docs = [(i, TEXTS[i % len(TEXTS)] and TEXTS[i % len(TEXTS)] + f" n{i % 7}") for i in range(400)]
    target = ["quick brown dog", None, "fox quick fox"]
    rows = resample(
        spark.createDataFrame([(i, t, 5) for i, t in docs], "doc_id long, text string, score int").repartition(4),
        spark.createDataFrame([(t,) for t in target], "text string"), 30, 8, longest, 50)
    assert rows.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert {tuple(r) for r in rows.collect()} == plainly(docs, target, 30, 8, longest, 50)


def test_ties_repeated_rows_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "a b")] * 3 + [(None, "a b"), (2, None)], "doc_id long, text string")
    rows = resample(docs, docs.select("text"), percent=100, least_words=1).collect()
    assert sorted(r["rank"] for r in rows if r["rank"]) == [1, 2, 3, 4]
    assert [r["rank"] for r in rows if r.doc_id == 2] == [None]


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resample(none, none).count() == 0
