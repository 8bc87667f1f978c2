"""Language identification: code lengths by a slow tree walk, held-out accuracy, odd texts."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from passlane.llm.language_id import (LanguageModels, document_languages, identify_languages, learn_languages,
                                      text_bytes)
from testdata import tables_dir


def slow_bits(models, sample, text):
    """Prediction by partial matching, one symbol at a time."""
    symbols = lambda t: [0] * 3 + [int(models.table[b]) for b in t.encode()]
    counts = [Counter() for _ in range(4)]
    for t in sample:
        s = symbols(t)
        for i in range(3, len(s)):
            for order in range(4):
                counts[order][tuple(s[i - order:i + 1])] += 1
    s, total = symbols(text), 0.0
    for i in range(3, len(s)):
        for order in (3, 2, 1, 0):
            context = tuple(s[i - order:i])
            after = {k[-1]: c for k, c in counts[order].items() if k[:-1] == context}
            if s[i] in after:
                total += math.log2((sum(after.values()) + len(after)) / after[s[i]])
                break
            if after:
                total += math.log2((sum(after.values()) + len(after)) / len(after))
        else:
            total += math.log2(64)
    return total


def test_code_lengths_equal_slow_walk():
    rng = random.Random(5)
    samples = {k: ["".join(rng.choices(letters, k=60)) for _ in range(5)]
               for k, letters in {"p": "aab cé", "q": "xyyz A9.", "r": "öab"}.items()}
    models = LanguageModels(samples)
    texts = ["abc é9 zz", "Q", "xyzxyz\n\n1 2", "öööab ab", "日本"]
    data, offsets = text_bytes(pa.array(texts))
    found = models.text_bits(data, offsets[:-1])
    expected = [[slow_bits(models, samples[k], t) for k in "pqr"] for t in texts]
    assert np.allclose(found, expected, rtol=1e-4)


def test_held_out_accuracy(spark):
    found = document_languages(spark, tables_dir("sf0.01"))
    known = spark.read.parquet(tables_dir("sf0.01") + "/documents.parquet").select("doc_id", "lang")
    row = found.where("held_out").join(known, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert row.first()[0] > 0.97


def test_odd_texts(spark):
    docs = spark.createDataFrame(
        [(1, None, "a"), (2, "", "b"), (3, "12 !?", "c"), (4, "the and of the", None), (4, "the and of the", "d"),
         (None, "un été à la", "e"), (7, "é" * 100_000, "f")], "doc_id long, text string, score string")
    models = LanguageModels({"en": ["the and of this that"], "fr": ["un été à la plage, le thé"]})
    found = identify_languages(docs, models).orderBy("doc_id").collect()
    assert [(r.doc_id, r.lang_pred) for r in found] == [
        (None, "fr"), (1, "und"), (2, "und"), (3, "und"), (4, "en"), (4, "en"), (7, "fr")]
    assert all(0 <= r.score <= 1 for r in found)


def test_nothing_learned(spark):
    docs = spark.createDataFrame([(1, "words", None), (2, None, "en")], "doc_id long, text string, lang string")
    found = identify_languages(docs, learn_languages(docs, F.lit(True)))
    assert {(r.lang_pred, r.score) for r in found.collect()} == {("und", 0.0)}
    assert identify_languages(docs.limit(0), learn_languages(docs.limit(0), F.lit(True))).count() == 0
