"""Quality: held-out accuracy, shrinkage worked out by hand, odd rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from passlane.llm.quality import assess_quality, fit, learn_quality, shrunk_rates
from testdata import tables_dir


def test_held_out_accuracy(spark):
    docs = spark.read.parquet(tables_dir("sf0.1") + "/documents.parquet")
    labels = spark.read.parquet(tables_dir("sf0.1") + "/labels.parquet")
    held = F.crc32(F.col("doc_id").cast("string")) % 4 == 0
    weights = learn_quality(docs, labels.where(~held))
    held_labels = labels.where(held).select("doc_id", F.col("quality").alias("label"), "toxic")
    found = assess_quality(docs, weights, F.col("source"), F.col("lang")).join(held_labels, "doc_id").cache()
    right = {r.label: r.right for r in found.groupBy("label").agg(
        F.avg(((F.col("quality") >= 0.5) == (F.col("label") == 1)).cast("int")).alias("right")).collect()}
    assert min(right.values()) > 0.95, right
    # Only English texts have words that mark them as toxic.
    kept = {r.toxic: r.kept for r in found.join(docs.where("lang = 'en'").select("doc_id"), "doc_id").where("label = 1")
            .groupBy("toxic").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept[0] > 0.95 and kept[1] < 0.15, kept


def test_small_sites_are_drawn_to_their_parent(spark):
    sites = spark.createDataFrame([("a", 1000, 900.0, 0.5), ("b", 1000, 100.0, 0.5), ("c", 1, 1.0, 0.5)],
                                  "host string, n long, good double, all double")
    found = {r.host: r.rate for r in shrunk_rates(sites, ["host"], "all", "rate").collect()}
    # between = (160 + 160 + 0.25 - 0.75) / 2001, within = 0.25: the parent weighs 0.25 / between - 1 < 1, so 1.
    assert found == pytest.approx({"a": 900.5 / 1001, "b": 100.5 / 1001, "c": 0.75})


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None, "x"), (None, "", "h", None), (3, "word " * 50_000, "h", "x"),
                                  (3, "A b!", "h", "x")], "doc_id long, text string, host string, quality string")
    weights = (fit([np.array([1, 2]), np.array([3])] * 9, np.array([1.0, 0.0] * 9)),) * 2
    found = assess_quality(docs, weights, F.col("host"), F.lit(None)).collect()
    assert len(found) == 4 and all(0 <= r.quality <= 1 for r in found)
    assert assess_quality(docs.limit(0), (fit([], np.zeros(0)),) * 2, F.col("host"), F.col("host")).count() == 0
