"""Importance resampling of documents towards a target corpus.

Texts are described by how often each bucket of hashed word n-grams occurs in
them. A bucket weighs as much as it is more frequent in the target texts than
in the documents; a document weighs the mean of its features. Adding Gumbel
noise to the weights and taking the highest sums draws documents without
replacement with chances in proportion to their weights.

Features are taken from many texts at once: a batch's texts are joined with
a separator that no word holds, one pass of a regular expression finds all
words, and the places where documents begin tell which n-grams would reach
into the next document.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from operator import methodcaller

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from passlane.llm.words import row_steps, text_bytes
from passlane.session import materialize
from passlane.sources.tables import read_table

# Digits, lower-case letters and all characters beyond ASCII, in UTF-8.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
SEPARATOR = b"\n"
BATCH_BYTES = 1 << 20


def text_features(column: pa.Array, longest: int, buckets: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Feature buckets of a column's texts, in steps of about ``BATCH_BYTES``.

    Yields the first row of the step, the number of words of each row, and
    row and bucket of every run of 1 to ``longest`` words, joined by a space.
    """
    data, offsets = text_bytes(column)
    for a, b in row_steps(offsets, BATCH_BYTES):
        texts = [data[x:y].tobytes() for x, y in zip(offsets[a:b], offsets[a + 1:b + 1])]
        joined = SEPARATOR.join(texts).lower()
        begins = offsets[a:b] - offsets[a] + np.arange(b - a) * len(SEPARATOR)
        found = list(WORD.finditer(joined))
        words = list(map(methodcaller("group"), found))
        starts = np.fromiter(map(methodcaller("start"), found), np.int64, len(found))
        row = np.searchsorted(begins, starts, "right") - 1
        hashes = list(map(zlib.crc32, words))
        rows, features = [row], [np.array(hashes, np.int64)]
        for size in range(2, longest + 1):
            # The checksum of a longer run continues that of the run without its last word.
            hashes = [zlib.crc32(b" " + word, before) for word, before in zip(words[size - 1:], hashes)]
            inside = row[:len(hashes)] == row[size - 1:]
            rows.append(row[:len(hashes)][inside])
            features.append(np.array(hashes, np.int64)[inside])
        yield a, np.bincount(row, minlength=b - a), np.concatenate(rows), np.concatenate(features) % buckets


def feature_counts(docs: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How often each bucket occurs in all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, _, features in text_features(batch["text"], longest, buckets):
                total += np.bincount(features, minlength=buckets)
        found = np.flatnonzero(total)
        yield pa.record_batch({"bucket": found, "n": total[found]})

    counts = np.zeros(buckets, np.int64)
    for row in docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[row[0]] = row[1]  # at most one row per bucket
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much likelier a bucket is in the target; one is added to every count."""
    all_source, all_target = float(source.sum() + len(source)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_source / ((s + 1.0) * all_target)))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def document_weights(docs: DataFrame, gains: np.ndarray, longest: int) -> DataFrame:
    """``doc_id, n_words, n_features`` and ``weight``, the floored mean gain of a text's features."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, words, rows, features in text_features(batch["text"], longest, len(gains)):
                n = np.bincount(rows, minlength=len(words))
                order = np.argsort(rows, kind="stable") if longest > 1 else slice(None)
                sums = np.add.reduceat(np.append(gains[features[order]], 0), np.cumsum(n) - n) * (n > 0)
                yield pa.record_batch({"doc_id": batch["doc_id"].slice(first, len(words)), "n_words": words,
                                       "n_features": n, "weight": sums // np.maximum(n, 1)})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        weigh, "doc_id long, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1,
             buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of 100 documents so that the draw resembles the texts of ``target``.

    Returns one row per row of ``docs``: ``doc_id, n_features, weight, score``
    and ``rank``, the place in the draw, null for documents that are not
    drawn. Only texts of ``least_words`` words or more can be drawn; equal
    scores go by the smaller ``doc_id``. Noise depends on ``seed`` and
    ``doc_id`` alone, so a second run draws the same documents, and rows that
    share an id share their noise. Null and wordless texts weigh 0. Other
    columns are not read.
    """
    gains = bucket_gains(feature_counts(docs, longest, buckets), feature_counts(target, longest, buckets))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    scored = materialize(document_weights(docs, gains, longest).withColumn(
        "score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))), "scores")

    # Scores are whole numbers within a few ten thousand, so counting them ranks any number of documents.
    counts = scored.where(F.col("n_words") >= least_words).groupBy("score").agg(F.count("*").alias("n"))
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    placed = materialize(counts.select(F.col("score").alias("level"), F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("before"),
                                       F.sum("n").over(Window.partitionBy()).alias("eligible")), "score-counts")
    level = F.when(F.col("n_words") >= least_words, F.col("score"))
    drawn = F.expr(f"eligible * {int(percent)} div 100")
    ranked = scored.join(placed, level == F.col("level"), "left").withColumn("contends", F.coalesce(
        F.col("before") < drawn, F.lit(False)))
    own = F.row_number().over(Window.partitionBy("level").orderBy(F.col("doc_id").asc_nulls_last()))
    columns = ["doc_id", "n_features", "weight", "score"]
    top = ranked.where("contends").select(*columns, drawn.alias("drawn"), (F.col("before") + own).alias("rank"))
    return (top.select(*columns, F.when(F.col("rank") <= F.col("drawn"), F.col("rank")).alias("rank"))
            .union(ranked.where("not contends").select(*columns, F.lit(None).cast("long"))))


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw a tenth of the documents by how much their words are like those of the benchmark."""
    return resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
