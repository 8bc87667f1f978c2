"""Document quality: a text classifier corrected by what its site is known for.

The classifier is a logistic regression over words and word shapes. Its
probabilities are then pooled per host and per path of a host by empirical
Bayes: a site's rate is drawn towards its parent's (a path's towards its
host's, a host's towards the corpus) the more, the fewer documents it has.
How strongly is estimated from how much sites differ at each level. A
document's final odds are its own, shifted by its site's rate against the
corpus rate.

Well written texts can still insult, so a second set of weights, over the same
features, tells toxic documents; these are never kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from passlane.llm.words import U, mix, row_steps, text_bytes, words_of
from passlane.session import materialize
from passlane.sources.tables import read_table

BUCKETS = 1 << 18
# Labelled documents that the classifier learns from, at most.
MAX_LABELLED = 10_000
# A feature counts if this many labelled documents have it.
MIN_DOCUMENTS = 5
# Toxic texts are few and told by single words: only features this many standard errors off their chance rate count.
TOXIC_ERRORS = 4.0
# Weight of the site's evidence against the document's own.
SITE_WEIGHT = 0.5
CHARACTER_KINDS = np.full(256, 1, np.uint8)  # letters, all bytes of other scripts included
CHARACTER_KINDS[65:91] = 2
CHARACTER_KINDS[48:58] = 4
CHARACTER_KINDS[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = 8
CHARACTER_KINDS[[33, 35, 36, 37, 38, 42, 60, 61, 62, 64, 94, 95, 124, 126]] = 16  # seldom used in prose
CHARACTER_KINDS[[*range(9, 14), 32]] = 0


def features(column: pa.Array) -> Iterator[np.ndarray]:
    """Buckets present in each text: its words, the share of each word shape, how often words repeat."""
    data, offsets = text_bytes(column)
    kinds = CHARACTER_KINDS[data]
    for (a, b), words in zip(row_steps(offsets), words_of(column)):
        part = kinds[offsets[a]:offsets[b]]
        inside = part != 0
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        heads = (offsets[a:b] - offsets[a])[np.diff(offsets[a:b + 1]) > 0]
        begins[heads] = inside[heads]
        starts = np.flatnonzero(begins)
        shapes = np.bitwise_or.reduceat(part, starts) if len(starts) else part[:0]
        for i in range(b - a):
            own = words.of(i)
            n = len(own)
            if not n:
                yield np.zeros(0, np.int32)
                continue
            distinct = np.unique(own)
            share = np.ceil(8 * np.bincount(shapes[words.first[i]:words.first[i + 1]], minlength=32) / n)
            other = np.append(np.arange(32) * 16 + share, 1024 + np.floor(16 * len(distinct) / n))
            other = mix(other[np.append(share > 0, True)].astype(U))
            yield np.unique(np.append(distinct, other) % U(BUCKETS)).astype(np.int32)


def fit(rows: list[np.ndarray], labels: np.ndarray, rounds: int = 80, errors: float = 0.0) -> np.ndarray:
    """Logistic regression weights per bucket, the intercept last.

    With ``errors``, a feature only counts if its log odds between the two
    labels differ from zero by more than that many standard errors.
    """
    weights = np.zeros(BUCKETS + 1)
    if not len(rows):
        return weights
    flat = np.concatenate(rows)
    often = np.bincount(flat, minlength=BUCKETS) >= MIN_DOCUMENTS
    owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    if errors:
        yes, no = (np.bincount(flat, part[owner], BUCKETS) + 0.5 for part in (labels, 1 - labels))
        off = np.log(yes / (labels.sum() + 1)) - np.log(no / ((1 - labels).sum() + 1))
        often &= np.abs(off) > errors * np.sqrt(1 / yes + 1 / no)
    owner = owner[often[flat]]
    flat = flat[often[flat]]
    rate = (labels.sum() + 0.5) / (len(labels) + 1)
    weights[-1] = np.log(rate / (1 - rate))
    squares = np.full(BUCKETS + 1, 1e-6)
    for _ in range(rounds):
        odds = np.bincount(owner, weights[flat], len(rows)) + weights[-1]
        error = 1 / (1 + np.exp(-np.clip(odds, -30, 30))) - labels
        gradient = np.append(np.bincount(flat, error[owner], BUCKETS), error.sum()) + 0.5 * weights
        squares += gradient ** 2
        weights -= 0.3 * gradient / np.sqrt(squares)
    return weights


def learn_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> tuple[np.ndarray, np.ndarray]:
    """Weights for quality and for toxicity, from at most ``max_labelled`` rows of ``labels(doc_id, quality, toxic)``.

    The rows are drawn by a hash of their id; a missing label leaves the row out of that label's weights only.
    """
    drawn = (labels.select("doc_id", "quality", "toxic").dropna(subset=["doc_id"]).dropna("all", subset=["quality", "toxic"])
             .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"quality": batch["quality"].cast(pa.int32()), "toxic": batch["toxic"].cast(pa.int32()),
                                   "found": pa.array([f.tobytes() for f in features(batch["text"])], pa.binary())})

    # The drawn labels are bounded, so they may be sent to every task.
    sample = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").mapInArrow(
        extract, "quality int, toxic int, found binary").toPandas()

    def learn(label: str, errors: float) -> np.ndarray:
        known = sample.dropna(subset=[label])
        return fit([np.frombuffer(f, np.int32) for f in known["found"]], known[label].to_numpy(float), errors=errors)

    return learn("quality", 0.0), learn("toxic", TOXIC_ERRORS)


def shrunk_rates(rates: DataFrame, site: list[str], parent: str, name: str) -> DataFrame:
    """Posterior rate of each site from ``rates(*site, n, good, <parent>)``.

    The weight of the parent, in documents, comes from the spread of site
    rates by the method of moments: where sites hardly differ beyond chance,
    the parent decides; at least one document's worth of it always counts.
    """
    p = F.col(parent)
    off = F.col("good") / F.col("n") - p
    spread = rates.agg(F.sum(F.col("n") * off * off).alias("found"), F.sum(p * (1 - p)).alias("chance"),
                       F.sum("n").alias("n"), F.sum(F.col("n") * p * (1 - p)).alias("variance")).first()
    between = max((spread["found"] or 0) - (spread["chance"] or 0), 0) / (spread["n"] or 1)
    within = (spread["variance"] or 0) / (spread["n"] or 1)
    weight = min(max(within / between - 1, 1.0), 1e6) if between else 1e6
    return rates.select(*site, ((F.col("good") + weight * p) / (F.col("n") + weight)).alias(name))


def assess_quality(docs: DataFrame, weights: tuple[np.ndarray, np.ndarray], host: Column, path: Column) -> DataFrame:
    """Quality of every row of ``docs(doc_id, text, ...)`` on the sites ``host`` and ``path`` name.

    ``weights`` are those for quality and for toxicity. Returns ``doc_id,
    text_quality, host_quality, path_quality, quality, toxicity, kept``:
    probabilities from the text, the host's and the path's posterior rates,
    the combined probability, the probability that the text is toxic, and
    whether quality is 0.5 or more and toxicity below 0.5. Null and
    empty texts have the classifier's rate for a text without features; rows
    without a host or path share one site.
    """
    both = np.stack(weights, axis=1)

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            odds = np.array([both[f].sum(0) for f in features(batch["text"])]).reshape(-1, 2) + both[-1]
            quality, toxicity = 1 / (1 + np.exp(-np.clip(odds.T, -30, 30)))
            yield pa.record_batch({"doc_id": batch["doc_id"], "host": batch["host"], "path": batch["path"],
                                   "text_quality": quality, "toxicity": toxicity})

    name = lambda c: F.coalesce(c.cast("string"), F.lit(""))
    scored = materialize(docs.select(F.col("doc_id").cast("long"), "text", name(host).alias("host"),
                                     name(path).alias("path"))
                         .mapInArrow(classify, "doc_id long, host string, path string, text_quality double, toxicity double"),
                         "quality")
    total = scored.agg(F.avg("text_quality")).first()[0] or 0.5
    paths = materialize(scored.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("text_quality").alias("good")),
                        "sites")
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good")).withColumn("all", F.lit(total))
    hosts = shrunk_rates(hosts, ["host"], "all", "host_quality")
    sites = shrunk_rates(paths.join(hosts, "host"), ["host", "path", "host_quality"], "host_quality", "path_quality")
    logit = lambda p: F.log(p / (1 - p))
    odds = logit(F.col("text_quality")) + SITE_WEIGHT * (logit(F.col("path_quality")) - logit(F.lit(total)))
    return (scored.join(sites, ["host", "path"])
            .withColumn("quality", 1 / (1 + F.exp(-odds)))
            .withColumn("kept", (F.col("quality") >= 0.5) & (F.col("toxicity") < 0.5))
            .select("doc_id", "text_quality", "host_quality", "path_quality", "quality", "toxicity", "kept"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of all documents; the source is the host, its language sections are the paths."""
    docs = read_table(spark, tables_dir, "documents")
    weights = learn_quality(docs, read_table(spark, tables_dir, "labels"))
    return assess_quality(docs, weights, F.col("source"), F.col("lang"))
