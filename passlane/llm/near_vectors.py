"""Near-duplicate embeddings by an inverted multi-index.

Vectors are scaled to length one and cut in two halves with a codebook each;
the pair of nearest codewords names a cell of a product grid. A vector looks
for its neighbours in the cells nearest to it: for each half, the distance
to a cell is that to the border where the cell's codeword takes over. The
walk merges the two sorted lists of distances, so it meets the grid's cells
nearest first without looking at the others. It ends where the share of
possible neighbours still ahead has sunk below what the target recall allows.
All vectors met on the way are checked by their exact cosine.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from passlane.llm.linking import connected
from passlane.session import materialize
from passlane.sources.tables import read_table

# Vectors that the codebooks are fitted on, at most.
MAX_SAMPLE = 10_000
VECTORS_PER_CELL = 300
TARGET_RECALL = 0.999
BLOCK = 1000


def codebook(points: np.ndarray, size: int, rng: np.random.Generator) -> np.ndarray:
    """Codewords by k-means."""
    words = points[rng.choice(len(points), size, replace=False)]
    for _ in range(10):
        nearest = squared_distances(points, words).argmin(1)
        for i in range(size):
            if (nearest == i).any():
                words[i] = points[nearest == i].mean(0)
    return words


def squared_distances(points: np.ndarray, words: np.ndarray) -> np.ndarray:
    return (points ** 2).sum(1)[:, None] - 2 * points @ words.T + (words ** 2).sum(1)


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class MultiIndex:
    """Product grid over unit vectors of one dimension, with the reach its walks need."""

    def __init__(self, sample: np.ndarray, size: int, threshold: float, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.half = sample.shape[1] // 2
        size = min(size, len(sample))
        self.books = [codebook(half, size, rng) for half in (sample[:, :self.half], sample[:, self.half:])]
        # The hardest neighbours have just the least cosine: move the sample that far in random directions.
        away = rng.normal(size=sample.shape)
        away -= (away * sample).sum(1, keepdims=True) * sample
        length = np.linalg.norm(away, axis=1, keepdims=True)
        away = np.divide(away, length, out=np.zeros_like(away), where=length > 0)
        moved = threshold * sample + np.sqrt(1 - threshold ** 2) * away
        needed = sum(border[np.arange(len(sample)), words] for border, words in
                     zip(self.borders(sample), self.codewords(moved)))
        self.reach = float(np.quantile(needed, TARGET_RECALL))

    def halves(self, vectors: np.ndarray) -> list[np.ndarray]:
        return [squared_distances(part, words) for part, words in
                zip((vectors[:, :self.half], vectors[:, self.half:]), self.books)]

    def codewords(self, vectors: np.ndarray) -> list[np.ndarray]:
        """The nearest codeword of each half."""
        return [distance.argmin(1) for distance in self.halves(vectors)]

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        left, right = self.codewords(vectors)
        return left * len(self.books[1]) + right

    def borders(self, vectors: np.ndarray) -> list[np.ndarray]:
        """For each half, the squared distance from each vector to where each codeword takes over."""
        found = []
        for distance, words in zip(self.halves(vectors), self.books):
            own = distance.argmin(1)
            apart = np.sqrt(np.maximum(squared_distances(words, words), 0))[own]
            beyond = distance - distance.min(1, keepdims=True)
            found.append(np.divide(beyond, 2 * apart, out=np.zeros_like(beyond), where=apart > 1e-9) ** 2)
        return found

    def walk(self, vector: np.ndarray) -> list[int]:
        """The cells that a vector visits, nearest first; its own is the first or as near as it."""
        left, right = (border[0] for border in self.borders(vector[None]))
        left_order, right_order = np.argsort(left, kind="stable").tolist(), np.argsort(right, kind="stable").tolist()
        left, right = np.sort(left).tolist(), np.sort(right).tolist()
        ahead, found, limit = [(left[0] + right[0], 0, 0)], [], max(self.reach, 0.0)
        while ahead and ahead[0][0] <= limit:
            _, i, j = heapq.heappop(ahead)
            found.append(left_order[i] * len(right) + right_order[j])
            # Every cell has one way to it: along the right half, from the row's first cell.
            if j + 1 < len(right):
                heapq.heappush(ahead, (left[i] + right[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(left):
                heapq.heappush(ahead, (left[i + 1] + right[0], i + 1, 0))
        return found


def star_links(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> list[tuple[int, int]]:
    """For each connected group of a left x right link table, links of all members to one of them."""
    rows, columns, out = linked.any(1), np.ones(len(right), bool), []
    while rows.any():
        new = np.zeros(len(left), bool)
        first = int(rows.argmax())
        new[first] = True
        while new.any():
            rows &= ~new
            met = linked[new].any(0) & columns
            columns &= ~met
            out += [(int(left[first]), int(b)) for b in right[met]]
            reached = linked[:, met].any(1) & rows
            out += [(int(left[first]), int(a)) for a in left[reached]]
            new = reached
    return [(a, b) for a, b in out if a != b]


def _compare(group: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Count links between visitors and residents and return links that join their groups.

    A visitor counts its links among the residents. A resident counts those
    with visitors whose own cell its walk leaves out, since they meet only here.
    """
    vectors = unit(np.stack(group["vector"].to_numpy()).astype(np.float64))
    ids, resident, copies = group["id"].to_numpy(), group["resident"].to_numpy(bool), group["copies"].to_numpy()
    left, right = ids[~resident], ids[resident]
    linked = (vectors[~resident] @ vectors[resident].T >= threshold) & (left[:, None] != right)
    homes, home = np.unique(group["own"].to_numpy()[~resident], return_inverse=True)
    walks = group["walk"].to_numpy()[resident]
    returned = np.array([np.isin(homes, walk) for walk in walks]).reshape(len(right), len(homes))
    counts = np.append(linked @ copies[resident], copies[~resident] @ (linked & ~returned[:, home].T))
    some, ids = counts > 0, np.append(left, right)
    pairs = star_links(linked, left, right)
    return pd.DataFrame({
        "a": np.append(ids[some], [a for a, _ in pairs]).astype(np.int64),
        "b": pd.array([None] * int(some.sum()) + [b for _, b in pairs], "Int64"),
        "n": pd.array([*counts[some].tolist(), *[None] * len(pairs)], "Int64")})


def near_vectors(vectors: DataFrame, threshold: float = 0.93, per_cell: int = VECTORS_PER_CELL) -> DataFrame:
    """Link vectors of equal label whose cosine is ``threshold`` or more.

    ``vectors`` has ``vec_id, embedding, label``. Returns one row per row:
    ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id``
    (the smallest id reachable by links) and ``kept`` (true for that vector).
    A null label or id, and a vector that is null, empty, all zero or holds
    null or non-finite values, link with nothing; nor do vectors of different
    length. Rows that share an id count as vectors of their own. The grid has
    a cell for about ``per_cell`` vectors of the largest label. Other columns
    are not read.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = finite & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    rows = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding")).withColumn(
        "usable", F.coalesce(usable, F.lit(False)))
    # Equal vectors are one from here on.
    classes = materialize(rows.where("usable").groupBy("label", "embedding").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"))
        .select("id", "label", "copies", F.col("embedding").alias("vector")), "vectors")
    sizes = classes.groupBy(F.size("vector").alias("width"), "label").count().groupBy("width").agg(
        F.max("count").alias("largest"), F.sum("count").alias("n")).collect()  # one row per vector length
    indexes = {}
    for row in sizes:
        drawn = (classes.where(F.size("vector") == row.width).orderBy(F.xxhash64("id")).limit(MAX_SAMPLE)
                 .select("vector").toPandas()["vector"])
        grid = max(1, round((row.largest / per_cell) ** 0.5))
        indexes[row.width] = MultiIndex(unit(np.stack(drawn.to_numpy())), grid, threshold)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells, walks = [], []
            for vector in batch["vector"]:
                one = unit(np.array([vector.values.to_numpy()]))
                index = indexes[one.shape[1]]
                cells.append(int(index.cells(one)[0]))
                walks.append(index.walk(one[0]))
            yield pa.record_batch([*batch.columns, pa.array(cells, pa.int64()), pa.array(walks, pa.list_(pa.int64()))],
                                  [*batch.schema.names, "cell", "walk"])

    schema = T.StructType([*classes.schema.fields, T.StructField("cell", T.LongType()),
                           T.StructField("walk", T.ArrayType(T.LongType()))])
    placed = materialize(classes.mapInArrow(place, schema), "cells")
    bucket = ["label", "width", "cell"]
    member = placed.withColumn("width", F.size("vector"))
    member = member.withColumn("own", F.col("cell"))
    residents = member
    visits = member.withColumn("cell", F.explode("walk")).withColumn("walk", F.lit(None).cast("array<long>"))
    # Crowded cells are split both ways; every visitor still meets every resident once.
    blocks = (residents.groupBy(*bucket).agg(F.ceil(F.count("*") / BLOCK).alias("homes"))
              .join(visits.groupBy(*bucket).agg(F.ceil(F.count("*") / BLOCK).alias("guests")), bucket))
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    columns = [*bucket, "home", "guest", "id", "copies", "vector", "own", "walk", "resident"]
    met = (residents.join(blocks, bucket).withColumn("home", own("homes")).withColumn("guest", every("guests"))
           .withColumn("resident", F.lit(True)).select(*columns)
           .union(visits.join(blocks, bucket).withColumn("guest", own("guests")).withColumn("home", every("homes"))
                  .withColumn("resident", F.lit(False)).select(*columns)))
    found = materialize(met.groupBy(*bucket, "home", "guest").applyInPandas(
        lambda g: _compare(g, threshold), "a long, b long, n long"), "vector-links")

    counts = found.where("n is not null").groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("near"))
    known = (classes.join(counts, "id", "left").join(connected(found.where("b is not null").select("a", "b")), "id", "left")
             .select("label", F.col("vector").alias("embedding"),
                     (F.coalesce("near", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "id").alias("component_id")))
    joined = (rows.where("usable").join(known, ["label", "embedding"]).select("vec_id", "n_links", "component_id"))
    alone = rows.where("not usable").select("vec_id", F.lit(0).cast("long"), "vec_id")
    return joined.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def near_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all embeddings of equal label with a cosine of 0.93 or more."""
    return near_vectors(read_table(spark, tables_dir, "embeddings"))
