"""Vector links against all pairs of the table."""

from __future__ import annotations

import numpy as np

from passlane.llm.near_vectors import near_embeddings, near_vectors
from testdata import tables_dir


def by_hand(rows):
    """``(vec_id, n_links, component_id, kept)`` from every pair."""
    good = [v is not None and len(v) > 0 and None not in v and np.isfinite(v).all() and any(v) and label is not None
            for _, v, label in rows]
    label = {i: i for i, _, _ in rows}
    links = {i: 0 for i, _, _ in rows}
    pairs = []
    for x, (a, u, k) in enumerate(rows):
        for y, (b, v, m) in enumerate(rows[:x]):
            if good[x] and good[y] and k == m and len(u) == len(v) and \
                    np.dot(u, v) / (np.linalg.norm(u) * np.linalg.norm(v)) >= 0.93:
                links[a] += 1
                links[b] += 1
                pairs.append((a, b))
    for _ in rows:
        before = dict(label)
        for a, b in pairs:
            label[a] = label[b] = min(label[a], label[b])
        if before == label:
            break
    return sorted((i, links[i], label[i], label[i] == i) for i, _, _ in rows)


def test_links_equal_all_pairs(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(60, 16))
    vectors = np.vstack([vectors, vectors[:40] + rng.normal(size=(40, 16)) * 0.2, vectors[:9] * 3, vectors[:5]])
    steps = np.cumsum(rng.normal(size=(40, 16)) * 0.12, 0) + vectors[50]
    rows = [(i * 5 + 3, v.tolist(), i % 3 % 2) for i, v in enumerate(np.vstack([vectors, steps]))]
    rows += [(1, None, 0), (2, [], 0), (4, [0.0] * 16, 0), (6, [1.0, None] * 8, 0), (7, [float("nan")] * 16, 0),
             (9, [1.0, 2.0], 0), (10, [2.0, 4.0], 0), (11, [1.0], 0), (12, rows[0][1], None), (14, [float("inf")] * 16, 1)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, id string")
    assert sorted(map(tuple, near_vectors(table).collect())) == by_hand(rows)
    assert near_vectors(table.limit(0)).count() == 0


def test_many_cells_find_planted_pairs_on_both_sides(spark):
    """Small groups around 1500 centres, most of them just above the least cosine, in a grid of about 100 cells."""
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(1500, 24))
    centres /= np.linalg.norm(centres, axis=1, keepdims=True)
    away = rng.normal(size=centres.shape)
    away -= (away * centres).sum(1, keepdims=True) * centres
    away /= np.linalg.norm(away, axis=1, keepdims=True)
    vectors = np.vstack([centres, 0.94 * centres + np.sqrt(1 - 0.94 ** 2) * away])
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)],
                                  "vec_id long, embedding array<double>, label int").repartition(4)
    found = {r.vec_id: r for r in near_vectors(table, per_cell=30).collect()}
    linked = vectors @ vectors.T >= 0.93
    np.fill_diagonal(linked, False)
    assert all(found[i].n_links <= n for i, n in enumerate(linked.sum(1)))
    assert sum(r.n_links for r in found.values()) >= 0.98 * linked.sum()
    # Where a vector has one link, its partner counts it too.
    for i in np.flatnonzero(linked.sum(1) == 1):
        j = int(linked[i].argmax())
        if linked[j].sum() == 1:
            assert found[i].n_links == found[j].n_links


def test_recall_on_the_embeddings_table(spark):
    folder = tables_dir("sf0.1")
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/embeddings.parquet").select(
        "vec_id", "embedding", "label").where("label < 3").collect()]
    expected = {r[0]: r for r in by_hand(rows)}
    found = {r.vec_id: r for r in near_embeddings(spark, folder).collect()}
    assert sum(found[i].n_links for i in expected) >= 0.99 * sum(r[1] for r in expected.values())
    assert all(found[i].n_links <= r[1] for i, r in expected.items())
