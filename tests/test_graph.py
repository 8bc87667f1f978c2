"""Player graph, PageRank and betweenness against the definitions."""

from __future__ import annotations

import random

import pytest

import graph_definitions as ref
from compare import assert_same_rows
from events import golden_events
from passlane.operators import graph as G
from passlane.operators import passes, ranking
from passlane.plans.graph import centrality

GOLDEN = {  # id: (team, pagerank, betweenness, betweenness on the simple graph)
    "Dév": ("Red", 0.513375, 0.0, 0.0),
    "Fay": ("Blue", 0.2775, 0.0, 0.0),
    "Bea": ("Red", 0.245625, 2 / 3, 0.5),
    "Cam": ("Red", 0.181875, 1 / 3, 0.5),
    "Ana": ("Red", 0.15, 0.0, 0.0),
    "Eli": ("Blue", 0.15, 0.0, 0.0),
}


@pytest.fixture(scope="module")
def silver(spark):
    return passes.pass_counts(golden_events(spark)).cache()


def test_golden_scores(silver):
    out = {r.id: r for r in centrality(silver).collect()}
    assert set(out) == set(GOLDEN)
    for pid, (team, pr, bc, _) in GOLDEN.items():
        assert out[pid].team == team
        assert out[pid].pagerank_score == pytest.approx(pr, rel=1e-6)
        assert out[pid].betweenness_score == pytest.approx(bc, abs=1e-9)


def test_golden_top_five(silver):
    top = ranking.top_players(centrality(silver), "pagerank_score", 5).collect()
    assert [(r.rank, r.player) for r in top] == [(1, "Dév"), (2, "Fay"), (3, "Bea"), (4, "Cam"),
                                                 (5, "Ana")]
    assert top[0].score == 0.513


def _graph_df(spark, edges, verts):
    v = spark.createDataFrame([(x,) for x in verts], "id string")
    e = spark.createDataFrame(edges, "src string, dst string, weight double")
    return v, e


def test_vertices_prefer_passing_team(spark):
    s = spark.createDataFrame([("2", "Ana", "Bea", "Blue", 1), ("1", "Cam", "Ana", "Red", 1),
                               ("3", "Bea", "Ana", None, 1)],
                              "match_id string, passer string, recipient string, team string, pass_count long")
    out = {r.id: r.team for r in G.player_vertices(G.pass_endpoints(s)).collect()}
    assert out == {"Ana": "Blue", "Bea": None, "Cam": "Red"}


def test_edges_drop_null_names_and_repeated_keys(spark):
    s = spark.createDataFrame(
        [("1", "Ana", "Bea", "Red", 2), ("1", "Ana", "Bea", "Red ", 1), ("1", "Ana", None, "Red", 4),
         ("1", "Ana", "Ana", "Red", 1), ("2", "Ana", "Bea", "Red", 3)],
        "match_id string, passer string, recipient string, team string, pass_count long")
    edges = G.pass_graph_edges(s).collect()
    assert_same_rows(edges, [("Ana", "Ana", "1", 1), ("Ana", "Bea", "2", 3)])
    dropped = G.dropped_edges(s)
    assert sorted(r.reason for r in dropped.collect()) == ["null_name", "repeated_key", "repeated_key"]
    total = s.groupBy().sum("pass_count").first()[0]
    assert dropped.groupBy().sum("pass_count").first()[0] + sum(r.weight for r in edges) == total


def test_merges_keep_team_and_replace_weight(spark):
    existing = spark.createDataFrame([("Ana", "Red")], "id string, team string")
    incoming = spark.createDataFrame([("Ana", "Blue"), ("Bea", "Blue")], "id string, team string")
    assert_same_rows(G.merge_players(existing, incoming).collect(), [("Ana", "Red"), ("Bea", "Blue")])
    e1 = spark.createDataFrame([("A", "B", "1", 2), ("A", "C", "1", 1)],
                               "src string, dst string, match_id string, weight long")
    e2 = spark.createDataFrame([("A", "B", "1", 5), ("B", "C", "1", 1)],
                               "src string, dst string, match_id string, weight long")
    assert_same_rows(G.merge_edges(e1, e2).collect(),
                     [("A", "B", "1", 5), ("A", "C", "1", 1), ("B", "C", "1", 1)])


def test_subgraph_by_team_and_match(spark):
    verts = spark.createDataFrame([("A", "Red"), ("B", "Red"), ("C", "Blue")], "id string, team string")
    edges = spark.createDataFrame([("A", "B", "1", 1), ("B", "C", "1", 1), ("A", "B", "2", 3)],
                                  "src string, dst string, match_id string, weight long")
    v, e = G.subgraph(verts, edges, team="Red")
    assert sorted(r.id for r in v.collect()) == ["A", "B"]
    assert sorted((r.match_id, r.weight) for r in e.collect()) == [("1", 1), ("2", 3)]
    v, e = G.subgraph(verts, edges, match_ids=["1"])
    assert sorted(r.id for r in v.collect()) == ["A", "B", "C"]
    assert e.count() == 2
