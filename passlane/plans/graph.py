"""Player graph jobs: vertices, edges, merges and centrality.

The graph is built from silver: every named silver row is a directed edge
from passer to recipient in one match. PageRank weights sum pass counts over
all matches and teams; betweenness counts each silver row between two
players as a separate parallel edge (or once, on the collapsed graph).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passlane.operators import graph as G
from passlane.operators import ranking, reports
from passlane.operators.betweenness import betweenness
from passlane.operators.pagerank import pagerank
from passlane.plans.silver import shared_silver
from passlane.session import materialize
from passlane.sinks.snapshots import tables_warehouse
from passlane.sources import tables


def silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver written once for the graph jobs, which read it several times."""
    return shared_silver(spark, tables_dir)


def endpoints(silver_rows: DataFrame) -> DataFrame:
    return G.pass_endpoints(silver_rows)


def vertices(silver_rows: DataFrame) -> DataFrame:
    return G.player_vertices(G.pass_endpoints(silver_rows))


def score_edges(silver_rows: DataFrame) -> DataFrame:
    """Named silver rows as scoring edges ``(src, dst, weight)``, one per row."""
    return G.named_rows(silver_rows).select(F.col("passer").alias("src"),
                                            F.col("recipient").alias("dst"),
                                            F.col("pass_count").alias("weight"), "match_id", "team")


def centrality(silver_rows: DataFrame, players: DataFrame | None = None) -> DataFrame:
    """Vertices with PageRank and betweenness (parallel edges counted) attached.

    ``players`` are the vertices to score, by default those of the silver rows.
    """
    verts = materialize(vertices(silver_rows) if players is None else players, "vertices")
    edges = materialize(score_edges(silver_rows).select("src", "dst", "weight"), "edges")
    pr = pagerank(verts, edges)
    bc = betweenness(verts, edges)
    return G.attach_scores(verts, pr, bc).select("id", "team", "pagerank_score", "betweenness_score")


def pass_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passers and recipients of named silver rows, one row per endpoint."""
    return endpoints(silver(spark, tables_dir))


def player_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One vertex per player name with its team."""
    return vertices(silver(spark, tables_dir))


def player_graph_build(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """The edge table: one weighted edge per passer, recipient and match.

    Publishes ``graph_edges``, ``graph_vertices`` (players keep the scores
    stored for them) and ``graph_edge_key_violations`` in one commit.
    """
    s, wh = silver(spark, tables_dir), tables_warehouse(spark, tables_dir, warehouse)
    players, scored = vertices(s), wh.read("graph_vertices")
    wh.stage("graph_vertices", players if scored is None else G.attach_scores(players, scored.drop("team")))
    wh.stage("graph_edges", G.pass_graph_edges(s))
    wh.stage("graph_edge_key_violations", G.repeated_edge_keys(s))
    return wh.commit_and_read("graph_edges")


def stored_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertices of the stored graph, derived from the stored gold facts."""
    return vertices(tables.stored_pass_facts(spark, tables_dir))


def stored_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges of the stored graph, one per stored gold fact."""
    return tables.stored_pass_facts(spark, tables_dir).select(
        F.col("passer").alias("src"), F.col("recipient").alias("dst"), "match_id",
        F.col("pass_count").cast("long").alias("weight"))


def resolve_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows whose players are both vertices of the stored graph."""
    return G.resolve_edges(silver(spark, tables_dir), stored_vertices(spark, tables_dir))


def merge_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored vertices plus the unseen incoming players."""
    return G.merge_players(stored_vertices(spark, tables_dir), player_vertices(spark, tables_dir))


def merge_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored edges upserted with the incoming edges (weights replaced)."""
    return G.merge_edges(stored_edges(spark, tables_dir), G.pass_graph_edges(silver(spark, tables_dir)))


def dropped_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows the graph leaves out, and why."""
    return G.dropped_edges(silver(spark, tables_dir))


def player_team_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names seen with more than one team."""
    s = silver(spark, tables_dir)
    return reports.player_team_conflicts(endpoints(s), vertices(s))


def player_match_involvement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per player, the matches they passed or received in."""
    return reports.player_match_involvement(endpoints(silver(spark, tables_dir)))


def pagerank_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted PageRank of every player over the whole pass graph."""
    s = silver(spark, tables_dir)
    return pagerank(vertices(s), score_edges(s))


def betweenness_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directed betweenness with parallel edges from different matches counted separately."""
    s = silver(spark, tables_dir)
    return betweenness(vertices(s), score_edges(s))


def betweenness_collapsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directed betweenness on the simple graph (parallel edges count once)."""
    s = silver(spark, tables_dir)
    return betweenness(vertices(s), score_edges(s), collapse_parallel=True)


def player_centrality_scores(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Every vertex with its PageRank and betweenness, published as ``graph_vertices``."""
    wh = tables_warehouse(spark, tables_dir, warehouse)
    wh.stage("graph_vertices", centrality(silver(spark, tables_dir)))
    return wh.commit_and_read("graph_vertices")


def top_players_leaderboard(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` players with the highest PageRank, numbered."""
    s = silver(spark, tables_dir)
    scored = G.attach_scores(vertices(s), pagerank(vertices(s), score_edges(s)))
    return ranking.top_players(scored, "pagerank_score", k)


def top_players_by_betweenness(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` players with the highest betweenness, numbered."""
    s = silver(spark, tables_dir)
    scored = G.attach_scores(vertices(s), betweenness(vertices(s), score_edges(s)))
    return ranking.top_players(scored, "betweenness_score", k)


def team_leaderboard(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Each team's ``k`` most central passers by PageRank."""
    s = silver(spark, tables_dir)
    scored = G.attach_scores(vertices(s), pagerank(vertices(s), score_edges(s)))
    return ranking.team_leaderboard(scored, k)


def players_of_team(spark: SparkSession, tables_dir: str, team: str | None = None) -> DataFrame:
    """Scored players of one team (by default the team of the top PageRank player)."""
    scored = materialize(centrality(silver(spark, tables_dir)), "centrality")
    if team is None:
        top = ranking.top_k(scored.where(F.col("team").isNotNull()), "pagerank_score", 1).first()
        team = top["team"] if top else None
    return scored.where(F.col("team") == F.lit(team))


def match_subgraph_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of each match's own pass network, all matches at once."""
    edges = score_edges(silver(spark, tables_dir))
    verts = (edges.select("match_id", F.col("src").alias("id"))
             .union(edges.select("match_id", F.col("dst").alias("id"))).distinct())
    return pagerank(verts, edges, group=["match_id"])


def team_subgraph_betweenness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Betweenness within each team's own pass network across its matches."""
    edges = score_edges(silver(spark, tables_dir)).where(F.col("team").isNotNull())
    verts = (edges.select("team", F.col("src").alias("id"))
             .union(edges.select("team", F.col("dst").alias("id"))).distinct())
    return betweenness(verts, edges, group=["team"])
