"""The player pass graph: vertices, edges, merges and subgraphs.

Players are identified by exact name, so namesakes merge, across teams too.
Edges keep the match: the graph is a directed multigraph with one edge per
``(passer, recipient, match)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passlane.functions import all_not_null, any_null
from passlane.schemas import EDGE_KEY

NULL_NAME = "null_name"
REPEATED_KEY = "repeated_key"


def named_rows(silver: DataFrame) -> DataFrame:
    """Silver rows with both a passer and a recipient name; the graph's input."""
    return silver.where(all_not_null("passer", "recipient"))


def pass_endpoints(silver: DataFrame) -> DataFrame:
    """Passers together with recipients, one output row per endpoint.

    A player who only receives still appears. Each named silver row gives a
    ``passer`` and a ``recipient`` row carrying the row's team and match;
    repeats stay. ``inline`` emits both rows in place, without a shuffle.
    """
    def side(name: str, role: str):
        return F.struct(F.col(name).alias("id"), F.col("team").alias("team"),
                        F.lit(role).alias("role"), F.col("match_id").alias("match_id"))

    return named_rows(silver).select(F.inline(F.array(side("passer", "passer"),
                                                      side("recipient", "recipient"))))


def player_vertices(endpoints: DataFrame) -> DataFrame:
    """One vertex per player name with a single team.

    The team comes from the name's least endpoint row by role (passer
    first), then match id as text, then team with nulls last: a player who
    ever passes takes the team of their earliest passing match.
    """
    order = F.struct(F.col("role"), F.col("match_id"), F.col("team").isNull().alias("_null"),
                     F.col("team"))
    return endpoints.groupBy("id").agg(F.min(order).alias("_k")).select("id", F.col("_k.team").alias("team"))


def edge_groups(silver: DataFrame) -> DataFrame:
    """Named silver rows grouped by edge key, with their row count and weight."""
    return (named_rows(silver)
            .groupBy(F.col("passer").alias("src"), F.col("recipient").alias("dst"), "match_id")
            .agg(F.count(F.lit(1)).alias("rows"), F.max("pass_count").alias("weight")))


def pass_graph_edges(silver: DataFrame) -> DataFrame:
    """Edge table: one row per ``(src, dst, match_id)`` with ``weight = pass_count``.

    A key carried by several silver rows (teams differing) gets no edge;
    see ``repeated_edge_keys``. Self-passes give loops.
    """
    return edge_groups(silver).where(F.col("rows") == 1).select(*EDGE_KEY, F.col("weight").cast("long"))


def repeated_edge_keys(silver: DataFrame) -> DataFrame:
    """Edge keys carried by more than one silver row, reported instead of loaded."""
    return edge_groups(silver).where(F.col("rows") > 1).select(*EDGE_KEY, "rows")


def dropped_edges(silver: DataFrame) -> DataFrame:
    """Silver rows that give no edge, with the reason.

    ``null_name`` when passer or recipient is null, else ``repeated_key``
    when another row shares ``(match_id, passer, recipient)``.
    """
    nulls = silver.where(any_null("passer", "recipient")).withColumn("reason", F.lit(NULL_NAME))
    repeats = repeated_edge_keys(silver).select(F.col("src").alias("passer"),
                                                F.col("dst").alias("recipient"), "match_id")
    shared = (named_rows(silver).join(repeats, ["match_id", "passer", "recipient"], "left_semi")
              .withColumn("reason", F.lit(REPEATED_KEY)))
    return nulls.unionByName(shared)


def resolve_edges(silver: DataFrame, vertices: DataFrame) -> DataFrame:
    """Silver rows whose passer and recipient are both known vertices."""
    ids = vertices.select("id")
    return (silver.join(ids.withColumnRenamed("id", "passer"), "passer", "left_semi")
            .join(ids.withColumnRenamed("id", "recipient"), "recipient", "left_semi")
            .select(*silver.columns))


def merge_players(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Insert unseen players; a known player's team is never changed."""
    cols = existing.columns
    return existing.unionByName(incoming.join(existing.select("id").hint("merge"), "id", "left_anti").select(*cols))


def merge_edges(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert edges on ``(src, dst, match_id)``; incoming weights replace stored ones."""
    cols = existing.columns
    return (existing.join(incoming.select(*EDGE_KEY).hint("merge"), EDGE_KEY, "left_anti")
            .unionByName(incoming.select(*cols)))


def attach_scores(vertices: DataFrame, *scores: DataFrame) -> DataFrame:
    """Write score columns onto vertices, replacing any stored values of the same name."""
    out = vertices
    for s in scores:
        new_cols = [c for c in s.columns if c != "id"]
        out = out.drop(*new_cols).join(s.hint("merge"), "id", "left")
    return out


def subgraph(vertices: DataFrame, edges: DataFrame, match_ids=None, team: str | None = None):
    """One match's or team's network: filtered edges and the vertices they touch.

    Returns ``(vertices, edges)``. ``team`` keeps vertices of that team and
    edges between them; ``match_ids`` keeps edges of those matches.
    """
    v, e = vertices, edges
    if team is not None:
        v = v.where(F.col("team") == F.lit(team))
        ids = v.select("id")
        e = (e.join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
             .join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi"))
    if match_ids is not None:
        e = e.where(F.col("match_id").isin(list(match_ids)))
        touched = e.select(F.col("src").alias("id")).union(e.select(F.col("dst").alias("id")))
        v = v.join(touched, "id", "left_semi")
    return v, e
