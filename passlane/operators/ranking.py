"""Top-k lists and leaderboards.

Ordering is score descending, then id ascending in binary string order, so
ties resolve the same way every run. Scores are rounded (half to even) only
after ordering, so rounding never reorders rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from passlane.functions import round_half_even

# Salt buckets for per-group top-k: a group holding a third of all rows is
# first cut to k rows per bucket in parallel, then finished per group.
TOP_K_SALT = 64


def top_k(df: DataFrame, score: str, k: int = 5, id_col: str = "id") -> DataFrame:
    """The ``k`` highest-scored rows (null scores dropped), planned as a top-k, not a full sort."""
    order = [F.col(score).desc(), F.col(id_col).asc()]
    return df.where(F.col(score).isNotNull()).orderBy(*order).limit(k)


def leaderboard(top: DataFrame, score: str, id_col: str = "id", team_col: str = "team",
                digits: int = 3) -> DataFrame:
    """Number at most a handful of top rows from 1 and round their scores."""
    order = [F.col(score).desc(), F.col(id_col).asc()]
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      F.col(id_col).alias("player"), F.col(team_col).alias("team"),
                      round_half_even(score, digits).alias("score"))


def top_players(vertices: DataFrame, by: str = "pagerank_score", k: int = 5) -> DataFrame:
    """Numbered leaderboard ``(rank, player, team, score)`` of the ``k`` best vertices."""
    return leaderboard(top_k(vertices, by, k), by)


def top_k_per_group(df: DataFrame, group: str, score: str, k: int,
                    id_col: str = "id") -> DataFrame:
    """The ``k`` best rows of every group with their rank, skew-safe.

    A first pass ranks within ``(group, salt)`` buckets and keeps ``k`` rows
    per bucket, so a hot group is cut down in parallel; the second pass
    ranks the at most ``k * TOP_K_SALT`` survivors per group.
    """
    order = [F.col(score).desc(), F.col(id_col).asc()]
    salt = F.pmod(F.xxhash64(F.col(id_col)), F.lit(TOP_K_SALT))
    pre = (df.withColumn("_salt", salt)
           .withColumn("_r", F.row_number().over(Window.partitionBy(group, "_salt").orderBy(*order)))
           .where(F.col("_r") <= k).drop("_salt", "_r"))
    return (pre.withColumn("rank", F.row_number().over(Window.partitionBy(group).orderBy(*order))
                           .cast("int"))
            .where(F.col("rank") <= k))


def team_leaderboard(vertices: DataFrame, k: int = 3, by: str = "pagerank_score") -> DataFrame:
    """Each team's ``k`` most central players: ``(team, rank, player, score)``."""
    scored = vertices.where(F.col("team").isNotNull() & F.col(by).isNotNull())
    return top_k_per_group(scored, "team", by, k).select(
        "team", "rank", F.col("id").alias("player"), round_half_even(by, 3).alias("score"))
