"""Players who pass alike: an exact nearest-neighbour join on the cosine of pass profiles.

Players are grouped around pivots, and every player is first compared with
the group of the nearest pivot. The similarity of the k-th best found there
rules out all groups whose members are too far away: angles obey the triangle
inequality, so a member of a group lies at least as far as its pivot less the
group's radius. Only the groups that remain are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passlane.functions import completed_pass
from passlane.operators.passes import current_events
from passlane.operators.pitch import ZONES, zone
from passlane.session import materialize

# Players of a group, and players compared with a group at once.
GROUP = 500
FOUND = "player_id long, similar_id long, similarity double"


def pass_profiles(events: DataFrame) -> DataFrame:
    """``player_id, profile``: completed passes that start, then that end in each of the 96 zones."""
    ends = (current_events(events.select("file_path", "delivery_id", "type", "player", "pass", "location"))
            .where(completed_pass()).select(F.col("player.id").alias("player_id"), zone("location").alias("start"),
                                            (zone("pass.end_location") + ZONES).alias("end")).dropna()
            .select("player_id", F.explode(F.array("start", "end")).alias("zone")))
    counts = ends.groupBy("player_id", "zone").agg(F.count(F.lit(1)).alias("n"))
    numbers = F.map_from_entries(F.collect_list(F.struct("zone", "n")))
    return counts.groupBy("player_id").agg(numbers.alias("n")).select("player_id", F.transform(
        F.sequence(F.lit(0), F.lit(2 * ZONES - 1)),
        lambda z: F.coalesce(F.try_element_at("n", z), F.lit(0)).cast("double")).alias("profile"))


def unit_rows(profiles: pd.Series) -> np.ndarray:
    """Profiles as rows of length 1."""
    rows = np.array(profiles.tolist()).reshape(-1, 2 * ZONES)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def angles(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(rows @ pivots.T, -1, 1))


def best_matches(players: pd.DataFrame, others: pd.DataFrame, k: int) -> pd.DataFrame:
    """Each player's ``k`` most similar of the others, ties by the smaller id."""
    others = others.sort_values("player_id")
    ids = others["player_id"].to_numpy()
    similarity = np.round(unit_rows(players["profile"]) @ unit_rows(others["profile"]).T, 6)
    similarity[players["player_id"].to_numpy()[:, None] == ids] = 0
    best = np.argsort(-similarity, axis=1, kind="stable")[:, :k]
    found = pd.DataFrame({"player_id": np.repeat(players["player_id"].to_numpy(), best.shape[1]),
                          "similar_id": ids[best].ravel(), "similarity": np.take_along_axis(similarity, best, 1).ravel()})
    return found[found["similarity"] > 0]


def similar_players(profiles: DataFrame, k: int = 5, group: int = GROUP) -> DataFrame:
    """For every player the ``k`` others with the highest cosine of profiles, rounded to 6 decimals, above 0.

    ``profiles`` holds ``player_id`` (unique) and ``profile``, 192 numbers of
    which one at least is above 0. Returns ``player_id, rank, similar_id,
    similarity``; equal similarities rank by the smaller id.
    """
    profiles = materialize(profiles, "profiles")
    # One pivot for ``group`` players leaves the executors, and one radius for each.
    n_pivots = max(1, profiles.count() // group)
    drawn = profiles.orderBy(F.xxhash64("player_id"), "player_id").limit(n_pivots).toPandas()
    if drawn.empty:
        return profiles.sparkSession.createDataFrame([], "player_id long, rank int, similar_id long, similarity double")
    pivots = unit_rows(drawn["profile"])

    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for players in batches:
            away = angles(unit_rows(players["profile"]), pivots)
            yield players.assign(pivot=away.argmin(1), away=away.min(1))

    placed = profiles.mapInPandas(nearest, "player_id long, profile array<double>, pivot int, away double")
    placed = materialize(placed, "placed")
    # A crowded pivot's players are dealt over several groups of about the same size.
    sizes = placed.groupBy("pivot").agg(F.ceil(F.count(F.lit(1)) / group).cast("int").alias("parts"),
                                        F.max("away").alias("radius"))
    placed = materialize(placed.join(sizes, "pivot").withColumn(
        "part", F.pmod(F.xxhash64("player_id"), F.col("parts")).cast("int")), "groups")
    groups = placed.groupBy("pivot", "part").agg(F.max("away").alias("radius")).toPandas()

    own = materialize(placed.groupBy("pivot", "part").applyInPandas(lambda g: best_matches(g, g, k), FOUND), "own-group")
    # Below k matches, any similarity above 0 can still enter.
    reach = own.groupBy("player_id").agg(F.when(F.count(F.lit(1)) >= k, F.min("similarity")).alias("least"))

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, radius = groups["pivot"].to_numpy(), groups["radius"].to_numpy()
        for players in (batch[i:i + GROUP] for batch in batches for i in range(0, len(batch), GROUP)):
            nearest_member = np.maximum(angles(unit_rows(players["profile"]), pivots)[:, at] - radius, 0)
            possible = np.cos(nearest_member) + 2e-6 >= players["least"].fillna(0).to_numpy()[:, None]
            possible &= ((players["pivot"].to_numpy()[:, None] != at)
                         | (players["part"].to_numpy()[:, None] != groups["part"].to_numpy()))
            row, group_row = np.nonzero(possible)
            yield pd.DataFrame({"player_id": players["player_id"].to_numpy()[row], "pivot": at[group_row],
                                "part": groups["part"].to_numpy()[group_row]})

    visits = (placed.join(reach, "player_id", "left").select("player_id", "profile", "pivot", "part", "least")
              .mapInPandas(visit, "player_id long, pivot int, part int"))
    # A player visits many groups; the copies of the profile are made by the join, not held in Python.
    visits = visits.join(profiles, "player_id").select("player_id", "profile", "pivot", "part")
    # Visitors of one group are dealt too; each deal has its own copy of the group.
    deals = max(1, n_pivots // 8)
    visits = visits.withColumn("deal", F.pmod(F.xxhash64("player_id"), F.lit(deals)).cast("int"))
    hosts = placed.select("player_id", "profile", "pivot", "part", F.explode(F.sequence(F.lit(0), F.lit(deals - 1))).alias("deal"))
    key = ["pivot", "part", "deal"]
    others = visits.groupBy(*key).cogroup(hosts.groupBy(*key)).applyInPandas(
        lambda guests, members: best_matches(guests, members, k) if len(guests) else no_matches(), FOUND)
    matches = F.array_sort(F.collect_list(F.struct((-F.col("similarity")).alias("order"), "similar_id", "similarity")))
    return (own.union(others).groupBy("player_id").agg(F.slice(matches, 1, k).alias("best"))
            .select("player_id", F.posexplode("best").alias("at", "m"))
            .select("player_id", (F.col("at") + 1).alias("rank"), "m.similar_id", "m.similarity"))


def no_matches() -> pd.DataFrame:
    """No matches."""
    return pd.DataFrame({"player_id": pd.Series(dtype="int64"), "similar_id": pd.Series(dtype="int64"),
                         "similarity": pd.Series(dtype="float64")})
