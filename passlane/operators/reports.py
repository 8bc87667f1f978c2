"""Dashboard and reconciliation reports over silver, gold and the catalogue.

All are grouped aggregates or key joins; distinct counts are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passlane.functions import all_not_null, match_id_from_path
from passlane.operators.passes import PASS_FIELDS, completed_passes


def pass_volume(fact: DataFrame, by: list[str]) -> DataFrame:
    """Total ``pass_count`` per group of ``by`` (nulls group together)."""
    return fact.groupBy(*by).agg(F.sum("pass_count").cast("long").alias("passes"))


def pass_volume_by_match(fact: DataFrame) -> DataFrame:
    return fact.groupBy("match_id").agg(F.sum("pass_count").cast("long").alias("passes"),
                                        F.count(F.lit(1)).alias("pairs"))


def pass_volume_by_team(fact: DataFrame) -> DataFrame:
    return fact.groupBy("team").agg(F.sum("pass_count").cast("long").alias("passes"),
                                    F.countDistinct("match_id").alias("matches"))


def pass_volume_by_player(fact: DataFrame) -> DataFrame:
    return fact.groupBy("passer").agg(F.sum("pass_count").cast("long").alias("passes"),
                                      F.countDistinct("match_id").alias("matches"),
                                      F.countDistinct("recipient").alias("partners"))


def pass_volume_by_pair(fact: DataFrame) -> DataFrame:
    return fact.groupBy("passer", "recipient").agg(
        F.sum("pass_count").cast("long").alias("passes"), F.count(F.lit(1)).alias("matches"))


def _catalogue_key(catalogue: DataFrame) -> DataFrame:
    """Catalogue rows keyed by the decimal text of their numeric match id."""
    return catalogue.withColumn("_match_key", F.col("match_id").cast("string"))


def pass_volume_by_competition(fact: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Passes per competition and season, linking facts to the catalogue by text match id.

    Facts without a catalogue row fall into the group where both are null.
    """
    cat = _catalogue_key(catalogue).select("_match_key", "competition", "season")
    joined = fact.join(cat, fact["match_id"] == cat["_match_key"], "left")
    return joined.groupBy("competition", "season").agg(
        F.sum("pass_count").cast("long").alias("passes"),
        F.countDistinct(fact["match_id"]).alias("matches"))


def head_to_head_pass_volume(fact: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Per home/away pairing: matches, passes recorded in them and the home side's share.

    Facts are first summed per match (total and per team), so the join to
    the catalogue carries one or a few rows per match.
    """
    cat = (_catalogue_key(catalogue).where(all_not_null("home_team", "away_team"))
           .select("_match_key", "home_team", "away_team"))
    per_team = fact.groupBy("match_id", "team").agg(F.sum("pass_count").alias("_p"))
    joined = cat.join(per_team, cat["_match_key"] == per_team["match_id"], "left")
    per_match = joined.groupBy("_match_key", "home_team", "away_team").agg(
        F.coalesce(F.sum("_p"), F.lit(0)).alias("_passes"),
        F.coalesce(F.sum(F.when(F.col("team") == F.col("home_team"), F.col("_p"))), F.lit(0))
        .alias("_home"))
    return per_match.groupBy("home_team", "away_team").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum("_passes").cast("long").alias("passes"),
        F.sum("_home").cast("long").alias("home_passes"))


def player_match_involvement(endpoints: DataFrame) -> DataFrame:
    """Per player: matches with a completed pass made or received, and the first and last."""
    is_passer = F.col("role") == F.lit("passer")
    is_recipient = F.col("role") == F.lit("recipient")
    return endpoints.groupBy("id").agg(
        F.countDistinct("match_id").alias("matches"),
        F.countDistinct(F.when(is_passer, F.col("match_id"))).alias("as_passer"),
        F.countDistinct(F.when(is_recipient, F.col("match_id"))).alias("as_recipient"),
        F.min("match_id").alias("first_match"),
        F.max("match_id").alias("last_match"))


def player_pass_profile(silver: DataFrame) -> DataFrame:
    """Per player: passes made and received and distinct partners each way.

    Both sides come from one ``inline`` of each named silver row, so a
    single aggregation answers all four figures.
    """
    named = silver.where(all_not_null("passer", "recipient"))
    sides = named.select(F.inline(F.array(
        F.struct(F.col("passer").alias("id"), F.col("pass_count").alias("made"),
                 F.lit(None).cast("long").alias("received"),
                 F.col("recipient").alias("target"), F.lit(None).cast("string").alias("source")),
        F.struct(F.col("recipient").alias("id"), F.lit(None).cast("long").alias("made"),
                 F.col("pass_count").alias("received"),
                 F.lit(None).cast("string").alias("target"), F.col("passer").alias("source")))))
    return sides.groupBy("id").agg(
        F.coalesce(F.sum("made"), F.lit(0)).cast("long").alias("made"),
        F.coalesce(F.sum("received"), F.lit(0)).cast("long").alias("received"),
        F.countDistinct("target").alias("targets"),
        F.countDistinct("source").alias("sources"))


def match_network_summary(silver: DataFrame) -> DataFrame:
    """Per match: passes, players involved, distinct passing links and teams."""
    rows = silver.where(F.col("match_id").isNotNull())
    link = F.when(all_not_null("passer", "recipient"),
                  F.struct(F.col("passer"), F.col("recipient")))
    names = rows.select("match_id", F.explode(F.array("passer", "recipient")).alias("name"))
    players = names.where(F.col("name").isNotNull()).groupBy("match_id").agg(
        F.countDistinct("name").alias("players"))
    stats = rows.groupBy("match_id").agg(
        F.sum("pass_count").cast("long").alias("passes"),
        F.countDistinct(link).alias("links"),
        F.countDistinct("team").alias("teams"))
    return (stats.join(players, "match_id", "left")
            .select("match_id", "passes", F.coalesce("players", F.lit(0)).alias("players"),
                    "links", "teams"))


def stale_gold_rows(gold: DataFrame, silver: DataFrame) -> DataFrame:
    """Gold rows no silver row supports, with ``match_gone`` or ``pair_gone``."""
    keys = silver.select("match_id", "passer", "recipient").where(
        all_not_null("match_id", "passer", "recipient")).distinct()
    matches = silver.select("match_id").where(F.col("match_id").isNotNull()).distinct()
    stale = gold.join(keys, ["match_id", "passer", "recipient"], "left_anti")
    flagged = stale.join(matches.withColumn("_has_match", F.lit(True)), "match_id", "left")
    return flagged.select(*gold.columns, F.when(F.col("_has_match"), F.lit("pair_gone"))
                          .otherwise(F.lit("match_gone")).alias("reason"))


def player_team_conflicts(endpoints: DataFrame, vertices: DataFrame) -> DataFrame:
    """Names seen with two or more distinct teams, with the team the graph kept."""
    teamed = endpoints.where(F.col("team").isNotNull())
    per_team = teamed.groupBy("id", "team").agg(F.lit(1).alias("_one"))
    conflicted = (per_team.groupBy("id").agg(F.array_sort(F.collect_list("team")).alias("teams"))
                  .where(F.size("teams") > 1))
    matches = (teamed.join(conflicted.select("id"), "id", "left_semi")
               .groupBy("id").agg(F.countDistinct("match_id").alias("matches")))
    return (conflicted.join(matches, "id")
            .join(vertices.select("id", F.col("team").alias("team_kept")), "id", "left")
            .select("id", "teams", "matches", "team_kept"))


def match_event_coverage(matches: DataFrame, events: DataFrame,
                         path_col: str = "file_path", copy_col: str = "delivery_id") -> DataFrame:
    """Per listed match: whether its events file landed, in how many deliveries,
    and the event and completed-pass counts of the newest copy."""
    per_copy = events.groupBy(path_col, copy_col).agg(
        F.count(F.lit(1)).alias("_events"),
        F.count_if((F.col("type.name") == F.lit("Pass")) & F.col("pass.outcome").isNull())
        .alias("_passes"))
    per_copy = per_copy.withColumn("match_key", match_id_from_path(path_col))
    per_match = per_copy.groupBy("match_key").agg(
        F.countDistinct(copy_col).alias("deliveries"),
        F.max(copy_col).alias("_max"))
    # Several paths can give one match id; the newest delivery's rows count in full.
    latest_rows = (per_copy.join(per_match.select("match_key", F.col("_max").alias(copy_col)),
                                 ["match_key", copy_col])
                   .groupBy("match_key").agg(F.sum("_events").alias("events"),
                                             F.sum("_passes").alias("completed_passes")))
    ids = matches.where(F.col("match_id").isNotNull() & (F.col("match_id") != 0)) \
        .select("match_id").distinct() \
        .withColumn("match_key", F.col("match_id").cast("string"))
    return (ids.join(per_match.select("match_key", "deliveries"), "match_key", "left")
            .join(latest_rows, "match_key", "left")
            .select("match_id",
                    F.col("deliveries").isNotNull().alias("has_events"),
                    F.coalesce("deliveries", F.lit(0)).cast("long").alias("deliveries"),
                    F.coalesce("events", F.lit(0)).cast("long").alias("events"),
                    F.coalesce("completed_passes", F.lit(0)).cast("long").alias("completed_passes")))


def redelivery_count_changes(events: DataFrame, path_col: str = "file_path",
                             copy_col: str = "delivery_id") -> DataFrame:
    """Pass-count groups that changed between each file's two newest copies."""
    copies = events.select(path_col, copy_col).distinct()
    ranked = copies.groupBy(path_col).agg(
        F.max(copy_col).alias("new_delivery_id"),
        F.count(F.lit(1)).alias("_copies"))
    second = (copies.join(ranked.select(path_col, "new_delivery_id"), path_col)
              .where(F.col(copy_col) < F.col("new_delivery_id"))
              .groupBy(path_col).agg(F.max(copy_col).alias("old_delivery_id")))
    pairs = ranked.where(F.col("_copies") >= 2).select(path_col, "new_delivery_id") \
        .join(second, path_col)
    names = [F.col(p).alias(n) for n, p in PASS_FIELDS.items()]
    counts = (completed_passes(events).groupBy(path_col, copy_col, *names)
              .agg(F.count(F.lit(1)).alias("n")))
    key = [path_col, "passer", "recipient", "team"]
    new = (counts.join(pairs.withColumnRenamed("new_delivery_id", copy_col), [path_col, copy_col])
           .select(*[F.col(c).alias(f"n_{c}") for c in key], F.col("n").alias("new_count")))
    old = (counts.join(pairs.withColumnRenamed("old_delivery_id", copy_col), [path_col, copy_col])
           .select(*[F.col(c).alias(f"o_{c}") for c in key], F.col("n").alias("old_count")))
    cond = [F.col(f"n_{c}").eqNullSafe(F.col(f"o_{c}")) for c in key]
    # Matched sides are null-safe equal, so coalescing picks the key of either.
    both = new.join(old, cond, "full_outer").select(
        *[F.coalesce(F.col(f"n_{c}"), F.col(f"o_{c}")).alias(c) for c in key],
        "old_count", "new_count")
    changed = both.where(~F.col("old_count").eqNullSafe(F.col("new_count")))
    return (changed.join(pairs, path_col)
            .select(match_id_from_path(path_col).alias("match_id"), "passer", "recipient", "team",
                    "old_count", "new_count", "old_delivery_id", "new_delivery_id"))
