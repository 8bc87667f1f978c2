"""Players by provider id: names over all deliveries, and time on the pitch."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from passlane.functions import completed_pass, match_id_from_path
from passlane.operators.passes import current_events, latest_copies


def composed(names: pd.Series) -> pd.Series:
    """Names in composed Unicode form, so that re-encoded accents are equal."""
    return names.map(lambda name: unicodedata.normalize("NFC", name), na_action="ignore")


def player_registry(events: DataFrame, lineups: DataFrame) -> DataFrame:
    """One row per player id: its most frequent name, all spellings, sightings and namesakes.

    Names are counted in events and lineups of all deliveries. They are
    compared in composed form without outer spaces; spellings stay as sighted.
    """
    seen = events.select(F.inline(F.array(
        F.struct(F.col("player.id").alias("player_id"), F.col("player.name").alias("spelling")),
        F.struct(F.col("pass.recipient.id").alias("player_id"), F.col("pass.recipient.name").alias("spelling"))))).union(
        lineups.select("player_id", "player_name"))
    # Counted before Python composes the names: one row per player and spelling.
    spelled = seen.dropna().groupBy("player_id", "spelling").agg(F.count(F.lit(1)).alias("n"))
    compose = F.pandas_udf(composed, "string")
    named = (spelled.withColumn("name", F.trim(compose("spelling"))).groupBy("player_id", "name")
             .agg(F.sum("n").alias("n"), F.collect_set("spelling").alias("spellings")))
    players = named.groupBy("player_id").agg(
        F.min(F.struct((-F.col("n")).alias("order"), "name")).alias("first"),
        F.array_sort(F.flatten(F.collect_list("spellings"))).alias("spellings"), F.sum("n").alias("sightings")).select(
        "player_id", F.col("first.name").alias("name"), "spellings", "sightings")
    shared = players.groupBy("name").agg((F.count(F.lit(1)) - 1).alias("namesakes"))
    return players.join(shared, "name").select("player_id", "name", "spellings", "sightings", "namesakes")


def minutes_played(events: DataFrame, lineups: DataFrame) -> DataFrame:
    """``match_id, player_id, minutes``: whole minutes of a match covered by at least one spell of the player.

    A match lasts up to its last event's minute. Overlapping spells count
    once; an open spell lasts to the end; one without a start covers nothing.
    """
    lasts = current_events(events.select("file_path", "delivery_id", "minute")).groupBy(
        match_id_from_path("file_path").alias("match_id")).agg((F.max("minute") + 1).alias("length"))
    listed = lineups.select(match_id_from_path("file_path").alias("match_id"), "delivery_id", "player_id", "positions")
    spells = (listed.join(latest_copies(listed, "match_id"), ["match_id", "delivery_id"], "left_semi")
              .select("match_id", "player_id", F.inline("positions")).where("from_minute is not null")
              .join(lasts, "match_id")
              .select("match_id", "player_id", F.greatest("from_minute", F.lit(0)).alias("start"),
                      F.least(F.coalesce("to_minute", "length"), "length").alias("end")))
    earlier = (Window.partitionBy("match_id", "player_id").orderBy("start", "end")
               .rowsBetween(Window.unboundedPreceding, -1))
    covered = F.greatest(F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(earlier), F.lit(0))), F.lit(0))
    return (spells.withColumn("new", covered).groupBy("match_id", "player_id").agg(F.sum("new").alias("minutes"))
            .where("minutes > 0"))


def passing_per_90(events: DataFrame, lineups: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Completed passes made and received per 90 minutes played, per player and competition season."""
    links = current_events(events.select("file_path", "delivery_id", "type", "player", "pass")).where(completed_pass())
    ends = links.select(match_id_from_path("file_path").alias("match_id"), F.inline(F.array(
        F.struct(F.col("player.id").alias("player_id"), F.lit(1).alias("made"), F.lit(0).alias("received")),
        F.struct(F.col("pass.recipient.id").alias("player_id"), F.lit(0).alias("made"), F.lit(1).alias("received")))))
    counts = ends.groupBy("match_id", "player_id").agg(F.sum("made").alias("made"), F.sum("received").alias("received"))
    seasons = catalogue.select(F.col("match_id").cast("string").alias("match_id"), "competition", "season")
    return (minutes_played(events, lineups).join(counts, ["match_id", "player_id"], "left")
            .join(seasons, "match_id", "left").groupBy("player_id", "competition", "season")
            .agg(F.count(F.lit(1)).alias("matches"), F.sum("minutes").cast("long").alias("minutes"),
                 F.coalesce(F.sum("made"), F.lit(0)).alias("made"), F.coalesce(F.sum("received"), F.lit(0)).alias("received"))
            .select("*", (90 * F.col("made") / F.col("minutes")).alias("made_per_90"),
                    (90 * F.col("received") / F.col("minutes")).alias("received_per_90")))
