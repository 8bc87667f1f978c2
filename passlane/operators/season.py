"""Season tables from match results, with each team's passing beside them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from passlane.functions import completed_pass, match_id_from_path
from passlane.operators.matches import valid_matches
from passlane.operators.passes import current_events, latest_copies

RESULT = ["competition_id", "season_id", "home_id", "away_id", "home_score", "away_score"]


def match_results(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Results by the newest records of each match, and the matches left out.

    A match counts if those records agree on competition, season, teams and
    scores, none is missing, and the teams differ.
    """
    listed = valid_matches(records)
    newest = listed.join(latest_copies(listed, "match_id"), ["match_id", "delivery_id"], "left_semi").select(
        "match_id", "competition_id", "season_id", F.col("home_team.home_team_id").alias("home_id"),
        F.col("away_team.away_team_id").alias("away_id"), "home_score", "away_score",
        F.col("home_team.home_team_name").alias("home"), F.col("away_team.away_team_name").alias("away"))
    result = F.struct(*RESULT)
    matches = newest.groupBy("match_id").agg(F.min(result).alias("result"), F.max(result).alias("other"),
                                             F.min("home").alias("home"), F.min("away").alias("away"))
    whole = F.lit(True)
    for name in RESULT:
        whole = whole & F.col(f"result.{name}").isNotNull() & F.col(f"result.{name}").eqNullSafe(F.col(f"other.{name}"))
    matches = matches.withColumn("counts", whole & (~F.col("result.home_id").eqNullSafe(F.col("result.away_id"))))
    return (matches.where("counts").select("match_id", "result.*", "home", "away"),
            matches.where("not counts").select("match_id"))


def season_table(results: DataFrame, events: DataFrame) -> DataFrame:
    """Each competition season's table: results, points, place, and passes completed for and against."""
    passes = (current_events(events.select("file_path", "delivery_id", "type", "pass", "team")).where(completed_pass())
              .groupBy(match_id_from_path("file_path").alias("_id"), F.col("team.id").alias("team_id"))
              .agg(F.count(F.lit(1)).alias("n")))

    def side(own: str, other: str) -> list:
        return [F.col(f"{own}_id").alias("team_id"), F.col(own).alias("team"), F.col(f"{own}_score").alias("scored"),
                F.col(f"{other}_id").alias("other_id"), F.col(f"{other}_score").alias("conceded")]

    sides = results.select(F.col("match_id").cast("string").alias("_id"), "competition_id", "season_id", F.inline(F.array(
        F.struct(*side("home", "away")), F.struct(*side("away", "home")))))
    played = (sides.join(passes.withColumnRenamed("n", "made"), ["_id", "team_id"], "left")
              .join(passes.select("_id", F.col("team_id").alias("other_id"), F.col("n").alias("faced")),
                    ["_id", "other_id"], "left"))
    won, drawn = F.col("scored") > F.col("conceded"), F.col("scored") == F.col("conceded")
    teams = played.groupBy("competition_id", "season_id", "team_id").agg(
        F.min("team").alias("team"), F.count(F.lit(1)).alias("played"), F.count_if(won).alias("won"),
        F.count_if(drawn).alias("drawn"), F.count_if(~won & ~drawn).alias("lost"), F.sum("scored").alias("goals_for"),
        F.sum("conceded").alias("goals_against"), F.coalesce(F.sum("made"), F.lit(0)).alias("passes"),
        F.coalesce(F.sum("faced"), F.lit(0)).alias("passes_against")).withColumn(
        "points", 3 * F.col("won") + F.col("drawn"))
    place = Window.partitionBy("competition_id", "season_id").orderBy(
        F.desc("points"), F.desc(F.col("goals_for") - F.col("goals_against")), F.desc("goals_for"), "team_id")
    return teams.select("competition_id", "season_id", F.row_number().over(place).alias("position"), "team_id", "team",
                        "played", "won", "drawn", "lost", "goals_for", "goals_against", "points", "passes",
                        "passes_against")
