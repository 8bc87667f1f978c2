"""Analyses of players and teams: threat, difficulty, playing time, identity and season tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from passlane.operators import pitch, players, season, similarity
from passlane.plans.catalogue import catalogue
from passlane.session import default_warehouse
from passlane.sinks.snapshots import Warehouse
from passlane.sources import tables


def pass_threat_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much nearer each passer's completed passes brought the team to a shot."""
    return pitch.pass_threat(tables.raw_events(spark, tables_dir))


def pass_completion_over_expected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed passes of each passer beside what the difficulty of the passes suggests."""
    return pitch.completion_over_expected(tables.raw_events(spark, tables_dir))


def similar_passers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every player the five others who pass most alike across the pitch."""
    return similarity.similar_players(similarity.pass_profiles(tables.raw_events(spark, tables_dir)))


def player_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per provider player id, with every spelling and the number of namesakes."""
    return players.player_registry(tables.raw_events(spark, tables_dir), tables.raw_lineups(spark, tables_dir))


def passing_per_90(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed passes made and received per 90 minutes on the pitch, by competition season."""
    return players.passing_per_90(tables.raw_events(spark, tables_dir), tables.raw_lineups(spark, tables_dir),
                                  catalogue(spark, tables_dir))


def season_table(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Each competition season's table of results with every team's passing.

    Matches without one clear result are published as ``season_table_left_out``.
    """
    results, left_out = season.match_results(tables.raw_matches(spark, tables_dir))
    Warehouse(spark, warehouse or default_warehouse(spark, tables_dir)).publish("season_table_left_out", left_out)
    return season.season_table(results, tables.raw_events(spark, tables_dir))
