"""Silver jobs: completed-pass counts and the checks made on them.

Each job is a function of ``(spark, tables_dir)`` reading the landed tables
under ``tables_dir`` and returning a DataFrame; nothing is collected. Jobs
that publish also take the warehouse's folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from passlane.operators import keys, passes, reports
from passlane.schemas import GOLD_KEY
from passlane.session import materialize
from passlane.sinks import files as file_sinks
from passlane.sinks.snapshots import Warehouse, fresh_folder, tables_warehouse
from passlane.sources import files as file_sources
from passlane.sources import tables


def silver_from_events(events: DataFrame, copy_col: str | None = "delivery_id") -> DataFrame:
    """Silver pass counts over each landed file's newest copy (``copy_col`` None: files have one copy)."""
    return passes.pass_counts(events, copy_col=copy_col)


def silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver_from_events(tables.raw_events(spark, tables_dir))


def shared_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver written once to the checkpoint folder, for jobs that read it several times.

    Without it every branch of a plan would re-derive silver from the raw
    events (Spark does not reuse work across separate reads of a source).
    """
    return materialize(silver(spark, tables_dir), "silver")


def stage_silver(wh: Warehouse, events: DataFrame, copy_col: str | None = "delivery_id") -> DataFrame:
    """Stage a new silver version and return it as written."""
    return wh.spark.read.parquet(wh.stage("silver", silver_from_events(events, copy_col)))


def export_silver(wh: Warehouse, silver_rows: DataFrame) -> None:
    """Write the run's CSV copy of silver, for loaders that only read text."""
    file_sinks.write_passes_csv(silver_rows, f"{wh.root}/exports/silver_csv/run-{wh.run_id}")


def silver_pass_counts(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Completed passes per match, passer, recipient and team over the current event files.

    Publishes ``silver`` with a CSV copy, and in ``silver_report`` how many
    event files were read and how many of them hold no row with a type, so
    nothing that could be counted.
    """
    wh, events = tables_warehouse(spark, tables_dir, warehouse), tables.raw_events(spark, tables_dir)
    export_silver(wh, stage_silver(wh, events))
    wh.stage("silver_report", passes.file_report(events))
    return wh.commit_and_read("silver")


def completed_pass_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One flat row per completed pass event of the current event files."""
    return passes.completed_pass_events(tables.raw_events(spark, tables_dir))


def match_id_from_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text match id of every landed events file."""
    return passes.file_match_ids(tables.raw_events(spark, tables_dir))


def silver_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver key groups that would break the gold primary key."""
    return keys.key_violations(silver(spark, tables_dir), GOLD_KEY).select(
        "match_id", "passer", "recipient", "rows", "reason")


def null_key_quarantine(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Silver rows a gold load cannot accept, with the reason, published as ``gold_quarantine``."""
    _, quarantined = keys.split_valid(shared_silver(spark, tables_dir), GOLD_KEY)
    wh = tables_warehouse(spark, tables_dir, warehouse)
    wh.stage("gold_quarantine", quarantined)
    return wh.commit_and_read("gold_quarantine")


def silver_csv_round_trip(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Silver exported as CSV with a header and read back by column name.

    The export goes to ``folder`` (by default a fresh folder in the
    session's warehouse for these tables) and the returned DataFrame reads
    it back, so every value travels through text.
    """
    target = folder or fresh_folder(spark, tables_dir, "silver_csv")
    file_sinks.write_passes_csv(silver(spark, tables_dir), target)
    return file_sources.scan_passes_csv(spark, target)


def redelivery_count_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How a corrected redelivery changed each file's completed-pass counts."""
    return reports.redelivery_count_changes(tables.raw_events(spark, tables_dir))


def match_network_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players, distinct links and total completed passes of each match's network."""
    return reports.match_network_summary(shared_silver(spark, tables_dir))


def player_pass_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passes made and received and distinct partners of every player."""
    return reports.player_pass_profile(silver(spark, tables_dir))



def pass_completion_by_player(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passes attempted and completed, and the completion rate, per passer and team."""
    return passes.pass_completion(tables.raw_events(spark, tables_dir))


def pass_length_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed passes with their mean and longest length, per match and passer."""
    return passes.pass_length_profile(tables.raw_events(spark, tables_dir))


def possession_pass_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Possessions with completed passes, and chain lengths, per match and team."""
    return passes.possession_chains(tables.raw_events(spark, tables_dir))


def pressure_pass_completion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passes attempted and completed under pressure and without, per passer and team."""
    return passes.pressure_pass_completion(tables.raw_events(spark, tables_dir))


def pass_network_by_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed passes between pitch positions, per team."""
    return passes.pass_network_by_position(tables.raw_events(spark, tables_dir), tables.raw_lineups(spark, tables_dir))


def shot_creating_passes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passers of the last pass before each shot and of the one before it."""
    return passes.shot_creating_passes(tables.raw_events(spark, tables_dir))
