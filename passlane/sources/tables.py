"""Readers for the landed tables a warehouse run starts from.

Each reader selects only the columns its callers need, so the Parquet scan
prunes nested fields (``ReadSchema`` in the plan) instead of decoding whole
event records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from passlane.schemas import CATALOGUE_FIELDS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def raw_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed events, one row per event per landed copy of an events file."""
    return read_table(spark, tables_dir, "raw_events")


def raw_lineups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lineups, one row per listed player per landed copy of a lineups file."""
    return read_table(spark, tables_dir, "raw_lineups")


def raw_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed match records, one row per record of a season match file."""
    return read_table(spark, tables_dir, "raw_matches")


def delivery_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per fetch attempt of an ingestion run."""
    return read_table(spark, tables_dir, "delivery_log")


def competitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "competitions")


def stored_pass_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gold fact table as found before a run."""
    return read_table(spark, tables_dir, "stored_pass_facts").select(
        "match_id", "passer", "recipient", "team", "pass_count")


def stored_match_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The match catalogue as found before a run."""
    return read_table(spark, tables_dir, "stored_match_docs").select(*CATALOGUE_FIELDS)
