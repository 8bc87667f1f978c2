"""Match catalogue jobs: flatten landed match records and keep the catalogue current.

A match id may be listed several times (re-listings with changed fields,
verbatim repeats); within one batch the record of the greatest delivery
wins. The upsert sets all eight fields of a batch id, nulls included, and
leaves other stored entries untouched.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passlane.operators import matches as M
from passlane.operators import reports, upserts
from passlane.operators.passes import file_match_ids
from passlane.schemas import CATALOGUE_FIELDS
from passlane.sinks.snapshots import Warehouse, tables_warehouse
from passlane.sources import tables


def catalogue_batch(records: DataFrame, order_col: str = "delivery_id") -> DataFrame:
    """One flattened record per usable match id: the one of the greatest ``order_col``."""
    flat = M.flatten_match_metadata(M.valid_matches(records), keep=[order_col])
    value_cols = [c for c in CATALOGUE_FIELDS if c != "match_id"]
    return upserts.latest_per_key(flat, ["match_id"], order_col, value_cols).select(*CATALOGUE_FIELDS)


def upsert_catalogue(stored: DataFrame, records: DataFrame) -> DataFrame:
    return upserts.upsert(stored, catalogue_batch(records), ["match_id"])


def catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return upsert_catalogue(tables.stored_match_docs(spark, tables_dir),
                            tables.raw_matches(spark, tables_dir))


def stage_catalogue(wh: Warehouse, records: DataFrame, stored: DataFrame,
                    order_col: str = "delivery_id") -> dict[str, int]:
    """Stage the catalogue with the usable records upserted, the skipped records, and a report.

    ``stored`` is the table before its first publication. Returns the report:
    matches inserted, modified and unchanged.
    """
    target, batch = wh.read("catalogue", stored), catalogue_batch(records, order_col)
    wh.stage("catalogue_skipped", records.where(~M.usable_id()))
    wh.stage("catalogue", upserts.upsert(target, batch, ["match_id"]))
    report = upserts.upsert_stats(target, batch, ["match_id"], [c for c in CATALOGUE_FIELDS if c != "match_id"])
    return wh.spark.read.parquet(wh.stage("catalogue_report", report)).first().asDict()


def match_catalogue_upsert(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """The catalogue with every landed usable match record upserted.

    Publishes ``catalogue``, ``catalogue_skipped`` (records without a usable
    id) and ``catalogue_report`` in one commit.
    """
    wh = tables_warehouse(spark, tables_dir, warehouse)
    stage_catalogue(wh, tables.raw_matches(spark, tables_dir), tables.stored_match_docs(spark, tables_dir))
    return wh.commit_and_read("catalogue")


def catalogue_upsert_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many catalogue entries the upsert inserts, modifies and leaves unchanged."""
    batch = catalogue_batch(tables.raw_matches(spark, tables_dir))
    return upserts.upsert_stats(tables.stored_match_docs(spark, tables_dir), batch, ["match_id"],
                                [c for c in CATALOGUE_FIELDS if c != "match_id"])


def flatten_match_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight catalogue fields of every landed record, bad ids and repeats included."""
    return M.flatten_match_metadata(tables.raw_matches(spark, tables_dir))


def valid_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed records with a usable match id."""
    return M.valid_matches(tables.raw_matches(spark, tables_dir)).select(
        "match_id", "delivery_id", "competition_id", "season_id", "match_date")


def discover_match_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of all listed matches that have one; fails when there are none."""
    return M.require_rows(M.discover_match_ids(tables.raw_matches(spark, tables_dir)), "match id")


def match_id_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed records that break the catalogue's unique match id."""
    return M.match_id_violations(tables.raw_matches(spark, tables_dir))


def match_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matches discovered per competition season and in total."""
    return M.match_counts(tables.raw_matches(spark, tables_dir))


def landed_match_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric ids of matches whose events file landed, as a lookup list."""
    return (file_match_ids(tables.raw_events(spark, tables_dir))
            .select(F.expr("try_cast(match_id AS BIGINT)").alias("match_id"))
            .where(F.col("match_id").isNotNull()))


def listed_match_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable match id of the landed match lists, repeats included, as a lookup list."""
    return M.valid_matches(tables.raw_matches(spark, tables_dir)).select("match_id")


def matches_by_id(spark: SparkSession, tables_dir: str,
                  ids: Iterable[int] | DataFrame | None = None) -> DataFrame:
    """Catalogue entries for a list of match ids.

    ``ids`` is a list or a one-column DataFrame of ids; by default every
    usable id of the landed match lists. A DataFrame is applied as a
    semi-join, so the list can be as long as the catalogue.
    """
    cat = catalogue(spark, tables_dir)
    if ids is None:
        ids = listed_match_ids(spark, tables_dir)
    if isinstance(ids, DataFrame):
        return cat.join(ids.select(F.col(ids.columns[0]).cast("bigint").alias("match_id")),
                        "match_id", "left_semi")
    return M.matches_by_id(cat, ids)


def _newest_match(cat: DataFrame):
    """The catalogue row a parameterless lookup starts from: the newest match."""
    return (cat.orderBy(F.col("match_date").desc_nulls_last(), F.col("match_id").asc())
            .select("home_team", "away_team", "competition").first())


def matches_between(spark: SparkSession, tables_dir: str, home: str | None = None,
                    away: str | None = None) -> DataFrame:
    """Fixtures of one home and one away team (by default the newest match's pairing)."""
    cat = catalogue(spark, tables_dir)
    if home is None or away is None:
        newest = _newest_match(cat)
        home = newest["home_team"] if home is None and newest else home
        away = newest["away_team"] if away is None and newest else away
    return M.matches_between(cat, home, away)


def matches_in_competition(spark: SparkSession, tables_dir: str,
                           name: str | None = None) -> DataFrame:
    """Matches of one competition (by default the newest match's competition)."""
    cat = catalogue(spark, tables_dir)
    if name is None:
        newest = _newest_match(cat)
        name = newest["competition"] if newest else None
    return M.matches_in_competition(cat, name)


def matches_by_date(spark: SparkSession, tables_dir: str, limit: int | None = None) -> DataFrame:
    """Catalogue matches newest first, numbered; optionally only the first ``limit``."""
    return M.matches_by_date(catalogue(spark, tables_dir), limit)


def select_matches(spark: SparkSession, tables_dir: str, competition_id: int | None = None,
                   season_id: int | None = None, ids: Iterable[int] | None = None,
                   limit: int | None = None) -> DataFrame:
    """Matches one ingestion run fetches for a competition season.

    Without a competition season, the one listing the most usable ids is
    taken (ties to the smaller ids).
    """
    records = tables.raw_matches(spark, tables_dir)
    if competition_id is None or season_id is None:
        busiest = (M.valid_matches(records).groupBy("competition_id", "season_id")
                   .agg(F.countDistinct("match_id").alias("n"))
                   .orderBy(F.col("n").desc(), "competition_id", "season_id").first())
        if busiest is None:
            return spark.createDataFrame([], "position int, match_id bigint")
        competition_id, season_id = busiest["competition_id"], busiest["season_id"]
    return M.select_matches(records, competition_id, season_id, ids, limit)


def match_event_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every listed match: did its events file land, how often, and how full is it."""
    return reports.match_event_coverage(tables.raw_matches(spark, tables_dir),
                                        tables.raw_events(spark, tables_dir))
