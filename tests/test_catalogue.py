"""Match records: flattening, id checks and the catalogue upsert."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from passlane.operators import matches as M
from passlane.plans.catalogue import catalogue_batch, upsert_catalogue
from passlane.schemas import CATALOGUE

RECORD_DDL = ("match_id bigint, match_date string, delivery_id bigint, competition_id int, "
              "season_id int, competition struct<competition_name:string>, "
              "season struct<season_name:string>, "
              "home_team struct<home_team_name:string,managers:array<struct<id:bigint,name:string,"
              "nickname:string,dob:string,country:struct<name:string>>>>, "
              "away_team struct<away_team_name:string,managers:array<struct<id:bigint,name:string,"
              "nickname:string,dob:string,country:struct<name:string>>>>")

MANAGER = (7, "Made Up", None, "1970-01-01", ("Nowhere",))


def record(mid, date="2024-01-01", delivery=1, comp="Cup", home="Red", away="Blue", managers=None):
    return (mid, date, delivery, 1, 2, None if comp is None else (comp,), ("2024",),
            (home, managers), (away, [MANAGER]))


@pytest.fixture
def records(spark):
    return spark.createDataFrame([
        record(101), record(101, date=None, delivery=2), record(0), record(None),
        record(102, comp=None, home="Red ", managers=[MANAGER]),
    ], RECORD_DDL)


def test_flatten_defaults_lists_and_keeps_text(records):
    flat = {r.match_id: r for r in M.flatten_match_metadata(records).collect()}
    assert flat[102].competition is None and flat[102].home_team == "Red "
    assert flat[101].home_team_managers == [] and len(flat[101].away_team_managers) == 1


def test_valid_and_discovered_ids(records):
    assert sorted(r.match_id for r in M.valid_matches(records).collect()) == [101, 101, 102]
    assert sorted(r.match_id for r in M.discover_match_ids(records).collect()) == [0, 101, 101, 102]


def test_violations(records):
    out = {r.match_id: (r.records, r.versions) for r in M.match_id_violations(records).collect()}
    assert out == {0: (1, 1), None: (1, 1), 101: (2, 2)}


def test_upsert_sets_all_fields_including_null(spark, records):
    stored = spark.createDataFrame([(101, "2020-01-01", "Old", "x", "a", "b", None, None),
                                    (5, "2019-01-01", "Old", "x", "a", "b", None, [])], CATALOGUE)
    out = {r.match_id: r for r in upsert_catalogue(stored, records).collect()}
    assert set(out) == {5, 101, 102}
    assert out[101].match_date is None and out[101].competition == "Cup"
    assert out[5].home_team_managers is None and out[5].away_team_managers == []
    again = {r.match_id: r for r in upsert_catalogue(spark.createDataFrame(list(out.values()),
                                                                          CATALOGUE), records).collect()}
    assert again == out


def test_empty_batch_changes_nothing(spark):
    stored = spark.createDataFrame([(5, "2019-01-01", "Old", "x", "a", "b", None, [])], CATALOGUE)
    empty = spark.createDataFrame([], RECORD_DDL)
    assert_same_rows(upsert_catalogue(stored, empty).collect(), stored.collect())
    assert catalogue_batch(empty).count() == 0


def test_match_counts_total_row(records):
    out = {(r.competition_id, r.season_id): r.matches for r in M.match_counts(records).collect()}
    assert out == {(1, 2): 4, (None, None): 4}


def test_select_matches_orders_and_limits(records):
    out = M.select_matches(records, 1, 2, limit=1).collect()
    assert [(r.position, r.match_id) for r in out] == [(1, 101)]
    out = M.select_matches(records, 1, 2).collect()
    assert [(r.position, r.match_id) for r in out] == [(1, 101), (2, 102)]


def test_union_seasons_keeps_repeats(spark, records):
    both = M.union_seasons(records, records.limit(1))
    assert both.count() == records.count() + 1


def test_positions_are_global_across_partitions(spark):
    from pyspark.sql import functions as F

    df = spark.range(0, 5000, numPartitions=7).select(
        (F.col("id") * 7919 % 5000).alias("match_id"),
        F.when(F.col("id") % 11 == 0, F.lit(None)).otherwise(
            F.format_string("2024-%02d-%02d", F.col("id") % 12 + 1, F.col("id") % 28 + 1)).alias("match_date"))
    order = [F.col("match_date").desc_nulls_last(), F.col("match_id").asc()]
    rows = M.with_position(df.repartition(5), order).collect()
    assert sorted(r.position for r in rows) == list(range(1, 5001))
    by_position = sorted(rows, key=lambda r: r.position)
    # Dates descend with nulls last; ties break on ascending id.
    everything = df.collect()
    dated = sorted((r for r in everything if r.match_date is not None), key=lambda r: r.match_id)
    dated.sort(key=lambda r: r.match_date, reverse=True)
    undated = sorted((r for r in everything if r.match_date is None), key=lambda r: r.match_id)
    want = [r.match_id for r in dated + undated]
    assert [r.match_id for r in by_position] == want


def test_positions_hold_without_reused_exchanges(spark):
    from pyspark.sql import functions as F

    from passlane.operators.matches import with_position

    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        rows = with_position(spark.range(400_000).select(F.xxhash64("id").alias("key")), [F.col("key")])
        found = rows.agg(F.countDistinct("position"), F.min("position"), F.max("position")).first()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert tuple(found) == (400_000, 1, 400_000)
