"""Keyed upserts, quarantine and statistics."""

from __future__ import annotations

import pytest
from passlane.operators import upserts

SILVER_DDL = "match_id string, passer string, recipient string, team string, pass_count long"
GOLD_DDL = "match_id string, passer string, recipient string, team string, pass_count int"


def test_latest_per_key_takes_greatest_order(spark):
    df = spark.createDataFrame([(1, 1, "old"), (1, 3, None), (2, 2, "x")], "k int, d int, v string")
    out = upserts.latest_per_key(df, ["k"], "d", ["v"]).collect()
    assert sorted((r.k, r.d, r.v) for r in out) == [(1, 3, None), (2, 2, "x")]


def test_database_upsert_statement():
    from passlane.sinks.jdbc import merge_statement

    cols = ["match_id", "passer", "recipient", "team", "pass_count"]
    pg = merge_statement("gold", "gold_staging", ["match_id", "passer", "recipient"], cols)
    assert pg.startswith("INSERT INTO gold (match_id, passer, recipient, team, pass_count) SELECT")
    assert "ON CONFLICT (match_id, passer, recipient) DO UPDATE SET team = EXCLUDED.team, " \
           "pass_count = EXCLUDED.pass_count" in pg
    merge = merge_statement("gold", "gold_staging", ["match_id"], ["match_id", "team"], dialect="ansi")
    assert merge == ("MERGE INTO gold t USING gold_staging s ON t.match_id = s.match_id "
                     "WHEN MATCHED THEN UPDATE SET team = s.team "
                     "WHEN NOT MATCHED THEN INSERT (match_id, team) VALUES (s.match_id, s.team)")
