"""Physical-plan properties the jobs rely on at scale, and hot-key inputs."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from testdata import tables_dir
from passlane.operators import ranking
from passlane.plans import silver


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_scan_is_pruned_and_filtered(spark):
    plan = _plan(silver.silver(spark, tables_dir("sf0.01")))
    assert "EqualTo(type.name,Pass)" in plan and "IsNull(pass.outcome)" in plan
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*)", plan)
    assert schemas, plan
    for schema in schemas:
        for unused in ("location", "play_pattern", "possession", "landed_at", "duration"):
            assert unused not in schema


def test_silver_shuffles_pass_rows_once(spark):
    plan = _plan(silver.silver(spark, tables_dir("sf0.01")))
    # One exchange for the newest copy per file (two columns), one for the pass counts.
    assert plan.count("Exchange hashpartitioning") == 2


def test_hot_group_top_k(spark):
    rows = spark.range(3000).select(
        F.when(F.col("id") < 1000, F.lit("big")).otherwise((F.col("id") % 7).cast("string")).alias("team"),
        F.col("id").cast("string").alias("id"), (F.col("id") % 97).cast("double").alias("score"))
    out = ranking.top_k_per_group(rows, "team", "score", 3).where(F.col("team") == "big").collect()
    assert [(r.rank, r.score) for r in sorted(out, key=lambda r: r.rank)] == [(1, 96.0), (2, 96.0),
                                                                             (3, 96.0)]
    # Ties on score resolve by id in binary order.
    ids = [r.id for r in sorted(out, key=lambda r: r.rank)]
    assert ids == sorted(ids)
