"""Keyed upserts expressed as joins, plus their insert/modify statistics.

An upsert never deletes: stored rows whose key the batch lacks survive. The
new table is ``target`` minus the batch keys (anti join) plus the batch, so
a rerun with the output as target yields the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passlane.functions import same_row

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1


def checked_int(c: str, name: str | None = None) -> Column:
    """Narrow a BIGINT column to INT, failing the job on a value that does not fit."""
    col = F.col(c)
    return (F.when(col.isNull(), F.lit(None).cast("int"))
            .when(col.between(INT_MIN, INT_MAX), col.cast("int"))
            .otherwise(F.raise_error(F.concat(F.lit(f"{c} does not fit INT: "),
                                              col.cast("string"))))
            .alias(name or c))


def upsert(target: DataFrame, batch: DataFrame, key: list[str]) -> DataFrame:
    """Replace target rows whose key is in the batch and insert the new keys.

    ``batch`` must hold each key at most once (see ``keys.split_valid``).
    Columns are matched by name; the result has the target's columns.
    """
    cols = target.columns
    kept = target.join(batch.select(*key).hint("merge"), key, "left_anti")
    return kept.unionByName(batch.select(*cols))


def latest_per_key(df: DataFrame, key: list[str], order_col: str,
                   value_cols: list[str]) -> DataFrame:
    """For each key, the values of its row with the greatest ``order_col``.

    ``max_by`` over a struct is an aggregate with map-side partial
    aggregation, so a key repeated in a third of all rows still collapses
    before the shuffle. Ties must carry identical values.
    """
    payload = F.struct(*[F.col(c) for c in value_cols])
    return (df.groupBy(*key).agg(F.max_by(payload, F.col(order_col)).alias("_v"),
                                 F.max(order_col).alias(order_col))
            .select(*key, order_col, *[F.col(f"_v.{c}").alias(c) for c in value_cols]))


def upsert_stats(target: DataFrame, batch: DataFrame, key: list[str],
                 payload: list[str]) -> DataFrame:
    """Count batch keys that an upsert inserts, modifies or leaves unchanged.

    A key is modified when any payload column differs null-safely (null
    equals null); an identical rewrite is unchanged. One output row.
    """
    stored = target.select(*key, *[F.col(c).alias(f"_t_{c}") for c in payload],
                           F.lit(True).alias("_present"))
    joined = batch.select(*key, *payload).join(stored.hint("merge"), key, "left")
    same = same_row([F.col(c) for c in payload], [F.col(f"_t_{c}") for c in payload])
    present = F.col("_present").isNotNull()
    return joined.agg(
        F.count_if(~present).alias("inserted"),
        F.count_if(present & ~same).alias("modified"),
        F.count_if(present & same).alias("unchanged"),
    )
