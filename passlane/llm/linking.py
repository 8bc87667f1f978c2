"""Shared steps of similarity joins: groups from links, and large buckets in blocks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passlane.session import materialize


def connected(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``links(a, b)``: the smallest id it reaches.

    Each round maps every id to the first of its neighbourhood and joins the
    ids that meet there, which at least halves long chains on average. The
    first round takes the smallest id as first, later ones a random order.
    Every round is written, so a lost executor costs one round.
    """
    edges = materialize(links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                        .distinct(), "links")
    steps, turn = [], 0
    while not edges.isEmpty():
        def ranked(column: str, turn: int = turn) -> Column:
            order = F.xxhash64(column, F.lit(turn)) if turn else F.lit(0).cast("long")
            return F.struct(order.alias("order"), F.col(column).alias("id"))

        both = edges.union(edges.select("b", "a"))
        step = materialize(both.groupBy("a").agg(F.min(ranked("b")).alias("nearest"))
                           .select(F.col("a").alias("id"), F.least("nearest", ranked("a"))["id"].alias("to")), "steps")
        steps.append(step)
        edges = materialize(
            edges.join(step.select(F.col("id").alias("a"), F.col("to").alias("x")), "a")
            .join(step.select(F.col("id").alias("b"), F.col("to").alias("y")), "b")
            .where("x != y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(),
            "links")
        turn += 1
    if not steps:
        return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    found = steps[0]
    for step in steps[1:]:
        found = (found.join(step.select(F.col("id").alias("to"), F.col("to").alias("next")), "to", "left")
                 .select("id", F.coalesce("next", "to").alias("to")))
    if turn == 1:
        return found.select("id", F.col("to").alias("component"))
    least = found.groupBy("to").agg(F.min("id").alias("component"))
    return found.join(least, "to").select("id", "component")


def in_blocks(members: DataFrame, bucket: list[str], key: str, size: int) -> DataFrame:
    """Deal the members of each bucket over groups of about two ``size`` rows.

    Adds ``left_block`` and ``right_block``. Every two members of a bucket
    meet in at least one group ``(bucket, left_block, right_block)``, so a
    bucket of any size is compared whole without one task holding it.
    """
    large = (members.groupBy(*bucket).count().where(F.col("count") > 2 * size)
             .select(*bucket, F.ceil(F.col("count") / size).cast("int").alias("blocks")))
    dealt = (members.join(large, bucket, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
             .withColumn("block", F.pmod(F.xxhash64(key), F.col("blocks")).cast("int")))
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1),
                      lambda other: (other != F.col("block")) | (F.col("blocks") == 1))
    return (dealt.withColumn("other", F.explode(others))
            .withColumn("left_block", F.least("block", "other"))
            .withColumn("right_block", F.greatest("block", "other"))
            .drop("blocks", "block", "other"))
