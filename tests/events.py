"""Builders for small landed-event tables used by the tests.

All names, teams and matches here are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

EVENT_DDL = (
    "event_id string, file_path string, delivery_id bigint, "
    "type struct<id:int,name:string>, team struct<id:bigint,name:string>, "
    "player struct<id:bigint,name:string>, "
    "pass struct<recipient:struct<id:bigint,name:string>,outcome:struct<name:string>>"
)

OUTCOME_ABSENT = object()


def event(n, match, etype, team, passer, recipient=None, outcome=None, delivery=1,
          folder="bronze/events"):
    """One event row; ``outcome`` is None for a completed pass, a name otherwise."""
    pass_struct = None
    if etype.strip().lower() == "pass":
        pass_struct = ((None, recipient) if recipient is not None else None,
                       None if outcome is None else (outcome,))
    return (f"e{n}", f"{folder}/{match}.json", delivery, (30, etype), (1, team),
            (n, passer), pass_struct)


def events_df(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, EVENT_DDL)


def golden_events(spark: SparkSession) -> DataFrame:
    """The silver golden case: repeats, a failed pass, a shot and a misspelt type."""
    rows = [
        event(1, 101, "Pass", "Red", "Ana", "Bea"),
        event(1, 101, "Pass", "Red", "Ana", "Bea"),
        event(2, 101, "Pass", "Red", "Ana", "Cam"),
        event(3, 101, "Pass", "Red", "Ana", "Cam", outcome="Incomplete"),
        event(4, 101, "Pass", "Red", "Bea", "Dév"),
        event(5, 101, "Shot", "Red", "Dév"),
        event(6, 101, "Pass", "Blue", "Eli", "Fay"),
        event(7, 102, "Pass", "Red", "Ana", "Bea"),
        event(8, 102, "Pass", "Red", "Cam", "Dév"),
        event(9, 102, "pass", "Red", "Cam", "Ana"),
    ]
    return events_df(spark, rows)
