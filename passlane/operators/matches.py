"""Match-record operators: flattening, id checks and catalogue lookups."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from passlane.schemas import MANAGERS
from passlane.session import materialize


def _managers(side: str):
    return F.coalesce(F.col(f"{side}_team.managers"), F.array().cast(MANAGERS))


def flatten_match_metadata(matches: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """The eight catalogue fields of every match record.

    Missing scalars (including those under a null parent struct) become
    null; a null or missing manager list becomes an empty list. Text is kept
    as landed. ``keep`` names extra columns to carry along.
    """
    return matches.select(
        F.col("match_id"),
        F.col("match_date"),
        F.col("competition.competition_name").alias("competition"),
        F.col("season.season_name").alias("season"),
        F.col("home_team.home_team_name").alias("home_team"),
        F.col("away_team.away_team_name").alias("away_team"),
        _managers("home").alias("home_team_managers"),
        _managers("away").alias("away_team_managers"),
        *[F.col(c) for c in keep],
    )


def usable_id(c: str = "match_id"):
    """A match id is usable when it is neither null nor zero."""
    return F.col(c).isNotNull() & (F.col(c) != 0)


def valid_matches(matches: DataFrame) -> DataFrame:
    """Records that carry a usable match id; repeats stay."""
    return matches.where(usable_id())


def discover_match_ids(matches: DataFrame) -> DataFrame:
    """Integer ids of every listed match that has one; zero and repeats kept."""
    return matches.where(F.col("match_id").isNotNull()).select(F.col("match_id").cast("long"))


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Fail when ``df`` is empty; an ingestion run with nothing to fetch is an error."""
    if df.isEmpty():
        raise ValueError(f"no {what} found")
    return df


def match_id_violations(matches: DataFrame) -> DataFrame:
    """Groups of records that break the catalogue's unique match id.

    One row per match id (null forming one group) that is null or zero, or
    whose records are not all identical. ``records`` counts rows and
    ``versions`` distinct full rows. Distinct rows are found with a grouped
    aggregate on the whole row, then counted per id, so no group is ever
    gathered in one task.
    """
    per_version = matches.groupBy(*matches.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_id = per_version.groupBy("match_id").agg(F.sum("_n").alias("records"),
                                                 F.count(F.lit(1)).alias("versions"))
    return per_id.where(~usable_id() | (F.col("versions") > 1)).select(
        "match_id", "records", "versions")


def matches_by_id(catalogue: DataFrame, ids: Iterable[int]) -> DataFrame:
    """Catalogue entries for the listed ids; unknown ids give nothing, repeats one row."""
    return catalogue.where(F.col("match_id").isin(sorted(set(int(i) for i in ids))))


def matches_between(catalogue: DataFrame, home: str, away: str) -> DataFrame:
    """Fixtures with this home team and this away team, compared exactly."""
    return catalogue.where((F.col("home_team") == F.lit(home)) & (F.col("away_team") == F.lit(away)))


def matches_in_competition(catalogue: DataFrame, name: str) -> DataFrame:
    """Matches of the competition called exactly ``name``."""
    return catalogue.where(F.col("competition") == F.lit(name))


def matches_by_date(catalogue: DataFrame, limit: int | None = None) -> DataFrame:
    """Newest matches first (ISO dates sort as text), null dates last, then by id.

    With ``limit`` the sort is a top-k (``TakeOrderedAndProject``); without
    it a range-partitioned global sort. ``position`` numbers the rows.
    """
    order = [F.col("match_date").desc_nulls_last(), F.col("match_id").asc_nulls_last()]
    rows = catalogue.select("match_id", "match_date")
    if limit is not None:
        rows = rows.orderBy(*order).limit(limit)
        return rows.select(F.row_number().over(Window.orderBy(*order)).cast("int")
                           .alias("position"), "match_id", "match_date")
    return with_position(rows, order).select("position", "match_id", "match_date")


def with_position(df: DataFrame, order: list) -> DataFrame:
    """Number rows 1..n in a global order without moving them into one task.

    The rows are range-sorted across partitions and written once with their
    partition number, so that counting and numbering see the same partitions;
    per-partition counts (one small row per partition) give each partition its
    starting offset, and a window inside each partition numbers the rest.
    """
    sorted_df = materialize(df.orderBy(*order).withColumn("_part", F.spark_partition_id()), "sorted")
    counts = sorted_df.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    local = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    return (sorted_df.withColumn("_local", local)
            .join(F.broadcast(offsets), "_part")
            .select("*", (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local"))
                    .cast("int").alias("position"))
            .drop("_part", "_local", "_offset"))


def select_matches(matches: DataFrame, competition_id: int, season_id: int,
                   ids: Iterable[int] | None = None, limit: int | None = None) -> DataFrame:
    """Matches one ingestion run should fetch, in ascending id, numbered from 1.

    Candidates are the distinct usable ids of the competition season's
    records, restricted to ``ids`` when given; ``limit`` keeps the first n.
    """
    cand = matches.where((F.col("competition_id") == competition_id)
                         & (F.col("season_id") == season_id) & usable_id())
    if ids is not None:
        cand = cand.where(F.col("match_id").isin(sorted(set(int(i) for i in ids))))
    cand = cand.select("match_id").distinct()
    order = [F.col("match_id").asc()]
    if limit is not None:
        cand = cand.orderBy(*order).limit(limit)
        return cand.select(F.row_number().over(Window.orderBy(*order)).cast("int")
                           .alias("position"), "match_id")
    return with_position(cand, order).select("position", "match_id")


def match_counts(matches: DataFrame) -> DataFrame:
    """Discovered ids per competition season plus a grand total row.

    The total has null ``competition_id`` and ``season_id``; every record
    with a non-null id counts, zero and repeats included.
    """
    found = matches.where(F.col("match_id").isNotNull())
    return (found.rollup("competition_id", "season_id").agg(F.count(F.lit(1)).alias("matches"),
                                                            F.grouping_id().alias("_gid"))
            .where(F.col("_gid").isin(0, 3)).drop("_gid"))


def union_seasons(*season_lists: DataFrame) -> DataFrame:
    """Concatenate several seasons' match lists, keeping every record (repeats too).

    Columns are matched by name; a column missing from one list is null there.
    """
    if not season_lists:
        raise ValueError("no season match list given")
    out = season_lists[0]
    for other in season_lists[1:]:
        out = out.unionByName(other, allowMissingColumns=True)
    return out
