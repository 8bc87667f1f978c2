"""Event-level operators: from landed events to silver pass counts.

A landed events file can be delivered again later (a corrected copy); only
the newest copy of each file counts. Finding it is an aggregate over two
narrow columns, so the scan prunes everything else and the shuffle carries
one row per file per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from passlane.functions import completed_pass, match_id_from_path

PASS_FIELDS = {
    "passer": "player.name",
    "recipient": "pass.recipient.name",
    "team": "team.name",
}


def filter_event_type(events: DataFrame, name: str = "Pass") -> DataFrame:
    """Events whose ``type.name`` equals ``name`` exactly (case and spaces matter)."""
    return events.where(F.col("type.name") == F.lit(name))


def file_report(events: DataFrame) -> DataFrame:
    """One row: event files read, and those without a single typed event."""
    per_file = events.groupBy("file_path").agg(F.count("type.name").alias("typed"))
    return per_file.agg(F.count("*").alias("event_files"), F.count_if(F.col("typed") == 0).alias("unreadable_files"))


def completed_passes(events: DataFrame) -> DataFrame:
    """Pass events whose whole ``pass.outcome`` is null; a recipient is not required."""
    return events.where(completed_pass())


def project_pass_fields(events: DataFrame) -> DataFrame:
    """Flatten passer, recipient and team names next to the other columns."""
    return events.select("*", *[F.col(path).alias(name) for name, path in PASS_FIELDS.items()])


def latest_copies(events: DataFrame, path_col: str = "file_path",
                  copy_col: str = "delivery_id") -> DataFrame:
    """The newest copy of each landed file: ``(path_col, copy_col)`` with the greatest copy id."""
    return events.groupBy(path_col).agg(F.max(copy_col).alias(copy_col))


def current_events(events: DataFrame, path_col: str = "file_path",
                   copy_col: str = "delivery_id") -> DataFrame:
    """Rows of each file's newest copy only; a redelivered file replaces the older copy."""
    return events.join(latest_copies(events, path_col, copy_col), [path_col, copy_col], "left_semi")


def pass_counts(events: DataFrame, path_col: str = "file_path",
                copy_col: str | None = "delivery_id", extension: str = ".json") -> DataFrame:
    """Silver: completed passes per ``(match_id, passer, recipient, team)``.

    Directed; null names form their own groups; repeated events and
    self-passes each count. With ``copy_col`` set, only each file's newest
    copy is counted.

    Plan: the newest copy of each file comes from an aggregate over two
    columns; completed passes are semi-joined to it (a broadcast while the
    copy list is small, a shuffle join beyond that, chosen from size
    estimates and re-checked by AQE at runtime) and counted in a single
    aggregate whose partial step runs before the only shuffle of pass rows.
    """
    names = [F.col(path).alias(name) for name, path in PASS_FIELDS.items()]
    passes = completed_passes(events)
    if copy_col is not None:
        passes = passes.join(latest_copies(events, path_col, copy_col), [path_col, copy_col],
                             "left_semi")
    return (passes.groupBy(match_id_from_path(path_col, extension).alias("match_id"), *names)
            .agg(F.count(F.lit(1)).alias("pass_count")))


def pass_counts_by_delivery(events: DataFrame, path_col: str = "file_path",
                            copy_col: str = "delivery_id", extension: str = ".json") -> DataFrame:
    """Silver computed separately for every delivery, keyed by ``copy_col`` too.

    Each delivery holds one copy of each file it landed, so no copy is
    discarded here; this is the input of incremental (per-delivery) upserts.
    """
    names = [F.col(path).alias(name) for name, path in PASS_FIELDS.items()]
    return (completed_passes(events)
            .groupBy(F.col(copy_col), match_id_from_path(path_col, extension).alias("match_id"),
                     *names)
            .agg(F.count(F.lit(1)).alias("pass_count")))


def completed_pass_events(events: DataFrame, path_col: str = "file_path",
                          copy_col: str = "delivery_id", extension: str = ".json") -> DataFrame:
    """One flat row per completed pass of each file's newest copy."""
    passes = completed_passes(events).select(
        "event_id", path_col, copy_col, *[F.col(p).alias(n) for n, p in PASS_FIELDS.items()])
    current = passes.join(latest_copies(events, path_col, copy_col), [path_col, copy_col],
                          "left_semi")
    return current.select("event_id", match_id_from_path(path_col, extension).alias("match_id"),
                          "passer", "recipient", "team")


def file_match_ids(events: DataFrame, path_col: str = "file_path",
                   extension: str = ".json") -> DataFrame:
    """One row per distinct landed file with its text match id."""
    return (events.select(path_col).distinct()
            .select(path_col, match_id_from_path(path_col, extension).alias("match_id")))


def pass_completion(events: DataFrame, path_col: str = "file_path",
                    copy_col: str = "delivery_id") -> DataFrame:
    """Per passer and team: passes attempted, completed and the completion rate.

    Attempts are events of type exactly ``Pass`` in each file's newest copy;
    completed ones have a null outcome. Null names form their own groups.
    """
    attempts = filter_event_type(events).select(
        path_col, copy_col, F.col("player.name").alias("passer"), F.col("team.name").alias("team"),
        F.col("pass.outcome").isNull().alias("_done"))
    current = attempts.join(latest_copies(events, path_col, copy_col), [path_col, copy_col],
                            "left_semi")
    return (current.groupBy("passer", "team")
            .agg(F.count(F.lit(1)).alias("attempted"), F.count_if("_done").alias("completed"))
            .withColumn("completion_rate", F.col("completed") / F.col("attempted")))


def pass_length_profile(events: DataFrame, path_col: str = "file_path",
                        copy_col: str = "delivery_id", extension: str = ".json") -> DataFrame:
    """Per match and passer: completed passes, their mean and longest length.

    Lengths are the feed's ``pass.length``; passes without one count but do
    not enter the mean or the maximum.
    """
    done = completed_passes(events).select(
        path_col, copy_col, F.col("player.name").alias("passer"),
        F.col("pass.length").alias("length"))
    current = done.join(latest_copies(events, path_col, copy_col), [path_col, copy_col],
                        "left_semi")
    return (current.groupBy(match_id_from_path(path_col, extension).alias("match_id"), "passer")
            .agg(F.count(F.lit(1)).alias("passes"), F.avg("length").alias("mean_length"),
                 F.max("length").alias("max_length")))


def possession_chains(events: DataFrame, path_col: str = "file_path",
                      copy_col: str = "delivery_id", extension: str = ".json") -> DataFrame:
    """Per match and team: how completed passes string together within possessions.

    A chain is the completed passes of one possession sequence (the feed's
    ``possession`` number) by one team. ``possessions`` counts chains with at
    least one completed pass; ``passes`` their total; ``longest_chain`` the
    most passes in one chain; ``mean_chain`` the average. Two aggregates:
    per chain (partial on the map side), then per match and team.
    """
    done = completed_passes(events).select(
        path_col, copy_col, "possession", F.col("team.name").alias("team"))
    current = done.join(latest_copies(events, path_col, copy_col), [path_col, copy_col],
                        "left_semi")
    chains = (current.groupBy(match_id_from_path(path_col, extension).alias("match_id"), "team",
                              "possession")
              .agg(F.count(F.lit(1)).alias("_n")))
    return chains.groupBy("match_id", "team").agg(
        F.count(F.lit(1)).alias("possessions"), F.sum("_n").alias("passes"),
        F.max("_n").alias("longest_chain"), F.avg("_n").alias("mean_chain"))


def pressure_pass_completion(events: DataFrame, path_col: str = "file_path",
                             copy_col: str = "delivery_id") -> DataFrame:
    """Per passer and team: passes attempted and completed under pressure and without.

    The feed marks pressured events with ``under_pressure`` true and leaves
    it null otherwise. Attempts are events of type exactly ``Pass`` in each
    file's newest copy.
    """
    pressed = F.coalesce(F.col("under_pressure"), F.lit(False))
    attempts = filter_event_type(events).select(
        path_col, copy_col, F.col("player.name").alias("passer"), F.col("team.name").alias("team"),
        pressed.alias("_pressed"), F.col("pass.outcome").isNull().alias("_done"))
    current = attempts.join(latest_copies(events, path_col, copy_col), [path_col, copy_col],
                            "left_semi")
    return current.groupBy("passer", "team").agg(
        F.count_if("_pressed").alias("pressed_attempted"),
        F.count_if(F.col("_pressed") & F.col("_done")).alias("pressed_completed"),
        F.count_if(~F.col("_pressed")).alias("free_attempted"),
        F.count_if(~F.col("_pressed") & F.col("_done")).alias("free_completed"))


def position_spells(lineups: DataFrame, path_col: str = "file_path", copy_col: str = "delivery_id",
                    extension: str = ".json") -> DataFrame:
    """Spells of play ``(match_id, player_id, position, from_minute, to_minute)`` of each match's newest lineups."""
    listed = lineups.select(match_id_from_path(path_col, extension).alias("match_id"), copy_col, "player_id", "positions")
    return (listed.join(latest_copies(listed, "match_id", copy_col), ["match_id", copy_col], "left_semi")
            .select("match_id", "player_id", F.inline("positions"))
            .where("position is not null and from_minute is not null")
            .select("match_id", "player_id", "position", "from_minute", "to_minute").distinct())


def pass_network_by_position(events: DataFrame, lineups: DataFrame, path_col: str = "file_path",
                             copy_col: str = "delivery_id", extension: str = ".json") -> DataFrame:
    """Completed passes between pitch positions, per team.

    The passer's position is the event's own; the recipient's is the spell of
    the match's lineups that covers the pass's minute, the latest begun if
    several do, and null if none does. Passes are counted per recipient and
    minute before the lineups are joined, so the join carries few rows.
    """
    done = completed_passes(events).select(
        path_col, copy_col, "minute", F.col("team.name").alias("team"),
        F.col("position.name").alias("passer_position"), F.col("pass.recipient.id").alias("player_id"))
    current = done.join(latest_copies(events, path_col, copy_col), [path_col, copy_col], "left_semi")
    moment = ["match_id", "player_id", "minute", "team", "passer_position"]
    counted = (current.withColumn("match_id", match_id_from_path(path_col, extension))
               .groupBy(*moment).agg(F.count(F.lit(1)).alias("_n")))
    p, s = counted.alias("p"), position_spells(lineups, path_col, copy_col, extension).alias("s")
    covers = ((F.col("s.from_minute") <= F.col("p.minute"))
              & (F.col("s.to_minute").isNull() | (F.col("s.to_minute") > F.col("p.minute"))))
    on = (F.col("p.match_id") == F.col("s.match_id")) & (F.col("p.player_id") == F.col("s.player_id")) & covers
    placed = (p.join(s, on, "left").groupBy(*[F.col(f"p.{c}") for c in moment])
              .agg(F.first("p._n").alias("_n"),
                   F.min(F.struct((-F.col("s.from_minute")).alias("order"), "s.position")).alias("_spell")))
    positions = ["team", "passer_position", "recipient_position"]
    return (placed.withColumn("recipient_position", F.col("_spell.position"))
            .groupBy("match_id", *positions).agg(F.sum("_n").alias("_n"))
            .groupBy(*positions).agg(F.sum("_n").alias("passes"), F.count(F.lit(1)).alias("matches")))


def shot_creating_passes(events: DataFrame, path_col: str = "file_path", copy_col: str = "delivery_id") -> DataFrame:
    """Per passer: shots whose last completed pass was theirs, and whose pass before that was.

    Both passes belong to the shot's own possession and team. Windows run
    over the passes and shots of one possession, so they stay small; events
    without a team or possession set up nothing. Repeated events count once.
    """
    moves = events.where(completed_pass() | (F.col("type.name") == "Shot")).select(
        path_col, copy_col, "event_id", "index", "possession", F.col("team.id").alias("team_id"),
        F.when(F.col("type.name") == "Pass", F.struct(F.col("player.name").alias("passer"))).alias("_pass"))
    current = (moves.join(latest_copies(events, path_col, copy_col), [path_col, copy_col], "left_semi")
               .dropDuplicates([path_col, "event_id"]).where("team_id is not null and possession is not null"))
    before = (Window.partitionBy(path_col, "possession", "team_id").orderBy("index", "event_id")
              .rowsBetween(Window.unboundedPreceding, -1))
    linked = current.withColumn("_second", F.last("_pass", ignorenulls=True).over(before))
    both = F.when(F.col("_pass").isNotNull(), F.struct(F.col("_pass").alias("setup"), F.col("_second").alias("second")))
    shots = linked.withColumn("_both", F.last(both, ignorenulls=True).over(before)).where("_pass is null")
    credits = shots.select(F.explode(F.array(
        F.struct(F.lit(True).alias("setup"), F.col("_both.setup").alias("pass")),
        F.struct(F.lit(False).alias("setup"), F.col("_both.second").alias("pass")))).alias("c")).where("c.pass is not null")
    return credits.groupBy(F.col("c.pass.passer").alias("passer")).agg(
        F.count_if("c.setup").alias("setup_passes"), F.count_if(~F.col("c.setup")).alias("second_passes"))
