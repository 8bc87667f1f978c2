"""Passes on the pitch: zones, threat and expected completion.

The field is 120 x 80; locations are ``[x, y]`` with the team attacking
towards x = 120.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passlane.operators.passes import current_events
from passlane.session import materialize

LENGTH, WIDTH, CELL = 120, 80, 10
ROWS = WIDTH // CELL
ZONES = LENGTH // CELL * ROWS


def coordinate(location: str, axis: int) -> Column:
    """One coordinate of a location; null unless it is a finite number."""
    value = F.get(F.col(location), F.lit(axis))
    return F.when(~F.isnan(value) & (F.abs(value) < float("inf")), value)


def clipped(location: str, axis: int, size: float) -> Column:
    """A coordinate moved to the nearest of 0 to ``size``; null stays null (``greatest`` alone would skip it)."""
    value = coordinate(location, axis)
    return F.when(value.isNotNull(), F.least(F.greatest(value, F.lit(0.0)), F.lit(float(size))))


def zone(location: str) -> Column:
    """The 10 x 10 cell of a location, numbered from 0; points beyond the field belong to the nearest cell.

    Null without two finite numbers.
    """
    across, up = (F.floor(clipped(location, axis, size - 1) / CELL) for axis, size in enumerate((LENGTH, WIDTH)))
    return (across * ROWS + up).cast("int")


def events_once(events: DataFrame, *types: str) -> DataFrame:
    """Events of these types in each file's newest copy, each event id once per file."""
    return current_events(events).where(F.col("type.name").isin(*types)).dropDuplicates(["file_path", "event_id"])


def shot_chances(moves: DataFrame, steps: int) -> np.ndarray:
    """Per zone, the chance of a shot within ``steps`` actions.

    ``moves`` holds ``start`` and ``end`` zones of actions; ``end`` is null
    for failed passes and -1 for shots. Only their counts per pair of zones,
    at most 96 x 98 numbers, leave the executors.
    """
    total, shots, passes = np.zeros(ZONES), np.zeros(ZONES), np.zeros((ZONES, ZONES))
    for row in moves.groupBy("start", "end").agg(F.count(F.lit(1)).alias("n")).collect():
        total[row.start] += row.n
        if row.end == -1:
            shots[row.start] += row.n
        elif row.end is not None:
            passes[row.start, row.end] = row.n
    chance = np.zeros(ZONES)
    for _ in range(steps):
        chance = (shots + passes @ chance) / np.maximum(total, 1)
    return chance


def pass_threat(events: DataFrame, steps: int = 10) -> DataFrame:
    """Per passer: how much completed passes raised and lowered the chance of a shot within ``steps`` actions.

    Actions are shots and passes with a location; passes also need an end
    location. The chance of a zone is learned from all actions that start
    there: they are shots, or lead to another zone's chance, or are lost.
    """
    done = F.col("pass.outcome").isNull()
    shot = F.col("type.name") == "Shot"
    moves = (events_once(events.select("file_path", "delivery_id", "event_id", "type", "player", "pass", "location"),
                         "Pass", "Shot")
             .select(F.col("player.name").alias("passer"), zone("location").alias("start"), shot.alias("shot"),
                     zone("pass.end_location").alias("target"), done.alias("done"))
             .where("start is not null and (shot or target is not null)")
             .select("passer", "start", F.when(F.col("shot"), -1).when(F.col("done"), F.col("target")).alias("end")))
    moves = materialize(moves, "actions")
    chances = F.array(*[F.lit(float(c)) for c in shot_chances(moves, steps)])
    gain = F.get(chances, F.col("end")) - F.get(chances, F.col("start"))
    # Few distinct moves per passer: the chances are looked up once for each.
    return (moves.where("end >= 0").groupBy("passer", "start", "end").agg(F.count(F.lit(1)).alias("n"))
            .withColumn("gain", gain).groupBy("passer").agg(
                F.sum("n").alias("passes"), F.sum(F.col("n") * F.greatest("gain", F.lit(0.0))).alias("threat_gained"),
                F.sum(F.col("n") * F.greatest(-F.col("gain"), F.lit(0.0))).alias("threat_lost")))


FEATURES = ["distance", "forward", "start_x", "off_centre", "pressed", "high"]


def pass_difficulty(events: DataFrame) -> DataFrame:
    """Every located pass with what makes it hard: ``passer, y`` (1 if completed) and ``FEATURES``."""
    passes = events_once(events.select(
        "file_path", "delivery_id", "event_id", "type", "player", "pass", "location", "under_pressure"), "Pass")
    placed = passes.select(
        F.col("player.name").alias("passer"), F.col("pass.outcome").isNull().cast("double").alias("y"),
        clipped("location", 0, LENGTH).alias("x0"), clipped("location", 1, WIDTH).alias("y0"),
        clipped("pass.end_location", 0, LENGTH).alias("x1"), clipped("pass.end_location", 1, WIDTH).alias("y1"),
        F.coalesce("under_pressure", F.lit(False)).cast("double").alias("pressed"),
        F.coalesce(F.col("pass.height.name") == "High Pass", F.lit(False)).cast("double").alias("high")).dropna(
        subset=["x0", "y0", "x1", "y1"])
    return placed.select(
        "passer", "y", (F.hypot(F.col("x1") - F.col("x0"), F.col("y1") - F.col("y0")) / 10).alias("distance"),
        ((F.col("x1") - F.col("x0")) / 10).alias("forward"), (F.col("x0") / 100).alias("start_x"),
        (F.abs(F.col("y0") - 40) / 40).alias("off_centre"), "pressed", "high")


def score(weights: np.ndarray, features: list[str]) -> Column:
    """Intercept and weighted features added up."""
    total = F.lit(float(weights[0]))
    for weight, name in zip(weights[1:], features):
        total = total + F.lit(float(weight)) * F.col(name)
    return total


def fit_logistic(rows: DataFrame, features: list[str], penalty: float, max_steps: int = 50) -> np.ndarray:
    """Weights (intercept first) that minimise the mean log loss of ``y`` plus ``penalty`` times their squares.

    The intercept is free. Newton steps: each takes the loss, its slope and
    its curvature from one grouped sum over all rows, and is halved while it
    would raise the loss. ``y`` must hold both 0 and 1.
    """
    columns = [F.lit(1.0), *[F.col(f) for f in features]]
    size = len(columns)
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    ridge = 2 * penalty * np.diag([0.0] + [1.0] * len(features))

    def sums(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        z = F.col("z")
        p = 1 / (1 + F.exp(-z))
        loss = F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z))) - F.col("y") * z
        found = rows.withColumn("z", score(weights, features)).withColumn("off", p - F.col("y")).withColumn(
            "spread", p * (1 - p)).agg(F.avg(loss), *[F.avg(F.col("off") * c) for c in columns],
                                       *[F.avg(F.col("spread") * columns[i] * columns[j]) for i, j in pairs]).first()
        curvature = np.zeros((size, size))
        for (i, j), value in zip(pairs, found[1 + size:]):
            curvature[i, j] = curvature[j, i] = value
        return (found[0] + float(weights @ ridge @ weights) / 2, np.array(found[1:1 + size]) + ridge @ weights,
                curvature + ridge)

    weights = np.zeros(size)
    loss, slope, curvature = sums(weights)
    for _ in range(max_steps):
        step = np.linalg.solve(curvature, slope)
        if np.abs(step).max() < 1e-12:
            break
        tried = sums(weights - step)
        while tried[0] > loss + 1e-12:
            step = step / 2
            tried = sums(weights - step)
        weights, (loss, slope, curvature) = weights - step, tried
    return weights


def completion_over_expected(events: DataFrame, penalty: float = 0.001) -> DataFrame:
    """Per passer: passes attempted, completed, and completed by players on average from the same situations.

    The chance of a pass is learned from all passes by logistic regression on
    its length, direction, start, pressure and height. Expected and completed
    passes have the same total.
    """
    rows = materialize(pass_difficulty(events), "pass_difficulty")
    least, most = rows.agg(F.min("y"), F.max("y")).first()
    chance = F.col("y") if least == most else 1 / (1 + F.exp(-score(fit_logistic(rows, FEATURES, penalty), FEATURES)))
    return (rows.groupBy("passer").agg(F.count(F.lit(1)).alias("attempts"), F.sum("y").cast("long").alias("completed"),
                                       F.sum(chance).alias("expected"))
            .withColumn("ratio", F.when(F.col("expected") != 0, F.col("completed") / F.col("expected"))))
