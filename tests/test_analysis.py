"""Analyses of passes and players on small cases worked out by hand. All events and names are made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest

from compare import assert_same_rows
from passlane.operators import pitch, players, season
from passlane.operators.similarity import similar_players

PASS = "struct<recipient:struct<id:bigint,name:string>,end_location:array<double>,height:struct<name:string>,outcome:struct<name:string>>"
DDL = (f"event_id string, file_path string, delivery_id bigint, minute int, type struct<name:string>, "
       f"player struct<id:bigint,name:string>, location array<double>, under_pressure boolean, pass {PASS}")


def made_up(n, kind, player, start, end=None, failed=False, high=False, pressed=None, delivery=1, minute=0, to=None):
    detail = ((to, str(to)), end, ("High Pass" if high else "Low Pass",), ("Out",) if failed else None)
    return (f"e{n}", "bronze/events/1.json", delivery, minute, (kind,), player and (len(player), player), start, pressed,
            detail if kind == "Pass" else None)


def test_threat_on_two_zones(spark):
    """From zone A (5, 5) one of two passes completes into B (15, 5), where one of two actions is a shot."""
    a, b = [5.0, 5.0], [15.0, 5.0]
    rows = [made_up(1, "Pass", "Ana", a, b), made_up(2, "Pass", "Ana", a, b, failed=True), made_up(3, "Shot", "Bea", b),
            made_up(4, "Pass", "Bea", b, [-3.0, 9.0]), made_up(4, "Pass", "Bea", b, [-3.0, 9.0]),
            made_up(5, "Pass", "Cam", b, None), made_up(6, "Pass", "Cam", [math.nan, 1.0], b), made_up(7, "Shot", "Cam", None)]
    # B = (1 + A) / 2 and A = B / 2, so each round adds a quarter of the round before the last.
    va = vb = 0.0
    for _ in range(10):
        va, vb = vb / 2, (1 + va) / 2
    assert_same_rows(pitch.pass_threat(spark.createDataFrame(rows, DDL)).collect(),
                     [("Ana", 1, vb - va, 0.0), ("Bea", 1, 0.0, vb - va)])


def newton(x, y, penalty):
    """Weights of the same model, fitted directly."""
    x, w = np.column_stack([np.ones(len(x)), x]), np.zeros(x.shape[1] + 1)
    ridge = 2 * penalty * np.diag([0.0] + [1.0] * (len(w) - 1))
    for _ in range(60):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x / len(x) + ridge, x.T @ (p - y) / len(x) + ridge @ w)
    return w


def test_expected_completion_equals_a_direct_fit(spark):
    draw = np.random.default_rng(5)
    rows = [made_up(i, "Pass", draw.choice(["Ana", "Bea", "Dora"]), draw.uniform(-5, 125, 2).tolist(),
                    draw.uniform(0, 120, 2).tolist(), bool(draw.random() < 0.3), bool(draw.random() < 0.4),
                    True if draw.random() < 0.3 else None) for i in range(300)]
    events = spark.createDataFrame(rows, DDL)
    table = pitch.pass_difficulty(events).toPandas()
    x, y = table[pitch.FEATURES].to_numpy(), table["y"].to_numpy()
    w = newton(x, y, 0.001)
    table["p"] = 1 / (1 + np.exp(-(w[0] + x @ w[1:])))
    found = {r.passer: r for r in pitch.completion_over_expected(events).collect()}
    for name, group in table.groupby("passer"):
        assert found[name].attempts == len(group) and found[name].completed == group.y.sum()
        assert found[name].expected == pytest.approx(group.p.sum(), rel=1e-9)
        assert found[name].ratio == pytest.approx(group.y.sum() / group.p.sum(), rel=1e-9)
    assert sum(r.expected for r in found.values()) == pytest.approx(y.sum(), rel=1e-9)


@pytest.mark.parametrize("failed, want", [(False, ("Ana", 2, 2, 2.0, 1.0)), (True, ("Ana", 2, 0, 0.0, None))])
def test_passes_with_one_outcome_need_no_fit(spark, failed, want):
    rows = [made_up(i, "Pass", "Ana", [1.0, 2.0], [3.0, 4.0], failed) for i in range(2)]
    assert_same_rows(pitch.completion_over_expected(spark.createDataFrame(rows, DDL)).collect(), [want])
    assert pitch.completion_over_expected(spark.createDataFrame([], DDL)).count() == 0


LINEUP = ("file_path string, delivery_id bigint, player_id bigint, player_name string, "
          "positions array<struct<position:string,from_minute:int,to_minute:int>>")


def test_minutes_are_the_union_of_spells(spark):
    events = spark.createDataFrame([made_up(1, "Pass", "Ana", None, minute=9)], DDL)  # minutes 0 to 9
    spells = {1: [("L", 0, 5), ("R", 3, 7)], 2: [("L", 8, None)], 3: [("L", None, 5)], 4: [], 5: None,
              6: [("L", 0, 6), ("R", 1, 2), ("C", 4, 8)], 7: [("L", 5, 90), ("L", 5, 90)], 8: [("L", 50, None)]}
    lineups = spark.createDataFrame([("bronze/lineups/1.json", 2, i, "x", s) for i, s in spells.items()]
                                    + [("bronze/lineups/1.json", 1, 9, "x", [("L", 0, None)])], LINEUP)
    assert_same_rows(players.minutes_played(events, lineups).collect(),
                     [("1", 1, 7), ("1", 2, 2), ("1", 6, 8), ("1", 7, 5)])


def test_a_decomposed_name_adds_a_spelling_not_a_player(spark):
    lineups = spark.createDataFrame([("f", d, i, name, None) for d, i, name in [
        (1, 1, "Zo\u00e9"), (2, 1, "Zoe\u0301"), (3, 1, "Zoe"), (1, 2, " Zo\u00e9 "), (1, 3, "Max"), (1, 3, "Lea")]], LINEUP)
    rows = players.player_registry(spark.createDataFrame([], DDL), lineups).collect()
    assert_same_rows(rows, [(1, "Zo\u00e9", ["Zoe", "Zoe\u0301", "Zo\u00e9"], 3, 1), (2, "Zo\u00e9", [" Zo\u00e9 "], 1, 1),
                            (3, "Lea", ["Lea", "Max"], 2, 0)])


def test_matches_without_one_clear_result_are_left_out(spark):
    ddl = ("match_id bigint, delivery_id bigint, competition_id int, season_id int, "
           "home_team struct<home_team_id:bigint,home_team_name:string>, "
           "away_team struct<away_team_id:bigint,away_team_name:string>, home_score int, away_score int")
    records = spark.createDataFrame([
        (1, 1, 1, 1, (1, "Red"), (2, "Blue"), 9, 9), (1, 2, 1, 1, (1, "Red"), (2, "Blue"), 2, 1),
        (2, 1, 1, 1, (2, "Blue"), (1, None), 0, 0), (3, 1, 1, 1, (1, "Red"), (2, "Blue"), None, 1),
        (4, 1, 1, 1, (1, "Red"), (1, "Red"), 1, 1), (5, 1, 1, 1, (1, "Red"), (2, "Blue"), 1, 0),
        (5, 1, 1, 1, (1, "Red"), (2, "Blue"), 2, 0), (0, 1, 1, 1, (1, "Red"), (2, "Blue"), 1, 0)], ddl)
    results, left_out = season.match_results(records)
    assert {r.match_id for r in left_out.collect()} == {3, 4, 5}
    events = spark.createDataFrame([("bronze/events/1.json", 1, ("Pass",), None, (2,))],
                                   f"file_path string, delivery_id bigint, type struct<name:string>, pass {PASS}, team struct<id:bigint>")
    assert_same_rows(season.season_table(results, events).collect(), [
        (1, 1, 1, 1, "Red", 2, 1, 1, 0, 2, 1, 4, 0, 1), (1, 1, 2, 2, "Blue", 2, 0, 1, 1, 1, 2, 1, 1, 0)])


def test_similar_players_equal_all_pairs(spark):
    """Many small groups, so that bounds rule some out; repeated profiles make ties."""
    draw = np.random.default_rng(1)
    styles = draw.integers(0, 2, (12, 192)) * draw.integers(1, 9, (12, 192))
    profiles = [np.maximum(styles[i % 12] + draw.integers(0, 2, 192) * (i % 5 > 0), 0) for i in range(240)]
    profiles += [np.eye(192)[0] * 3, np.eye(192)[0] * 6]
    frame = spark.createDataFrame([(i, p.astype(float).tolist()) for i, p in enumerate(profiles)],
                                  "player_id long, profile array<double>").repartition(3)
    rows = np.array(profiles) / np.linalg.norm(profiles, axis=1, keepdims=True)
    similarity = np.round(rows @ rows.T, 6)
    want = []
    for i, own in enumerate(similarity.tolist()):
        best = sorted((-s, j) for j, s in enumerate(own) if j != i and s > 0)[:5]
        want += [(i, r, j, -s) for r, (s, j) in enumerate(best, 1)]
    assert_same_rows(similar_players(frame, group=10).collect(), want)
    assert similar_players(frame.limit(0)).count() == 0


def test_visits_carry_no_profiles_through_python(spark):
    frame = spark.createDataFrame([(i, [float(i % 7 + 1)] + [1.0] * 191) for i in range(40)],
                                  "player_id long, profile array<double>")
    plan = similar_players(frame, group=10)._jdf.queryExecution().optimizedPlan().toString()
    made = [line.rsplit("[", 1)[1] for line in plan.splitlines() if "MapInPandas visit" in line]
    assert made and not any("profile" in columns for columns in made)
