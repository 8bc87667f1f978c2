"""Silver pass counts: the event filters, the newest-copy rule and the grouping."""

from __future__ import annotations

from compare import assert_same_rows
from events import event, events_df, golden_events
from passlane.operators import passes


def test_golden_silver(spark):
    out = passes.pass_counts(golden_events(spark))
    assert_same_rows(out.collect(), [
        ("101", "Ana", "Bea", "Red", 2),
        ("101", "Ana", "Cam", "Red", 1),
        ("101", "Bea", "Dév", "Red", 1),
        ("101", "Eli", "Fay", "Blue", 1),
        ("102", "Ana", "Bea", "Red", 1),
        ("102", "Cam", "Dév", "Red", 1),
    ])


def test_outcome_with_null_name_is_not_completed(spark):
    rows = [event(1, 7, "Pass", "Red", "Ana", "Bea"),
            ("e2", "bronze/events/7.json", 1, (30, "Pass"), (1, "Red"), (1, "Ana"),
             ((None, "Bea"), (None,)))]
    out = passes.pass_counts(events_df(spark, rows)).collect()
    assert [tuple(r) for r in out] == [("7", "Ana", "Bea", "Red", 1)]


def test_null_names_group_and_self_passes_count(spark):
    rows = [event(1, 7, "Pass", "Red", "Ana", None), event(2, 7, "Pass", "Red", "Ana", None),
            event(3, 7, "Pass", "Red", "Ana", "Ana"), event(4, 7, "Pass", None, None, "Bea")]
    out = passes.pass_counts(events_df(spark, rows)).collect()
    assert_same_rows(out, [("7", "Ana", None, "Red", 2), ("7", "Ana", "Ana", "Red", 1),
                           ("7", None, "Bea", None, 1)])


def test_types_and_names_compare_exactly(spark):
    rows = [event(1, 7, "Pass ", "Red", "Ana", "Bea"), event(2, 7, "PASS", "Red", "Ana", "Bea"),
            event(3, 7, "Pass", "Red ", "Ana", "Bea"), event(4, 7, "Pass", "Red", "Ana", "Bea"),
            event(5, 7, "Pass", "Red", "Ana", "Béa")]
    out = passes.pass_counts(events_df(spark, rows)).collect()
    assert_same_rows(out, [("7", "Ana", "Bea", "Red ", 1), ("7", "Ana", "Bea", "Red", 1),
                           ("7", "Ana", "Béa", "Red", 1)])


def test_redelivered_file_replaces_older_copy(spark):
    rows = [event(1, 7, "Pass", "Red", "Ana", "Bea", delivery=1),
            event(2, 7, "Pass", "Red", "Ana", "Cam", delivery=1),
            event(1, 7, "Pass", "Red", "Ana", "Bea", delivery=3),
            # the newest copy of match 8 holds no completed pass at all
            event(3, 8, "Pass", "Red", "Ana", "Bea", delivery=1),
            event(3, 8, "Pass", "Red", "Ana", "Bea", outcome="Out", delivery=2)]
    out = passes.pass_counts(events_df(spark, rows)).collect()
    assert_same_rows(out, [("7", "Ana", "Bea", "Red", 1)])


def test_match_id_keeps_text_and_strips_every_extension(spark):
    rows = [event(1, "007", "Pass", "Red", "Ana", "Bea"),
            event(2, "9.json", "Pass", "Red", "Ana", "Bea", folder="a/b")]
    out = passes.file_match_ids(events_df(spark, rows)).collect()
    assert sorted(r.match_id for r in out) == ["007", "9"]


def test_sum_equals_qualifying_rows(spark):
    ev = golden_events(spark)
    total = passes.pass_counts(ev).groupBy().sum("pass_count").first()[0]
    assert total == passes.completed_pass_events(ev).count() == 7


def test_per_delivery_counts_keep_every_copy(spark):
    rows = [event(1, 7, "Pass", "Red", "Ana", "Bea", delivery=1),
            event(1, 7, "Pass", "Red", "Ana", "Bea", delivery=3)]
    out = passes.pass_counts_by_delivery(events_df(spark, rows)).collect()
    assert sorted(r.delivery_id for r in out) == [1, 3]


def test_redelivery_changes_show_lost_and_gained_groups(spark):
    import unicodedata

    from passlane.operators import reports

    composed = "Dév"
    decomposed = unicodedata.normalize("NFD", composed)  # the same name, re-encoded
    rows = [event(1, 7, "Pass", "Red", "Ana", composed, delivery=1),
            event(2, 7, "Pass", "Red", "Ana", "Bea", delivery=1),
            event(1, 7, "Pass", "Red", "Ana", decomposed, delivery=4),
            event(2, 7, "Pass", "Red", "Ana", "Bea", delivery=4),
            event(3, 7, "Pass", "Red", "Ana", "Bea", delivery=4),
            event(9, 8, "Pass", "Red", "Cam", "Ana", delivery=1)]
    out = reports.redelivery_count_changes(events_df(spark, rows)).collect()
    assert_same_rows(out, [("7", "Ana", composed, "Red", 1, None, 1, 4),
                           ("7", "Ana", decomposed, "Red", None, 1, 1, 4),
                           ("7", "Ana", "Bea", "Red", 1, 2, 1, 4)])


def test_completion_on_golden_events(spark):
    ev = golden_events(spark)
    completion = {(r.passer, r.team): (r.attempted, r.completed) for r in
                  passes.pass_completion(ev).collect()}
    # 'pass' (lower case) is another type, so Cam's second event is no attempt.
    assert completion[("Ana", "Red")] == (5, 4)
    assert completion[("Cam", "Red")] == (1, 1)
    assert completion[("Eli", "Blue")] == (1, 1)


def test_positions_come_from_the_spell_that_covers_the_minute(spark):
    """Made-up match: Bea (2) moves from back to wing in minute 30, overlapping spells of Cam (3) tie."""
    def completed(minute, recipient, team="Red", match=7):
        return (f"bronze/events/{match}.json", 1, minute, ("Pass",), (team,), ("Keeper",), ((recipient,), None))

    events = spark.createDataFrame(
        [completed(10, 2), completed(10, 2), completed(30, 2), completed(5, 3), completed(5, None), completed(1, 2, match=8)],
        "file_path string, delivery_id long, minute int, type struct<name:string>, team struct<name:string>, "
        "position struct<name:string>, pass struct<recipient:struct<id:long>,outcome:struct<name:string>>")
    lineups = spark.createDataFrame(
        [("bronze/lineups/7.json", 1, 2, [("Old", 0, None)]),
         ("bronze/lineups/7.json", 2, 2, [("Back", 0, 30), ("Wing", 30, None), (None, 31, None)]),
         ("bronze/lineups/7.json", 2, 3, [("Centre", 4, None), ("Anchor", 4, 9), ("Wing", 0, None), ("Back", None, None)])],
        "file_path string, delivery_id long, player_id long, "
        "positions array<struct<position:string,from_minute:int,to_minute:int>>")
    assert_same_rows(passes.pass_network_by_position(events, lineups).collect(), [
        ("Red", "Keeper", "Back", 2, 1), ("Red", "Keeper", "Wing", 1, 1), ("Red", "Keeper", "Anchor", 1, 1),
        ("Red", "Keeper", None, 2, 2)])


def test_shots_credit_the_last_two_passes_of_their_possession(spark):
    """Made-up match: two shots share Bea's pass; a failed pass and another team's pass set up nothing."""
    def move(index, kind, player, team=1, possession=1, outcome=None):
        return (f"e{index}", "bronze/events/7.json", 1, index, possession, (kind,), (team,), (player,),
                (outcome,) if kind == "Pass" else None)

    rows = [move(1, "Pass", "Ana"), move(2, "Pass", "Bea"), move(2, "Pass", "Bea"), move(3, "Pass", "Cam", outcome=("Out",)),
            move(4, "Pass", "Eli", team=2), move(5, "Shot", "Cam"), move(6, "Shot", "Cam"),
            move(7, "Pass", "Dan", possession=2), move(8, "Shot", "Ana", possession=2), move(9, "Shot", "Ana", possession=3)]
    events = spark.createDataFrame(
        rows, "event_id string, file_path string, delivery_id long, index int, possession int, type struct<name:string>, "
        "team struct<id:long>, player struct<name:string>, pass struct<outcome:struct<name:string>>")
    assert_same_rows(passes.shot_creating_passes(events).collect(), [("Bea", 2, 0), ("Ana", 0, 2), ("Dan", 1, 0)])
