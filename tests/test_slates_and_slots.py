"""Slates, picks and tournament structure on small slot tables that are made up for the test."""

import datetime as dt
import math

import pytest

from matchcast.functions.columns import spread_label
from matchcast.operators import knockout as K
from matchcast.operators import scoring as S
from matchcast.operators.models import MedianImputerModel
from matchcast.operators.metrics import permutation_importance

SLOT = """game_id long, bracket_id long, season int, round int, bracket_location int, date timestamp_ntz, status string,
home_team_id long, home_team_name string, home_seed int, home_score int, home_winner boolean,
away_team_id long, away_team_name string, away_seed int, away_score int, away_winner boolean"""


def slot(game, round_, location, home, away, day=20, status="pre", scores=(None, None), won=None):
    return (game, 1, 2025, round_, location, dt.datetime(2025, 3, day, 19), status,
            home, f"T{home}", 1, scores[0], won, away, f"T{away}", 16, scores[1], None if won is None else not won)


@pytest.fixture(scope="module")
def bracket(spark):
    return spark.createDataFrame([
        slot(1, 0, 1, 101, 102, day=18, status=" Post ", scores=(70, 60), won=True),
        slot(2, 0, 2, 103, 104, day=18),
        slot(3, 0, 3, 11, 105, day=18),             # its winner, 11, is already placed
        slot(10, 1, 1, 11, None, status="post", scores=(80, 70)),
        slot(11, 1, 2, 12, 13, status="post", scores=(60, 61)),
        slot(12, 1, 9, 0, 14, day=21),
        slot(13, 1, 10, 15, 16, day=21, status="post", scores=(66, 50), won=True),
        slot(14, 1, 11, 17, 18, day=21),
    ], SLOT)


@pytest.fixture(scope="module")
def features(spark):
    shares = {101: 0.5, 102: 0.5, 12: 0.9, 13: 0.4, 15: 0.6, 16: None, 17: 0.7}
    return spark.createDataFrame([(t, 2025, w) for t, w in shares.items()], "team_id long, season int, win_percentage double")


@pytest.fixture(scope="module")
def predictions(spark, bracket, features):
    pace = spark.createDataFrame([(12, 2025, 150.0), (13, 2025, 141.0), (15, 2025, 150.0)],
                                 "team_id long, season int, conf_pace double")
    return S.slate_predictions(S.select_slate(bracket, 2025), features, S.StandInModel(), pace).cache()


def ids(df):
    return sorted(r["game_id"] for r in df.collect())


def test_slate_filters(bracket):
    assert ids(S.select_slate(bracket, 2025)) == [1, 2, 3, 11, 13, 14]
    assert ids(S.select_slate(bracket, 2025, round_=0)) == [1, 2, 3]
    assert ids(S.select_slate(bracket, 2025, date="2025-03-21")) == [13, 14]
    assert ids(S.select_slate(bracket, 2025, status="POST")) == [1, 11, 13]
    assert ids(S.select_slate(bracket, 2024)) == []


def test_slate_predictions(bracket, predictions):
    rows = {r["game_id"]: r for r in predictions.collect()}
    assert sorted(rows) == [1, 11, 13]              # the others have a team without features
    assert ids(S.skipped_games(S.select_slate(bracket, 2025), predictions)) == [2, 3, 14]
    win = lambda spread: 1 / (1 + math.exp(-spread / 10))
    p = (win(3 + 15) + win(15 - 3)) / 2
    assert rows[11]["spread"] == 15.0 and rows[11]["team_a_prob"] == round(p, 4)
    assert rows[11]["team_b_prob"] == round(1 - p, 4) and rows[11]["confidence"] == "LOCK"
    assert rows[11]["predicted_total"] == 145.5 and rows[11]["round_name"] == "Round of 64"
    assert rows[13]["spread"] == 3.0 and rows[13]["predicted_total"] == 140.0 and rows[13]["confidence"] == "TOSS-UP"
    assert rows[1]["team_a_prob"] == rows[1]["team_b_prob"] == 0.5 and rows[1]["round_name"] == "First Four"


def test_picks_and_grades(bracket, predictions):
    picks = S.pick_winners(predictions)
    assert {r["game_id"]: r["pick_team_id"] for r in picks.collect()} == {1: 101, 11: 12, 13: 15}
    graded = {r["game_id"]: (r["winner_team_id"], r["correct"]) for r in S.grade_picks(picks, bracket).collect()}
    assert graded == {1: (101, True), 11: (13, False), 13: (15, True)}


def test_tiers_and_display_rows(spark, bracket, predictions):
    assert tuple(S.tier_counts(predictions).first()) == (1, 0, 2, 3)
    assert tuple(S.tier_counts(predictions.limit(0)).first()) == (0, 0, 0, 0)
    shown = {r["game_id"]: tuple(r)[1:] for r in S.slate_view(predictions, S.pick_winners(predictions), bracket).collect()}
    assert shown[11] == ("(1) T12 vs (16) T13", "T12", "81.3%", "T12 -15.0")
    assert shown[1] == ("(1) T101 vs (16) T102", "T101", "50.0%", "T101 -0.0")
    lines = spark.createDataFrame([("North Shore", "East  Hill ", 0.5), ("North Shore", "East  Hill ", -3.5)], "h string, a string, s double")
    assert [r[0] for r in lines.select(spread_label("h", "a", "s")).collect()] == ["Shore -0.5", "Hill -3.5"]


def test_play_ins_take_open_slots_by_location(bracket):
    assert ids(K.active_playins(bracket)) == [1, 2]
    rows = K.assign_playins(bracket).orderBy("ordinal").collect()
    assert [(r["playin_game_id"], r["slot_game_id"]) for r in rows] == [(1, 10), (2, 12)]


def test_positions_and_entrants(bracket):
    places = {r["game_id"]: (r["region_label"], r["position"]) for r in K.bracket_positions(bracket).collect()}
    assert places == {10: ("Region 1", 0), 11: ("Region 1", 2), 12: ("Region 2", 16), 13: ("Region 2", 18), 14: ("Region 2", 20)}
    field = {r["team_id"]: r for r in K.entrants(K.entrant_slots(bracket)).collect()}
    assert sorted(field) == [11, 12, 13, 14, 15, 16, 17, 18, 101, 102, 103, 104]
    assert field[102]["region"] == "First Four" and field[102]["seed"] == 1 and field[102]["playin_only"]
    assert field[14]["region"] == "Region 2" and field[14]["seed"] == 16


def test_incomplete_brackets_are_reported(bracket):
    checks = {r["check"]: (r["passed"], r["detail"]) for r in K.validate_bracket(bracket).collect()}
    assert checks == {"playins": (False, 3), "first_round": (False, 5), "regions": (False, 2), "region_games": (False, 2),
                      "seeds": (False, 14), "open_slots": (True, 2)}


def test_absent_features_take_the_training_median(spark):
    model = MedianImputerModel(inputCols=["a", "b"], values=[1.5, 2.5])
    rows = model.transform(spark.createDataFrame([(None,), (4.0,)], "a double")).collect()
    assert sorted((r["a"], r["b"]) for r in rows) == [(1.5, 2.5), (4.0, 2.5)]


def test_shuffling_a_feature_costs_its_share_of_the_fit(spark):
    rows = spark.range(4000).selectExpr("id", "double(id % 7) AS used", "double(id % 5) AS unused", "double(id % 7) AS actual")
    found = permutation_importance(rows, ["used", "unused"], lambda df: df["used"], repeats=3, bucket_rows=500)
    means = {r["feature"]: r["importance_mean"] for r in found.collect()}
    assert means["unused"] == pytest.approx(0, abs=1e-9) and means["used"] == pytest.approx(2, abs=0.1)


def test_shuffled_columns_move_between_tasks_once(spark, capsys):
    rows = spark.range(100).selectExpr("id", "double(id % 7) AS actual", "double(id % 7) AS used", "double(id % 3) AS unused")
    permutation_importance(rows, ["used", "unused"], lambda df: df["used"], repeats=3).explain("simple")
    plan = capsys.readouterr().out
    assert plan.count("hashpartitioning(bucket") == 1 and "Window" not in plan and "Join" not in plan
