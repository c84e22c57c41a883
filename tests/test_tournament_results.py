"""A whole forecast by hand: four placed teams, one undecided play-in and one bye.

Only teams 1 and 2 have features, so every other pair is even.
"""

import math
from types import SimpleNamespace

import pytest

from matchcast.operators import knockout as K
from matchcast.plans.knockout import Tournament

SLOT = """game_id long, bracket_id long, season int, round int, bracket_location int, region_label string,
home_team_id long, home_team_name string, home_seed int, away_team_id long, away_team_name string, away_seed int"""
LONG_NAME = "University of the Northern Lakes"


@pytest.fixture(scope="module")
def bracket(spark):
    return spark.createDataFrame([
        (1, 9, 2025, 0, 1, None, 101, "East", 16, 102, "West", 15),
        (2, 9, 2025, 1, 1, "sent", 1, LONG_NAME, 1, None, None, None),
        (3, 9, 2025, 1, 2, None, 2, "Hill", 8, 3, "Dale", None),
        (4, 9, 2025, 1, 9, None, 4, "Shore", 1, 0, None, None),
        (5, 9, 2025, 2, 1, None, None, None, None, None, None, None),
    ], SLOT)


@pytest.fixture(scope="module")
def tournament(spark, bracket):
    features = spark.createDataFrame([(1, 2025, 0.8), (2, 2025, 0.5)], "team_id long, season int, win_percentage double")
    t = Tournament(SimpleNamespace(bracket=bracket, team_features=features))
    t.table = t.table.cache()
    return t


@pytest.fixture(scope="module")
def favoured():
    """Team 1's neutral-site chance against team 2: margins of 12 at home and 6 away."""
    return sum(1 / (1 + math.exp(-margin / 10)) for margin in (12, 6)) / 2


def test_games_sides_and_participants(bracket):
    profile = {(r["round"], r["region"]): (r["games"], r["open_home"], r["open_away"]) for r in K.bracket_profile(bracket).collect()}
    assert profile == {(0, None): (1, 0, 0), (1, 0): (2, 0, 1), (1, 1): (1, 0, 1), (2, None): (1, 1, 1)}
    assert {r["team_id"] for r in K.bracket_participants(bracket).collect()} == {1, 2, 3, 4, 101, 102}


def test_every_pair_in_both_orientations(tournament, favoured):
    pairs = {(r["team_a"], r["team_b"]) for r in tournament.pairs.collect()}
    assert len(pairs) == tournament.pairs.count() == 15 and all(a < b for a, b in pairs)
    chances = {(r["team_a"], r["team_b"]): r["p"] for r in tournament.pair_probabilities.collect()}
    assert len(chances) == 30 and chances.pop((1, 2)) == pytest.approx(favoured) and chances.pop((2, 1)) == pytest.approx(1 - favoured)
    assert set(chances.values()) == {0.5}


def test_advancement_by_hand(tournament, favoured):
    rows = {r["team_id"]: r for r in tournament.table.collect()}
    final = {1: (favoured + 0.5) / 8, 2: (1.5 - favoured) / 8, 3: 1 / 8, 4: 1 / 2, 101: 1 / 16, 102: 1 / 16}
    second = {1: 0.5, 2: 0.5, 3: 0.5, 4: 1.0, 101: 0.25, 102: 0.25}
    for team, row in rows.items():
        assert row["p_r64"] == (0.5 if team > 100 else 1.0) and row["p_r32"] == pytest.approx(second[team])
        assert row["p_r16"] == row["p_r8"] == row["p_r4"] == pytest.approx(final[team] * 2)
        assert row["p_final"] == row["p_champion"] == pytest.approx(final[team])
    assert sorted(rows, key=lambda team: rows[team]["position"]) == [101, 102, 1, 2, 3, 4]
    assert rows[102]["seed"] == 16 and rows[102]["region"] == "First Four"


def test_audit_reports_incomplete_totals(tournament):
    checks = {r["check"]: (round(r["total"], 9), r["expected"], r["passed"]) for r in K.probability_audit(tournament.table).collect()}
    assert checks == {"champion": (1.0, 1.0, True), "final_four": (2.0, 4.0, False), "first_round": (5.0, 64.0, False)}


def test_contenders_with_ties(tournament):
    ranked = K.top_contenders(tournament.table, 5).orderBy("rank").collect()
    assert [r["team_id"] for r in ranked] == [4, 1, 3, 2, 101]


def test_display_rows(tournament, bracket):
    shown = {r["order"]: (r["team_name"], r["pct_r32"], r["pct_r16"], r["pct_champion"]) for r in K.forecast_view(tournament.table).collect()}
    assert shown[1] == ("East", "25.0%", "12.5%", "6.2%") and shown[6] == ("Shore", "100.0%", "100.0%", "50.0%")
    lines = [tuple(r)[2:] for r in K.bracket_view(bracket).orderBy("line").collect()]
    assert lines == [("Region 1", "1", LONG_NAME[:27], "?", "TBD"), ("Region 1", "8", "Hill", "?", "Dale"),
                     ("Region 2", "1", "Shore", "?", "TBD"), ("First Four", "16", "East", "15", "West")]
