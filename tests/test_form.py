"""Form, roster, ratings, drift and aligned features on small hand-made tables."""

import datetime as dt

import numpy as np
import pytest

from matchcast.operators import drift, form, ratings
from matchcast.operators import features as FE

GAMES = "id long, season int, date timestamp_ntz, home_team_id long, away_team_id long, home_score int, away_score int"
BALLOTS = "team struct<id:long>, request_season int, poll string, rank int, fetched_at timestamp_ntz"


def at(day, hour=12):
    return dt.datetime(2024, 1, day, hour)


def test_form_knows_only_earlier_days(spark):
    games = spark.createDataFrame([
        (1, 2023, at(1), 10, 20, 70, 60), (2, 2023, at(4, 9), 20, 10, 50, 50), (3, 2023, at(4, 20), 10, 30, 80, 70),
        (4, 2023, at(9), 30, 10, 60, 90), (5, 2024, at(20), 10, 20, 1, 2)], GAMES)
    ballots = spark.createDataFrame([
        ((10,), 2023, "ap", 7, at(1)), ((10,), 2023, " AP ", 5, at(3)), ((10,), 2023, "ap", 4, at(3)),
        ((10,), 2023, "ap", None, at(5)), ((10,), 2023, "coach", 1, at(5)), ((10,), 2023, "ap", 1, at(9)), ((30,), 2022, "ap", 2, at(1))],
        BALLOTS)
    found = {(r["id"], r["is_home"]): tuple(r)[4:] for r in form.pregame_form(games, ballots).collect()}
    assert len(found) == 10
    assert found[1, True] == (0, None, None, None, 26.0)
    assert found[2, False] == found[3, True] == (1, 1.0, 10.0, 3, 4.0)
    assert found[4, False] == (3, pytest.approx(2 / 3), pytest.approx(20 / 3), 5, 4.0)
    assert found[4, True] == (1, 0.0, -10.0, 5, 26.0)
    assert found[5, True] == (0, None, None, None, 26.0)


def test_form_does_not_change_with_later_results(spark):
    rng = np.random.default_rng(0)
    games = [(i, 2023, at(1 + i // 4), int(a), int(b), int(x), int(y)) for i, (a, b, x, y) in enumerate(
        zip(rng.integers(1, 4, 60), rng.integers(4, 7, 60), rng.integers(50, 90, 60), rng.integers(50, 90, 60)))]
    ballots = [((t,), 2023, "ap", int(rng.integers(1, 25)), at(d)) for t in range(1, 7) for d in range(1, 16, 3)]
    day = at(9, 0)

    def rows(games, ballots):
        return {tuple(r) for r in form.pregame_form(spark.createDataFrame(games, GAMES), spark.createDataFrame(ballots, BALLOTS)).collect()}

    early = {g[0] for g in games if g[2] < day}
    assert {r for r in rows(games, ballots) if r[0] in early} == rows([g for g in games if g[2] < day], [b for b in ballots if b[4] < day])


def test_roster_continuity(spark):
    lines = [  # player, team, season, fetched, games, points per game
        (1, 10, 2020, 1, 10, 5.0), (1, 10, 2020, 2, 10, 6.0), (2, 10, 2020, 1, 10, None), (3, 10, 2020, 1, 4, 10.0),
        (4, 20, 2020, 1, 1, 1.0), (1, 10, 2021, 1, 1, 1.0), (4, 10, 2021, 1, 1, 1.0), (5, 10, 2021, 1, 1, 1.0),
        (9, 30, 2020, 1, 0, 9.0), (9, 30, 2021, 1, 1, 1.0), (7, 10, 2023, 1, 1, 1.0)]
    table = spark.createDataFrame([((p,), (t,), s, at(f), g, x) for p, t, s, f, g, x in lines],
                                  "player struct<id:long>, team struct<id:long>, season int, fetched_at timestamp_ntz, games_played int, pts double")
    assert {tuple(r) for r in form.roster_continuity(table).collect()} == {(10, 2021, 3, 1, 2, 1, 0.6), (30, 2021, 1, 1, 0, 0, None)}


def test_ratings_solve_the_least_squares_problem(spark):
    """Two seasons, one with two groups of teams that never meet and one home side in most games."""
    rng = np.random.default_rng(2)
    games = [(2020, int(a), int(b), int(rng.integers(-20, 30))) for a, b in rng.integers(1, 7, (60, 2)) if a != b]
    games += [(2020, 50 + i % 2, 52, i) for i in range(4)] + [(2021, 1, 2 + i % 9, int(rng.integers(-9, 30))) for i in range(80)]
    found = {(r["season"], r["team_id"]): r for r in ratings.team_ratings(
        spark.createDataFrame(games, "season int, home_team_id long, away_team_id long, point_diff int")).collect()}
    for season in (2020, 2021):
        own = [g for g in games if g[0] == season]
        teams = sorted({t for g in own for t in g[1:3]})
        rows = np.array([[(t == g[1]) - (t == g[2]) for t in teams] + [1] for g in own], float)
        penalty = np.diag([1.0] * len(teams) + [0.0])
        solution = np.linalg.solve(rows.T @ rows + penalty, rows.T @ [g[3] for g in own])
        for team, rating in zip(teams, solution):
            r = found.pop((season, team))
            assert (r["rating"], r["home_advantage"]) == (pytest.approx(rating, abs=1e-3), pytest.approx(solution[-1], abs=1e-3))
            assert r["games"] == sum(team in g[1:3] for g in own)
    assert not found


def test_drift_is_the_largest_gap_between_distributions(spark):
    rng = np.random.default_rng(5)
    rows = [(2020 + i % 6, float(rng.integers(0, 9)) if i % 7 else None, float(rng.normal(i % 6)), None if i % 6 < 4 else 1.0, 2.0)
            for i in range(600)]
    table = spark.createDataFrame(rows, "season int, a double, b double, c double, same double")
    found = {r["feature"]: r for r in drift.feature_drift(table, ["a", "b", "c", "same"], 2024).collect()}
    for at_, name in ((1, "a"), (2, "b")):
        train, current = (np.array([r[at_] for r in rows if (r[0] >= 2024) == side and r[at_] is not None]) for side in (False, True))
        gap = max(abs((train <= v).mean() - (current <= v).mean()) for v in {*train, *current})
        assert found[name]["distance"] == pytest.approx(gap)
        assert (found[name]["mean_train"], found[name]["mean_current"]) == (pytest.approx(train.mean()), pytest.approx(current.mean()))
    assert (found["c"]["null_train"], found["c"]["null_current"], found["c"]["mean_train"], found["c"]["distance"]) == (1.0, 0.0, None, None)
    assert found["same"]["distance"] == 0.0
    later = drift.feature_drift(table, ["a"], 2000).first()
    assert (later["null_train"], later["distance"]) == (None, None)


def test_features_are_matched_by_name_and_filled(spark):
    rows = spark.createDataFrame([(1, 5.0, None, 9, "x"), (2, 6.0, 7.0, 9, "y")], "game long, b double, a double, late int, other string")
    found = FE.align_features(rows, "game", {"a": 1.5, "b": 2.5, "late": 3.5, "gone": 4.5}, frozenset({"late"})).orderBy("game").collect()
    assert [tuple(r) for r in found] == [(1, ["a", "b", "late", "gone"], [1.5, 5.0, 3.5, 4.5], 3),
                                         (2, ["a", "b", "late", "gone"], [7.0, 6.0, 3.5, 4.5], 2)]


def test_rating_steps_leave_pairings_in_place(spark):
    pairings = spark.createDataFrame([(2020, 1, 2, 1, 5.0)], "season int, home_team_id long, away_team_id long, n long, diff double")
    values = spark.createDataFrame([(2020, 1, 1.0), (2020, 2, 3.0), (2020, 0, 0.5)], "season int, node long, value double")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        products = ratings._products(pairings, values)
        assert "SortMergeJoin" not in products._jdf.queryExecution().executedPlan().toString()
        assert {r["node"]: r["product"] for r in products.collect()} == {1: -0.5, 2: 4.5, 0: -1.5}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
