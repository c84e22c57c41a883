"""Backtests, calibrated chances and graded forecasts against direct computation on small tables."""

import numpy as np
import pytest

from matchcast.operators import backtests, calibration, grading
from matchcast.operators import scoring as S
from matchcast.operators.knockout import STAGE_COLUMNS

SLOTS = ("bracket_id long, game_id long, season int, round int, status string, home_team_id long, away_team_id long, home_seed int, "
         "away_seed int, home_score int, away_score int, home_winner boolean, away_winner boolean")


def weighted_fit(x, y, w):
    """Least squares with an intercept, solved on the rows themselves."""
    rows = np.column_stack([x, np.ones(len(x))]) * np.sqrt(w)[:, None]
    return np.linalg.lstsq(rows, y * np.sqrt(w), rcond=None)[0]


def test_backtest_equals_a_fit_of_every_fold(spark):
    """NULLs, a feature without early values, one with a single value and one season without games of its own."""
    rng = np.random.default_rng(3)
    rows = []
    for i in range(600):
        season = 2018 + i % 6 + (i % 6 > 3)
        a, b = float(rng.normal()), float(rng.integers(0, 5))
        rows.append((season, int(rng.normal(4 * a - b, 5)), 3.0 if i % 5 == 0 else 1.0, a if i % 7 else None, b if i % 4 else None,
                     float(rng.normal()) if season > 2022 else None, 1.0 if season < 2022 or i % 2 else 2.0))
    table = spark.createDataFrame(rows, "season int, label int, weight double, a double, b double, late double, same double")
    sets = {"one": ["a"], "two": ["a", "b"], "all": ["a", "b", "late", "same"]}
    found = {(r["fold"], r["feature_set"]): r for r in backtests.backtest_feature_sets(table, sets, 3).collect()}
    data = np.array([[np.nan if v is None else v for v in r] for r in rows], float)
    assert len(found) == 9
    for fold, cutoff in enumerate((2021, 2023, 2024)):
        train, test = data[data[:, 0] < cutoff], data[data[:, 0] == cutoff]
        for name, columns in sets.items():
            x, x_test = [], []
            for k in (3 + ["a", "b", "late", "same"].index(c) for c in columns):
                if np.isnan(train[:, k]).all():
                    continue
                fill = np.nanmedian(train[:, k])
                filled = np.where(np.isnan(train[:, k]), fill, train[:, k])
                if len(set(filled)) > 1:
                    x.append(filled)
                    x_test.append(np.where(np.isnan(test[:, k]), fill, test[:, k]))
            fit = weighted_fit(np.column_stack(x), train[:, 1], train[:, 2])
            predicted = np.column_stack([*x_test, np.ones(len(test))]) @ fit
            p, y, r = 1 / (1 + np.exp(-predicted / 10)), test[:, 1] > 0, found[fold, name]
            assert (r["cutoff_season"], r["n_games"]) == (cutoff, len(test))
            assert r["mae"] == pytest.approx(np.abs(predicted - test[:, 1]).mean(), abs=1e-8)
            assert r["brier"] == pytest.approx(((p - y) ** 2).mean(), abs=1e-8)
            assert r["accuracy"] == pytest.approx(((p > 0.5) == y).mean())


def test_backtest_of_one_season_is_empty(spark):
    table = spark.createDataFrame([(2020, 1, 1.0, 2.0)], "season int, label int, weight double, a double")
    assert backtests.backtest_feature_sets(table, {"one": ["a"]}).collect() == []


def never_falling(x, y):
    """The closest never-falling function at each distinct x, by its min-max formula."""
    points = sorted(set(x))
    means = [[np.mean([b for a, b in zip(x, y) if low <= a <= high]) if low <= high else None for high in points] for low in points]
    return points, [max(min(means[i][j] for j in range(k, len(points))) for i in range(k + 1)) for k in range(len(points))]


@pytest.mark.parametrize("shift", [0.0, 12.5])
def test_calibrated_chances_are_the_closest_never_falling_ones(spark, shift):
    rng = np.random.default_rng(8)
    rows = [(i, 2020 + i % 3, float(rng.normal(s, 12)), s + shift, 0.5) for i, s in enumerate(rng.integers(-9, 10, 240).astype(float).tolist())]
    scored = spark.createDataFrame(rows, "id long, season int, actual double, predicted double, p double")
    found = calibration.compare_calibration(scored).orderBy("fold").collect()
    assert [(r["fold"], r["cutoff_season"], r["n_games"]) for r in found] == [(0, 2021, 80), (1, 2022, 80)]
    for r in found:
        train, test = [g for g in rows if g[1] < r["cutoff_season"]], [g for g in rows if g[1] == r["cutoff_season"]]
        spreads = [g[3] for g in train]
        x, y = never_falling([*spreads, max(spreads), min(spreads)], [*(g[2] > 0 for g in train), 0, 1])
        p, won = np.interp([g[3] for g in test], x, y), np.array([g[2] > 0 for g in test])
        assert r["calibrated_brier"] == pytest.approx(((p - won) ** 2).mean())
        assert r["calibrated_log_loss"] == pytest.approx(-np.log(np.where(won, p, 1 - p)).mean())
        assert (r["fixed_brier"], r["fixed_log_loss"]) == (pytest.approx(0.25), pytest.approx(np.log(2)))


def test_stages_are_graded_for_finished_tournaments_only(spark):
    slots = spark.createDataFrame([
        (1, 1, 2020, 2, "post", 10, 11, 1, 2, 5, 4, None, None), (1, 2, 2020, 6, " Post ", 10, 12, 1, 1, 5, 9, True, False),
        (2, 3, 2020, 6, "in", 10, 12, 1, 1, 5, 9, None, None), (3, 4, 2021, 6, "post", None, 12, 1, 1, 9, 5, None, None)], SLOTS)
    entrants = [(b, t, *[p] * len(STAGE_COLUMNS)) for b in (1, 2, 3) for t, p in ((10, 0.8), (11, 0.4), (12, 0.0), (13, 1.0))]
    table = spark.createDataFrame(entrants, ["bracket_id", "team_id", *STAGE_COLUMNS])
    found = {r["stage"]: r for r in grading.grade_stages(table, slots).collect()}
    assert set(found) == set(range(2, 8)) and {(r["season"], r["brackets"], r["teams"]) for r in found.values()} == {(2020, 1, 4)}
    reached = {2: (1, 1, 0, 0), 3: (0, 0, 0, 0), 6: (1, 0, 1, 0), 7: (1, 0, 0, 0)}
    for stage, truth in reached.items():
        p, y = np.array([0.8, 0.4, 0.0, 1.0]), np.array(truth)
        clipped = p.clip(1e-7, 1 - 1e-7)
        assert found[stage]["brier"] == pytest.approx(((p - y) ** 2).mean())
        assert found[stage]["log_loss"] == pytest.approx(-np.log(np.where(y, clipped, 1 - clipped)).mean())
        assert found[stage]["base_brier"] == pytest.approx(y.mean() * (1 - y.mean()))


def test_seeds_know_earlier_seasons_only_and_sides_do_not_matter(spark):
    games = [  # season, teams, seeds, scores; team 99 has no features
        (2020, 1, 2, 1, 16, 70, 60), (2020, 3, 99, 16, 1, 80, 60), (2021, 2, 1, 16, 1, 50, 70), (2021, 1, 3, 4, 4, 50, 60),
        (2022, 1, 2, 1, 16, 50, 70), (2022, 1, 99, 1, 16, 90, 70), (2022, 1, 2, None, 16, 90, 70), (2022, 1, 2, 1, 16, 70, 70)]

    def slots(swap):
        rows = []
        for i, (season, a, b, seed_a, seed_b, x, y) in enumerate(games):
            sides = ((b, a, seed_b, seed_a, y, x) if swap else (a, b, seed_a, seed_b, x, y))
            rows.append((season, i, season, 1, "post", *sides, None, None))
        return spark.createDataFrame(rows, SLOTS)

    wins = {1: 0.8, 2: 0.5, 3: 0.6}
    features = spark.createDataFrame([(t, s, w) for t, w in wins.items() for s in (2020, 2021, 2022)],
                                     "team_id long, season int, win_percentage double")

    def chance(a, b):
        ab, ba = 3 + 30 * (wins[a] - wins[b]), 3 + 30 * (wins[b] - wins[a])
        return (1 / (1 + np.exp(-ab / 10)) + 1 / (1 + np.exp(ba / 10))) / 2

    expected = {2020: [(chance(1, 2), 1 / 2)], 2021: [(chance(1, 2), 2 / 4), (chance(3, 1), 0.5)], 2022: [(chance(2, 1), 1 - 3 / 5)]}
    for swap in (False, True):
        found = {r["season"]: r for r in grading.model_vs_seeds(slots(swap), features, S.StandInModel()).collect()}
        assert set(found) == set(expected)
        for season, pairs in expected.items():
            model, seed = -np.log(np.array(pairs)).T
            r = found[season]
            assert (r["games"], r["model_log_loss"], r["seed_log_loss"]) == (len(pairs), pytest.approx(model.mean()), pytest.approx(seed.mean()))
            assert r["gain"] == pytest.approx((seed - model).mean())
            error = np.std(seed - model, ddof=1) / np.sqrt(len(pairs)) if len(pairs) > 1 else None
            assert r["std_error"] == (error if error is None else pytest.approx(error))
