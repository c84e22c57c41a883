"""Tuning, backtests, selection and stored results on a league whose best model is known.

Each season plays every combination of two balanced features ``x`` and ``z``
twice, once in the tournament window. The margin is ``4 + 3x - 2z``, plus a part that
no linear model can fit, so coefficients and errors follow by hand.
"""

import glob
import math
import os
from types import SimpleNamespace

import pytest

from matchcast.operators import models, selection
from matchcast.plans import training

SCHEMA = "id long, season int, label double, weight double, in_window boolean, x double, z double, same double"


def league(spark, unexplained, seasons=range(2020, 2025)):
    rows = []
    for season in seasons:
        for window in (False, True):
            for x in (-1.0, 1.0):
                for z in (-1.0, 1.0):
                    rows.append((len(rows), season, 4 + 3 * x - 2 * z - unexplained * x * z, 3.0 if window else 1.0, window,
                                 x, z, None if len(rows) % 3 == 0 else 5.0))
    return SimpleNamespace(spark=spark, wide_training=spark.createDataFrame(rows, SCHEMA), feature_names=["x", "z", "same"])


@pytest.fixture(scope="module")
def noisy(spark):
    return training.Trainer(league(spark, 4.0), folds=2, families=("ols", "ridge", "lasso"))


@pytest.fixture(scope="module")
def exact(spark):
    return training.Trainer(league(spark, 0.0), folds=2, families=training.LINEAR)


@pytest.fixture
def use(monkeypatch):
    return lambda trainer: monkeypatch.setattr(training.Trainer, "of", lambda *args, **kwargs: trainer)


def win(margin):
    return 1 / (1 + math.exp(-margin / 10))


def test_grid_errors_follow_the_shrinkage(noisy):
    rows = noisy.grid("ridge")[0].collect()
    weight = 3 * 16     # three seasons before the validation season, each with a weight of 16
    assert noisy.split[2] == 2023 and len(rows) == len(models.GRIDS["ridge"])
    for rank, row in enumerate(sorted(rows, key=lambda r: r["params"]["alpha"]), 1):
        lost = 1 - 1 / (1 + row["params"]["alpha"] / weight)
        assert row["mse"] == pytest.approx(16 + 13 * lost**2) and row["rmse"] == pytest.approx(math.sqrt(row["mse"]))
        assert row["rank"] == rank
    assert noisy.grid("ridge")[1] == {"alpha": 0.01}


def test_combined_results_keep_every_candidate(noisy):
    counts = {r["model"]: r["count"] for r in noisy.grid_results().groupBy("model").count().collect()}
    assert counts == {"ols": 1, "ridge": 8, "lasso": 8}


def test_backtest_metrics_by_hand(noisy):
    folds = {r["fold"]: r for r in noisy.backtest.filter("model = 'ols'").collect()}
    assert {f: r["cutoff_season"] for f, r in folds.items()} == {0: 2023, 1: 2024}
    # Predicted 5, 9, -1, 3 for actual margins of 1, 13, 3, -1.
    chances = [win(5), win(9), win(-1), 1 - win(3)]
    for r in folds.values():
        assert r["n_games"] == 8 and r["mae"] == pytest.approx(4) and r["rmse"] == pytest.approx(4)
        assert r["log_loss"] == pytest.approx(-sum(map(math.log, chances)) / 4)
        assert r["brier"] == pytest.approx(sum((1 - p) ** 2 for p in chances) / 4)
        assert r["accuracy"] == 0.5 and r["roc_auc"] == pytest.approx(2 / 3)


def test_exact_fit_is_chosen_and_explained(spark, exact, use):
    use(exact)
    assert exact.chosen == "ols"
    rows = training.linear_feature_importance(spark, "").orderBy("position").collect()
    assert [r["feature"] for r in rows] == ["x", "z", "same"]
    assert [r["coefficient"] for r in rows] == pytest.approx([3, -2, 0], abs=1e-6)
    assert [r["importance"] for r in rows] == pytest.approx([3, 2, 0], abs=1e-6)
    assert [r["feature"] for r in training.top_features(spark, "", k=2).orderBy("position").collect()] == ["x", "z"]


def test_baseline_margins_of_later_games(spark, exact, use):
    use(exact)
    rows = training.fit_ols(spark, "").collect()
    assert len(rows) == 8 and {r["season"] for r in rows} == {2024}
    assert [r["predicted"] for r in rows] == pytest.approx([r["actual"] for r in rows], abs=1e-6)


def test_holdout_is_the_target_seasons_tournament(exact):
    model = exact.refit("ols")
    row = selection.holdout_metrics(model, exact.frame, "ols", 2024).first()
    assert (row["model"], row["n_games"], row["accuracy"], row["roc_auc"]) == ("ols", 4, 1.0, 1.0)
    assert row["mae"] == pytest.approx(0, abs=1e-6)
    assert selection.holdout_metrics(model, exact.frame, "ols", 2030).isEmpty()


def test_missing_and_constant_features_are_scaled(spark, exact, use):
    use(exact)
    filled = training.impute_median(spark, "").filter("feature = 'same'").collect()
    assert {r["value"] for r in filled} == {5.0} and sum(r["imputed"] for r in filled) == 14
    scaled = {(r["feature"], r["mean"], r["scale"], abs(r["scaled"])) for r in training.standardize(spark, "").collect()}
    assert scaled == {("x", 0.0, 1.0, 1.0), ("z", 0.0, 1.0, 1.0), ("same", 5.0, 1.0, 0.0)}


def test_training_job_stores_its_results(spark, exact, use, scratch):
    use(exact)
    comparison = training.train_linear_model(spark, "", scratch)
    assert {r["model"] for r in comparison.collect()} == set(training.LINEAR)
    loaded = models.load_model(os.path.join(scratch, "model"))
    assert models.feature_names(loaded) == ["x", "z", "same"]
    again = selection.scored_frame(loaded, exact.frame).collect()
    assert [r["predicted"] for r in again] == pytest.approx([r["actual"] for r in again], abs=1e-6)
    for name in ("holdout_metrics", "feature_importance", "model_comparison", "grid_search/ridge"):
        files = glob.glob(os.path.join(scratch, name, "*.csv"))
        assert files and "," in open(files[0]).readline()
    ridge = spark.read.option("header", True).option("escape", '"').csv(os.path.join(scratch, "grid_search", "ridge"))
    assert ridge.count() == 8 and ridge.filter("params = '{\"alpha\":0.01}'").count() == 1


def test_two_models_are_compared_without_moving_games(noisy):
    first, second = noisy.refit("ols"), models.fit_family(noisy.training_rows, "ridge", {"alpha": 500.0}, noisy.cols)
    found = training.compare_margins(first, second, noisy.frame)
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    rows = {r["id"]: r for r in found.collect()}
    assert found.columns == ["id", "predicted", "reloaded", "same"] and len(rows) == noisy.frame.count()
    for model, column in ((first, "predicted"), (second, "reloaded")):
        assert {r["id"]: r["predicted"] for r in selection.scored_frame(model, noisy.frame).collect()} \
            == pytest.approx({i: r[column] for i, r in rows.items()})
    assert not any(r["same"] for r in rows.values())
    assert all(r["same"] for r in training.compare_margins(first, first, noisy.frame).collect())
