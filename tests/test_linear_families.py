"""Penalised linear fits against an independent solver, and the order of ranked models."""

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from matchcast.operators import linear, selection


def _descended(gram, target, absolute, squared, steps=200_000):
    """Accelerated proximal gradient, a slow but independent way to the same minimum."""
    rate = 1 / (np.linalg.eigvalsh(gram)[-1] + squared)
    b = ahead = np.zeros(len(gram))
    for k in range(steps):
        new = ahead - rate * (gram @ ahead + squared * ahead - target)
        new = np.sign(new) * np.maximum(np.abs(new) - rate * absolute, 0)
        ahead, b = new + k / (k + 3) * (new - b), new
    return b


@pytest.mark.parametrize("family,params", [
    ("lasso", {"alpha": 0.001}), ("lasso", {"alpha": 1.0}), ("elastic_net", {"alpha": 0.001, "l1_ratio": 0.1}),
    ("elastic_net", {"alpha": 0.1, "l1_ratio": 0.9}), ("ridge", {"alpha": 10.0})])
def test_solutions_reach_the_optimum(spark, family, params):
    random = np.random.default_rng(5)
    home, away = random.normal(size=(2, 400, 4))
    x = np.column_stack([home, away, home - away])
    y = (home - away) @ [5, 1, 0, 2] + random.normal(size=400) * 10
    w = random.choice([1.0, 3.0], 400)
    rows = spark.createDataFrame([(Vectors.dense(a), float(b), float(c)) for a, b, c in zip(x, y, w)], ["features", "label", "weight"])
    total = linear.moments(rows)
    absolute, squared = linear.penalties(family, params, w.sum())
    found, intercept = linear.solve(total, absolute, squared)
    centred, labels = x - np.average(x, 0, w), y - np.average(y, 0, w)
    gram, target = (centred * w[:, None]).T @ centred / w.sum(), (centred * w[:, None]).T @ labels / w.sum()

    def objective(b):
        return np.average((labels - centred @ b) ** 2, weights=w) / 2 + absolute * np.abs(b).sum() + squared / 2 * b @ b

    assert objective(found) <= objective(_descended(gram, target, absolute, squared, 20_000)) + 1e-6
    assert np.isclose(linear.mean_squared_error(total, found, intercept), np.average((y - x @ found - intercept) ** 2, weights=w))


def test_families_are_ranked_by_mean_log_loss(spark):
    folds = [("a", 0, 2020, 10, 9.0, 12.0, 0.6, 0.2, 0.7, 0.7), ("a", 1, 2021, 10, 9.0, 12.0, 0.4, 0.2, 0.7, 0.8),
             ("b", 0, 2020, 10, 8.0, 11.0, 0.45, 0.2, 0.8, 0.9), ("b", 1, 2021, 10, 8.0, 11.0, 0.45, 0.2, 0.8, 0.7)]
    ranked = {r["model"]: r for r in selection.summarize_folds(spark.createDataFrame(folds, selection.BACKTEST_SCHEMA)).collect()}
    assert (ranked["b"]["rank"], ranked["a"]["rank"]) == (1, 2)
    assert np.isclose(ranked["a"]["log_loss_mean"], 0.5) and np.isclose(ranked["a"]["log_loss_std"], np.std([0.6, 0.4], ddof=1))
