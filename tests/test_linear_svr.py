"""The all-candidates linear SVR reaches the optimum of its objective on built rows.

The rows are made up for the test: a linear margin with noise, uneven
weights, and a few far outliers that the epsilon-insensitive loss must not
chase.
"""

import random

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from matchcast.operators.models import LinearSVRModel, fit_linear_svr, svr_objective

GRID = [{"C": 0.1, "epsilon": 0.0}, {"C": 1.0, "epsilon": 0.5}, {"C": 5.0, "epsilon": 2.0}]


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(11)
    data = []
    for i in range(1500):
        x = [rng.gauss(0, 1) for _ in range(3)]
        y = 3 * x[0] - 2 * x[1] + 0.5 + rng.gauss(0, 1)
        if i % 300 == 0:
            y += 60.0
        data.append((Vectors.dense(x), float(y), float(rng.choice([1.0, 1.0, 3.0]))))
    return spark.createDataFrame(data, ["features", "label", "weight"]).repartition(4).cache()


def test_each_candidate_is_a_minimum(rows):
    models = fit_linear_svr(rows, GRID, max_iter=200)
    rng = np.random.default_rng(5)
    for model, g in zip(models, GRID):
        coef = np.array(model.getOrDefault(model.coefficients) + [model.getOrDefault(model.intercept)])
        best = svr_objective(rows, model, g["C"], g["epsilon"])
        for _ in range(6):
            step = rng.normal(size=coef.size) * 0.05
            moved = coef + step
            other = LinearSVRModel(coefficients=list(map(float, moved[:-1])),
                                   intercept=float(moved[-1]))
            assert svr_objective(rows, other, g["C"], g["epsilon"]) >= best * (1 - 1e-6)


def test_candidates_fitted_together_match_fitted_alone(rows):
    together = fit_linear_svr(rows, GRID, max_iter=200)
    alone = fit_linear_svr(rows, [GRID[1]], max_iter=200)[0]
    a = np.array(together[1].getOrDefault(together[1].coefficients))
    b = np.array(alone.getOrDefault(alone.coefficients))
    assert np.allclose(a, b, atol=1e-9)


def test_unconverged_candidates_are_named(rows):
    with pytest.raises(RuntimeError, match="'C': 5.0"):
        fit_linear_svr(rows, GRID, max_iter=2)


def test_many_rows_need_few_passes(spark):
    random = np.random.default_rng(3)
    x = random.normal(size=(20_000, 3))
    y = x @ [3, -2, 1] + random.normal(size=len(x)) * 5
    many = spark.createDataFrame([(Vectors.dense(a), float(b), 1.0) for a, b in zip(x, y)], ["features", "label", "weight"])
    found = fit_linear_svr(many, GRID, max_iter=30)
    assert all(np.allclose(m.getOrDefault(m.coefficients), [3, -2, 1], atol=0.2) for m in found)
