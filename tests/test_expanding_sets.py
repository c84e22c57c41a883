"""Training sets that share their passes give what each gives alone.

The games are made up for the test: a season without polls, missing values, a constant
feature and weights of 1 and 3.
"""

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchcast.operators import linear, models, selection
from matchcast.operators.expanding import ExpandingSets

COLS = ["wins", "rank", "same"]


@pytest.fixture(scope="module")
def games(spark):
    rng = np.random.default_rng(4)
    rows = []
    for i in range(600):
        season, wins = 2018 + i % 6, float(rng.integers(0, 30))
        rank = None if season == 2018 or i % 5 == 0 else float(rng.normal() * 7)
        rows.append((i, season, wins - (rank or 0.0) + float(rng.normal()), float(rng.choice([1, 3])), i % 2 == 0,
                     None if i % 7 == 0 else wins + season % 2, rank, 0.5 if season < 2022 else 9.0))
    return spark.createDataFrame(rows, "id long, season int, label double, weight double, in_window boolean, wins double, rank double, same double").cache()


@pytest.mark.parametrize("cutoff", [2019, 2021, 2023])
def test_each_set_is_fitted_as_if_alone(games, cutoff):
    sets = ExpandingSets(games, COLS, [2019, 2021, 2023, 2024])
    early = games.filter(F.col("season") < cutoff)
    alone, shared = models.fit_preprocessing(early, COLS), sets.preprocessing(cutoff)
    assert models.feature_names(shared) == models.feature_names(alone) == (["wins", "same"] if cutoff == 2019 else COLS)
    for stage, name in ((0, "values"), (1, "means"), (1, "scales")):
        found, wanted = (m.stages[stage].getOrDefault(name) for m in (shared, alone))
        assert found == pytest.approx(wanted, rel=1e-9)
    later = games.filter(F.col("season").between(cutoff, {2019: 2020, 2021: 2022, 2023: 2023}[cutoff])).withColumn("weight", F.lit(1.0))
    assert np.allclose(sets.moments(cutoff), linear.moments(alone.transform(early)), atol=1e-7)
    assert np.allclose(sets.check_moments(cutoff), linear.moments(alone.transform(later)), atol=1e-7)


def test_more_folds_need_no_more_passes(spark, games):
    def jobs(folds):
        first = max(spark.sparkContext.statusTracker().getJobIdsForGroup(None))
        found = selection.backtest(games, {"ols": {}, "ridge": {"alpha": 1.0}}, COLS, folds)
        assert found.count() == 2 * folds
        return max(spark.sparkContext.statusTracker().getJobIdsForGroup(None)) - first

    assert jobs(5) <= jobs(1) + 8


def test_scored_margins_are_the_models_own(games):
    found = selection.backtest(games, {"ridge": {"alpha": 5.0}}, COLS, 1).first()
    model = models.fit_family(games.filter("season < 2023"), "ridge", {"alpha": 5.0}, COLS)
    error = selection.scored_frame(model, games.filter("season = 2023")).agg(F.avg(F.abs(F.col("actual") - F.col("predicted")))).first()[0]
    assert found["mae"] == pytest.approx(error) and found["cutoff_season"] == 2023
