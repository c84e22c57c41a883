"""Backtests of linear spread models on competing feature sets.

All folds and feature sets share the same passes over the games. Weighted
products of the features are summed once per season, with a flag beside each
feature that marks its NULLs. Whatever a fold fills in for a NULL, the products
of the filled features follow from these sums, so each model is solved on a small
matrix and only its few coefficients travel back to the games.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.operators import metrics as M
from matchcast.operators import models as MD
from matchcast.operators.selection import season_cutoffs


def game_form(games: DataFrame, form: DataFrame, columns: list[str]) -> DataFrame:
    """Games with both sides' values of ``form`` (one row per game and side) as home_ and away_ columns."""
    sides = form.groupBy("id").agg(*[F.max(F.when(F.col("is_home") == is_home, F.col(c))).alias(f"{side}_{c}")
                                     for side, is_home in (("home", True), ("away", False)) for c in columns])
    return games.join(sides, "id", "left")


def season_moments(rows: DataFrame, features: list[str]) -> dict[int, np.ndarray]:
    """Per season, weighted sums of products of (features with 0 for NULL, their NULL flags, 1, label)."""
    source = rows.filter(F.col("season").isNotNull()).select(
        F.col("season").cast("int").alias("season"), F.array(*[F.col(f).cast("double") for f in features]).alias("x"),
        F.col("label").cast("double").alias("y"), F.col("weight").cast("double").alias("w"))
    size = 2 * len(features) + 2
    i, j = np.triu_indices(size)

    def products(batches):
        totals = {}
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            x = batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(n, -1)
            empty = np.isnan(x)
            v = np.column_stack([np.where(empty, 0.0, x), empty, np.ones(n), batch.column("y").to_numpy()])
            season, w = batch.column("season").to_numpy(), batch.column("w").to_numpy()
            for s in np.unique(season):
                own = season == s
                totals[s] = totals.get(s, 0.0) + (v[own] * w[own, None]).T @ v[own]
        for s, total in totals.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(i), s, np.int32)), pa.array(i), pa.array(j), pa.array(total[i, j])], ["season", "i", "j", "v"])

    out: dict[int, np.ndarray] = {}
    sums = source.mapInArrow(products, "season int, i long, j long, v double").groupBy("season", "i", "j").agg(F.sum("v"))
    for s, a, b, v in sums.collect():
        total = out.setdefault(s, np.zeros((size, size)))
        total[a, b] = total[b, a] = v
    return out


def least_squares(total: np.ndarray) -> tuple[np.ndarray, float]:
    """Coefficients and intercept with the least squared error, from moments of (features, 1, label).

    Where features determine each other, the smallest coefficients of all solutions are taken.
    """
    weight = total[-2, -2]
    mean, label_mean = total[:-2, -2] / weight, total[-1, -2] / weight
    gram = total[:-2, :-2] / weight - np.outer(mean, mean)
    target = total[:-2, -1] / weight - mean * label_mean
    scale = np.sqrt(np.diag(gram))
    found = np.linalg.pinv(gram / np.outer(scale, scale), rcond=1e-11, hermitian=True) @ (target / scale) / scale
    return found, float(label_mean - mean @ found)


def _ranges(rows: DataFrame, features: list[str]) -> dict[int, list[tuple]]:
    """Smallest and largest value of each feature per season."""
    found = rows.groupBy("season").agg(*[f(c) for c in features for f in (F.min, F.max)]).collect()
    return {r[0]: list(zip(r[1::2], r[2::2])) for r in found if r[0] is not None}


def fold_models(rows: DataFrame, sets: dict[str, list[str]], n: int = 5) -> DataFrame:
    """One least-squares model per season fold and feature set, fitted on all earlier seasons.

    A NULL counts as the feature's median over the fold's training rows. A feature
    without values there, or with a single one, is left out of the fold.
    ``coefficients`` and ``fills`` follow the order of all sets' features.
    """
    features = list(dict.fromkeys(f for names in sets.values() for f in names))
    cutoffs = season_cutoffs(rows, n)
    early = rows.select(*[F.when(F.col("season") < c, F.col(f)).alias(f"{f}_{c}") for c in cutoffs for f in features])
    medians = MD.exact_medians(early, early.columns) if cutoffs else {}
    sums, ranges = season_moments(rows, features), _ranges(rows, features)
    models = []
    for fold, cutoff in enumerate(cutoffs):
        total = sum(v for s, v in sums.items() if s < cutoff)
        seen = [[pair for s, season in ranges.items() if s < cutoff and (pair := season[k])[0] is not None] for k in range(len(features))]
        varies = [bool(pairs) and min(p[0] for p in pairs) < max(p[1] for p in pairs) for pairs in seen]
        fills = [medians[f"{f}_{cutoff}"] or 0.0 for f in features]
        for name, chosen in sets.items():
            kept = [k for k, f in enumerate(features) if f in chosen and varies[k]]
            fill = np.zeros((len(kept) + 2, len(total)))
            for row, k in enumerate(kept):
                fill[row, k], fill[row, len(features) + k] = 1.0, fills[k]
            fill[-2, -2] = fill[-1, -1] = 1.0
            found, intercept = least_squares(fill @ total @ fill.T)
            coefficients = np.zeros(len(features))
            coefficients[kept] = found
            models.append((fold, int(cutoff), name, intercept, coefficients.tolist(), fills))
    return rows.sparkSession.createDataFrame(
        models, "fold int, cutoff_season int, feature_set string, intercept double, coefficients array<double>, fills array<double>")


def backtest_feature_sets(rows: DataFrame, sets: dict[str, list[str]], n: int = 5) -> DataFrame:
    """How well a linear model on each feature set predicts each fold's season.

    ``rows`` has ``season``, ``label`` (the home margin), ``weight`` and the features.
    Weights only count in fitting. The models are at most ``n`` per set, so
    they are broadcast to the games.
    """
    features = list(dict.fromkeys(f for names in sets.values() for f in names))
    models = F.broadcast(fold_models(rows, sets, n))
    predicted = F.col("intercept")
    for k, f in enumerate(features):
        predicted = predicted + F.coalesce(F.col(f).cast("double"), F.col("fills")[k]) * F.col("coefficients")[k]
    keys = ["fold", "cutoff_season", "feature_set"]
    scored = rows.join(models, rows["season"] == models["cutoff_season"]).select(
        *keys, F.col("label").cast("double").alias("actual"), predicted.alias("predicted"))
    return M.regression_metrics(scored, keys).drop("rmse").join(M.probability_metrics(scored, keys).drop("n_games"), keys)
