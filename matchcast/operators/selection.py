"""Model selection: grid search on a temporal split, backtests and ranking.

The training frame is the wide game table (``id``, ``season``, ``label``,
``weight`` and one column per kept feature). Seasons order everything: no
split ever trains on a season at or after the one it scores.

Candidates of one family share the work that does not depend on their
parameters: preprocessing and moments of all splits come from shared passes, the
least-squares families are solved on these moments, all linear-SVR candidates advance together in one pass per
iteration, and boosted models with the same tree settings share one
ensemble whose prefixes give the smaller tree counts. Independent fits are
submitted concurrently from a thread pool, so small jobs overlap on the
cluster.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import numpy as np
from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.regression import GBTRegressionModel, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchcast.operators import expanding as EX
from matchcast.operators import linear as LN
from matchcast.operators import metrics as M
from matchcast.operators import models as MD

RESULT_SCHEMA = T.StructType([
    T.StructField("params", T.MapType(T.StringType(), T.DoubleType())),
    T.StructField("mse", T.DoubleType()),
    T.StructField("rmse", T.DoubleType()),
    T.StructField("rank", T.IntegerType()),
])

METRIC_COLUMNS = ["mae", "rmse", "log_loss", "brier", "roc_auc"]


def seasons_of(frame: DataFrame) -> list[int]:
    """The distinct seasons, oldest first."""
    return sorted(r[0] for r in frame.select("season").distinct().collect() if r[0] is not None)


def last_cutoffs(seasons: list[int], n: int) -> list[int]:
    """The last ``min(n, seasons - 1)`` seasons."""
    k = min(n, len(seasons) - 1)
    return seasons[len(seasons) - k:] if k > 0 else []


def season_cutoffs(frame: DataFrame, n: int) -> list[int]:
    """The last ``min(n, seasons - 1)`` distinct seasons, oldest first."""
    return last_cutoffs(seasons_of(frame), n)


def tuning_split(frame: DataFrame, target: int, n: int = 5, seasons: list[int] | None = None) -> tuple[DataFrame, DataFrame, int]:
    """The last expanding fold among training seasons: (train, validation, cutoff)."""
    training = frame.filter(F.col("season") < target)
    cutoff = last_cutoffs([s for s in seasons or seasons_of(frame) if s < target], n)[-1]
    return (training.filter(F.col("season") < cutoff),
            training.filter(F.col("season") == cutoff), cutoff)


def _ranked(spark: SparkSession, params: list[dict], mses: list[float]) -> DataFrame:
    order = sorted(range(len(params)), key=lambda i: (mses[i], i))
    rank = {i: r + 1 for r, i in enumerate(order)}
    rows = [(params[i], float(mses[i]), float(np.sqrt(mses[i])), rank[i])
            for i in range(len(params))]
    return spark.createDataFrame(rows, RESULT_SCHEMA)


def _pool(parallelism: int):
    return ThreadPoolExecutor(max_workers=max(1, parallelism))


def _prepared(train: DataFrame, valid: DataFrame, pre: PipelineModel) -> tuple[DataFrame, DataFrame]:
    """Scaled training rows with their weights and scaled validation rows of equal weight."""
    return (pre.transform(train).select("features", "label", "weight"),
            pre.transform(valid).select("features", "label", F.lit(1.0).alias("weight")))


def split_moments(train: DataFrame, valid: DataFrame, pre: PipelineModel) -> tuple[np.ndarray, np.ndarray]:
    """Moments of a split's training and validation rows, enough to tune every least-squares family."""
    return tuple(LN.moments(rows) for rows in _prepared(train, valid, pre))


def grid_search(train: DataFrame, valid: DataFrame, family: str, grid: list[dict],
                cols: list[str], parallelism: int = 8,
                pre: PipelineModel | None = None,
                sums: tuple[np.ndarray, np.ndarray] | None = None) -> tuple[DataFrame, dict]:
    """Validation error of every candidate; returns (results, best params).

    Scored by unweighted mean squared error on the validation rows; rank 1 is
    the lowest error, ties in grid order. ``pre`` is preprocessing already
    fitted on ``train``, and ``sums`` are the split's moments (``split_moments``);
    every family tuned on the same split can share them.
    """
    spark = train.sparkSession
    pre = pre or MD.fit_preprocessing(train, cols)
    if family == "gbt":
        tr, va = (df.cache() for df in _prepared(train, valid, pre))
        try:
            mses = _gbt_grid_errors(tr, va, grid, parallelism)
        finally:
            tr.unpersist()
            va.unpersist()
    else:
        fitted, checked = sums or split_moments(train, valid, pre)
        if family == "linear_svr":
            found = [(np.array(m.getOrDefault(m.coefficients)), m.getOrDefault(m.intercept))
                     for m in MD.fit_linear_svr(_prepared(train, valid, pre)[0], grid, moments=fitted)]
        else:
            found = [LN.solve(fitted, *LN.penalties(family, p, fitted[-2, -2])) for p in grid]
        mses = [LN.mean_squared_error(checked, *one) for one in found]
    best = grid[min(range(len(grid)), key=lambda i: (mses[i], i))]
    return _ranked(spark, grid, mses), best


def _gbt_grid_errors(tr: DataFrame, va: DataFrame, grid: list[dict], parallelism: int):
    """Boosted-tree errors; candidates differing only in tree count share one fit."""
    shapes = {}
    for i, p in enumerate(grid):
        key = tuple(sorted((k, v) for k, v in p.items() if k != "n_estimators"))
        shapes.setdefault(key, []).append(i)

    def one(key):
        idx = shapes[key]
        trees = int(max(grid[i]["n_estimators"] for i in idx))
        model = MD.gbt_regressor({**dict(key), "n_estimators": trees}).fit(tr)
        errors = model.evaluateEachIteration(va, "squared")
        return {i: float(errors[int(grid[i]["n_estimators"]) - 1]) for i in idx}

    out = {}
    with _pool(parallelism) as ex:
        for part in ex.map(one, list(shapes)):
            out.update(part)
    return [out[i] for i in range(len(grid))]


def fit_best(frame: DataFrame, family: str, params: dict, cols: list[str],
             target: int, pre: PipelineModel | None = None, moments: np.ndarray | None = None) -> PipelineModel:
    """Refits a family's chosen settings on every training season."""
    return MD.fit_family(frame.filter(F.col("season") < target), family, params, cols, pre, moments)


def scored_frame(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows with ``actual`` (the label) and ``predicted`` margins."""
    return (model.transform(rows)
            .select("id", "season", F.col("label").alias("actual"),
                    F.col("prediction").alias("predicted")))


def fold_metrics(scored: DataFrame, by: list[str]) -> dict[tuple, dict]:
    """Games, MAE, RMSE, log loss, Brier, AUC and accuracy of each scored group."""
    found: dict = {}
    for metric in (M.regression_metrics, M.probability_metrics, M.roc_auc):
        for r in metric(scored, by).collect():
            found.setdefault(tuple(r[c] for c in by), {}).update(r.asDict())
    return found


BACKTEST_SCHEMA = T.StructType(
    [T.StructField("model", T.StringType()), T.StructField("fold", T.IntegerType()),
     T.StructField("cutoff_season", T.IntegerType()), T.StructField("n_games", T.LongType())]
    + [T.StructField(c, T.DoubleType()) for c in ["mae", "rmse", "log_loss", "brier", "roc_auc",
                                                   "accuracy"]])


def backtest(frame: DataFrame, settings: dict[str, dict], cols: list[str], n: int = 5,
             cutoffs: list[int] | None = None, sets: EX.ExpandingSets | None = None) -> DataFrame:
    """Refits every family on each expanding season fold and scores the fold's season.

    All folds share the passes that fit preprocessing and moments (``sets``, if already
    known for these ``cutoffs``), and all least-squares models score their games in one scan.
    """
    spark = frame.sparkSession
    cutoffs = season_cutoffs(frame, n) if cutoffs is None else cutoffs
    if not cutoffs:
        return spark.createDataFrame([], BACKTEST_SCHEMA)
    sets = sets or EX.ExpandingSets(frame, cols, cutoffs)
    linear, scored = {c: {} for c in cutoffs}, []
    for cutoff in cutoffs:
        pre = sets.preprocessing(cutoff)
        train, games = frame.filter(F.col("season") < cutoff), frame.filter(F.col("season") == cutoff)
        for family, params in settings.items():
            solved = family in MD.LEAST_SQUARES
            model = MD.fit_family(train, family, params, cols, pre, sets.moments(cutoff) if solved else None)
            if solved:
                linear[cutoff][family] = model
            else:
                scored.append(scored_frame(model, games).select(F.lit(family).alias("model"), F.lit(cutoff).alias("cutoff_season"), "actual", "predicted"))
    if any(linear.values()):
        scored.append(EX.margins(frame, linear))
    margins = reduce(DataFrame.unionByName, scored).persist(StorageLevel.MEMORY_AND_DISK)
    found = fold_metrics(margins, ["model", "cutoff_season"])
    margins.unpersist()
    names = BACKTEST_SCHEMA.names[3:]
    return spark.createDataFrame([(family, fold, cutoff, *[found[family, cutoff][c] for c in names])
                                  for fold, cutoff in enumerate(cutoffs) for family in settings], BACKTEST_SCHEMA)


def summarize_folds(folds: DataFrame) -> DataFrame:
    """Per family: mean and sample deviation of each metric, mean accuracy, rank by log loss."""
    aggs = []
    for c in METRIC_COLUMNS:
        aggs += [F.avg(c).alias(f"{c}_mean"), F.stddev_samp(c).alias(f"{c}_std")]
    summary = folds.groupBy("model").agg(*aggs, F.avg("accuracy").alias("accuracy_mean"))
    rows = summary.collect()
    order = sorted(rows, key=lambda r: (r["log_loss_mean"] is None, r["log_loss_mean"], r["model"]))
    rank = {r["model"]: i + 1 for i, r in enumerate(order)}
    rank_df = folds.sparkSession.createDataFrame(list(rank.items()), "model string, rank int")
    return summary.join(rank_df, "model")


def holdout_metrics(model: PipelineModel, frame: DataFrame, name: str, target: int) -> DataFrame:
    """The chosen model on the target season's tournament-window games; no row if none."""
    spark = frame.sparkSession
    hold = frame.filter((F.col("season") == target) & F.col("in_window"))
    schema = ("model string, n_games long, mae double, log_loss double, brier double, "
              "accuracy double, roc_auc double")
    if hold.isEmpty():
        return spark.createDataFrame([], schema)
    m = fold_metrics(scored_frame(model, hold).withColumn("model", F.lit(name)), ["model"])[name,]
    return spark.createDataFrame([(name, m["n_games"], m["mae"], m["log_loss"], m["brier"],
                                   m["accuracy"], m["roc_auc"])], schema)


def feature_importance(model: PipelineModel) -> DataFrame:
    """Per feature: importance and coefficient, position 1 for the largest.

    Linear regressors give the absolute and signed coefficient on scaled
    features; boosted trees give impurity importance in both columns.
    """
    spark = SparkSession.getActiveSession()
    names = MD.feature_names(model)
    reg = model.stages[-1]
    if isinstance(reg, GBTRegressionModel):
        imp = reg.featureImportances.toArray()
        rows = [(n, float(v), float(v)) for n, v in zip(names, imp)]
    else:
        if isinstance(reg, LinearRegressionModel):
            coef = reg.coefficients.toArray()
        else:
            coef = np.array(reg.getOrDefault(reg.coefficients))
        rows = [(n, float(abs(c)), float(c)) for n, c in zip(names, coef)]
    rows.sort(key=lambda r: (-r[1], r[0]))
    return spark.createDataFrame([(n, i, c, k + 1) for k, (n, i, c) in enumerate(rows)],
                                 "feature string, importance double, coefficient double, "
                                 "position int")
