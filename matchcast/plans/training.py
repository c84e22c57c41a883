"""Training queries: preprocessing, tuning, backtests and model selection.

``Trainer`` holds one data folder's training frame and memoises the results
of fitting (grid results, chosen settings, refitted models), so queries that
share a tuning run within one Spark application compute it once. Only small
results (error tables, coefficients) are kept on the driver.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast.operators import expanding as EX
from matchcast.operators import features as FE
from matchcast.operators import models as MD
from matchcast.operators import scoring as S
from matchcast.operators import selection as SEL
from matchcast.plans.league import League
from matchcast.plans.slates import slate_of
from matchcast.session import work_dir
from matchcast.sources.tables import export_csv

_TRAINERS: dict = {}
#: Families solved on moments, whose whole grids tune in seconds.
LINEAR = ("ols", "ridge", "lasso", "elastic_net")


class Trainer:
    """Fitting state for one data folder and target season."""

    def __init__(self, league: League, target: int = 2024, folds: int = 5,
                 parallelism: int = 16, families: tuple[str, ...] = tuple(MD.FAMILIES)):
        self.families = families
        self.league, self.target, self.folds, self.parallelism = league, target, folds, parallelism
        self.spark = league.spark
        self._grids: dict = {}
        self._refits: dict = {}

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str, target: int = 2024,
           families: tuple[str, ...] = tuple(MD.FAMILIES)) -> "Trainer":
        key = (spark.sparkContext.applicationId, data_dir, target, families)
        if key not in _TRAINERS:
            _TRAINERS[key] = cls(League(spark, data_dir, target_season=target), target, families=families)
        return _TRAINERS[key]

    @cached_property
    def cols(self) -> list[str]:
        return self.league.feature_names

    @cached_property
    def frame(self) -> DataFrame:
        """Wide training rows with the tournament-window flag."""
        return self.league.wide_training

    @cached_property
    def training_rows(self) -> DataFrame:
        return self.frame.filter(F.col("season") < self.target)

    @cached_property
    def seasons(self) -> list[int]:
        return SEL.seasons_of(self.frame)

    @cached_property
    def split(self):
        return SEL.tuning_split(self.frame, self.target, self.folds, self.seasons)

    @cached_property
    def cutoffs(self) -> list[int]:
        """The seasons that the backtest scores."""
        return SEL.last_cutoffs(self.seasons, self.folds)

    @cached_property
    def sets(self) -> EX.ExpandingSets:
        """The training rows of the target season, the tuning split and every fold, which share their passes."""
        tuned = SEL.last_cutoffs([s for s in self.seasons if s < self.target], self.folds)[-1:]
        return EX.ExpandingSets(self.frame, self.cols, [self.target, *tuned, *self.cutoffs])

    @property
    def preprocessing(self):
        """Imputation and scaling fitted on every training season."""
        return self.sets.preprocessing(self.target)

    def fitted(self, family: str, params: dict):
        """A family with the given settings, fitted on every training season."""
        return SEL.fit_best(self.frame, family, params, self.cols, self.target, self.preprocessing, self.sets.moments(self.target))

    def grid(self, family: str) -> tuple[DataFrame, dict]:
        if family not in self._grids:
            train, valid, cutoff = self.split
            sums = self.sets.moments(cutoff), self.sets.check_moments(cutoff)
            self._grids[family] = SEL.grid_search(train, valid, family, MD.GRIDS[family], self.cols, self.parallelism,
                                                  self.sets.preprocessing(cutoff), sums)
        return self._grids[family]

    def refit(self, family: str):
        """The family's best settings refitted on every training season."""
        if family not in self._refits:
            self._refits[family] = self.fitted(family, self.grid(family)[1])
        return self._refits[family]

    @cached_property
    def settings(self) -> dict[str, dict]:
        return {f: self.grid(f)[1] for f in self.families}

    @cached_property
    def backtest(self) -> DataFrame:
        return SEL.backtest(self.frame, self.settings, self.cols, self.folds, self.cutoffs, self.sets)

    @cached_property
    def comparison(self) -> DataFrame:
        return SEL.summarize_folds(self.backtest)

    @cached_property
    def chosen(self) -> str:
        return self.comparison.filter(F.col("rank") == 1).first()["model"]

    @cached_property
    def chosen_model(self):
        return self.refit(self.chosen)

    def grid_results(self) -> DataFrame:
        out = None
        for f in self.families:
            df = self.grid(f)[0].select(F.lit(f).alias("model"), "*")
            out = df if out is None else out.unionByName(df)
        return out


def _long(df: DataFrame, cols: list[str], value: str = "value") -> DataFrame:
    stack = ", ".join(f"'{c}', `{c}`" for c in cols)
    return df.selectExpr("id", f"stack({len(cols)}, {stack}) AS (feature, {value})")


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every training-frame value, NULLs filled with the training median."""
    t = Trainer.of(spark, data_dir)
    imp = t.sets.imputer(t.target)
    kept = imp.getInputCols()
    meds = dict(zip(kept, imp.getOrDefault(imp.values)))
    raw = _long(t.frame, kept)
    med = F.create_map(*[x for c in kept for x in (F.lit(c), F.lit(meds[c]))])
    return raw.select("id", "feature", F.coalesce(F.col("value"), med[F.col("feature")]).alias("value"),
                      F.col("value").isNull().alias("imputed"))


#: Features without values as long as no poll of the season has arrived.
POLL_FEATURES = frozenset(f"{side}_{rank}" for side in ("home", "away", "diff") for rank in ("ap_rank", "coach_rank", "is_ranked"))


def align_features(spark: SparkSession, data_dir: str, season: int | None = None,
                   absent: frozenset[str] = POLL_FEATURES) -> DataFrame:
    """The latest season's tournament games as rows that the trained model accepts, with a count of filled values."""
    t = Trainer.of(spark, data_dir)
    imputer = t.sets.imputer(t.target)
    medians = dict(zip(imputer.getInputCols(), imputer.getOrDefault(imputer.values)))
    known = t.league.season_features.withColumn("known", F.lit(1))
    stats = FE.stat_columns(known)
    games = slate_of(t.league, season).select("game_id", "season", "home_team_id", "away_team_id")
    rows = FE.differentials(FE.join_sides(games, known, stats), stats).filter("home_known = 1 AND away_known = 1")
    return FE.align_features(rows, "game_id", medians, absent)


def impute_median_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """A middle value of each feature's training values (bounded memory per column) with non-NULL counts.

    Of an even number of values, the lower middle one stands for the median.
    """
    t = Trainer.of(spark, data_dir)
    middle = MD.middle_values(t.training_rows, t.cols)
    return spark.createDataFrame([(c, low, n) for c, (low, _, n) in middle.items()], "feature string, median double, non_null long")


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imputed features scaled by training mean and population deviation."""
    t = Trainer.of(spark, data_dir)
    imp, scaler, _ = t.preprocessing.stages
    kept = imp.getInputCols()
    means = dict(zip(kept, scaler.getOrDefault(scaler.means)))
    scales = dict(zip(kept, scaler.getOrDefault(scaler.scales)))
    long = _long(scaler.transform(imp.transform(t.frame)), kept, "scaled")
    mmap = F.create_map(*[x for c in kept for x in (F.lit(c), F.lit(means[c]))])
    smap = F.create_map(*[x for c in kept for x in (F.lit(c), F.lit(scales[c]))])
    return long.select("id", "feature", mmap[F.col("feature")].alias("mean"),
                       smap[F.col("feature")].alias("scale"), "scaled")


def fit_ols(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weighted least-squares baseline's margins for validation games."""
    t = Trainer.of(spark, data_dir)
    model = t.fitted("ols", {})
    return SEL.scored_frame(model, t.frame.filter(F.col("season") >= t.target)).select(
        "id", "season", "actual", "predicted")


def _grid(family):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        t = Trainer.of(spark, data_dir)
        results = t.grid(family)[0]
        t.refit(family)
        return results
    run.__name__ = f"fit_{family}_grid"
    run.__doc__ = f"Validation error of every {family} candidate; the best is refitted."
    return run


fit_ridge_grid = _grid("ridge")
fit_lasso_grid = _grid("lasso")
fit_elastic_net_grid = _grid("elastic_net")
fit_linear_svr_grid = _grid("linear_svr")
fit_gbt_grid = _grid("gbt")


def grid_search_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """All families' tuning results; also written as CSV with params as JSON."""
    t = Trainer.of(spark, data_dir)
    results = t.grid_results()
    export_csv(results, os.path.join(work_dir(spark, "grid-search"), "grid_search_results"))
    return results


def backtest_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return Trainer.of(spark, data_dir).backtest


def rank_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return _comparison_columns(Trainer.of(spark, data_dir).comparison)


def _comparison_columns(df: DataFrame) -> DataFrame:
    cols = ["model"]
    for c in SEL.METRIC_COLUMNS:
        cols += [f"{c}_mean", f"{c}_std"]
    return df.select(*cols, "accuracy_mean", "rank")


def holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Trainer.of(spark, data_dir)
    return SEL.holdout_metrics(t.chosen_model, t.frame, t.chosen, t.target)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return SEL.feature_importance(Trainer.of(spark, data_dir).chosen_model)


def top_features(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return feature_importance(spark, data_dir).filter(F.col("position") <= k).select(
        "feature", "importance", "position")


def train_and_select_model(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           families: tuple[str, ...] = tuple(MD.FAMILIES)) -> DataFrame:
    """The whole training job; returns the model comparison.

    Writes, under ``out_dir``: grid results per family, the chosen model
    (preprocessing, feature order and regressor), holdout metrics and feature
    importance as CSV with a header.
    """
    t = Trainer.of(spark, data_dir, families=families)
    out = out_dir or work_dir(spark, "training")
    comparison = _comparison_columns(t.comparison)
    for f in t.families:
        export_csv(t.grid(f)[0], os.path.join(out, "grid_search", f))
    MD.save_model(t.chosen_model, os.path.join(out, "model"))
    export_csv(SEL.holdout_metrics(t.chosen_model, t.frame, t.chosen, t.target),
               os.path.join(out, "holdout_metrics"))
    export_csv(SEL.feature_importance(t.chosen_model), os.path.join(out, "feature_importance"))
    export_csv(comparison, os.path.join(out, "model_comparison"))
    return comparison


def linear_grid_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation error of every candidate of the least-squares families."""
    return Trainer.of(spark, data_dir, families=LINEAR).grid_results()


def backtest_linear_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of each tuned least-squares family on each season fold."""
    return Trainer.of(spark, data_dir, families=LINEAR).backtest


def rank_linear_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tuned least-squares families in order of their mean log loss."""
    return _comparison_columns(Trainer.of(spark, data_dir, families=LINEAR).comparison)


def linear_holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best linear model on the target season's tournament games."""
    t = Trainer.of(spark, data_dir, families=LINEAR)
    return SEL.holdout_metrics(t.chosen_model, t.frame, t.chosen, t.target)


def linear_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features of the best linear model by absolute coefficient."""
    return SEL.feature_importance(Trainer.of(spark, data_dir, families=LINEAR).chosen_model)


def train_linear_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole training job over the least-squares families; returns their comparison."""
    return train_and_select_model(spark, data_dir, out_dir, LINEAR)


def explain_predictions(spark: SparkSession, data_dir: str, target: int = 2024, alpha: float = 10.0) -> DataFrame:
    """Points that each team statistic adds to the favourite's margin in tournament games from ``target`` on.

    The ridge model is fitted on all earlier seasons.
    """
    t = Trainer.of(spark, data_dir, target)
    model = t.fitted("ridge", {"alpha": alpha})
    slots = t.league.bracket.filter((F.col("season") >= target) & S.valid_team("home_team_id") & S.valid_team("away_team_id"))
    pairs = slots.select("game_id", "season", F.col("home_team_id").alias("team_a"), F.col("away_team_id").alias("team_b"))
    points = S.explain_margins(pairs, t.league.season_features, model)
    return points.select("game_id", F.col("team_a").alias("home_team_id"), F.col("team_b").alias("away_team_id"), "statistic", "points")


def model_store_roundtrip(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Saves the best linear model, reloads it and compares its margins on every game."""
    t = Trainer.of(spark, data_dir, families=LINEAR)
    model = t.chosen_model
    path = path or os.path.join(work_dir(spark, "model-store"), "model")
    MD.save_model(model, path)
    loaded = MD.load_model(path)
    return compare_margins(model, loaded, t.frame)


def compare_margins(model, loaded, games: DataFrame) -> DataFrame:
    """Both models' margins of every game with an id, scored side by side in one scan."""
    rows = games.where("id IS NOT NULL").withColumn("game", F.struct(*games.columns))
    once = model.transform(rows).select("game.*", F.col("prediction").alias("predicted"))
    return loaded.transform(once).select("id", "predicted", F.col("prediction").alias("reloaded")) \
        .withColumn("same", F.abs(F.col("predicted") - F.col("reloaded")) < 1e-9)
