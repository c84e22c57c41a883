"""Win chances learned from how often each predicted spread really won."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.functions.columns import clip_prob
from matchcast.operators.selection import season_cutoffs

#: Decimal places to which predicted spreads are told apart.
PLACES = 9


def spread_counts(scored: DataFrame) -> DataFrame:
    """Games and home wins per season and predicted spread."""
    return scored.groupBy("season", F.round("predicted", PLACES).alias("spread")).agg(
        F.count(F.lit(1)).alias("games"), F.count_if(F.col("actual") > 0).alias("wins"))


def fit_calibration(counts: DataFrame) -> IsotonicRegressionModel:
    """The never-falling function of the spread that is closest to the results.

    A loss at the highest spread and a win at the lowest join the games, so
    no chance is 0 or 1. The model is linear between spreads and constant beyond the ends.
    """
    ends = counts.agg(F.min("spread").alias("low"), F.max("spread").alias("high")).select(F.inline(F.array(
        F.struct(F.col("low").alias("spread"), F.lit(1).alias("games"), F.lit(1).alias("wins")),
        F.struct(F.col("high").alias("spread"), F.lit(1).alias("games"), F.lit(0).alias("wins")))))
    points = counts.select("spread", "games", "wins").unionByName(ends).groupBy("spread").agg(
        F.sum("games").cast("double").alias("games"), F.sum("wins").alias("wins"))
    return IsotonicRegression(featuresCol="spread", labelCol="share", weightCol="games").fit(
        points.withColumn("share", F.col("wins") / F.col("games")))


def calibrate(model: IsotonicRegressionModel, scored: DataFrame) -> DataFrame:
    """Adds ``calibrated``, the learned home win chance of each predicted spread."""
    rows = scored.withColumn("spread", F.round("predicted", PLACES))
    return model.setPredictionCol("calibrated").transform(rows).drop("spread")


def compare_calibration(scored: DataFrame, n: int = 5) -> DataFrame:
    """Per season fold, log loss and Brier score of the given chances ``p`` and of calibrated ones.

    Each fold's function is learned from all earlier seasons.
    """
    counts, results = spread_counts(scored).persist(), None
    for fold, cutoff in enumerate(season_cutoffs(counts, n)):
        model = fit_calibration(counts.filter(F.col("season") < cutoff))
        tested = calibrate(model, scored.filter(F.col("season") == cutoff)).withColumn("truth", (F.col("actual") > 0).cast("int"))
        chances, y = {"fixed": clip_prob("p"), "calibrated": clip_prob("calibrated")}, F.col("truth")
        row = tested.agg(
            F.count(F.lit(1)).alias("n_games"),
            *[F.avg(-(y * F.log(p) + (1 - y) * F.log(1 - p))).alias(f"{name}_log_loss") for name, p in chances.items()],
            *[F.avg((p - y) * (p - y)).alias(f"{name}_brier") for name, p in chances.items()]) \
            .select(F.lit(fold).alias("fold"), F.lit(cutoff).cast("int").alias("cutoff_season"), "*")
        results = row if results is None else results.unionAll(row)
    counts.unpersist()
    if results is None:
        return scored.sparkSession.createDataFrame([], "fold int, cutoff_season int, n_games long, fixed_log_loss double, "
                                                       "calibrated_log_loss double, fixed_brier double, calibrated_brier double")
    return results
