"""Evaluation of predicted spreads: errors, probabilities, AUC and calibration.

Every metric takes a scored frame with ``actual`` and ``predicted`` home
margins and optional grouping columns, and is one aggregate (plus windows over
already-aggregated rows for AUC). Probabilities come from the logistic of the
spread; the truth is a home win (margin > 0). Metrics are unweighted.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchcast.functions.columns import clip_prob, spread_to_prob


def with_probability(scored: DataFrame, scale: float = 10.0) -> DataFrame:
    """Adds ``p`` (unclipped), ``score`` (clipped p) and ``truth`` (actual > 0)."""
    p = spread_to_prob("predicted", scale)
    return scored.withColumns({"p": p, "score": clip_prob(p),
                               "truth": (F.col("actual") > 0).cast("int")})


def regression_metrics(scored: DataFrame, by: list[str]) -> DataFrame:
    """Games, mean absolute error and root mean squared error per group."""
    e = F.col("actual") - F.col("predicted")
    return scored.groupBy(*by).agg(F.count(F.lit(1)).alias("n_games"),
                                   F.avg(F.abs(e)).alias("mae"),
                                   F.sqrt(F.avg(e * e)).alias("rmse"))


def probability_metrics(scored: DataFrame, by: list[str], scale: float = 10.0) -> DataFrame:
    """Log loss, Brier score and accuracy (``p > 0.5`` as a home pick) per group."""
    s = with_probability(scored, scale)
    p, y = F.col("score"), F.col("truth")
    ll = -(y * F.log(p) + (1 - y) * F.log(1 - p))
    hit = ((p > 0.5).cast("int") == y).cast("double")
    return s.groupBy(*by).agg(F.count(F.lit(1)).alias("n_games"), F.avg(ll).alias("log_loss"),
                              F.avg((p - y) * (p - y)).alias("brier"),
                              F.avg(hit).alias("accuracy"))


def _auc_from_counts(counts: DataFrame, by: list[str], key: str) -> DataFrame:
    """AUC from per-(group, key) positive and negative counts, ties counting half.

    ``key`` orders the rows; a running sum of negatives below each key gives
    the pairs each positive wins.
    """
    w = Window.partitionBy(*by).orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    ranked = counts.withColumn("neg_below", F.coalesce(F.sum("neg").over(w), F.lit(0)))
    wins = F.col("pos") * (F.col("neg_below") + F.col("neg") / 2.0)
    agg = ranked.groupBy(*by).agg(F.sum("pos").alias("positives"),
                                  F.sum("neg").alias("negatives"),
                                  F.sum(wins).alias("wins"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("wins") / (F.col("positives") * F.col("negatives")))
    return agg.select(*by, F.col("positives").cast("long"), F.col("negatives").cast("long"),
                      auc.alias("roc_auc"))


def roc_auc(scored: DataFrame, by: list[str], scale: float = 10.0,
            buckets: int = 4096) -> DataFrame:
    """Exact area under the ROC curve of clipped probabilities per group.

    Rows are first counted per distinct score (map-side partial aggregation).
    The running count of negatives is then split in two levels: totals per
    score bucket give each bucket's offset, and a window within each
    (group, bucket) adds the rest, so no single task holds a whole group.
    """
    s = with_probability(scored, scale)
    bucket = F.least(F.floor(F.col("score") * buckets), F.lit(buckets - 1)).cast("int")
    counts = s.groupBy(*by, "score").agg(F.sum("truth").alias("pos"),
                                         F.sum(1 - F.col("truth")).alias("neg")) \
        .withColumn("bucket", bucket)
    per_bucket = counts.groupBy(*by, "bucket").agg(F.sum("neg").alias("bucket_neg"))
    wb = Window.partitionBy(*by).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.withColumn("offset", F.coalesce(F.sum("bucket_neg").over(wb), F.lit(0)))
    ws = Window.partitionBy(*by, "bucket").orderBy("score").rowsBetween(
        Window.unboundedPreceding, -1)
    ranked = (counts.join(offsets.select(*by, "bucket", "offset"), [*by, "bucket"])
              .withColumn("neg_below",
                          F.col("offset") + F.coalesce(F.sum("neg").over(ws), F.lit(0))))
    wins = F.col("pos") * (F.col("neg_below") + F.col("neg") / 2.0)
    agg = ranked.groupBy(*by).agg(F.sum("pos").alias("positives"),
                                  F.sum("neg").alias("negatives"), F.sum(wins).alias("wins"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("wins") / (F.col("positives") * F.col("negatives")))
    return agg.select(*by, F.col("positives").cast("long"), F.col("negatives").cast("long"),
                      auc.alias("roc_auc"))


def roc_auc_bucketed(scored: DataFrame, by: list[str], scale: float = 10.0,
                     bins: int = 200_000) -> DataFrame:
    """Approximate AUC per group from a fixed histogram of scores.

    Scores are counted into ``bins`` equal-width bins (pairs in one bin count
    as ties), so the per-group state is bounded by ``bins`` whatever the group
    size.
    """
    s = with_probability(scored, scale)
    b = F.least(F.floor(F.col("score") * bins), F.lit(bins - 1)).cast("int")
    counts = s.groupBy(*by, b.alias("bin")).agg(F.sum("truth").alias("pos"),
                                                F.sum(1 - F.col("truth")).alias("neg"))
    return _auc_from_counts(counts, by, "bin")


def calibration_bins(scored: DataFrame, n: int = 10, scale: float = 10.0) -> DataFrame:
    """Mean probability and observed win rate in ``n`` half-open probability bins.

    Edges are exactly ``i / n``; ``p = 1`` falls in no bin and empty bins are
    absent.
    """
    s = with_probability(scored, scale)
    p = F.col("p")
    b = sum((F.when(p >= F.lit(i / n), 1).otherwise(0) for i in range(1, n)), F.lit(0))
    inside = (p >= 0) & (p < 1)
    return (s.filter(inside).groupBy(b.cast("int").alias("bin"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg("p").alias("mean_predicted"),
                 F.avg("truth").cast("double").alias("win_rate")))


def residuals(scored: DataFrame) -> DataFrame:
    """Per-game residuals with the joint range of actual and predicted values.

    The range is one global aggregate; only its two numbers reach the driver.
    """
    r = scored.agg(F.least(F.min("actual"), F.min("predicted")).alias("lo"),
                   F.greatest(F.max("actual"), F.max("predicted")).alias("hi")).first()
    return scored.select("id", "actual", "predicted",
                         (F.col("actual") - F.col("predicted")).alias("residual"),
                         F.lit(r["lo"]).cast("double").alias("lo"),
                         F.lit(r["hi"]).cast("double").alias("hi"))


def r_squared(df: DataFrame, by: list[str], actual: str = "actual",
              predicted: str = "predicted") -> DataFrame:
    a, p = F.col(actual), F.col(predicted)
    g = df.groupBy(*by).agg(F.sum((a - p) * (a - p)).alias("sse"),
                            F.sum(a * a).alias("saa"), F.sum(a).alias("sa"),
                            F.count(F.lit(1)).alias("n"))
    sst = F.col("saa") - F.col("sa") * F.col("sa") / F.col("n")
    return g.select(*by, "n", (1.0 - F.col("sse") / sst).alias("r2"))


def permutation_importance(rows: DataFrame, features: list[str], predict, repeats: int = 10,
                           seed: int = 42, bucket_rows: int = 10_000) -> DataFrame:
    """Mean and deviation of the fall in R^2 when one feature column is shuffled.

    ``rows`` holds ``id``, ``actual`` and the feature columns; ``predict`` maps
    a frame of those columns to a ``predicted`` column expression. Rows are dealt
    into random buckets once, and each repeat shuffles the column within them, so
    rows move between tasks once for all features and repeats. The number of
    buckets follows the number of rows, so a bucket holds about ``bucket_rows``
    rows whatever the table's size.
    """
    whole = r_squared(rows.withColumn("predicted", predict(rows)), []).first()
    base, buckets = whole["r2"], whole["n"] // bucket_rows + 1
    names = rows.columns

    def shuffled(key, table):
        table = table.select(names).sort_by("id")
        rng = np.random.default_rng([seed, key[0].as_py()])
        parts = []
        for f in features:
            for rep in range(repeats):
                moved = table.set_column(names.index(f), f, table.column(f).take(pa.array(rng.permutation(len(table)))))
                parts.append(moved.append_column("feature", pa.array([f] * len(table)))
                             .append_column("rep", pa.array(np.full(len(table), rep, np.int32))))
        return pa.concat_tables(parts)

    schema = T.StructType([*rows.schema, T.StructField("feature", T.StringType()), T.StructField("rep", T.IntegerType())])
    dealt = rows.withColumn("bucket", F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(buckets)))
    allp = dealt.groupBy("bucket").applyInArrow(shuffled, schema)
    allp = allp.withColumn("predicted", predict(allp))
    r2 = r_squared(allp, ["feature", "rep"])
    drop = F.lit(base) - F.col("r2")
    return r2.groupBy("feature").agg(F.avg(drop).alias("importance_mean"),
                                     F.stddev_pop(drop).alias("importance_std"))
