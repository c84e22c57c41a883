"""How much features differ between the seasons a model was trained on and those it scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchcast.session import cut_lineage


def largest_gaps(counts: DataFrame) -> DataFrame:
    """The largest difference between two cumulative distributions per feature.

    ``counts`` has feature, value and the numbers ``train`` and ``current`` of rows
    with that value. Values are sorted across partitions; running sums within
    a partition start from the sums of those before it, so no feature is left to
    one task. A feature without values on either side has a NULL gap.
    """
    ranged = counts.repartitionByRange("feature", "value").withColumn("part", F.spark_partition_id())
    ranged = cut_lineage(ranged, "sorted-values")
    parts = ranged.groupBy("feature", "part").agg(F.sum("train").alias("train"), F.sum("current").alias("current"))
    whole = Window.partitionBy("feature")
    before = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("feature", "part", *[x for c in ("train", "current") for x in (
        F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before"), F.sum(c).over(whole).alias(f"{c}_total"))])
    running = Window.partitionBy("feature", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    share = {c: (F.col(f"{c}_before") + F.sum(c).over(running)) / F.when(F.col(f"{c}_total") > 0, F.col(f"{c}_total"))
             for c in ("train", "current")}
    gaps = ranged.join(parts, ["feature", "part"]).select("feature", F.abs(share["train"] - share["current"]).alias("gap"))
    return gaps.groupBy("feature").agg(F.max("gap").alias("distance"))


def feature_drift(rows: DataFrame, features: list[str], target: int) -> DataFrame:
    """Per feature: NULL shares, means and the distributions' largest gap before and from the ``target`` season."""
    current = F.col("season") >= target
    sides = {"train": ~current, "current": current}
    aggs = [x.alias(f"{kind}_{side}_{i}") for i, f in enumerate(features) for side, inside in sides.items() for kind, x in (
        ("null", F.avg(F.when(inside, F.col(f).isNull().cast("double")))), ("mean", F.avg(F.when(inside, F.col(f)))))]
    columns = ["null_train", "null_current", "mean_train", "mean_current"]
    summary = rows.agg(*aggs).select(F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), *[F.col(f"{c}_{i}").alias(c) for c in columns]) for i, f in enumerate(features)])))
    values = rows.select(current.alias("current"), F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])))
    counts = values.filter(F.col("value").isNotNull() & F.col("current").isNotNull()).groupBy("feature", "value") \
        .agg(F.count_if(~F.col("current")).alias("train"), F.count_if("current").alias("current"))
    return summary.join(largest_gaps(counts), "feature", "left").select("feature", *columns, "distance")
