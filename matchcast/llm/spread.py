"""Joins and graph steps shared by operators that link documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchcast.session import cut_lineage, work_dir

#: Numbers that may be sent to every executor (tens of MB at most).
BROADCAST_VALUES = 1_000_000


def small_side(df: DataFrame, values: Column | None = None) -> DataFrame:
    """Marks a stored table for broadcast if it is small enough; else it is shuffled.

    ``values`` says how many numbers a row holds, one if not given.
    """
    total = df.agg(F.sum(values if values is not None else F.lit(1))).first()[0] or 0
    return F.broadcast(df) if total <= BROADCAST_VALUES else df


def components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of an undirected graph, as (node, component).

    ``edges`` has columns a and b. Labels spread to neighbours and then jump to
    their label's own label, so long chains take few steps.
    """
    both = cut_lineage(edges.select("a", "b").unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
                       .distinct())
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component"))
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near"))
        spread = labels.join(near, F.col("node") == F.col("a")) \
            .select("node", F.col("component").alias("old"), F.least("component", "near").alias("component"))
        jump = labels.select(F.col("node").alias("component"), F.col("component").alias("next"))
        stepped = cut_lineage(spread.join(jump, "component", "left").select(
            "node", "old", F.least("component", F.coalesce("next", "component")).alias("component")))
        labels = stepped.select("node", "component")
        if not stepped.where("old <> component").limit(1).count():
            return labels


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes a table to a new shared folder and reads it back; smaller on disk than a checkpoint."""
    path = work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
