"""Spark session settings and shared work folders."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "matchcast",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the operators assume (UTC, AQE on)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    Applies the setting to the SparkContext when it is configured but not yet
    applied. Returns None when the session names no checkpoint folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


def output_root(spark: SparkSession) -> str:
    """Shared folder for job outputs, the same one in every session with the same settings.

    ``spark.matchcast.output.dir`` when set, else ``spark.checkpoint.dir``
    itself (Spark's own checkpoints lie in a new subfolder of it per session), else
    the session's warehouse folder. On a cluster, a warehouse on a machine's own
    disk is an error.
    """
    for setting in ("spark.matchcast.output.dir", "spark.checkpoint.dir"):
        configured = spark.conf.get(setting, None) or spark.sparkContext.getConf().get(setting, None)
        if configured:
            return configured
    root = checkpoint_root(spark)
    if root:
        return root
    return cluster_folder(spark.sparkContext.master, spark.conf.get("spark.sql.warehouse.dir"))


def cluster_folder(master: str, path: str) -> str:
    """``path``, unless the session runs on a cluster and the path is on one machine's own disk."""
    if not master.startswith("local") and path.startswith("file:"):
        raise ValueError(f"{path} is on one machine only: set spark.checkpoint.dir to a folder that all machines share")
    return path


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's files under the shared output folder."""
    return os.path.join(output_root(spark), "matchcast", f"{name}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df, name: str = "stage"):
    """Materialises a DataFrame so later plans start from stored rows.

    Uses a reliable checkpoint in the shared checkpoint folder when the
    session names one, else writes a Parquet table under the shared output
    folder and reads it back. Either survives lost executors, and both keep
    plans that reuse a result several times from re-planning its lineage.
    """
    if checkpoint_root(df.sparkSession) is not None:
        return df.checkpoint(eager=True)
    return stored_table(df, name)


def stored_table(df, name: str = "stage"):
    """Writes a DataFrame as Parquet under the shared output folder and reads it back.

    For loops: what Spark infers about a checkpoint's columns grows with every
    step, while a table that is read starts anew.
    """
    path = work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
