"""Reading landed feeds and writing result tables.

Every feed is one Parquet table (a file or a folder) named after the feed in a
data folder. Schemas are declared, so a scan never infers types and a missing
optional table reads as a typed empty frame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TEAM = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("college", T.StringType()),
    T.StructField("abbreviation", T.StringType()),
])

_BRACKET_SIDE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("seed", T.StringType()),
    T.StructField("score", T.IntegerType()),
    T.StructField("winner", T.BooleanType()),
])


def _fields(*pairs) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in pairs])


FEED_SCHEMAS: dict[str, T.StructType] = {
    "game_feed": _fields(
        ("id", T.LongType()), ("date", T.StringType()), ("season", T.IntegerType()),
        ("status", T.StringType()), ("period_detail", T.StringType()),
        ("home_score", T.IntegerType()), ("away_score", T.IntegerType()),
        ("home_score_h1", T.IntegerType()), ("away_score_h1", T.IntegerType()),
        ("home_score_h2", T.IntegerType()), ("away_score_h2", T.IntegerType()),
        ("home_team", _TEAM), ("visitor_team", _TEAM),
        ("fetched_at", T.TimestampNTZType())),
    "team_season_feed": _fields(
        ("season", T.IntegerType()), ("request_season", T.IntegerType()),
        ("team", T.StructType(_TEAM.fields + [T.StructField("conference_id", T.IntegerType())])),
        ("fgm", T.DoubleType()), ("fga", T.DoubleType()), ("fg3m", T.DoubleType()),
        ("fg3a", T.DoubleType()), ("ftm", T.DoubleType()), ("fta", T.DoubleType()),
        ("fg_pct", T.DoubleType()), ("fetched_at", T.TimestampNTZType())),
    "standings_feed": _fields(
        ("season", T.IntegerType()), ("request_season", T.IntegerType()), ("team", _TEAM),
        ("conference", _fields(("id", T.IntegerType()), ("name", T.StringType()))),
        ("win_percentage", T.DoubleType()), ("conference_win_percentage", T.DoubleType()),
        ("home_record", T.StringType()), ("away_record", T.StringType()),
        ("conference_record", T.StringType()), ("playoff_seed", T.IntegerType()),
        ("fetched_at", T.TimestampNTZType())),
    "ranking_feed": _fields(
        ("season", T.IntegerType()), ("request_season", T.IntegerType()), ("team", _TEAM),
        ("poll", T.StringType()), ("week", T.IntegerType()), ("rank", T.IntegerType()),
        ("fetched_at", T.TimestampNTZType())),
    "player_season_feed": _fields(
        ("season", T.IntegerType()),
        ("team", _fields(("id", T.LongType()), ("college", T.StringType()))),
        ("player", _fields(("id", T.LongType()), ("first_name", T.StringType()),
                           ("last_name", T.StringType()), ("position", T.StringType()))),
        ("games_played", T.IntegerType()), ("min", T.StringType()), ("pts", T.DoubleType()),
        ("reb", T.DoubleType()), ("ast", T.DoubleType()), ("fetched_at", T.TimestampNTZType())),
    "bracket_feed": _fields(
        ("game_id", T.LongType()), ("bracket_id", T.LongType()), ("season", T.IntegerType()),
        ("round", T.IntegerType()), ("region_id", T.IntegerType()),
        ("region_label", T.StringType()), ("bracket_location", T.IntegerType()),
        ("date", T.StringType()), ("location", T.StringType()), ("status", T.StringType()),
        ("status_detail", T.StringType()), ("home_team", _BRACKET_SIDE),
        ("away_team", _BRACKET_SIDE)),
    "odds_feed": _fields(
        ("game_id", T.LongType()), ("vendor", T.StringType()), ("spread", T.DoubleType()),
        ("over_under", T.DoubleType()),
        ("moneyline", _fields(("home", T.IntegerType()), ("away", T.IntegerType()))),
        ("updated_at", T.TimestampNTZType())),
}


def table_path(data_dir: str, name: str) -> str | None:
    """Where a table lives in a data folder: ``name.parquet`` or ``name/``."""
    for candidate in (os.path.join(data_dir, f"{name}.parquet"), os.path.join(data_dir, name)):
        if os.path.exists(candidate):
            return candidate
    if "://" in data_dir:
        return os.path.join(data_dir, f"{name}.parquet")
    return None


def read_table(spark: SparkSession, data_dir: str, name: str,
               required: bool = True) -> DataFrame:
    """Scan one table of a data folder with its declared schema.

    A missing required table raises; a missing optional one is an empty frame
    with the declared schema.
    """
    schema = FEED_SCHEMAS.get(name)
    path = table_path(data_dir, name)
    if path is None:
        if required or schema is None:
            raise FileNotFoundError(f"table {name!r} not found in {data_dir}")
        return spark.createDataFrame([], schema)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def _pages(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Landed pages with the season of their folder; a page that doesn't parse is an error, not a loss."""
    page = T.StructType([
        T.StructField("data", T.ArrayType(FEED_SCHEMAS[feed])),
        T.StructField("meta", _fields(("next_cursor", T.StringType()))),
        T.StructField("season", T.IntegerType()),
    ])
    return spark.read.schema(page).option("mode", "FAILFAST").json(path)


def read_pages(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Landed JSON pages of a feed as one row per record, with the feed's own columns.

    ``path`` holds one folder ``season=...`` per requested season; each line of
    their files is a page ``{data: [records], meta: {next_cursor}}``. Repeated
    records stay, and a page without records gives no rows. In feeds whose
    records may name a wrong season, the requested one replaces it.
    """
    names = FEED_SCHEMAS[feed].names
    requested = ("season", "request_season") if "request_season" in names else ()
    records = _pages(spark, path, feed).select("season", F.explode("data").alias("record"))
    return records.select(*[F.col("season").alias(f) if f in requested else F.col("record")[f].alias(f) for f in names])


def unfinished_seasons(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Seasons whose last page never landed: each of their pages points to a further one."""
    last = F.max(F.col("meta.next_cursor").isNull())
    return _pages(spark, path, feed).groupBy("season").agg(last.alias("finished"), F.count("*").alias("pages")) \
        .filter(~F.col("finished")).select("season", "pages")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                skip_empty: bool = False) -> bool:
    """Overwrite a Parquet table; returns False when an empty frame is skipped."""
    if skip_empty and df.isEmpty():
        return False
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return True


def to_csv_ready(df: DataFrame) -> DataFrame:
    """Map, array and struct columns as JSON text, so the frame can go to CSV."""
    out = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.MapType, T.ArrayType, T.StructType)):
            out.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            out.append(F.col(f.name))
    return df.select(*out)


def export_csv(df: DataFrame, path: str) -> None:
    """A result table as CSV files with a header row; quotes inside a value are doubled, as other readers expect."""
    to_csv_ready(df).write.mode("overwrite").option("header", True).option("escape", '"').csv(path)


def write_snapshot(df: DataFrame, root: str, run_date: str, predicted_at=None) -> None:
    """Store one run date's predictions, replacing only that date's partition.

    ``predicted_at`` (a ``datetime``) is stamped on every row; other run dates
    already stored under ``root`` are kept.
    """
    stamped = df
    if predicted_at is not None and "predicted_at" not in df.columns:
        stamped = stamped.withColumn("predicted_at", F.lit(predicted_at).cast("timestamp_ntz"))
    stamped = stamped.withColumn("run_date", F.lit(run_date))
    stamped.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("run_date").parquet(root)


def write_days(df: DataFrame, root: str) -> DataFrame:
    """Stores rows by their ``season`` and ``run_date``, replacing just these days, and returns all that is stored."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("season", "run_date").parquet(root)
    return df.sparkSession.read.schema(df.schema).parquet(root).select(*df.columns)
