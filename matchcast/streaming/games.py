"""Streaming jobs over landed game records.

Records arrive as Parquet files in a folder, oldest first. Both jobs keep the
newest record per game id, so late records that are newer replace older
state and records older than the state are ignored, and both are
checkpointed: a restart resumes from the last committed micro-batch, and
every sink write is keyed by batch id, so a replayed batch overwrites its own
output instead of adding to it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast.functions.columns import clean_status
from matchcast.operators import normalize as N
from matchcast.plans import jobs as J
from matchcast.sources.tables import FEED_SCHEMAS

# How late a record may land, relative to the newest record seen.
LATENESS = "200 days"


def game_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Landed game records read as a stream, a few files per micro-batch.

    The watermark runs on ``event_time``, the fetch time read in the session
    zone (UTC), since watermarks need a zoned timestamp.
    """
    return (spark.readStream.schema(FEED_SCHEMAS["game_feed"])
            .option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
            .withColumn("event_time", F.col("fetched_at").cast("timestamp"))
            .withWatermark("event_time", LATENESS))


def latest_game_states(records: DataFrame) -> DataFrame:
    """Streaming aggregate: the newest record of every game id, kept in the state store."""
    flat = N.flatten_game_records(records)
    rest = [c for c in flat.columns if c not in ("id", "fetched_at")]
    return (flat.groupBy("id").agg(F.max(F.struct("fetched_at", *rest)).alias("s"))
            .select("id", "s.*"))


def run_games_stream_latest(spark: SparkSession, source_dir: str, work: str,
                            files_per_batch: int = 1) -> DataFrame:
    """Runs the stream to the end of its input and returns the settled results.

    Each micro-batch's updated game states are written under
    ``work/updates/batch=N``; the result is the newest state per id over all
    batches, kept when finished (``post`` with both scores).
    """
    updates = os.path.join(work, "updates")

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(updates, f"batch={batch_id}"))

    query = (latest_game_states(game_stream(spark, source_dir, files_per_batch)).writeStream
             .outputMode("update").foreachBatch(sink)
             .option("checkpointLocation", os.path.join(work, "checkpoint")).start())
    query.processAllAvailable()
    query.stop()
    return settled_results(spark.read.parquet(updates).drop("batch"))


def settled_results(states: DataFrame) -> DataFrame:
    """Finished games from game states: newest state per id, ``post`` with both scores."""
    latest = N.latest_per_key(states, ["id"])
    done = latest.filter((clean_status("raw_status") == "post") & F.col("home_score").isNotNull()
                         & F.col("away_score").isNotNull())
    return done.select("id", "season", "home_team_id", "away_team_id", "home_score",
                       "away_score",
                       F.when(F.col("home_score") > F.col("away_score"), 1).otherwise(0)
                       .alias("home_win"))


def team_records(games: DataFrame) -> DataFrame:
    """Win, loss and tie counts per team and season; each game counts once per side."""
    sides = games.select("season", F.inline(F.array(
        F.struct(F.col("home_team_id").alias("team_id"), F.col("home_score").alias("own"),
                 F.col("away_score").alias("other")),
        F.struct(F.col("away_team_id").alias("team_id"), F.col("away_score").alias("own"),
                 F.col("home_score").alias("other")))))
    g = sides.groupBy("team_id", "season").agg(
        F.count(F.lit(1)).alias("games"), F.count_if(F.col("own") > F.col("other")).alias("wins"),
        F.count_if(F.col("own") < F.col("other")).alias("losses"),
        F.count_if(F.col("own") == F.col("other")).alias("ties"))
    return g.withColumn("win_percentage", F.col("wins") / F.col("games"))


def run_team_records_stream(spark: SparkSession, source_dir: str, work: str,
                            files_per_batch: int = 1) -> DataFrame:
    """Streams records into the current-games table, then counts team records.

    Every micro-batch is merged into the versioned current-games table by game
    id (newest record wins), so a replayed batch cannot count a game twice.
    Records are the clean games of the final table: finished, both scores,
    parseable date.
    """
    table = os.path.join(work, "current_games")

    def sink(batch: DataFrame, batch_id: int) -> None:
        J.merge_game_batch(spark, table, batch.drop("event_time"))

    query = (game_stream(spark, source_dir, files_per_batch).writeStream.foreachBatch(sink)
             .option("checkpointLocation", os.path.join(work, "checkpoint")).start())
    query.processAllAvailable()
    query.stop()
    cur = J.current_games(spark, table)
    clean = cur.filter((F.col("status") == "post") & F.col("home_score").isNotNull()
                       & F.col("away_score").isNotNull() & F.col("date").isNotNull())
    return team_records(clean)
