"""Ingest jobs: read the landed feeds of a data folder and flatten them.

Each function takes ``(spark, data_dir)`` and returns a DataFrame; nothing runs
until the caller acts on it.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from matchcast.operators import normalize as N
from matchcast.session import work_dir
from matchcast.sources.tables import read_pages, read_table, unfinished_seasons, write_table

log = logging.getLogger(__name__)


def games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed games with outcome labels."""
    return N.normalize_games(read_table(spark, data_dir, "game_feed"))


def game_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed game records rejected from the games table, with the reason."""
    return N.game_quarantine(read_table(spark, data_dir, "game_feed"))


def load_games(spark: SparkSession, data_dir: str, games_path: str,
               quarantine_path: str) -> int:
    """Writes the games table (partitioned by season) and its quarantine.

    Returns the number of quarantined records.
    """
    raw = read_table(spark, data_dir, "game_feed")
    write_table(N.normalize_games(raw), games_path, partition_by=["season"])
    quarantine = N.game_quarantine(raw)
    write_table(quarantine, quarantine_path)
    return spark.read.parquet(quarantine_path).count()


def land_games(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes completed games by season and rejected records beside them; returns the games."""
    out = out_dir or work_dir(spark, "games")
    load_games(spark, data_dir, f"{out}/games", f"{out}/quarantine")
    return _stored(games(spark, data_dir), f"{out}/games")


def _stored(like: DataFrame, path: str) -> DataFrame:
    """A written table with the columns, order and types of ``like``."""
    return like.sparkSession.read.schema(like.schema).parquet(path).select(*like.columns)


def landed_records(spark: SparkSession, pages_dir: str, feed: str) -> DataFrame:
    """Every record of a feed's landed JSON pages, flattened; seasons that lack their last page are reported."""
    for season, pages in unfinished_seasons(spark, pages_dir, feed).collect():
        log.warning("%s: season %s has %d pages, but not its last one", feed, season, pages)
    return N.flatten_records(read_pages(spark, pages_dir, feed))


def team_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.normalize_team_stats(read_table(spark, data_dir, "team_season_feed"))


def player_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.normalize_player_stats(read_table(spark, data_dir, "player_season_feed"))


def standings(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.normalize_standings(read_table(spark, data_dir, "standings_feed"))


def rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.normalize_rankings(read_table(spark, data_dir, "ranking_feed"))


def bracket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat tournament slots."""
    return N.normalize_bracket(read_table(spark, data_dir, "bracket_feed"))


def land_bracket(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the flat tournament slots by season and returns them."""
    path = f"{out_dir or work_dir(spark, 'bracket')}/slots"
    slots = bracket(spark, data_dir)
    write_table(slots, path, partition_by=["season"])
    return _stored(slots, path)


def odds(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.flatten_odds(read_table(spark, data_dir, "odds_feed"))


def duplicate_feature_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.duplicate_feature_keys(read_table(spark, data_dir, "team_season_feed"),
                                    read_table(spark, data_dir, "standings_feed"))
