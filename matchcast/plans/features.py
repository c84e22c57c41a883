"""Feature queries over a data folder: polls, team and conference features.

Each function takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchcast.operators import drift, form, ratings
from matchcast.operators import features as FE
from matchcast.operators.scoring import valid_team
from matchcast.plans.league import League


def latest_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    return League(spark, data_dir).latest_ranks


def poll_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    return League(spark, data_dir).poll_ranks


def team_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return League(spark, data_dir).team_features


def player_depth_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team-season scoring concentration and rotation depth from player lines."""
    return FE.player_depth_features(League(spark, data_dir).raw("player_season_feed"))


def conference_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    return League(spark, data_dir).membership


def tag_conference_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return League(spark, data_dir).tagged_games.select(
        "id", "season", "home_conference_id", "away_conference_id", "is_conf_game",
        "total_score", "abs_margin")


def conference_pace_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.conference_pace_depth(League(spark, data_dir).conference_stats)


def conference_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.conference_strength(League(spark, data_dir).conference_stats)


def conference_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return League(spark, data_dir).conference_features


def participant_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.participant_rows(League(spark, data_dir).games)


def total_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.total_score_quantiles(League(spark, data_dir).games)


def event_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.event_weights(League(spark, data_dir).games)


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.temporal_split(League(spark, data_dir).games)


def expanding_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.expanding_folds(League(spark, data_dir).games)


def training_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return League(spark, data_dir).training_frame


def drop_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return League(spark, data_dir).sparse_report


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    lg = League(spark, data_dir)
    return FE.dataset_profile(lg.wide_training, lg.feature_names)


def pregame_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's record, margin, rest and poll rank as known before every game."""
    lg = League(spark, data_dir)
    return form.pregame_form(lg.games, lg.raw("ranking_feed"))


def common_opponents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tournament game previewed by results against shared opponents."""
    lg = League(spark, data_dir)
    return form.common_opponents(lg.bracket.filter(valid_team("home_team_id") & valid_team("away_team_id")), lg.games)


def team_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every team's rating per season, adjusted for opponents and home advantage."""
    return ratings.team_ratings(League(spark, data_dir).games)


def roster_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each team's roster and scoring returns from the season before."""
    return form.roster_continuity(League(spark, data_dir).raw("player_season_feed"))


def feature_drift(spark: SparkSession, data_dir: str, target: int = 2024) -> DataFrame:
    """Every model feature compared between the training seasons and those from ``target`` on."""
    lg = League(spark, data_dir, target_season=target)
    return drift.feature_drift(lg.wide_training, lg.feature_names, target)
