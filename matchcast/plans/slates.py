"""Slate queries over a data folder: choose tournament games and score them.

The slate defaults to the bracket feed's latest season with no round, date or
status filter; scoring uses the fixed stand-in model here (the scoring job in
``matchcast.plans.jobs`` uses a saved, fitted model).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast.operators import scoring as S
from matchcast.plans.league import League


def latest_bracket_season(league: League) -> int:
    return league.bracket.agg(F.max("season")).first()[0]


def slate_of(league: League, season: int | None = None, round_: int | None = None,
             date: str | None = None, status: str | None = None) -> DataFrame:
    season = season if season is not None else latest_bracket_season(league)
    return S.select_slate(league.bracket, season, round_, date, status)


def select_slate(spark: SparkSession, data_dir: str) -> DataFrame:
    return slate_of(League(spark, data_dir)).select(
        "game_id", "round", "home_team_id", "away_team_id", "date", "status")


def field_features(spark: SparkSession, data_dir: str, bracket_id: int | None = None) -> DataFrame:
    """Field features of one bracket (the latest one when not given)."""
    lg = League(spark, data_dir)
    if bracket_id is None:
        bracket_id = lg.bracket.agg(F.max("bracket_id")).first()[0]
    season = lg.bracket.filter(F.col("bracket_id") == bracket_id).agg(F.max("season")).first()[0]
    if lg.team_features.filter(F.col("season") == season).isEmpty():
        raise ValueError(f"no team features for season {season}")
    return S.field_features(lg.conference_features, lg.bracket, bracket_id)


def missing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    lg = League(spark, data_dir)
    return S.missing_features(lg.bracket, lg.team_features)


def matchup_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both orientations of every pair meeting in a play-in or first-round slot."""
    lg = League(spark, data_dir)
    slots = lg.bracket.filter(F.col("round").isin(0, 1)
                              & S.valid_team("home_team_id") & S.valid_team("away_team_id")
                              & (F.col("home_team_id") != F.col("away_team_id")))
    pairs = slots.select("season",
                         F.least("home_team_id", "away_team_id").alias("team_a"),
                         F.greatest("home_team_id", "away_team_id").alias("team_b")).distinct()
    m = S.matchup_features(pairs, lg.team_features)
    return m.select("team_a_id", "team_b_id", "season",
                    *[f"{side}_{s}" for s in ("win_percentage", "fg_pct", "ap_rank")
                      for side in ("home", "away", "diff")])


def neutral_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    lg = League(spark, data_dir)
    slate = slate_of(lg).select("game_id", "season", F.col("home_team_id").alias("team_a"),
                                F.col("away_team_id").alias("team_b"))
    scored = S.neutral_scores(slate, lg.team_features, S.StandInModel()).filter(F.col("known"))
    return scored.select("game_id", F.col("team_a").alias("team_a_id"),
                         F.col("team_b").alias("team_b_id"), "p_a", "spread")


def predictions(league: League) -> DataFrame:
    """The latest season's tournament games, scored with the stand-in model."""
    return S.slate_predictions(slate_of(league), league.team_features, S.StandInModel(),
                               league.conference_features)


def pick_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.pick_winners(predictions(League(spark, data_dir)))


def grade_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    lg = League(spark, data_dir)
    return S.grade_picks(S.pick_winners(predictions(lg)), lg.bracket)


def tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.tier_counts(predictions(League(spark, data_dir)))


def slate_view(spark: SparkSession, data_dir: str) -> DataFrame:
    lg = League(spark, data_dir)
    preds = predictions(lg)
    return S.slate_view(preds, S.pick_winners(preds), lg.bracket)
