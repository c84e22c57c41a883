"""Evaluation queries over a data folder, scored with the fixed stand-in model.

The stand-in spread ``3 + 30 * (wp_home - wp_away)`` needs no fitting, so
these queries exercise the metric operators on every completed game with
results that can be stated exactly.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast.functions.columns import event_weight, spread_to_prob
from matchcast.operators import backtests as BT
from matchcast.operators import calibration as CAL
from matchcast.operators import features as FE
from matchcast.operators import form as FO
from matchcast.operators import grading as G
from matchcast.operators import market as MK
from matchcast.operators import metrics as M
from matchcast.operators.scoring import StandInModel
from matchcast.plans.knockout import Tournament
from matchcast.plans.league import League
from matchcast.session import cut_lineage, work_dir
from matchcast.sources.tables import read_table


def stand_in_inputs(league: League) -> DataFrame:
    """Completed games with both sides' win percentage for their season."""
    wp = league.team_features.select("team_id", "season", "win_percentage")
    rows = FE.join_sides(league.games, wp, ["win_percentage"])
    return rows.select("id", "season", F.col("point_diff").cast("double").alias("actual"),
                       "home_win_percentage", "away_win_percentage")


def stand_in_scores(league: League) -> DataFrame:
    """Every completed game with the stand-in's predicted margin and probability."""
    model = StandInModel()
    rows = stand_in_inputs(league)
    pred = model.spread(F.col("home_win_percentage"), F.col("away_win_percentage"))
    return rows.select("id", "season", "actual", pred.alias("predicted"),
                       spread_to_prob(pred).alias("p"))


def fixed_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return stand_in_scores(League(spark, data_dir))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.regression_metrics(stand_in_scores(League(spark, data_dir)), ["season"])


def probability_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.probability_metrics(stand_in_scores(League(spark, data_dir)), ["season"])


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.roc_auc(stand_in_scores(League(spark, data_dir)), ["season"])


def roc_auc_bucketed(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.roc_auc_bucketed(stand_in_scores(League(spark, data_dir)), ["season"])


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.calibration_bins(stand_in_scores(League(spark, data_dir)))


def residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.residuals(stand_in_scores(League(spark, data_dir)))


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    model = StandInModel()
    rows = stand_in_inputs(League(spark, data_dir)).drop("season")

    def predict(df):
        return model.spread(df["home_win_percentage"], df["away_win_percentage"])

    return M.permutation_importance(rows, ["home_win_percentage", "away_win_percentage"], predict)


def market_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stand-in model against the consensus betting line, per season, on games with a line."""
    return MK.market_vs_model(stand_in_scores(League(spark, data_dir)),
                              read_table(spark, data_dir, "odds_feed"))


SIDES = ("home", "away")
#: What a model knows of both teams before a game: win rate and mean margin so far.
PREGAME = [f"{side}_{c}" for side in SIDES for c in ("win_rate", "mean_margin")]


def _backtest_games(league: League) -> DataFrame:
    """Completed games with label, weight and both sides' form, rest days and poll rank before the game."""
    form = FO.pregame_form(league.games, league.raw("ranking_feed"))
    games = league.games.select("id", "season", "home_team_id", "away_team_id", F.col("point_diff").alias("label"),
                                event_weight("date").alias("weight"))
    return BT.game_form(games, form, ["win_rate", "mean_margin", "rest_days", "ap_rank"])


def pregame_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """A model on season-end records against one on records before each game.

    The gap between both shows how much knowledge of later results flatters a backtest.
    """
    lg = League(spark, data_dir)
    season = FE.participant_rows(lg.games).groupBy("team_id", "season").agg(
        F.avg("win").alias("season_win_rate"), F.avg(F.col("own_score") - F.col("other_score")).alias("season_mean_margin"))
    rows = FE.join_sides(_backtest_games(lg), season, ["season_win_rate", "season_mean_margin"])
    whole = [f"{side}_season_{c}" for side in SIDES for c in ("win_rate", "mean_margin")]
    return BT.backtest_feature_sets(cut_lineage(rows.select("season", "label", "weight", *PREGAME, *whole), "backtest"),
                                    {"pregame": PREGAME, "season": whole})


def candidate_features_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether rest, polls, returning players or the betting market improve a model of earlier results."""
    lg = League(spark, data_dir)
    roster = FO.roster_continuity(lg.raw("player_season_feed"))
    chances = MK.win_chances(lg.raw("odds_feed")).select(F.col("game_id").alias("id"), F.col("home_prob").alias("market"))
    rows = FE.join_sides(_backtest_games(lg), roster, ["returning_points_share"]).join(chances, "id", "left")
    extra = {"rest": "rest_days", "polls": "ap_rank", "roster": "returning_points_share"}
    gaps = [(F.col(f"home_{c}") - F.col(f"away_{c}")).alias(name) for name, c in extra.items()]
    added = [*extra, "market"]
    return BT.backtest_feature_sets(
        cut_lineage(rows.select("season", "label", "weight", *PREGAME, *gaps, "market"), "backtest"),
        {"base": PREGAME, **{name: [*PREGAME, name] for name in added}, "all": [*PREGAME, *added]})


def market_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The betting market's home win chance for every game with a money line."""
    return MK.win_chances(read_table(spark, data_dir, "odds_feed"))


def grade_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stand-in model's stage chances of every finished tournament against what happened."""
    t = Tournament(League(spark, data_dir))
    return G.grade_stages(t.table, t.bracket)


def model_vs_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stand-in model against the record of each pair of seeds, per season of tournament games."""
    lg = League(spark, data_dir)
    return G.model_vs_seeds(lg.bracket, lg.team_features, StandInModel())


def recalibrate_forecasts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Chances learned from past spreads against the fixed formula, per season fold.

    The function learned from all games is stored under ``out_dir`` for new predictions
    (``IsotonicRegressionModel.load``).
    """
    scored = cut_lineage(stand_in_scores(League(spark, data_dir)), "scores")
    CAL.fit_calibration(CAL.spread_counts(scored)).save(os.path.join(out_dir or work_dir(spark, "calibration"), "calibration"))
    return CAL.compare_calibration(scored)
