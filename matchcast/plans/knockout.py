"""Bracket queries over a data folder: structure, entrants and forecasts.

Each function takes ``(spark, data_dir)`` and returns a DataFrame. Forecast
queries here use the fixed stand-in spread model; the forecast job in
``matchcast.plans.jobs`` uses a saved, fitted model.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast.operators import knockout as K
from matchcast.operators import scoring as S
from matchcast.plans.league import League


class Tournament:
    """Lazily built bracket tables for every tournament in a league's bracket feed."""

    def __init__(self, league: League, model=None, features: DataFrame | None = None):
        self.league = league
        self.model = model if model is not None else S.StandInModel()
        self._features = features

    @property
    def bracket(self) -> DataFrame:
        return self.league.bracket

    @cached_property
    def features(self) -> DataFrame:
        if self._features is not None:
            return self._features
        return self.league.team_features

    @cached_property
    def positions(self) -> DataFrame:
        return K.bracket_positions(self.bracket)

    @cached_property
    def playins(self) -> DataFrame:
        return K.active_playins(self.bracket)

    @cached_property
    def assignments(self) -> DataFrame:
        return K.assign_playins(self.bracket, self.playins)

    @cached_property
    def slots(self) -> DataFrame:
        return K.entrant_slots(self.bracket, self.positions, self.playins)

    @cached_property
    def entrants(self) -> DataFrame:
        return K.entrants(self.slots)

    @cached_property
    def pairs(self) -> DataFrame:
        return K.all_pairs(self.entrants)

    @cached_property
    def pair_probabilities(self) -> DataFrame:
        """Both orientations of every pair; a team without features gives 0.5."""
        seasons = self.bracket.select("bracket_id", "season").distinct()
        pairs = self.pairs.join(seasons, "bracket_id")
        scored = S.neutral_scores(pairs, self.features, self.model)
        half = scored.select("bracket_id", "team_a", "team_b",
                             F.when(F.col("known"), F.col("p_a")).otherwise(F.lit(0.5)).alias("p"))
        return K.mirrored(half)

    @cached_property
    def leaves(self) -> DataFrame:
        return K.entrant_leaves(self.slots, self.positions, self.assignments, self.bracket)

    @cached_property
    def advancement(self) -> DataFrame:
        return K.advancement_probabilities(self.leaves, self.pair_probabilities)

    @cached_property
    def table(self) -> DataFrame:
        return K.advancement_table(self.advancement, self.entrants)


def _t(spark: SparkSession, data_dir: str) -> Tournament:
    return Tournament(League(spark, data_dir))


def bracket_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.bracket_profile(League(spark, data_dir).bracket)


def missing_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.missing_seeds(League(spark, data_dir).bracket)


def bracket_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.bracket_participants(League(spark, data_dir).bracket)


def active_playins(spark: SparkSession, data_dir: str) -> DataFrame:
    return _t(spark, data_dir).playins.drop("home_seed")


def assign_playins(spark: SparkSession, data_dir: str) -> DataFrame:
    return _t(spark, data_dir).assignments


def bracket_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _t(spark, data_dir).positions


def entrants(spark: SparkSession, data_dir: str) -> DataFrame:
    return _t(spark, data_dir).entrants


def all_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _t(spark, data_dir).pairs


def pair_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    return _t(spark, data_dir).pair_probabilities


def advancement_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    return _t(spark, data_dir).advancement


def advancement_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _t(spark, data_dir).table


def probability_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.probability_audit(_t(spark, data_dir).table)


def top_contenders(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.top_contenders(_t(spark, data_dir).table)


def forecast_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.forecast_view(_t(spark, data_dir).table)


def bracket_view(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return K.bracket_view(t.bracket, t.positions)


def title_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every entrant's title chance before its tournament and after each round played so far."""
    t = _t(spark, data_dir)
    return K.title_race(t.leaves, t.pair_probabilities, K.decided_winners(t.bracket))


def best_bracket(spark: SparkSession, data_dir: str) -> DataFrame:
    """The picks with the highest expected pool score for every tournament."""
    t = _t(spark, data_dir)
    return K.best_bracket(t.leaves, t.pair_probabilities)


def upset_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-round upsets and the chance the stand-in model gave the winner.

    Every decided first-round game that the worse seed won, with both teams'
    seeds, names and scores, the seed gap, and ``winner_prob``: the model's
    neutral-site probability that the eventual winner beats the loser, NULL
    when either team lacks season features. A well-calibrated model gives
    upsets low but not tiny probabilities; many near-zero values point at
    overconfidence. Only the two teams of each game are scored, so the work
    grows with the number of games, not with the square of the field.
    """
    t = _t(spark, data_dir)
    upsets = K.first_round_upsets(K.decided_first_round(t.bracket))
    pairs = upsets.select("bracket_id", "game_id", "season",
                          F.col("winner_team_id").alias("team_a"),
                          F.col("loser_team_id").alias("team_b"))
    probs = S.neutral_scores(pairs, t.features, t.model).select(
        "bracket_id", "game_id",
        F.when(F.col("known"), F.col("p_a")).alias("winner_prob"))
    return upsets.join(probs, ["bracket_id", "game_id"], "left").select(
        *upsets.columns, "winner_prob")
