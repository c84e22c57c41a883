"""Score matchups with a spread model: neutral-site probabilities and slates.

A spread model is anything with ``transform(df)`` that adds a ``prediction``
column (the predicted home margin) to rows holding ``home_*``, ``away_*`` and
``diff_*`` features: a fitted ``PipelineModel`` or the fixed stand-in below.
Scoring a pair at a neutral site needs the model's margin in both
orientations; both rows come from one ``inline`` so they land in the same task
and the following group-by folds them map-side.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.functions.columns import (
    confidence_tier,
    expected_total,
    round_name,
    spread_label,
    spread_to_prob,
)
from matchcast.operators import features as FE
from matchcast.operators import models as MD


class StandInModel:
    """Fixed spread model: ``3 + 30 * (wp_home - wp_away)``, wp 0.5 when missing.

    It needs no fitting, so scoring and metrics can be checked exactly.
    """

    def __init__(self, home_edge: float = 3.0, slope: float = 30.0, stat: str = "win_percentage",
                 missing: float = 0.5):
        self.home_edge, self.slope, self.stat, self.missing = home_edge, slope, stat, missing

    def spread(self, home_value, away_value):
        h = F.coalesce(home_value, F.lit(self.missing))
        a = F.coalesce(away_value, F.lit(self.missing))
        return F.lit(self.home_edge) + F.lit(self.slope) * (h - a)

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn("prediction",
                             self.spread(F.col(f"home_{self.stat}"), F.col(f"away_{self.stat}")))


def team_season_features(team_features: DataFrame, conf_features: DataFrame) -> DataFrame:
    """Team features with the team's conference pace, strength and depth added."""
    conf = conf_features.select("team_id", "season", *FE.CONFERENCE_FEATURE_BASES)
    return team_features.join(conf, ["team_id", "season"], "left")


def _side(features: DataFrame, prefix: str, stats: list[str]) -> DataFrame:
    return features.select(F.col("team_id").alias(f"{prefix}_id"), "season",
                           F.lit(True).alias(f"{prefix}_known"),
                           *[F.col(s).alias(f"{prefix}_{s}") for s in stats])


def matchup_features(pairs: DataFrame, features: DataFrame) -> DataFrame:
    """Home, away and difference features for pairs ``(team_a, team_b, season)``.

    Each input pair yields two rows, (a, b) with a at home and (b, a). A team
    without a feature row for the season gets NULL features.
    """
    stats = FE.stat_columns(features)
    both = pairs.select(
        "season", F.inline(F.array(
            F.struct(F.col("team_a").alias("team_a_id"), F.col("team_b").alias("team_b_id")),
            F.struct(F.col("team_b").alias("team_a_id"), F.col("team_a").alias("team_b_id")))))
    home = _side(features, "home", stats).withColumnRenamed("home_id", "team_a_id")
    away = _side(features, "away", stats).withColumnRenamed("away_id", "team_b_id")
    rows = both.join(home, ["team_a_id", "season"], "left").join(away, ["team_b_id", "season"],
                                                                   "left")
    rows = FE.differentials(rows, stats)
    return rows.select("team_a_id", "team_b_id", "season", "home_known", "away_known",
                       *[f"{side}_{s}" for s in stats for side in ("home", "away", "diff")])


def both_views(pairs: DataFrame, features: DataFrame) -> DataFrame:
    """Each pair ``(key..., team_a, team_b, season)`` twice with its features: ``orient`` 0 has team_a at home, 1 team_b."""
    keys = [c for c in pairs.columns if c not in ("team_a", "team_b", "season")]
    stats = FE.stat_columns(features)
    oriented = pairs.select(*keys, "season", "team_a", "team_b", F.inline(F.array(
        F.struct(F.lit(0).alias("orient"), F.col("team_a").alias("home_team"),
                 F.col("team_b").alias("away_team")),
        F.struct(F.lit(1).alias("orient"), F.col("team_b").alias("home_team"),
                 F.col("team_a").alias("away_team")))))
    home = _side(features, "home", stats).withColumnRenamed("home_id", "home_team")
    away = _side(features, "away", stats).withColumnRenamed("away_id", "away_team")
    return FE.differentials(
        oriented.join(home, ["home_team", "season"], "left")
        .join(away, ["away_team", "season"], "left"), stats)


def neutral_scores(pairs: DataFrame, features: DataFrame, model) -> DataFrame:
    """Neutral-site probability and spread for each pair ``(key..., team_a, team_b, season)``.

    ``p_a = (F(s_ab) + F(-s_ba)) / 2`` and ``spread = (s_ab - s_ba) / 2``, where
    ``s_xy`` is the model's margin for x at home against y. ``known`` tells
    whether both teams have feature rows.
    """
    keys = [c for c in pairs.columns if c not in ("team_a", "team_b", "season")]
    scored = model.transform(both_views(pairs, features))
    s_ab = F.max(F.when(F.col("orient") == 0, F.col("prediction")))
    s_ba = F.max(F.when(F.col("orient") == 1, F.col("prediction")))
    known = F.min(F.coalesce(F.col("home_known"), F.lit(False))
                  & F.coalesce(F.col("away_known"), F.lit(False)))
    agg = scored.groupBy(*keys, "season", "team_a", "team_b").agg(
        s_ab.alias("s_ab"), s_ba.alias("s_ba"), known.alias("known"))
    return agg.select(
        *keys, "season", "team_a", "team_b", "known",
        ((spread_to_prob("s_ab") + spread_to_prob(-F.col("s_ba"))) / 2.0).alias("p_a"),
        ((F.col("s_ab") - F.col("s_ba")) / 2.0).alias("spread"))


def explain_margins(pairs: DataFrame, features: DataFrame, model: PipelineModel) -> DataFrame:
    """How many points each team statistic adds to team_a's neutral-site margin under a fitted linear model.

    One row per pair with features on both sides and statistic; a pair's points add up to the spread
    of ``neutral_scores``, as the intercept and all that both views share cancel out.
    """
    keys = [c for c in pairs.columns if c not in ("team_a", "team_b", "season")]
    terms: dict[str, list] = {}
    for k, (name, c) in enumerate(MD.coefficients(model).items()):
        terms.setdefault(name.split("_", 1)[1], []).append(F.lit(c) * F.col("x")[k])
    views = both_views(pairs, features).filter(F.col("home_known") & F.col("away_known"))
    prepared = PipelineModel(stages=model.stages[:-1]).transform(views).select(
        *keys, "team_a", "team_b", "orient", vector_to_array("features").alias("x"))
    added = prepared.select(*keys, "team_a", "team_b", "orient", F.inline(F.array(*[
        F.struct(F.lit(statistic).alias("statistic"), sum(parts[1:], parts[0]).alias("part")) for statistic, parts in terms.items()])))
    part = F.when(F.col("orient") == 0, F.col("part")).otherwise(-F.col("part"))
    return added.groupBy(*keys, "team_a", "team_b", "statistic").agg((F.sum(part) / 2).alias("points"))


# ---------------------------------------------------------------- slates

def valid_team(c) -> F.Column:
    return F.col(c).isNotNull() & (F.col(c) != 0)


def select_slate(bracket: DataFrame, season: int, round_: int | None = None,
                 date: str | None = None, status: str | None = None) -> DataFrame:
    """Tournament slots to score: both teams known, matching every given filter.

    Round 0 is a valid filter. ``date`` compares the wall-clock date of the
    slot; ``status`` is compared trimmed and lower-cased.
    """
    cond = valid_team("home_team_id") & valid_team("away_team_id") & (F.col("season") == season)
    if round_ is not None:
        cond &= F.col("round") == round_
    if date is not None:
        cond &= F.to_date(F.col("date")) == F.to_date(F.lit(date))
    if status is not None:
        cond &= F.lower(F.trim(F.col("status"))) == status.strip().lower()
    return bracket.filter(cond)


def field_teams(bracket: DataFrame) -> DataFrame:
    """Distinct non-NULL, non-zero team ids on either side of each bracket's slots."""
    sides = bracket.select("bracket_id", "season", F.explode(
        F.array("home_team_id", "away_team_id")).alias("team_id"))
    return sides.filter(valid_team("team_id")).distinct()


def field_features(conf_features: DataFrame, bracket: DataFrame, bracket_id: int) -> DataFrame:
    """Conference-feature rows of one bracket's season for the teams in its field."""
    one = bracket.filter(F.col("bracket_id") == bracket_id)
    teams = field_teams(one).select("team_id", "season")
    return (conf_features.join(teams, ["team_id", "season"], "left_semi")
            .select("team_id", "season", "conference_id", "conf_pace"))


def missing_features(bracket: DataFrame, team_features: DataFrame) -> DataFrame:
    """Bracket participants with no feature row for the bracket's season."""
    known = team_features.select("team_id", "season")
    return (field_teams(bracket).join(known, ["team_id", "season"], "left_anti")
            .select("bracket_id", "team_id"))


def slate_predictions(slate: DataFrame, features: DataFrame, model,
                      conf_pace: DataFrame) -> DataFrame:
    """Predictions for the slate's games whose two teams both have features.

    Spread rounded to 1 place and probabilities to 4, half to even; the tier
    uses the unrounded probability. The expected total is the mean of the two
    conference paces, 140 when either is missing.
    """
    pairs = slate.select("game_id", "round", "season", F.col("home_team_id").alias("team_a"),
                         F.col("away_team_id").alias("team_b"))
    scored = neutral_scores(pairs, features, model).filter(F.col("known"))
    pace = conf_pace.select("team_id", "season", "conf_pace")
    pa = pace.select(F.col("team_id").alias("team_a"), "season", F.col("conf_pace").alias("pace_a"))
    pb = pace.select(F.col("team_id").alias("team_b"), "season", F.col("conf_pace").alias("pace_b"))
    withpace = scored.join(pa, ["team_a", "season"], "left").join(pb, ["team_b", "season"], "left")
    return withpace.select(
        "game_id", "round", round_name("round").alias("round_name"),
        F.col("team_a").alias("team_a_id"), F.col("team_b").alias("team_b_id"),
        F.bround("spread", 1).alias("spread"),
        F.bround("p_a", 4).alias("team_a_prob"),
        F.bround(F.lit(1.0) - F.col("p_a"), 4).alias("team_b_prob"),
        F.bround(expected_total("pace_a", "pace_b"), 1).alias("predicted_total"),
        confidence_tier("p_a").alias("confidence"))


def skipped_games(slate: DataFrame, predictions: DataFrame) -> DataFrame:
    """Slate games left out because a team lacks features."""
    return slate.join(predictions.select("game_id"), "game_id", "left_anti")


def pick_winners(predictions: DataFrame) -> DataFrame:
    """The side with the higher rounded probability; home on a tie."""
    home = F.col("team_a_prob") >= F.col("team_b_prob")
    return predictions.select(
        "game_id", F.when(home, F.col("team_a_id")).otherwise(F.col("team_b_id")).alias("pick_team_id"),
        F.greatest("team_a_prob", "team_b_prob").alias("pick_prob"))


def grade_picks(picks: DataFrame, bracket: DataFrame) -> DataFrame:
    """Picks of finished games against the result; a NULL winner flag is an away win."""
    done = bracket.filter((F.lower(F.trim(F.col("status"))) == "post")
                          & F.col("home_score").isNotNull())
    winner = F.when(F.coalesce(F.col("home_winner"), F.lit(False)), F.col("home_team_id")) \
        .otherwise(F.col("away_team_id"))
    slots = done.select("game_id", winner.alias("winner_team_id"))
    return (picks.join(slots, "game_id", "inner")
            .select("game_id", "pick_team_id", "winner_team_id",
                    (F.col("pick_team_id") == F.col("winner_team_id")).alias("correct")))


def track_record(predictions: DataFrame, bracket: DataFrame) -> DataFrame:
    """How often the picks of each season, round and confidence tier were right, next to the chance they promised."""
    picks = pick_winners(predictions)
    graded = grade_picks(picks, bracket).select("game_id", "correct").join(picks, "game_id") \
        .join(predictions.select("game_id", "season", "round", "confidence"), "game_id")
    return graded.groupBy("season", "round", "confidence").agg(
        F.count("*").alias("games"), F.count_if("correct").alias("correct"),
        F.avg(F.col("correct").cast("double")).alias("accuracy"), F.avg("pick_prob").alias("mean_pick_prob"))


def tier_counts(predictions: DataFrame) -> DataFrame:
    """Games per confidence tier and in total; an empty tier counts 0."""
    c = F.col("confidence")
    return predictions.agg(F.count_if(c == "LOCK").alias("lock"),
                           F.count_if(c == "LEAN").alias("lean"),
                           F.count_if(c == "TOSS-UP").alias("toss_up"),
                           F.count(F.lit(1)).alias("total"))


def seed_text(c: str) -> F.Column:
    """A seed as text, ``?`` when missing."""
    return F.coalesce(F.col(c).cast("string"), F.lit("?"))


def slate_view(predictions: DataFrame, picks: DataFrame, bracket: DataFrame) -> DataFrame:
    """Display rows: matchup with seeds, pick name, percent and favourite line."""
    slots = bracket.select("game_id", "home_team_name", "home_seed", "away_team_name", "away_seed")
    rows = predictions.join(picks, "game_id").join(slots, "game_id", "left")
    pick_name = F.when(F.col("pick_team_id") == F.col("team_a_id"), F.col("home_team_name")) \
        .otherwise(F.col("away_team_name"))
    return rows.select(
        "game_id",
        F.format_string("(%s) %s vs (%s) %s", seed_text("home_seed"), F.col("home_team_name"),
                        seed_text("away_seed"), F.col("away_team_name")).alias("matchup"),
        pick_name.alias("pick_name"),
        F.format_string("%.1f%%", F.bround(F.col("pick_prob") * 100.0, 1)).alias("percent"),
        spread_label("home_team_name", "away_team_name", "spread").alias("line"))
