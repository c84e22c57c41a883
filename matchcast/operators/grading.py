"""Tournament forecasts graded against results, and against what seeds alone would say."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchcast.functions.columns import clean_status, clip_prob
from matchcast.operators import knockout as K
from matchcast.operators import scoring as S


def grade_stages(table: DataFrame, bracket: DataFrame) -> DataFrame:
    """Scores each stage's chances of all finished tournaments, per season.

    ``table`` holds each entrant's chance per stage. A team reached a round when it stands in
    one of its slots, and the title when it won the final. ``base_brier`` is the Brier
    score of equal chances for all, which a useful forecast has to beat.
    """
    champions = K.decided_winners(bracket).filter(F.col("round") == K.MAIN_ROUNDS) \
        .select("bracket_id", "team_id", F.lit(K.MAIN_ROUNDS + 1).alias("stage"))
    places = bracket.filter(F.col("round").between(2, K.MAIN_ROUNDS)).select(
        "bracket_id", F.explode(F.array("home_team_id", "away_team_id")).alias("team_id"), F.col("round").cast("int").alias("stage"))
    reached = places.unionAll(champions).groupBy("bracket_id", "team_id").agg(F.collect_set("stage").alias("stages"))
    finished = champions.select("bracket_id").distinct().join(bracket.select("bracket_id", "season").distinct(), "bracket_id")
    chances = F.inline(F.array(*[
        F.struct(F.lit(stage).alias("stage"), F.col(c).alias("p"),
                 F.coalesce(F.array_contains("stages", stage), F.lit(False)).cast("int").alias("reached"))
        for stage, c in enumerate(K.STAGE_COLUMNS[1:], 2)]))
    graded = table.join(finished, "bracket_id").join(reached, ["bracket_id", "team_id"], "left").select("bracket_id", "season", chances)
    p, y, share = clip_prob("p"), F.col("reached"), F.avg("reached")
    return graded.groupBy("season", "stage").agg(
        F.count_distinct("bracket_id").alias("brackets"), F.count(F.lit(1)).alias("teams"),
        F.avg((F.col("p") - y) * (F.col("p") - y)).alias("brier"),
        F.avg(-(y * F.log(p) + (1 - y) * F.log(1 - p))).alias("log_loss"), (share * (1 - share)).alias("base_brier"))


def seed_chances(games: DataFrame) -> DataFrame:
    """Chance of the smaller seed per season and pair of different seeds, from all earlier seasons.

    ``games`` has ``low`` and ``high`` seeds and ``low_won``. Counts are summed up per season
    first, so the window sees one row per season and pair.
    """
    counts = games.filter(F.col("low") < F.col("high")).groupBy("season", "low", "high").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("low_won").alias("won"))
    earlier = Window.partitionBy("low", "high").orderBy("season").rowsBetween(Window.unboundedPreceding, -1)
    n, won = (F.coalesce(F.sum(c).over(earlier), F.lit(0)) for c in ("n", "won"))
    return counts.select("season", "low", "high", ((won + 1) / (n + 2)).alias("low_chance"))


def model_vs_seeds(bracket: DataFrame, features: DataFrame, model) -> DataFrame:
    """Per season, the log loss of a spread model and of seeds alone on decided tournament games.

    ``gain`` is how much lower the model's loss is, with its standard error over
    games. Games whose teams lack features only add to the history of the seeds.
    """
    two_sides = S.valid_team("home_team_id") & S.valid_team("away_team_id") & F.col("home_seed").isNotNull() & F.col("away_seed").isNotNull()
    played = bracket.filter(F.col("round").between(1, K.MAIN_ROUNDS) & (clean_status("status") == "post") & two_sides)
    home_won = K.winner_id() == F.col("home_team_id")
    games = played.select(
        "bracket_id", "game_id", "season", F.col("home_team_id").alias("team_a"), F.col("away_team_id").alias("team_b"),
        F.least("home_seed", "away_seed").alias("low"), F.greatest("home_seed", "away_seed").alias("high"), home_won.alias("a_won"),
        (home_won == (F.col("home_seed") < F.col("away_seed"))).alias("low_won")).filter(F.col("a_won").isNotNull())
    scored = S.neutral_scores(games.select("bracket_id", "game_id", "season", "team_a", "team_b"), features, model) \
        .filter("known").select("bracket_id", "game_id", "p_a")
    both = games.join(scored, ["bracket_id", "game_id"]).join(seed_chances(games), ["season", "low", "high"], "left")
    by_seed = F.when(F.col("low") == F.col("high"), 0.5).when(F.col("low_won"), F.col("low_chance")).otherwise(1 - F.col("low_chance"))
    by_model = F.when(F.col("a_won"), F.col("p_a")).otherwise(1 - F.col("p_a"))
    losses = both.select("season", (-F.log(by_model)).alias("model"), (-F.log(by_seed)).alias("seed"))
    gain = F.col("seed") - F.col("model")
    return losses.groupBy("season").agg(
        F.count(F.lit(1)).alias("games"), F.avg("model").alias("model_log_loss"), F.avg("seed").alias("seed_log_loss"),
        F.avg(gain).alias("gain"), (F.stddev_samp(gain) / F.sqrt(F.count(F.lit(1)))).alias("std_error"))
