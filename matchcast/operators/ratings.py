"""Team ratings by scoring margin, adjusted for opponents and home advantage.

A season's ratings r and home advantage h minimise the squared errors of all
games, ``(point_diff - h - r_home + r_away)^2``, plus the squared ratings.
Their equations are as sparse as the graph of who played whom. They are
solved for all seasons at once by conjugate gradients: each step is one join
of the distinct pairings with the teams' current values. These are far fewer, so they are
sent to the pairings, which stay where they are. Pairings of the same teams are stored together,
so that a task's sums are few, too. Only a few sums per season reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.session import stored_table

#: Stands for the home advantage among the team ids; no team has this id.
HOME = 0
#: The length that a season's remaining gradient must fall below. Ratings are then well within 0.001 of the solution.
TOLERANCE = 1e-4
MAX_STEPS = 1000
#: Parts that each season's teams are dealt into, on either side, to store pairings of the same teams together.
TEAM_PARTS = 4


def _by_node(pairings: DataFrame, home, away, advantage) -> DataFrame:
    """Sums what each pairing adds to its two teams and to the home advantage."""
    parts = F.array(*[F.struct(node.alias("node"), value.alias("value")) for node, value in (
        (F.col("home_team_id"), home), (F.col("away_team_id"), away), (F.lit(HOME).cast("long"), advantage))])
    return pairings.select("season", F.inline(parts)).groupBy("season", "node").agg(F.sum("value").alias("value"))


def _products(pairings: DataFrame, values: DataFrame) -> DataFrame:
    """The equations' matrix times ``values`` (season, node, value)."""
    def side(column: str, name: str) -> DataFrame:
        return F.broadcast(values.select("season", F.col("node").alias(column), F.col("value").alias(name)))

    advantage = F.broadcast(values.filter(F.col("node") == HOME).select("season", F.col("value").alias("h")))
    joined = pairings.join(side("home_team_id", "a"), ["season", "home_team_id"]) \
        .join(side("away_team_id", "b"), ["season", "away_team_id"]).join(advantage, "season")
    error = F.col("n") * (F.col("a") - F.col("b") + F.col("h"))
    penalty = F.when(F.col("node") == HOME, 0.0).otherwise(F.col("value"))
    return _by_node(joined, error, -error, error).unionByName(values.select("season", "node", penalty.alias("value"))) \
        .groupBy("season", "node").agg(F.sum("value").alias("product"))


def team_ratings(games: DataFrame) -> DataFrame:
    """One row per season and team that played: games, rating and the season's home advantage."""
    parts = [F.pmod(F.hash(c), F.lit(TEAM_PARTS)) for c in ("home_team_id", "away_team_id")]
    pairings = stored_table(games.groupBy("season", "home_team_id", "away_team_id").agg(
        F.count("*").alias("n"), F.sum("point_diff").cast("double").alias("diff")).repartition("season", *parts), "pairings")
    degrees = _by_node(pairings, F.col("n"), F.col("n"), F.col("n")).withColumnRenamed("value", "games")
    sums = _by_node(pairings, F.col("diff"), -F.col("diff"), F.col("diff")).withColumnRenamed("value", "gradient")
    zero = [F.lit(0.0).alias(c) for c in ("solution", "direction", "change")]
    state = degrees.join(sums, ["season", "node"]).select("*", *zero)
    scale = F.col("games") + F.when(F.col("node") == HOME, 0).otherwise(1)
    last: dict[int, tuple[float, float]] = {}
    for _ in range(MAX_STEPS):
        state = state.withColumn("value", F.col("gradient") / scale)
        products = _products(pairings, state.select("season", "node", "value"))
        state = stored_table(state.join(products, ["season", "node"]), "rating-products")
        totals = state.groupBy("season").agg(
            F.sum(F.col("gradient") * F.col("value")).alias("length"), F.sum(F.col("product") * F.col("value")).alias("curve"),
            F.sum(F.col("gradient") * F.col("gradient")).alias("error")).collect()
        steps = []
        for season, length, curve, error in totals:
            if error > TOLERANCE ** 2:
                before, step = last.get(season, (0.0, 1.0))
                keep = length / before if before else 0.0
                step = length / (curve - keep * length / step)
                last[season] = length, step
                steps.append((season, keep, step))
        if not steps:
            break
        moves = state.sparkSession.createDataFrame(steps, "season int, keep double, step double")
        moved = state.join(F.broadcast(moves), "season", "left") \
            .withColumns({"direction": F.col("value") + F.col("keep") * F.col("direction"),
                          "change": F.col("product") + F.col("keep") * F.col("change")})
        step = F.coalesce("step", F.lit(0.0))
        state = moved.select("season", "node", "games", (F.col("gradient") - step * F.coalesce("change", F.lit(0.0))).alias("gradient"),
                             (F.col("solution") + step * F.coalesce("direction", F.lit(0.0))).alias("solution"), "direction", "change")
    else:
        raise RuntimeError(f"ratings of seasons {sorted(s for s, *_ in steps)} have not converged")
    advantage = state.filter(F.col("node") == HOME).select("season", F.col("solution").alias("home_advantage"))
    return state.filter(F.col("node") != HOME).join(F.broadcast(advantage), "season").select(
        F.col("node").alias("team_id"), "season", "games", F.col("solution").alias("rating"), "home_advantage")
