"""Live win chances at half-time, learned from how half-time leads of earlier seasons ended."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchcast.functions.columns import clean_status
from matchcast.operators import features as FE
from matchcast.operators import normalize as N
from matchcast.session import cut_lineage

#: Largest change of a coefficient at which a fit has settled.
TOLERANCE = 1e-10


def halftime_records(raw: DataFrame) -> DataFrame:
    """The newest record per game that reports half-time with both scores."""
    flat = N.flatten_game_records(raw).filter(
        (clean_status("raw_status") == "in") & (clean_status("period_detail") == "halftime")
        & F.col("home_score").isNotNull() & F.col("away_score").isNotNull())
    return N.latest_per_key(flat, ["id"]).select(
        "id", "season", "home_team_id", "away_team_id", F.to_date("fetched_at").alias("day"),
        (F.col("home_score") - F.col("away_score")).alias("lead"))


def form_gap(asked: DataFrame, games: DataFrame) -> DataFrame:
    """Adds ``form``: the home team's mean margin on earlier days of the season minus the away team's.

    ``asked`` has one row per ``id`` with both teams, season and ``day``. A game never counts for
    itself, also when its record came in a day late. Margins are first summed up per team and day.
    """
    played = FE.participant_rows(games, ("id", "season", "date")).select(
        "id", "team_id", "season", F.to_date("date").alias("day"), (F.col("own_score") - F.col("other_score")).alias("margin"))
    sides = asked.select("id", "season", "day", F.inline(F.array(*[
        F.struct(F.col(f"{side}_team_id").alias("team_id"), F.lit(sign).alias("sign")) for side, sign in (("home", 1), ("away", -1))])))
    days = played.select("team_id", "season", "day", "margin").unionByName(
        sides.select("team_id", "season", "day"), allowMissingColumns=True) \
        .groupBy("team_id", "season", "day").agg(F.count("margin").alias("games"), F.sum("margin").alias("margin"))
    earlier = Window.partitionBy("team_id", "season").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    known = days.select("team_id", "season", "day", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in ("games", "margin")])
    own = played.select("id", "team_id", "season", F.col("day").alias("own_day"), F.col("margin").alias("own"))
    counted = F.when(F.col("own_day") < F.col("day"), F.col("own"))
    games_left = F.col("games") - F.when(counted.isNotNull(), 1).otherwise(0)
    mean = (F.col("margin") - F.coalesce(counted, F.lit(0))) / F.when(games_left > 0, games_left)
    gaps = sides.join(known, ["team_id", "season", "day"], "left").join(own, ["id", "team_id", "season"], "left") \
        .groupBy("id").agg(F.sum(F.col("sign") * F.coalesce(mean, F.lit(0.0))).alias("form"))
    return asked.join(gaps, "id")


def _sums(rows: DataFrame, seasons: np.ndarray, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log-likelihood, gradient and curvature of every season's model over all earlier seasons' rows, in one pass."""
    size = points.shape[1]
    i, j = np.triu_indices(size)

    def add(batches):
        total = np.zeros((len(seasons), 1 + size + len(i)))
        for batch in batches:
            season, lead, form, won = (batch.column(c).to_numpy() for c in ("season", "lead", "form", "won"))
            x = np.column_stack([np.ones(len(season)), lead, form])
            z, earlier = x @ points.T, season[:, None] < seasons
            p = 1 / (1 + np.exp(-z))
            total[:, 0] += (earlier * (won[:, None] * z - np.logaddexp(0, z))).sum(0)
            total[:, 1:1 + size] += (earlier * (won[:, None] - p)).T @ x
            total[:, 1 + size:] += (earlier * p * (1 - p)).T @ (x[:, i] * x[:, j])
        k, column = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array(k.ravel()), pa.array(column.ravel()), pa.array(total.ravel())], ["k", "i", "v"])

    total = np.zeros((len(seasons), 1 + size + len(i)))
    for k, column, v in rows.mapInArrow(add, "k long, i long, v double").groupBy("k", "i").agg(F.sum("v")).collect():
        total[k, column] = v
    curve = np.zeros((len(seasons), size, size))
    curve[:, i, j] = curve[:, j, i] = total[:, 1 + size:]
    return total[:, 0], total[:, 1:1 + size], curve


def fit_seasons(rows: DataFrame, seasons: list[int]) -> np.ndarray:
    """Per season, the logistic model (intercept, lead, form) of all earlier seasons' games.

    Maximises the log-likelihood less half the squared coefficients. All seasons take their Newton
    steps together, one pass over the games each; a step that makes a fit worse is halved.
    """
    at = np.array(seasons)
    points, value = np.zeros((len(at), 3)), np.full(len(at), -np.inf)
    step = np.zeros_like(points)
    while True:
        tried = points + step
        likelihood, slope, curve = _sums(rows, at, tried)
        reached = likelihood - (tried**2).sum(1) / 2
        better = reached >= value
        newton = np.linalg.solve(curve + np.eye(3), (slope - tried)[:, :, None])[:, :, 0]
        points, value = np.where(better[:, None], tried, points), np.where(better, reached, value)
        step = np.where(better[:, None], newton, step / 2)
        if np.abs(step).max(initial=0) < TOLERANCE:
            return points


def halftime_forecast(raw: DataFrame, games: DataFrame) -> DataFrame:
    """Home win chance of every game reported at half-time whose season has earlier ones to learn from.

    ``raw`` are landed game records and ``games`` completed games. Games with both first-half
    scores are learned from.
    """
    ended = games.filter(F.col("home_score_h1").isNotNull() & F.col("away_score_h1").isNotNull()).select(
        "id", "season", "home_team_id", "away_team_id", F.to_date("date").alias("day"),
        (F.col("home_score_h1") - F.col("away_score_h1")).alias("lead"), F.col("home_win").alias("won"))
    learned = cut_lineage(form_gap(ended, games).select(
        F.col("season").cast("int").alias("season"), F.col("lead").cast("double").alias("lead"), "form",
        F.col("won").cast("double").alias("won")).filter(F.col("season").isNotNull()), "half-times")
    live = cut_lineage(form_gap(halftime_records(raw), games), "live")
    first = learned.agg(F.min("season")).first()[0]
    seasons = sorted(r[0] for r in live.select("season").distinct().collect() if first is not None and r[0] is not None and r[0] > first)
    models = [(s, *c) for s, c in zip(seasons, fit_seasons(learned, seasons).tolist())] if seasons else []
    fitted = F.broadcast(raw.sparkSession.createDataFrame(models, "season int, a double, b double, c double"))
    score = F.col("a") + F.col("b") * F.col("lead") + F.col("c") * F.col("form")
    return live.join(fitted, "season").select("id", "season", "lead", "form", (1 / (1 + F.exp(-score))).alias("home_prob"))
