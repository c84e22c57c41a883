"""Half-time chances and explained margins against direct computation."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchcast.operators import halftime
from matchcast.operators import models as MD
from matchcast.operators import scoring as S

GAMES = ("id long, season int, date timestamp_ntz, home_team_id long, away_team_id long, home_score int, away_score int, "
         "home_score_h1 int, away_score_h1 int, home_win int")
RECORDS = ("id long, date string, season int, status string, period_detail string, home_team struct<id:long,college:string,abbreviation:string>, "
           "visitor_team struct<id:long,college:string,abbreviation:string>, home_score int, away_score int, home_score_h1 int, "
           "away_score_h1 int, home_score_h2 int, away_score_h2 int, fetched_at timestamp_ntz")


def best_fit(x, y):
    """Penalised logistic regression by many small steps upwards."""
    x = np.column_stack([np.ones(len(x)), x])
    c = np.zeros(3)
    rate = 1 / (np.linalg.norm(x, 2) ** 2 / 4 + 1)
    for _ in range(60_000):
        c = c + rate * (x.T @ (y - 1 / (1 + np.exp(-x @ c))) - c)
    return c


def test_halftime_chances(spark):
    rng = np.random.default_rng(6)
    games = []
    for i in range(240):
        season, day = 2020 + i % 3, dt.datetime(2021, 1, 1 + int(rng.integers(0, 20)), 20)
        a, b = (int(t) for t in rng.choice(6, 2, replace=False))
        lead = int(rng.integers(-9, 10))
        x, y = 60 + lead + int(rng.integers(0, 9)), 60 + int(rng.integers(0, 9))
        games.append((i, season, day, a, b, x, y, 30 + lead if i % 8 else None, 30, int(x > y)))
    late = games[5]  # its half-time record comes in a day late
    live = [(900, 2022, 1, 2, 7, dt.datetime(2021, 1, 9)), (901, 2021, 3, 77, -4, dt.datetime(2021, 1, 15)),
            (902, 2020, 1, 2, 3, dt.datetime(2021, 1, 9)), (late[0], late[1], late[3], late[4], 2, late[2] + dt.timedelta(days=1))]
    records = [(i, None, s, " IN ", "halftime ", (a, None, None), (b, None, None), 30 + lead, 30, None, None, None, None, t)
               for i, s, a, b, lead, t in live]
    older = (900, None, 2022, "in", "Halftime", (1, None, None), (2, None, None), 1, 30, None, None, None, None, dt.datetime(2021, 1, 8))
    other = (903, None, 2022, "in", "2nd half", (1, None, None), (2, None, None), 1, 30, None, None, None, None, dt.datetime(2021, 1, 8))
    found = {r["id"]: r for r in halftime.halftime_forecast(
        spark.createDataFrame([*records, older, other], RECORDS), spark.createDataFrame(games, GAMES)).collect()}

    def form(game, season, day, a, b):
        def mean(team):
            margins = [(g[5] - g[6]) * (1 if g[3] == team else -1) for g in games
                       if g[1] == season and team in g[3:5] and g[2].date() < day.date() and g[0] != game]
            return np.mean(margins) if margins else 0.0
        return mean(a) - mean(b)

    assert set(found) == {900, 901, late[0]}
    for i, season, a, b, lead, day in live:
        if i not in found:
            continue
        learned = [g for g in games if g[1] < season and g[7] is not None]
        x = np.array([(g[7] - g[8], form(g[0], g[1], g[2], g[3], g[4])) for g in learned], float)
        c = best_fit(x, np.array([g[9] for g in learned]))
        own = form(i, season, day, a, b)
        assert (found[i]["lead"], found[i]["form"]) == (lead, pytest.approx(own))
        assert found[i]["home_prob"] == pytest.approx(1 / (1 + np.exp(-(c @ [1, lead, own]))), abs=1e-6)


def test_points_add_up_to_the_neutral_margin(spark):
    rng = np.random.default_rng(1)
    names = [f"{side}_{s}" for s in ("fg_pct", "ap_rank") for side in ("home", "away", "diff")]
    rows = []
    for _ in range(80):
        a, b, c, d = rng.normal(size=4)
        rows.append([float(v) for v in (a, b, a - b, c, d, c - d, 5 * a - 3 * b + c + rng.normal(), 1.0)])
    model = MD.fit_family(spark.createDataFrame(rows, [*names, "label", "weight"]), "ridge", {"alpha": 10.0}, names)
    features = spark.createDataFrame([(1, 2024, 1.0, 0.5), (2, 2024, -1.0, None), (3, 2024, 0.0, 2.0)],
                                     "team_id long, season int, fg_pct double, ap_rank double")
    pairs = spark.createDataFrame([(7, 1, 2, 2024), (8, 3, 1, 2024), (9, 1, 4, 2024)], "game_id long, team_a long, team_b long, season int")
    points = S.explain_margins(pairs, features, model)
    assert {(r["game_id"], r["statistic"]) for r in points.collect()} == {(g, s) for g in (7, 8) for s in ("fg_pct", "ap_rank")}
    sums = {r[0]: r[1] for r in points.groupBy("game_id").agg(F.sum("points")).collect()}
    spreads = {r["game_id"]: r["spread"] for r in S.neutral_scores(pairs, features, model).filter("known").collect()}
    assert sums == {g: pytest.approx(v) for g, v in spreads.items()}
    swapped = S.explain_margins(pairs.select("game_id", F.col("team_b").alias("team_a"), F.col("team_a").alias("team_b"), "season"), features, model)
    before = {(r["game_id"], r["statistic"]): r["points"] for r in points.collect()}
    assert {(r["game_id"], r["statistic"]): -r["points"] for r in swapped.collect()} == {k: pytest.approx(v) for k, v in before.items()}
