"""Market chances and shared opponents: SQL, laws and direct computation."""

import datetime as dt

import numpy as np
import pytest

from matchcast.operators import form, market
from matchcast.plans import evaluation
from tests.conftest import sf_dir
from tests.oracle import assert_same

LINES = "game_id long, vendor string, moneyline struct<home:int,away:int>, updated_at timestamp_ntz"


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_market_chances_match_sql(spark, scale):
    assert_same(evaluation.market_probabilities(spark, sf_dir(scale)), market.WIN_CHANCES_SQL, sf_dir(scale))


def test_market_takes_each_vendors_latest_usable_line(spark):
    early, late = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    lines = [(1, "A", (-300, 300), early), (1, " a ", (100, 100), late), (1, "a", (-300, 300), late), (1, "a", (-300, 300), late),
             (1, "b", (300, -300), early), (1, "b", (0, -300), late), (1, "b", (None, 100), late), (2, "a", None, late)]
    (row,) = market.win_chances(spark.createDataFrame(lines, LINES)).collect()
    assert tuple(row) == (1, 2, pytest.approx((0.625 + 0.25) / 2))
    swapped = [(g, v, m and m[::-1], t) for g, v, m, t in lines]
    assert market.win_chances(spark.createDataFrame(swapped, LINES)).first()["home_prob"] == pytest.approx(1 - row["home_prob"])


def test_shared_opponents_count_once_each(spark):
    rng = np.random.default_rng(4)
    games = []
    for i in range(150):
        a, b = (int(t) for t in rng.choice(9, 2, replace=False))
        day = dt.datetime(2024, 3, 10) + dt.timedelta(days=int(rng.integers(-60, 6)))
        games.append((i, 2023 if i % 9 else 2022, day, a, b if i % 11 else None, int(rng.integers(50, 60)), int(rng.integers(50, 60))))
    slots = [(i, 2023, a, b) for i, (a, b) in enumerate([(1, 2), (2, 1), (3, 4), (5, 6), (7, 77), (78, 77)])]
    found = form.common_opponents(
        spark.createDataFrame(slots, "game_id long, season int, home_team_id long, away_team_id long"),
        spark.createDataFrame(games, "id long, season int, date timestamp_ntz, home_team_id long, away_team_id long, home_score int, away_score int"))
    rows = {r["game_id"]: tuple(r)[4:] for r in found.collect()}
    margins = {}
    for _, season, day, a, b, x, y in games:
        if season == 2023 and day < dt.datetime(2024, 3, 14):
            margins.setdefault((a, b), []).append(x - y)
            margins.setdefault((b, a), []).append(y - x)
    assert len(rows) == len(slots)
    for game, _, a, b in slots:
        shared = [t for t in range(1, 9) if t not in (a, b) and (a, t) in margins and (b, t) in margins]
        of = [np.mean([np.mean(margins[team, t]) for t in shared]) if shared else None for team in (a, b)]
        met = margins.get((a, b), [])
        edge = of[0] - of[1] if shared else None
        assert rows[game] == (len(shared), *(v if v is None else pytest.approx(v) for v in (*of, edge)), len(met), sum(m > 0 for m in met))
