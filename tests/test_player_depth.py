"""Player depth features on built lines, against sums worked out by hand.

The player lines are made up for the test: a re-sent line, a NULL points
value, unparseable minutes, a line without a player id and a team whose
players never scored.
"""

import datetime as dt

import pytest
from pyspark.sql import types as T

from matchcast.operators import features as FE

SCHEMA = T.StructType([
    T.StructField("season", T.IntegerType()),
    T.StructField("team", T.StructType([T.StructField("id", T.LongType()),
                                        T.StructField("college", T.StringType())])),
    T.StructField("player", T.StructType([T.StructField("id", T.LongType()),
                                          T.StructField("first_name", T.StringType()),
                                          T.StructField("last_name", T.StringType()),
                                          T.StructField("position", T.StringType())])),
    T.StructField("games_played", T.IntegerType()),
    T.StructField("min", T.StringType()),
    T.StructField("pts", T.DoubleType()),
    T.StructField("reb", T.DoubleType()),
    T.StructField("ast", T.DoubleType()),
    T.StructField("fetched_at", T.TimestampType()),
])

EARLY, LATE = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)


def line(team, player, minutes, pts, fetched=EARLY):
    return (2024, (team, "C"), (player, "A", "B", "G"), 30, minutes, pts, 1.0, 1.0, fetched)


def test_depth_by_hand(spark):
    rows = [
        line(1, 10, "30.0", 20.0),
        line(1, 10, "32.0", 10.0, LATE),      # re-sent: the later line wins
        line(1, 11, " 12.5", 6.0),
        line(1, 12, "8.0", 4.0),
        line(1, 13, None, None),              # counted, but scores and plays nothing
        line(1, None, "40.0", 50.0),          # no player id: dropped
        line(2, 20, "abc", 0.0),              # minutes unreadable
        line(2, 21, "10", 0.0),
    ]
    got = {r.team_id: r for r in FE.player_depth_features(
        spark.createDataFrame(rows, SCHEMA)).collect()}
    t1 = got[1]
    assert (t1.players, t1.rotation_players, t1.team_points) == (4, 2, 20.0)
    assert t1.top_scorer_share == pytest.approx(0.5)
    hhi = (10 ** 2 + 6 ** 2 + 4 ** 2) / 20 ** 2
    assert t1.scoring_concentration == pytest.approx(hhi)
    assert t1.effective_scorers == pytest.approx(1 / hhi)
    t2 = got[2]
    assert (t2.players, t2.rotation_players, t2.team_points) == (2, 1, 0.0)
    assert t2.top_scorer_share is None and t2.scoring_concentration is None
