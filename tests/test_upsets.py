"""First-round upsets: rows match their SQL, probabilities match the pair table."""

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from matchcast.operators import knockout as K
from matchcast.operators import normalize as N
from matchcast.plans import knockout
from matchcast.plans.league import League
from tests.conftest import sf_dir
from tests.oracle import assert_same

UPSETS_OVER_FEED_SQL = (f"WITH bracket AS ({N.NORMALIZE_BRACKET_SQL}) "
                        f"SELECT * FROM ({K.FIRST_ROUND_UPSETS_SQL})")


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_upset_rows_match_sql(spark, scale):
    folder = sf_dir(scale)
    got = knockout.upset_report(spark, folder).drop("winner_prob")
    assert_same(got, UPSETS_OVER_FEED_SQL, folder)


def test_winner_prob_matches_pair_table(spark):
    folder = sf_dir("sf0.01")
    report = knockout.upset_report(spark, folder)
    assert report.count() > 0
    pairs = knockout.Tournament(League(spark, folder)).pair_probabilities
    joined = report.filter(F.col("winner_prob").isNotNull()).join(
        pairs, (report.bracket_id == pairs.bracket_id)
        & (report.winner_team_id == pairs.team_a) & (report.loser_team_id == pairs.team_b))
    n_known = report.filter(F.col("winner_prob").isNotNull()).count()
    assert joined.count() == n_known > 0
    worst = joined.agg(F.max(F.abs(F.col("winner_prob") - F.col("p")))).first()[0]
    assert worst < 1e-12


def _slot(game_id, status, home, away, home_winner, round_=1):
    """A made-up slot: home/away are (id, seed, score) triples."""
    return Row(game_id=game_id, bracket_id=1, season=2020, round=round_, bracket_location=game_id,
               status=status, home_team_id=home[0], home_team_name=f"T{home[0]}",
               home_seed=home[1], home_score=home[2], home_winner=home_winner,
               away_team_id=away[0], away_team_name=f"T{away[0]}", away_seed=away[1],
               away_score=away[2], away_winner=None if home_winner is None else not home_winner)


def test_winner_rules_on_built_slots(spark):
    slots = spark.createDataFrame([
        _slot(1, "post", (10, 1, 70), (11, 16, 72), None),     # no flag: higher score wins
        _slot(2, " POST", (12, 8, 60), (13, 9, 65), True),     # flag decides over scores
        _slot(3, "post", (14, 5, 50), (15, 12, 61), False),    # flagged upset
        _slot(4, "pre", (16, 4, None), (17, 13, None), None),  # not played
        _slot(5, "post", (0, 6, 80), (18, 11, 90), False),     # placeholder team id
        _slot(6, "post", (19, 3, 70), (20, None, 75), False),  # unseeded winner
        _slot(7, "post", (21, 2, 70), (22, 15, 75), False, round_=2),
    ])
    games = K.decided_first_round(slots)
    assert {r.game_id: r.winner_team_id for r in games.collect()} == {
        1: 11, 2: 12, 3: 15, 6: 20}
    upsets = K.first_round_upsets(games)
    assert sorted((r.game_id, r.seed_gap) for r in upsets.collect()) == [(1, 15), (3, 7)]
