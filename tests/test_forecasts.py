"""Title chances during a tournament and the best filled bracket, against enumeration."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchcast.operators import knockout as K

LEAVES = "bracket_id long, team_id long, leaf int, unit long"
#: Two play-in teams share leaf 3, leaf 6 is open and one play-in pair has no place.
DRAW = [(1, 10, 0, None), (1, 11, 1, None), (1, 12, 2, None), (1, 13, 3, 900), (1, 14, 3, 900), (1, 15, 4, None), (1, 16, 5, None),
        (1, 17, 7, None), (1, 18, None, 901), (1, 19, None, 901)]


def chance(a, b):
    strength = {t: 1 + (t * 7) % 5 for t in range(10, 20)}
    return strength[a] / (strength[a] + strength[b])


@pytest.fixture(scope="module")
def field(spark):
    teams = [t for _, t, _, _ in DRAW]
    pairs = [(1, a, b, chance(a, b)) for a in teams for b in teams if a != b]
    return spark.createDataFrame(DRAW, LEAVES), spark.createDataFrame(pairs, "bracket_id long, team_a long, team_b long, p double")


def champions(facts):
    """Title chances by playing every game in turn; ``facts`` maps (round, game) to the winner."""
    spots = [{10: 1.0}, {11: 1.0}, {12: 1.0}, {13: chance(13, 14), 14: chance(14, 13)}, {15: 1.0}, {16: 1.0}, {}, {17: 1.0}]
    for k in (1, 2, 3):
        after = []
        for game, (left, right) in enumerate(zip(spots[::2], spots[1::2])):
            won = {}
            for a, b in itertools.product(left or [None], right or [None]):
                for own, other in ((a, b), (b, a)):
                    if own is not None:
                        p = chance(own, other) if other is not None else 1.0
                        won[own] = won.get(own, 0) + p * left.get(a, 1.0) * right.get(b, 1.0)
            after.append({facts[k, game]: 1.0} if (k, game) in facts else won)
        spots = after
    return spots[0]


def test_title_race_follows_decided_games(spark, field):
    winners = [(1, 1, 11), (1, 1, 14), (1, 2, 17), (1, 1, 18), (1, 2, 99)]
    found = {}
    for r in K.title_race(*field, spark.createDataFrame(winners, "bracket_id long, round int, team_id long")).collect():
        found.setdefault(r["after_round"], {})[r["team_id"]] = r["p_champion"]
    first = {(1, 0): 11, (1, 1): 14}
    assert set(found) == {0, 1, 2}
    for after, facts in enumerate(({}, first, {**first, (2, 1): 17})):
        expected = champions(facts)
        assert found[after] == {t: pytest.approx(expected.get(t, 0.0)) for _, t, _, _ in DRAW}
        assert sum(found[after].values()) == pytest.approx(1)


def test_winner_flags_and_scores(spark):
    rows = [(1, 1, "post", 10, 11, 5, 9, True, False), (1, 1, " POST", 12, 13, 5, 9, None, None), (1, 2, "post", 10, 12, 5, 9, True, True),
            (1, 1, "post", 14, 15, 7, 7, None, None), (1, 1, "in", 16, 17, 9, 5, True, None), (1, 0, "post", 18, 19, 9, 5, True, None)]
    slots = spark.createDataFrame(rows, "bracket_id long, round int, status string, home_team_id long, away_team_id long, home_score int, "
                                        "away_score int, home_winner boolean, away_winner boolean")
    assert {tuple(r) for r in K.decided_winners(slots).collect()} == {(1, 1, 10), (1, 1, 13), (1, 2, 12)}


@pytest.mark.parametrize("points", [(1, 2, 4), (1, 1, 1), (5, 0, 1)])
def test_best_bracket_beats_every_other(field, points):
    leaves, pairs = field
    reach = {(r["team_id"], r["stage"]): r["prob"] for r in K.advancement_probabilities(leaves, pairs, stages=4).collect()}
    rows = K.best_bracket(leaves, pairs, points).collect()
    picks = {(r["round"], r["game"]): r["pick_team_id"] for r in rows}
    at = {t: leaf for _, t, leaf, _ in DRAW if leaf is not None}
    assert set(picks) == {(k, leaf >> k) for leaf in at.values() for k in (1, 2, 3)}
    assert all(at[t] >> k == game and (k == 1 or picks[k - 1, at[t] >> (k - 1)] == t) for (k, game), t in picks.items())

    def score(filled):
        return sum(points[k - 1] * reach.get((t, k + 1), 0) for (k, _), t in filled.items())

    best = 0
    for first in itertools.product(*[[t for t in at if at[t] >> 1 == g] for g in range(4)]):
        for second in itertools.product(first[:2], first[2:]):
            for last in second:
                best = max(best, score({**{(1, g): t for g, t in enumerate(first)}, (2, 0): second[0], (2, 1): second[1], (3, 0): last}))
    assert rows[0]["expected_total"] == pytest.approx(best) == pytest.approx(score(picks))
    assert np.isclose(sum(r["expected_points"] for r in rows), best)


def test_whole_tournament_adds_up(field):
    leaves, pairs = field
    champion = K.advancement_probabilities(leaves, pairs).filter(F.col("stage") == 7).agg(F.sum("prob")).first()[0]
    assert champion == pytest.approx(1)
