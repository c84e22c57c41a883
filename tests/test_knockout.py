import itertools
import random

import pytest
from pyspark.sql import functions as F

from matchcast.operators import knockout as K


def pair_table(spark, bracket_id, teams, prob):
    rows = [(bracket_id, a, b, prob(a, b)) for a in teams for b in teams if a != b]
    return spark.createDataFrame(rows, "bracket_id long, team_a long, team_b long, p double")


def leaf_table(spark, rows):
    return spark.createDataFrame(rows, "bracket_id long, team_id long, leaf int, unit long")


def stages_of(df):
    out = {}
    for r in df.collect():
        out.setdefault(r["team_id"], {})[r["stage"]] = r["prob"]
    return out


def brute_force(leaves, playins, prob, levels):
    """Enumerates every game outcome of a bracket and counts stage probabilities.

    ``leaves`` maps leaf -> team (or None); ``playins`` maps leaf -> (a, b).
    """
    teams_at = {}
    games0 = []
    for leaf in range(2 ** levels):
        if leaf in playins:
            games0.append(leaf)
        teams_at[leaf] = leaves.get(leaf)
    reach = {}
    n0 = len(games0)
    for bits0 in itertools.product([0, 1], repeat=n0):
        p0 = 1.0
        slots = dict(teams_at)
        for leaf, bit in zip(games0, bits0):
            a, b = playins[leaf]
            w, l_ = (a, b) if bit == 0 else (b, a)
            p0 *= prob(w, l_)
            slots[leaf] = w
        current = [slots[i] for i in range(2 ** levels)]
        # Enumerate later rounds recursively over outcomes.

        def play(cur, level, p):
            for t in cur:
                if t is not None:
                    reach.setdefault(t, {}).setdefault(level + 1, 0.0)
                    reach[t][level + 1] += p
            if len(cur) == 1:
                return
            matches = [(cur[i], cur[i + 1]) for i in range(0, len(cur), 2)]
            real = [i for i, (a, b) in enumerate(matches) if a is not None and b is not None]
            for bits in itertools.product([0, 1], repeat=len(real)):
                q = p
                nxt = []
                choice = dict(zip(real, bits))
                for i, (a, b) in enumerate(matches):
                    if i in choice:
                        w, l_ = (a, b) if choice[i] == 0 else (b, a)
                        q *= prob(w, l_)
                        nxt.append(w)
                    else:
                        nxt.append(a if a is not None else b)
                play(nxt, level + 1, q)

        play(current, 0, p0)
    # Play-in losers also "entered" with the chance of reaching stage 1 only through the win.
    return reach


def test_golden_playin_bracket(spark):
    # Team 1 meets the winner of play-in 4 v 5; team 2 meets team 3.
    leaves = leaf_table(spark, [(1, 1, 0, None), (1, 4, 1, 99), (1, 5, 1, 99),
                                (1, 2, 2, None), (1, 3, 3, None)])
    pairs = pair_table(spark, 1, [1, 2, 3, 4, 5], lambda a, b: b / (a + b))
    got = stages_of(K.advancement_probabilities(leaves, pairs, stages=3))
    expected = {1: (1, 0.814815, 0.570370), 2: (1, 0.6, 0.239153), 3: (1, 0.4, 0.125397),
                4: (0.555556, 0.111111, 0.041270), 5: (0.444444, 0.074074, 0.023810)}
    for team, probs in expected.items():
        for stage, value in enumerate(probs, start=1):
            assert got[team][stage] == pytest.approx(value, abs=1e-6)


def test_bye_bracket(spark):
    # Team 1 meets 2, and 3 has a bye.
    leaves = leaf_table(spark, [(1, 1, 0, None), (1, 2, 1, None), (1, 3, 2, None)])
    pairs = pair_table(spark, 1, [1, 2, 3], lambda a, b: b / (a + b))
    got = stages_of(K.advancement_probabilities(leaves, pairs, stages=3))
    assert got[1][3] == pytest.approx(0.5)
    assert got[2][3] == pytest.approx(0.2)
    assert got[3][3] == pytest.approx(0.3)


def test_unplaced_playin_stops_at_stage_one(spark):
    leaves = leaf_table(spark, [(1, 1, 0, None), (1, 2, 1, None), (1, 7, None, 50),
                                (1, 8, None, 50)])
    pairs = pair_table(spark, 1, [1, 2, 7, 8], lambda a, b: b / (a + b))
    got = stages_of(K.advancement_probabilities(leaves, pairs, stages=2))
    assert got[7] == {1: pytest.approx(8 / 15)}
    assert got[8] == {1: pytest.approx(7 / 15)}
    assert got[1][2] == pytest.approx(2 / 3)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_matches_enumeration(spark, seed):
    rng = random.Random(seed)
    levels = 3
    team = iter(range(10, 100))
    leaves, playins, rows = {}, {}, []
    for leaf in range(2 ** levels):
        kind = rng.random()
        if kind < 0.2:
            continue  # an empty leaf: the neighbour gets a walkover
        if kind < 0.4:
            a, b = next(team), next(team)
            playins[leaf] = (a, b)
            rows += [(7, a, leaf, 1000 + leaf), (7, b, leaf, 1000 + leaf)]
        else:
            t = next(team)
            leaves[leaf] = t
            rows.append((7, t, leaf, None))
    strength = {r[1]: rng.uniform(1, 10) for r in rows}

    def prob(a, b):
        return strength[a] / (strength[a] + strength[b])

    got = stages_of(K.advancement_probabilities(
        leaf_table(spark, rows), pair_table(spark, 7, list(strength), prob), stages=levels + 1))
    want = brute_force(leaves, playins, prob, levels)
    for t, stages in want.items():
        for stage, value in stages.items():
            assert got.get(t, {}).get(stage, 0.0) == pytest.approx(value, abs=1e-9), (t, stage)
    for t, stages in got.items():
        for stage, value in stages.items():
            assert value == pytest.approx(want.get(t, {}).get(stage, 0.0), abs=1e-9)


def test_meeting_level(spark):
    df = spark.createDataFrame([(0, 0), (0, 1), (2, 3), (0, 2), (1, 7), (8, 0), (63, 0), (32, 31)],
                               "a int, b int")
    got = [r[0] for r in df.select(K.meeting_level(F.col("a"), F.col("b"))).collect()]
    assert got == [0, 1, 1, 2, 3, 4, 6, 6]
