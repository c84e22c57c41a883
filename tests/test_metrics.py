"""Metric operators against direct per-row and per-pair computations on built rows.

The rows are made up for the test: random margins plus odd cases (tied
predictions, spreads large enough to hit the probability clip, a season with
only home wins, zero margins counted as losses).
"""

import math
import random

import pytest

from matchcast.operators import metrics as M

SCHEMA = "id long, season int, actual double, predicted double"


def built_rows():
    rng = random.Random(7)
    rows = []
    i = 0
    for season in (2020, 2021):
        for _ in range(300):
            a = float(rng.randint(-30, 30))
            p = round(a * 0.6 + rng.gauss(0, 8), 1)
            rows.append((i, season, a, p))
            i += 1
    rows += [(i + k, 2021, float(a), float(p)) for k, (a, p) in enumerate(
        [(5, 3.0), (-5, 3.0), (0, 3.0), (1, 400.0), (-1, -400.0), (0, 0.0), (2, 0.0)])]
    i += 7
    rows += [(i + k, 2022, float(k + 1), float(k - 2)) for k in range(6)]
    return rows


def prob(spread, scale=10.0):
    return 1.0 / (1.0 + math.exp(-spread / scale))


def clip(p):
    return min(max(p, 1e-7), 1 - 1e-7)


def by_season(rows):
    out = {}
    for r in rows:
        out.setdefault(r[1], []).append(r)
    return out


@pytest.fixture(scope="module")
def scored(spark):
    return spark.createDataFrame(built_rows(), SCHEMA)


def test_regression_metrics(scored):
    got = {r["season"]: r for r in M.regression_metrics(scored, ["season"]).collect()}
    for season, rows in by_season(built_rows()).items():
        e = [a - p for _, _, a, p in rows]
        assert got[season]["n_games"] == len(rows)
        assert got[season]["mae"] == pytest.approx(sum(abs(x) for x in e) / len(e))
        assert got[season]["rmse"] == pytest.approx(math.sqrt(sum(x * x for x in e) / len(e)))


def test_probability_metrics(scored):
    got = {r["season"]: r for r in M.probability_metrics(scored, ["season"]).collect()}
    for season, rows in by_season(built_rows()).items():
        ll = br = hit = 0.0
        for _, _, a, p in rows:
            q, y = clip(prob(p)), 1.0 if a > 0 else 0.0
            ll += -(y * math.log(q) + (1 - y) * math.log(1 - q))
            br += (q - y) ** 2
            hit += 1.0 if (q > 0.5) == (y == 1.0) else 0.0
        n = len(rows)
        assert got[season]["log_loss"] == pytest.approx(ll / n)
        assert got[season]["brier"] == pytest.approx(br / n)
        assert got[season]["accuracy"] == pytest.approx(hit / n)


def brute_auc(rows):
    pos = [clip(prob(p)) for _, _, a, p in rows if a > 0]
    neg = [clip(prob(p)) for _, _, a, p in rows if a <= 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if x > y else 0.5 if x == y else 0.0 for x in pos for y in neg)
    return wins / (len(pos) * len(neg))


def test_roc_auc_exact_and_bucketed(scored):
    exact = {r["season"]: r["roc_auc"] for r in M.roc_auc(scored, ["season"]).collect()}
    approx = {r["season"]: r["roc_auc"] for r in M.roc_auc_bucketed(scored, ["season"]).collect()}
    for season, rows in by_season(built_rows()).items():
        want = brute_auc(rows)
        if want is None:
            assert exact[season] is None
            continue
        assert exact[season] == pytest.approx(want, abs=1e-12)
        assert approx[season] == pytest.approx(want, abs=1e-3)


def test_roc_auc_with_few_buckets_is_still_exact(scored):
    got = {r["season"]: r["roc_auc"] for r in M.roc_auc(scored, ["season"], buckets=3).collect()}
    for season, rows in by_season(built_rows()).items():
        want = brute_auc(rows)
        if want is not None:
            assert got[season] == pytest.approx(want, abs=1e-12)


def test_calibration_bins(scored):
    got = {r["bin"]: r for r in M.calibration_bins(scored).collect()}
    want = {}
    for _, _, a, p in built_rows():
        q = prob(p)
        if 0 <= q < 1:
            want.setdefault(min(int(q * 10), 9), []).append((q, 1.0 if a > 0 else 0.0))
    assert set(got) == set(want)
    for b, pairs in want.items():
        assert got[b]["n"] == len(pairs)
        assert got[b]["mean_predicted"] == pytest.approx(sum(q for q, _ in pairs) / len(pairs))
        assert got[b]["win_rate"] == pytest.approx(sum(y for _, y in pairs) / len(pairs))
