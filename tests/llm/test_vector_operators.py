"""Vector search and hard negatives against direct computation, with odd rows."""

import math

import numpy as np
import pytest

from matchcast.llm import hard_negatives, vector_search, vectors

SCHEMA = "id long, v array<float>, label int, rank string, search int"


def made_rows():
    """Random, clustered, repeated and unusable vectors; columns ``rank`` and ``search`` clash with working names."""
    rng = np.random.default_rng(4)
    centre = rng.normal(0, 0.2, 12)
    rows = [rng.normal(0, 0.2, 12) for _ in range(150)] + [centre + rng.normal(0, 0.01, 12) for _ in range(60)]
    rows += [rows[3]] * 9 + [np.zeros(12), rows[5] * 30, rows[6][:7], np.append(rows[7], 1.0)]
    made = [(i, [float(x) for x in v], i % 3, "x", 0) for i, v in enumerate(rows)]
    odd = [None, [1.0, None], [math.nan] * 12, [math.inf] + [0.0] * 11]
    made += [(1000 + i, v, 1, "x", 0) for i, v in enumerate(odd)]
    return made + [(None, made[0][1], 0, "x", 0), (77_000, made[0][1], None, "x", 0)]


def scored(rows, i):
    """(score, id, label) of all usable rows against row i, best first, without its own id."""
    def whole(v):
        return [math.floor(256 * float(np.float32(x))) for x in v]

    ok = [r for r in rows if r[0] is not None and r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]
    own = whole(rows[i][1])
    found = [(sum(a * b for a, b in zip(own, whole(r[1]))), r[0], r[2]) for r in ok if r[0] != rows[i][0]]
    return sorted(found, key=lambda x: (-x[0], x[1]))


@pytest.fixture
def small_steps(monkeypatch):
    monkeypatch.setattr(vectors, "PASS_SEARCHES", 7)
    monkeypatch.setattr(vectors, "TILE_SCORES", 300)
    monkeypatch.setattr(hard_negatives, "BUCKET_ROWS", 40)


def test_top_k_equals_brute_force(spark, small_steps):
    rows = made_rows()
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = vector_search.top_k(table, table.where("id % 10 = 0"), "id", "v", 5).collect()
    expected = {(r[0], n + 1, other, score) for i, r in enumerate(rows[:223]) if r[0] % 10 == 0
                for n, (score, other, _) in enumerate(scored(rows, i)[:5])}
    expected |= {(77_000, n + 1, other, score) for n, (score, other, _) in enumerate(scored(rows, len(rows) - 1)[:5])}
    assert len(found) == len(expected) and set(map(tuple, found)) == expected


def test_fewer_rows_than_asked_for(spark):
    table = spark.createDataFrame([(1, [0.5]), (2, [-0.5]), (2, [0.25])], "id long, v array<float>")
    found = vector_search.top_k(table, table.where("id = 1"), "id", "v", 5)
    assert sorted(map(tuple, found.collect())) == [(1, 1, 2, 128 * 64), (1, 2, 2, -128 * 128)]
    assert vector_search.top_k(table, table.limit(0), "id", "v", 5).count() == 0
    assert vector_search.top_k(table.limit(0), table, "id", "v", 5).count() == 0


def test_hard_negatives_equal_brute_force(spark, small_steps):
    rows = made_rows()
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = hard_negatives.mine_hard_negatives(table, table.where("id % 10 = 0"), "id", "v", "label").collect()
    expected = set()
    for i, row in enumerate(rows[:223]):
        if row[0] % 10 == 0:
            ranked = [x for x in scored(rows, i) if x[2] is not None]
            for best, positive, _ in [x for x in ranked if x[2] == row[2]][:5]:
                fits = [x for x in ranked if x[2] != row[2] and 30 * best <= 100 * x[0] <= 90 * best][:10]
                expected |= {(row[0], positive, n + 1, other, best, score) for n, (score, other, _) in enumerate(fits)}
    assert len(expected) > 300
    assert len(found) == len(expected) and set(map(tuple, found)) == expected


def test_hard_negatives_of_empty_tables(spark):
    table = spark.createDataFrame([(1, [0.5], 1)], "id long, v array<float>, label int")
    assert hard_negatives.mine_hard_negatives(table, table, "id", "v", "label").count() == 0
    assert hard_negatives.mine_hard_negatives(table.limit(0), table.limit(0), "id", "v", "label").count() == 0


def test_buckets_miss_no_row():
    """Ranges of focus coordinates keep every row that reaches the bound, and rule out most others."""
    rng = np.random.default_rng(1)
    rows = np.floor(rng.normal(0, 40, (500, 8)))
    bucket = hard_negatives.Bucket(np.arange(500), np.zeros(500), rows)
    lengths = np.sqrt((rows ** 2).sum(1))
    for share in (-0.5, 0.0, 0.5, 0.9, 0.999):
        bounds = share * lengths ** 2
        search, row, score = bucket.scores(rows, lengths, bounds)
        whole = rows @ rows.T
        assert set(zip(search, row)) == set(zip(*np.nonzero(whole >= bounds[:, None])))
        assert (score == whole[search, row]).all()
