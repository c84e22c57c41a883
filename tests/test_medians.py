"""Exact distributed medians agree with Spark's single-buffer median on built rows.

The rows are made up for the test: a continuous column, a column with many
ties and NULLs, values a few units of 1e-12 apart next to a large one, an
all-NULL column, a constant column, and an even row count so the two middle
values are averaged.
"""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchcast.operators import linear as LN
from matchcast.operators.models import MedianImputer, exact_medians, middle_values


@pytest.fixture(scope="module")
def frame(spark):
    rng = random.Random(3)
    rows = []
    for i in range(4000):
        rows.append((rng.gauss(0, 1), float(rng.randint(0, 3)) if rng.random() < 0.9 else None,
                     rng.choice([1e-12, 2e-12, 5.0]), None, 7.0,
                     rng.random() * 1e6 if i % 2 else -rng.random()))
    return spark.createDataFrame(rows, "a double, b double, c double, d double, e double, f double")


@pytest.mark.parametrize("bins,small", [(1024, 50_000), (16, 10), (4, 1)])
def test_exact_medians_match_spark_median(frame, bins, small):
    cols = frame.columns
    want = frame.agg(*[F.median(c).alias(c) for c in cols]).first().asDict()
    got = exact_medians(frame, cols, bins=bins, small=small)
    for c in cols:
        if want[c] is None:
            assert got[c] is None
        else:
            assert got[c] == pytest.approx(want[c], rel=1e-12, abs=0)


def test_imputer_drops_empty_columns_and_fills(frame):
    model = MedianImputer(inputCols=frame.columns).fit(frame)
    assert "d" not in model.getInputCols()
    out = model.transform(frame)
    assert out.filter(F.col("b").isNull()).count() == 0


def test_few_rows_reach_the_driver(frame, monkeypatch):
    sizes, collect = [], type(frame).collect

    def counted(df):
        rows = collect(df)
        sizes.append(len(rows))
        return rows

    monkeypatch.setattr(type(frame), "collect", counted)
    exact_medians(frame.select("a"), ["a"], bins=64, small=64)
    assert 0 < max(sizes) <= 2 * 64


def test_middle_values_are_values_of_the_column(spark):
    rows = spark.createDataFrame([(4.0, None, 1.0), (1.0, None, 5.0), (3.0, 2.0, float("nan")), (9.0, None, 7.0)], "a double, b double, c double")
    assert middle_values(rows, ["a", "b", "c"]) == {"a": (3.0, 4.0, 4), "b": (2.0, 2.0, 1), "c": (5.0, 5.0, 3)}
    assert middle_values(rows.filter("a > 10"), ["a"]) == {}


def test_features_travel_as_one_array(spark):
    rows = spark.createDataFrame([(1, None), (3, 2.5)], "a int, b double").select(LN.packed(["a", "b"]))
    assert rows.dtypes == [("x", "array<double>")]
    found = np.concatenate([LN.unpacked(batch) for batch in rows.toArrow().to_batches() if len(batch)])
    np.testing.assert_array_equal(found[np.argsort(found[:, 0])], [[1.0, np.nan], [3.0, 2.5]])
