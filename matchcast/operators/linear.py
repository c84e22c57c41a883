"""Penalised least squares solved on weighted moments.

One pass over the rows sums up the products of all features, the intercept and
the label. Every candidate of every linear family is then solved on that small
matrix, and moments of the validation rows give its error, so a whole grid costs
two aggregates.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How far a solution may be from its optimality conditions, in units of the label's deviation.
TOLERANCE = 1e-9


def packed(cols: list[str]) -> F.Column:
    """The columns as one array ``x``, which reaches Python tasks several times faster than single columns."""
    return F.array(*[F.col(c).cast("double") for c in cols]).cast("array<double>").alias("x")


def unpacked(batch: pa.RecordBatch) -> np.ndarray:
    """The ``packed`` columns of a batch with rows as a matrix, with NaN for NULL."""
    return batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def moments(rows: DataFrame) -> np.ndarray:
    """Weighted sums of products of (features, 1, label) over prepared rows."""
    source = rows.select(vector_to_array("features").alias("x"), F.col("label").cast("double").alias("y"),
                         F.col("weight").cast("double").alias("w"))

    def products(batches):
        total = None
        for batch in batches:
            if not batch.num_rows:
                continue
            x = batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1)
            v = np.column_stack([x, np.ones(len(x)), batch.column("y").to_numpy()])
            part = (v * batch.column("w").to_numpy()[:, None]).T @ v
            total = part if total is None else total + part
        if total is not None:
            i, j = np.triu_indices(len(total))
            yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j])], ["i", "j", "v"])

    entries = source.mapInArrow(products, "i long, j long, v double").groupBy("i", "j").agg(F.sum("v")).collect()
    size = max((j for _, j, _ in entries), default=1) + 1
    out = np.zeros((size, size))
    for i, j, v in entries:
        out[i, j] = out[j, i] = v
    return out


def penalties(family: str, params: dict, weight_sum: float) -> tuple[float, float]:
    """Weights of the absolute and of half the squared coefficients beside the mean squared error over two.

    Ridge adds ``alpha`` times the squared coefficients to the plain sum of
    squared errors; lasso and elastic net divide that sum by twice the weight sum.
    """
    if family == "ols":
        return 0.0, 0.0
    if family == "ridge":
        return 0.0, params["alpha"] / weight_sum
    if family == "lasso":
        return params["alpha"], 0.0
    if family == "elastic_net":
        return params["alpha"] * params["l1_ratio"], params["alpha"] * (1 - params["l1_ratio"])
    raise ValueError(f"no least-squares family: {family}")


def solve(total: np.ndarray, absolute: float, squared: float) -> tuple[np.ndarray, float]:
    """Coefficients and intercept that minimise the penalised error, to the optimality conditions.

    Features that move the error most join the active set one at a time. Inside
    it the solution is a linear system; a coefficient whose sign would change
    stops at zero. Features may be exact combinations of each other.
    """
    weight = total[-2, -2]
    mean, label_mean = total[:-2, -2] / weight, total[-1, -2] / weight
    gram = total[:-2, :-2] / weight - np.outer(mean, mean)
    target = total[:-2, -1] / weight - mean * label_mean
    size = len(gram)
    # A trace of ridge keeps systems of dependent features solvable; it moves the objective far less than TOLERANCE.
    gram = gram + (squared + 1e-10 * max(1.0, np.trace(gram) / max(1, size))) * np.eye(size)
    scale = max(1.0, float(np.sqrt(max(0.0, total[-1, -1] / weight - label_mean**2))))
    if not absolute:
        found = np.linalg.solve(gram, target)
        return found, float(label_mean - mean @ found)

    def objective(b):
        return b @ gram @ b / 2 - target @ b + absolute * np.abs(b).sum()

    found, sign = np.zeros(size), np.zeros(size)
    while True:
        slope = gram @ found - target
        idle = np.where(sign == 0, np.abs(slope), 0)
        if idle.max(initial=0) <= absolute + TOLERANCE * scale:
            return found, float(label_mean - mean @ found)
        joins = int(idle.argmax())
        sign[joins] = -np.sign(slope[joins])
        while True:
            active = np.flatnonzero(sign)
            goal = np.zeros(size)
            goal[active] = np.linalg.solve(gram[np.ix_(active, active)], target[active] - absolute * sign[active])
            crossing = active[(found[active] * goal[active] < 0)]
            stops = [1.0, *(found[crossing] / (found[crossing] - goal[crossing]))]
            tried = [found + t * (goal - found) for t in stops]
            for point, k in zip(tried[1:], crossing):
                point[k] = 0.0
            best = min(range(len(tried)), key=lambda i: objective(tried[i]))
            found = tried[best]
            sign = np.sign(found)
            if best == 0:
                break


def mean_squared_error(total: np.ndarray, coefficients: np.ndarray, intercept: float) -> float:
    """Error of a linear model on rows known by their moments."""
    v = np.concatenate([-coefficients, [-intercept, 1.0]])
    return float(v @ total @ v / total[-2, -2])
