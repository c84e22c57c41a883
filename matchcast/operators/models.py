"""Spread models: preprocessing stages and regressors as ``pyspark.ml`` stages.

A fitted spread model is a ``PipelineModel`` of

1. ``MedianImputerModel``: NULL features become the training median,
2. ``ZScalerModel``: subtract the training mean, divide by the population
   deviation (1 when constant),
3. ``VectorAssembler`` into ``features``,
4. a regressor predicting the home margin into ``prediction``.

Preprocessing statistics are single aggregates; only one number per column
reaches the driver. The least-squares families are solved on the rows' weighted
moments: one distributed pass sums them up and the small system is solved locally,
so a fit costs one scan whatever the row count.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, keyword_only
from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.regression import GBTRegressor, LinearRegressionModel
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.operators import linear as LN


# ---------------------------------------------------------------- preprocessing

class _ColumnStats(Params):
    values = Param(Params._dummy(), "values", "one statistic per input column",
                   typeConverter=TypeConverters.toListFloat)


class MedianImputerModel(Model, HasInputCols, _ColumnStats, DefaultParamsReadable,
                         DefaultParamsWritable):
    """Replaces NULL feature values by the fitted medians."""

    @keyword_only
    def __init__(self, inputCols=None, values=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        cols = self.getInputCols()
        meds = self.getOrDefault(self.values)
        return df.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(float(m))) if c in df.columns else F.lit(float(m))
                               for c, m in zip(cols, meds)})


class MedianImputer(Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Fits per-column medians of the training rows (unweighted).

    ``relativeError = 0`` gives the exact median (the mean of the two middle
    values for an even count); a positive value uses ``percentile_approx``,
    whose memory per column is bounded whatever the row count. Columns with no
    value in training are dropped from the model.
    """

    relativeError = Param(Params._dummy(), "relativeError", "0 for the exact median",
                          typeConverter=TypeConverters.toFloat)

    @keyword_only
    def __init__(self, inputCols=None, relativeError=0.0):
        super().__init__()
        self._setDefault(relativeError=0.0)
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> MedianImputerModel:
        cols = self.getInputCols()
        meds = column_medians(df, cols, self.getOrDefault(self.relativeError))
        kept = [c for c in cols if meds[c] is not None]
        return MedianImputerModel(inputCols=kept, values=[meds[c] for c in kept])


def column_medians(df: DataFrame, cols: list[str], relative_error: float = 0.0) -> dict:
    """Median of each column over its non-NULL values.

    A positive ``relative_error`` takes one ``percentile_approx`` pass. Zero
    gives the exact median through ``exact_medians``, whose memory does not
    grow with the row count.
    """
    if relative_error > 0:
        acc = max(1, int(round(1.0 / relative_error)))
        aggs = [F.percentile_approx(F.col(c).cast("double"), 0.5, acc).alias(c) for c in cols]
        row = df.agg(*aggs).first()
        return {c: (None if row[c] is None else float(row[c])) for c in cols}
    return exact_medians(df, cols)


def exact_medians(df: DataFrame, cols: list[str], bins: int = 1024,
                  small: int = 1024) -> dict:
    """Exact median of each column, the mean of the two middle values for an even count."""
    found = middle_values(df, cols, bins, small)
    return {c: None if c not in found else found[c][0] if found[c][0] == found[c][1] else (found[c][0] + found[c][1]) / 2.0 for c in cols}


def middle_values(df: DataFrame, cols: list[str], bins: int = 1024, small: int = 1024) -> dict[str, tuple[float, float, int]]:
    """The lower and upper middle value and the number of values of each column that has any."""
    return middle_values_up_to(df, cols, F.lit(0), 1, bins, small)[0]


def middle_values_up_to(df: DataFrame, cols: list[str], part: F.Column, parts: int,
                        bins: int = 1024, small: int = 1024) -> list[dict[str, tuple[float, float, int]]]:
    """``middle_values`` of the rows up to each part, for nested sets of rows; ``part`` counts from 0.

    Each middle rank is found by narrowing a closed value interval: every pass
    counts the values of each open interval in ``bins`` equal bins, with the
    smallest and largest value per bin (one pass for all columns and parts, counted
    within each task), and the driver keeps the bin that holds the rank, so
    the next interval is bounded by real values and nothing is lost to
    rounding. An interval holding at most ``small`` values is then counted per
    distinct value and read directly. The driver holds at most ``bins`` or
    ``small`` rows per column and rank, whatever the data size.
    """
    x = df.select(part.cast("int").alias("part"), LN.packed(cols))
    whole = {(i, -np.inf, np.inf): i for i in range(len(cols))}
    stats = {s: (np.cumsum(m), lo, hi) for s, _, lo, hi, *m in _binned(x, whole, 1, parts)}
    # One search per (part, column, 0-based rank): [lo, hi] holds ``count`` values of any part,
    # the rank's among them, and ``below`` values up to the part lie under lo.
    searches, found = {}, {}
    for i, (m, lo, hi) in stats.items():
        for p in np.flatnonzero(m):
            for k in {(m[p] - 1) // 2, m[p] // 2}:
                searches[p, i, k] = (lo, hi, 0, m[-1])
    while searches:
        settled = {key: s[0] for key, s in searches.items() if s[0] == s[1]}
        found.update(settled)
        direct = {key: s for key, s in searches.items()
                  if key not in settled and (s[3] <= small or (s[1] - s[0]) / bins == 0)}
        found.update(_values_in(x, direct, parts) if direct else {})
        narrow = {key: s for key, s in searches.items() if key not in settled and key not in direct}
        searches = _narrowed(x, narrow, bins, parts) if narrow else {}
    return [{cols[i]: (found[p, i, (m[p] - 1) // 2], found[p, i, m[p] // 2], int(m[p])) for i, (m, _, _) in sorted(stats.items()) if m[p]}
            for p in range(parts)]


def _intervals(searches: dict) -> dict:
    """Distinct (column, lo, hi) intervals of the searches, numbered; ranks that share one are scanned once."""
    ids: dict = {}
    for (_, i, _), (lo, hi, _, _) in searches.items():
        ids.setdefault((i, lo, hi), len(ids))
    return ids


def _inside(batch, ids: dict):
    """The values of a batch that lie in each interval and their parts, with the interval's number and bounds."""
    part, columns = batch.column("part").to_numpy(), np.ascontiguousarray(LN.unpacked(batch).T)
    for (i, lo, hi), sid in ids.items():
        v = columns[i]
        held = (v >= lo) & (v <= hi)
        if held.any():
            yield sid, lo, hi, v[held], part[held]


def _summed(x: DataFrame, ids: dict, parts: int, count) -> DataFrame:
    """What ``count`` finds in the intervals' columns, with the number of values of each part added up."""
    fields = "".join(f", m{p} long" for p in range(parts))
    return x.mapInArrow(count, f"s long, k double, lo double, hi double{fields}").groupBy("s", "k") \
        .agg(F.min("lo"), F.max("hi"), *[F.sum(f"m{p}") for p in range(parts)])


def _counted(s, k, low, high, m) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(s, pa.int64()), *[pa.array(c, pa.float64()) for c in (k, low, high)], *map(pa.array, m)],
                                      ["s", "k", "lo", "hi", *[f"m{p}" for p in range(len(m))]])


def _binned(x: DataFrame, ids: dict, bins: int, parts: int) -> list:
    """Per interval and bin with values: their smallest and largest value and their number in each part."""
    def count(batches):
        m = np.zeros((len(ids), parts, bins), np.int64)
        low, high = np.full((len(ids), bins), np.inf), np.full((len(ids), bins), -np.inf)
        for batch in filter(len, batches):
            for sid, lo, hi, v, part in _inside(batch, ids):
                if bins == 1:
                    m[sid, :, 0] += np.bincount(part, minlength=parts)
                    low[sid, 0], high[sid, 0] = min(low[sid, 0], v.min()), max(high[sid, 0], v.max())
                else:
                    k = np.minimum(np.floor((v - lo) / ((hi - lo) / bins)), bins - 1).astype(np.int64)
                    m[sid] += np.bincount(part * bins + k, minlength=parts * bins).reshape(parts, bins)
                    np.minimum.at(low[sid], k, v)
                    np.maximum.at(high[sid], k, v)
        s, k = np.nonzero(m.any(axis=1))
        yield _counted(s, k, low[s, k], high[s, k], m[s, :, k].T)

    return _summed(x, ids, parts, count).collect()


def _walk(searches: dict, ids: dict, groups: list, pick) -> dict:
    """For each search, the first group (in key order) whose running count up to its part passes its rank."""
    per: dict = {}
    for s, k, lo, hi, *m in sorted(groups):
        per.setdefault(s, []).append((lo, hi, np.cumsum(m)))
    out = {}
    for (p, i, rank), (lo, hi, below, _) in searches.items():
        held = per[ids[i, lo, hi]]
        upto = below + np.cumsum([m[p] for _, _, m in held])
        at = int(np.searchsorted(upto, rank, "right"))
        out[p, i, rank] = pick(*held[at], upto[at] - held[at][2][p])
    return out


def _narrowed(x: DataFrame, searches: dict, bins: int, parts: int) -> dict:
    """Each search's interval cut down to the bin that holds its rank."""
    ids = _intervals(searches)
    return _walk(searches, ids, _binned(x, ids, bins, parts), lambda lo, hi, m, below: (lo, hi, below, m[-1]))


def _values_in(x: DataFrame, searches: dict, parts: int) -> dict:
    """The value at each search's rank, from the few values inside its interval."""
    ids = _intervals(searches)

    def count(batches):
        for batch in filter(len, batches):
            for sid, _, _, v, part in _inside(batch, ids):
                k, at = np.unique(v, return_inverse=True)
                yield _counted(np.full(len(k), sid), k, k, k, np.bincount(part * len(k) + at, minlength=parts * len(k)).reshape(parts, -1))

    return _walk(searches, ids, _summed(x, ids, parts, count).collect(), lambda value, _, m, below: value)


class ZScalerModel(Model, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """``(x - mean) / scale`` per column."""

    means = Param(Params._dummy(), "means", "column means", typeConverter=TypeConverters.toListFloat)
    scales = Param(Params._dummy(), "scales", "column scales",
                   typeConverter=TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, inputCols=None, means=None, scales=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        cols = self.getInputCols()
        mu, sd = self.getOrDefault(self.means), self.getOrDefault(self.scales)
        return df.withColumns({c: (F.col(c) - F.lit(m)) / F.lit(s)
                               for c, m, s in zip(cols, mu, sd)})


class ZScaler(Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Fits unweighted means and population deviations; a zero deviation becomes 1."""

    @keyword_only
    def __init__(self, inputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> ZScalerModel:
        cols = self.getInputCols()
        row = df.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)],
                     *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(cols)]).first()
        means = [float(row[f"m{i}"] or 0.0) for i in range(len(cols))]
        scales = [float(row[f"s{i}"]) if row[f"s{i}"] else 1.0 for i in range(len(cols))]
        return ZScalerModel(inputCols=cols, means=means, scales=scales)


def fit_preprocessing(train: DataFrame, cols: list[str],
                      relative_error: float = 0.0) -> PipelineModel:
    """Imputer, scaler and assembler fitted on the training rows."""
    imputer = MedianImputer(inputCols=cols, relativeError=relative_error).fit(train)
    kept = imputer.getInputCols()
    scaler = ZScaler(inputCols=kept).fit(imputer.transform(train))
    assembler = VectorAssembler(inputCols=kept, outputCol="features")
    return PipelineModel(stages=[imputer, scaler, assembler])


def feature_names(model: PipelineModel) -> list[str]:
    """The ordered input features of a fitted spread model."""
    for stage in model.stages:
        if isinstance(stage, VectorAssembler):
            return stage.getInputCols()
    raise ValueError("model has no feature assembler")


def coefficients(model: PipelineModel) -> dict[str, float]:
    """A fitted linear model's coefficients on scaled features, by feature name and in order."""
    reg = model.stages[-1]
    found = reg.coefficients.toArray() if isinstance(reg, LinearRegressionModel) else reg.getOrDefault(reg.coefficients)
    return dict(zip(feature_names(model), map(float, found)))


# ---------------------------------------------------------------- linear SVR

class LinearSVRModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """``prediction = intercept + coefficients . features``."""

    coefficients = Param(Params._dummy(), "coefficients", "feature coefficients",
                         typeConverter=TypeConverters.toListFloat)
    intercept = Param(Params._dummy(), "intercept", "intercept",
                      typeConverter=TypeConverters.toFloat)

    @keyword_only
    def __init__(self, coefficients=None, intercept=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        coef = self.getOrDefault(self.coefficients)
        arr = vector_to_array(F.col("features"))
        terms = [arr[i] * F.lit(float(c)) for i, c in enumerate(coef)]
        pred = F.lit(self.getOrDefault(self.intercept))
        for t in terms:
            pred = pred + t
        return df.withColumn("prediction", pred)


def _svr_rows(batch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features with a last column of ones, labels and weights."""
    x = batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1)
    return np.column_stack([x, np.ones(len(x))]), batch.column("label").to_numpy(), batch.column("weight").to_numpy()


def _entries(total: np.ndarray) -> pa.RecordBatch:
    """A task's sums, one row of ``total`` per candidate, as single numbers with their place."""
    n, i = np.indices(total.shape)
    return pa.RecordBatch.from_arrays([pa.array(c.ravel()) for c in (n, i, total)], ["n", "i", "v"])


def _added(rows: DataFrame, sums, candidates: int, size: int) -> np.ndarray:
    """The sums of all tasks, one row per candidate."""
    found = rows.mapInArrow(sums, "n long, i long, v double").groupBy("n", "i").agg(F.sum("v").alias("v")).toArrow()
    out = np.zeros((candidates, size))
    out[found["n"].to_numpy(), found["i"].to_numpy()] = found["v"].to_numpy()
    return out


def _svr_partials(cands: np.ndarray, cs: np.ndarray, eps: np.ndarray, dim: int, delta: float,
                  active: list[int]):
    """Per-partition IRLS partial sums for the still-active candidates (runs inside tasks)."""
    iu = np.triu_indices(dim)

    def fn(batches):
        G = np.zeros((len(cs), dim, dim))
        h = np.zeros((len(cs), dim))
        loss = np.zeros(len(cs))
        seen = False
        for batch in batches:
            if not batch.num_rows:
                continue
            seen = True
            X, y, w = _svr_rows(batch)
            for k in active:
                r = y - X @ cands[k]
                loss[k] += float(np.sum(w * np.maximum(0.0, np.abs(r) - eps[k])))
                a = 1.0 / np.maximum(np.abs(r - eps[k]), delta)
                b = 1.0 / np.maximum(np.abs(r + eps[k]), delta)
                G[k] += (X * (w * (a + b))[:, None]).T @ X
                h[k] += X.T @ (w * (a * (y - eps[k]) + b * (y + eps[k])))
        if seen:
            yield _entries(np.stack([np.concatenate([G[k][iu], h[k], [loss[k]]]) for k in active]))

    return fn


def _svr_sums(rows: DataFrame, points: dict[int, np.ndarray], eps: np.ndarray, width: dict[int, float], dim: int) -> dict[int, np.ndarray]:
    """Per candidate: curvature (upper triangle) and slope of the rounded loss at its point, and that loss."""
    upper = np.triu_indices(dim)
    ks = list(points)
    at, half = np.column_stack([points[k] for k in ks]), np.array([width[k] for k in ks])

    def add(batches):
        total = np.zeros((len(ks), len(upper[0]) + dim + 1))
        for batch in batches:
            if not batch.num_rows:
                continue
            x, y, w = _svr_rows(batch)
            r, w = y[:, None] - x @ at, w[:, None]
            over, under = r - eps[ks], -r - eps[ks]
            slopes = [np.clip((u + half) / (2 * half), 0, 1) for u in (over, under)]
            rounded = sum(np.where(u > half, u, half * s * s) for u, s in zip((over, under), slopes))
            total[:, -dim - 1:-1] -= (w * (slopes[0] - slopes[1])).T @ x
            total[:, -1] += (w * rounded).sum(axis=0)
            bends = w / (2 * half) * ((np.abs(over) <= half).astype(float) + (np.abs(under) <= half))
            for n in range(len(ks)):
                near = np.flatnonzero(bends[:, n])
                part = x[near]
                total[n, :len(upper[0])] += ((part * bends[near, n, None]).T @ part)[upper]
        yield _entries(total)

    return dict(zip(ks, _added(rows, add, len(ks), len(upper[0]) + dim + 1)))


def _near_minimum(rows: DataFrame, grid: list[dict], first: np.ndarray, spread: float, tol: float, limit: float) -> tuple[np.ndarray, int]:
    """A point close to each candidate's minimum, and the passes it took.

    The corners of the loss are rounded off, so that Newton steps find its minimum,
    over a width that shrinks until the rounded objective settles. With few rows near the
    corners, steps stop helping; such a candidate keeps the best point so far.
    """
    dim, upper = len(first), np.triu_indices(len(first))
    eps = np.array([g["epsilon"] for g in grid], dtype=float)
    best = np.tile(first, (len(grid), 1))
    points, width = dict(enumerate(best.copy())), dict.fromkeys(range(len(grid)), spread / 2)
    reached, level, passes = {}, {}, 0
    while points and passes < limit:
        passes += 1
        for k, v in _svr_sums(rows, points, eps, width, dim).items():
            b, c = points[k], grid[k]["C"]
            value = b @ b / 2 + c * v[-1]
            if value > reached.get(k, np.inf):
                del points[k]
                continue
            best[k] = b
            bend = np.zeros((dim, dim))
            bend[upper] = c * v[:len(upper[0])]
            bend = bend + bend.T - np.diag(np.diag(bend)) + np.eye(dim)
            down = b + c * v[-dim - 1:-1]
            step = -np.linalg.solve(bend, down)
            if -down @ step > tol * abs(value):
                reached[k], points[k] = value, b + step
            elif abs(level.get(k, np.inf) - value) <= tol * abs(value):
                del points[k]
            else:
                level[k], width[k] = value, width[k] * 0.3
                reached.pop(k, None)
    return best, passes


def fit_linear_svr(train: DataFrame, grid: list[dict], max_iter: int | None = None,
                   tol: float = 1e-7, delta: float = 1e-6, moments: np.ndarray | None = None) -> list[LinearSVRModel]:
    """Weighted linear SVR for every ``{C, epsilon}`` in ``grid`` at once.

    Minimises ``1/2 ||(b, b0)||^2 + C * sum w * max(0, |y - xb - b0| - eps)``
    (the intercept is penalised like a feature of constant 1). From the least-squares
    fit on the rows' ``moments``, Newton steps on a rounded loss lead close to each
    minimum in few passes; iteratively reweighted least squares then ends on the
    loss itself. Each iteration is one distributed pass: every
    partition adds, for every candidate not yet converged, its rows' weighted Gram matrix and
    right-hand side, Spark sums the partials per candidate, and the driver
    solves one small system per candidate. Training rows never leave the
    executors.

    Passes go on until every candidate has converged. With ``max_iter``, a
    RuntimeError names those that have not after so many passes.
    """
    total = LN.moments(train) if moments is None else moments
    slope, start = LN.solve(total, 0.0, 1e-6)
    spread = max(np.sqrt(max(LN.mean_squared_error(total, slope, start), 0.0)), 1e-3 * np.sqrt(total[-1, -1] / total[-2, -2]), 1e-9)
    rows = train.select(vector_to_array("features").alias("x"), F.col("label").cast("double").alias("label"),
                        F.col("weight").cast("double").alias("weight")).persist(StorageLevel.MEMORY_AND_DISK)
    beta, passes = _near_minimum(rows, grid, np.append(slope, start), spread, tol, np.inf if max_iter is None else max_iter)
    dim = beta.shape[1]
    cs = np.array([g["C"] for g in grid], dtype=float)
    eps = np.array([g["epsilon"] for g in grid], dtype=float)
    iu = np.triu_indices(dim)
    m = len(iu[0])
    prev = np.full(len(grid), np.inf)
    active = np.ones(len(grid), dtype=bool)
    while active.any():
        todo = [int(k) for k in np.flatnonzero(active)]
        if passes == max_iter:
            rows.unpersist()
            raise RuntimeError(f"Linear SVR has not converged after {max_iter} passes for {[grid[k] for k in todo]}")
        passes += 1
        new_beta = beta.copy()
        objective = prev.copy()
        for k, v in zip(todo, _added(rows, _svr_partials(beta, cs, eps, dim, delta, todo), len(todo), m + dim + 1)):
            G = np.zeros((dim, dim))
            G[iu] = v[:m]
            G = G + G.T - np.diag(np.diag(G))
            objective[k] = 0.5 * float(beta[k] @ beta[k]) + cs[k] * v[m + dim]
            new_beta[k] = np.linalg.solve(np.eye(dim) + 0.5 * cs[k] * G, 0.5 * cs[k] * v[m:m + dim])
        change = np.abs(prev - objective) / np.maximum(np.abs(objective), 1e-12)
        active &= change > tol
        prev = objective
        beta = np.where(active[:, None], new_beta, beta)
    rows.unpersist()
    return [LinearSVRModel(coefficients=list(map(float, b[:-1])), intercept=float(b[-1]))
            for b in beta]


def svr_objective(df: DataFrame, model: LinearSVRModel, C: float, epsilon: float) -> float:
    """The SVR objective of a fitted model on a frame of features, label, weight."""
    r = F.col("label") - F.col("prediction")
    loss = model.transform(df).agg(
        F.sum(F.col("weight") * F.greatest(F.abs(r) - epsilon, F.lit(0.0)))).first()[0]
    coef = np.array(model.getOrDefault(model.coefficients) + [model.getOrDefault(model.intercept)])
    return 0.5 * float(coef @ coef) + C * float(loss)


# ---------------------------------------------------------------- boosting

def gbt_regressor(params: dict, seed: int = 42, weight_col: str = "weight") -> GBTRegressor:
    """Squared-loss boosted trees.

    Spark gives the first tree full weight and later ones ``stepSize``, with
    gradients of twice the residual; half the learning rate keeps the
    shrinkage comparable to a learner that starts from the mean. Node ids
    are cached between levels so deeper trees do not re-walk earlier ones.
    """
    return GBTRegressor(featuresCol="features", labelCol="label", weightCol=weight_col,
                        predictionCol="prediction", lossType="squared",
                        maxIter=int(params["n_estimators"]), maxDepth=int(params["max_depth"]),
                        stepSize=float(params["learning_rate"]) / 2.0,
                        subsamplingRate=float(params["subsample"]),
                        minInstancesPerNode=int(params["min_samples_leaf"]), seed=seed,
                        cacheNodeIds=True)


# ---------------------------------------------------------------- grids

def product_grid(**axes) -> list[dict]:
    """Cartesian grid of named parameter values, first axis slowest."""
    out = [{}]
    for name, values in axes.items():
        out = [{**g, name: float(v)} for g in out for v in values]
    return out


# Tuning grids of the six families.
GRIDS = {
    "ols": [{}],
    "ridge": product_grid(alpha=[0.01, 0.1, 1, 5, 10, 50, 100, 500]),
    "lasso": product_grid(alpha=[0.001, 0.005, 0.01, 0.05, 0.1, 0.5, 1, 5]),
    "elastic_net": product_grid(alpha=[0.001, 0.01, 0.1, 0.5, 1, 5],
                                l1_ratio=[0.1, 0.25, 0.5, 0.75, 0.9]),
    "linear_svr": product_grid(C=[0.01, 0.1, 0.5, 1, 5, 10, 50], epsilon=[0, 0.1, 0.5, 1, 2]),
    "gbt": product_grid(n_estimators=[100, 200, 300, 500], max_depth=[3, 4, 5],
                        learning_rate=[0.01, 0.05, 0.1, 0.2], subsample=[0.7, 0.8, 0.9],
                        min_samples_leaf=[10, 20, 30]),
}

#: Linear families that are solved on the moments of the rows.
LEAST_SQUARES = ("ols", "ridge", "lasso", "elastic_net")

FAMILIES = ["ols", "ridge", "lasso", "elastic_net", "linear_svr", "gbt"]


def spread_pipeline(preprocessing: PipelineModel, regressor_model) -> PipelineModel:
    """Preprocessing and a fitted regressor as one persisted model."""
    return PipelineModel(stages=list(preprocessing.stages) + [regressor_model])


def fit_family(train: DataFrame, family: str, params: dict, cols: list[str],
               pre: PipelineModel | None = None, moments: np.ndarray | None = None) -> PipelineModel:
    """Fits preprocessing (unless already fitted on ``train``) and one family's regressor."""
    pre = pre or fit_preprocessing(train, cols)
    return spread_pipeline(pre, fit_regressor(pre.transform(train).select("features", "label", "weight"), family, params, moments))


def fit_regressor(prepared: DataFrame, family: str, params: dict, moments: np.ndarray | None = None):
    """Fits one regressor on prepared rows (``features``, ``label``, ``weight``).

    ``moments`` are those of the rows, if known: the least-squares families need nothing else.
    """
    if family == "gbt":
        return gbt_regressor(params).fit(prepared)
    if family == "linear_svr":
        return fit_linear_svr(prepared, [params], moments=moments)[0]
    total = LN.moments(prepared) if moments is None else moments
    coefficients, intercept = LN.solve(total, *LN.penalties(family, params, total[-2, -2]))
    return LinearSVRModel(coefficients=coefficients.tolist(), intercept=intercept)


def save_model(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)

