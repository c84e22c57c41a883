"""Preprocessing and least squares on expanding training sets, in passes that all of them share.

Backtests and tuning train on the seasons before one cutoff after another, so the
sets are nested. Medians of all sets are searched together. One more pass sums up the
products of all features, per span of seasons between two cutoffs, with a mark for each
missing value. As the marks tell where a set's median goes, these sums give every set's
means, deviations and moments without reading a row again.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.operators import linear as LN
from matchcast.operators import models as MD


class ExpandingSets:
    """The rows of ``frame`` before each of the ``cutoffs`` as training sets of the features ``cols``."""

    def __init__(self, frame: DataFrame, cols: list[str], cutoffs: list[int]):
        self.cols, self.cutoffs = cols, sorted(set(cutoffs))
        self.rows = frame.filter(F.col("season") < self.cutoffs[-1])
        #: The span of a row: 0 before the first cutoff, 1 from there to the second, and so on.
        self.span = sum(((F.col("season") >= c).cast("int") for c in self.cutoffs), F.lit(0))

    @cached_property
    def _medians(self) -> list[dict[str, float]]:
        found = MD.middle_values_up_to(self.rows, self.cols, self.span, len(self.cutoffs))
        return [{c: low if low == high else (low + high) / 2.0 for c, (low, high, _) in one.items()} for one in found]

    @cached_property
    def _sums(self) -> tuple[np.ndarray, np.ndarray]:
        """Products of (values, marks of missing ones, 1, label) by span, with weights and without."""
        centre = np.array([self._medians[-1].get(c, 0.0) for c in self.cols])
        return span_products(self.rows, self.cols, self.span, len(self.cutoffs), centre)

    def imputer(self, cutoff: int) -> MD.MedianImputerModel:
        """Fills missing values with the medians of the rows before the cutoff."""
        medians = self._medians[self.cutoffs.index(cutoff)]
        return MD.MedianImputerModel(inputCols=list(medians), values=list(medians.values()))

    def _scaling(self, cutoff: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Means and deviations of the filled features before the cutoff, and the step from summed to scaled rows."""
        at = self.cutoffs.index(cutoff)
        medians, size = self._medians[at], len(self.cols)
        kept = [self.cols.index(c) for c in medians]
        centre = np.array([self._medians[-1][c] for c in medians])
        fill = np.array(list(medians.values())) - centre
        plain = self._sums[1][:at + 1].sum(axis=0)
        missing = [size + k for k in kept]
        count = max(plain[-2, -2], 1.0)
        means = (plain[kept, -2] + fill * plain[missing, -2]) / count
        squares = (plain[kept, kept] + fill**2 * plain[missing, missing]) / count
        variance = squares - means**2
        # Below this share, what is left of a constant feature's squares is rounding.
        scales = np.where(variance > 1e-13 * squares, np.sqrt(np.maximum(variance, 0)), 1.0)
        scales[scales == 0] = 1.0
        step = np.zeros((len(kept) + 2, len(plain)))
        row = np.arange(len(kept))
        step[row, kept], step[row, missing], step[row, -2] = 1 / scales, fill / scales, -means / scales
        step[-2, -2] = step[-1, -1] = 1.0
        return means + centre, scales, step

    def preprocessing(self, cutoff: int) -> PipelineModel:
        """Imputer, scaler and assembler fitted on the rows before the cutoff."""
        imputer, (means, scales, _) = self.imputer(cutoff), self._scaling(cutoff)
        kept = imputer.getInputCols()
        return PipelineModel(stages=[imputer, MD.ZScalerModel(inputCols=kept, means=means.tolist(), scales=scales.tolist()),
                                     VectorAssembler(inputCols=kept, outputCol="features")])

    def moments(self, cutoff: int) -> np.ndarray:
        """Weighted moments (``linear.moments``) of the scaled rows before the cutoff."""
        step = self._scaling(cutoff)[2]
        return step @ self._sums[0][:self.cutoffs.index(cutoff) + 1].sum(axis=0) @ step.T

    def check_moments(self, cutoff: int) -> np.ndarray:
        """Moments of the rows from the cutoff to the next one, scaled as those before it, with equal weights."""
        step = self._scaling(cutoff)[2]
        return step @ self._sums[1][self.cutoffs.index(cutoff) + 1] @ step.T


def span_products(rows: DataFrame, cols: list[str], span: F.Column, spans: int, centre: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per span, the sums of products of (feature - centre or 0, 1 if missing else 0, 1, label), with weights and without."""
    size = 2 * len(cols) + 2
    i, j = np.triu_indices(size)

    def products(batches):
        sums = np.zeros((2, spans, size, size))
        for batch in filter(len, batches):
            x, at = LN.unpacked(batch), batch.column("span").to_numpy()
            missing = np.isnan(x)
            v = np.column_stack([np.where(missing, 0.0, x - centre), missing, np.ones(len(x)), batch.column("label").to_numpy()])
            w = batch.column("weight").to_numpy()[:, None]
            for s in np.unique(at):
                part = v[at == s]
                sums[0, s] += (part * w[at == s]).T @ part
                sums[1, s] += part.T @ part
        for s in np.flatnonzero(sums[1, :, -2, -2]):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(i), s)), pa.array(np.arange(len(i))), *map(pa.array, sums[:, s, i, j])],
                                             ["s", "k", "w", "u"])

    source = rows.select(span.alias("span"), F.col("label").cast("double").alias("label"), F.col("weight").cast("double").alias("weight"),
                         LN.packed(cols))
    found = source.mapInArrow(products, "s long, k long, w double, u double").groupBy("s", "k") \
        .agg(F.sum("w").alias("w"), F.sum("u").alias("u")).toArrow()
    s, k = found["s"].to_numpy(), found["k"].to_numpy()
    out = np.zeros((2, spans, size, size))
    for total, name in zip(out, ("w", "u")):
        total[s, i[k], j[k]] = total[s, j[k], i[k]] = found[name].to_numpy()
    return out[0], out[1]


def margins(rows: DataFrame, fitted: dict[int, dict[str, PipelineModel]]) -> DataFrame:
    """Actual and predicted margins of each cutoff season's games under that cutoff's linear models, in one scan.

    ``fitted`` holds the models by cutoff and name.
    """
    cols = sorted({c for found in fitted.values() for model in found.values() for c in MD.feature_names(model)})
    tables = {cutoff: {name: _raw_terms(model, cols) for name, model in found.items()} for cutoff, found in fitted.items()}

    def score(batches):
        for batch in filter(len, batches):
            x, season = LN.unpacked(batch), batch.column("season").to_numpy()
            actual = batch.column("label").to_numpy()
            for cutoff in np.unique(season).tolist():
                here = season == cutoff
                for name, (fill, slope, start) in tables[cutoff].items():
                    part = x[here]
                    found = np.where(np.isnan(part), fill, part) @ slope + start
                    yield pa.RecordBatch.from_arrays([pa.array([name] * len(found)), pa.array(season[here]), pa.array(actual[here]), pa.array(found)],
                                                     ["model", "cutoff_season", "actual", "predicted"])

    source = rows.filter(F.col("season").isin(list(fitted))).select(
        F.col("season").cast("int").alias("season"), F.col("label").cast("double").alias("label"), LN.packed(cols))
    return source.mapInArrow(score, "model string, cutoff_season int, actual double, predicted double")


def _raw_terms(model: PipelineModel, cols: list[str]) -> tuple[np.ndarray, np.ndarray, float]:
    """A linear model's fill values, slopes and intercept on unscaled features in the order of ``cols``."""
    imputer, scaler, _, regressor = model.stages
    fill, slope = np.zeros(len(cols)), np.zeros(len(cols))
    at = [cols.index(c) for c in imputer.getInputCols()]
    scaled = np.array(list(MD.coefficients(model).values())) / np.array(scaler.getOrDefault(scaler.scales))
    fill[at], slope[at] = imputer.getOrDefault(imputer.values), scaled
    return fill, slope, regressor.getOrDefault(regressor.intercept) - float(scaled @ np.array(scaler.getOrDefault(scaler.means)))
