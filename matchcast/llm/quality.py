"""Quality scores from document statistics with an approximate Gaussian kernel.

Random Fourier features turn the statistics of a document into cosines whose
inner products approximate a Gaussian kernel. Ridge regression on them needs
only sums over the labelled rows (the normal equations), which Spark adds up
across partitions. Isotonic regression then turns raw scores into
probabilities, from rows that the ridge fit did not see.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from matchcast.llm.arrow_text import add_text_results, free_name
from matchcast.llm.text_stats import COUNTS, RATIOS, count_texts, ratios

FEATURES = 96
WIDTH = 2.0
RIDGE = 1e-3
BINS = 1000


@dataclass
class QualityModel:
    """Everything a worker needs to score statistics; a few tens of kilobytes."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    edges: np.ndarray | None = None
    levels: np.ndarray | None = None

    def cosines(self, counts: np.ndarray) -> np.ndarray:
        x = np.clip((ratios(counts) - self.mean) / self.scale, -5, 5)
        z = np.cos(x @ self.directions + self.phases) * np.sqrt(2 / self.directions.shape[1])
        return np.concatenate([z, np.ones((len(z), 1))], 1)

    def raw(self, counts: np.ndarray) -> np.ndarray:
        return np.clip(self.cosines(counts) @ self.weights, 0, 1)

    def score(self, counts: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(counts), self.edges, self.levels)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence nearest to ``values`` in weighted squares (pool adjacent violators)."""
    blocks: list[list[float]] = []
    for v, w in zip(values, weights):
        blocks.append([v, w, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            v2, w2, n2 = blocks.pop()
            v1, w1, n1 = blocks.pop()
            blocks.append([(v1 * w1 + v2 * w2) / (w1 + w2), w1 + w2, n1 + n2])
    return np.concatenate([np.full(n, v) for v, _, n in blocks]) if blocks else np.zeros(0)


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return np.stack([batch.column(c).to_numpy(zero_copy_only=False) for c in COUNTS], 1)


def fit_quality(labelled: DataFrame, label: str = "label", fold: Column | None = None,
                seed: int = 7) -> QualityModel:
    """Fits ridge weights and calibration on labelled rows of COUNTS.

    ``labelled`` has the COUNTS columns and a 0/1 label; rows with a null label
    are left out. ``fold`` is true for rows that calibrate (a fifth of the rows
    by a hash of their counts, if not given). Without labelled rows every score
    is 0.5.
    """
    rows = labelled.where(F.col(label).isNotNull()).select(*COUNTS, F.col(label).cast("double").alias("label"))
    held = fold if fold is not None else F.pmod(F.xxhash64(*COUNTS), F.lit(5)) == 0
    rows = rows.withColumn("calibrates", held)

    def moments(batches):
        for batch in batches:
            r = ratios(_matrix(batch))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(RATIOS))), pa.array(np.full(len(RATIOS), float(len(r)))),
                 pa.array(r.sum(0)), pa.array((r * r).sum(0))], ["i", "n", "total", "squares"])

    sums = rows.mapInArrow(moments, "i long, n double, total double, squares double") \
        .groupBy("i").agg(F.sum("n"), F.sum("total"), F.sum("squares")).orderBy("i").collect()
    n, total, squares = np.array([r[1:] for r in sums]).T if sums else np.zeros((3, len(RATIOS)))
    random = np.random.default_rng(seed)
    mean = total / np.maximum(n, 1)
    scale = np.sqrt(np.maximum(squares / np.maximum(n, 1) - mean**2, 1e-6))
    model = QualityModel(mean, scale, random.normal(size=(len(RATIOS), FEATURES)) / WIDTH,
                         random.uniform(0, 2 * np.pi, FEATURES), np.zeros(FEATURES + 1),
                         np.array([0.0, 1.0]), np.array([0.5, 0.5]))
    if not n[0]:
        return model

    size = FEATURES + 2

    def equations(batches):
        total = np.zeros((size, size))
        for batch in batches:
            z = np.column_stack([model.cosines(_matrix(batch)), batch.column("label").to_numpy()])
            total += z.T @ z
        i, j = np.triu_indices(size)
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j])], ["i", "j", "v"])

    entries = rows.where("not calibrates").mapInArrow(equations, "i long, j long, v double") \
        .groupBy("i", "j").agg(F.sum("v").alias("v")).collect()
    system = np.zeros((size, size))
    for i, j, v in entries:
        system[i, j] = system[j, i] = v
    gram = system[:-1, :-1] + RIDGE * max(1.0, system[-2, -2]) * np.eye(size - 1)
    model.weights = np.linalg.solve(gram, system[:-1, -1])

    def binned(batches):
        for batch in batches:
            at = np.minimum((model.raw(_matrix(batch)) * BINS).astype(np.int64), BINS - 1)
            yield pa.RecordBatch.from_arrays([pa.array(at), batch.column("label")], ["bin", "label"])

    bins = rows.where("calibrates").mapInArrow(binned, "bin long, label double") \
        .groupBy("bin").agg(F.count("*").alias("n"), F.sum("label").alias("ones")).orderBy("bin").collect()
    if bins:
        count = np.array([b["n"] for b in bins], float)
        ones = np.array([b["ones"] for b in bins], float)
        model.edges = (np.array([b["bin"] for b in bins]) + 0.5) / BINS
        model.levels = isotonic((ones + 0.5) / (count + 1), count)
    return model


def add_scores(counted: DataFrame, model: QualityModel) -> DataFrame:
    """Adds ``score`` to rows that hold COUNTS."""
    others = [c for c in counted.columns if c not in COUNTS and c.lower() != "score"]
    schema = StructType([counted.schema[c] for c in others] + [StructField("score", DoubleType())])

    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in others] + [pa.array(model.score(_matrix(batch)))], [*others, "score"])

    return counted.mapInArrow(run, schema)


def add_quality(docs: DataFrame, model: QualityModel, keep: list[str] | None = None,
                text: str = "text") -> tuple[DataFrame, str]:
    """Adds each text's quality score from 0 to 1; returns the frame and the new column's name.

    Null and empty texts are scored by their statistics, which are all zero.
    """
    name = free_name(docs, "quality_score")

    def compute(texts):
        return [model.score(count_texts(texts))]

    return add_text_results(docs, compute, StructType([StructField(name, DoubleType())]), keep, text), name
