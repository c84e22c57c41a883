"""Shared steps of searches over embedding vectors by integer inner product."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Steps per unit that components are rounded down to; scores are whole numbers, so ties are exact.
SCALE = 256
#: Searches that one pass over the vectors serves.
PASS_SEARCHES = 8192
#: Scores that are held at once.
TILE_SCORES = 1 << 21


def usable(vector: str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Rounded components as rows of ``width`` numbers; shorter vectors end in zeros, longer ones are cut.

    A component beyond the width of the searched vector adds nothing to its score.
    """
    values = np.floor(SCALE * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    if (sizes == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(vectors), width))
    row = np.repeat(np.arange(len(vectors)), sizes)
    column = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    inside = column < width
    out[row[inside], column[inside]] = values[inside]
    return out


def passes(searches: DataFrame, size: int | None = None) -> Iterator[pa.Table]:
    """The rows of ``searches``, a bounded number at a time; only one partition is fetched at once."""
    rows = searches.toLocalIterator()
    schema = searches.limit(0).toArrow().schema
    while part := list(islice(rows, size or PASS_SEARCHES)):
        yield pa.Table.from_pylist([r.asDict() for r in part], schema)


def best(search: np.ndarray, score: np.ndarray, row_id: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each search's ``k`` highest scores, ties by smaller id, in the order of the searches."""
    order = np.lexsort((row_id, -score, search))
    search = search[order]
    first = np.searchsorted(search, search)
    top = np.arange(len(search)) - first < k
    order = order[top]
    return search[top], score[order], row_id[order]


def kth_scores(search: np.ndarray, score: np.ndarray, searches: int, k: int) -> np.ndarray:
    """The ``k``-th score of each search in a result of ``best``, minus infinity where it has fewer."""
    cutoff = np.full(searches, -np.inf)
    last = np.arange(len(search)) - np.searchsorted(search, search) == k - 1
    cutoff[search[last]] = score[last]
    return cutoff
