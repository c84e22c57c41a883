"""Exact top-k search by inner product, by a three-phase uniform threshold.

A score is the sum of local scores, one per group of coordinates. Each search
takes three phases over all vectors:

1. Every task gathers the rows that lead one of its local score lists, and sums up
   their whole scores. The k-th highest of all of these is a safe cutoff: k
   rows are known to reach it.
2. The cutoffs are broadcast. A row that reaches a cutoff must reach an equal share
   of it in at least one list, so only such entries are collected.
3. The collected entries' other local scores are looked up and summed, which
   settles the result exactly. A row's coordinates lie together, so this needs no shuffle.

Searches are served in bounded passes, whose size doesn't depend on the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchcast.llm import vectors as V
from matchcast.session import work_dir

#: Local score lists, each over an equal group of coordinates.
LISTS = 2


def _tiles(batch: pa.RecordBatch, ids: np.ndarray, vectors: np.ndarray) -> Iterator[tuple[int, np.ndarray, list[np.ndarray]]]:
    """For some searches at a time: the first one's number, the rows' ids and the local scores per list.

    A search's own row has minus infinity.
    """
    rows, row_ids = V.matrix(batch.column("vector"), vectors.shape[1]), batch.column("row_id").to_numpy()
    own = np.flatnonzero(np.isin(row_ids, ids))
    groups = np.array_split(np.arange(vectors.shape[1]), LISTS)
    step = max(1, V.TILE_SCORES // max(1, len(rows)))
    for lo in range(0, len(ids), step):
        local = [vectors[lo:lo + step, g] @ rows[:, g].T for g in groups]
        search, row = np.nonzero(ids[lo:lo + step, None] == row_ids[own])
        for scores in local:
            scores[search, own[row]] = -np.inf
        yield lo, row_ids, local


def _leading_scores(local: list[np.ndarray], k: int) -> np.ndarray:
    """Whole scores of the rows that lead a local list, the ``k`` highest of each search."""
    n = local[0].shape[1]
    k = min(k, n)
    leads = np.sort(np.concatenate([np.argpartition(scores, n - k, 1)[:, n - k:] for scores in local], 1), 1)
    whole = sum(np.take_along_axis(scores, leads, 1) for scores in local)
    whole[:, 1:][leads[:, 1:] == leads[:, :-1]] = -np.inf
    return -np.sort(-whole, 1)[:, :k]


def _cutoffs(rows: DataFrame, ids: np.ndarray, vectors: np.ndarray, k: int) -> np.ndarray:
    """A score per search that its k best rows reach; minus infinity if there are fewer."""
    shared = rows.sparkSession.sparkContext.broadcast((ids, vectors))

    def gather(batches):
        ids, vectors = shared.value
        top = np.full((len(ids), k), -np.inf)
        for batch in batches:
            if batch.num_rows:
                for lo, _, local in _tiles(batch, ids, vectors):
                    found = _leading_scores(local, k)
                    part = top[lo:lo + len(found)]
                    part[:] = -np.sort(-np.concatenate([part, found], 1), 1)[:, :k]
        search, place = np.nonzero(top > -np.inf)
        yield pa.RecordBatch.from_arrays([pa.array(search), pa.array(top[search, place])], ["search", "score"])

    ranked = rows.mapInArrow(gather, "search long, score double") \
        .withColumn("rank", F.row_number().over(Window.partitionBy("search").orderBy(F.desc("score")))).where(F.col("rank") == k)
    found = ranked.select("search", "score").toArrow()
    cutoffs = np.full(len(ids), -np.inf)
    cutoffs[found["search"].to_numpy()] = found["score"].to_numpy()
    return cutoffs


def _resolved(rows: DataFrame, ids: np.ndarray, vectors: np.ndarray, cutoffs: np.ndarray, k: int) -> DataFrame:
    """(search, query_id, row_id, score): each task's ``k`` best entries that reach the cutoff."""
    shared = rows.sparkSession.sparkContext.broadcast((ids, vectors, cutoffs))

    def collect(batches):
        ids, vectors, cutoffs = shared.value
        kept = (np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64))
        for batch in batches:
            if not batch.num_rows:
                continue
            for lo, row_ids, local in _tiles(batch, ids, vectors):
                cutoff = cutoffs[lo:lo + len(local[0])]
                search, row = np.nonzero(np.logical_or.reduce([scores >= (cutoff / LISTS)[:, None] for scores in local]))
                score = sum(scores[search, row] for scores in local)
                enough = (score >= cutoff[search]) & (score > -np.inf)
                found = V.best(search[enough] + lo, score[enough], row_ids[row[enough]], k)
                kept = tuple(np.concatenate(pair) for pair in zip(kept, found))
            kept = V.best(*kept, k)
        search, score, row_id = kept
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (search, ids[search], row_id, score.astype(np.int64))],
                                         ["search", "query_id", "row_id", "score"])

    return rows.mapInArrow(collect, "search long, query_id long, row_id long, score long")


def top_k(rows: DataFrame, searches: DataFrame, row_id: str, vector: str, k: int) -> DataFrame:
    """The ``k`` rows with the highest integer inner products with each searched vector, its own id excepted.

    Returns query_id, rank (from 1), the row's id and score; ties go to the smaller
    id, and all rows if there are fewer than ``k``. Components are rounded down to
    1/256. Scores are exact up to 2^53. Vectors that are null or hold a null or
    non-finite component take no part, nor do rows without an id. Vectors of
    different lengths are compared over the coordinates both have. Every row
    counts by itself, also if its id is repeated. Either table may be empty.
    """
    usable = V.usable(vector) & F.col(row_id).isNotNull()
    columns = [F.col(row_id).cast("long").alias("row_id"), F.col(vector).alias("vector")]
    rows = rows.where(usable).select(*columns)
    path = work_dir(rows.sparkSession, "nearest-vectors")
    by_score = Window.partitionBy("query_id", "search").orderBy(F.desc("score"), "row_id")
    found = None
    for part in V.passes(searches.where(usable).select(*columns)):
        ids, wide = part["row_id"].to_numpy(), part["vector"].combine_chunks()
        vectors = V.matrix(wide, max(wide.value_lengths().to_pylist()))
        entries = _resolved(rows, ids, vectors, _cutoffs(rows, ids, vectors, k), k)
        found = entries.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k) \
            .select("query_id", "rank", F.col("row_id").alias(row_id), "score")
        found.write.mode("append").parquet(path)
    schema = f"query_id long, rank int, `{row_id}` long, score long"
    if found is None:
        return rows.sparkSession.createDataFrame([], schema)
    return rows.sparkSession.read.schema(schema).parquet(path)
