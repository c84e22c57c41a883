"""Hard negatives for training embeddings: near rows of another label, but not too near.

Rows are sorted by length across partitions, so each bucket of neighbouring rows
has vectors of like length. A bucket holds, per coordinate, the sorted values of its
unit vectors. A search for scores from some bound on skips buckets that are too short
for it. In the others, the angle that the bound allows gives the range in which a
row's value must lie for each focus coordinate, that is the largest ones of the
searched vector. Rows in all of these ranges are candidates, and their scores are
verified exactly. The bound rises with the best rows found so far.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchcast.llm import vectors as V
from matchcast.llm.spread import stored
from matchcast.session import work_dir

BUCKET_ROWS = 2048
FOCUS = 3
#: Where ranges leave more than this share of a bucket, its rows are verified all at once.
SPARSE = 1 / 16
#: Allowance for rounding in angles; it only lets more candidates through.
SLACK = 1e-9


class Bucket:
    """Rows of like length with a sorted list of unit values per coordinate."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray):
        self.ids, self.labels, self.rows = ids, labels, rows
        lengths = np.sqrt((rows ** 2).sum(1))
        self.longest = lengths.max()
        self.units = rows / np.maximum(lengths, 1)[:, None]
        self.order = np.argsort(self.units, 0)
        self.sorted = np.take_along_axis(self.units, self.order, 0)

    def reach(self, vectors: np.ndarray, lengths: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The least cosine of a row that may reach each bound; above 1 if none can, -1 if any may."""
        longest = lengths * self.longest
        return np.where(bounds <= 0, -1.0, np.where(longest > 0, bounds / np.maximum(longest, 1), 2.0))

    def ranges(self, vectors: np.ndarray, lengths: np.ndarray, cosines: np.ndarray) -> tuple[np.ndarray, ...]:
        """Focus coordinates with the least and greatest feasible unit value, and their places in the sorted lists."""
        units = vectors / np.maximum(lengths, 1)[:, None]
        focus = np.argsort(-np.abs(units), 1)[:, :FOCUS]
        angle = np.arccos(np.clip(np.take_along_axis(units, focus, 1), -1, 1))
        spread = np.arccos(np.clip(cosines, -1, 1))[:, None]
        least = np.cos(np.minimum(np.pi, angle + spread)) - SLACK
        most = np.cos(np.maximum(0, angle - spread)) + SLACK
        first, last = np.zeros(focus.shape, np.int64), np.zeros(focus.shape, np.int64)
        for f in np.unique(focus):
            at = focus == f
            first[at] = np.searchsorted(self.sorted[:, f], least[at])
            last[at] = np.searchsorted(self.sorted[:, f], most[at], "right")
        return focus, least, most, first, last

    def scores(self, vectors: np.ndarray, lengths: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(search, row, score) of all rows whose score reaches the search's bound."""
        cosines = self.reach(vectors, lengths, bounds)
        open_ = np.flatnonzero(cosines <= 1 + SLACK)
        focus, least, most, first, last = self.ranges(vectors[open_], lengths[open_], cosines[open_])
        sizes = last - first
        narrow = sizes.argmin(1) if sizes.size else np.zeros(len(open_), np.int64)
        size = np.take_along_axis(sizes, narrow[:, None], 1)[:, 0] if sizes.size else np.full(len(open_), len(self.ids))
        sparse = np.flatnonzero(size <= SPARSE * len(self.ids))
        count = size[sparse]
        owner = np.repeat(sparse, count)
        place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + first[owner, narrow[owner]]
        row = self.order[place, focus[owner, narrow[owner]]]
        for f in range(focus.shape[1]):
            value = self.units[row, focus[owner, f]]
            inside = (value >= least[owner, f]) & (value <= most[owner, f])
            owner, row = owner[inside], row[inside]
        near = open_[owner]
        score = np.einsum("ij,ij->i", vectors[near], self.rows[row])
        dense = open_[size > SPARSE * len(self.ids)]
        whole = vectors[dense] @ self.rows.T
        search, column = np.nonzero(whole >= bounds[dense, None])
        good = score >= bounds[near]
        return (np.concatenate([near[good], dense[search]]), np.concatenate([row[good], column]),
                np.concatenate([score[good], whole[search, column]]))


def _search(rows: DataFrame, searches: DataFrame, same_label: bool, k: int, name: str) -> DataFrame:
    """The ``k`` best rows of each search, of the same or of other labels.

    ``searches`` has row_id, label, vector and the inclusive limits ``low`` and
    ``high`` of a score, null for none, and any columns to carry along.
    """
    spark = rows.sparkSession
    path = work_dir(spark, name)
    carried = [c for c in searches.columns if c not in ("label", "vector", "low", "high")]
    schema = ", ".join([*(f"{c} long" for c in carried), "found_id long", "score long", "rank int"])
    empty = True
    for part in V.passes(searches):
        wide = part["vector"].combine_chunks()
        vectors = V.matrix(wide, max(wide.value_lengths().to_pylist()))
        limits = [part[c].cast(pa.float64()).fill_null(none).to_numpy() for c, none in (("low", -np.inf), ("high", np.inf))]
        shared = spark.sparkContext.broadcast(
            (part["row_id"].to_numpy(), part["label"].to_numpy(), vectors, *limits, part.select(carried).combine_chunks()))

        def find(batches, shared=shared):
            ids, labels, vectors, low, high, columns = shared.value
            lengths = np.sqrt((vectors ** 2).sum(1))
            kept = (np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64))
            bounds = low.copy()
            step = V.TILE_SCORES // BUCKET_ROWS
            for batch in (b.slice(at, BUCKET_ROWS) for b in batches for at in range(0, b.num_rows, BUCKET_ROWS)):
                bucket = Bucket(batch.column("row_id").to_numpy(), batch.column("label").to_numpy(),
                                V.matrix(batch.column("vector"), vectors.shape[1]))
                for lo in range(0, len(ids), step):
                    tile = slice(lo, lo + step)
                    search, row, score = bucket.scores(vectors[tile], lengths[tile], bounds[tile])
                    search += lo
                    fits = (score <= high[search]) & (bucket.ids[row] != ids[search]) \
                        & ((bucket.labels[row] == labels[search]) == same_label)
                    found = V.best(search[fits], score[fits], bucket.ids[row[fits]], k)
                    kept = tuple(np.concatenate(pair) for pair in zip(kept, found))
                kept = V.best(*kept, k)
                bounds = np.maximum(low, V.kth_scores(kept[0], kept[1], len(ids), k))
            search, score, found_id = kept
            taken = columns.take(pa.array(search))
            yield pa.RecordBatch.from_arrays(
                [pa.array(search), *(taken[c].combine_chunks() for c in carried), pa.array(found_id), pa.array(score.astype(np.int64))],
                ["search", *carried, "found_id", "score"])

        fields = ", ".join(["search long", *(f"{c} long" for c in carried), "found_id long", "score long"])
        order = Window.partitionBy("search").orderBy(F.desc("score"), "found_id")
        rows.mapInArrow(find, fields).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
            .drop("search").write.mode("append").parquet(path)
        empty = False
    return spark.createDataFrame([], schema) if empty else spark.read.schema(schema).parquet(path)


def mine_hard_negatives(rows: DataFrame, anchors: DataFrame, row_id: str, vector: str, label: str, positives: int = 5,
                        negatives: int = 10, low_percent: int = 30, high_percent: int = 90) -> DataFrame:
    """Rows of other labels that score between two shares of what an anchor's positive scores.

    An anchor's positives are the ``positives`` other rows of its label with the
    highest inner products. For each, the ``negatives`` best rows of other labels
    whose score lies from ``low_percent`` to ``high_percent`` of the positive's are
    returned: anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score. Ties go to the smaller id; where fewer rows fit, all do.

    Components are rounded down to 1/256, so scores are whole numbers, exact up to
    2^53. Rows without an id or label, and vectors that are null or hold a null or
    non-finite component, take no part. Rows that share an id count one by one, but never
    for an anchor of that id. Empty tables give no rows.
    """
    usable = V.usable(vector) & F.col(row_id).isNotNull() & F.col(label).isNotNull()
    columns = [F.col(row_id).cast("long").alias("row_id"), F.col(label).cast("long").alias("label"), F.col(vector).alias("vector")]
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    by_length = rows.where(usable).select(*columns).withColumn("length", length)
    # The id as second key splits rows of equal length between partitions.
    by_length = stored(by_length.repartitionByRange(F.desc("length"), "row_id").sortWithinPartitions(F.desc("length")).drop("length"),
                       "vectors-by-length")
    anchors = anchors.where(usable).select(*columns)
    none = F.lit(None).cast("long")
    numbered = stored(anchors.withColumn("anchor", F.monotonically_increasing_id()), "anchors")
    found = _search(by_length, numbered.withColumns({"low": none, "high": none}), True, positives, "positives") \
        .select("anchor", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score"))
    limits = {"low": F.ceil(F.col("positive_score") * low_percent / 100), "high": F.floor(F.col("positive_score") * high_percent / 100)}
    pairs = numbered.join(found, "anchor").withColumns(limits).where("low <= high").drop("anchor")
    return _search(by_length, pairs, False, negatives, "negatives").select(
        F.col("row_id").alias("anchor_id"), "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
