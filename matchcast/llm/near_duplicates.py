"""Groups of near-duplicate documents by weighted similarity of their word runs.

A document is a bag of five-word runs; two documents are linked if their
weighted Jaccard similarity is 0.8 or more, and a class is everything that
links connect. BagMinHash gives each bag a short signature whose registers
agree with that probability. Documents that agree in a whole band of registers
become candidates, and their texts decide.

Buckets with the same members are compared once. A bucket's texts are dealt by
hash into parts of bounded size, and each part is compared within itself. What
that connects counts as one class. Texts of the largest class are then compared
only with the bucket's other texts, and those with each other, part by part. So
no pair of texts becomes a row, and a large group of close copies costs little.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from matchcast.llm.arrow_text import Fingerprints, add_text_results, folded_words, free_name, mix, text_slices
from matchcast.llm.spread import components, small_side, stored
from matchcast.session import cut_lineage

RUN_WORDS = 5
THRESHOLD = 0.8
BANDS = 25
BAND_ROWS = 5
#: Texts in one part of a bucket. A task holds two parts, or more if single texts are longer.
BLOCK_BYTES = 1 << 20
#: Runs that are compared at a time.
STRIP = 4096
_STEP = np.uint64(0x9E3779B97F4A7C15)


def bags(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct word runs of each text with their counts, and a fingerprint of all its words.

    A text of fewer than five words has one run, all of them; a text without
    words has none. Returns the runs, their texts, their counts and the texts'
    fingerprints.
    """
    n = len(starts) - 1
    words, owner, _, _ = folded_words(data, starts)
    bounds = np.searchsorted(owner, np.arange(n + 1))
    prints = Fingerprints(words)
    whole = prints.spans(bounds[:-1], bounds[1:]) if n else np.zeros(0, np.uint64)
    runs = np.maximum(np.diff(bounds) - RUN_WORDS + 1, np.minimum(np.diff(bounds), 1))
    of = np.repeat(np.arange(n), runs)
    first = bounds[of] + np.arange(len(of)) - np.repeat(np.cumsum(runs) - runs, runs)
    found = prints.spans(first, np.minimum(first + RUN_WORDS, bounds[of + 1]))
    keyed = found ^ mix(of.astype(np.uint64) + np.uint64(1))
    _, at, counts = np.unique(keyed, return_index=True, return_counts=True)
    return found[at], of[at], counts, whole


def bag_signatures(runs: np.ndarray, of: np.ndarray, counts: np.ndarray, n: int, size: int) -> np.ndarray:
    """BagMinHash registers: two bags agree in each with their weighted Jaccard similarity.

    Every run has a fixed Poisson process over (time, weight). Weights are cut
    into the levels 1, 2, 3-4, 5-8 and so on, each with a process of its own, so
    a count of w takes log2(w) processes. A register keeps the earliest point
    that falls on it below the run's count. A process stops once it is later
    than every register of its document.
    """
    levels = [(np.arange(len(runs)), 0, 1)]
    low = 1
    while len(counts) and low < counts.max():
        levels.append((np.flatnonzero(counts > low), low, low))
        low *= 2
    at = np.concatenate([rows for rows, _, _ in levels])
    base = np.concatenate([np.full(len(rows), b) for rows, b, _ in levels]).astype(np.uint64)
    width = np.concatenate([np.full(len(rows), w) for rows, _, w in levels]).astype(np.uint64)
    seed, own, weight = mix(runs[at] + base * np.uint64(0xD6E8FEB86659FD93)), of[at], counts[at].astype(np.uint64)
    time = np.zeros(len(at))
    registers = np.full(n * size, np.inf)
    while len(own):
        seed = seed + _STEP
        draw = mix(seed)
        time = time - np.log(((draw >> np.uint64(11)).astype(float) + 1) * 2.0**-53) / width
        other = mix(draw)
        level = base + (other >> np.uint64(32)) % width + np.uint64(1)
        counted = level <= weight
        slot = own * size + ((other & np.uint64(0xFFFFFFFF)) % np.uint64(size)).astype(np.int64)
        np.minimum.at(registers, slot[counted], time[counted])
        live = time < registers.reshape(n, size).max(1)[own]
        seed, own, weight, base, width, time = (x[live] for x in (seed, own, weight, base, width, time))
    return registers.reshape(n, size)


def _sign(texts: pa.Array) -> list[pa.Array]:
    keys, sizes, bands = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64), [[]] * len(texts)
    for lo, hi, data, starts in text_slices(texts):
        runs, of, counts, whole = bags(data, starts)
        keys[lo:hi], sizes[lo:hi] = whole.view(np.int64), np.diff(starts)
        registers = bag_signatures(runs, of, counts, hi - lo, BANDS * BAND_ROWS)
        bits = mix(registers.view(np.uint64)).reshape(hi - lo, BANDS, BAND_ROWS)
        salt = np.arange(1, BANDS * BAND_ROWS + 1, dtype=np.uint64).reshape(BANDS, BAND_ROWS) * _STEP
        hashed = mix((bits * (salt | np.uint64(1))).sum(2, dtype=np.uint64)).view(np.int64)
        filled = np.isin(np.arange(hi - lo), of)
        for i in np.flatnonzero(filled):
            bands[lo + i] = hashed[i]
    return [pa.array(keys), pa.array(sizes), pa.array(bands, pa.list_(pa.int64()))]


def _marks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each text's runs, the second and later copies of a run told apart, and the texts they are of."""
    marks, owners = [], []
    for lo, _, data, starts in text_slices(texts):
        runs, of, counts, _ = bags(data, starts)
        copy = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        marks.append(mix(np.repeat(runs, counts) + copy.astype(np.uint64) * _STEP))
        owners.append(np.repeat(of + lo, counts))
    return np.concatenate(marks), np.concatenate(owners)


def similarities(texts: pa.Array, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Weighted Jaccard similarity of each left text with each right one, both given by their positions."""
    marks, of = _marks(texts)
    sizes = np.bincount(of, minlength=len(texts))
    _, column, texts_with = np.unique(marks, return_inverse=True, return_counts=True)
    common = texts_with[column] > 1
    _, column = np.unique(column[common], return_inverse=True)
    order = np.argsort(column, kind="stable")
    column, of = column[order], of[common][order]
    shared = np.zeros((len(left), len(right)))
    for first in range(0, column[-1] + 1 if len(column) else 0, STRIP):
        lo, hi = np.searchsorted(column, (first, first + STRIP))
        has = np.zeros((len(texts), column[hi - 1] - first + 1), np.float32)
        has[of[lo:hi], column[lo:hi] - first] = 1
        shared += has[left] @ has[right].T
    return shared / np.maximum(sizes[left][:, None] + sizes[right] - shared, 1)


def _joined(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest node that each of n nodes is connected to by the edges (a, b)."""
    label = np.arange(n)
    while True:
        low, new = np.minimum(label[a], label[b]), label.copy()
        for end in (a, b, label[a], label[b]):
            np.minimum.at(new, end, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _compare(block: pa.Table) -> pa.Table:
    """Links between classes that have similar texts in the two parts of a block, as a forest."""
    part, other = block["part"].to_numpy(), block["other"].to_numpy()
    names, of = np.unique(block["class_id"].to_numpy(), return_inverse=True)
    left, right = np.flatnonzero(part <= other), np.flatnonzero(part >= other)
    a, b = np.nonzero(similarities(block["text"].combine_chunks(), left, right) >= THRESHOLD)
    label = _joined(len(names), of[left[a]], of[right[b]])
    moved = label != np.arange(len(names))
    return pa.table({"a": names[moved], "b": names[label[moved]]})


def _merge(classes: DataFrame, members: DataFrame, texts: DataFrame) -> DataFrame:
    """Compares the texts of each block and joins the classes (doc_id, class_id) that they link.

    ``members`` has (band, part, other, doc_id, class_id): a block is a bucket's
    two parts, or one part with itself.
    """
    links = members.join(texts, "doc_id") \
        .groupBy("band", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")) \
        .applyInArrow(_compare, "a long, b long")
    return cut_lineage(classes.join(components(links), F.col("class_id") == F.col("node"), "left")
                       .select("doc_id", F.coalesce("component", "class_id").alias("class_id")))


def _parts(size: Column) -> Column:
    return F.ceil(size / BLOCK_BYTES).cast("int")


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """(doc_id, class_id) for every document; the class is named by its smallest doc_id.

    Texts with the same words in the same order are one class, whatever their
    case and punctuation; so are all texts without words, null ones included.
    Rows with a null doc_id are left out.
    """
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    fields = StructType([StructField("words_key", LongType()), StructField("size", LongType()),
                         StructField("bands", ArrayType(LongType()))])
    signed = cut_lineage(add_text_results(docs, _sign, fields, ["doc_id"]), "signatures")
    copies = signed.groupBy("words_key").agg(F.min(F.struct("doc_id", "size", "bands")).alias("first")) \
        .select("words_key", "first.*")
    spread = copies.select("doc_id", "size", F.explode("bands").alias("band"))
    buckets = spread.groupBy("band").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("doc_id")).alias("who"),
                                         F.sum("size").alias("total")).where("n > 1")
    buckets = buckets.groupBy("n", "who").agg(F.min(F.struct("band", "total")).alias("one")).select("one.*")
    members = cut_lineage(spread.join(buckets, "band"), "buckets")
    classes = cut_lineage(members.select("doc_id", F.col("doc_id").alias("class_id")).distinct(), "members")
    texts = stored(docs.join(small_side(classes.select("doc_id")), "doc_id"), "candidate-texts")

    part = F.pmod(F.xxhash64("doc_id", "band"), _parts(F.col("total"))).cast("int")
    classes = _merge(classes, members.select("band", part.alias("part"), part.alias("other"), "doc_id",
                                             F.col("doc_id").alias("class_id")), texts)

    placed = members.where(_parts(F.col("total")) > 1).join(classes, "doc_id")
    mains = placed.groupBy("band", "class_id").agg(F.sum("size").alias("size"), F.first("total").alias("total")) \
        .groupBy("band").agg(F.max(F.struct("size", "class_id")).alias("main"), F.first("total").alias("total")) \
        .where("main.size < total") \
        .select("band", F.col("main.class_id").alias("main"), _parts(F.col("main.size")).alias("main_parts"),
                _parts(F.col("total") - F.col("main.size")).alias("parts"))
    in_main = F.col("class_id") == F.col("main")
    draw = F.xxhash64("doc_id", "band")
    apart = placed.drop("total").join(mains, "band").select(
        "band", "doc_id", "class_id",
        F.when(in_main, F.pmod(draw, "main_parts")).otherwise(F.col("main_parts") + F.pmod(draw, "parts")).cast("int").alias("part"),
        F.explode(F.sequence(F.when(in_main, F.col("main_parts")).otherwise(F.lit(0)),
                             F.col("main_parts") + F.col("parts") - 1)).alias("other"))
    classes = _merge(classes, apart, texts)

    firsts = copies.select("words_key", "doc_id").join(classes, "doc_id", "left") \
        .select("words_key", F.coalesce("class_id", "doc_id").alias("class_id"))
    return signed.select("doc_id", "words_key").join(firsts, "words_key").select("doc_id", "class_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keeps one row of each class: the one with the smallest doc_id, or any if none has an id.

    Rows are told apart by a number of their own, so ids may be null or repeated.
    """
    row = free_name(docs, "row")
    numbered = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    classes = near_duplicate_classes(numbered.select(F.col(row).alias("doc_id"), "text")) \
        .select(F.col("doc_id").alias(row), "class_id")
    ranked = cut_lineage(numbered.select(row, F.struct(F.col("doc_id").isNull().alias("without"), "doc_id", row).alias("rank"))
                         .join(classes, row).select("class_id", "rank"), "ranked")
    firsts = ranked.groupBy("class_id").agg(F.min("rank").alias("first"), F.count("*").alias("n")).where("n > 1")
    extra = cut_lineage(ranked.join(small_side(cut_lineage(firsts, "firsts")), "class_id")
                        .where(F.col(f"rank.{row}") != F.col(f"first.{row}")).select(f"rank.{row}"), "extra")
    return numbered.join(small_side(extra), row, "left_anti").select(*docs.columns)
