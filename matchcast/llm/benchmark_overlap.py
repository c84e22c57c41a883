"""Finds passages of benchmark items inside documents (Wu-Manber search).

Texts are reduced to lower-case words with single spaces between them. Every
run of ten item words is a pattern. The search looks at one block of bytes at a
time: a shift table tells how far it can move without missing a pattern, blocks
that may end a pattern's head select the patterns to test, and a direct
comparison confirms each occurrence. Many stretches of text advance together,
so each step is a few NumPy operations.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from matchcast.llm.arrow_text import WORD_BYTES, add_text_results, free_name
from matchcast.llm.spread import stored

WINDOW_WORDS = 10
#: Benchmark text that one pass over the documents searches for; more text takes more passes.
PASS_BYTES = 16 << 20
HASH_BITS = 20
STRETCH = 2048
BATCH_BYTES = 4 << 20

_FOLD = bytes(ord(chr(b).lower()) if b < 128 and WORD_BYTES[b] else b if WORD_BYTES[b] else 32 for b in range(256))


def plain_words(text: str) -> list[bytes]:
    """Words of letters and digits with A-Z in lower case, as UTF-8."""
    return text.encode().translate(_FOLD).split()


class _Table:
    """Shift table and buckets for patterns whose shortest has ``head`` bytes."""

    def __init__(self, patterns: list[int], texts: list[bytes], head: int):
        self.head, self.block = head, min(8, head)
        keep = 64 - 8 * self.block
        self.mask = np.uint64((1 << 64) - 1 >> keep)
        self.shifts = np.full(1 << HASH_BITS, head - self.block + 1, np.int64)
        heads = np.frombuffer(b"".join(texts[p][:head] for p in patterns), np.uint8).reshape(-1, head)
        padded = np.concatenate([heads, np.zeros((len(heads), 8), np.uint8)], 1)
        for at in range(head - self.block + 1):
            blocks = np.ascontiguousarray(padded[:, at:at + 8]).view("<u8")[:, 0] & self.mask
            np.minimum.at(self.shifts, self.slot(blocks), head - self.block - at)
        order = np.argsort(blocks, kind="stable")
        self.blocks, self.patterns = blocks[order], np.array(patterns)[order]

    @staticmethod
    def slot(blocks: np.ndarray) -> np.ndarray:
        return (blocks * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - HASH_BITS)

    def candidates(self, data: np.ndarray, length: int):
        """Pairs of (start, pattern) whose heads end in the same block; ``data`` has 8 spare bytes."""
        view = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
        lag = self.head - self.block
        at = np.arange(lag, length - self.block + 1, STRETCH)
        stop = np.minimum(at + STRETCH, length - self.block + 1)
        while len(at):
            blocks = view[at] & self.mask
            shift = self.shifts[self.slot(blocks)]
            found = np.flatnonzero(shift == 0)
            if len(found):
                lo = np.searchsorted(self.blocks, blocks[found])
                hi = np.searchsorted(self.blocks, blocks[found], "right")
                for k, i, j in zip(found[hi > lo], lo[hi > lo], hi[hi > lo]):
                    for p in self.patterns[i:j]:
                        yield int(at[k]) - lag, int(p)
            at = at + np.maximum(shift, 1)
            left = at < stop
            at, stop = at[left], stop[left]


class WindowSearch:
    """Searches batches of texts for every window of a set of items."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int = WINDOW_WORDS):
        owners: dict[bytes, set[str | None]] = {}
        for item, text in items:
            words = plain_words(text or "")
            for i in range(max(1, len(words) - window + 1) if words else 0):
                owners.setdefault(b" " + b" ".join(words[i:i + window]) + b" ", set()).add(item)
        self.texts = list(owners)
        self.items = [sorted(x for x in owned if x is not None) for owned in owners.values()]
        self.tables = None

    def _tables(self) -> list[_Table]:
        if self.tables is None:
            groups: dict[int, list[int]] = {}
            for p, text in enumerate(self.texts):
                groups.setdefault(sum(len(text) >= least for least in (8, 16, 32)), []).append(p)
            self.tables = [_Table(ps, self.texts, min(len(self.texts[p]) for p in ps)) for ps in groups.values()]
        return self.tables

    def search(self, texts: list[str]) -> list[tuple[int, list[int], list[str]]]:
        """For each text its number of words, the hit words' positions and the items found."""
        out = []
        lo = 0
        while lo < len(texts):
            parts, size = [], 0
            while lo < len(texts) and (not parts or size + len(texts[lo]) < BATCH_BYTES):
                parts.append(b" " + b" ".join(plain_words(texts[lo])) + b" ")
                size += len(parts[-1])
                lo += 1
            out += self._search_joined(parts)
        return out

    def _search_joined(self, parts: list[bytes]) -> list[tuple[int, list[int], list[str]]]:
        joined = b"".join(parts)
        data = np.frombuffer(joined + bytes(8), np.uint8)
        starts = np.cumsum([0] + [len(p) for p in parts])
        hits: dict[int, tuple[set[int], set[str]]] = {}
        spaces = None
        for table in self._tables():
            for start, p in table.candidates(data, len(joined)):
                pattern = self.texts[p]
                if joined.startswith(pattern, start):
                    if spaces is None:
                        spaces = np.flatnonzero(data[:len(joined)] == 32)
                    text = int(np.searchsorted(starts, start, "right")) - 1
                    first = int(np.searchsorted(spaces, start) - np.searchsorted(spaces, starts[text]))
                    words, items = hits.setdefault(text, (set(), set()))
                    words.update(range(first, first + pattern.count(b" ") - 1))
                    items.update(self.items[p])
        return [(p.count(b" ") - 1 if len(p) > 2 else 0, *(sorted(x) for x in hits.get(i, ((), ()))))
                for i, p in enumerate(parts)]


def item_passes(benchmark: DataFrame, pass_bytes: int = PASS_BYTES):
    """The benchmark's items, a bounded part of them at a time."""
    total = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-total // pass_bytes) or 1
    items = benchmark.select(F.col("item_id").cast("string"), "text")
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k) if passes > 1 else items
        yield [tuple(r) for r in part.collect()]


def add_overlap(docs: DataFrame, items: list[tuple[str | None, str | None]], keep: list[str] | None = None,
                window: int = WINDOW_WORDS) -> tuple[DataFrame, str]:
    """Adds a struct of n_words, hit_words (positions) and items (ids) for one part of the benchmark.

    Returns the frame and the new column's name. Null texts have no words;
    items without words match nothing; an item without an id marks words only.
    """
    name = free_name(docs, "overlap")
    shared = docs.sparkSession.sparkContext.broadcast(WindowSearch(items, window))
    struct = StructType([StructField("n_words", LongType()), StructField("hit_words", ArrayType(IntegerType())),
                         StructField("items", ArrayType(StringType()))])

    def compute(texts):
        found = shared.value.search(texts.to_pylist())
        n, hit, items = zip(*found) if found else ((), (), ())
        return [pa.StructArray.from_arrays(
            [pa.array(n, pa.int64()), pa.array(hit, pa.list_(pa.int32())), pa.array(items, pa.list_(pa.string()))],
            names=["n_words", "hit_words", "items"])]

    return add_text_results(docs, compute, StructType([StructField(name, struct)]), keep), name


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """doc_id, n_words, hit_words and items of every document against the whole benchmark.

    Each row of ``docs`` gives one row, also if its doc_id is null or repeated.
    """
    docs, passes = docs.select("doc_id", "text"), item_passes(benchmark)
    items, more = next(passes), next(passes, None)
    if more is None:
        found, name = add_overlap(docs, items, ["doc_id"], window)
        return found.select("doc_id", f"{name}.*")
    docs = stored(docs.withColumn("row", F.monotonically_increasing_id()), "numbered-documents")
    merged = None
    for items in chain((items, more), passes):
        found, name = add_overlap(docs, items, ["row", "doc_id"], window)
        part = found.select("row", "doc_id", f"{name}.*")
        merged = part if merged is None else merged.unionAll(part)
    union = [F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c) for c in ("hit_words", "items")]
    return merged.groupBy("row", "doc_id").agg(F.max("n_words").alias("n_words"), *union).drop("row")


def drop_overlapping(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The documents that hold no full window of any benchmark item, with their own columns.

    Items shorter than a window are too common in other texts to drop a document for.
    """
    columns = docs.columns
    for items in item_passes(benchmark):
        long = [(item, text) for item, text in items if len(plain_words(text or "")) >= window]
        found, name = add_overlap(docs, long, None, window)
        docs = found.where(F.size(f"{name}.hit_words") == 0).select(*columns)
    return docs
