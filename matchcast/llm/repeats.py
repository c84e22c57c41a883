"""Removes byte strings that an earlier document already holds (sparse prefix doubling).

Two positions with equal ranks share a prefix of some length; a pair of ranks at
a growing offset ranks a longer prefix, until it has 50 bytes. Ranking every
byte of a corpus this way would write many times its size, so three things keep
the work small and the result exact:

* Only some positions are ranked first: in each 50-byte string, the 16-byte
  prefix with the lowest fingerprint. Equal strings choose the same place in
  them. Neighbouring strings that share it form a stretch.
* Spark sorts stretches by that prefix's rank and by the rank of all their
  bytes. A prefix found in one place only is unique and drops out. A stretch
  that an earlier document has in full is a repeat in full.
* Stretches that agree in their prefix and not in all their bytes may still share
  some strings. Ranks of ever longer parts, of 33, 44 and at last 50 bytes, are
  sorted in turn, and only what still has an equal elsewhere goes on to the next.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchcast.llm.arrow_text import Fingerprints, byte_values, mix, text_slices
from matchcast.llm.spread import small_side, stored

LENGTH = 50
PREFIX = 16
#: Strings that start at least this far before the chosen prefix share what is left of it, the others what is right.
HALF = (LENGTH - PREFIX) // 2
#: Neighbouring strings that are ranked together before each is ranked by itself.
PART = 7
#: Bytes of text whose stretches are found at once; working on them takes about 70 times as much memory.
SLICE = 1 << 18
_ODD = np.uint64(0xD6E8FEB86659FD93)


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.uint64((1 << 64) - 1))
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(behind[:n - width + 1], ahead[width - 1:n])


def stretches(data: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
    """Stretches of 50-byte strings around a chosen prefix, in the order of the texts.

    Gives the text, the first string's start in it, the number of strings, the
    prefix's fingerprint, that of the whole stretch and, in 16 bits each, those
    of the longer parts that its strings share on either side (0 if it has none there).
    """
    prints = Fingerprints(byte_values()[data])
    at = np.arange(max(0, len(data) - PREFIX + 1))
    prefix = prints.spans(at, at + PREFIX)
    high = np.uint64(0xFFFFFFFF << 32)
    if len(data) < LENGTH:
        chosen = np.zeros(0, np.int64)
    else:
        chosen = (_lowest((prefix & high) | at.astype(np.uint64), LENGTH - PREFIX + 1) & ~high).astype(np.int64)
    ends = np.repeat(starts[1:], np.diff(starts))[:len(chosen)]
    usable = np.arange(len(chosen)) + LENGTH <= ends
    opens = usable.copy()
    opens[1:] &= (chosen[1:] != chosen[:-1]) | ~usable[:-1]
    inner = starts[1:-1][starts[1:-1] < len(opens)]
    opens[inner] = usable[inner]
    first = np.flatnonzero(opens)
    count = np.diff(np.append(np.searchsorted(np.flatnonzero(usable), first), usable.sum()))
    text = np.searchsorted(starts, first, "right") - 1
    whole = prints.spans(first, first + count - 1 + LENGTH) + mix((chosen[first] - first).astype(np.uint64) * _ODD)
    anchor = chosen[first]
    sides = np.zeros(len(first), np.int64)
    for present, begin, end, place in ((anchor - first >= HALF, anchor - HALF, anchor + PREFIX, 16),
                                       (anchor - first - count + 1 < HALF, anchor, anchor + LENGTH - HALF + 1, 0)):
        at = np.flatnonzero(present)
        sides[at] |= ((prints.spans(begin[at], end[at]) >> np.uint64(48)) | np.uint64(1)).astype(np.int64) << place
    return {"text": text, "sides": sides, "start": first - starts[text], "strings": count, "prefix": prefix[chosen[first]], "whole": whole}


def batch_stretches(texts: pa.Array) -> dict[str, np.ndarray]:
    """The stretches of a batch of texts, with each one's text by its place in the batch."""
    found = []
    for lo, _, data, starts in text_slices(texts, SLICE):
        part = stretches(data, starts)
        part["text"] += lo
        found.append(part)
    return {c: np.concatenate([part[c] for part in found]) for c in found[0]}


def open_parts(data: np.ndarray, start: np.ndarray, strings: np.ndarray) -> dict[str, np.ndarray]:
    """The strings of one text's stretches, in groups of at most seven neighbours at fixed distances from the chosen prefix.

    Gives each group's first string, their number and the rank of the 44 bytes
    that all strings at these distances share.
    """
    prints = Fingerprints(byte_values()[data])
    at = start[:, None] + np.arange(LENGTH - PREFIX + 1)
    ahead = (prints.spans(at, at + PREFIX) >> np.uint64(32)).argmin(1)
    least = (ahead - strings + 1) // PART
    count = ahead // PART - least + 1
    owner = np.repeat(np.arange(len(start)), count)
    part = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + least[owner]
    core = (start + ahead)[owner] - part * PART
    first = np.maximum(start[owner], core - PART + 1)
    last = np.minimum((start + strings - 1)[owner], core)
    rank = mix(prints.spans(core, core + LENGTH - PART + 1) + part.astype(np.uint64) * _ODD)
    return {"rank": rank.view(np.int64), "start": first, "strings": last - first + 1}


def merged(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of intervals as sorted, separate runs."""
    order = np.argsort(start, kind="stable")
    start, end = start[order], np.maximum.accumulate(end[order]) if len(end) else end
    opens = np.ones(len(start), bool)
    opens[1:] = start[1:] > end[:-1]
    first = np.flatnonzero(opens)
    return start[first], end[np.append(first[1:], len(start)) - 1] if len(first) else end


def _sorted_stretches(docs: DataFrame) -> DataFrame:
    """Stretches that repeat in full (``repeats``) or share their prefix with a different stretch."""
    def find(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = batch_stretches(batch.column("text").fill_null(""))
            rows["doc_id"] = batch.column("doc_id").to_numpy()[rows.pop("text")]
            # Within a batch, later copies of a stretch are known repeats: they need not meet the others.
            order = np.lexsort((rows["doc_id"], rows["whole"]))
            whole, owner = rows["whole"][order], rows["doc_id"][order]
            group = np.flatnonzero(np.append(True, whole[1:] != whole[:-1])[:len(whole)])
            known = np.zeros(len(whole), bool)
            known[order] = owner > np.repeat(owner[group], np.diff(np.append(group, len(whole))))
            prefix = np.where(known, mix(rows["start"].astype(np.uint64) + rows["doc_id"].astype(np.uint64) * _ODD), rows["prefix"])
            place = rows["start"] << 8 | rows["strings"] << 1 | known
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (prefix.view(np.int64), rows["whole"].view(np.int64), rows["sides"], rows["doc_id"], place)],
                ["prefix", "whole", "sides", "doc_id", "place"])

    found = docs.mapInArrow(find, "prefix long, whole long, sides long, doc_id long, place long")
    alike, same = Window.partitionBy("prefix"), Window.partitionBy("prefix", "whole")
    ranked = found.select("*", F.min("doc_id").over(same).alias("first_id"), F.min("whole").over(alike).alias("low"),
                          F.max("whole").over(alike).alias("high"))
    repeats = (F.col("place") % 2 == 1) | (F.col("doc_id") > F.col("first_id"))
    open_only = {c: F.when(~repeats, F.col(c)).alias(c) for c in ("prefix", "whole", "sides")}
    return stored(ranked.where(repeats | (F.col("low") < F.col("high"))).select(
        "doc_id", F.shiftright("place", 8).cast("int").alias("start"),
        (F.shiftright("place", 1) % 128).cast("short").alias("strings"), repeats.alias("repeats"), *open_only.values()), "stretches")


def _agreeing(found: DataFrame) -> DataFrame:
    """The open stretches that agree with another document's in a longer part beside their prefix."""
    sides = F.array(F.shiftright("sides", 16), -(F.col("sides") % 65536))
    parts = found.where("NOT repeats").select("prefix", "whole", "doc_id", "start", "strings", F.explode(sides).alias("side")) \
        .where("side <> 0")
    shared = parts.groupBy("prefix", "side").agg(F.min("whole").alias("low"), F.max("whole").alias("high"),
                                                 F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")) \
        .where("low < high AND first_id < last_id").select("prefix", "side")
    return parts.join(shared, ["prefix", "side"]).select("doc_id", "start", "strings").distinct()


def _repeated_strings(docs: DataFrame, open_stretches: DataFrame) -> DataFrame:
    """(doc_id, start, strings) of the 50-byte strings in these stretches that an earlier document has."""
    places = stored(open_stretches.groupBy("doc_id").agg(F.collect_list("start").alias("starts"),
                                                         F.collect_list("strings").alias("counts")), "places")

    def divide(batches):
        for batch in batches:
            texts = batch.column("text")
            for i, (doc_id, starts, counts) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("doc_id", "starts", "counts")))):
                data = next(text_slices(texts.slice(i, 1)))[2]
                parts, raw = open_parts(data, np.array(starts), np.array(counts)), data.tobytes()
                ends = parts["start"] + parts["strings"] - 1 + LENGTH
                yield pa.RecordBatch.from_arrays(
                    [pa.array(parts["rank"]), pa.array(np.full(len(ends), doc_id)), pa.array(parts["start"].astype(np.int32)),
                     pa.array(parts["strings"].astype(np.int16)), pa.array([raw[a:b] for a, b in zip(parts["start"], ends)], pa.binary())],
                    ["rank", "doc_id", "start", "strings", "bytes"])

    parts = stored(docs.join(small_side(places, F.size("starts")), "doc_id")
                   .mapInArrow(divide, "rank long, doc_id long, start int, strings short, bytes binary"), "open-parts")
    alike = parts.join(small_side(stored(_shared_ranks(parts).select("rank"), "shared-ranks")), "rank")
    place = F.explode(F.sequence(F.lit(0), F.col("strings") - 1))
    strings = alike.select("doc_id", "start", "bytes", place.alias("place")).select(
        F.xxhash64(F.substring("bytes", F.col("place") + 1, F.lit(LENGTH))).alias("rank"), "doc_id",
        (F.col("start") + F.col("place")).alias("start"))
    return strings.join(_shared_ranks(strings), "rank").where("doc_id > first_id") \
        .select("doc_id", "start", F.lit(1).cast("short").alias("strings"))


def _shared_ranks(ranked: DataFrame) -> DataFrame:
    """Ranks that occur in several documents, with the first of these."""
    return ranked.groupBy("rank").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")) \
        .where("first_id < last_id").select("rank", "first_id")


def repeated_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, starts, ends): the maximal runs of bytes to remove from each document that has any."""
    found = _sorted_stretches(docs)
    covered = found.where("repeats").select("doc_id", "start", "strings") \
        .unionAll(_repeated_strings(docs, _agreeing(found)))
    grouped = covered.groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.collect_list("strings").alias("ends"))

    def join_runs(batches):
        for batch in batches:
            runs = [merged(np.array(s), np.array(s) + np.array(n) - 1 + LENGTH)
                    for s, n in zip(batch.column("starts").to_pylist(), batch.column("ends").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array([r[k].astype(np.int32) for r in runs], pa.list_(pa.int32())) for k in (0, 1))],
                ["doc_id", "starts", "ends"])

    return stored(grouped.mapInArrow(join_runs, "doc_id long, starts array<int>, ends array<int>"), "runs")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Removes each byte covered by a 50-byte string that also starts in a document with a smaller id.

    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and kept,
    the remaining bytes. Strings are judged on the texts as given. Null and
    empty texts have no bytes. Ids are unique; rows without one are left out.
    """
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"),
                                                   F.coalesce("text", F.lit("")).alias("text"))
    runs = repeated_runs(docs)

    def cut(batches):
        for batch in batches:
            rows = []
            for text, starts, ends in zip(*(batch.column(c).to_pylist() for c in ("text", "starts", "ends"))):
                data, at, kept = text.encode(), 0, []
                for s, e in zip(starts or (), ends or ()):
                    kept.append(data[at:s])
                    at = e
                kept = b"".join([*kept, data[at:]])
                rows.append((len(data), len(data) - len(kept), len(starts or ()), kept))
            columns = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return docs.join(small_side(runs, F.size("starts")), "doc_id", "left") \
        .mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
