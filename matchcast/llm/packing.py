"""Packs tokenised documents into training sequences of a fixed length.

All documents form one long stream of tokens, cut every ``length`` tokens.
First every task tokenises its documents and stores the ids with each
document's position in that task's output. The tasks' token totals, one number
each, are then summed up in order, which gives every document its place in the
whole stream. The last pass cuts documents where a sequence ends. No ids are
shuffled, and only the very last sequence can be short.
"""

from __future__ import annotations

import base64
import functools
import json
import os
import re

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchcast.session import work_dir

SEQUENCE_TOKENS = 1024
#: Words whose ids each worker remembers (about 80 MB).
CACHED_WORDS = 400_000
END = np.zeros(1, "<u4").tobytes()

#: How the vocabulary's public definition splits text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteTokenizer:
    """Byte-level BPE over a public rank file; ``special`` tokens in a text have their own ids.

    A space before a word always starts a new piece of the text, so the ids of
    words met before are looked up instead of merged again. This does not hold
    where a space is followed by white space or the end; such a text is encoded
    as a whole.
    """

    def __init__(self, rank_file: str, special: dict[str, int]):
        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encode = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                        special_tokens={}).encode_ordinary
        self.opens_word = np.zeros(max(ranks.values()) + 1, bool)
        self.opens_word[[rank for token, rank in ranks.items() if token[:1] == b" "]] = True
        self.known: dict[str, bytes] = {}
        self.special = {token: np.array([i], "<u4").tobytes() for token, i in special.items()}
        self.marks = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True))) or r"(?!)")
        if max(*ranks.values(), *special.values(), 0) > np.iinfo("<u2").max:
            raise ValueError(f"{rank_file} has ids that 16 bits can't hold")

    def ids(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit numbers."""
        found, at = [], 0
        for mark in self.marks.finditer(text):
            found += self._plain_ids(text[at:mark.start()]), self.special[mark.group()]
            at = mark.end()
        return b"".join([*found, self._plain_ids(text[at:])])

    def _plain_ids(self, text: str) -> bytes:
        first, *words = text.split(" ")
        found = list(map(self.known.get, words))
        new = [i for i, ids in enumerate(found) if ids is None]
        if new:
            unknown = [words[i] for i in new]
            if any(not w or w[0].isspace() for w in unknown):
                return np.array(self.encode(text), "<u4").tobytes()
            ids = np.array(self.encode(" " + " ".join(unknown)), "<u4")
            cuts = [*(np.flatnonzero(self.opens_word[ids]) * 4).tolist(), ids.nbytes]
            joined = ids.tobytes()
            for i, word, begin, end in zip(new, unknown, cuts, cuts[1:]):
                found[i] = joined[begin:end]
                if len(self.known) < CACHED_WORDS:
                    self.known[word] = found[i]
        return np.array(self.encode(first), "<u4").tobytes() + b"".join(found)


@functools.lru_cache(1)
def tokenizer(rank_file: str) -> ByteTokenizer:
    """The tokenizer of a rank file, with the added tokens of the vocabulary's JSON file beside it, if there is one."""
    definition = os.path.splitext(rank_file)[0] + ".json"
    added = []
    if os.path.exists(definition):
        with open(definition, encoding="utf-8") as file:
            added = json.load(file).get("added_tokens") or []
    return ByteTokenizer(rank_file, {token["content"]: token["id"] for token in added})


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def tokenize(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """(doc_id, task, place, n_tokens, ids): each document's ids and a closing id 0.

    ``place`` counts the tokens before the document in its task's output.
    Ids are stored in 16 bits, which hold this kind of vocabulary. Null and
    empty texts have the closing id only.
    """
    path = rank_file or default_ranks()
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def run(batches):
        task, place, encode = TaskContext.get().partitionId(), 0, tokenizer(path).ids
        for batch in batches:
            ids = [np.frombuffer(encode(t or "") + END, "<u4").astype("<u2").tobytes()
                   for t in batch.column("text").to_pylist()]
            counts = np.array([len(x) // 2 for x in ids], np.int64)
            places = place + np.cumsum(counts) - counts
            place += int(counts.sum())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.full(len(ids), task)), pa.array(places), pa.array(counts),
                 pa.array(ids, pa.binary())], ["doc_id", "task", "place", "n_tokens", "ids"])

    return source.mapInArrow(run, "doc_id long, task long, place long, n_tokens long, ids binary")


def pack(docs: DataFrame, rank_file: str | None = None, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Cuts all documents into pieces and places them in sequences of ``length`` tokens.

    Returns one row per piece: doc_id, start (the document's tokens before it),
    length, doc_tokens, sequence_id, offset (where it lies in the sequence) and
    ids as little-endian unsigned 32-bit numbers. Repeated rows are packed as
    often as they come; an empty table gives no rows.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "tokens")
    tokenize(docs, rank_file).write.option("compression", "zstd").parquet(path)
    tokens = spark.read.parquet(path)
    totals = tokens.groupBy("task").agg(F.sum("n_tokens").alias("total"))
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("task", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    placed = tokens.join(F.broadcast(bases), "task").select("doc_id", (F.col("base") + F.col("place")).alias("at"), "ids")

    def cut(batches):
        for batch in batches:
            at = batch.column("at").to_numpy()
            texts = batch.column("ids").to_pylist()
            sizes = np.array([len(x) // 2 for x in texts], np.int64)
            first, last = at // length, (at + sizes - 1) // length
            row = np.repeat(np.arange(len(at)), last - first + 1)
            sequence = first[row] + np.arange(len(row)) - np.searchsorted(row, row)
            begin = np.maximum(sequence * length, at[row])
            end = np.minimum((sequence + 1) * length, (at + sizes)[row])
            start = begin - at[row]
            ids = [np.frombuffer(texts[r], "<u2", n, 2 * s).astype("<u4").tobytes()
                   for r, s, n in zip(row, start, end - begin)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), *map(pa.array, (
                    start, end - begin, sizes[row], sequence, begin - sequence * length)), pa.array(ids, pa.binary())],
                ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    return placed.mapInArrow(cut, "doc_id long, start long, length long, doc_tokens long, sequence_id long, "
                                  "offset long, ids binary")
