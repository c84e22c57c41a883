"""Finds toxic words with a conditional random field and scores documents by them.

Labels say which documents are toxic, not which words. Words and word beginnings
that occur almost only in toxic documents mark the tokens to learn from. A
linear-chain conditional random field with two states then learns weights for
them and for staying in a state. Forward-backward marginals give each word its
chance to be toxic; their sum over a document's likely toxic words, calibrated on
labelled documents, is the score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from matchcast.llm.arrow_text import WORD_BYTES, Fingerprints, add_text_results, byte_values, free_name, text_slices, word_bounds
from matchcast.llm.quality import isotonic

#: Labelled documents of each class that the model is fitted on at most.
SAMPLE_DOCUMENTS = 1_200
#: Weights are kept by hash; word beginnings of these many bytes count if the word goes on.
WEIGHTS = 1 << 18
BEGINNINGS = (4, 5, 6, 7, 8, 9)
STEPS = 40
#: Words are linked up to the end of their sentence or line.
_ENDS = np.isin(np.arange(256), list(b".!?\n"))


def tokens(data: np.ndarray, starts: np.ndarray):
    """Features, text, start, end and chain start flag of every word."""
    begin, end = word_bounds(WORD_BYTES[data], starts)
    prints = Fingerprints(byte_values(folded=True)[data])
    features = np.full((len(begin), len(BEGINNINGS) + 1), WEIGHTS, np.int32)
    shift = np.uint64(64 - WEIGHTS.bit_length() + 1)
    features[:, 0] = prints.spans(begin, end) >> shift
    for k, size in enumerate(BEGINNINGS, 1):
        longer = np.flatnonzero(end - begin > size)
        part = prints.spans(begin[longer], begin[longer] + size) * np.uint64(2 * size + 1)
        features[longer, k] = part >> shift
    text = np.searchsorted(starts, begin, "right") - 1
    stops = np.concatenate([[0], np.cumsum(_ENDS[data])])[begin]
    opens = np.ones(len(begin), bool)
    opens[1:] = (text[1:] != text[:-1]) | (stops[1:] != stops[:-1])
    return features, text, begin, end, opens


@dataclass
class ToxicModel:
    weights: np.ndarray  # by feature; the last one is for absent features
    moves: np.ndarray  # log potential of going from one state to another
    edges: np.ndarray
    levels: np.ndarray

    def marginals(self, features: np.ndarray, opens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's chance to be toxic, and the expected number of moves between states."""
        n = len(features)
        force = np.exp(np.clip(self.weights[features].sum(1), -30, 30))
        first = np.flatnonzero(opens)
        size = np.diff(np.append(first, n))
        order = np.argsort(-size, kind="stable")
        first, size = first[order], size[order]
        live = [int(np.searchsorted(-size, -t)) for t in range(size[0] if n else 0)]
        move = np.exp(self.moves)
        ahead, behind = np.ones((2, n)), np.ones((2, n))
        for t, k in enumerate(live):
            at = first[:k] + t
            a0, a1 = (move[0, 0] * ahead[0, at - 1] + move[1, 0] * ahead[1, at - 1],
                      move[0, 1] * ahead[0, at - 1] + move[1, 1] * ahead[1, at - 1]) if t else (np.ones(k), np.ones(k))
            a1 = a1 * force[at]
            ahead[0, at], ahead[1, at] = a0 / (a0 + a1), a1 / (a0 + a1)
        for t in range(len(live) - 1, 0, -1):
            at = first[:live[t]] + t
            b0, b1 = behind[0, at], behind[1, at] * force[at]
            c0, c1 = move[0, 0] * b0 + move[0, 1] * b1, move[1, 0] * b0 + move[1, 1] * b1
            behind[0, at - 1], behind[1, at - 1] = c0 / (c0 + c1), c1 / (c0 + c1)
        clean, toxic = ahead[0] * behind[0], ahead[1] * behind[1]
        inner = np.flatnonzero(~opens)
        pair = np.stack([move[i, j] * ahead[i, inner - 1] * behind[j, inner] * (force[inner] if j else 1)
                         for i in (0, 1) for j in (0, 1)])
        return toxic / (clean + toxic), (pair / pair.sum(0)).sum(1).reshape(2, 2)

    def score(self, toxic_words: np.ndarray) -> np.ndarray:
        return np.interp(toxic_words, self.edges, self.levels)


def toxic_words(chance: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """Expected toxic words of each text among those more likely toxic than not.

    Leaving out the others keeps the many tiny chances of a long text from adding up.
    """
    return np.bincount(text, np.where(chance >= 0.5, chance, 0), n)


def _joined(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features, text and chain start flag of every word of all texts, read in slices to save memory."""
    parts = [(features, text + lo, opens) for lo, _, data, starts in text_slices(pa.array(texts, pa.string()))
             for features, text, _, _, opens in [tokens(data, starts)]]
    features, text, opens = map(np.concatenate, zip(*parts))
    return features, text, opens


def telling_features(clean: np.ndarray, toxic: np.ndarray, share: float) -> np.ndarray:
    """Features found almost only in toxic documents, more often than chance explains for any of them.

    ``clean`` and ``toxic`` count the documents with each feature; ``share`` of all
    documents are toxic. The log-likelihood ratio has to outweigh the number of features tried.
    """
    n = np.maximum(clean + toxic, 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        ratio = np.nan_to_num(toxic * np.log(toxic / (n * share))) + np.nan_to_num(clean * np.log(clean / (n * (1 - share))))
    return (toxic > 4 * clean) & (ratio > np.log(max(2, (clean + toxic > 0).sum())))


def fit_toxicity(texts: list[str], toxic: np.ndarray, shares: tuple[float, float] = (1.0, 1.0)) -> ToxicModel:
    """Fits the field on two thirds of the labelled texts and its calibration on the rest.

    ``shares`` are the sampled shares of clean and toxic documents, so that
    scores fit the whole corpus. Without both classes every score is 0.5.
    """
    model = ToxicModel(np.zeros(WEIGHTS + 1), np.zeros((2, 2)), np.array([0.0]), np.array([0.5]))
    if len(set(toxic.tolist())) < 2:
        return model
    features, text, opens = _joined(texts)
    fits = np.arange(len(texts)) % 3 != 0
    seen = [np.zeros(WEIGHTS + 1), np.zeros(WEIGHTS + 1)]
    for column in features.T:
        pairs = np.unique(text * np.int64(WEIGHTS + 1) + column)
        owner, feature = pairs // (WEIGHTS + 1), pairs % (WEIGHTS + 1)
        for label in (0, 1):
            seen[label] += np.bincount(feature[fits[owner] & (toxic[owner] == label)], minlength=WEIGHTS + 1)
    telling = telling_features(*seen, (toxic[fits] == 1).mean())
    telling[WEIGHTS] = False
    state = telling[features].any(1) & (toxic[text] == 1)

    learn = fits[text]
    f, s, o = features[learn], state[learn].astype(float), opens[learn]
    inner = np.flatnonzero(~o)
    moved = np.bincount((2 * s[inner - 1] + s[inner]).astype(int), minlength=4).reshape(2, 2)
    model.moves = np.log((moved + 0.5) / len(s))
    size = np.zeros(WEIGHTS + 1)
    moves_size = np.zeros((2, 2))
    for _ in range(STEPS):
        chance, expected = model.marginals(f, o)
        slope = np.zeros(WEIGHTS + 1)
        for column in f.T:
            slope += np.bincount(column, s - chance, WEIGHTS + 1)
        slope -= 0.05 * model.weights
        slope[WEIGHTS] = 0
        size += slope**2
        model.weights += 0.5 * slope / np.sqrt(size + 1e-8)
        slope = moved - expected
        moves_size += slope**2
        model.moves += 0.5 * slope / np.sqrt(moves_size + 1e-8)

    held = ~fits
    chance, _ = model.marginals(features, opens)
    total = toxic_words(chance, text, len(texts))[held]
    weight = 1 / np.array(shares)[toxic[held]]
    order = np.argsort(total, kind="stable")
    total, hit, weight = total[order], toxic[held][order], weight[order]
    edges, place = np.unique(np.round(total, 2), return_inverse=True)
    weights = np.bincount(place, weight)
    model.edges = edges
    model.levels = np.clip(isotonic(np.bincount(place, weight * hit) / weights, weights), 0.001, 0.999)
    return model


def sample_labelled(docs: DataFrame, labels: DataFrame) -> tuple[list[str], np.ndarray, tuple[float, float]]:
    """A bounded sample of both classes: texts, labels (0/1) and the share of each class taken.

    ``labels`` has doc_id and a 0/1 ``label``; the rows with the lowest hash of
    their id are taken.
    """
    counts = {r["label"]: r["count"] for r in labels.groupBy("label").count().collect()}
    parts = [labels.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS) for k in (0, 1)]
    chosen = parts[0].unionAll(parts[1])
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id") \
        .select(F.coalesce("text", F.lit("")).alias("text"), "label").toPandas()
    shares = tuple(min(1.0, SAMPLE_DOCUMENTS / max(1, counts.get(k, 0))) for k in (0, 1))
    return rows["text"].tolist(), rows["label"].to_numpy(int), shares


def add_toxicity(docs: DataFrame, model: ToxicModel, keep: list[str] | None = None) -> tuple[DataFrame, str]:
    """Adds a struct of score (0 to 1) and toxic words' starts and ends in characters; returns its name too.

    Null and empty texts have no toxic words and the score that goes with none.
    """
    name = free_name(docs, "toxicity")
    places = ArrayType(IntegerType())
    struct = StructType([StructField("score", DoubleType()), StructField("starts", places), StructField("ends", places)])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(texts):
        total, starts_of, ends_of = np.zeros(len(texts)), [[]] * len(texts), [[]] * len(texts)
        for lo, hi, data, starts in text_slices(texts):
            features, text, begin, end, opens = tokens(data, starts)
            chance, _ = shared.value.marginals(features, opens)
            total[lo:hi] = toxic_words(chance, text, hi - lo)
            found = np.flatnonzero(chance >= 0.5)
            if len(found):
                leads = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                for i in np.unique(text[found]):
                    own = found[text[found] == i]
                    starts_of[lo + i] = leads[begin[own]] - leads[starts[i]]
                    ends_of[lo + i] = leads[end[own]] - leads[starts[i]]
        return [pa.StructArray.from_arrays(
            [pa.array(shared.value.score(total)), *(pa.array(x, pa.list_(pa.int32())) for x in (starts_of, ends_of))],
            names=["score", "starts", "ends"])]

    return add_text_results(docs, compute, StructType([StructField(name, struct)]), keep), name
