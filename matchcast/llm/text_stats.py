"""Counts that describe a text's form, for rules and classifiers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from matchcast.llm.arrow_text import (Fingerprints, add_text_results, byte_values, free_name, mix,
                                      per_text, text_slices, word_bounds)

#: Counts per text. Words are runs of anything but ASCII white space.
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
          "n_upper", "n_digits", "n_marks", "n_ends", "n_short_words", "n_distinct_words"]

#: Ratios that rules and classifiers read, by name.
RATIOS = ["log_words", "mean_word_length", "symbols_per_word", "dup_line_share", "repeat_share",
          "words_per_line", "upper_share", "digit_share", "marks_per_word", "ends_per_word",
          "short_word_share", "distinct_share"]

_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def _is_in(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


_CLASSES = {
    "n_symbols": _is_in("#*$%&|<>"),
    "n_upper": _is_in("ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    "n_digits": _is_in("0123456789"),
    "n_marks": _is_in("!?;:\"'()[]{}=_/\\@"),
    "n_ends": _is_in(".,"),
}


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    order = np.argsort(keys)
    ordered = keys[order]
    same = ordered[1:] == ordered[:-1]
    out = np.zeros(len(keys), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def _distinct_per_text(keys: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Distinct keys in each text."""
    _, first = np.unique(keys ^ mix(owner.astype(np.uint64) + np.uint64(1)), return_index=True)
    return np.bincount(owner[first], minlength=n)


def count_texts(texts: pa.Array) -> np.ndarray:
    """One row of COUNTS per text."""
    out = np.zeros((len(texts), len(COUNTS)), np.int64)
    for lo, hi, data, starts in text_slices(texts):
        if not len(data):
            continue
        n, row = hi - lo, dict.fromkeys(COUNTS)
        word = ~_SPACE[data]
        begin, end = word_bounds(word, starts)
        row["n_words"] = per_text(begin, starts)
        owner = np.repeat(np.arange(n), row["n_words"])
        leads = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80, dtype=np.int64)])
        chars = leads[end] - leads[begin]
        row["word_chars"] = np.bincount(owner, chars, n)
        row["n_short_words"] = np.bincount(owner[chars <= 3], minlength=n)
        for name, members in _CLASSES.items():
            row[name] = per_text(np.flatnonzero(members[data]), starts)
        prints = Fingerprints(byte_values()[data])
        words = prints.spans(begin, end)
        row["n_distinct_words"] = _distinct_per_text(words, owner, n)
        triples = Fingerprints(words).spans(np.arange(max(0, len(words) - 2)), np.arange(3, len(words) + 1)) \
            if len(words) > 2 else np.zeros(0, np.uint64)
        inside = owner[2:] == owner[:-2] if len(words) > 2 else np.zeros(0, bool)
        at = np.flatnonzero(inside)
        again = at[_repeated(triples[at] ^ mix(owner[at].astype(np.uint64) + np.uint64(1)))]
        covered = np.zeros(len(words), bool)
        for k in range(3):
            covered[again + k] = True
        row["n_repeat_words"] = np.bincount(owner[covered], minlength=n)
        first, last = word_bounds(data != 10, starts)
        filled = np.searchsorted(begin, last) > np.searchsorted(begin, first)
        first, last = first[filled], last[filled]
        line_owner = np.searchsorted(starts, first, "right") - 1
        row["n_lines"] = np.bincount(line_owner, minlength=n)
        row["n_dup_lines"] = row["n_lines"] - _distinct_per_text(prints.spans(first, last), line_owner, n)
        out[lo:hi] = np.stack([row[c] for c in COUNTS], 1)
    return out


def ratios(counts: np.ndarray) -> np.ndarray:
    """One row of RATIOS per row of COUNTS; a text without words has zeros."""
    c = dict(zip(COUNTS, counts.T.astype(float)))
    words, chars, lines = (np.maximum(c[k], 1) for k in ("n_words", "word_chars", "n_lines"))
    return np.stack([
        np.log1p(c["n_words"]), c["word_chars"] / words, c["n_symbols"] / words,
        c["n_dup_lines"] / lines, c["n_repeat_words"] / words, np.log1p(c["n_words"] / lines),
        c["n_upper"] / chars, c["n_digits"] / chars, c["n_marks"] / words, c["n_ends"] / words,
        c["n_short_words"] / words, c["n_distinct_words"] / words,
    ], 1)


def add_counts(docs: DataFrame, keep: list[str] | None = None, text: str = "text") -> tuple[DataFrame, str]:
    """Adds one struct column with COUNTS; returns the frame and that column's name.

    Null and empty texts count zero everywhere.
    """
    name = free_name(docs, "text_counts")
    struct = StructType([StructField(c, LongType(), False) for c in COUNTS])

    def compute(texts):
        made = count_texts(texts)
        return [pa.StructArray.from_arrays([pa.array(made[:, i]) for i in range(len(COUNTS))],
                                           fields=[pa.field(c, pa.int64(), False) for c in COUNTS])]

    return add_text_results(docs, compute, StructType([StructField(name, struct)]), keep, text), name
