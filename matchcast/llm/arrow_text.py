"""Shared helpers for operators that read whole texts in Arrow batches.

Texts are handled as the UTF-8 bytes that Arrow already holds, a few at a time,
so NumPy works on all of them at once and memory stays bounded by one slice (or
by one text, if a single text is longer).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 20

#: Two primes below 2^31, so that products fit into 64 bits, each with a base for the fingerprints' powers.
_FIELDS = ((2147483647, 1000000007), (2147483629, 998244353))
_powers = [(np.ones(1, np.uint64), np.ones(1, np.uint64)) for _ in _FIELDS]


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def add_text_results(df: DataFrame, compute: Callable[[pa.Array], list], fields: StructType,
                     keep: list[str] | None = None, text: str = "text") -> DataFrame:
    """Appends what ``compute`` returns for a batch of texts to the kept columns.

    ``compute`` gets the texts without nulls (a null text is an empty one) and
    returns one array per field. ``keep`` lists the columns to carry along, all
    by default; a kept column with the name of a new field gives way to it.
    """
    new = {f.name.lower() for f in fields}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in new]
    columns = kept if text in kept else [*kept, text]
    source = df.select(*[F.col(f"`{c}`") for c in columns])
    schema = StructType([source.schema[c] for c in kept] + list(fields.fields))
    at = columns.index(text)
    names = [f.name for f in schema]
    width = len(kept)

    def run(batches):
        for batch in batches:
            texts = batch.column(at).cast(pa.string()).fill_null("")
            made = [a if isinstance(a, pa.Array) else pa.array(a) for a in compute(texts)]
            yield pa.RecordBatch.from_arrays(batch.columns[:width] + made, names)

    return source.mapInArrow(run, schema)


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Groups of neighbouring texts of about ``limit`` bytes.

    Yields first and end index, the bytes of these texts and each text's start
    in them, followed by their total length.
    """
    n = len(texts)
    if not n:
        return
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + n + 1].astype(np.int64)
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    lo = 0
    while lo < n:
        hi = max(lo + 1, int(np.searchsorted(ends, ends[lo] + limit, "right")) - 1)
        yield lo, hi, data[ends[lo]:ends[hi]], ends[lo:hi + 1] - ends[lo]
        lo = hi


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that every bit of the result depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_values(folded: bool = False) -> np.ndarray:
    """A fixed random 64-bit value per byte; with ``folded``, A-Z have those of a-z."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    if folded:
        values[65:91] = values[97:123]
    return values


def _grow(n: int) -> None:
    """Extends the tables of each base's powers and inverse powers to ``n`` entries at least."""
    for k, (prime, base) in enumerate(_FIELDS):
        while len(_powers[k][0]) < n:
            size = len(_powers[k][0])
            _powers[k] = tuple(np.concatenate([table, table * np.uint64(pow(b, size, prime)) % np.uint64(prime)])
                               for table, b in zip(_powers[k], (base, pow(base, -1, prime))))


class Fingerprints:
    """Fingerprints of 62 bits of any span of a sequence, after one pass over it.

    They are values of polynomials over two prime fields, so regular patterns
    don't make different spans collide.
    """

    def __init__(self, values: np.ndarray):
        n = len(values)
        _grow(n + 1)
        self.sums = []
        for (prime, _), (powers, _), part in zip(_FIELDS, _powers, (values >> np.uint64(33), values & np.uint64(0x7FFFFFFF))):
            sums = np.zeros(n + 1, np.uint64)
            np.cumsum(part * powers[:n] % np.uint64(prime), out=sums[1:])
            self.sums.append(sums)

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        high, low = ((sums[end] - sums[start]) % np.uint64(prime) * inverses[start] % np.uint64(prime)
                     for (prime, _), (_, inverses), sums in zip(_FIELDS, _powers, self.sums))
        return mix(high << np.uint64(31) | low)


def word_bounds(is_word: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every maximal run of word bytes; runs end where a text does."""
    if not len(is_word):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    first, last = is_word.copy(), is_word.copy()
    first[1:] &= ~is_word[:-1]
    last[:-1] &= ~is_word[1:]
    inner = starts[(starts > 0) & (starts < len(is_word))]
    first[inner] = is_word[inner]
    last[inner - 1] = is_word[inner - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def per_text(positions: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """How many of the sorted positions lie in each text."""
    return np.diff(np.searchsorted(positions, starts))


#: Bytes of letters and digits; every byte of a character beyond ASCII counts as one.
WORD_BYTES = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def folded_words(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of letters and digits, ASCII case folded: their fingerprints, texts, starts and ends."""
    begin, end = word_bounds(WORD_BYTES[data], starts)
    prints = Fingerprints(byte_values(folded=True)[data]).spans(begin, end)
    owner = np.repeat(np.arange(len(starts) - 1), per_text(begin, starts))
    return prints, owner, begin, end
