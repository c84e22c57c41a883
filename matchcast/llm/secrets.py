"""Finds and masks secrets in texts with Spark expressions only.

Three patterns find assigned passwords and keys, cloud access keys and long
hexadecimal strings. Other long tokens with letters are judged by two character
Markov models, one of random strings and one of ordinary words and identifiers:
a token is a secret if the first explains it much better. Without digits, a token
may as well be a long word, a path or a name in camel case, so only its letters
count there, whatever their case.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchcast.llm.arrow_text import free_name

#: Patterns by kind, with the group that must have a least length and that length.
PATTERNS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
#: Tokens for the models: 16 characters or more, among them a letter.
TOKEN = r"(?<![A-Za-z0-9+/_=-])(?=[0-9+/_=-]*+[A-Za-z])[A-Za-z0-9+/_=-]{16,}+"

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
#: Log-likelihood ratio above which a token with digits is called random.
LEAST_RATIO = 8.0
#: The same for each character of a token without digits, as long words have more rare pairs.
LEAST_LETTER_RATIO = 1.0
#: Documents that ordinary words are learned from at most, and known secrets learned from at most.
SAMPLE_DOCUMENTS, SAMPLE_SECRETS = 1_000, 10_000
MASK = "[secret]"
#: Numbers that are summed up in one run.
RUN = 128


def _running(sizes: Column) -> Column:
    """The sum of each number and all before it.

    Arrays only grow by copying, so numbers are summed up in short runs that
    start from the total of the runs before, which keeps long arrays fast.
    """
    def sums(numbers: Column, before: Column) -> Column:
        return F.aggregate(numbers, F.expr("CAST(array() AS array<int>)"), lambda done, x: F.concat(
            done, F.array(x + F.coalesce(F.try_element_at(done, F.lit(-1)), before))))

    def run(i: Column) -> Column:
        return F.slice(sizes, i + 1, F.lit(RUN))

    def total(i: Column) -> Column:
        return F.aggregate(run(i), F.lit(0), lambda so_far, x: so_far + x)

    starts = F.sequence(F.lit(0), F.greatest(F.size(sizes) - 1, F.lit(0)), F.lit(RUN))
    return F.flatten(F.zip_with(starts, sums(F.transform(starts, total), F.lit(0)), lambda i, end: sums(run(i), end - total(i))))


def _matches(text: Column, pattern: str, group: int, least: int) -> Column:
    """Start and end (exclusive, in characters) of each match whose group is long enough, with the group's text."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    groups = found if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    sizes = F.zip_with(F.transform(F.split(text, pattern, -1), F.length), F.transform(found, F.length),
                       lambda gap, size: gap + F.coalesce(size, F.lit(0)))
    spans = F.transform(F.arrays_zip(F.transform(F.array(sizes), _running)[0], found, groups), lambda part: F.struct(
        (part["0"] - F.length(part["1"])).alias("start"), part["0"].alias("end"), part["2"].alias("token")))
    return F.when(text.rlike(pattern), F.filter(spans, lambda s: F.length(s["token"]) >= least)) \
        .otherwise(F.expr("CAST(array() AS array<struct<start:int,end:int,token:string>>)"))


def _code(character: Column) -> Column:
    """Place of a character in ALPHABET."""
    return F.instr(F.lit(ALPHABET), character) - 1


def _pairs(token: Column) -> Column:
    """A number for each pair of neighbouring characters."""
    codes = F.transform(F.slice(F.split(token, ""), F.lit(1), F.length(token)), _code)
    return F.filter(F.zip_with(codes, F.slice(codes, F.lit(2), F.length(token)), lambda a, b: a * len(ALPHABET) + b), F.isnotnull)


def train_ratios(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of every pair of characters, random against ordinary.

    ``samples`` has ``token`` (characters of ALPHABET, two or more; others are
    left out) and ``is_random``. Random strings are uniform by nature, so their
    model starts from as many uniform counts as it has seen. The ordinary model
    falls back on how often a character occurs at all.
    """
    usable = samples.where(F.col("token").rlike(f"^[A-Za-z0-9+/_=-]{{2,}}$"))
    counted = usable.select("is_random", F.explode(_pairs(F.col("token"))).alias("pair")) \
        .groupBy("is_random", "pair").count().collect()
    n = len(ALPHABET)
    counts = np.zeros((2, n * n))
    for row in counted:
        counts[int(row["is_random"]), row["pair"]] = row["count"]
    follows = counts[0].reshape(n, n).sum(0) + 0.5
    counts[0] += np.tile(5 * follows / follows.sum(), n)
    counts[1] += 1 + counts[1].sum() / (n * n)
    tables = counts.reshape(2, n, n)
    logs = np.log(tables / tables.sum(2, keepdims=True))
    return (logs[1] - logs[0]).ravel().tolist()


def labelled_tokens(docs: DataFrame) -> DataFrame:
    """Sample tokens from the documents: values of the patterns are random, all other words ordinary."""
    chosen = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS)
    words = docs.join(F.broadcast(chosen), "doc_id").select(F.explode(F.split("text", r"[^A-Za-z0-9+/_=-]+")).alias("token"))
    ordinary = words.where(~F.col("token").rlike("[0-9a-f]{24}|AKIA") & (F.length("token") > 3))
    pattern = PATTERNS["hex"][0]
    known = docs.where(F.col("text").rlike(pattern)).select(F.regexp_extract("text", f"({pattern})", 1).alias("token"))
    return ordinary.select("token", F.lit(False).alias("is_random")).unionAll(
        known.orderBy(F.xxhash64("token"), "token").limit(SAMPLE_SECRETS).select("token", F.lit(True).alias("is_random")))


def add_secrets(docs: DataFrame, ratios: Iterable[float], text: str = "text") -> tuple[DataFrame, str]:
    """Adds an array of (start, rank, kind, end) sorted by start; returns the frame and its name.

    Kinds are those of PATTERNS and ``random`` for tokens that only the models
    find; these never overlap the others. Null texts have none.
    """
    name = free_name(docs, "secrets")
    body = F.coalesce(F.col(text), F.lit(""))

    def labelled(found, rank, kind):
        return F.transform(found, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"),
                                                     F.lit(kind).alias("kind"), s["end"].alias("end")))

    based = F.concat(*[labelled(_matches(body, *rule), k, kind) for k, (kind, rule) in enumerate(PATTERNS.items())])
    tokens = free_name(docs, f"{name}_tokens")
    docs = docs.withColumns({name: based, tokens: _matches(body, TOKEN, 0, 16)})
    ratios = list(ratios)
    n, small = len(ALPHABET), range(ALPHABET.index("a"), ALPHABET.index("z") + 1)
    table = F.lit(ratios)
    letters = F.lit([r if i // n in small and i % n in small else 0.0 for i, r in enumerate(ratios)])

    def total(pairs, values):
        return F.aggregate(pairs, F.lit(0.0), lambda so_far, pair: so_far + F.get(values, pair))

    def random(span):
        token = span["token"]
        is_random = F.when(token.rlike("[0-9]"), total(_pairs(token), table) > LEAST_RATIO).otherwise(
            total(F.array_distinct(_pairs(F.lower(token))), letters) > LEAST_LETTER_RATIO * F.length(token))
        apart = ~F.exists(name, lambda s: (s["start"] < span["end"]) & (span["start"] < s["end"]))
        return apart & is_random

    added = labelled(F.filter(tokens, random), len(PATTERNS), "random")
    return docs.withColumn(name, F.array_sort(F.concat(name, added))).drop(tokens), name


def is_kind(kind: str) -> Callable[[Column], Column]:
    """Condition on a span, for array filters."""
    return lambda span: span["kind"] == kind


def listed(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask_secrets(docs: DataFrame, ratios: Iterable[float]) -> DataFrame:
    """Replaces every secret in ``text`` by a mark; overlapping secrets share one."""
    found, name = add_secrets(docs, ratios)
    body = F.col("text")

    def step(state, span):
        fresh = span["start"] >= state["at"]
        gap = F.substring(body, state["at"] + 1, span["start"] - state["at"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(fresh, F.concat(state["out"], gap, F.lit(MASK))).otherwise(state["out"]).alias("out"))

    masked = F.aggregate(F.col(name), F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                         lambda s: F.concat(s["out"], F.substring(body, s["at"] + 1, F.length(body))))
    return found.withColumn("text", F.when(F.size(name) > 0, masked).otherwise(body)).select(*docs.columns)
