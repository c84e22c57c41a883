"""Scalar column functions.

Every function here returns a ``Column`` built from Spark built-ins, so it runs
inside whole-stage code generation wherever a table operator uses it. None of
them raises on dirty input: bad numbers, zero divisors and unparseable text
become NULL (Spark runs with ANSI mode on, so plain casts and divisions would
fail the whole job instead).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default logistic scale that turns a point spread into a win probability.
SPREAD_SCALE = 10.0

# Confidence tiers on max(p, 1 - p): LOCK at or above 0.75, LEAN at or above 0.60.
LOCK_THRESHOLD = 0.75
LEAN_THRESHOLD = 0.60

# Expected combined score used when a conference pace is missing.
DEFAULT_TOTAL = 140.0

# Display names of tournament rounds 0 to 6.
ROUND_NAMES = [
    "First Four",
    "Round of 64",
    "Round of 32",
    "Sweet 16",
    "Elite 8",
    "Final Four",
    "Championship",
]

# ISO date-time text: a date, optionally a time with optional seconds and
# fraction, optionally an offset (Z or +hh:mm), nothing else.
ISO_WALL_CLOCK = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"(?:T([0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?))?"
    r"(?:Z|[+-][0-9]{2}:[0-9]{2})?$"
)

_WHOLE_NUMBER = r"^[0-9]+$"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_rate(made: Column | str, tried: Column | str) -> Column:
    """made / tried, NULL when either is NULL or tried is 0."""
    return F.try_divide(col_(made).cast("double"), col_(tried).cast("double"))


def whole_number(s: Column | str) -> Column:
    """Trimmed text read as a non-negative whole number, NULL otherwise."""
    t = F.trim(col_(s))
    return F.when(t.rlike(_WHOLE_NUMBER), t.try_cast("int"))


def split_record(s: Column | str) -> tuple[Column, Column]:
    """A ``"W-L"`` record as (wins, losses).

    Blanks are removed first; a part that is absent or not a whole number is
    NULL and parts after the second are ignored.
    """
    parts = F.split(F.regexp_replace(col_(s), r"\s+", ""), "-")
    return whole_number(F.get(parts, 0)), whole_number(F.get(parts, 1))


def display_name(full: Column | str, short: Column | str) -> Column:
    """The full name unless it is NULL or empty, else the short name."""
    return F.coalesce(F.nullif(col_(full), F.lit("")), col_(short))


def wall_clock(s: Column | str) -> Column:
    """ISO text as a ``timestamp_ntz`` holding the wall clock as written.

    The offset is dropped, never applied. A missing time is midnight, missing
    seconds are zero, fractions are kept. Anything else, including impossible
    dates, is NULL.
    """
    c = col_(s)
    day = F.regexp_extract(c, ISO_WALL_CLOCK, 1)
    clock = F.regexp_extract(c, ISO_WALL_CLOCK, 2)
    text = F.concat(day, F.lit(" "), F.when(clock == "", F.lit("00:00")).otherwise(clock))
    return F.when(c.rlike(ISO_WALL_CLOCK), text.try_cast("timestamp_ntz"))


def clean_status(s: Column | str) -> Column:
    """Status text trimmed and lower-cased."""
    return F.lower(F.trim(col_(s)))


def spread_to_prob(spread: Column | str, scale: float = SPREAD_SCALE) -> Column:
    """Logistic win probability of a predicted home margin."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-col_(spread) / F.lit(float(scale))))


def clip_prob(p: Column | str, eps: float = 1e-7) -> Column:
    return F.least(F.greatest(col_(p), F.lit(eps)), F.lit(1.0 - eps))


def in_window(ts: Column | str,
              start: tuple[int, int] = (3, 14),
              end: tuple[int, int] = (4, 7)) -> Column:
    """Whether a date's (month, day) lies in a yearly window, ends included.

    The default is the tournament window, 14 March to 7 April. A NULL date is
    outside.
    """
    c = col_(ts)
    md = F.month(c) * 100 + F.dayofmonth(c)
    lo = start[0] * 100 + start[1]
    hi = end[0] * 100 + end[1]
    inside = (md >= lo) & (md <= hi) if lo <= hi else (md >= lo) | (md <= hi)
    return F.coalesce(inside, F.lit(False))


def event_weight(ts: Column | str, weight: float = 3.0) -> Column:
    return F.when(in_window(ts), F.lit(float(weight))).otherwise(F.lit(1.0))


def confidence_tier(p: Column | str) -> Column:
    """LOCK, LEAN or TOSS-UP on the unrounded max(p, 1 - p)."""
    m = F.greatest(col_(p), F.lit(1.0) - col_(p))
    return (F.when(m >= LOCK_THRESHOLD, "LOCK")
            .when(m >= LEAN_THRESHOLD, "LEAN")
            .otherwise("TOSS-UP"))


def expected_total(pace_a: Column | str, pace_b: Column | str) -> Column:
    """Mean of two conference paces, the default total if either is missing."""
    return F.coalesce((col_(pace_a) + col_(pace_b)) / 2.0, F.lit(DEFAULT_TOTAL))


def round_name(r: Column | str) -> Column:
    """Display name of a round number, empty text outside 0 to 6."""
    pairs = []
    for i, name in enumerate(ROUND_NAMES):
        pairs += [F.lit(i), F.lit(name)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), col_(r)), F.lit(""))


def last_word(name: Column | str) -> Column:
    return F.element_at(F.split(F.trim(col_(name)), r"\s+"), -1)


def spread_label(home_name: Column | str, away_name: Column | str,
                 spread: Column | str) -> Column:
    """Favourite's last name word, `` -`` and the absolute spread to one place.

    The home side is the favourite when the spread is zero or more.
    """
    s = col_(spread)
    fav = F.when(s >= 0, col_(home_name)).otherwise(col_(away_name))
    return F.format_string("%s -%.1f", last_word(fav), F.abs(s))


def percent_text(p: Column | str) -> Column:
    """A probability as a percentage with one decimal and ``%``, ``N/A`` if NULL."""
    v = F.bround(col_(p) * 100.0, 1)
    return F.coalesce(F.format_string("%.1f%%", v), F.lit("N/A"))
