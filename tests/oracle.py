"""Compare a Spark result with reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import math
from collections import Counter
import os

import duckdb
import pandas as pd

TABLES = ["game_feed", "team_season_feed", "standings_feed", "ranking_feed",
          "player_season_feed", "bracket_feed", "odds_feed"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, places) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, places)) for k, x in v.items()))
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), places)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "isoformat") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(records, places):
    out = [tuple(_norm(x, places) for x in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(df, sql: str, data_dir: str, places: int = 6, limit_diff: int = 5):
    """The Spark frame and the SQL give the same multiset of rows."""
    con = duck(data_dir)
    rel = con.sql(sql)
    expected_cols = [c.lower() for c in rel.columns]
    got_cols = [c.lower() for c in df.columns]
    assert got_cols == expected_cols, f"columns differ: {got_cols} vs {expected_cols}"
    expected = rows_of(rel.fetchall(), places)
    got = rows_of([tuple(r) for r in df.collect()], places)
    if Counter(got) != Counter(expected):
        cg, ce = Counter(got), Counter(expected)
        only_g, only_e = _unpaired(list((cg - ce).elements()), list((ce - cg).elements()),
                                   1.5 * 10.0 ** -places)
        if not only_g and not only_e:
            return
        only_g, only_e = only_g[:limit_diff], only_e[:limit_diff]
        raise AssertionError(
            f"{len(got)} rows vs {len(expected)} expected\nonly in spark: {only_g}\n"
            f"only in sql: {only_e}")


def _close(a, b, tol: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def _unpaired(got: list, expected: list, tol: float) -> tuple[list, list]:
    """Rows left after pairing each with a row of the other side equal up to one rounding unit.

    Rounding to fixed places can split two values a hair apart across a
    rounding boundary; such rows still pair here.
    """
    left = list(expected)
    rest = []
    for g in got:
        for i, e in enumerate(left):
            if _close(g, e, tol):
                del left[i]
                break
        else:
            rest.append(g)
    return rest, left
