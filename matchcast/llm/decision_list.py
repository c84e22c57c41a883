"""Quality rules learned as a decision list and applied as Spark conditions.

Sequential covering: each rule starts empty and grows by the threshold that
gains most information about rejected documents, until it covers no accepted
one; it is then pruned on rows that it did not grow on. The rows it covers are
set aside and the next rule is learned, until no rule is accurate enough. The
list is read in order: the first condition that holds decides.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled rows that one list is learned from at most.
SAMPLE_ROWS = 20_000
CUTS = 64


@dataclass(frozen=True)
class Rule:
    """A conjunction of (statistic, operator, threshold) and how exact it was on unseen rows."""

    terms: tuple[tuple[str, str, float], ...]
    precision: float

    def holds(self, rows: dict[str, np.ndarray]) -> np.ndarray:
        out = np.ones(len(next(iter(rows.values()))), bool)
        for name, sign, cut in self.terms:
            out &= rows[name] >= cut if sign == ">=" else rows[name] <= cut
        return out

    def condition(self) -> str:
        """The rule as a Spark SQL condition."""
        return " AND ".join(f"`{name}` {sign} {cut!r}D" for name, sign, cut in self.terms)


def _gain(p: np.ndarray, n: np.ndarray, p0: float, n0: float) -> np.ndarray:
    """Information gained about positives when a condition leaves p of p0 and n of n0."""
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = p * (np.log2(p / (p + n)) - np.log2(p0 / (p0 + n0)))
    return np.where(p > 0, gain, -np.inf)


def _grow(rows: dict[str, np.ndarray], bad: np.ndarray, most: int) -> list[tuple[str, str, float]]:
    terms, left = [], np.ones(len(bad), bool)
    while len(terms) < most and (left & ~bad).any():
        p0, n0 = (left & bad).sum(), (left & ~bad).sum()
        best = (1e-9, None)
        for name, values in rows.items():
            cuts = np.unique(np.quantile(values[left & bad], np.linspace(0, 1, CUTS), method="nearest"))
            own, hit = np.sort(values[left & bad]), np.sort(values[left & ~bad])
            for sign, p, n in ((">=", p0 - np.searchsorted(own, cuts), n0 - np.searchsorted(hit, cuts)),
                               ("<=", np.searchsorted(own, cuts, "right"), np.searchsorted(hit, cuts, "right"))):
                gain = _gain(p.astype(float), n.astype(float), p0, n0)
                k = int(gain.argmax())
                if gain[k] > best[0]:
                    best = (gain[k], (name, sign, float(cuts[k])))
        if best[1] is None:
            break
        terms.append(best[1])
        left &= Rule((best[1],), 0).holds(rows)
    return terms


def learn_rules(rows: dict[str, np.ndarray], bad: np.ndarray, most_rules: int = 12, most_terms: int = 4,
                least_precision: float = 0.9, seed: int = 11) -> list[Rule]:
    """Learns rules for the rows marked bad from columns of statistics."""
    rules: list[Rule] = []
    left = np.ones(len(bad), bool)
    random = np.random.default_rng(seed)
    grows = random.random(len(bad)) < 2 / 3
    while len(rules) < most_rules and (left & grows & bad).sum() >= 3:
        terms = _grow({k: v[left & grows] for k, v in rows.items()}, bad[left & grows], most_terms)
        check = {k: v[left & ~grows] for k, v in rows.items()}

        def worth(part):
            held = Rule(tuple(part), 0).holds(check)
            p, n = (held & bad[left & ~grows]).sum(), (held & ~bad[left & ~grows]).sum()
            return (p - n) / max(1, p + n), p, (p + 1) / (p + n + 2)

        if not terms:
            break
        best = max((terms[:k] for k in range(len(terms), 0, -1)), key=worth)
        rule = Rule(tuple(best), float(worth(best)[2]))
        covered = rule.holds(rows) & left
        exact = (covered & bad).sum() / max(1, covered.sum())
        if exact < least_precision or worth(best)[1] == 0:
            break
        rules.append(rule)
        left &= ~covered
    return rules


def learn_decision_list(labelled: DataFrame, statistics: list[str], label: str, row_id: str) -> list[Rule]:
    """Learns rules for rows labelled 0 from numeric columns of a labelled frame.

    At most SAMPLE_ROWS rows are read, those with the lowest hash of their id.
    Rows with a null label are left out and null statistics count as zero.
    """
    sample = labelled.where(F.col(label).isNotNull()).orderBy(F.xxhash64(row_id), row_id).limit(SAMPLE_ROWS) \
        .select(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in statistics],
                F.col(label).cast("int").alias("label_")).toPandas()
    if sample.empty:
        return []
    return learn_rules({c: sample[c].to_numpy() for c in statistics}, sample["label_"].to_numpy() == 0)


def keeps(rules: list[Rule]) -> Column:
    """The decision list as one ordered conditional: false where a rule rejects, else true."""
    if not rules:
        return F.lit(True)
    chain = " ".join(f"WHEN {r.condition()} THEN false" for r in rules)
    return F.expr(f"CASE {chain} ELSE true END")
