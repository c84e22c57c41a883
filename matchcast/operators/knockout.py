"""Knockout brackets: structure, entrants and exact advancement probabilities.

Every operator takes the flat slot table (one row per game slot, keyed by
``bracket_id``), so one job handles a table of many tournaments. Windows are
always partitioned by bracket, and within a bracket by team or region, so no
window ever sees more than one tournament.

Advancement is computed exactly rather than sampled. Each entrant sits at a
leaf position of the bracket tree (two play-in teams share one leaf). Two
teams meet at the level of the highest bit in which their positions differ,
and level 0 is the play-in. Round by round, a team's chance to advance is its
chance to be there times the sum, over the teams it can meet at that level, of
their chance to be there times its win probability against them; a team with
no possible opponent (a bye or walkover) advances for sure.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchcast.functions.columns import percent_text
from matchcast.operators.scoring import valid_team
from matchcast.session import cut_lineage

# Stages reported per entrant: 1 = in the main draw (last 64) ... 7 = champion.
STAGE_COLUMNS = ["p_r64", "p_r32", "p_r16", "p_r8", "p_r4", "p_final", "p_champion"]

# Rounds of the main draw, after the play-ins.
MAIN_ROUNDS = 6

# Shape of a complete bracket.
MIN_PLAYINS = 4
MIN_FIRST_ROUND = 32
MIN_REGIONS = 4
GAMES_PER_REGION = 8
SEEDS = 16

# Probability-sum checks: name, stage column, expected total, tolerance.
AUDIT_CHECKS = [
    ("champion", "p_champion", 1.0, 0.05),
    ("final_four", "p_r4", 4.0, 0.2),
    ("first_round", "p_r64", 64.0, 1.0),
]

FIRST_FOUR = "First Four"


def _open(c: str) -> F.Column:
    return ~valid_team(c)


def region_of(location: str = "bracket_location") -> F.Column:
    """Region index of a first-round slot, from its location (8 slots per region)."""
    return F.floor((F.col(location) - 1) / GAMES_PER_REGION).cast("int")


def first_round(bracket: DataFrame) -> DataFrame:
    return bracket.filter(F.col("round") == 1)


# ---------------------------------------------------------------- structure

def bracket_profile(bracket: DataFrame) -> DataFrame:
    """Games and open sides per bracket, round and (first round only) region."""
    region = F.when(F.col("round") == 1, region_of())
    return (bracket.groupBy("bracket_id", "round", region.alias("region"))
            .agg(F.count(F.lit(1)).alias("games"),
                 F.count_if(_open("home_team_id")).alias("open_home"),
                 F.count_if(_open("away_team_id")).alias("open_away")))


def first_round_sides(bracket: DataFrame) -> DataFrame:
    """Filled first-round sides: one row per slot side with a team."""
    def side(is_home: bool, p: str):
        return F.struct(F.col(f"{p}_team_id").alias("team_id"),
                        F.col(f"{p}_team_name").alias("team_name"),
                        F.col(f"{p}_seed").alias("seed"), F.lit(is_home).alias("is_home"))

    rows = first_round(bracket).select(
        "bracket_id", "game_id", "bracket_location",
        F.inline(F.array(side(True, "home"), side(False, "away"))))
    return rows.filter(valid_team("team_id"))


def missing_seeds(bracket: DataFrame) -> DataFrame:
    """Seeds 1-16 that no filled first-round side of a bracket carries."""
    seen = first_round_sides(bracket).filter(F.col("seed").isNotNull()) \
        .select("bracket_id", "seed").distinct()
    wanted = bracket.select("bracket_id").distinct().select(
        "bracket_id", F.explode(F.sequence(F.lit(1), F.lit(SEEDS))).alias("seed"))
    return wanted.join(seen, ["bracket_id", "seed"], "left_anti")


def bracket_participants(bracket: DataFrame) -> DataFrame:
    """Distinct teams on any side of any slot of each bracket."""
    sides = bracket.select("bracket_id", F.explode(
        F.array("home_team_id", "away_team_id")).alias("team_id"))
    return sides.filter(valid_team("team_id")).distinct()


def active_playins(bracket: DataFrame) -> DataFrame:
    """Play-in games neither of whose teams appears in the bracket's first round."""
    r1 = first_round_sides(bracket).select("bracket_id", "team_id").distinct()
    r0 = bracket.filter(F.col("round") == 0).select(
        "bracket_id", "game_id", "bracket_location", "home_team_id", "away_team_id",
        "home_seed")
    home_seen = r1.withColumnRenamed("team_id", "home_team_id")
    away_seen = r1.withColumnRenamed("team_id", "away_team_id")
    return (r0.join(home_seen, ["bracket_id", "home_team_id"], "left_anti")
            .join(away_seen, ["bracket_id", "away_team_id"], "left_anti")
            .select("bracket_id", "game_id", "bracket_location", "home_team_id",
                    "away_team_id", "home_seed"))


def assign_playins(bracket: DataFrame, playins: DataFrame | None = None) -> DataFrame:
    """Pairs the i-th active play-in with the i-th first-round slot that has an open side.

    Both are numbered by location within the bracket (position, not seed); a
    surplus on either side is left with the other id NULL.
    """
    playins = playins if playins is not None else active_playins(bracket)
    by_loc = Window.partitionBy("bracket_id").orderBy("bracket_location", "game_id")
    p = playins.select("bracket_id", F.col("game_id").alias("playin_game_id"),
                       F.row_number().over(by_loc).alias("ordinal"))
    slots = first_round(bracket).filter(_open("home_team_id") | _open("away_team_id"))
    s = slots.select("bracket_id", F.col("game_id").alias("slot_game_id"),
                     F.row_number().over(by_loc).alias("ordinal"))
    return (p.join(s, ["bracket_id", "ordinal"], "full")
            .select("bracket_id", F.col("ordinal").cast("int").alias("ordinal"),
                    "playin_game_id", "slot_game_id"))


def bracket_positions(bracket: DataFrame) -> DataFrame:
    """Region, game index and leaf position of every first-round slot.

    The region comes from the location; regions are indexed among those the
    bracket populates, games by location within their region. The home side's
    leaf is ``16 * region_index + 2 * game_index`` and the away side's the next.
    """
    r1 = first_round(bracket).select("game_id", "bracket_id", "bracket_location",
                                     region_of().alias("region"))
    regions = Window.partitionBy("bracket_id").orderBy("region")
    games = Window.partitionBy("bracket_id", "region").orderBy("bracket_location", "game_id")
    ranked = r1.select(
        "game_id", "bracket_id",
        F.concat(F.lit("Region "), (F.col("region") + 1).cast("string")).alias("region_label"),
        (F.dense_rank().over(regions) - 1).cast("int").alias("region_index"),
        (F.row_number().over(games) - 1).cast("int").alias("game_index"))
    return ranked.withColumn(
        "position", (16 * F.col("region_index") + 2 * F.col("game_index")).cast("int"))


# ---------------------------------------------------------------- entrants

def entrant_slots(bracket: DataFrame, positions: DataFrame | None = None,
                  playins: DataFrame | None = None) -> DataFrame:
    """Each entrant with its name, seed, region and the slot that places it.

    Entrants are the filled first-round sides and both teams of every active
    play-in. The first occurrence by (round descending, location, home first)
    decides; active play-in teams get region ``First Four`` and the play-in's
    home seed.
    """
    positions = positions if positions is not None else bracket_positions(bracket)
    playins = playins if playins is not None else active_playins(bracket)
    r1 = (first_round_sides(bracket)
          .join(positions.select("game_id", "region_label"), "game_id", "left")
          .select("bracket_id", "team_id", "team_name", "seed",
                  F.col("region_label").alias("region"), F.lit(False).alias("playin_only"),
                  F.lit(1).alias("round"), "bracket_location", "is_home", "game_id"))

    def side(is_home: bool, p: str):
        return F.struct(F.col(f"{p}_team_id").alias("team_id"),
                        F.col(f"{p}_team_name").alias("team_name"),
                        F.lit(is_home).alias("is_home"))

    pl = (bracket.join(playins.select("game_id"), "game_id", "left_semi")
          .select("bracket_id", "game_id", "bracket_location", "home_seed",
                  F.inline(F.array(side(True, "home"), side(False, "away"))))
          .filter(valid_team("team_id"))
          .select("bracket_id", "team_id", "team_name", F.col("home_seed").alias("seed"),
                  F.lit(FIRST_FOUR).alias("region"), F.lit(True).alias("playin_only"),
                  F.lit(0).alias("round"), "bracket_location", "is_home", "game_id"))
    sides = r1.unionByName(pl)
    first = F.min(F.struct(
        (-F.col("round")).alias("neg_round"), F.col("bracket_location").alias("loc"),
        (~F.col("is_home")).alias("away_first"), "team_name", "seed", "region", "playin_only",
        "game_id", "is_home"))
    return (sides.groupBy("bracket_id", "team_id").agg(first.alias("f"))
            .select("bracket_id", "team_id", "f.team_name", "f.seed", "f.region",
                    "f.playin_only", "f.game_id", "f.is_home"))


def entrants(slots: DataFrame) -> DataFrame:
    return slots.select("bracket_id", "team_id", "team_name", "seed", "region", "playin_only")


def all_pairs(entrant_rows: DataFrame) -> DataFrame:
    """Every unordered pair of entrants within each bracket (``team_a < team_b``).

    The join is on the bracket id; a bracket's field is bounded by its shape
    (at most 64 leaves, each holding one team or one play-in pair).
    """
    a = entrant_rows.select("bracket_id", F.col("team_id").alias("team_a"))
    b = entrant_rows.select("bracket_id", F.col("team_id").alias("team_b"))
    return a.join(b, "bracket_id").filter(F.col("team_a") < F.col("team_b"))


def mirrored(pair_probs: DataFrame) -> DataFrame:
    """Adds the reverse orientation ``(b, a, 1 - p)`` to pair probabilities."""
    rev = pair_probs.select("bracket_id", F.col("team_b").alias("team_a"),
                            F.col("team_a").alias("team_b"), (1.0 - F.col("p")).alias("p"))
    return pair_probs.unionByName(rev)


# ---------------------------------------------------------------- advancement

def entrant_leaves(slots: DataFrame, positions: DataFrame, assignments: DataFrame,
                   bracket: DataFrame) -> DataFrame:
    """Each entrant's leaf position, or NULL for a play-in with no slot.

    First-round teams take their side's leaf. Teams of an assigned play-in
    share the open side of its slot (home first); ``unit`` identifies the
    play-in pair so that unplaced play-in teams still meet each other.
    """
    pos = positions.select("game_id", "position")
    r1 = (slots.filter(~F.col("playin_only")).join(pos, "game_id", "left")
          .select("bracket_id", "team_id", "playin_only",
                  (F.col("position") + F.when(F.col("is_home"), 0).otherwise(1)).alias("leaf"),
                  F.lit(None).cast("long").alias("unit")))
    slot_open = (first_round(bracket).join(pos, "game_id")
                 .select(F.col("game_id").alias("slot_game_id"),
                         (F.col("position") + F.when(_open("home_team_id"), 0).otherwise(1))
                         .alias("open_leaf")))
    placed = assignments.filter(F.col("playin_game_id").isNotNull()).join(
        slot_open, "slot_game_id", "left").select(F.col("playin_game_id").alias("game_id"),
                                                  "open_leaf")
    pl = (slots.filter(F.col("playin_only")).join(placed, "game_id", "left")
          .select("bracket_id", "team_id", "playin_only", F.col("open_leaf").alias("leaf"),
                  F.col("game_id").alias("unit")))
    return r1.unionByName(pl)


def meeting_level(leaf_a: F.Column, leaf_b: F.Column) -> F.Column:
    """Level at which two leaves meet: 0 for a shared leaf, else 1 + the top differing bit."""
    x = leaf_a.bitwiseXOR(leaf_b)
    level = F.when(x == 0, F.lit(0))
    for bit in range(31):
        level = level.when(x < (1 << (bit + 1)), F.lit(bit + 1))
    return level


class _Field:
    """One bracket's teams, the chance of each to beat each other and the level at which they meet."""

    def __init__(self, leaves: pd.DataFrame, pairs: pd.DataFrame):
        self.teams = leaves["team_id"].to_numpy()
        self.leaf = leaves["leaf"].fillna(-1).to_numpy().astype(np.int64)
        index = pd.Index(self.teams)
        at = index.get_indexer(pairs["team_a"]), index.get_indexer(pairs["team_b"])
        self.p = np.zeros((len(index), len(index)))
        self.level = np.full(self.p.shape, -1)
        self.p[at], self.level[at] = pairs["p"], pairs["level"]

    def chances(self, stages: int, winners: dict[int, list[int]] | None = None) -> np.ndarray:
        """Each team's chance to reach each stage; ``winners`` lists the teams (by number) known to have won in a round."""
        reach, out = np.ones(len(self.teams)), []
        for k in range(stages):
            rivals = self.level == k
            reach = reach * np.where(rivals.any(1), np.where(rivals, self.p, 0) @ reach, 1.0)
            if k:
                reach[self.leaf < 0] = 0
            for winner in (winners or {}).get(k, ()):
                reach[(self.leaf >> k) == (self.leaf[winner] >> k)] = 0
                reach[winner] = 1
            out.append(reach)
        return np.stack(out, 1)


def _per_bracket(leaves: DataFrame, pair_probs: DataFrame, compute, schema: str) -> DataFrame:
    """Runs ``compute(bracket_id, leaves, pairs)`` for each bracket, whose field is bounded by its shape.

    Pairs come with the level at which they meet; those that never do are left out.
    """
    leaves = cut_lineage(leaves, "leaves")
    a = leaves.select("bracket_id", F.col("team_id").alias("team_a"), F.col("leaf").alias("leaf_a"), F.col("unit").alias("unit_a"))
    b = leaves.select("bracket_id", F.col("team_id").alias("team_b"), F.col("leaf").alias("leaf_b"), F.col("unit").alias("unit_b"))
    level = F.when(F.col("leaf_a").isNotNull() & F.col("leaf_b").isNotNull(),
                   meeting_level(F.col("leaf_a"), F.col("leaf_b"))) \
        .when(F.col("unit_a") == F.col("unit_b"), F.lit(0))
    pairs = (pair_probs.join(a, ["bracket_id", "team_a"]).join(b, ["bracket_id", "team_b"])
             .select("bracket_id", "team_a", "team_b", "p", level.alias("level")).filter(F.col("level").isNotNull()))
    return leaves.withColumnRenamed("bracket_id", "bracket").groupBy("bracket").cogroup(pairs.groupBy("bracket_id")).applyInPandas(compute, schema)


def advancement_probabilities(leaves: DataFrame, pair_probs: DataFrame,
                              stages: int = 7) -> DataFrame:
    """Exact probability that each entrant reaches each stage, one row per stage > 0.

    ``pair_probs`` holds both orientations ``(bracket_id, team_a, team_b, p)``.
    Brackets are spread over tasks; within one, each round is a product of the
    pair matrix with the chances to be there.
    """
    def compute(key, teams, pairs):
        field = _Field(teams, pairs)
        chances = field.chances(stages)
        team, stage = np.nonzero(chances > 0)
        return pd.DataFrame({"bracket_id": key[0], "team_id": field.teams[team], "stage": stage + 1, "prob": chances[team, stage]})

    return _per_bracket(leaves, pair_probs, compute, "bracket_id long, team_id long, stage int, prob double")


def winner_id() -> F.Column:
    """The winning team's id of a finished slot: a side whose winner flag alone is true, otherwise the higher score."""
    home, away = (F.coalesce(F.col(f"{side}_winner"), F.lit(False)) for side in ("home", "away"))
    ahead = F.col("home_score") - F.col("away_score")
    return F.when(home & ~away, F.col("home_team_id")).when(away & ~home, F.col("away_team_id")) \
        .when(ahead > 0, F.col("home_team_id")).when(ahead < 0, F.col("away_team_id"))


def decided_winners(bracket: DataFrame) -> DataFrame:
    """Winners of finished main-draw games as (bracket_id, round, team_id)."""
    done = bracket.filter(F.col("round").between(1, MAIN_ROUNDS) & (F.lower(F.trim(F.col("status"))) == "post"))
    return done.select("bracket_id", "round", winner_id().alias("team_id")).filter(valid_team("team_id"))


def title_race(leaves: DataFrame, pair_probs: DataFrame, winners: DataFrame) -> DataFrame:
    """Every entrant's title chance before the tournament and after each round with a decided game.

    ``winners`` comes from ``decided_winners``. After round r, decided games up to
    that round are facts; all others are still forecasts, also within decided
    rounds. Only entrants with a place in the draw can have won.
    """
    won = winners.groupBy("bracket_id", "team_id").agg(F.bit_or(F.expr("shiftleft(1, round)")).alias("won"))
    leaves = leaves.join(won, ["bracket_id", "team_id"], "left").withColumn("won", F.coalesce("won", F.lit(0)))

    def compute(key, teams, pairs):
        field = _Field(teams, pairs)
        won = np.where(field.leaf >= 0, teams["won"], 0)
        facts = {k: np.flatnonzero(won >> k & 1).tolist() for k in range(1, MAIN_ROUNDS + 1) if (won >> k & 1).any()}
        rows = [pd.DataFrame({"bracket_id": key[0], "after_round": after, "team_id": field.teams, "p_champion": field.chances(
            MAIN_ROUNDS + 1, {k: facts[k] for k in facts if k <= after})[:, -1]}) for after in range(max(facts, default=0) + 1)]
        return pd.concat(rows)

    return _per_bracket(leaves, pair_probs, compute, "bracket_id long, after_round int, team_id long, p_champion double")


def best_bracket(leaves: DataFrame, pair_probs: DataFrame, points: tuple[float, ...] = (1, 2, 4, 8, 16, 32)) -> DataFrame:
    """The filled bracket with the highest expected score, one pick per game that has any team.

    ``points`` holds the score of a right pick per round. The best score with a
    team as a game's winner is its own expected points plus the best
    scores of the two games below, one of which it won; picks are read back from the final down.
    """
    def compute(key, teams, pairs):
        field = _Field(teams, pairs)
        chances = field.chances(len(points) + 1)
        placed = np.flatnonzero(field.leaf >= 0)
        leaf, chances = field.leaf[placed], chances[placed]
        value, best = np.zeros(len(placed)), {}
        for k, worth in enumerate(points, 1):
            other = [best[k - 1, game][0] if (k - 1, game) in best else 0.0 for game in (leaf >> (k - 1)) ^ 1]
            value = value + other + worth * chances[:, k]
            for team, game in enumerate(leaf >> k):
                best[k, game] = max(best.get((k, game), (-1.0, -1)), (value[team], team))
        picks = {}
        for k, game in sorted(best, reverse=True):
            above = picks.get((k + 1, game >> 1))
            picks[k, game] = above if above is not None and leaf[above] >> k == game else best[k, game][1]
        rows = [(key[0], k, game, field.teams[placed[team]], chances[team, k], points[k - 1] * chances[team, k])
                for (k, game), team in picks.items()]
        out = pd.DataFrame(rows, columns=["bracket_id", "round", "game", "pick_team_id", "prob", "expected_points"])
        return out.assign(expected_total=out["expected_points"].sum())

    return _per_bracket(leaves, pair_probs, compute, "bracket_id long, round int, game int, pick_team_id long, prob double, "
                                                     "expected_points double, expected_total double")


def advancement_table(long: DataFrame, entrant_rows: DataFrame) -> DataFrame:
    """One row per entrant with stage probabilities as columns (0 when absent).

    ``position`` numbers the rows per bracket by region, seed, then team id.
    """
    aggs = [F.coalesce(F.max(F.when(F.col("stage") == i + 1, F.col("prob"))), F.lit(0.0))
            .alias(c) for i, c in enumerate(STAGE_COLUMNS)]
    wide = long.groupBy("bracket_id", "team_id").agg(*aggs)
    table = entrant_rows.select("bracket_id", "team_id", "team_name", "seed", "region") \
        .join(wide, ["bracket_id", "team_id"], "left") \
        .fillna(0.0, subset=STAGE_COLUMNS)
    order = Window.partitionBy("bracket_id").orderBy(
        F.col("region").asc_nulls_last(), F.col("seed").asc_nulls_last(), "team_id")
    return table.withColumn("position", F.row_number().over(order).cast("int"))


def probability_audit(table: DataFrame) -> DataFrame:
    """Per bracket, stage sums against their expected totals; never fails."""
    sums = table.groupBy("bracket_id").agg(
        *[F.sum(col).alias(name) for name, col, _, _ in AUDIT_CHECKS])
    rows = ", ".join(f"'{name}', {name}, {exp}D, {tol}D" for name, _, exp, tol in AUDIT_CHECKS)
    long = sums.selectExpr(
        "bracket_id", f"stack({len(AUDIT_CHECKS)}, {rows}) AS (check, total, expected, tolerance)")
    return long.select("bracket_id", "check", "total", "expected",
                       (F.abs(F.col("total") - F.col("expected")) <= F.col("tolerance"))
                       .alias("passed"))


def top_contenders(table: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` likeliest champions per bracket, ties by team id."""
    order = Window.partitionBy("bracket_id").orderBy(F.col("p_champion").desc(), "team_id")
    return (table.withColumn("rank", F.row_number().over(order).cast("int"))
            .filter(F.col("rank") <= k)
            .select("bracket_id", "rank", "team_id", "p_champion"))


def forecast_view(table: DataFrame) -> DataFrame:
    """Display rows of a forecast, percentages to one place, in table order."""
    return table.select(
        "bracket_id", "team_id", "team_name", "seed", "region",
        percent_text("p_r32").alias("pct_r32"), percent_text("p_r16").alias("pct_r16"),
        percent_text("p_r4").alias("pct_r4"), percent_text("p_champion").alias("pct_champion"),
        F.col("position").alias("order"))


def bracket_view(bracket: DataFrame, positions: DataFrame | None = None,
                 name_width: int = 27) -> DataFrame:
    """Display rows: first-round games by region, then play-ins, numbered per bracket."""
    positions = positions if positions is not None else bracket_positions(bracket)
    rows = bracket.filter(F.col("round").isin(0, 1)).drop("region_label").join(
        positions.select("game_id", "region_label", "region_index"), "game_id", "left")
    section = F.when(F.col("round") == 1, F.col("region_label")).otherwise(F.lit(FIRST_FOUR))
    rank = F.when(F.col("round") == 1, F.col("region_index")).otherwise(F.lit(1 << 20))
    order = Window.partitionBy("bracket_id").orderBy(rank, "bracket_location", "game_id")

    def name(c):
        return F.coalesce(F.substring(F.col(c), 1, name_width), F.lit("TBD"))

    def seed(c):
        return F.coalesce(F.col(c).cast("string"), F.lit("?"))

    return rows.select(
        "bracket_id", F.row_number().over(order).cast("int").alias("line"),
        section.alias("section"), seed("home_seed").alias("home_seed"),
        name("home_team_name").alias("home_name"), seed("away_seed").alias("away_seed"),
        name("away_team_name").alias("away_name"))


def validate_bracket(bracket: DataFrame) -> DataFrame:
    """Shape checks per bracket, one row each, and whether the bracket is complete.

    Checks: play-ins, first-round games, regions, games in every region, seeds
    1-16 present; ``open_slots`` only reports the number of open first-round
    sides. ``detail`` is the observed count (missing seeds for ``seeds``).
    """
    ids = bracket.select("bracket_id").distinct()
    counts = bracket.groupBy("bracket_id").agg(
        F.count_if(F.col("round") == 0).alias("playins"),
        F.count_if(F.col("round") == 1).alias("first_round"),
        (F.count_if((F.col("round") == 1) & _open("home_team_id"))
         + F.count_if((F.col("round") == 1) & _open("away_team_id"))).alias("open_sides"))
    per_region = first_round(bracket).groupBy("bracket_id", region_of().alias("region")) \
        .agg(F.count(F.lit(1)).alias("n"))
    regions = per_region.groupBy("bracket_id").agg(
        F.count(F.lit(1)).alias("regions"), F.min("n").alias("min_region_games"))
    missing = missing_seeds(bracket).groupBy("bracket_id").agg(F.count(F.lit(1)).alias("missing"))
    t = (ids.join(counts, "bracket_id", "left").join(regions, "bracket_id", "left")
         .join(missing, "bracket_id", "left")
         .fillna(0, subset=["regions", "min_region_games", "missing"]))
    checks = [
        ("playins", F.col("playins") >= MIN_PLAYINS, F.col("playins")),
        ("first_round", F.col("first_round") >= MIN_FIRST_ROUND, F.col("first_round")),
        ("regions", F.col("regions") >= MIN_REGIONS, F.col("regions")),
        ("region_games", (F.col("regions") == 0) | (F.col("min_region_games") >= GAMES_PER_REGION),
         F.col("min_region_games")),
        ("seeds", F.col("missing") == 0, F.col("missing")),
        ("open_slots", F.lit(True), F.col("open_sides")),
    ]
    complete = None
    for name, ok, _ in checks[:-1]:
        complete = ok if complete is None else complete & ok
    structs = [F.struct(F.lit(n).alias("check"), ok.alias("passed"),
                        d.cast("int").alias("detail")) for n, ok, d in checks]
    return t.select("bracket_id", F.inline(F.array(*structs)), complete.alias("complete"))


# ---------------------------------------------------------------- upsets

def decided_first_round(bracket: DataFrame) -> DataFrame:
    """Finished first-round games as (winner, loser) rows with seeds and scores.

    The winner flag decides; where it is NULL the higher score does. A game
    counts as finished when its status is ``post`` and both scores are in.
    """
    done = bracket.filter((F.col("round") == 1)
                          & (F.lower(F.trim(F.col("status"))) == "post")
                          & F.col("home_score").isNotNull() & F.col("away_score").isNotNull()
                          & valid_team("home_team_id") & valid_team("away_team_id"))
    home_won = F.coalesce(F.col("home_winner"), F.col("home_score") > F.col("away_score"))
    fields = [("team_id", "team_id"), ("team_name", "name"), ("seed", "seed"), ("score", "score")]

    def side(role: str, first: str, second: str) -> list:
        return [F.when(home_won, F.col(f"{first}_{src}")).otherwise(F.col(f"{second}_{src}"))
                .alias(f"{role}_{dst}") for src, dst in fields]

    return done.select("bracket_id", "season", "game_id", "bracket_location",
                       *side("winner", "home", "away"), *side("loser", "away", "home"))


def first_round_upsets(games: DataFrame) -> DataFrame:
    """Decided first-round games that the worse (numerically higher) seed won."""
    return (games.filter(F.col("winner_seed") > F.col("loser_seed"))
            .withColumn("seed_gap", F.col("winner_seed") - F.col("loser_seed")))


# First-round upsets of the slot table, without the model's probability.
FIRST_ROUND_UPSETS_SQL = """
WITH done AS (
  SELECT *, coalesce(home_winner, home_score > away_score) AS home_won
  FROM bracket
  WHERE round = 1 AND lower(trim(status)) = 'post'
    AND home_score IS NOT NULL AND away_score IS NOT NULL
    AND home_team_id IS NOT NULL AND home_team_id <> 0
    AND away_team_id IS NOT NULL AND away_team_id <> 0
), sides AS (
  SELECT bracket_id, season, game_id, bracket_location,
         CASE WHEN home_won THEN home_team_id ELSE away_team_id END AS winner_team_id,
         CASE WHEN home_won THEN home_team_name ELSE away_team_name END AS winner_name,
         CASE WHEN home_won THEN home_seed ELSE away_seed END AS winner_seed,
         CASE WHEN home_won THEN home_score ELSE away_score END AS winner_score,
         CASE WHEN home_won THEN away_team_id ELSE home_team_id END AS loser_team_id,
         CASE WHEN home_won THEN away_team_name ELSE home_team_name END AS loser_name,
         CASE WHEN home_won THEN away_seed ELSE home_seed END AS loser_seed,
         CASE WHEN home_won THEN away_score ELSE home_score END AS loser_score
  FROM done
)
SELECT *, winner_seed - loser_seed AS seed_gap
FROM sides
WHERE winner_seed > loser_seed
"""
