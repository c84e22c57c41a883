"""Team, conference and game features.

The team-season dimension (shooting, standings, poll ranks) is built once and
joined to games twice, once per side. Conference pace, depth and strength come
from a single conditional aggregate over per-side game rows, so the three
statistics cost one shuffle instead of three group-bys and two outer joins.

Dimension joins are left to the planner: with adaptive execution on, Spark
broadcasts a side only after measuring it below the broadcast threshold and
otherwise keeps a shuffled sort-merge join, so nothing here assumes the
team-season table stays small.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchcast.functions.columns import event_weight, in_window
from matchcast.operators import normalize as N

# Polls kept as features and their column names.
POLL_COLUMNS = {"ap": "ap_rank", "coach": "coach_rank"}

# Rank given to a team missing from a poll, and the cutoff for "ranked".
UNRANKED = 26.0
RANKED_CUTOFF = 25

# Team-season feature bases, in model order.
TEAM_FEATURE_BASES = [
    "fg_pct", "fg3_pct", "ft_pct", "win_percentage", "conference_win_percentage",
    "home_wins", "home_losses", "away_wins", "away_losses",
    "conference_wins", "conference_losses", "wins", "losses",
    "ap_rank", "coach_rank", "is_ranked", "playoff_seed",
]

# Conference feature bases, appended after the team bases.
CONFERENCE_FEATURE_BASES = ["conf_pace", "conf_strength", "conf_depth"]

STANDINGS_FEATURES = [
    "win_percentage", "conference_win_percentage", "home_wins", "home_losses",
    "away_wins", "away_losses", "conference_wins", "conference_losses", "playoff_seed",
]

# Columns of the team-season table that are identifiers or text, not stats.
NON_STAT_COLUMNS = {"team_id", "season", "college", "abbr", "conference_id", "conference_name"}


# ---------------------------------------------------------------- polls

def latest_ranks(rankings: DataFrame) -> DataFrame:
    """Each team's last non-NULL rank per season and poll.

    The latest week wins and a NULL week counts as later than any week; among
    rows of the same week the best (smallest) rank wins.
    """
    ranked = rankings.filter(F.col("rank").isNotNull())
    order = F.struct(F.col("week").isNull().alias("w_null"), F.col("week").alias("w"),
                     (-F.col("rank")).alias("neg_rank"))
    return (ranked.groupBy("team_id", "season", "poll").agg(F.max(order).alias("_m"))
            .select("team_id", "season", "poll", (-F.col("_m.neg_rank")).alias("rank")))


def poll_ranks(latest: DataFrame, polls: dict[str, str] | None = None) -> DataFrame:
    """Latest ranks of chosen polls as one column per poll, one row per team-season."""
    polls = polls or POLL_COLUMNS
    kept = latest.filter(F.col("poll").isin(list(polls)))
    aggs = [F.max(F.when(F.col("poll") == p, F.col("rank"))).alias(c) for p, c in polls.items()]
    return kept.groupBy("team_id", "season").agg(*aggs)


# ---------------------------------------------------------------- team features

def team_features(team_stats: DataFrame, standings: DataFrame, ranks: DataFrame) -> DataFrame:
    """Team-season feature rows: shooting totals, standings and poll ranks.

    One row per team-stat row; standings and ranks are left-joined on
    (team_id, season). A missing rank is 26, and ``is_ranked`` flags an AP rank
    of 25 or better.
    """
    std = standings.select("team_id", "season", *STANDINGS_FEATURES, "conference_name")
    joined = (team_stats.join(std, ["team_id", "season"], "left")
              .join(ranks, ["team_id", "season"], "left"))
    ap = F.coalesce(F.col("ap_rank").cast("double"), F.lit(UNRANKED))
    coach = F.coalesce(F.col("coach_rank").cast("double"), F.lit(UNRANKED))
    return joined.select(
        "team_id", "season", "college", "abbr", "conference_id", *N.TEAM_STAT_COUNTS,
        "fg_pct", "fg3_pct", "ft_pct", *STANDINGS_FEATURES,
        ap.alias("ap_rank"), coach.alias("coach_rank"),
        F.when(ap <= RANKED_CUTOFF, 1).otherwise(0).alias("is_ranked"),
        "conference_name")


def conference_membership(team_stats: DataFrame) -> DataFrame:
    """Distinct (team, season, conference) assignments with a known conference."""
    return (team_stats.filter(F.col("conference_id").isNotNull())
            .select("team_id", "season", "conference_id").distinct())


# ---------------------------------------------------------------- conference statistics

def tag_conference_games(games: DataFrame, membership: DataFrame) -> DataFrame:
    """Completed games with each side's conference and a conference-game flag.

    A game is a conference game only when both conferences are known and equal;
    an unknown side makes it a non-conference game.
    """
    home = membership.select(F.col("team_id").alias("home_team_id"), "season",
                             F.col("conference_id").alias("home_conference_id"))
    away = membership.select(F.col("team_id").alias("away_team_id"), "season",
                             F.col("conference_id").alias("away_conference_id"))
    tagged = (games.join(home, ["home_team_id", "season"], "left")
              .join(away, ["away_team_id", "season"], "left"))
    same = F.col("home_conference_id") == F.col("away_conference_id")
    return tagged.withColumn("is_conf_game", F.coalesce(same, F.lit(False)))


def participant_rows(games: DataFrame, keep: tuple[str, ...] = ("id", "season")) -> DataFrame:
    """Each completed game twice, once from each side's point of view, with the game's ``keep`` columns.

    Built from one scan with ``inline`` over a two-element array; a tie is a
    loss for both sides.
    """
    def side(is_home: bool, own: str, other: str):
        return F.struct(
            F.col(f"{own}_team_id").alias("team_id"),
            F.col(f"{other}_team_id").alias("opponent_id"),
            F.lit(is_home).alias("is_home"),
            F.col(f"{own}_score").alias("own_score"),
            F.col(f"{other}_score").alias("other_score"))

    rows = games.select(*keep, F.inline(F.array(side(True, "home", "away"),
                                                         side(False, "away", "home"))))
    return rows.withColumn(
        "win", F.when(F.col("own_score") > F.col("other_score"), 1).otherwise(0))


def conference_stats(tagged: DataFrame) -> DataFrame:
    """Pace, depth and strength of every conference-season in one aggregate.

    Over per-side rows of tagged games: conference games count once (home
    side) for ``conf_pace`` (mean total) and ``conf_depth`` (mean margin);
    non-conference games count each side with a known conference for
    ``conf_strength`` (mean win). ``games`` and ``sides`` count the rows used.
    """
    def side(is_home: bool, own: str, other: str):
        return F.struct(
            F.col(f"{own}_conference_id").alias("conference_id"),
            F.lit(is_home).alias("is_home"),
            F.when(F.col(f"{own}_score") > F.col(f"{other}_score"), 1).otherwise(0).alias("win"))

    sides = (tagged.select("season", "is_conf_game", "total_score", "abs_margin",
                           F.inline(F.array(side(True, "home", "away"), side(False, "away", "home"))))
             .filter(F.col("conference_id").isNotNull()))
    conf_game = F.col("is_conf_game") & F.col("is_home")
    non_conf = ~F.col("is_conf_game")
    return sides.groupBy("conference_id", "season").agg(
        F.avg(F.when(conf_game, F.col("total_score"))).alias("conf_pace"),
        F.avg(F.when(conf_game, F.col("abs_margin"))).alias("conf_depth"),
        F.count_if(conf_game).alias("games"),
        F.avg(F.when(non_conf, F.col("win"))).alias("conf_strength"),
        F.count_if(non_conf).alias("sides"))


def conference_pace_depth(stats: DataFrame) -> DataFrame:
    """Mean total and mean margin of conference games per conference-season."""
    return (stats.filter(F.col("games") > 0)
            .select("conference_id", "season", "conf_pace", "conf_depth", "games"))


def conference_strength(stats: DataFrame) -> DataFrame:
    """Non-conference win rate per conference-season."""
    return (stats.filter(F.col("sides") > 0)
            .select("conference_id", "season", "conf_strength", "sides"))


def conference_features(features: DataFrame, stats: DataFrame) -> DataFrame:
    """Every team-season with its conference's pace, strength and depth."""
    s = stats.select("conference_id", "season", "conf_pace", "conf_strength", "conf_depth")
    return (features.select("team_id", "season", "conference_id")
            .join(s, ["conference_id", "season"], "left")
            .select("team_id", "season", "conference_id", "conf_pace", "conf_strength",
                    "conf_depth"))


# ---------------------------------------------------------------- game-level features

def stat_columns(features: DataFrame) -> list[str]:
    """Numeric stat columns of a team-season table, in table order."""
    return [f.name for f in features.schema.fields
            if f.name not in NON_STAT_COLUMNS and isinstance(f.dataType, T.NumericType)]


def differentials(df: DataFrame, stats: list[str]) -> DataFrame:
    """Adds ``diff_x = home_x - away_x`` for each stat present on both sides."""
    present = set(df.columns)
    return df.withColumns({f"diff_{s}": F.col(f"home_{s}") - F.col(f"away_{s}")
                           for s in stats if f"home_{s}" in present and f"away_{s}" in present})


def join_sides(games: DataFrame, features: DataFrame, stats: list[str]) -> DataFrame:
    """Joins a team-season table to games twice, as ``home_*`` and ``away_*``.

    Unmatched games stay, with NULL features.
    """
    def side(prefix: str):
        return features.select(F.col("team_id").alias(f"{prefix}_team_id"), "season",
                               *[F.col(s).alias(f"{prefix}_{s}") for s in stats])

    return (games.join(side("home"), ["home_team_id", "season"], "left")
            .join(side("away"), ["away_team_id", "season"], "left"))


#: Parts that each season's teams are dealt into, on either side, by ``join_sides_at_once``.
SIDE_PARTS = 4


def _matches(known: pa.Array, teams: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """A left join of teams with sorted known ones: each result's place in ``teams`` and in ``known``, NULL without a match."""
    ids, wanted = known.to_numpy(), teams.fill_null(0).to_numpy()
    first = np.searchsorted(ids, wanted)
    found = np.where(teams.is_valid().to_numpy(zero_copy_only=False), np.searchsorted(ids, wanted, "right") - first, 0)
    count = np.maximum(found, 1)
    rows = np.repeat(np.arange(len(wanted)), count)
    at = np.arange(len(rows)) - (np.cumsum(count) - count - first)[rows]
    return rows, pa.array(at, mask=found[rows] == 0)


def join_sides_at_once(games: DataFrame, features: DataFrame, stats: list[str]) -> DataFrame:
    """``join_sides`` for many games, which are shuffled once, before they carry any statistics.

    A game goes to the place of its season, its home team's part and its away
    team's part. Team-seasons are far fewer, so each is sent to all places where
    it may be needed. There they come first, and the games after them, in order of
    their home team, so a stored result repeats few values. A task holds the
    statistics of one place at a time.
    """
    place = ["season", "home_part", "away_part"]
    sides = {"home": "away", "away": "home"}

    def part(team: str):
        return F.pmod(F.hash(F.col(team).cast("long")), F.lit(SIDE_PARTS))

    rows = games.select("season", part("home_team_id").alias("home_part"), part("away_team_id").alias("away_part"),
                        F.lit("game").alias("kind"), F.col("home_team_id").cast("long").alias("team"),
                        F.struct(*games.columns).alias("game"))
    known = features.where("season IS NOT NULL AND team_id IS NOT NULL")
    for side, other in sides.items():
        rows = rows.unionByName(known.select(
            "season", part("team_id").alias(f"{side}_part"),
            F.explode(F.sequence(F.lit(0), F.lit(SIDE_PARTS - 1))).alias(f"{other}_part"),
            F.lit(side).alias("kind"), F.col("team_id").cast("long").alias("team"), F.struct(*stats).alias("stats")),
            allowMissingColumns=True)

    def join(batches):
        here, held, ready = None, {}, False
        for batch in batches:
            keys = list(zip(*(batch.column(c).to_pylist() for c in [*place, "kind"])))
            bounds = [0, *[i for i in range(1, len(keys)) if keys[i] != keys[i - 1]], len(keys)]
            for lo, hi in zip(bounds, bounds[1:]):
                if lo == hi:
                    continue
                run, (*at, kind) = batch.slice(lo, hi - lo), keys[lo]
                if at != here:
                    here, held, ready = at, {side: [] for side in sides}, False
                if kind in sides:
                    held[kind].append(run.select(["team", "stats"]))
                    continue
                for side in () if ready else sides:
                    table = pa.Table.from_batches(held[side], run.select(["team", "stats"]).schema)
                    held[side] = [column.combine_chunks() for column in table.columns]
                ready = True
                yield joined(run.column("game"), *held.values())

    def joined(game, home, away):
        of_home, home_at = _matches(home[0], game.field("home_team_id").cast(pa.int64()))
        of_away, away_at = _matches(away[0], game.field("away_team_id").cast(pa.int64()).take(pa.array(of_home)))
        found = game.take(pa.array(of_home[of_away])), home[1].take(home_at.take(pa.array(of_away))), away[1].take(away_at)
        return pa.RecordBatch.from_arrays([column for part in found for column in part.flatten()], schema.names)

    schema = T.StructType([*games.schema, *[T.StructField(f"{side}_{s}", features.schema[s].dataType) for side in sides for s in stats]])
    return rows.repartition(*place).sortWithinPartitions(*place, F.col("kind") == "game", "kind", "team") \
        .mapInArrow(join, schema)


def game_dataset(games: DataFrame, features: DataFrame) -> DataFrame:
    """Completed games with both sides' team-season stats and their differences."""
    stats = stat_columns(features)
    return differentials(join_sides_at_once(games, features, stats), stats)


def candidate_features(columns: list[str],
                       bases: list[str] | None = None) -> list[str]:
    """``home_x``, ``away_x`` and ``diff_x`` for each base, in order, if present."""
    bases = bases or TEAM_FEATURE_BASES + CONFERENCE_FEATURE_BASES
    present = set(columns)
    return [f"{side}_{b}" for b in bases for side in ("home", "away", "diff")
            if f"{side}_{b}" in present]


def align_features(rows: DataFrame, key: str, medians: dict[str, float], absent: frozenset[str] = frozenset()) -> DataFrame:
    """Scoring rows in a trained model's feature order, with missing values filled.

    ``medians`` holds the model's features in order with their training medians.
    A feature that ``rows`` lacks, or that is named in ``absent``, counts as NULL, and
    each NULL becomes the median; ``filled`` counts them. Other columns are dropped.
    """
    known = set(rows.columns) - absent
    values = [F.col(f).cast("double") if f in known else F.lit(None).cast("double") for f in medians]
    return rows.select(
        key, F.array(*map(F.lit, medians)).cast("array<string>").alias("feature_names"),
        F.array(*[F.coalesce(v, F.lit(m)) for v, m in zip(values, medians.values())]).cast("array<double>").alias("features"),
        sum((v.isNull().cast("int") for v in values), F.lit(0)).alias("filled"))


def null_shares(df: DataFrame, cols: list[str]) -> DataFrame:
    """NULL share of each column as one row per column (one aggregate pass)."""
    shares = df.agg(*[F.avg(F.col(c).isNull().cast("double")).alias(c) for c in cols])
    stack = ", ".join(f"'{c}', `{c}`" for c in cols)
    return shares.selectExpr(f"stack({len(cols)}, {stack}) AS (column, null_share)")


def drop_sparse(df: DataFrame, cols: list[str], threshold: float = 0.6) -> DataFrame:
    """Each candidate column's NULL share and whether it reaches the drop threshold."""
    return null_shares(df, cols).withColumn("dropped", F.col("null_share") >= threshold)


def event_weights(games: DataFrame, weight: float = 3.0) -> DataFrame:
    """Tournament-window flag and training weight of each completed game."""
    return games.select("id", "season", in_window("date").alias("is_tournament"),
                        event_weight("date", weight).alias("weight"))


def temporal_split(games: DataFrame, target: int = 2024) -> DataFrame:
    """Train (before the target season), validation (from it) and holdout flags.

    The holdout is the target season's tournament-window games.
    """
    s = F.col("season")
    return games.select("id", "season", (s < target).alias("in_train"),
                        (s >= target).alias("in_validation"),
                        ((s == target) & in_window("date")).alias("in_holdout"))


def fold_cutoffs(games: DataFrame, n: int = 5) -> DataFrame:
    """The last ``min(n, seasons - 1)`` seasons as fold cutoffs, oldest as fold 0.

    Works on the distinct seasons only, so the window sees one row per season.
    """
    seasons = games.select("season").filter(F.col("season").isNotNull()).distinct()
    desc = Window.orderBy(F.col("season").desc())
    ranked = seasons.withColumns({"r": F.row_number().over(desc),
                                  "n_seasons": F.count(F.lit(1)).over(Window.partitionBy())})
    k = F.least(F.lit(n), F.col("n_seasons") - 1)
    return (ranked.filter(F.col("r") <= k)
            .select((k - F.col("r")).cast("int").alias("fold"),
                    F.col("season").alias("cutoff_season")))


def expanding_folds(games: DataFrame, n: int = 5) -> DataFrame:
    """Expanding-window folds: per fold, earlier seasons train and the cutoff tests.

    The cutoff table has at most ``n`` rows, so it is broadcast into the range
    join on ``season <= cutoff``.
    """
    cut = F.broadcast(fold_cutoffs(games, n))
    g = games.select("id", "season")
    joined = g.join(cut, g["season"] <= cut["cutoff_season"], "inner")
    return joined.select(
        "fold", "cutoff_season", "id",
        F.when(F.col("season") < F.col("cutoff_season"), "train").otherwise("test").alias("role"))


def total_score_quantiles(games: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of combined scores per season, with exact counts.

    ``percentile_approx`` keeps a bounded sketch per season and merges sketches
    map-side, so a season of any size costs fixed memory; its rank error is at
    most ``1 / accuracy`` of the count.
    """
    q = F.percentile_approx("total_score", [0.25, 0.5, 0.75], accuracy)
    return (games.groupBy("season")
            .agg(F.count(F.lit(1)).alias("n_games"), q.alias("q"))
            .select("season", "n_games", F.col("q")[0].cast("double").alias("q25"),
                    F.col("q")[1].cast("double").alias("q50"),
                    F.col("q")[2].cast("double").alias("q75")))


def dataset_profile(wide: DataFrame, names: list[str], tournament_weight: float = 3.0) -> DataFrame:
    """Row counts and each kept feature's non-NULL count and range, one aggregate pass."""
    aggs = [F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("weight") == tournament_weight).alias("tournament_rows")]
    for i, n in enumerate(names):
        aggs += [F.count(n).alias(f"n{i}"), F.min(n).alias(f"lo{i}"), F.max(n).alias(f"hi{i}")]
    one = wide.agg(*aggs)
    stack = ", ".join(f"'{n}', n{i}, lo{i}, hi{i}" for i, n in enumerate(names))
    return one.selectExpr(
        "rows", "tournament_rows",
        f"stack({len(names)}, {stack}) AS (feature, non_null, min, max)").select(
        "feature", "rows", "tournament_rows", "non_null",
        F.col("min").cast("double").alias("min"), F.col("max").cast("double").alias("max"))


# ---------------------------------------------------------------- player depth

# Minutes per game from which a player counts as part of the rotation.
ROTATION_MINUTES = 10.0


def player_depth_features(raw_players: DataFrame) -> DataFrame:
    """Scoring concentration and rotation depth per team-season from player lines.

    Each (player, team, season) keeps its newest line by ``fetched_at`` (ties
    broken by points, minutes text, games played). Rows without a player id
    are dropped; a NULL points or minutes value leaves the player counted but
    out of that measure. Columns: ``players``, ``rotation_players`` (at least
    ``ROTATION_MINUTES`` minutes per game), ``team_points`` (sum of per-game
    points), ``top_scorer_share`` (largest scorer over the sum),
    ``scoring_concentration`` (sum of squared shares, 1 for a one-man team)
    and ``effective_scorers`` (its inverse). Shares are NULL when the team has
    no points. Every measure is an algebraic aggregate, so Spark combines it
    map-side and a team-season with very many lines costs no more memory.
    """
    lines = raw_players.select(
        F.col("player.id").alias("player_id"), F.col("team.id").alias("team_id"), "season",
        "fetched_at", "pts", "min", "games_played").filter(F.col("player_id").isNotNull())
    latest = N.latest_per_key(lines, ["player_id", "team_id", "season"])
    minutes = F.expr("try_cast(trim(min) AS DOUBLE)")
    pts = F.col("pts")
    agg = latest.groupBy("team_id", "season").agg(
        F.count(F.lit(1)).alias("players"),
        F.count_if(minutes >= ROTATION_MINUTES).alias("rotation_players"),
        F.sum(pts).alias("team_points"),
        F.max(pts).alias("_top"),
        F.sum(pts * pts).alias("_sq"))
    total = F.when(F.col("team_points") > 0, F.col("team_points"))
    hhi = F.col("_sq") / (total * total)
    return agg.select(
        "team_id", "season", "players", "rotation_players", "team_points",
        (F.col("_top") / total).alias("top_scorer_share"),
        hhi.alias("scoring_concentration"),
        (F.lit(1.0) / hhi).alias("effective_scorers"))
