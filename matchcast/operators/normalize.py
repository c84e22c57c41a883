"""Flatten landed feed records into clean tables.

Feeds land records as they arrive: nested team objects, re-fetches of the same
key, late versions and dirty text. Each operator here flattens one feed and,
where a table has a key, keeps the newest record per key.

Newest-per-key is one grouped ``max`` over a struct led by ``fetched_at``: the
aggregate is partial, so every map task folds its copies of a key into one row
before the shuffle and a key that holds a large share of all rows costs one
row per task, not a hot reducer. Ties on ``fetched_at`` go to the greatest
remaining field values, so reruns pick the same row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchcast.functions.columns import (
    ISO_WALL_CLOCK,
    clean_status,
    display_name,
    safe_rate,
    split_record,
    wall_clock,
    whole_number,
)


def latest_per_key(df: DataFrame, keys: list[str], order_col: str = "fetched_at") -> DataFrame:
    """The newest row per key, by ``order_col`` then by the remaining fields."""
    rest = [c for c in df.columns if c not in keys and c != order_col]
    packed = F.max(F.struct(order_col, *rest)).alias("_latest")
    return (df.groupBy(*keys).agg(packed)
            .select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in [order_col, *rest]])
            .select(*df.columns))


# ---------------------------------------------------------------- games

GAME_COLUMNS = [
    "id", "date", "season", "period_detail",
    "home_team_id", "home_team_college", "home_team_abbr",
    "away_team_id", "away_team_college", "away_team_abbr",
    "home_score", "away_score", "home_score_h1", "away_score_h1",
    "home_score_h2", "away_score_h2",
]

#: The text columns among them.
GAME_TEXTS = ["period_detail", "home_team_college", "home_team_abbr", "away_team_college", "away_team_abbr"]


def flatten_game_records(raw: DataFrame) -> DataFrame:
    """Game records with team objects flattened; ``visitor_team`` becomes away."""
    return raw.select(
        "id", F.col("date").alias("raw_date"), "season", F.col("status").alias("raw_status"),
        "period_detail",
        F.col("home_team.id").alias("home_team_id"),
        F.col("home_team.college").alias("home_team_college"),
        F.col("home_team.abbreviation").alias("home_team_abbr"),
        F.col("visitor_team.id").alias("away_team_id"),
        F.col("visitor_team.college").alias("away_team_college"),
        F.col("visitor_team.abbreviation").alias("away_team_abbr"),
        "home_score", "away_score", "home_score_h1", "away_score_h1",
        "home_score_h2", "away_score_h2", "fetched_at")


def outcome_labels(games: DataFrame) -> DataFrame:
    """Adds home_win (a tie is 0), point_diff, total_score and abs_margin."""
    diff = F.col("home_score") - F.col("away_score")
    return games.withColumns({
        "home_win": F.when(F.col("home_score") > F.col("away_score"), 1).otherwise(0),
        "point_diff": diff,
        "total_score": F.col("home_score") + F.col("away_score"),
        "abs_margin": F.abs(diff),
    })


def latest_game_records(raw: DataFrame) -> DataFrame:
    """The newest record of every game id, flattened, with parsed date and status."""
    flat = latest_per_key(flatten_game_records(raw), ["id"])
    return flat.withColumns({"date": wall_clock("raw_date"), "status": clean_status("raw_status")})


def normalize_games(raw: DataFrame) -> DataFrame:
    """Completed games with outcome labels, one row per game id.

    The newest record of a game decides: it enters when its status is ``post``,
    both scores are present and its date parses (wall clock, offset dropped).
    """
    latest = latest_game_records(raw)
    done = latest.filter((F.col("status") == "post") & F.col("home_score").isNotNull()
                         & F.col("away_score").isNotNull() & F.col("date").isNotNull())
    return outcome_labels(done.select(*GAME_COLUMNS))


def game_quarantine(raw: DataFrame) -> DataFrame:
    """Every landed game record that cannot enter the games table, with why.

    Reasons in order of precedence: ``bad_date`` (NULL or unparseable date),
    ``no_status`` (NULL or blank status), ``no_score`` (finished but a score is
    NULL). Repeated records appear as often as they landed.
    """
    status = clean_status("status")
    reason = (F.when(wall_clock("date").isNull(), "bad_date")
              .when(status.isNull() | (status == ""), "no_status")
              .when((status == "post") & (F.col("home_score").isNull()
                                          | F.col("away_score").isNull()), "no_score"))
    return (raw.select("id", "fetched_at", reason.alias("reason"),
                       F.col("date").alias("raw_date"), F.col("status").alias("raw_status"))
            .filter(F.col("reason").isNotNull()))


# ---------------------------------------------------------------- team stats

TEAM_STAT_COUNTS = ["fgm", "fga", "fg3m", "fg3a", "ftm", "fta"]


def normalize_team_stats(raw: DataFrame) -> DataFrame:
    """Team-season shooting totals with recomputed rates.

    The requested season is the true one. The newest record per team-season
    wins; the three rates are recomputed from the counts (NULL on a zero or
    missing count), replacing the rate the feed sends.
    """
    flat = raw.select(
        F.col("team.id").alias("team_id"), F.col("request_season").alias("season"),
        F.col("team.college").alias("college"), F.col("team.abbreviation").alias("abbr"),
        F.col("team.conference_id").alias("conference_id"), *TEAM_STAT_COUNTS, "fetched_at")
    latest = latest_per_key(flat, ["team_id", "season"])
    return latest.select(
        "team_id", "season", "college", "abbr", "conference_id", *TEAM_STAT_COUNTS,
        safe_rate("fgm", "fga").alias("fg_pct"),
        safe_rate("fg3m", "fg3a").alias("fg3_pct"),
        safe_rate("ftm", "fta").alias("ft_pct"))


def normalize_player_stats(raw: DataFrame) -> DataFrame:
    """Player season lines, flattened; every landed row is kept."""
    return raw.select(
        F.col("player.id").alias("player_id"), F.col("team.id").alias("team_id"), "season",
        F.col("player.first_name").alias("first_name"),
        F.col("player.last_name").alias("last_name"),
        F.col("player.position").alias("position"),
        F.col("team.college").alias("team_college"),
        "games_played", "min", "pts", "reb", "ast")


# ---------------------------------------------------------------- standings, rankings

def normalize_standings(raw: DataFrame) -> DataFrame:
    """Standings per team-season with ``"W-L"`` records split into counts."""
    flat = raw.select(
        F.col("team.id").alias("team_id"), F.col("request_season").alias("season"),
        F.col("conference.id").alias("conference_id"),
        F.col("conference.name").alias("conference_name"),
        "win_percentage", "conference_win_percentage",
        "home_record", "away_record", "conference_record", "playoff_seed", "fetched_at")
    latest = latest_per_key(flat, ["team_id", "season"])
    hw, hl = split_record("home_record")
    aw, al = split_record("away_record")
    cw, cl = split_record("conference_record")
    return latest.select(
        "team_id", "season", "conference_id", "conference_name",
        "win_percentage", "conference_win_percentage",
        hw.alias("home_wins"), hl.alias("home_losses"),
        aw.alias("away_wins"), al.alias("away_losses"),
        cw.alias("conference_wins"), cl.alias("conference_losses"),
        "playoff_seed")


def normalize_rankings(raw: DataFrame) -> DataFrame:
    """Weekly poll ballots, one row per landed row; poll trimmed and lower-cased."""
    return raw.select(
        F.col("team.id").alias("team_id"), F.col("request_season").alias("season"),
        clean_status("poll").alias("poll"), "week", "rank")


# ---------------------------------------------------------------- bracket, odds

def _bracket_side(side: str, prefix: str) -> list[Column]:
    s = F.col(side)
    return [
        s["id"].alias(f"{prefix}_team_id"),
        display_name(s["full_name"], s["name"]).alias(f"{prefix}_team_name"),
        whole_number(s["seed"]).alias(f"{prefix}_seed"),
        s["score"].alias(f"{prefix}_score"),
        s["winner"].alias(f"{prefix}_winner"),
    ]


def normalize_bracket(raw: DataFrame) -> DataFrame:
    """Tournament slots, one flat row per slot with both sides' fields.

    A side with no team gives NULLs, which marks an open slot. Names fall back
    from the full name to the short one; seeds are read leniently.
    """
    return raw.select(
        "game_id", "bracket_id", "season", "round", "region_id", "region_label",
        "bracket_location", wall_clock("date").alias("date"), "location", "status",
        "status_detail", *_bracket_side("home_team", "home"), *_bracket_side("away_team", "away"))


def flatten_records(df: DataFrame, sep: str = "_") -> DataFrame:
    """Nested struct fields as top-level columns named by their joined path.

    Arrays and maps stay whole. The walk runs over the schema once and yields a
    single projection, so the scan reads only what is selected downstream.
    """
    cols: list[Column] = []

    def walk(dtype: T.DataType, path: list[str]):
        if isinstance(dtype, T.StructType):
            for f in dtype.fields:
                walk(f.dataType, path + [f.name])
        else:
            ref = F.col(path[0])
            for p in path[1:]:
                ref = ref[p]
            cols.append(ref.alias(sep.join(path)))

    walk(df.schema, [])
    return df.select(*cols)


def flatten_odds(raw: DataFrame) -> DataFrame:
    """Betting lines, one flat row per landed row, values as sent."""
    return flatten_records(raw)


# ---------------------------------------------------------------- feed quality

def duplicate_keys(df: DataFrame, key_cols: dict[str, Column], feed: str,
                   order_col: str = "fetched_at") -> DataFrame:
    """Keys landed more than once, with how many distinct versions they carry.

    A version is a distinct row once ``order_col`` is ignored. The first
    aggregate folds identical copies map-side, so a hot key reaches the second
    one as a handful of rows.
    """
    rest = [F.col(c) for c in df.columns if c != order_col]
    keyed = df.select(*[c.alias(k) for k, c in key_cols.items()], F.struct(*rest).alias("_v"))
    versions = keyed.groupBy(*key_cols, "_v").agg(F.count(F.lit(1)).alias("n"))
    return (versions.groupBy(*key_cols)
            .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_versions"))
            .filter(F.col("rows") > 1)
            .select(F.lit(feed).alias("feed"), *key_cols, "rows", "distinct_versions"))


def duplicate_feature_keys(team_stats_raw: DataFrame, standings_raw: DataFrame) -> DataFrame:
    """Team-season keys that the team-stat and standings feeds send more than once."""
    key = {"team_id": F.col("team.id"), "season": F.col("request_season")}
    return (duplicate_keys(team_stats_raw, key, "team_season_feed")
            .unionByName(duplicate_keys(standings_raw, key, "standings_feed")))


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _sql_wall_clock(col: str) -> str:
    re = ISO_WALL_CLOCK.replace("'", "''")
    return (f"CASE WHEN regexp_full_match({col}, '{re}') THEN TRY_CAST("
            f"regexp_extract({col}, '{re}', 1) || ' ' || "
            f"coalesce(nullif(regexp_extract({col}, '{re}', 2), ''), '00:00') AS TIMESTAMP) END")


def _sql_whole_number(col: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({col}), '[0-9]+') THEN TRY_CAST(trim({col}) AS INTEGER) END"


_LATEST_GAME_SQL = f"""
  SELECT *, {_sql_wall_clock('raw_date')} AS date, lower(trim(raw_status)) AS status FROM (
    SELECT id, date AS raw_date, season, status AS raw_status, period_detail,
           home_team.id AS home_team_id, home_team.college AS home_team_college,
           home_team.abbreviation AS home_team_abbr, visitor_team.id AS away_team_id,
           visitor_team.college AS away_team_college, visitor_team.abbreviation AS away_team_abbr,
           home_score, away_score, home_score_h1, away_score_h1, home_score_h2, away_score_h2,
           fetched_at,
           row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC NULLS LAST,
             date DESC NULLS LAST, season DESC NULLS LAST, status DESC NULLS LAST,
             period_detail DESC NULLS LAST, home_team.id DESC NULLS LAST,
             home_team.college DESC NULLS LAST, home_team.abbreviation DESC NULLS LAST,
             visitor_team.id DESC NULLS LAST, visitor_team.college DESC NULLS LAST,
             visitor_team.abbreviation DESC NULLS LAST, home_score DESC NULLS LAST,
             away_score DESC NULLS LAST, home_score_h1 DESC NULLS LAST,
             away_score_h1 DESC NULLS LAST, home_score_h2 DESC NULLS LAST,
             away_score_h2 DESC NULLS LAST) AS rn
    FROM game_feed) WHERE rn = 1
"""

# Clean completed games with outcome labels.
NORMALIZE_GAMES_SQL = f"""
SELECT id, date, season, period_detail, home_team_id, home_team_college, home_team_abbr,
       away_team_id, away_team_college, away_team_abbr, home_score, away_score,
       home_score_h1, away_score_h1, home_score_h2, away_score_h2,
       CASE WHEN home_score > away_score THEN 1 ELSE 0 END AS home_win,
       home_score - away_score AS point_diff, home_score + away_score AS total_score,
       abs(home_score - away_score) AS abs_margin
FROM ({_LATEST_GAME_SQL})
WHERE status = 'post' AND home_score IS NOT NULL AND away_score IS NOT NULL AND date IS NOT NULL
"""

# Landed game records that cannot enter the games table.
GAME_QUARANTINE_SQL = f"""
SELECT * FROM (
  SELECT id, fetched_at,
         CASE WHEN {_sql_wall_clock('date')} IS NULL THEN 'bad_date'
              WHEN status IS NULL OR trim(status) = '' THEN 'no_status'
              WHEN lower(trim(status)) = 'post' AND (home_score IS NULL OR away_score IS NULL)
                THEN 'no_score' END AS reason,
         date AS raw_date, status AS raw_status
  FROM game_feed) WHERE reason IS NOT NULL
"""

# Team-season shooting totals with recomputed rates.
NORMALIZE_TEAM_STATS_SQL = """
SELECT team_id, season, college, abbr, conference_id, fgm, fga, fg3m, fg3a, ftm, fta,
       CASE WHEN fga <> 0 THEN fgm / fga END AS fg_pct,
       CASE WHEN fg3a <> 0 THEN fg3m / fg3a END AS fg3_pct,
       CASE WHEN fta <> 0 THEN ftm / fta END AS ft_pct
FROM (
  SELECT team.id AS team_id, request_season AS season, team.college AS college,
         team.abbreviation AS abbr, team.conference_id AS conference_id,
         fgm, fga, fg3m, fg3a, ftm, fta,
         row_number() OVER (PARTITION BY team.id, request_season ORDER BY fetched_at DESC NULLS LAST,
           team.college DESC NULLS LAST, team.abbreviation DESC NULLS LAST,
           team.conference_id DESC NULLS LAST, fgm DESC NULLS LAST, fga DESC NULLS LAST,
           fg3m DESC NULLS LAST, fg3a DESC NULLS LAST, ftm DESC NULLS LAST,
           fta DESC NULLS LAST) AS rn
  FROM team_season_feed) WHERE rn = 1
"""

# Player season lines, flattened.
NORMALIZE_PLAYER_STATS_SQL = """
SELECT player.id AS player_id, team.id AS team_id, season, player.first_name AS first_name,
       player.last_name AS last_name, player.position AS position, team.college AS team_college,
       games_played, min, pts, reb, ast
FROM player_season_feed
"""


def _sql_record(col: str, i: int) -> str:
    part = f"split_part(regexp_replace({col}, '\\s+', '', 'g'), '-', {i})"
    return f"CASE WHEN regexp_full_match({part}, '[0-9]+') THEN TRY_CAST({part} AS INTEGER) END"


# Standings with split win-loss records.
NORMALIZE_STANDINGS_SQL = f"""
SELECT team_id, season, conference_id, conference_name, win_percentage,
       conference_win_percentage,
       {_sql_record('home_record', 1)} AS home_wins, {_sql_record('home_record', 2)} AS home_losses,
       {_sql_record('away_record', 1)} AS away_wins, {_sql_record('away_record', 2)} AS away_losses,
       {_sql_record('conference_record', 1)} AS conference_wins,
       {_sql_record('conference_record', 2)} AS conference_losses,
       playoff_seed
FROM (
  SELECT team.id AS team_id, request_season AS season, conference.id AS conference_id,
         conference.name AS conference_name, win_percentage, conference_win_percentage,
         home_record, away_record, conference_record, playoff_seed,
         row_number() OVER (PARTITION BY team.id, request_season ORDER BY fetched_at DESC NULLS LAST,
           conference.id DESC NULLS LAST, conference.name DESC NULLS LAST,
           win_percentage DESC NULLS LAST, conference_win_percentage DESC NULLS LAST,
           home_record DESC NULLS LAST, away_record DESC NULLS LAST,
           conference_record DESC NULLS LAST, playoff_seed DESC NULLS LAST) AS rn
  FROM standings_feed) WHERE rn = 1
"""

# Weekly poll ballots, flattened.
NORMALIZE_RANKINGS_SQL = """
SELECT team.id AS team_id, request_season AS season, lower(trim(poll)) AS poll, week, rank
FROM ranking_feed
"""


def _sql_side(side: str, prefix: str) -> str:
    return (f"{side}.id AS {prefix}_team_id, "
            f"coalesce(nullif({side}.full_name, ''), {side}.name) AS {prefix}_team_name, "
            f"{_sql_whole_number(side + '.seed')} AS {prefix}_seed, "
            f"{side}.score AS {prefix}_score, {side}.winner AS {prefix}_winner")


# Tournament slots, one flat row per slot.
NORMALIZE_BRACKET_SQL = f"""
SELECT game_id, bracket_id, season, round, region_id, region_label, bracket_location,
       {_sql_wall_clock('date')} AS date, location, status, status_detail,
       {_sql_side('home_team', 'home')}, {_sql_side('away_team', 'away')}
FROM bracket_feed
"""

# Betting lines, flattened.
FLATTEN_ODDS_SQL = """
SELECT game_id, vendor, spread, over_under, moneyline.home AS moneyline_home,
       moneyline.away AS moneyline_away, updated_at
FROM odds_feed
"""

# Team-season keys sent more than once by the feature feeds.
DUPLICATE_FEATURE_KEYS_SQL = """
SELECT feed, team_id, season, sum(n)::BIGINT AS rows, count(*)::BIGINT AS distinct_versions
FROM (
  SELECT 'team_season_feed' AS feed, team.id AS team_id, request_season AS season, count(*) AS n
  FROM team_season_feed
  GROUP BY team.id, request_season, season, team, fgm, fga, fg3m, fg3a, ftm, fta, fg_pct
  UNION ALL
  SELECT 'standings_feed', team.id, request_season, count(*)
  FROM standings_feed
  GROUP BY team.id, request_season, season, team, conference, win_percentage,
           conference_win_percentage, home_record, away_record, conference_record, playoff_seed)
GROUP BY feed, team_id, season HAVING sum(n) > 1
"""
