"""Reference SQL (DuckDB) for the feature queries, over the raw feed tables.

``FEATURE_CTES`` defines the shared intermediate tables once; every constant
below is that preamble plus the query's own select.
"""

from matchcast.operators.normalize import (
    NORMALIZE_GAMES_SQL,
    NORMALIZE_RANKINGS_SQL,
    NORMALIZE_STANDINGS_SQL,
    NORMALIZE_TEAM_STATS_SQL,
)

FEATURE_CTES = f"""
WITH games AS ({NORMALIZE_GAMES_SQL}),
team_stats AS ({NORMALIZE_TEAM_STATS_SQL}),
standings AS ({NORMALIZE_STANDINGS_SQL}),
rankings AS ({NORMALIZE_RANKINGS_SQL}),
latest_ranks AS (
  SELECT team_id, season, poll, rank FROM (
    SELECT *, row_number() OVER (PARTITION BY team_id, season, poll
                                 ORDER BY (week IS NULL) DESC, week DESC, rank ASC) AS rn
    FROM rankings WHERE rank IS NOT NULL) WHERE rn = 1),
poll_ranks AS (
  SELECT team_id, season, max(rank) FILTER (WHERE poll = 'ap') AS ap_rank,
         max(rank) FILTER (WHERE poll = 'coach') AS coach_rank
  FROM latest_ranks WHERE poll IN ('ap', 'coach') GROUP BY team_id, season),
team_features AS (
  SELECT s.team_id, s.season, s.college, s.abbr, s.conference_id, s.fgm, s.fga, s.fg3m,
         s.fg3a, s.ftm, s.fta, s.fg_pct, s.fg3_pct, s.ft_pct, d.win_percentage,
         d.conference_win_percentage, d.home_wins, d.home_losses, d.away_wins, d.away_losses,
         d.conference_wins, d.conference_losses, d.playoff_seed,
         coalesce(r.ap_rank::DOUBLE, 26.0) AS ap_rank,
         coalesce(r.coach_rank::DOUBLE, 26.0) AS coach_rank,
         CASE WHEN coalesce(r.ap_rank::DOUBLE, 26.0) <= 25 THEN 1 ELSE 0 END AS is_ranked,
         d.conference_name
  FROM team_stats s
  LEFT JOIN standings d ON s.team_id = d.team_id AND s.season = d.season
  LEFT JOIN poll_ranks r ON s.team_id = r.team_id AND s.season = r.season),
membership AS (
  SELECT DISTINCT team_id, season, conference_id FROM team_stats
  WHERE conference_id IS NOT NULL),
tagged AS (
  SELECT g.*, h.conference_id AS home_conference_id, a.conference_id AS away_conference_id,
         coalesce(h.conference_id = a.conference_id, false) AS is_conf_game
  FROM games g
  LEFT JOIN membership h ON g.home_team_id = h.team_id AND g.season = h.season
  LEFT JOIN membership a ON g.away_team_id = a.team_id AND g.season = a.season),
pace_depth AS (
  SELECT home_conference_id AS conference_id, season, avg(total_score) AS conf_pace,
         avg(abs_margin) AS conf_depth, count(*)::BIGINT AS games
  FROM tagged WHERE is_conf_game GROUP BY home_conference_id, season),
strength AS (
  SELECT conference_id, season, avg(win) AS conf_strength, count(*)::BIGINT AS sides FROM (
    SELECT home_conference_id AS conference_id, season,
           CASE WHEN home_score > away_score THEN 1 ELSE 0 END AS win
    FROM tagged WHERE NOT is_conf_game
    UNION ALL
    SELECT away_conference_id, season, CASE WHEN away_score > home_score THEN 1 ELSE 0 END
    FROM tagged WHERE NOT is_conf_game)
  WHERE conference_id IS NOT NULL GROUP BY conference_id, season),
conf_features AS (
  SELECT f.team_id, f.season, f.conference_id, p.conf_pace, s.conf_strength, p.conf_depth
  FROM team_features f
  LEFT JOIN pace_depth p ON f.conference_id = p.conference_id AND f.season = p.season
  LEFT JOIN strength s ON f.conference_id = s.conference_id AND f.season = s.season),
window_games AS (
  SELECT *, coalesce((month(date) = 3 AND day(date) >= 14) OR (month(date) = 4 AND day(date) <= 7),
                     false) AS is_tournament
  FROM games)
"""

# Each team's last non-NULL rank per season and poll.
LATEST_RANKS_SQL = FEATURE_CTES + "SELECT * FROM latest_ranks"

# AP and coach latest ranks side by side.
POLL_RANKS_SQL = FEATURE_CTES + "SELECT * FROM poll_ranks"

# Team-season feature rows.
TEAM_FEATURES_SQL = FEATURE_CTES + "SELECT * FROM team_features"

# Team-season conference assignments.
CONFERENCE_MEMBERSHIP_SQL = FEATURE_CTES + "SELECT * FROM membership"

# Completed games tagged as conference games or not.
TAG_CONFERENCE_GAMES_SQL = FEATURE_CTES + """
SELECT id, season, home_conference_id, away_conference_id, is_conf_game, total_score, abs_margin
FROM tagged"""

# Pace and depth of conference games.
CONFERENCE_PACE_DEPTH_SQL = FEATURE_CTES + "SELECT * FROM pace_depth"

# Non-conference win rate.
CONFERENCE_STRENGTH_SQL = FEATURE_CTES + "SELECT * FROM strength"

# Conference features of every team-season.
CONFERENCE_FEATURES_SQL = FEATURE_CTES + "SELECT * FROM conf_features"

# Both sides' view of every completed game.
PARTICIPANT_ROWS_SQL = FEATURE_CTES + """
SELECT id, season, home_team_id AS team_id, away_team_id AS opponent_id, true AS is_home,
       home_score AS own_score, away_score AS other_score,
       CASE WHEN home_score > away_score THEN 1 ELSE 0 END AS win FROM games
UNION ALL
SELECT id, season, away_team_id, home_team_id, false, away_score, home_score,
       CASE WHEN away_score > home_score THEN 1 ELSE 0 END FROM games"""

# Tournament-window flag and weight of every completed game.
EVENT_WEIGHTS_SQL = FEATURE_CTES + """
SELECT id, season, is_tournament, CASE WHEN is_tournament THEN 3.0 ELSE 1.0 END AS weight
FROM window_games"""

# Train, validation and holdout flags for target season 2024.
TEMPORAL_SPLIT_SQL = FEATURE_CTES + """
SELECT id, season, season < 2024 AS in_train, season >= 2024 AS in_validation,
       season = 2024 AND is_tournament AS in_holdout
FROM window_games"""

# Expanding season folds with n = 5.
EXPANDING_FOLDS_SQL = FEATURE_CTES + """,
seasons AS (SELECT DISTINCT season FROM games WHERE season IS NOT NULL),
ranked AS (SELECT season, row_number() OVER (ORDER BY season DESC) AS r,
                  count(*) OVER () AS n_seasons FROM seasons),
cutoffs AS (SELECT (least(5, n_seasons - 1) - r)::INTEGER AS fold, season AS cutoff_season
            FROM ranked WHERE r <= least(5, n_seasons - 1))
SELECT c.fold, c.cutoff_season, g.id,
       CASE WHEN g.season < c.cutoff_season THEN 'train' ELSE 'test' END AS role
FROM games g JOIN cutoffs c ON g.season <= c.cutoff_season"""

# Scoring concentration and rotation depth per team-season from player lines.
PLAYER_DEPTH_FEATURES_SQL = """
WITH lines AS (
  SELECT player.id AS player_id, team.id AS team_id, season, fetched_at, pts, min, games_played
  FROM player_season_feed WHERE player.id IS NOT NULL),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY player_id, team_id, season
      ORDER BY fetched_at DESC NULLS LAST, pts DESC NULLS LAST, min DESC NULLS LAST,
               games_played DESC NULLS LAST) AS rn
    FROM lines) WHERE rn = 1),
agg AS (
  SELECT team_id, season, count(*) AS players,
         count(*) FILTER (WHERE try_cast(trim(min) AS DOUBLE) >= 10.0) AS rotation_players,
         sum(pts) AS team_points, max(pts) AS top, sum(pts * pts) AS sq
  FROM latest GROUP BY team_id, season)
SELECT team_id, season, players, rotation_players, team_points,
       top / CASE WHEN team_points > 0 THEN team_points END AS top_scorer_share,
       sq / (CASE WHEN team_points > 0 THEN team_points END) ^ 2 AS scoring_concentration,
       1.0 / (sq / (CASE WHEN team_points > 0 THEN team_points END) ^ 2) AS effective_scorers
FROM agg
"""
