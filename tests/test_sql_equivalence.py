"""Each query with a SQL statement of its result gives the same rows in Spark and DuckDB.

The SQL is an independent statement of what the query returns; Spark runs the
library's DataFrame plan, DuckDB runs the SQL over the same Parquet tables.
"""

import pytest

from matchcast.operators import features_sql as FSQL
from matchcast.operators import market as MK
from matchcast.operators import normalize as N
from matchcast.plans import evaluation, features, ingest
from tests.conftest import sf_dir
from tests.oracle import assert_same

CASES = {
    "games": (ingest.games, N.NORMALIZE_GAMES_SQL),
    "game_quarantine": (ingest.game_quarantine, N.GAME_QUARANTINE_SQL),
    "team_stats": (ingest.team_stats, N.NORMALIZE_TEAM_STATS_SQL),
    "player_stats": (ingest.player_stats, N.NORMALIZE_PLAYER_STATS_SQL),
    "standings": (ingest.standings, N.NORMALIZE_STANDINGS_SQL),
    "rankings": (ingest.rankings, N.NORMALIZE_RANKINGS_SQL),
    "bracket": (ingest.bracket, N.NORMALIZE_BRACKET_SQL),
    "odds": (ingest.odds, N.FLATTEN_ODDS_SQL),
    "duplicate_feature_keys": (ingest.duplicate_feature_keys, N.DUPLICATE_FEATURE_KEYS_SQL),
    "latest_ranks": (features.latest_ranks, FSQL.LATEST_RANKS_SQL),
    "poll_ranks": (features.poll_ranks, FSQL.POLL_RANKS_SQL),
    "team_features": (features.team_features, FSQL.TEAM_FEATURES_SQL),
    "player_depth_features": (features.player_depth_features, FSQL.PLAYER_DEPTH_FEATURES_SQL),
    "conference_membership": (features.conference_membership, FSQL.CONFERENCE_MEMBERSHIP_SQL),
    "tag_conference_games": (features.tag_conference_games, FSQL.TAG_CONFERENCE_GAMES_SQL),
    "conference_pace_depth": (features.conference_pace_depth, FSQL.CONFERENCE_PACE_DEPTH_SQL),
    "conference_strength": (features.conference_strength, FSQL.CONFERENCE_STRENGTH_SQL),
    "conference_features": (features.conference_features, FSQL.CONFERENCE_FEATURES_SQL),
    "participant_rows": (features.participant_rows, FSQL.PARTICIPANT_ROWS_SQL),
    "event_weights": (features.event_weights, FSQL.EVENT_WEIGHTS_SQL),
    "temporal_split": (features.temporal_split, FSQL.TEMPORAL_SPLIT_SQL),
    "expanding_folds": (features.expanding_folds, FSQL.EXPANDING_FOLDS_SQL),
    "market_baseline_metrics": (evaluation.market_baseline_metrics,
                                MK.MARKET_BASELINE_METRICS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, scale):
    fn, sql = CASES[name]
    folder = sf_dir(scale)
    assert_same(fn(spark, folder), sql, folder)
