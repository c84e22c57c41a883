"""Features of games and matchups, with missing values, unknown teams and absent columns."""

import datetime as dt

import pytest

from matchcast.operators import features as FE
from matchcast.operators import metrics, scoring
from matchcast.plans.league import League


@pytest.fixture(scope="module")
def teams(spark):
    return spark.createDataFrame(
        [(1, 2024, "North", 7, 0.75, 4), (2, 2024, "South", 7, 0.5, None), (1, 2023, "North", 7, 0.1, 1)],
        "team_id long, season int, college string, conference_id int, win_percentage double, ap_rank int")


@pytest.fixture(scope="module")
def games(spark):
    day = dt.datetime(2024, 12, 1)
    return spark.createDataFrame([(10, 2024, day, 1, 2, 5), (11, 2024, day, 2, 1, -3), (12, 2024, day, 1, 99, 8), (13, 2025, day, 1, 2, 1)],
                                 "id long, season int, date timestamp_ntz, home_team_id long, away_team_id long, point_diff int")


def test_games_get_both_sides_of_their_season(games, teams):
    data = FE.game_dataset(games, teams)
    assert "home_college" not in data.columns and "diff_conference_id" not in data.columns
    rows = {r["id"]: (r["home_win_percentage"], r["away_win_percentage"], r["diff_win_percentage"], r["diff_ap_rank"]) for r in data.collect()}
    assert rows == {10: (0.75, 0.5, 0.25, None), 11: (0.5, 0.75, -0.25, None), 12: (0.75, None, None, None), 13: (None, None, None, None)}


def test_differences_need_both_columns(spark):
    one = spark.createDataFrame([(3.0, 1.0, 9.0)], "home_a double, away_a double, home_b double")
    assert FE.differentials(one, ["a", "b", "c"]).columns == ["home_a", "away_a", "home_b", "diff_a"]


def test_candidates_keep_their_order_and_skip_absent_columns():
    assert FE.candidate_features(["diff_b", "away_a", "home_a", "home_c"], ["a", "b"]) == ["home_a", "away_a", "diff_b"]


def test_sparse_columns_are_left_out_of_the_training_frame(spark):
    names = ["home_win_percentage", "away_win_percentage", "diff_win_percentage", "home_ap_rank"]
    rows = [(i, 2024, dt.datetime(2025, 3, 20), 2 * i - 3, 3.0 if i else 1.0, 0.5, 0.25 if i else None, float(i), 1.0 if i < 2 else None)
            for i in range(5)]
    lg = League(spark, "")
    lg.full_dataset = spark.createDataFrame(rows, "id long, season int, date timestamp_ntz, point_diff int, weight double, "
                                            + ", ".join(f"{n} double" for n in names))
    shares = {r["column"]: (r["null_share"], r["dropped"]) for r in lg.sparse_report.collect()}
    assert shares == {names[0]: (0.0, False), names[1]: (0.2, False), names[2]: (0.0, False), names[3]: (0.6, True)}
    frame = {r["id"]: r for r in lg.training_frame.collect()}
    assert frame[0]["feature_names"] == names[:3] and frame[0]["features"] == [0.5, None, 0.0]
    assert (frame[4]["label"], frame[4]["weight"]) == (5.0, 3.0)
    profile = {r["feature"]: tuple(r)[1:] for r in FE.dataset_profile(lg.wide_training, names[:3]).collect()}
    assert profile == {names[0]: (5, 4, 5, 0.5, 0.5), names[1]: (5, 4, 4, 0.25, 0.25), names[2]: (5, 4, 5, 0.0, 4.0)}


def test_matchups_are_seen_from_both_sides(spark, teams):
    pairs = spark.createDataFrame([(1, 2, 2024), (1, 99, 2024)], "team_a long, team_b long, season int")
    rows = {(r["team_a_id"], r["team_b_id"]): (r["home_win_percentage"], r["away_win_percentage"], r["diff_win_percentage"], r["away_known"])
            for r in scoring.matchup_features(pairs, teams).collect()}
    assert rows == {(1, 2): (0.75, 0.5, 0.25, True), (2, 1): (0.5, 0.75, -0.25, True),
                    (1, 99): (0.75, None, None, None), (99, 1): (None, 0.75, None, True)}


def test_field_features_and_teams_without_any(spark, teams):
    bracket = spark.createDataFrame([(5, 2024, 1, 99), (5, 2024, 1, 0), (5, 2024, None, 2), (6, 2023, 2, 1)],
                                    "bracket_id long, season int, home_team_id long, away_team_id long")
    paces = teams.selectExpr("team_id", "season", "conference_id", "140.0 + team_id AS conf_pace")
    found = {(r["team_id"], r["season"], float(r["conf_pace"])) for r in scoring.field_features(paces, bracket, 5).collect()}
    assert found == {(1, 2024, 141.0), (2, 2024, 142.0)}
    assert {tuple(r) for r in scoring.missing_features(bracket, teams).collect()} == {(5, 99), (6, 2)}


def test_residuals_carry_the_joint_range(spark):
    scored = spark.createDataFrame([(1, 10.0, 4.0), (2, -3.0, -8.0)], "id long, actual double, predicted double")
    assert {tuple(r) for r in metrics.residuals(scored).collect()} == {(1, 10.0, 4.0, 6.0, -8.0, 10.0), (2, -3.0, -8.0, 5.0, -8.0, 10.0)}


def test_game_dataset_is_written_once_with_both_sides_statistics(spark, games, teams):
    def league():
        lg = League(spark, "written-once")
        lg.games = games
        lg.team_features = teams
        lg.conference_features = teams.selectExpr("team_id", "season", "conference_id", "140.0D AS conf_pace", "0.5D AS conf_strength", "9.0D AS conf_depth")
        return lg

    data = league().full_dataset
    rows = {r["id"]: (r["home_win_percentage"], r["diff_win_percentage"], r["away_conf_pace"], r["diff_conf_depth"], r["weight"]) for r in data.collect()}
    assert rows == {10: (0.75, 0.25, 140.0, 0.0, 1.0), 11: (0.5, -0.25, 140.0, 0.0, 1.0), 12: (0.75, None, None, None, 1.0), 13: (None, None, None, None, 1.0)}
    assert data.inputFiles() and data.inputFiles() == league().full_dataset.inputFiles()
    assert not data.storageLevel.useDisk


def test_games_meet_wide_statistics_in_one_shuffle(spark):
    """The same rows as two joins, also with NULLs and repeated team-seasons, without moving a game that carries statistics."""
    ids = [None, *range(40)]
    games = spark.createDataFrame([(n, s, ids[n * 7 % 41], ids[n * 5 % 37]) for n, s in enumerate([2023, 2024, None, 2022] * 60)],
                                  "id long, season int, home_team_id long, away_team_id long")
    teams = spark.createDataFrame([(t, s, t / 3 if t and t % 5 else None, t) for t in [*ids, 7] for s in (2023, 2024, None) if t != 9],
                                  "team_id long, season int, rate double, size int")
    joined = FE.join_sides_at_once(games, teams, ["rate", "size"])
    assert joined._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    expected = FE.join_sides(games, teams, ["rate", "size"]).select(*joined.columns)
    assert joined.schema == expected.schema
    assert sorted(map(repr, joined.collect())) == sorted(map(repr, expected.collect()))
