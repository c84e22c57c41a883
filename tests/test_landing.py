"""Landed pages, day snapshots and outputs that outlive a session."""

import json
import os
import subprocess
import sys

from matchcast.operators import scoring as S
from matchcast.plans import ingest
from matchcast.sources.tables import read_pages, unfinished_seasons, write_days

BRACKET = "game_id long, status string, home_team_id long, away_team_id long, home_score int, home_winner boolean"


def write_pages(root, season, pages):
    folder = os.path.join(root, f"season={season}")
    os.makedirs(folder)
    with open(os.path.join(folder, "pages.json"), "w") as out:
        out.writelines(json.dumps(p) + "\n" for p in pages)


def test_pages_keep_every_record_as_sent(spark, scratch):
    record = {"id": 2**53 + 1, "date": " x ", "season": 2019, "home_team": {"id": 5, "college": "É "}, "fetched_at": "2020-01-02 03:04:05.123456"}
    write_pages(scratch, 2019, [{"data": [record, record], "meta": {"next_cursor": "2"}}, {"meta": {}}, {"data": [], "meta": {"next_cursor": None}}])
    write_pages(scratch, 2020, [{"data": [{"id": 1}], "meta": {"next_cursor": "9"}}])
    rows = ingest.landed_records(spark, scratch, "game_feed").orderBy("id").collect()
    assert [r["id"] for r in rows] == [1, 2**53 + 1, 2**53 + 1]
    last = rows[-1]
    assert (last["date"], last["home_team_id"], last["home_team_college"], last["home_team_abbreviation"], last["home_score"]) == (
        " x ", 5, "É ", None, None)
    assert str(last["fetched_at"]) == "2020-01-02 03:04:05.123456"
    assert [tuple(r) for r in unfinished_seasons(spark, scratch, "game_feed").collect()] == [(2020, 1)]


def test_requested_season_replaces_the_records(spark, scratch):
    write_pages(scratch, 2021, [{"data": [{"season": 2020, "poll": "ap", "rank": 3}, {"poll": "ap"}], "meta": {}}])
    rows = read_pages(spark, scratch, "ranking_feed").collect()
    assert {(r["season"], r["request_season"], r["poll"]) for r in rows} == {(2021, 2021, "ap")} and len(rows) == 2


def test_a_day_replaces_only_itself(spark, scratch):
    def day(season, date, value):
        return spark.createDataFrame([(season, date, value)], "season int, run_date string, value int")

    write_days(day(2020, "2021-03-19", 1).unionAll(day(2020, "undated", 2)).unionAll(day(2021, "undated", 3)), scratch)
    stored = write_days(day(2020, "undated", 5), scratch)
    assert {tuple(r) for r in stored.collect()} == {(2020, "2021-03-19", 1), (2020, "undated", 5), (2021, "undated", 3)}


def test_track_record_per_tier(spark):
    predictions = spark.createDataFrame(
        [(1, 2020, 1, 10, 11, 0.8, 0.2, "LOCK"), (2, 2020, 1, 12, 13, 0.1, 0.9, "LOCK"), (3, 2020, 1, 14, 15, 0.5, 0.5, "TOSS-UP"),
         (4, 2020, 2, 10, 12, 0.7, 0.3, "LEAN")],
        "game_id long, season int, round int, team_a_id long, team_b_id long, team_a_prob double, team_b_prob double, confidence string")
    slots = spark.createDataFrame([(1, "post", 10, 11, 70, True), (2, "post ", 12, 13, 70, True), (3, "Post", 14, 15, 70, None),
                                   (4, "pre", 10, 12, None, None)], BRACKET)
    found = {tuple(r)[:5]: (r["accuracy"], round(r["mean_pick_prob"], 9)) for r in S.track_record(predictions, slots).collect()}
    assert found == {(2020, 1, "LOCK", 2, 1): (0.5, 0.85), (2020, 1, "TOSS-UP", 1, 0): (0.0, 0.5)}


def test_sessions_share_the_output_folder(scratch):
    """Two sessions, each storing its own day, keep both."""
    code = """
import sys
from matchcast.session import build_session, output_root
from matchcast.sources.tables import write_snapshot
spark = build_session("local[1]", conf={"spark.checkpoint.dir": sys.argv[1]})
root = output_root(spark) + "/days"
write_snapshot(spark.range(1), root, sys.argv[2])
print("days:", sorted(r[0].isoformat() for r in spark.read.parquet(root).select("run_date").collect()))
"""
    for day, days in (("2024-03-19", "['2024-03-19']"), ("2024-03-20", "['2024-03-19', '2024-03-20']")):
        done = subprocess.run([sys.executable, "-c", code, scratch, day], capture_output=True, text=True, timeout=120,
                              env={**os.environ, "PYTHONPATH": os.pathsep.join(sys.path)})
        assert f"days: {days}" in done.stdout, done.stderr[-2000:]
