"""Written tables: games with their quarantine, tournament slots, and daily prediction snapshots."""

import glob
import os

from matchcast.operators import normalize as N
from matchcast.plans import ingest
from matchcast.plans.league import League
from matchcast.sources.tables import write_snapshot
from tests.conftest import sf_dir


def test_games_and_rejected_records_are_stored(spark, scratch):
    folder = sf_dir("sf0.001")
    stored = ingest.land_games(spark, folder, scratch)
    expected = ingest.games(spark, folder)
    assert stored.dtypes == expected.dtypes
    assert stored.exceptAll(expected).isEmpty() and stored.count() == expected.count()
    assert spark.read.parquet(os.path.join(scratch, "quarantine")).count() == ingest.game_quarantine(spark, folder).count()


def test_slots_are_stored_by_season(spark, scratch):
    folder = sf_dir("sf0.001")
    stored = ingest.land_bracket(spark, folder, scratch)
    assert stored.exceptAll(ingest.bracket(spark, folder)).isEmpty() and stored.count() > 0
    assert glob.glob(os.path.join(scratch, "slots", "season=*"))


def test_a_rerun_replaces_its_own_day_only(spark, scratch):
    root = os.path.join(scratch, "predictions")
    for day, games in (("2025-03-20", [1, 2]), ("2025-03-21", [3]), ("2025-03-20", [4])):
        write_snapshot(spark.createDataFrame([(g,) for g in games], "game_id long"), root, day)
    kept = spark.read.parquet(root).selectExpr("game_id", "CAST(run_date AS string) AS day").collect()
    assert {(r["day"], r["game_id"]) for r in kept} == {("2025-03-20", 4), ("2025-03-21", 3)}


def test_shared_games_hold_no_texts(spark):
    games = League(spark, sf_dir("sf0.001")).games
    assert not [name for name, kind in games.dtypes if kind == "string"]
    assert set(games.columns) | set(N.GAME_TEXTS) == set(ingest.games(spark, sf_dir("sf0.001")).columns)
