"""The shared frames of one data folder, built lazily and once.

Queries that need the same intermediate tables (games, team features,
conference statistics, the training frame) take them from one ``League``, so
the plan for each is written in one place. Nothing is computed until an
action runs.

The clean tables are persisted (memory, spilling to disk): one query plan uses
the games table three or four times (features, conference tags, weights) and
the team-season feeds even more often, and without the cache each use would
rescan and re-deduplicate its feed. Spark matches cached plans by content, so
queries of the same folder in one session share them. A lost executor's blocks
are rebuilt from lineage.

The full game dataset feeds the sparse-column report, the training frame and
every pass of a fit. It is written once per application and folder, as a table of
both sides' statistics, which repeat from game to game and so take few bytes; their
differences are computed when the table is read.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast.functions.columns import event_weight, in_window
from matchcast.operators import features as FE
from matchcast.operators import normalize as N
from matchcast.operators.scoring import team_season_features
from matchcast.session import stored_table
from matchcast.sources.tables import read_table

#: Tables written by this process, by application, data folder and name.
_WRITTEN: dict[tuple[str, str, str], DataFrame] = {}


class League:
    """Lazily built tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str, target_season: int = 2024,
                 tournament_weight: float = 3.0):
        self.spark = spark
        self.data_dir = data_dir
        self.target_season = target_season
        self.tournament_weight = tournament_weight

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def _written(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """The table ``build`` gives, written once for all queries of this folder."""
        key = self.spark.sparkContext.applicationId, self.data_dir, name
        if key not in _WRITTEN:
            _WRITTEN[key] = stored_table(build(), name)
        return _WRITTEN[key]

    # ---- clean tables
    @cached_property
    def games(self) -> DataFrame:
        """Completed games without texts, which would take most of the storage."""
        return N.normalize_games(self.raw("game_feed")).drop(*N.GAME_TEXTS).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def team_stats(self) -> DataFrame:
        return N.normalize_team_stats(self.raw("team_season_feed")).persist(
            StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def standings(self) -> DataFrame:
        return N.normalize_standings(self.raw("standings_feed")).persist(
            StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def rankings(self) -> DataFrame:
        return N.normalize_rankings(self.raw("ranking_feed")).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def bracket(self) -> DataFrame:
        return N.normalize_bracket(self.raw("bracket_feed"))

    # ---- team and conference features
    @cached_property
    def latest_ranks(self) -> DataFrame:
        return FE.latest_ranks(self.rankings)

    @cached_property
    def poll_ranks(self) -> DataFrame:
        return FE.poll_ranks(self.latest_ranks)

    @cached_property
    def team_features(self) -> DataFrame:
        return FE.team_features(self.team_stats, self.standings, self.poll_ranks)

    @cached_property
    def membership(self) -> DataFrame:
        return FE.conference_membership(self.team_stats)

    @cached_property
    def tagged_games(self) -> DataFrame:
        return FE.tag_conference_games(self.games, self.membership)

    @cached_property
    def conference_stats(self) -> DataFrame:
        return FE.conference_stats(self.tagged_games)

    @cached_property
    def conference_features(self) -> DataFrame:
        return FE.conference_features(self.team_features, self.conference_stats)

    # ---- game-level features
    @cached_property
    def season_features(self) -> DataFrame:
        """The statistics that models may use, one row per team-season."""
        def build():
            known = team_season_features(self.team_features, self.conference_features)
            bases = FE.TEAM_FEATURE_BASES + FE.CONFERENCE_FEATURE_BASES
            return known.select("team_id", "season", *[b for b in bases if b in known.columns])

        return self._written("season-features", build)

    @cached_property
    def full_dataset(self) -> DataFrame:
        """Every game's label, weight and both sides' statistics with their differences."""
        stats = FE.stat_columns(self.season_features)
        sides = self._written("game-dataset", lambda: FE.join_sides_at_once(
            self.games.select("id", "season", "date", "home_team_id", "away_team_id", "point_diff"), self.season_features, stats))
        return FE.differentials(sides, stats).withColumn("weight", event_weight("date", self.tournament_weight))

    @cached_property
    def candidate_columns(self) -> list[str]:
        return FE.candidate_features(self.full_dataset.columns)

    @cached_property
    def sparse_report(self) -> DataFrame:
        return FE.drop_sparse(self.full_dataset, self.candidate_columns)

    @cached_property
    def feature_names(self) -> list[str]:
        """Candidate columns whose NULL share stays below the drop threshold.

        One aggregate pass; only the per-column shares reach the driver. Without games there are none.
        """
        shares = {r["column"]: r["null_share"] for r in self.sparse_report.collect()}
        return [c for c in self.candidate_columns if shares[c] is not None and shares[c] < 0.6]

    @cached_property
    def training_frame(self) -> DataFrame:
        """One row per game: label, weight and the kept features in order."""
        names = self.feature_names
        return self.full_dataset.select(
            "id", "season", F.col("point_diff").cast("double").alias("label"), "weight",
            F.array(*[F.lit(n) for n in names]).alias("feature_names"),
            F.array(*[F.col(n).cast("double") for n in names]).alias("features"))

    @cached_property
    def wide_training(self) -> DataFrame:
        """The training frame with one column per kept feature and the tournament-window flag (for model fitting)."""
        return self.full_dataset.select(
            "id", "season", F.col("point_diff").cast("double").alias("label"), "weight", in_window("date").alias("in_window"),
            *[F.col(n).cast("double") for n in self.feature_names])
