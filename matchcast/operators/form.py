"""What was known about each team before a game: form so far, shared opponents and roster turnover."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchcast.operators import features as FE
from matchcast.operators import normalize as N


def pregame_form(games: DataFrame, ballots: DataFrame, poll: str = "ap") -> DataFrame:
    """Each side's record, margin, rest and poll rank as known on the day before a game.

    ``games`` are completed games and ``ballots`` raw poll records. Games and ballots are
    first summed up per team and day, so a window never holds more rows than
    a season has days, and results of the game's own day stay out. The rank is that of the newest
    earlier ballot (its smallest, if several tie), ``UNRANKED`` without one.
    """
    sides = FE.participant_rows(games, ("id", "season", "date")).withColumn("day", F.to_date("date"))
    ranked = ballots.filter((F.lower(F.trim(F.col("poll"))) == poll) & F.col("rank").isNotNull()).select(
        F.col("team.id").alias("team_id"), F.col("request_season").alias("season"), F.to_date("fetched_at").alias("day"),
        F.struct("fetched_at", (-F.col("rank")).alias("neg_rank")).alias("ballot"))
    played = sides.select("team_id", "season", "day", "win", (F.col("own_score") - F.col("other_score")).alias("margin"))
    days = played.unionByName(ranked, allowMissingColumns=True).groupBy("team_id", "season", "day").agg(
        F.count("win").alias("games"), F.sum("win").alias("wins"), F.sum("margin").alias("margin"), F.max("ballot").alias("ballot"))
    earlier = Window.partitionBy("team_id", "season").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("games").over(earlier), F.lit(0))
    known = days.filter(F.col("day").isNotNull()).select(
        "team_id", "season", "day", before.alias("games_before"),
        (F.sum("wins").over(earlier) / F.when(before > 0, before)).alias("win_rate"),
        (F.sum("margin").over(earlier) / F.when(before > 0, before)).alias("mean_margin"),
        F.datediff("day", F.max(F.when(F.col("games") > 0, F.col("day"))).over(earlier)).alias("rest_days"),
        F.coalesce(-F.last("ballot", ignorenulls=True).over(earlier)["neg_rank"], F.lit(FE.UNRANKED)).cast("double").alias("ap_rank"))
    return sides.join(known, ["team_id", "season", "day"]).select(
        "id", "is_home", "team_id", "season", "games_before", "win_rate", "mean_margin", "rest_days", "ap_rank")


def common_opponents(slots: DataFrame, games: DataFrame, month: int = 3, day: int = 14) -> DataFrame:
    """How both sides of each tournament slot did against shared opponents and each other, before the tournament.

    ``slots`` have two teams each. Results count up to the given day of the season's second
    year. Games are first summed up per season, team and opponent, so each opponent counts once.
    """
    early = games.filter(F.col("date") < F.make_date(F.col("season") + 1, F.lit(month), F.lit(day)))
    margin = F.col("own_score") - F.col("other_score")
    met = FE.participant_rows(early).groupBy("season", "team_id", "opponent_id").agg(
        F.avg(margin).alias("margin"), F.count(F.lit(1)).alias("games"), F.count_if(margin > 0).alias("won"))
    sides = slots.select("game_id", "season", F.col("home_team_id").alias("team_a_id"), F.col("away_team_id").alias("team_b_id"))
    a = met.select("season", F.col("team_id").alias("team_a_id"), "opponent_id", F.col("margin").alias("a"), "games", "won")
    b = met.select("season", F.col("team_id").alias("team_b_id"), "opponent_id", F.col("margin").alias("b"))
    rows = sides.join(a, ["season", "team_a_id"], "left").join(b, ["season", "team_b_id", "opponent_id"], "left")
    other = F.col("opponent_id")
    shared = F.col("b").isNotNull() & (other != 0) & (other != F.col("team_a_id")) & (other != F.col("team_b_id"))
    direct = other == F.col("team_b_id")
    found = rows.groupBy("game_id", "season", "team_a_id", "team_b_id").agg(
        F.count_if(shared).alias("common"), F.avg(F.when(shared, F.col("a"))).alias("margin_a"),
        F.avg(F.when(shared, F.col("b"))).alias("margin_b"), F.coalesce(F.max(F.when(direct, F.col("games"))), F.lit(0)).alias("meetings"),
        F.coalesce(F.max(F.when(direct, F.col("won"))), F.lit(0)).alias("wins_a"))
    return found.select("game_id", "season", "team_a_id", "team_b_id", "common", "margin_a", "margin_b",
                        (F.col("margin_a") - F.col("margin_b")).alias("edge"), "meetings", "wins_a")


def roster_continuity(raw_players: DataFrame) -> DataFrame:
    """How much of a team's roster and scoring returns from the season before.

    One row per team and season with player lines in both seasons. Each line
    counts once as this season's and once as next season's past, so one
    grouping by player, team and season matches them without a join.
    """
    lines = N.latest_per_key(raw_players.select(
        F.col("player.id").alias("player_id"), F.col("team.id").alias("team_id"), "season", "fetched_at", "games_played", "pts"),
        ["player_id", "team_id", "season"])
    points = F.coalesce(F.col("games_played") * F.col("pts"), F.lit(0.0))
    roles = lines.select("player_id", "team_id", F.inline(F.array(
        F.struct(F.col("season"), F.lit(1).alias("now"), F.lit(0).alias("before"), F.lit(0.0).alias("points")),
        F.struct((F.col("season") + 1).alias("season"), F.lit(0).alias("now"), F.lit(1).alias("before"), points.alias("points")))))
    members = roles.groupBy("player_id", "team_id", "season").agg(*[F.max(c).alias(c) for c in ("now", "before", "points")])
    anywhere = F.max("before").over(Window.partitionBy("player_id", "season"))
    returns, comes = F.col("now") * F.col("before"), F.col("now") * (1 - F.col("before"))
    teams = members.withColumn("anywhere", anywhere).groupBy("team_id", "season").agg(
        F.sum("now").alias("now"), F.sum("before").alias("previous"), F.sum(returns).alias("returning"),
        F.sum(comes).alias("newcomers"), F.sum(comes * F.col("anywhere")).alias("transfers"),
        F.sum("points").alias("points"), F.sum(returns * F.col("points")).alias("kept"))
    return teams.filter((F.col("now") > 0) & (F.col("previous") > 0)).select(
        "team_id", "season", "previous", "returning", "newcomers", "transfers",
        (F.col("kept") / F.when(F.col("points") != 0, F.col("points"))).alias("returning_points_share"))
