"""Betting-line baselines: one consensus line per game, scored like a model.

A model's probabilities are worth little unless they beat the market's. The
consensus line turns every vendor's latest home spread into one predicted
home margin, which the metric operators then score next to a model's margins
on the same games.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.operators import metrics as M
from matchcast.operators.features_sql import TEAM_FEATURES_SQL
from matchcast.operators.normalize import NORMALIZE_GAMES_SQL


def consensus_lines(odds: DataFrame) -> DataFrame:
    """Per game: how many vendors quote a spread, and the median of their latest spreads.

    Vendor names are trimmed and lower-cased, so case and blank variants are
    one vendor. Each vendor counts once, with its latest non-NULL spread by
    ``updated_at`` (the larger spread on a tie). The first aggregate folds a
    vendor's updates map-side, so the per-game median sees one value per
    vendor however often a line was updated.
    """
    vendor = F.lower(F.trim("vendor"))
    latest = (odds.filter(F.col("spread").isNotNull())
              .groupBy("game_id", vendor.alias("vendor"))
              .agg(F.max(F.struct("updated_at", "spread")).alias("l")))
    return latest.groupBy("game_id").agg(F.count(F.lit(1)).alias("vendors"),
                                         F.median("l.spread").alias("spread"))


def win_chances(odds: DataFrame) -> DataFrame:
    """The market's home win chance per game, from all vendors' money lines.

    Dividing by the sum of both prices' chances takes out the vendor's margin. Each vendor
    counts with its latest line that has both prices; lines that tie for the latest
    count with the mean of their distinct chances. ``home_prob`` is the vendors' median.
    """
    def implied(side: str) -> F.Column:
        price = F.col(f"moneyline.{side}").cast("double")
        return F.when(price > 0, 100 / (price + 100)).when(price < 0, -price / (100 - price))

    home, away = implied("home"), implied("away")
    lines = odds.select("game_id", F.lower(F.trim("vendor")).alias("vendor"), "updated_at", (home / (home + away)).alias("chance"))
    moments = lines.filter(F.col("chance").isNotNull()).groupBy("game_id", "vendor", "updated_at").agg(
        F.sort_array(F.collect_set("chance")).alias("chances"))
    mean = F.aggregate("chances", F.lit(0.0), lambda total, c: total + c) / F.size("chances")
    latest = moments.groupBy("game_id", "vendor").agg(F.max(F.struct("updated_at", mean.alias("chance"))).alias("l"))
    return latest.groupBy("game_id").agg(F.count(F.lit(1)).alias("vendors"), F.median("l.chance").alias("home_prob"))


def compare_sources(scored: DataFrame, sources: list[str], by: list[str]) -> DataFrame:
    """Error and probability metrics of several predicted-margin columns on the same rows.

    ``scored`` has ``actual`` and one column per source; the result has one
    row per group and source.
    """
    long = scored.select(*by, "actual", F.inline(F.array(*[
        F.struct(F.lit(s).alias("source"), F.col(s).cast("double").alias("predicted"))
        for s in sources])))
    keys = [*by, "source"]
    reg = M.regression_metrics(long, keys)
    prob = M.probability_metrics(long, keys).drop("n_games")
    return reg.join(prob, keys).select(*keys, "n_games", "mae", "rmse", "log_loss", "brier",
                                       "accuracy")


def market_vs_model(model_scores: DataFrame, odds: DataFrame) -> DataFrame:
    """Per season, a model's margins and the consensus line's margins scored on the games both price.

    The line is the home spread, so the market's predicted home margin is its
    negative.
    """
    lines = consensus_lines(odds).select(F.col("game_id").alias("id"), "spread")
    both = model_scores.join(lines, "id").select(
        "id", "season", "actual", F.col("predicted").alias("model"),
        (-F.col("spread")).alias("market"))
    return compare_sources(both, ["model", "market"], ["season"])


# Per season and source (the stand-in spread model or the consensus betting
# line), scored on completed games that have a line.
MARKET_BASELINE_METRICS_SQL = f"""
WITH g AS ({NORMALIZE_GAMES_SQL}),
tf AS ({TEAM_FEATURES_SQL}),
vendor_lines AS (
  SELECT game_id, spread FROM (
    SELECT game_id, spread, row_number() OVER (PARTITION BY game_id, lower(trim(vendor))
                                               ORDER BY updated_at DESC, spread DESC) AS rn
    FROM odds_feed WHERE spread IS NOT NULL) WHERE rn = 1
),
lines AS (SELECT game_id, median(spread) AS spread FROM vendor_lines GROUP BY game_id),
scored AS (
  SELECT g.season, CAST(g.point_diff AS DOUBLE) AS actual,
         3 + 30 * (coalesce(h.win_percentage, 0.5) - coalesce(a.win_percentage, 0.5)) AS model,
         -l.spread AS market
  FROM g JOIN lines l ON l.game_id = g.id
  LEFT JOIN tf h ON h.team_id = g.home_team_id AND h.season = g.season
  LEFT JOIN tf a ON a.team_id = g.away_team_id AND a.season = g.season
),
long AS (
  SELECT season, actual, 'model' AS source, model AS predicted FROM scored
  UNION ALL
  SELECT season, actual, 'market' AS source, market AS predicted FROM scored
),
p AS (
  SELECT *, greatest(least(1 / (1 + exp(-predicted / 10)), 1 - 1e-7), 1e-7) AS q,
         CASE WHEN actual > 0 THEN 1 ELSE 0 END AS y
  FROM long
)
SELECT season, source, count(*) AS n_games, avg(abs(actual - predicted)) AS mae,
       sqrt(avg((actual - predicted) * (actual - predicted))) AS rmse,
       avg(-(y * ln(q) + (1 - y) * ln(1 - q))) AS log_loss, avg((q - y) * (q - y)) AS brier,
       avg(CASE WHEN (q > 0.5) = (y = 1) THEN 1.0 ELSE 0.0 END) AS accuracy
FROM p GROUP BY season, source
"""

# Per game, the median over vendors of their latest money line's home chance.
WIN_CHANCES_SQL = """
WITH prices AS (
  SELECT game_id, lower(trim(vendor)) AS vendor, updated_at,
         CASE WHEN moneyline.home > 0 THEN 100.0 / (moneyline.home + 100)
              WHEN moneyline.home < 0 THEN -moneyline.home / (100.0 - moneyline.home) END AS home,
         CASE WHEN moneyline.away > 0 THEN 100.0 / (moneyline.away + 100)
              WHEN moneyline.away < 0 THEN -moneyline.away / (100.0 - moneyline.away) END AS away
  FROM odds_feed
),
latest AS (
  SELECT DISTINCT game_id, vendor, CAST(home AS DOUBLE) / (home + away) AS chance
  FROM prices WHERE home IS NOT NULL AND away IS NOT NULL
  QUALIFY rank() OVER (PARTITION BY game_id, vendor ORDER BY updated_at DESC NULLS LAST) = 1
),
vendors AS (SELECT game_id, vendor, avg(chance) AS chance FROM latest GROUP BY game_id, vendor)
SELECT game_id, count(*) AS vendors, median(chance) AS home_prob FROM vendors GROUP BY game_id
"""
