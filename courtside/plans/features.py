"""Team, player and matchup feature snapshots.

A snapshot describes every entity as of one day over a lookback window and is
stored in long form (entity, feature_date, feature_name, lookback_days,
feature_value).  Each snapshot is one filtered scan, one grouped aggregate
(combined map-side) and an unpivot; the small per-team side of a matchup
join is left to adaptive execution, which broadcasts it when its measured
size allows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.functions.scalars import (
    HOME_ADVANTAGE, confidence_tier, heuristic_spread, home_pick, logistic_probability,
)
from courtside.operators.latest import latest_per_key
from courtside.session import new_run_dir
from courtside.sources.sinks import upsert_partitions, write_report, write_table
from courtside.sources.tables import BOX_SCORE_STATS, SCHEMAS, read_table

AS_OF = "2025-03-01"
LOOKBACK_DAYS = 30
TEAM_FEATURES = ("wins", "losses", "win_percentage", "points_per_game")
PLAYER_MEANS = ("points", "rebounds", "assists", "steals", "blocks", "turnovers", "minutes")


def _date(d: str | dt.date) -> Column:
    return F.lit(d if isinstance(d, dt.date) else dt.date.fromisoformat(d))


def scored_games(games: DataFrame) -> DataFrame:
    return games.filter(
        (F.col("status") == "final") & F.col("home_score").isNotNull() & F.col("away_score").isNotNull()
    )


def team_games(games: DataFrame) -> DataFrame:
    """Each game once per side: game_id, date, status, team_id, opponent_id, team_score, opponent_score, side.

    Both sides come from one scan (``inline`` of a two-element array) instead
    of a union of two scans.
    """
    home = F.struct(
        F.col("home_team").alias("team_id"), F.col("away_team").alias("opponent_id"),
        F.col("home_score").alias("team_score"), F.col("away_score").alias("opponent_score"),
        F.lit("Home").alias("side"),
    )
    away = F.struct(
        F.col("away_team").alias("team_id"), F.col("home_team").alias("opponent_id"),
        F.col("away_score").alias("team_score"), F.col("home_score").alias("opponent_score"),
        F.lit("Away").alias("side"),
    )
    return games.select("game_id", "date", "status", F.inline(F.array(home, away)))


def team_record(sides: DataFrame, keys: list[str]) -> DataFrame:
    """wins, losses (level games count as neither), win_percentage, points_per_game, games."""
    ts, os_ = F.col("team_score"), F.col("opponent_score")
    return sides.groupBy(*keys).agg(
        F.count_if(ts > os_).cast("double").alias("wins"),
        F.count_if(ts < os_).cast("double").alias("losses"),
        F.avg(ts).alias("points_per_game"),
        F.avg(os_).alias("points_allowed_per_game"),
        F.count(F.lit(1)).alias("games"),
    ).withColumn(
        "win_percentage",
        F.coalesce(F.try_divide(F.col("wins"), F.col("wins") + F.col("losses")), F.lit(0.0)),
    )


def team_snapshot_wide(
    games: DataFrame, teams: DataFrame, as_of: str | dt.date = AS_OF, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """One row per team of ``teams`` with a scored game in [as_of - lookback, as_of]."""
    end = _date(as_of)
    window = scored_games(games).filter(F.col("date").between(F.date_sub(end, lookback_days), end))
    sides = team_games(window).join(teams.select("team_id"), "team_id", "left_semi")
    return team_record(sides, ["team_id"]).select("team_id", *TEAM_FEATURES)


def to_long(wide: DataFrame, key: str, features, as_of, lookback_days: int) -> DataFrame:
    """Wide features to snapshot rows; null values give no row."""
    return (
        wide.select(key, *[F.col(f).cast("double").alias(f) for f in features])
        .unpivot([key], list(features), "feature_name", "feature_value")
        .filter(F.col("feature_value").isNotNull())
        .select(
            key, _date(as_of).alias("feature_date"), "feature_name",
            F.lit(lookback_days).cast("int").alias("lookback_days"), "feature_value",
        )
    )


def _store_snapshot(spark: SparkSession, batch: DataFrame, table: str, key: str, store_root: str | None, job: str):
    """Upsert a snapshot batch into its table (partitioned by feature_date) and report what was written."""
    run = new_run_dir(spark, job)
    root = store_root or f"{run}/{table}"
    keys = [key, "feature_date", "feature_name", "lookback_days"]
    batch = write_table(batch, f"{run}/batch")
    stored = upsert_partitions(batch, root, SCHEMAS[table], keys, "feature_date", f"{run}/staged_{table}")
    counts = batch.agg(F.countDistinct(key).alias("entities"), F.count(F.lit(1)).alias("features")).first()
    write_report(spark, f"{run}/report", entities=counts["entities"], features=counts["features"])
    return stored


def team_feature_snapshot(
    spark: SparkSession, data_dir: str, as_of: str = AS_OF, lookback_days: int = LOOKBACK_DAYS,
    store_root: str | None = None,
) -> DataFrame:
    """Daily team snapshot (wins, losses, win %, points per game), upserted into team_features."""
    games, teams = read_table(spark, data_dir, "games"), read_table(spark, data_dir, "teams")
    batch = to_long(team_snapshot_wide(games, teams, as_of, lookback_days), "team_id", TEAM_FEATURES,
                    as_of, lookback_days)
    stored = _store_snapshot(spark, batch, "team_features", "team_id", store_root, "team_feature_snapshot")
    return stored.filter((F.col("feature_date") == _date(as_of)) & (F.col("lookback_days") == lookback_days))


TEAM_FEATURE_SNAPSHOT_SQL = """
WITH sides AS (
  SELECT home_team AS team_id, home_score AS ts, away_score AS os FROM games
  WHERE status = 'final' AND home_score IS NOT NULL AND away_score IS NOT NULL
    AND date BETWEEN DATE '2025-03-01' - 30 AND DATE '2025-03-01'
  UNION ALL
  SELECT away_team, away_score, home_score FROM games
  WHERE status = 'final' AND home_score IS NOT NULL AND away_score IS NOT NULL
    AND date BETWEEN DATE '2025-03-01' - 30 AND DATE '2025-03-01'),
agg AS (
  SELECT team_id, count(*) FILTER (WHERE ts > os)::DOUBLE AS wins, count(*) FILTER (WHERE ts < os)::DOUBLE AS losses,
         avg(ts) AS points_per_game
  FROM sides WHERE team_id IN (SELECT team_id FROM teams) GROUP BY team_id)
SELECT team_id, DATE '2025-03-01' AS feature_date, feature_name, 30 AS lookback_days, feature_value FROM (
  SELECT team_id, wins, losses, coalesce(wins / nullif(wins + losses, 0), 0.0) AS win_percentage, points_per_game
  FROM agg) UNPIVOT (feature_value FOR feature_name IN (wins, losses, win_percentage, points_per_game))
"""


# --------------------------------------------------------------------------- players

_LINE_VALUES = ("team_id", *BOX_SCORE_STATS)


def box_score_order() -> list[Column]:
    """Load order of box-score lines: newest created_at wins.

    Lines loaded at the same instant are ranked by how many values they fill
    and then by their values as text, so a rerun always keeps the same line.
    """
    filled = sum(F.col(c).isNotNull().cast("int") for c in _LINE_VALUES)
    text = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in _LINE_VALUES])
    return [F.col("created_at"), filled, text]


def box_scores(player_stats: DataFrame) -> DataFrame:
    """One line per (player_id, game_id): the most recently loaded one."""
    return latest_per_key(player_stats, ["player_id", "game_id"], box_score_order())


# The same reduction in SQL, as a common table expression named ``lines``.
LATEST_BOX_SCORES_SQL = """lines AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY player_id, game_id
      ORDER BY created_at DESC, ({filled}) DESC, concat_ws('|', {text}) DESC) AS rn
    FROM player_stats) WHERE rn = 1)""".format(
    filled=" + ".join(f"({c} IS NOT NULL)::INT" for c in _LINE_VALUES),
    text=", ".join(f"coalesce({c}::VARCHAR, '')" for c in _LINE_VALUES),
)


def player_snapshot_wide(
    player_stats: DataFrame, games: DataFrame, players: DataFrame,
    as_of: str | dt.date = AS_OF, lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    end = _date(as_of)
    in_window = games.filter(
        (F.col("status") == "final") & F.col("date").between(F.date_sub(end, lookback_days), end)
    ).select("game_id")
    # Both filters are on the key of a line, so they can go before the newest line is chosen.
    lines = box_scores(
        player_stats.join(in_window, "game_id", "left_semi").join(players.select("player_id"), "player_id", "left_semi")
    )
    means = [F.avg(c).alias(f"{c}_per_game") for c in PLAYER_MEANS]
    agg = lines.groupBy("player_id").agg(
        F.count(F.lit(1)).cast("double").alias("games_played"), *means,
        F.sum("points").alias("_pts"), F.sum("minutes").alias("_min"),
    )
    ppm = F.when(F.col("_min") > 0, F.col("_pts") / F.col("_min")).otherwise(F.lit(0.0))
    eff = (
        F.col("points_per_game") + F.col("rebounds_per_game") + F.col("assists_per_game")
        + F.col("steals_per_game") + F.col("blocks_per_game") - F.col("turnovers_per_game")
    )
    return agg.withColumn("points_per_minute", ppm).withColumn("efficiency_rating", eff).drop("_pts", "_min")


PLAYER_FEATURES = (
    "games_played", *[f"{c}_per_game" for c in PLAYER_MEANS], "points_per_minute", "efficiency_rating",
)


def player_feature_snapshot(
    spark: SparkSession, data_dir: str, as_of: str = AS_OF, lookback_days: int = LOOKBACK_DAYS,
    store_root: str | None = None,
) -> DataFrame:
    """Daily player snapshot of per-game averages, points per minute and efficiency."""
    wide = player_snapshot_wide(
        read_table(spark, data_dir, "player_stats"), read_table(spark, data_dir, "games"),
        read_table(spark, data_dir, "players"), as_of, lookback_days,
    )
    batch = to_long(wide, "player_id", PLAYER_FEATURES, as_of, lookback_days)
    stored = _store_snapshot(spark, batch, "player_features", "player_id", store_root, "player_feature_snapshot")
    return stored.filter((F.col("feature_date") == _date(as_of)) & (F.col("lookback_days") == lookback_days))


PLAYER_FEATURE_SNAPSHOT_SQL = "WITH " + LATEST_BOX_SCORES_SQL + """,
w AS (
  SELECT l.* FROM lines l
  WHERE l.game_id IN (SELECT game_id FROM games WHERE status = 'final'
                      AND date BETWEEN DATE '2025-03-01' - 30 AND DATE '2025-03-01')
    AND l.player_id IN (SELECT player_id FROM players)),
agg AS (
  SELECT player_id, count(*)::DOUBLE AS games_played,
         avg(points) AS points_per_game, avg(rebounds) AS rebounds_per_game, avg(assists) AS assists_per_game,
         avg(steals) AS steals_per_game, avg(blocks) AS blocks_per_game, avg(turnovers) AS turnovers_per_game,
         avg(minutes) AS minutes_per_game,
         CASE WHEN sum(minutes) > 0 THEN sum(points)::DOUBLE / sum(minutes) ELSE 0.0 END AS points_per_minute
  FROM w GROUP BY player_id)
SELECT player_id, DATE '2025-03-01' AS feature_date, feature_name, 30 AS lookback_days, feature_value FROM (
  SELECT *, points_per_game + rebounds_per_game + assists_per_game + steals_per_game + blocks_per_game
            - turnovers_per_game AS efficiency_rating FROM agg)
UNPIVOT (feature_value FOR feature_name IN (games_played, points_per_game, rebounds_per_game, assists_per_game,
         steals_per_game, blocks_per_game, turnovers_per_game, minutes_per_game, points_per_minute,
         efficiency_rating))
"""


# --------------------------------------------------------------------------- matchups

MATCHUP_FEATURES = (
    "win_percentage_diff", "points_per_game_diff", "home_advantage", "predicted_home_score",
    "predicted_away_score", "predicted_point_diff", "home_win_probability",
)


def with_sides(games: DataFrame, wide: DataFrame, features, how: str = "left") -> DataFrame:
    """Attach each side's team features as home_<f> and away_<f>."""
    home = wide.select(F.col("team_id").alias("home_team"), *[F.col(f).alias(f"home_{f}") for f in features])
    away = wide.select(F.col("team_id").alias("away_team"), *[F.col(f).alias(f"away_{f}") for f in features])
    return games.join(home, "home_team", how).join(away, "away_team", how)


def matchup_wide(games_with_sides: DataFrame) -> DataFrame:
    """Matchup features from home_/away_ win_percentage and points_per_game columns."""
    h, a = F.col("home_points_per_game"), F.col("away_points_per_game")
    d = heuristic_spread(h, a)
    return games_with_sides.select(
        "game_id",
        (F.col("home_win_percentage") - F.col("away_win_percentage")).alias("win_percentage_diff"),
        (h - a).alias("points_per_game_diff"),
        F.lit(HOME_ADVANTAGE).alias("home_advantage"),
        F.when(a.isNotNull(), h).alias("predicted_home_score"),
        F.when(h.isNotNull(), a).alias("predicted_away_score"),
        d.alias("predicted_point_diff"),
        logistic_probability(d).alias("home_win_probability"),
    )


def matchup_snapshot(
    games: DataFrame, teams: DataFrame, as_of: str | dt.date = AS_OF, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Long matchup features for every game dated on or after as_of - lookback (future games too)."""
    wide = team_snapshot_wide(games, teams, as_of, lookback_days)
    recent = games.filter(F.col("date") >= F.date_sub(_date(as_of), lookback_days)).select(
        "game_id", "home_team", "away_team"
    )
    return to_long(matchup_wide(with_sides(recent, wide, TEAM_FEATURES)), "game_id", MATCHUP_FEATURES,
                   as_of, lookback_days)


def matchup_feature_snapshot(
    spark: SparkSession, data_dir: str, as_of: str = AS_OF, lookback_days: int = LOOKBACK_DAYS,
    store_root: str | None = None,
) -> DataFrame:
    """Per game, matchup features from both teams' same-day snapshot, upserted into game_features."""
    batch = matchup_snapshot(read_table(spark, data_dir, "games"), read_table(spark, data_dir, "teams"),
                             as_of, lookback_days)
    stored = _store_snapshot(spark, batch, "game_features", "game_id", store_root, "matchup_feature_snapshot")
    return stored.filter((F.col("feature_date") == _date(as_of)) & (F.col("lookback_days") == lookback_days))


MATCHUP_FEATURE_SNAPSHOT_SQL = """
WITH sides AS (
  SELECT home_team AS team_id, home_score AS ts, away_score AS os FROM games
  WHERE status = 'final' AND home_score IS NOT NULL AND away_score IS NOT NULL
    AND date BETWEEN DATE '2025-03-01' - 30 AND DATE '2025-03-01'
  UNION ALL
  SELECT away_team, away_score, home_score FROM games
  WHERE status = 'final' AND home_score IS NOT NULL AND away_score IS NOT NULL
    AND date BETWEEN DATE '2025-03-01' - 30 AND DATE '2025-03-01'),
t AS (
  SELECT team_id, coalesce((count(*) FILTER (WHERE ts > os))::DOUBLE
                           / nullif(count(*) FILTER (WHERE ts > os) + count(*) FILTER (WHERE ts < os), 0), 0.0) AS wp,
         avg(ts) AS ppg
  FROM sides WHERE team_id IN (SELECT team_id FROM teams) GROUP BY team_id),
m AS (
  SELECT g.game_id, h.wp - a.wp AS win_percentage_diff, h.ppg - a.ppg AS points_per_game_diff,
         0.6 AS home_advantage, CASE WHEN a.ppg IS NOT NULL THEN h.ppg END AS predicted_home_score,
         CASE WHEN h.ppg IS NOT NULL THEN a.ppg END AS predicted_away_score,
         h.ppg - a.ppg + 3.5 AS predicted_point_diff,
         1.0 / (1.0 + exp(-0.2 * (h.ppg - a.ppg + 3.5))) AS home_win_probability
  FROM games g LEFT JOIN t h ON h.team_id = g.home_team LEFT JOIN t a ON a.team_id = g.away_team
  WHERE g.date >= DATE '2025-03-01' - 30)
SELECT game_id, DATE '2025-03-01' AS feature_date, feature_name, 30 AS lookback_days, feature_value
FROM m UNPIVOT (feature_value FOR feature_name IN (win_percentage_diff, points_per_game_diff, home_advantage,
                predicted_home_score, predicted_away_score, predicted_point_diff, home_win_probability))
"""


# --------------------------------------------------------------------------- upcoming games

def upcoming_games(games: DataFrame, as_of: str | dt.date = AS_OF, days_ahead: int | None = None) -> DataFrame:
    """Scheduled games dated on or after as_of (optionally within a horizon)."""
    start = _date(as_of)
    cond = (F.col("status") == "scheduled") & (F.col("date") >= start)
    if days_ahead is not None:
        cond &= F.col("date") <= F.date_add(start, days_ahead)
    return games.filter(cond)


def favourite_by_heuristic(
    spark: SparkSession, data_dir: str, as_of: str = AS_OF, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Who is favoured in each upcoming game by the heuristic spread, with winner and tier."""
    games, teams = read_table(spark, data_dir, "games"), read_table(spark, data_dir, "teams")
    wide = team_snapshot_wide(games, teams, as_of, lookback_days)
    up = upcoming_games(games, as_of).select("game_id", "home_team", "away_team")
    joined = with_sides(up, wide, ["points_per_game"], how="inner")
    spread = heuristic_spread("home_points_per_game", "away_points_per_game")
    return joined.select(
        "game_id", "home_team", "away_team", spread.alias("predicted_spread"),
    ).withColumn("win_probability", logistic_probability("predicted_spread")).withColumn(
        "predicted_winner",
        F.when(home_pick("win_probability", inclusive=True), F.col("home_team")).otherwise(F.col("away_team")),
    ).withColumn("confidence_level", confidence_tier("win_probability"))


FAVOURITE_BY_HEURISTIC_SQL = """
WITH sides AS (
  SELECT home_team AS team_id, home_score AS ts FROM games
  WHERE status = 'final' AND home_score IS NOT NULL AND away_score IS NOT NULL
    AND date BETWEEN DATE '2025-03-01' - 30 AND DATE '2025-03-01'
  UNION ALL
  SELECT away_team, away_score FROM games
  WHERE status = 'final' AND home_score IS NOT NULL AND away_score IS NOT NULL
    AND date BETWEEN DATE '2025-03-01' - 30 AND DATE '2025-03-01'),
t AS (SELECT team_id, avg(ts) AS ppg FROM sides WHERE team_id IN (SELECT team_id FROM teams) GROUP BY team_id),
s AS (
  SELECT g.game_id, g.home_team, g.away_team, h.ppg - a.ppg + 3.5 AS predicted_spread
  FROM games g JOIN t h ON h.team_id = g.home_team JOIN t a ON a.team_id = g.away_team
  WHERE g.status = 'scheduled' AND g.date >= DATE '2025-03-01'),
p AS (SELECT *, 1.0 / (1.0 + exp(-0.2 * predicted_spread)) AS win_probability FROM s)
SELECT game_id, home_team, away_team, predicted_spread, win_probability,
       CASE WHEN win_probability >= 0.5 THEN home_team ELSE away_team END AS predicted_winner,
       CASE WHEN win_probability >= 0.75 THEN 'High' WHEN win_probability >= 0.6 THEN 'Medium' ELSE 'Low' END
         AS confidence_level
FROM p
"""


def team_comparison(
    spark: SparkSession, data_dir: str, as_of: str = AS_OF, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """For each upcoming game, both teams side by side on every snapshot feature both have."""
    games, teams = read_table(spark, data_dir, "games"), read_table(spark, data_dir, "teams")
    long = to_long(team_snapshot_wide(games, teams, as_of, lookback_days), "team_id", TEAM_FEATURES,
                   as_of, lookback_days).select("team_id", "feature_name", "feature_value")
    pairs = upcoming_games(games, as_of).select("game_id", "home_team", "away_team")
    home = long.select(F.col("team_id").alias("home_team"), "feature_name", F.col("feature_value").alias("home_value"))
    away = long.select(F.col("team_id").alias("away_team"), "feature_name", F.col("feature_value").alias("away_value"))
    both = pairs.join(home, "home_team").join(away, ["away_team", "feature_name"])
    rank = F.row_number().over(Window.partitionBy("game_id").orderBy("feature_name"))
    return both.select("game_id", "feature_name", rank.alias("feature_rank"), "home_value", "away_value")


def net_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team: points scored per game minus points allowed per game over all its final games."""
    games, teams = read_table(spark, data_dir, "games"), read_table(spark, data_dir, "teams")
    sides = team_games(scored_games(games)).join(teams.select("team_id"), "team_id", "left_semi")
    return sides.groupBy("team_id").agg(
        F.count(F.lit(1)).alias("games"),
        F.avg("team_score").alias("points_per_game"),
        F.avg("opponent_score").alias("defensive_rating"),
    ).withColumn("net_rating", F.col("points_per_game") - F.col("defensive_rating"))


NET_RATING_SQL = """
WITH sides AS (
  SELECT home_team AS team_id, home_score AS ts, away_score AS os FROM games
  WHERE status = 'final' AND home_score IS NOT NULL AND away_score IS NOT NULL
  UNION ALL
  SELECT away_team, away_score, home_score FROM games
  WHERE status = 'final' AND home_score IS NOT NULL AND away_score IS NOT NULL)
SELECT team_id, count(*) AS games, avg(ts) AS points_per_game, avg(os) AS defensive_rating,
       avg(ts) - avg(os) AS net_rating
FROM sides WHERE team_id IN (SELECT team_id FROM teams) GROUP BY team_id
"""

TEAM_COMPARISON_SQL = """
WITH sides AS (
  SELECT home_team AS team_id, home_score AS ts, away_score AS os FROM games
  WHERE status = 'final' AND home_score IS NOT NULL AND away_score IS NOT NULL
    AND date BETWEEN DATE '2025-03-01' - 30 AND DATE '2025-03-01'
  UNION ALL
  SELECT away_team, away_score, home_score FROM games
  WHERE status = 'final' AND home_score IS NOT NULL AND away_score IS NOT NULL
    AND date BETWEEN DATE '2025-03-01' - 30 AND DATE '2025-03-01'),
agg AS (
  SELECT team_id, count(*) FILTER (WHERE ts > os)::DOUBLE AS wins, count(*) FILTER (WHERE ts < os)::DOUBLE AS losses,
         avg(ts) AS points_per_game
  FROM sides WHERE team_id IN (SELECT team_id FROM teams) GROUP BY team_id),
long AS (
  SELECT team_id, feature_name, feature_value FROM (
    SELECT team_id, wins, losses, coalesce(wins / nullif(wins + losses, 0), 0.0) AS win_percentage, points_per_game
    FROM agg) UNPIVOT (feature_value FOR feature_name IN (wins, losses, win_percentage, points_per_game)))
SELECT g.game_id, h.feature_name,
       row_number() OVER (PARTITION BY g.game_id ORDER BY h.feature_name)::INT AS feature_rank,
       h.feature_value AS home_value, a.feature_value AS away_value
FROM games g JOIN long h ON h.team_id = g.home_team
JOIN long a ON a.team_id = g.away_team AND a.feature_name = h.feature_name
WHERE g.status = 'scheduled' AND g.date >= DATE '2025-03-01'
"""

