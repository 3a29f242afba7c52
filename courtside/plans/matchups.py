"""Head-to-head history of team pairs, as it stood before each game.

A pair's meetings are first reduced to one row per (pair, day) with the
day's wins of each side, meetings and margin, so the ordered window that
accumulates earlier meetings holds one row per day the pair met, never every
row of a pair that meets very often.  Each game then reads the totals of the
days strictly before its own day, so a game never sees its own result or a
later one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.operators.ranking import with_trailing
from courtside.plans.features import scored_games, team_games
from courtside.sources.tables import read_table


def head_to_head_before(games: DataFrame) -> DataFrame:
    """Per scored game: earlier meetings of its two teams, the home side's wins and losses, and mean margin."""
    scored = scored_games(games).select(
        "game_id", "date", "home_team", "away_team",
        F.least("home_team", "away_team").alias("_lo"), F.greatest("home_team", "away_team").alias("_hi"),
        # margin of the pair's lower id: home margin when the lower id plays at home
        F.when(F.col("home_team") <= F.col("away_team"), F.col("home_score") - F.col("away_score"))
        .otherwise(F.col("away_score") - F.col("home_score")).alias("_lo_margin"),
    )
    per_day = scored.groupBy("_lo", "_hi", "date").agg(
        F.count(F.lit(1)).alias("_m"),
        F.count_if(F.col("_lo_margin") > 0).alias("_lo_w"),
        F.count_if(F.col("_lo_margin") < 0).alias("_hi_w"),
        F.sum("_lo_margin").alias("_lo_sum"),
    )
    before = Window.partitionBy("_lo", "_hi").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    totals = per_day.select(
        "_lo", "_hi", "date",
        *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in ("_m", "_lo_w", "_hi_w", "_lo_sum")],
    )
    joined = scored.join(totals, ["_lo", "_hi", "date"])
    home_is_lo = F.col("home_team") == F.col("_lo")
    return joined.select(
        "game_id", "date", "home_team", "away_team",
        F.col("_m").alias("meetings"),
        F.when(home_is_lo, F.col("_lo_w")).otherwise(F.col("_hi_w")).alias("home_wins"),
        F.when(home_is_lo, F.col("_hi_w")).otherwise(F.col("_lo_w")).alias("away_wins"),
        F.when(F.col("_m") > 0, F.when(home_is_lo, F.col("_lo_sum")).otherwise(-F.col("_lo_sum")) / F.col("_m"))
        .alias("home_margin_mean"),
    )


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every final game, the two teams' earlier meetings: count, home side's wins and losses, mean margin."""
    return head_to_head_before(read_table(spark, data_dir, "games"))


HEAD_TO_HEAD_SQL = """
WITH s AS (
  SELECT * FROM games WHERE status = 'final' AND home_score IS NOT NULL AND away_score IS NOT NULL)
SELECT g.game_id, g.date, g.home_team, g.away_team, count(p.game_id) AS meetings,
       count(p.game_id) FILTER (WHERE (p.home_team = g.home_team AND p.home_score > p.away_score)
                                   OR (p.away_team = g.home_team AND p.away_score > p.home_score)) AS home_wins,
       count(p.game_id) FILTER (WHERE (p.home_team = g.away_team AND p.home_score > p.away_score)
                                   OR (p.away_team = g.away_team AND p.away_score > p.home_score)) AS away_wins,
       avg(CASE WHEN p.home_team = g.home_team THEN p.home_score - p.away_score
                ELSE p.away_score - p.home_score END) AS home_margin_mean
FROM s g LEFT JOIN s p
  ON least(p.home_team, p.away_team) = least(g.home_team, g.away_team)
 AND greatest(p.home_team, p.away_team) = greatest(g.home_team, g.away_team)
 AND p.date < g.date
GROUP BY g.game_id, g.date, g.home_team, g.away_team
"""


def rolling_form_before(games: DataFrame, n: int = 5) -> DataFrame:
    """Per team and scored game: win rate and mean margin over the team's previous ``n`` scored games.
"""
    sides = team_games(scored_games(games)).select(
        "team_id", "game_id", "date",
        (F.col("team_score") > F.col("opponent_score")).cast("long").alias("won"),
        (F.col("team_score") - F.col("opponent_score")).cast("long").alias("margin"),
    )
    before = with_trailing(sides, ["team_id"], "date", ["game_id"], -n, -1, {
        "games_before": F.count("margin"), "win_rate": F.avg("won"), "margin_mean": F.avg("margin")})
    return before.select(
        "team_id", "game_id", "date", F.col("games_before").cast("int").alias("games_before"), "win_rate", "margin_mean")


def rolling_team_form(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """For every team and final game, its win rate and mean margin over its previous five final games."""
    return rolling_form_before(read_table(spark, data_dir, "games"), n)


ROLLING_TEAM_FORM_SQL = """
WITH s AS (
  SELECT game_id, date, home_team AS team_id, home_score - away_score AS m FROM games
  WHERE status = 'final' AND home_score IS NOT NULL AND away_score IS NOT NULL
  UNION ALL
  SELECT game_id, date, away_team, away_score - home_score FROM games
  WHERE status = 'final' AND home_score IS NOT NULL AND away_score IS NOT NULL)
SELECT team_id, game_id, date, count(m) OVER w::INT AS games_before,
       (count(m) FILTER (WHERE m > 0) OVER w)::DOUBLE / nullif(count(m) OVER w, 0) AS win_rate,
       sum(m) OVER w / nullif(count(m) OVER w, 0) AS margin_mean
FROM s WINDOW w AS (PARTITION BY team_id ORDER BY date, game_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
"""


def opponent_adjusted_form_before(games: DataFrame, n: int = 5) -> DataFrame:
    """Per team and scored game: mean opponent-adjusted margin over the team's previous ``n`` scored games.

    A game's adjusted margin is the team's margin plus the opponent's mean
    margin over the opponent's previous ``n`` games at that time (0 when the
    opponent has none), so a narrow loss to a team in form counts better than
    a narrow loss to a team out of form.
    """
    sides = team_games(scored_games(games)).select(
        "team_id", "opponent_id", "game_id", "date",
        (F.col("team_score") - F.col("opponent_score")).cast("double").alias("margin"),
    )
    opponent_form = rolling_form_before(games, n).select(
        F.col("team_id").alias("opponent_id"), "game_id", F.col("margin_mean").alias("_opp_form")
    )
    adjusted = sides.join(opponent_form, ["opponent_id", "game_id"], "left").select(
        "team_id", "game_id", "date", (F.col("margin") + F.coalesce("_opp_form", F.lit(0.0))).alias("adjusted"),
    )
    before = with_trailing(adjusted, ["team_id"], "date", ["game_id"], -n, -1, {
        "games_before": F.count("adjusted"), "adjusted_margin_mean": F.avg("adjusted")})
    return before.select(
        "team_id", "game_id", "date", F.col("games_before").cast("int").alias("games_before"), "adjusted_margin_mean")


def opponent_adjusted_form(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """For every team and final game, its opponent-adjusted mean margin over its previous five final games."""
    return opponent_adjusted_form_before(read_table(spark, data_dir, "games"), n)


OPPONENT_ADJUSTED_FORM_SQL = """
WITH s AS (
  SELECT game_id, date, home_team AS team_id, away_team AS opponent_id, (home_score - away_score)::DOUBLE AS m
  FROM games WHERE status = 'final' AND home_score IS NOT NULL AND away_score IS NOT NULL
  UNION ALL
  SELECT game_id, date, away_team, home_team, (away_score - home_score)::DOUBLE FROM games
  WHERE status = 'final' AND home_score IS NOT NULL AND away_score IS NOT NULL),
f AS (
  SELECT team_id, game_id, avg(m) OVER (PARTITION BY team_id ORDER BY date, game_id
                                        ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS form
  FROM s),
a AS (
  SELECT s.team_id, s.game_id, s.date, s.m + coalesce(f.form, 0.0) AS adj
  FROM s LEFT JOIN f ON f.team_id = s.opponent_id AND f.game_id = s.game_id)
SELECT team_id, game_id, date, count(adj) OVER w::INT AS games_before, avg(adj) OVER w AS adjusted_margin_mean
FROM a WINDOW w AS (PARTITION BY team_id ORDER BY date, game_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
"""
