"""Leak-free training sets, exact-size splits and cross-validation folds.

Point-in-time features are computed from per-(team, day) aggregates: each
team contributes at most one row per day, so a range window over the day
number (``rangeBetween(-lookback, -1)``) gives every game the record of the
days strictly before it without an inequality join.

Splits and folds rank rows with ``group_rank`` / ``global_rank`` (a
distributed sort, never a single-partition window) and cut the ranks with
exact integer arithmetic, so sizes are exact under any partitioning.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.functions.scalars import HOME_ADVANTAGE, heuristic_spread, logistic_probability
from courtside.operators.ranking import (
    assign_split, blocked_role, check_ratios, expanding_window_role, global_rank, kfold_of_rank, md5_order,
)
from courtside.plans.features import box_scores, scored_games, team_games
from courtside.session import new_run_dir
from courtside.sources.tables import read_table

SEED = 42
RATIOS = (0.7, 0.15, 0.15)
MODEL_FEATURES = (
    "home_win_percentage", "away_win_percentage", "home_points_per_game", "away_points_per_game",
    "win_percentage_diff", "points_per_game_diff", "predicted_point_diff",
)
LABEL_COLUMNS = ("home_win", "point_diff", "home_score", "away_score", "margin", "label")


def _d(x: str | dt.date) -> dt.date:
    return x if isinstance(x, dt.date) else dt.date.fromisoformat(x)


def check_feature_columns(features: Sequence[str]) -> list[str]:
    """Refuse label or score columns as model inputs."""
    bad = [f for f in features if f in LABEL_COLUMNS]
    if bad:
        raise ValueError(f"label or score columns cannot be features: {bad}")
    return list(features)


def team_form_before(games: DataFrame, lookback_days: int) -> DataFrame:
    """Per (team_id, date) a team played a scored game: win % and ppg over [date - lookback, date - 1]."""
    sides = team_games(scored_games(games))
    per_day = sides.groupBy("team_id", "date").agg(
        F.count_if(F.col("team_score") > F.col("opponent_score")).alias("_w"),
        F.count_if(F.col("team_score") < F.col("opponent_score")).alias("_l"),
        F.count(F.lit(1)).alias("_g"),
        F.sum("team_score").alias("_pts"),
    ).withColumn("_day", F.unix_date("date"))
    w = Window.partitionBy("team_id").orderBy("_day").rangeBetween(-lookback_days, -1)
    wins, losses, played, pts = (F.sum(c).over(w) for c in ("_w", "_l", "_g", "_pts"))
    return per_day.select(
        "team_id", "date",
        F.when(played > 0, F.coalesce(F.try_divide(wins, wins + losses).cast("double"), F.lit(0.0))).alias(
            "win_percentage"
        ),
        (pts / played).alias("points_per_game"),
    )


def build_training_set(
    games: DataFrame, as_of: str = "2025-03-01", history_days: int = 365, feature_lookback: int = 30,
    seed: int = SEED, ratios: tuple[float, float, float] = RATIOS,
) -> DataFrame:
    """Labelled final games in [as_of - history_days, as_of] with point-in-time features and a split."""
    end = F.lit(_d(as_of))
    target = scored_games(games).filter(F.col("date").between(F.date_sub(end, history_days), end)).select(
        "game_id", "date", "home_team", "away_team",
        (F.col("home_score") > F.col("away_score")).alias("home_win"),
        (F.col("home_score") - F.col("away_score")).cast("double").alias("point_diff"),
    )
    seen = games.filter(F.col("date").between(F.date_sub(end, history_days + feature_lookback), end))
    form = team_form_before(seen, feature_lookback)
    home = form.select(F.col("team_id").alias("home_team"), "date",
                       F.col("win_percentage").alias("home_win_percentage"),
                       F.col("points_per_game").alias("home_points_per_game"))
    away = form.select(F.col("team_id").alias("away_team"), "date",
                       F.col("win_percentage").alias("away_win_percentage"),
                       F.col("points_per_game").alias("away_points_per_game"))
    rows = target.join(home, ["home_team", "date"], "left").join(away, ["away_team", "date"], "left")
    ppg_diff = F.col("home_points_per_game") - F.col("away_points_per_game")
    rows = rows.select(
        "game_id", "date", "home_team", "away_team", "home_win", "point_diff",
        "home_win_percentage", "away_win_percentage", "home_points_per_game", "away_points_per_game",
        (F.col("home_win_percentage") - F.col("away_win_percentage")).alias("win_percentage_diff"),
        ppg_diff.alias("points_per_game_diff"),
        heuristic_spread("home_points_per_game", "away_points_per_game").alias("predicted_point_diff"),
    ).withColumn("home_win_probability", logistic_probability("predicted_point_diff"))
    ranked = global_rank(rows.withColumn("_h", md5_order(seed, "game_id")), ["_h", "game_id"], "_r")
    # Split by game: ratios need only sum to 1 within 0.01.
    return assign_split(ranked, ratios, rank_col="_r", tolerance=0.01).drop("_h", "_r", "_n")


def write_training_set(df: DataFrame, path: str, features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """Write the sets partitioned by split; the ordered feature list travels in the schema metadata."""
    feats = check_feature_columns(features)
    tagged = df.select(
        *[F.col(c).alias(c, metadata={"feature_index": feats.index(c)}) if c in feats else F.col(c)
          for c in df.columns if c != "game_id"],
        F.col("game_id").alias("game_id", metadata={"feature_columns": feats}),
    )
    tagged.write.mode("errorifexists").partitionBy("split").parquet(path)
    # Read back with the written schema, so empty sets (no split folders) read as empty frames.
    return df.sparkSession.read.schema(tagged.schema).parquet(path).select(*df.columns)


def stored_feature_list(df: DataFrame) -> list[str]:
    """The ordered feature list stored with a training set or matrix."""
    meta = df.schema["game_id"].metadata
    return list(meta.get("feature_columns", MODEL_FEATURES))


def training_set_build(
    spark: SparkSession, data_dir: str, as_of: str = "2025-03-01", history_days: int = 365,
    feature_lookback: int = 30, out_dir: str | None = None,
) -> DataFrame:
    """Build and write the labelled training set with point-in-time features and exact splits."""
    rows = build_training_set(read_table(spark, data_dir, "games"), as_of, history_days, feature_lookback)
    path = out_dir or f"{new_run_dir(spark, 'training_set_build')}/training_set"
    return write_training_set(rows, path)


TRAINING_SET_BUILD_SQL = """
WITH s AS (
  SELECT game_id, date, home_team AS team_id, home_score AS ts, away_score AS os FROM games
  WHERE status = 'final' AND home_score IS NOT NULL AND away_score IS NOT NULL
  UNION ALL
  SELECT game_id, date, away_team, away_score, home_score FROM games
  WHERE status = 'final' AND home_score IS NOT NULL AND away_score IS NOT NULL),
t AS (
  SELECT game_id, date, home_team, away_team, home_score > away_score AS home_win,
         (home_score - away_score)::DOUBLE AS point_diff FROM games
  WHERE status = 'final' AND home_score IS NOT NULL AND away_score IS NOT NULL
    AND date BETWEEN DATE '2025-03-01' - 365 AND DATE '2025-03-01'),
f AS (
  SELECT t.game_id, side.k,
         CASE WHEN count(s.ts) > 0 THEN coalesce((count(*) FILTER (WHERE s.ts > s.os))::DOUBLE
              / nullif(count(*) FILTER (WHERE s.ts > s.os) + count(*) FILTER (WHERE s.ts < s.os), 0), 0.0) END AS wp,
         avg(s.ts) AS ppg
  FROM t CROSS JOIN (VALUES ('h'), ('a')) side(k)
  LEFT JOIN s ON s.team_id = CASE side.k WHEN 'h' THEN t.home_team ELSE t.away_team END
             AND s.date BETWEEN t.date - 30 AND t.date - 1
  GROUP BY t.game_id, side.k),
w AS (
  SELECT t.*, h.wp AS home_win_percentage, a.wp AS away_win_percentage,
         h.ppg AS home_points_per_game, a.ppg AS away_points_per_game
  FROM t JOIN f h ON h.game_id = t.game_id AND h.k = 'h' JOIN f a ON a.game_id = t.game_id AND a.k = 'a'),
r AS (SELECT *, row_number() OVER (ORDER BY md5('42:' || game_id), game_id) - 1 AS rk, count(*) OVER () AS n FROM w)
SELECT game_id, date, home_team, away_team, home_win, point_diff, home_win_percentage, away_win_percentage,
       home_points_per_game, away_points_per_game, home_win_percentage - away_win_percentage AS win_percentage_diff,
       home_points_per_game - away_points_per_game AS points_per_game_diff,
       home_points_per_game - away_points_per_game + 3.5 AS predicted_point_diff,
       1.0 / (1.0 + exp(-0.2 * (home_points_per_game - away_points_per_game + 3.5))) AS home_win_probability,
       CASE WHEN rk < (n * 7) // 10 THEN 'train' WHEN rk < (n * 7) // 10 + (n * 15) // 100 THEN 'val'
            ELSE 'test' END AS split
FROM r
"""


def feature_vectors_of(rows: DataFrame, features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """Ordered double vector per row (null as NaN) and the 0/1 label; unknown columns fail."""
    feats = check_feature_columns(features)
    vec = F.array(*[F.coalesce(F.col(f).cast("double"), F.lit(float("nan"))) for f in feats])
    return rows.select("game_id", "split", vec.alias("features"),
                       F.when(F.col("home_win"), 1.0).otherwise(0.0).alias("label"))


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered numeric feature vector per training row, as the models consume it."""
    return feature_vectors_of(training_set_build(spark, data_dir))


# --------------------------------------------------------------------------- splits

def split_random(spark: SparkSession, data_dir: str, ratios: tuple[float, float, float] = RATIOS,
                 seed: int = SEED) -> DataFrame:
    """Exact-size hash-shuffled split of deduplicated box-score rows into train, val and test."""
    check_ratios(ratios, 1e-6)
    lines = box_scores(read_table(spark, data_dir, "player_stats")).select("player_id", "game_id")
    keyed = lines.withColumn("_h", md5_order(seed, "player_id", "game_id"))
    ranked = global_rank(keyed, ["_h", "player_id", "game_id"], "_r")
    return assign_split(ranked, ratios, rank_col="_r").select("player_id", "game_id", "split")


SPLIT_RANDOM_SQL = """
WITH l AS (SELECT DISTINCT player_id, game_id FROM player_stats),
r AS (SELECT *, row_number() OVER (ORDER BY md5('42:' || player_id || ':' || game_id), player_id, game_id) - 1 AS rk,
             count(*) OVER () AS n FROM l)
SELECT player_id, game_id,
       CASE WHEN rk < (n * 7) // 10 THEN 'train' WHEN rk < (n * 7) // 10 + (n * 15) // 100 THEN 'val'
            ELSE 'test' END AS split
FROM r
"""


def _final_ranked_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    games = scored_games(read_table(spark, data_dir, "games")).select("game_id", "date")
    return global_rank(games, ["date", "game_id"], "_r")


def split_by_time(spark: SparkSession, data_dir: str, ratios: tuple[float, float, float] = RATIOS) -> DataFrame:
    """Exact-size chronological split of final games: oldest to train, then val, newest to test."""
    return assign_split(_final_ranked_by_date(spark, data_dir), ratios, rank_col="_r").select(
        "game_id", "date", "split"
    )


SPLIT_BY_TIME_SQL = """
WITH r AS (
  SELECT game_id, date, row_number() OVER (ORDER BY date, game_id) - 1 AS rk, count(*) OVER () AS n FROM games
  WHERE status = 'final' AND home_score IS NOT NULL AND away_score IS NOT NULL)
SELECT game_id, date,
       CASE WHEN rk < (n * 7) // 10 THEN 'train' WHEN rk < (n * 7) // 10 + (n * 15) // 100 THEN 'val'
            ELSE 'test' END AS split
FROM r
"""


def kfold_assignments(rows: DataFrame, k: int = 5, seed: int = SEED, key: str = "game_id") -> DataFrame:
    """Rows with ``fold`` (0..k-1) in md5 order of '<seed>:' + key, and ``_r`` / ``_n``."""
    ranked = global_rank(rows.withColumn("_h", md5_order(seed, key)), ["_h", key], "_r")
    return ranked.withColumn("fold", kfold_of_rank(F.col("_r"), F.col("_n"), k)).drop("_h")


def folds_kfold(spark: SparkSession, data_dir: str, k: int = 5, seed: int = SEED) -> DataFrame:
    """Every final game in one of k hash-shuffled folds of near-equal size (its test fold)."""
    games = scored_games(read_table(spark, data_dir, "games")).select("game_id")
    return kfold_assignments(games, k, seed).select("game_id", "fold")


FOLDS_KFOLD_SQL = """
WITH r AS (
  SELECT game_id, row_number() OVER (ORDER BY md5('42:' || game_id), game_id) - 1 AS rk, count(*) OVER () AS n
  FROM games WHERE status = 'final' AND home_score IS NOT NULL AND away_score IS NOT NULL),
q AS (SELECT *, n // 5 AS base, n % 5 AS extra FROM r)
SELECT game_id,
       (CASE WHEN rk < extra * (base + 1) THEN rk // (base + 1)
             ELSE extra + (rk - extra * (base + 1)) // greatest(base, 1) END)::INT AS fold
FROM q
"""


def _time_folds(ranked: DataFrame, k: int, role_fn) -> DataFrame:
    folds = ranked.withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(k - 1))))
    return folds.withColumn("role", role_fn(F.col("_r"), F.col("_n"), F.col("fold"), k)).filter(
        F.col("role").isNotNull()
    )


def folds_expanding(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Expanding-window folds: fold i tests a later block of t = n div (k+1) games, trains on all before."""
    return _time_folds(_final_ranked_by_date(spark, data_dir), k, expanding_window_role).select(
        F.col("fold").cast("int").alias("fold"), "game_id", "role"
    )


def folds_blocked(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Blocked folds: fold i tests the i-th block of t = n div k games and trains on earlier rows."""
    return _time_folds(_final_ranked_by_date(spark, data_dir), k, blocked_role).select(
        F.col("fold").cast("int").alias("fold"), "game_id", "role"
    )


DATE_RANKED_SQL = """
WITH r AS (
  SELECT game_id, row_number() OVER (ORDER BY date, game_id) - 1 AS rk, count(*) OVER () AS n FROM games
  WHERE status = 'final' AND home_score IS NOT NULL AND away_score IS NOT NULL),
f AS (SELECT r.*, fold::INT AS fold FROM r, range(5) t(fold))
"""

FOLDS_EXPANDING_SQL = DATE_RANKED_SQL + """
, g AS (SELECT *, n // 6 AS t, n - (5 - fold) * (n // 6) AS st FROM f)
SELECT fold, game_id, CASE WHEN rk >= st AND rk < st + t THEN 'test' ELSE 'train' END AS role
FROM g WHERE rk < st + t
"""

FOLDS_BLOCKED_SQL = DATE_RANKED_SQL + """
, g AS (SELECT *, n // 5 AS t FROM f),
h AS (
  SELECT fold, game_id,
         CASE WHEN fold = 0 THEN CASE WHEN rk < t // 2 THEN 'train' WHEN rk < t THEN 'test' END
              ELSE CASE WHEN rk >= fold * t AND rk < CASE WHEN fold = 4 THEN n ELSE (fold + 1) * t END THEN 'test'
                        WHEN rk < fold * t THEN 'train' END END AS role
  FROM g)
SELECT * FROM h WHERE role IS NOT NULL
"""


# --------------------------------------------------------------------------- stored snapshots

def daily_team_snapshots(games: DataFrame, teams: DataFrame, start: dt.date, end: dt.date,
                         lookback_days: int) -> DataFrame:
    """Team snapshot (win %, ppg) for every snapshot day in [start, end] where the team has games.

    Each (team, game day) row feeds the lookback+1 snapshot days that can see
    it, so the expansion factor is bounded by the lookback.
    """
    seen = games.filter(F.col("date").between(F.lit(start - dt.timedelta(lookback_days)), F.lit(end)))
    sides = team_games(scored_games(seen)).join(teams.select("team_id"), "team_id", "left_semi")
    per_day = sides.groupBy("team_id", "date").agg(
        F.count_if(F.col("team_score") > F.col("opponent_score")).alias("_w"),
        F.count_if(F.col("team_score") < F.col("opponent_score")).alias("_l"),
        F.count(F.lit(1)).alias("_g"), F.sum("team_score").alias("_pts"),
    )
    lo = F.greatest(F.col("date"), F.lit(start))
    hi = F.least(F.date_add(F.col("date"), lookback_days), F.lit(end))
    spread = per_day.filter(lo <= hi).withColumn("feature_date", F.explode(F.sequence(lo, hi)))
    snap = spread.groupBy("team_id", "feature_date").agg(
        F.sum("_w").alias("w"), F.sum("_l").alias("l"), F.sum("_g").alias("g"), F.sum("_pts").alias("pts")
    )
    return snap.select(
        "team_id", "feature_date",
        F.coalesce(F.try_divide(F.col("w"), F.col("w") + F.col("l")).cast("double"), F.lit(0.0)).alias("wp"),
        (F.col("pts") / F.col("g")).alias("ppg"),
    )


RECENT_DAYS = 35


def game_feature_training_join(
    spark: SparkSession, data_dir: str, start: str = "2024-11-04", end: str = "2025-03-01",
    lookback_days: int = 30,
) -> DataFrame:
    """Final games with labels and their newest matchup snapshot dated strictly before the game."""
    s, e = _d(start), _d(end)
    games, teams = read_table(spark, data_dir, "games"), read_table(spark, data_dir, "teams")
    snaps = daily_team_snapshots(games, teams, s, e, lookback_days)
    target = scored_games(games).filter(F.col("date").between(F.lit(s), F.lit(e))).select(
        "game_id", "date", "home_team", "away_team",
        (F.col("home_score") > F.col("away_score")).alias("home_win"),
        (F.col("home_score") - F.col("away_score")).cast("double").alias("point_diff"),
    )
    last_day = F.least(F.date_sub(F.col("date"), 1), F.lit(e))
    games_in_range = target.filter(last_day >= F.lit(s)).select(
        "game_id", "home_team", "away_team", last_day.alias("_last")
    )
    h = snaps.select(F.col("team_id").alias("home_team"), "feature_date", F.col("wp").alias("hwp"),
                     F.col("ppg").alias("hppg"))
    a = snaps.select(F.col("team_id").alias("away_team"), "feature_date", F.col("wp").alias("awp"),
                     F.col("ppg").alias("appg"))

    def newest_common(games_df: DataFrame, first_day: Column) -> DataFrame:
        days = games_df.select("game_id", "home_team", "away_team",
                               F.explode(F.sequence(first_day, F.col("_last"))).alias("feature_date"))
        both = days.join(h, ["home_team", "feature_date"]).join(a, ["away_team", "feature_date"])
        return both.groupBy("game_id").agg(
            F.max_by(F.struct("hwp", "awp", "hppg", "appg"), F.col("feature_date")).alias("v")
        )

    # Most games find a common snapshot day within the recent window; only the rest
    # search back to the start of the range, so few games are expanded over every day.
    recent = newest_common(games_in_range, F.greatest(F.lit(s), F.date_sub(F.col("_last"), RECENT_DAYS - 1)))
    rest = games_in_range.join(recent.select("game_id"), "game_id", "left_anti").filter(
        F.date_sub(F.col("_last"), RECENT_DAYS - 1) > F.lit(s)
    )
    older = newest_common(rest.withColumn("_last", F.date_sub(F.col("_last"), RECENT_DAYS)), F.lit(s))
    newest = recent.unionByName(older)
    d = F.col("v.hppg") - F.col("v.appg") + 3.5
    out = target.filter(last_day >= F.lit(s)).join(newest, "game_id", "left")
    return out.select(
        "game_id", "home_win", "point_diff",
        (F.col("v.hwp") - F.col("v.awp")).alias("win_percentage_diff"),
        (F.col("v.hppg") - F.col("v.appg")).alias("points_per_game_diff"),
        F.lit(HOME_ADVANTAGE).alias("home_advantage"),
        F.col("v.hppg").alias("predicted_home_score"),
        F.col("v.appg").alias("predicted_away_score"),
        F.when(F.col("v").isNotNull(), d).alias("predicted_point_diff"),
        F.when(F.col("v").isNotNull(), logistic_probability(d)).alias("home_win_probability"),
    )
