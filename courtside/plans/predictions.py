"""Formatting, tiering, ranking, combining and exporting predictions.

All row-level work is built-in column expressions; ranks come from ordered
windows over one model's newest rows, and exports are distributed JSON
Lines writes (one object per line, one file per task).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions.scalars import (
    DEFAULT_TIERS, confidence_tier, pick_winner as winner_expr, probability_decimal, probability_fraction,
    probability_percentage,
)
from courtside.operators.latest import latest_per_key
from courtside.operators.ranking import global_rank
from courtside.plans.features import AS_OF, LOOKBACK_DAYS, TEAM_FEATURES, team_snapshot_wide, upcoming_games
from courtside.session import new_run_dir
from courtside.sources.tables import read_table

ENSEMBLE_WEIGHTS: dict[str, float] = {"elo": 0.2, "mlp": 0.3, "gbt": 0.5}


def pick_winner(spark: SparkSession, data_dir: str, inclusive: bool = False) -> DataFrame:
    """Predicted winner and margin of every stored prediction, from spread or probability."""
    p = read_table(spark, data_dir, "game_predictions")
    return p.select(
        "prediction_id", "game_id", "model_name",
        winner_expr("predicted_spread", "win_probability", "home_team", "away_team", inclusive).alias(
            "predicted_winner"
        ),
        F.abs("predicted_spread").alias("predicted_margin"),
    )


PICK_WINNER_SQL = """
SELECT prediction_id, game_id, model_name,
       CASE WHEN predicted_spread IS NOT NULL THEN CASE WHEN predicted_spread > 0 THEN home_team ELSE away_team END
            WHEN win_probability IS NOT NULL THEN CASE WHEN win_probability > 0.5 THEN home_team ELSE away_team END
       END AS predicted_winner,
       abs(predicted_spread) AS predicted_margin
FROM game_predictions
"""


def probability_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored win probability as percentage, decimal and fraction text."""
    p = read_table(spark, data_dir, "game_predictions").filter(F.col("win_probability").isNotNull())
    return p.select(
        "prediction_id",
        probability_percentage("win_probability").alias("percentage"),
        probability_decimal("win_probability").alias("decimal"),
        probability_fraction("win_probability").alias("fraction"),
    )


def confidence_tiers(
    spark: SparkSession, data_dir: str, tiers: Mapping[str, float] = DEFAULT_TIERS, symmetric: bool = False
) -> DataFrame:
    """Confidence tier of every stored prediction from its home win probability."""
    p = read_table(spark, data_dir, "game_predictions").filter(F.col("win_probability").isNotNull())
    return p.select("prediction_id", confidence_tier("win_probability", tiers, symmetric).alias("confidence_level"))


CONFIDENCE_TIER_SQL = """
SELECT prediction_id,
       CASE WHEN win_probability >= 0.75 THEN 'High' WHEN win_probability >= 0.6 THEN 'Medium' ELSE 'Low' END
         AS confidence_level
FROM game_predictions WHERE win_probability IS NOT NULL
"""


def newest_of_model(predictions: DataFrame, model: str) -> DataFrame:
    return latest_per_key(
        predictions.filter((F.col("model_name") == model) & F.col("win_probability").isNotNull()),
        ["game_id"], ["created_at", "prediction_id"],
    )


def ranked_predictions(
    spark: SparkSession, data_dir: str, model: str = "gbt", tiers: Sequence[str] = ("High", "Medium"),
    sort_by: str = "win_probability", ascending: bool = False,
) -> DataFrame:
    """Newest predictions of one model in the chosen tiers, ranked by ``sort_by``, the greatest first by default."""
    latest = newest_of_model(read_table(spark, data_dir, "game_predictions"), model)
    kept = latest.select(
        "game_id", "home_team", "away_team", "win_probability",
        confidence_tier("win_probability").alias("confidence_level"),
    ).filter(F.col("confidence_level").isin(list(tiers)))
    if sort_by not in kept.columns:
        sort_by = "win_probability"
    first = F.col(sort_by).asc() if ascending else F.col(sort_by).desc()
    ranked = global_rank(kept, [first, F.col("game_id").asc()], "_rank")
    return ranked.select(
        "game_id", "home_team", "away_team", "win_probability", "confidence_level",
        (F.col("_rank") + 1).cast("int").alias("rank"),
    )


RANKED_PREDICTIONS_SQL = """
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY created_at DESC, prediction_id DESC) AS rn
    FROM game_predictions WHERE model_name = 'gbt' AND win_probability IS NOT NULL) WHERE rn = 1),
t AS (
  SELECT game_id, home_team, away_team, win_probability,
         CASE WHEN win_probability >= 0.75 THEN 'High' WHEN win_probability >= 0.6 THEN 'Medium' ELSE 'Low' END
           AS confidence_level
  FROM latest)
SELECT *, row_number() OVER (ORDER BY win_probability DESC, game_id)::INT AS rank
FROM t WHERE confidence_level IN ('High', 'Medium')
"""


def ensemble_score(
    spark: SparkSession, data_dir: str, weights: Mapping[str, float] = ENSEMBLE_WEIGHTS
) -> DataFrame:
    """Combine member models' newest probabilities per game: average, weighted, maximum, lower median."""
    return ensemble_of(read_table(spark, data_dir, "game_predictions"), weights)


def ensemble_of(predictions: DataFrame, weights: Mapping[str, float] = ENSEMBLE_WEIGHTS) -> DataFrame:
    """Per game: members, average, weighted average (weights normalised), maximum and lower median.

    A model whose newest prediction of a game has no probability is no member there.
    """
    preds = predictions.filter(F.col("model_name").isin(list(weights)))
    latest = latest_per_key(preds, ["model_name", "game_id"], ["created_at", "prediction_id"]).filter(
        F.col("win_probability").isNotNull()
    )
    w = F.coalesce(*[F.when(F.col("model_name") == m, F.lit(float(x))) for m, x in weights.items()])
    p = F.col("win_probability")
    agg = latest.groupBy("game_id").agg(
        F.count(F.lit(1)).cast("int").alias("members"),
        F.avg(p).alias("average"),
        (F.sum(w * p) / F.sum(w)).alias("weighted"),
        F.max(p).alias("maximum"),
        F.array_sort(F.collect_list(p)).alias("_sorted"),
    )
    # Members per game are bounded by the number of member models, so the sorted list is small.
    median_low = F.element_at("_sorted", (F.floor((F.col("members") - 1) / 2) + 1).cast("int"))
    return agg.select("game_id", "members", "average", "weighted", "maximum", median_low.alias("median_low"))


ENSEMBLE_SCORE_SQL = """
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY model_name, game_id ORDER BY created_at DESC, prediction_id DESC) AS rn
    FROM game_predictions WHERE model_name IN ('elo', 'mlp', 'gbt')) WHERE rn = 1 AND win_probability IS NOT NULL),
w AS (
  SELECT *, CASE model_name WHEN 'elo' THEN 0.2 WHEN 'mlp' THEN 0.3 ELSE 0.5 END AS wt FROM latest)
SELECT game_id, count(*)::INT AS members, avg(win_probability) AS average,
       sum(wt * win_probability) / sum(wt) AS weighted, max(win_probability) AS maximum,
       list_sort(list(win_probability))[(count(*) - 1) // 2 + 1] AS median_low
FROM w GROUP BY game_id
"""


def export_games(games: DataFrame, limit: int | None = None) -> DataFrame:
    """Games as nested export records: ISO date, home / away objects with team_id and score."""
    rows = games
    if limit is not None:
        rows = games.orderBy("date", "game_id").limit(limit)
    return rows.select(
        "game_id",
        F.date_format("date", "yyyy-MM-dd").alias("date"),
        F.struct(F.col("home_team").alias("team_id"), F.col("home_score").alias("score")).alias("home"),
        F.struct(F.col("away_team").alias("team_id"), F.col("away_score").alias("score")).alias("away"),
        "status", "venue",
    )


def write_json_lines(df: DataFrame, path: str) -> None:
    """One JSON object per line; null fields written as JSON null."""
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)


def prediction_export(
    spark: SparkSession, data_dir: str, limit: int | None = None, out_dir: str | None = None
) -> DataFrame:
    """Export games with nested sides and ISO dates as JSON Lines; returns the exported fields."""
    path = out_dir or f"{new_run_dir(spark, 'prediction_export')}/games_json"
    write_json_lines(export_games(read_table(spark, data_dir, "games"), limit), path)
    schema = (
        "game_id string, date string, home struct<team_id:string, score:int>, "
        "away struct<team_id:string, score:int>, status string, venue string"
    )
    back = spark.read.schema(schema).json(path)
    return back.select(
        "game_id", "date", F.col("home.team_id").alias("home_team_id"), F.col("home.score").alias("home_score"),
        F.col("away.team_id").alias("away_team_id"), F.col("away.score").alias("away_score"), "status", "venue",
    )


PREDICTION_EXPORT_SQL = """
SELECT game_id, strftime(date, '%Y-%m-%d') AS date, home_team AS home_team_id, home_score,
       away_team AS away_team_id, away_score, status, venue
FROM games
"""


# --------------------------------------------------------------------------- matrix

def matrix_columns(features: Sequence[str] = TEAM_FEATURES) -> list[str]:
    """Ordered model input columns of the prediction matrix."""
    out = []
    for f in features:
        out += [f"home_{f}", f"away_{f}", f"{f}_diff"]
    return out


def build_prediction_matrix(
    games: DataFrame, teams: DataFrame, as_of: str = AS_OF, lookback_days: int = LOOKBACK_DAYS,
    features: Sequence[str] = TEAM_FEATURES,
) -> DataFrame:
    """Upcoming games with home_, away_ and _diff of every team feature; missing values are 0."""
    wide = team_snapshot_wide(games, teams, as_of, lookback_days)
    up = upcoming_games(games, as_of).select("game_id", "date", "home_team", "away_team")
    home = wide.select(F.col("team_id").alias("home_team"), *[F.col(f).alias(f"_h_{f}") for f in features])
    away = wide.select(F.col("team_id").alias("away_team"), *[F.col(f).alias(f"_a_{f}") for f in features])
    joined = up.join(home, "home_team", "left").join(away, "away_team", "left")
    cols = []
    for i, f in enumerate(features):
        h = F.coalesce(F.col(f"_h_{f}").cast("double"), F.lit(0.0))
        a = F.coalesce(F.col(f"_a_{f}").cast("double"), F.lit(0.0))
        cols += [h.alias(f"home_{f}"), a.alias(f"away_{f}"), (h - a).alias(f"{f}_diff")]
    out = joined.select("game_id", "date", "home_team", "away_team", *cols)
    order = matrix_columns(features)
    return out.select(
        F.col("game_id").alias("game_id", metadata={"feature_columns": order}),
        "date", "home_team", "away_team",
        *[F.col(c).alias(c, metadata={"feature_index": i}) for i, c in enumerate(order)],
    )


def prediction_matrix(
    spark: SparkSession, data_dir: str, as_of: str = AS_OF, lookback_days: int = LOOKBACK_DAYS,
    out_dir: str | None = None,
) -> DataFrame:
    """Feature matrix for upcoming games, written with its ordered feature list in the schema metadata."""
    m = build_prediction_matrix(read_table(spark, data_dir, "games"), read_table(spark, data_dir, "teams"),
                                as_of, lookback_days)
    path = out_dir or f"{new_run_dir(spark, 'prediction_matrix')}/matrix"
    m.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


PREDICTION_MATRIX_SQL = """
WITH sides AS (
  SELECT home_team AS team_id, home_score AS ts, away_score AS os FROM games
  WHERE status = 'final' AND home_score IS NOT NULL AND away_score IS NOT NULL
    AND date BETWEEN DATE '2025-03-01' - 30 AND DATE '2025-03-01'
  UNION ALL
  SELECT away_team, away_score, home_score FROM games
  WHERE status = 'final' AND home_score IS NOT NULL AND away_score IS NOT NULL
    AND date BETWEEN DATE '2025-03-01' - 30 AND DATE '2025-03-01'),
t AS (
  SELECT team_id, count(*) FILTER (WHERE ts > os)::DOUBLE AS w, count(*) FILTER (WHERE ts < os)::DOUBLE AS l,
         coalesce((count(*) FILTER (WHERE ts > os))::DOUBLE
                  / nullif(count(*) FILTER (WHERE ts > os) + count(*) FILTER (WHERE ts < os), 0), 0.0) AS wp,
         avg(ts) AS ppg
  FROM sides WHERE team_id IN (SELECT team_id FROM teams) GROUP BY team_id),
m AS (
  SELECT g.game_id, g.date, g.home_team, g.away_team,
         coalesce(h.w, 0.0) AS hw, coalesce(a.w, 0.0) AS aw, coalesce(h.l, 0.0) AS hl, coalesce(a.l, 0.0) AS al,
         coalesce(h.wp, 0.0) AS hwp, coalesce(a.wp, 0.0) AS awp, coalesce(h.ppg, 0.0) AS hp, coalesce(a.ppg, 0.0) AS ap
  FROM games g LEFT JOIN t h ON h.team_id = g.home_team LEFT JOIN t a ON a.team_id = g.away_team
  WHERE g.status = 'scheduled' AND g.date >= DATE '2025-03-01')
SELECT game_id, date, home_team, away_team,
       hw AS home_wins, aw AS away_wins, hw - aw AS wins_diff,
       hl AS home_losses, al AS away_losses, hl - al AS losses_diff,
       hwp AS home_win_percentage, awp AS away_win_percentage, hwp - awp AS win_percentage_diff,
       hp AS home_points_per_game, ap AS away_points_per_game, hp - ap AS points_per_game_diff
FROM m
"""
