"""Grading stored model predictions against final results.

Every metric starts from the *scored set*: per (model, version, game) the
newest stored prediction with a probability, joined to final games with both
scores.  Metrics are grouped aggregates over that set, so each model's rows
are combined map-side and no model is ever collected into one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.functions.scalars import DEFAULT_TIERS, confidence_tier, home_pick
from courtside.operators.latest import latest_per_key
from courtside.operators.metrics import exact_auc
from courtside.sources.tables import read_table

MODEL = ("model_name", "model_version")
N_BINS = 10


# --------------------------------------------------------------------------- scored sets

def latest_predictions(predictions: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Newest stored prediction per ``keys`` among rows whose ``value`` is present."""
    return latest_per_key(predictions.filter(F.col(value).isNotNull()), keys, ["created_at", "prediction_id"])


def final_games(games: DataFrame) -> DataFrame:
    """Final games with both scores, with label y (home win) and the home margin."""
    return games.filter(
        (F.col("status") == "final") & F.col("home_score").isNotNull() & F.col("away_score").isNotNull()
    ).select(
        "game_id", "season", "conference_game",
        F.when(F.col("home_score") > F.col("away_score"), 1).otherwise(0).alias("y"),
        (F.col("home_score") - F.col("away_score")).alias("margin"),
    )


def scored_set(predictions: DataFrame, games: DataFrame, value: str = "win_probability") -> DataFrame:
    """model_name, model_version, game_id, p (or s for spreads), y, margin, season, conference_game."""
    latest = latest_predictions(predictions, [*MODEL, "game_id"], value).select(
        *MODEL, "game_id", F.col(value).alias("p" if value == "win_probability" else "s")
    )
    return latest.join(final_games(games), "game_id")


def _load(spark: SparkSession, data_dir: str, value: str = "win_probability") -> DataFrame:
    return scored_set(read_table(spark, data_dir, "game_predictions"), read_table(spark, data_dir, "games"), value)


# --------------------------------------------------------------------------- confusion

def confusion(
    scored: DataFrame, groups: Sequence[str] = MODEL, threshold: float = 0.5, extra: Sequence = (),
) -> DataFrame:
    """Per group: rows, tp, fp, tn, fn and accuracy at p > threshold (plus any ``extra`` aggregates)."""
    pick, actual = F.col("p") > threshold, F.col("y") > threshold
    return scored.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(pick & actual).alias("tp"),
        F.count_if(pick & ~actual).alias("fp"),
        F.count_if(~pick & ~actual).alias("tn"),
        F.count_if(~pick & actual).alias("fn"),
        *extra,
    ).withColumn("accuracy", (F.col("tp") + F.col("tn")) / F.col("rows"))


def accuracy_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model version: accuracy and confusion counts at p > 0.5."""
    return confusion(_load(spark, data_dir)).select(*MODEL, "rows", "tp", "fp", "tn", "fn", "accuracy")


SCORED_SET_SQL = """
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY model_name, model_version, game_id
                                 ORDER BY created_at DESC, prediction_id DESC) AS rn
    FROM game_predictions WHERE win_probability IS NOT NULL) WHERE rn = 1),
scored AS (
  SELECT l.model_name, l.model_version, l.game_id, l.win_probability AS p,
         CASE WHEN g.home_score > g.away_score THEN 1 ELSE 0 END AS y,
         g.home_score - g.away_score AS margin, g.season, g.conference_game
  FROM latest l JOIN games g ON g.game_id = l.game_id
  WHERE g.status = 'final' AND g.home_score IS NOT NULL AND g.away_score IS NOT NULL)
"""

ACCURACY_CONFUSION_SQL = SCORED_SET_SQL + """
SELECT model_name, model_version, count(*) AS rows,
       count(*) FILTER (WHERE p > 0.5 AND y = 1) AS tp,
       count(*) FILTER (WHERE p > 0.5 AND y = 0) AS fp,
       count(*) FILTER (WHERE p <= 0.5 AND y = 0) AS tn,
       count(*) FILTER (WHERE p <= 0.5 AND y = 1) AS fn,
       (count(*) FILTER (WHERE (p > 0.5) = (y = 1)))::DOUBLE / count(*) AS accuracy
FROM scored GROUP BY model_name, model_version
"""


# --------------------------------------------------------------------------- spreads

def spread_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per game: did the predicted spread have the sign of the margin; per model: the share."""
    rows = _load(spark, data_dir, "predicted_spread").select(
        *MODEL, "game_id",
        ((F.col("margin") > 0) == (F.col("s") > 0)).alias("correct_winner"),
        F.abs(F.col("s") - F.col("margin")).cast("double").alias("abs_error"),
    )
    share = rows.groupBy(*MODEL).agg(F.avg(F.col("correct_winner").cast("double")).alias("spread_accuracy"))
    return rows.join(share, list(MODEL))


def regression_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model version: MSE, RMSE and MAE of predicted spreads against the margin."""
    err = F.col("s") - F.col("margin")
    return (
        _load(spark, data_dir, "predicted_spread")
        .groupBy(*MODEL)
        .agg(F.count(F.lit(1)).alias("rows"), F.avg(err * err).alias("mse"), F.avg(F.abs(err)).alias("mae"))
        .select(*MODEL, "rows", "mse", F.sqrt("mse").alias("rmse"), "mae")
    )


SPREAD_SET_SQL = """
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY model_name, model_version, game_id
                                 ORDER BY created_at DESC, prediction_id DESC) AS rn
    FROM game_predictions WHERE predicted_spread IS NOT NULL) WHERE rn = 1),
spreads AS (
  SELECT l.model_name, l.model_version, l.game_id, l.predicted_spread AS s,
         g.home_score - g.away_score AS margin
  FROM latest l JOIN games g ON g.game_id = l.game_id
  WHERE g.status = 'final' AND g.home_score IS NOT NULL AND g.away_score IS NOT NULL)
"""

SPREAD_ACCURACY_SQL = SPREAD_SET_SQL + """
SELECT model_name, model_version, game_id,
       (margin > 0) = (s > 0) AS correct_winner,
       abs(s - margin) AS abs_error,
       avg(CASE WHEN (margin > 0) = (s > 0) THEN 1.0 ELSE 0.0 END)
         OVER (PARTITION BY model_name, model_version) AS spread_accuracy
FROM spreads
"""

REGRESSION_ERRORS_SQL = SPREAD_SET_SQL + """
SELECT model_name, model_version, count(*) AS rows, avg((s - margin) * (s - margin)) AS mse,
       sqrt(avg((s - margin) * (s - margin))) AS rmse, avg(abs(s - margin)) AS mae
FROM spreads GROUP BY model_name, model_version
"""


# --------------------------------------------------------------------------- precision / recall

def precision_recall_of(scored: DataFrame, groups: Sequence[str] = MODEL, extra: Sequence = ()) -> DataFrame:
    c = confusion(scored, groups, extra=extra)
    both = (F.col("tp") + F.col("fn") > 0) & (F.col("tn") + F.col("fp") > 0)
    prec = F.coalesce(F.try_divide(F.col("tp"), F.col("tp") + F.col("fp")), F.lit(0.0))
    rec = F.coalesce(F.try_divide(F.col("tp"), F.col("tp") + F.col("fn")), F.lit(0.0))
    return c.withColumn("precision", F.when(both, prec.cast("double"))).withColumn(
        "recall", F.when(both, rec.cast("double"))
    )


def precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model version: accuracy, precision and recall of home-win picks at p > 0.5."""
    return precision_recall_of(_load(spark, data_dir)).select(*MODEL, "rows", "accuracy", "precision", "recall")


PRECISION_RECALL_SQL = SCORED_SET_SQL + """
, c AS (
  SELECT model_name, model_version, count(*) AS rows,
         count(*) FILTER (WHERE p > 0.5 AND y = 1) AS tp, count(*) FILTER (WHERE p > 0.5 AND y = 0) AS fp,
         count(*) FILTER (WHERE p <= 0.5 AND y = 0) AS tn, count(*) FILTER (WHERE p <= 0.5 AND y = 1) AS fn
  FROM scored GROUP BY model_name, model_version)
SELECT model_name, model_version, rows, (tp + tn)::DOUBLE / rows AS accuracy,
       CASE WHEN tp + fn > 0 AND tn + fp > 0 THEN coalesce(tp::DOUBLE / nullif(tp + fp, 0), 0.0) END AS precision,
       CASE WHEN tp + fn > 0 AND tn + fp > 0 THEN coalesce(tp::DOUBLE / nullif(tp + fn, 0), 0.0) END AS recall
FROM c
"""


# --------------------------------------------------------------------------- AUC

def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model version: exact ROC AUC of stored probabilities (ties count one half)."""
    return exact_auc(_load(spark, data_dir), MODEL, "p", "y")


ROC_AUC_SQL = SCORED_SET_SQL + """
, per_p AS (
  SELECT model_name, model_version, p, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y = 0) AS neg
  FROM scored GROUP BY ALL),
cum AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY model_name, model_version ORDER BY p
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM per_p)
SELECT model_name, model_version, sum(pos)::BIGINT AS positives, sum(neg)::BIGINT AS negatives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (below + 0.5 * neg))::DOUBLE / (sum(pos)::DOUBLE * sum(neg)) END AS auc
FROM cum GROUP BY model_name, model_version
"""


# --------------------------------------------------------------------------- calibration

def _rescaled(scored: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Scored rows with q = p, or min-max rescaled p when any p of the group leaves 0..1.

    Groups whose p leave 0..1 and are all equal keep q null.
    """
    g = list(groups)
    stats = scored.groupBy(*g).agg(
        F.min("p").alias("_min"), F.max("p").alias("_max"),
        F.count_if((F.col("p") < 0) | (F.col("p") > 1)).alias("_outside"),
    )
    span = F.col("_max") - F.col("_min")
    q = F.when(F.col("_outside") == 0, F.col("p")).when(span > 0, (F.col("p") - F.col("_min")) / span)
    return scored.join(stats, g).withColumn("q", q)


def calibration_table(scored: DataFrame, groups: Sequence[str] = MODEL, n_bins: int = N_BINS) -> DataFrame:
    """One row per group and bin 0..n_bins-1 (empty bins filled), over rescaled probabilities."""
    return _bins_of_rescaled(_rescaled(scored, list(groups)), list(groups), n_bins)


def _bins_of_rescaled(rescaled: DataFrame, g: list[str], n_bins: int) -> DataFrame:
    rs = rescaled.filter(F.col("q").isNotNull())
    binned = rs.withColumn("bin", F.least(F.floor(F.col("q") * n_bins), F.lit(n_bins - 1)).cast("int"))
    per_bin = binned.groupBy(*g, "bin").agg(
        # Summed as decimals, so the bin mean does not depend on the order rows are added in.
        F.avg(F.col("q").cast("decimal(38,18)")).cast("double").alias("_mp"),
        F.avg("y").alias("_fp"), F.count(F.lit(1)).alias("_cnt")
    )
    overall = rs.groupBy(*g).agg(F.avg("y").alias("_ybar"), F.count(F.lit(1)).alias("_rows"))
    grid = overall.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(n_bins - 1))))
    return grid.join(per_bin, [*g, "bin"], "left").select(
        *g, "bin",
        (F.col("bin") / F.lit(float(n_bins))).alias("bin_lower"),
        ((F.col("bin") + 1) / F.lit(float(n_bins))).alias("bin_upper"),
        F.coalesce("_mp", (F.col("bin") + 0.5) / F.lit(float(n_bins))).alias("mean_predicted"),
        F.coalesce("_fp", "_ybar").cast("double").alias("fraction_positive"),
        F.coalesce("_cnt", F.lit(0)).alias("count"),
        "_rows", "_ybar",
    )


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model version: ten equal-width reliability bins of stored probabilities."""
    return calibration_table(_load(spark, data_dir)).drop("_rows", "_ybar")


def calibration_metrics(scored: DataFrame, groups: Sequence[str] = MODEL, n_bins: int = N_BINS) -> DataFrame:
    """Per group: rows, Brier, calibration error, reliability and resolution (Murphy decomposition)."""
    g = list(groups)
    rs = _rescaled(scored, g)
    brier = rs.groupBy(*g).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col("q") - F.col("y")) * (F.col("q") - F.col("y"))).alias("brier"),
    )
    bins = _bins_of_rescaled(rs, g, n_bins)
    w = F.col("count") / F.col("_rows")
    gap = F.col("mean_predicted") - F.col("fraction_positive")
    parts = bins.groupBy(*g).agg(
        (F.sum(F.when(F.col("count") > 0, F.abs(gap)).otherwise(0.0)) / F.lit(float(n_bins))).alias(
            "calibration_error"
        ),
        F.sum(w * gap * gap).alias("reliability"),
        F.sum(w * (F.col("fraction_positive") - F.col("_ybar")) ** 2).alias("resolution"),
    )
    return brier.join(parts, g, "left").select(
        *g, "rows", "brier", "calibration_error", "reliability", "resolution"
    )


def calibration_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model version: Brier score, calibration error, reliability and resolution."""
    return calibration_metrics(_load(spark, data_dir))


RESCALED_SQL = SCORED_SET_SQL + """
, st AS (
  SELECT model_name, model_version, min(p) AS mn, max(p) AS mx,
         count(*) FILTER (WHERE p < 0 OR p > 1) AS outside, avg(y) AS ybar, count(*) AS n
  FROM scored GROUP BY ALL),
rs AS (
  SELECT s.*, st.ybar, st.n,
         CASE WHEN st.outside = 0 THEN p WHEN st.mx > st.mn THEN (p - st.mn) / (st.mx - st.mn) END AS q
  FROM scored s JOIN st USING (model_name, model_version)),
pb AS (
  SELECT model_name, model_version, least(floor(q * 10), 9)::INT AS bin,
         avg(q::DECIMAL(38, 18))::DOUBLE AS mp, avg(y) AS fp, count(*) AS cnt
  FROM rs WHERE q IS NOT NULL GROUP BY ALL),
grid AS (
  SELECT DISTINCT model_name, model_version, ybar, n, b.bin
  FROM rs, (SELECT range::INT AS bin FROM range(10)) b WHERE q IS NOT NULL),
bins AS (
  SELECT g.model_name, g.model_version, g.bin, g.bin / 10.0 AS bin_lower, (g.bin + 1) / 10.0 AS bin_upper,
         coalesce(pb.mp, (g.bin + 0.5) / 10.0) AS mean_predicted,
         coalesce(pb.fp, g.ybar)::DOUBLE AS fraction_positive, coalesce(pb.cnt, 0) AS count, g.n, g.ybar
  FROM grid g LEFT JOIN pb USING (model_name, model_version, bin))
"""

CALIBRATION_BINS_SQL = RESCALED_SQL + """
SELECT model_name, model_version, bin, bin_lower, bin_upper, mean_predicted, fraction_positive, count FROM bins
"""

CALIBRATION_SCORES_SQL = RESCALED_SQL + """
, parts AS (
  SELECT model_name, model_version,
         sum(CASE WHEN count > 0 THEN abs(mean_predicted - fraction_positive) ELSE 0 END) / 10.0 AS calibration_error,
         sum(count::DOUBLE / n * (mean_predicted - fraction_positive) ^ 2) AS reliability,
         sum(count::DOUBLE / n * (fraction_positive - ybar) ^ 2) AS resolution
  FROM bins GROUP BY ALL)
SELECT model_name, model_version, count(*) AS rows, avg((q - y) * (q - y)) AS brier,
       any_value(calibration_error) AS calibration_error, any_value(reliability) AS reliability,
       any_value(resolution) AS resolution
FROM rs LEFT JOIN parts USING (model_name, model_version) GROUP BY model_name, model_version
"""


# --------------------------------------------------------------------------- holdout / gate

def holdout_metrics(scored: DataFrame, groups: Sequence[str] = MODEL) -> DataFrame:
    """Accuracy at p >= 0.5, AUC, and errors of the implied spread (p - 0.5) x 20."""
    g = list(groups)
    correct = home_pick("p", inclusive=True) == (F.col("y") == 1)
    err = (F.col("p") - 0.5) * 20 - F.col("margin")
    agg = scored.groupBy(*g).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(correct).alias("correct"),
        F.avg(err * err).alias("mse"),
        F.avg(F.abs(err)).alias("mae"),
    )
    auc = exact_auc(scored, g, "p", "y").select(*g, "auc")
    return agg.join(auc, g, "left").select(
        *g, "total", "correct", (F.col("correct") / F.col("total")).alias("accuracy"), "auc",
        "mse", F.sqrt("mse").alias("rmse"), "mae",
    )


def holdout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model version: holdout accuracy, AUC, counts and implied-spread errors."""
    return holdout_metrics(_load(spark, data_dir))


def promotion_gate(
    spark: SparkSession, data_dir: str, min_accuracy: float = 0.7, production_accuracy: float = 0.8
) -> DataFrame:
    """Verdict per model version from holdout accuracy: rejected, Staging or Production."""
    predictions = read_table(spark, data_dir, "game_predictions")
    scored = scored_set(predictions, read_table(spark, data_dir, "games"))
    acc = scored.groupBy(*MODEL).agg(
        F.avg((home_pick("p", inclusive=True) == (F.col("y") == 1)).cast("double")).alias("accuracy")
    )
    versions = predictions.select(*MODEL).distinct()
    a = F.col("accuracy")
    verdict = (
        F.when(a.isNull() | (a < min_accuracy), "rejected")
        .when(a > production_accuracy, "Production")
        .otherwise("Staging")
    )
    return versions.join(acc, list(MODEL), "left").select(*MODEL, "accuracy", verdict.alias("verdict"))


HOLDOUT_REPORT_SQL = SCORED_SET_SQL + """
, per_p AS (
  SELECT model_name, model_version, p, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y = 0) AS neg
  FROM scored GROUP BY ALL),
cum AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY model_name, model_version ORDER BY p
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM per_p),
auc AS (
  SELECT model_name, model_version,
         CASE WHEN sum(pos) > 0 AND sum(neg) > 0
              THEN sum(pos * (below + 0.5 * neg))::DOUBLE / (sum(pos)::DOUBLE * sum(neg)) END AS auc
  FROM cum GROUP BY ALL)
SELECT s.model_name, s.model_version, count(*) AS total,
       count(*) FILTER (WHERE (p >= 0.5) = (y = 1)) AS correct,
       (count(*) FILTER (WHERE (p >= 0.5) = (y = 1)))::DOUBLE / count(*) AS accuracy,
       any_value(auc.auc) AS auc,
       avg(((p - 0.5) * 20 - margin) ^ 2) AS mse, sqrt(avg(((p - 0.5) * 20 - margin) ^ 2)) AS rmse,
       avg(abs((p - 0.5) * 20 - margin)) AS mae
FROM scored s JOIN auc USING (model_name, model_version) GROUP BY s.model_name, s.model_version
"""

PROMOTION_GATE_SQL = SCORED_SET_SQL + """
, acc AS (
  SELECT model_name, model_version, avg(CASE WHEN (p >= 0.5) = (y = 1) THEN 1.0 ELSE 0.0 END) AS accuracy
  FROM scored GROUP BY ALL)
SELECT v.model_name, v.model_version, acc.accuracy,
       CASE WHEN acc.accuracy IS NULL OR acc.accuracy < 0.7 THEN 'rejected'
            WHEN acc.accuracy > 0.8 THEN 'Production' ELSE 'Staging' END AS verdict
FROM (SELECT DISTINCT model_name, model_version FROM game_predictions) v
LEFT JOIN acc USING (model_name, model_version)
"""


# --------------------------------------------------------------------------- graded by tier

def accuracy_by_confidence(
    spark: SparkSession, data_dir: str, tiers: Mapping[str, float] = DEFAULT_TIERS
) -> DataFrame:
    """Share of correctly picked winners per model, overall (null tier) and per confidence tier."""
    preds = latest_predictions(
        read_table(spark, data_dir, "game_predictions"), ["model_name", "game_id"], "win_probability"
    )
    picks = preds.select(
        "model_name", "game_id",
        F.when(home_pick("win_probability", inclusive=True), F.col("home_team"))
        .otherwise(F.col("away_team")).alias("predicted_winner"),
        confidence_tier("win_probability", tiers).alias("confidence_level"),
    )
    games = read_table(spark, data_dir, "games").filter(F.col("status") == "final").select(
        "game_id",
        F.when(F.col("home_score") > F.col("away_score"), F.col("home_team"))
        .when(F.col("home_score") < F.col("away_score"), F.col("away_team")).alias("winning_team"),
    )
    graded = picks.join(games, "game_id").withColumn(
        "_hit", F.coalesce(F.col("predicted_winner") == F.col("winning_team"), F.lit(False))
    )
    rolled = (
        graded.rollup("model_name", "confidence_level")
        .agg(F.count_if("_hit").alias("correct"), F.count(F.lit(1)).alias("total"), F.grouping_id().alias("_gid"))
        .filter(F.col("_gid") < 3)
        .drop("_gid")
    )
    models = picks.select("model_name").distinct()
    overall = models.join(rolled.filter(F.col("confidence_level").isNull()), "model_name", "left").select(
        "model_name", F.lit(None).cast("string").alias("confidence_level"),
        F.coalesce("correct", F.lit(0)).alias("correct"), F.coalesce("total", F.lit(0)).alias("total"),
    )
    tiers_rows = rolled.filter(F.col("confidence_level").isNotNull())
    out = overall.unionByName(tiers_rows)
    return out.withColumn(
        "accuracy", F.coalesce(F.try_divide(F.col("correct"), F.col("total")).cast("double"), F.lit(0.0))
    )


ACCURACY_BY_CONFIDENCE_SQL = """
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY model_name, game_id
                                 ORDER BY created_at DESC, prediction_id DESC) AS rn
    FROM game_predictions WHERE win_probability IS NOT NULL) WHERE rn = 1),
picks AS (
  SELECT model_name, game_id,
         CASE WHEN win_probability >= 0.5 THEN home_team ELSE away_team END AS predicted_winner,
         CASE WHEN win_probability >= 0.75 THEN 'High' WHEN win_probability >= 0.6 THEN 'Medium'
              ELSE 'Low' END AS confidence_level
  FROM latest),
graded AS (
  SELECT p.model_name, p.confidence_level,
         coalesce(p.predicted_winner = CASE WHEN g.home_score > g.away_score THEN g.home_team
                                            WHEN g.home_score < g.away_score THEN g.away_team END, false) AS hit
  FROM picks p JOIN games g ON g.game_id = p.game_id WHERE g.status = 'final'),
tiers AS (
  SELECT model_name, confidence_level, count(*) FILTER (WHERE hit) AS correct, count(*) AS total
  FROM graded GROUP BY ALL),
overall AS (
  SELECT m.model_name, NULL::VARCHAR AS confidence_level,
         coalesce(count(*) FILTER (WHERE g.hit), 0) AS correct, count(g.hit) AS total
  FROM (SELECT DISTINCT model_name FROM picks) m LEFT JOIN graded g USING (model_name) GROUP BY m.model_name)
SELECT model_name, confidence_level, correct, total,
       coalesce(correct::DOUBLE / nullif(total, 0), 0.0) AS accuracy
FROM (SELECT * FROM overall UNION ALL SELECT * FROM tiers)
"""


# --------------------------------------------------------------------------- by season

def model_accuracy_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: accuracy by season, split by conference / non-conference games (null = both)."""
    scored = _load(spark, data_dir)
    hit = (F.col("p") > 0.5) == (F.col("y") == 1)
    return (
        scored.rollup("model_name", "season", "conference_game")
        .agg(F.count(F.lit(1)).alias("rows"), F.avg(hit.cast("double")).alias("accuracy"),
             F.grouping_id().alias("_gid"))
        .filter(F.col("_gid") <= 1)
        .select("model_name", "season", "conference_game", "rows", "accuracy")
    )


MODEL_ACCURACY_BY_SEASON_SQL = SCORED_SET_SQL + """
SELECT model_name, season, conference_game, count(*) AS rows,
       avg(CASE WHEN (p > 0.5) = (y = 1) THEN 1.0 ELSE 0.0 END) AS accuracy
FROM scored GROUP BY GROUPING SETS ((model_name, season, conference_game), (model_name, season))
"""


# --------------------------------------------------------------------------- folds summary

def season_fold_metrics(scored: DataFrame) -> DataFrame:
    """Per (model_name, season): accuracy at p > 0.5, Brier (unscaled) and exact AUC."""
    g = ["model_name", "season"]
    base = scored.groupBy(*g).agg(
        F.avg(((F.col("p") > 0.5) == (F.col("y") == 1)).cast("double")).alias("accuracy"),
        F.avg((F.col("p") - F.col("y")) ** 2).alias("brier"),
    )
    return base.join(exact_auc(scored, g, "p", "y").select(*g, "auc"), g, "left")


def summarise_folds(per_fold: DataFrame, groups: Sequence[str], metrics: Sequence[str]) -> DataFrame:
    """Mean, population std, min and max of each metric across folds, skipping nulls."""
    g = list(groups)
    long = per_fold.unpivot(g, list(metrics), "metric", "value")
    return (
        long.groupBy(*g, "metric")
        .agg(
            F.count("value").alias("folds"), F.avg("value").alias("mean"),
            F.stddev_pop("value").alias("std"), F.min("value").alias("min"), F.max("value").alias("max"),
        )
        .filter(F.col("folds") > 0)
    )


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: spread of accuracy, Brier and AUC across seasons taken as folds."""
    per_fold = season_fold_metrics(_load(spark, data_dir))
    return summarise_folds(per_fold, ["model_name"], ["accuracy", "brier", "auc"])


CV_SUMMARY_SQL = SCORED_SET_SQL + """
, per_p AS (
  SELECT model_name, season, p, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y = 0) AS neg
  FROM scored GROUP BY ALL),
cum AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY model_name, season ORDER BY p
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM per_p),
auc AS (
  SELECT model_name, season,
         CASE WHEN sum(pos) > 0 AND sum(neg) > 0
              THEN sum(pos * (below + 0.5 * neg))::DOUBLE / (sum(pos)::DOUBLE * sum(neg)) END AS auc
  FROM cum GROUP BY ALL),
folds AS (
  SELECT s.model_name, s.season, avg(CASE WHEN (p > 0.5) = (y = 1) THEN 1.0 ELSE 0.0 END) AS accuracy,
         avg((p - y) * (p - y)) AS brier, any_value(auc.auc) AS auc
  FROM scored s JOIN auc USING (model_name, season) GROUP BY s.model_name, s.season),
long AS (UNPIVOT folds ON accuracy, brier, auc INTO NAME metric VALUE value)
SELECT model_name, metric, count(value) AS folds, avg(value) AS mean, stddev_pop(value) AS std,
       min(value) AS min, max(value) AS max
FROM long WHERE value IS NOT NULL GROUP BY model_name, metric
"""


# --------------------------------------------------------------------------- one report

def evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model version: confusion counts, errors, precision, recall, AUC and calibration in one row."""
    scored = _load(spark, data_dir).persist()
    g = list(MODEL)
    err = F.col("p") - F.col("y")
    # Confusion counts and errors come from one aggregate.
    pr = precision_recall_of(scored, g, extra=[F.avg(err * err).alias("mse"), F.avg(F.abs(err)).alias("mae")])
    auc = exact_auc(scored, g, "p", "y").select(*g, "auc")
    cal = calibration_metrics(scored).drop("rows")
    return (
        pr.join(auc, g, "left").join(cal, g, "left")
        .select(
            *g, F.col("rows").alias("samples"), "accuracy", "tp", "fp", "tn", "fn",
            "mse", F.sqrt("mse").alias("rmse"), "mae", "precision", "recall", "auc",
            "brier", "calibration_error", "reliability", "resolution",
        )
    )


# --------------------------------------------------------------------------- drift

def degradation_alerts(
    predictions: DataFrame, games: DataFrame, window_days: int = 30, drop: float = 0.05, min_games: int = 10,
) -> DataFrame:
    """Per model version and game day: trailing accuracy over ``window_days`` against the overall accuracy.

    Accuracy picks home at p >= 0.5 as in the holdout report.  Rows are first
    reduced to one per (model version, day), so the trailing window runs over
    days, not over every graded game.  ``alert`` is set when the window holds
    at least ``min_games`` games and its accuracy is more than ``drop`` below
    the model version's accuracy over all its graded games.
    """
    g = list(MODEL)
    dated = games.select("game_id", "date")
    scored = scored_set(predictions, games).join(dated, "game_id")
    hit = (home_pick("p", inclusive=True) == (F.col("y") == 1)).cast("long")
    per_day = scored.groupBy(*g, "date").agg(F.count(F.lit(1)).alias("_n"), F.sum(hit).alias("_hit"))
    overall = per_day.groupBy(*g).agg((F.sum("_hit") / F.sum("_n")).alias("overall_accuracy"))
    trailing = Window.partitionBy(*g).orderBy(F.unix_date("date")).rangeBetween(-(window_days - 1), 0)
    rolled = per_day.select(
        *g, "date", F.sum("_n").over(trailing).alias("window_games"),
        (F.sum("_hit").over(trailing) / F.sum("_n").over(trailing)).alias("window_accuracy"),
    ).join(overall, g)
    alert = (F.col("window_games") >= min_games) & (F.col("window_accuracy") < F.col("overall_accuracy") - drop)
    return rolled.select(*g, "date", "window_games", "window_accuracy", "overall_accuracy", alert.alias("alert"))


def degradation_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model version and game day: 30-day trailing accuracy, overall accuracy and a degradation flag."""
    return degradation_alerts(read_table(spark, data_dir, "game_predictions"), read_table(spark, data_dir, "games"))


DEGRADATION_ALERT_SQL = SCORED_SET_SQL + """
, d AS (
  SELECT s.model_name, s.model_version, g.date, count(*) AS n,
         count(*) FILTER (WHERE (p >= 0.5) = (y = 1)) AS hit
  FROM scored s JOIN games g USING (game_id) GROUP BY ALL),
o AS (SELECT model_name, model_version, sum(hit)::DOUBLE / sum(n) AS overall_accuracy FROM d GROUP BY ALL),
w AS (
  SELECT a.model_name, a.model_version, a.date, sum(b.n) AS window_games, sum(b.hit)::DOUBLE / sum(b.n) AS window_accuracy
  FROM d a JOIN d b ON a.model_name = b.model_name AND a.model_version = b.model_version
   AND b.date BETWEEN a.date - 29 AND a.date
  GROUP BY ALL)
SELECT w.*, o.overall_accuracy,
       w.window_games >= 10 AND w.window_accuracy < o.overall_accuracy - 0.05 AS alert
FROM w JOIN o USING (model_name, model_version)
"""


# --------------------------------------------------------------------------- subsets

def subset_accuracy(predictions: DataFrame, games: DataFrame) -> DataFrame:
    """Per model version and game subset: rows and accuracy at p > 0.5.

    Subsets: all games; conference or non_conference; tournament (a
    tournament name is set) or regular; neutral or home_site; early or late
    (before or from the midpoint of the season's first and last game dates).
    Each scored row is expanded to its five subset labels and counted in one
    grouped aggregate; the season midpoints are one row per season.
    """
    g = list(MODEL)
    seasons = games.groupBy("season").agg(
        F.date_add(F.min("date"), (F.datediff(F.max("date"), F.min("date")) / 2).cast("int")).alias("_mid")
    )
    attrs = games.select("game_id", "season", "date", "tournament_name", "neutral_site").join(seasons, "season")
    scored = scored_set(predictions, games).drop("season").join(attrs, "game_id")
    labels = F.array(
        F.struct(F.lit("all").alias("subset"), F.lit("all").alias("value")),
        F.struct(F.lit("conference").alias("subset"),
                 F.when(F.col("conference_game"), "conference").otherwise("non_conference").alias("value")),
        F.struct(F.lit("tournament").alias("subset"),
                 F.when(F.col("tournament_name").isNotNull(), "tournament").otherwise("regular").alias("value")),
        F.struct(F.lit("site").alias("subset"),
                 F.when(F.col("neutral_site"), "neutral").otherwise("home_site").alias("value")),
        F.struct(F.lit("phase").alias("subset"),
                 F.when(F.col("date") < F.col("_mid"), "early").otherwise("late").alias("value")),
    )
    hit = ((F.col("p") > 0.5) == (F.col("y") == 1)).cast("double")
    return (
        scored.select(*g, hit.alias("_hit"), F.inline(labels))
        .groupBy(*g, "subset", "value")
        .agg(F.count(F.lit(1)).alias("rows"), F.avg("_hit").alias("accuracy"))
    )


def accuracy_by_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model version: accuracy on all games and on conference, tournament, site and season-phase subsets."""
    return subset_accuracy(read_table(spark, data_dir, "game_predictions"), read_table(spark, data_dir, "games"))


ACCURACY_BY_SUBSET_SQL = SCORED_SET_SQL + """
, mids AS (
  SELECT season, min(date) + ((max(date) - min(date)) // 2)::INT AS mid FROM games GROUP BY season),
a AS (
  SELECT s.model_name, s.model_version, CASE WHEN (s.p > 0.5) = (s.y = 1) THEN 1.0 ELSE 0.0 END AS hit,
         g.conference_game, g.tournament_name, g.neutral_site, g.date < m.mid AS early
  FROM scored s JOIN games g USING (game_id) JOIN mids m ON m.season = g.season),
l AS (
  SELECT model_name, model_version, hit, 'all' AS subset, 'all' AS value FROM a
  UNION ALL SELECT model_name, model_version, hit, 'conference',
         CASE WHEN conference_game THEN 'conference' ELSE 'non_conference' END FROM a
  UNION ALL SELECT model_name, model_version, hit, 'tournament',
         CASE WHEN tournament_name IS NOT NULL THEN 'tournament' ELSE 'regular' END FROM a
  UNION ALL SELECT model_name, model_version, hit, 'site', CASE WHEN neutral_site THEN 'neutral' ELSE 'home_site' END FROM a
  UNION ALL SELECT model_name, model_version, hit, 'phase', CASE WHEN early THEN 'early' ELSE 'late' END FROM a)
SELECT model_name, model_version, subset, value, count(*) AS rows, avg(hit) AS accuracy
FROM l GROUP BY ALL
"""
