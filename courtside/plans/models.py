"""Training, scoring and evaluating MLlib models on the training set.

Models are MLlib ``Pipeline``s: missing inputs are imputed, inputs are
assembled in the stored feature order (and scaled for the network and the
linear model), then a classifier or regressor is fitted.  The saved
``PipelineModel`` carries the ordered feature list and hyperparameters in a
sidecar record, so scoring always uses the model's own column order, and a
missing input column fails the scoring job.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, MultilayerPerceptronClassifier
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.operators.metrics import exact_auc
from courtside.plans.networks import Scaling, train_networks
from courtside.plans.predictions import build_prediction_matrix, write_json_lines
from courtside.plans.training import (
    MODEL_FEATURES, build_training_set, check_feature_columns, kfold_assignments, stored_feature_list,
    write_training_set,
)
from courtside.functions.scalars import confidence_tier, home_pick
from courtside.operators.ranking import global_rank, md5_order
from courtside.session import new_run_dir
from courtside.sources.tables import read_table

SEED = 42
WIN_MODEL_DEFAULTS: dict[str, dict] = {
    # min_instances_per_node keeps every leaf's estimate backed by at least 20 games, which stops the
    # trees from memorising small training sets; on large ones it changes little.
    "gradient_boosting": {"learning_rate": 0.05, "max_depth": 5, "n_estimators": 100, "subsample": 0.8,
                          "min_instances_per_node": 20},
    "neural_network": {"hidden_layers": [64, 32], "max_iter": 200},
    "logistic_regression": {"regularization": 0.01, "max_iter": 1000},
}


def _prep_stages(features: Sequence[str], scale: bool) -> list:
    feats = list(features)
    imputed = [f"_imp_{f}" for f in feats]
    stages = [
        Imputer(inputCols=feats, outputCols=imputed, strategy="mean"),
        VectorAssembler(inputCols=imputed, outputCol="_raw" if scale else "features", handleInvalid="keep"),
    ]
    if scale:
        stages.append(StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True))
    return stages


def win_pipeline(model_type: str, features: Sequence[str], params: Mapping | None = None) -> Pipeline:
    """Unfitted home-win classifier pipeline of ``model_type`` over ``features``."""
    if model_type not in WIN_MODEL_DEFAULTS:
        raise ValueError(f"unknown model_type {model_type!r}")
    p = {**WIN_MODEL_DEFAULTS[model_type], **(params or {})}
    if model_type == "gradient_boosting":
        est = GBTClassifier(labelCol="label", featuresCol="features", stepSize=p["learning_rate"],
                            maxDepth=p["max_depth"], maxIter=p["n_estimators"], subsamplingRate=p["subsample"],
                            minInstancesPerNode=p["min_instances_per_node"], seed=SEED)
        return Pipeline(stages=[*_prep_stages(features, False), est])
    if model_type == "neural_network":
        layers = [len(features), *p["hidden_layers"], 2]
        est = MultilayerPerceptronClassifier(labelCol="label", featuresCol="features", layers=layers,
                                             maxIter=p["max_iter"], seed=SEED)
        return Pipeline(stages=[*_prep_stages(features, True), est])
    est = LogisticRegression(labelCol="label", featuresCol="features", regParam=p["regularization"],
                             maxIter=p["max_iter"])
    return Pipeline(stages=[*_prep_stages(features, True), est])


def labelled(rows: DataFrame) -> DataFrame:
    return rows.withColumn("label", F.when(F.col("home_win"), 1.0).otherwise(0.0))


def fit_before(rows: DataFrame, column: str, values: Sequence, model_type: str, features: Sequence[str]) -> list[PipelineModel]:
    """A win model for each of ``values``, fitted on all labelled rows whose ``column`` is less.

    Networks are trained side by side, in one pass over the rows for each step.
    """
    before = [rows.filter(F.col(column) < v) for v in values]
    if model_type != "neural_network" or not values:
        return [win_pipeline(model_type, features).fit(part) for part in before]
    prepared = [Pipeline(stages=_prep_stages(features, True)).fit(part) for part in before]
    scalings = []
    for imputer, _, scaler in (p.stages for p in prepared):
        means, spread = imputer.surrogateDF.select(*features).first(), scaler.std.toArray()
        scalings.append(Scaling(np.array(means, float), scaler.mean.toArray(), np.divide(1, spread, out=np.zeros_like(spread), where=spread > 0)))
    p = WIN_MODEL_DEFAULTS[model_type]
    networks = train_networks(
        rows.filter(F.col(column) < max(values)), sum((F.col(column) >= v).cast("int") for v in values), F.col("label"),
        F.array(*features), scalings, p["hidden_layers"], p["max_iter"], SEED, keys=["game_id"])
    return [PipelineModel([*p.stages, network]) for p, network in zip(prepared, networks)]


def home_probability(scored: DataFrame) -> DataFrame:
    """Scored rows with ``win_probability`` = the model's probability of class 1 (home win)."""
    return scored.withColumn("win_probability", vector_to_array("probability")[1])


def save_model(model: PipelineModel, path: str, features: Sequence[str], info: Mapping) -> None:
    model.write().save(f"{path}/pipeline")
    spark = SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()
    record = json.dumps({"features": list(features), **info})
    spark.createDataFrame([(record,)], "record string").coalesce(1).write.text(f"{path}/model_info")


def load_model(path: str) -> tuple[PipelineModel, dict]:
    spark = SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()
    info = json.loads(spark.read.text(f"{path}/model_info").first()[0])
    return PipelineModel.load(f"{path}/pipeline"), info


def score_with(model: PipelineModel, info: Mapping, rows: DataFrame) -> DataFrame:
    """Score ``rows`` with a saved model; its stored feature list decides the inputs (missing ones fail)."""
    rows.select(*info["features"])
    return model.transform(rows)


def _training_rows(spark: SparkSession, data_dir: str, out_dir: str | None) -> tuple[DataFrame, str]:
    run = out_dir or new_run_dir(spark, "models")
    rows = write_training_set(build_training_set(read_table(spark, data_dir, "games")), f"{run}/training_set")
    return rows, run


def fit_win_model(rows: DataFrame, model_type: str, params: Mapping | None, path: str,
                  features: Sequence[str] = MODEL_FEATURES) -> tuple[PipelineModel, dict]:
    feats = check_feature_columns(features)
    train = labelled(rows.filter(F.col("split") == "train"))
    model = win_pipeline(model_type, feats, params).fit(train)
    info = {"model_type": model_type, "hyperparameters": {**WIN_MODEL_DEFAULTS[model_type], **(params or {})},
            "target": "home_win", "features": feats}
    save_model(model, path, feats, info)
    return model, info


def train_win_model(
    spark: SparkSession, data_dir: str, model_type: str = "gradient_boosting",
    hyperparameters: Mapping | None = None, out_dir: str | None = None,
) -> DataFrame:
    """Fit and save a home-win classifier on the train split; score the val and test games."""
    rows, run = _training_rows(spark, data_dir, out_dir)
    model, info = fit_win_model(rows, model_type, hyperparameters, f"{run}/win_model", stored_feature_list(rows))
    held = rows.filter(F.col("split").isin("val", "test"))
    return home_probability(score_with(model, info, held)).select("game_id", "split", "win_probability")


# --------------------------------------------------------------------------- spread model

def fit_spread_model(
    rows: DataFrame, path: str, loss: str = "squared", max_rounds: int = 100, patience: int = 5,
    features: Sequence[str] = MODEL_FEATURES, depth: int = 3, step: float = 0.1,
) -> tuple[PipelineModel, dict]:
    """Gradient-boosted regressor of the home margin with early stopping on the val split.

    The full boosting sequence is fitted once on train; the validation error of
    every prefix is computed distributedly (``evaluateEachIteration``); fitting
    stops after ``patience`` rounds without improvement and the best prefix
    length is refitted (boosting with a fixed seed reproduces the prefix).
    """
    feats = check_feature_columns(features)
    loss_type = {"squared": "squared", "absolute": "absolute"}[loss]
    train = rows.filter(F.col("split") == "train").withColumn("label", F.col("point_diff"))
    val = rows.filter(F.col("split") == "val").withColumn("label", F.col("point_diff"))

    def pipeline(rounds: int) -> Pipeline:
        est = GBTRegressor(labelCol="label", featuresCol="features", lossType=loss_type, maxIter=rounds,
                           maxDepth=depth, stepSize=step, seed=SEED)
        return Pipeline(stages=[*_prep_stages(feats, False), est])

    full = pipeline(max_rounds).fit(train)
    errors = full.stages[-1].evaluateEachIteration(PipelineModel(full.stages[:-1]).transform(val), loss_type) \
        if val.take(1) else [0.0]
    best, best_err, since = 0, float("inf"), 0
    for i, err in enumerate(errors):
        if err < best_err:
            best, best_err, since = i, err, 0
        else:
            since += 1
            if since >= patience:
                break
    rounds = best + 1
    model = full if rounds == max_rounds else pipeline(rounds).fit(train)
    info = {"model_type": "gradient_boosting_regressor", "target": "point_diff", "loss": loss_type,
            "rounds": rounds, "features": feats, "validation_error": best_err}
    save_model(model, path, feats, info)
    return model, info


def train_spread_model(spark: SparkSession, data_dir: str, loss: str = "squared",
                       out_dir: str | None = None) -> DataFrame:
    """Fit the margin regressor with early stopping on val; score the test games."""
    rows, run = _training_rows(spark, data_dir, out_dir)
    model, info = fit_spread_model(rows, f"{run}/spread_model", loss, features=stored_feature_list(rows))
    test = rows.filter(F.col("split") == "test")
    return score_with(model, info, test).select("game_id", F.col("prediction").alias("predicted_spread"))


def batch_score(spark: SparkSession, data_dir: str, win_model: str | None = None,
                spread_model: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Score every test-split game with a saved win model and spread model; write a predictions table."""
    rows, run = _training_rows(spark, data_dir, out_dir)
    if win_model is None:
        fit_win_model(rows, "gradient_boosting", None, f"{run}/win_model", stored_feature_list(rows))
        win_model = f"{run}/win_model"
    if spread_model is None:
        fit_spread_model(rows, f"{run}/spread_model", features=stored_feature_list(rows))
        spread_model = f"{run}/spread_model"
    wm, wi = load_model(win_model)
    sm, si = load_model(spread_model)
    test = rows.filter(F.col("split") == "test")
    probs = home_probability(score_with(wm, wi, test)).select("game_id", "home_team", "away_team", "win_probability")
    spreads = score_with(sm, si, test).select("game_id", F.col("prediction").alias("predicted_spread"))
    scored = probs.join(spreads, "game_id")
    scored.write.parquet(f"{run}/predictions")
    return spark.read.schema(scored.schema).parquet(f"{run}/predictions")


# --------------------------------------------------------------------------- cross-validation

def _fold_metrics(scored: DataFrame) -> DataFrame:
    """Accuracy, Brier score and AUC of each ``fold`` of scored test rows."""
    agg = scored.groupBy("fold").agg(
        F.avg(((F.col("win_probability") > 0.5) == (F.col("label") == 1.0)).cast("double")).alias("accuracy"),
        F.avg((F.col("win_probability") - F.col("label")) ** 2).alias("brier"),
    )
    auc = exact_auc(scored.withColumn("_y", F.col("label").cast("int")), ["fold"], "win_probability", "_y")
    return agg.join(auc.select("fold", "auc"), "fold", "left")


def fold_bounds(n: int, n_splits: int, split_type: str) -> list[tuple[int, int, int]]:
    """Per fold (first test rank, rank after the last, rows to train and validate on) of n ranked rows.

    Folds hold neighbouring ranks.  A k-fold trains on all other rows, a time
    fold on the rows before its test rows.
    """
    if split_type == "time":
        t = n // (n_splits + 1)
        starts = [n - (n_splits - i) * t for i in range(n_splits)]
        return [(s, s + t, s) for s in starts]
    sizes = [n // n_splits + (i < n % n_splits) for i in range(n_splits)]
    starts = [sum(sizes[:i]) for i in range(n_splits)]
    return [(s, s + size, n - size) for s, size in zip(starts, sizes)]


def cross_validate(
    spark: SparkSession, data_dir: str, n_splits: int = 5, val_ratio: float = 0.2, split_type: str = "kfold",
    model_type: str = "logistic_regression", out_dir: str | None = None,
) -> DataFrame:
    """k-fold (or expanding-window) cross-validation: one distributed fit per fold, test metrics per fold."""
    rows, _ = _training_rows(spark, data_dir, out_dir)
    feats = stored_feature_list(rows)
    data = labelled(rows)
    if split_type == "time":
        ranked = global_rank(data, ["date", "game_id"], "_r")
    else:
        ranked = kfold_assignments(data, n_splits).drop("fold")
    n = ranked.count()
    parts, sizes = [], []
    for i, (low, high, others) in enumerate(fold_bounds(n, n_splits, split_type)):
        r = F.col("_r")
        n_val = int(others * val_ratio)
        # positions among the rows that are not tested; the last n_val of them are for validation
        place = F.when(r < low, r).when((r >= high) & F.lit(split_type != "time"), r - (high - low))
        model = win_pipeline(model_type, feats).fit(ranked.filter(place < others - n_val))
        tested = home_probability(model.transform(ranked.filter((r >= low) & (r < high))))
        parts.append(tested.select(F.lit(i).alias("fold"), "label", "win_probability"))
        sizes.append((i, others - n_val, n_val, high - low))
    scored = parts[0]
    for part in parts[1:]:
        scored = scored.unionByName(part)
    table = spark.createDataFrame(sizes, "fold int, train_rows bigint, val_rows bigint, test_rows bigint")
    return table.join(_fold_metrics(scored), "fold").select(
        "fold", "train_rows", "val_rows", "test_rows", "accuracy", "auc", "brier")


# --------------------------------------------------------------------------- importance

def feature_importance(spark: SparkSession, data_dir: str, top_n: int = 20, out_dir: str | None = None) -> DataFrame:
    """Each model feature's importance from the fitted boosted trees, normalised to sum 1, ranked."""
    rows, run = _training_rows(spark, data_dir, out_dir)
    feats = stored_feature_list(rows)
    model, _ = fit_win_model(rows, "gradient_boosting", None, f"{run}/win_model", feats)
    weights = model.stages[-1].featureImportances.toArray().tolist()
    total = sum(weights) or 1.0
    table = spark.createDataFrame(
        [(f, float(w) / total) for f, w in zip(feats, weights)], "feature string, importance double"
    )
    ranked = global_rank(table, [F.col("importance").desc(), F.col("feature")], "_r")
    return ranked.select("feature", "importance", (F.col("_r") + 1).cast("int").alias("rank")).filter(
        F.col("rank") <= top_n
    )


def permuted_effects(model: PipelineModel, rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Per feature, the mean absolute change of the home win probability when its values are shuffled among ``rows``.

    Rows are put in a random order and each borrows one feature at a time from
    the next, so all features are tried in one pass over the shuffled rows.
    """
    ranked = global_rank(rows.select("game_id", *features, md5_order(SEED, "game_id").alias("_h")), ["_h", "game_id"], "_r")
    lender = ranked.select(((F.col("_r") + F.col("_n") - 1) % F.col("_n")).alias("_r"),
                           *[F.col(f).alias(f"_other_{f}") for f in features])
    base = home_probability(model.transform(ranked)).select(
        "_r", *features, F.col("win_probability").alias("_before"))
    tried = base.join(lender, "_r").withColumn("feature_name", F.explode(F.array(*map(F.lit, features)))).select(
        "feature_name", "_before",
        *[F.when(F.col("feature_name") == f, F.col(f"_other_{f}")).otherwise(F.col(f)).alias(f) for f in features])
    return home_probability(model.transform(tried)).groupBy("feature_name").agg(
        F.avg(F.abs(F.col("win_probability") - F.col("_before"))).alias("effect"))


def permutation_importance(
    spark: SparkSession, data_dir: str, model_types: Sequence[str] = ("neural_network", "logistic_regression"),
    out_dir: str | None = None,
) -> DataFrame:
    """Importance of each feature for models that report none, from shuffling it among the test games."""
    rows, run = _training_rows(spark, data_dir, out_dir)
    feats = stored_feature_list(rows)
    test = rows.filter(F.col("split") == "test")
    effects = None
    for kind in model_types:
        model, _ = fit_win_model(rows, kind, None, f"{run}/{kind}", feats)
        part = permuted_effects(model, test, feats).withColumn("model_type", F.lit(kind))
        effects = part if effects is None else effects.unionByName(part)
    share = F.coalesce(F.try_divide("effect", F.sum("effect").over(Window.partitionBy("model_type"))), F.lit(0.0))
    order = Window.partitionBy("model_type").orderBy(F.col("importance").desc(), "feature_name")
    return effects.withColumn("importance", share).select(
        "model_type", "feature_name", "importance", F.row_number().over(order).alias("feature_rank"))


# --------------------------------------------------------------------------- daily predictions

def prediction_workflow(
    spark: SparkSession, data_dir: str, as_of: str = "2025-03-01", lookback_days: int = 30,
    model_path: str | None = None, out_dir: str | None = None,
) -> DataFrame:
    """Upcoming-game matrix -> saved win model -> winners, tiers, ranks; stored and exported as JSON Lines."""
    run = out_dir or new_run_dir(spark, "prediction_workflow")
    if model_path is None:
        rows = write_training_set(build_training_set(read_table(spark, data_dir, "games")), f"{run}/training_set")
        fit_win_model(rows, "gradient_boosting", None, f"{run}/win_model", stored_feature_list(rows))
        model_path = f"{run}/win_model"
    model, info = load_model(model_path)
    matrix = build_prediction_matrix(read_table(spark, data_dir, "games"), read_table(spark, data_dir, "teams"),
                                     as_of, lookback_days)
    matrix = matrix.withColumn("predicted_point_diff", F.col("points_per_game_diff") + F.lit(3.5))
    scored = home_probability(score_with(model, info, matrix))
    picks = scored.select(
        "game_id", "home_team", "away_team", "win_probability",
        F.when(home_pick("win_probability", inclusive=True), F.col("home_team")).otherwise(F.col("away_team")).alias(
            "predicted_winner"
        ),
        confidence_tier("win_probability").alias("confidence_level"),
        F.lit(dt.date.fromisoformat(as_of)).alias("prediction_date"),
    )
    ranked = global_rank(picks, [F.col("win_probability").desc(), F.col("game_id")], "_r").select(
        *picks.columns, (F.col("_r") + 1).cast("int").alias("rank")
    )
    ranked.write.parquet(f"{run}/predictions")
    stored = spark.read.schema(ranked.schema).parquet(f"{run}/predictions")
    write_json_lines(stored.withColumn("prediction_date", F.date_format("prediction_date", "yyyy-MM-dd")),
                     f"{run}/predictions_json")
    return stored
