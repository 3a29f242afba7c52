"""Model jobs: laws that any correct fit must satisfy (range, reload, baselines, exact fold sizes)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from courtside.plans import models, training
from courtside.sources.tables import read_table
from tests.conftest import rows_of


@pytest.fixture(scope="module")
def run(scratch):
    return f"{scratch}/models"


@pytest.fixture(scope="module")
def win_scores(spark, sf01, run):
    return models.train_win_model(spark, sf01, out_dir=run).toPandas()


def test_win_probabilities_are_home_probabilities_in_range(win_scores):
    assert len(win_scores) > 0
    assert set(win_scores["split"]) <= {"val", "test"}
    assert win_scores["win_probability"].between(0, 1).all()


def test_saved_win_model_reloads_to_the_same_scores(spark, run, win_scores):
    model, info = models.load_model(f"{run}/win_model")
    assert info["features"] == list(training.MODEL_FEATURES)
    assert info["model_type"] == "gradient_boosting" and info["hyperparameters"]["n_estimators"] == 100
    rows = spark.read.parquet(f"{run}/training_set").filter(F.col("split").isin("val", "test"))
    again = models.home_probability(models.score_with(model, info, rows)).select(
        "game_id", "split", "win_probability").toPandas()
    assert rows_of(again) == rows_of(win_scores[["game_id", "split", "win_probability"]])


def test_win_model_beats_always_home_on_test(spark, run, win_scores):
    labels = spark.read.parquet(f"{run}/training_set").select("game_id", "home_win").toPandas()
    test = win_scores[win_scores["split"] == "test"].merge(labels, on="game_id")
    accuracy = ((test["win_probability"] > 0.5) == test["home_win"]).mean()
    assert accuracy >= test["home_win"].mean() - 0.02


def test_label_columns_are_refused():
    with pytest.raises(ValueError):
        training.check_feature_columns(["home_points_per_game", "home_score"])


def test_missing_feature_column_fails_scoring(spark, run):
    model, info = models.load_model(f"{run}/win_model")
    rows = spark.read.parquet(f"{run}/training_set").drop("points_per_game_diff")
    with pytest.raises(Exception):
        models.score_with(model, info, rows).collect()


@pytest.fixture(scope="module")
def spread_scores(spark, sf01, scratch):
    return models.train_spread_model(spark, sf01, out_dir=f"{scratch}/spread").toPandas()


def test_spread_model_beats_the_training_mean(spark, scratch, spread_scores):
    out = f"{scratch}/spread"
    spreads = spread_scores
    rows = spark.read.parquet(f"{out}/training_set").toPandas()
    train_mean = rows[rows["split"] == "train"]["point_diff"].mean()
    test = spreads.merge(rows[["game_id", "point_diff"]], on="game_id")
    model_mae = (test["predicted_spread"] - test["point_diff"]).abs().mean()
    assert model_mae < (test["point_diff"] - train_mean).abs().mean()
    model, info = models.load_model(f"{out}/spread_model")
    assert 1 <= info["rounds"] <= 100


def test_cross_validation_fold_sizes_add_up(spark, sf01, scratch):
    folds = models.cross_validate(spark, sf01, out_dir=f"{scratch}/cv").toPandas()
    n = read_table(spark, sf01, "games").filter(
        (F.col("status") == "final") & F.col("home_score").isNotNull() & F.col("away_score").isNotNull()
        & F.col("date").between(F.lit("2024-03-01").cast("date"), F.lit("2025-03-01").cast("date"))
    ).count()
    assert sorted(folds["fold"]) == [0, 1, 2, 3, 4]
    assert (folds["train_rows"] + folds["val_rows"] + folds["test_rows"] == n).all()
    assert folds["test_rows"].sum() == n
    for metric in ("accuracy", "auc", "brier"):
        assert folds[metric].between(0, 1).all()


def test_feature_importance_sums_to_one(spark, sf01, scratch):
    imp = models.feature_importance(spark, sf01, out_dir=f"{scratch}/imp").toPandas()
    assert imp["importance"].sum() == pytest.approx(1.0)
    assert sorted(imp["rank"]) == list(range(1, len(imp) + 1))


def test_prediction_workflow_ranks_and_tiers(spark, sf01, run, win_scores):
    preds = models.prediction_workflow(spark, sf01, model_path=f"{run}/win_model",
                                       out_dir=f"{run}/daily").toPandas()
    assert sorted(preds["rank"]) == list(range(1, len(preds) + 1))
    home = preds["win_probability"] >= 0.5
    assert ((preds["predicted_winner"] == preds["home_team"]) == home).all()
    tier = preds["win_probability"].map(lambda p: "High" if p >= 0.75 else "Medium" if p >= 0.6 else "Low")
    assert (tier == preds["confidence_level"]).all()


def test_batch_score_with_saved_models_repeats_their_scores(spark, sf01, scratch, run, win_scores, spread_scores):
    scored = models.batch_score(spark, sf01, win_model=f"{run}/win_model", spread_model=f"{scratch}/spread/spread_model",
                                out_dir=f"{scratch}/batch").toPandas()
    test_p = win_scores[win_scores["split"] == "test"][["game_id", "win_probability"]]
    assert rows_of(scored[["game_id", "win_probability"]]) == rows_of(test_p)
    assert rows_of(scored[["game_id", "predicted_spread"]]) == rows_of(spread_scores[["game_id", "predicted_spread"]])
    again = spark.read.parquet(f"{scratch}/batch/predictions").repartition(3).toPandas()
    assert rows_of(again[list(scored.columns)]) == rows_of(scored)


def test_empty_training_input_writes_empty_sets(spark, sf01):
    rows = training.training_set_build(spark, sf01, as_of="2000-01-01")
    assert rows.count() == 0
    assert training.stored_feature_list(rows) == list(training.MODEL_FEATURES)


def test_no_upcoming_games_is_a_successful_empty_run(spark, sf01, run, win_scores):
    preds = models.prediction_workflow(spark, sf01, as_of="2030-01-01", model_path=f"{run}/win_model",
                                       out_dir=f"{run}/none_upcoming")
    assert preds.count() == 0
