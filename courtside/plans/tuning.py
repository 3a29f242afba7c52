"""Choosing the settings of the win model on validation games."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.plans.models import fit_win_model, home_probability, load_model, save_model, score_with
from courtside.plans.training import build_training_set, stored_feature_list, write_training_set
from courtside.session import new_run_dir
from courtside.sources.tables import read_table

GRID = {"learning_rate": (0.05, 0.1), "depth": (3, 5)}


def grades(scored: DataFrame) -> tuple[float, float]:
    """(accuracy, Brier score) of scored games."""
    actual = F.when(F.col("home_win"), 1.0).otherwise(0.0)
    row = scored.agg(F.avg(((F.col("win_probability") > 0.5) == F.col("home_win")).cast("double")), F.avg((F.col("win_probability") - actual) ** 2)).first()
    return row[0], row[1]


def choose_settings(rows: DataFrame, path: str, grid: Mapping[str, Sequence] = GRID) -> DataFrame:
    """Fit every setting on 'train' rows, choose by the Brier score on 'val' rows, and grade the choice on 'test' rows.

    One row per setting; ties go to the smaller depth, then the smaller
    learning rate.  The chosen model is saved at ``path`` with its settings and
    feature list, and the test figures are those of the model as read back.
    """
    features = stored_feature_list(rows)
    part = lambda split: rows.filter(F.col("split") == split)
    tried = []
    for rate, depth in product(grid["learning_rate"], grid["depth"]):
        model, info = fit_win_model(rows, "gradient_boosting", {"learning_rate": rate, "max_depth": depth}, f"{path}/tried/{rate}-{depth}", features)
        accuracy, brier = grades(home_probability(score_with(model, info, part("val"))))
        tried.append((float("inf") if brier is None else brier, depth, rate, accuracy, brier, model, info))
    best = min(tried, key=lambda x: x[:3])
    save_model(best[5], f"{path}/chosen", features, {k: v for k, v in best[6].items() if k != "features"})
    test = grades(home_probability(score_with(*load_model(f"{path}/chosen"), part("test"))))
    found = [(rate, depth, accuracy, brier, x is best, *(test if x is best else (None, None))) for x in tried for _, depth, rate, accuracy, brier, *_ in [x]]
    return rows.sparkSession.createDataFrame(
        found, "learning_rate double, depth int, val_accuracy double, val_brier double, chosen boolean, test_accuracy double, test_brier double")


def hyperparameter_search(spark: SparkSession, data_dir: str, grid: Mapping[str, Sequence] = GRID, out_dir: str | None = None) -> DataFrame:
    """Fit the win model with every setting of ``grid`` and report the one that validation games favour."""
    run = out_dir or new_run_dir(spark, "hyperparameter_search")
    rows = write_training_set(build_training_set(read_table(spark, data_dir, "games")), f"{run}/training_set")
    return choose_settings(rows, run, grid)
