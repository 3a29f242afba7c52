"""Explanations of single predictions: what each feature adds to a game's home win probability."""

from __future__ import annotations

from collections.abc import Sequence
from math import factorial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.plans.models import home_probability, load_model, prediction_workflow
from courtside.plans.predictions import build_prediction_matrix
from courtside.session import new_run_dir
from courtside.sources.tables import read_table


def contributions(model: PipelineModel, rows: DataFrame, typical: dict[str, float | None], features: Sequence[str]) -> DataFrame:
    """Shapley values of ``features`` for each game of ``rows``, against a game with ``typical`` values.

    A feature's contribution is the change made by switching it from the typical
    to the game's own value, averaged over all orders of switching.  Only which
    features were switched before matters, so 2**n variants of a game, scored in one
    pass, stand for all n! orders.  Changes are taken within pairs of variants, so a feature
    that changes nothing contributes exactly 0.
    """
    n = len(features)
    own = lambda i: F.col("_variant").bitwiseAND(F.lit(1 << i)) != 0
    variants = rows.select("game_id", *features, F.explode(F.sequence(F.lit(0), F.lit(2**n - 1))).alias("_variant")).select(
        "game_id", "_variant", F.struct(*features).alias("_own"),
        *(F.when(own(i), F.col(f)).otherwise(F.lit(typical[f]).cast("double")).alias(f) for i, f in enumerate(features)))
    scored = home_probability(model.transform(variants)).groupBy("game_id", "_own").agg(
        F.array_sort(F.collect_list(F.struct("_variant", "win_probability"))).alias("_scored"))
    # by number of features switched before: the share of orders in which exactly a given set of that size comes first
    weight = F.array(*(F.lit(factorial(k) * factorial(n - k - 1) / factorial(n)) for k in range(n)))

    def change(i: int):
        bit = F.lit(1 << i)
        without = F.filter("_scored", lambda s: s["_variant"].bitwiseAND(bit) == 0)
        return F.aggregate(without, F.lit(0.0), lambda total, s: total + F.get(weight, F.bit_count(s["_variant"])) * (
            F.get(F.col("_scored"), s["_variant"] + bit)["win_probability"] - s["win_probability"]))

    each = F.array(*(F.struct(F.lit(f).alias("feature_name"), F.col(f"_own.{f}").cast("double").alias("feature_value"), change(i).alias("contribution"))
                     for i, f in enumerate(features)))
    order = Window.partitionBy("game_id").orderBy(F.abs("contribution").desc(), "feature_name")
    probability = lambda variant: F.get(F.col("_scored"), F.lit(variant))["win_probability"]
    return scored.select("game_id", F.inline(each), probability(0).alias("base_probability"), probability(2**n - 1).alias("win_probability")).select(
        "game_id", "feature_name", "feature_value", "contribution", F.row_number().over(order).alias("effect_rank"), "base_probability", "win_probability")


def prediction_explanations(
    spark: SparkSession, data_dir: str, as_of: str = "2025-03-01", lookback_days: int = 30, out_dir: str | None = None,
) -> DataFrame:
    """Explain every upcoming prediction: how far each feature moves it away from that of a typical game."""
    run = out_dir or new_run_dir(spark, "prediction_explanations")
    prediction_workflow(spark, data_dir, as_of, lookback_days, out_dir=run)
    model, info = load_model(f"{run}/win_model")
    features = info["features"]
    train = spark.read.parquet(f"{run}/training_set").filter(F.col("split") == "train")
    typical = train.agg(*(F.avg(f).alias(f) for f in features)).first().asDict()
    matrix = build_prediction_matrix(read_table(spark, data_dir, "games"), read_table(spark, data_dir, "teams"), as_of, lookback_days)
    return contributions(model, matrix.withColumn("predicted_point_diff", F.col("points_per_game_diff") + F.lit(3.5)), typical, features)
