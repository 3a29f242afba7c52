"""Comparing model versions on the games that both have predicted."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.plans.evaluation import scored_set
from courtside.sources.tables import read_table

PAIR = ("model_a", "version_a", "model_b", "version_b")
RESAMPLES = 1000
#: Games weighted at once: 2 million weights.
CHUNK = 2000


def resample_weights(keys: np.ndarray, resamples: int) -> np.ndarray:
    """How often each game (row) is drawn in each resample (column): Poisson counts with mean 1.

    The count is a function of the game's key and the resample's number, so a
    game has the same weight for all models, in any task and on any rerun.
    """
    x = keys.astype(np.uint64)[:, None] ^ (np.arange(1, resamples + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    uniform = ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) * 2.0**-53
    chances = np.exp(-1) / np.cumprod([1, *range(1, 18)])
    return np.searchsorted(np.cumsum(chances), uniform, side="right")


def compare_models(scored: DataFrame, resamples: int = RESAMPLES) -> DataFrame:
    """Per pair of model versions: differences in accuracy and Brier score on common games, with 95 % intervals.

    ``scored`` has one row per model version and game with probability p and
    outcome y.  The intervals come from a paired bootstrap.  Instead of drawing
    n games out of n, each game gets an independent Poisson count, which needs
    no game to be in the same task as another.
    """
    one = lambda n: scored.select(
        "game_id", F.struct("model_name", "model_version").alias(f"m{n}"),
        ((F.col("p") > 0.5) == (F.col("y") == 1)).cast("double").alias(f"hit{n}"),
        ((F.col("p") - F.col("y")) ** 2).alias(f"loss{n}"))
    pairs = one(1).join(one(2), "game_id").filter(F.col("m1") < F.col("m2")).select(
        F.col("m1.model_name").alias("model_a"), F.col("m1.model_version").alias("version_a"),
        F.col("m2.model_name").alias("model_b"), F.col("m2.model_version").alias("version_b"),
        F.xxhash64("game_id").alias("key"), (F.col("hit1") - F.col("hit2")).alias("hit"),
        (F.col("loss1") - F.col("loss2")).alias("loss"))

    def draw(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[tuple, np.ndarray] = {}
        for frame in frames:
            for pair, rows in frame.groupby(list(PAIR), dropna=False):
                values = np.column_stack([np.ones(len(rows)), rows["hit"], rows["loss"]])
                keys = rows["key"].to_numpy()
                for low in range(0, len(rows), CHUNK):
                    part = resample_weights(keys[low:low + CHUNK], resamples).T @ values[low:low + CHUNK]
                    totals[pair] = totals.get(pair, 0) + part
        for pair, sums in totals.items():
            yield pd.DataFrame({**dict(zip(PAIR, pair)), "resample": np.arange(resamples),
                                "weight": sums[:, 0], "hit": sums[:, 1], "loss": sums[:, 2]})

    drawn = pairs.mapInPandas(draw, ", ".join(f"{c} string" for c in PAIR) +
                              ", resample int, weight double, hit double, loss double")
    means = drawn.groupBy(*PAIR, "resample").agg(
        F.try_divide(F.sum("hit"), F.sum("weight")).alias("hit"), F.try_divide(F.sum("loss"), F.sum("weight")).alias("loss"))
    bounds = means.groupBy(*PAIR).agg(*[
        F.percentile(c, F.lit(q)).alias(f"{name}_{end}")
        for c, name in (("hit", "accuracy"), ("loss", "brier")) for end, q in (("low", 0.025), ("high", 0.975))])
    measured = pairs.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("games"), F.avg("hit").alias("accuracy_diff"), F.avg("loss").alias("brier_diff"))
    return measured.join(bounds, list(PAIR), "left").select(
        *PAIR, "games", "accuracy_diff", "accuracy_low", "accuracy_high", "brier_diff", "brier_low", "brier_high")


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare every two model versions on the final games that both predicted."""
    return compare_models(scored_set(read_table(spark, data_dir, "game_predictions"), read_table(spark, data_dir, "games")))
