"""Win probabilities corrected by how earlier ones turned out.

The correction of a model is the non-decreasing function of its probability
that comes closest to the results (isotonic regression).  Neighbouring
probabilities whose results fall are pooled, first within stretches of the
sorted probabilities in parallel, then across the few blocks that are left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.plans.evaluation import MODEL, latest_predictions, scored_set
from courtside.sources.tables import read_table


def pool_falling(blocks: pd.DataFrame) -> pd.DataFrame:
    """Pool neighbouring blocks (low, high, wins, games) until the share of wins rises from each to the next."""
    out: list[list[float]] = []
    for low, high, wins, games in blocks.sort_values("low")[["low", "high", "wins", "games"]].itertuples(index=False):
        out.append([low, high, wins, games])
        while len(out) > 1 and out[-2][2] * out[-1][3] >= out[-1][2] * out[-2][3]:
            _, high, wins, games = out.pop()
            out[-1][1:] = [high, out[-1][2] + wins, out[-1][3] + games]
    return pd.DataFrame(out, columns=["low", "high", "wins", "games"])


def isotonic_blocks(scored: DataFrame) -> DataFrame:
    """Per model, the blocks (low, high, wins, games) of the fitted function: wins / games from low to high."""
    schema = "model_name string, model_version string, low double, high double, wins long, games long"
    points = scored.groupBy(*MODEL, "p").agg(F.sum("y").alias("wins"), F.count("*").alias("games")).select(
        *MODEL, F.col("p").alias("low"), F.col("p").alias("high"), "wins", "games")

    def pool(rows: pd.DataFrame) -> pd.DataFrame:
        parts = []
        for key, blocks in rows.groupby(list(MODEL)):
            parts.append(pool_falling(blocks))
            parts[-1].insert(0, "model_name", key[0])
            parts[-1].insert(1, "model_version", key[1])
        return pd.concat(parts)

    # any run of neighbouring points can be pooled for itself first, so each batch of the sorted points is
    ordered = points.repartitionByRange(*MODEL, "low").sortWithinPartitions(*MODEL, "low")
    return ordered.mapInPandas(lambda batches: (pool(x) for x in batches if len(x)), schema).groupBy(*MODEL).applyInPandas(pool, schema)


def recalibrate(predictions: DataFrame, scored: DataFrame) -> DataFrame:
    """Add calibrated_probability to ``predictions`` (with win_probability), from what ``scored`` (p, y) says of the same model.

    Between two neighbouring fitted probabilities the line that joins their values counts, outside them the value at the end.
    Models without scored rows give no rows.  Blocks have different shares of wins, so a million games
    give a few thousand at most; they are handed to every task.
    """
    points: dict[tuple, tuple[np.ndarray, np.ndarray]] = {}
    for key, blocks in isotonic_blocks(scored).toPandas().groupby(list(MODEL)):
        blocks = blocks.sort_values("low")
        value = (blocks["wins"] / blocks["games"]).to_numpy()
        points[key] = blocks[["low", "high"]].to_numpy().ravel(), np.repeat(value, 2)
    fitted = predictions.sparkSession.sparkContext.broadcast(points)

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for key, rows in part.groupby(list(MODEL)):
                if key in fitted.value:
                    yield rows.assign(calibrated_probability=np.interp(rows["win_probability"], *fitted.value[key]))

    return predictions.mapInPandas(run, predictions.withColumn("calibrated_probability", F.lit(0.0)).schema)


def recalibrated_predictions(spark: SparkSession, data_dir: str, fit_season: int = 2024, season: int = 2025) -> DataFrame:
    """Each model's win probabilities for ``season``, corrected by how its predictions for ``fit_season`` turned out."""
    predictions, games = read_table(spark, data_dir, "game_predictions"), read_table(spark, data_dir, "games")
    latest = latest_predictions(predictions, [*MODEL, "game_id"], "win_probability").select(*MODEL, "game_id", "win_probability")
    wanted = latest.join(games.filter(F.col("season") == season).select("game_id"), "game_id").select(*latest.columns)
    return recalibrate(wanted, scored_set(predictions, games).filter(F.col("season") == fit_season))
