"""User-written functions over a team's ordered game history.

A function that column expressions can't state gets a team's games, oldest
first, as a pandas frame and returns one value per game.  Spark groups and sorts;
teams run in parallel.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.plans.reports import team_game_log

HistoryFunction = Callable[[pd.DataFrame], Sequence]

#: Games in a piece of a history that is cut.
PIECE_GAMES = 5_000


def over_history(
    rows: DataFrame, function: HistoryFunction, value: str, kind: T.DataType | str = "double",
    keys: Sequence[str] = ("team_id",), order: Sequence[str] = ("date", "game_id"), memory: int | None = None,
) -> DataFrame:
    """Add column ``value`` of type ``kind``: what ``function`` returns for each row of its key's ordered history.

    The function sees the whole history of one key.  If a value depends on no more than
    the last ``memory`` rows, say so: a long history is then cut into pieces that
    run in parallel, each with that many rows before it, so no task has to
    hold it all.  Row order within equal ``order`` values is not defined.
    """
    schema = T.StructType([*rows.schema.fields, T.StructField(value, T._parse_datatype_string(kind) if isinstance(kind, str) else kind)])
    pieces = rows.withColumn("_piece", F.lit(0)).withColumn("_own", F.lit(True))
    if memory is not None:
        place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1
        size = max(PIECE_GAMES, memory)
        own = F.floor(F.col("_place") / size).cast("int")
        leads_in = F.col("_place") >= (own + 1) * size - memory
        pieces = rows.withColumn("_place", place).withColumn(
            "_piece", F.explode(F.when(leads_in, F.array(own, own + 1)).otherwise(F.array(own)))
        ).withColumn("_own", F.col("_piece") == own).drop("_place")

    def run(history: pd.DataFrame) -> pd.DataFrame:
        history = history.sort_values(list(order), kind="stable", ignore_index=True)
        own = history.pop("_own")
        history = history.drop(columns="_piece")
        return history.assign(**{value: list(function(history.copy()))})[own.to_numpy(bool)]

    return pieces.groupBy(*keys, "_piece").applyInPandas(run, schema)


def momentum(history: pd.DataFrame, kept: float = 0.8, most: int = 20) -> list[float]:
    """After each game: ``kept`` of the momentum before it, and the rest from its margin, limited to +-``most`` points."""
    out, now = [], 0.0
    for margin in (history["points_for"] - history["points_against"]).clip(-most, most):
        now = kept * now + (1 - kept) * margin
        out.append(now)
    return out


def team_momentum(spark: SparkSession, data_dir: str, function: HistoryFunction = momentum, memory: int | None = 400) -> DataFrame:
    """Momentum of every team after every game; ``function`` may be any other of a team's history.

    0.8 to the power of 400 is far below the precision of a double, hence ``memory``; give None for
    a function that needs the whole history.
    """
    log = team_game_log(spark, data_dir).select("team_id", "game_id", "date", "points_for", "points_against")
    return over_history(log, function, "momentum", memory=memory).select("team_id", "game_id", "date", "momentum")


TEAM_MOMENTUM_SQL = """
WITH s AS (
  SELECT game_id, date, home_team AS team_id, home_score - away_score AS margin FROM games
  WHERE status = 'final' AND home_score IS NOT NULL AND away_score IS NOT NULL
  UNION ALL
  SELECT game_id, date, away_team, away_score - home_score FROM games
  WHERE status = 'final' AND home_score IS NOT NULL AND away_score IS NOT NULL),
n AS (
  SELECT team_id, game_id, date, greatest(-20, least(20, margin)) AS margin,
         row_number() OVER (PARTITION BY team_id ORDER BY date, game_id) AS k
  FROM s WHERE team_id IN (SELECT team_id FROM teams))
SELECT a.team_id, a.game_id, a.date, sum(0.2::DOUBLE * b.margin * pow(0.8, a.k - b.k)) AS momentum
FROM n a JOIN n b ON b.team_id = a.team_id AND b.k <= a.k GROUP BY a.team_id, a.game_id, a.date
"""
