"""Replays of past predictions: the heuristic from what the feed had said at the time, the win model retrained every month."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions.scalars import heuristic_spread, logistic_probability
from courtside.plans.features import scored_games
from courtside.plans.league import state_versions
from courtside.plans.models import fit_before, home_probability, labelled
from courtside.plans.training import build_training_set, stored_feature_list, write_training_set
from courtside.session import new_run_dir
from courtside.sources.tables import read_table

#: Hour of the game day (UTC) at which a prediction is made, and days of results it looks back on.
HOUR, LOOKBACK_DAYS = 12, 30


def known_scoring(versions: DataFrame, lookback_days: int = LOOKBACK_DAYS, hour: int = HOUR) -> DataFrame:
    """(team_id, day, points_per_game): each team's mean score as it was known at ``hour`` of each day.

    Two times count: the day a game was played on must be among the
    ``lookback_days`` before, and the version of the game must be the one that
    held at that hour.  A version therefore counts for a span of days, no
    longer than the lookback.
    """
    first, last = F.date_add("date", 1), F.date_add("date", lookback_days)
    final = versions.filter((F.col("status") == "final") & F.col("home_score").isNotNull() & F.col("away_score").isNotNull())
    spans = final.withColumn("_first", F.greatest(first, F.to_date("valid_from"))).withColumn("_last", F.least(last, F.to_date("valid_to")))
    days = spans.filter(F.col("_first") <= F.col("_last")).withColumn("day", F.explode(F.sequence("_first", "_last")))
    moment = F.to_timestamp("day") + F.expr(f"INTERVAL {hour} HOURS")
    held = days.filter((F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))
    return held.select("day", F.inline(F.array(
        F.struct(F.col("home_team").alias("team_id"), F.col("home_score").alias("score")),
        F.struct(F.col("away_team").alias("team_id"), F.col("away_score").alias("score"))))).groupBy("team_id", "day").agg(
            F.avg("score").alias("points_per_game"))


def replay(games: DataFrame, versions: DataFrame) -> DataFrame:
    """Each final game with the prediction that was possible on its morning, and whether it was right."""
    known = known_scoring(versions)
    of = lambda side: known.select(F.col("team_id").alias(f"{side}_team"), F.col("day").alias("date"), F.col("points_per_game").alias(f"{side}_points_per_game"))
    rows = scored_games(games).join(of("home"), ["home_team", "date"], "left").join(of("away"), ["away_team", "date"], "left")
    rows = rows.withColumn("predicted_spread", heuristic_spread("home_points_per_game", "away_points_per_game")).withColumn("win_probability", logistic_probability("predicted_spread"))
    return rows.select(
        "game_id", "date", "home_points_per_game", "away_points_per_game", "predicted_spread", "win_probability",
        ((F.col("win_probability") >= 0.5) == (F.col("home_score") > F.col("away_score"))).alias("correct"))


def heuristic_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every final game from only what the feed had reported by noon of its day, then grade it."""
    return replay(read_table(spark, data_dir, "games"), state_versions(read_table(spark, data_dir, "raw_games")))


def monthly_retraining_backtest(
    spark: SparkSession, data_dir: str, history_days: int = 600, model_type: str = "neural_network",
) -> DataFrame:
    """Predict the games of every month with a win model fitted on all games of earlier months.

    A month is left out while the games before it don't hold both outcomes.
    """
    run = new_run_dir(spark, "monthly_retraining_backtest")
    rows = write_training_set(build_training_set(read_table(spark, data_dir, "games"), history_days=history_days), f"{run}/training_set")
    features = stored_feature_list(rows)
    data = labelled(rows).withColumn("_month", F.trunc("date", "month"))
    # one row for each month of the calendar
    months = data.groupBy("_month").agg(F.count("*").alias("games"), F.count_if("home_win").alias("won"), F.max("date").alias("last")).orderBy("_month").collect()
    parts, games, won, last, known = [data.limit(0).select("game_id", "date", F.lit(0).cast("bigint").alias("train_games"), F.col("date").alias("trained_to"), F.lit(0.0).alias("win_probability"))], 0, 0, None, []
    for month in months:
        if 0 < won < games:
            known.append((month["_month"], games, last))
        games, won, last = games + month["games"], won + month["won"], month["last"]
    for (month, games, last), model in zip(known, fit_before(data, "_month", [month for month, *_ in known], model_type, features)):
        parts.append(home_probability(model.transform(data.filter(F.col("_month") == month))).select(
            "game_id", "date", F.lit(games).cast("bigint").alias("train_games"), F.lit(last).alias("trained_to"), "win_probability"))
    return reduce(DataFrame.unionByName, parts)
