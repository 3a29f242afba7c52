"""Repair of stored team features after late or corrected results."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.plans.features import LOOKBACK_DAYS, TEAM_FEATURES, scored_games
from courtside.plans.league import state_versions
from courtside.session import new_run_dir
from courtside.sources.sinks import upsert_partitions, write_table
from courtside.sources.tables import SCHEMAS, read_table

#: Hours after the start of a feature's day at which it is first computed: noon of the day after.
FIRST_COMPUTED = 36


def both_histories(versions: DataFrame, teams: DataFrame, last_day: str, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Per team, day and feature: the value as first computed (old_value) and from all that is known now (new_value).

    Each version of a result counts for the days whose lookback holds the game:
    for the old value where it was the newest at the time of computing, for the new one if
    nothing has replaced it.  All days come from one aggregate instead of one snapshot each.
    """
    days = F.sequence("date", F.least(F.date_add("date", lookback_days), F.lit(dt.date.fromisoformat(last_day))))
    spans = scored_games(versions).filter(F.col("date") <= F.lit(dt.date.fromisoformat(last_day))).withColumn("feature_date", F.explode(days))
    moment = F.to_timestamp("feature_date") + F.make_dt_interval(F.lit(0), F.lit(FIRST_COMPUTED))
    replaced = F.col("valid_to")
    counted = spans.withColumn("_old", (F.col("valid_from") <= moment) & (replaced.isNull() | (replaced > moment))).withColumn("_new", replaced.isNull())
    side = lambda team, own, other: F.struct(
        F.col(team).alias("team_id"), F.col(own).alias("_score"), (F.col(own) > F.col(other)).alias("_won"), (F.col(own) < F.col(other)).alias("_lost"))
    sides = counted.filter("_old OR _new").select("feature_date", "_old", "_new", F.inline(F.array(
        side("home_team", "home_score", "away_score"), side("away_team", "away_score", "home_score"))))

    def record(which: str) -> list:
        some = lambda x: F.when(F.count_if(which) > 0, x)
        wins, losses = F.count_if(F.col(which) & F.col("_won")), F.count_if(F.col(which) & F.col("_lost"))
        values = (wins.cast("double"), losses.cast("double"), F.coalesce(F.try_divide(wins, wins + losses), F.lit(0.0)),
                  F.avg(F.when(F.col(which), F.col("_score"))))
        return [some(v).alias(f"{which}_{f}") for f, v in zip(TEAM_FEATURES, values)]

    wide = sides.join(teams.select("team_id"), "team_id", "left_semi").groupBy("team_id", "feature_date").agg(*record("_old"), *record("_new"))
    return wide.select("team_id", "feature_date", F.inline(F.array(*(F.struct(
        F.lit(f).alias("feature_name"), F.col(f"_old_{f}").alias("old_value"), F.col(f"_new_{f}").alias("new_value")) for f in TEAM_FEATURES))))


def feature_history_repair(
    spark: SparkSession, data_dir: str, last_day: str = "2025-03-01", store_root: str | None = None,
) -> DataFrame:
    """Find every daily team feature that late or corrected results have made wrong, and put it right in the store.

    ``store_root`` is a team_features table partitioned by feature_date.  Without one the history as
    first computed is stored in a new folder and repaired there.  Only days with a wrong value are rewritten.
    Returns the repaired values; a value that exists on one side only has null on the other.
    """
    run = new_run_dir(spark, "feature_history_repair")
    values = write_table(both_histories(state_versions(read_table(spark, data_dir, "raw_games")), read_table(spark, data_dir, "teams"), last_day), f"{run}/histories")
    stored_as = lambda value: F.col(value).alias("feature_value")
    rows = lambda df, value: df.select("team_id", "feature_date", "feature_name", F.lit(LOOKBACK_DAYS).alias("lookback_days"), stored_as(value))
    if store_root is None:
        store_root = f"{run}/team_features"
        write_table(rows(values.filter(F.col("old_value").isNotNull()), "old_value"), store_root, ["feature_date"])
    wrong = values.filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
    gone = F.col("new_value").isNull()
    upsert_partitions(rows(wrong.filter(~gone), "new_value"), store_root, SCHEMAS["team_features"], ["team_id", "feature_date", "feature_name", "lookback_days"],
                      "feature_date", f"{run}/staged", removed=rows(wrong.filter(gone), "new_value"))
    return wrong
