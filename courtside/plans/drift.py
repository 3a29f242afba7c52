"""Drift of stored features: how far recent values have moved away from earlier ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions.scalars import numeric_value
from courtside.operators.latest import latest_per_key
from courtside.operators.metrics import largest_gap
from courtside.session import new_run_dir
from courtside.sources.sinks import write_table
from courtside.sources.tables import read_table

SERIES = ["feature_name", "feature_version", "entity_type"]


def drift_of(values: DataFrame, as_of: dt.datetime, days: int) -> DataFrame:
    """Per feature, counts, means and the distance between the last ``days`` before ``as_of`` and all time before.

    An entity counts once a day, with the newest value of that day, so that
    frequent re-runs add no weight.  ``distance`` is the greatest difference between
    the two distribution functions: 0 for equal ones, 1 for values that don't overlap.
    """
    end = F.lit(as_of)
    seen = values.filter(F.col("timestamp") < end).withColumn("_day", F.to_date("timestamp"))
    daily = latest_per_key(seen, [*SERIES, "entity_id", "_day"], ["timestamp", "id"])
    rows = write_table(
        daily.select(*SERIES, numeric_value("value").alias("x"), (F.col("timestamp") >= end - F.make_dt_interval(F.lit(days))).alias("current")),
        f"{new_run_dir(values.sparkSession, 'feature_drift')}/daily")

    def part(name: str, chosen) -> list:
        count, numbers = F.count_if(chosen), F.count(F.when(chosen, F.col("x")))
        return [numbers.alias(f"{name}_values"), F.try_divide(count - numbers, count).alias(f"{name}_other_share"),
                F.avg(F.when(chosen, F.col("x"))).alias(f"{name}_mean")]

    sums = rows.groupBy(*SERIES).agg(*part("baseline", ~F.col("current")), *part("current", F.col("current")))
    return sums.join(largest_gap(rows, SERIES, "x", "current"), SERIES, "left").select(
        *SERIES, "baseline_values", "current_values", "baseline_other_share", "current_other_share",
        "baseline_mean", "current_mean", "distance")


def feature_drift(spark: SparkSession, data_dir: str, as_of: str = "2025-03-01", days: int = 30) -> DataFrame:
    """How far each stored feature has drifted in the last 30 days, to tell when models need retraining."""
    moment = dt.datetime.fromisoformat(as_of).replace(tzinfo=dt.timezone.utc)
    return drift_of(read_table(spark, data_dir, "feature_values"), moment, days)


FEATURE_DRIFT_SQL = r"""
WITH f AS (
  SELECT *, row_number() OVER (PARTITION BY feature_name, feature_version, entity_type, entity_id, timestamp::DATE
                               ORDER BY timestamp DESC, id DESC) AS rn
  FROM feature_values WHERE timestamp < TIMESTAMPTZ '2025-03-01 00:00:00+00'),
v AS (
  SELECT feature_name, feature_version, entity_type, timestamp >= TIMESTAMPTZ '2025-01-30 00:00:00+00' AS cur,
         CASE WHEN regexp_full_match(value, '-?[0-9]+') AND TRY_CAST(value AS BIGINT) IS NOT NULL
                OR contains(value, '.') AND regexp_full_match(value, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(value AS DOUBLE) END AS x
  FROM f WHERE rn = 1),
s AS (
  SELECT feature_name, feature_version, entity_type,
         count(x) FILTER (WHERE NOT cur) AS baseline_values, count(x) FILTER (WHERE cur) AS current_values,
         (count(*) FILTER (WHERE NOT cur AND x IS NULL))::DOUBLE / nullif(count(*) FILTER (WHERE NOT cur), 0) AS baseline_other_share,
         (count(*) FILTER (WHERE cur AND x IS NULL))::DOUBLE / nullif(count(*) FILTER (WHERE cur), 0) AS current_other_share,
         avg(x) FILTER (WHERE NOT cur) AS baseline_mean, avg(x) FILTER (WHERE cur) AS current_mean
  FROM v GROUP BY ALL),
c AS (
  SELECT feature_name, feature_version, entity_type,
         count(*) FILTER (WHERE NOT cur) OVER upto AS b, count(*) FILTER (WHERE cur) OVER upto AS c
  FROM v WHERE x IS NOT NULL
  WINDOW upto AS (PARTITION BY feature_name, feature_version, entity_type ORDER BY x)),
d AS (
  SELECT feature_name, feature_version, entity_type,
         max(abs(b::DOUBLE / nullif(baseline_values, 0) - c::DOUBLE / nullif(current_values, 0))) AS distance
  FROM c JOIN s USING (feature_name, feature_version, entity_type) GROUP BY ALL)
SELECT s.*, d.distance FROM s LEFT JOIN d USING (feature_name, feature_version, entity_type)
"""
