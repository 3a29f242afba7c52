"""What a stored feature was known to be, and what it was derived from."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions.scalars import version_key
from courtside.plans.store import SERIES, as_of_values
from courtside.session import new_run_dir
from courtside.sources.tables import read_table

PINNED = {"win_percentage": "1.2.0"}


def chosen_features(metadata: DataFrame, tag: str, pinned: Mapping[str, str]) -> DataFrame:
    """(feature_name, feature_version): pinned versions, and of every other feature the newest one if that has the tag."""
    catalog = metadata.select(
        "feature_name", "feature_version",
        F.from_json(F.get_json_object("metadata", "$.tags"), "array<string>").alias("tags"))
    newest = catalog.filter(~F.col("feature_name").isin(list(pinned))).groupBy("feature_name").agg(
        F.max_by(F.struct("feature_version", "tags"), F.struct(version_key("feature_version"), F.col("feature_version"))).alias("_v"))
    tagged = newest.filter(F.array_contains("_v.tags", tag)).select("feature_name", "_v.feature_version")
    fixed = metadata.sparkSession.createDataFrame(list(pinned.items()), "feature_name string, feature_version string")
    return tagged.unionByName(fixed)


def features_at(predictions: DataFrame, history: DataFrame, features: DataFrame) -> DataFrame:
    """Per prediction, side and feature: the team's stored value at the moment the prediction was made.

    Each side is matched with the series that its team has, so features a team
    never had cost nothing.  The lookup then runs over all series at once.
    """
    series = ("feature_name", "feature_version")
    # features: one row for each name in the catalogue
    stored = history.filter(F.col("entity_type") == "team").withColumnRenamed("entity_id", "team_id").join(F.broadcast(features), list(series))
    sides = predictions.select("prediction_id", "created_at", F.inline(F.array(
        F.struct(F.lit("home").alias("side"), F.col("home_team").alias("team_id")),
        F.struct(F.lit("away").alias("side"), F.col("away_team").alias("team_id")))))
    found = as_of_values(stored, sides, "team_id", "created_at", series).filter(F.col("_seen").isNotNull())
    return found.select(
        "prediction_id", "side", *series, "team_id", F.col("_seen.value").alias("value"), F.col("_seen.timestamp").alias("value_time"))


def features_at_prediction(spark: SparkSession, data_dir: str, tag: str = "team", pinned: Mapping[str, str] = PINNED) -> DataFrame:
    """For every stored prediction, the stored features of both teams as they stood when it was made."""
    read = lambda name: read_table(spark, data_dir, name)
    return features_at(read("game_predictions"), read("feature_values"), chosen_features(read("feature_metadata"), tag, pinned))


FEATURES_AT_PREDICTION_SQL = """
WITH cat AS (
  SELECT feature_name, feature_version, json_extract(metadata, '$.tags')::VARCHAR[] AS tags,
         [coalesce(TRY_CAST(x AS BIGINT), 0)
          FOR x IN string_split(regexp_replace(feature_version, '(\\.0+)+$', ''), '.')] AS vk
  FROM feature_metadata WHERE feature_name <> 'win_percentage'),
chosen AS (
  SELECT feature_name, feature_version FROM (
    SELECT *, row_number() OVER (PARTITION BY feature_name ORDER BY vk DESC, feature_version DESC) AS rn FROM cat)
  WHERE rn = 1 AND list_contains(tags, 'team')
  UNION ALL SELECT 'win_percentage', '1.2.0'),
h AS (SELECT f.* FROM feature_values f JOIN chosen USING (feature_name, feature_version) WHERE entity_type = 'team'),
s AS (
  SELECT prediction_id, created_at, 'home' AS side, home_team AS team_id FROM game_predictions
  UNION ALL SELECT prediction_id, created_at, 'away', away_team FROM game_predictions),
m AS (
  SELECT prediction_id, side, feature_name, feature_version, team_id, value, timestamp AS value_time,
         row_number() OVER (PARTITION BY prediction_id, side, feature_name ORDER BY timestamp DESC, id DESC) AS rn
  FROM s JOIN h ON h.entity_id = s.team_id AND h.timestamp <= s.created_at)
SELECT prediction_id, side, feature_name, feature_version, team_id, value, value_time FROM m WHERE rn = 1
"""


def dependency_closure(metadata: DataFrame) -> DataFrame:
    """(feature, needs, distance): every direct and indirect dependency, with the longest chain to it.

    Features are written 'name@version'.  Raises ValueError if dependencies go round in a circle.
    """
    spark = metadata.sparkSession
    run = new_run_dir(spark, "feature_dependencies")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{run}/{name}")
        return spark.read.schema(df.schema).parquet(f"{run}/{name}")

    listed = F.from_json(F.get_json_object("metadata", "$.dependencies"), "array<string>")
    direct = stored(metadata.select(
        F.concat_ws("@", "feature_name", "feature_version").alias("feature"), F.explode(listed).alias("needs")).distinct(), "direct")
    further = direct.select(F.col("feature").alias("needs"), F.col("needs").alias("_next"))
    chains, distance = [], 0
    frontier = direct
    while not frontier.isEmpty():
        if circle := frontier.filter(F.col("feature") == F.col("needs")).first():
            raise ValueError(f"{circle['feature']} depends on itself")
        distance += 1
        chains.append(frontier.withColumn("distance", F.lit(distance)))
        frontier = stored(frontier.join(further, "needs").select("feature", F.col("_next").alias("needs")).distinct(), f"chain-{distance}")
    every = direct.withColumn("distance", F.lit(0)).limit(0)
    for chain in chains:
        every = every.unionByName(chain)
    return every.groupBy("feature", "needs").agg(F.max("distance").alias("distance"))


def recompute_plan(history: DataFrame, metadata: DataFrame, games: DataFrame) -> DataFrame:
    """Every stored series that has an input stored later than itself, with the order to compute them in."""
    closure = dependency_closure(metadata)
    series = history.groupBy(*SERIES).agg(F.max("timestamp").alias("computed_at")).withColumn(
        "feature", F.concat_ws("@", "feature_name", "feature_version"))
    levels = closure.groupBy("feature").agg(F.max("distance").alias("level"))
    derived = series.join(levels, "feature")
    same = derived.select("*", F.col("entity_type").alias("_type"), F.col("entity_id").alias("_id"))
    teams = games.select(F.col("game_id").alias("entity_id"), F.explode(F.array_distinct(F.array("home_team", "away_team"))).alias("_id"))
    of_teams = derived.filter(F.col("entity_type") == "game").join(teams, "entity_id").withColumn("_type", F.lit("team"))
    inputs = series.select(
        F.col("feature").alias("needs"), F.col("entity_type").alias("_type"), F.col("entity_id").alias("_id"), F.col("computed_at").alias("_input_at"))
    found = same.unionByName(of_teams).join(closure.select("feature", "needs"), "feature").join(inputs, ["needs", "_type", "_id"])
    return found.filter(F.col("_input_at") > F.col("computed_at")).groupBy(*SERIES, "level", "computed_at").agg(
        F.max("_input_at").alias("newest_input_at"), F.count("*").alias("newer_inputs")
    ).select("feature_name", "feature_version", "entity_type", "entity_id", "level", "computed_at", "newest_input_at", "newer_inputs")


def feature_recompute_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored feature that is out of date because something it is derived from was stored later."""
    read = lambda name: read_table(spark, data_dir, name)
    return recompute_plan(read("feature_values"), read("feature_metadata"), read("games"))


FEATURE_RECOMPUTE_PLAN_SQL = """
WITH RECURSIVE direct AS (
  SELECT DISTINCT feature_name || '@' || feature_version AS feature, unnest(json_extract(metadata, '$.dependencies')::VARCHAR[]) AS needs
  FROM feature_metadata),
chain AS (
  SELECT feature, needs, 1 AS distance FROM direct
  UNION
  SELECT c.feature, d.needs, c.distance + 1 FROM chain c JOIN direct d ON d.feature = c.needs WHERE c.distance < 100),
closure AS (SELECT feature, needs, max(distance) AS distance FROM chain GROUP BY ALL),
level AS (SELECT feature, max(distance) AS level FROM closure GROUP BY ALL),
series AS (
  SELECT feature_name, feature_version, entity_type, entity_id, feature_name || '@' || feature_version AS feature, max(timestamp) AS at
  FROM feature_values GROUP BY ALL),
place AS (
  SELECT s.*, entity_type AS t, entity_id AS i FROM series s
  UNION ALL
  SELECT DISTINCT s.*, 'team', unnest([home_team, away_team]) FROM series s JOIN games g ON g.game_id = s.entity_id WHERE entity_type = 'game')
SELECT p.feature_name, p.feature_version, p.entity_type, p.entity_id, l.level::INT AS level, p.at AS computed_at,
       max(x.at) AS newest_input_at, count(*) AS newer_inputs
FROM place p JOIN level l USING (feature) JOIN closure c ON c.feature = p.feature
JOIN series x ON x.feature = c.needs AND x.entity_type = p.t AND x.entity_id = p.i AND x.at > p.at
GROUP BY p.feature_name, p.feature_version, p.entity_type, p.entity_id, l.level, p.at
"""
