"""Table catalog: explicit schemas for every league table and typed readers.

Tables are Parquet, one dataset per table under a data folder
(``<data_dir>/<name>.parquet``).  Readers always pass the declared schema, so
no job depends on schema inference and column pruning reaches the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, I, L, D, B = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.BooleanType()
TS, DT = T.TimestampType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


BOX_SCORE_STATS = (
    "minutes", "points", "rebounds", "assists", "steals", "blocks", "turnovers",
    "field_goals_made", "field_goals_attempted", "three_pointers_made",
    "three_pointers_attempted", "free_throws_made", "free_throws_attempted", "plus_minus",
)

SCHEMAS: dict[str, T.StructType] = {
    "teams": _schema(
        ("team_id", S), ("name", S), ("abbreviation", S), ("conference", S), ("logo_url", S),
        ("season", S), ("division", S), ("mascot", S), ("primary_color", S),
        ("secondary_color", S), ("venue_name", S), ("venue_capacity", I), ("city", S),
        ("state", S), ("created_at", TS),
    ),
    "players": _schema(
        ("player_id", S), ("name", S), ("team_id", S), ("position", S), ("jersey", S),
        ("height", S), ("weight", S), ("season", S), ("first_name", S), ("last_name", S),
        ("class_year", S), ("birth_date", DT), ("is_active", B), ("created_at", TS),
    ),
    "games": _schema(
        ("game_id", S), ("home_team", S), ("away_team", S), ("date", DT), ("home_score", I),
        ("away_score", I), ("status", S), ("venue", S), ("season", I), ("attendance", I),
        ("neutral_site", B), ("conference_game", B), ("tournament_name", S),
        ("overtime_periods", I), ("created_at", TS),
    ),
    "player_stats": _schema(
        ("player_id", S), ("game_id", S), ("team_id", S),
        *[(c, I) for c in BOX_SCORE_STATS], ("created_at", TS),
    ),
    "raw_games": _schema(
        ("id", S), ("scoreboard_date", S), ("group_id", S), ("raw_data", S), ("source_url", S),
        ("collected_at", TS), ("processing_version", S),
    ),
    "raw_teams": _schema(
        ("id", S), ("team_id", S), ("raw_data", S), ("source_url", S), ("collected_at", TS),
        ("processing_version", S),
    ),
    "raw_rosters": _schema(
        ("id", S), ("team_id", S), ("raw_data", S), ("source_url", S), ("collected_at", TS),
        ("processing_version", S),
    ),
    "raw_season_stats": _schema(
        ("id", S), ("player_id", S), ("raw_data", S), ("source_url", S), ("collected_at", TS),
        ("processing_version", S),
    ),
    "feature_values": _schema(
        ("id", L), ("feature_name", S), ("entity_id", S), ("entity_type", S), ("timestamp", TS),
        ("value", S), ("feature_version", S),
    ),
    "feature_metadata": _schema(
        ("feature_name", S), ("feature_version", S), ("metadata", S), ("created_at", TS),
    ),
    "game_predictions": _schema(
        ("prediction_id", L), ("model_name", S), ("model_version", S), ("game_id", S),
        ("home_team", S), ("away_team", S), ("win_probability", D), ("predicted_spread", D),
        ("prediction_date", DT), ("created_at", TS),
    ),
}

# Long feature snapshots written by the feature jobs.
SNAPSHOT_VALUE = ("feature_date", DT), ("feature_name", S), ("lookback_days", I), ("feature_value", D)
SCHEMAS["team_features"] = _schema(("team_id", S), *SNAPSHOT_VALUE)
SCHEMAS["player_features"] = _schema(("player_id", S), *SNAPSHOT_VALUE)
SCHEMAS["game_features"] = _schema(("game_id", S), *SNAPSHOT_VALUE)

LEAGUE_TABLES = tuple(n for n in SCHEMAS if n not in ("team_features", "player_features", "game_features"))


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def register_views(spark: SparkSession, data_dir: str, names=LEAGUE_TABLES) -> list[str]:
    """Register each table as a temporary view under its own name."""
    for n in names:
        read_table(spark, data_dir, n).createOrReplaceTempView(n)
    return list(names)
