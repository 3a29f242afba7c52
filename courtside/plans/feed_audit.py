"""Audits of the raw feeds: which fields they send, and where the stored tables disagree with them."""

from __future__ import annotations

import json
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.operators.latest import latest_per_key
from courtside.plans.loads import newest_feed_games, newest_feed_players, newest_feed_teams
from courtside.sources.tables import read_table

RAW_TABLES = ("raw_games", "raw_teams", "raw_rosters", "raw_season_stats")
#: Stored table -> (key, columns that the feed also gives).
COMPARED = {
    "games": ("game_id", ("home_team", "away_team", "date", "home_score", "away_score", "status", "venue")),
    "teams": ("team_id", ("name", "abbreviation", "conference", "division", "logo_url", "primary_color", "secondary_color")),
    "players": ("player_id", ("name", "team_id", "position", "jersey")),
}


# --------------------------------------------------------------------------- fields

def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is no JSON value")


def json_paths(text: str | None) -> list[tuple[str, str]] | None:
    """Every (path, type) in a JSON text, once each; null if it is not valid JSON or nested too deeply to parse.

    Objects are read as tuples of pairs, so all values of a repeated key count.
    """
    try:
        # the type of a number is all that counts, so numbers of any length do
        whole = json.loads(text or "", object_pairs_hook=tuple, parse_constant=_refuse, parse_int=len, parse_float=len)
    except (ValueError, RecursionError):
        return None
    found, open_values = set(), [("$", whole)]
    while open_values:
        path, value = open_values.pop()
        if isinstance(value, tuple):
            kind = "object"
            open_values += [(f"{path}.{key}", inner) for key, inner in value]
        elif isinstance(value, list):
            kind = "array"
            open_values += [(f"{path}[]", inner) for inner in value]
        else:
            kind = {str: "string", bool: "boolean", int: "number"}.get(type(value), "null")
        found.add((path, kind))
    return [(path.encode("utf-8", "replace").decode(), kind) for path, kind in found]


@F.pandas_udf(T.ArrayType(T.StructType([T.StructField("path", T.StringType()), T.StructField("json_type", T.StringType())])))
def _paths(texts: pd.Series) -> pd.Series:
    return texts.map(json_paths)


def schema_profile(raw: DataFrame) -> DataFrame:
    """Per path and JSON type in ``raw_data``: how many rows hold it, and when it was first and last collected."""
    return raw.select("collected_at", F.inline(_paths("raw_data"))).groupBy("path", "json_type").agg(
        F.count("*").alias("payloads"), F.min("collected_at").alias("first_seen"), F.max("collected_at").alias("last_seen"))


def feed_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field that the feeds have ever sent, with its types and when it was seen, to notice format changes."""
    return reduce(DataFrame.unionByName, (
        schema_profile(read_table(spark, data_dir, name)).select(F.lit(name).alias("table_name"), "*") for name in RAW_TABLES))


# --------------------------------------------------------------------------- values

def differences(stored: DataFrame, feed: DataFrame, key: str, columns: tuple[str, ...]) -> DataFrame:
    """One row per value in which ``stored`` and ``feed`` (which has a raw_id) disagree, or per record on one side only.

    Values are compared as text, and null equals only null.  Each side has a key once.
    """
    side = lambda name: F.struct(*(F.col(c).cast("string").alias(c) for c in columns)).alias(name)
    both = stored.select(key, side("_stored")).join(feed.select(key, side("_feed"), "raw_id"), key, "full_outer")
    problem = lambda text, column=None, old=None, new=None: F.struct(
        F.lit(column).cast("string").alias("column_name"), F.lit(text).alias("problem"),
        (F.lit(None).cast("string") if old is None else old).alias("stored_value"),
        (F.lit(None).cast("string") if new is None else new).alias("feed_value"))
    pairs = F.array(*(problem("different", c, F.col(f"_stored.{c}"), F.col(f"_feed.{c}")) for c in columns))
    found = (
        F.when(F.col("_stored").isNull(), F.array(problem("not_stored")))
        .when(F.col("_feed").isNull(), F.array(problem("not_in_feed")))
        .otherwise(F.filter(pairs, lambda x: ~x["stored_value"].eqNullSafe(x["feed_value"])))
    )
    return both.select(F.col(key).alias("record_id"), F.inline(found), "raw_id")


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the stored games, teams and players differ from what the feed says, and the payload that says so."""
    feeds = {
        "games": newest_feed_games(read_table(spark, data_dir, "raw_games")),
        "teams": newest_feed_teams(read_table(spark, data_dir, "raw_teams")),
        "players": newest_feed_players(read_table(spark, data_dir, "raw_rosters")),
    }
    parts = []
    for name, (key, columns) in COMPARED.items():
        stored = read_table(spark, data_dir, name).select(key, "created_at", *columns)
        newest = latest_per_key(stored, [key], ["created_at", *columns])
        parts.append(differences(newest, feeds[name], key, columns).select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, parts)
