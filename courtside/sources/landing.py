"""Landing raw feed payloads into the append-only raw tables.

Payloads arrive as files: one JSON document per file, or JSON Lines (one
payload per line).  Each payload becomes one raw row, kept byte for byte,
with its source file, the load time and the processing version.  The row id
is a hash of (source file, payload text, number of the copy within the file), so
loading the same folder again at any time appends only payloads of new or
longer files.  The natural key (team id, player id, scoreboard date) is read from
the payload by a JSON path and may be null for error bodies or truncated text.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.sources.sinks import path_exists
from courtside.sources.tables import SCHEMAS

# Raw table of each feed, and its natural key columns with the JSON path that holds each.
FEED_KEYS: dict[str, tuple[str, dict[str, str]]] = {
    "scoreboards": ("raw_games", {"scoreboard_date": "$.day.date", "group_id": "$.groups[0]"}),
    "teams": ("raw_teams", {"team_id": "$.team.id"}),
    "rosters": ("raw_rosters", {"team_id": "$.team.id"}),
    "season_stats": ("raw_season_stats", {"player_id": "$.player.id"}),
}


def read_landed(spark: SparkSession, landing: str, one_document_per_file: bool = False) -> DataFrame:
    """raw_data, source_url and position of every payload under ``landing``."""
    reader = spark.read.option("recursiveFileLookup", "true")
    if one_document_per_file:
        reader = reader.option("wholetext", "true")
    files = reader.text(landing).select(
        F.col("value").alias("raw_data"), F.col("_metadata.file_path").alias("source_url"),
    )
    return files.filter(F.length(F.trim("raw_data")) > 0)


def landed_rows(
    spark: SparkSession, landing: str, feed: str, load_time: str, processing_version: str,
    one_document_per_file: bool = False, keys: Mapping[str, str] | None = None,
) -> DataFrame:
    """Landed payloads as rows of the feed's raw table (not yet written).

    ``keys`` gives key columns a value that holds for all files of the load,
    such as the day and group that scoreboards were asked for.
    """
    table, paths = FEED_KEYS[feed]
    known = dict(keys or {})
    key_columns = [(F.lit(known[c]) if c in known else F.get_json_object("raw_data", p)).alias(c) for c, p in paths.items()]
    loaded = F.lit(dt.datetime.fromisoformat(load_time))
    if "scoreboard_date" in paths:
        key_columns[0] = F.regexp_replace(key_columns[0], "-", "").alias("scoreboard_date")
    payloads = read_landed(spark, landing, one_document_per_file)
    rows = payloads.select(
        F.sha2(F.concat_ws("|", "source_url", "raw_data"), 256).alias("id"),
        *key_columns, "raw_data", "source_url", loaded.alias("collected_at"), F.lit(processing_version).alias("processing_version"),
    )
    # A payload that a file repeats keeps a row for each time; the copies are numbered, so a rerun gives the same ids.
    names = [f.name for f in SCHEMAS[table].fields]
    copies = rows.groupBy(*names).agg(F.count("*").alias("_n")).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_n"))))
    again = F.sha2(F.concat_ws("|", "id", F.col("_copy").cast("string")), 256)
    return copies.withColumn("id", F.when(F.col("_copy") == 1, F.col("id")).otherwise(again)).select(*names)


def raw_ingest(
    spark: SparkSession, landing: str, raw_root: str, feed: str, load_time: str, processing_version: str = "1",
    one_document_per_file: bool = False, keys: Mapping[str, str] | None = None,
) -> DataFrame:
    """Append landed payloads to the raw table at ``raw_root`` and return the rows added by this load."""
    table = FEED_KEYS[feed][0]
    new = landed_rows(spark, landing, feed, load_time, processing_version, one_document_per_file, keys)
    if path_exists(spark, raw_root):
        known = spark.read.schema(SCHEMAS[table]).parquet(raw_root).select("id")
        new = new.join(known, "id", "left_anti")
    stamp = dt.datetime.fromisoformat(load_time)
    added_at = f"{raw_root.rstrip('/')}_loads/{stamp:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    new.write.mode("errorifexists").parquet(added_at)
    added = spark.read.schema(SCHEMAS[table]).parquet(added_at)
    added.write.mode("append").parquet(raw_root)
    return added
