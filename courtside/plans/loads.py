"""Loading feeds and box scores into the league tables.

Every load follows the same shape: parse the raw payloads, keep the newest
candidate per key with a map-side combined ``max_by`` (so re-delivered and
re-polled payloads never pile up in one task), then merge over the stored
table with an anti-join + union and commit the result as a new version.
Merges are idempotent: running a load again on its own output changes
nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators.latest import latest_per_key, newest_then_smallest
from courtside.plans.features import LATEST_BOX_SCORES_SQL, box_scores
from courtside.session import new_run_dir
from courtside.sources.feeds import (
    game_rows, quarantine_rows, record_counts, roster_payloads, roster_players, scoreboard_events,
    season_stat_payloads, season_stat_values, team_dimension_columns, team_payloads,
)
from courtside.sources.sinks import commit_version, path_exists, upsert_by_key, write_table
from courtside.sources.tables import read_table

GAME_COLUMNS = ("game_id", "home_team", "away_team", "date", "home_score", "away_score", "status", "venue",
                "created_at")
LOAD_TIME = "2025-03-01T00:00:00+00:00"


def newest_feed_games(raw_games: DataFrame) -> DataFrame:
    """Per game_id, the event from the newest payload (collected_at, then larger raw id, then event order)."""
    rows = game_rows(scoreboard_events(raw_games))
    return latest_per_key(rows, ["game_id"], ["created_at", "raw_id", "event_index"])


def merge_games(games: DataFrame, feed: DataFrame) -> DataFrame:
    """Feed rows replace stored games with the same game_id; other games stay as stored."""
    return upsert_by_key(games.select(*GAME_COLUMNS), feed.select(*GAME_COLUMNS), ["game_id"])


def append_new_raw(spark: SparkSession, raw: DataFrame, raw_root: str, staging: str) -> DataFrame:
    """Append raw rows whose id is not yet stored at ``raw_root``; returns the rows added.

    Raw ids are unique, so loading the same payloads again adds nothing.  The
    new rows are staged in a fresh folder first, so the table is never read
    and appended to by the same job.
    """
    new = raw
    if path_exists(spark, raw_root):
        new = raw.join(spark.read.schema(raw.schema).parquet(raw_root).select("id"), "id", "left_anti")
    new.write.mode("errorifexists").parquet(staging)
    added = spark.read.schema(raw.schema).parquet(staging)
    added.write.mode("append").parquet(raw_root)
    return added


def game_feed_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land scoreboard payloads: keep raw, quarantine bad events, merge valid events into games.

    Each run adds only unseen raw payloads, commits its quarantine and the
    merged games as new versions, so running it again on the same input
    changes no table's content.
    """
    out = out_dir or new_run_dir(spark, "game_feed_load")
    raw = read_table(spark, data_dir, "raw_games")
    games = read_table(spark, data_dir, "games")
    append_new_raw(spark, raw, f"{out}/raw_games", f"{new_run_dir(spark, 'game_feed_load_staging')}/raw_games")
    events = scoreboard_events(raw).persist()
    commit_version(quarantine_rows(events), f"{out}/quarantine")
    feed = latest_per_key(game_rows(events), ["game_id"], ["created_at", "raw_id", "event_index"])
    merged = commit_version(merge_games(games, feed), f"{out}/games")
    events.unpersist()
    return merged


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scoreboard payload or event that cannot become a game row, with the reason."""
    return quarantine_rows(scoreboard_events(read_table(spark, data_dir, "raw_games")))


def new_games_insert_only(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append only games whose id is not yet stored; known games are never touched.

    New rows go to ``games`` under ``out_dir``, next to those of earlier runs;
    the table in ``data_dir`` is only read.  Returns the rows of this run.
    """
    out = out_dir or new_run_dir(spark, "new_games_insert_only")
    known = read_table(spark, data_dir, "games").select("game_id")
    added = f"{out}/games"
    if path_exists(spark, added):
        known = known.unionByName(spark.read.parquet(added).select("game_id"))
    feed = newest_feed_games(read_table(spark, data_dir, "raw_games")).select(*GAME_COLUMNS)
    written = write_table(feed.join(known, "game_id", "left_anti"), f"{new_run_dir(spark, 'new_games')}/games")
    written.write.mode("append").parquet(added)
    return written


# --------------------------------------------------------------------------- teams

def newest_feed_teams(raw_teams: DataFrame) -> DataFrame:
    """Per team_id, the columns of the team dimension from its newest payload, and that payload's raw_id."""
    payloads = latest_per_key(
        team_payloads(raw_teams).select("team_id", "collected_at", "id", "team"), ["team_id"], ["collected_at", "id"])
    return payloads.select("team_id", *team_dimension_columns(), F.col("id").alias("raw_id"))


def team_feed_load(spark: SparkSession, data_dir: str, load_time: str = LOAD_TIME,
                   out_dir: str | None = None) -> DataFrame:
    """Type-1 team dimension from the newest team payloads, merged over the teams table."""
    loaded_at = F.lit(dt.datetime.fromisoformat(load_time))
    feed = newest_feed_teams(read_table(spark, data_dir, "raw_teams")).select("*", *record_counts())
    teams = read_table(spark, data_dir, "teams")
    stored = teams.select(
        "team_id", "name", "abbreviation", "conference", "division", "logo_url", "primary_color",
        "secondary_color", F.lit(None).cast("string").alias("record_summary"),
        F.lit(None).cast("int").alias("wins"), F.lit(None).cast("int").alias("losses"),
        "created_at", F.lit(None).cast("timestamp").alias("updated_at"),
    )
    from_feed = feed.join(teams.select("team_id", F.col("created_at").alias("_stored")), "team_id", "left").select(
        *[c for c in stored.columns if c not in ("created_at", "updated_at")],
        F.coalesce("_stored", loaded_at).alias("created_at"), loaded_at.alias("updated_at"),
    )
    merged = upsert_by_key(stored, from_feed, ["team_id"])
    out = out_dir or new_run_dir(spark, "team_feed_load")
    return commit_version(merged, f"{out}/dim_teams")


# --------------------------------------------------------------------------- rosters

def newest_feed_players(raw_rosters: DataFrame) -> DataFrame:
    """Per player_id, the athlete as the newest rosters list them (the later roster, then the later place, counts)."""
    rosters = latest_per_key(
        roster_payloads(raw_rosters).select("team_id", "collected_at", "id", "roster"), ["team_id"], ["collected_at", "id"])
    return latest_per_key(roster_players(rosters), ["player_id"], ["collected_at", "raw_id", "athlete_index"])


def roster_feed_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Players from the newest roster of every team, upserted over players by player_id."""
    athletes = newest_feed_players(read_table(spark, data_dir, "raw_rosters"))
    cols = ["player_id", "name", "team_id", "position", "jersey", "headshot_url", "from_feed"]
    feed = athletes.select(*cols[:-1], F.lit(True).alias("from_feed"))
    stored = read_table(spark, data_dir, "players").select(
        "player_id", "name", "team_id", "position", "jersey",
        F.lit(None).cast("string").alias("headshot_url"), F.lit(False).alias("from_feed"),
    )
    out = out_dir or new_run_dir(spark, "roster_feed_load")
    return commit_version(upsert_by_key(stored, feed, ["player_id"]), f"{out}/players")


def season_stats_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per player: points, rebounds and assists per game from the newest season-statistics payload."""
    payloads = latest_per_key(
        season_stat_payloads(read_table(spark, data_dir, "raw_season_stats")).select(
            "player_id", "collected_at", "id", "player"
        ),
        ["player_id"], ["collected_at", "id"],
    )
    return payloads.select("player_id", *season_stat_values(F.col("player.statistics")), "collected_at")


# --------------------------------------------------------------------------- box scores

def box_score_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upsert box-score lines by (player_id, game_id): the last loaded line wins."""
    stats = read_table(spark, data_dir, "player_stats")
    reduced = box_scores(stats)
    out = out_dir or new_run_dir(spark, "box_score_load")
    return commit_version(reduced, f"{out}/player_stats")


BOX_SCORE_LOAD_SQL = "WITH " + LATEST_BOX_SCORES_SQL + " SELECT * FROM lines"


# --------------------------------------------------------------------------- raw-table reports

def raw_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """All raw payload rows as (resource_type, resource_id, raw_id, collected_at, raw_data)."""
    parts = [
        ("raw_games", "scoreboard", F.concat_ws("/", "group_id", "scoreboard_date")),
        ("raw_teams", "team", F.col("team_id")),
        ("raw_rosters", "roster", F.col("team_id")),
        ("raw_season_stats", "player_stats", F.col("player_id")),
    ]
    frames = [
        read_table(spark, data_dir, table).select(
            F.lit(kind).alias("resource_type"), rid.alias("resource_id"), F.col("id").alias("raw_id"),
            "collected_at", "raw_data",
        )
        for table, kind, rid in parts
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def load_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last load time and payload count per fed resource, plus one total row per resource type."""
    return (
        raw_resources(spark, data_dir)
        .rollup("resource_type", "resource_id")
        .agg(F.max("collected_at").alias("last_collected_at"), F.count(F.lit(1)).alias("payloads"),
             F.grouping_id().alias("_gid"))
        .filter(F.col("_gid") < 3)
        .drop("_gid")
    )


def latest_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest raw payload of every fed resource (ties to the smaller raw id)."""
    rows = raw_resources(spark, data_dir)
    # The choice needs no payload text; only the chosen rows' texts are read into the join.
    newest = latest_per_key(rows.drop("raw_data"), ["resource_type", "resource_id"],
                            newest_then_smallest("collected_at", "raw_id"), smallest=True)
    return rows.join(newest.select("resource_type", "raw_id"), ["resource_type", "raw_id"], "left_semi").select(*rows.columns)


RAW_RESOURCES_SQL = """
WITH r AS (
  SELECT 'scoreboard' AS resource_type, group_id || '/' || scoreboard_date AS resource_id, id AS raw_id,
         collected_at, raw_data FROM raw_games
  UNION ALL SELECT 'team', team_id, id, collected_at, raw_data FROM raw_teams
  UNION ALL SELECT 'roster', team_id, id, collected_at, raw_data FROM raw_rosters
  UNION ALL SELECT 'player_stats', player_id, id, collected_at, raw_data FROM raw_season_stats)
"""

LOAD_WATERMARKS_SQL = RAW_RESOURCES_SQL + """
SELECT resource_type, resource_id, max(collected_at) AS last_collected_at, count(*) AS payloads
FROM r GROUP BY GROUPING SETS ((resource_type, resource_id), (resource_type))
"""

LATEST_RAW_SQL = RAW_RESOURCES_SQL + """
SELECT resource_type, resource_id, raw_id, collected_at, raw_data FROM (
  SELECT *, row_number() OVER (PARTITION BY resource_type, resource_id ORDER BY collected_at DESC, raw_id) AS rn
  FROM r) WHERE rn = 1
"""
