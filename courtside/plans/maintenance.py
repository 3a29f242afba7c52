"""Table maintenance: audits, readiness checks, keyed updates and deletes, appends, ad-hoc SQL.

Updates and deletes are joins against the key set, written to a new folder
(never over the files being read); the reported counts come from one
aggregate over the key set.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.session import new_run_dir
from courtside.sources.sinks import conform, write_report, write_table
from courtside.sources.tables import SCHEMAS, read_table, register_views


def _count_check(table: str, check: str, column: str, violations: DataFrame) -> DataFrame:
    return violations.agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit(check).alias("check_name"), F.lit(column).alias("column_name"),
        "violations",
    )


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate keys, missing required values and orphan references across the league tables."""
    t = {n: read_table(spark, data_dir, n) for n in ("teams", "players", "games", "player_stats", "game_predictions")}

    def dup(table: str, keys: list[str]) -> DataFrame:
        repeated = t[table].groupBy(*keys).count().filter(F.col("count") > 1)
        return _count_check(table, "duplicate_key", ", ".join(keys), repeated)

    def nulls(table: str, column: str) -> DataFrame:
        return t[table].agg(F.count_if(F.col(column).isNull()).alias("violations")).select(
            F.lit(table).alias("table_name"), F.lit("null_required").alias("check_name"),
            F.lit(column).alias("column_name"), "violations",
        )

    def orphan(table: str, column: str, parent: str, parent_key: str) -> DataFrame:
        keys = t[parent].select(F.col(parent_key).alias(column)).distinct()
        missing = t[table].filter(F.col(column).isNotNull()).join(keys, column, "left_anti")
        return _count_check(table, "orphan", column, missing)

    checks = [
        dup("teams", ["team_id"]), dup("players", ["player_id"]), dup("games", ["game_id"]),
        dup("player_stats", ["player_id", "game_id"]),
        nulls("games", "home_team"), nulls("games", "away_team"), nulls("games", "date"), nulls("players", "name"),
        orphan("games", "home_team", "teams", "team_id"), orphan("games", "away_team", "teams", "team_id"),
        orphan("players", "team_id", "teams", "team_id"), orphan("player_stats", "player_id", "players", "player_id"),
        orphan("player_stats", "game_id", "games", "game_id"), orphan("game_predictions", "game_id", "games", "game_id"),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


READINESS_MINIMUMS: dict[str, int] = {"teams": 300, "players": 3000, "games": 1, "player_stats": 1}


def data_readiness(
    spark: SparkSession, data_dir: str, since: str = "2025-02-22T00:00:00+00:00",
    minimums: Mapping[str, int] = READINESS_MINIMUMS, date_column: str = "created_at",
) -> DataFrame:
    """Per table: present, enough rows, and rows newer than ``since`` (strictly after)."""
    cut = F.lit(dt.datetime.fromisoformat(since))
    parts = []
    for table, minimum in minimums.items():
        try:
            df = read_table(spark, data_dir, table)
            stats = df.agg(
                F.count(F.lit(1)).alias("row_count"), F.count_if(F.col(date_column) > cut).alias("new_rows")
            ).select(F.lit(True).alias("exists"), "row_count", "new_rows")
        except AnalysisException:
            stats = spark.createDataFrame([(False, 0, 0)], "exists boolean, row_count bigint, new_rows bigint")
        parts.append(stats.select(
            F.lit(table).alias("table_name"), "exists", "row_count", F.lit(minimum).cast("bigint").alias("min_rows"),
            (F.col("exists") & (F.col("row_count") >= minimum)).alias("enough_rows"), "new_rows",
            (F.col("exists") & (F.col("new_rows") >= 1)).alias("has_new"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def apply_patch(table: DataFrame, patch: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Set only ``columns`` of rows whose key is in ``patch`` (nulls are set, not skipped)."""
    p = patch.select(key, *[F.col(c).alias(f"_new_{c}") for c in columns]).withColumn("_hit", F.lit(True))
    joined = table.join(p, key, "left")
    cols = [
        F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)).cast(table.schema[c].dataType).alias(c)
        if c in columns else F.col(c)
        for c in table.columns
    ]
    return joined.select(*cols)


def update_by_key(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clear venue and attendance of postponed games; report rows_changed; write a new table."""
    games = read_table(spark, data_dir, "games")
    patch = games.filter(F.col("status") == "postponed").select(
        "game_id", F.lit(None).cast("string").alias("venue"), F.lit(None).cast("int").alias("attendance")
    ).distinct()
    out = out_dir or new_run_dir(spark, "update_by_key")
    written = write_table(apply_patch(games, patch, "game_id", ["venue", "attendance"]), f"{out}/games")
    write_report(spark, f"{out}/report", rows_changed=patch.count())
    return written.select("game_id", "home_team", "away_team", "date", "home_score", "away_score", "status",
                          "venue", "attendance")


def delete_by_key(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Remove every box-score row of unplayed (postponed or scheduled) games; report rows_deleted."""
    stats = read_table(spark, data_dir, "player_stats")
    keys = read_table(spark, data_dir, "games").filter(
        F.col("status").isin("postponed", "scheduled")
    ).select("game_id").distinct()
    out = out_dir or new_run_dir(spark, "delete_by_key")
    kept = write_table(stats.join(keys, "game_id", "left_anti").select(*stats.columns), f"{out}/player_stats")
    removed = stats.join(keys, "game_id", "left_semi").count()
    write_report(spark, f"{out}/report", rows_deleted=removed)
    return kept.select("player_id", "game_id", "points", "created_at")


# Declared defaults of the games table, applied to columns a batch omits.
GAME_DEFAULTS: dict[str, object] = {
    "status": "scheduled", "neutral_site": False, "conference_game": False, "overtime_periods": 0,
}


def bulk_append(
    batches: list[DataFrame], table_root: str, schema: T.StructType = SCHEMAS["games"],
    defaults: Mapping[str, object] = GAME_DEFAULTS, load_time: str | None = None,
) -> DataFrame:
    """Append batches of rows to the table at ``table_root``; omitted columns take their defaults.

    ``created_at`` defaults to ``load_time``.  Returns the table after the appends.
    """
    d = dict(defaults)
    if load_time is not None:
        d.setdefault("created_at", F.lit(dt.datetime.fromisoformat(load_time)))
    spark = batches[0].sparkSession
    for batch in batches:
        conform(batch, schema, d).write.mode("append").parquet(table_root)
    return spark.read.schema(schema).parquet(table_root)


# A representative parameterised query: per team and season, games played and average points.
TABLE_QUERY_DEFAULT = """
SELECT t.team_id, t.name, g.season, count(*) AS games, avg(s.team_score) AS avg_points
FROM teams t
JOIN (SELECT game_id, season, status, home_team AS team_id, home_score AS team_score FROM games
      UNION ALL SELECT game_id, season, status, away_team, away_score FROM games) s ON s.team_id = t.team_id
JOIN games g ON g.game_id = s.game_id
WHERE g.status = :status
GROUP BY t.team_id, t.name, g.season
"""


def table_query(
    spark: SparkSession, data_dir: str, sql: str = TABLE_QUERY_DEFAULT,
    args: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run a parameterised SQL query over the stored tables (registered as views under their names)."""
    register_views(spark, data_dir)
    return spark.sql(sql, args=dict(args if args is not None else {"status": "final"}))


def full_scan(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Every row of one stored table."""
    return read_table(spark, data_dir, table)


CONSTRAINT_AUDIT_SQL = """
SELECT 'teams' AS table_name, 'duplicate_key' AS check_name, 'team_id' AS column_name,
       (SELECT count(*) FROM (SELECT team_id FROM teams GROUP BY team_id HAVING count(*) > 1)) AS violations
UNION ALL SELECT 'players', 'duplicate_key', 'player_id',
       (SELECT count(*) FROM (SELECT player_id FROM players GROUP BY player_id HAVING count(*) > 1))
UNION ALL SELECT 'games', 'duplicate_key', 'game_id',
       (SELECT count(*) FROM (SELECT game_id FROM games GROUP BY game_id HAVING count(*) > 1))
UNION ALL SELECT 'player_stats', 'duplicate_key', 'player_id, game_id',
       (SELECT count(*) FROM (SELECT 1 FROM player_stats GROUP BY player_id, game_id HAVING count(*) > 1))
UNION ALL SELECT 'games', 'null_required', 'home_team', (SELECT count(*) FROM games WHERE home_team IS NULL)
UNION ALL SELECT 'games', 'null_required', 'away_team', (SELECT count(*) FROM games WHERE away_team IS NULL)
UNION ALL SELECT 'games', 'null_required', 'date', (SELECT count(*) FROM games WHERE date IS NULL)
UNION ALL SELECT 'players', 'null_required', 'name', (SELECT count(*) FROM players WHERE name IS NULL)
UNION ALL SELECT 'games', 'orphan', 'home_team',
       (SELECT count(*) FROM games WHERE home_team IS NOT NULL AND home_team NOT IN (SELECT team_id FROM teams))
UNION ALL SELECT 'games', 'orphan', 'away_team',
       (SELECT count(*) FROM games WHERE away_team IS NOT NULL AND away_team NOT IN (SELECT team_id FROM teams))
UNION ALL SELECT 'players', 'orphan', 'team_id',
       (SELECT count(*) FROM players WHERE team_id IS NOT NULL AND team_id NOT IN (SELECT team_id FROM teams))
UNION ALL SELECT 'player_stats', 'orphan', 'player_id',
       (SELECT count(*) FROM player_stats WHERE player_id NOT IN (SELECT player_id FROM players))
UNION ALL SELECT 'player_stats', 'orphan', 'game_id',
       (SELECT count(*) FROM player_stats WHERE game_id NOT IN (SELECT game_id FROM games))
UNION ALL SELECT 'game_predictions', 'orphan', 'game_id',
       (SELECT count(*) FROM game_predictions WHERE game_id NOT IN (SELECT game_id FROM games))
"""

DATA_READINESS_SQL = """
SELECT 'teams' AS table_name, true AS exists, count(*) AS row_count, 300::BIGINT AS min_rows,
       count(*) >= 300 AS enough_rows, count(*) FILTER (WHERE created_at > TIMESTAMPTZ '2025-02-22 00:00:00+00') AS new_rows,
       count(*) FILTER (WHERE created_at > TIMESTAMPTZ '2025-02-22 00:00:00+00') >= 1 AS has_new FROM teams
UNION ALL SELECT 'players', true, count(*), 3000, count(*) >= 3000,
       count(*) FILTER (WHERE created_at > TIMESTAMPTZ '2025-02-22 00:00:00+00'),
       count(*) FILTER (WHERE created_at > TIMESTAMPTZ '2025-02-22 00:00:00+00') >= 1 FROM players
UNION ALL SELECT 'games', true, count(*), 1, count(*) >= 1,
       count(*) FILTER (WHERE created_at > TIMESTAMPTZ '2025-02-22 00:00:00+00'),
       count(*) FILTER (WHERE created_at > TIMESTAMPTZ '2025-02-22 00:00:00+00') >= 1 FROM games
UNION ALL SELECT 'player_stats', true, count(*), 1, count(*) >= 1,
       count(*) FILTER (WHERE created_at > TIMESTAMPTZ '2025-02-22 00:00:00+00'),
       count(*) FILTER (WHERE created_at > TIMESTAMPTZ '2025-02-22 00:00:00+00') >= 1 FROM player_stats
"""

UPDATE_BY_KEY_SQL = """
SELECT game_id, home_team, away_team, date, home_score, away_score, status,
       CASE WHEN status = 'postponed' THEN NULL ELSE venue END AS venue,
       CASE WHEN status = 'postponed' THEN NULL ELSE attendance END AS attendance
FROM games
"""

DELETE_BY_KEY_SQL = """
SELECT player_id, game_id, points, created_at FROM player_stats
WHERE game_id NOT IN (SELECT game_id FROM games WHERE status IN ('postponed', 'scheduled'))
"""

