"""The versioned feature store: appends, replacement, point-in-time reads.

The store is a Parquet dataset partitioned by (feature_name,
feature_version, entity_type).  Appends add files; replacing a feature drops
exactly its partitions (dynamic partition overwrite), which is the store's
replace-mode rule: every row of that name, version and entity type goes,
including entities absent from the new batch.

Reads are whole-table jobs rather than per-entity lookups.  The as-of read
first keeps one row per (entity, probe day), so an entity that is re-stored
every hour still contributes at most one row per day to the ordered window.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.functions.scalars import decode_value_kind, decoded_columns, json_number_text, numeric_value, version_key
from courtside.operators.latest import latest_per_key, rows_at_max
from courtside.operators.ranking import global_rank, sliced_rank
from courtside.plans.features import AS_OF, LOOKBACK_DAYS, TEAM_FEATURES, team_snapshot_wide, to_long
from courtside.session import new_run_dir
from courtside.sources.sinks import path_exists
from courtside.sources.tables import SCHEMAS, read_table

SERIES = ("feature_name", "feature_version", "entity_type", "entity_id")
STORE_PARTITIONS = ("feature_name", "feature_version", "entity_type")
#: Stored rows whose distinct values one task looks for.
SEEN_ROWS = 1_000_000
STORE_COLUMNS = ("id", "feature_name", "entity_id", "entity_type", "timestamp", "value", "feature_version")
UTC = dt.timezone.utc


def _ts(value: str | dt.datetime) -> F.Column:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=UTC)
    return F.lit(value)


# --------------------------------------------------------------------------- writing

def read_store(spark: SparkSession, store_root: str) -> DataFrame:
    return spark.read.schema(SCHEMAS["feature_values"]).parquet(store_root).select(*STORE_COLUMNS)


def init_store(spark: SparkSession, data_dir: str, store_root: str | None = None) -> str:
    """A store seeded once from the data folder's feature_values (the data folder itself stays read-only)."""
    root = store_root or f"{new_run_dir(spark, 'feature_store')}/feature_values"
    if not path_exists(spark, root):
        # Sorted inside each task rather than shuffled by partition value: one
        # feature can hold a large share of the store, and a shuffle by the
        # partition columns would hand all of it to one writer.
        (read_table(spark, data_dir, "feature_values")
         .sortWithinPartitions(*STORE_PARTITIONS, "entity_id", "timestamp")
         .write.partitionBy(*STORE_PARTITIONS).parquet(root))
    return root


def store_rows(
    values: DataFrame, entity_col: str, entity_type: str, version: str | F.Column, timestamp, first_id: int,
    value_col: str = "feature_value", name_col: str = "feature_name",
) -> DataFrame:
    """Long (entity, feature_name, value) rows as store rows with fresh ids from ``first_id``.

    Text values are stored as they are; numbers as their JSON text.
    """
    v = F.col(value_col)
    text = v if dict(values.dtypes)[value_col] == "string" else json_number_text(v.cast("double"))
    rows = values.select(
        F.col(name_col).alias("feature_name"), F.col(entity_col).cast("string").alias("entity_id"),
        F.lit(entity_type).alias("entity_type"), _ts(timestamp).alias("timestamp"),
        text.alias("value"), F.lit(version).alias("feature_version"),
    )
    ranked = global_rank(rows, ["feature_name", "entity_id"], "_r")
    return ranked.select((F.lit(first_id) + F.col("_r")).alias("id"), *STORE_COLUMNS[1:])


def next_id(store: DataFrame) -> int:
    """One past the largest stored id (a single aggregated value)."""
    top = store.agg(F.max("id")).first()[0]
    return (top or 0) + 1


def append_to_store(batch: DataFrame, store_root: str) -> None:
    batch.write.mode("append").partitionBy(*STORE_PARTITIONS).parquet(store_root)


def replace_in_store(batch: DataFrame, store_root: str) -> None:
    """Drop every stored row of each (name, version, entity type) in ``batch``, then write the batch."""
    (batch.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*STORE_PARTITIONS).parquet(store_root))


def _team_snapshot_batch(spark: SparkSession, data_dir: str, store: DataFrame, as_of: str, lookback_days: int):
    games, teams = read_table(spark, data_dir, "games"), read_table(spark, data_dir, "teams")
    long = to_long(team_snapshot_wide(games, teams, as_of, lookback_days), "team_id", TEAM_FEATURES,
                   as_of, lookback_days)
    stamp = dt.datetime.combine(dt.date.fromisoformat(as_of), dt.time(), UTC)
    return store_rows(long, "team_id", "team", "1.0.0", stamp, next_id(store))


def store_for_append(spark: SparkSession, data_dir: str, store_root: str | None, job: str) -> tuple[DataFrame, str]:
    """(current store, folder that new rows are appended to).

    With a ``store_root`` the store lives there (seeded once from the data
    folder).  Without one, the data folder's feature_values stays the read-only
    base and new rows go to a fresh folder of this run: the store is the base
    plus that folder, and nothing is copied.
    """
    if store_root is not None:
        root = init_store(spark, data_dir, store_root)
        return read_store(spark, root), root
    return read_table(spark, data_dir, "feature_values").select(*STORE_COLUMNS), \
        f"{new_run_dir(spark, job)}/feature_values"


def feature_store_append(
    spark: SparkSession, data_dir: str, as_of: str = AS_OF, lookback_days: int = LOOKBACK_DAYS,
    store_root: str | None = None,
) -> DataFrame:
    """Append the team snapshot to the feature store as new text-valued rows; returns the new rows."""
    current, root = store_for_append(spark, data_dir, store_root, "feature_store_append")
    batch = _team_snapshot_batch(spark, data_dir, current, as_of, lookback_days)
    run = new_run_dir(spark, "feature_store_append")
    batch.write.parquet(f"{run}/batch")
    written = spark.read.schema(SCHEMAS["feature_values"]).parquet(f"{run}/batch").select(*STORE_COLUMNS)
    append_to_store(written, root)
    return written


def feature_store_replace(
    spark: SparkSession, data_dir: str, as_of: str = AS_OF, lookback_days: int = LOOKBACK_DAYS,
    store_root: str | None = None,
) -> DataFrame:
    """Replace-mode store of the team snapshot; returns the whole store after the job.

    With a ``store_root`` only the affected (name, version, entity type)
    partitions are overwritten.  Without one, the data folder stays read-only
    and the new store is written once to a fresh folder of this run: every
    stored row outside the affected groups, plus the batch.
    """
    run = new_run_dir(spark, "feature_store_replace")
    base = read_store(spark, init_store(spark, data_dir, store_root)) if store_root is not None else \
        read_table(spark, data_dir, "feature_values").select(*STORE_COLUMNS)
    batch = _team_snapshot_batch(spark, data_dir, base, as_of, lookback_days)
    batch.write.parquet(f"{run}/batch")
    written = spark.read.schema(SCHEMAS["feature_values"]).parquet(f"{run}/batch").select(*STORE_COLUMNS)
    if store_root is not None:
        replace_in_store(written, store_root)
        return read_store(spark, store_root)
    groups = written.select(*STORE_PARTITIONS).distinct()
    kept = base.join(groups, list(STORE_PARTITIONS), "left_anti").select(*STORE_COLUMNS)
    root = f"{run}/feature_values"
    (kept.unionByName(written)
     .sortWithinPartitions(*STORE_PARTITIONS, "entity_id", "timestamp")
     .write.partitionBy(*STORE_PARTITIONS).parquet(root))
    return read_store(spark, root)


# --------------------------------------------------------------------------- point-in-time

def as_of_values(
    history: DataFrame, probes: DataFrame, entity: str = "entity_id", probe_time: str = "probe_time", series: Sequence[str] = (),
) -> DataFrame:
    """For each probe (entity, probe_time): the history value at the newest timestamp <= probe_time.

    Ties on the timestamp go to the larger id.  With ``series``, columns that
    tell an entity's series apart, a probe gets a row for each series of its entity.

    History is first reduced to one row per (series, first midnight that can see
    it), so the ordered window per series holds at most one history row and one
    probe per day.  Probes later in a day also look at that day's rows, which
    they join by entity and day.  Days and times of probes are made distinct
    before they meet the series, never after.
    """
    midnight = F.date_trunc("day", F.col("timestamp"))
    day = F.when(F.col("timestamp") == midnight, F.to_date("timestamp")).otherwise(
        F.date_add(F.to_date("timestamp"), 1)
    )
    key = [entity, *series]
    reduced = latest_per_key(history.select(*key, day.alias("_day"), "timestamp", "id", "value"), [*key, "_day"], ["timestamp", "id"])
    hist = reduced.select(*key, "_day", F.lit(0).alias("_kind"), F.struct("value", "timestamp").alias("_h"))
    days = probes.select(entity, F.to_date(probe_time).alias("_day")).distinct()
    if series:
        days = days.join(history.select(*key).distinct(), entity)
    asks = days.select(*key, "_day", F.lit(1).alias("_kind"), F.lit(None).cast(hist.schema["_h"].dataType).alias("_h"))
    w = Window.partitionBy(*key).orderBy("_day", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    seen = hist.unionByName(asks).withColumn("_seen", F.last("_h", ignorenulls=True).over(w)).filter(
        F.col("_kind") == 1
    )
    found = seen.select(*key, F.col("_day").alias("_probe_day"), F.col("_seen").alias("_before"))
    start = lambda t: F.date_trunc("day", F.col(t))
    today = history.filter(F.col("timestamp") > start("timestamp")).select(
        *key, F.to_date("timestamp").alias("_day"), "timestamp", "id", "value")
    later = probes.filter(F.col(probe_time) > start(probe_time)).select(
        entity, F.to_date(probe_time).alias("_day"), F.col(probe_time).alias("_at")).distinct()
    same_day = (
        later.join(today, [entity, "_day"]).filter(F.col("timestamp") <= F.col("_at")).groupBy(*key, "_at")
        .agg(F.max_by(F.struct("value", "timestamp"), F.struct("timestamp", "id")).alias("_since"))
        .withColumnRenamed("_at", probe_time)
    )
    return (
        probes.withColumn("_probe_day", F.to_date(probe_time))
        .join(found, [entity, "_probe_day"], "left")
        .join(same_day, [*key, probe_time], "left")
        .withColumn("_seen", F.coalesce("_since", "_before"))
        .select(*probes.columns, *series, "_seen")
    )


def feature_as_of(
    spark: SparkSession, data_dir: str, feature_name: str = "points_per_game", version: str = "1.0.0",
    entity_type: str = "team",
) -> DataFrame:
    """For every game, the home team's stored value as it stood at 00:00 UTC of the game day."""
    games = read_table(spark, data_dir, "games")
    history = read_table(spark, data_dir, "feature_values").filter(
        (F.col("feature_name") == feature_name) & (F.col("feature_version") == version)
        & (F.col("entity_type") == entity_type)
    )
    probes = games.select("game_id", F.col("home_team").alias("entity_id"),
                          F.to_timestamp(F.col("date")).alias("probe_time"))
    out = as_of_values(history, probes)
    return out.select("game_id", "entity_id", F.col("_seen.value").alias("value"),
                      F.col("_seen.timestamp").alias("value_time"))


FEATURE_AS_OF_SQL = """
WITH h AS (
  SELECT * FROM feature_values
  WHERE feature_name = 'points_per_game' AND feature_version = '1.0.0' AND entity_type = 'team'),
p AS (SELECT game_id, home_team AS entity_id, date::TIMESTAMPTZ AS probe FROM games),
m AS (
  SELECT p.game_id, p.entity_id, h.value, h.timestamp AS value_time,
         row_number() OVER (PARTITION BY p.game_id ORDER BY h.timestamp DESC NULLS LAST, h.id DESC NULLS LAST) AS rn
  FROM p LEFT JOIN h ON h.entity_id = p.entity_id AND h.timestamp <= p.probe)
SELECT game_id, entity_id, value, value_time FROM m WHERE rn = 1
"""


def feature_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every stored series, the rows at its newest timestamp (ties all kept)."""
    fv = read_table(spark, data_dir, "feature_values")
    return rows_at_max(fv, list(SERIES), "timestamp").select(
        "id", "feature_name", "feature_version", "entity_type", "entity_id", "timestamp", "value"
    )


FEATURE_LATEST_SQL = """
SELECT id, feature_name, feature_version, entity_type, entity_id, timestamp, value FROM (
  SELECT *, max(timestamp) OVER (PARTITION BY feature_name, feature_version, entity_type, entity_id) AS mx
  FROM feature_values) WHERE timestamp = mx
"""


def feature_time_series(
    spark: SparkSession, data_dir: str,
    start: str | None = "2024-01-01T00:00:00", end: str | None = "2024-12-31T23:59:59.999999",
) -> DataFrame:
    """Each stored series between inclusive bounds (either may be open), numbered oldest first."""
    fv = read_table(spark, data_dir, "feature_values")
    if start is not None:
        fv = fv.filter(F.col("timestamp") >= _ts(start))
    if end is not None:
        fv = fv.filter(F.col("timestamp") <= _ts(end))
    ranked = sliced_rank(fv.withColumn("_day", F.to_date("timestamp")), list(SERIES), "_day", ["timestamp", "id"], "_r")
    return ranked.select(
        "id", "feature_name", "feature_version", "entity_type", "entity_id",
        (F.col("_r") + 1).cast("int").alias("seq"), "timestamp", "value",
    )


FEATURE_TIME_SERIES_SQL = """
SELECT id, feature_name, feature_version, entity_type, entity_id,
       row_number() OVER (PARTITION BY feature_name, feature_version, entity_type, entity_id
                          ORDER BY timestamp, id)::INT AS seq, timestamp, value
FROM feature_values
WHERE timestamp >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND timestamp <= TIMESTAMPTZ '2024-12-31 23:59:59.999999+00'
"""


def feature_values_seen(spark: SparkSession, data_dir: str, as_of: str = "2024-07-01T00:00:00") -> DataFrame:
    """Distinct stored values per series up to a cut-off time (older and newer values both kept).

    Most values are distinct, so they are dealt out before they are compared, and
    over more tasks the more rows there are: what a task remembers stays the same.
    """
    fv = read_table(spark, data_dir, "feature_values").filter(F.col("timestamp") <= _ts(as_of))
    tasks = max(spark.sparkContext.defaultParallelism, fv.count() // SEEN_ROWS + 1)
    return fv.select(*SERIES, "value").repartition(tasks, *SERIES, "value").distinct()


FEATURE_VALUES_SEEN_SQL = """
SELECT DISTINCT feature_name, feature_version, entity_type, entity_id, value FROM feature_values
WHERE timestamp <= TIMESTAMPTZ '2024-07-01 00:00:00+00'
"""


def feature_value_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored text value with its decoded kind and typed value."""
    fv = read_table(spark, data_dir, "feature_values")
    kinds = fv.select("id", "value", decode_value_kind("value").alias("value_kind"))
    return kinds.select("id", "value_kind", *decoded_columns("value"))


FEATURE_VALUE_DECODE_SQL = """
WITH k AS (
  SELECT id, value,
         CASE WHEN value IS NULL THEN NULL
              WHEN starts_with(value, '[') OR starts_with(value, '{') THEN 'json'
              WHEN regexp_full_match(value, '-?[0-9]+') AND TRY_CAST(value AS BIGINT) IS NOT NULL THEN 'integer'
              WHEN contains(value, '.') AND regexp_full_match(value, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN 'float'
              ELSE 'text' END AS value_kind
  FROM feature_values)
SELECT id, value_kind,
       CASE WHEN value_kind = 'integer' THEN TRY_CAST(value AS BIGINT) END AS long_value,
       CASE WHEN value_kind = 'float' THEN TRY_CAST(value AS DOUBLE) END AS double_value,
       CASE WHEN value_kind = 'json' THEN value END AS json_value,
       CASE WHEN value_kind = 'text' THEN value END AS text_value
FROM k
"""


def catalog_newest(
    metadata: DataFrame, category: str | None, tag: str | None = None, versions: Mapping[str, str] | None = None,
) -> DataFrame:
    """Per feature_name, the newest catalogued version with its description.

    ``category`` and ``tag`` each restrict the catalogue if given; ``versions``
    maps a feature name to the one version that counts for it.
    """
    cat = metadata.select(
        "feature_name", "feature_version",
        F.get_json_object("metadata", "$.category").alias("category"),
        F.get_json_object("metadata", "$.description").alias("description"),
        F.from_json(F.get_json_object("metadata", "$.tags"), "array<string>").alias("tags"),
    )
    if category is not None:
        cat = cat.filter(F.col("category") == category)
    if tag is not None:
        cat = cat.filter(F.array_contains("tags", tag))
    for name, version in (versions or {}).items():
        cat = cat.filter((F.col("feature_name") != name) | (F.col("feature_version") == version))
    return cat.groupBy("feature_name").agg(
        F.max_by(F.struct("feature_version", "description"),
                 F.struct(version_key("feature_version"), F.col("feature_version"))).alias("_v")
    ).select("feature_name", "_v.feature_version", "_v.description")


def feature_catalog_select(
    spark: SparkSession, data_dir: str, category: str | None = "team", tag: str | None = None,
    versions: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stored values of each catalogued feature of ``category`` at its newest (or pinned) version, with description."""
    catalog = catalog_newest(read_table(spark, data_dir, "feature_metadata"), category, tag, versions)
    fv = read_table(spark, data_dir, "feature_values")
    return fv.join(catalog, ["feature_name", "feature_version"]).select(
        "id", "feature_name", "feature_version", "entity_type", "entity_id", "timestamp", "value", "description"
    )


FEATURE_CATALOG_SELECT_SQL = """
WITH cat AS (
  SELECT feature_name, feature_version, json_extract_string(metadata, '$.description') AS description,
         [coalesce(TRY_CAST(x AS BIGINT), 0)
          FOR x IN string_split(regexp_replace(feature_version, '(\\.0+)+$', ''), '.')] AS vk
  FROM feature_metadata WHERE json_extract_string(metadata, '$.category') = 'team'),
newest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY feature_name ORDER BY vk DESC, feature_version DESC) rn
                 FROM cat) WHERE rn = 1)
SELECT f.id, f.feature_name, f.feature_version, f.entity_type, f.entity_id, f.timestamp, f.value, n.description
FROM feature_values f JOIN newest n ON n.feature_name = f.feature_name AND n.feature_version = f.feature_version
"""


PIVOT_FEATURES = ("wins", "losses", "points_per_game", "net_rating")


def stored_feature_pivot(
    spark: SparkSession, data_dir: str, features: Sequence[str] = PIVOT_FEATURES, version: str = "1.0.0",
    entity_type: str = "team",
) -> DataFrame:
    """Stored features to one column per feature: each entity's newest value decoded as a double."""
    fv = read_table(spark, data_dir, "feature_values").filter(
        (F.col("entity_type") == entity_type) & (F.col("feature_version") == version)
        & F.col("feature_name").isin(list(features))
    )
    newest = latest_per_key(fv.select("entity_id", "feature_name", "timestamp", "id", "value"),
                            ["entity_id", "feature_name"], ["timestamp", "id"])
    return (
        newest.select("entity_id", "feature_name", numeric_value("value").alias("v"))
        .groupBy("entity_id").pivot("feature_name", list(features)).agg(F.first("v"))
        .select("entity_id", *[F.col(f).cast("double").alias(f) for f in features])
    )


STORED_FEATURE_PIVOT_SQL = """
WITH f AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY entity_id, feature_name ORDER BY timestamp DESC, id DESC) AS rn
    FROM feature_values
    WHERE entity_type = 'team' AND feature_version = '1.0.0'
      AND feature_name IN ('wins', 'losses', 'points_per_game', 'net_rating')) WHERE rn = 1),
d AS (
  SELECT entity_id, feature_name,
         CASE WHEN starts_with(value, '[') OR starts_with(value, '{') THEN NULL
              WHEN regexp_full_match(value, '-?[0-9]+') AND TRY_CAST(value AS BIGINT) IS NOT NULL THEN TRY_CAST(value AS DOUBLE)
              WHEN contains(value, '.') AND regexp_full_match(value, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(value AS DOUBLE) END AS v
  FROM f)
SELECT entity_id,
       max(v) FILTER (WHERE feature_name = 'wins') AS wins,
       max(v) FILTER (WHERE feature_name = 'losses') AS losses,
       max(v) FILTER (WHERE feature_name = 'points_per_game') AS points_per_game,
       max(v) FILTER (WHERE feature_name = 'net_rating') AS net_rating
FROM d GROUP BY entity_id
"""
