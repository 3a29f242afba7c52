"""Writing tables: keyed upserts, partition replacement and versioned commits.

Parquet has no UPDATE or MERGE, and a job must never overwrite the files it
is reading.  A stored table is therefore a folder of immutable versions
(``<root>/v<time>-<id>``); a job reads the newest committed version, builds
the new content lazily and commits it as a new version.  Readers only see a
version once Spark has written its ``_SUCCESS`` marker.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.operators.latest import latest_per_key


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    """Committed version folders of a versioned table, oldest first."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v") and fs.exists(st.getPath().suffix("/_SUCCESS")):
            out.append(f"{root.rstrip('/')}/{name}")
    return sorted(out)


def read_latest(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Newest committed version of a versioned table, or an empty frame with ``schema``."""
    versions = committed_versions(spark, root)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(versions[-1])


def commit_version(df: DataFrame, root: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as a new version of the table at ``root`` and return it read back."""
    path = f"{root.rstrip('/')}/v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet at a new ``path`` and return it read back."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_report(spark: SparkSession, path: str, **values) -> dict:
    """Write a one-line JSON report (counts a job reports alongside its table)."""
    spark.createDataFrame([(json.dumps(values, default=str),)], "report string").coalesce(1).write.mode(
        "errorifexists"
    ).text(path)
    return values


def upsert_by_key(
    existing: DataFrame, batch: DataFrame, keys: Sequence[str], order: Sequence[str] | None = None
) -> DataFrame:
    """Insert-or-replace on ``keys``: rows of ``batch`` replace rows of ``existing`` with the same key.

    A batch that repeats a key keeps its newest row by ``order`` (the last one
    wins).  Re-applying the same batch gives the same table.
    """
    b = batch.select(*existing.columns)
    if order:
        b = latest_per_key(b, keys, order)
    return existing.join(b.select(*keys), list(keys), "left_anti").unionByName(b)


def conform(df: DataFrame, schema: T.StructType, defaults: dict[str, object] | None = None) -> DataFrame:
    """Project ``df`` onto ``schema``: missing columns take their declared default (else null)."""
    defaults = defaults or {}
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            d = defaults.get(f.name)
            value = d if hasattr(d, "_jc") else F.lit(d)
            cols.append(value.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def upsert_partitions(
    batch: DataFrame, root: str, schema: T.StructType, keys: Sequence[str], partition_col: str, staging: str,
    removed: DataFrame | None = None,
) -> DataFrame:
    """Upsert ``batch`` into the table at ``root`` partitioned by ``partition_col``; returns the table.

    Only the partitions the batch touches are rewritten: their stored rows
    (found by partition pruning) are merged with the batch on ``keys``, staged
    under ``staging`` (a fresh folder of this run), and then swapped in with a
    dynamic partition overwrite.  Other partitions are neither read nor
    written, so a daily job costs one day of data, not the whole history.
    Stored rows with the keys of ``removed`` go.
    """
    spark = batch.sparkSession
    columns = [f.name for f in schema.fields]
    b = batch.select(*columns)
    before = None
    if path_exists(spark, root):
        touched = b.select(partition_col) if removed is None else b.select(partition_col).union(removed.select(partition_col))
        stored = spark.read.schema(schema).parquet(root).select(*columns).join(touched.distinct(), partition_col, "left_semi")
        if removed is not None:
            before = stored.select(partition_col).distinct()
            stored = stored.join(removed.select(*keys), list(keys), "left_anti")
        b = upsert_by_key(stored, b, keys)
    b.write.mode("errorifexists").partitionBy(partition_col).parquet(staging)
    # a dynamic overwrite leaves partitions alone that get no rows, so those that lost all of theirs are emptied one by one
    left = spark.read.schema(schema).parquet(staging).select(partition_col)
    emptied = [] if before is None else before.join(left, partition_col, "left_anti").collect()
    (spark.read.schema(schema).parquet(staging).select(*columns)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(root))
    rest = T.StructType([f for f in schema.fields if f.name != partition_col])
    for row in emptied:
        spark.createDataFrame([], rest).write.mode("overwrite").parquet(f"{root}/{partition_col}={row[0]}")
    return spark.read.schema(schema).parquet(root).select(*columns)
