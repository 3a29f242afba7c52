"""Session construction and the shared working folder.

Jobs that write tables, cut lineage or keep stream checkpoints use one shared
folder: the folder the cluster names in ``spark.checkpoint.dir``.  On a
cluster that folder must be on shared storage; a job never falls back to a
machine-local folder there.  Only a local-mode session with no setting gets a
fresh private folder, which is what tests and single-machine runs need.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_SCRATCH_KEY = "spark.checkpoint.dir"


def get_session(
    master: str | None = None,
    app_name: str = "courtside",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs assume.

    UTC session time, ANSI SQL, adaptive execution with skew-join handling and
    no web UI.  ``shuffle_partitions`` should be sized so one shuffle
    partition holds about 128-256 MB at the target scale.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.ansi.enabled": "true",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # min / max / count answered from Parquet footers where possible (next store id, row counts)
        "spark.sql.parquet.aggregatePushdown": "true",
        "spark.ui.enabled": "false",
        # checkpoint files of a frame are removed once the frame is no longer referenced
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  When
    neither is set and the session runs in local mode, a fresh folder is made
    and registered; on a cluster an unset folder is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get(_SCRATCH_KEY, None) or sc.getConf().get(_SCRATCH_KEY, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder; jobs write their tables and "
                "checkpoints there"
            )
        configured = tempfile.mkdtemp(prefix="courtside-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never reused folder for one run of ``job`` under the shared root."""
    root = scratch_root(spark)
    return f"{root}/runs/{job}/{uuid.uuid4().hex}"
