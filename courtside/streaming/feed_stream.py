"""Incremental scoreboard loading with Structured Streaming.

The raw scoreboard table is read as a file stream.  Each micro-batch is
parsed exactly like the batch load (``plans.loads.game_feed_load``):
rejected payloads and events go to a quarantine folder, and the batch's
valid events are reduced to the newest event per game_id, kept with its
ordering key (collected_at, raw id, event position), and written as that
batch's delta of the *feed state*.  A batch therefore costs work in
proportion to its own payloads, not to everything seen before.

The feed state is the newest row per game_id over all committed deltas.
Every ``COMPACT_EVERY`` batches a new folder of deltas begins with the whole
state so far, so reading the state never takes more than that many deltas.
Because that choice keeps the greatest ordering key, the order in which
payloads arrive does not matter: a late correction replaces an earlier score,
and an old payload that arrives late changes nothing.  Nothing is ever
dropped for being late, so the query has no watermark.

Restarts: the stream checkpoint records which files were processed.  Every
attempt at a batch writes its outputs to a new folder named by the batch id,
and readers take one committed attempt per batch id, so a batch that is run
again after a failure neither adds to its outputs nor deletes anything.

The games table is the stored games with the feed state merged over it by
game_id; it is committed after every batch.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators.latest import latest_per_key
from courtside.plans.loads import GAME_COLUMNS, merge_games
from courtside.session import new_run_dir
from courtside.sources.feeds import game_rows, quarantine_rows, scoreboard_events
from courtside.sources.sinks import _fs, commit_version, committed_versions, read_latest
from courtside.sources.tables import SCHEMAS, read_table, table_path

COMPACT_EVERY = 50
FEED_ORDER = ["created_at", "raw_id", "event_index"]
STATE_COLUMNS = [*GAME_COLUMNS, "raw_id", "event_index"]


def _batch_folder(root: str, batch_id: int) -> str:
    """A new folder for one attempt at one batch; a replayed batch writes a second attempt."""
    return f"{root}/batch={batch_id:012d}-{time.time_ns():020d}"


def _committed_batches(spark: SparkSession, root: str) -> list[str]:
    """Per batch id, the folder of its newest committed attempt under ``root``."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    newest: dict[str, str] = {}
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("batch=") and fs.exists(st.getPath().suffix("/_SUCCESS")):
            batch = name.split("-", 1)[0]
            newest[batch] = max(newest.get(batch, ""), name)
    return [f"{root}/{name}" for _, name in sorted(newest.items())]


def _state_folder(out: str, batch_id: int) -> str:
    """The folder of deltas that a batch belongs to."""
    return f"{out}/feed_state/from={batch_id - batch_id % COMPACT_EVERY:012d}"


def fold_feed_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out: str) -> None:
    """Quarantine a batch's rejects and write its newest event per game as a state delta (idempotent)."""
    events = scoreboard_events(batch).persist()
    quarantine_rows(events).write.mode("errorifexists").parquet(_batch_folder(f"{out}/quarantine", batch_id))
    rows = game_rows(events).select(*STATE_COLUMNS)
    if batch_id % COMPACT_EVERY == 0:
        rows = rows.unionByName(feed_state(batch.sparkSession, out, before_batch=batch_id))
    delta = latest_per_key(rows, ["game_id"], FEED_ORDER)
    delta.write.mode("errorifexists").parquet(_batch_folder(_state_folder(out, batch_id), batch_id))
    events.unpersist()


def quarantine(spark: SparkSession, out: str) -> DataFrame:
    """Every rejected payload or event the stream has seen (one attempt per batch)."""
    folders = _committed_batches(spark, f"{out}/quarantine")
    if not folders:
        return spark.createDataFrame([], "raw_id string, scoreboard_date string, event_index int, game_id string, "
                                         "reason string")
    return spark.read.parquet(*folders)


def feed_state(spark: SparkSession, out: str, before_batch: int | None = None) -> DataFrame:
    """The newest feed row per game_id over every committed batch, or those in folders before a batch's own."""
    fs, root = _fs(spark, f"{out}/feed_state")
    folders = sorted(st.getPath().getName() for st in fs.listStatus(root)) if fs.exists(root) else []
    if before_batch is not None:
        folders = [f for f in folders if f < _state_folder(out, before_batch).rsplit("/", 1)[1]]
    deltas: list[str] = []
    while folders and not deltas:
        deltas = _committed_batches(spark, f"{out}/feed_state/{folders.pop()}")
    if not deltas:
        return spark.createDataFrame([], SCHEMAS["games"]).select(
            *GAME_COLUMNS, F.lit(None).cast("string").alias("raw_id"), F.lit(None).cast("int").alias("event_index")
        )
    rows = spark.read.parquet(*deltas).select(*STATE_COLUMNS)
    return latest_per_key(rows, ["game_id"], FEED_ORDER)


def start_feed_stream(
    spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None,
    available_now: bool = True, games: DataFrame | None = None,
):
    """Start the incremental load of scoreboard files under ``source`` into ``out``.

    ``out`` holds the checkpoint, the quarantine and the feed state; start
    again with the same ``out`` to resume.  With ``games``, every batch also
    commits them with the feed merged over them.  Returns the streaming query.
    """
    def fold(batch: DataFrame, batch_id: int) -> None:
        fold_feed_batch(spark, batch, batch_id, out)
        if games is not None:
            merged_games(spark, games, out)

    reader = spark.readStream.schema(SCHEMAS["raw_games"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # A glob lets the source be one file as well as a folder of files; this one
    # matches its exact name only.  Folder names are not read as partition columns.
    name = source.rstrip("/")
    stream = reader.option("recursiveFileLookup", "true").parquet(f"{name[:-1]}[{name[-1]}]")
    writer = (
        stream.writeStream.foreachBatch(fold)
        .option("checkpointLocation", f"{out}/checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def merged_games(spark: SparkSession, games: DataFrame, out: str) -> DataFrame:
    """Stored games with the feed state merged over them by game_id, committed as a new version."""
    state = feed_state(spark, out).select(*GAME_COLUMNS)
    return commit_version(merge_games(games, state), f"{out}/games")


def game_feed_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the incremental scoreboard load until it has caught up, then return the merged games."""
    out = out_dir or new_run_dir(spark, "game_feed_stream")
    games = read_table(spark, data_dir, "games")
    query = start_feed_stream(spark, table_path(data_dir, "raw_games"), out, max_files_per_trigger, games=games)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"scoreboard stream failed: {query.exception()}")
    if not committed_versions(spark, f"{out}/games"):
        return merged_games(spark, games, out)
    return read_latest(spark, f"{out}/games", games.select(*GAME_COLUMNS).schema)

