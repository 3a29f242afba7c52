"""The incremental scoreboard load equals the batch load, however it is batched or restarted."""

from __future__ import annotations

from pyspark.sql import functions as F

from courtside.plans import loads
from courtside.sources.tables import read_table
from courtside.streaming import feed_stream
from tests.conftest import rows_of

GAME_COLS = list(loads.GAME_COLUMNS)


def _land(raw, folder: str, part: int, ids) -> None:
    raw.filter(F.col("id").isin(ids)).coalesce(1).write.parquet(f"{folder}/part={part:03d}")


def test_stream_with_restarts_equals_batch_load(spark, sf01, scratch):
    raw = read_table(spark, sf01, "raw_games")
    # Newest payloads land first and the oldest last, so late arrivals must not win.
    ids = [r["id"] for r in raw.orderBy(F.col("collected_at").desc(), F.col("id")).select("id").collect()]
    chunks = [ids[i::4] for i in range(4)]
    landing, out = f"{scratch}/stream_landing", f"{scratch}/stream_out"
    games = read_table(spark, sf01, "games")

    _land(raw, landing, 0, chunks[0])
    _land(raw, landing, 1, chunks[1])
    q = feed_stream.start_feed_stream(spark, landing, out, max_files_per_trigger=1)
    q.awaitTermination()
    assert q.exception() is None

    _land(raw, landing, 2, chunks[2])
    _land(raw, landing, 3, chunks[3])
    q = feed_stream.start_feed_stream(spark, landing, out, max_files_per_trigger=1)
    q.awaitTermination()
    assert q.exception() is None

    # A third start with nothing new changes nothing.
    q = feed_stream.start_feed_stream(spark, landing, out)
    q.awaitTermination()

    streamed = feed_stream.merged_games(spark, games, out).toPandas()
    batch = loads.game_feed_load(spark, sf01, out_dir=f"{scratch}/stream_batch").toPandas()
    assert rows_of(streamed[GAME_COLS]) == rows_of(batch[GAME_COLS])

    quarantined = feed_stream.quarantine(spark, out).toPandas()
    expected = loads.feed_quarantine(spark, sf01).toPandas()
    assert rows_of(quarantined[list(expected.columns)]) == rows_of(expected)


def test_replayed_batch_rewrites_the_same_state(spark, sf01, scratch):
    raw = read_table(spark, sf01, "raw_games")
    out = f"{scratch}/replay_out"
    feed_stream.fold_feed_batch(spark, raw, 0, out)
    once = feed_stream.feed_state(spark, out).toPandas()
    feed_stream.fold_feed_batch(spark, raw, 0, out)
    feed_stream.fold_feed_batch(spark, raw, 1, out)
    assert rows_of(feed_stream.feed_state(spark, out).toPandas()) == rows_of(once)
    expected = feed_stream.quarantine_rows(feed_stream.scoreboard_events(raw)).count()
    assert feed_stream.quarantine(spark, out).count() == 2 * expected  # batches 0 and 1, batch 0 counted once
