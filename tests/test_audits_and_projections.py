"""Drift, feed audits, projections, explanations, repairs and monthly retraining against plain versions of each."""

from __future__ import annotations

import datetime as dt
import itertools
import json

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from courtside.plans import backtest, feed_audit, repair
from courtside.plans.explanation import contributions
from courtside.plans.features import team_snapshot_wide
from courtside.plans.loads import newest_feed_games
from courtside.plans.models import home_probability, labelled, win_pipeline
from courtside.plans.projection import draws, title_chances
from courtside.session import new_run_dir
from courtside.sources.feeds import is_json
from courtside.sources.sinks import upsert_partitions, write_table
from courtside.sources.tables import SCHEMAS, read_table


def _walk(value, path="$"):
    kinds = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}
    yield path, kinds.get(type(value), "number")
    for key, inner in value.items() if isinstance(value, dict) else ():
        yield from _walk(inner, f"{path}.{key}")
    for inner in value if isinstance(value, list) else ():
        yield from _walk(inner, f"{path}[]")


def test_json_paths():
    assert set(feed_audit.json_paths('{"a": [1, {"b": null}], "a": "x", "c.d": true}')) == {
        ("$", "object"), ("$.a", "array"), ("$.a", "string"), ("$.a[]", "number"), ("$.a[]", "object"), ("$.a[].b", "null"), ("$.c.d", "boolean")}
    assert feed_audit.json_paths("1" * 5000) == [("$", "number")]
    assert [feed_audit.json_paths(x) for x in (None, "", '{"a": 1', "NaN", "[1] 2", "[" * 100_000)] == [None] * 6


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_feed_schema_profile(spark, data_root, folder):
    got = {tuple(r) for r in feed_audit.feed_schema_profile(spark, f"{data_root}/{folder}").select("table_name", "path", "json_type", "payloads").collect()}
    want = {}
    for name in feed_audit.RAW_TABLES:
        for row in read_table(spark, f"{data_root}/{folder}", name).filter(is_json("raw_data")).select("raw_data").collect():
            for key in set(_walk(json.loads(row[0]))):
                want[name, *key] = want.get((name, *key), 0) + 1
    assert got == {(*key, n) for key, n in want.items()}


def test_differences(spark):
    stored = spark.createDataFrame([("1", "a", 5), ("2", None, 7), ("3", "c", 1)], "id string, name string, score int")
    feed = spark.createDataFrame([("1", "a", 6, "r1"), ("2", None, 7, "r2"), ("4", "d", 1, "r3")], "id string, name string, score int, raw_id string")
    assert {tuple(r) for r in feed_audit.differences(stored, feed, "id", ("name", "score")).collect()} == {
        ("1", "score", "different", "5", "6", "r1"), ("3", None, "not_in_feed", None, None, None), ("4", None, "not_stored", None, None, "r3")}


def test_feed_reconciliation_of_games(spark, sf01):
    got = {tuple(r)[1:] for r in feed_audit.feed_reconciliation(spark, sf01).filter("table_name = 'games'").collect()}
    columns = feed_audit.COMPARED["games"][1]
    text = lambda row: {c: None if row[c] is None else str(row[c]) for c in columns}
    stored = {r.game_id: text(r) for r in read_table(spark, sf01, "games").collect()}
    feed = {r.game_id: (text(r), r.raw_id) for r in newest_feed_games(read_table(spark, sf01, "raw_games")).collect()}
    want = {(k, None, "not_in_feed", None, None, None) for k in stored.keys() - feed.keys()} | {
        (k, None, "not_stored", None, None, feed[k][1]) for k in feed.keys() - stored.keys()} | {
        (k, c, "different", stored[k][c], feed[k][0][c], feed[k][1]) for k in stored.keys() & feed.keys() for c in columns if stored[k][c] != feed[k][0][c]}
    assert got == want


def test_title_chances_equal_all_outcomes(spark):
    # conference x: a leads, b and c can draw level or pass; conference y: d is alone; conference z: f can't be caught by e
    table = {"a": ("x", 3, 1), "b": ("x", 2, 2), "c": ("x", 2, 1), "d": ("y", 0, 0), "e": ("z", 0, 4), "f": ("z", 4, 0)}
    ahead = [("1", "a", "b", 0.6), ("2", "b", "c", 0.7), ("3", "c", "a", 0.5), ("4", "e", "f", 0.9)]
    want = dict.fromkeys(table, 0.0)
    for homes in itertools.product([True, False], repeat=len(ahead)):
        wins, games, chance = {t: v[1] for t, v in table.items()}, {t: v[1] + v[2] for t, v in table.items()}, 1.0
        for home, (_, h, a, p) in zip(homes, ahead):
            wins[h if home else a] += 1
            games[h], games[a], chance = games[h] + 1, games[a] + 1, chance * (p if home else 1 - p)
        share = {t: wins[t] / games[t] if games[t] else 0.0 for t in table}
        for t, v in table.items():
            want[t] += chance * (share[t] == max(share[o] for o in table if table[o][0] == v[0]))
    got = dict(title_chances(
        spark.createDataFrame([(t, *v) for t, v in table.items()], "team_id string, conference string, conference_wins long, conference_losses long"),
        spark.createDataFrame(ahead, "game_id string, home_team string, away_team string, chance double")).collect())
    assert got == pytest.approx(want, abs=0.015)
    assert (got["d"], got["e"], got["f"]) == (1.0, 0.0, 1.0)


def test_draws_are_hashes_of_game_and_run(spark):
    games = spark.createDataFrame([("a",), ("b",)], "game_id string").withColumn("run", F.explode(F.sequence(F.lit(1), F.lit(50))))
    rows = games.select(F.xxhash64(F.lit(7), "game_id").alias("game"), "run", (
        F.shiftrightunsigned(F.xxhash64(F.lit(7), "game_id", "run"), 11) / F.lit(float(2**53))).alias("drawn")).toPandas()
    for game, part in rows.groupby("game"):
        assert draws(np.array([game]), part["run"].to_numpy())[0].tolist() == part["drawn"].tolist()


def test_runs_are_never_broadcast(spark):
    run = new_run_dir(spark, "title-test")
    table = write_table(spark.createDataFrame(
        [("a", "x", 3, 1), ("b", "x", 2, 2)], "team_id string, conference string, conference_wins long, conference_losses long"), f"{run}/table")
    ahead = write_table(spark.createDataFrame(
        [("1", "a", "b", 0.6)], "game_id string, home_team string, away_team string, chance double"), f"{run}/ahead")
    lines = title_chances(table, ahead)._jdf.queryExecution().executedPlan().toString().splitlines()
    depth = [len(line) - len(line.lstrip(" :+-")) for line in lines]
    for i, line in enumerate(lines):
        if "BroadcastExchange" in line:
            inside = list(itertools.takewhile(lambda j: depth[j] > depth[i], range(i + 1, len(lines))))
            assert not any("explode(" in lines[j] for j in inside)


def test_contributions_equal_all_orders(spark):
    names = ["x", "y", "z"]
    rows = spark.createDataFrame(pd.DataFrame({
        "game_id": [str(i) for i in range(60)], "x": [float(i % 7) for i in range(60)], "y": [float(i % 5) for i in range(60)],
        "z": [float(i % 3) for i in range(60)], "home_win": [i % 7 + i % 3 > 4 for i in range(60)]}))
    model = win_pipeline("gradient_boosting", names, {"n_estimators": 5, "min_instances_per_node": 2}).fit(labelled(rows))
    typical, own = {"x": 3.0, "y": 2.0, "z": 1.0}, {"x": 6.0, "y": 2.0, "z": 2.0}
    game = spark.createDataFrame([("g", *own.values())], ["game_id", *names])

    def chance(switched) -> float:
        values = {n: own[n] if n in switched else typical[n] for n in names}
        return home_probability(model.transform(spark.createDataFrame([tuple(values.values())], names))).first()["win_probability"]

    known = {frozenset(s): chance(s) for k in range(4) for s in itertools.combinations(names, k)}
    orders = list(itertools.permutations(names))
    want = {n: sum(known[frozenset(o[: o.index(n) + 1])] - known[frozenset(o[: o.index(n)])] for o in orders) / len(orders) for n in names}
    got = contributions(model, game, typical, names).toPandas().set_index("feature_name")
    assert got["contribution"].to_dict() == pytest.approx(want)
    assert got["contribution"]["y"] == 0
    assert got["base_probability"].iloc[0] + got["contribution"].sum() == pytest.approx(got["win_probability"].iloc[0])
    assert sorted(got["effect_rank"]) == [1, 2, 3]


def test_removed_rows_leave_their_partition(spark):
    run, schema = new_run_dir(spark, "removed-test"), SCHEMAS["team_features"]
    keys = ["team_id", "feature_date", "feature_name", "lookback_days"]
    day = lambda n: dt.date(2025, 1, n)
    rows = spark.createDataFrame([("1", day(1), "wins", 30, 1.0), ("1", day(2), "wins", 30, 2.0), ("2", day(2), "wins", 30, 3.0), ("1", day(3), "wins", 30, 4.0)], schema)
    upsert_partitions(rows, f"{run}/t", schema, keys, "feature_date", f"{run}/s1")
    gone = spark.createDataFrame([("1", day(1), "wins", 30, None), ("1", day(2), "wins", 30, None), ("9", day(9), "wins", 30, None)], schema)
    left = upsert_partitions(spark.createDataFrame([], schema), f"{run}/t", schema, keys, "feature_date", f"{run}/s2", removed=gone)
    assert {(r.team_id, r.feature_date) for r in left.collect()} == {("2", day(2)), ("1", day(3))}


def test_monthly_retraining_never_looks_ahead(spark, sf01):
    games = read_table(spark, sf01, "games")
    # results from January 2025 on are made up: every home side wins by one
    later = F.col("date") >= F.lit(dt.date(2025, 1, 1))
    changed = f"{new_run_dir(spark, 'retraining-test')}"
    games.withColumn("home_score", F.when(later & F.col("home_score").isNotNull(), F.col("away_score") + 1).otherwise(F.col("home_score"))) \
        .write.parquet(f"{changed}/games.parquet")
    run = lambda folder: backtest.monthly_retraining_backtest(spark, folder, model_type="logistic_regression").toPandas().set_index("game_id").sort_index()
    first, second = run(sf01), run(changed)
    assert (first["trained_to"] < first["date"].map(lambda d: d.replace(day=1))).all()
    assert first.index.is_unique and first["win_probability"].between(0, 1).all()
    early = first[first["date"] < dt.date(2025, 1, 1)]
    assert len(early) and early["win_probability"].to_dict() == pytest.approx(second.loc[early.index, "win_probability"].to_dict(), abs=1e-9)
    for month, part in first.groupby("trained_to"):
        assert part["train_games"].nunique() == 1
