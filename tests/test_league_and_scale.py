"""Jobs without SQL, and cases that would put one group's rows into one task."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtside.operators import ranking
from courtside.operators.metrics import exact_auc
from courtside.plans import comparison, loads, models, store
from courtside.plans.training import MODEL_FEATURES
from courtside.sources.landing import raw_ingest
from courtside.sources.tables import read_table


def test_auc_with_an_outlier(spark):
    rows = [(float(i % 83) / 83, i % 2) for i in range(400)] + [(1e9, 0)]
    got = exact_auc(spark.createDataFrame(rows, "s double, y int").withColumn("m", F.lit("m")), ["m"], "s", "y").first()["auc"]
    pos, neg = ([s for s, y in rows if y == k] for k in (1, 0))
    assert got == pytest.approx(sum((a > b) + 0.5 * (a == b) for a in pos for b in neg) / len(pos) / len(neg))


def test_trailing_values_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(ranking, "BLOCK_ROWS", 4)
    df = spark.range(30).select(F.lit("g").alias("g"), F.floor(F.col("id") / 7).alias("day"), F.col("id").alias("v"))
    got = ranking.with_trailing(df, ["g"], "day", ["v"], -6, -1, {"n": F.count("v"), "total": F.sum("v")}).collect()
    assert {r["v"]: (r["n"], r["total"]) for r in got} == {
        v: (min(v, 6), sum(range(max(0, v - 6), v)) if v else None) for v in range(30)}
    assert len(got) == 30


def test_fold_bounds_cover_all_rows():
    assert models.fold_bounds(7, 3, "kfold") == [(0, 3, 4), (3, 5, 5), (5, 7, 5)]
    assert models.fold_bounds(11, 3, "time") == [(5, 7, 5), (7, 9, 7), (9, 11, 9)]


def test_time_folds_train_on_earlier_games(spark, sf01):
    got = models.cross_validate(spark, sf01, n_splits=2, split_type="time").orderBy("fold").collect()
    assert [r["fold"] for r in got] == [0, 1]
    assert got[1]["train_rows"] + got[1]["val_rows"] == got[0]["train_rows"] + got[0]["val_rows"] + got[0]["test_rows"]


def test_model_comparison_agrees_with_drawn_resamples(spark):
    rng = np.random.default_rng(1)
    n, y = 300, rng.integers(0, 2, 300)
    p = {"a": np.clip(0.5 + (y - 0.5) * 0.4 + rng.normal(0, 0.3, n), 0, 1), "b": rng.random(n)}
    rows = [(m, "1", f"g{i}", float(p[m][i]), int(y[i])) for m in p for i in range(n)] + [("c", "1", "elsewhere", 0.5, 1)]
    got = comparison.compare_models(spark.createDataFrame(rows, "model_name string, model_version string, game_id string, p double, y int")).collect()
    assert [(r["model_a"], r["model_b"], r["games"]) for r in got] == [("a", "b", n)]
    for name, values in {
        "accuracy": ((p["a"] > 0.5) == y).astype(float) - ((p["b"] > 0.5) == y), "brier": (p["a"] - y) ** 2 - (p["b"] - y) ** 2,
    }.items():
        drawn = np.percentile(values[rng.integers(0, n, (4000, n))].mean(axis=1), [2.5, 97.5])
        allowed = 0.4 * values.std() / np.sqrt(n) + 1 / n
        assert got[0][f"{name}_diff"] == pytest.approx(values.mean())
        assert np.abs(np.array([got[0][f"{name}_low"], got[0][f"{name}_high"]]) - drawn).max() < allowed


def test_permutation_importance_ignores_a_constant(spark):
    rows = spark.range(200).select(
        F.concat(F.lit("g"), "id").alias("game_id"), (F.col("id") % 2 == 0).alias("home_win"),
        *[(F.lit(1.0) if i else (F.col("id") % 2 + F.rand(3) / 2)).alias(f) for i, f in enumerate(MODEL_FEATURES)])
    model = models.win_pipeline("logistic_regression", MODEL_FEATURES).fit(models.labelled(rows))
    effects = {r["feature_name"]: r["effect"] for r in models.permuted_effects(model, rows, MODEL_FEATURES).collect()}
    assert effects[MODEL_FEATURES[0]] > 0.1 and all(effects[f] == 0 for f in MODEL_FEATURES[1:])


def test_landed_scoreboards(spark, scratch):
    # made-up payloads
    spark.createDataFrame([('{"day":{"date":"2025-03-01"},"events":[]}',), ('{"events":[]}',)], "value string").write.text(f"{scratch}/boards")
    added = raw_ingest(spark, f"{scratch}/boards", f"{scratch}/raw_boards", "scoreboards", "2025-03-01T06:00:00+00:00", keys={"group_id": "50"})
    assert {(r["scoreboard_date"], r["group_id"]) for r in added.collect()} == {("20250301", "50"), (None, "50")}


def test_catalogue_by_tag_and_pinned_version(spark):
    # a made-up catalogue
    rows = [("wins", v, f'{{"category":"team","tags":["{t}"],"description":"d"}}') for v, t in (("1.0", "basic"), ("2.0", "basic"), ("3.0", "new"))]
    catalogue = spark.createDataFrame(rows, "feature_name string, feature_version string, metadata string")
    pick = lambda **how: [r["feature_version"] for r in store.catalog_newest(catalogue, **how).collect()]
    assert pick(category="team") == ["3.0"] and pick(category=None, tag="basic") == ["2.0"]
    assert pick(category="team", versions={"wins": "1.0"}) == ["1.0"]
