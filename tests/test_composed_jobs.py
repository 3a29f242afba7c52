"""Jobs built from other jobs agree with their parts; store writes keep the rest of the store intact."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from courtside.plans import evaluation, features, predictions, store, training
from courtside.sources.tables import read_table
from tests.conftest import rows_of

UTC = dt.timezone.utc


def test_evaluation_report_agrees_with_its_parts(spark, sf01):
    report = {(r["model_name"], r["model_version"]): r for r in evaluation.evaluation_report(spark, sf01).collect()}
    conf = {(r["model_name"], r["model_version"]): r for r in evaluation.accuracy_confusion(spark, sf01).collect()}
    pr = {(r["model_name"], r["model_version"]): r for r in evaluation.precision_recall(spark, sf01).collect()}
    auc = {(r["model_name"], r["model_version"]): r for r in evaluation.roc_auc(spark, sf01).collect()}
    cal = {(r["model_name"], r["model_version"]): r for r in evaluation.calibration_scores(spark, sf01).collect()}
    assert set(report) == set(conf)
    for k, r in report.items():
        assert r["samples"] == conf[k]["rows"]
        assert (r["tp"], r["fp"], r["tn"], r["fn"]) == (conf[k]["tp"], conf[k]["fp"], conf[k]["tn"], conf[k]["fn"])
        assert r["precision"] == pr[k]["precision"] and r["recall"] == pr[k]["recall"]
        assert r["auc"] == pytest.approx(auc[k]["auc"]) if auc[k]["auc"] is not None else r["auc"] is None
        for m in ("brier", "calibration_error", "reliability", "resolution"):
            assert r[m] == pytest.approx(cal[k][m]) if cal[k][m] is not None else r[m] is None
        assert r["rmse"] == pytest.approx(r["mse"] ** 0.5)


def _json_number(x: float) -> str:
    return repr(float(x))


def test_feature_store_append_adds_fresh_ids_and_json_numbers(spark, sf01, scratch):
    root = f"{scratch}/append_store/feature_values"
    added = store.feature_store_append(spark, sf01, store_root=root).toPandas()
    snap = features.team_feature_snapshot(spark, sf01, store_root=f"{scratch}/append_snap").toPandas()
    expected = sorted((r.team_id, r.feature_name, _json_number(r.feature_value)) for r in snap.itertuples())
    got = sorted((r.entity_id, r.feature_name, r.value) for r in added.itertuples())
    assert got == expected
    before = pq.read_table(f"{sf01}/feature_values.parquet")
    top = max(before.column("id").to_pylist())
    assert added["id"].min() > top and added["id"].is_unique
    assert set(added["entity_type"]) == {"team"} and set(added["feature_version"]) == {"1.0.0"}
    assert {pd.Timestamp(t).to_pydatetime().replace(tzinfo=None) for t in added["timestamp"]} == {dt.datetime(2025, 3, 1)}
    after = store.read_store(spark, root)
    assert after.count() == before.num_rows + len(added)


def test_feature_store_replace_drops_whole_groups(spark, sf01, scratch):
    root = f"{scratch}/replace_store/feature_values"
    after = store.feature_store_replace(spark, sf01, store_root=root).toPandas()
    before = pq.read_table(f"{sf01}/feature_values.parquet").to_pandas()
    batch = after[after["id"] > before["id"].max()]
    groups = set(zip(batch.feature_name, batch.feature_version, batch.entity_type))
    kept = before[[g not in groups for g in zip(before.feature_name, before.feature_version, before.entity_type)]]
    cols = ["id", "feature_name", "entity_id", "entity_type", "timestamp", "value", "feature_version"]
    assert len(batch) > 0
    assert rows_of(after[cols]) == rows_of(pd.concat([kept[cols], batch[cols]], ignore_index=True))


def test_feature_vectors_keep_order_and_nan_for_missing(spark, sf01):
    vec = training.feature_vectors(spark, sf01).toPandas()
    rows = training.training_set_build(spark, sf01).toPandas().set_index("game_id")
    for r in vec.itertuples():
        assert len(r.features) == 7
        src = rows.loc[r.game_id]
        for value, name in zip(r.features, training.MODEL_FEATURES):
            if src[name] is None or src[name] != src[name]:
                assert value != value
            else:
                assert value == pytest.approx(src[name])
        assert r.label == (1.0 if src["home_win"] else 0.0)


def test_probability_format_covers_every_stored_probability(spark, sf01):
    out = predictions.probability_format(spark, sf01)
    stored = read_table(spark, sf01, "game_predictions").filter(F.col("win_probability").isNotNull())
    assert out.count() == stored.count()
    assert out.filter(F.col("percentage").isNull() | F.col("decimal").isNull() | F.col("fraction").isNull()).count() == 0


def test_training_join_sees_only_earlier_snapshots(spark, sf01):
    joined = training.game_feature_training_join(spark, sf01).toPandas()
    games = read_table(spark, sf01, "games").toPandas().set_index("game_id")
    assert joined["game_id"].is_unique
    for r in joined.itertuples():
        g = games.loc[r.game_id]
        assert g["status"] == "final"
        assert r.point_diff == g["home_score"] - g["away_score"]
        assert bool(r.home_win) == (g["home_score"] > g["away_score"])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_training_join_matches_day_by_day_snapshots(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    games = pq.read_table(f"{data_dir}/games.parquet").to_pylist()
    teams = {t["team_id"] for t in pq.read_table(f"{data_dir}/teams.parquet").to_pylist()}
    start, end = dt.date(2024, 11, 4), dt.date(2025, 3, 1)
    scored = [g for g in games if g["status"] == "final" and g["home_score"] is not None
              and g["away_score"] is not None]
    sides = {}
    for g in scored:
        sides.setdefault(g["home_team"], []).append((g["date"], g["home_score"], g["away_score"]))
        sides.setdefault(g["away_team"], []).append((g["date"], g["away_score"], g["home_score"]))

    def snapshot(team, day):
        if team not in teams:
            return None
        window = [s for s in sides.get(team, []) if day - dt.timedelta(days=30) <= s[0] <= day]
        if not window:
            return None
        w = sum(1 for _, f, a in window if f > a)
        lost = sum(1 for _, f, a in window if f < a)
        return (w / (w + lost) if w + lost else 0.0), sum(f for _, f, _ in window) / len(window)

    expected = {}
    for g in scored:
        if not start <= g["date"] <= end:
            continue
        last = min(g["date"] - dt.timedelta(days=1), end)
        if last < start:
            continue
        row = {"home_advantage": 0.6}
        day = last
        while day >= start:
            h, a = snapshot(g["home_team"], day), snapshot(g["away_team"], day)
            if h and a:
                row.update(win_percentage_diff=h[0] - a[0], points_per_game_diff=h[1] - a[1],
                           predicted_home_score=h[1], predicted_away_score=a[1])
                break
            day -= dt.timedelta(days=1)
        expected[g["game_id"]] = row
    got = training.game_feature_training_join(spark, data_dir).toPandas().set_index("game_id")
    assert set(got.index) == set(expected)
    for gid, row in expected.items():
        for name in ("home_advantage", "win_percentage_diff", "points_per_game_diff", "predicted_home_score",
                     "predicted_away_score"):
            value = got.loc[gid, name]
            if name in row:
                assert value == pytest.approx(row[name]), (gid, name)
            else:
                assert value != value or value is None, (gid, name)


def test_custom_features_store_consistent_values(spark, sf01, scratch):
    from courtside.plans import custom

    added = custom.custom_features(spark, sf01, store_root=f"{scratch}/custom_store/feature_values").toPandas()
    before = pq.read_table(f"{sf01}/feature_values.parquet").to_pandas()
    assert added["id"].min() > before["id"].max() and added["id"].is_unique
    wide = added.pivot(index="entity_id", columns="feature_name", values="value").astype(float)
    net = features.net_rating(spark, sf01).toPandas().set_index("team_id")
    for team, row in wide.iterrows():
        assert row["net_rating"] == pytest.approx(net.loc[team, "net_rating"])
        assert row["net_rating"] == pytest.approx(row["points_per_game"] - row["team_defensive_rating"])
        total = row["wins"] + row["losses"]
        assert row["win_percentage"] == pytest.approx(row["wins"] / total if total else 0.0)
    stored = before[(before.feature_name == "net_rating") & (before.entity_type == "team")
                    & (before.feature_version == "1.0.0")].sort_values(["timestamp", "id"])
    newest = stored.groupby("entity_id").tail(1).set_index("entity_id")["value"]
    assert wide["net_rating_change"].notna().any()
    for team, row in wide.iterrows():
        prior = pd.to_numeric(newest.get(team), errors="coerce") if team in newest.index else float("nan")
        if prior == prior and "net_rating_change" in row and row["net_rating_change"] == row["net_rating_change"]:
            assert row["net_rating_change"] == pytest.approx(row["net_rating"] - prior)


def test_feature_store_replace_without_a_store_root_gives_the_same_store(spark, sf01, scratch):
    cols = ["id", "feature_name", "entity_id", "entity_type", "timestamp", "value", "feature_version"]
    fresh = store.feature_store_replace(spark, sf01).toPandas()
    rooted = store.feature_store_replace(spark, sf01, store_root=f"{scratch}/replace_again/feature_values").toPandas()
    assert rows_of(fresh[cols]) == rows_of(rooted[cols])


def test_training_join_search_window_does_not_change_results(spark, sf01, monkeypatch):
    cols = ["game_id", "win_percentage_diff", "points_per_game_diff", "predicted_home_score"]
    wide = training.game_feature_training_join(spark, sf01).toPandas()[cols]
    monkeypatch.setattr(training, "RECENT_DAYS", 1)
    narrow = training.game_feature_training_join(spark, sf01).toPandas()[cols]
    assert rows_of(narrow) == rows_of(wide)


def test_table_query_binds_parameters_over_registered_tables(spark, sf01):
    from courtside.plans import maintenance
    from tests.conftest import assert_same_rows, duck

    got = maintenance.table_query(spark, sf01)
    expected = duck(sf01).execute(maintenance.TABLE_QUERY_DEFAULT.replace(":status", "'final'")).df()
    assert_same_rows(got, expected)
    scheduled = maintenance.table_query(spark, sf01, args={"status": "scheduled"})
    assert scheduled.filter(F.col("avg_points").isNotNull()).count() == 0


def test_prediction_export_limit_keeps_the_earliest_games(spark, sf01, scratch):
    out = predictions.prediction_export(spark, sf01, limit=5, out_dir=f"{scratch}/export5").toPandas()
    games = pq.read_table(f"{sf01}/games.parquet").to_pandas().sort_values(["date", "game_id"]).head(5)
    assert sorted(out["game_id"]) == sorted(games["game_id"])
    assert all(len(d) == 10 and d[4] == "-" for d in out["date"])
