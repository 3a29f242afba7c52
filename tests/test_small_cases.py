"""Small hand-built inputs with known answers, including ties, nulls and repeated keys."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from courtside.functions import scalars
from courtside.operators.latest import latest_per_key, rows_at_max
from courtside.operators.metrics import exact_auc
from courtside.operators.ranking import assign_split, global_rank, group_rank, kfold_of_rank
from courtside.plans import evaluation, features, store
from courtside.plans.custom import TeamFeature, check_definitions, evaluate_team_features
from courtside.plans.store import as_of_values
from courtside.sources.sinks import upsert_by_key
from courtside.sources.tables import read_table

UTC = dt.timezone.utc


def test_calibration_scores_worked_example(spark):
    rows = []
    for p, positives in [(0.1, 2), (0.3, 4), (0.5, 5), (0.7, 7), (0.9, 9)]:
        rows += [("m", "1", f"g{p}-{i}", p, 1 if i < positives else 0) for i in range(10)]
    scored = spark.createDataFrame(rows, "model_name string, model_version string, game_id string, p double, y int")
    got = evaluation.calibration_metrics(scored).first()
    assert got["rows"] == 50
    assert got["brier"] == pytest.approx(0.194)
    # gaps 0.1, 0.1, 0, 0, 0 in five filled bins; the five empty bins count 0 in the mean over ten
    assert got["calibration_error"] == pytest.approx(0.02)
    assert got["reliability"] == pytest.approx(0.004)
    assert got["resolution"] == pytest.approx(0.0584)
    bins = evaluation.calibration_table(scored).orderBy("bin").collect()
    assert [b["count"] for b in bins] == [0, 10, 0, 10, 0, 10, 0, 10, 0, 10]
    assert bins[0]["mean_predicted"] == pytest.approx(0.05)
    assert bins[0]["fraction_positive"] == pytest.approx(27 / 50)


def test_calibration_rescales_out_of_range_and_nulls_constant_models(spark):
    scored = spark.createDataFrame(
        [("wide", "1", "a", -1.0, 0), ("wide", "1", "b", 3.0, 1), ("flat", "1", "c", 2.0, 1), ("flat", "1", "d", 2.0, 0)],
        "model_name string, model_version string, game_id string, p double, y int",
    )
    got = {r["model_name"]: r for r in evaluation.calibration_metrics(scored).collect()}
    assert got["wide"]["brier"] == pytest.approx(0.0)
    assert got["flat"]["brier"] is None


def test_exact_auc_counts_ties_as_half(spark):
    df = spark.createDataFrame(
        [("a", 0.9, 1), ("a", 0.5, 1), ("a", 0.5, 0), ("a", 0.1, 0), ("a", 1.7, 0), ("b", 0.3, 1)],
        "m string, s double, y int",
    )
    got = {r["m"]: r for r in exact_auc(df, ["m"], "s", "y").collect()}
    # positives 0.9, 0.5; negatives 0.5, 0.1, 1.7: pairs won 0.9>0.5, 0.9>0.1, 0.5>0.1, tie 0.5=0.5
    assert got["a"]["auc"] == pytest.approx(3.5 / 6)
    assert got["b"]["auc"] is None and got["b"]["negatives"] == 0


def test_exact_auc_ignores_partitioning(spark):
    rows = [("m", float((i * 37) % 101) / 100, i % 3 == 0) for i in range(500)]
    df = spark.createDataFrame(rows, "m string, s double, pos boolean").withColumn("y", F.col("pos").cast("int"))
    pos = [s for _, s, p in rows if p]
    neg = [s for _, s, p in rows if not p]
    brute = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg) / (len(pos) * len(neg))
    for parts in (1, 7):
        got = exact_auc(df.repartition(parts), ["m"], "s", "y", buckets=16).first()["auc"]
        assert got == pytest.approx(brute)


def test_confusion_and_precision_recall(spark):
    scored = spark.createDataFrame(
        [("m", "1", 0.8, 1), ("m", "1", 0.6, 0), ("m", "1", 0.4, 1), ("m", "1", 0.5, 0), ("one", "1", 0.9, 1)],
        "model_name string, model_version string, p double, y int",
    )
    got = {r["model_name"]: r for r in evaluation.precision_recall_of(scored).collect()}
    m = got["m"]
    assert (m["tp"], m["fp"], m["tn"], m["fn"]) == (1, 1, 1, 1)
    assert m["precision"] == pytest.approx(0.5) and m["recall"] == pytest.approx(0.5)
    assert got["one"]["precision"] is None and got["one"]["recall"] is None


def test_probability_formats(spark):
    df = spark.createDataFrame([(p,) for p in [0.29, 0.5, 1.0, 0.125, 0.75, 0.0, 0.615, 1.2]], "p double")
    got = {
        r["p"]: (r["pct"], r["dec"], r["frac"])
        for r in df.select(
            "p", scalars.probability_percentage("p").alias("pct"), scalars.probability_decimal("p").alias("dec"),
            scalars.probability_fraction("p").alias("frac"),
        ).collect()
    }
    assert got[0.29] == ("28%", "0.29", "2/7")
    assert got[0.5] == ("50%", "0.5", "1/2")
    assert got[1.0] == ("100%", "1", "1/1")
    assert got[0.125][1] == "0.12"
    assert got[0.75] == ("75%", "0.75", "3/4")
    assert got[0.0] == ("0%", "0", "0/1")
    assert got[0.615][1] == "0.61"
    assert got[1.2][0] == "120%"


def test_confidence_tiers_and_winner(spark):
    df = spark.createDataFrame(
        [(0.75, None), (0.74, 1.0), (0.6, -2.0), (0.2, None), (None, None), (0.5, None)], "p double, s double"
    )
    got = df.select(
        "p", scalars.confidence_tier("p").alias("tier"),
        scalars.confidence_tier("p", symmetric=True).alias("sym"),
        scalars.pick_winner("s", "p", F.lit("H"), F.lit("A")).alias("w"),
        scalars.pick_winner("s", "p", F.lit("H"), F.lit("A"), inclusive=True).alias("wi"),
    ).collect()
    tiers = [(r["tier"], r["sym"], r["w"], r["wi"]) for r in got]
    assert tiers == [
        ("High", "High", "H", "H"), ("Medium", "Medium", "H", "H"), ("Medium", "Medium", "A", "A"),
        ("Low", "High", "A", "A"), (None, None, None, None), ("Low", "Low", "A", "H"),
    ]


def test_value_decode_kinds(spark):
    values = ["71.25", "12", "-3", "1e-07", "[1, 0]", '{"a": 1}', "W3", "null", "true", None, "1.", "99999999999999999999"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    kinds = [r[0] for r in df.select(scalars.decode_value_kind("v")).collect()]
    assert kinds == ["float", "integer", "integer", "text", "json", "json", "text", "text", "text", None, "float",
                     "text"]


def test_version_order_is_numeric(spark):
    df = spark.createDataFrame([("1.2.0",), ("1.10.0",), ("1.9",), ("2",)], "v string")
    top = df.orderBy(scalars.version_key("v").desc()).first()[0]
    order = [r[0] for r in df.orderBy(scalars.version_key("v")).collect()]
    assert top == "2" and order == ["1.2.0", "1.9", "1.10.0", "2"]


def test_latest_per_key_and_ties_at_max(spark):
    ts = [dt.datetime(2024, 1, d, tzinfo=UTC) for d in (1, 2, 3)]
    df = spark.createDataFrame(
        [("k", ts[0], 1, "old"), ("k", ts[2], 2, "new"), ("k", ts[2], 3, "newer-id"), ("j", ts[1], 4, "only")],
        "key string, t timestamp, id int, v string",
    )
    latest = {r["key"]: r["v"] for r in latest_per_key(df, ["key"], ["t", "id"]).collect()}
    assert latest == {"k": "newer-id", "j": "only"}
    at_max = sorted(r["v"] for r in rows_at_max(df, ["key"], "t").collect())
    assert at_max == ["new", "newer-id", "only"]


def test_upsert_is_idempotent_and_last_row_wins(spark):
    old = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    batch = spark.createDataFrame([("b", 20, 1), ("b", 21, 2), ("c", 3, 1)], "k string, v int, seq int")
    ordered = upsert_by_key(old.withColumn("seq", F.lit(0)), batch, ["k"], ["seq"])
    assert sorted(map(tuple, ordered.collect())) == [("a", 1, 0), ("b", 21, 2), ("c", 3, 1)]
    twice = upsert_by_key(ordered, batch, ["k"], ["seq"])
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, ordered.collect()))


def test_as_of_lookup_sees_no_future_value(spark):
    hist = spark.createDataFrame(
        [(1, "t", dt.datetime(2023, m, 1, tzinfo=UTC), v) for m, v in [(1, "10"), (2, "15"), (3, "20")]]
        + [(9, "t", dt.datetime(2023, 2, 15, 0, 0, 1, tzinfo=UTC), "late")],
        "id long, entity_id string, timestamp timestamp, value string",
    )
    probes = spark.createDataFrame(
        [("p1", "t", dt.datetime(2023, 2, 15, tzinfo=UTC)), ("p2", "t", dt.datetime(2022, 12, 1, tzinfo=UTC)),
         ("p3", "t", dt.datetime(2023, 3, 1, tzinfo=UTC)), ("p4", "u", dt.datetime(2023, 3, 1, tzinfo=UTC))],
        "probe string, entity_id string, probe_time timestamp",
    )
    got = {r["probe"]: (r["_seen"]["value"] if r["_seen"] else None) for r in as_of_values(hist, probes).collect()}
    assert got == {"p1": "15", "p2": None, "p3": "20", "p4": None}


def test_exact_split_sizes_under_any_partitioning(spark):
    df = spark.range(100).select(F.col("id").cast("string").alias("game_id"))
    for parts in (1, 5, 13):
        ranked = global_rank(df.repartition(parts), [F.md5(F.concat(F.lit("42:"), "game_id")), "game_id"])
        split = assign_split(ranked)
        sizes = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
        assert sizes == {"train": 70, "val": 15, "test": 15}
        assert split.select("game_id").distinct().count() == 100


def test_group_rank_splits_a_hot_group(spark):
    rows = [("hot", i) for i in range(300)] + [("cold", i) for i in range(5)]
    df = spark.createDataFrame(rows, "g string, v int").repartition(6)
    ranked = group_rank(df, ["g"], ["v"], "r")
    got = {(r["g"], r["v"]): (r["r"], r["_n"]) for r in ranked.collect()}
    assert got[("hot", 0)] == (0, 300) and got[("hot", 299)] == (299, 300)
    assert got[("cold", 4)] == (4, 5)
    assert sorted(r for (g, _), (r, _) in got.items() if g == "hot") == list(range(300))


def test_kfold_sizes_first_remainder_folds_larger(spark):
    df = spark.range(23).withColumn("n", F.lit(23))
    folds = df.select(kfold_of_rank(F.col("id"), F.col("n"), 5).alias("fold")).groupBy("fold").count()
    assert sorted((r["fold"], r["count"]) for r in folds.collect()) == [(0, 5), (1, 5), (2, 5), (3, 4), (4, 4)]


def _games(spark, rows):
    return spark.createDataFrame(
        rows, "game_id string, home_team string, away_team string, date date, home_score int, away_score int, status string"
    )


def test_team_snapshot_counts_ties_as_neither_and_skips_unscored(spark):
    d = dt.date(2025, 2, 20)
    games = _games(spark, [
        ("g1", "A", "B", d, 70, 60, "final"),
        ("g2", "A", "B", d, 65, 65, "final"),          # level: neither a win nor a loss
        ("g3", "B", "A", d, None, 50, "final"),        # a final without both scores is not scored
        ("g4", "A", "X", d, 80, 90, "final"),          # opponent outside teams still counts for A
        ("g5", "A", "B", dt.date(2025, 3, 5), 99, 0, "scheduled"),
        ("g6", "A", "B", dt.date(2024, 12, 1), 99, 0, "final"),  # outside the lookback
    ])
    teams = spark.createDataFrame([("A",), ("B",), ("C",)], "team_id string")
    wide = {r["team_id"]: r for r in features.team_snapshot_wide(games, teams, "2025-03-01", 30).collect()}
    assert set(wide) == {"A", "B"}
    assert (wide["A"]["wins"], wide["A"]["losses"]) == (1.0, 1.0)
    assert wide["A"]["points_per_game"] == pytest.approx((70 + 65 + 80) / 3)
    assert wide["B"]["win_percentage"] == pytest.approx(0.0)


def test_heuristic_matchup_worked_example(spark):
    df = spark.createDataFrame([(75.5, 70.2)], "h double, a double")
    row = df.select(scalars.heuristic_spread("h", "a").alias("s")).select(
        "s", scalars.logistic_probability("s").alias("p")
    ).first()
    assert row["s"] == pytest.approx(8.8)
    assert row["p"] == pytest.approx(1 / (1 + math.exp(-0.2 * 8.8)))


def test_user_features_build_on_earlier_ones(spark):
    d = dt.date(2025, 2, 1)
    games = _games(spark, [("g1", "A", "B", d, 80, 70, "final"), ("g2", "B", "A", d, 75, 60, "final")])
    teams = spark.createDataFrame([("A",), ("B",)], "team_id string")
    feats = [
        TeamFeature("scored", aggregate=F.avg("team_score")),
        TeamFeature("allowed", aggregate=F.avg("opponent_score")),
        TeamFeature("margin", derived=F.col("scored") - F.col("allowed"), inputs=("scored", "allowed")),
    ]
    got = {r["team_id"]: r["margin"] for r in evaluate_team_features(games, teams, feats).collect()}
    assert got == {"A": pytest.approx(-2.5), "B": pytest.approx(2.5)}
    with pytest.raises(ValueError):
        check_definitions([TeamFeature("x", derived=F.col("y"), inputs=("y",))])


def test_rows_are_kept_whole_with_odd_values(spark):
    rows = [Row(model_name="m", model_version="1", p=p, y=y) for p, y in [(0.0, 0), (1.0, 1), (0.5, 1), (0.5, 0)]]
    scored = spark.createDataFrame(rows)
    c = evaluation.confusion(scored).first()
    assert c["rows"] == 4 and c["tp"] + c["fp"] + c["tn"] + c["fn"] == 4


def test_snapshot_upsert_rewrites_only_touched_days(spark, scratch):
    from courtside.sources.sinks import upsert_partitions
    from courtside.sources.tables import SCHEMAS

    schema = SCHEMAS["team_features"]
    root = f"{scratch}/team_features_upsert"
    d1, d2 = dt.date(2025, 2, 1), dt.date(2025, 2, 2)
    keys = ["team_id", "feature_date", "feature_name", "lookback_days"]
    first = spark.createDataFrame([("A", d1, "wins", 30, 1.0), ("B", d1, "wins", 30, 2.0)], schema)
    upsert_partitions(first, root, schema, keys, "feature_date", f"{scratch}/stage1")
    second = spark.createDataFrame([("A", d2, "wins", 30, 3.0)], schema)
    upsert_partitions(second, root, schema, keys, "feature_date", f"{scratch}/stage2")
    fix = spark.createDataFrame([("B", d1, "wins", 30, 5.0)], schema)
    out = upsert_partitions(fix, root, schema, keys, "feature_date", f"{scratch}/stage3")
    got = sorted((r["team_id"], r["feature_date"], r["feature_value"]) for r in out.collect())
    assert got == [("A", d1, 1.0), ("A", d2, 3.0), ("B", d1, 5.0)]
    before = sorted(map(tuple, out.collect()))
    again = upsert_partitions(fix, root, schema, keys, "feature_date", f"{scratch}/stage4")
    assert sorted(map(tuple, again.collect())) == before


def test_running_sums_cross_sort_partitions(spark):
    rows = [("hot", i, i % 7) for i in range(400)] + [("cold", i, 1) for i in range(3)]
    df = spark.createDataFrame(rows, "g string, v int, x long").repartition(5)
    ranked = group_rank(df, ["g"], ["v"], "r", running=["x"])
    got = {(r["g"], r["v"]): r["running_x"] for r in ranked.collect()}
    total = 0
    for i in range(400):
        total += i % 7
        assert got[("hot", i)] == total
    assert got[("cold", 2)] == 3


def test_degradation_alert_fires_on_a_bad_month(spark):
    games, preds = [], []
    for i in range(60):
        day = dt.date(2025, 1, 1) + dt.timedelta(days=i)
        games.append((f"g{i}", "H", "A", day, 80, 70, "final"))
        # right for the first 40 days, wrong for the last 20
        preds.append((i, "m", "1", f"g{i}", "H", "A", 0.9 if i < 40 else 0.1, None, day,
                      dt.datetime(2025, 1, 1, tzinfo=UTC)))
    g = _games(spark, games).withColumn("season", F.lit(2025)).withColumn("conference_game", F.lit(False))
    p = spark.createDataFrame(preds, "prediction_id long, model_name string, model_version string, game_id string, "
                                     "home_team string, away_team string, win_probability double, "
                                     "predicted_spread double, prediction_date date, created_at timestamp")
    out = {r["date"]: r for r in evaluation.degradation_alerts(p, g).collect()}
    assert out[dt.date(2025, 1, 30)]["window_accuracy"] == pytest.approx(1.0)
    assert not out[dt.date(2025, 1, 30)]["alert"]
    last = out[dt.date(2025, 3, 1)]
    assert last["window_games"] == 30 and last["window_accuracy"] == pytest.approx(10 / 30)
    assert last["overall_accuracy"] == pytest.approx(40 / 60) and last["alert"]


def test_subset_rows_add_up_to_all_games(spark, sf01):
    out = evaluation.accuracy_by_subset(spark, sf01).toPandas()
    for (model, version), part in out.groupby(["model_name", "model_version"]):
        total = part[part["subset"] == "all"]["rows"].iloc[0]
        for subset, rows in part[part["subset"] != "all"].groupby("subset")["rows"].sum().items():
            assert rows == total, (model, version, subset)


def test_ensemble_of_constant_members(spark):
    from courtside.plans.predictions import ensemble_of

    ts = dt.datetime(2025, 1, 1, tzinfo=UTC)
    rows = [(1, "a", "g1", 0.5, ts), (2, "b", "g1", 0.6, ts), (3, "c", "g1", 0.7, ts),
            (4, "a", "g2", 0.2, ts), (5, "b", "g2", 0.9, ts)]
    preds = spark.createDataFrame(rows, "prediction_id long, model_name string, game_id string, "
                                        "win_probability double, created_at timestamp")
    got = {r["game_id"]: r for r in ensemble_of(preds, {"a": 0.2, "b": 0.3, "c": 0.5}).collect()}
    assert got["g1"]["average"] == pytest.approx(0.6) and got["g1"]["weighted"] == pytest.approx(0.63)
    assert got["g1"]["maximum"] == pytest.approx(0.7) and got["g1"]["median_low"] == pytest.approx(0.6)
    # two members: the lower of the middle pair, weights renormalised over the members present
    assert got["g2"]["median_low"] == pytest.approx(0.2)
    assert got["g2"]["weighted"] == pytest.approx((0.2 * 0.2 + 0.3 * 0.9) / 0.5)


def test_graded_tiers_and_a_model_without_matched_games(spark, scratch):
    from courtside.sources.tables import SCHEMAS

    folder = f"{scratch}/tiny_league"
    day, ts = dt.date(2025, 2, 1), dt.datetime(2025, 2, 2, tzinfo=UTC)
    games = [("g1", "H", "A", day, 70, 60, "final"), ("g2", "H", "A", day, 60, 70, "final"),
             ("g3", "H", "A", day, 65, 65, "final"), ("g4", "H", "A", day, None, None, "scheduled")]
    g = spark.createDataFrame(games, "game_id string, home_team string, away_team string, date date, "
                                     "home_score int, away_score int, status string")
    g.select(*[F.col(f.name).cast(f.dataType) if f.name in g.columns else F.lit(None).cast(f.dataType).alias(f.name)
               for f in SCHEMAS["games"].fields]).write.parquet(f"{folder}/games.parquet")
    preds = [(1, "m", "1", "g1", "H", "A", 0.8), (2, "m", "1", "g2", "H", "A", 0.65),
             (3, "m", "1", "g3", "H", "A", 0.3), (4, "idle", "1", "g4", "H", "A", 0.9)]
    p = spark.createDataFrame(preds, "prediction_id long, model_name string, model_version string, game_id string, "
                                     "home_team string, away_team string, win_probability double")
    p.select(*[F.col(f.name).cast(f.dataType) if f.name in p.columns else
               (F.lit(ts) if f.name == "created_at" else F.lit(None)).cast(f.dataType).alias(f.name)
               for f in SCHEMAS["game_predictions"].fields]).write.parquet(f"{folder}/game_predictions.parquet")
    got = {(r["model_name"], r["confidence_level"]): (r["correct"], r["total"], r["accuracy"])
           for r in evaluation.accuracy_by_confidence(spark, folder).collect()}
    # g1 right (High), g2 wrong (Medium), g3 level so a miss (Low); the idle model has no final game.
    assert got[("m", None)] == (1, 3, pytest.approx(1 / 3))
    assert got[("m", "High")] == (1, 1, 1.0) and got[("m", "Medium")] == (0, 1, 0.0)
    assert got[("m", "Low")] == (0, 1, 0.0)
    assert got[("idle", None)] == (0, 0, 0.0)


def test_versions_compare_every_part(spark):
    rows = spark.createDataFrame([(v,) for v in ("1.0.0.0.2", "1.0.0.0.10", "1.0", "1.2.0", "1.10.0")], "v string")
    assert [r.v for r in rows.orderBy(scalars.version_key("v")).collect()] == ["1.0", "1.0.0.0.2", "1.0.0.0.10", "1.2.0", "1.10.0"]


def test_as_of_sees_values_of_the_same_day(spark):
    history = spark.createDataFrame([(1, "a", "2025-01-01 09:00:00", "x"), (2, "a", "2025-01-01 13:00:00", "y"), (3, "a", "2024-12-30 00:00:00", "w")],
                                    "id long, entity_id string, t string, value string").withColumn("timestamp", F.to_timestamp("t"))
    probes = spark.createDataFrame([("2025-01-01 12:00:00",), ("2025-01-01 00:00:00",), ("2025-01-02 00:00:00",), ("2024-01-01 05:00:00",)], "p string").select(
        F.lit("a").alias("entity_id"), F.to_timestamp("p").alias("probe_time"), "p")
    seen = {r.p: r._seen and r._seen.value for r in store.as_of_values(history, probes).collect()}
    assert seen == {"2025-01-01 12:00:00": "x", "2025-01-01 00:00:00": "w", "2025-01-02 00:00:00": "y", "2024-01-01 05:00:00": None}


def test_text_with_a_final_line_break_stays_text(spark):
    rows = spark.createDataFrame([("12\n",), ("1.5\n",), ("12",)], "v string")
    assert [r[0] for r in rows.select(scalars.decode_value_kind("v")).collect()] == ["text", "text", "integer"]


def test_as_of_values_of_every_series_of_an_entity(spark):
    at = lambda day, hour=0: dt.datetime(2025, 1, day, hour, tzinfo=dt.timezone.utc)
    history = spark.createDataFrame(
        [(1, "t", "wins", at(1), "1"), (2, "t", "wins", at(3, 6), "2"), (3, "t", "losses", at(3, 8), "5"), (4, "u", "wins", at(1), None)],
        "id long, team string, name string, timestamp timestamp, value string")
    probes = spark.createDataFrame(
        [(1, "t", at(2, 9)), (2, "t", at(3, 7)), (3, "t", at(3, 9)), (4, "t", at(3, 9)), (5, "u", at(2)), (6, "v", at(2))], "p int, team string, at timestamp")
    seen = store.as_of_values(history, probes, "team", "at", ["name"]).filter("_seen is not null").collect()
    assert sorted((r.p, r.name, r._seen.value) for r in seen if r.p != 5) == [
        (1, "wins", "1"), (2, "wins", "2"), (3, "losses", "5"), (3, "wins", "2"), (4, "losses", "5"), (4, "wins", "2")]
    assert [(r.name, r._seen.value) for r in seen if r.p == 5] == [("wins", None)]


def test_more_stored_values_are_compared_in_more_tasks(spark, sf01, monkeypatch):
    monkeypatch.setattr(store, "SEEN_ROWS", 1_000)
    rows = read_table(spark, sf01, "feature_values").filter("timestamp <= timestamp'2024-07-01 00:00:00'").count()
    assert rows > 20_000
    assert store.feature_values_seen(spark, sf01).rdd.getNumPartitions() > rows // 1_000
