"""Ratings, histories, provenance and recalibration against direct solutions on small tables made up for these tests."""

from __future__ import annotations

import datetime as dt
import json

import numpy as np
import pandas as pd
import pytest

from courtside.plans import history, provenance, ratings, recalibration
from courtside.sources.tables import SCHEMAS
from tests.conftest import assert_same_rows, duck

RNG = np.random.default_rng(8)


def league(spark, teams: int = 9, games: int = 120):
    """A made-up league with two games on some days, level scores, missing scores and a postponed game."""
    rows = []
    for i in range(games):
        home, away = RNG.choice(teams, 2, replace=False)
        scores = (None, None) if i % 17 == 3 else (int(RNG.integers(50, 90)), int(RNG.integers(50, 90)))
        if i % 13 == 5 and scores[0]:
            scores = (scores[0], scores[0])
        rows.append((f"g{RNG.integers(1 << 40)}", f"t{home}", f"t{away}", dt.date(2024, 1, 1) + dt.timedelta(days=i // 4), *scores,
                     "postponed" if i % 29 == 1 else "final", 2024 if i < 70 else 2025))
    names = "game_id string, home_team string, away_team string, date date, home_score int, away_score int, status string, season int"
    return spark.createDataFrame(rows, names), pd.DataFrame(rows, columns=[x.split()[0] for x in names.split(", ")])


def test_elo_equals_walking_through_the_days(spark):
    games, table = league(spark)
    rating, want = dict.fromkeys({*table.home_team, *table.away_team}, 1500.0), {}
    for _, day in table.groupby("date"):
        change = dict.fromkeys(rating, 0.0)
        for g in day.itertuples():
            chance = 1 / (1 + 10 ** (-(rating[g.home_team] - rating[g.away_team] + 400 * np.log10(1.5)) / 400))
            want[g.game_id] = rating[g.home_team], rating[g.away_team], chance
            if g.status == "final" and not np.isnan(g.home_score):
                gain = 20 * ((np.sign(g.home_score - g.away_score) + 1) / 2 - chance)
                change[g.home_team] += gain
                change[g.away_team] -= gain
        rating = {t: rating[t] + change[t] for t in rating}
    found = {r.game_id: (r.home_rating, r.away_rating, r.home_win_probability) for r in ratings.elo_of(games).collect()}
    assert found.keys() == want.keys()
    assert all(found[g] == pytest.approx(want[g], abs=1e-6) for g in want)
    assert np.mean(list(rating.values())) == pytest.approx(1500)
    assert ratings.elo_of(games.limit(0)).count() == 0


def test_adjusted_ratings_equal_the_direct_solution(spark):
    games, table = league(spark)
    found = {(r.season, r.team_id): r for r in ratings.adjusted_ratings_of(games).collect()}
    count = 0
    for season, part in table[(table.status == "final") & table.home_score.notna()].groupby("season"):
        teams = sorted({*part.home_team, *part.away_team})
        mean = np.mean([*part.home_score, *part.away_score])
        lines, scores, faced = [], [], {t: [] for t in teams}
        for g in part.itertuples():
            for own, other, score, edge in ((g.home_team, g.away_team, g.home_score, 1.75), (g.away_team, g.home_team, g.away_score, -1.75)):
                line = np.zeros(2 * len(teams))
                line[teams.index(own)], line[len(teams) + teams.index(other)] = 1, -1
                lines.append(line)
                scores.append(score - mean - edge)
                faced[own].append(teams.index(other))
        best = np.linalg.lstsq(np.vstack([lines, np.eye(2 * len(teams))]), np.append(scores, np.zeros(2 * len(teams))), rcond=None)[0]
        offence, defence = mean + best[: len(teams)], mean - best[len(teams) :]
        for i, team in enumerate(teams):
            r = found[season, team]
            assert r.games == len(faced[team])
            assert (r.adjusted_offence, r.adjusted_defence, r.opponent_offence, r.opponent_defence) == pytest.approx(
                (offence[i], defence[i], offence[faced[team]].mean(), defence[faced[team]].mean()), abs=0.005)
            count += 1
    assert count == len(found)
    assert ratings.adjusted_ratings_of(games.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (history.team_momentum, history.TEAM_MOMENTUM_SQL), (provenance.features_at_prediction, provenance.FEATURES_AT_PREDICTION_SQL),
    (provenance.feature_recompute_plan, provenance.FEATURE_RECOMPUTE_PLAN_SQL)], ids=lambda x: getattr(x, "__name__", ""))
def test_jobs_match_sql(spark, data_root, folder, job, sql):
    assert_same_rows(job(spark, f"{data_root}/{folder}"), duck(f"{data_root}/{folder}").execute(sql).df())


def test_cut_histories_give_the_same_values(spark, monkeypatch):
    monkeypatch.setattr(history, "PIECE_GAMES", 7)
    rows = spark.createDataFrame([(f"t{i % 3 // 2}", i * 37 % 100, i) for i in range(100)], "team_id string, at int, x int")
    last_three = lambda h: h["x"].rolling(3, min_periods=1).sum()
    whole, cut = (sorted(map(tuple, history.over_history(rows, last_three, "total", order=["at"], memory=m).collect())) for m in (None, 2))
    assert whole == cut and len(cut) == 100
    names = history.over_history(rows, lambda h: [f"{k} of {len(h)}" for k in range(len(h))], "place", "string", order=["at"]).collect()
    assert {r.place for r in names if r.team_id == "t1"} == {f"{k} of 33" for k in range(33)}


def catalog(spark, needs: dict[str, list[str]]):
    stamp = dt.datetime(2025, 1, 1)
    return spark.createDataFrame([(k, "1", json.dumps({"dependencies": [f"{x}@1" for x in v]}), stamp) for k, v in needs.items()], SCHEMAS["feature_metadata"])


def test_dependencies_are_followed_and_circles_fail(spark):
    closure = provenance.dependency_closure(catalog(spark, {"a": ["b", "c"], "b": ["c"], "c": ["d"], "x": []})).collect()
    assert {(r.feature, r.needs, r.distance) for r in closure} == {
        ("a@1", "b@1", 1), ("a@1", "c@1", 2), ("a@1", "d@1", 3), ("b@1", "c@1", 1), ("b@1", "d@1", 2), ("c@1", "d@1", 1)}
    with pytest.raises(ValueError, match="depends on itself"):
        provenance.dependency_closure(catalog(spark, {"a": ["b"], "b": ["c"], "c": ["b"]}))
    assert provenance.dependency_closure(catalog(spark, {"a": []})).count() == 0


def test_recalibration_is_the_closest_rising_function(spark):
    p = np.round(RNG.uniform(-0.05, 1.05, 300), 2)
    y = (RNG.uniform(size=300) < p).astype(int)
    scored = spark.createDataFrame([("m", "1", float(a), int(b)) for a, b in zip(p, y)], "model_name string, model_version string, p double, y int")
    asked = sorted({*p.tolist(), -1.0, 2.0, 0.123, 0.5555})
    wanted = spark.createDataFrame([("m", "1", f"g{i}", x) for i, x in enumerate(asked)] + [("other", "1", "g", 0.5)],
                                   "model_name string, model_version string, game_id string, win_probability double")
    found = {r.win_probability: r.calibrated_probability for r in recalibration.recalibrate(wanted, scored).collect()}
    assert len(found) == len(asked)
    # the closest rising function at a point: the greatest, over all lower ends, of the least mean from there to any higher end
    points = np.unique(p)
    sums, counts = np.array([y[p == x].sum() for x in points]), np.array([(p == x).sum() for x in points])
    mean = lambda i, j: sums[i : j + 1].sum() / counts[i : j + 1].sum()
    fit = [max(min(mean(i, j) for j in range(k, len(points))) for i in range(k + 1)) for k in range(len(points))]
    assert [found[x] for x in asked] == pytest.approx(np.interp(asked, points, fit).tolist(), abs=1e-9)


def test_real_predictions_stay_in_order(spark, sf01):
    rows = recalibration.recalibrated_predictions(spark, sf01).toPandas()
    assert len(rows) and rows["calibrated_probability"].between(0, 1).all()
    for _, part in rows.groupby(["model_name", "model_version"]):
        assert part.sort_values("win_probability")["calibrated_probability"].is_monotonic_increasing
