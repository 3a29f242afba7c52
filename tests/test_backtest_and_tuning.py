"""The replay of predictions against the feed cut off at each moment, and the search over settings."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from courtside.plans import backtest, tuning
from courtside.plans.loads import newest_feed_games
from courtside.plans.models import home_probability, load_model, score_with
from courtside.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_predictions_use_only_what_the_feed_had_said(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    found = {r.game_id: r for r in backtest.heuristic_backtest(spark, data_dir).collect()}
    games = {r.game_id: r for r in read_table(spark, data_dir, "games").collect()}
    final = {k: g for k, g in games.items() if g.status == "final" and g.home_score is not None and g.away_score is not None}
    assert found.keys() == final.keys() and any(r.correct is not None for r in found.values())
    raw = read_table(spark, data_dir, "raw_games")
    days = sorted({g.date for g in final.values()})
    for day in days[:: max(1, len(days) // 3)]:
        known = newest_feed_games(raw.filter(F.col("collected_at") <= F.lit(dt.datetime(day.year, day.month, day.day, 12, tzinfo=dt.timezone.utc)))).collect()
        scores: dict[str, list[int]] = {}
        for g in known:
            if g.status == "final" and g.home_score is not None and g.away_score is not None and 1 <= (day - g.date).days <= 30:
                scores.setdefault(g.home_team, []).append(g.home_score)
                scores.setdefault(g.away_team, []).append(g.away_score)
        for game_id, game in final.items():
            if game.date == day:
                home, away = (sum(x) / len(x) if (x := scores.get(t)) else None for t in (game.home_team, game.away_team))
                r = found[game_id]
                assert r.home_points_per_game == pytest.approx(home) and r.away_points_per_game == pytest.approx(away)
                assert (r.predicted_spread is None) == (home is None or away is None) == (r.correct is None)
                if r.correct is not None:
                    assert r.predicted_spread == pytest.approx(home - away + 3.5)
                    assert r.correct == ((home - away + 3.5 >= 0) == (game.home_score > game.away_score))


def test_the_chosen_setting_is_saved_and_graded_on_test_games(spark, sf01, scratch):
    path = f"{scratch}/tuning"
    rows = tuning.hyperparameter_search(spark, sf01, {"learning_rate": (0.1,), "depth": (1, 2)}, path).collect()
    chosen = [r for r in rows if r.chosen]
    assert len(rows) == 2 and len(chosen) == 1 and chosen[0].val_brier == min(r.val_brier for r in rows)
    assert all(r.test_brier is None for r in rows if not r.chosen)
    model, info = load_model(f"{path}/chosen")
    assert info["hyperparameters"]["max_depth"] == chosen[0].depth and info["features"]
    test = spark.read.parquet(f"{path}/training_set").filter("split = 'test'")
    assert tuning.grades(home_probability(score_with(model, info, test))) == pytest.approx((chosen[0].test_accuracy, chosen[0].test_brier))
