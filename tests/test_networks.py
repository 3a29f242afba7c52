"""Networks trained side by side against MLlib's own trainer."""

from __future__ import annotations

import random

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.sql import functions as F

from courtside.plans import models, networks

FEATURES = ["strength", "form"]


@pytest.fixture
def games(spark, monkeypatch):
    """Made-up games of three months; some lack a feature."""
    monkeypatch.setitem(models.WIN_MODEL_DEFAULTS, "neural_network", {"hidden_layers": [5, 4], "max_iter": 12})
    draw = random.Random(7)
    rows = [(f"g{i}", i % 3, draw.gauss(0, 3), None if i % 11 == 0 else draw.gauss(70, 9)) for i in range(600)]
    return spark.createDataFrame([(*r, float(r[2] + draw.gauss(0, 2) > 0)) for r in rows], "game_id string, month int, strength double, form double, label double")


def probabilities(model, rows):
    return {r.game_id: r.win_probability for r in models.home_probability(model.transform(rows)).collect()}


def test_networks_equal_those_of_mllib(games):
    found = models.fit_before(games, "month", [1, 2], "neural_network", FEATURES)
    for month, model in zip([1, 2], found):
        # one block holds all games, so each counts the same
        plain = MultilayerPerceptronClassifier(layers=[2, 5, 4, 2], maxIter=12, seed=models.SEED, blockSize=1000)
        before = games.filter(F.col("month") < month).coalesce(1)
        expected = Pipeline(stages=[*models._prep_stages(FEATURES, True), plain]).fit(before)
        assert probabilities(model, games) == pytest.approx(probabilities(expected, games), abs=1e-3)


def test_more_networks_take_no_more_passes(games, monkeypatch):
    passes, real = [], networks._sums
    monkeypatch.setattr(networks, "_sums", lambda rows, sizes, points, scalings: passes.append(len(points)) or real(rows, sizes, points, scalings))
    models.fit_before(games, "month", [1, 2, 3], "neural_network", FEATURES)
    assert passes[0] == 3 and len(passes) < 2 * 12


def test_unseen_games_change_no_digit(games):
    turned = games.withColumn("label", F.when(F.col("month") > 0, 1 - F.col("label")).otherwise(F.col("label")))
    first, second = (models.fit_before(rows, "month", [1, 2], "neural_network", FEATURES) for rows in (games, turned))
    assert first[0].stages[-1].weights == second[0].stages[-1].weights
    assert first[1].stages[-1].weights != second[1].stages[-1].weights
