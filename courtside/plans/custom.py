"""User-defined team features, evaluated for every team at once and stored.

A feature is either an *aggregate* over a team's scored games (one row per
game and side, see ``features.team_games``) or a *derived* expression over
features defined before it.  All aggregates of a set are computed in one
grouped aggregate (combined map-side, one shuffle by team), and derived
features are added as chained column expressions, so a whole catalogue of
features costs one pass over the games.  Features may also read the newest
*stored* value of another feature (``stored_<name>`` columns), which lets a
feature describe change against what was stored before.

A derived feature naming an input that is not defined earlier in the list is
an error raised before any data is read.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators.latest import latest_per_key
from courtside.plans.features import AS_OF, _date, scored_games, team_games
from courtside.plans.store import UTC, append_to_store, next_id, read_store, store_for_append, store_rows
from courtside.functions.scalars import numeric_value
from courtside.sources.tables import read_table


@dataclass(frozen=True)
class TeamFeature:
    """One team feature: ``aggregate`` over team-game rows, or ``derived`` from earlier features.

    Team-game rows carry team_score, opponent_score, won (bool), lost (bool)
    and date.  ``inputs`` names the features (or ``stored_<name>`` columns) a
    derived expression reads.
    """

    name: str
    version: str = "1.0.0"
    aggregate: Column | None = None
    derived: Column | None = None
    inputs: tuple[str, ...] = field(default_factory=tuple)
    category: str = "team"


def _won() -> Column:
    return F.col("team_score") > F.col("opponent_score")


def _lost() -> Column:
    return F.col("team_score") < F.col("opponent_score")


def default_team_features() -> list[TeamFeature]:
    """The standard team catalogue: record, scoring and ratings built on them."""
    return [
        TeamFeature("wins", aggregate=F.count_if(_won()).cast("double")),
        TeamFeature("losses", aggregate=F.count_if(_lost()).cast("double")),
        TeamFeature(
            "win_percentage",
            derived=F.coalesce(F.try_divide(F.col("wins"), F.col("wins") + F.col("losses")), F.lit(0.0)),
            inputs=("wins", "losses"),
        ),
        TeamFeature("points_per_game", aggregate=F.coalesce(F.avg("team_score"), F.lit(0.0))),
        TeamFeature("team_defensive_rating", aggregate=F.avg("opponent_score")),
        TeamFeature(
            "net_rating",
            derived=F.col("points_per_game") - F.col("team_defensive_rating"),
            inputs=("points_per_game", "team_defensive_rating"),
        ),
        TeamFeature(
            "net_rating_change",
            derived=F.col("net_rating") - F.col("stored_net_rating"),
            inputs=("net_rating", "stored_net_rating"),
        ),
    ]


def check_definitions(features: Sequence[TeamFeature]) -> None:
    """Every derived feature must read only features defined before it (or stored values)."""
    seen: set[str] = set()
    for f in features:
        if (f.aggregate is None) == (f.derived is None):
            raise ValueError(f"feature {f.name} needs exactly one of aggregate or derived")
        missing = [i for i in f.inputs if i not in seen and not i.startswith("stored_")]
        if missing:
            raise ValueError(f"feature {f.name} reads {missing}, which are not defined before it")
        if f.name in seen:
            raise ValueError(f"feature {f.name} is defined twice")
        seen.add(f.name)


def stored_inputs(store: DataFrame, names: Sequence[str], version: str = "1.0.0") -> DataFrame:
    """entity_id plus ``stored_<name>``: each team's newest numeric stored value of each name."""
    rows = store.filter(
        (F.col("entity_type") == "team") & (F.col("feature_version") == version) & F.col("feature_name").isin(*names)
    ).select("entity_id", "feature_name", "timestamp", "id", "value")
    newest = latest_per_key(rows, ["entity_id", "feature_name"], ["timestamp", "id"])
    return newest.groupBy("entity_id").pivot("feature_name", list(names)).agg(
        F.first(numeric_value("value"))
    ).select(F.col("entity_id").alias("team_id"), *[F.col(n).alias(f"stored_{n}") for n in names])


def evaluate_team_features(
    games: DataFrame, teams: DataFrame, features: Sequence[TeamFeature], store: DataFrame | None = None,
    since: str | dt.date | None = None, until: str | dt.date | None = AS_OF,
) -> DataFrame:
    """One row per team of ``teams`` with a scored game in [since, until]: team_id plus one column per feature."""
    check_definitions(features)
    window = scored_games(games)
    if until is not None:
        window = window.filter(F.col("date") <= _date(until))
    if since is not None:
        window = window.filter(F.col("date") >= _date(since))
    sides = team_games(window).join(teams.select("team_id"), "team_id", "left_semi").withColumns({"won": _won(), "lost": _lost()})
    aggs = [f.aggregate.alias(f.name) for f in features if f.aggregate is not None]
    wide = sides.groupBy("team_id").agg(*aggs) if aggs else sides.select("team_id").distinct()
    wanted = sorted({i[len("stored_"):] for f in features for i in f.inputs if i.startswith("stored_")})
    if wanted:
        if store is None:
            raise ValueError(f"features read stored values {wanted} but no store was given")
        wide = wide.join(stored_inputs(store, wanted), "team_id", "left")
    for f in features:
        if f.derived is not None:
            wide = wide.withColumn(f.name, f.derived)
    return wide.select("team_id", *[F.col(f.name).cast("double").alias(f.name) for f in features])


def custom_features(
    spark: SparkSession, data_dir: str, as_of: str = AS_OF, features: Sequence[TeamFeature] | None = None,
    store_root: str | None = None,
) -> DataFrame:
    """Evaluate the team features over all scored games up to ``as_of`` and append them to the store.

    Returns the stored rows (id, feature_name, entity_id, entity_type,
    timestamp, value, feature_version); a null value is not stored.
    """
    feats = list(features) if features is not None else default_team_features()
    store, root = store_for_append(spark, data_dir, store_root, "custom_features")
    wide = evaluate_team_features(
        read_table(spark, data_dir, "games"), read_table(spark, data_dir, "teams"), feats, store, until=as_of,
    )
    stamp = dt.datetime.combine(dt.date.fromisoformat(as_of), dt.time(), UTC)
    first = next_id(store)
    versions = F.create_map(*[x for f in feats for x in (F.lit(f.name), F.lit(f.version))])
    long = (
        wide.unpivot(["team_id"], [f.name for f in feats], "feature_name", "feature_value")
        .filter(F.col("feature_value").isNotNull())
    )
    batch = store_rows(long, "team_id", "team", versions[F.col("feature_name")], stamp, first)
    append_to_store(batch, root)
    return read_store(spark, root).filter(F.col("id") >= F.lit(first))
