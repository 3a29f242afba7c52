"""Projection of a season: the rest of it played out many times from today's ratings."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.plans.league import standings
from courtside.plans.ratings import elo_of
from courtside.session import new_run_dir
from courtside.sources.sinks import write_table
from courtside.sources.tables import read_table

#: Seasons played out; the standard error of a probability is at most 0.0036.
RUNS = 20_000
SEED = 42
#: Runs that one task plays out at a time for a conference.
BLOCK_RUNS = 500


def draws(games: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """A number from 0 to 1 for each game (row) and run (column): the xxHash64 of the run, seeded with the game's own hash."""
    p1, p2, p3, p5 = (np.uint64(p) for p in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5))
    shift = lambda n: np.uint64(n)
    x = (games.astype(np.int64).view(np.uint64) + p5 + np.uint64(4))[:, None] ^ (runs.astype(np.uint64) * p1)[None, :]
    x = (x << shift(23) | x >> shift(41)) * p2 + p3
    x = (x ^ x >> shift(33)) * p2
    x = (x ^ x >> shift(29)) * p3
    return ((x ^ x >> shift(32)) >> shift(11)) / 2.0**53


def title_chances(table: DataFrame, ahead: DataFrame, runs: int = RUNS, seed: int = SEED) -> DataFrame:
    """(team_id, title_probability): how often each team ends in place 1 of its conference, alone or level.

    ``table`` has team_id, conference, conference_wins and conference_losses so far; ``ahead`` the
    conference games to come: game_id, home_team, away_team, chance (of the home side).
    A game has one winner in each run, the same for both teams, drawn by a hash of game and run.
    A task plays out a block of runs for one conference, team by team, so there is
    never a row for each team and run.
    """
    game = F.xxhash64(F.lit(seed), "game_id")
    side = lambda team, home: F.struct(F.col(team).alias("team_id"), game.alias("game"), F.col("chance"), F.lit(home).alias("home"))
    to_play = ahead.select(F.inline(F.array(side("home_team", True), side("away_team", False)))).groupBy("team_id").agg(
        F.collect_list(F.struct("game", F.coalesce("chance", F.lit(0.0)).alias("chance"), "home")).alias("_ahead"))
    blocks = table.join(to_play, "team_id", "left").select(
        "team_id", "conference", "conference_wins", (F.col("conference_wins") + F.col("conference_losses")).alias("played"),
        *(F.coalesce(F.col(f"_ahead.{c}"), F.array().cast(f"array<{kind}>")).alias(c) for c, kind in (("game", "long"), ("chance", "double"), ("home", "boolean"))),
        F.explode(F.sequence(F.lit(1), F.lit(runs), F.lit(BLOCK_RUNS))).alias("first_run"))

    def play(frame: pd.DataFrame) -> pd.DataFrame:
        first = int(frame["first_run"].iloc[0])
        numbers = np.arange(first, min(first + BLOCK_RUNS, runs + 1))
        shares = np.zeros((len(frame), len(numbers)))
        for share, won, played, game, chance, home in zip(shares, *(frame[c] for c in ("conference_wins", "played", "game", "chance", "home"))):
            if played + len(game):
                home_wins = draws(np.asarray(game, np.int64), numbers) < np.asarray(chance, float)[:, None]
                share[:] = (won + (home_wins == np.asarray(home, bool)[:, None]).sum(axis=0)) / (played + len(game))
        return pd.DataFrame({"team_id": frame["team_id"], "firsts": (shares == shares.max(axis=0)).sum(axis=1), "runs": len(numbers)})

    placed = blocks.groupBy("conference", "first_run").applyInPandas(play, T.StructType([
        table.schema["team_id"], T.StructField("firsts", T.LongType()), T.StructField("runs", T.LongType())]))
    return placed.groupBy("team_id").agg((F.sum("firsts") / F.sum("runs")).alias("title_probability"))


def project(games: DataFrame, teams: DataFrame, season: int, as_of: str) -> DataFrame:
    """Per team of a conference: wins so far, mean wins at the season's end and the chance to end in place 1."""
    run = new_run_dir(games.sparkSession, "season_projection")
    chances = elo_of(games).select("game_id", F.col("home_win_probability").alias("chance"))
    this_season = games.filter(F.col("season") == season)
    ahead = write_table(
        this_season.filter((F.col("status") == "scheduled") & (F.col("date") >= F.lit(dt.date.fromisoformat(as_of))))
        .select("game_id", "home_team", "away_team", "conference_game").join(chances, "game_id"), f"{run}/ahead")
    to_come = ahead.select(F.inline(F.array(
        F.struct(F.col("home_team").alias("team_id"), F.col("chance").alias("_own")),
        F.struct(F.col("away_team").alias("team_id"), (1 - F.col("chance")).alias("_own"))))).groupBy("team_id").agg(F.sum("_own").alias("_expected"))
    counts = ("wins", "conference_wins", "conference_losses")
    members = teams.filter(F.col("conference").isNotNull()).select("team_id", "conference")
    played = standings(this_season, teams).select("team_id", *counts, F.lit(True).alias("_played"))
    table = write_table(
        members.join(played, "team_id", "left").join(to_come, "team_id", "left")
        .filter(F.col("_played").isNotNull() | F.col("_expected").isNotNull())
        .select("team_id", "conference", *(F.coalesce(c, F.lit(0)).alias(c) for c in counts), F.coalesce("_expected", F.lit(0.0)).alias("_expected")),
        f"{run}/table")
    return table.join(title_chances(table, ahead.filter("conference_game")), "team_id").select(
        "team_id", "conference", "wins", (F.col("wins") + F.col("_expected")).alias("expected_wins"), "title_probability")


def season_projection(spark: SparkSession, data_dir: str, season: int = 2025, as_of: str = "2025-03-01") -> DataFrame:
    """Expected wins and the chance to finish first in the conference, per team."""
    return project(read_table(spark, data_dir, "games"), read_table(spark, data_dir, "teams"), season, as_of)
