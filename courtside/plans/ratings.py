"""Team ratings: Elo before every game, and scoring adjusted for opponents.

Both are defined through each other's values (a team's rating needs its
opponents' ratings).  They are found by repeating one distributed pass over the
games until nothing moves, never by walking through the games in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.plans.features import scored_games
from courtside.session import new_run_dir
from courtside.sources.tables import read_table

START_RATING, GAIN, SCALE = 1500.0, 20.0, 400.0
#: Rating points that make equal teams give the home side 0.6.
HOME_EDGE = SCALE * math.log10(1.5)
#: Points that playing at home adds to a side's score, and playing away takes from it.
HOME_POINTS = 1.75


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def elo_of(games: DataFrame, tolerance: float = 1e-8) -> DataFrame:
    """Elo ratings of both sides before each game, and the home side's chance to win.

    A rating is the start value plus all changes by games of earlier days, and a change
    depends on both ratings.  Every pass takes the changes found so far, sums
    them up along each team's days and computes all changes anew.  After n passes
    the first n days are exact, and since one game moves a rating by at most 20
    points the rest settles much sooner.
    """
    run = new_run_dir(games.sparkSession, "elo_ratings")
    counted = (F.col("status") == "final") & F.col("home_score").isNotNull() & F.col("away_score").isNotNull()
    result = F.when(F.col("home_score") > F.col("away_score"), 1.0).when(F.col("home_score") < F.col("away_score"), 0.0).otherwise(0.5)
    state = games.select("game_id", "date", "home_team", "away_team", F.when(counted, result).alias("result"), F.lit(0.0).alias("change"))
    before = Window.partitionBy("team").orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    rating = lambda home: F.max(F.when(F.col("home") == home, F.col("rating")))

    def again(state: DataFrame) -> DataFrame:
        sides = state.select("game_id", "date", "result", "change", F.unix_date("date").alias("day"), F.inline(F.array(
            F.struct(F.col("home_team").alias("team"), F.lit(True).alias("home"), F.col("change").alias("gain")),
            F.struct(F.col("away_team").alias("team"), F.lit(False).alias("home"), (-F.col("change")).alias("gain")))))
        rated = sides.withColumn("rating", START_RATING + F.coalesce(F.sum("gain").over(before), F.lit(0.0)))
        both = rated.groupBy("game_id", "date", "result", F.col("change").alias("old")).agg(
            F.max(F.when(F.col("home"), F.col("team"))).alias("home_team"), F.max(F.when(~F.col("home"), F.col("team"))).alias("away_team"),
            rating(True).alias("home_rating"), rating(False).alias("away_rating"))
        chance = 1 / (1 + F.pow(F.lit(10.0), -(F.col("home_rating") - F.col("away_rating") + HOME_EDGE) / SCALE))
        return both.withColumn("home_win_probability", chance).withColumn(
            "change", F.coalesce(GAIN * (F.col("result") - F.col("home_win_probability")), F.lit(0.0)))

    number = 0
    while True:
        number += 1
        state = _stored(again(again(again(state))), f"{run}/passes-{number}")
        moved = state.agg(F.max(F.abs(F.col("change") - F.col("old")))).first()[0]
        if moved is None or moved <= tolerance:
            return state.select("game_id", "date", "home_rating", "away_rating", "home_win_probability")


def elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elo ratings of both teams before every game of any status, and the home win probability they imply."""
    return elo_of(read_table(spark, data_dir, "games"))


def adjusted_ratings_of(games: DataFrame, tolerance: float = 0.004) -> DataFrame:
    """Per season and team: scoring and defence adjusted for the opponents, and the opponents' means.

    A side's score is the season's mean + its attack - the opponent's defence +- HOME_POINTS.
    Attack and defence minimise the squared errors plus their own squares, a linear system
    with a row for each team that conjugate gradients solve: each pass is
    one join of the values to the games.  The penalty keeps every eigenvalue of the system at 1
    or more, so a residual no longer than ``tolerance`` leaves no value further off than that.
    """
    run = new_run_dir(games.sparkSession, "adjusted_team_ratings")
    played = scored_games(games)
    side = lambda team, other, own, edge: F.struct(
        F.col(team).alias("team_id"), F.col(other).alias("opponent_id"), F.col(own).cast("double").alias("score"), F.lit(edge).alias("edge"))
    sides = played.select("season", F.inline(F.array(
        side("home_team", "away_team", "home_score", HOME_POINTS), side("away_team", "home_team", "away_score", -HOME_POINTS))))
    means = sides.groupBy("season").agg(F.avg("score").alias("mean"))
    sides = sides.join(F.broadcast(means), "season")  # a row for each season
    # games of the same two teams enter the system as one row with their number
    pairs = _stored(sides.groupBy("season", "mean", "team_id", "opponent_id").agg(
        F.count("*").alias("n"), F.sum(F.col("score") - F.col("mean") - F.col("edge")).alias("rest")), f"{run}/pairs")

    def by_team(rows: DataFrame, value: str) -> DataFrame:
        """Sums of ``value`` by the team that scored (up), and of its opposite by the team that let it (down)."""
        return rows.select("season", F.inline(F.array(
            F.struct(F.col("team_id"), F.col(value).alias("u"), F.lit(0.0).alias("d")),
            F.struct(F.col("opponent_id").alias("team_id"), F.lit(0.0).alias("u"), (-F.col(value)).alias("d"))))).groupBy("season", "team_id").agg(
                F.sum("u").alias("up"), F.sum("d").alias("down"))

    # x: attack (up) and defence (down) so far, r: what they leave open, p: the direction of the next step
    start = by_team(pairs, "rest")
    state = start.select("season", "team_id", *(F.lit(0.0).alias(f"x_{k}") for k in ("up", "down")), *(F.col(k).alias(f"{c}_{k}") for c in "rp" for k in ("up", "down")))
    dot = lambda a, b: F.sum(F.col(f"{a}_up") * F.col(f"{b}_up") + F.col(f"{a}_down") * F.col(f"{b}_down"))
    number = 0
    while True:
        own = state.select("season", "team_id", F.col("p_up").alias("_a"))
        other = state.select("season", F.col("team_id").alias("opponent_id"), F.col("p_down").alias("_d"))
        modelled = pairs.join(own, ["season", "team_id"]).join(other, ["season", "opponent_id"]).withColumn("_m", F.col("n") * (F.col("_a") - F.col("_d")))
        # q: what the system's matrix makes of p
        state = _stored(state.join(by_team(modelled, "_m"), ["season", "team_id"]).select(
            *state.columns, (F.col("up") + F.col("p_up")).alias("q_up"), (F.col("down") + F.col("p_down")).alias("q_down")), f"{run}/pass-{number}")
        sums = state.groupBy("season").agg(dot("r", "r").alias("rr"), dot("p", "q").alias("pq"), dot("r", "q").alias("rq"), dot("q", "q").alias("qq")).collect()
        number += 1
        if all(s.rr <= tolerance**2 for s in sums):
            break
        # a row for each season; one that is solved takes no more steps
        step = {s.season: s.rr / s.pq if s.rr > tolerance**2 else 0.0 for s in sums}
        turn = {s.season: max(0.0, 1 - 2 * step[s.season] * s.rq / s.rr + step[s.season] ** 2 * s.qq / s.rr) if s.rr else 0.0 for s in sums}
        of_season = lambda values: F.create_map(*(F.lit(x) for pair in values.items() for x in pair))[F.col("season")]
        left = {k: F.col(f"r_{k}") - of_season(step) * F.col(f"q_{k}") for k in ("up", "down")}
        state = state.select(
            "season", "team_id", *((F.col(f"x_{k}") + of_season(step) * F.col(f"p_{k}")).alias(f"x_{k}") for k in left),
            *(r.alias(f"r_{k}") for k, r in left.items()), *((r + of_season(turn) * F.col(f"p_{k}")).alias(f"p_{k}") for k, r in left.items()))

    rated = state.join(F.broadcast(means), "season").select(
        "season", "team_id", (F.col("mean") + F.col("x_up")).alias("adjusted_offence"), (F.col("mean") - F.col("x_down")).alias("adjusted_defence"))
    other = rated.select("season", F.col("team_id").alias("opponent_id"), F.col("adjusted_offence").alias("_o"), F.col("adjusted_defence").alias("_d"))
    faced = pairs.join(other, ["season", "opponent_id"]).groupBy("season", "team_id").agg(
        F.sum("n").alias("games"), (F.sum(F.col("n") * F.col("_o")) / F.sum("n")).alias("opponent_offence"),
        (F.sum(F.col("n") * F.col("_d")) / F.sum("n")).alias("opponent_defence"))
    return faced.join(rated, ["season", "team_id"]).select(
        "season", "team_id", "games", "adjusted_offence", "adjusted_defence", "opponent_offence", "opponent_defence")


def adjusted_team_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every team's scoring and defence by season, adjusted for its opponents, with the strength of its schedule."""
    return adjusted_ratings_of(read_table(spark, data_dir, "games"))
