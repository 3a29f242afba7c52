"""Parsing landed feed payloads (raw JSON text) into typed rows.

Payload text is parsed with ``from_json`` against explicit schemas; fields
that arrive as either a string or an object (scores, team records, season
statistics) are declared as strings, which keeps an object's raw JSON text so
it can be parsed a second time.  Validity of the text itself is decided with
``try_parse_json``, so truncated payloads are told apart from well-formed
error bodies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, B, I, D = T.StringType(), T.BooleanType(), T.IntegerType(), T.DoubleType()

COMPETITOR = T.StructType([
    T.StructField("id", S), T.StructField("homeAway", S), T.StructField("score", S),
    T.StructField("team", T.StructType([T.StructField("id", S), T.StructField("name", S)])),
])
STATUS = T.StructType([T.StructField("type", T.StructType([
    T.StructField("completed", B), T.StructField("description", S), T.StructField("state", S),
]))])
COMPETITION = T.StructType([
    T.StructField("id", S), T.StructField("neutralSite", B), T.StructField("conferenceCompetition", B),
    T.StructField("attendance", S), T.StructField("venue", T.StructType([T.StructField("fullName", S)])),
    T.StructField("status", STATUS), T.StructField("competitors", T.ArrayType(COMPETITOR)),
])
EVENT = T.StructType([
    T.StructField("id", S), T.StructField("date", S), T.StructField("name", S),
    T.StructField("season", T.StructType([T.StructField("year", I)])),
    T.StructField("status", STATUS),
    T.StructField("competitions", T.ArrayType(COMPETITION)),
])
SCOREBOARD = T.StructType([T.StructField("events", T.ArrayType(EVENT))])

TEAM_OBJECT = T.StructType([
    T.StructField("id", S), T.StructField("name", S), T.StructField("displayName", S),
    T.StructField("abbreviation", S), T.StructField("location", S), T.StructField("logo", S),
    T.StructField("logos", T.ArrayType(T.StructType([T.StructField("href", S)]))),
    T.StructField("color", S),
    T.StructField("conference", T.StructType([
        T.StructField("name", S), T.StructField("division", T.StructType([T.StructField("name", S)])),
    ])),
    T.StructField("record", S),
])
# A team payload is either one team's detail ({"team": {...}}) or the league list
# ({"sports": [{"leagues": [{"teams": [{"team": {...}}]}]}]}).
TEAM = T.StructType([
    T.StructField("team", TEAM_OBJECT),
    T.StructField("sports", T.ArrayType(T.StructType([T.StructField("leagues", T.ArrayType(T.StructType([
        T.StructField("teams", T.ArrayType(T.StructType([T.StructField("team", TEAM_OBJECT)]))),
    ])))]))),
])

ATHLETE = T.StructType([
    T.StructField("id", S), T.StructField("fullName", S), T.StructField("displayName", S),
    T.StructField("firstName", S), T.StructField("lastName", S), T.StructField("jersey", S),
    T.StructField("position", T.StructType([T.StructField("name", S), T.StructField("abbreviation", S)])),
    T.StructField("headshot", T.StructType([T.StructField("href", S)])),
])
ROSTER = T.StructType([T.StructField("team", T.StructType([
    T.StructField("id", S), T.StructField("name", S), T.StructField("athletes", T.ArrayType(ATHLETE)),
]))])

SEASON_STATS = T.StructType([T.StructField("player", T.StructType([
    T.StructField("id", S), T.StructField("fullName", S), T.StructField("statistics", S),
]))])
STATS_OBJECT = T.StructType([
    T.StructField("season", S),
    T.StructField("splits", T.StructType([T.StructField("categories", T.ArrayType(T.StructType([
        T.StructField("name", S),
        T.StructField("stats", T.ArrayType(T.StructType([T.StructField("name", S), T.StructField("value", S)]))),
    ])))])),
])
STATS_LIST = T.ArrayType(T.MapType(S, S))

# Event timestamps: yyyy-MM-ddTHH:mm, optional :ss, then Z or a +hh:mm offset.
EVENT_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2})?(Z|[+-]\d{2}:\d{2})\z"
EVENT_DATE_FORMAT = "yyyy-MM-dd'T'HH:mm[:ss]XXX"


_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json(text: str | Column) -> Column:
    """Whether a text is exactly one JSON value, of any size; repeated keys are allowed.

    A parser stops after the first value.  Set into an array and into an object,
    a text with anything after its value breaks at least one of them.
    """
    c = F.col(text) if isinstance(text, str) else text
    listed = F.from_json(F.concat(F.lit("["), c, F.lit("]")), T.ArrayType(S), _STRICT)
    keyed = F.from_json(F.concat(F.lit('{"d":'), c, F.lit("}")), T.MapType(S, S), _STRICT)
    return F.coalesce(listed.isNotNull() & (F.size(listed) == 1) & keyed.isNotNull(), F.lit(False))


def _first_char(c: Column) -> Column:
    return F.substring(F.ltrim(c), 1, 1)


# --------------------------------------------------------------------------- scoreboard

def scoreboard_events(raw_games: DataFrame) -> DataFrame:
    """Every event of every well-formed payload: raw columns plus ``event_index`` and ``event``.

    Also keeps payload-level rejects (``payload_reason`` malformed_json /
    no_events) as rows with a null event.  A null element of the event list
    keeps its index.
    """
    parsed = raw_games.withColumn("_ok", is_json("raw_data")).withColumn(
        "_doc", F.when(F.col("_ok"), F.from_json("raw_data", SCOREBOARD))
    )
    payload_reason = (
        F.when(~F.col("_ok"), "malformed_json")
        .when(F.col("_doc.events").isNull(), "no_events")
    )
    return parsed.select(
        F.col("id").alias("raw_id"), "scoreboard_date", "collected_at",
        payload_reason.alias("payload_reason"),
        F.posexplode_outer(F.col("_doc.events")).alias("event_index", "event"),
    )


def event_reject_reason(event: Column) -> Column:
    """First failing check of an event, or null when it can become a game row."""
    eid, date = event["id"], event["date"]
    comps = event["competitions"]
    return (
        F.when(eid.isNull() | (eid == ""), "missing_id")
        .when(date.isNull() | ~date.rlike(EVENT_DATE_PATTERN)
              | F.try_to_timestamp(date, F.lit(EVENT_DATE_FORMAT)).isNull(), "bad_date")
        .when(comps.isNull() | (F.size(comps) == 0), "no_competition")
        .when(F.coalesce(F.size(comps[0]["competitors"]), F.lit(0)) < 2, "too_few_competitors")
    )


def quarantine_rows(events: DataFrame) -> DataFrame:
    """raw_id, scoreboard_date, event_index, game_id, reason for every rejected payload or event."""
    reason = F.coalesce(F.col("payload_reason"), event_reject_reason(F.col("event")))
    return events.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select(
        "raw_id", "scoreboard_date", F.col("event_index").cast("int").alias("event_index"),
        F.when(F.col("event_index").isNotNull(), F.nullif(F.col("event.id"), F.lit(""))).alias("game_id"),
        "reason",
    ).filter(F.col("payload_reason").isNotNull() | F.col("event_index").isNotNull())


def _score(c: Column) -> Column:
    return F.when(c.rlike(r"^[0-9]+\z"), c.try_cast("int"))


def game_rows(events: DataFrame) -> DataFrame:
    """Valid events as game rows with ordering keys (collected_at, raw_id, event_index)."""
    valid = events.filter(F.col("payload_reason").isNull() & F.col("event").isNotNull()).filter(
        event_reject_reason(F.col("event")).isNull()
    )
    comp = F.col("event.competitions")[0]
    cs = comp["competitors"]
    labelled = F.filter(cs, lambda c: c["homeAway"].isNotNull())
    homes = F.filter(cs, lambda c: F.lower(c["homeAway"]) == "home")
    aways = F.filter(labelled, lambda c: F.lower(c["homeAway"]) != "home")
    any_label = F.size(labelled) > 0
    home = F.when(any_label, F.try_element_at(homes, F.lit(-1))).otherwise(cs[0])
    away = F.when(any_label, F.try_element_at(aways, F.lit(-1))).otherwise(cs[1])
    state = comp["status"]["type"]
    status = (
        F.when(state["completed"] == F.lit(True), "final")
        .when(state["state"] == "in", "in_progress")
        .when(F.lower(state["description"]) == "postponed", "postponed")
        .otherwise("scheduled")
    )
    ts = F.try_to_timestamp(F.col("event.date"), F.lit(EVENT_DATE_FORMAT))
    return valid.select(
        F.col("event.id").alias("game_id"),
        F.coalesce(home["team"]["id"], home["id"]).alias("home_team"),
        F.coalesce(away["team"]["id"], away["id"]).alias("away_team"),
        # the UTC calendar day of the instant, whatever the session time zone
        F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int")).alias("date"),
        _score(home["score"]).alias("home_score"),
        _score(away["score"]).alias("away_score"),
        status.alias("status"),
        comp["venue"]["fullName"].alias("venue"),
        F.col("collected_at").alias("created_at"),
        "raw_id", "event_index",
    )


# --------------------------------------------------------------------------- teams

def team_payloads(raw_teams: DataFrame) -> DataFrame:
    """Raw team rows whose text is valid JSON with team objects: one row per team with the parsed ``team``.

    A detail payload gives its one team under the raw row's team_id; a league
    list gives every listed team under its own id.
    """
    doc = F.from_json("raw_data", TEAM)
    listed = F.flatten(F.transform(
        F.coalesce(doc["sports"], F.array()),
        lambda sport: F.flatten(F.transform(
            F.coalesce(sport["leagues"], F.array()),
            lambda league: F.transform(F.coalesce(league["teams"], F.array()), lambda t: t["team"]),
        )),
    ))
    ok = raw_teams.filter(is_json("raw_data")).withColumn("_doc", doc)
    detail = ok.filter(F.col("_doc.team").isNotNull()).withColumn("team", F.col("_doc.team"))
    league = (
        ok.filter(F.col("_doc.team").isNull())
        .withColumn("team", F.explode(listed.alias("_t")))
        .filter(F.col("team").isNotNull() & F.col("team.id").isNotNull())
        .withColumn("team_id", F.col("team.id"))
    )
    return detail.unionByName(league).drop("_doc")


def team_dimension_columns() -> list[Column]:
    t = F.col("team")
    display = t["displayName"]
    name = F.when(display.isNotNull() & (display != ""), display).otherwise(F.coalesce(t["name"], F.lit("")))
    color = t["color"]
    comma = F.instr(color, ",")
    primary = F.when(comma > 0, F.substring_index(color, ",", 1)).otherwise(color)
    secondary = F.when(comma > 0, F.expr("substring(team.color, instr(team.color, ',') + 1)"))
    rec = t["record"]
    summary = (
        F.when(rec.isNull(), F.lit("0-0"))
        .when(_first_char(rec) == "{", F.coalesce(F.get_json_object(rec, "$.items[0].summary"), F.lit("0-0")))
        .otherwise(rec)
    )
    return [
        name.alias("name"), t["abbreviation"].alias("abbreviation"),
        t["conference"]["name"].alias("conference"), t["conference"]["division"]["name"].alias("division"),
        F.coalesce(t["logo"], F.get(t["logos"], F.lit(0))["href"]).alias("logo_url"),
        primary.alias("primary_color"), secondary.alias("secondary_color"),
        summary.alias("record_summary"),
    ]


def record_counts(summary: str = "record_summary") -> list[Column]:
    """wins and losses from a 'W-L' summary; anything else gives 0 and 0."""
    s = F.col(summary)
    ok = s.rlike(r"^[0-9]+-[0-9]+\z")
    w = F.split(s, "-").getItem(0).try_cast("int")
    l_ = F.split(s, "-").getItem(1).try_cast("int")
    return [
        F.when(ok, F.coalesce(w, F.lit(0))).otherwise(F.lit(0)).alias("wins"),
        F.when(ok, F.coalesce(l_, F.lit(0))).otherwise(F.lit(0)).alias("losses"),
    ]


# --------------------------------------------------------------------------- rosters

def roster_payloads(raw_rosters: DataFrame) -> DataFrame:
    ok = raw_rosters.filter(is_json("raw_data"))
    return ok.withColumn("roster", F.from_json("raw_data", ROSTER)["team"]).filter(F.col("roster").isNotNull())


def roster_players(rosters: DataFrame) -> DataFrame:
    """One row per athlete: player fields, the parent team id and the roster's ordering keys."""
    rows = rosters.select(
        F.col("id").alias("raw_id"), "collected_at", F.col("roster.id").alias("parent_team"),
        F.posexplode(F.col("roster.athletes")).alias("athlete_index", "a"),
    )
    return rows.select(
        F.col("a.id").alias("player_id"),
        F.coalesce(F.col("a.fullName"), F.col("a.displayName")).alias("name"),
        F.col("parent_team").alias("team_id"),
        F.col("a.position.name").alias("position"),
        F.col("a.jersey").alias("jersey"),
        F.col("a.headshot.href").alias("headshot_url"),
        "collected_at", "raw_id", "athlete_index",
    ).filter(F.col("player_id").isNotNull() & (F.col("player_id") != ""))


# --------------------------------------------------------------------------- season statistics

def season_stat_payloads(raw_stats: DataFrame) -> DataFrame:
    ok = raw_stats.filter(is_json("raw_data"))
    return ok.withColumn("player", F.from_json("raw_data", SEASON_STATS)["player"]).filter(
        F.col("player").isNotNull()
    )


def season_stat_values(stats_text: Column) -> list[Column]:
    """season, points / rebounds / assists per game from either statistics shape."""
    first = _first_char(stats_text)
    obj = F.from_json(stats_text, STATS_OBJECT)
    lst = F.from_json(stats_text, STATS_LIST)
    flat = F.flatten(F.transform(obj["splits"]["categories"], lambda c: F.coalesce(c["stats"], F.array())))

    def from_obj(name: str) -> Column:
        hit = F.try_element_at(F.filter(flat, lambda s: s["name"] == name), F.lit(1))
        return F.coalesce(hit["value"].try_cast("double"), F.lit(0.0))

    def from_list(key: str) -> Column:
        return F.coalesce(F.try_element_at(lst, F.lit(1))[key].try_cast("double"), F.lit(0.0))

    is_obj = first == "{"
    is_list = (first == "[") & (F.size(lst) > 0)

    def pick(from_object: Column, from_array: Column) -> Column:
        return F.when(is_obj, from_object).when(is_list, from_array)

    return [
        F.when(is_obj, obj["season"]).alias("season"),
        pick(from_obj("ppg"), from_list("ppg")).alias("points_per_game"),
        pick(from_obj("reboundsPerGame"), from_list("rpg")).alias("rebounds_per_game"),
        pick(from_obj("assistsPerGame"), from_list("apg")).alias("assists_per_game"),
    ]
