"""Feed loads checked against a plain-Python reading of the same payloads.

The Python side parses every raw row with ``json`` and applies the load rules
one payload at a time; the Spark jobs must give the same tables.
"""

from __future__ import annotations

import datetime as dt
import json
import re

import pyarrow.parquet as pq
import pytest

from pyspark.sql import functions as F

from courtside.plans import loads
from courtside.sources import feeds
from tests.conftest import rows_of

DATE_RE = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2})?(Z|[+-]\d{2}:\d{2})$")
FOLDERS = ["sf0.01", "odd"]


def _rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def _parse(text):
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return None


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    return v if isinstance(v, str) else json.dumps(v)


def _event_time(text):
    if not isinstance(text, str) or not DATE_RE.match(text):
        return None
    try:
        return dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None


def _reject(event) -> str | None:
    eid = _text(event.get("id"))
    if eid is None or eid == "":
        return "missing_id"
    if _event_time(event.get("date")) is None:
        return "bad_date"
    comps = event.get("competitions")
    if not isinstance(comps, list) or not comps:
        return "no_competition"
    if len((comps[0] or {}).get("competitors") or []) < 2:
        return "too_few_competitors"
    return None


def _score(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, str) and v.isascii() and v.isdigit():
        return int(v)
    return None


def _side_id(c):
    team = c.get("team")
    tid = _text(team.get("id")) if isinstance(team, dict) else None
    return tid if tid is not None else _text(c.get("id"))


def _game(event, raw):
    comp = event["competitions"][0]
    cs = comp["competitors"]
    labelled = [c for c in cs if c.get("homeAway") is not None]
    if labelled:
        homes = [c for c in labelled if str(c["homeAway"]).lower() == "home"]
        aways = [c for c in labelled if str(c["homeAway"]).lower() != "home"]
        home, away = (homes[-1] if homes else None), (aways[-1] if aways else None)
    else:
        home, away = cs[0], cs[1]
    st = ((comp.get("status") or {}).get("type")) or {}
    if st.get("completed") is True:
        status = "final"
    elif st.get("state") == "in":
        status = "in_progress"
    elif str(st.get("description") or "").lower() == "postponed":
        status = "postponed"
    else:
        status = "scheduled"
    when = _event_time(event["date"]).astimezone(dt.timezone.utc)
    return {
        "game_id": _text(event["id"]),
        "home_team": _side_id(home) if home else None,
        "away_team": _side_id(away) if away else None,
        "date": when.date(),
        "home_score": _score(home.get("score")) if home else None,
        "away_score": _score(away.get("score")) if away else None,
        "status": status,
        "venue": (comp.get("venue") or {}).get("fullName"),
        "created_at": raw["collected_at"],
    }


def python_feed(data_dir: str):
    """(quarantine rows, newest valid game row per game_id) from the raw scoreboard table."""
    quarantine, newest = [], {}
    for raw in _rows(data_dir, "raw_games"):
        doc = _parse(raw["raw_data"])
        base = {"raw_id": raw["id"], "scoreboard_date": raw["scoreboard_date"]}
        if doc is None:
            quarantine.append({**base, "event_index": None, "game_id": None, "reason": "malformed_json"})
            continue
        events = doc.get("events") if isinstance(doc, dict) else None
        if not isinstance(events, list):
            quarantine.append({**base, "event_index": None, "game_id": None, "reason": "no_events"})
            continue
        for i, event in enumerate(events):
            reason = _reject(event)
            if reason:
                gid = _text(event.get("id"))
                quarantine.append({**base, "event_index": i, "game_id": gid or None, "reason": reason})
                continue
            row = _game(event, raw)
            key = (raw["collected_at"], raw["id"], i)
            if row["game_id"] not in newest or key > newest[row["game_id"]][0]:
                newest[row["game_id"]] = (key, row)
    return quarantine, {g: r for g, (_, r) in newest.items()}


GAME_COLS = list(loads.GAME_COLUMNS)


def _frame(rows, cols):
    import pandas as pd

    return pd.DataFrame([[r[c] for c in cols] for r in rows], columns=cols)


@pytest.mark.parametrize("folder", FOLDERS)
def test_feed_quarantine(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    expected, _ = python_feed(data_dir)
    cols = ["raw_id", "scoreboard_date", "event_index", "game_id", "reason"]
    got = loads.feed_quarantine(spark, data_dir).toPandas()
    assert rows_of(got[cols]) == rows_of(_frame(expected, cols))


@pytest.mark.parametrize("folder", FOLDERS)
def test_game_feed_load(spark, data_root, folder, scratch):
    data_dir = f"{data_root}/{folder}"
    _, feed = python_feed(data_dir)
    stored = {g["game_id"]: {c: g[c] for c in GAME_COLS} for g in _rows(data_dir, "games")}
    stored.update(feed)
    got = loads.game_feed_load(spark, data_dir, out_dir=f"{scratch}/feed_{folder}").toPandas()
    assert rows_of(got[GAME_COLS]) == rows_of(_frame(stored.values(), GAME_COLS))


@pytest.mark.parametrize("folder", FOLDERS)
def test_game_feed_load_rerun_changes_nothing(spark, data_root, folder, scratch):
    data_dir = f"{data_root}/{folder}"
    first = loads.game_feed_load(spark, data_dir, out_dir=f"{scratch}/rerun_{folder}").toPandas()
    again = loads.merge_games(
        spark.createDataFrame(first), loads.newest_feed_games(loads.read_table(spark, data_dir, "raw_games"))
    ).toPandas()
    assert rows_of(first[GAME_COLS]) == rows_of(again[GAME_COLS])


@pytest.mark.parametrize("folder", FOLDERS)
def test_new_games_insert_only(spark, data_root, folder, scratch):
    data_dir = f"{data_root}/{folder}"
    _, feed = python_feed(data_dir)
    known = {g["game_id"] for g in _rows(data_dir, "games")}
    expected = [r for g, r in feed.items() if g not in known]
    got = loads.new_games_insert_only(spark, data_dir, out_dir=f"{scratch}/insert_{folder}").toPandas()
    assert rows_of(got[GAME_COLS]) == rows_of(_frame(expected, GAME_COLS))
    # a second run into the same folder finds nothing new and leaves the first one's rows
    assert loads.new_games_insert_only(spark, data_dir, out_dir=f"{scratch}/insert_{folder}").count() == 0
    assert spark.read.parquet(f"{scratch}/insert_{folder}/games").count() == len(expected)


def _newest_payload(rows, key, inner):
    best = {}
    for raw in rows:
        doc = _parse(raw["raw_data"])
        if not isinstance(doc, dict) or not isinstance(doc.get(inner), dict):
            continue
        order = (raw["collected_at"], raw["id"])
        k = raw[key]
        if k not in best or order > best[k][0]:
            best[k] = (order, raw, doc[inner])
    return best


@pytest.mark.parametrize("folder", FOLDERS)
def test_team_feed_load(spark, data_root, folder, scratch):
    data_dir = f"{data_root}/{folder}"
    load_time = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    teams = {t["team_id"]: t for t in _rows(data_dir, "teams")}
    out = {
        tid: {
            "team_id": tid, "name": t["name"], "abbreviation": t["abbreviation"], "conference": t["conference"],
            "division": t["division"], "logo_url": t["logo_url"], "primary_color": t["primary_color"],
            "secondary_color": t["secondary_color"], "record_summary": None, "wins": None, "losses": None,
            "created_at": t["created_at"], "updated_at": None,
        }
        for tid, t in teams.items()
    }
    for tid, (_, raw, team) in _newest_payload(_rows(data_dir, "raw_teams"), "team_id", "team").items():
        display = team.get("displayName")
        name = display if display not in (None, "") else (team.get("name") or "")
        logos = team.get("logos") or []
        logo = team.get("logo") or ((logos[0] or {}).get("href") if logos else None)
        color = team.get("color")
        primary, secondary = (color.split(",", 1) + [None])[:2] if isinstance(color, str) else (None, None)
        rec = team.get("record")
        if rec is None:
            summary = "0-0"
        elif isinstance(rec, dict):
            items = rec.get("items") or []
            summary = items[0].get("summary") if items else None
        else:
            summary = rec
        m = re.fullmatch(r"(\d+)-(\d+)", summary or "")
        conf = team.get("conference") or {}
        out[tid] = {
            "team_id": tid, "name": name, "abbreviation": team.get("abbreviation"), "conference": conf.get("name"),
            "division": (conf.get("division") or {}).get("name"), "logo_url": logo, "primary_color": primary,
            "secondary_color": secondary, "record_summary": summary,
            "wins": int(m.group(1)) if m else 0, "losses": int(m.group(2)) if m else 0,
            "created_at": teams[tid]["created_at"] if tid in teams else load_time, "updated_at": load_time,
        }
    cols = list(next(iter(out.values())).keys())
    got = loads.team_feed_load(spark, data_dir, out_dir=f"{scratch}/teams_{folder}").toPandas()
    assert rows_of(got[cols]) == rows_of(_frame(out.values(), cols))


@pytest.mark.parametrize("folder", FOLDERS)
def test_roster_feed_load(spark, data_root, folder, scratch):
    data_dir = f"{data_root}/{folder}"
    out = {
        p["player_id"]: {"player_id": p["player_id"], "name": p["name"], "team_id": p["team_id"],
                         "position": p["position"], "jersey": p["jersey"], "headshot_url": None, "from_feed": False}
        for p in _rows(data_dir, "players")
    }
    best = {}
    for _, (order, raw, team) in _newest_payload(_rows(data_dir, "raw_rosters"), "team_id", "team").items():
        for i, a in enumerate(team.get("athletes") or []):
            pid = _text(a.get("id"))
            if not pid:
                continue
            key = (*order, i)
            if pid not in best or key > best[pid][0]:
                best[pid] = (key, {
                    "player_id": pid, "name": a["fullName"] if a.get("fullName") is not None else a.get("displayName"),
                    "team_id": _text(team.get("id")), "position": (a.get("position") or {}).get("name"),
                    "jersey": _text(a.get("jersey")), "headshot_url": (a.get("headshot") or {}).get("href"),
                    "from_feed": True,
                })
    out.update({pid: row for pid, (_, row) in best.items()})
    cols = ["player_id", "name", "team_id", "position", "jersey", "headshot_url", "from_feed"]
    got = loads.roster_feed_load(spark, data_dir, out_dir=f"{scratch}/rosters_{folder}").toPandas()
    assert rows_of(got[cols]) == rows_of(_frame(out.values(), cols))


def _num(v):
    if v is None or isinstance(v, bool):
        return None
    try:
        return float(v)
    except (TypeError, ValueError):
        return None


@pytest.mark.parametrize("folder", FOLDERS)
def test_season_stats_load(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    rows = []
    for pid, (_, raw, player) in _newest_payload(_rows(data_dir, "raw_season_stats"), "player_id", "player").items():
        stats = player.get("statistics")
        season, values = None, (None, None, None)
        if isinstance(stats, dict):
            season = _text(stats.get("season"))
            found = {}
            for cat in ((stats.get("splits") or {}).get("categories") or []):
                for s in (cat or {}).get("stats") or []:
                    found.setdefault(s.get("name"), s.get("value"))
            values = tuple(_num(found.get(n)) or 0.0 for n in ("ppg", "reboundsPerGame", "assistsPerGame"))
        elif isinstance(stats, list) and stats:
            first = stats[0] or {}
            values = tuple(_num(first.get(k)) or 0.0 for k in ("ppg", "rpg", "apg"))
        rows.append({"player_id": pid, "season": season, "points_per_game": values[0],
                     "rebounds_per_game": values[1], "assists_per_game": values[2],
                     "collected_at": raw["collected_at"]})
    cols = ["player_id", "season", "points_per_game", "rebounds_per_game", "assists_per_game", "collected_at"]
    got = loads.season_stats_load(spark, data_dir).toPandas()
    assert rows_of(got[cols]) == rows_of(_frame(rows, cols))


def test_league_list_payload_gives_one_row_per_listed_team(spark):
    from courtside.sources.feeds import team_payloads

    # Made-up payloads for the test: a league list, a detail payload and an error body.
    listing = json.dumps({"sports": [{"leagues": [{"teams": [
        {"team": {"id": "1", "displayName": "One", "color": "aa,bb"}},
        {"team": {"id": "2", "name": "Two"}},
    ]}]}]})
    detail = json.dumps({"team": {"id": "3", "displayName": "", "name": "Three", "record": "4-1"}})
    raw = spark.createDataFrame(
        [("r1", None, listing), ("r2", "3", detail), ("r3", "9", '{"code":404}')],
        "id string, team_id string, raw_data string",
    )
    got = sorted((r["team_id"], r["team"]["id"]) for r in team_payloads(raw).collect())
    assert got == [("1", "1"), ("2", "2"), ("3", "3")]


def test_raw_ingest_appends_each_payload_once(spark, scratch):
    from courtside.sources.landing import raw_ingest

    landing = f"{scratch}/landing_teams"
    # Made-up payloads for the test, one per line, including a truncated one.
    lines = ['{"team": {"id": "7", "name": "Seven"}}', '{"team": {"id": "8"', '{"code": 500}']
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(landing)
    root = f"{scratch}/raw_teams_ingest"
    first = raw_ingest(spark, landing, root, "teams", "2025-03-01T06:00:00+00:00")
    again = raw_ingest(spark, landing, root, "teams", "2025-03-01T06:00:00+00:00")
    assert sorted(r["raw_data"] for r in first.collect()) == sorted(lines)
    assert {r["team_id"] for r in first.collect()} == {"7", None}
    assert again.count() == 0
    assert spark.read.parquet(root).count() == 3


def test_game_feed_load_twice_into_one_folder_adds_nothing(spark, sf01, scratch):
    out = f"{scratch}/feed_twice"
    first = loads.game_feed_load(spark, sf01, out_dir=out).toPandas()
    second = loads.game_feed_load(spark, sf01, out_dir=out).toPandas()
    assert rows_of(first[GAME_COLS]) == rows_of(second[GAME_COLS])
    raw = spark.read.parquet(f"{out}/raw_games")
    assert raw.count() == len(_rows(sf01, "raw_games")) == raw.select("id").distinct().count()


def test_validity_is_one_json_value_of_any_size(spark):
    texts = ['{"a": 1}', '{"a": 1} x', '{}{}', '{"a": 1, "a": 2}', "1, 2", "1],[2", "", " ", "{'a': 1}", '{"a": [1, 2}', "null", None, "[]"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    valid = {r.i for r in rows.filter(feeds.is_json("t")).collect()}
    assert valid == {0, 3, 10, 12}


def test_null_events_are_quarantined_with_their_index(spark):
    raw = spark.createDataFrame([("r", "20250101", '{"events": [null, {"id": "7"}]}'), ("e", "20250101", '{"events": []}')],
                                "id string, scoreboard_date string, raw_data string").withColumn("collected_at", F.current_timestamp())
    found = feeds.quarantine_rows(feeds.scoreboard_events(raw)).collect()
    assert sorted((r.raw_id, r.event_index, r.reason) for r in found) == [("r", 0, "missing_id"), ("r", 1, "bad_date")]


def test_teams_with_empty_logo_list_and_record(spark):
    raw = spark.createDataFrame([("1", "5", '{"team": {"id": "5", "name": "A", "logos": [], "record": {}}}')], "id string, team_id string, raw_data string")
    row = feeds.team_payloads(raw).select(*feeds.team_dimension_columns()).first()
    assert row.logo_url is None and row.record_summary == "0-0"
