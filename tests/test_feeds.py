"""Feed acceptance rules checked against a plain-Python reading of every element of the odd
tables (nulls, repeats, truncated JSON, junk values), plus small cases built by the test."""

import datetime as dt
import json
import re

import pytest

from leaguelens.operators import audit, staging
from leaguelens.sources.tables import read_table
from tests.conftest import data_dir

MISSING = object()
INT_TEXT = re.compile(r"^-?[0-9]+$")
ISO = re.compile(
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?"
    r"(Z|[+-][0-9]{2}:?[0-9]{2})?$"
)


def get(obj, *path):
    cur = obj
    for k in path:
        if isinstance(k, int):
            if not isinstance(cur, list) or len(cur) <= k:
                return MISSING
        elif not isinstance(cur, dict) or k not in cur:
            return MISSING
        cur = cur[k]
    return cur


def as_int(v, bits, text_ok):
    if isinstance(v, bool):
        return MISSING
    if isinstance(v, int):
        n = v
    elif text_ok and isinstance(v, str) and INT_TEXT.match(v):
        n = int(v)
    else:
        return MISSING
    lim = 2 ** (bits - 1)
    return n if -lim <= n < lim else MISSING


def wall_clock(v):
    if not isinstance(v, str) or not ISO.match(v):
        return MISSING
    base = re.sub(r"(Z|[+-][0-9]{2}:?[0-9]{2})$", "", v)
    try:
        return dt.datetime.fromisoformat(base)
    except ValueError:
        return MISSING


def name_ok(v):
    return v is None or (isinstance(v, str) and len(v) <= 255)


def parse(record):
    try:
        obj = json.loads(record)
    except ValueError:
        return MISSING
    return obj if isinstance(obj, dict) else MISSING


def py_fixture(record):
    obj = parse(record)
    if obj is MISSING:
        return ("unparseable", None)
    paths = [("fixture", "id"), ("fixture", "date"), ("league", "id"), ("teams", "home", "name"),
             ("teams", "away", "name"), ("goals", "home"), ("goals", "away")]
    fid, date, league, home, away, hg, ag = (get(obj, *p) for p in paths)
    if any(v is MISSING for v in (fid, date, league, home, away, hg, ag)):
        return ("missing_field", None)
    if fid is None:
        return ("null_key", None)
    vals = {
        "match_id": as_int(fid, 64, True),
        "league_id": None if league is None else as_int(league, 64, True),
        "home_goals": None if hg is None else as_int(hg, 32, True),
        "away_goals": None if ag is None else as_int(ag, 32, True),
        "match_date": None if date is None else wall_clock(date),
    }
    if any(v is MISSING for v in vals.values()) or not (name_ok(home) and name_ok(away)):
        return ("bad_value", None)
    vals.update(home_team=home, away_team=away)
    return (None, vals)


def py_scorer(record):
    obj = parse(record)
    if obj is MISSING:
        return ("unparseable", None)
    pid, name, stats = get(obj, "player", "id"), get(obj, "player", "name"), get(obj, "statistics")
    if MISSING in (pid, name, stats):
        return ("missing_field", None)
    if not isinstance(stats, list):
        return ("missing_field", None)
    if stats:
        f = stats[0]
        firsts = [get(f, "team", "name"), get(f, "goals", "total"), get(f, "goals", "assists"),
                  get(f, "games", "appearences")]
        if any(v is MISSING for v in firsts):
            return ("missing_field", None)
    else:
        return ("empty_statistics", None)
    if pid is None:
        return ("null_key", None)
    team, goals, assists, apps = firsts
    counts = [None if c is None else as_int(c, 32, False) for c in (goals, assists, apps)]
    if as_int(pid, 64, True) is MISSING or MISSING in counts or not name_ok(name) \
            or not name_ok(team):
        return ("bad_value", None)
    league = get(stats[0], "league", "id")
    lid = as_int(league, 64, False) if league not in (MISSING, None) else None
    return (None, {
        "player_id": as_int(pid, 64, True), "player_name": name, "team": team,
        "goals": counts[0] or 0, "assists": counts[1] or 0, "appearances": counts[2] or 0,
        "league_id": None if lid is MISSING else lid,
    })


def _latest_copies(df):
    best = {}
    for r in df.select("source_file", "pos", "landed_at", "record").collect():
        k = (r.source_file, r.pos)
        if k not in best or (r.landed_at, r.record) > best[k]:
            best[k] = (r.landed_at, r.record)
    return best


@pytest.mark.parametrize("sf", ["odd", "sf0.001"])
def test_fixture_rules_match_python(spark, sf):
    snaps = read_table(spark, data_dir(sf), "fixture_snapshots")
    got = {(r.source_file, r.pos): r for r in staging.fixture_versions(snaps).collect()}
    want = _latest_copies(snaps)
    assert set(got) == set(want)
    for k, (_, record) in want.items():
        reason, vals = py_fixture(record)
        assert got[k].reason == reason, (k, record[:200])
        if reason is None:
            for c, v in vals.items():
                assert got[k][c] == v, (k, c)


@pytest.mark.parametrize("sf", ["odd", "sf0.001"])
def test_scorer_rules_match_python(spark, sf):
    snaps = read_table(spark, data_dir(sf), "scorer_snapshots")
    got = {(r.source_file, r.pos): r for r in staging.scorer_versions(snaps).collect()}
    want = _latest_copies(snaps)
    assert set(got) == set(want)
    for k, (_, record) in want.items():
        reason, vals = py_scorer(record)
        assert got[k].reason == reason, (k, record[:200])
        if reason is None:
            for c, v in vals.items():
                assert got[k][c] == v, (k, c)


def test_standings_use_latest_entry_of_first_elements(spark):
    snaps = read_table(spark, data_dir("odd"), "standing_snapshots")
    firsts = {}
    for r in snaps.collect():
        cur = firsts.get(r.source_file)
        cand = (-r.pos, r.landed_at, r.record)
        if cur is None or cand > cur:
            firsts[r.source_file] = cand
    latest = {}
    ints = ["rank", "points", "goalsDiff"]
    for f in sorted(firsts):
        obj = parse(firsts[f][2])
        groups = get(obj, "league", "standings") if obj is not MISSING else MISSING
        if groups is MISSING or not isinstance(groups, list) or \
                not all(isinstance(g, list) for g in groups):
            continue
        for gi, g in enumerate(groups):
            for ei, e in enumerate(g):
                vals = [get(e, k) for k in ints] + [get(e, "all", k) for k in
                        ("played", "win", "draw", "lose")] + \
                       [get(e, "all", "goals", "for"), get(e, "all", "goals", "against")]
                name = get(e, "team", "name")
                if name is MISSING or MISSING in vals or name is None:
                    continue
                vals = [None if v is None else as_int(v, 32, True) for v in vals]
                if MISSING in vals or not name_ok(name):
                    continue
                latest[name] = ((f, gi, ei), vals)
    entries = staging.standing_entries(staging.standing_files(snaps))
    got = {r.team_name: r for r in staging.standings_staging(entries).collect()}
    assert set(got) == set(latest)
    for name, (_, vals) in latest.items():
        r = got[name]
        assert [r["rank"], r.points, r.goal_diff, r.played, r.wins, r.draws, r.losses,
                r.goals_for, r.goals_against] == vals


def _snap_rows(spark, rows):
    return spark.createDataFrame(
        rows, "snapshot_date date, source_file string, pos bigint, record string, "
              "landed_at timestamp",
    )


def _fx(fid, hg, ag, date="2024-09-20T00:30:00+01:00", home="A", away="B"):
    return json.dumps({"fixture": {"id": fid, "date": date}, "league": {"id": 1},
                       "teams": {"home": {"name": home}, "away": {"name": away}},
                       "goals": {"home": hg, "away": ag}})


def test_first_version_is_final_and_late_older_file_wins(spark):
    d1, d2 = dt.date(2024, 9, 20), dt.date(2024, 9, 21)
    t1, t2, t3 = (dt.datetime(2024, 9, 21, h) for h in (1, 2, 3))
    rows = [
        (d2, "fixtures_2024-09-21_b.json", 0, _fx(1, 2, 1), t1),
        # an older snapshot landing later still holds the earliest version
        (d1, "fixtures_2024-09-20_a.json", 0, _fx(1, None, None), t3),
        (d2, "fixtures_2024-09-21_b.json", 1, _fx(2, "2", 0), t2),
    ]
    snaps = _snap_rows(spark, rows)
    staged = spark.createDataFrame([], "match_id bigint, league_id bigint, home_team string, "
                                   "away_team string, home_goals int, away_goals int, "
                                   "match_date timestamp_ntz")
    out = {r.match_id: r for r in staging.stage_fixtures(staged, staging.fixture_versions(snaps))
           .collect()}
    assert out[1].home_goals is None and out[1].away_goals is None
    assert out[2].home_goals == 2
    # wall-clock kick-off, offset dropped
    assert out[1].match_date == dt.datetime(2024, 9, 20, 0, 30)
    corrections = audit.fixture_corrections(staging.fixture_versions(snaps)).collect()
    assert corrections == []


def test_missing_key_rejects_only_that_record(spark):
    t = dt.datetime(2024, 9, 21, 1)
    no_goals = json.loads(_fx(3, 1, 1))
    del no_goals["goals"]
    rows = [
        (dt.date(2024, 9, 21), "f_1.json", 0, json.dumps(no_goals), t),
        (dt.date(2024, 9, 21), "f_1.json", 1, _fx(4, "?", 1), t),
        (dt.date(2024, 9, 21), "f_1.json", 2, _fx(None, 1, 1), t),
        (dt.date(2024, 9, 21), "f_1.json", 3, _fx(5, 1, 1, home="X" * 256), t),
        # a truncated record, made up for the test
        (dt.date(2024, 9, 21), "f_1.json", 4, '{"fixture": {"id": 6', t),
        (dt.date(2024, 9, 21), "f_1.json", 5, _fx(7, 1, 1), t),
    ]
    got = {r.pos: r.reason for r in staging.fixture_versions(_snap_rows(spark, rows)).collect()}
    assert got == {0: "missing_field", 1: "bad_value", 2: "null_key", 3: "bad_value",
                   4: "unparseable", 5: None}


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_late_files_match_pairwise_count(spark, sf):
    from leaguelens.plans import feeds as feed_plans

    files = []
    for feed, table in feed_plans.FEED_TABLES.items():
        per = {}
        for r in read_table(spark, data_dir(sf), table).collect():
            # a file's date is the one in its name, whatever its rows say
            named = dt.date.fromisoformat(r.source_file.split("_")[1][:10])
            per[r.source_file] = (named, min(per.get(r.source_file, (named, r.landed_at))[1], r.landed_at))
        files += [(feed, f, d, t) for f, (d, t) in per.items()]
    want = {}
    for feed, f, d, t in files:
        n = sum(1 for feed2, f2, d2, t2 in files if feed2 == feed and d2 > d and t2 < t)
        if n:
            want[(feed, f)] = n
    got = {(r.feed, r.source_file): r.newer_before
           for r in feed_plans.late_snapshot_audit(spark, data_dir(sf)).collect()}
    assert got == want


def test_staging_outputs_have_declared_schemas(spark):
    from leaguelens import schemas
    from leaguelens.plans import feeds as feed_plans

    d = data_dir("sf0.001")
    assert feed_plans.stage_standings(spark, d).schema == schemas.STANDINGS
    assert feed_plans.stage_scorers(spark, d).schema == schemas.SCORERS
    assert feed_plans.stage_fixtures(spark, d).schema == schemas.MATCHES


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_fixture_queries_match_duckdb_json_reading(spark, sf):
    from leaguelens.plans import feeds as feed_plans
    from tests.conftest import assert_same_rows, duck

    d = data_dir(sf)
    con = duck(d)
    assert_same_rows(feed_plans.flatten_fixtures(spark, d), con, feed_plans.FLATTEN_FIXTURES_SQL)
    assert_same_rows(feed_plans.fixture_rejects(spark, d), con, feed_plans.FIXTURE_REJECTS_SQL)
    assert_same_rows(feed_plans.stage_fixtures(spark, d), con, feed_plans.STAGE_FIXTURES_SQL)


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_scorer_queries_match_duckdb_json_reading(spark, sf):
    from leaguelens.plans import feeds as feed_plans
    from leaguelens.plans import standings as standing_plans
    from tests.conftest import assert_same_rows, duck

    d = data_dir(sf)
    con = duck(d)
    for query, sql in (
        (feed_plans.flatten_scorers, feed_plans.FLATTEN_SCORERS_SQL),
        (feed_plans.scorer_rejects, feed_plans.SCORER_REJECTS_SQL),
        (feed_plans.stage_scorers, feed_plans.STAGE_SCORERS_SQL),
        (standing_plans.rank_scorers, feed_plans.RANK_SCORERS_SQL),
        (standing_plans.top_scorers, feed_plans.TOP_SCORERS_SQL),
        (standing_plans.top_scorers_by_league, feed_plans.TOP_SCORERS_BY_LEAGUE_SQL),
    ):
        assert_same_rows(query(spark, d), con, sql)


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_standing_queries_match_duckdb_json_reading(spark, sf):
    from leaguelens.plans import feeds as feed_plans
    from leaguelens.plans import standings as standing_plans
    from tests.conftest import assert_same_rows, duck

    d = data_dir(sf)
    con = duck(d)
    for query, sql in (
        (feed_plans.flatten_standings, feed_plans.FLATTEN_STANDINGS_SQL),
        (feed_plans.standing_rejects, feed_plans.STANDING_REJECTS_SQL),
        (feed_plans.stage_standings, feed_plans.STAGE_STANDINGS_SQL),
        (standing_plans.official_standings, feed_plans.OFFICIAL_STANDINGS_SQL),
    ):
        assert_same_rows(query(spark, d), con, sql)


def test_integer_text_counts_as_its_number(spark):
    # made-up records: numbers as text in standings and player ids
    day, landed = dt.date(2024, 9, 20), dt.datetime(2024, 9, 20)

    def entry(team, rank):
        return {"team": {"name": team}, "rank": rank, "points": "7", "goalsDiff": "-2",
                "all": {"played": 3, "win": 2, "draw": 1, "lose": 0, "goals": {"for": "5", "against": None}}}

    record = json.dumps({"league": {"id": 1, "standings": [[entry("A", "2"), entry("B", "2.0"), entry("C", "two")]]}})
    entries = staging.standing_entries(staging.standing_files(_snap_rows(spark, [(day, "standings_a.json", 0, record, landed)])))
    assert {r.team_name: (r.reason, r["rank"]) for r in entries.collect()}["A"] == (None, 2)
    assert [tuple(r)[:10] for r in staging.standings_staging(entries).select(
        "team_name", "rank", "points", "goal_diff", "goals_for", "goals_against").collect()] == [("A", 2, 7, -2, 5, None)]

    def player(pid, team, goals=1):
        return json.dumps({"player": {"id": pid, "name": "P"}, "statistics": [
            {"team": {"name": team}, "goals": {"total": goals, "assists": 0}, "games": {"appearences": 1}}]})

    rows = [(day, "topscorers_a.json", i, r, landed) for i, r in enumerate([player(7, "A"), player("7", "B"), player("7", "C", "1"), player("x", "C")])]
    versions = staging.scorer_versions(_snap_rows(spark, rows))
    assert {r.pos: r.reason for r in versions.collect()} == {0: None, 1: None, 2: "bad_value", 3: "bad_value"}
    assert [tuple(r) for r in audit.scorer_transfers(versions).collect()] == [(7, "A", "B", 2)]
