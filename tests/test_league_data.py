"""Match tracing, player facts, club names and dashboard documents against plain versions."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter, defaultdict

import pytest

from leaguelens.operators import clubs, players, trace
from leaguelens.plans import analytics, dashboard, feeds, matches, standings, warehouse
from leaguelens.sources.tables import read_table
from tests.conftest import assert_same_rows, data_dir, duck

MATCH = "match_id long, home_team string, away_team string, home_goals int, away_goals int, match_date timestamp_ntz"


def objects(rows):
    """The rows whose record is a JSON object, parsed."""
    for r in rows:
        try:
            record = json.loads(r.record)
        except ValueError:
            continue
        if isinstance(record, dict):
            yield r, record


def at(value, *path):
    """The value at a path, ``...`` where a key is missing."""
    for key in path:
        value = value.get(key, ...) if isinstance(value, dict) else ...
    return value


def items(value):
    return value if isinstance(value, list) else []


@pytest.mark.parametrize("sf", ["odd", "sf0.001"])
def test_trace(spark, sf):
    d = data_dir(sf)
    assert_same_rows(feeds.trace_matches(spark, d), duck(d), feeds.TRACE_MATCHES_SQL)


def test_trace_tells_every_status(spark):
    day = dt.datetime(2024, 9, 20)
    row = lambda i, h, a, team="A": (i, team, "B", h, a, day)
    versions = spark.createDataFrame([row(2, 1, 1), row(2, 1, 1), row(3, 1, 0), row(7, 2, 2), row(7, None, None), row(8, -1, 0)], MATCH)
    staged = spark.createDataFrame([row(1, 0, 0), row(4, 1, 1), row(5, 1, 1), row(5, None, 1), row(6, 1, 1, None), row(7, None, None), row(8, None, 3)], MATCH)
    facts = spark.createDataFrame([(1,), (1,), (2,)], "match_id long")
    got = {r.match_id: tuple(r)[1:] for r in trace.trace_matches(versions, staged, facts).collect()}
    assert got == {1: (0, 1, 2, "stored"), 2: (2, 0, 1, "orphan"), 3: (1, 0, 0, "not_staged"), 4: (0, 1, 0, "ready"), 5: (0, 2, 0, "mixed"),
                   6: (0, 1, 0, "invalid"), 7: (2, 1, 0, "stuck"), 8: (1, 1, 0, "unplayed")}


def number(value):
    if isinstance(value, str) and re.fullmatch("-?[0-9]+", value):
        return int(value)
    return value if isinstance(value, int) and not isinstance(value, bool) else ...


def plain_player_seasons(rows):
    elements = {}
    for r in rows:
        elements[r.source_file, r.pos] = max(elements.get((r.source_file, r.pos), r), r, key=lambda r: (r.landed_at, r.record))
    out = {}
    for r, record in objects(elements[k] for k in sorted(elements)):
        player, name = number(at(record, "player", "id")), at(record, "player", "name")
        for s in items(at(record, "statistics")):
            key = (player, number(at(s, "league", "id")), number(at(s, "league", "season")), at(s, "team", "name"))
            counts = [at(s, "goals", "total"), at(s, "goals", "assists"), at(s, "games", "appearences")]
            counts = [0 if c is None else number(c) for c in counts]
            if ... not in key and None not in key and ... not in counts:
                out[key] = (None if name is ... else name, *counts)
    return {(*k, *v) for k, v in out.items()}


@pytest.mark.parametrize("sf", ["odd", "sf0.001"])
def test_player_seasons(spark, sf):
    d = data_dir(sf)
    got = warehouse.fact_player_seasons(spark, d).collect()
    want = plain_player_seasons(read_table(spark, d, "scorer_snapshots").collect())
    assert len(got) == len(want) > 0 and {tuple(r) for r in got} == want


def test_player_seasons_keep_earlier_clubs_and_skip_bad_elements(spark):
    # made-up records
    def stat(team, goals, season=2024, **more):
        return {"team": {"name": team}, "league": {"id": 7, "season": season}, "goals": {"total": goals, "assists": None}, "games": {"appearences": "3"}} | more

    def record(*stats, player="9"):
        return json.dumps({"player": {"id": player, "name": "P"}, "statistics": stats})

    landed = dt.datetime(2024, 9, 25)
    rows = [("b", 0, record(stat("X", 5))), ("a", 0, record(stat("X", 8), stat("Y", 1), stat("Z", "?"))), ("b", 1, record(stat("X", 6), stat("X", 7))),
            ("c", 0, record(stat("X", 9, season=None), stat(None, 9), stat("X", 9, games={}))), ("c", 1, record(stat("X", 9), player=None)), ("c", 2, "[1]"), ("c", 3, "{")]
    snapshots = spark.createDataFrame([(*r, landed) for r in rows], "source_file string, pos long, record string, landed_at timestamp")
    got = sorted(map(tuple, players.player_seasons(snapshots).collect()))
    assert got == [(9, 7, 2024, "X", "P", 7, 0, 3), (9, 7, 2024, "Y", "P", 1, 0, 3)]
    assert players.player_seasons(snapshots.limit(0)).count() == 0


def plain_clubs(mentions):
    """``mentions`` counts (name, id) pairs."""
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    plain = lambda name: re.sub(" +", " ", name.strip(" ")).lower()
    for name, i in mentions:
        parent[find(("name", plain(name)))] = find(("id", i)) if i is not None else find(("name", plain(name)))
    count, ids, members = Counter(), defaultdict(set), defaultdict(set)
    for (name, i), n in mentions.items():
        club = find(("name", plain(name)))
        count[name] += n
        members[club].add(name)
        ids[club] |= {i} - {None}
    return {(name, count[name], min(names, key=lambda n: (-count[n], n)), min(ids[club], default=None))
            for club, names in members.items() for name in names}


@pytest.mark.parametrize("sf", ["odd", "sf0.001"])
def test_club_names(spark, sf):
    d = data_dir(sf)
    rows = {t: read_table(spark, d, t).collect() for t in ("fixture_snapshots", "standing_snapshots", "scorer_snapshots", "staged_matches", "team_ratings")}
    teams = [at(r, "teams", side) for _, r in objects(rows["fixture_snapshots"]) for side in ("home", "away")]
    teams += [at(e, "team") for _, r in objects(rows["standing_snapshots"]) for g in items(at(r, "league", "standings")) for e in items(g)]
    teams += [at(s, "team") for _, r in objects(rows["scorer_snapshots"]) for s in items(at(r, "statistics"))]
    mentions = Counter((at(t, "name"), i if isinstance(i := at(t, "id"), int) else None) for t in teams if isinstance(at(t, "name"), str))
    mentions.update((n, None) for r in rows["staged_matches"] for n in (r.home_team, r.away_team) if n is not None)
    mentions.update((r.team, None) for r in rows["team_ratings"])
    got = analytics.unify_team_names(spark, d).collect()
    want = plain_clubs(mentions)
    assert len(got) == len(want) > 0 and {tuple(r) for r in got} == want


def test_club_links_chain(spark):
    chain = [(f"N{i}", i + k, 1) for i in range(40) for k in (0, 1)]
    rows = [*chain, ("alone", None, 2), (" ALONE ", None, 2), ("Älone", None, 1), ("n7", None, 5)]
    got = {tuple(r) for r in clubs.unify_names(spark.createDataFrame(rows, "name string, team_id long, mentions long")).collect()}
    assert got == plain_clubs({(n, i): m for n, i, m in rows})
    assert {r[2] for r in got} == {"n7", " ALONE ", "Älone"}


def test_publishing_again_replaces_all_documents(spark, scratch):
    one = spark.createDataFrame([(1, "a"), (None, None)], "league_id long, source string")
    first = dashboard.publish(one, scratch)
    second = dashboard.publish(one.filter("league_id = 1"), scratch)
    assert first != second and dashboard.T.committed_versions(spark, scratch) == [1, 2]
    assert sorted(r.value for r in spark.read.text(first).collect()) == ['{"league_id":1,"source":"a"}', '{"league_id":null,"source":null}']
    assert [r.value for r in spark.read.text(second).collect()] == ['{"league_id":1,"source":"a"}']
