"""Season history, projections, Elo and name suggestions against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
import re
from collections import defaultdict

import pytest

from leaguelens.operators import names, ratings, seasons, simulate
from leaguelens.plans import analytics
from leaguelens.sources.tables import read_table
from tests.conftest import data_dir

MATCHES = ("match_id long, league_id long, home_team string, away_team string, home_goals int, away_goals int, "
           "match_date timestamp_ntz")


def distinct(rows, unplayed=False):
    best = {}
    for r in rows:
        goals = (r.home_goals, r.away_goals)
        played = None not in goals and min(goals) >= 0
        if not (played or unplayed and goals == (None, None)) or r.match_date is None:
            continue
        if r.home_team is None or r.away_team is None or r.home_team == r.away_team:
            continue
        key = [(v is None, v if v is not None else 0) for v in (*goals, r.match_date, r.league_id, r.home_team, r.away_team)]
        if r.match_id not in best or key < best[r.match_id][0]:
            best[r.match_id] = (key, r)
    return sorted((r for _, r in best.values()), key=lambda r: (r.match_date, r.match_id))


def season(r):
    return r.match_date.year - (r.match_date.month < 7)


def points(a, b):
    return 3 * (a > b) + (a == b)


@pytest.mark.parametrize("sf", ["odd", "sf0.001"])
def test_standings_history(spark, sf):
    staged = read_table(spark, data_dir(sf), "staged_matches")
    played = defaultdict(lambda: defaultdict(list))
    for r in distinct(staged.collect()):
        table = played[r.league_id, season(r)]
        table[r.home_team].append((points(r.home_goals, r.away_goals), r.home_goals - r.away_goals))
        table[r.away_team].append((points(r.away_goals, r.home_goals), r.away_goals - r.home_goals))
    want = set()
    for key, table in played.items():
        for day in range(1, max(map(len, table.values())) + 1):
            rows = [(-sum(p for p, _ in m[:day]), -sum(g for _, g in m[:day]), team.encode(), team, len(m[:day])) for team, m in table.items()]
            want |= {(*key, day, team, i, n, -p, -g) for i, (p, g, _, team, n) in enumerate(sorted(rows), 1)}
    got = seasons.standings_history(staged).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def elo(matches):
    """Ratings and each match's lead, one match after the other."""
    rating, leads = defaultdict(lambda: 1500.0), {}
    for r in matches:
        leads[r.match_id] = rating[r.home_team] - rating[r.away_team]
        expected = 1 / (1 + 10 ** ((-leads[r.match_id] - 100) / 400))
        result = 1.0 if r.home_goals > r.away_goals else 0.5 if r.home_goals == r.away_goals else 0.0
        move = 20 * (result - expected)
        rating[r.home_team] += move
        rating[r.away_team] -= move
    return rating, leads


def chances(lead):
    e = 1 / (1 + 10 ** ((-lead - 100) / 400))
    draw = 1.28 * e * (1 - e)
    return e - draw / 2, draw, 1 - (e - draw / 2) - draw


def test_elo_equals_match_by_match(spark):
    d = data_dir("sf0.01")
    staged = read_table(spark, d, "staged_matches")
    rating, leads = elo(distinct(staged.collect()))
    history = ratings.elo_history(seasons.distinct_matches(staged))
    assert {r.match_id: pytest.approx(r.lead, abs=0.05) for r in history.leads.collect()} == leads
    assert {r.team: pytest.approx(r.rating, abs=0.05) for r in history.ratings.collect()} == dict(rating)
    fixtures = {(r.match_id, r.home_team, r.away_team, r.match_date) for r in staged.collect() if r.home_goals is None and r.away_goals is None}
    got = analytics.elo_predictions(spark, d).collect()
    assert {tuple(r)[:4] for r in got} == fixtures and len(got) == len(fixtures)
    for r in got:
        if r.home_team is None or r.away_team is None or r.home_team == r.away_team:
            assert r.p_home is r.p_draw is r.p_away is None
        else:
            want = chances(rating.get(r.home_team, 1500.0) - rating.get(r.away_team, 1500.0))
            assert (r.p_home, r.p_draw, r.p_away) == pytest.approx(want, rel=1e-3)
    ranked = ratings.elo_ratings(seasons.distinct_matches(staged)).orderBy("rank").collect()
    assert [r["rank"] for r in ranked] == list(range(1, len(rating) + 1))
    assert [r.rating for r in ranked] == sorted((r.rating for r in ranked), reverse=True)


def test_simulated_season_equals_all_outcomes(spark):
    day = lambda n: dt.datetime(2024, 9, 1) + dt.timedelta(days=n)
    rows = [(1, None, "A", "B", 1, 0, day(0)), (2, None, "C", "A", 2, 2, day(1)), (2, None, "C", "A", None, None, day(1)),
            (3, None, "B", "C", None, None, day(2)), (4, None, "A", "C", None, None, day(3)), (5, None, "D", "A", None, None, day(4)),
            (6, None, "B", "D", None, None, day(5)), (7, 9, "A", "B", 3, 0, day(-400)), (8, 9, "A", "B", 0, 0, day(0)),
            (9, 8, "A", "B", None, None, day(0)), (10, 9, "A", "A", None, None, day(0))]
    odds = {3: (0.5, 0.3, 0.2), 4: (0.2, 0.2, 0.6), 5: None, 6: (0.1, 0.4, 0.5)}
    table = spark.createDataFrame([(i, *(p or (None,) * 3)) for i, p in odds.items()], "match_id long, p_home double, p_draw double, p_away double")
    got = {(r.league_id, r.team): r for r in simulate.simulate_season(
        spark.createDataFrame(rows, MATCHES), lambda m: m.join(table, "match_id", "left")).collect()}
    first, expected = defaultdict(float), defaultdict(float)
    for outcome in itertools.product(range(3), repeat=4):
        total, chance = {"A": 4, "B": 0, "C": 1, "D": 0}, 1.0
        for result, (i, p) in zip(outcome, odds.items()):
            home, away = rows[i][2], rows[i][3]
            chance *= (p or (1 / 3,) * 3)[result]
            total[home] += (3, 1, 0)[result]
            total[away] += (0, 1, 3)[result]
        leaders = [t for t in total if total[t] == max(total.values())]
        for t in total:
            expected[t] += chance * total[t]
            first[t] += chance * (t in leaders) / len(leaders)
    assert set(got) == {*((None, t) for t in "ABCD"), (9, "A"), (9, "B")}
    for t in "ABCD":
        r = got[None, t]
        assert r.expected_points == pytest.approx(expected[t]) and r.p_first == pytest.approx(first[t], abs=0.02)
    assert tuple(got[None, "A"])[2:6] == (2024, 2, 2, 4)
    assert tuple(got[9, "B"])[2:] == (2024, 1, 0, 1, 1.0, 0.5)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain(name):
    return re.sub(" +", " ", name.strip(" ")).lower()


@pytest.mark.parametrize("most", [0, 1, 2, 3])
def test_suggestions_equal_comparing_every_pair(spark, most):
    draw = random.Random(most)
    made = lambda n: ["".join(draw.choice("aB é") for _ in range(draw.randint(0, 8))) for _ in range(n)]
    known = sorted({*made(60), "Long name " * 40, "a"})
    asked = [*made(150), known[0], None, None, "Long nmae " * 40, "LONG NAME " * 40 + "x"]
    pairs = list(zip(asked, reversed(asked)))
    got = names.suggest_teams(spark.createDataFrame(pairs, "home_team string, away_team string"),
                              spark.createDataFrame([(k,) for k in known], "team string"), most).collect()
    want = set()
    for name in {n for n in asked if n is not None} - set(known):
        near = [(edits(plain(name), plain(k)), k.encode(), k) for k in known]
        near = sorted(x for x in near if x[0] <= most)
        same = [x for x in near if x[0] == near[0][0]]
        want.add((name, 2 * asked.count(name), near[0][2] if near else None, near[0][0] if near else None, len(same)))
    assert len(got) == len(want) and {tuple(r) for r in got} == want
