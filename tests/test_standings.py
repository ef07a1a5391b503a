"""Standings: reconciliation against results, the official-or-computed table, scorer ranks."""

import datetime as dt

from leaguelens.plans import feeds, standings
from leaguelens.sources.tables import read_table
from tests.conftest import data_dir


def test_reconciliation_matches_brute_force(spark):
    d = data_dir("odd")
    got = {r.team_name: r for r in standings.standings_reconciliation(spark, d).collect()}
    staged = {r.team_name: r for r in feeds.standings_staging(spark, d).collect()}
    rows = read_table(spark, d, "staged_matches").collect()
    assert set(got) == set(staged)
    for name, s in staged.items():
        cut = dt.datetime.combine(s.snapshot_date, dt.time())
        p = pts = gd = 0
        for m in rows:
            if s.league_id is None or m.league_id != s.league_id or m.home_goals is None \
                    or m.away_goals is None or m.match_date is None or m.match_date >= cut:
                continue
            for team, gf, ga in ((m.home_team, m.home_goals, m.away_goals),
                                 (m.away_team, m.away_goals, m.home_goals)):
                if team == name:
                    p += 1
                    pts += 3 if gf > ga else 1 if gf == ga else 0
                    gd += gf - ga
        g = got[name]
        assert (g.computed_played, g.computed_points, g.computed_goal_diff) == (p, pts, gd)
        official = (g.official_played, g.official_points, g.official_goal_diff)
        assert g.agree == (None not in official and official == (p, pts, gd))


def test_fallback_never_mixes_sources(spark):
    rows = standings.standings_with_fallback(spark, data_dir("odd")).collect()
    sources = {}
    for r in rows:
        sources.setdefault(r.league_id, set()).add(r.source)
    assert all(len(v) == 1 for v in sources.values())
    official = {r.league_id for r in rows if r.source == "official"}
    assert official


def test_scorer_ranks_are_dense_and_ordered(spark):
    ranks = standings.rank_scorers(spark, data_dir("odd")).orderBy("rank").collect()
    assert [r["rank"] for r in ranks] == list(range(1, len(ranks) + 1))
    keys = [(-r.goals, -r.assists, r.player_id) for r in ranks]
    assert keys == sorted(keys)
    top = standings.top_scorers(spark, data_dir("odd")).orderBy("rank").collect()
    assert [tuple(r) for r in top] == [tuple(r) for r in ranks[:10]]
