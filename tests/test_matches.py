"""Match-staging queries compared with DuckDB statements of their expected results on the sf0.01 and odd tables."""

import pytest

from leaguelens.plans import matches
from tests.conftest import assert_same_rows, data_dir, duck

CASES = [
    (matches.team_results, matches.TEAM_RESULTS_SQL),
    (matches.league_totals, matches.LEAGUE_TOTALS_SQL),
    (matches.league_table, matches.LEAGUE_TABLE_SQL),
    (matches.recent_matches, matches.RECENT_MATCHES_SQL),
    (matches.season_summary, matches.SEASON_SUMMARY_SQL),
    (matches.derive_team_ratings, matches.DERIVE_TEAM_RATINGS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql(spark, sf, query, sql):
    d = data_dir(sf)
    assert_same_rows(query(spark, d), duck(d), sql)


def test_head_to_head_and_form_match_python(spark):
    from collections import defaultdict

    from leaguelens.operators import league
    from leaguelens.operators.quality import quality_gates
    from leaguelens.sources.tables import read_table

    clean = quality_gates(read_table(spark, data_dir("odd"), "staged_matches"))
    rows = clean.collect()
    h2h = defaultdict(lambda: [0, 0, 0, 0, 0, 0])
    for r in rows:
        if r.home_team == r.away_team:
            continue
        flip = r.home_team > r.away_team
        a, b = (r.away_team, r.home_team) if flip else (r.home_team, r.away_team)
        ga, gb = (r.away_goals, r.home_goals) if flip else (r.home_goals, r.away_goals)
        s = h2h[(a, b)]
        s[0] += 1
        s[1] += ga > gb
        s[2] += ga < gb
        s[3] += ga == gb
        s[4] += ga
        s[5] += gb
    got = {(r.team_a, r.team_b): [r.matches, r.a_wins, r.b_wins, r.draws, r.a_goals, r.b_goals]
           for r in league.head_to_head(clean).collect()}
    assert got == {k: list(v) for k, v in h2h.items()}

    per_team = defaultdict(list)
    for r in rows:
        for team, gf, ga in ((r.home_team, r.home_goals, r.away_goals),
                             (r.away_team, r.away_goals, r.home_goals)):
            per_team[team].append((r.match_date, r.match_id, "W" if gf > ga else
                                   "D" if gf == ga else "L"))
    want = {}
    for team, res in per_team.items():
        last = sorted(res)[-5:]
        want[team] = "".join(x[2] for x in last)
    got_form = {r.team: r.form for r in league.team_form(clean).collect()}
    assert got_form == want
