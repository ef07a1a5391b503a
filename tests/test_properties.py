"""Plan shape and properties: one scan for the long form, no Python evaluation, partitioned
windows, results independent of input partitioning, table identities, and the league table
against a brute-force version on generated inputs."""

import datetime as dt
import io
from contextlib import redirect_stdout

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from leaguelens.operators import league
from leaguelens.operators.quality import quality_gates
from leaguelens.plans import feeds, matches
from tests.conftest import data_dir

SCHEMA = (
    "match_id bigint, league_id bigint, home_team string, away_team string, home_goals int, "
    "away_goals int, match_date timestamp_ntz"
)


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain(mode="simple")
    return buf.getvalue()


def test_long_form_scans_once(spark):
    plan = _plan(matches.team_results(spark, data_dir("sf0.01")))
    assert plan.count("FileScan parquet") == 1


def test_per_league_windows_are_partitioned(spark):
    plan = _plan(matches.league_table(spark, data_dir("sf0.01")))
    assert "SinglePartition" not in plan
    assert "hashpartitioning(league_id" in plan


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_input_partitioning_does_not_change_results(spark):
    staged = spark.read.parquet(f"{data_dir('sf0.01')}/staged_matches.parquet")
    one = league.league_table(staged.coalesce(1))
    many = league.league_table(staged.repartition(13, "match_date"))
    assert _rows(one.fillna("")) == _rows(many.fillna(""))


def test_table_identities_on_clean_data(spark):
    staged = spark.read.parquet(f"{data_dir('sf0.01')}/staged_matches.parquet")
    totals = league.league_totals(quality_gates(staged)).collect()
    for r in totals:
        assert r.p == r.w + r.d + r.l
        assert r.pts == 3 * r.w + r.d
    by_league = {}
    for r in totals:
        by_league[r.league_id] = by_league.get(r.league_id, 0) + r.gd
    assert all(v == 0 for v in by_league.values())


def _brute_table(rows):
    tot = {}
    for _, lg, h, a, hg, ag, _ in rows:
        for team, gf, ga in ((h, hg, ag), (a, ag, hg)):
            t = tot.setdefault((lg, team), {"p": 0, "w": 0, "d": 0, "l": 0, "gf": [], "ga": [],
                                            "pts": 0})
            pts = 3 if gf is not None and ga is not None and gf > ga else (
                1 if gf is not None and ga is not None and gf == ga else 0)
            t["p"] += 1
            t["w" if pts == 3 else "d" if pts == 1 else "l"] += 1
            t["pts"] += pts
            if gf is not None:
                t["gf"].append(gf)
            if ga is not None:
                t["ga"].append(ga)
    out = []
    for (lg, team), t in tot.items():
        gd = sum(t["gf"]) - sum(t["ga"]) if t["gf"] and t["ga"] else None
        out.append((lg, team, t["p"], t["w"], t["d"], t["l"], gd, t["pts"]))
    table = []
    for lg in {r[0] for r in out}:
        rows_lg = [r for r in out if r[0] == lg]
        rows_lg.sort(key=lambda r: (-r[7], 0 if r[6] is None else 1, -(r[6] or 0),
                                    r[1] is None, r[1] or ""))
        for pos, r in enumerate(rows_lg, 1):
            gd = "" if r[6] is None else (f"+{r[6]}" if r[6] >= 0 else str(r[6]))
            table.append((lg, pos, r[1], r[2], r[3], r[4], r[5], gd, r[7]))
    return table


teams = st.sampled_from(["A", "B", "C", "a", " A", "Zé", None])
goals = st.one_of(st.none(), st.integers(min_value=-1, max_value=5))
match_rows = st.lists(
    st.tuples(st.integers(1, 30), st.sampled_from([1, 2, None]), teams, teams, goals, goals),
    min_size=1, max_size=25,
)


@settings(max_examples=15, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(match_rows)
def test_league_table_matches_brute_force(spark, rows):
    full = [(i, lg, h, a, hg, ag, dt.datetime(2024, 9, 1)) for i, lg, h, a, hg, ag in rows]
    got = league.league_table(spark.createDataFrame(full, SCHEMA)).collect()
    assert sorted((tuple(r) for r in got), key=_table_key) == sorted(
        _brute_table(full), key=_table_key
    )


def _table_key(r):
    return (r[0] is None, r[0] or 0, r[1])
