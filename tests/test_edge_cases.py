"""Edge cases worked by hand: ordering of null kick-offs, ties cut by assists, unreadable
tables, teams in two groups, club changes, late snapshots and unknown teams."""

import datetime as dt
import json
import os

import pytest

from leaguelens.operators import league, staging
from leaguelens.operators import standings as standings_ops
from leaguelens.operators.quality import quality_gates
from leaguelens.schemas import FACTS
from leaguelens.sources.tables import read_parquet

MATCHES = (
    "match_id bigint, league_id bigint, home_team string, away_team string, home_goals int, "
    "away_goals int, match_date timestamp_ntz"
)
SNAPS = "snapshot_date date, source_file string, pos bigint, record string, landed_at timestamp"


def test_null_kickoff_is_first_in_recent_and_removed_by_gates(spark):
    rows = [(1, 1, "A", "B", 1, 0, dt.datetime(2024, 9, 1)), (2, 1, "C", "D", 0, 0, None)]
    df = spark.createDataFrame(rows, MATCHES)
    recent = league.recent_matches(df).orderBy("n").collect()
    assert [r.id for r in recent] == [2, 1] and recent[0].date is None
    assert [r.match_id for r in quality_gates(df).collect()] == [1]


def _scorer(pid, goals, assists, team="T", name=None):
    return json.dumps({
        "player": {"id": pid, "name": name or f"P{pid}"},
        "statistics": [{"team": {"name": team}, "league": {"id": 1},
                        "goals": {"total": goals, "assists": assists},
                        "games": {"appearences": 10}}],
    })


def test_eleven_level_scorers_cut_the_fewest_assists(spark):
    t = dt.datetime(2024, 9, 1, 6)
    rows = [(dt.date(2024, 9, 1), "topscorers_2024-09-01.json", i, _scorer(100 + i, 9, i), t)
            for i in range(11)]
    st = staging.scorer_staging(staging.scorer_versions(spark.createDataFrame(rows, SNAPS)))
    top = standings_ops.top_scorers(st).collect()
    assert len(top) == 10
    assert 100 not in {r.player_id for r in top}  # zero assists: ranked eleventh


def test_empty_statistics_rejected_and_null_assists_stored_as_zero(spark):
    t = dt.datetime(2024, 9, 1, 6)
    empty = json.dumps({"player": {"id": 7, "name": "X"}, "statistics": []})
    rows = [
        (dt.date(2024, 9, 1), "topscorers_2024-09-01.json", 0, empty, t),
        (dt.date(2024, 9, 1), "topscorers_2024-09-01.json", 1, _scorer(8, 3, None), t),
    ]
    v = {r.pos: r for r in staging.scorer_versions(spark.createDataFrame(rows, SNAPS)).collect()}
    assert v[0].reason == "empty_statistics"
    assert v[1].reason is None and v[1].assists == 0


def test_club_change_keeps_old_club_with_new_totals(spark):
    rows = [
        (dt.date(2024, 9, 1), "topscorers_2024-09-01.json", 0, _scorer(5, 3, 1, team="Old"),
         dt.datetime(2024, 9, 1, 6)),
        (dt.date(2024, 10, 1), "topscorers_2024-10-01.json", 0, _scorer(5, 8, 2, team="New"),
         dt.datetime(2024, 10, 1, 6)),
    ]
    st = staging.scorer_staging(staging.scorer_versions(spark.createDataFrame(rows, SNAPS)))
    r = st.first()
    assert (r.team, r.goals, r.assists) == ("Old", 8, 2)


def _standings(league_id, groups):
    def entry(name, rank, pts):
        return {"rank": rank, "team": {"name": name}, "points": pts, "goalsDiff": 0,
                "all": {"played": 1, "win": 0, "draw": 1, "lose": 0,
                        "goals": {"for": 1, "against": 1}}}

    return json.dumps({"league": {"id": league_id, "standings": [
        [entry(*e) for e in g] for g in groups
    ]}})


def test_team_in_two_groups_keeps_later_group_and_late_snapshot_loses(spark):
    rows = [
        (dt.date(2024, 9, 2), "standings_2024-09-02.json", 0,
         _standings(1, [[("X", 1, 10)], [("X", 4, 20)]]), dt.datetime(2024, 9, 2, 6)),
        # an older snapshot that lands after the newer one
        (dt.date(2024, 9, 1), "standings_2024-09-01.json", 0,
         _standings(1, [[("X", 2, 5)]]), dt.datetime(2024, 9, 3, 6)),
    ]
    files = staging.standing_files(spark.createDataFrame(rows, SNAPS))
    st = staging.standings_staging(staging.standing_entries(files)).collect()
    assert [(r.team_name, r["rank"], r.points) for r in st] == [("X", 4, 20)]


def test_unreadable_fact_table_is_an_error(spark, scratch):
    bad = os.path.join(scratch, "facts")
    os.makedirs(bad)
    with open(os.path.join(bad, "part-0.parquet"), "wb") as f:
        f.write(b"not a parquet file")  # a damaged table, made up for the test
    with pytest.raises(Exception):
        read_parquet(spark, bad, FACTS, missing_ok=True).count()
