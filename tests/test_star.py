"""A ten-match season worked by hand, pinned team ids, gates and dimensions."""

import datetime as dt

from pyspark.sql import functions as F

from leaguelens.functions.columns import surrogate_key
from leaguelens.operators import form, league, star
from leaguelens.operators.quality import quality_gates
from leaguelens.plans import star as star_plans
from tests.conftest import assert_same_rows, data_dir, duck

SCHEMA = (
    "match_id bigint, league_id bigint, home_team string, away_team string, home_goals int, "
    "away_goals int, match_date timestamp_ntz"
)

# (id, kick-off day and hour, home, away, score); teams lettered in order of appearance
SEASON = [
    (10001, (2024, 9, 20, 19), "A", "B", 2, 1),
    (10002, (2024, 9, 20, 17), "C", "D", 1, 0),
    (10003, (2024, 9, 21, 19), "E", "F", 3, 1),
    (10004, (2024, 9, 21, 17), "G", "H", 0, 0),
    (10005, (2024, 9, 22, 19), "I", "J", 1, 2),
    (10006, (2024, 9, 27, 19), "B", "C", 1, 1),
    (10007, (2024, 9, 27, 17), "D", "A", 0, 2),
    (10008, (2024, 9, 28, 19), "F", "E", 2, 2),
    (10009, (2024, 10, 4, 19), "A", "C", 3, 0),
    (10010, (2024, 10, 4, 17), "E", "D", 1, 1),
]

TABLE = [
    (1, "A", 3, 3, 0, 0, "+6", 9), (2, "E", 3, 1, 2, 0, "+2", 5), (3, "C", 3, 1, 1, 1, "-2", 4),
    (4, "J", 1, 1, 0, 0, "+1", 3), (5, "G", 1, 0, 1, 0, "+0", 1), (6, "H", 1, 0, 1, 0, "+0", 1),
    (7, "B", 2, 0, 1, 1, "-1", 1), (8, "F", 2, 0, 1, 1, "-2", 1), (9, "D", 3, 0, 1, 2, "-3", 1),
    (10, "I", 1, 0, 0, 1, "-1", 0),
]


def season(spark):
    rows = [(i, 202, h, a, hg, ag, dt.datetime(*t)) for i, t, h, a, hg, ag in SEASON]
    return spark.createDataFrame(rows, SCHEMA)


def test_league_table_of_the_season(spark):
    got = league.league_table(season(spark)).orderBy("pos").collect()
    assert [tuple(r)[1:] for r in got] == TABLE


def test_recent_matches_order(spark):
    got = league.recent_matches(season(spark)).orderBy("n").collect()
    assert [r.id for r in got[:3]] == [10009, 10010, 10008]
    assert got[0].date == "2024-10-04"


def test_star_schema_of_the_season(spark):
    clean = quality_gates(season(spark))
    assert star.fact_matches(clean).count() == 10
    assert star.dim_teams(clean).count() == 10
    assert star.dim_leagues(clean).count() == 1
    dates = {r.date_id: r for r in star.dim_dates(clean).collect()}
    assert len(dates) == 6
    assert dates[20240920].weekday == 6 and dates[20240922].weekday == 1
    assert form.eligible_teams(season(spark)).count() == 0
    facts = star.fact_matches(clean)
    assert star.new_facts(facts, facts).count() == 0


def test_null_score_counts_played_and_lost(spark):
    df = spark.createDataFrame([(1, 1, "X", "Y", None, None, dt.datetime(2024, 9, 1))], SCHEMA)
    got = {r.team: r for r in league.league_table(df).collect()}
    for t in ("X", "Y"):
        assert (got[t].p, got[t].l, got[t].pts, got[t].gd) == (1, 1, 0, "")


def test_kickoff_date_key_ignores_session_zone(spark):
    df = spark.createDataFrame(
        [(1, 1, "X", "Y", 1, 0, dt.datetime(2024, 9, 20, 0, 30))], SCHEMA
    )
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert star.fact_matches(df).first().date_id == 20240920
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_pinned_team_ids_and_collision(spark):
    names = ["Alpha", "Bravo", "Charlie", "Delta", "team_34444", "team_94135"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    ids = {r.name: r.id for r in df.select("name", surrogate_key(F.col("name")).alias("id"))
           .collect()}
    assert ids["Alpha"] == 1160607590 and ids["Bravo"] == 602899698
    assert ids["Charlie"] == 906014075 and ids["Delta"] == 1320461214
    assert ids["team_34444"] == ids["team_94135"] == 1040518938
    matches = spark.createDataFrame(
        [(1, 1, "team_34444", "team_94135", 1, 0, dt.datetime(2024, 9, 1))], SCHEMA
    )
    col = star.team_id_collisions(matches).collect()
    assert [(r.team_id, r.names, r.n_names) for r in col] == [
        (1040518938, ["team_34444", "team_94135"], 2)
    ]


def test_gates_keep_null_league_and_drop_bad_rows(spark):
    d = dt.datetime(2024, 9, 1)
    rows = [
        (1, None, "X", "Y", 1, 0, d),
        (2, 1, None, "Y", 1, 0, d),
        (3, 1, "X", "Y", -1, 0, d),
        (4, 1, "X", "Y", None, 0, d),
        (5, 1, "X", "Y", 1, 0, None),
        (6, 1, "X", "Y", 2, 2, d),
        (6, 1, "X", "Y", 2, 2, d),
    ]
    got = sorted(r.match_id for r in quality_gates(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == [1, 6]


def test_gated_queries_match_sql_with_the_same_copy_choice(spark):
    from leaguelens.plans import matches as match_plans

    for sf in ("odd", "sf0.01"):
        d = data_dir(sf)
        con = duck(d)
        assert_same_rows(star_plans.clean_matches(spark, d), con, star_plans.CLEAN_MATCHES_SQL)
        assert_same_rows(star_plans.dim_leagues(spark, d), con, star_plans.DIM_LEAGUES_SQL)
        assert_same_rows(star_plans.dim_dates(spark, d), con, star_plans.DIM_DATES_SQL)
        assert_same_rows(match_plans.head_to_head(spark, d), con, match_plans.HEAD_TO_HEAD_SQL)
        assert_same_rows(match_plans.team_form(spark, d), con, match_plans.TEAM_FORM_SQL)


def test_missing_fact_table_means_full_load(spark, scratch):
    from leaguelens.sources.tables import read_parquet
    from leaguelens.schemas import FACTS

    missing = read_parquet(spark, f"{scratch}/absent", FACTS, missing_ok=True)
    facts = star.fact_matches(quality_gates(season(spark)))
    assert star.new_facts(facts, missing).count() == 10
