"""Analytics checked against brute-force Python versions over the test tables: the
point-in-time backtest, quantile and distinct-count sketches, global numbering and
the learned model's held-out quality."""

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from leaguelens.functions.ranking import global_row_number
from leaguelens.operators import backtest, learn, sketches
from leaguelens.sources.tables import read_table
from tests.conftest import data_dir


def _half_up(num, den, places):
    if den == 0:
        return None
    scale = 10**places
    q = (2 * abs(num) * scale + den) // (2 * den)
    return math.copysign(q, num) / scale if num else 0.0


def _profile(rows):
    """Profile of one team from its (is_home, gf, ga) rows, or None."""
    out = {}
    for home, w_key, g_key in ((True, "hw", "hg"), (False, "aw", "ag")):
        venue = [(gf, ga) for h, gf, ga in rows if h == home]
        if len(venue) >= 5:
            wins = sum(1 for gf, ga in venue if gf is not None and ga is not None and gf > ga)
            goals = [gf for gf, _ in venue if gf is not None]
            out[w_key] = _half_up(wins, len(venue), 4)
            out[g_key] = _half_up(sum(goals), len(goals), 3) if goals else None
        else:
            out[w_key] = out[g_key] = None
    if out["hw"] is None and out["aw"] is None:
        return None
    defaults = {"hw": 0.33, "hg": 1.0, "aw": 0.25, "ag": 1.0}
    return {k: (v if v else defaults[k]) for k, v in out.items()}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_goal_quantiles_within_rank_error(spark, sf):
    staged = read_table(spark, data_dir(sf), "staged_matches")
    totals = defaultdict(list)
    for r in staged.collect():
        if r.home_goals is not None and r.away_goals is not None and r.home_goals >= 0 \
                and r.away_goals >= 0:
            totals[r.league_id].append(r.home_goals + r.away_goals)
    got = {r.league_id: r for r in sketches.goal_quantiles(staged).collect()}
    assert set(got) == set(totals)
    for league, vals in totals.items():
        vals.sort()
        n = len(vals)
        assert got[league].matches == n
        tol = math.ceil(0.01 * n)
        for q, v in ((0.5, got[league].p50), (0.9, got[league].p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, (league, q, v)
            assert min(ranks) - tol <= target <= max(ranks) + tol


def test_distinct_counts_exact_when_small(spark):
    d = data_dir("sf0.01")
    staged = read_table(spark, d, "staged_matches")
    got = {r.league_id: r for r in sketches.distinct_teams_and_players(
        staged, read_table(spark, d, "scorer_snapshots")).collect()}
    teams = defaultdict(set)
    for r in staged.collect():
        for t in (r.home_team, r.away_team):
            if t is not None:
                teams[r.league_id].add(t)
    for league, names in teams.items():
        assert got[league].teams == len(names)


def test_hll_sketch_relative_error(spark):
    rnd = random.Random(3)
    rows = [(i % 3, f"name-{rnd.random()}") for i in range(30000)]
    df = spark.createDataFrame(rows, "league_id long, home_team string").withColumn(
        "away_team", F.lit(None).cast("string"))
    empty = spark.createDataFrame([], "record string")
    got = sketches.distinct_teams_and_players(df, empty).collect()
    for r in got:
        assert abs(r.teams - 10000) <= 0.05 * 10000


def test_global_row_number_matches_window(spark):
    rnd = random.Random(5)
    df = spark.createDataFrame(
        [(i, rnd.randint(0, 30), rnd.randint(0, 10)) for i in range(5000)],
        "player_id long, goals int, assists int",
    ).repartition(7)
    order = [F.col("goals").desc(), F.col("assists").desc(), F.col("player_id").asc()]
    got = {r.player_id: r.rn for r in global_row_number(df, order).collect()}
    rows = sorted(df.collect(), key=lambda r: (-r.goals, -r.assists, r.player_id))
    assert got == {r.player_id: i + 1 for i, r in enumerate(rows)}


def test_outcome_model_beats_uniform_on_held_out(spark):
    staged = read_table(spark, data_dir("sf0.01"), "staged_matches")
    out = learn.outcome_model(staged).collect()
    train = [r for r in out if r.split == "train"]
    test = [r for r in out if r.split == "test"]
    assert train and test
    assert max(r.match_date for r in train) <= min(r.match_date for r in test)
    for r in out:
        assert r.p_home + r.p_draw + r.p_away == pytest.approx(1.0)
    col = {"home_win": "p_home", "draw": "p_draw", "away_win": "p_away"}
    loss = -sum(math.log(r[col[r.actual]]) for r in test) / len(test)
    assert loss < math.log(3)


def test_distinct_players_exact_when_small(spark):
    import json as _json

    d = data_dir("sf0.01")
    got = {r.league_id: r.players for r in sketches.distinct_teams_and_players(
        read_table(spark, d, "staged_matches"), read_table(spark, d, "scorer_snapshots"))
        .collect()}
    players = defaultdict(set)
    for r in read_table(spark, d, "scorer_snapshots").collect():
        try:
            obj = _json.loads(r.record)
        except ValueError:
            continue
        stats = obj.get("statistics") if isinstance(obj, dict) else None
        pid = (obj.get("player") or {}).get("id") if isinstance(obj, dict) else None
        if not stats or not isinstance(stats, list) or pid is None:
            continue
        league = stats[0].get("league", {})
        if "id" in league:
            lid = league["id"] if isinstance(league["id"], int) else None
            players[lid].add(pid)
    for lg, ids in players.items():
        if len(ids) < 100:
            assert got[lg] == len(ids)


def test_backtest_matches_sql(spark):
    from leaguelens.plans import analytics
    from tests.conftest import assert_same_rows, duck

    for sf in ("sf0.01", "odd"):
        d = data_dir(sf)
        assert_same_rows(analytics.predictor_backtest(spark, d), duck(d),
                         analytics.PREDICTOR_BACKTEST_SQL)
