"""Queries without an SQL statement of their result, checked against plain-Python versions
over the odd tables (repeats, nulls, truncated JSON)."""

import json
from collections import defaultdict

from leaguelens.plans import feeds, responses, standings, star
from leaguelens.sources.tables import read_table
from tests.conftest import data_dir


def _accepted_fixtures(spark, d):
    return [r for r in feeds.fixture_versions(spark, d).collect() if r.reason is None]


def test_upsert_fixtures_latest(spark):
    d = data_dir("odd")
    latest = {}
    for r in _accepted_fixtures(spark, d):
        k = (r.source_file, r.pos)
        if r.match_id not in latest or k > latest[r.match_id][0]:
            latest[r.match_id] = (k, (r.match_id, r.league_id, r.home_team, r.away_team,
                                      r.home_goals, r.away_goals, r.match_date))
    want = [v for _, v in latest.values()]
    want += [tuple(r) for r in read_table(spark, d, "staged_matches").collect()
             if r.match_id not in latest]
    got = [tuple(r) for r in feeds.upsert_fixtures_latest(spark, d).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_fixture_corrections(spark):
    d = data_dir("odd")
    scored = defaultdict(list)
    for r in _accepted_fixtures(spark, d):
        if r.home_goals is not None and r.away_goals is not None:
            scored[r.match_id].append(((r.source_file, r.pos), (r.home_goals, r.away_goals)))
    want = {}
    for mid, versions in scored.items():
        versions.sort()
        distinct = {v for _, v in versions}
        if len(distinct) >= 2:
            want[mid] = (*versions[0][1], *versions[-1][1], len(distinct))
    got = {r.match_id: tuple(r)[1:] for r in feeds.fixture_corrections(spark, d).collect()}
    assert got == want and want


def test_scorer_transfers(spark):
    d = data_dir("odd")
    versions = defaultdict(list)
    for r in feeds.scorer_versions(spark, d).collect():
        if r.reason is None:
            versions[r.player_id].append(((r.source_file, r.pos), r.team))
    want = {}
    for pid, vs in versions.items():
        vs.sort()
        clubs = {t for _, t in vs if t is not None}
        if len(clubs) >= 2:
            want[pid] = (vs[0][1], vs[-1][1], len(clubs))
    got = {r.player_id: tuple(r)[1:] for r in feeds.scorer_transfers(spark, d).collect()}
    assert got == want and want


def test_top_scorers_by_league(spark):
    d = data_dir("odd")
    staged = feeds.scorers_staging(spark, d).collect()
    by_league = defaultdict(list)
    for r in staged:
        by_league[r.league_id].append(r)
    want = set()
    for lg, rows in by_league.items():
        rows.sort(key=lambda r: (-r.goals, -r.assists, r.player_id))
        for rank, r in enumerate(rows[:10], 1):
            want.add((lg, rank, r.player_id))
    got = {(r.league_id, r["rank"], r.player_id)
           for r in standings.top_scorers_by_league(spark, d).collect()}
    assert got == want


def test_unwrap_feed_responses(spark):
    d = data_dir("sf0.01")
    want = set()
    for r in read_table(spark, d, "feed_responses").collect():
        if r.status != 200 or r.body is None:
            continue
        try:
            body = json.loads(r.body)
        except ValueError:
            continue
        if isinstance(body, dict) and isinstance(body.get("response"), list):
            for i, e in enumerate(body["response"]):
                want.add((r.response_id, r.feed, i, json.dumps(e, sort_keys=True)))
    got = {(r.response_id, r.feed, r.pos, json.dumps(json.loads(r.record), sort_keys=True))
           for r in responses.unwrap_feed_responses(spark, d).collect()}
    assert got == want and want


def test_stage_snapshots_counts(spark):
    d = data_dir("odd")
    report = {(r.feed, r.source_file): r for r in feeds.stage_snapshots(spark, d).collect()}
    per_file = defaultdict(lambda: [0, 0])
    for r in feeds.fixture_versions(spark, d).collect():
        per_file[r.source_file][r.reason is not None] += 1
    for f, (acc, rej) in per_file.items():
        r = report[("fixtures", f)]
        assert (r.accepted, r.rejected) == (acc, rej)
    staged_ids = {r.match_id for r in read_table(spark, d, "staged_matches").collect()}
    new_ids = {r.match_id for r in _accepted_fixtures(spark, d)} - staged_ids
    loaded = sum(r.loaded for k, r in report.items() if k[0] == "fixtures")
    assert loaded == len(new_ids)
    files = {r.source_file for r in read_table(spark, d, "standing_snapshots").collect()}
    assert {k[1] for k in report if k[0] == "standings"} == files


def test_warehouse_summary_counts(spark):
    d = data_dir("odd")
    s = star.warehouse_summary(spark, d).first()
    assert s.raw_matches == read_table(spark, d, "staged_matches").count()
    assert s.raw_standings == feeds.stage_standings(spark, d).count()
    assert s.raw_topscorers == feeds.stage_scorers(spark, d).count()
    assert s.dim_teams == star.dim_teams(spark, d).count()
    assert s.dim_dates == star.dim_dates(spark, d).count()
    assert s.fact_matches == read_table(spark, d, "match_facts").count()
    assert s.gold_layer_built == (s.fact_matches > 0)


def test_feed_audits_and_standings_match_sql(spark):
    from leaguelens.plans import feeds as feed_plans
    from leaguelens.plans import standings as standing_plans
    from tests.conftest import assert_same_rows, duck

    for sf in ("odd", "sf0.01"):
        d = data_dir(sf)
        con = duck(d)
        for query, sql in (
            (feed_plans.upsert_fixtures_latest, feed_plans.UPSERT_FIXTURES_LATEST_SQL),
            (feed_plans.fixture_corrections, feed_plans.FIXTURE_CORRECTIONS_SQL),
            (feed_plans.scorer_transfers, feed_plans.SCORER_TRANSFERS_SQL),
            (feed_plans.late_snapshot_audit, feed_plans.LATE_SNAPSHOT_AUDIT_SQL),
            (standing_plans.standings_with_fallback, standing_plans.STANDINGS_WITH_FALLBACK_SQL),
            (standing_plans.standings_reconciliation,
             standing_plans.STANDINGS_RECONCILIATION_SQL),
        ):
            assert_same_rows(query(spark, d), con, sql)


def test_load_report_matches_sql(spark):
    from leaguelens.plans import feeds as feed_plans
    from tests.conftest import assert_same_rows, duck

    for sf in ("odd", "sf0.01"):
        d = data_dir(sf)
        assert_same_rows(feed_plans.stage_snapshots(spark, d), duck(d),
                         feed_plans.STAGE_SNAPSHOTS_SQL)
