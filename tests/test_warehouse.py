"""Jobs on a lasting warehouse: against the batch rules, with repeated, failed and later calls."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from leaguelens.operators import feeds, staging, star
from leaguelens.operators.quality import quality_gates
from leaguelens.plans import warehouse as W
from leaguelens.sources import responses as R
from leaguelens.sources.tables import read_table
from leaguelens.streaming.incremental import Warehouse
from tests.conftest import data_dir
from tests.test_streaming import _fx, _sorted


def test_catch_up_loses_and_repeats_nothing(spark, scratch, monkeypatch):
    d = data_dir("sf0.01")
    responses = read_table(spark, d, "feed_responses")
    matches, facts = read_table(spark, d, "staged_matches"), read_table(spark, d, "match_facts")
    tables = Warehouse(spark, scratch)
    tables.seed(matches, facts)
    days = sorted({r.received_at.date() for r in responses.collect()})
    early = responses.filter(R.utc_date(F.col("received_at")) <= F.lit(days[1]))
    # the second run fails after its tables are written, but before it is entered
    first_staged = type(tables.fixtures).first_staged
    monkeypatch.setattr(type(tables.fixtures), "first_staged", lambda self, n: first_staged(self, n) if n == 0 else 1 / 0)
    with pytest.raises(ZeroDivisionError):
        W.catch_up(spark, early, scratch)
    monkeypatch.undo()
    assert [r.run_date for r in W.finished_runs(spark, scratch).collect()] == days[:1]
    W.catch_up(spark, early, scratch)
    runs = sorted(W.catch_up(spark, responses, scratch).collect())
    assert [r.run_date for r in runs] == days
    assert sorted(W.catch_up(spark, responses, scratch).collect()) == runs
    # days that wait together share batches
    assert len(W.T.committed_versions(spark, f"{scratch}/runs")) < len(days)

    versions = {feed: R.read_landed_snapshots(spark, f"{scratch}/snapshots", feed) for feed in W.FEEDS}
    assert sum(r.records for r in runs) == sum(v.count() for v in versions.values()) > 0
    staged = staging.stage_fixtures(matches, staging.fixture_versions(versions["fixtures"]))
    assert _sorted(tables.fixtures.staging().collect()) == _sorted(staged.collect())
    ids = lambda df: df.select("match_id").distinct().count()
    assert runs[-1].total_matches == ids(staged) == ids(matches) + sum(r.new_matches for r in runs)
    assert runs[-1].total_teams == staging.standings_staging(staging.standing_entries(staging.standing_files(versions["standings"]))).count()
    assert runs[-1].total_players == staging.scorer_staging(staging.scorer_versions(versions["topscorers"])).count()
    stored = facts.unionByName(star.new_facts(star.fact_matches(quality_gates(matches)), facts))
    want = stored.unionByName(star.new_facts(star.fact_matches(quality_gates(staged)), stored))
    assert tables.star.facts().count() == want.count() == stored.count() + sum(r.new_facts for r in runs)


def test_corrections_follow_the_latest_score(spark, scratch):
    fact = lambda i, h, a: (i, 20240920, 7, 1, 2, h, a)
    facts = spark.createDataFrame([fact(1, 1, 0), fact(1, 1, 0), fact(2, 0, 0), fact(3, 2, 2), fact(4, 1, 1)],
                                  "match_id long, date_id int, league_id long, home_team_id int, away_team_id int, home_goals int, away_goals int")
    scores = [("b", 1, 2, 0), ("a", 1, 3, 3), ("c", 1, None, None), ("d", 1, -1, 0), ("a", 2, 0, 0), ("a", 3, None, None), ("a", 9, 5, 5)]
    landed = dt.datetime(2024, 9, 25)
    snapshots = spark.createDataFrame(
        [(landed.date(), f"fixtures_{name}.json", i, _fx(match, h, a, "A", "B", 20), landed) for i, (name, match, h, a) in enumerate(scores)],
        "snapshot_date date, source_file string, pos long, record string, landed_at timestamp")
    W.T.write_next_version(facts, scratch)
    assert W.correct_facts_job(spark, snapshots, scratch) == 2
    now = W.T.read_current(spark, scratch, facts.schema)
    assert sorted(map(tuple, now.collect())) == [fact(1, 2, 0), fact(1, 2, 0), fact(2, 0, 0), fact(3, 2, 2), fact(4, 1, 1)]
    assert W.correct_facts_job(spark, snapshots, scratch) == 0


def test_corrected_facts_equal_plain_python(spark):
    d = data_dir("odd")
    final = {}
    versions = feeds.flatten_fixtures(staging.fixture_versions(read_table(spark, d, "fixture_snapshots"))).collect()
    for r in sorted(versions, key=lambda r: (r.source_file, r.pos)):
        if None not in (r.home_goals, r.away_goals) and min(r.home_goals, r.away_goals) >= 0:
            final[r.match_id] = (r.home_goals, r.away_goals)
    want = [(*tuple(f)[:5], *final.get(f.match_id, f[5:]), final.get(f.match_id, tuple(f)[5:]) != tuple(f)[5:])
            for f in read_table(spark, d, "match_facts").collect()]
    assert _sorted(W.correct_fact_scores(spark, d).collect()) == _sorted(want)


def test_fallback_replaces_only_runs_without_records(spark, scratch):
    at = lambda day, hour=6: dt.datetime(2024, 9, day, hour)
    body = lambda *records: '{"response": [%s]}' % ", ".join(records)
    one, other = _fx(1, 2, 1, "A", "B", 20), _fx(None, 2, 1, "A", "B", 20)
    # made-up responses: a failed and a good one on one day, one with a rejected record only, an empty and an unusable one
    answers = [(1, "fixtures", 7, 500, "<html>", at(20)), (2, "fixtures", 7, 200, body(one, one), at(20, 9)), (3, "fixtures", 8, 200, body(other), at(20)),
               (4, "fixtures", 7, 200, body(), at(21)), (5, "fixtures", 9, 403, None, at(20)), (6, "standings", 7, 200, body(one), at(22))]
    schema = "response_id long, feed string, league_id long, status int, body string, received_at timestamp"
    stored = [(5, 7, "C", None, None, -1, None), (5, 7, "C", None, None, -1, None), (6, None, "D", "E", 0, 0, None), (7, 8, "F", "G", 1, 1, None)]
    fallback = spark.createDataFrame(stored, "match_id long, league_id long, home_team string, away_team string, home_goals int, away_goals int, "
                                             "match_date timestamp_ntz")
    day = lambda n: dt.date(2024, 9, n)
    kick_off = dt.datetime(2024, 9, 20, 19)
    feed = (day(20), 7, "feed", 1, 7, "A", "B", 2, 1, kick_off)
    want = [feed, feed, *((day(21), 7, "fallback", *row) for row in stored[:2])]
    for _ in range(2):
        assert W.land_fixtures(spark, spark.createDataFrame(answers, schema), fallback, scratch) == 2
        assert _sorted(W.landed_fixtures(spark, scratch).collect()) == _sorted(want)
    # the day is asked for again and now holds a rejected record only
    again = spark.createDataFrame([(7, "fixtures", 7, 200, body(other), at(20))], schema)
    assert W.land_fixtures(spark, again, fallback, scratch) == 0
    assert _sorted(W.landed_fixtures(spark, scratch).collect()) == _sorted(want[2:])
