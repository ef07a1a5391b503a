"""Batch jobs: reruns are repeatable, the fact table only grows by unseen ids, and the daily
refresh lands, stages and builds in one run."""

import os

import pytest
from pyspark.sql import functions as F

from leaguelens.plans import feeds as feed_plans
from leaguelens.plans import jobs
from leaguelens.plans import responses as response_plans
from leaguelens.plans import star as star_plans
from leaguelens.sources import responses as R
from leaguelens.sources.tables import read_table
from tests.conftest import data_dir


def test_star_schema_rerun_appends_nothing(spark, scratch):
    d = data_dir("odd")
    wh = os.path.join(scratch, "wh")
    jobs.seed_matches(spark, wh, read_table(spark, d, "staged_matches"))
    jobs.seed_facts(spark, wh, read_table(spark, d, "match_facts"))
    first = jobs.build_star_schema_job(spark, wh)
    second = jobs.build_star_schema_job(spark, wh)
    assert first["facts_appended"] == star_plans.new_facts(spark, d).count()
    assert second["facts_appended"] == 0
    facts = spark.read.parquet(os.path.join(wh, "star/fact_matches"))
    assert facts.count() == star_plans.build_star_schema(spark, d).count()
    dims = spark.read.parquet(os.path.join(wh, "star/dim_teams"))
    # every fact key resolves in its dimension
    ids = dims.select(F.col("team_id").alias("id"))
    new = facts.join(read_table(spark, d, "match_facts").select("match_id"), "match_id", "left_anti")
    assert new.join(ids, new.home_team_id == ids.id, "left_anti").count() == 0


def test_staging_rerun_loads_nothing(spark, scratch):
    d = data_dir("odd")
    wh = os.path.join(scratch, "wh")
    jobs.seed_matches(spark, wh, read_table(spark, d, "staged_matches"))
    snaps = [read_table(spark, d, t) for t in
             ("fixture_snapshots", "standing_snapshots", "scorer_snapshots")]
    r1 = jobs.stage_snapshots_job(spark, *snaps, wh, loaded_at="2025-04-01 00:00:00")
    m1 = jobs.current_matches(spark, wh).collect()
    r2 = jobs.stage_snapshots_job(spark, *snaps, wh, loaded_at="2025-04-02 00:00:00")
    m2 = jobs.current_matches(spark, wh).collect()
    assert r1.filter("feed = 'fixtures'").agg(F.sum("loaded")).first()[0] > 0
    assert r2.filter("feed = 'fixtures'").agg(F.sum("loaded")).first()[0] == 0
    assert sorted(map(tuple, m1), key=str) == sorted(map(tuple, m2), key=str)
    st = spark.read.parquet(os.path.join(wh, "staging/standings"))
    assert st.select("fetched_at").distinct().count() == 2  # two versions, one stamp each


def test_landing_numbers_records_per_day(spark, scratch):
    d = data_dir("sf0.01")
    root = os.path.join(scratch, "snapshots")
    responses = read_table(spark, d, "feed_responses")
    R.write_snapshots(responses, root)
    landed = R.read_landed_snapshots(spark, root, "fixtures")
    want = R.landed_records(responses).filter("feed = 'fixtures'")
    assert landed.count() == want.count()
    # a rerun for the same days replaces them
    R.write_snapshots(responses, root)
    assert R.read_landed_snapshots(spark, root, "fixtures").count() == want.count()
    per_day = want.groupBy("snapshot_date").agg(F.max("pos").alias("m"), F.count("*").alias("n"))
    assert per_day.filter("m + 1 != n").count() == 0


def test_daily_refresh_runs(spark):
    summary = jobs.daily_refresh(spark, data_dir("sf0.01")).first()
    assert summary.gold_layer_built
    assert summary.raw_matches >= read_table(spark, data_dir("sf0.01"), "staged_matches").count()


@pytest.mark.parametrize("module, name", [
    (feed_plans, "stage_fixtures"), (feed_plans, "upsert_fixtures_latest"),
    (feed_plans, "stage_standings"), (feed_plans, "stage_scorers"), (feed_plans, "stage_snapshots"),
    (star_plans, "dim_teams"), (star_plans, "dim_leagues"), (star_plans, "dim_dates"),
    (star_plans, "build_star_schema"), (response_plans, "land_feed_responses"),
])
def test_written_table_holds_the_planned_rows(spark, module, name):
    d = data_dir("odd")
    written, planned = getattr(jobs, name)(spark, d), getattr(module, name)(spark, d)
    assert written.dtypes == planned.dtypes
    assert sorted(map(str, written.collect())) == sorted(map(str, planned.collect()))


def test_staging_quarantines_and_follows_corrections_once(spark, scratch):
    d = data_dir("odd")
    wh = os.path.join(scratch, "wh")
    jobs.seed_matches(spark, wh, read_table(spark, d, "staged_matches"))
    snapshots = read_table(spark, d, "fixture_snapshots")
    jobs.stage_fixtures_job(spark, snapshots, wh, "a", follow_corrections=True)
    first = jobs.current_matches(spark, wh).collect()
    jobs.stage_fixtures_job(spark, snapshots, wh, "b", follow_corrections=True)
    assert sorted(map(str, first)) == sorted(map(str, jobs.current_matches(spark, wh).collect()))
    rejects = spark.read.parquet(os.path.join(wh, "quarantine/fixtures/run=a"))
    assert sorted(map(str, rejects.collect())) == sorted(map(str, feed_plans.fixture_rejects(spark, d).collect()))
