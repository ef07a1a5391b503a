"""Landing stored responses and auditing late files. All responses and files are made up."""

from __future__ import annotations

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from leaguelens.functions import json as J
from leaguelens.operators import staging
from leaguelens.operators.audit import late_files
from leaguelens.plans import jobs
from leaguelens.sources import responses as R

SCHEMA = "response_id long, feed string, league_id long, season int, status int, body string, received_at timestamp"


def standings(league, teams):
    entries = [{"rank": i + 1, "team": {"name": t}, "points": 3, "goalsDiff": 1,
                "all": {"played": 1, "win": 1, "draw": 0, "lose": 0, "goals": {"for": 1, "against": 0}}}
               for i, t in enumerate(teams)]
    return {"league": {"id": league, "standings": [entries]}}


def response(i, feed, league, records):
    return i, feed, league, 2024, 200, json.dumps({"response": records}), dt.datetime(2024, 9, 20, 10, i)


def test_leagues_that_report_on_one_day_are_all_staged(spark, scratch):
    rows = [response(1, "standings", 1, [standings(1, ["A", "B"])]), response(2, "standings", 2, [standings(2, ["C"])])]
    R.write_snapshots(spark.createDataFrame(rows, SCHEMA), scratch + "/landed")
    landed = R.read_landed_snapshots(spark, scratch + "/landed", "standings")
    assert landed.select("source_file").distinct().count() == 2
    entries = staging.standing_entries(staging.standing_files(landed))
    assert {r.team_name for r in staging.standings_staging(entries).collect()} == {"A", "B", "C"}


def test_daily_refresh_with_one_feed_only(spark, scratch):
    fixture = {"fixture": {"id": 7, "date": "2024-09-19T18:00:00+00:00"}, "league": {"id": 1},
               "teams": {"home": {"name": "A"}, "away": {"name": "B"}}, "goals": {"home": 2, "away": 1}}
    stored = spark.createDataFrame([response(1, "fixtures", 1, [fixture])], SCHEMA)
    jobs.ensure_staging(spark, scratch + "/wh")
    first = jobs.daily_refresh_job(spark, stored, scratch + "/wh")
    again = jobs.daily_refresh_job(spark, stored, scratch + "/wh")
    assert [r.match_id for r in jobs.current_matches(spark, scratch + "/wh").collect()] == [7]
    assert (first["facts_appended"], again["facts_appended"]) == (1, 0)


def test_text_after_a_json_value_is_malformed(spark):
    good = ['{"a": 1}', ' {"a": 1}\n', "[1, 2]"]
    bad = ['{"a": 1} junk', '{"a": 1}}', '{"a": 1}{"a": 2}', '{"a": 1},0]', '{"a": ', ""]
    rows = spark.createDataFrame([(t,) for t in good + bad], "t string").select("t", J.parse(F.col("t")).isNotNull().alias("ok"))
    assert {r.t for r in rows.collect() if r.ok} == set(good)


def test_forms_of_iso_dates(spark):
    at = dt.datetime(2024, 9, 20, 19)
    want = {"2024-09-20": dt.datetime(2024, 9, 20), "20240920": dt.datetime(2024, 9, 20), "20240920T190000Z": at,
            "2024-09-20T19:00:00+01": at, "2024-09-20T19:00+01:00": at, "20240920T1900-0330": at,
            "2024-13-20": None, "2024-09-20Z": None, "2024-09-20T25:00": None, "20 Sep 2024": None}
    rows = spark.createDataFrame([(t,) for t in want], "t string").select("t", J.iso_wall_clock(F.col("t")).alias("v"))
    assert {r.t: r.v for r in rows.collect()} == want


def test_late_files_equal_a_pairwise_count(spark):
    draw, start = random.Random(3), dt.datetime(2024, 9, 1)
    rows = [("fg"[i % 2], f"f{i}", start.date() + dt.timedelta(draw.randrange(40)), start + dt.timedelta(seconds=draw.randrange(90)))
            for i in range(300)]
    got = late_files(spark.createDataFrame(rows, "feed string, source_file string, snapshot_date date, landed_at timestamp"))
    want = {(f, n): c for f, n, d, t in rows if (c := sum(f == g and e > d and u < t for g, _, e, u in rows))}
    assert {(r.feed, r.source_file): r.newer_before for r in got.collect()} == want
