"""Streaming staging over files the test lands itself: a late older snapshot, a repeated file
and a stop and restart must end at the batch result."""

import datetime as dt
import json
import os

from leaguelens.operators import league, staging
from leaguelens.streaming import incremental


def _fx(fid, hg, ag, home, away, day):
    return json.dumps({
        "fixture": {"id": fid, "date": f"2024-09-{day:02d}T19:00:00+01:00"},
        "league": {"id": 7},
        "teams": {"home": {"name": home}, "away": {"name": away}},
        "goals": {"home": hg, "away": ag},
    })


def _land(spark, landing, rows):
    df = spark.createDataFrame(
        rows, "snapshot_date date, source_file string, pos bigint, record string, "
              "landed_at timestamp",
    )
    df.coalesce(1).write.mode("append").parquet(landing)
    return df


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=lambda t: tuple((x is None, str(x)) for x in t))


def test_stream_ends_at_batch_result(spark, scratch):
    landing = os.path.join(scratch, "landing")
    wh = os.path.join(scratch, "wh")
    ckpt = os.path.join(scratch, "ckpt")
    base = spark.createDataFrame(
        [(1, 7, "A", "B", 1, 0, dt.datetime(2024, 9, 1, 19))],
        "match_id bigint, league_id bigint, home_team string, away_team string, "
        "home_goals int, away_goals int, match_date timestamp_ntz",
    )
    d = dt.date
    t = dt.datetime
    batches = [
        [(d(2024, 9, 21), "fixtures_2024-09-21_x.json", 0, _fx(2, 2, 1, "A", "C", 20),
          t(2024, 9, 21, 6)),
         (d(2024, 9, 21), "fixtures_2024-09-21_x.json", 1, _fx(1, 5, 5, "A", "B", 1),
          t(2024, 9, 21, 6)),
         # a truncated record, made up for the test
         (d(2024, 9, 21), "fixtures_2024-09-21_x.json", 2, '{"fixture": ', t(2024, 9, 21, 6))],
        # an older snapshot of match 2 lands later: its version is the earliest
        [(d(2024, 9, 20), "fixtures_2024-09-20_y.json", 0, _fx(2, None, None, "A", "C", 20),
          t(2024, 9, 22, 6)),
         (d(2024, 9, 22), "fixtures_2024-09-22_z.json", 0, _fx(3, 0, 2, "C", "B", 22),
          t(2024, 9, 22, 6))],
        # the first file lands again
        [(d(2024, 9, 21), "fixtures_2024-09-21_x.json", 0, _fx(2, 2, 1, "A", "C", 20),
          t(2024, 9, 23, 6))],
    ]
    all_rows = []
    for i, rows in enumerate(batches):
        all_rows += rows
        _land(spark, landing, rows)
        q = incremental.stage_fixtures_stream(spark, landing, wh, ckpt, base)
        q.awaitTermination()
        if i == 0:
            # a restart with nothing new changes nothing
            q = incremental.stage_fixtures_stream(spark, landing, wh, ckpt, base)
            q.awaitTermination()
    snaps = spark.createDataFrame(
        all_rows, "snapshot_date date, source_file string, pos bigint, record string, "
                  "landed_at timestamp",
    )
    want = staging.stage_fixtures(base, staging.fixture_versions(snaps))
    state = incremental.FixtureState(spark, wh)
    assert _sorted(state.staging().collect()) == _sorted(want.collect())
    m2 = [r for r in state.staging().collect() if r.match_id == 2][0]
    assert m2.home_goals is None
    assert _sorted(state.league_table().collect()) == _sorted(
        league.league_table(want).collect())
    rejects = spark.read.parquet(os.path.join(wh, "quarantine", "fixtures"))
    assert rejects.filter("reason = 'unparseable'").count() == 1


def test_files_that_wait_together_are_one_batch(spark, scratch):
    landing, wh = os.path.join(scratch, "landing"), os.path.join(scratch, "wh")
    for i in range(3):
        _land(spark, landing, [(dt.date(2024, 9, 21), f"f_{i}.json", 0, _fx(i, 1, 0, "A", "B", 20), dt.datetime(2024, 9, 21, 6))])
    base = spark.createDataFrame([], incremental.schemas.MATCHES)
    incremental.stage_fixtures_stream(spark, landing, wh, os.path.join(scratch, "ckpt"), base).awaitTermination()
    state = incremental.FixtureState(spark, wh)
    assert (state.elements.batches(), state.staging().count()) == (1, 3)


def test_replayed_batch_is_idempotent(spark, scratch):
    wh = os.path.join(scratch, "wh")
    base = spark.createDataFrame(
        [], "match_id bigint, league_id bigint, home_team string, away_team string, "
            "home_goals int, away_goals int, match_date timestamp_ntz",
    )
    state = incremental.FixtureState(spark, wh)
    state.seed(base)
    batch = spark.createDataFrame(
        [(dt.date(2024, 9, 21), "f_a.json", 0, _fx(9, 1, 0, "A", "B", 20),
          dt.datetime(2024, 9, 21, 6))],
        "snapshot_date date, source_file string, pos bigint, record string, "
        "landed_at timestamp",
    )
    state.apply(batch, 0)
    first = _sorted(state.league_table().collect())
    state.apply(batch, 0)  # the same micro-batch again, as after a failure
    assert _sorted(state.league_table().collect()) == first
    assert [r.p for r in state.league_table().collect()] == [1, 1]


def test_later_rejected_copy_removes_earlier_version(spark, scratch):
    wh = os.path.join(scratch, "wh")
    base = spark.createDataFrame(
        [], "match_id bigint, league_id bigint, home_team string, away_team string, "
            "home_goals int, away_goals int, match_date timestamp_ntz",
    )
    state = incremental.FixtureState(spark, wh)
    state.seed(base)
    schema = ("snapshot_date date, source_file string, pos bigint, record string, "
              "landed_at timestamp")
    d, t = dt.date(2024, 9, 21), dt.datetime
    first = spark.createDataFrame([
        (d, "f_a.json", 0, _fx(5, 1, 0, "A", "B", 20), t(2024, 9, 21, 6)),
        (d, "f_b.json", 0, _fx(5, 2, 0, "A", "B", 20), t(2024, 9, 21, 6)),
    ], schema)
    state.apply(first, 0)
    assert [r.home_goals for r in state.staging().collect()] == [1]
    # the same element lands again, truncated this time (made up for the test): it wins as
    # the later copy and is rejected, so the match falls back to its next version
    again = spark.createDataFrame(
        [(d, "f_a.json", 0, '{"fixture": {"id": 5', t(2024, 9, 22, 6))], schema
    )
    state.apply(again, 1)
    assert [r.home_goals for r in state.staging().collect()] == [2]
    table = {r.team: r for r in state.league_table().collect()}
    assert (table["A"].p, table["A"].w, table["B"].l) == (1, 1, 1)
    snaps = first.unionByName(again)
    want = staging.stage_fixtures(base, staging.fixture_versions(snaps))
    assert _sorted(state.staging().collect()) == _sorted(want.collect())


def test_texts_are_carried_only_where_they_decide(spark, scratch):
    """Copies that landed at one time are told apart by their text, in one batch or over two."""
    schema = "snapshot_date date, source_file string, pos bigint, record string, landed_at timestamp"
    day, t = dt.date(2024, 9, 21), dt.datetime(2024, 9, 21, 6)
    base = spark.createDataFrame([], incremental.schemas.MATCHES)
    # match 3 has a made-up bad score
    batches = [[(day, "f.json", i, _fx(i, g, 0, f"H{i}", "B", 20), t) for i, g in ((0, 2), (0, 1), (1, 2), (2, 1), (3, "?"), (4, 1), (4, 1))],
               [(day, "f.json", i, _fx(i, g, 0, f"H{i}", "B", 20), t) for i, g in ((1, 1), (2, 2), (4, 1))]]
    state = incremental.FixtureState(spark, os.path.join(scratch, "wh"))
    state.seed(base)
    for n, rows in enumerate(batches):
        state.apply(spark.createDataFrame(rows, schema), n)
        snaps = spark.createDataFrame(sum(batches[:n + 1], []), schema)
        want = staging.stage_fixtures(base, staging.fixture_versions(snaps))
        assert _sorted(state.staging().collect()) == _sorted(want.collect())
        assert _sorted(state.league_table().collect()) == _sorted(league.league_table(want).collect())
    assert {r.pos for r in state.versions(0).filter("record IS NOT NULL").collect()} == {0, 1, 2, 3}


def test_later_copies_drop_standings_and_scorers(spark, scratch):
    """A later copy of an element replaces it in every feed, whatever it now holds."""
    schema = "snapshot_date date, source_file string, pos bigint, record string, landed_at timestamp"
    day, t = dt.date(2024, 9, 21), dt.datetime

    def table(*teams):
        numbers = {"played": 1, "win": 1, "draw": 0, "lose": 0, "goals": {"for": 1, "against": 0}}
        return json.dumps({"league": {"id": 7, "standings": [[
            {"team": {"name": n}, "rank": i, "points": 3, "goalsDiff": 1, "all": numbers} for i, n in enumerate(teams, 1)]]}})

    def scorer(pid, goals):
        return json.dumps({"player": {"id": pid, "name": f"P{pid}"}, "statistics": [
            {"team": {"name": "A"}, "goals": {"total": goals, "assists": 0}, "games": {"appearences": 1}}]})

    # the second batch drops team B and, with a made-up bad count, rejects player 2
    standings = [[(day, "s_a.json", 0, table("A", "B"), t(2024, 9, 21, 6))], [(day, "s_a.json", 0, table("A"), t(2024, 9, 22, 6))]]
    scorers = [[(day, "p_a.json", i, scorer(i, 5), t(2024, 9, 21, 6)) for i in (1, 2)], [(day, "p_a.json", 2, scorer(2, "?"), t(2024, 9, 22, 6))]]
    state = incremental.FeedState(spark, os.path.join(scratch, "wh"))
    for n in (0, 1, 1):
        state.apply_standings(spark.createDataFrame(standings[n], schema), n)
        state.apply_scorers(spark.createDataFrame(scorers[n], schema), n)
    assert [r.team_name for r in state.standings().collect()] == ["A"]
    assert [r.player_id for r in state.scorers().collect()] == [1]


def test_batches_write_their_own_rows_and_merge(spark, scratch):
    from pyspark.sql import functions as F

    from leaguelens.sources.changes import ChangeLog

    newest = lambda rows: rows.groupBy("k").agg(F.max("v").alias("v"))
    schema = spark.createDataFrame([], "k long, v long").schema
    log = ChangeLog(spark, os.path.join(scratch, "log"), schema, newest)
    assert log.read().collect() == []
    for n in range(17):
        for _ in range(1 + (n in (7, 12))):  # some batches are written twice
            assert log.append(spark.createDataFrame([(n % 3, n), (100 + n, n)], schema), n).count() == 2
    rows = {r.k: r.v for r in newest(log.read()).collect()}
    assert rows == {0: 15, 1: 16, 2: 14} | {100 + n: n for n in range(17)}
    assert {r.k: r.v for r in newest(log.read(8)).collect()} == {0: 6, 1: 7, 2: 5} | {100 + n: n for n in range(8)}
    assert log.read().count() == 2 * 11 + 2  # two merged runs and one batch
