"""Snapshot files on disk, empty staging tables, and display columns."""

import json
import os

from pyspark.sql import functions as F

from leaguelens.functions.columns import result_class, surrogate_key, top_flag
from leaguelens.operators import staging
from leaguelens.plans import jobs
from leaguelens.sources.responses import read_array_files


def test_array_files_read_in_snapshot_shape(spark, scratch):
    root = os.path.join(scratch, "landing")
    os.makedirs(root)
    fixture = {"fixture": {"id": 1, "date": "2024-09-20T19:00:00+01:00"}, "league": {"id": 9},
               "teams": {"home": {"name": "A"}, "away": {"name": "B"}},
               "goals": {"home": 1, "away": 0}}
    with open(os.path.join(root, "fixtures_2024-09-20.json"), "w", encoding="utf-8") as f:
        json.dump([fixture, dict(fixture, fixture={"id": 2, "date": None})], f, indent=2)
    # a truncated file, as a failed landing leaves it (made up for the test)
    with open(os.path.join(root, "fixtures_2024-09-21.json"), "w", encoding="utf-8") as f:
        f.write('[{"fixture": {"id": 3')
    with open(os.path.join(root, "standings_2024-09-20.json"), "w", encoding="utf-8") as f:
        f.write("[]")
    df = read_array_files(spark, root, "fixtures")
    rows = sorted(df.collect(), key=lambda r: (r.source_file, r.pos if r.pos is not None else -1))
    assert [(r.source_file, r.pos) for r in rows] == [
        ("fixtures_2024-09-20.json", 0), ("fixtures_2024-09-20.json", 1),
        ("fixtures_2024-09-21.json", None),
    ]
    assert str(rows[0].snapshot_date) == "2024-09-20"
    versions = staging.fixture_versions(df.filter(F.col("pos").isNotNull()))
    got = {r.pos: (r.reason, r.match_id) for r in versions.collect()}
    assert got == {0: (None, 1), 1: (None, 2)}


def test_ensure_staging_creates_empty_tables_once(spark, scratch):
    wh = os.path.join(scratch, "wh")
    jobs.ensure_staging(spark, wh)
    jobs.ensure_staging(spark, wh)
    assert jobs.current_matches(spark, wh).count() == 0
    assert sorted(os.listdir(os.path.join(wh, "staging"))) == ["matches", "scorers", "standings"]


def test_display_columns(spark):
    df = spark.createDataFrame(
        [(2, 1, 1), (1, 1, 3), (0, 3, 4), (None, 1, None)], "hg int, ag int, pos int"
    )
    got = df.select(
        result_class(F.col("hg"), F.col("ag")).alias("c"), top_flag(F.col("pos")).alias("t")
    ).collect()
    assert [(r.c, r.t) for r in got] == [
        ("home_win", True), ("draw", True), ("away_win", False), (None, False)
    ]


def test_wide_surrogate_key(spark):
    df = spark.createDataFrame([("team_34444",), ("team_94135",)], "n string")
    ids = [r[0] for r in df.select(surrogate_key(F.col("n"), "xxhash64")).collect()]
    assert ids[0] != ids[1] and all(i >= 0 for i in ids)


def test_cluster_conf_sizes_shuffles_by_input():
    from leaguelens.session import cluster_conf

    small = cluster_conf(10 * 1024**2, total_cores=8, checkpoint_dir="/shared/ckpt")
    big = cluster_conf(100 * 1024**4, total_cores=8000, checkpoint_dir="/shared/ckpt")
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024**4 // (128 * 1024**2)
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert big["spark.checkpoint.dir"] == "/shared/ckpt"


def test_single_snapshot_round_trip_and_rerun(spark, scratch):
    import datetime as dt

    from leaguelens.sources.responses import read_landed_snapshots, write_snapshot

    root = os.path.join(scratch, "snaps")
    day = dt.date(2024, 9, 20)
    recs = spark.createDataFrame([(0, '{"a": 1}'), (1, '{"a": 2}')], "pos long, record string")
    write_snapshot(recs, root, "fixtures", day)
    write_snapshot(recs.limit(1), root, "fixtures", day)  # a rerun replaces the day
    write_snapshot(recs.limit(0), root, "fixtures", dt.date(2024, 9, 21))  # empty snapshot
    got = read_landed_snapshots(spark, root, "fixtures").collect()
    assert [(r.source_file, r.pos, r.record) for r in got] == [
        ("fixtures_2024-09-20.json", 0, '{"a": 1}')
    ]
    assert os.path.isdir(os.path.join(root, "feed=fixtures", "snapshot_date=2024-09-21"))


def test_spread_only_shuffles_small_scans(spark):
    from leaguelens.sources.tables import spread

    many = spark.range(0, 1000, numPartitions=spark.sparkContext.defaultParallelism * 2)
    assert spread(many) is many  # enough splits already: the plan is left as it is
    one = spark.range(0, 1000, numPartitions=1)
    assert spread(one).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
