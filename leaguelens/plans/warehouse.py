"""Jobs on a lasting warehouse: the daily run for every day not done yet, landing fixtures with a
fallback, and score corrections.

``catch_up`` keeps all tables of ``streaming.incremental`` between calls, and a ledger of finished
runs. A batch of runs is entered there last of all. A call after a failed one repeats that batch, which
replaces what it had written, and a call after a finished one goes on with the next day.
"""

from __future__ import annotations

import datetime as dt
import functools
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguelens import schemas
from leaguelens.operators import feeds, merge, players, staging
from leaguelens.sources import responses as R
from leaguelens.sources import tables as T
from leaguelens.streaming.incremental import Warehouse

FEEDS = ("fixtures", "standings", "topscorers")
GROWTH = 16
RUNS = "run_date date, records long, new_matches long, new_facts long, total_matches long, total_teams long, total_players long"


def finished_runs(spark: SparkSession, warehouse: str) -> DataFrame:
    """The ledger: one row per finished run."""
    root = f"{warehouse.rstrip('/')}/runs"
    paths = [f"{root}/v={n}" for n in T.committed_versions(spark, root)]
    return spark.read.schema(RUNS).parquet(*paths) if paths else spark.createDataFrame([], RUNS)


def _run_days(spark: SparkSession, responses: DataFrame, warehouse: str, days: list[dt.date], number: int, totals: list[int]) -> list[tuple]:
    """The daily runs of ``days`` as one batch; returns their rows for the ledger.

    ``totals`` are the matches, teams and players before. Each response is a snapshot file of its own
    and files are named by day, so what a day adds depends on earlier days only, and shows in the
    batch's rows by their first day.
    """
    tables, landing = Warehouse(spark, warehouse), f"{warehouse.rstrip('/')}/snapshots"
    R.write_snapshots(responses.filter(R.utc_date(F.col("received_at")).isin(days)), landing)
    landed = [R.read_landed_snapshots(spark, landing, feed).filter(F.col("snapshot_date").isin(days)).withColumn("feed", F.lit(feed))
              for feed in FEEDS]
    batch = functools.reduce(DataFrame.unionByName, landed).persist()
    try:
        tables.apply(batch, number)
        first_day = F.min("snapshot_date").alias("snapshot_date")
        versions = feeds.flatten_fixtures(tables.fixtures.versions(number)).groupBy("match_id").agg(first_day)
        facts = spark.read.schema(schemas.FACTS).parquet(f"{warehouse.rstrip('/')}/facts/batch={number}")
        added = [batch, versions.join(tables.fixtures.first_staged(number), "match_id", "left_semi"), versions.join(facts, "match_id", "left_semi")]
        for log, names in ((tables.feeds.files, lambda rows: rows.select("snapshot_date", F.explode("entries.team_name").alias("name"))),
                           (tables.feeds.players, lambda rows: rows.filter("reason IS NULL").selectExpr("snapshot_date", "player_id AS name"))):
            firsts = names(log.read_batch(number)).groupBy("name").agg(first_day)
            added.append(firsts.join(names(log.read(number)).select("name"), "name", "left_anti"))
        counts = [rows.groupBy("snapshot_date").count().withColumn("kind", F.lit(kind)) for kind, rows in enumerate(added)]
        # a few counts per day: bounded by the calendar
        found = {(r.kind, r.snapshot_date): r["count"] for r in functools.reduce(DataFrame.unionByName, counts).collect()}
    finally:
        batch.unpersist()
    rows = []
    for day in days:
        records, matches, appended, teams, players_ = (found.get((kind, day), 0) for kind in range(5))
        totals = [total + new for total, new in zip(totals, (matches, teams, players_))]
        rows.append((day, records, matches, appended, *totals))
    return rows


def catch_up(spark: SparkSession, responses: DataFrame, warehouse: str) -> DataFrame:
    """Run the daily job for every UTC day with stored responses that isn't in the ledger yet, in
    order of date, and return the ledger.

    The first day runs alone, so that a fault shows early. Each further batch takes ``GROWTH`` times
    as many days, so their number hardly grows with the days.

    The warehouse must have been seeded (``Warehouse.seed``). Each stored response counts as a
    snapshot file of its own, so leagues that report on one day are both staged.
    """
    done = finished_runs(spark, warehouse).collect()
    # one value per day: bounded by the calendar
    days = {r.day for r in responses.select(R.utc_date(F.col("received_at")).alias("day")).distinct().collect()}
    waiting = sorted(days - {r.run_date for r in done})
    if done:
        totals = [max(r[c] for r in done) for c in ("total_matches", "total_teams", "total_players")]
    else:
        totals = [Warehouse(spark, warehouse).fixtures.base().select("match_id").distinct().count(), 0, 0]
    runs = f"{warehouse.rstrip('/')}/runs"
    number, size = len(T.committed_versions(spark, runs)), 1
    while waiting:
        rows = _run_days(spark, responses, warehouse, waiting[:size], number, totals)
        T.write_version(spark.createDataFrame(rows, RUNS).coalesce(1), runs, number)
        totals, waiting = list(rows[-1][4:]), waiting[size:]
        number, size = number + 1, size * GROWTH
    return finished_runs(spark, warehouse)


def catch_up_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catch up a new warehouse with all stored responses of a data folder; returns its ledger."""
    warehouse = f"{T.checkpoint_root(spark)}/warehouses/{uuid.uuid4().hex}"
    Warehouse(spark, warehouse).seed(T.read_table(spark, data_dir, "staged_matches"),
                                     T.read_table(spark, data_dir, "match_facts", missing_ok=True))
    return catch_up(spark, T.read_table(spark, data_dir, "feed_responses"), warehouse)


def land_fixtures(spark: SparkSession, responses: DataFrame, fallback: DataFrame, root: str) -> int:
    """Land the fixtures of each run, a league and UTC day of receipt, under ``<root>/fixtures``.

    A run whose usable responses hold any record lands the accepted ones (``source`` is ``feed``).
    Any other run lands its league's rows of ``fallback``, in the shape of match staging, unchanged.
    Landing a run again replaces it. Returns the number of runs that used the fallback.
    """
    run = ["run_date", "requested_league"]
    each = R.with_records(responses.filter("feed = 'fixtures'")).select(
        R.utc_date(F.col("received_at")).alias(run[0]), F.col("league_id").alias(run[1]), F.explode_outer("_records").alias("_e"))
    path = f"{root.rstrip('/')}/checked/run={uuid.uuid4().hex}"
    checked = feeds.classify_fixtures(each.select(*run, F.to_json("_e").alias("record")))
    checked.write.parquet(path)
    checked = spark.read.schema(checked.schema).parquet(path)

    failed = checked.groupBy(*run).agg(F.count("record").alias("records")).filter("records = 0").select(*run)
    from_feed = checked.filter("record IS NOT NULL AND reason IS NULL").select(*run, F.lit("feed").alias("source"), *schemas.MATCH_COLUMNS)
    instead = failed.join(fallback.select(*schemas.MATCH_COLUMNS), F.col("requested_league") == F.col("league_id")).select(
        *run, F.lit("fallback").alias("source"), *schemas.MATCH_COLUMNS)
    # a row without a source stands for each run, so that one which lands nothing is replaced too
    marks = checked.select(*run).distinct()
    from_feed.unionByName(instead).unionByName(marks, allowMissingColumns=True).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy(*run).parquet(f"{root.rstrip('/')}/fixtures")
    return failed.count()


def landed_fixtures(spark: SparkSession, root: str) -> DataFrame:
    """The fixtures of all landed runs."""
    columns = ["run_date date", "requested_league long", "source string", *(f"{f.name} {f.dataType.simpleString()}" for f in schemas.MATCHES.fields)]
    landed = spark.read.schema(", ".join(columns)).parquet(f"{root.rstrip('/')}/fixtures")
    return landed.filter("source IS NOT NULL").select(*(c.split()[0] for c in columns))


def land_fixtures_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the stored fixture responses of a data folder, with match staging as the fallback."""
    root = f"{T.checkpoint_root(spark)}/warehouses/{uuid.uuid4().hex}"
    land_fixtures(spark, T.read_table(spark, data_dir, "feed_responses"), T.read_table(spark, data_dir, "staged_matches"), root)
    return landed_fixtures(spark, root)


def corrected_facts(facts: DataFrame, versions: DataFrame) -> DataFrame:
    """Every fact with its match's final score, and whether that changed it (``corrected``).

    The final score is that of the latest accepted version with both goals, none of them negative.
    Facts of matches without one stay as they are.
    """
    scored = feeds.flatten_fixtures(versions).filter("home_goals >= 0 AND away_goals >= 0")
    final = merge.latest_versions(scored, "match_id", staging.FIXTURE_ORDER, ["match_id", "home_goals", "away_goals"]).select(
        "match_id", F.col("home_goals").alias("_home"), F.col("away_goals").alias("_away"))
    goals = {"home_goals": F.coalesce("_home", "home_goals"), "away_goals": F.coalesce("_away", "away_goals")}
    same = functools.reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(v) for c, v in goals.items()))
    joined = facts.join(final, "match_id", "left")
    return joined.select(*(goals.get(c, F.col(c)).alias(c) for c in schemas.FACT_COLUMNS), (~same).alias("corrected"))


def correct_facts_job(spark: SparkSession, snapshots: DataFrame, table: str) -> int:
    """Bring later scores into a versioned fact table; returns the number of corrected facts.

    The corrected facts are written as the next version, which readers switch to once it is complete.
    Without anything to correct it holds the same facts again.
    """
    facts = T.read_current(spark, table, schemas.FACTS, missing_ok=False)
    path = T.write_next_version(corrected_facts(facts, staging.fixture_versions(snapshots)), table)
    return spark.read.parquet(path).filter("corrected").count()


def correct_fact_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct the stored facts of a data folder in a new warehouse; returns the version written."""
    table = f"{T.checkpoint_root(spark)}/warehouses/{uuid.uuid4().hex}/facts"
    T.write_next_version(T.read_table(spark, data_dir, "match_facts"), table)
    correct_facts_job(spark, T.read_table(spark, data_dir, "fixture_snapshots"), table)
    return spark.read.parquet(f"{table}/v={T.committed_versions(spark, table)[-1]}")


def fact_player_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the players' fact table of a data folder in a new warehouse; returns it as written."""
    table = f"{T.checkpoint_root(spark)}/warehouses/{uuid.uuid4().hex}/player_seasons"
    return spark.read.parquet(T.write_next_version(players.player_seasons(T.read_table(spark, data_dir, "scorer_snapshots")), table))
