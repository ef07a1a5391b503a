"""Batch jobs that write tables: staging, the star schema and the daily refresh.

A warehouse folder holds::

    staging/matches/v=N, staging/standings/v=N, staging/scorers/v=N   versioned staging
    checked/<feed>/run=<id>                                            parsed, checked records
    quarantine/<feed>/run=<id>                                         rejected records
    reports/<feed>/run=<id>                                            per-file load report
    star/dim_teams, star/dim_leagues, star/dim_dates                  overwritten dimensions
    star/fact_matches                                                  append-only facts
    snapshots/feed=<feed>/snapshot_date=<day>                          landed JSON Lines

Staging versions are written next to the current one and take over only once committed, so a
failed run leaves the previous state readable, and a rerun over the same snapshots loads
nothing new.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguelens import schemas
from leaguelens.operators import feeds, staging, star
from leaguelens.operators.quality import quality_gates
from leaguelens.sources import responses as R
from leaguelens.sources import tables as T


_STANDINGS_STAGE = "team_name string, rank int, played int, wins int, draws int, losses int, " \
    "goals_for int, goals_against int, goal_diff int, points int, league_id bigint, " \
    "snapshot_date date, source_file string, group_index int, entry_index int, " \
    "fetched_at timestamp_ntz"
_SCORERS_STAGE = "player_id bigint, player_name string, team string, first_file string, " \
    "first_pos bigint, goals int, assists int, appearances int, league_id bigint, " \
    "source_file string, pos bigint, fetched_at timestamp_ntz"


def _paths(warehouse: str) -> dict[str, str]:
    w = warehouse.rstrip("/")
    return {
        "matches": f"{w}/staging/matches",
        "standings": f"{w}/staging/standings",
        "scorers": f"{w}/staging/scorers",
        "checked": f"{w}/checked",
        "quarantine": f"{w}/quarantine",
        "reports": f"{w}/reports",
        "dim_teams": f"{w}/star/dim_teams",
        "dim_leagues": f"{w}/star/dim_leagues",
        "dim_dates": f"{w}/star/dim_dates",
        "facts": f"{w}/star/fact_matches",
        "snapshots": f"{w}/snapshots",
    }


def current_matches(spark: SparkSession, warehouse: str) -> DataFrame:
    return T.read_current(spark, _paths(warehouse)["matches"], schemas.MATCHES)


def _current_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    v = T.committed_versions(spark, path)
    return spark.read.parquet(f"{path}/v={v[-1]}") if v else None


def ensure_staging(spark: SparkSession, warehouse: str) -> None:
    """Create the three staging tables, empty, where they do not exist yet."""
    p = _paths(warehouse)
    for name, schema in (
        ("matches", schemas.MATCHES),
        ("standings", _STANDINGS_STAGE),
        ("scorers", _SCORERS_STAGE),
    ):
        if not T.committed_versions(spark, p[name]):
            T.write_version(spark.createDataFrame([], schema), p[name], 0)


def seed_matches(spark: SparkSession, warehouse: str, matches: DataFrame) -> None:
    """Start match staging from an existing table, once."""
    path = _paths(warehouse)["matches"]
    if not [v for v in T.committed_versions(spark, path) if v > 0]:
        T.write_version(matches.select(*schemas.MATCH_COLUMNS), path, 1)


def _written(df: DataFrame, path: str) -> DataFrame:
    """Write a table of this run and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _rejected_text_only(versions: DataFrame) -> DataFrame:
    """Keep the JSON text of rejected records, for the quarantine; accepted ones are parsed."""
    return versions.withColumn("record", F.when(F.col("reason").isNotNull(), F.col("record")))


def stage_fixtures_job(
    spark: SparkSession, snapshots: DataFrame, warehouse: str, run_id: str | None = None,
    follow_corrections: bool = False,
) -> DataFrame:
    """Stage fixture snapshots and return the per-file report.

    Each record is parsed once: the checked elements are written to ``checked/`` and the report,
    the quarantine and the next staging version are read from there. Stored matches never
    change, unless ``follow_corrections`` lets the latest version replace them.
    """
    p, run = _paths(warehouse), f"run={run_id or uuid.uuid4().hex}"
    matches = current_matches(spark, warehouse)
    checked = _written(
        _rejected_text_only(staging.fixture_versions(snapshots)), f"{p['checked']}/fixtures/{run}"
    )
    report = _written(staging.fixture_report(checked, matches), f"{p['reports']}/fixtures/{run}")
    _written(feeds.fixture_rejects(checked), f"{p['quarantine']}/fixtures/{run}")
    merge = staging.upsert_fixtures_latest if follow_corrections else staging.stage_fixtures
    T.write_next_version(merge(matches, checked), p["matches"])
    return report


def stage_standings_job(
    spark: SparkSession, snapshots: DataFrame, warehouse: str,
    loaded_at: str | dt.datetime | None = None, run_id: str | None = None,
) -> DataFrame:
    """Stage standings snapshots and return the per-file report. Staging keeps its version
    columns, so a late older file never replaces newer values."""
    p, run = _paths(warehouse), f"run={run_id or uuid.uuid4().hex}"
    parsed = staging.standing_files(snapshots)
    entries = _written(staging.standing_entries(parsed), f"{p['checked']}/standing_entries/{run}")
    files = _written(
        parsed.select("source_file", "snapshot_date", "file_reason"),
        f"{p['checked']}/standing_files/{run}",
    )
    report = _written(staging.standing_report(files, entries), f"{p['reports']}/standings/{run}")
    _written(feeds.standing_rejects(files, entries), f"{p['quarantine']}/standings/{run}")
    existing = _current_or_none(spark, p["standings"])
    T.write_next_version(
        staging.standings_staging(entries, existing=existing, loaded_at=loaded_at), p["standings"]
    )
    return report


def stage_scorers_job(
    spark: SparkSession, snapshots: DataFrame, warehouse: str,
    loaded_at: str | dt.datetime | None = None, run_id: str | None = None,
) -> DataFrame:
    """Stage top-scorer snapshots and return the per-file report."""
    p, run = _paths(warehouse), f"run={run_id or uuid.uuid4().hex}"
    checked = _written(
        _rejected_text_only(staging.scorer_versions(snapshots)), f"{p['checked']}/topscorers/{run}"
    )
    report = _written(staging.scorer_report(checked), f"{p['reports']}/topscorers/{run}")
    _written(feeds.scorer_rejects(checked), f"{p['quarantine']}/topscorers/{run}")
    existing = _current_or_none(spark, p["scorers"])
    T.write_next_version(
        staging.scorer_staging(checked, existing=existing, loaded_at=loaded_at), p["scorers"]
    )
    return report


def stage_snapshots_job(
    spark: SparkSession,
    fixture_snaps: DataFrame,
    standing_snaps: DataFrame,
    scorer_snaps: DataFrame,
    warehouse: str,
    loaded_at: str | dt.datetime | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Stage the three feeds' snapshots into the warehouse and return the per-file report.

    Rejected records go to the quarantine folders of this run. A rerun over the same snapshots
    changes only ``fetched_at``.
    """
    run_id = run_id or uuid.uuid4().hex
    return (
        stage_fixtures_job(spark, fixture_snaps, warehouse, run_id)
        .unionByName(stage_standings_job(spark, standing_snaps, warehouse, loaded_at, run_id))
        .unionByName(stage_scorers_job(spark, scorer_snaps, warehouse, loaded_at, run_id))
    )


def build_star_schema_job(spark: SparkSession, warehouse: str, run_id: str | None = None) -> dict:
    """Rebuild the dimensions from all clean staging, append unseen facts, check team ids.

    The clean frame is computed once and reused by the writes. A missing fact table is
    created; any other failure to read it stops the job. Team-id collisions are written to
    ``reports/team_id_collisions/run=<id>``; returns the number of facts appended and of
    colliding ids.
    """
    p = _paths(warehouse)
    run_id = run_id or uuid.uuid4().hex
    matches = current_matches(spark, warehouse)
    clean = quality_gates(matches).persist()
    try:
        collision_path = f"{warehouse.rstrip('/')}/reports/team_id_collisions/run={run_id}"
        star.team_id_collisions(clean).write.mode("overwrite").parquet(collision_path)
        collisions = spark.read.parquet(collision_path).count()
        T.overwrite_table(star.dim_teams(clean), p["dim_teams"])
        T.overwrite_table(star.dim_leagues(clean), p["dim_leagues"])
        T.overwrite_table(star.dim_dates(clean), p["dim_dates"])
        stored = T.read_parquet(spark, p["facts"], schemas.FACTS, missing_ok=True)
        delta = star.new_facts(star.fact_matches(clean), stored).persist()
        appended = delta.count()
        T.append_table(delta, p["facts"])
        delta.unpersist()
    finally:
        clean.unpersist()
    return {"facts_appended": appended, "team_id_collisions": collisions}


def seed_facts(spark: SparkSession, warehouse: str, facts: DataFrame) -> None:
    """Start the fact table from an existing one, once."""
    path = _paths(warehouse)["facts"]
    existing = T.read_parquet(spark, path, schemas.FACTS, missing_ok=True)
    if existing.limit(1).count() == 0:
        T.append_table(facts.select(*schemas.FACT_COLUMNS), path)


def daily_refresh_job(
    spark: SparkSession,
    responses: DataFrame,
    warehouse: str,
    day: dt.date | None = None,
    loaded_at: str | dt.datetime | None = None,
) -> dict:
    """The scheduled run: land the day's stored responses (all days when ``day`` is None) as
    snapshots, stage all landed snapshots, then rebuild dimensions and append new facts.

    Returns the per-file load report (a DataFrame over the written report table) with the
    star-schema job's counts."""
    p = _paths(warehouse)
    todays = responses
    if day is not None:
        todays = responses.filter(R.utc_date(F.col("received_at")) == F.lit(day))
    R.write_snapshots(todays, p["snapshots"])
    snaps = {
        feed: R.read_landed_snapshots(spark, p["snapshots"], feed)
        for feed in ("fixtures", "standings", "topscorers")
    }
    report = stage_snapshots_job(
        spark, snaps["fixtures"], snaps["standings"], snaps["topscorers"], warehouse,
        loaded_at=loaded_at,
    )
    star_report = build_star_schema_job(spark, warehouse)
    return {"staged": report, **star_report}


def warehouse_counts(spark: SparkSession, warehouse: str) -> DataFrame:
    """The warehouse summary over the tables of a warehouse folder."""
    p = _paths(warehouse)
    return star.warehouse_summary({
        "raw_matches": current_matches(spark, warehouse),
        "raw_standings": _current_or_none(spark, p["standings"]),
        "raw_topscorers": _current_or_none(spark, p["scorers"]),
        "dim_teams": T.read_parquet(spark, p["dim_teams"], schemas.DIM_TEAMS, missing_ok=True),
        "dim_leagues": T.read_parquet(
            spark, p["dim_leagues"], schemas.DIM_LEAGUES, missing_ok=True
        ),
        "dim_dates": T.read_parquet(spark, p["dim_dates"], schemas.DIM_DATES, missing_ok=True),
        "fact_matches": T.read_parquet(spark, p["facts"], schemas.FACTS, missing_ok=True),
    })


def _new_warehouse(spark: SparkSession, data_dir: str, facts: bool = False) -> str:
    """A warehouse under the cluster's checkpoint folder that starts from the match staging (and
    with ``facts`` the fact table) of a data folder."""
    warehouse = f"{T.checkpoint_root(spark)}/warehouses/{uuid.uuid4().hex}"
    seed_matches(spark, warehouse, T.read_table(spark, data_dir, "staged_matches"))
    if facts:
        seed_facts(spark, warehouse, T.read_table(spark, data_dir, "match_facts", missing_ok=True))
    return warehouse


def stage_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the fixture snapshots in a new warehouse; returns the match staging it wrote."""
    warehouse = _new_warehouse(spark, data_dir)
    stage_fixtures_job(spark, T.read_table(spark, data_dir, "fixture_snapshots"), warehouse)
    return current_matches(spark, warehouse)


def upsert_fixtures_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the fixture snapshots in a new warehouse, following score corrections; returns the
    match staging it wrote."""
    warehouse = _new_warehouse(spark, data_dir)
    snapshots = T.read_table(spark, data_dir, "fixture_snapshots")
    stage_fixtures_job(spark, snapshots, warehouse, follow_corrections=True)
    return current_matches(spark, warehouse)


def stage_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the standings snapshots in a new warehouse; returns the standings it wrote."""
    warehouse = _new_warehouse(spark, data_dir)
    stage_standings_job(spark, T.read_table(spark, data_dir, "standing_snapshots"), warehouse)
    return _current_or_none(spark, _paths(warehouse)["standings"]).select(*staging.STANDINGS_OUTPUT)


def stage_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the top-scorer snapshots in a new warehouse; returns the scorers it wrote."""
    warehouse = _new_warehouse(spark, data_dir)
    stage_scorers_job(spark, T.read_table(spark, data_dir, "scorer_snapshots"), warehouse)
    return _current_or_none(spark, _paths(warehouse)["scorers"]).select(*staging.SCORERS_OUTPUT)


def stage_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all three feeds in a new warehouse; returns the per-file load report."""
    names = ("fixture_snapshots", "standing_snapshots", "scorer_snapshots")
    snapshots = [T.read_table(spark, data_dir, name) for name in names]
    return stage_snapshots_job(spark, *snapshots, _new_warehouse(spark, data_dir))


def _dimension(spark: SparkSession, data_dir: str, name: str, build) -> DataFrame:
    path = _paths(f"{T.checkpoint_root(spark)}/warehouses/{uuid.uuid4().hex}")[name]
    dimension = build(quality_gates(T.read_table(spark, data_dir, "staged_matches")))
    T.overwrite_table(dimension, path)
    return spark.read.schema(dimension.schema).parquet(path)


def dim_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the team dimension of all clean matches; returns the table."""
    return _dimension(spark, data_dir, "dim_teams", star.dim_teams)


def dim_leagues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the league dimension of all clean matches; returns the table."""
    return _dimension(spark, data_dir, "dim_leagues", star.dim_leagues)


def dim_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the date dimension of all clean matches; returns the table."""
    return _dimension(spark, data_dir, "dim_dates", star.dim_dates)


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write dimensions and append unseen facts in a new warehouse; returns the fact table."""
    warehouse = _new_warehouse(spark, data_dir, facts=True)
    build_star_schema_job(spark, warehouse)
    return T.read_parquet(spark, _paths(warehouse)["facts"], schemas.FACTS)


def land_feed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the stored responses as JSON Lines folders; returns the records in them."""
    root = f"{T.checkpoint_root(spark)}/warehouses/{uuid.uuid4().hex}/snapshots"
    R.write_snapshots(T.read_table(spark, data_dir, "feed_responses"), root)
    landed = spark.read.schema("feed string, snapshot_date date, pos long, record string").json(root)
    return landed.select("feed", "snapshot_date", "pos", "record")


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily refresh over the stored responses of a data folder in a new warehouse;
    returns the warehouse summary after the run."""
    warehouse = _new_warehouse(spark, data_dir, facts=True)
    daily_refresh_job(spark, T.read_table(spark, data_dir, "feed_responses"), warehouse)
    return warehouse_counts(spark, warehouse)
