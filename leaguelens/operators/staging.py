"""Snapshots to the three staging tables, and the per-file load report.

* Match staging: a stored match never changes; a new match enters with its earliest accepted
  version (``insert_if_absent``).
* Standings staging, keyed by team name: the latest accepted entry replaces every value
  (``upsert_latest``).
* Scorer staging, keyed by player id: name and club frozen at first sight, counts following the
  latest version (``upsert_columns``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaguelens.operators import feeds, merge
from leaguelens.schemas import MATCH_COLUMNS
from leaguelens.sources.tables import spread

DEFAULT_LOADED_AT = "2025-04-01 00:00:00"

STANDING_ORDER = ["source_file", "group_index", "entry_index"]
SCORER_ORDER = ["source_file", "pos"]
FIXTURE_ORDER = ["source_file", "pos"]


def load_time(loaded_at: str | dt.datetime | None) -> Column:
    """The load timestamp as a zone-free literal."""
    if loaded_at is None:
        loaded_at = DEFAULT_LOADED_AT
    if isinstance(loaded_at, dt.datetime):
        loaded_at = loaded_at.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(loaded_at).cast("timestamp_ntz")


# ---------------------------------------------------------------- fixtures

def fixture_versions(snapshots: DataFrame) -> DataFrame:
    """Every distinct fixture element, classified (``reason`` null when accepted)."""
    return feeds.distinct_elements(feeds.classify_fixtures(spread(snapshots)))


def stage_fixtures(staged: DataFrame, versions: DataFrame) -> DataFrame:
    """Next match staging: stored rows unchanged (repeats kept) plus, for each new match id,
    its earliest accepted version."""
    accepted = feeds.flatten_fixtures(versions)
    return merge.insert_if_absent(staged, accepted, "match_id", FIXTURE_ORDER, MATCH_COLUMNS)


def upsert_fixtures_latest(staged: DataFrame, versions: DataFrame) -> DataFrame:
    """Match staging that follows corrections: one row per match id with an accepted version,
    from its latest one; staged rows of other ids unchanged."""
    accepted = feeds.flatten_fixtures(versions)
    latest = merge.latest_versions(accepted, "match_id", FIXTURE_ORDER, MATCH_COLUMNS).select(
        *MATCH_COLUMNS
    )
    rest = staged.join(latest.select("match_id"), "match_id", "left_anti")
    return latest.unionByName(rest.select(*MATCH_COLUMNS))


# ---------------------------------------------------------------- standings

def standing_files(snapshots: DataFrame) -> DataFrame:
    """Each standings file's first element, checked (``file_reason``)."""
    return feeds.first_elements(feeds.classify_standing_files(spread(snapshots)))


def standing_entries(files: DataFrame) -> DataFrame:
    """Every entry of every group of accepted files, classified."""
    return feeds.classify_standing_entries(files)


STANDING_STAGE_COLUMNS = [
    "rank", "played", "wins", "draws", "losses", "goals_for", "goals_against", "goal_diff",
    "points",
]


def standings_staging(
    entries: DataFrame, existing: DataFrame | None = None, loaded_at=None
) -> DataFrame:
    """One row per exact team name from its latest accepted entry, with the entry's
    ``league_id``, ``snapshot_date`` and version columns, stamped ``fetched_at``."""
    accepted = feeds.flatten_standings(entries)
    cols = [*STANDING_STAGE_COLUMNS, "league_id", "snapshot_date"]
    staged = merge.upsert_latest(existing, accepted, "team_name", STANDING_ORDER, cols)
    return staged.withColumn("fetched_at", load_time(loaded_at))


STANDINGS_OUTPUT = ["team_name", *STANDING_STAGE_COLUMNS, "fetched_at"]


# ---------------------------------------------------------------- scorers

def scorer_versions(snapshots: DataFrame) -> DataFrame:
    """Every distinct top-scorer element, classified."""
    return feeds.distinct_elements(feeds.classify_scorers(spread(snapshots)))


def scorer_staging(
    versions: DataFrame, existing: DataFrame | None = None, loaded_at=None
) -> DataFrame:
    """One row per player: name and team frozen at first sight, counts and ``league_id`` from
    the latest accepted version, stamped ``fetched_at``."""
    accepted = feeds.flatten_scorers(versions).withColumns(
        {"first_file": F.col("source_file"), "first_pos": F.col("pos")}
    )
    staged = merge.upsert_columns(
        existing, accepted, "player_id", SCORER_ORDER,
        frozen=["player_name", "team"],
        updated=["goals", "assists", "appearances", "league_id"],
        frozen_order=["first_file", "first_pos"],
    )
    return staged.withColumn("fetched_at", load_time(loaded_at))


SCORERS_OUTPUT = [
    "player_id", "player_name", "team", "goals", "assists", "appearances", "fetched_at",
]


# ---------------------------------------------------------------- load report

REPORT_COLUMNS = ["feed", "source_file", "snapshot_date", "accepted", "rejected", "loaded"]


def _file_report(feed: str, counts: DataFrame) -> DataFrame:
    return counts.select(
        F.lit(feed).alias("feed"), "source_file", "snapshot_date",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in REPORT_COLUMNS[3:]],
    )


def _element_counts(versions: DataFrame) -> DataFrame:
    return versions.groupBy("source_file").agg(
        F.max("snapshot_date").alias("snapshot_date"),
        F.count_if(F.col("reason").isNull()).alias("accepted"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
    )


def fixture_report(versions: DataFrame, staged: DataFrame) -> DataFrame:
    """Counts per fixture file; ``loaded`` are the new match ids whose earliest accepted version
    lies in the file."""
    new_ids = merge.earliest_versions(
        feeds.flatten_fixtures(versions), "match_id", FIXTURE_ORDER, ["match_id"]
    ).join(staged.select("match_id"), "match_id", "left_anti")
    loaded = new_ids.groupBy("source_file").agg(F.count(F.lit(1)).alias("loaded"))
    return _file_report("fixtures", _element_counts(versions).join(loaded, "source_file", "left"))


def standing_report(files: DataFrame, entries: DataFrame) -> DataFrame:
    """Counts per standings file over the entries of its first element, plus one rejection for a
    rejected file; every accepted entry loads."""
    counts = entries.groupBy("source_file").agg(
        F.count_if(F.col("reason").isNull()).alias("accepted"),
        F.count_if(F.col("reason").isNotNull()).alias("entry_rejected"),
    )
    refused = F.col("file_reason").isNotNull().cast("long")
    return _file_report("standings", files.join(counts, "source_file", "left").select(
        "source_file", "snapshot_date", "accepted", F.col("accepted").alias("loaded"),
        (F.coalesce(F.col("entry_rejected"), F.lit(0)) + refused).alias("rejected"),
    ))


def scorer_report(versions: DataFrame) -> DataFrame:
    """Counts per top-scorer file; every accepted record loads."""
    return _file_report(
        "topscorers", _element_counts(versions).withColumn("loaded", F.col("accepted"))
    )


def stage_report(
    fixture_snaps: DataFrame,
    standing_snaps: DataFrame,
    scorer_snaps: DataFrame,
    staged: DataFrame,
) -> DataFrame:
    """Per feed and snapshot file: ``accepted``, ``rejected`` and ``loaded`` counts.

    Every file appears, with zero counts where nothing applies.
    """
    files = standing_files(standing_snaps)
    return (
        fixture_report(fixture_versions(fixture_snaps), staged)
        .unionByName(standing_report(files, standing_entries(files)))
        .unionByName(scorer_report(scorer_versions(scorer_snaps)))
    )
