"""Audits over feed versions: score corrections, club changes and late-landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leaguelens.operators import feeds


def _changes(versions: DataFrame, key: str, value_cols: list[str]) -> DataFrame:
    """Per key: number of distinct values, the earliest and the latest value by version.

    Two partial aggregates: versions fold per (key, value) before the first shuffle, and the
    second shuffle carries one small row per (key, value), so a key with very many versions
    never gathers them in one task.
    """
    value = F.struct(*value_cols)
    order = F.struct("source_file", "pos")
    per_value = (
        versions.groupBy(key, *value_cols)
        .agg(F.min(order).alias("_first"), F.max(order).alias("_last"))
    )
    return per_value.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_values"),
        F.min_by(value, F.col("_first")).alias("first"),
        F.max_by(value, F.col("_last")).alias("last"),
    )


def fixture_corrections(versions: DataFrame) -> DataFrame:
    """Fixtures whose scored versions report two or more distinct scores."""
    scored = feeds.flatten_fixtures(versions).filter(
        F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull()
    )
    ch = _changes(scored, "match_id", ["home_goals", "away_goals"])
    return ch.filter(F.col("n_values") >= 2).select(
        "match_id",
        F.col("first.home_goals").alias("first_home_goals"),
        F.col("first.away_goals").alias("first_away_goals"),
        F.col("last.home_goals").alias("last_home_goals"),
        F.col("last.away_goals").alias("last_away_goals"),
        F.col("n_values").alias("distinct_scores"),
    )


def scorer_transfers(versions: DataFrame) -> DataFrame:
    """Players whose club (first statistics element) took two or more distinct values."""
    accepted = feeds.flatten_scorers(versions)
    order = F.struct("source_file", "pos")
    per_player = accepted.groupBy("player_id").agg(
        F.count_distinct("team").alias("n_teams"),
        F.min_by("team", order).alias("first_team"),
        F.max_by("team", order).alias("last_team"),
    )
    return per_player.filter(F.col("n_teams") >= 2).select(
        "player_id", "first_team", "last_team", "n_teams"
    )


def snapshot_files(snapshots: DataFrame, feed: str) -> DataFrame:
    """One row per file: its snapshot date (the one in its name, else the latest of its rows)
    and the earliest landing time of its rows."""
    named = F.regexp_extract("source_file", r"_([0-9]{4}-[0-9]{2}-[0-9]{2})", 1).try_cast("date")
    return snapshots.groupBy("source_file").agg(
        F.coalesce(F.first(named), F.max("snapshot_date")).alias("snapshot_date"),
        F.min("landed_at").alias("landed_at"),
    ).withColumn("feed", F.lit(feed))


def late_files(files: DataFrame) -> DataFrame:
    """Files that landed after a file of the same feed with a later snapshot date, with the
    number of such files (``newer_before``).

    No files are paired. Of two different dates, as day numbers, the later one has a 1 where
    they first differ in binary. For every bit, files that agree on all higher bits are sorted by
    landing time, and each file with a 0 takes the number of files with a 1 before it. Rows grow
    with the files times the bits of a day number, also when one day brings a long backfill.
    """
    day = F.unix_date("snapshot_date")
    bits = files.withColumn("_day", day).withColumn("_bit", F.explode(F.sequence(F.lit(0), F.lit(23))))
    earlier = (
        Window.partitionBy("feed", "_bit", "_high").orderBy("_landed")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    counted = bits.select(
        "*", F.expr("shiftright(_day, _bit + 1)").alias("_high"),
        F.expr("shiftright(_day, _bit) & 1").alias("_later"), F.unix_micros("landed_at").alias("_landed"),
    ).withColumn("_n", F.sum("_later").over(earlier))
    return (
        counted.filter("_later = 0")
        .groupBy("feed", "source_file", "snapshot_date", "landed_at")
        .agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("newer_before"))
        .filter("newer_before > 0")
    )
