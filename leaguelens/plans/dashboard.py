"""Publishing the dashboard's data as JSON documents that need no database behind them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguelens.operators import dashboard, form
from leaguelens.plans import matches, standings
from leaguelens.sources import tables as T


def publish(documents: DataFrame, root: str) -> str:
    """Write one JSON document per league, each in a folder ``league=<id>`` of its own, as the next
    version under ``root``; returns that version's path.

    Readers take the newest complete version, so a rerun replaces all documents at once.
    """
    versions = T.committed_versions(documents.sparkSession, root)
    path = f"{root.rstrip('/')}/v={versions[-1] + 1 if versions else 1}"
    documents.withColumn("league", F.col("league_id")).repartition("league").write.partitionBy("league").option(
        "ignoreNullFields", "false").json(path)
    return path


def publish_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the documents of a data folder in a new place; returns them as read back."""
    staged = T.read_table(spark, data_dir, "staged_matches")
    documents = dashboard.league_documents(
        matches.recent_matches(spark, data_dir), standings.standings_with_fallback(spark, data_dir),
        standings.top_scorers_by_league(spark, data_dir),
        form.eligible_with_home_league(staged).join(form.team_profiles(staged), "team"))
    path = publish(documents, f"{T.checkpoint_root(spark)}/dashboards/{uuid.uuid4().hex}")
    return spark.read.schema(documents.schema).json(path).select(*documents.columns)
