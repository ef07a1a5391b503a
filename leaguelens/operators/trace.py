"""How far each match got on its way from snapshot to fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def trace_matches(versions: DataFrame, staged: DataFrame, facts: DataFrame) -> DataFrame:
    """One row per match id of the accepted fixture ``versions``, match staging or the facts, with
    its number of rows in each and a ``status``:

    * ``stored``: staged and in the fact table; ``orphan``: only in the fact table, whatever the feed says;
    * ``not_staged``: only in snapshots;
    * ``ready``: every staged row can become a fact; ``mixed``: only some can;
    * ``invalid``: no staged row can, though one has both goals;
    * ``stuck``: staged without a usable score, though a snapshot has one;
    * ``unplayed``: no score anywhere.

    The three tables are counted in one aggregate, partial before its only shuffle.
    """
    scored = F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull()
    valid = F.coalesce((F.col("home_goals") >= 0) & (F.col("away_goals") >= 0), F.lit(False))
    complete = F.col("home_team").isNotNull() & F.col("away_team").isNotNull() & F.col("match_date").isNotNull()
    rows = versions.select("match_id", F.lit("version").alias("kind"), F.lit(False).alias("scored"), valid.alias("good")).unionByName(
        staged.select("match_id", F.lit("staged").alias("kind"), scored.alias("scored"), (complete & valid).alias("good"))).unionByName(
        facts.select("match_id", F.lit("fact").alias("kind"), F.lit(False).alias("scored"), F.lit(False).alias("good")))
    of = {kind: F.col("kind") == kind for kind in ("version", "staged", "fact")}
    counts = rows.groupBy("match_id").agg(
        F.count_if(of["version"]).alias("versions"), F.count_if(of["staged"]).alias("staged_rows"),
        F.count_if(of["fact"]).alias("fact_rows"), F.count_if(of["staged"] & F.col("good")).alias("loadable"),
        F.count_if("scored").alias("with_score"), F.count_if(of["version"] & F.col("good")).alias("known_scores"))
    status = (
        F.when((F.col("fact_rows") > 0) & (F.col("staged_rows") > 0), "stored")
        .when(F.col("fact_rows") > 0, "orphan")
        .when(F.col("staged_rows") == 0, "not_staged")
        .when(F.col("loadable") == F.col("staged_rows"), "ready")
        .when(F.col("loadable") > 0, "mixed")
        .when(F.col("with_score") > 0, "invalid")
        .when(F.col("known_scores") > 0, "stuck")
        .otherwise("unplayed"))
    return counts.select("match_id", "versions", "staged_rows", "fact_rows", status.alias("status"))
