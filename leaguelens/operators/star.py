"""Star schema: team, league and date dimensions, match facts and the incremental fact delta.

Dimensions are rebuilt from all clean staging, never from one increment, so older facts keep
resolving. Team ids are a hash of the name, so the fact build computes them directly instead
of joining the team dimension twice; the result is identical and costs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaguelens.functions.columns import date_key, surrogate_key
from leaguelens.schemas import FACT_COLUMNS


def team_names(matches: DataFrame) -> DataFrame:
    """Distinct non-null home and away names, compared exactly."""
    return (
        matches.select(F.explode(F.array("home_team", "away_team")).alias("team_name"))
        .filter(F.col("team_name").isNotNull())
        .distinct()
    )


def dim_teams(clean: DataFrame) -> DataFrame:
    """One row per distinct team name with its hash-based surrogate id."""
    return team_names(clean).select(
        "team_name", surrogate_key(F.col("team_name")).alias("team_id")
    )


def dim_leagues(clean: DataFrame) -> DataFrame:
    """Distinct league ids, null included."""
    return clean.select("league_id").distinct()


def dim_dates(clean: DataFrame) -> DataFrame:
    """Each distinct wall-clock match date with its ``yyyyMMdd`` key and calendar parts
    (weekday 1 is Sunday). No gaps are filled."""
    dates = clean.select(F.to_date("match_date").alias("pure_date")).distinct()
    d = F.col("pure_date")
    return dates.select(
        d,
        date_key(d).alias("date_id"),
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        F.dayofweek(d).alias("weekday"),
    )


def fact_matches(clean: DataFrame) -> DataFrame:
    """Candidate facts: one per clean row, with team ids and the date key."""
    return clean.select(
        "match_id",
        date_key(F.col("match_date")).alias("date_id"),
        "league_id",
        surrogate_key(F.col("home_team")).alias("home_team_id"),
        surrogate_key(F.col("away_team")).alias("away_team_id"),
        "home_goals",
        "away_goals",
    )


def new_facts(candidates: DataFrame, existing: DataFrame | None) -> DataFrame:
    """Candidates whose match id is not stored yet; all of them when no table exists."""
    if existing is None:
        return candidates
    return candidates.join(existing.select("match_id"), "match_id", "left_anti").select(
        *FACT_COLUMNS
    )


def team_id_collisions(matches: DataFrame) -> DataFrame:
    """Team ids shared by two or more distinct names: ``team_id, names, n_names``.

    Each id group holds the names hashing to it, which is one name except on a collision.
    """
    ids = team_names(matches).select(
        "team_name", surrogate_key(F.col("team_name")).alias("team_id")
    )
    return (
        ids.groupBy("team_id")
        .agg(
            F.count(F.lit(1)).alias("n_names"),
            F.array_sort(F.collect_list("team_name")).alias("names"),
        )
        .filter(F.col("n_names") >= 2)
        .select("team_id", "names", "n_names")
    )


def orphan_facts(facts: DataFrame, matches: DataFrame) -> DataFrame:
    """Stored facts whose match id appears in no staged row, repeats kept."""
    return facts.join(matches.select("match_id"), "match_id", "left_anti").select(*FACT_COLUMNS)


def warehouse_summary(counts: dict[str, DataFrame | None]) -> DataFrame:
    """One row of table sizes; a missing table (None) counts 0.

    The per-table counts are unioned and folded by one conditional aggregate, so the plan has
    no cross join. ``gold_layer_built`` is true when the fact table has a row.
    """
    names = list(counts)
    parts = []
    spark = None
    for name, df in counts.items():
        if df is None:
            continue
        spark = df.sparkSession
        parts.append(df.select(F.lit(name).alias("table"), F.lit(1).alias("one")))
    if spark is None:
        raise ValueError("warehouse_summary needs at least one table")
    unioned = parts[0]
    for p in parts[1:]:
        unioned = unioned.unionByName(p)
    per_table = [
        F.count_if(F.col("table") == F.lit(n)).alias(n) for n in names
    ]
    out = unioned.agg(*per_table)
    return out.withColumn("gold_layer_built", F.col("fact_matches") > 0)
