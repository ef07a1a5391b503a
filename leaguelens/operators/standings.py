"""The feed's own standings, the official-or-computed table, reconciliation, and scorer
rankings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leaguelens.functions.columns import signed_text
from leaguelens.functions.ranking import row_number
from leaguelens.operators import league
from leaguelens.operators.merge import with_fallback


def official_standings(staging: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Standings staging in table form: ``pos`` (the feed's rank), ``team, p, w, d, l, gd``
    (signed text) ``, pts``. Display order is rank (nulls last), then team."""
    return staging.select(
        *keep,
        F.col("rank").alias("pos"),
        F.col("team_name").alias("team"),
        F.col("played").alias("p"),
        F.col("wins").alias("w"),
        F.col("draws").alias("d"),
        F.col("losses").alias("l"),
        signed_text(F.col("goal_diff")).alias("gd"),
        F.col("points").alias("pts"),
    )


def standings_with_fallback(
    staging: DataFrame, matches: DataFrame, by: Sequence[str] = ("league_id",)
) -> DataFrame:
    """Per league: the official rows where the league has any, otherwise the computed table.

    ``staging`` must carry the ``by`` columns of each team's latest entry.
    """
    typed = [
        F.col("pos").cast("long").alias("pos"), "team",
        *[F.col(c).cast("long").alias(c) for c in ["p", "w", "d", "l"]],
        "gd", F.col("pts").cast("long").alias("pts"),
    ]
    official = official_standings(staging, keep=by).select(
        *by, F.lit("official").alias("source"), *typed
    )
    computed = league.league_table(matches, by).select(
        *by, F.lit("computed").alias("source"), *typed
    )
    return with_fallback(official, computed, by)


def standings_reconciliation(staging: DataFrame, matches: DataFrame) -> DataFrame:
    """Each team's official line against totals from scored matches of its league before the
    snapshot date (midnight). ``agree`` when played, points and goal difference all match.

    The match rows meet the standings rows (one per team) in an inner join, where the small
    standings side can be broadcast so the match rows are not shuffled; the per-team totals
    are then attached to every standings row, zero where a team has no earlier match.
    """
    tr = league.team_results(matches, keep=("league_id", "match_date")).filter(
        F.col("gf").isNotNull() & F.col("ga").isNotNull()
    )
    s = staging.select(
        "team_name", "league_id", "snapshot_date", "played", "points", "goal_diff",
    )
    keys = s.select(
        F.col("team_name").alias("_team"), F.col("league_id").alias("_league"),
        F.col("snapshot_date").cast("timestamp_ntz").alias("_cutoff"),
    )
    joined = tr.join(
        keys,
        (tr["league_id"] == keys["_league"]) & (tr["team"] == keys["_team"])
        & (tr["match_date"] < keys["_cutoff"]),
    )
    computed = joined.groupBy(F.col("_team").alias("team_name")).agg(
        F.count(F.lit(1)).alias("computed_played"),
        F.sum("pts").cast("long").alias("computed_points"),
        F.sum(F.col("gf") - F.col("ga")).cast("long").alias("computed_goal_diff"),
    )
    out = s.join(computed, "team_name", "left").select(
        "team_name", "league_id", "snapshot_date",
        F.col("played").alias("official_played"),
        F.coalesce("computed_played", F.lit(0)).cast("long").alias("computed_played"),
        F.col("points").alias("official_points"),
        F.coalesce("computed_points", F.lit(0)).cast("long").alias("computed_points"),
        F.col("goal_diff").alias("official_goal_diff"),
        F.coalesce("computed_goal_diff", F.lit(0)).cast("long").alias("computed_goal_diff"),
    )
    agree = (
        (F.col("official_played") == F.col("computed_played"))
        & (F.col("official_points") == F.col("computed_points"))
        & (F.col("official_goal_diff") == F.col("computed_goal_diff"))
    )
    return out.withColumn("agree", F.coalesce(agree, F.lit(False)))


def scorer_order() -> list:
    """Goals, then assists (both descending), then player id: a total order."""
    return [F.col("goals").desc(), F.col("assists").desc(), F.col("player_id").asc()]


def _scorer_columns(by: Sequence[str]) -> list:
    return [
        *by, F.col("rank").cast("long").alias("rank"), "player_id",
        F.col("player_name").alias("name"), "team", "goals", "assists", "appearances",
    ]


def rank_scorers(staging: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Number players by goals, then assists (both descending), then player id."""
    return row_number(staging, scorer_order(), by=by, name="rank").select(*_scorer_columns(by))


def top_scorers(staging: DataFrame, n: int = 10, by: Sequence[str] = ()) -> DataFrame:
    """The ``n`` best-ranked scorers, overall or per group.

    Overall this is an ordered limit (a distributed top-k); per group, a window with a rank
    filter, which Spark plans with a partial top-k before the shuffle.
    """
    if by:
        ranked = row_number(staging, scorer_order(), by=by, name="rank").filter(
            F.col("rank") <= n
        )
    else:
        top = staging.orderBy(*scorer_order()).limit(n).coalesce(1)
        ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*scorer_order())))
    return ranked.select(*_scorer_columns(by))
