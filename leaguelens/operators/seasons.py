"""A season's matches, and the league table after each matchday.

Match staging may hold a match several times. ``distinct_matches`` settles on one row per match, the
first by score, kick-off, league and teams, so results don't depend on the order of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leaguelens.functions.columns import season_of
from leaguelens.operators.league import team_results
from leaguelens.schemas import MATCH_COLUMNS

_ORDER = ["home_goals", "away_goals", "match_date", "league_id", "home_team", "away_team"]


def distinct_matches(staged: DataFrame, unplayed: bool = False) -> DataFrame:
    """One row per match between two different teams with a kick-off and both goals at least 0;
    with ``unplayed`` also those where both goals are null. Adds ``season``."""
    good = (F.col("home_goals") >= 0) & (F.col("away_goals") >= 0)
    if unplayed:
        good = good | (F.col("home_goals").isNull() & F.col("away_goals").isNull())
    rows = staged.filter(good & (F.col("home_team") != F.col("away_team")) & F.col("match_date").isNotNull())
    nulls_last = [x for c in _ORDER for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))]
    first = rows.groupBy("match_id").agg(F.min(F.struct(*nulls_last)).alias("m"))
    return first.select("match_id", *(f"m.{c}" for c in MATCH_COLUMNS if c != "match_id")).withColumn(
        "season", season_of(F.col("match_date")))


def standings_history(staged: DataFrame) -> DataFrame:
    """Every team's league position after every matchday of a season.

    A team's n-th match is its matchday n. A team that has played all its matches keeps its last
    state, so each matchday ranks every team of the league.
    """
    table = ["league_id", "season"]
    sides = team_results(distinct_matches(staged), keep=("match_id", "match_date", *table))
    own = Window.partitionBy(*table, "team").orderBy("match_date", "match_id")
    so_far = own.rowsBetween(Window.unboundedPreceding, 0)
    states = sides.select(
        *table, "team",
        F.row_number().over(own).alias("played"),
        F.sum("pts").over(so_far).cast("long").alias("points"),
        F.sum(F.col("gf") - F.col("ga")).over(so_far).cast("long").alias("goal_diff"),
        F.lead("match_id").over(own).isNull().alias("last"),
    )
    most = sides.groupBy(*table, "team").count().groupBy(*(F.col(c).alias(f"_{c}") for c in table)).agg(
        F.max("count").cast("int").alias("most"))
    # a null league is a league of its own
    held = states.join(most, F.col("league_id").eqNullSafe(F.col("_league_id")) & (F.col("season") == F.col("_season")))
    until = F.when(F.col("last"), F.col("most")).otherwise(F.col("played"))
    daily = held.withColumn("matchday", F.explode(F.sequence("played", until)))
    place = Window.partitionBy(*table, "matchday").orderBy(F.desc("points"), F.desc("goal_diff"), F.asc("team"))
    return daily.select(*table, "matchday", "team", F.row_number().over(place).alias("position"), "played", "points", "goal_diff")
