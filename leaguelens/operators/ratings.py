"""Elo team ratings over all matches in kick-off order, and predictions from them.

Each match moves both teams by ``k`` times the difference between its result and what their ratings
let expect, so every match depends on all earlier ones of both teams. Instead of going through the
matches one by one, all of a season's moves are worked out together, again and again: a window
over each team's matches sums the moves before each one, which gives both ratings at kick-off and
from them new moves. Moves settle in order of time, and each round brings the rest closer by a
growing factor, so a season takes about a dozen rounds. The next season starts from the ratings the
last one left, so the work grows with the matches and not with the length of a team's history.

Every round is written to the cluster's checkpoint folder and read back: the plan stays small, and a
lost executor costs one round.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leaguelens.functions.columns import season_of
from leaguelens.functions.ranking import global_row_number
from leaguelens.sources.tables import checkpoint_root

INITIAL = 1500.0
K_FACTOR = 20.0
HOME_ADVANTAGE = 100.0
SCALE = 400.0
#: Draws are likeliest between equals: this times the chances of both sides.
DRAW_FACTOR = 1.28
#: A season is settled when no move changes by more than this.
TOLERANCE = 1e-3


def expected_score(lead: Column, home_advantage: float = HOME_ADVANTAGE) -> Column:
    """The home side's expected score when it leads by ``lead`` rating points."""
    return F.lit(1.0) / (F.lit(1.0) + F.pow(F.lit(10.0), -(lead + F.lit(home_advantage)) / F.lit(SCALE)))


def outcome_probabilities(lead: Column) -> dict[str, Column]:
    """Chances of a home win, a draw and an away win at a rating lead of the home side."""
    expected = expected_score(lead)
    draw = F.lit(DRAW_FACTOR) * expected * (F.lit(1.0) - expected)
    home = expected - draw / 2
    return {"p_home": home, "p_draw": draw, "p_away": F.lit(1.0) - home - draw}


@dataclass
class EloHistory:
    #: ``match_id, lead``: the home side's rating lead just before each match.
    leads: DataFrame
    #: ``team, rating, matches`` after all matches.
    ratings: DataFrame


def elo_history(matches: DataFrame, k: float = K_FACTOR, home_advantage: float = HOME_ADVANTAGE,
                initial: float = INITIAL) -> EloHistory:
    """Rate every team over ``matches``: one row per match with two different teams, a kick-off and
    both scores. Matches are ordered by kick-off, then id."""
    spark = matches.sparkSession
    run = f"{checkpoint_root(spark)}/elo_ratings/{uuid.uuid4().hex}"

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{run}/{name}")
        return spark.read.schema(df.schema).parquet(f"{run}/{name}")

    score = F.when(F.col("home_goals") > F.col("away_goals"), 1.0).when(F.col("home_goals") == F.col("away_goals"), 0.5).otherwise(0.0)
    sides = F.inline(F.array(F.struct(F.col("home_team").alias("team"), F.lit(1.0).alias("side")),
                             F.struct(F.col("away_team").alias("team"), F.lit(-1.0).alias("side"))))
    played = matches.select("match_id", "match_date", score.alias("score"), sides, season_of(F.col("match_date")).alias("season"))
    played.write.partitionBy("season").parquet(f"{run}/sides")
    rows = spark.read.schema(played.schema).parquet(f"{run}/sides")
    earlier = Window.partitionBy("team").orderBy("match_date", "match_id").rowsBetween(Window.unboundedPreceding, -1)
    # the sum over both sides of a match, the away side negative
    lead = F.sum(F.col("side") * F.col("rating")).over(Window.partitionBy("match_id"))
    ratings = spark.createDataFrame([], "team string, rating double, matches long")
    leads = spark.createDataFrame([], "match_id long, lead double")
    # one value per season in the data: bounded by the calendar, not by the rows
    for (year,) in rows.select("season").distinct().orderBy("season").collect():
        now = saved(rows.filter(F.col("season") == year).drop("season")
                    .join(ratings.select("team", F.col("rating").alias("start")), "team", "left")
                    .select("match_id", "match_date", "score", "team", "side",
                            F.coalesce("start", F.lit(initial)).alias("start"), F.lit(0.0).alias("move"), F.lit(0.0).alias("lead")),
                    f"start_{year}")
        changed, rounds = TOLERANCE + 1, 0
        while changed > TOLERANCE:
            known = now.withColumn("rating", F.col("start") + F.coalesce(F.sum(F.col("side") * F.col("move")).over(earlier), F.lit(0.0)))
            moved = known.withColumn("lead", lead).withColumn("was", F.col("move")).withColumn(
                "move", F.lit(k) * (F.col("score") - expected_score(F.col("lead"), home_advantage)))
            step = saved(moved.drop("rating"), f"round_{year}_{rounds}")
            changed = step.agg(F.max(F.abs(F.col("move") - F.col("was")))).first()[0] or 0.0
            now, rounds = step.drop("was"), rounds + 1
        leads = leads.union(now.filter("side > 0").select("match_id", "lead"))
        gained = now.groupBy("team").agg(F.sum(F.col("side") * F.col("move")).alias("gained"), F.count(F.lit(1)).alias("n"))
        ratings = saved(ratings.join(gained, "team", "full_outer").select(
            "team", (F.coalesce("rating", F.lit(initial)) + F.coalesce("gained", F.lit(0.0))).alias("rating"),
            (F.coalesce("matches", F.lit(0)) + F.coalesce("n", F.lit(0))).cast("long").alias("matches")), f"ratings_{year}")
    return EloHistory(leads, ratings)


def elo_ratings(matches: DataFrame) -> DataFrame:
    """Final rating per team over ``matches``: ``rank, team, rating, matches``."""
    ranked = global_row_number(elo_history(matches).ratings, [F.col("rating").desc(), F.col("team").asc()], name="rank")
    return ranked.select("rank", "team", "rating", "matches")


def elo_predictions(fixtures: DataFrame, ratings: DataFrame, initial: float = INITIAL) -> DataFrame:
    """Add the chances of each outcome to fixtures (``home_team, away_team``); null if a team is
    missing or both are the same. A team without a rating counts as a new one."""
    side = ratings.select("team", "rating")
    h, a = side.alias("h"), side.alias("a")
    joined = fixtures.alias("f").join(h, F.col("f.home_team") == F.col("h.team"), "left").join(
        a, F.col("f.away_team") == F.col("a.team"), "left")
    lead = F.coalesce("h.rating", F.lit(initial)) - F.coalesce("a.rating", F.lit(initial))
    chances = outcome_probabilities(lead)
    return joined.select("f.*", *(F.when(F.col("f.home_team") != F.col("f.away_team"), p).alias(c) for c, p in chances.items()))
