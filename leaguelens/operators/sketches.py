"""Mergeable sketches for dashboards over very large staging: goal quantiles and distinct
counts per league.

Both are partial aggregates: every task folds its rows into a small fixed-size sketch before
the shuffle, so a league holding a large share of the rows costs one sketch per task, never a
gathered group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaguelens.functions import json as J

# Rank error of the quantile sketch: 1 / accuracy of the row count.
QUANTILE_ACCURACY = 10_000
# HyperLogLog register count 2^14: about 0.8% standard error, exact coupon lists for small sets.
HLL_LG_K = 14


def goal_quantiles(matches: DataFrame, by=("league_id",)) -> DataFrame:
    """Per league: exact match count and approximate median and 90th percentile of total goals
    per scored match (both scores present and non-negative)."""
    rows = matches.filter((F.col("home_goals") >= 0) & (F.col("away_goals") >= 0)).select(
        *by, (F.col("home_goals") + F.col("away_goals")).alias("total")
    )
    q = F.percentile_approx("total", [0.5, 0.9], QUANTILE_ACCURACY)
    agg = rows.groupBy(*by).agg(F.count(F.lit(1)).alias("matches"), q.alias("_q"))
    return agg.select(
        *by, "matches",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
    )


def distinct_teams_and_players(matches: DataFrame, scorer_snapshots: DataFrame) -> DataFrame:
    """Per league: approximate distinct team names in match staging and distinct player ids
    in parseable scorer records whose first statistics element names that league.

    Names and ids go into one union and one aggregate with two HyperLogLog sketches, so there
    is no join between the two sources.
    """
    teams = matches.select(
        "league_id", F.explode(F.array("home_team", "away_team")).alias("team")
    ).filter(F.col("team").isNotNull()).select(
        "league_id", "team", F.lit(None).cast("long").alias("player_id")
    )
    v = J.parse(F.col("record"))
    parsed = scorer_snapshots.select(v.alias("_v")).filter(F.col("_v").isNotNull())
    first = F.get(F.try_variant_get(F.col("_v"), "$.statistics", "array<variant>"), 0)
    league = J.node(first, "$.league.id")
    players = parsed.select(
        F.when(J.integer_ok(league, "bigint"), J.integer_value(league, "bigint")).alias(
            "league_id"
        ),
        F.lit(None).cast("string").alias("team"),
        F.try_variant_get(F.col("_v"), "$.player.id", "bigint").alias("player_id"),
    ).filter(
        F.col("player_id").isNotNull()
        & F.try_variant_get(F.col("_v"), "$.statistics", "array<variant>").isNotNull()
        & (F.size(F.try_variant_get(F.col("_v"), "$.statistics", "array<variant>")) > 0)
        & J.present(league)
    )
    both = teams.unionByName(players)
    agg = both.groupBy("league_id").agg(
        F.hll_sketch_agg("team", HLL_LG_K).alias("_t"),
        F.hll_sketch_agg("player_id", HLL_LG_K).alias("_p"),
    )
    return agg.select(
        "league_id",
        F.hll_sketch_estimate("_t").alias("teams"),
        F.hll_sketch_estimate("_p").alias("players"),
    )
