"""Player counts per season and club, from every statistics element of the top-scorer feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaguelens.functions import json as J
from leaguelens.operators.feeds import distinct_elements

KEY = ["player_id", "league_id", "season", "team"]
_COUNTS = {"goals": "$.goals.total", "assists": "$.goals.assists", "appearances": "$.games.appearences"}


def player_seasons(snapshots: DataFrame) -> DataFrame:
    """One row per player, league, season and club, with the counts of its latest mention.

    Versions are ordered by file name, position and place in the record. Counts are running totals
    and null ones are 0. An element is left out if it lacks a count, if its club, league or season
    is missing or null, or if a number is neither an integer nor integer text. What a later record
    no longer lists stays.
    """
    elements = distinct_elements(snapshots.select("source_file", "pos", "landed_at", "record"))
    text, v, s = F.col("record"), F.col("v"), F.col("s")
    each = elements.select("source_file", "pos", F.when(J.is_object_text(text), J.parse(text)).alias("v")).select(
        "source_file", "pos", J.node(v, "$.player.id").alias("n_player_id"), J.as_string(J.node(v, "$.player.name")).alias("player_name"),
        F.posexplode(F.try_variant_get(v, "$.statistics", "array<variant>")).alias("place", "s"))
    nodes = each.select("source_file", "pos", "place", "player_name", "n_player_id", J.as_string(J.node(s, "$.team.name")).alias("team"),
                        J.node(s, "$.league.id").alias("n_league_id"), J.node(s, "$.league.season").alias("n_season"),
                        *(J.node(s, path).alias(f"n_{c}") for c, path in _COUNTS.items()))
    good = F.col("team").isNotNull()
    for c, kind in {"player_id": "bigint", "league_id": "bigint", "season": "int"}.items():
        good = good & J.integer_ok(F.col(f"n_{c}"), kind, allow_text=True)
    for c in _COUNTS:
        good = good & J.value_ok(F.col(f"n_{c}"), J.integer_ok(F.col(f"n_{c}"), "int", allow_text=True)) & J.present(F.col(f"n_{c}"))
    rows = nodes.filter(good).select(
        "source_file", "pos", "place", "team", "player_name", J.integer_value(F.col("n_player_id")).alias("player_id"),
        J.integer_value(F.col("n_league_id")).alias("league_id"), J.integer_value(F.col("n_season"), "int").alias("season"),
        *(F.coalesce(J.integer_value(F.col(f"n_{c}"), "int"), F.lit(0)).alias(c) for c in _COUNTS))
    latest = F.max_by(F.struct("player_name", *_COUNTS), F.struct("source_file", "pos", "place")).alias("m")
    return rows.groupBy(*KEY).agg(latest).select(*KEY, "m.*")
