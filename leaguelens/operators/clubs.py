"""Which spellings of team names mean the same club.

Two names mean one club if they differ only in case and needless spaces, or if the feeds give both
the same team id. Such links chain, so clubs are the connected groups of names and ids.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaguelens.functions import json as J
from leaguelens.operators.names import plain_name
from leaguelens.sources.tables import checkpoint_root, spread


def _records(snapshots: DataFrame) -> DataFrame:
    text = F.col("record")
    return spread(snapshots.select("record")).select(F.when(J.is_object_text(text), J.parse(text)).alias("v"))


def _items(v: str, path: str) -> Column:
    return F.explode(F.try_variant_get(v, path, "array<variant>"))


def team_mentions(fixtures: DataFrame, standings: DataFrame, scorers: DataFrame, *names: DataFrame) -> DataFrame:
    """``name, team_id, mentions``: how often each name occurs with each id (or none).

    Reads both teams of fixtures, every entry of every standings group and every statistics element
    of scorers, in all records that are JSON objects; ``names`` are tables of a ``name`` column.
    """
    v = F.col("v")
    teams = [
        _records(fixtures).select(F.explode(F.array(J.node(v, "$.teams.home"), J.node(v, "$.teams.away"))).alias("t")),
        _records(standings).select(_items("v", "$.league.standings").alias("g")).select(_items("g", "$").alias("e")).select(
            J.node(F.col("e"), "$.team").alias("t")),
        _records(scorers).select(_items("v", "$.statistics").alias("s")).select(J.node(F.col("s"), "$.team").alias("t")),
    ]
    n, i = F.col("n"), F.col("i")
    fed = functools.reduce(DataFrame.union, teams).select(J.node(F.col("t"), "$.name").alias("n"), J.node(F.col("t"), "$.id").alias("i")).select(
        F.when(J.json_type(n) == "STRING", J.as_string(n)).alias("name"), F.when(J.integer_ok(i), J.integer_value(i)).alias("team_id"))
    every = functools.reduce(DataFrame.union, (df.select("name", F.lit(None).cast("long").alias("team_id")) for df in names), fed)
    return every.filter("name IS NOT NULL").groupBy("name", "team_id").agg(F.count(F.lit(1)).alias("mentions"))


def _linked(links: DataFrame) -> DataFrame:
    """``plain, club_key`` for each name of the links ``plain, team_id``: the first name it reaches.

    Each round passes the smallest key on through shared ids, then follows the key to its own key,
    which halves long chains. Rounds are checkpointed.
    """
    keys = links.select("plain", F.col("plain").alias("club_key")).distinct()
    while True:
        shared = links.join(keys, "plain").groupBy("team_id").agg(F.min("club_key").alias("shared"))
        near = links.join(shared, "team_id").groupBy("plain").agg(F.min("shared").alias("near"))
        further = near.select(F.col("plain").alias("near"), F.col("near").alias("further"))
        step = keys.join(near, "plain").join(further, "near").select(
            "plain", F.col("club_key").alias("was"), F.least("near", "further").alias("club_key")).checkpoint()
        keys = step.select("plain", "club_key")
        if step.filter("club_key < was").isEmpty():
            return keys


def unify_names(mentions: DataFrame) -> DataFrame:
    """One row per exact name: its ``mentions``, the ``club``'s most mentioned name (the first by code
    point among equals) and the smallest id given to any of the club's names (``club_id``)."""
    checkpoint_root(mentions.sparkSession)
    # one row per name and id from here on
    known = mentions.withColumn("plain", plain_name(F.col("name"))).checkpoint()
    keys = _linked(known.filter("team_id IS NOT NULL").select("plain", "team_id").distinct())
    names = known.groupBy("name", "plain").agg(F.sum("mentions").alias("mentions"), F.min("team_id").alias("team_id")).join(
        keys, "plain", "left").withColumn("club_key", F.coalesce("club_key", "plain"))
    clubs = names.groupBy("club_key").agg(
        F.min(F.struct(-F.col("mentions"), "name"))["name"].alias("club"), F.min("team_id").alias("club_id"))
    return names.join(clubs, "club_key").select("name", "mentions", "club", "club_id")
