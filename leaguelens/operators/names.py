"""Suggestions for misspelled team names.

Two names within a small edit distance share a piece: cut one into one piece more than there may be
edits, and at least one piece stays whole, moved by no more places than there are edits. Known names
are indexed by their pieces, and each unknown name looks up the few stretches of its own that could
be one. Only pairs that share a piece are compared, and the number of look-ups doesn't depend on a
name's length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_DISTANCE = 2


def plain_name(name: Column) -> Column:
    """The name in lower case without needless spaces."""
    return F.lower(F.regexp_replace(F.trim(name), " +", " "))


def _pieces(length: str, pieces: int) -> str:
    """SQL for the place (from 0) and size of each of a name's pieces, the later ones one longer
    where the length doesn't divide evenly."""
    short = f"{length} div {pieces}"
    first_long = f"{pieces} - {length} % {pieces}"
    return (f"transform(sequence(0, {pieces - 1}), i -> struct(i AS piece, "
            f"int(i * ({short}) + greatest(0, i - ({first_long}))) AS at, int({short} + if(i >= {first_long}, 1, 0)) AS size))")


def _index(names: DataFrame, pieces: int) -> DataFrame:
    """``plain, length, piece, part`` of every name."""
    cut = names.select("plain", F.length("plain").alias("length")).withColumn("p", F.explode(F.expr(_pieces("length", pieces))))
    return cut.select("plain", "length", "p.piece", F.expr("substring(plain, p.at + 1, p.size)").alias("part"))


def _lookups(names: DataFrame, pieces: int) -> DataFrame:
    """``asked, length, piece, part``: what a name close to each one may have as a piece."""
    edits = pieces - 1
    sized = names.withColumn("length", F.explode(F.expr(
        f"sequence(greatest(0, length(asked) - {edits}), length(asked) + {edits})")))
    cut = sized.withColumn("p", F.explode(F.expr(_pieces("length", pieces))))
    placed = cut.withColumn("at", F.explode(F.expr(f"sequence(greatest(0, p.at - {edits}), p.at + {edits})")))
    return placed.filter("at + p.size <= length(asked)").select(
        "asked", "length", "p.piece", F.expr("substring(asked, at + 1, p.size)").alias("part")).distinct()


def suggest_teams(requests: DataFrame, known: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """For each requested name that isn't a known ``team``, the nearest known one.

    One row per name: how often it was requested (``requests``), the ``suggestion`` with its edit
    ``distance``, and how many known teams are that near (``candidates``). Names are compared in lower
    case and without needless spaces; of equally near ones the first by code point is suggested.
    """
    asked = requests.select(F.explode(F.array("home_team", "away_team")).alias("name")).filter(F.col("name").isNotNull())
    unknown = asked.groupBy("name").agg(F.count(F.lit(1)).alias("requests")).join(
        known.select(F.col("team").alias("name")), "name", "left_anti").withColumn("asked", plain_name(F.col("name")))
    teams = known.select("team", plain_name(F.col("team")).alias("plain"))
    pairs = _lookups(unknown.select("asked").distinct(), max_distance + 1).join(
        _index(teams.select("plain").distinct(), max_distance + 1), ["length", "piece", "part"]).select("asked", "plain").distinct()
    near = pairs.withColumn("distance", F.levenshtein("asked", "plain", max_distance)).filter("distance >= 0")
    # all teams at one distance, then the smallest distance
    best = near.join(teams, "plain").groupBy("asked", "distance").agg(
        F.min("team").alias("suggestion"), F.count(F.lit(1)).alias("candidates")).groupBy("asked").agg(
        F.min(F.struct("distance", "suggestion", "candidates")).alias("b"))
    return unknown.join(best, "asked", "left").select(
        "name", "requests", "b.suggestion", "b.distance", F.coalesce("b.candidates", F.lit(0)).cast("long").alias("candidates"))
