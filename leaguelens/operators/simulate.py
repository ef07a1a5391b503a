"""Projection of running seasons: expected final points and the chance of finishing first.

Expected points add up exactly. Who finishes first depends on all matches of a league at once, so the
rest of the season is played out ``RUNS`` times. A match's result in a run follows from a hash of the
match and the run, so both teams see the same one wherever they are worked out, and reruns agree.

A team's final points over all runs are one row of numbers. The points needed to lead and how many
teams share them are combined over a league's teams in two steps, first within shares of the league,
so no task needs all of a large league. Each team then counts the runs in which it leads.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaguelens.operators.league import team_results
from leaguelens.operators.seasons import distinct_matches

#: A chance of one half is then off by 0.005 in a typical case.
RUNS = 10_000
SHARES = 8
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _draws(seed: int) -> np.ndarray:
    """A number from 0 to 1 for each run of the match with this seed."""
    x = np.uint64(seed & (2**64 - 1)) + np.arange(1, RUNS + 1, dtype=np.uint64) * _STEP
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return (x ^ (x >> np.uint64(31))) / 2.0**64


def _final_points(points: int, left: list[dict]) -> np.ndarray:
    total = np.full(RUNS, points, np.int32)
    for match in left:
        draw = _draws(match["seed"])
        home, even = match["p_home"], match["p_home"] + match["p_draw"]
        total += np.where(draw < home, 3 * match["is_home"], np.where(draw < even, 1, 3 * (not match["is_home"]))).astype(np.int32)
    return total


def _lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The leading points and the number of leaders in each run, by league; a league's rows follow
    each other. Rows hold a team's points and matches left, or what earlier steps found."""
    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([current], pa.int64()), pa.array([most.tobytes()]), pa.array([leaders.tobytes()])],
                                          ["league_id", "most", "leaders"])

    current, most, leaders = None, None, None
    for batch in batches:
        for row in batch.to_pylist():
            if "left" in row:
                points, n = _final_points(row["points"], row["left"]), np.ones(RUNS, np.int32)
            else:
                points, n = np.frombuffer(row["most"], np.int32), np.frombuffer(row["leaders"], np.int32)
            if most is None or row["league_id"] != current:
                if most is not None:
                    yield done()
                current, most, leaders = row["league_id"], points, n
            else:
                leaders = np.where(points > most, n, np.where(points == most, leaders + n, leaders)).astype(np.int32)
                most = np.maximum(most, points)
    if most is not None:
        yield done()


def simulate_season(staged: DataFrame, predict) -> DataFrame:
    """One row per team of each league's latest season with a score: ``league_id, team, season,
    played, remaining, points, expected_points, p_first``.

    ``predict`` adds ``p_home``, ``p_draw`` and ``p_away`` to matches; a match without them is open
    to all three outcomes alike. Level teams share first place.
    """
    matches = distinct_matches(staged, unplayed=True)
    latest = matches.filter("home_goals IS NOT NULL").groupBy(F.col("league_id").alias("_league")).agg(F.max("season").alias("_season"))
    running = matches.join(latest, F.col("league_id").eqNullSafe(F.col("_league")) & (F.col("season") == F.col("_season")))
    chances = ["p_home", "p_draw", "p_away"]
    total = sum((F.col(c) for c in chances), F.lit(0.0))
    keep = ["match_id", "league_id", "season", *chances]
    rows = team_results(predict(running.drop("_league", "_season")).select(
        *running.columns[:-2], *(F.coalesce(F.col(c) / total, F.lit(1 / 3)).alias(c) for c in chances)), keep=keep)
    open_match = F.col("gf").isNull()
    teams = rows.groupBy("league_id", "team").agg(
        F.first("season").alias("season"),
        F.count_if(~open_match).alias("played"),
        F.count_if(open_match).alias("remaining"),
        F.sum("pts").cast("long").alias("points"),
        F.sum(F.when(open_match, F.lit(3.0) * F.when(F.col("is_home"), F.col("p_home")).otherwise(F.col("p_away")) + F.col("p_draw"))
              .otherwise(F.col("pts"))).alias("expected_points"),
        # a team's matches of one season
        F.collect_list(F.when(open_match, F.struct(F.xxhash64("match_id").alias("seed"), "is_home", "p_home", "p_draw"))).alias("left"),
    )
    found = "league_id long, most binary, leaders binary"
    share = F.pmod(F.xxhash64("team"), F.lit(SHARES))
    partial = teams.select("league_id", "points", "left", share.alias("share")).repartition("league_id", "share").sortWithinPartitions(
        "league_id", "share").select("league_id", "points", "left").mapInArrow(_lead, found)
    whole = partial.repartition("league_id").sortWithinPartitions("league_id").mapInArrow(_lead, found)
    joined = teams.join(whole.withColumnRenamed("league_id", "_league"), F.col("league_id").eqNullSafe(F.col("_league"))).drop("_league")
    columns = ["league_id", "team", "season", "played", "remaining", "points", "expected_points"]

    def count_firsts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = []
            for row in batch.select(["points", "left", "most", "leaders"]).to_pylist():
                won = _final_points(row["points"], row["left"]) == np.frombuffer(row["most"], np.int32)
                first.append(float((won / np.frombuffer(row["leaders"], np.int32)).mean()))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), pa.array(first, pa.float64())], [*columns, "p_first"])

    return joined.select(*columns, "left", "most", "leaders").mapInArrow(
        count_firsts, "league_id long, team string, season int, played long, remaining long, points long, "
                      "expected_points double, p_first double")

