"""Attack and defence of every team, rated from all results at once.

The home side's expected goals are ``base * home_edge * attack * defence of the other side``, the away
side's the same without ``home_edge``. The factors are the most likely ones under Poisson-distributed
goals, with a penalty on the squared logarithms of attack and defence that keeps teams with few
matches near 1.

Each round sets ``base`` and ``home_edge``, then all attacks, then all defences to their best values
while the rest stands still. A team's value depends on its opponents only through a sum, so a round is
two joins with partial aggregates and the teams' values never leave their table. As such rounds close
in slowly on leagues that seldom meet, the next one starts from the mix of the latest few whose
changes cancel best (Anderson's acceleration); only the mix's few weights are worked out centrally.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from leaguelens.sources.tables import checkpoint_root

PENALTY = 1.0
#: Rounds end when no logarithm changes by more than this.
TOLERANCE = 3e-5
MEMORY = 4
_NEWTON_STEPS = 50


def _best_log(exposure: Column, goals: Column, penalty: float) -> Column:
    """The x at which ``exposure * exp(x) + penalty * x = goals``: Newton's method from above, where it
    only ever moves towards the solution."""
    start = F.greatest(F.lit(0.0), F.ln(goals / exposure))

    def closer(x: Column, _: Column) -> Column:
        expected = exposure * F.exp(x)
        return x - (expected + F.lit(penalty) * x - goals) / (expected + F.lit(penalty))

    return F.aggregate(F.sequence(F.lit(1), F.lit(_NEWTON_STEPS)), start, closer)


def _exposed(sides: DataFrame, teams: DataFrame, factor: str) -> DataFrame:
    """Add ``at_home`` and ``away``: the opponents' factors summed over a team's matches there.

    A broadcast would collect the teams centrally in every round, so both joins are merge joins.
    """
    met = sides.join(teams.select(F.col("team").alias("opponent"), F.exp(factor).alias("f")).hint("merge"), "opponent")
    sums = met.groupBy("team").agg(*(F.sum(F.when(c, F.col("n") * F.col("f")).otherwise(0.0)).alias(name)
                                     for name, c in (("at_home", F.col("is_home")), ("away", ~F.col("is_home")))))
    return teams.join(sums.hint("merge"), "team")


def _rates(exposed: DataFrame, total: Row) -> tuple[float, float]:
    """Best goals per match of average home and away sides, given attacks and defences."""
    expected = exposed.agg(F.sum(F.exp("attack") * F.col("at_home")), F.sum(F.exp("attack") * F.col("away"))).first()
    return total.home / expected[0], total.away / expected[1]


def _weights(stats: Row, rounds: int) -> np.ndarray:
    """Weights, 1 in all, with which the changes of the latest rounds cancel best."""
    products = np.array([[stats[f"p{min(i, j)}_{max(i, j)}"] for j in range(rounds)] for i in range(rounds)])
    weights = np.linalg.lstsq(products / max(products.max(), 1e-300) + 1e-10 * np.eye(rounds), np.ones(rounds), rcond=None)[0]
    return weights / weights.sum()


def team_strengths(matches: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """``team, matches, attack, defence, base, home_edge`` for every team of ``matches``, which holds one
    scored row per match between two different teams.

    ``penalty`` must be above 0. Without any home goals or any away goals nothing fits best and the
    factors are null.
    """
    if penalty <= 0:
        raise ValueError("penalty must be above 0")
    checkpoint_root(matches.sparkSession)
    both = matches.select(F.inline(F.array(*(
        F.struct(F.col(f"{a}_team").alias("team"), F.col(f"{b}_team").alias("opponent"), F.lit(a == "home").alias("is_home"),
                 F.col(f"{a}_goals").alias("gf"), F.col(f"{b}_goals").alias("ga")) for a, b in (("home", "away"), ("away", "home"))))))
    sides = both.groupBy("team", "opponent", "is_home").agg(
        F.count(F.lit(1)).alias("n"), F.sum("gf").alias("gf"), F.sum("ga").alias("ga")).checkpoint()
    teams = sides.groupBy("team").agg(F.sum("n").alias("matches"), F.sum("gf").alias("gf"), F.sum("ga").alias("ga")).select(
        "*", F.lit(0.0).alias("attack"), F.lit(0.0).alias("defence"), F.array().cast("array<struct<a:double,d:double,da:double,dd:double>>").alias("past"))
    total = sides.agg(F.sum(F.when(F.col("is_home"), F.col("gf"))).alias("home"), F.sum(F.when(~F.col("is_home"), F.col("gf"))).alias("away")).first()
    if not total.home or not total.away:
        return teams.select("team", "matches", *(F.lit(None).cast("double").alias(c) for c in ("attack", "defence", "base", "home_edge")))

    rounds, change = 0, np.inf
    while change > TOLERANCE:
        exposed = _exposed(sides, teams, "defence").checkpoint()
        home, away = _rates(exposed, total)
        attacks = exposed.withColumn("a", _best_log(F.lit(home) * F.col("at_home") + F.lit(away) * F.col("away"), F.col("gf"), penalty))
        # goals conceded at home are the away side's
        defended = _exposed(sides, attacks.drop("at_home", "away"), "a").withColumn(
            "d", _best_log(F.lit(away) * F.col("at_home") + F.lit(home) * F.col("away"), F.col("ga"), penalty))
        latest = F.struct("a", "d", (F.col("a") - F.col("attack")).alias("da"), (F.col("d") - F.col("defence")).alias("dd"))
        step = defended.select("team", "matches", "gf", "ga", F.slice(F.concat(F.array(latest), "past"), 1, MEMORY).alias("past")).checkpoint()
        rounds += 1
        known = min(rounds, MEMORY)
        past = [F.col("past")[i] for i in range(known)]
        # base takes up any common shift, so attacks and defences are compared around their means
        stats = step.agg(
            *(F.avg(past[i][c]).alias(f"{c}{i}") for i in range(known) for c in ("a", "d")),
            *((F.covar_pop(past[i]["da"], past[j]["da"]) + F.covar_pop(past[i]["dd"], past[j]["dd"])).alias(f"p{i}_{j}")
              for i in range(known) for j in range(i, known)),
            F.greatest(*(x for c in ("da", "dd") for x in (F.max(past[0][c]) - F.avg(past[0][c]), F.avg(past[0][c]) - F.min(past[0][c])))).alias("change"),
        ).first()
        change = stats.change
        weights = _weights(stats, known) if change > TOLERANCE else [1.0]
        mixed = {name: sum((past[i][c] - F.lit(stats[f"{c}{i}"])) * F.lit(float(w)) for i, w in enumerate(weights))
                 for name, c in (("attack", "a"), ("defence", "d"))}
        teams = step.select("team", "matches", "gf", "ga", *(v.alias(name) for name, v in mixed.items()), "past")
    home, away = _rates(_exposed(sides, teams, "defence"), total)
    return teams.select("team", "matches", F.exp("attack").alias("attack"), F.exp("defence").alias("defence"),
                        F.lit(away).alias("base"), F.lit(home / away).alias("home_edge"))
