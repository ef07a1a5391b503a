"""League tables and match summaries from match staging.

Every operator takes ``by``, the partition columns of one answer (``("league_id",)`` by
default); null keys form their own groups. Aggregations are partial (map-side) before their
shuffle, so a league that holds a large share of all matches costs no more than its share.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaguelens.functions.columns import match_points, season_of, signed_text
from leaguelens.functions.ranking import row_number

LEAGUE = ("league_id",)


def team_results(matches: DataFrame, keep: Sequence[str] = ("match_id", "league_id")) -> DataFrame:
    """Each match seen once from the home side and once from the away side, in one scan.

    Columns: ``keep``, then ``team, gf, ga, is_home, pts``. A null score gives 0 points.
    """
    home = F.struct(
        F.col("home_team").alias("team"),
        F.col("home_goals").alias("gf"),
        F.col("away_goals").alias("ga"),
        F.lit(True).alias("is_home"),
    )
    away = F.struct(
        F.col("away_team").alias("team"),
        F.col("away_goals").alias("gf"),
        F.col("home_goals").alias("ga"),
        F.lit(False).alias("is_home"),
    )
    long = matches.select(*keep, F.inline(F.array(home, away)))
    return long.withColumn("pts", match_points(F.col("gf"), F.col("ga")))


def league_totals(matches: DataFrame, by: Sequence[str] = LEAGUE) -> DataFrame:
    """Per group and team: played, won, drawn, lost, goal difference and points.

    A null score counts as played and lost for both teams; goal sums skip nulls, and the
    difference is null when either sum is.
    """
    tr = team_results(matches, keep=by)
    return tr.groupBy(*by, "team").agg(
        F.count(F.lit(1)).alias("p"),
        F.count_if(F.col("pts") == 3).alias("w"),
        F.count_if(F.col("pts") == 1).alias("d"),
        F.count_if(F.col("pts") == 0).alias("l"),
        (F.sum("gf") - F.sum("ga")).alias("gd"),
        F.sum("pts").cast("long").alias("pts"),
    )


def number_table(totals: DataFrame, by: Sequence[str] = LEAGUE) -> DataFrame:
    """Number teams by points, then goal difference (nulls first), then name."""
    order = [
        F.col("pts").desc(),
        F.col("gd").desc_nulls_first(),
        F.col("team").asc_nulls_last(),
    ]
    numbered = row_number(totals, order, by=by, name="pos")
    return numbered.select(
        *by,
        F.col("pos").cast("long").alias("pos"),
        "team", "p", "w", "d", "l",
        signed_text(F.col("gd")).alias("gd"),
        "pts",
    )


def league_table(matches: DataFrame, by: Sequence[str] = LEAGUE) -> DataFrame:
    """The computed league table: ``pos, team, p, w, d, l, gd`` (signed text) ``, pts``."""
    return number_table(league_totals(matches, by), by)


def recent_matches(matches: DataFrame, n: int = 20, by: Sequence[str] = LEAGUE) -> DataFrame:
    """The ``n`` latest matches per group by kick-off, null dates first.

    Ties are broken by match id, then goals (nulls first), so the choice is repeatable. With
    ``by`` Spark plans a partial top-``n`` per group before the shuffle; without it, an
    ordered limit.
    """
    order = [
        F.col("match_date").desc_nulls_first(),
        F.col("match_id").asc(),
        F.col("home_goals").asc_nulls_first(),
        F.col("away_goals").asc_nulls_first(),
    ]
    if by:
        ranked = row_number(matches, order, by=by, name="n").filter(F.col("n") <= n)
    else:
        ranked = row_number(matches.orderBy(*order).limit(n), order, by=(), name="n")
    return ranked.select(
        *by,
        F.col("n").cast("int").alias("n"),
        F.col("match_id").alias("id"),
        F.date_format("match_date", "yyyy-MM-dd").alias("date"),
        F.col("home_team").alias("home"),
        F.col("away_team").alias("away"),
        F.col("home_goals").alias("hg"),
        F.col("away_goals").alias("ag"),
    )


def season_summary(matches: DataFrame, by: Sequence[str] = LEAGUE) -> DataFrame:
    """Per group and season: scored matches, goals, results and distinct teams.

    Identical copies of a row count once; rows need a date and two non-negative scores.
    """
    rows = (
        matches.filter(
            F.col("match_date").isNotNull()
            & (F.col("home_goals") >= 0)
            & (F.col("away_goals") >= 0)
        )
        .dropDuplicates()
        .withColumn("season", season_of(F.col("match_date")))
    )
    keys = [*by, "season"]
    totals = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum(F.col("home_goals") + F.col("away_goals")).cast("long").alias("goals"),
        F.count_if(F.col("home_goals") > F.col("away_goals")).alias("home_wins"),
        F.count_if(F.col("home_goals") == F.col("away_goals")).alias("draws"),
        F.count_if(F.col("home_goals") < F.col("away_goals")).alias("away_wins"),
    )
    teams = (
        rows.select(*keys, F.explode(F.array("home_team", "away_team")).alias("team"))
        .filter(F.col("team").isNotNull())
        .distinct()
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("teams"))
    )
    cond = [totals[k].eqNullSafe(teams[k]) for k in keys]
    joined = totals.join(teams, cond, "left")
    return joined.select(
        *[totals[k] for k in keys],
        "matches", "goals", "home_wins", "draws", "away_wins",
        (F.col("goals") / F.col("matches")).cast("double").alias("avg_goals"),
        F.coalesce(teams["teams"], F.lit(0)).cast("long").alias("teams"),
    )


def derive_team_ratings(matches: DataFrame) -> DataFrame:
    """Per team, the ratings model's numbers from results: goals per match and win share at
    home and away, over rows with both scores. A venue without rows gives nulls."""
    tr = team_results(matches, keep=()).filter(
        F.col("gf").isNotNull() & F.col("ga").isNotNull() & F.col("team").isNotNull()
    )
    home, away = F.col("is_home"), ~F.col("is_home")
    win = (F.col("gf") > F.col("ga")).cast("double")
    return tr.groupBy("team").agg(
        F.avg(F.when(home, F.col("gf"))).alias("home_goals_avg"),
        F.avg(F.when(away, F.col("gf"))).alias("away_goals_avg"),
        F.avg(F.when(home, win)).alias("home_win_rate"),
        F.avg(F.when(away, win)).alias("away_win_rate"),
    )


def head_to_head(clean: DataFrame) -> DataFrame:
    """Per unordered pair of teams: matches between them, wins of each, draws and goals.

    ``team_a`` is the pair's first name by code point. One aggregate over the pair, partial
    before its shuffle.
    """
    home_first = F.col("home_team") <= F.col("away_team")
    a = F.when(home_first, F.col("home_team")).otherwise(F.col("away_team"))
    b = F.when(home_first, F.col("away_team")).otherwise(F.col("home_team"))
    ga = F.when(home_first, F.col("home_goals")).otherwise(F.col("away_goals"))
    gb = F.when(home_first, F.col("away_goals")).otherwise(F.col("home_goals"))
    pairs = clean.filter(
        F.col("home_team").isNotNull() & F.col("away_team").isNotNull()
        & (F.col("home_team") != F.col("away_team"))
    ).select(a.alias("team_a"), b.alias("team_b"), ga.alias("ga"), gb.alias("gb"))
    return pairs.groupBy("team_a", "team_b").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("ga") > F.col("gb")).alias("a_wins"),
        F.count_if(F.col("ga") < F.col("gb")).alias("b_wins"),
        F.count_if(F.col("ga") == F.col("gb")).alias("draws"),
        F.sum("ga").cast("long").alias("a_goals"),
        F.sum("gb").cast("long").alias("b_goals"),
    )


def team_form(clean: DataFrame, n: int = 5) -> DataFrame:
    """Each team's last ``n`` results by kick-off as a ``W``/``D``/``L`` string, oldest first,
    with the points they earned.

    The per-team window keeps only the top ``n`` rows (Spark plans a partial top-``n`` before
    the shuffle), so the collected list per team holds at most ``n`` entries.
    """
    tr = team_results(clean, keep=("match_id", "match_date")).filter(F.col("team").isNotNull())
    order = [F.col("match_date").desc(), F.col("match_id").desc()]
    last = row_number(tr, order, by=("team",), name="k").filter(F.col("k") <= n)
    letter = F.when(F.col("pts") == 3, "W").when(F.col("pts") == 1, "D").otherwise("L")
    agg = last.groupBy("team").agg(
        F.sort_array(F.collect_list(F.struct(
            F.col("match_date"), F.col("match_id"), letter.alias("r")
        ))).alias("_l"),
        F.count(F.lit(1)).alias("matches"),
        F.sum("pts").cast("long").alias("points"),
    )
    return agg.select(
        "team", F.array_join(F.transform("_l", lambda x: x["r"]), "").alias("form"),
        "matches", "points",
    )
