"""Venue form from match staging: per-venue statistics, team profiles, eligibility, home
leagues and the match-ups a user can choose from.

Rates and averages are rounded half away from zero on the exact rational value (integer
arithmetic, see ``functions.columns.ratio_half_up``), and those rounded values feed the
predictor. Every aggregate is partial before its shuffle, so a team or league that holds a
large share of the rows is folded map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaguelens.functions.columns import ratio_half_up
from leaguelens.operators.league import team_results

MIN_PLAYED = 5

# Profile defaults for a missing, null or zero value: home win share, home goals per match,
# away win share, away goals per match.
PROFILE_DEFAULTS = {"hw": 0.33, "hg": 1.0, "aw": 0.25, "ag": 1.0}


def _win() -> F.Column:
    return F.col("gf") > F.col("ga")


def venue_stats(
    matches: DataFrame, by: Sequence[str] = (), min_played: int = MIN_PLAYED
) -> DataFrame:
    """Per team and venue: ``win_rate`` (4 places), ``avg_gf`` and ``avg_ga`` (3 places, over
    non-null goals) and ``played``, for groups with at least ``min_played`` rows."""
    tr = team_results(matches, keep=by)
    agg = tr.groupBy(*by, "team", "is_home").agg(
        F.count(F.lit(1)).alias("played"),
        F.count_if(_win()).alias("wins"),
        F.sum("gf").alias("sum_gf"),
        F.count("gf").alias("n_gf"),
        F.sum("ga").alias("sum_ga"),
        F.count("ga").alias("n_ga"),
    )
    return agg.filter(F.col("played") >= min_played).select(
        *by,
        "team",
        "is_home",
        ratio_half_up(F.col("wins"), F.col("played"), 4).alias("win_rate"),
        ratio_half_up(F.col("sum_gf"), F.col("n_gf"), 3).alias("avg_gf"),
        ratio_half_up(F.col("sum_ga"), F.col("n_ga"), 3).alias("avg_ga"),
        "played",
    )


def venue_counts(tr: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per team, the raw counts of both venues in one aggregate (one shuffle)."""
    home, away = F.col("is_home"), ~F.col("is_home")
    return tr.groupBy(*by, "team").agg(
        F.count_if(home).alias("home_played"),
        F.count_if(home & _win()).alias("home_wins"),
        F.sum(F.when(home, F.col("gf"))).alias("home_sum_gf"),
        F.count(F.when(home, F.col("gf"))).alias("home_n_gf"),
        F.count_if(away).alias("away_played"),
        F.count_if(away & _win()).alias("away_wins"),
        F.sum(F.when(away, F.col("gf"))).alias("away_sum_gf"),
        F.count(F.when(away, F.col("gf"))).alias("away_n_gf"),
    )


def _default(x: F.Column, default: float) -> F.Column:
    return F.coalesce(F.nullif(x, F.lit(0.0)), F.lit(default))


def profiles_from_counts(
    counts: DataFrame, by: Sequence[str] = (), min_played: int = MIN_PLAYED,
    zero_is_missing: bool = True, keep_all: bool = False,
) -> DataFrame:
    """Form profiles ``hw, hg, aw, ag`` from per-venue counts, for teams with at least one
    venue of ``min_played`` rows. A venue under the threshold is missing; a missing (and, with
    ``zero_is_missing``, a zero) value takes its default. With ``keep_all`` every row is kept
    and ``profiled`` tells whether it has a profile."""
    home_ok = F.col("home_played") >= min_played
    away_ok = F.col("away_played") >= min_played
    raw = {
        "hw": F.when(home_ok, ratio_half_up(F.col("home_wins"), F.col("home_played"), 4)),
        "hg": F.when(home_ok, ratio_half_up(F.col("home_sum_gf"), F.col("home_n_gf"), 3)),
        "aw": F.when(away_ok, ratio_half_up(F.col("away_wins"), F.col("away_played"), 4)),
        "ag": F.when(away_ok, ratio_half_up(F.col("away_sum_gf"), F.col("away_n_gf"), 3)),
    }
    cols = []
    for name, value in raw.items():
        d = PROFILE_DEFAULTS[name]
        v = _default(value, d) if zero_is_missing else F.coalesce(value, F.lit(d))
        cols.append(v.alias(name))
    if keep_all:
        return counts.select(*by, "team", *cols, (home_ok | away_ok).alias("profiled"))
    return counts.filter(home_ok | away_ok).select(*by, "team", *cols)


def team_profiles(matches: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One form profile per team with at least one venue of five or more staged rows."""
    return profiles_from_counts(venue_counts(team_results(matches, keep=by), by), by)


def eligible_teams(matches: DataFrame) -> DataFrame:
    """Non-null teams with at least five home rows or five away rows, by code point."""
    counts = venue_counts(team_results(matches, keep=()))
    return (
        counts.filter(
            F.col("team").isNotNull()
            & ((F.col("home_played") >= MIN_PLAYED) | (F.col("away_played") >= MIN_PLAYED))
        )
        .select("team")
        .orderBy("team")
    )


def eligible_with_home_league(matches: DataFrame) -> DataFrame:
    """Eligible teams with their home league: the non-null league holding most of their rows
    (home or away), the smallest id on ties; teams without a non-null league are left out.

    The first aggregate is per (team, league), partial before its shuffle; the second folds
    those small rows per team.
    """
    tr = team_results(matches, keep=("league_id",)).filter(F.col("team").isNotNull())
    per_league = tr.groupBy("team", "league_id").agg(
        F.count_if(F.col("is_home")).alias("h"),
        F.count_if(~F.col("is_home")).alias("a"),
    )
    rank = F.struct((F.col("h") + F.col("a")).alias("n"), (-F.col("league_id")).alias("neg"))
    per_team = per_league.groupBy("team").agg(
        F.sum("h").alias("home_played"),
        F.sum("a").alias("away_played"),
        F.max_by(
            F.col("league_id"), F.when(F.col("league_id").isNotNull(), rank)
        ).alias("league_id"),
    )
    return per_team.filter(
        ((F.col("home_played") >= MIN_PLAYED) | (F.col("away_played") >= MIN_PLAYED))
        & F.col("league_id").isNotNull()
    ).select("league_id", "team")


def all_matchups(matches: DataFrame) -> DataFrame:
    """Every ordered pair of different eligible teams sharing a home league.

    An equi-join on the league: the output is quadratic in a league's team count by
    definition, and nothing else is paired.
    """
    teams = eligible_with_home_league(matches)
    h = teams.select("league_id", F.col("team").alias("home_team"))
    a = teams.select("league_id", F.col("team").alias("away_team"))
    return h.join(a, "league_id").filter(F.col("home_team") != F.col("away_team"))
