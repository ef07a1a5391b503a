"""Scalar column expressions used across the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MIN = -2147483648


def surrogate_key(name: Column, method: str = "murmur3") -> Column:
    """Team surrogate id: the absolute value of Spark's 32-bit Murmur3 hash (seed 42) of the
    name's UTF-8 bytes.

    The minimum integer has no positive counterpart, so that one value passes through unchanged
    instead of failing under ANSI arithmetic. Distinct names can share an id; see
    ``operators.star.team_id_collisions``. ``method="xxhash64"`` gives a 64-bit id instead,
    where collisions are far rarer (the ids then differ from the 32-bit ones).
    """
    if method == "xxhash64":
        h = F.xxhash64(name)
        return F.when(h == F.lit(-(2**63)), h).otherwise(F.abs(h))
    h = F.hash(name)
    return F.when(h == F.lit(INT_MIN), h).otherwise(F.abs(h))


def date_key(ts: Column) -> Column:
    """The calendar date of a wall-clock timestamp as a ``yyyyMMdd`` integer."""
    return F.year(ts) * 10000 + F.month(ts) * 100 + F.dayofmonth(ts)


def match_points(gf: Column, ga: Column) -> Column:
    """3 for a win, 1 for a draw, otherwise 0; a null score falls through to 0."""
    return F.when(gf > ga, F.lit(3)).when(gf == ga, F.lit(1)).otherwise(F.lit(0))


def signed_text(n: Column) -> Column:
    """``+6``, ``+0`` or ``-3``; a null number gives an empty string."""
    return (
        F.when(n >= 0, F.concat(F.lit("+"), n.cast("string")))
        .when(n < 0, n.cast("string"))
        .otherwise(F.lit(""))
    )


def clamp(x: Column, lo: float, hi: float) -> Column:
    """Bound a double to ``[lo, hi]``; a null stays null (``least`` would otherwise skip it)."""
    return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(
        F.greatest(F.lit(float(lo)), F.least(F.lit(float(hi)), x))
    )


def ratio_half_up(num: Column, den: Column, places: int) -> Column:
    """``num / den`` rounded to ``places`` decimals, half away from zero, on the exact rational.

    Integer arithmetic only: ``floor((2|num|·10^k + den) / (2·den)) / 10^k`` with the sign of
    ``num``. A zero or null denominator gives null.
    """
    scale = 10**places
    a = F.abs(num).cast("long") * F.lit(2 * scale) + den.cast("long")
    b = den.cast("long") * F.lit(2)
    quotient = ((a - F.pmod(a, b)) / b).cast("long")
    return F.when(den > 0, F.signum(num) * quotient / F.lit(float(scale)))


def py_round(x: Column, places: int) -> Column:
    """Round a double as Python's ``round(x, places)`` does: on the exact binary value, ties to
    even. ``format_number`` with a plain pattern uses Java's correctly rounded decimal
    formatting; it differs from Python only on values below 10^-places that lie near a tie.
    """
    pattern = "0." + "0" * places if places > 0 else "0"
    return F.when(
        x.isNotNull(), F.call_function("format_number", x, F.lit(pattern)).cast("double")
    )


def percent_text(x: Column) -> Column:
    """A probability as a percentage with one decimal and a trailing ``%``, e.g. ``73.9%``."""
    return F.concat(
        F.call_function("format_number", x * F.lit(100.0), F.lit("0.0")), F.lit("%")
    )


def season_of(ts: Column) -> Column:
    """Season start year: the year for July or later, otherwise the year before."""
    return F.when(F.month(ts) >= 7, F.year(ts)).otherwise(F.year(ts) - 1)


def result_class(home_goals: Column, away_goals: Column) -> Column:
    """Display class of a played match: ``home_win``, ``draw`` or ``away_win``; null when a
    score is missing."""
    return (
        F.when(home_goals > away_goals, F.lit("home_win"))
        .when(home_goals == away_goals, F.lit("draw"))
        .when(home_goals < away_goals, F.lit("away_win"))
    )


def top_flag(pos: Column, n: int = 3) -> Column:
    """True for the first ``n`` places of a table (the highlighted rows of a standings view)."""
    return F.coalesce(pos <= F.lit(n), F.lit(False))
