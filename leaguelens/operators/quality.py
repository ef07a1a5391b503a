"""Staging quality gates, applied in a fixed order: one row per match, complete required
fields, non-negative scores. The order matters: a match whose kept copy fails a later gate
drops out even when another copy would have passed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaguelens.schemas import MATCH_COLUMNS

REQUIRED = ("match_id", "home_team", "away_team", "match_date")


def dedupe_matches(
    matches: DataFrame, key: str = "match_id", order: Sequence[Column] | None = None
) -> DataFrame:
    """One row per ``key``.

    Without ``order`` the smallest row (comparing all columns, nulls first) is kept, which is
    repeatable across runs, unlike ``dropDuplicates``. With ``order`` the row with the smallest
    ordering value is kept. Both are partial aggregates, so a repeated key never gathers its
    copies in one place before the shuffle.
    """
    cols = [c for c in matches.columns]
    row = F.struct(*cols)
    pick = F.min(row) if order is None else F.min_by(row, F.struct(*order))
    return matches.groupBy(key).agg(pick.alias("_row")).select("_row.*")


def drop_incomplete(matches: DataFrame, required: Sequence[str] = REQUIRED) -> DataFrame:
    """Drop rows with a null id, team or date. A null league id survives."""
    return matches.dropna(subset=list(required))


def drop_invalid_scores(matches: DataFrame) -> DataFrame:
    """Keep rows whose two scores are both at least 0 (null scores drop too)."""
    return matches.filter((F.col("home_goals") >= 0) & (F.col("away_goals") >= 0))


def quality_gates(matches: DataFrame) -> DataFrame:
    """Deduplicate, then drop incomplete rows, then drop invalid scores."""
    return (
        matches.transform(dedupe_matches)
        .transform(drop_incomplete)
        .transform(drop_invalid_scores)
        .select(*MATCH_COLUMNS)
    )
