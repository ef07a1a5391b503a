"""Keyed merges that return the next state of a staging table.

Versions are ordered by data (``(source_file, pos)``, extended by group and entry position for
standings), never by arrival, so a file that lands late cannot overtake a newer one. Each merge
is one aggregate keyed on the table key: ``min_by``/``max_by`` are partial aggregates, so a key
with many versions is folded map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _order(order: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in order])


def earliest_versions(
    incoming: DataFrame, key: str, order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """One row per key from its earliest version, keeping the order columns."""
    row = F.struct(*columns, *[c for c in order if c not in columns])
    return (
        incoming.groupBy(key)
        .agg(F.min_by(row, _order(order)).alias("_r"))
        .select(key, *[f"_r.{c}" for c in columns if c != key],
                *[f"_r.{c}" for c in order if c not in columns])
    )


def latest_versions(
    incoming: DataFrame, key: str, order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """One row per key from its latest version, keeping the order columns."""
    row = F.struct(*columns, *[c for c in order if c not in columns])
    return (
        incoming.groupBy(key)
        .agg(F.max_by(row, _order(order)).alias("_r"))
        .select(key, *[f"_r.{c}" for c in columns if c != key],
                *[f"_r.{c}" for c in order if c not in columns])
    )


def insert_if_absent(
    existing: DataFrame, incoming: DataFrame, key: str, order: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Stored rows never change (repeats kept); a new key enters with its earliest version."""
    new = earliest_versions(incoming, key, order, columns).select(*columns)
    new = new.join(existing.select(key), key, "left_anti")
    return existing.select(*columns).unionByName(new.select(*columns))


def upsert_latest(
    existing: DataFrame | None, incoming: DataFrame, key: str, order: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """The latest version of each key replaces every column, nulls included; keys absent from
    the feed keep their stored row. Stored rows carry their order columns, so a late older
    version loses against them."""
    both = incoming.select(key, *columns, *order)
    if existing is not None:
        both = existing.select(key, *columns, *order).unionByName(both)
    return latest_versions(both, key, order, [key, *columns])


def upsert_columns(
    existing: DataFrame | None, incoming: DataFrame, key: str, order: Sequence[str],
    frozen: Sequence[str], updated: Sequence[str], frozen_order: Sequence[str],
) -> DataFrame:
    """``frozen`` columns keep the values of the earliest version and ``updated`` columns
    follow the latest one, in one aggregate over the key.

    Rows carry ``frozen_order`` (the version their frozen values came from) next to ``order``
    (the version of their updated values), so stored rows merge exactly with a late-landed
    older version; a stored row without a frozen version (null) counts as the earliest.
    """
    cols = [key, *frozen, *frozen_order, *updated, *order]
    parts = incoming.select(*cols)
    if existing is not None:
        parts = existing.select(*cols).unionByName(parts)
    agg = parts.groupBy(key).agg(
        F.min_by(F.struct(*frozen, *frozen_order), _order(frozen_order)).alias("_f"),
        F.max_by(F.struct(*updated, *order), _order(order)).alias("_u"),
    )
    return agg.select(
        key, *[f"_f.{c}" for c in frozen], *[f"_f.{c}" for c in frozen_order],
        *[f"_u.{c}" for c in updated], *[f"_u.{c}" for c in order],
    )


def with_fallback(
    primary: DataFrame, fallback: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Primary rows where a group has any, otherwise the fallback rows; one group never mixes
    both. Groups compare null-safely; without ``by`` the whole table is one group."""
    if not by:
        marker = primary.select(F.lit(1).alias("_g")).limit(1)
        fb = fallback.withColumn("_g", F.lit(1)).join(marker, "_g", "left_anti").drop("_g")
        return primary.unionByName(fb)
    keys = primary.select(*by).distinct()
    cond = [fallback[k].eqNullSafe(keys[k]) for k in by]
    return primary.unionByName(fallback.join(keys, cond, "left_anti"))
