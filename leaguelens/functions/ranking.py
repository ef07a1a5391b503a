"""Row numbering over a total order, with or without partition columns.

With partition columns this is ``row_number()`` over a partitioned window, planned by Spark as
a shuffle on the partition keys (and, under a ``rank <= n`` filter, a partial top-k before the
shuffle). Without partition columns Spark would move every row into one task, so the global
case range-partitions the rows instead, numbers them inside each partition, and adds the row
counts of all earlier partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leaguelens.sources.tables import checkpoint_root

_LOW_BITS = (1 << 33) - 1


def row_number(
    df: DataFrame, order: Sequence[Column], by: Sequence[str] = (), name: str = "rn"
) -> DataFrame:
    """Add ``name`` = 1, 2, 3 ... per ``by`` group following ``order`` (which must be total)."""
    if by:
        w = Window.partitionBy(*by).orderBy(*order)
        return df.withColumn(name, F.row_number().over(w))
    return global_row_number(df, order, name)


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "rn") -> DataFrame:
    """Number all rows 1..n following a total ``order`` without a single-partition window.

    The range-partitioned, sorted rows are checkpointed to the cluster's checkpoint folder, so
    the per-partition counts and the row positions come from the same materialised partitions
    even if an executor is lost and work is recomputed. The offsets table has one row per
    partition, so broadcasting it is bounded by the partition count, not by the data.
    """
    checkpoint_root(df.sparkSession)
    ranged = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_rid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    ranged = ranged.withColumn("_part", F.shiftright(F.col("_rid"), 33)).withColumn(
        "_idx", F.col("_rid").bitwiseAND(F.lit(_LOW_BITS))
    )
    offsets = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = offsets.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select("_part", "_offset")
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_idx") + 1).cast("long"))
        .drop("_rid", "_part", "_idx", "_offset")
    )
