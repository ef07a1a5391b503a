"""Sharding by size: documents go to shards that hold nearly the same number of bytes.

Splitters are drawn from a sample in which a document's chance grows with its size, so the
ranges between them hold about equal bytes. Documents are ordered by a hash of their text,
which puts equal texts in one range. The ranges are then measured over all rows, and a range
that is overfull, because one text fills it, is subdivided by document. A running total over
the ranges assigns each group of equal texts as a whole, by its middle; only subdivided groups span shards.

A document counts with the UTF-8 bytes of its text plus one, so null and empty texts count
too. Ids may be null or repeated; equal rows are interchangeable. An empty table gives an empty
result. Columns other than the id and the text are not read.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leaguelens.llm.common import documents, stash, text_of

#: Ranges per shard: a shard's bytes are off by about two ranges at most.
RANGES_PER_SHARD = 256
SAMPLES_PER_RANGE = 8
#: Rows that one range should hold at most, so that its running totals fit one task.
RANGE_ROWS = 1_000_000


def _unit_hash(*columns: Column) -> Column:
    """A repeatable draw in [0, 1)."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 52)) / float(1 << 52)


def _splitters(rows: DataFrame, total: int, ranges: int) -> list[int]:
    """Upper bounds of the first ``ranges - 1`` ranges, from a sample of bounded size."""
    step = total / (ranges * SAMPLES_PER_RANGE)
    sample = (rows.filter(_unit_hash(F.col("_id"), F.col("_key"), F.lit("sample")) < F.col("size") / step)
              .select("_key", F.greatest(F.col("size"), F.lit(step)).alias("weight")))
    before = F.sum("weight").over(Window.orderBy("_key"))
    whole = F.sum("weight").over(Window.partitionBy())
    cut = (sample.withColumn("bucket", F.floor(before / whole * ranges))
           .groupBy("bucket").agg(F.min("_key").alias("key")).filter(F.col("bucket") > 0))
    return sorted(r.key for r in cut.collect())


def _range_of(key: Column, splitters: list[int]) -> Column:
    """Number of splitters at or below the key, by binary search."""
    bounds = F.expr("array(" + ", ".join(f"{s}L" if s > -(1 << 63) else "-9223372036854775807L - 1"
                                         for s in splitters) + ")")
    steps = F.array(*(F.lit(1 << b) for b in reversed(range(len(splitters).bit_length()))))
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        (at + step <= len(splitters)) & (F.try_element_at(bounds, at + step) <= key), at + step).otherwise(at))


def shard_documents(docs: DataFrame, shards: int, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """One row per document: id, size, text_crc32, shard and its gapless slot in the shard."""
    text = text_of(text_column)
    rows = stash(docs.select(
        F.col(id_column).alias("_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("_key")))
    total, n = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count(F.lit(1))).first()
    ranges = max(shards * RANGES_PER_SHARD, math.ceil(n / RANGE_ROWS))
    splitters = _splitters(rows, total, ranges) if n else []
    ranged = rows.withColumn("_range", _range_of(F.col("_key"), splitters) if splitters else F.lit(0))

    target = max(total / ranges, 1.0)
    pieces = F.when(F.col("bytes") > 2 * target, F.ceil(F.col("bytes") / target)).otherwise(1)
    measured = ranged.groupBy("_range").agg(F.sum("size").alias("bytes"))
    cell = ranged.join(F.broadcast(measured.select("_range", pieces.alias("_pieces"))), "_range")
    cell = stash(cell.withColumn("_piece", F.pmod(F.xxhash64("_id", F.lit("piece")), F.col("_pieces"))))

    # one row per range or piece: at most about three times the number of ranges
    sizes = cell.groupBy("_range", "_piece").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    earlier = Window.orderBy("_range", "_piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_range", "_piece", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("_bytes0"),
                          F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("_rows0"))

    inside = Window.partitionBy("_range", "_piece").orderBy("_key", "_id", "size", "text_crc32")
    group = Window.partitionBy("_range", "_piece", "_key")
    running = inside.rowsBetween(Window.unboundedPreceding, -1)
    placed = (cell.withColumn("_before", F.coalesce(F.sum("size").over(running), F.lit(0)))
              .withColumn("_row", F.row_number().over(inside) - 1)
              .withColumn("_middle", F.min("_before").over(group) + F.sum("size").over(group) / 2)
              .join(F.broadcast(starts), ["_range", "_piece"]))
    share = (F.col("_bytes0") + F.col("_middle")) * F.lit(float(shards)) / F.lit(float(max(total, 1)))
    placed = stash(placed.select("_id", "size", "text_crc32", (F.col("_rows0") + F.col("_row")).alias("_at"),
                                 F.least(F.floor(share), F.lit(shards - 1)).cast("int").alias("shard")))
    first = placed.groupBy("shard").agg(F.min("_at").alias("_first"))
    return placed.join(F.broadcast(first), "shard").select(
        F.col("_id").alias(id_column), "size", "text_crc32", "shard",
        (F.col("_at") - F.col("_first")).cast("long").alias("slot"))


def write_shards(docs: DataFrame, path: str, shards: int, id_column: str = "doc_id",
                 text_column: str = "text") -> None:
    """Write the documents as one folder per shard (``shard=0``, ``shard=1`` ...)."""
    placed = shard_documents(docs, shards, id_column, text_column).select(id_column, "shard")
    docs.join(placed, id_column).write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes."""
    return shard_documents(documents(spark, data_dir), 8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
