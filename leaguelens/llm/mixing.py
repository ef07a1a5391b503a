"""Mixing sources to target weights: how often each document enters a training mix.

Sizes are words. Every source gets a share of all words by its weight, but never more than
``max_copies`` times its own size; what a source cannot take goes to the others by weight. A
document's expected number of copies is then its source's target divided by its source's size.
Pivotal dependent rounding turns these fractions into whole copies: two undecided documents of
a source trade words at random, keeping both expectations and the sum of taken words, until one
of them is decided. Each task leaves at most one undecided document per source; these residuals
meet in groups of tasks, level by level, until one is left, which a last draw decides. A
source's taken words therefore miss its target by less than one document.

Draws depend on ids and the seed only, not on how the input is partitioned, so reruns agree.
Null and empty texts have size 0 and a null source is a source of its own. An empty table gives
an empty result.
"""

from __future__ import annotations

import math
import random

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguelens.functions.ranking import row_number
from leaguelens.llm.common import documents, stash, text_of, word_count

#: Rows that one rounding task takes, and tasks whose residuals meet in one group.
TASK_ROWS = 50_000
FAN_IN = 64


def source_targets(sizes: DataFrame, weights: DataFrame, max_copies: float) -> DataFrame:
    """Add ``target`` to one row per source with ``source, source_size`` and ``weight``.

    All targets lie at one level per unit of weight or at their source's limit. The level rises
    until no source is above its limit; each step is one aggregate over the sources.
    """
    table = stash(sizes.join(weights, sizes.source.eqNullSafe(weights.source)).select(
        sizes.source, "source_size", "weight"))
    limit = F.col("source_size") * F.lit(float(max_copies))
    total = table.agg(F.sum("source_size")).first()[0] or 0
    level, before = 0.0, -1.0
    while level > before:
        before = level
        capped = limit <= F.col("weight") * F.lit(level)
        used, free = table.agg(F.coalesce(F.sum(F.when(capped, limit)), F.lit(0.0)),
                               F.coalesce(F.sum(F.when(~capped, F.col("weight"))), F.lit(0))).first()
        level = max(level, (total - used) / free) if free else level
    return table.withColumn("target", F.least(limit, F.col("weight") * F.lit(level)))


def _trade(rows: pd.DataFrame, seed: str, last: bool) -> pd.DataFrame:
    """Round one group's fractions, source by source; at most one per source stays open. Long
    documents come first, so that the one left open is mostly a short one."""
    rows = rows.sort_values(["source", "size", "_id"], ascending=[True, False, True], na_position="last")
    share, size = rows["share"].to_numpy(copy=True), rows["size"].to_numpy()
    codes = pd.factorize(rows["source"], use_na_sentinel=False)[0]
    draw = random.Random(seed)
    open_at: dict[int, int] = {}
    for j in range(len(rows)):
        if not 0.0 < share[j] < 1.0:
            continue
        if size[j] == 0:
            share[j] = float(draw.random() < share[j])
            continue
        i = open_at.pop(codes[j], None)
        if i is None:
            open_at[codes[j]] = j
            continue
        # words that can move from j to i, and from i to j
        gain = min(size[i] * (1 - share[i]), size[j] * share[j])
        loss = min(size[i] * share[i], size[j] * (1 - share[j]))
        words = gain if draw.random() * (gain + loss) < loss else -loss
        share[i] += words / size[i]
        share[j] -= words / size[j]
        for k in (i, j):
            if share[k] < 1e-9 or share[k] > 1 - 1e-9:
                share[k] = round(share[k])
            else:
                open_at[codes[j]] = k
    if last:
        for k in open_at.values():
            share[k] = float(draw.random() < share[k])
    return rows.assign(share=share)


def _trader(seed: str, last: bool):
    def trade(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return _trade(rows, f"{seed}/{key[0]}/{key[1]}", last)

    return trade


def _round_shares(rows: DataFrame, seed: int) -> DataFrame:
    """Decide every fractional ``share`` through the reduction tree."""
    n = rows.count()
    tasks = max(1, math.ceil(n / TASK_ROWS))
    rows = rows.withColumn("_task", F.pmod(F.xxhash64("_id", F.lit(seed)), F.lit(tasks)))
    decided, level = [], 0
    while True:
        last, slices = tasks == 1, max(1, math.ceil(n / (tasks * TASK_ROWS)))

        # at later levels a source's residuals must meet, so groups are cut by source only
        part = F.lit(0) if level == 0 else F.pmod(F.xxhash64("source"), F.lit(slices)).cast("int")
        done = stash(rows.groupBy("_task", part.alias("_slice"))
                     .applyInPandas(_trader(f"{seed}/{level}", last), rows.schema))
        if last:
            decided.append(done)
            break
        decided.append(done.filter("share IN (0, 1)"))
        tasks, level = math.ceil(tasks / FAN_IN), level + 1
        rows = done.filter("share NOT IN (0, 1)").withColumn("_task", F.floor(F.col("_task") / FAN_IN))
        n = rows.count()
    out = decided[0]
    for more in decided[1:]:
        out = out.unionByName(more)
    return out


def mix_documents(docs: DataFrame, weights: DataFrame | None = None, max_copies: int = 3, seed: int = 0,
                  id_column: str = "doc_id", text_column: str = "text",
                  source_column: str = "source") -> DataFrame:
    """One row per document: id, source, size, source_size, target of its source and ``copies``.

    ``weights`` has one row per source (``source, weight``). Without it, the sources in code
    point order, null last, weigh 1, 2, 3, 1, 2, 3 and so on.
    """
    rows = stash(docs.select(F.col(id_column).alias("_id"), F.col(source_column).alias("source"),
                             word_count(text_of(text_column)).alias("size")))
    sizes = stash(rows.groupBy("source").agg(F.sum("size").alias("source_size")))
    if weights is None:
        ranked = row_number(sizes, [F.col("source").asc_nulls_last()])
        weights = ranked.select("source", (F.pmod(F.col("rn") - 1, F.lit(3)) + 1).alias("weight"))
    targets = stash(source_targets(sizes, weights, max_copies)).withColumnRenamed("source", "_source")
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = stash(rows.join(targets, F.col("source").eqNullSafe(F.col("_source")))
                 .withColumn("whole", F.floor(expected))
                 .withColumn("share", expected - F.col("whole"))
                 .select("_id", "source", "size", "source_size", "target", "whole", "share"))
    return _round_shares(rows, seed).select(
        F.col("_id").alias(id_column), "source", "size", "source_size", "target",
        (F.col("whole") + F.col("share")).cast("int").alias("copies"))


def repeat_documents(docs: DataFrame, mix: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The documents as the mix takes them: each as often as its ``copies`` say."""
    taken = mix.filter("copies > 0").select(F.col(id_column).alias("_mix_id"), F.col("copies").alias("_mix_copies"))
    return (docs.join(taken, docs[id_column] == F.col("_mix_id"))
            .withColumn("_mix_copy", F.explode(F.sequence(F.lit(1), F.col("_mix_copies")))).select(*docs.columns))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that a mix of all documents takes from each of them."""
    return mix_documents(documents(spark, data_dir)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")
