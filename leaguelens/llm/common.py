"""Helpers shared by the corpus operators: text expressions and intermediate tables."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguelens.sources.tables import checkpoint_root

#: The six ASCII white-space characters, as the inside of a regular-expression class.
SPACES = r"\x20\x09-\x0D"
#: Size of the filter that ``mark_ids`` sends to every task.
ID_BITS = 1 << 25
_CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def text_of(column: str = "text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def word_count(text: Column) -> Column:
    """Number of maximal runs of characters other than ASCII white space."""
    return F.regexp_count(text, F.lit(f"[^{SPACES}]+")).cast("long")


def stash(df: DataFrame) -> DataFrame:
    """Write an intermediate table to the cluster's shared checkpoint folder and read it back.

    Later steps then start from finished files: nothing upstream runs twice, and a lost
    executor costs only the step at hand. Every call takes a new folder. The step's shuffle files
    are of no more use then, so Spark is asked to remove them at once.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/tables/{uuid.uuid4().hex}"
    before = spark.conf.get(_CLEAN_SHUFFLES, "false")
    spark.conf.set(_CLEAN_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEAN_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def mark_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Add ``_hit`` to documents (``_id, _text``): false only for rows whose ``_id`` isn't among ``ids``.

    Texts without a hit can skip a join on their id. The filter has a fixed size; over very many ids
    more rows are hit, which changes no result.
    """
    cell = F.pmod(F.xxhash64("_id"), F.lit(ID_BITS))
    # at most ID_BITS / 64 rows
    words = stash(ids.select(cell.alias("cell")).groupBy(F.shiftright("cell", 6).alias("_word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(cell & 63 AS int)))").alias("_bits")))
    found = rows.withColumn("_cell", cell).join(F.broadcast(words), F.shiftright("_cell", 6) == F.col("_word"), "left")
    return found.select("_id", "_text", F.expr("coalesce(getbit(_bits, cast(_cell & 63 AS int)), 0) = 1").alias("_hit"))
