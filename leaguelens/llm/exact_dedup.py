"""Exact deduplication: of equal texts, the row with the smallest id stays.

Two passes over a Bloom filter keep unrepeated rows out of the shuffle. The first pass fills a
filter with the cells that two or more rows hit; the second tests every row against it. A text
that occurs twice hits all its cells twice, so it is never missed. Only rows that the filter
suspects are grouped by digest, which settles exactly which of them repeat; all others pass
straight through. The filter has a fixed upper size (``MAX_FILTER_BITS``), so it can be sent to
every task. Over a corpus far beyond that size more rows are suspected and shuffled; the result
stays the same.

Null texts count as empty, so they equal each other and the empty text. In a group whose rows
all lack an id, ``keep_id`` is null and every row counts as kept. Columns besides id and text
may have any name and are passed through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguelens.llm.common import SPACES, documents, stash, text_of

#: 16 MB of bits, held as at most two million 64-bit words.
MAX_FILTER_BITS = 1 << 27
_CELLS_PER_ROW = 16


def text_digest(column: str = "text") -> Column:
    """SHA-256 (hexadecimal) of the text with every run of white space made one space."""
    return F.sha2(F.regexp_replace(text_of(column), f"[{SPACES}]+", " "), 256)


def _cells(digest: Column, bits: int) -> list[Column]:
    """The row's cell in each half of the filter."""
    half = bits // 2
    return [F.pmod(F.xxhash64(digest), F.lit(half)),
            F.pmod(F.xxhash64(digest, F.lit(1)), F.lit(half)) + half]


def _repeat_filter(digests: DataFrame, bits: int) -> DataFrame:
    """Filter words (word, cells) with a bit set for each cell that two or more rows hit."""
    cells = digests.select(F.explode(F.array(*_cells(F.col("_digest"), bits))).alias("cell"))
    twice = cells.groupBy("cell").count().filter("count > 1")
    return twice.groupBy(F.shiftright("cell", 6).alias("_word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(cell & 63 AS int)))").alias("_bits"))


def _suspected(rows: DataFrame, words: DataFrame, bits: int) -> DataFrame:
    """Add ``_suspect``: whether the filter has all cells of the row's ``_digest``."""
    hits = []
    for k, cell in enumerate(_cells(F.col("_digest"), bits)):
        part = words.select(F.col("_word").alias(f"_word{k}"), F.col("_bits").alias(f"_bits{k}"))
        rows = rows.withColumn(f"_cell{k}", cell)
        rows = rows.join(F.broadcast(part), F.shiftright(f"_cell{k}", 6) == F.col(f"_word{k}"), "left")
        hits.append(F.expr(f"coalesce(getbit(_bits{k}, cast(_cell{k} & 63 AS int)), 0) = 1"))
    rows = rows.withColumn("_suspect", hits[0] & hits[1])
    return rows.drop(*(f"{c}{k}" for k in (0, 1) for c in ("_cell", "_word", "_bits")))


def _filter_for(digests: DataFrame) -> tuple[DataFrame, int]:
    rows = max(digests.count(), 1)
    bits = min(MAX_FILTER_BITS, 1 << max(12, (rows * _CELLS_PER_ROW - 1).bit_length()))
    return stash(_repeat_filter(digests, bits)), bits


def _repeated(suspects: DataFrame) -> DataFrame:
    """Exact groups among the suspects. Written out, so that joins on the digest meet it as a
    table of its own and adaptive execution can split the rows of a text that fills a third
    of the corpus."""
    return stash(suspects.groupBy("_digest").agg(
        F.min("_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")))


def duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: its id, the id that stays for its text, the number of rows with
    that text, whether this row stays, and the digest of the normalised text."""
    digests = stash(docs.select(F.col(id_column).alias("_id"),
                                F.unhex(text_digest(text_column)).alias("_digest")))
    words, bits = _filter_for(digests)
    rows = _suspected(digests, words, bits)
    suspects = rows.filter("_suspect").drop("_suspect")
    groups = _repeated(suspects)
    alone = rows.filter("NOT _suspect").select(
        "_id", "_digest", F.col("_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    both = suspects.join(groups, "_digest").select("_id", "_digest", "keep_id", "group_size")
    return alone.unionByName(both).select(
        F.col("_id").alias(id_column), "keep_id", "group_size",
        F.col("_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("_digest")).alias("text_sha256"))


def drop_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents without later copies, all columns kept.

    Rows that the filter clears are never shuffled. Suspected rows meet the list of ids that
    stay; where one id and text fill several rows, one of them stays.
    """
    columns = docs.columns
    named = docs.withColumnsRenamed({c: f"c{i}" for i, c in enumerate(columns)})
    key, text = (f"c{columns.index(c)}" for c in (id_column, text_column))
    hashed = named.withColumn("_digest", F.unhex(text_digest(text)))
    digests = stash(hashed.select(F.col(key).alias("_id"), "_digest"))
    words, bits = _filter_for(digests)
    groups = _repeated(_suspected(digests, words, bits).filter("_suspect"))
    staying = groups.select(F.col("keep_id").alias("_keep"), F.col("_digest").alias("_kept_digest"))
    rows = _suspected(hashed, words, bits)
    found = (rows.filter("_suspect")
             .join(staying, F.col(key).eqNullSafe(F.col("_keep")) & (F.col("_digest") == F.col("_kept_digest")),
                   "left_semi")
             .dropDuplicates(["_digest"]))
    out = rows.filter("NOT _suspect").unionByName(found)
    return out.select(*(F.col(f"c{i}").alias(c) for i, c in enumerate(columns)))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy groups of all documents."""
    return duplicate_groups(documents(spark, data_dir))
