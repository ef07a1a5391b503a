"""A corpus pipeline: quality rules, exact and near deduplication, source mixing, tokens.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame. All but the last return the
columns of ``documents``; the result of each stage is written and read again before the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguelens.llm import bpe, exact_dedup, mixing, near_dedup, quality
from leaguelens.llm.common import documents, stash


def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a key made from their text, and the key's name.

    What a stage decides depends on the text alone, so decisions find their documents by it, and ids
    may be null or repeated. Keys have 64 bits.
    """
    name = "_key"
    while name in docs.columns:
        name += "_"
    return docs.withColumn(name, F.xxhash64(F.coalesce("text", F.lit("")))), name


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    keyed, key = _keyed(docs)
    bad = quality.judge_documents(keyed.select(key, "text"), id_column=key).filter("NOT kept").select(key)
    return keyed.join(stash(bad), key, "left_anti").select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies (five-word runs, similarity of 0.8 or more)."""
    keyed, key = _keyed(docs)
    groups = near_dedup.near_duplicate_groups(keyed.select(key, "text"), words=5, percent=80, id_column=key)
    dropped = groups.filter(F.col(key) != F.col("component_id")).select(key)
    return keyed.join(stash(dropped), key, "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it. Texts must differ, as they do after
    the stages before."""
    keyed, key = _keyed(docs)
    mix = mixing.mix_documents(keyed.select(key, "text", "source"), id_column=key).select(key, "copies")
    return mixing.repeat_documents(keyed, mix, id_column=key).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with the vocabulary in TOKENIZER_DIR."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)
    return bpe.encode_documents(docs, path, outputs=("token_ids",))


STAGES = [
    ("quality_rules", keep_good),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mix_sources", mix_sources),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = documents(spark, sf_dir)
    for _, stage in STAGES[:-1]:
        docs = stash(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
