"""Near-duplicate documents: an exact Jaccard join over word n-grams.

A document is the set of its distinct runs of ``words`` words, with A-Z in lower case. Shorter
texts are one run; texts without words are empty and linked with nothing. Two documents link
when their sets' Jaccard similarity is at least ``percent`` per cent.

The order of all n-grams is cut into fragments, and overlaps are counted in each fragment apart
and summed:

1. Documents with equal sets form one class, and one of each class goes on.
2. Each fragment counts, per document, the n-grams that other documents have too. The sum is the
   most that the document can share with anyone. Documents below the threshold, which is nearly
   all of a corpus, have no links and are done.
3. The others meet where they share one of their rarest n-grams. By the pigeonhole principle a
   link can't miss all of these. First each document meets only the most typical one of those
   with the n-gram, which settles large groups of near copies without pairing their members.
   Then it meets those that are still in other groups.
4. For each pair the fragments count their partial overlaps, and the sum decides.

No link between different components is lost. Ids should be unique. Equal rows count as copies;
of different texts under one id, one takes part in the comparison. Rows without an id are in no
component. Null texts count as empty.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leaguelens.llm.common import documents, stash, text_of
from leaguelens.llm.components import connected_components
from leaguelens.llm.fragments import repeated_hashes
from leaguelens.llm.hashing import mix, slices, words as split_words

#: Fragments in which the overlap of a pair is counted.
PAIR_FRAGMENTS = 16
_SALT = np.uint64(0xA0761D6478BD642F)


def ngram_sets(data: np.ndarray, starts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The texts' distinct n-grams: number of the text, and hash, in this order."""
    found = split_words(data, starts, lower=True)
    place, hashes = found.runs(n)
    owners, all_hashes = [found.owner[place]], [hashes]
    for length in range(1, n):
        short = np.flatnonzero(found.counts == length)
        whole = np.full(len(short), length, np.uint64)
        for k in range(length):
            whole = mix(whole + found.hashes[found.first[short] + k])
        owners.append(short)
        all_hashes.append(whole)
    owner, hashes = np.concatenate(owners), np.concatenate(all_hashes)
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    new = np.append(True, (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1]))[:len(owner)]
    return owner[new], hashes[new]


def _shared_counts(rows: DataFrame, n: int) -> DataFrame:
    """Per document: the size of its set, two hashes of the set, and how many of its n-grams
    other documents have. Copies within a slice are counted once."""
    kind = rows.schema["_id"].dataType.simpleString()

    def expand(batch: pa.RecordBatch, data: np.ndarray, starts: np.ndarray):
        owner, hashes = ngram_sets(data, starts, n)
        size = np.bincount(owner, minlength=batch.num_rows)
        stop = np.cumsum(size)
        marks = []
        for values in (mix(hashes ^ _SALT), mix(hashes + _SALT)):
            total = np.append(np.uint64(0), np.cumsum(values, dtype=np.uint64))
            marks.append((total[stop] - total[stop - size]).view(np.int64))
        _, first, same = np.unique(marks[0], return_index=True, return_inverse=True)
        sent = np.isin(owner, first)
        facts = pa.RecordBatch.from_arrays([batch.column(0), pa.array(size, pa.int64()), *map(pa.array, marks),
                                            pa.array(first[same], pa.int64())],
                                           ["_id", "size", "mark", "mark2", "like"])
        return hashes[sent], owner[sent], facts

    def finish(facts: pa.RecordBatch, owners: np.ndarray) -> pa.RecordBatch:
        shared = np.bincount(owners, minlength=facts.num_rows)[facts.column(4).to_numpy()]
        return pa.RecordBatch.from_arrays([*facts.columns[:4], pa.array(shared, pa.int64())],
                                          ["_id", "size", "mark", "mark2", "shared"])

    return repeated_hashes(rows, expand, finish, f"_id {kind}, size long, mark long, mark2 long, shared long", exact=False)


def _only(rows: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows with the chosen ids, one for each id."""
    ids = chosen.select(F.col("_id").alias("_chosen"))
    return rows.join(ids, F.col("_id") == F.col("_chosen"), "left_semi").dropDuplicates(["_id"])


def _pieces(rows: DataFrame, n: int) -> DataFrame:
    """Each document's n-grams by fragment: ``_id, size, fragment, grams``."""
    kind = rows.schema["_id"].dataType.simpleString()

    def cut(batches):
        for batch, data, starts in slices(batches):
            owner, hashes = ngram_sets(data, starts, n)
            size = np.bincount(owner, minlength=batch.num_rows)
            # hashes are in order within a document, and so are their fragments
            key = owner * PAIR_FRAGMENTS + (hashes >> np.uint64(60)).astype(np.int64)
            keys, start = np.unique(key, return_index=True)
            grams = pa.ListArray.from_arrays(pa.array(np.append(start, len(key)), pa.int32()), pa.array(hashes.view(np.int64)))
            at = keys // PAIR_FRAGMENTS
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at)), pa.array(size[at], pa.int64()),
                                              pa.array(keys % PAIR_FRAGMENTS, pa.int32()), grams],
                                             ["_id", "size", "fragment", "grams"])

    return rows.mapInArrow(cut, f"_id {kind}, size long, fragment int, grams array<long>")


def _rarest(pieces: DataFrame, percent: int) -> DataFrame:
    """Each document's n-grams that a link can't all miss, ``gram, _id, size, place``: the first
    ones by number of documents and hash, ``place`` counting from 1 in that order."""
    grams = pieces.select("_id", "size", F.explode("grams").alias("gram"))
    spread = stash(grams.groupBy("gram").agg(F.count(F.lit(1)).alias("docs")).filter("docs > 1"))
    shared = grams.join(spread, "gram")
    mine = Window.partitionBy("_id")
    place = F.col("size") - F.count(F.lit(1)).over(mine) + F.row_number().over(mine.orderBy("docs", "gram"))
    return (shared.withColumn("place", place)
            .filter(F.col("place") <= F.col("size") - F.ceil(F.col("size") * percent / 100) + 1)
            .select("gram", "_id", "size", "place"))


def _needed(percent: int):
    """The overlap that sets of sizes ``size`` and ``other_size`` need for a link."""
    return F.ceil((F.col("size") + F.col("other_size")) * percent / (100 + percent))


def _links(pairs: DataFrame, pieces: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs ``a, b`` that are similar enough, by partial overlaps per fragment."""
    left = pieces.select(F.col("_id").alias("a"), "fragment", F.col("grams").alias("grams_a"), "size")
    right = pieces.select(F.col("_id").alias("b"), "fragment", F.col("grams").alias("grams_b"), F.col("size").alias("other_size"))
    partial = pairs.join(left, "a").join(right, ["b", "fragment"]).select(
        "a", "b", "size", "other_size", F.size(F.array_intersect("grams_a", "grams_b")).alias("overlap"))
    summed = partial.groupBy("a", "b", "size", "other_size").agg(F.sum("overlap").alias("overlap"))
    union = F.col("size") + F.col("other_size") - F.col("overlap")
    return summed.filter(100 * F.col("overlap") >= percent * union).select("a", "b")


def _components(pieces: DataFrame, percent: int) -> DataFrame:
    """``node, component`` for all documents with links."""
    rare = stash(_rarest(pieces, percent))
    typical = rare.groupBy("gram").agg(F.min(F.struct("place", "_id")).alias("first"))
    pairs = (rare.join(typical, "gram").select(F.least("_id", "first._id").alias("a"), F.greatest("_id", "first._id").alias("b"))
             .filter("a <> b").distinct())
    links = stash(_links(stash(pairs), pieces, percent))
    groups = connected_components(links)

    grouped = rare.join(groups, F.col("_id") == F.col("node"), "left").select(
        "gram", "_id", "size", "place", F.coalesce("component", "_id").alias("component"))
    mixed = grouped.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    open_rows = stash(grouped.join(mixed.select("gram"), "gram"))
    other = open_rows.select("gram", F.col("_id").alias("other"), F.col("size").alias("other_size"),
                             F.col("place").alias("other_place"), F.col("component").alias("other_component"))
    most = 1 + F.least(F.col("size") - F.col("place"), F.col("other_size") - F.col("other_place"))
    met = open_rows.join(other, (open_rows.gram == other.gram) & (F.col("_id") < F.col("other"))
                         & (F.col("component") != F.col("other_component")) & (most >= _needed(percent)))
    more = _links(stash(met.select(F.col("_id").alias("a"), F.col("other").alias("b")).distinct()), pieces, percent)
    more = stash(more)
    return groups if more.isEmpty() else connected_components(links.union(more))


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id",
                          text_column: str = "text") -> DataFrame:
    """One row per document: id, n_shingles (the size of its set) and component_id, the smallest
    id that it reaches over links."""
    rows = docs.select(F.col(id_column).alias("_id"), text_of(text_column).alias("_text"))
    sets = stash(_shared_counts(rows, words))
    marks = ["size", "mark", "mark2"]
    classes = stash(sets.filter("size > 0").groupBy(*marks).agg(F.min("_id").alias("_id"), F.max("shared").alias("shared")))
    able = F.col("shared") >= F.ceil(F.col("size") * percent / 100)
    # copies made their own n-grams look shared: count again among one document of each class
    chosen = stash(_only(rows, classes.filter(able)))
    chosen = _only(chosen, stash(_shared_counts(chosen, words)).filter(able))
    groups = _components(stash(_pieces(chosen, words)), percent)
    named = stash(classes.join(groups, F.col("_id") == F.col("node"), "left").select(
        *(F.col(m).alias(f"_{m}") for m in marks), F.coalesce("component", "_id").alias("component_id")))
    same = (sets["size"] == named["_size"]) & (sets["mark"] == named["_mark"]) & (sets["mark2"] == named["_mark2"])
    return sets.join(named, same, "left").select(
        F.col("_id").alias(id_column), F.col("size").alias("n_shingles"),
        F.when(F.col("_id").isNotNull(), F.coalesce("component_id", "_id")).alias("component_id"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of all documents whose sets of three-word runs are 90% alike."""
    return near_duplicate_groups(documents(spark, data_dir), words=3, percent=90)
