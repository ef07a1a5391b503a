"""Ranked lexical search with hashed max-sketches.

A term is a run of letters, digits and characters beyond ASCII, A-Z in lower case. In a document a
term has an *impact* that grows with its occurrences and shrinks with the document's length; a
document's score for an item is the sum of its impacts, each weighted by how rare the term is.

Scoring every document for every item would look up every term of the item in every document.
Instead each document's impacts are folded into a sketch of ``BUCKETS`` numbers: terms go to buckets
by hash, and a bucket keeps the largest impact. One product of sketches and items gives upper bounds
for all pairs at once. Exact scores are then worked out in descending order of the bounds until the
next bound is below the ``k``-th best score so far, so results are exact whatever the sketches hold.

Items are searched in blocks of ``BLOCK_BYTES`` of text, which bounds what is sent to the tasks; the
documents never move. Each task keeps ``k`` documents an item, and those are ranked over all tasks.

Null and empty texts have no terms and are never found. Repeated items are searched once; an item id
with several different texts gets a ranking for each. Documents need no unique ids; among equal
scores ids ascend, with null ids last. A long text needs about ten times its size in memory.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leaguelens.llm.common import documents, text_of
from leaguelens.llm.hashing import RollingHash, slices

TOP = 10
BUCKETS = 4096
BLOCK_BYTES = 1_000_000
#: Items whose bounds are worked out together, and the pairs an item scores exactly at first.
_ITEMS = 256
_FIRST_PAIRS = 16
#: Documents whose sketches are held at a time.
_SKETCHED = 1000
_HASHED_BYTES = 4_000_000
_TERM = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_IMPACT = 1_000_000_000


def terms(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms in order, and the number of terms of each text."""
    inside = _TERM[data]
    begins, stops = inside.copy(), np.append(False, inside)
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside
    # texts lie side by side in the buffer, so a boundary also ends and begins a term
    cut = starts[(starts > 0) & (starts < len(data))]
    begins[cut] = inside[cut]
    stops[cut] = inside[cut - 1]
    begin, stop = np.flatnonzero(begins), np.flatnonzero(stops)
    hashes = np.zeros(len(begin), np.uint64)
    at = 0
    while at < len(begin):
        to = max(at + 1, int(np.searchsorted(stop, begin[at] + _HASHED_BYTES, "right")))
        low = begin[at]
        hashes[at:to] = RollingHash(data[low:stop[to - 1]], lower=True).of(begin[at:to] - low, stop[at:to] - low)
        at = to
    return hashes, np.diff(np.searchsorted(begin, starts))


def _hashes_of(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    return terms(data, np.array([0, len(data)]))[0]


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``wanted`` in the sorted ``keys``, and which of them are there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return place, keys[place] == wanted


def _statistics(rows: DataFrame, vocabulary: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms in all documents, and documents with each vocabulary term."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(len(vocabulary) + 2, np.int64)
        for _, data, starts in slices(batches):
            hashes, counts = terms(data, starts)
            held[-2] += np.count_nonzero(counts)
            held[-1] += len(hashes)
            place, known = _find(vocabulary, hashes)
            owner = np.repeat(np.arange(len(counts)), counts)[known]
            held += np.bincount(np.unique(owner * len(vocabulary) + place[known]) % max(len(vocabulary), 1),
                                minlength=len(held))
        there = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(there), pa.array(held[there])], ["term", "n"])

    total = np.zeros(len(vocabulary) + 2, np.int64)
    # one row for each term of the block at most
    for term, n in rows.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        total[term] = n
    return int(total[-2]), int(total[-1]), total[:-2]


class _Items:
    """A block of items as weighted terms, ready to be looked up in documents."""

    def __init__(self, texts: list[str]):
        found = [np.unique(_hashes_of(t), return_counts=True) for t in texts]
        self.sizes = np.array([len(h) for h, _ in found], np.int64)
        hashes = np.concatenate([h for h, _ in found])
        self.vocabulary, self.term = np.unique(hashes, return_inverse=True)
        self.weight = np.concatenate([n for _, n in found])
        self.first = np.cumsum(self.sizes) - self.sizes

    def weigh(self, n_docs: int, n_having: np.ndarray) -> None:
        rarity = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in n_having]
        self.weight = self.weight * np.array(rarity, np.int64)[self.term]

    def lookup(self, a: int, b: int) -> np.ndarray:
        """Weights of items ``a`` to ``b`` by bucket."""
        table = np.zeros((BUCKETS, b - a))
        part = slice(self.first[a], self.first[a] + self.sizes[a:b].sum())
        item = np.repeat(np.arange(b - a), self.sizes[a:b])
        np.add.at(table, (_bucket(self.vocabulary[self.term[part]]), item), self.weight[part])
        return table


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(24)).astype(np.int64) % BUCKETS


class _Slice:
    """The impacts of a slice of documents: as sketches, and exact for the items' terms."""

    def __init__(self, hashes: np.ndarray, counts: np.ndarray, vocabulary: np.ndarray, n_docs: int, n_terms: int):
        # in plain Python, as the product passes 64 bits in a large corpus
        damping = 8 * np.array([25 + 75 * n * n_docs // n_terms for n in counts.tolist()], np.int64)
        owner = np.repeat(np.arange(len(counts)), counts)
        # text number and 44 bits of the hash; two terms that share them only raise a bound
        pairs, times = np.unique((owner.astype(np.uint64) << np.uint64(44)) | (hashes >> np.uint64(20)), return_counts=True)
        text = (pairs >> np.uint64(44)).astype(np.int64)
        self.sketches = np.zeros((len(counts), BUCKETS))
        np.maximum.at(self.sketches, (text, _bucket(pairs << np.uint64(20))), _IMPACT * times // (1000 * times + damping[text]))
        place, known = _find(vocabulary, hashes)
        self.width = len(vocabulary)
        self.keys, times = np.unique(owner[known] * self.width + place[known], return_counts=True)
        self.impacts = _IMPACT * times // (1000 * times + damping[self.keys // max(self.width, 1)])

    def scores(self, text: np.ndarray, item: np.ndarray, items: _Items) -> np.ndarray:
        """Exact scores of pairs of a document and an item."""
        size = items.sizes[item]
        start = np.cumsum(size) - size
        entry = np.arange(size.sum()) + np.repeat(items.first[item] - start, size)
        place, known = _find(self.keys, np.repeat(text, size) * self.width + items.term[entry])
        parts = np.zeros(len(entry), np.int64)
        parts[known] = items.weight[entry[known]] * self.impacts[place[known]]
        return np.add.reduceat(parts, start)


class _Best:
    """The best ``k`` documents of each item so far."""

    def __init__(self, n_items: int, k: int):
        self.k = k
        self.rows: list[list[tuple]] = [[] for _ in range(n_items)]
        #: The score a document needs to be listed.
        self.least = np.ones(n_items, np.int64)

    def add(self, item: np.ndarray, score: np.ndarray, text: np.ndarray, ids: list) -> None:
        good = score >= self.least[item]
        for q, s, d in zip(item[good].tolist(), score[good].tolist(), text[good].tolist()):
            self.rows[q].append((-s, ids[d] is None, ids[d]))
        for q in np.unique(item[good]).tolist():
            self.rows[q] = sorted(self.rows[q], key=lambda r: r[:2] if r[1] else r)[:self.k]
            if len(self.rows[q]) == self.k:
                self.least[q] = -self.rows[q][-1][0]


def _rescore(found: _Slice, items: _Items, best: _Best, ids: list) -> None:
    """Score pairs exactly in descending order of their bounds until no bound is high enough."""
    for a in range(0, len(items.sizes), _ITEMS):
        b = min(a + _ITEMS, len(items.sizes))
        # sums of whole numbers below 2**53, so the bounds are exact
        bounds = found.sketches @ items.lookup(a, b)
        text, item = np.nonzero(bounds >= best.least[a:b])
        bound, item = bounds[text, item], item + a
        order = np.lexsort((-bound, item))
        text, item, bound = text[order], item[order], bound[order]
        step = _FIRST_PAIRS
        while len(text):
            first = np.searchsorted(item, item)
            now = np.arange(len(item)) - first < step
            best.add(item[now], found.scores(text[now], item[now], items), text[now], ids)
            left = ~now & (bound >= best.least[item])
            text, item, bound, step = text[left], item[left], bound[left], 2 * step


def _search_block(rows: DataFrame, block: list, k: int, columns: str) -> DataFrame:
    items = _Items([text for _, text in block])
    n_docs, n_terms, n_having = _statistics(rows, items.vocabulary)
    items.weigh(n_docs, n_having)
    types = [f.dataType for f in rows.sparkSession.createDataFrame([], columns).schema]
    arrow = [_arrow_type(t) for t in types]
    names = [c.split()[0] for c in columns.split(", ")]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(len(block), k)
        few = (batch.slice(i, _SKETCHED) for batch in batches for i in range(0, batch.num_rows, _SKETCHED))
        for batch, data, starts in slices(few):
            hashes, counts = terms(data, starts)
            some = counts > 0
            if some.any():
                ids = batch.column(0).filter(pa.array(some)).to_pylist()
                _rescore(_Slice(hashes, counts[some], items.vocabulary, n_docs, n_terms), items, best, ids)
        out = [(q, block[q][0], r[2], -r[0]) for q, listed in enumerate(best.rows) for r in listed]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], t) for i, t in enumerate(arrow)], names)

    return rows.mapInArrow(search, columns)


def _arrow_type(kind) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(kind)


def search(docs: DataFrame, items: DataFrame, k: int = TOP, id_column: str = "doc_id", text_column: str = "text",
           item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``k`` best documents of each item with a score above 0: item id, rank, id, score."""
    rows = docs.select(F.col(id_column).alias("_id"), text_of(text_column).alias("_text"))
    wanted = items.select(F.col(item_id).alias("_item"), F.col(item_text).alias("_text")).filter("_text <> ''").distinct()
    size = wanted.agg(F.sum(F.octet_length("_text"))).first()[0] or 0
    blocks = max(1, -(-size // BLOCK_BYTES))
    columns = (f"_query int, _item {wanted.schema['_item'].dataType.simpleString()}, "
               f"_id {rows.schema['_id'].dataType.simpleString()}, score long")
    found = None
    for number in range(blocks):
        block = wanted.filter(F.pmod(F.xxhash64("_text"), F.lit(blocks)) == number).collect()
        if block:
            part = _search_block(rows, [tuple(r) for r in block], k, columns).withColumn("_block", F.lit(number))
            found = part if found is None else found.union(part)
    if found is None:
        found = docs.sparkSession.createDataFrame([], columns + ", _block int")
    order = Window.partitionBy("_block", "_query").orderBy(F.desc("score"), F.asc_nulls_last("_id"))
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        F.col("_item").alias(item_id), "rank", F.col("_id").alias(id_column), "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents most like each benchmark item, to find leaked test questions."""
    return search(documents(spark, data_dir), spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet"))
