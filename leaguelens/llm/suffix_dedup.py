"""Repeated passages: bytes covered by a string of ``LENGTH`` bytes that starts elsewhere too.

The index is a sparse suffix array. Of all suffixes it holds the starts of *anchors*: the
``ANCHOR`` bytes with the smallest hash within a window of ``LENGTH`` bytes. Equal windows choose
equal anchors, so no long match is lost though only about one suffix in 170 is held. Suffixes
are sorted by the hash of their anchor, which puts equal beginnings side by side. An entry stands
for the run of windows that share its anchor.

Documents arrive in batches. A new batch gets its own array, which is merge-scanned against the
levels of the index for anchors that both have. It then becomes a level itself; two levels of
equal size merge into one of double size, so a suffix is rewritten a logarithmic number of times.

Matched runs are settled exactly. Runs whose whole strings are equal are covered. Where strings
only overlap, as at the ends of a match, every window is hashed and compared.

Texts are taken as UTF-8 bytes, null as empty; matches never cross documents. Ids must be unique
for texts to be told apart; a row without an id stays as it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguelens.llm.common import documents, mark_ids, stash, text_of
from leaguelens.llm.fragments import repeated_hashes
from leaguelens.llm.hashing import RollingHash, slices

LENGTH = 400
ANCHOR = 64
BATCHES = 4
#: Tasks that entries with the same string are dealt to, as one common passage may fill most of them.
SALTS = 8


def _smallest_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each value and the ``width - 1`` after it, from minima within blocks."""
    n = len(values)
    blocks = np.full(-(-n // width) * width + width, np.iinfo(np.uint64).max, np.uint64)
    blocks[:n] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def anchored_runs(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows with one anchor: text, first window's place in the text,
    number of windows, hash of the anchor, and hash of the run's whole string."""
    none = np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return none, none, none, none, none
    rolling = RollingHash(data)
    values = rolling.windows(ANCHOR)
    anchor = _smallest_ahead(values, LENGTH - ANCHOR + 1)[:len(data) - LENGTH + 1]
    owner = np.repeat(np.arange(len(starts) - 1), np.diff(starts))[:len(anchor)]
    valid = np.arange(len(anchor)) + LENGTH <= starts[1:][owner]
    # after the window that starts with its anchor, even an equal anchor is another one
    passed = values[:len(anchor) - 1] == anchor[:-1]
    change = np.append(True, (anchor[1:] != anchor[:-1]) | passed | (owner[1:] != owner[:-1]) | ~valid[:-1])
    first = np.flatnonzero(change & valid)
    # a run ends where the next one starts or where its text has no more windows
    stop = np.minimum(np.append(first[1:], len(anchor)), starts[1:][owner[first]] - LENGTH + 1)
    return (owner[first], first - starts[:-1][owner[first]], stop - first,
            anchor[first].view(np.int64), rolling.of(first, stop + LENGTH - 1).view(np.int64))


def suffix_array(rows: DataFrame) -> DataFrame:
    """The entries of one batch (``_id, _text``) for the sparse suffix array."""
    kind = rows.schema["_id"].dataType.simpleString()
    names = ["_id", "start", "windows", "anchor", "content"]

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, starts in slices(batches):
            owner, *fields = anchored_runs(data, starts)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owner)), *map(pa.array, fields)], names)

    return rows.mapInArrow(index, f"_id {kind}, start long, windows long, anchor long, content long")


def _sorted(entries: DataFrame) -> DataFrame:
    """Write entries sorted by anchor; those of a very frequent anchor are spread over tasks."""
    return stash(entries.hint("rebalance", "anchor").sortWithinPartitions("anchor"))


class SuffixIndex:
    """Levels of suffix arrays, and the anchors found in more than one place so far."""

    def __init__(self) -> None:
        self.levels: list[tuple[int, DataFrame]] = []
        self.matched: list[DataFrame] = []

    def add(self, rows: DataFrame) -> None:
        """Index a batch: match it with itself and with every level, then merge equal levels."""
        new, size = _sorted(suffix_array(rows)), 1
        keys = stash(new.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")))
        self.matched.append(keys.filter("n > 1").select("anchor"))
        self.matched += [keys.select("anchor").join(level, "anchor", "left_semi") for _, level in self.levels]
        while self.levels and self.levels[-1][0] == size:
            size, new = 2 * size, _sorted(self.levels.pop()[1].union(new))
        self.levels.append((size, new))

    def matches(self) -> DataFrame:
        """All entries whose anchor lies in several places."""
        entries, matched = self.levels[0][1], self.matched[0]
        for _, level in self.levels[1:]:
            entries = entries.union(level)
        for more in self.matched[1:]:
            matched = matched.union(more)
        return entries.join(stash(matched.distinct()), "anchor", "left_semi")


def _repeated_windows(rows: DataFrame) -> DataFrame:
    """Of the runs listed in ``_runs``, the windows that occur twice or more, as stretches of
    window starts: ``_id, start, windows``."""
    kind = rows.schema["_id"].dataType.simpleString()

    def expand(batch: pa.RecordBatch, data: np.ndarray, starts: np.ndarray):
        runs = batch.column(2)
        flat = runs.flatten()
        text = np.repeat(np.arange(batch.num_rows), pa.compute.list_value_length(runs).to_numpy())
        first, count = (flat.field(k).to_numpy().astype(np.int64) for k in (0, 1))
        run = np.repeat(np.arange(len(first)), count)
        place = np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count)
        at = (first + starts[text])[run] + place
        facts = pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(text)), pa.array(first), pa.array(count)],
                                           ["_id", "start", "windows"])
        return RollingHash(data).of(at, at + LENGTH), np.arange(len(at)), facts

    def finish(facts: pa.RecordBatch, owners: np.ndarray) -> pa.RecordBatch:
        first, count = facts.column(1).to_numpy(), facts.column(2).to_numpy()
        hit = np.zeros(count.sum(), bool)
        hit[owners] = True
        run = np.repeat(np.arange(len(first)), count)
        edge = np.append(True, (run[1:] != run[:-1]) | (hit[1:] != hit[:-1]))[:len(hit)]
        begin = np.flatnonzero(edge)
        length = np.diff(np.append(begin, len(hit)))
        begin, length = begin[hit[begin]], length[hit[begin]]
        of = run[begin]
        start = first[of] + begin - (np.cumsum(count) - count)[of]
        return pa.RecordBatch.from_arrays([facts.column(0).take(pa.array(of)), pa.array(start), pa.array(length)],
                                          ["_id", "start", "windows"])

    return repeated_hashes(rows, expand, finish, f"_id {kind}, start long, windows long", exact=True)


def _with_runs(rows: DataFrame, runs: DataFrame, how: str) -> DataFrame:
    """Join each document with the list of its runs, in order: windows are numbered by it, so the
    list must come out the same when a lost task runs again. Texts without runs aren't shuffled."""
    listed = stash(runs.groupBy(F.col("_id").alias("_of")).agg(F.sort_array(F.collect_list(F.struct("start", "windows"))).alias("_runs")))
    marked = mark_ids(rows, listed.select(F.col("_of").alias("_id")))
    joined = marked.filter("_hit").join(listed, F.col("_id") == F.col("_of"), how).select("_id", "_text", "_runs")
    if how == "inner":
        return joined
    return joined.unionByName(marked.filter("NOT _hit").select("_id", "_text", F.lit(None).cast(listed.schema["_runs"].dataType).alias("_runs")))


def repeated_runs(rows: DataFrame, batches: int = BATCHES) -> DataFrame:
    """``_id, start, windows``: all starts of windows that occur elsewhere too."""
    index = SuffixIndex()
    for k in range(batches):
        index.add(rows.filter(F.pmod(F.xxhash64("_id"), F.lit(batches)) == k))
    found = stash(index.matches())
    strings = ["anchor", "content", "windows"]
    distinct = stash(found.groupBy(*strings).agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("_id", "start")).alias("at")))
    salt = F.pmod(F.xxhash64("_id", "start"), F.lit(SALTS)).cast("int").alias("salt")
    repeated = distinct.filter("n > 1").select(*strings, F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    equal = found.select("*", salt).join(repeated, [*strings, "salt"], "left_semi").select("_id", "start", "windows")
    several = distinct.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("anchor")
    unsettled = distinct.join(several, "anchor", "left_semi").select("at._id", "at.start", "windows")
    return equal.union(_repeated_windows(_with_runs(rows, unsettled, "inner")))


def _remove(text: bytes, runs: list[dict] | None) -> tuple[int, bytes]:
    """Number of removed stretches, and what is left."""
    if not runs:
        return 0, text
    spans, kept, end = 0, [], 0
    for start, windows in sorted((r["start"], r["windows"]) for r in runs):
        if start > end or not spans:
            spans += 1
            kept.append(text[end:start])
        end = max(end, start + windows + LENGTH - 1)
    return spans, b"".join(kept) + text[end:]


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                             batches: int = BATCHES) -> DataFrame:
    """One row per document: id, n_bytes before, n_removed, n_spans (removed stretches), and the
    bytes that stay as ``kept``."""
    rows = docs.select(F.col(id_column).alias("_id"), text_of(text_column).alias("_text"))
    joined = _with_runs(rows, repeated_runs(rows, batches), "left")
    kind = rows.schema["_id"].dataType.simpleString()
    names = [id_column, "n_bytes", "n_removed", "n_spans", "kept"]

    def remove(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, starts in slices(parts):
            raw = data.tobytes()
            out = [_remove(raw[a:b], runs) for a, b, runs in zip(starts[:-1], starts[1:], batch.column(2).to_pylist())]
            size = np.diff(starts)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(size), pa.array(size - np.array([len(k) for _, k in out], np.int64)),
                pa.array([s for s, _ in out], pa.int64()), pa.array([k for _, k in out], pa.binary())], names)

    return joined.mapInArrow(remove, f"`{id_column}` {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages removed from all documents, with a digest of what stays."""
    return remove_repeated_passages(documents(spark, data_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
