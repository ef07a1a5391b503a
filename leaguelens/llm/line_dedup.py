"""Line deduplication: a long line found in many documents stays in one of them only.

Lines are compared by their key: the line without white space at both ends, with A-Z in lower
case. Keys of at least ``MIN_CHARS`` characters that occur in at least ``MIN_DOCUMENTS``
documents lose all their lines except those in the largest id that has the key.

Two Bloom filters find the few lines worth comparing. Hashes stream through tasks that each own
one segment of both filters: a hash that the once-seen filter already has enters the twice-seen
filter. The twice-seen filter has a fixed size (``FILTER_BITS``) and goes to every task. Only
lines that it suspects are shuffled, to count their documents exactly and to choose the one that
keeps them. A third filter of fixed size marks the documents that lose lines: only
their texts are joined with their lines, all others are finished where they are read. A filter that
fills up lets more through and changes no result.

Null texts count as empty: one empty line. Rows without an id keep all their lines; a document
counts once for a key however often it repeats the line.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguelens.llm.common import documents, mark_ids, stash, text_of
from leaguelens.llm.hashing import slices

MIN_CHARS = 40
MIN_DOCUMENTS = 5
FILTER_BITS = 1 << 27
SEGMENTS = 64
_CELLS = FILTER_BITS // SEGMENTS
_WHITE = b" \t\n\v\f\r"


def line_keys(text: str) -> list[bytes | None]:
    """A 16-byte hash of each line's key, None for lines too short to compare."""
    out: list[bytes | None] = []
    for line in text.split("\n"):
        key = line.strip(_WHITE.decode())
        out.append(xxhash.xxh3_128_digest(key.encode().lower()) if len(key) >= MIN_CHARS else None)
    return out


def _cells(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Segment of each hash, and its two cells in the segment."""
    cell = np.uint64(_CELLS - 1)
    return ((hashes >> np.uint64(58)).astype(np.int64), (hashes & cell).astype(np.int64),
            ((hashes >> np.uint64(29)) & cell).astype(np.int64))


def _first_words(keys: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(keys), np.uint64)[::2]


def _send_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct line hashes of each slice by segment; hashes of two documents are sent twice."""
    for batch, _, _ in slices(batches):
        found = [_first_words(list({k for k in line_keys(t) if k})) for t in batch.column(1).to_pylist()]
        hashes, times = np.unique(np.concatenate(found), return_counts=True)
        for part in (hashes, hashes[times > 1]):
            cut = np.searchsorted(_cells(part)[0], np.arange(SEGMENTS + 1))
            rows = [(s, part[a:b].tobytes()) for s, (a, b) in enumerate(zip(cut[:-1], cut[1:])) if b > a]
            yield pa.RecordBatch.from_arrays([pa.array([s for s, _ in rows], pa.int32()),
                                              pa.array([h for _, h in rows], pa.binary())], ["segment", "cells"])


def _fill_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stream the hashes of this task's segments through both filters; return the second."""
    filters: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for segment, blob in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if segment not in filters:
                filters[segment] = np.zeros(_CELLS, bool), np.zeros(_CELLS, bool)
            once, twice = filters[segment]
            _, a, b = _cells(np.frombuffer(blob, np.uint64))
            seen = once[a] & once[b]
            twice[a[seen]] = twice[b[seen]] = True
            once[a] = once[b] = True
    for segment, (_, twice) in filters.items():
        yield pa.RecordBatch.from_arrays([pa.array([segment], pa.int32()), pa.array([np.packbits(twice).tobytes()])],
                                         ["segment", "cells"])


def _suspects(rows: DataFrame) -> DataFrame:
    """(id, key) once per document for keys that the twice-seen filter has."""
    sent = rows.mapInArrow(_send_hashes, "segment int, cells binary")
    # at most FILTER_BITS bits in all
    filled = sent.repartition(SEGMENTS, "segment").mapInArrow(_fill_filters, "segment int, cells binary").collect()
    shared = rows.sparkSession.sparkContext.broadcast({r.segment: bytes(r.cells) for r in filled})
    kind = rows.schema["_id"].dataType.simpleString()

    def suspect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        twice = np.zeros((SEGMENTS, _CELLS // 8), np.uint8)
        for segment, cells in shared.value.items():
            twice[segment] = np.frombuffer(cells, np.uint8)

        def has(segment: np.ndarray, cell: np.ndarray) -> np.ndarray:
            return (twice[segment, cell >> 3] >> (7 - (cell & 7)).astype(np.uint8)) & 1 == 1

        for batch, _, _ in slices(batches):
            keys = [list({k for k in line_keys(t) if k}) for t in batch.column(1).to_pylist()]
            owner = np.repeat(np.arange(len(keys)), [len(k) for k in keys])
            flat = [k for each in keys for k in each]
            segment, a, b = _cells(_first_words(flat))
            hit = np.flatnonzero(has(segment, a) & has(segment, b))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owner[hit])),
                                              pa.array([flat[i] for i in hit], pa.binary())], ["_id", "key"])

    return rows.mapInArrow(suspect, f"_id {kind}, key binary")


def drop_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id, n_lines before, n_dropped, and ``kept_text``."""
    rows = docs.select(F.col(id_column).alias("_id"), text_of(text_column).alias("_text"))
    suspects = stash(_suspects(rows))
    common = stash(suspects.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.max("_id").alias("last"))
                   .filter(F.col("n") >= MIN_DOCUMENTS).select("key", "last"))
    drops = stash(suspects.join(common, "key").filter(F.col("_id") < F.col("last"))
                  .groupBy(F.col("_id").alias("_drop_id")).agg(F.collect_set("key").alias("_keys")))
    marked = mark_ids(rows, drops.select(F.col("_drop_id").alias("_id")))
    joined = marked.filter("_hit").join(drops, F.col("_id") == F.col("_drop_id"), "left").select("_id", "_text", "_keys").unionByName(
        marked.filter("NOT _hit").select("_id", "_text", F.lit(None).cast("array<binary>").alias("_keys")))
    kind = rows.schema["_id"].dataType.simpleString()

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, _ in slices(batches):
            lines, dropped, kept = [], [], []
            for text, keys in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                gone = set(keys or ())
                left = [line for line, key in zip(text.split("\n"), line_keys(text)) if key not in gone] if gone else None
                lines.append(text.count("\n") + 1)
                dropped.append(0 if left is None else lines[-1] - len(left))
                kept.append(text if left is None else "\n".join(left))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lines, pa.int64()), pa.array(dropped, pa.int64()),
                                              pa.array(kept, pa.string())], [id_column, "n_lines", "n_dropped", "kept_text"])

    return joined.mapInArrow(drop, f"`{id_column}` {kind}, n_lines long, n_dropped long, kept_text string")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines dropped from all documents, with a digest of what stays."""
    return drop_repeated_lines(documents(spark, data_dir)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
