"""Quality rules: compression bands over whole texts and fixed chunks.

Natural text compresses by a ratio that depends mostly on its length. Text made from a pattern lies
above that band; random strings, keys and encoded data lie below it. Each text is compressed whole
with zstandard and judged by the limits for its length. Each chunk of ``CHUNK_BYTES`` is
compressed too, which finds bad stretches that a long text would hide; the last chunk ends with the text. A text is rejected when
its own ratio, or those of over ``MAX_BAD_CHUNKS`` of its chunks, leave their band.

A base rule comes first: texts under 20 words fail, and so do texts with over 30% of their words
in 8-word windows that occur twice or more. Null texts count as empty and fail.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguelens.llm.common import documents, text_of
from leaguelens.llm.hashing import slices, words

#: UTF-8 bytes, and the lowest and highest ratio of natural text of that length at level 3: articles,
#: manuals and release notes in over 30 languages, with a margin. Scripts of three bytes a letter
#: reach the highest ratios. Limits between two lengths follow the logarithm of the length.
BANDS = [
    (128, 0.90, 2.00), (256, 1.00, 2.70), (512, 1.05, 3.50), (1024, 1.27, 4.00), (2048, 1.36, 4.40),
    (4096, 1.60, 4.80), (8192, 1.65, 5.20), (16384, 1.70, 5.60), (65536, 1.75, 6.20), (1 << 20, 1.80, 7.00),
]
CHUNK_BYTES = 4096
MAX_BAD_CHUNKS = 0.25
MIN_WORDS = 20
WINDOW = 8

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_FIELDS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "base_failed boolean, kept boolean, ratio double")


def _in_band(ratio: np.ndarray, length: np.ndarray) -> np.ndarray:
    size, low, high = (np.array(x, float) for x in zip(*BANDS))
    at = np.log2(np.maximum(length, 1))
    return (ratio >= np.interp(at, np.log2(size), low)) & (ratio <= np.interp(at, np.log2(size), high))


def _per_text(flags: np.ndarray, starts: np.ndarray) -> np.ndarray:
    total = np.append(0, np.cumsum(flags))
    return total[starts[1:]] - total[starts[:-1]]


def _repeated_words(found) -> np.ndarray:
    """Per text, the words that lie in a window which occurs twice or more in the text."""
    place, window = found.runs(WINDOW)
    owner = found.owner
    # one key per text and window, so that windows of different texts stay apart
    key = window ^ (owner[place].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    order = np.argsort(key)
    same = key[order][1:] == key[order][:-1]
    twice = place[order[np.append(same, False) | np.append(False, same)]] if len(key) else place
    edge = np.zeros(len(owner) + 1, np.int64)
    np.add.at(edge, twice, 1)
    np.add.at(edge, twice + WINDOW, -1)
    return np.bincount(owner[np.cumsum(edge[:-1]) > 0], minlength=len(found.counts))


def _repeated_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
    return len(lines) - len(set(lines))


def _ratios(text: bytes, compressor: zstandard.ZstdCompressor) -> tuple[float, float]:
    """The ratio of the whole text, and the share of its chunks outside their band."""
    whole = len(text) / len(compressor.compress(text))
    if len(text) < CHUNK_BYTES:
        return whole, 0.0
    last = len(text) - CHUNK_BYTES
    chunks = [*range(0, last, CHUNK_BYTES), last]
    each = np.array([CHUNK_BYTES / len(compressor.compress(text[i:i + CHUNK_BYTES])) for i in chunks])
    return whole, 1 - _in_band(each, np.full(len(each), CHUNK_BYTES)).mean()


def judge_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id, the counts behind the base rule, both verdicts and the ratio."""
    rows = docs.select(F.col(id_column), text_of(text_column).alias("_text"))
    kind = rows.schema[0].dataType.simpleString()
    names = [id_column, *(f.split()[0] for f in _FIELDS.split(", "))]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=3)
        for batch, data, starts in slices(batches):
            found = words(data, starts)
            n = found.counts
            inside = np.append(0, np.cumsum(~np.isin(data, list(b" \t\n\v\f\r")) & (data & 0xC0 != 0x80)))
            texts = batch.column(1).to_pylist()
            repeated = _repeated_words(found)
            failed = (n < MIN_WORDS) | (100 * repeated > 30 * n)
            raw = data.tobytes()
            ratio, bad = np.array([_ratios(raw[a:b], compressor) for a, b in zip(starts[:-1], starts[1:])]).T
            kept = ~failed & _in_band(ratio, np.diff(starts)) & (bad <= MAX_BAD_CHUNKS)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(n, pa.int64()), pa.array(inside[starts[1:]] - inside[starts[:-1]], pa.int64()),
                pa.array(_per_text(_SYMBOLS[data], starts), pa.int64()),
                pa.array(list(map(_repeated_lines, texts)), pa.int64()), pa.array(repeated, pa.int64()),
                pa.array(failed), pa.array(kept), pa.array(ratio)], names)

    return rows.mapInArrow(judge, f"`{id_column}` {kind}, {_FIELDS}")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdicts for all documents."""
    return judge_documents(documents(spark, data_dir))
