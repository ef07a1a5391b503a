"""Language-model scores by cross-entropy difference.

Two word-pair models of the same order, smoothing and vocabulary are counted: one on target
texts, one on the whole corpus as background. A document's score is the mean, over its words, of
the background model's loss minus the target model's: high for texts that look more like the
target than like the corpus at large.

The chance of a word after another is ``(pairs + ALPHA) / (contexts + ALPHA * vocabulary)``, where the
vocabulary is the number of different words in the corpus. Each document is scored without its own
counts: otherwise a target text would look good to the very model that it helped to build. Background
counts are scaled to the size of the target texts, so that smoothing weighs the same
in both models and a pair that hardly occurs anywhere speaks for neither.

The counts cover every word of every text and grow with the corpus, so no task holds a whole
model. Pairs and contexts are dealt out by hash. Each task counts its share of them and returns
what they add to the losses of the documents that have them; the shares are summed by document.
A pair travels once per slice of the input however often it occurs there.

Null and empty texts have no words and score null. Without target texts both models give every
word the same chance and scores are 0. Ids should be unique; rows without an id are never targets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguelens.llm.common import documents, text_of
from leaguelens.llm.hashing import mix, slices, words

#: Count that every word has after every other one to begin with.
ALPHA = 0.1
#: Bits of a hash that aren't sent. Of 10**12 different pairs, one in 70 would share its count.
_SPARE = np.uint64(18)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_SENT = "part int, slice long, size int, hashes binary, sharers binary, owners binary, times binary, targets binary"
_NAMES = ["part", "slice", "size", "hashes", "sharers", "owners", "times", "targets"]


def _small(values: np.ndarray) -> bytes:
    """Non-negative numbers in as few bytes each as the largest needs: first the lowest byte of
    all, then the next one. High bytes are mostly zero and vanish when shuffle files are compressed."""
    width = max(1, -(-int(values.max(initial=0)).bit_length() // 8))
    return values.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _numbers(blob: bytes, n: int) -> np.ndarray:
    """The ``n`` numbers that ``_small`` packed."""
    out = np.zeros((n, 8), np.uint8)
    out[:, :len(blob) // n] = np.frombuffer(blob, np.uint8).reshape(-1, n).T
    return out.view("<i8").ravel()


def _grams(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash (47 bits) and owner of each word pair and each context; the lowest bit tells contexts."""
    found = words(data, starts)
    before = np.append(np.uint64(0), found.hashes)[:len(found.hashes)]
    before[found.first[found.counts > 0]] = 0
    pairs, contexts = mix(before * _FACTOR + found.hashes), mix(before + _FACTOR)
    hashes = (np.concatenate([pairs, contexts]) >> _SPARE).astype(np.int64) * 2
    hashes[len(pairs):] += 1
    return hashes, np.tile(found.owner, 2)


def _sender(parts: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch, data, starts in slices(batches):
            hashes, owners = _grams(data, starts)
            order = np.argsort(hashes, kind="stable")
            hashes, owners = hashes[order], owners[order]
            new_hash = np.append(True, hashes[1:] != hashes[:-1])[:len(hashes)]
            entry = np.flatnonzero(new_hash | np.append(True, owners[1:] != owners[:-1])[:len(hashes)])
            times, owners = np.diff(np.append(entry, len(hashes))), owners[entry]
            first = np.flatnonzero(new_hash[entry])
            hashes, sharers = hashes[entry][first], np.diff(np.append(first, len(entry)))
            part = ((hashes >> 15) * parts) >> 32
            cut = np.searchsorted(part, np.arange(parts + 1))
            at = np.append(first, len(entry))[cut]
            targets = np.packbits(batch.column(2).to_numpy(zero_copy_only=False).astype(bool)).tobytes()
            rows = [(p, number, b - a, _small(np.diff(hashes[a:b], prepend=0)), _small(sharers[a:b]),
                     _small(owners[c:d]), _small(times[c:d]), targets)
                    for p, (a, b, c, d) in enumerate(zip(cut[:-1], cut[1:], at[:-1], at[1:])) if b > a]
            # the documents of the slice go along to where their losses are summed
            facts = pa.RecordBatch.from_arrays([batch.column(0)], ["id"])
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, facts.schema) as writer:
                writer.write_batch(facts)
            rows.append((number % parts, number, None, None, None, None, None, sink.getvalue().to_pybytes()))
            types = [pa.int32(), pa.int64(), pa.int32(), *[pa.binary()] * 5]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], _NAMES)
            number += 1

    return send


def _vocabulary(rows: DataFrame) -> int:
    """The number of different words in all texts, from a sketch that is right within a few percent."""
    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, starts in slices(batches):
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(words(data, starts).hashes).view(np.int64))], ["word"])

    return rows.mapInArrow(distinct, "word long").agg(F.approx_count_distinct("word", 0.02)).first()[0]


def _counter(scale: float, vocabulary: int):
    """Count the pairs and contexts of a part in both models, and return their logarithms summed
    by document, without the document's own counts: in ``hashes`` for the background, in ``sharers``
    for the target."""
    smoothing = np.array([ALPHA, ALPHA * vocabulary])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, counts = [], []
        for batch in batches:
            facts = batch.filter(batch.column(2).is_null())
            if facts.num_rows:
                yield facts
            for part, number, size, hashes, sharers, owners, times, targets in zip(*(c.to_pylist() for c in batch.columns)):
                if size is None:
                    continue
                hashes, entries = np.cumsum(_numbers(hashes, size)), _numbers(sharers, size)
                n = int(entries.sum())
                start, each = np.cumsum(entries) - entries, _numbers(times, n)
                good = np.unpackbits(np.frombuffer(targets, np.uint8))[_numbers(owners, n)]
                counts.append((hashes, np.add.reduceat(each, start), np.add.reduceat(each * good, start)))
                held.append((part, number, sharers, owners, times, size, n, targets))
        if not held:
            return
        hashes, place = np.unique(np.concatenate([c[0] for c in counts]), return_inverse=True)
        totals = [np.bincount(place, np.concatenate([c[model] for c in counts])) for model in (1, 2)]
        at = 0
        for part, number, sharers, owners, times, size, n, targets in held:
            mine, at = np.repeat(place[at:at + size], _numbers(sharers, size)), at + size
            owner, each = _numbers(owners, n), _numbers(times, n)
            good = np.unpackbits(np.frombuffer(targets, np.uint8))[owner]
            context = hashes[mine] % 2
            # a context's logarithm is taken off
            weight = np.where(context, -each, each)
            there = np.flatnonzero(np.bincount(owner))
            sums = [np.bincount(owner, weight * np.log((total[mine] - own) * factor + smoothing[context]))[there].astype(np.float32).tobytes()
                    for total, own, factor in ((totals[0], each, scale), (totals[1], each * good, 1.0))]
            counted = np.bincount(owner, context * each)[there]
            yield pa.RecordBatch.from_arrays([
                pa.array([part], pa.int32()), pa.array([number], pa.int64()), pa.array([size], pa.int32()), *(pa.array([x], pa.binary()) for x in (
                    *sums, there.astype(np.uint32).tobytes(), counted.astype(np.uint32).tobytes(), None))], _NAMES)

    return count


def _scores(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Sum the losses of each slice's documents; a slice's rows follow each other, its ids first."""
    def done() -> pa.RecordBatch:
        losses = [-total / np.maximum(n, 1) for total in sums]
        return pa.RecordBatch.from_arrays(
            [ids, pa.array(n, pa.int64()), *(pa.array(x, mask=n == 0) for x in (*losses, losses[0] - losses[1]))], names)

    current = None
    for batch in batches:
        for _, number, _, background, target, owners, counted, facts in zip(*(c.to_pylist() for c in batch.columns)):
            if number != current:
                if current is not None:
                    yield done()
                current, ids = number, pa.ipc.open_stream(facts).read_next_batch().column(0)
                n, sums = np.zeros(len(ids), np.int64), np.zeros((2, len(ids)))
                continue
            at = np.frombuffer(owners, np.uint32)
            n[at] += np.frombuffer(counted, np.uint32)
            sums[0, at] += np.frombuffer(background, np.float32)
            sums[1, at] += np.frombuffer(target, np.float32)
    if current is not None:
        yield done()


def score_documents(docs: DataFrame, targets: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id, n_tokens, the loss per word under both models, and score.

    ``targets`` has the ids of the target texts in its column ``id_column``.
    """
    rows = docs.select(F.col(id_column).alias("_id"), text_of(text_column).alias("_text"))
    good = targets.select(F.col(id_column).alias("_good")).distinct()
    # target ids grow with the corpus, so they are merged with the documents and never broadcast
    size = F.octet_length("_text")
    whole, part = (rows.select("_id", size.alias("size")).join(good.hint("merge"), F.col("_id") == F.col("_good"), "left")
                   .agg(F.sum("size"), F.sum(F.when(F.col("_good").isNotNull(), F.col("size")))).first())
    flagged = rows.join(good.hint("merge"), F.col("_id") == F.col("_good"), "left").select(
        "_id", "_text", F.col("_good").isNotNull().alias("_target"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    names = [id_column, "n_tokens", "background_loss", "target_loss", "score"]
    kind = rows.schema["_id"].dataType.simpleString()
    return (flagged.mapInArrow(_sender(parts), _SENT)
            .repartitionById(parts, "part").mapInArrow(_counter((part or 0) / (whole or 1), _vocabulary(rows)), _SENT)
            .repartition("slice").sortWithinPartitions("slice", F.col("targets").isNull(), "part")
            .mapInArrow(lambda batches: _scores(batches, names),
                        f"`{id_column}` {kind}, n_tokens long, background_loss double, target_loss double, score double"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents; the target are those labelled as good."""
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    return score_documents(documents(spark, data_dir), labels.filter("quality = 1"))
