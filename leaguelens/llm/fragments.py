"""Finding hashes that occur more than once in a corpus, fragment by fragment.

The order of all hashes is cut into fragments. Each task sends its distinct hashes to their
fragments as packed arrays, with the number of the owner that each stands for. A fragment's task
sorts what it gets and returns the owners of hashes that came from several places. What all
fragments return for one slice of the input is put together again. A hash travels once per
slice however often it occurs there, so frequent hashes don't gather in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark import TaskContext
from pyspark.sql import DataFrame

from leaguelens.llm.hashing import slices

_NOBODY = np.uint32(0xFFFFFFFF)
_SENT = "fragment int, slice long, hashes binary, owners binary, facts binary"
_NAMES = ["fragment", "slice", "hashes", "owners", "facts"]

#: (rows, bytes, starts) -> (hashes, their owners, facts about the slice for ``finish``)
Expand = Callable[[pa.RecordBatch, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, pa.RecordBatch]]
#: (facts, owners of repeated hashes) -> result rows
Finish = Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch]


def _pack(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _sender(expand: Expand, fragments: int, kind: type):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch, data, starts in slices(batches):
            hashes, owners, facts = expand(batch, data, starts)
            order = np.argsort(hashes)
            hashes, owners = hashes[order], owners[order].astype(np.uint32)
            same = hashes[1:] == hashes[:-1]
            here = np.append(same, False) | np.append(False, same)
            first = np.append(True, ~same)[:len(hashes)]
            known = np.sort(owners[here])
            sent, owner = hashes[first], np.where(here, _NOBODY, owners)[first]
            fragment = ((sent >> np.uint64(32)) * np.uint64(fragments)) >> np.uint64(32)
            cut = np.searchsorted(fragment, np.arange(fragments + 1))
            rows = []
            for a, b in zip(cut[:-1], cut[1:]):
                by_owner = np.argsort(owner[a:b], kind="stable")  # similar neighbours compress well
                rows.append((sent[a:b][by_owner].astype(kind).tobytes(), owner[a:b][by_owner].tobytes()))
            yield pa.RecordBatch.from_arrays([
                pa.array([*range(fragments), number % fragments], pa.int32()),
                pa.array([number] * (fragments + 1), pa.int64()),
                pa.array([*(r[0] for r in rows), None], pa.binary()),
                pa.array([*(r[1] for r in rows), known.tobytes()], pa.binary()),
                pa.array([None] * fragments + [_pack(facts)], pa.binary())], _NAMES)
            number += 1

    return send


def _matcher(kind: type):
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            facts = batch.filter(pa.compute.is_valid(batch.column(4)))
            if facts.num_rows:
                yield facts
            held += [(s, np.frombuffer(h, kind), o) for s, h, o in
                     zip(*(batch.column(i).to_pylist() for i in (1, 2, 3))) if h]
        if not held:
            return
        hashes = np.concatenate([h for _, h, _ in held])
        order = np.argsort(hashes)
        same = hashes[order][1:] == hashes[order][:-1]
        repeated = np.zeros(len(hashes), bool)
        repeated[order] = np.append(same, False) | np.append(False, same)
        at = 0
        for number, each, owners in held:
            found = np.frombuffer(owners, np.uint32)[repeated[at:at + len(each)]]
            found, at = found[found != _NOBODY], at + len(each)
            if len(found):
                yield pa.RecordBatch.from_arrays([
                    pa.array([0], pa.int32()), pa.array([number], pa.int64()), pa.array([None], pa.binary()),
                    pa.array([found.tobytes()], pa.binary()), pa.array([None], pa.binary())], _NAMES)

    return match


def _gatherer(finish: Finish):
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def done() -> pa.RecordBatch:
            return finish(facts, np.concatenate(owners))

        current, owners, facts = None, [], None
        for batch in batches:
            for number, found, packed in zip(*(batch.column(i).to_pylist() for i in (1, 3, 4))):
                if number != current:
                    if current is not None:
                        yield done()
                    current, owners, facts = number, [], None
                owners.append(np.frombuffer(found, np.uint32))
                if packed is not None:
                    facts = pa.ipc.open_stream(packed).read_all().combine_chunks().to_batches()
                    facts = facts[0] if facts else None
        if current is not None:
            yield done()

    return gather


def repeated_hashes(rows: DataFrame, expand: Expand, finish: Finish, schema: str, exact: bool) -> DataFrame:
    """Run ``expand`` on slices of ``rows`` (id, text, ...), find the hashes that occur twice or
    more in all rows, and hand their owners to ``finish``, slice by slice.

    With ``exact``, all 64 bits are compared. Otherwise 32 bits and the fragment are, so that a
    few hashes in ten thousand may count as repeated though they aren't.
    """
    kind = np.uint64 if exact else np.uint32
    fragments = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (rows.mapInArrow(_sender(expand, fragments, kind), _SENT)
            .repartitionById(fragments, "fragment").mapInArrow(_matcher(kind), _SENT)
            .repartition("slice").sortWithinPartitions("slice").mapInArrow(_gatherer(finish), schema))
