"""Alignment of two tokenizers' tokens over the same texts.

Both vocabularies cut the same bytes, a space followed by the text, in different places. Tokens that
share bytes are *linked*; the places where both sides end a token cut them into *groups*, the
smallest stretches that both spell in whole tokens. Such tables tell which tokens mean the same in
both vocabularies, for instance to carry embeddings or token-level scores over to another model.

Each batch of texts is aligned with two as-of joins keyed by document: every token start finds the
other side's token that covers it. Two tokens overlap exactly if one starts within the other, so
the union of both directions holds every link once.

Links are counted over the whole corpus by pair of token ids. Slices of the input send each of their
pairs once with its number of links, and get the corpus-wide counts back, so the counts may outgrow
any task. A slice's documents then sum what belongs to them.

Texts that are null, empty, or not spelled back exactly by both sides have no tokens: their counts
are 0 and their groups are empty. Ids may be null or repeated, every row stands for itself, and
other columns may have any name. A text's tokens are held at once, about 150 bytes for each byte
of the text.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguelens.llm.common import documents, stash, text_of
from leaguelens.llm.hashing import slices

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
#: How byte-level vocabularies of this kind split a text before they merge bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LONG_SPACE = re.compile(r"\s{5000}")
_SPACED_WORD = re.compile(r" +[^ ]*")
#: Distinct words that a task remembers before it starts afresh.
MAX_WORDS = 400_000
#: Text bytes that are aligned at a time; a longer text is a slice of its own.
SLICE_BYTES = 1_000_000
_COUNTS = ("n_a", "n_b", "n_groups", "n_links")


class ByteTokens:
    """A byte-level vocabulary, read from the tokenizers library's JSON."""

    def __init__(self, content: bytes):
        import tiktoken
        from tokenizers import Tokenizer

        spec = json.loads(content)
        own = {*range(33, 127), *range(161, 173), *range(174, 256)}
        free = iter(range(256, 512))
        letters = {chr(b if b in own else next(free)): b for b in range(256)}
        special = {t["content"] for t in spec["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self.spelled = [b""] * (max(ranks.values()) + 1)
        for spelled, i in ranks.items():
            self.spelled[i] = spelled
        self.fast = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.steady = Tokenizer.from_str(content.decode())
        self.steady.encode_special_tokens = True
        self.steady.no_truncation()
        self.steady.no_padding()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of a space and each text, which such tokens always spell exactly. Both libraries give
        the same ids; the faster one fails on very long white space."""
        return [np.array(self.steady.encode(" " + t, add_special_tokens=False).ids) if _LONG_SPACE.search(t)
                else self.fast.encode_to_numpy(" " + t, disallowed_special=()) for t in texts]


class PieceTokens:
    """A sentencepiece vocabulary, which puts a space before each text itself."""

    def __init__(self, content: bytes):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=content)
        self.spelled = [bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()
                        for i, piece in enumerate(map(self.model.id_to_piece, range(self.model.get_piece_size())))]
        if any(b" " in piece.lstrip(b" ") for piece in self.spelled):
            raise ValueError("pieces that reach over a space between words are not supported")
        self.known: dict[str, bytes | None] = {}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text; none where the model changes the text and so can't spell it.

        No piece goes on after a word, so each distinct word with the spaces before it is encoded
        once. The model itself adds the first of these spaces.
        """
        if len(self.known) > MAX_WORDS:
            self.known = {}
        split = [_SPACED_WORD.findall(" " + text) for text in texts]
        new = list(set().union(*split).difference(self.known))
        for word, ids in zip(new, self.model.encode([word[1:] for word in new], num_threads=1)):
            ids = ids or [self.model.piece_to_id("▁")]
            exact = b"".join(map(self.spelled.__getitem__, ids)) == word.encode()
            self.known[word] = np.array(ids, np.int32).tobytes() if exact else None
        found = [list(map(self.known.__getitem__, words)) for words in split]
        return [np.frombuffer(b"" if None in ids else b"".join(ids), np.int32) for ids in found]


@lru_cache(maxsize=4)
def _loaded(kind: type, content: bytes):
    return kind(content)


class _Side:
    """The tokens of a slice of texts in one vocabulary, at their places in the joined bytes."""

    def __init__(self, spelled: list[bytes], ids: list[np.ndarray]):
        lengths = np.array([len(s) for s in spelled], np.int64)
        self.vocabulary = len(spelled)
        self.text = np.repeat(np.arange(len(ids)), [len(i) for i in ids])
        self.ids = np.concatenate(ids).astype(np.int64)
        self.end = np.cumsum(lengths[self.ids])
        self.start = self.end - lengths[self.ids]

    def covering(self, other: _Side) -> np.ndarray:
        """For each start on this side, the number of the other side's token that covers it."""
        left = pd.DataFrame({"start": self.start, "text": self.text})
        right = pd.DataFrame({"start": other.start, "text": other.text, "token": np.arange(len(other.ids))})
        return pd.merge_asof(left, right, on="start", by="text")["token"].to_numpy(np.int64)


def _last(group: np.ndarray) -> np.ndarray:
    return np.append(group[1:] != group[:-1], True)[:len(group)]


@lru_cache(maxsize=4)
def _marked(most: int) -> np.ndarray:
    """Each id below ``most`` with a comma, then each with a bar, then each with a semicolon."""
    return np.array([f"{i}{mark}" for mark in ",|;" for i in range(most)], object)


def _spell_groups(a: _Side, b: _Side, group_a: np.ndarray, group_b: np.ndarray, n_texts: int) -> list[str]:
    """Per text its groups as ``a1,a2|b1;a3|b2,b3``."""
    most = max(a.vocabulary, b.vocabulary)
    marked = _marked(most)
    parts = np.concatenate([a.ids + _last(group_a) * most, b.ids + _last(group_b) * 2 * most])
    order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
    texts = np.concatenate([a.text, b.text])[order]
    cut = np.searchsorted(texts, np.arange(n_texts + 1))
    parts = marked[parts[order]]
    return ["".join(parts[i:j])[:-1] for i, j in zip(cut[:-1], cut[1:])]


def _align(texts: list[str], one, other) -> tuple[dict[str, list], np.ndarray, np.ndarray]:
    """Facts by text, and each link's text and pair of ids (the second vocabulary's id first)."""
    ids_a, ids_b = one.encode(texts), other.encode(texts)
    for i, text in enumerate(texts):
        if not text or not len(ids_a[i]) or not len(ids_b[i]):
            ids_a[i] = ids_b[i] = np.zeros(0, np.int64)
    a, b = _Side(one.spelled, ids_a), _Side(other.spelled, ids_b)
    n = len(texts)
    forth, back = a.covering(b), b.covering(a)
    # equal starts are found from both sides
    new = a.start[back] != b.start if len(back) else np.zeros(0, bool)
    text = np.concatenate([a.text, b.text[new]])
    pair = np.concatenate([b.ids[forth] << 32 | a.ids, b.ids[new] << 32 | a.ids[back[new]]])
    ends = np.intersect1d(a.end, b.end, assume_unique=True)
    group_a, group_b = np.searchsorted(ends, a.end), np.searchsorted(ends, b.end)
    counts = (a.text, b.text, a.text[np.searchsorted(a.end, ends)], text)
    facts = {name: np.bincount(c, minlength=n) for name, c in zip(_COUNTS, counts)}
    return facts | {"groups": _spell_groups(a, b, group_a, group_b, n)}, text, pair


def _lists(values: np.ndarray, ends: np.ndarray, kind: pa.DataType) -> pa.Array:
    """Rows of values, cut at ``ends``; the first row starts at ``ends[0]``."""
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, kind))


def _aligned_slices(rows: DataFrame, vocabularies: tuple, with_groups: bool) -> DataFrame:
    """Rows of two kinds for each slice of the input. One holds the slice's pairs of ids with their
    links. The others are its texts, each with its facts and which pairs it has how often (``place``
    among the slice's pairs, ``times``), so that no row outgrows its text."""
    from pyspark.sql.pandas.types import to_arrow_type

    kind = to_arrow_type(rows.schema["_id"].dataType)
    schema = pa.schema([("slice", pa.int64()), ("pairs", pa.list_(pa.int64())), ("links", pa.list_(pa.int64())), ("id", kind),
                        *((c, pa.int64()) for c in _COUNTS), ("groups_sha256", pa.string()), ("groups", pa.string()),
                        ("place", pa.list_(pa.int32())), ("times", pa.list_(pa.int32()))])
    sent = [rows.sparkSession.sparkContext.broadcast(content) for _, content in vocabularies]
    kinds = [k for k, _ in vocabularies]

    def rows_of(n: int, values: dict) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(values[f.name], f.type) if f.name in values else pa.nulls(n, f.type) for f in schema],
                                          schema=schema)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one, other = (_loaded(k, s.value) for k, s in zip(kinds, sent))
        number = TaskContext.get().partitionId() << 32
        for batch, _, _ in slices(batches, size=SLICE_BYTES):
            n = batch.num_rows
            facts, text, pair = _align(batch.column(1).to_pylist(), one, other)
            pairs, place, links = np.unique(pair, return_inverse=True, return_counts=True)
            held, times = np.unique(text * len(pairs) + place, return_counts=True)
            ends = np.searchsorted(held, np.arange(n + 1) * len(pairs))
            groups = facts.pop("groups")
            facts["groups_sha256"] = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups]
            if with_groups:
                facts["groups"] = groups
            yield rows_of(1, {"slice": [number], "pairs": _lists(pairs, [0, len(pairs)], pa.int64()),
                              "links": _lists(links, [0, len(pairs)], pa.int64())})
            yield rows_of(n, {"slice": np.full(n, number), "id": batch.column(0), **facts,
                              "place": _lists(held % max(len(pairs), 1), ends, pa.int32()), "times": _lists(times, ends, pa.int32())})
            number += 1

    id_type = rows.schema["_id"].dataType.simpleString()
    counts = ", ".join(f"{c} long" for c in _COUNTS)
    return rows.mapInArrow(align, f"slice long, pairs array<long>, links array<long>, id {id_type}, {counts}, "
                                  "groups_sha256 string, groups string, place array<int>, times array<int>")


def _pair_counts(packs: DataFrame) -> DataFrame:
    """``pair, n, best``: links of each pair of ids, and whether no other pair has more links with
    the second vocabulary's id."""
    each = packs.select(F.inline(F.arrays_zip("pairs", "links"))).groupBy("pairs").agg(F.sum("links").alias("n"))
    each = stash(each.select(F.col("pairs").alias("pair"), F.shiftright("pairs", 32).alias("other"), "n"))
    return each.join(each.groupBy("other").agg(F.max("n").alias("most")), "other").select(
        "pair", "n", (F.col("n") == F.col("most")).alias("best"))


def align_documents(docs: DataFrame, one: tuple[type, str], other: tuple[type, str], id_column: str = "doc_id",
                    text_column: str = "text", with_groups: bool = False) -> DataFrame:
    """One row per document: id, ``n_a`` and ``n_b`` tokens, ``n_groups``, ``n_links``, ``n_best``
    (links whose pair is the most frequent one of its second id), ``count_sum`` (of the links' pairs
    over the corpus), ``groups_sha256``, and the groups themselves if asked for.

    A vocabulary is given by its class and file, which is read once here and travels with the tasks.
    """
    vocabularies = []
    for kind, path in (one, other):
        with open(path, "rb") as f:
            vocabularies.append((kind, f.read()))
    rows = docs.select(F.col(id_column).alias("_id"), text_of(text_column).alias("_text"))
    found = stash(_aligned_slices(rows, tuple(vocabularies), with_groups))
    packs, texts = found.filter("pairs IS NOT NULL"), found.filter("pairs IS NULL").drop("pairs", "links")
    wanted = packs.select("slice", F.posexplode("pairs").alias("at", "pair"))
    known = wanted.join(_pair_counts(packs), "pair").select(F.col("slice").alias("_slice"), "at", "n", "best")
    names = [id_column, *_COUNTS, "n_best", "count_sum", "groups_sha256", *(["groups"] if with_groups else [])]

    def add_up(texts: pa.Table, known: pa.Table) -> pa.Table:
        """The texts of one slice with the sums over their links."""
        place, times = (texts[c].combine_chunks() for c in ("place", "times"))
        ends = np.append(0, np.cumsum(place.value_lengths().to_numpy(zero_copy_only=False), dtype=np.int64))
        place, times = (c.flatten().to_numpy() for c in (place, times))
        sums = []
        for name in ("best", "n"):
            value = np.zeros(known.num_rows, np.int64)
            value[known["at"].to_numpy()] = known[name].to_numpy()
            total = np.append(0, np.cumsum(value[place] * times))
            sums.append(pa.array(total[ends[1:]] - total[ends[:-1]]))
        return pa.Table.from_arrays([texts["id"], *(texts[c] for c in _COUNTS), *sums, texts["groups_sha256"],
                                     *([texts["groups"]] if with_groups else [])], names)

    kind = rows.schema["_id"].dataType.simpleString()
    counts = ", ".join(f"{c} long" for c in (*_COUNTS, "n_best", "count_sum"))
    return texts.groupBy("slice").cogroup(known.groupBy("_slice")).applyInArrow(
        add_up, f"`{id_column}` {kind}, {counts}, groups_sha256 string" + ", groups string" * with_groups)


def aligned_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents aligned between a byte-level and a word-piece vocabulary; the vocabularies'
    folder defaults to TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return align_documents(documents(spark, data_dir), (ByteTokens, os.path.join(folder, BYTE_VOCABULARY)),
                           (PieceTokens, os.path.join(folder, PIECE_VOCABULARY)))
