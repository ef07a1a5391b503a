"""Byte-pair encoding with a public vocabulary, and decoding.

The file is that of a word-level BPE tokenizer (``tokenizers`` JSON): white space separates
words, the file's normaliser changes letters, and merges never cross words. Each task therefore
encodes every distinct word once. The words' symbols lie in one array, with an index from each
pair to all its positions. Pairs are merged in ascending rank, each at all its positions at
once, and the neighbours of merged symbols enter the lists of their new pairs.

Ids equal those of the ``tokenizers`` library without added special tokens; strings of special
tokens inside a text become those tokens, as there. Decoding joins the tokens' strings by
spaces, as the library does for a file without a decoder. Null texts count as empty and give
no tokens.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguelens.llm.common import documents, text_of

VOCABULARY = "word_bpe_49k.json"
#: Control characters at which ``str.split`` splits though they are not white space.
_SEPARATORS = regex.compile(r"[\x1c-\x1f]")
_WHITE_SPACE = regex.compile(r"\s+")
#: Distinct words that a task remembers before it starts afresh.
MAX_WORDS = 400_000
#: Words whose symbols are merged together; bounds the arrays of the pair index.
MERGED_WORDS = 200_000
#: Rows that a task returns at a time.
ROWS_OUT = 500


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte: itself where printable in Latin-1,
    otherwise the next free letter from code point 256 on."""
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    free = iter(range(256, 512))
    return [chr(b if b in own else next(free)) for b in range(256)]


def _words(text: str) -> list[str]:
    return [w for w in _WHITE_SPACE.split(text) if w] if _SEPARATORS.search(text) else text.split()


class Encoder:
    """Encodes words with one vocabulary, remembering each distinct word."""

    def __init__(self, spec: str):
        from tokenizers import Tokenizer

        parsed = json.loads(spec)
        model = parsed["model"]
        self.normalise = Tokenizer.from_str(spec).normalizer.normalize_str
        self.words = regex.compile(parsed["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.around_special = regex.compile(
            "(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")
        vocab, self.end = model["vocab"], model["end_of_word_suffix"]
        self.tokens = {i: t for t, i in vocab.items()} | {i: t for t, i in self.special.items()}
        letters = _byte_letters()
        self.inner = np.array([vocab[c] for c in letters], np.int64)
        self.final = np.array([vocab[c + self.end] for c in letters], np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.rank_order = np.argsort(keys)
        self.keys, self.sorted_keys = keys, keys[self.rank_order]
        self.known: dict[str, tuple[str, str]] = {}

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair, -1 where there is none."""
        key = (left << 32) | right
        at = np.minimum(np.searchsorted(self.sorted_keys, key), len(self.sorted_keys) - 1)
        return np.where(self.sorted_keys[at] == key, self.rank_order[at], -1)

    def merge(self, pieces: list[bytes]) -> list[np.ndarray]:
        """Token ids of each piece (the UTF-8 bytes of one normalised word)."""
        if not pieces:
            return []
        length = np.fromiter(map(len, pieces), np.int64, len(pieces))
        stop = np.cumsum(length)
        data = np.frombuffer(b"".join(pieces), np.uint8)
        symbol = self.inner[data]
        symbol[stop - 1] = self.final[data[stop - 1]]
        # one more slot at the end serves as neighbour of words' first and last symbols
        n, symbol = len(symbol), np.append(symbol, -1)
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        after[stop - 1], before[stop - length] = n, n

        index: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def enter(at: np.ndarray) -> None:
            """Add the pairs that start at these positions to the index."""
            rank = self._ranks(symbol[at], symbol[after[at]])
            at, rank = at[rank >= 0], rank[rank >= 0]
            order = np.argsort(rank, kind="stable")
            at, rank = at[order], rank[order]
            cut = np.flatnonzero(np.diff(rank)) + 1
            for r, part in zip(rank[np.append(0, cut)].tolist() if len(rank) else [], np.split(at, cut)):
                if r not in index:
                    index[r] = []
                    heapq.heappush(active, r)
                index[r].append(part)

        enter(np.flatnonzero(after[:n] != n))
        while active:
            rank = heapq.heappop(active)
            lists = index.pop(rank)
            at = np.unique(np.concatenate(lists)) if len(lists) > 1 else lists[0]
            left, right = self.keys[rank] >> 32, self.keys[rank] & 0xFFFFFFFF
            at = at[(symbol[at] == left) & (symbol[after[at]] == right)]
            if left == right and len(at) > 1:  # in a run of equal symbols every second pair merges
                follows = np.append(False, after[at[:-1]] == at[1:])
                place = np.arange(len(at))
                at = at[(place - np.maximum.accumulate(np.where(follows, 0, place))) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            symbol[at], symbol[gone] = self.merged[rank], -1
            after[at] = after[gone]
            inside = at[after[at] != n]
            before[after[inside]] = inside
            enter(np.unique(np.concatenate((inside, before[at][before[at] != n]))))
        kept = np.flatnonzero(symbol[:n] >= 0)
        return np.split(symbol[kept], np.searchsorted(kept, stop[:-1]))

    def learn(self, words: list[str]) -> None:
        """Remember, for each word, its ids and its token strings, each joined by spaces."""
        pieces: list[bytes] = []
        plan: list[tuple[str, list[int | str]]] = []
        for word in words:
            parts: list[int | str] = []
            for text in self.around_special.split(word) if "<" in word else (word,):
                if text in self.special:
                    parts.append(text)
                else:
                    for piece in self.words.findall(self.normalise(text)):
                        parts.append(len(pieces))
                        pieces.append(piece.encode())
            plan.append((word, parts))
        encoded = self.merge(pieces)
        for word, parts in plan:
            ids = [i for p in parts for i in ([self.special[p]] if isinstance(p, str) else encoded[p].tolist())]
            self.known[word] = " ".join(map(str, ids)), " ".join(map(self.tokens.__getitem__, ids))

    def encode(self, texts: list[str]) -> Iterator[tuple[str, str]]:
        """For each text its ids and its decoded text, each joined by spaces."""
        if len(self.known) > MAX_WORDS:
            self.known.clear()
        # all new words are learned together, since each round of merges costs the same for few
        new: set[str] = set()
        for text in texts:
            new.update(_words(text))
        unknown = list(new.difference(self.known))
        for start in range(0, len(unknown), MERGED_WORDS):
            self.learn(unknown[start:start + MERGED_WORDS])
        for text in texts:
            found = [self.known[w] for w in _words(text)]
            yield " ".join([f[0] for f in found if f[0]]), " ".join([f[1] for f in found if f[0]])


@lru_cache(maxsize=1)
def _encoder(spec: str) -> Encoder:
    return Encoder(spec)


def encode_documents(docs: DataFrame, vocabulary_path: str, id_column: str = "doc_id",
                     text_column: str = "text", outputs: tuple[str, ...] = ()) -> DataFrame:
    """One row per document: id, n_tokens, and the SHA-256 of its ids and of its decoded text.

    ``outputs`` may name ``token_ids`` and ``decoded`` for the ids and the decoded text
    themselves. The vocabulary file is read once here and travels with the tasks.
    """
    with open(vocabulary_path, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())
    rows = docs.select(F.col(id_column), text_of(text_column).alias("_text"))
    fields = {"n_tokens": "long", "ids_sha256": "string", "decoded_sha256": "string"}
    fields |= {name: {"token_ids": "array<int>", "decoded": "string"}[name] for name in outputs}
    kind = rows.schema[0].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(spec.value)
        for batch in batches:
            encoded = encoder.encode(batch.column(1).to_pylist())
            for start in range(0, batch.num_rows, ROWS_OUT):
                out = list(islice(encoded, ROWS_OUT))
                columns = {
                    "n_tokens": pa.array([ids.count(" ") + 1 if ids else 0 for ids, _ in out], pa.int64()),
                    "ids_sha256": pa.array([hashlib.sha256(ids.encode()).hexdigest() for ids, _ in out]),
                    "decoded_sha256": pa.array([hashlib.sha256(text.encode()).hexdigest() for _, text in out])}
                if "token_ids" in outputs:
                    columns["token_ids"] = pa.array([np.array(ids.split(), np.int32) for ids, _ in out], pa.list_(pa.int32()))
                if "decoded" in outputs:
                    columns["decoded"] = pa.array([text for _, text in out], pa.string())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, ROWS_OUT), *(columns[f] for f in fields)],
                                                 [id_column, *fields])

    return rows.mapInArrow(encode, f"`{id_column}` {kind}, " + ", ".join(f"{f} {t}" for f, t in fields.items()))


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents encoded and decoded; the vocabulary's folder defaults to TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return encode_documents(documents(spark, data_dir), os.path.join(folder, VOCABULARY))
