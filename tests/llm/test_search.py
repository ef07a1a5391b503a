"""Lexical search against a version that scores every document. All texts are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from leaguelens.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
DOCS = "doc_id long, text string, _id string, score string"
ITEMS = "item_id long, text string, rank string"


def terms(text):
    return Counter(TERM.findall((text or "").translate(LOWER)))


def best(docs, items, k):
    docs = [(i, terms(t)) for i, t in docs]
    n = sum(1 for _, d in docs if d)
    total = sum(sum(d.values()) for _, d in docs)
    out = []
    for item, text in items:
        scores = []
        for i, held in docs:
            if held:
                m = 25 + 75 * sum(held.values()) * n // total
                scores.append((-sum(
                    times * math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in d for _, d in docs) + 1)))
                    * (10**9 * held[t] // (1000 * held[t] + 8 * m)) for t, times in terms(text).items() if t in held), i))
        out += [(item, r, i, -s) for r, (s, i) in enumerate(sorted(s for s in scores if s[0])[:k], 1)]
    return out


def texts(seed, n):
    draw = random.Random(seed)
    vocabulary = ["".join(draw.choice("abÇdeéß9") for _ in range(draw.randint(1, 5))) for _ in range(300)]
    return [draw.choice([" ", ", ", "\n"]).join(draw.choice(vocabulary) for _ in range(draw.choice([1, 8, 60]))) for _ in range(n)]


@pytest.mark.parametrize("block_bytes", [search.BLOCK_BYTES, 300])
def test_search_equals_scoring_every_document(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(search, "BLOCK_BYTES", block_bytes)
    made = texts(1, 400)
    docs = list(enumerate([None, "", " .\x00", "ONE one", "one", *made, made[0], made[0], " ".join(made) * 30]))
    items = list(enumerate(["", None, "one One", "nowhere", *made[:12], " ".join(made[:40])]))
    got = search.search(spark.createDataFrame([(*d, None, "x") for d in docs], DOCS).repartition(3),
                        spark.createDataFrame([(*i, None) for i in items + items[:5]], ITEMS), k=7)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == best(docs, items, 7)


def test_without_rows_or_ids(spark):
    docs, items = spark.createDataFrame([], DOCS), spark.createDataFrame([(1, "word", None)], ITEMS)
    assert search.search(docs, items).collect() == []
    some = spark.createDataFrame([(None, "word", None, None), (3, "word", None, None), (3, "word", None, None), (4, "else", None, None)], DOCS)
    assert search.search(some, items.limit(0)).collect() == []
    assert [r.doc_id for r in search.search(some, items).orderBy("rank").collect()] == [3, 3, None]
