"""Tokenizer alignment against a token-by-token version. All texts are made up."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from itertools import accumulate

import pytest

from leaguelens.llm import alignment

SCHEMA = "doc_id long, text string, slice string, _id string"


@pytest.fixture(scope="module")
def vocabularies():
    folder = os.environ["TOKENIZER_DIR"]
    return [(alignment.ByteTokens, os.path.join(folder, alignment.BYTE_VOCABULARY)),
            (alignment.PieceTokens, os.path.join(folder, alignment.PIECE_VOCABULARY))]


def loaded(vocabularies):
    return [kind(open(path, "rb").read()) for kind, path in vocabularies]


def by_hand(text, one, other):
    """Both sides' tokens, the links between them, and the groups as text."""
    if not text:
        return [], [], [], []
    sides = []
    whole = b" " + text.encode()
    for vocabulary, ids in ((one, one.steady.encode(" " + text, add_special_tokens=False).ids), (other, other.model.encode(text))):
        spelled = [vocabulary.spelled[i] for i in ids]
        if b"".join(spelled) != whole:
            return [], [], [], []
        ends = list(accumulate(map(len, spelled)))
        sides.append([(e - len(s), e, i) for s, e, i in zip(spelled, ends, ids)])
    a, b = sides
    links = [(i, j) for s, e, i in a for t, f, j in b if s < f and t < e]
    groups, start = [], 0
    for end in sorted({e for _, e, _ in a} & {e for _, e, _ in b}):
        groups.append("|".join(",".join(str(i) for s, e, i in side if start <= s and e <= end) for side in sides))
        start = end
    return a, b, links, groups


def test_alignment_equals_comparing_every_token(spark, vocabularies):
    draw = random.Random(5)
    parts = ["hello", " ", "  ", "unbelievable", "é", "\n", "日本", "<|endoftext|>", "</s>", "123", "naïve", "ß", ".", "\t", "don't", "zzqx"]
    texts = [None, "", " ", "▁", "ﬁ", "x" * 3000, " " * 6000 + "a", "word"] + ["".join(draw.choices(parts, k=30)) for _ in range(150)]
    texts += texts[-5:]
    made = [(i % 150, t, None, "x") for i, t in enumerate(texts)]
    one, other = loaded(vocabularies)
    hand = [(i, *by_hand(t, one, other)) for i, t, *_ in made]
    counts = Counter(link for *_, links, _ in hand for link in links)
    most = Counter()
    for (_, j), n in counts.items():
        most[j] = max(most[j], n)
    want = [(i, len(a), len(b), len(groups), len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links),
             hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "", ";".join(groups))
            for i, a, b, links, groups in hand]
    docs = spark.createDataFrame(made, SCHEMA).repartition(4)
    got = alignment.align_documents(docs, *vocabularies, with_groups=True)
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_words_are_encoded_as_the_model_encodes_texts(vocabularies):
    pieces = loaded(vocabularies)[1]
    draw = random.Random(6)
    parts = [" ", "  ", "     ", "a", "the", "\n", "é", "0", "　", "\x00", "</s>", "<0x41>", "'s", "\xa0", "word."]
    texts = ["".join(draw.choices(parts, k=draw.randint(1, 12))) for _ in range(3000)]
    for text, ids in zip(texts, pieces.encode(texts)):
        whole = pieces.model.encode(text)
        exact = b"".join(pieces.spelled[i] for i in whole) == b" " + text.encode()
        assert ids.tolist() == (whole if exact else []), repr(text)


def test_no_rows(spark, vocabularies):
    assert alignment.align_documents(spark.createDataFrame([], SCHEMA), *vocabularies).collect() == []


def test_rows_between_steps_stay_as_small_as_their_texts(spark, vocabularies):
    texts = [" ".join(f"word{i * j}" for j in range(30)) for i in range(200)]
    rows = spark.createDataFrame(list(enumerate(texts)), "_id long, _text string").coalesce(1)
    contents = tuple((kind, open(path, "rb").read()) for kind, path in vocabularies)
    found = alignment._aligned_slices(rows, contents, False).selectExpr("size(place) AS n").filter("n > 0").collect()
    # a text of 30 words has at most one link for each of its bytes
    assert len(found) == len(texts) and max(r.n for r in found) <= max(map(len, texts))
