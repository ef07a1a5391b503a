"""The corpus pipeline over a few made-up documents, with null and repeated ids."""

from __future__ import annotations

import os
import random
from collections import Counter

from tokenizers import Tokenizer

import corpus_pipeline
from leaguelens.llm import bpe

WORDS = ("the and match goal team player season coach ball league crowd minute corner free kick referee early late side ground home away "
         "strong quick young result table points summer winter captain defence attack shot save keeper wing field rain train paper").split()


def prose(seed, n=120):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(["", "", "s", "ed", "er", ","]) for _ in range(n)) + "."


def test_stages_with_null_and_repeated_ids(spark, scratch):
    good = [prose(i) for i in range(60)]
    rows = [(None if i % 3 == 0 else i // 4, text, "en", f"s{i % 3}" if i % 5 else None, len(text), "x", None) for i, text in enumerate(good)]
    near = good[7].replace("the", "The", 1)
    rows += [(1, good[5], "en", "s1", 0, None, None), (None, good[6], "en", "s1", 0, None, None), (1, near, "en", "s1", 0, None, None)]
    bad = [None, "", "too short", "again and again " * 60]
    rows += [(i // 2 or None, text, "en", "s0", 0, None, None) for i, text in enumerate(bad)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, _key string, _bad string")
    docs.write.parquet(os.path.join(scratch, "documents.parquet"))

    kept = docs
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = corpus_pipeline.stash(stage(spark, kept, scratch))
        assert kept.columns == docs.columns, name
        texts = Counter(r.text for r in kept.collect())
        assert not set(bad) & set(texts), name
        if name == "quality_rules":
            assert texts == Counter([*good, good[5], good[6], near])
    # one of each group of copies and near copies stays, and nothing else is lost
    assert set(texts.values()) == {1} and len(texts) == len(good)
    assert set(good) - {good[7]} <= set(texts) and len({near, good[7]} & set(texts)) == 1

    # the mix takes each text at most three times, whatever its id
    mixed = Counter(r.text for r in corpus_pipeline.mix_sources(spark, kept, scratch).collect())
    assert set(mixed) <= set(texts) and max(mixed.values()) <= 3
    assert 0.8 * len(good) < sum(mixed.values()) < 1.2 * len(good)

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    want = Counter(tuple(library.encode(t, add_special_tokens=False).ids) for t in mixed.elements())
    assert Counter(tuple(r.token_ids) for r in corpus_pipeline.run(spark, scratch).collect()) == want
