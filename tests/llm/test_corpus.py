"""Corpus operators against plain-Python versions, on small rows built here.

All texts are made up for these tests.
"""

from __future__ import annotations

import base64
import collections
import hashlib
import math
import os
import random
import re

import numpy as np
import pytest

from leaguelens.llm import (
    bpe, exact_dedup, licenses, line_dedup, lm_score, mixing, near_dedup, quality, sharding, suffix_dedup,
)

SCHEMA = "doc_id long, text string, source string, _id string, `size` string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SPACE = " \t\n\v\f\r"


def words(text, lower=False):
    return re.findall(r"[^\x20\x09-\x0D]+", text.translate(LOWER) if lower else text)


def prose(seed, n=120):
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdeéßñ") for _ in range(draw.randint(1, 7))) for _ in range(n))


def edited(text, seed, edits):
    draw, out = random.Random(seed), text.split(" ")
    for _ in range(edits):
        out[draw.randrange(len(out))] = f"edit{draw.randrange(10**6)}"
    return " ".join(out)


def texts():
    base, line = prose(1), "A line that is long enough to count, and very common."
    out = [None, "", " \t\n", "one", "one", "One", "two words", base, base, base.replace(" ", "\n"), base.upper()]
    out += [edited(base, s, s % 5) for s in range(40)]          # one group of near copies
    out += [prose(100 + s) + "\n" + line + "\n" + prose(200 + s, 30) for s in range(8)]
    out += [prose(300) + " " + prose(2, 90), prose(2, 90) + " " + prose(301), "ab " * 400, "x" * 1500, prose(9, 5000)]
    out += ["Intro\n  " + line.upper() + " \n\nend", "İΣ ﬁ <|endoftext|> don't\x1cstop 12   é é", "a\0b \0"]
    return out


@pytest.fixture(scope="module")
def rows():
    return [(i, t, f"s{i % 4}" if i % 5 else None, None, "clash") for i, t in enumerate(texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def result(df):
    return {r[0]: r for r in df.collect()}


def test_exact_duplicates(docs, rows):
    norm = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t, *_ in rows}
    groups = collections.defaultdict(list)
    for i, t in norm.items():
        groups[t].append(i)
    got = result(exact_dedup.duplicate_groups(docs))
    for i, t in norm.items():
        first = min(groups[t])
        assert tuple(got[i]) == (i, first, len(groups[t]), i == first, hashlib.sha256(t.encode()).hexdigest())
    kept = exact_dedup.drop_duplicates(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(min(g) for g in groups.values())


def test_shards_are_even_and_gapless(spark, docs, rows):
    many = [(i, "same" if i % 3 == 0 else prose(i, 5 + i % 40), None, None, None) for i in range(3000)]
    for data in (rows, many):
        got = sharding.shard_documents(spark.createDataFrame(data, SCHEMA), 4).collect()
        size = {i: len((t or "").encode()) + 1 for i, t, *_ in data}
        assert {r.doc_id: r["size"] for r in got} == size
        total, slots = collections.Counter(), collections.defaultdict(list)
        for r in got:
            total[r.shard] += r["size"]
            slots[r.shard].append(r.slot)
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
        assert max(abs(total[s] - sum(size.values()) / 4) for s in range(4)) <= max(size.values()) + sum(size.values()) / 400


@pytest.mark.parametrize("n, percent", [(3, 90), (5, 80), (2, 60)])
def test_near_duplicates_match_all_pairs(docs, rows, n, percent):
    sets = {}
    for i, t, *_ in rows:
        w = words(t or "", lower=True)
        sets[i] = {tuple(w[k:k + n]) for k in range(len(w) - n + 1)} or ({tuple(w)} if w else set())
    label = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    got = result(near_dedup.near_duplicate_groups(docs, n, percent))
    assert {i: tuple(r) for i, r in got.items()} == {i: (i, len(s), label[i]) for i, s in sets.items()}


def test_license_notices(spark):
    data = [(1, "x\n  LICENSED under the apache license -- version 2.0\ny", None, None, None),
            (2, "All rights reserved.", None, None, None), (3, "We reserved all rights to complain.", None, None, None),
            (4, None, None, None, None), (5, "a\n\nThis Source Code Form is subject\nto the terms of the Mozilla Public\nLicense, v. 2.0.", None, None, None)]
    templates = spark.createDataFrame(licenses.TEMPLATES, "license string, template string")
    got = licenses.find_licenses(spark.createDataFrame(data, SCHEMA), templates).collect()
    assert {(r.doc_id, r.license) for r in got} == {(1, "Apache-2.0"), (2, "All-Rights-Reserved"), (5, "MPL-2.0")}


def found_licenses(spark, notices):
    templates = spark.createDataFrame(licenses.TEMPLATES, "license string, template string")
    df = spark.createDataFrame(list(enumerate(notices)), "doc_id int, text string")
    got = collections.defaultdict(set)
    for r in licenses.find_licenses(df, templates).collect():
        got[r.doc_id].add(r.license)
    return [got[i] for i in range(len(notices))]


MIT_TEXT = """Permission is hereby granted, free of charge, to any person obtaining a copy
 * of this software and associated documentation files (the "Software"), to deal
 * in the Software without restriction, including without limitation the rights
 * to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
 * copies of the Software, and to permit persons to whom the Software is
 * furnished to do so, subject to the following conditions:
 *
 * The above copyright notice and this permission notice shall be included in all
 * copies or substantial portions of the Software."""


def test_license_notices_among_other_words(spark):
    notices = {"© 2024 Acme Ltd. All rights reserved.": {"All-Rights-Reserved"},
               "This project is released under the MIT License.": {"MIT"},
               "/* Copyright 2020 A. Author\n * " + MIT_TEXT + "\n */\nint main() { return 0; }": {"MIT"},
               prose(1) + " Licensed under the Apache License, Version 2.0. " + prose(2): {"Apache-2.0"},
               "Licensed under the terms of the Apache License, Version 2.0": {"Apache-2.0"},
               "She reserved all rights to the licence of the Apache museum.": set()}
    assert found_licenses(spark, notices) == list(notices.values())


def test_one_license_for_each_passage(spark):
    gpl = ("This program is free software; you can redistribute it and/or modify\nit under the terms of the GNU {}General Public "
           "License as published by\nthe Free Software Foundation; either version {} of the License, or\n(at your option) any later version.")
    creative = "This work is licensed under a Creative Commons {} International License."
    bsd = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
           "following conditions are met:")
    clauses = ("\n\n1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
               "following disclaimer.\n\n2. Redistributions in binary form must reproduce the above copyright notice, this list of "
               "conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.\n\n")
    disclaimer = "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\""
    endorse = ("3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
               "products derived from this software without specific prior written permission.\n\n")
    notices = {creative.format("Attribution-NonCommercial 4.0"): {"CC-BY-NC-4.0"}, creative.format("Attribution 4.0"): {"CC-BY-4.0"},
               gpl.format("", 2): {"GPL-2.0"}, gpl.format("", 3): {"GPL-3.0"}, gpl.format("Lesser ", 2.1): {"LGPL-2.1"},
               "This work is licensed under the GNU General Public License, version 2.": {"GPL-2.0"},
               bsd: {"BSD"}, bsd + clauses + disclaimer: {"BSD-2-Clause"}, bsd + clauses + endorse + disclaimer: {"BSD-3-Clause"},
               "Licensed under the MIT License. Licensed under the Apache License, Version 2.0.": {"MIT", "Apache-2.0"}}
    assert found_licenses(spark, notices) == list(notices.values())


def test_repeated_lines(docs, rows):
    holders = collections.defaultdict(set)

    def key(line):
        return line.strip(SPACE).translate(LOWER)

    for i, t, *_ in rows:
        for line in (t or "").split("\n"):
            holders[key(line)].add(i)
    got = result(line_dedup.drop_repeated_lines(docs))
    for i, t, *_ in rows:
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or len(holders[key(x)]) < 5 or i == max(holders[key(x)])]
        assert tuple(got[i]) == (i, len(lines), len(lines) - len(kept), "\n".join(kept))


def test_repeated_passages(docs, rows):
    width, seen = suffix_dedup.LENGTH, collections.Counter()
    data = {i: (t or "").encode() for i, t, *_ in rows}
    for b in data.values():
        seen.update(b[k:k + width] for k in range(len(b) - width + 1))
    got = result(suffix_dedup.remove_repeated_passages(docs))
    removed = 0
    for i, b in data.items():
        gone = np.zeros(len(b) + 1, bool)
        for k in range(len(b) - width + 1):
            if seen[b[k:k + width]] > 1:
                gone[k:k + width] = True
        spans = int((np.diff(np.append(0, gone.astype(int))) == 1).sum())
        removed += gone.sum()
        kept = bytes(x for x, g in zip(b, gone) if not g)
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans, bytes(got[i].kept)) == (len(b), gone.sum(), spans, kept)
    assert removed > 0


def test_quality_rules(spark, docs, rows):
    got = result(quality.judge_documents(docs))
    for i, t, *_ in rows:
        w, t = words(t or ""), t or ""
        seen = collections.Counter(tuple(w[k:k + 8]) for k in range(len(w) - 7))
        hit = {j for k in range(len(w) - 7) if seen[tuple(w[k:k + 8])] > 1 for j in range(k, k + 8)}
        lines = [x for x in t.split("\n") if words(x)]
        want = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)), len(hit),
                len(w) < 20 or 100 * len(hit) > 30 * len(w))
        assert tuple(got[i])[1:7] == want
        assert not (want[-1] and got[i].kept)
    junk = [(1, " ".join(base64.b64encode(hashlib.sha512(str(k).encode()).digest()).decode() for k in range(60)), None, None, None),
            (2, " ".join(f"value {k} ok" for k in range(3000)), None, None, None)]
    assert not any(r.kept for r in quality.judge_documents(spark.createDataFrame(junk, SCHEMA)).collect())


def test_quality_rules_keep_articles_and_manuals(spark):
    from pydoc_data.topics import topics

    # short articles written for this test
    articles = [
        "नदी के किनारे बसा यह छोटा शहर अपने पुराने बाज़ार के लिए जाना जाता है। सुबह होते ही किसान अपनी सब्ज़ियाँ लेकर आते हैं और दोपहर तक "
        "सारी दुकानें खुल जाती हैं। बरसात के मौसम में पुल पर पानी चढ़ जाता है, इसलिए लोग नाव से आते जाते हैं। पिछले साल यहाँ एक नया पुस्तकालय "
        "बना, जिसमें बच्चों के लिए अलग कमरा है। शाम को बुज़ुर्ग लोग पेड़ के नीचे बैठकर अख़बार पढ़ते हैं और मौसम की बातें करते हैं।",
        "Старый маяк стоит на скале уже больше ста лет. Зимой дорогу к нему заносит снегом, и смотритель неделями живёт один. "
        "Он ведёт дневник погоды, чинит лампу и кормит чаек. Летом сюда приезжают школьники, чтобы узнать, как моряки находили "
        "путь до появления спутников. Каждый гость поднимается по винтовой лестнице и видит весь залив.",
        "Der Gemüsegarten braucht im Frühjahr am meisten Arbeit. Zuerst wird der Boden gelockert, dann kommt Kompost darauf. "
        "Bohnen und Kürbisse vertragen keinen Frost und dürfen erst nach Mitte Mai ins Freie. Wer abends gießt, spart Wasser."]
    texts = [*articles, *topics.values()]
    judged = quality.judge_documents(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string"))
    good = judged.filter("NOT base_failed").collect()
    assert len(good) > 50 and [r.doc_id for r in good if not r.kept] == []


def test_quality_rules_judge_the_end_of_a_text(spark):
    from pydoc_data.topics import topics

    # random bytes made up for this test, in base64
    junk = base64.b64encode(random.Random(3).randbytes(2700)).decode()
    good = topics["import"].encode("ascii", "replace")[:4096].decode()
    data = [(0, good), (1, good + " " + junk), (2, junk + " " + good)]
    got = result(quality.judge_documents(spark.createDataFrame(data, "doc_id int, text string")))
    assert [got[i].kept for i in range(3)] == [True, False, False]


def test_bpe_equals_the_library(docs, rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)
    library = Tokenizer.from_file(path)
    got = result(bpe.encode_documents(docs, path, outputs=("token_ids", "decoded")))
    for i, t, *_ in rows:
        ids = library.encode(t or "", add_special_tokens=False).ids
        assert (got[i].token_ids, got[i].n_tokens) == (ids, len(ids))
        assert got[i].decoded == library.decode(ids, skip_special_tokens=False)


def test_scores_separate_held_out_texts(spark):
    draw = random.Random(5)
    phrases = {True: ["the match was won", "a late goal fell"], False: ["zz#4 kq!", "|| 77 ||"]}

    def kind(good):
        return " ".join(draw.choice(phrases[good]) for _ in range(30))

    data = [(i, kind(i % 2 == 0), i % 2 == 0 and i < 60) for i in range(120)] + [(120, None, None), (121, "", False)]
    df = spark.createDataFrame(data, "doc_id long, text string, good boolean")
    got = result(lm_score.score_documents(df, df.filter("good")))
    held_out = range(60, 120)
    assert min(got[i].score for i in held_out if i % 2 == 0) > max(got[i].score for i in held_out if i % 2)
    assert got[120].score is None and got[121].n_tokens == 0
    # texts that the target model was built from get no better scores than equally good ones
    mean = lambda ids: sum(got[i].score for i in ids) / len(ids)
    gap = mean(range(0, 60, 2)) - mean(range(60, 120, 2))
    assert abs(gap) < 0.1 * (mean(range(60, 120, 2)) - mean(range(61, 120, 2)))


def test_losses_equal_a_plain_model(spark, docs, monkeypatch):
    rows = [(r.doc_id, r.text or "", r.doc_id % 3 == 0) for r in docs.collect()]
    scale = sum(len(t.encode()) for _, t, good in rows if good) / sum(len(t.encode()) for _, t, _ in rows)
    pairs, contexts = [collections.Counter(), collections.Counter()], [collections.Counter(), collections.Counter()]
    for _, text, good in rows:
        found = words(text)
        for model in (0, 1) if good else (0,):
            pairs[model].update(zip([None, *found], found))
            contexts[model].update([None, *found][:len(found)])
    vocabulary = len({w for _, text, _ in rows for w in words(text)})
    assert abs(lm_score._vocabulary(docs.selectExpr("doc_id", "coalesce(text, '')")) - vocabulary) < 0.06 * vocabulary
    monkeypatch.setattr(lm_score, "_vocabulary", lambda rows: vocabulary)
    got = result(lm_score.score_documents(docs, docs.filter("doc_id % 3 = 0")))
    assert len(got) == len(rows)
    for i, text, good in rows:
        found = words(text)
        own = [collections.Counter(zip([None, *found], found)), collections.Counter([None, *found][:len(found)])]
        assert got[i].n_tokens == len(found)
        if not found:
            assert got[i].score is None
            continue
        loss = [-sum(math.log(((pairs[m][p] - mine * own[0][p]) * f + lm_score.ALPHA)
                              / ((contexts[m][p[0]] - mine * own[1][p[0]]) * f + lm_score.ALPHA * vocabulary))
                     for p in zip([None, *found], found)) / len(found) for m, f, mine in ((0, scale, 1), (1, 1, good))]
        assert [got[i].background_loss, got[i].target_loss] == pytest.approx(loss, rel=1e-5)


def test_mix_meets_targets(spark, docs):
    data = [(i, prose(i, i % 30), f"s{i % 7}" if i % 3 else "hot", None, None) for i in range(2000)] + [(2000, None, None, None, None)]
    df = spark.createDataFrame(data, SCHEMA)
    got = mixing.mix_documents(df).collect()
    again = mixing.mix_documents(df.repartition(9)).collect()
    assert {(r.doc_id, r.copies) for r in got} == {(r.doc_id, r.copies) for r in again}
    taken, target = collections.Counter(), {}
    for r in got:
        taken[r.source] += r["size"] * r.copies
        target[r.source] = r.target
        assert 0 <= r.copies <= 3
    assert abs(sum(target.values()) - sum(r["size"] for r in got)) < 1e-6 * len(got)
    assert all(abs(taken[s] - target[s]) <= 30 for s in target)
    assert mixing.repeat_documents(df, mixing.mix_documents(df)).count() == sum(r.copies for r in got)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)
    templates = spark.createDataFrame(licenses.TEMPLATES, "license string, template string")
    for df in (exact_dedup.duplicate_groups(empty), exact_dedup.drop_duplicates(empty), sharding.shard_documents(empty, 4),
               near_dedup.near_duplicate_groups(empty), licenses.find_licenses(empty, templates),
               line_dedup.drop_repeated_lines(empty), suffix_dedup.remove_repeated_passages(empty),
               quality.judge_documents(empty), bpe.encode_documents(empty, path), mixing.mix_documents(empty),
               lm_score.score_documents(empty, empty)):
        assert df.count() == 0
