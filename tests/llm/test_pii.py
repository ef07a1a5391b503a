"""The personal data finder: strict rules against plain regular expressions, and the weakly
supervised spans against known ones. All names, addresses and numbers are made up for these tests."""

from __future__ import annotations

import random
import re

import pytest

from leaguelens.llm import pii

STRICT = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
]
SCHEMA = "doc_id long, text string, spans string, _text string"


def luhn(digits):
    odd = [int(d) for d in digits[-1::-2]]
    even = [sum(map(int, str(2 * int(d)))) for d in digits[-2::-2]]
    return sum(odd + even) % 10 == 0


def strict(text):
    out = []
    for kind, pattern in enumerate(STRICT):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            good = [True, kind != 1 or all(int(p) <= 255 for p in m.group().split(".")),
                    14 <= len(digits) <= 19 and luhn(digits), 10 <= len(digits) <= 15][kind]
            out += [(m.start(), kind, m.end())] * good
    return sorted(out)


def test_strict_spans_on_random_text():
    draw = random.Random(7)
    parts = ["a@b.cc", "@", ".", "x_y@", "-", " ", "4111 1111 1111 1111", "+49 (30) 12345678", "1.2.3.4", "300.1.1.1", "5", "é",
             "+", "001.002.003.255", "4111-1111-1111-1112", "\n", "@c.d", "0", "12345678901234567890", "(", "%", "z"]
    for _ in range(4000):
        text = "".join(draw.choice(parts) for _ in range(draw.randint(0, 12)))
        assert pii.strict_spans(text) == strict(text), repr(text)


@pytest.mark.parametrize("text", ["a" * 300_000, "1" * 300_000, "1." * 150_000, "a@" * 150_000, "+1" * 150_000, "1 " * 150_000, "1:" * 150_000,
                                  " at " * 50_000, "a@b." * 50_000 + "!"])
def test_long_runs_take_linear_time(text):
    assert all(0 <= c.start < c.end <= len(text) for c in pii.candidates(text))


def sentence(draw):
    """A sentence with one number or address in a loose form: the text, and the span if personal."""
    d = lambda n: "".join(draw.choice("0123456789") for _ in range(n))
    name = draw.choice(["anna", "lee.k", "j_doe", "omar7"])
    good = [
        (["write to", "email", "reply to"], f"{name} (at) {draw.choice(['mail', 'post'])}{d(1)} (dot) org"),
        (["mail", "contact"], f"{name}[at]example[dot]com"),
        (["phone", "call", "tel"], f"({draw.choice('2345')}{d(2)}) 555-{d(4)}"),
        (["call", "fax", "mobile"], f"0{draw.choice('1237')}{d(1)} {d(4)} {d(4)}"),
    ]
    bad = [
        (["on", "since", "from"], f"20{d(2)}-0{draw.choice('123456789')}-1{d(1)}"),
        (["order", "invoice", "serial"], f"{draw.choice('13456789')}{d(7)}"),
        (["isbn", "part"], f"978-{d(1)}-{d(4)}-{d(4)}-{d(1)}"),
        (["pages", "lines"], f"{draw.choice('123')}{d(3)}-{draw.choice('456')}{d(3)}"),
    ]
    personal = draw.random() < 0.5
    words, found = draw.choice(good if personal else bad)
    before = f"We saw the game and {draw.choice(words)} "
    return before + found + " as agreed.", (len(before), len(before) + len(found)) if personal else None


def test_loose_forms_on_held_out_text(spark):
    draw = random.Random(3)
    made = [sentence(draw) for _ in range(1200)]
    sure = [(5000 + i, f"Mail j{i}@example.org or call +1 (212) 555-{i:04}.", None, None) for i in range(100)]
    rows = [(i, text, None, None) for i, (text, _) in enumerate(made)]
    weights = pii.train(spark.createDataFrame(rows[:600] + sure, SCHEMA).select("text"))
    assert weights
    found = {r.doc_id: {(s.start, s.end) for s in r.spans if not s.strict}
             for r in pii.find_personal_data(spark.createDataFrame(rows[600:] + sure, SCHEMA)).collect()}
    true = {i: {span} if span else set() for i, (_, span) in enumerate(made) if i >= 600}
    hits = sum(len(found[i] & spans) for i, spans in true.items())
    assert hits >= 0.9 * sum(map(len, true.values()))
    assert hits >= 0.9 * sum(len(found[i]) for i in true)


def test_odd_rows(spark):
    rows = [(1, None, "x", None), (1, "", None, "y"), (None, "é a@b.de", None, None), (None, "é a@b.de", None, None)]
    got = pii.find_personal_data(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(len(r.spans) for r in got) == [0, 0, 1, 1]
    assert {tuple(s) for r in got for s in r.spans} == {("email", 2, 8, True, 1.0)}
    assert pii.find_personal_data(spark.createDataFrame([], SCHEMA)).collect() == []
