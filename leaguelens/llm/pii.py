"""Personal data in text: email and IP addresses, card and phone numbers.

Strict rules find what is surely personal data; such spans always count. People also write
addresses and numbers in looser ways (``anna (at) mail dot org``, ``030 1234 5678``), which look like
dates, versions or order numbers too. These *candidates* are settled by weak supervision, without
labelled text:

1. Labelers vote on every candidate or abstain: regular expressions judge its form, gazetteers its
   prefix or ending, and others the words before it and the characters around it.
2. Expectation-maximisation over the counts of all vote patterns estimates how reliable each labeler
   is and how likely each pattern means personal data. There are at most 3 patterns to the power of
   the labelers for each kind, however large the corpus.
3. A logistic classifier learns those chances from the votes together with the candidate's shape and
   surroundings. It is fitted on at most ``SAMPLE`` different examples, drawn by hash, and decides
   each candidate of the whole corpus.

Texts are read twice and never shuffled. Places are in code points, ends exclusive. Null texts count
as empty and have no spans. Ids may be null or repeated, and other columns may have any name.
"""

from __future__ import annotations

import ipaddress
import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguelens.llm.common import documents, stash, text_of

KINDS = ("email", "ip", "card", "phone")
#: Most examples that the classifier is fitted on.
SAMPLE = 50_000
#: What each labeler is taken to be right in, and how many votes that opinion is worth.
RIGHT, OPINION = 0.8, 20.0

_LOCAL = "A-Za-z0-9._%+-"
_HOST = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_BEFORE_AT = re.compile(f"[{_LOCAL}]*\\Z")
# a run of digits that starts no address is skipped whole
_IP = re.compile(r"([0-9]++(?:\.[0-9]++){3})|[0-9]++")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# looser forms
_AT = re.compile(r"\s?[(\[{]\s?(?:at|@)\s?[)\]}]\s?| at | @ ?|@ ", re.IGNORECASE)
_DOT = r"(?:\.|\s?[(\[{]\s?(?:dot|\.)\s?[)\]}]\s?| dot )"
_LOOSE_HOST = re.compile(rf"[A-Za-z0-9-]{{1,63}}(?:{_DOT}[A-Za-z0-9-]{{1,63}}){{1,8}}", re.IGNORECASE)
_LOOSE_LOCAL = re.compile(rf"[A-Za-z0-9_%+-](?:[{_LOCAL}]| dot ){{0,63}}\Z", re.IGNORECASE)
_NUMBER = re.compile(r"(?:\+|\()?[0-9](?:[\x20\xa0().\-/]{0,3}[0-9])*+")
_IPV6 = re.compile(r"(?<![0-9A-Za-z:])[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![0-9A-Za-z:])")

_DATE = re.compile(r"(?:1[5-9]|20)\d\d[\-/. ](?:0?\d|1[0-2])[\-/. ][0-3]?\d\b|[0-3]?\d[\-/. ][01]?\d[\-/. ](?:1[5-9]|20)\d\d\b"
                   r"|(?:1[5-9]|20)\d\d\s?[\-/]\s?(?:1[5-9]|20)\d\d\Z")
_FORMS = {
    "email": re.compile(r"\S+\s?(?:@|\S?at\S?)\s?\S+(?:\.|\s?\S?dot\S?\s?)[a-z]{2,}", re.IGNORECASE),
    "ip": re.compile(r"[0-9A-Fa-f]{1,4}::?[0-9A-Fa-f:]+"),
    "card": re.compile(r"\d{4}([ \xa0-]?)\d{4}\1\d{4}\1\d{1,7}|\d{4}([ \xa0-]?)\d{6}\2\d{5}"),
    "phone": re.compile(r"\(0?\d{2,5}\)[ ./-]?\d{3,5}[ .-]?\d{2,5}|(?:1[ .-])?\d{3}([ .-])\d{3}\1\d{4}|0\d{1,4}[ ./-]\d{3,}[ \d-]*"
                        r"|0\d{2}(?: ?\d{2,4}){3,4}|\+?\d{1,3}(?:[ .-]\d{2,4}){3,5}"),
}
#: Endings of most addresses: the general ones and those of large countries.
ENDINGS = frozenset("com org net edu gov int info biz name example test io eu uk de fr es it nl be ch at pl cz se no dk fi pt gr ie ru ua tr "
                    "in cn jp kr au nz ca us mx br ar cl co za ng eg ke il ir sa ae id my sg th vn ph pk".split())
#: First digits of the large card issuers' numbers.
ISSUERS = ("4", "51", "52", "53", "54", "55", *map(str, range(2221, 2721)), "34", "37", "35", "30", "36", "38", "6011", "62", "64", "65")
#: Words that announce each kind, in a few languages.
ANNOUNCING = {
    "email": frozenset("email e-mail mail contact contacto correo courriel kontakt write mailto adresse address reply".split()),
    "ip": frozenset("ip ipv4 ipv6 host address adresse client server from login dirección".split()),
    "card": frozenset("card visa mastercard amex credit debit karte kreditkarte carte tarjeta iban account konto compte cuenta".split()),
    "phone": frozenset("phone tel telephone telefon téléphone teléfono mobile mobil cell call fax handy whatsapp contact ring sms".split()),
}
#: Words before numbers that belong to things.
OTHER_NUMBERS = frozenset("isbn issn doi version release order invoice article serial page pages pp vol volume no. number part model chapter "
                          "rfc ticket bug year years population line lines build patent section".split())
_WORD = re.compile(r"[^\s:;,()\[\]<>\"'=]+")


def _luhn(digits: str) -> bool:
    twice = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in twice)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """``start, kind, end`` of everything the strict rules accept, in order. Per kind the matches are
    leftmost and don't overlap; a match that fails its check is passed over whole."""
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        # the longest possible name before the sign is the leftmost match
        host = _HOST.match(text, at + 1)
        start = at - len(_name_before(text, end, at))
        if host and start < at:
            found.append((start, 0, host.end()))
            end = host.end()
        at = text.find("@", max(at + 1, end))
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text)
              if m.group(1) and all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in m.group(1).split("."))]
    for kind, pattern, least, most in ((2, _CARD, 14, 19), (3, _PHONE, 10, 15)):
        for m in pattern.finditer(text):
            if m.end() - m.start() >= least:
                digits = _digits(m.group())
                if least <= len(digits) <= most and (kind == 3 or _luhn(digits)):
                    found.append((m.start(), kind, m.end()))
    return sorted(found)


def _name_before(text: str, low: int, at: int) -> str:
    """The characters of an address's name that lead up to ``at``, not before ``low``."""
    width = 64
    while True:
        start = max(low, at - width)
        name = _BEFORE_AT.search(text[start:at]).group()
        if start == low or len(name) < at - start:
            return name
        width *= 8


@dataclass
class Candidate:
    start: int
    kind: int
    end: int
    #: Found by the strict rules.
    strict: bool
    votes: tuple[int, ...] = ()
    features: tuple[str, ...] = ()


def _loose_spans(text: str) -> Iterator[tuple[int, int, int]]:
    for m in _AT.finditer(text):
        # no name is longer than 64 characters
        name = _LOOSE_LOCAL.search(text[max(0, m.start() - 64):m.start()])
        host = _LOOSE_HOST.match(text, m.end())
        if name and host:
            yield m.start() - len(name.group()), 0, host.end()
    for m in _IPV6.finditer(text):
        yield m.start(), 1, m.end()
    for m in _NUMBER.finditer(text):
        n = len(_digits(m.group())) if m.end() - m.start() >= 7 else 0
        # digits joined to letters belong to codes
        if 7 <= n <= 19 and not (text[m.start() - 1:m.start()].isalpha() or text[m.end():m.end() + 1].isalpha()):
            yield m.start(), 2 if n > 12 else 3, m.end()


def _shape(span: str) -> str:
    return re.sub(r"([a9])\1+", r"\1", re.sub("[0-9]", "9", re.sub(r"[^\W\d_]", "a", span)))[:24]


def _vote(yes: bool, no: bool = False) -> int:
    return 1 if yes else 0 if no else -1


def _label(text: str, c: Candidate) -> None:
    """Let the labelers vote (1: personal, 0: not, -1: abstains) and note the classifier's features."""
    span, kind = text[c.start:c.end], KINDS[c.kind]
    digits = _digits(span)
    words = [w.lower().rstrip(".") for w in _WORD.findall(text[max(0, c.start - 40):c.start])][-3:]
    before, after = text[c.start - 1:c.start], text[c.end:c.end + 1]
    if kind == "email":
        ending = re.split(r"[^a-z]+", span.lower().rstrip(")]}"))[-1]
        checked, listed = len(ending) > 1, ending in ENDINGS
    elif kind == "ip":
        try:
            address = ipaddress.ip_address(".".join(str(int(p)) for p in span.split(".")) if "." in span else span)
            checked, listed = True, address.is_global
        except ValueError:
            checked = listed = False
    elif kind == "card":
        checked, listed = _luhn(digits), digits.startswith(ISSUERS)
    else:
        checked = 9 <= len(digits) <= 15 and len(set(digits)) > 2
        listed = span[0] in "+(" or digits.startswith("0") or (len(digits) == 10 and digits[0] in "23456789" and digits[3] in "23456789")
    joined = before.isalnum() or after.isalnum() or before in tuple("=/#$€£%_-") or after in tuple("=/%€_-")
    c.votes = (
        _vote(c.strict),
        _vote(bool(_FORMS[kind].fullmatch(span)), bool(_DATE.match(span))),
        _vote(checked, True),
        _vote(listed, True),
        _vote(any(w in ANNOUNCING[kind] for w in words), any(w in OTHER_NUMBERS for w in words)),
        _vote(not joined, True),
    )
    c.features = (kind, *(f"{kind} {i} {v}" for i, v in enumerate(c.votes)), f"{kind} shape {_shape(span)}",
                  f"{kind} digits {len(digits)}", f"{kind} after {words[-1][:20] if words else ''}")


def candidates(text: str) -> list[Candidate]:
    """Strict spans, and looser ones that touch none of them and don't overlap each other."""
    strict = strict_spans(text)
    out = [Candidate(*s, strict=True) for s in strict]
    starts, ends = [s[0] for s in strict], list(accumulate((s[2] for s in strict), max))
    taken = 0
    for start, kind, end in sorted(_loose_spans(text), key=lambda s: (s[0], -s[2], s[1])):
        earlier = bisect_left(starts, end)
        if start >= taken and (not earlier or ends[earlier - 1] <= start):
            out.append(Candidate(start, kind, end, strict=False))
            taken = end
    for c in out:
        _label(text, c)
    return out


def estimate(kinds: np.ndarray, votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """The chance that each vote pattern means personal data, by expectation-maximisation.

    Labelers are taken as independent given the truth. Each starts as right in ``RIGHT`` of its
    votes, an opinion that the counts can overrule.
    """
    yes, no = votes == 1, votes == 0
    right = np.full((2, votes.shape[1]), RIGHT)
    share = np.full(len(KINDS), 0.5)
    chance = np.zeros(len(counts))
    for _ in range(rounds):
        true = np.log(share[kinds]) + yes @ np.log(right[1]) + no @ np.log(1 - right[1])
        false = np.log(1 - share[kinds]) + no @ np.log(right[0]) + yes @ np.log(1 - right[0])
        chance = 1 / (1 + np.exp(np.clip(false - true, -500, 500)))
        for truth, weight, good in ((1, counts * chance, yes), (0, counts * (1 - chance), no)):
            right[truth] = (weight @ good + RIGHT * OPINION) / (weight @ (yes | no) + OPINION)
        total = np.bincount(kinds, counts, len(KINDS))
        share = (np.bincount(kinds, counts * chance, len(KINDS)) + OPINION / 2) / (total + OPINION)
    return chance


def fit(examples: list[tuple[str, ...]], chances: np.ndarray, counts: np.ndarray, steps: int = 300) -> dict[str, float]:
    """Weights of a logistic classifier for the features of ``examples``, learned from chances."""
    names = {name: i for i, name in enumerate(sorted({f for e in examples for f in e}))}
    at = np.array([[names[f] for f in e] for e in examples], np.int64)
    importance = np.log1p(counts) / np.log1p(counts).sum() if len(counts) else counts
    weights, first, second = np.zeros((3, len(names)))
    for step in range(1, steps + 1):
        error = importance * (1 / (1 + np.exp(-weights[at].sum(axis=1))) - chances)
        slope = np.bincount(at.ravel(), np.repeat(error, at.shape[1]), len(names)) + 1e-5 * weights
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        weights = weights - 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-9)
    return dict(zip(names, weights.tolist()))


def _observe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        seen = Counter((c.kind, c.votes, c.features) for text in batch.column(0) for c in candidates(text.as_py()))
        if seen:
            kinds, votes, features = zip(*seen)
            yield pa.RecordBatch.from_arrays([
                pa.array(kinds, pa.int32()), pa.array(votes, pa.list_(pa.int32())), pa.array(features, pa.list_(pa.string())),
                pa.array(seen.values(), pa.int64())], ["kind", "votes", "features", "n"])


def train(rows: DataFrame, sample: int = SAMPLE) -> dict[str, float]:
    """Fit the classifier to all candidates in the first column of ``rows``, texts without nulls."""
    seen = stash(rows.mapInArrow(_observe, "kind int, votes array<int>, features array<string>, n long")
                 .groupBy("kind", "votes", "features").agg(F.sum("n").alias("n")))
    patterns = seen.groupBy("kind", "votes").agg(F.sum("n")).orderBy("kind", "votes").collect()
    drawn = seen.orderBy(F.xxhash64("features"), "features").limit(sample).collect()
    if not drawn:
        return {}
    chance = dict(zip(((kind, tuple(votes)) for kind, votes, _ in patterns), estimate(
        np.array([p[0] for p in patterns]), np.array([p[1] for p in patterns]), np.array([p[2] for p in patterns], float))))
    return fit([tuple(d.features) for d in drawn], np.array([chance[d.kind, tuple(d.votes)] for d in drawn]),
               np.array([d.n for d in drawn], float))


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", sample: int = SAMPLE) -> DataFrame:
    """One row per document: id, and ``spans`` ordered by start and kind: each one's kind, start and
    end, whether the strict rules found it, and the classifier's chance (1 for strict ones)."""
    rows = docs.select(F.col(id_column), text_of(text_column).alias("_text"))
    weights = train(rows.select("_text"), sample)
    fields = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("strict", pa.bool_()), ("chance", pa.float64())])

    def judge(text: str) -> list[dict]:
        out = []
        for c in candidates(text):
            chance = 1.0 if c.strict else 1 / (1 + math.exp(-max(-500.0, sum(weights.get(f, 0.0) for f in c.features))))
            if chance > 0.5:
                out.append((c.start, c.kind, c.end, c.strict, chance))
        return [dict(zip(("kind", "start", "end", "strict", "chance"), (KINDS[k], s, *rest))) for s, k, *rest in sorted(out)]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([judge(t.as_py()) for t in batch.column(1)], pa.list_(fields))],
                                             [id_column, "spans"])

    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(find, f"`{id_column}` {kind}, spans array<struct<kind:string,start:long,end:long,strict:boolean,chance:double>>")


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all documents: how much of each kind is sure, and every span found."""
    found = find_personal_data(documents(spark, data_dir))
    strict = F.filter("spans", lambda s: s["strict"])
    kinds = F.transform(strict, lambda s: s["kind"])
    counts = [F.size(kinds) - F.size(F.array_remove(kinds, kind)) for kind in KINDS]
    return found.select("doc_id", *(n.cast("long").alias(f"n_{kind}") for n, kind in zip(counts, KINDS)), F.sha2(_written(strict), 256).alias("base_sha256"), _written(F.col("spans")).alias("spans"))
