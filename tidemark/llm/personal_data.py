"""Personal data spans: exact patterns, and a classifier trained by weak supervision.

Spans that match the exact patterns of e-mail addresses, IP addresses, payment
cards and international phone numbers always count. Looser candidates (written
out e-mail addresses, national phone numbers, oddly grouped cards) are judged:
labelers that look at format, check digits, known prefixes, context and
neighbouring characters vote on every candidate; expectation-maximisation over
the counts of vote patterns estimates how far each labeler can be trusted; and
the labels this gives train a logistic regression that decides.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import pieces, thinned, written

KINDS = ("email", "ip", "card", "phone")
LABELERS = ("format", "check", "gazetteer", "context", "edges")
FEATURES = 1 << 12

Span = tuple[str, int, int]

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Starting only where a run of digits starts finds the same matches without trying every digit.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

_LOOSE_EMAIL = re.compile(r"(?<![\w.+-])[\w.+-]{1,64} ?[\[(]at[\])] ?[\w-]{1,64}(?: ?(?:\.|[\[(]dot[\])]) ?[\w-]{1,64}){1,4}", re.I | re.A)
_LOOSE_NUMBER = re.compile(r"(?<![0-9])(?:\([0-9]{2,5}\)|[0-9]+)(?:[ ./-]{0,2}[0-9]+)*")

# What the gazetteer labeler knows: common top-level domains, first digits of card issuers, first digits of
# national phone numbers.
TOP_LEVEL = frozenset("com org net edu gov info io de fr es uk it nl eu us ca ch at be".split())
CARD_PREFIXES = ("4", "51", "52", "53", "54", "55", "34", "37", "6011", "65", "35")
PHONE_PREFIXES = ("0", "1", "2", "3", "6", "7", "8", "9")
# Words before a span that speak for personal data, and against it.
FOR = re.compile(r"\b(?:tel|phone|telephone|telefon|téléphone|teléfono|call|fax|mobile|mobil|mail|e-?mail|contact|kontakt|card|visa|karte|carte|tarjeta|ip)\b", re.I)
AGAINST = re.compile(r"\b(?:isbn|issn|order|version|serial|id|ref|article|art|token|key|sku|doi|page)\b", re.I)


def _emails(text: str) -> Iterator[Span]:
    """Leftmost matches, found from each @ outwards so that long runs of letters cost nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        name = at - free - len(text[free:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if name else None
        if domain:
            yield "email", at - name, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of those before."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def exact_spans(text: str) -> list[Span]:
    """Spans of the exact patterns, by kind and then by start; matches that fail their check are dropped."""
    out = list(_emails(text)) if "@" in text else []
    if not _DIGIT.search(text):
        return out
    out += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(digits := m[0].replace(" ", "").replace("-", "")) <= 19 and luhn(digits):
            out.append(("card", *m.span()))
    if "+" in text:
        out += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= sum(map(str.isdigit, m[0])) <= 15]
    return out


def loose_spans(text: str, exact: list[Span]) -> list[Span]:
    """Further candidates, none of which overlaps an exact span."""
    out: list[Span] = []
    if "at)" in text.lower() or "at]" in text.lower():
        out += [("email", *m.span()) for m in _LOOSE_EMAIL.finditer(text)]
    if _DIGIT.search(text):
        for m in _LOOSE_NUMBER.finditer(text):
            if m.end() - m.start() >= 8 and 8 <= (n := sum(map(str.isdigit, m[0]))) <= 19:
                out.append(("card" if n >= 13 else "phone", *m.span()))
    taken = sorted((a, b) for _, a, b in exact)
    free, at = [], 0
    for kind, a, b in sorted(out, key=lambda s: s[1]):
        while at < len(taken) and taken[at][1] <= a:
            at += 1
        if at == len(taken) or taken[at][0] >= b:
            free.append((kind, a, b))
    return free


def votes(text: str, span: Span, exact: bool) -> list[int]:
    """1, -1 or 0 (no opinion) from each of the LABELERS."""
    kind, a, b = span
    found, before = text[a:b], text[max(0, a - 32) : a]
    digits = "".join(c for c in found if c.isdigit())
    grouped = {"card": r"[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}", "phone": r"\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}"}
    form = 1 if exact or kind == "email" else (1 if re.fullmatch(grouped[kind], found) else -1)
    if kind == "card":
        check, known = (1 if luhn(digits) else -1), digits.startswith(CARD_PREFIXES)
    elif kind == "phone":
        check, known = (1 if 10 <= len(digits) <= 13 else -1), digits.startswith(PHONE_PREFIXES)
    elif kind == "email":
        check, known = 0, re.split(r"[.\])\s]+", found)[-1].lower() in TOP_LEVEL
    else:
        check, known = 0, not digits.startswith("0")
    context = 1 if FOR.search(before) else (-1 if AGAINST.search(before) else 0)
    joined = text[a - 1 : a].isalnum() or text[b : b + 1].isalnum()
    return [form, check, 1 if known else -1, context, -1 if joined else 1]


def features(text: str, span: Span, cast: list[int]) -> list[int]:
    """Hashed features of a span: its votes, its shape and the words before it."""
    kind, a, b = span
    shape = re.sub(r"[A-Za-z]+", "a", re.sub(r"[0-9]", "0", text[a:b]))[:40]
    names = [f"{kind} {name} {vote}" for name, vote in zip(LABELERS, cast, strict=True)]
    names += [f"{kind} shape {shape[i : i + 4]}" for i in range(max(1, len(shape) - 3))]
    names += [f"before {word.lower()}" for word in text[max(0, a - 32) : a].split()[-2:]]
    return sorted({zlib.crc32(name.encode()) % FEATURES for name in names})


_CANDIDATE = pa.struct(
    [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("exact", pa.bool_()),
     ("votes", pa.string()), ("features", pa.list_(pa.int32()))]
)


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        rows = []
        for text in batch["text"].to_pylist():
            text = text or ""
            exact = exact_spans(text)
            row = []
            for spans, sure in ((exact, True), (loose_spans(text, exact), False)):
                for span in spans:
                    cast = votes(text, span, sure)
                    row.append((*span, sure, ",".join(map(str, cast)), features(text, span, cast)))
            rows.append([dict(zip(("kind", "start", "end", "exact", "votes", "features"), x, strict=True)) for x in row])
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(rows, pa.list_(_CANDIDATE))], names=["doc_id", "candidates"])


def estimate(patterns: dict[tuple[str, str], int], rounds: int = 30) -> dict[tuple[str, str], float]:
    """Expectation-maximisation: the probability that a span with a kind and vote pattern is personal data.

    ``patterns`` counts spans by kind and votes. Each labeler has its own
    chances of voting 1, 0 and -1 on true and on false spans; each kind its share of true ones.
    """
    keys = list(patterns)
    counts = np.array([patterns[k] for k in keys], float)
    cast = np.array([[int(v) for v in votes.split(",")] for _, votes in keys]) + 1
    kind = np.array([KINDS.index(k) for k, _ in keys])
    true = np.where((cast - 1).sum(1) > 0, 0.9, 0.1)
    for _ in range(rounds):
        prior = np.array([(counts * true)[kind == k].sum() + 1 for k in range(len(KINDS))]) / np.array([counts[kind == k].sum() + 2 for k in range(len(KINDS))])
        odds = np.log(prior[kind]) - np.log1p(-prior[kind])
        for labeler in range(len(LABELERS)):
            chance = np.ones((2, 3))
            for side, weight in enumerate((counts * true, counts * (1 - true))):
                np.add.at(chance[side], cast[:, labeler], weight)
            chance /= chance.sum(1, keepdims=True)
            odds += np.log(chance[0] / chance[1])[cast[:, labeler]]
        true = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return dict(zip(keys, true.tolist(), strict=True))


def train(rows: list[list[int]], labels: np.ndarray, epochs: int = 60) -> np.ndarray:
    """Logistic regression on sets of feature numbers with labels between 0 and 1; the last weight is the bias."""
    weights, scale = np.zeros(FEATURES + 1), np.full(FEATURES + 1, 1e-6)
    index = np.concatenate([np.array([*r, FEATURES]) for r in rows])
    owner = np.repeat(np.arange(len(rows)), [len(r) + 1 for r in rows])
    for _ in range(epochs):
        odds = np.bincount(owner, weights[index], len(rows))
        error = 1 / (1 + np.exp(-odds)) - labels
        slope = np.bincount(index, error[owner], FEATURES + 1) / len(rows) + 1e-5 * weights
        scale += slope**2
        weights -= 0.5 * slope / np.sqrt(scale)
    return weights


def find_personal_data(docs: DataFrame, max_training: int = 20_000) -> DataFrame:
    """``(doc_id, spans)`` for every row of ``docs(doc_id, text)``.

    ``spans`` is a list of (kind, start, end, exact) in code points, end
    exclusive, ordered by kind as in KINDS, then by start. Exact spans always
    stay; others are the classifier's. It is trained on at most
    ``max_training`` candidates, drawn at random; the reliabilities come from
    all. Null and empty texts have no spans; repeated rows get a row each.
    """
    fields = "array<struct<kind:string,start:int,end:int,exact:boolean,votes:string,features:array<int>>>"
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    found = written(texts.mapInArrow(_candidates, f"doc_id long, candidates {fields}"), "candidates")
    each = found.select("doc_id", F.inline("candidates"))
    # At most 4 * 3^5 patterns, whatever the number of documents.
    patterns = {(r.kind, r.votes): r.n for r in each.groupBy("kind", "votes").agg(F.count("*").alias("n")).collect()}
    sample = thinned(each, max_training).select("doc_id", "start", "kind", "votes", "features").orderBy(F.xxhash64("doc_id", "start"), "doc_id", "start").limit(max_training).collect()
    chance = estimate(patterns) if patterns else {}
    weights = train([r.features for r in sample], np.array([chance[r.kind, r.votes] for r in sample])) if sample else np.zeros(FEATURES + 1)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("exact", pa.bool_())]))
        for batch in batches:
            rows = []
            for candidates in batch["candidates"].to_pylist():
                keep = [c for c in candidates if c["exact"] or weights[c["features"]].sum() + weights[-1] > 0]
                keep.sort(key=lambda c: (KINDS.index(c["kind"]), c["start"], c["end"]))
                rows.append([{k: c[k] for k in ("kind", "start", "end", "exact")} for c in keep])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(rows, kind)], names=["doc_id", "spans"])

    return found.mapInArrow(judge, "doc_id long, spans array<struct<kind:string,start:int,end:int,exact:boolean>>")


def scan_documents(spark, data_dir: str) -> DataFrame:
    """Personal data in the ``documents`` table: counts and a digest of the exact spans, and all spans as text."""
    found = find_personal_data(spark.read.parquet(os.path.join(data_dir, "documents.parquet")))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["exact"] & (s["kind"] == kind))).cast("long").alias(f"n_{kind}")

    exact = F.filter("spans", lambda s: s["exact"])
    counts = [count(kind) for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(exact), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
