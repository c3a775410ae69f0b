"""Benchmark decontamination: passages of test items inside documents, with a bounded number of edits.

By the q-gram lemma, a text of m characters and a copy of it with k edits share
at least m - q + 1 - k * q of their q-grams, and these lie on diagonals at most
k apart. Shared q-grams are counted in overlapping bands of diagonals; bands
that reach the bound are aligned, within the band, to get the number of edits.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import as_bytes, pieces

#: Length of the q-grams in bytes, and edits allowed per 100 bytes of an item.
Q, EDITS_PER_100 = 12, 6
#: Bytes of items that one pass over the documents looks for.
BLOCK_BYTES = 4 << 20
_SLOT_BITS = 22
_ODD = np.uint64(0x9E3779B97F4A7C15)
_FOLD = bytes.maketrans(b"\t\n\v\f\r", b"     ")


def _fold(text: bytes) -> bytes:
    """A-Z lower-cased and white space as spaces, byte for byte."""
    return text.lower().translate(_FOLD)


def _grams(text: bytes) -> np.ndarray:
    """A 64-bit hash of the Q bytes from each position on."""
    n = len(text) - Q + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    first = np.ndarray(n, "<u8", text, 0, (1,))
    last = np.ndarray(n, "<u4", text, 8, (1,))
    return (first * _ODD) ^ ((last.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93))


class Passages:
    """The q-grams of a block of items, and the edit budget and q-gram bound of each."""

    def __init__(self, items: list[tuple[int, bytes]]):
        self.ids = [i for i, _ in items]
        self.texts = [_fold(t) for _, t in items]
        size = np.array([len(t) for t in self.texts], np.int64)
        # The bound must stay above zero, or it would say nothing.
        self.budget = np.maximum(np.minimum(size * EDITS_PER_100 // 100, (size - Q) // Q), 0)
        self.bound = size - Q + 1 - self.budget * Q
        self.band = int(self.budget.max(initial=0)) + 1
        grams = [_grams(t) for t in self.texts]
        keys = np.concatenate(grams) if grams else np.zeros(0, np.uint64)
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.item = np.repeat(np.arange(len(items)), [len(g) for g in grams])[order]
        self.place = np.concatenate([np.arange(len(g)) for g in grams] or [np.zeros(0, np.int64)])[order]
        self.seen = np.zeros(1 << _SLOT_BITS, bool)
        self.seen[self._slot(self.keys)] = True

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return ((keys * _ODD) >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)

    def find(self, text: bytes) -> list[tuple[int, int, int, int]]:
        """``(item, start, end, edits)`` in bytes for every passage of ``text`` within an item's budget."""
        grams = _grams(text)
        at = np.flatnonzero(self.seen[self._slot(grams)])
        low, high = (np.searchsorted(self.keys, grams[at], side) for side in ("left", "right"))
        at, low, count = at[high > low], low[high > low], (high - low)[high > low]
        if not len(at):
            return []
        entry = np.repeat(low - np.r_[0, np.cumsum(count)[:-1]], count) + np.arange(count.sum())
        item = self.item[entry]
        diagonal = np.repeat(at, count) - self.place[entry]
        # Bands are twice as wide as the largest budget and overlap by half, so any k + 1 diagonals lie in one.
        number = (diagonal // self.band)[:, None] - np.array([0, 1])
        offset = 1 + int(max(map(len, self.texts))) // self.band + 1
        span = offset + len(text) // self.band + 2
        keys, shared = np.unique(np.repeat(item, 2) * span + (number.reshape(-1) + offset), return_counts=True)
        reach = shared >= self.bound[keys // span]
        found = []
        for key in keys[reach].tolist():
            i, band = key // span, (key % span - offset) * self.band
            if match := self._align(i, text, band):
                found.append((i, *match))
        return _best(found)

    def _align(self, i: int, text: bytes, diagonal: int) -> tuple[int, int, int] | None:
        """The best alignment of item i that starts on the band's diagonals; None beyond the budget."""
        item, k = self.texts[i], int(self.budget[i])
        a, width = max(0, diagonal - k), 2 * self.band + 2 * k
        exact = text.find(item, a, a + width + len(item))
        if exact >= 0:
            return exact, exact + len(item), 0
        # cost[j]: edits of the item's first r bytes against text from some start up to diagonal + j + r.
        column = np.arange(width)
        padded = np.zeros(width + len(item), np.int16) - 1
        there = np.frombuffer(text[a : a + len(padded)], np.uint8)
        padded[: len(there)] = there
        cost, start = np.zeros(width, np.int64), column.copy()
        for r, byte in enumerate(item):
            replace = cost + (padded[r : r + width] != byte)
            leave = np.r_[cost[1:], len(item)] + 1
            use = leave < replace
            best = np.where(use, leave, replace)
            start = np.where(use, np.r_[start[1:], 0], start)
            # Bytes that only the text has: the least of best[j - d] + d.
            packed = np.minimum.accumulate((best - column) * width + column)
            source = packed % width
            cost, start = best[source] + column - source, start[source]
        j = int(cost.argmin())
        end = a + j + len(item)
        return (a + int(start[j]), min(end, len(text)), int(cost[j])) if cost[j] <= k else None


def _best(found: list[tuple[int, int, int, int]]) -> list[tuple[int, int, int, int]]:
    """Of overlapping matches of one item, the one with the fewest edits, then the first."""
    kept: list[tuple[int, int, int, int]] = []
    for match in sorted(found, key=lambda m: (m[0], m[3], m[1])):
        if all(match[0] != m[0] or match[2] <= m[1] or m[2] <= match[1] for m in kept):
            kept.append(match)
    return sorted(kept, key=lambda m: (m[1], m[0]))


def _search(passages: Passages):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64()), ("edits", pa.int64())])
        for batch in pieces(batches):
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), as_bytes(batch["text"]), strict=True):
                for i, a, b, edits in passages.find(_fold(text)):
                    start = len(text[:a].decode(errors="ignore"))
                    end = start + len(text[a:b].decode(errors="ignore"))
                    rows.append((doc_id, passages.ids[i], start, end, edits))
            columns = zip(*rows, strict=True) if rows else [[]] * len(schema)
            yield pa.RecordBatch.from_arrays([pa.array(list(c), f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    return run


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every occurrence of an item of ``benchmark(item_id, text)`` in the texts of ``docs(doc_id, text)``.

    Returns doc_id, item_id, start and end (code points, end exclusive) and
    edits, in UTF-8 bytes. Letters A-Z and kinds of white space count as equal.
    Null and empty texts hold nothing, and items under Q bytes are not looked
    for. Repeated documents give repeated rows. Items go to the tasks in blocks
    of bounded size, each of which is one pass over the documents.
    """
    items = benchmark.where(F.octet_length("text") >= Q).select(F.col("item_id").cast("long"), "text")
    total = items.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    blocks = -(-total // BLOCK_BYTES)
    texts = docs.select(F.col("doc_id").cast("long"), "text").where(F.octet_length("text") >= Q)
    found = None
    for block in range(max(blocks, 1)):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(max(blocks, 1))) == block).distinct().collect()
        part = texts.mapInArrow(_search(Passages([(r.item_id, r.text.encode()) for r in rows])), "doc_id long, item_id long, start long, end long, edits long")
        found = part if found is None else found.unionByName(part)
    return found


def find_leaks(spark, data_dir: str) -> DataFrame:
    """Benchmark passages in the ``documents`` table."""
    tables = (spark.read.parquet(os.path.join(data_dir, f"{name}.parquet")) for name in ("documents", "benchmark"))
    return find_passages(*tables)
