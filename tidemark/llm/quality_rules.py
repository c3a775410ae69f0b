"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document; the ledger keeps the measurements
and one bit per failed rule. Policies are named sets of rules, applied to the
ledger without reading a text again, and ablations are counts over its bits.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import as_bytes, pieces
from tidemark.llm.words import mix, split_words, windows

MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_letters",
)

#: Rule name and the condition under which a document fails it, over MEASURES. The position is the bit; only append.
RULES = (
    ("too_few_words", "n_words < 50"),
    ("repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    ("repeated_lines", "n_dup_lines >= 4 AND 2 * n_dup_lines > n_lines"),
    ("many_symbols", "5 * n_symbols > n_words"),
    ("odd_word_length", "word_chars < 2 * n_words OR word_chars > 15 * n_words"),
    ("mostly_capitals", "2 * n_upper > n_letters"),
)

#: Policy versions: the rules each applies.
POLICIES = {
    "base": ("too_few_words", "repeated_phrases"),
    "v1": tuple(name for name, _ in RULES),
}

_SYMBOL, _UPPER, _LETTER = (np.zeros(256, bool) for _ in range(3))
_SYMBOL[list(b"#*$%&|<>")] = True
_UPPER[65:91] = True
_LETTER[65:91] = _LETTER[97:123] = True


def policy_mask(policy: str) -> int:
    """The bits of the rules that a policy applies."""
    return sum(1 << i for i, (name, _) in enumerate(RULES) if name in POLICIES[policy])


def _repeated_words(words) -> np.ndarray:
    """Per text, the words inside three-word windows that the text holds at least twice."""
    n = len(words.hashes)
    text = np.repeat(np.arange(len(words.counts)), words.counts)
    at = np.flatnonzero(np.arange(n) + 3 <= words.first[1:][text]) if n else np.zeros(0, np.int64)
    keys = windows(words, 3)[at] ^ mix(text[at].astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(n + 1, bool)
    twice[at[order[1:][same]]] = True
    twice[at[order[:-1][same]]] = True
    covered = twice[:n].copy()
    covered[1:] |= twice[: max(n - 1, 0)]
    covered[2:] |= twice[: max(n - 2, 0)]
    total = np.r_[0, np.cumsum(covered, dtype=np.int64)]
    return total[words.first[1:]] - total[words.first[:-1]]


def _lines(text: bytes) -> tuple[int, int]:
    """Lines with a word, and how many of them equal an earlier one."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines), len(lines) - len(set(lines))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        texts = as_bytes(batch["text"])
        words = split_words(texts)
        character = (words.data & 0xC0) != 0x80
        lines = np.array([_lines(t) for t in texts], np.int64).reshape(-1, 2)
        # A space ends every text, so white space is counted with it and taken off again.
        blank = np.isin(words.data, (9, 10, 11, 12, 13, 32))
        values = {
            "n_words": words.counts,
            "word_chars": words.per_text(character & ~blank),
            "n_symbols": words.per_text(_SYMBOL[words.data]),
            "n_dup_lines": lines[:, 1],
            "n_repeat_words": _repeated_words(words),
            "n_lines": lines[:, 0],
            "n_upper": words.per_text(_UPPER[words.data]),
            "n_letters": words.per_text(_LETTER[words.data]),
        }
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], *(pa.array(values[m].astype(np.int64)) for m in MEASURES)], names=["doc_id", *MEASURES]
        )


def ledger(docs: DataFrame) -> DataFrame:
    """doc_id, the MEASURES and ``failed``, the failure bits, for every row of ``docs(doc_id, text)``.

    A null text has no words: its measures are 0 and it fails too_few_words.
    Repeated rows get a row each; other columns are ignored.
    """
    measured = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _measure, "doc_id long, " + ", ".join(f"{m} long" for m in MEASURES)
    )
    bits = [F.when(F.expr(failing), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, (_, failing) in enumerate(RULES)]
    return measured.withColumn("failed", sum(bits[1:], bits[0]))


def apply_policy(rows: DataFrame, policy: str) -> DataFrame:
    """Add ``kept``: whether a ledger row fails none of the policy's rules."""
    return rows.withColumn("kept", F.col("failed").bitwiseAND(F.lit(policy_mask(policy))) == 0)


def ablation(rows: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that only this rule removes.

    The ledger is first counted by failure bits, of which there are at most 2
    to the number of rules, so the shuffle doesn't grow with the documents.
    """
    mask = policy_mask(policy)
    by_bits = rows.groupBy(F.col("failed").bitwiseAND(F.lit(mask)).alias("bits")).agg(F.count("*").alias("n"))
    names = F.array(*(F.struct(F.lit(name).alias("rule"), F.lit(1 << i).cast("long").alias("bit")) for i, (name, _) in enumerate(RULES) if mask >> i & 1))
    each = by_bits.select("bits", "n", F.inline(names))
    fails = F.col("bits").bitwiseAND(F.col("bit")) != 0
    return each.groupBy("rule").agg(
        F.sum(F.when(fails, F.col("n")).otherwise(0)).alias("fails"),
        F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n")).otherwise(0)).alias("only_this_rule"),
    )


def judge_documents(spark, data_dir: str) -> DataFrame:
    """The ledger of the ``documents`` table with the verdict of the current policy."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    base = F.col("failed").bitwiseAND(F.lit(policy_mask("base"))) != 0
    return apply_policy(ledger(docs), "v1").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", base.alias("base_failed"),
        "kept", F.col("failed").alias("failed_rules"), "n_lines", "n_upper", "n_letters",
    )
