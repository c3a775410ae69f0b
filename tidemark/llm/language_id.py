"""Language identification with a small convolutional network over bytes.

The network embeds bytes, runs filters of several widths over them, takes each
filter's maximum over a fixed-length window and feeds those to a softmax. It is
trained here in numpy on labelled texts. A document's language is decided by
all windows of its whole text together.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import as_bytes, pieces, thinned

#: Bytes per window, filter widths, filters per width, numbers per embedded byte.
WINDOW, WIDTHS, FILTERS, EMBED = 256, (2, 3, 4), 12, 8
#: Prediction for texts that are null or hold no letter.
UNDETERMINED = "und"


@dataclass
class Network:
    """embed (256, EMBED); kernels per width (width * EMBED, FILTERS) and their biases; a dense layer."""

    languages: list[str]
    weights: list[np.ndarray]


def _slices(codes: np.ndarray, width: int) -> np.ndarray:
    return np.lib.stride_tricks.sliding_window_view(codes, width, axis=1)


def train(windows: np.ndarray, labels: np.ndarray, languages: list[str], epochs: int = 3, seed: int = 1) -> Network:
    """Fit by Adam on ``windows`` (n, WINDOW) of bytes and the indexes of their languages.

    Few windows are gone through more often, so that there are always about 400 steps or more.
    """
    rng = np.random.default_rng(seed)
    shapes = [(256, EMBED)]
    for width in WIDTHS:
        shapes += [(width * EMBED, FILTERS), (FILTERS,)]
    shapes += [(len(WIDTHS) * FILTERS, len(languages)), (len(languages),)]
    weights = [(rng.normal(0, (1 if i == 0 else (2 / s[0]) ** 0.5), s) if len(s) > 1 else np.zeros(s)).astype(np.float32) for i, s in enumerate(shapes)]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    step = 0
    for _ in range(max(epochs, 400 * 64 // len(windows))):
        for rows in np.array_split(rng.permutation(len(windows)), max(1, len(windows) // 64)):
            step += 1
            for w, g, (m, v) in zip(weights, _gradients(weights, windows[rows], labels[rows]), moments, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= 0.004 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-7)
    return Network(languages, weights)


def _gradients(weights: list[np.ndarray], codes: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    embed, dense, bias = weights[0], weights[-2], weights[-1]
    n = len(codes)
    found, best, inputs = [], [], []
    for k, width in enumerate(WIDTHS):
        grams = _slices(codes, width)
        values = (embed[grams].reshape(-1, width * EMBED) @ weights[1 + 2 * k]).reshape(n, -1, FILTERS)
        at = values.argmax(1)
        found.append(np.take_along_axis(values, at[:, None], 1)[:, 0] + weights[2 + 2 * k])
        best.append(at)
        inputs.append(grams)
    pooled = np.concatenate(found, 1)
    active = np.maximum(pooled, 0)
    odds = _softmax(active @ dense + bias)
    odds[np.arange(n), labels] -= 1
    odds /= n
    out = [np.zeros_like(w) for w in weights]
    out[-2], out[-1] = active.T @ odds, odds.sum(0)
    back = (odds @ dense.T) * (pooled > 0)
    for k, width in enumerate(WIDTHS):
        part = back[:, k * FILTERS : (k + 1) * FILTERS]
        # Only the position of each maximum has a gradient.
        grams = inputs[k][np.arange(n)[:, None], best[k]]
        seen = embed[grams].reshape(n, FILTERS, width * EMBED)
        out[1 + 2 * k] = np.einsum("nfi,nf->if", seen, part)
        out[2 + 2 * k] = part.sum(0)
        to_embed = (part[:, :, None] * weights[1 + 2 * k].T[None]).reshape(-1, EMBED)
        np.add.at(out[0], grams.reshape(-1), to_embed)
    return out


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


class Reader:
    """Applies a network. A filter's response is a sum of one table entry per byte pair,
    so windows need look-ups and additions only."""

    def __init__(self, network: Network):
        embed, self.dense, self.bias = network.weights[0], *network.weights[-2:]
        self.filters = []
        for k, width in enumerate(WIDTHS):
            single = [embed @ network.weights[1 + 2 * k][j * EMBED : (j + 1) * EMBED] for j in range(width)]
            pairs = [(j, (single[j][:, None] + single[j + 1][None]).reshape(-1, FILTERS)) for j in range(0, width - 1, 2)]
            self.filters.append((width, pairs, single[-1] if width % 2 else None, network.weights[2 + 2 * k]))

    def log_odds(self, codes: np.ndarray) -> np.ndarray:
        """Log-probability of each language for windows (n, WINDOW) of bytes."""
        out = np.empty((len(codes), len(self.bias)), np.float32)
        for a in range(0, len(codes), 256):
            rows = codes[a : a + 256]
            pair = rows[:, :-1].astype(np.uint16) * np.uint16(256) + rows[:, 1:]
            found = []
            for width, pairs, last, bias in self.filters:
                n = WINDOW - width + 1
                values = sum(table[pair[:, j : j + n]] for j, table in pairs)
                if last is not None:
                    values += last[rows[:, width - 1 : width - 1 + n]]
                found.append(values.max(1) + bias)
            logits = np.maximum(np.concatenate(found, 1), 0) @ self.dense + self.bias
            top = logits.max(1, keepdims=True)
            out[a : a + 256] = logits - top - np.log(np.exp(logits - top).sum(1, keepdims=True))
        return out


def text_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts cut into windows, the last one of each filled up with zeros; and how many each text has."""
    counts = np.array([-(-len(t) // WINDOW) for t in texts], np.int64)
    filled = b"".join(t.ljust(n * WINDOW, b"\0") for t, n in zip(texts, counts.tolist(), strict=True))
    return np.frombuffer(filled, np.uint8).reshape(-1, WINDOW), counts


def fit(labelled: DataFrame, max_docs: int = 2500, max_bytes: int = 1024) -> Network | None:
    """Train on ``labelled(text, lang)``; null texts and languages are left out.

    At most ``max_docs`` texts are used, drawn at random, and of each a stretch
    of ``max_bytes`` characters from a place chosen by hash. None without any.
    """
    place = F.pmod(F.xxhash64("text", F.lit("place")), F.greatest(F.length("text") - max_bytes, F.lit(1)))
    sample = (
        thinned(labelled.where("lang IS NOT NULL"), max_docs)
        .where("text IS NOT NULL AND text RLIKE '\\\\p{L}'")
        .select("lang", F.xxhash64("text").alias("order"), F.substring("text", (place + 1).cast("int"), F.lit(max_bytes)).alias("text"))
        .orderBy("order", "lang", "text")
        .limit(max_docs)
        .toPandas()
    )
    if sample.empty:
        return None
    languages = sorted(sample["lang"].unique())
    codes, counts = text_windows([t.encode() for t in sample["text"]])
    return train(codes, np.repeat(sample["lang"].map(languages.index).to_numpy(np.int64), counts), languages)


def identify(docs: DataFrame, network: Network | None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score`` for every row, from its text alone.

    The score is the language's probability by the mean log-probability over
    all windows. Texts that are null or hold no letter, and all texts when there
    is no network, are ``und`` with score 0. Other columns pass unchanged.
    """
    reader = Reader(network) if network else None
    fields = [*docs.schema.fields]
    taken = {f.name.lower() for f in fields} & {"lang_pred", "lang_score"}
    if taken:
        raise ValueError(f"rename the columns {sorted(taken)} first")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            texts = as_bytes(batch["text"])
            lang, score = [UNDETERMINED] * len(texts), np.zeros(len(texts))
            lettered = [i for i, t in enumerate(texts) if any(map(str.isalpha, t.decode()))] if reader else []
            if lettered:
                codes, counts = text_windows([texts[i] for i in lettered])
                first = np.r_[0, np.cumsum(counts)[:-1]]
                odds = _softmax(np.add.reduceat(reader.log_odds(codes), first, 0) / counts[:, None])
                for i, row in zip(lettered, odds, strict=True):
                    lang[i], score[i] = network.languages[row.argmax()], min(1.0, float(row.max()))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lang, pa.string()), pa.array(score)], names=[*batch.schema.names, "lang_pred", "lang_score"])

    schema = docs.limit(0).withColumns({"lang_pred": F.lit(""), "lang_score": F.lit(0.0)}).schema
    return docs.mapInArrow(run, schema)


def held_out(doc_id: Column) -> Column:
    """The fifth of the documents, by checksum of their id, that training never sees."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 5 == 0


def identify_documents(spark, data_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled ones that aren't held out."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    network = fit(docs.where(~held_out(F.col("doc_id"))))
    found = identify(docs.select("doc_id", "text"), network)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
