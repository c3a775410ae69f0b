"""Byte-level BPE encoding and decoding of whole texts.

Long texts are cut into overlapping chunks that are pre-tokenised in parallel,
each from its own start. A pre-token depends only on the text from its start
on, so where two chunks first agree on a boundary inside their overlap they
agree from there on: those places cut the text into pieces that can be encoded
separately and put together again without any difference to the whole. The
pattern looks one character ahead after white space, so only boundaries between
a character and following white space are used.
"""

from __future__ import annotations

import functools
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import as_bytes, pieces, written
from tidemark.llm.tokenizer import SPLIT_PATTERN, encoding, rank_file

#: Characters per chunk, and how far a chunk reaches into the next one.
CHUNK, OVERLAP = 32_768, 512
#: Token ids that one decoding step works on.
PIECE_IDS = 1 << 18


@functools.lru_cache(maxsize=1)
def _pattern() -> regex.Pattern:
    return regex.compile(SPLIT_PATTERN)


def _ids(column: pa.Array, ranks: bytes) -> pa.Array:
    encode = encoding(ranks).encode_to_numpy
    found = [encode(t.decode(), disallowed_special=()).astype(np.int32) for t in as_bytes(column)]
    offsets = np.r_[0, np.cumsum([len(x) for x in found], dtype=np.int64)].astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(found) if found else np.zeros(0, np.int32)))


def _encode_column(ranks: bytes):
    """A function for mapInArrow that replaces the column ``text`` by ``ids``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            rest = batch.drop_columns(["text"])
            yield pa.RecordBatch.from_arrays([*rest.columns, _ids(batch["text"], ranks)], names=[*rest.schema.names, "ids"])

    return run


def _cut(size: int, overlap: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, count = TaskContext.get().partitionId(), 0
        names = ["row", "doc_id", "chunk", "text"]
        for batch in pieces(batches):
            for doc_id, text in zip(batch["doc_id"], batch["text"].to_pylist(), strict=True):
                parts = [text[a : a + size + overlap] for a in range(0, len(text), size)]
                columns = [[f"{task}-{count}"] * len(parts), [doc_id.as_py()] * len(parts), range(len(parts)), parts]
                types = [pa.string(), pa.int64(), pa.int32(), pa.string()]
                yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types, strict=True)], names=names)
                count += 1

    return run


def _boundaries(size: int, overlap: int):
    """Adds ``head`` and ``tail``: where pre-tokens start in the overlap with the chunk before and with the next."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = _pattern().finditer
        for batch in pieces(batches):
            heads, tails = [], []
            for text in batch["text"].to_pylist():
                starts = [m.start() for m in find(text)]
                starts = np.array([s for s in starts if text[s] in " \n" and s and not text[s - 1].isspace()], np.int32)
                heads.append(starts[starts < overlap])
                tails.append(starts[starts >= size] - size)
            more = [pa.array(x, pa.list_(pa.int32())) for x in (heads, tails)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *more], names=[*batch.schema.names, "head", "tail"])

    return run


def _encode_long(texts: DataFrame, ranks: bytes, size: int, overlap: int) -> DataFrame:
    cut = texts.mapInArrow(_cut(size, overlap), "row string, doc_id long, chunk int, text string")
    chunks = written(
        cut.repartition("row", "chunk").mapInArrow(
            _boundaries(size, overlap), "row string, doc_id long, chunk int, text string, head array<int>, tail array<int>"
        ),
        "chunks",
    )
    # The first common boundary of each overlap; the first chunk starts at 0, the last ends with the text.
    order = Window.partitionBy("row").orderBy("chunk")
    common = F.array_min(F.array_intersect("head", F.lag("tail").over(order)))
    seams = chunks.select("row", "chunk", F.when(F.col("chunk") == 0, 0).otherwise(common).alias("begin"))
    last = F.lead("chunk").over(order).isNull()
    seams = seams.withColumns({"last": last, "end": F.lead("begin").over(order)})
    # A pre-token longer than the overlap leaves no common boundary; such a text is encoded in one go.
    unsure = F.max(F.col("begin").isNull()).over(Window.partitionBy("row"))
    seams = seams.withColumn("whole", unsure)
    joined = chunks.select("row", "doc_id", "chunk", "text").join(seams, ["row", "chunk"])
    upto = F.when(F.col("last"), F.length("text")).otherwise(F.col("end") + size)
    part = F.substring("text", F.col("begin") + 1, upto - F.col("begin"))
    encoded = joined.where("NOT whole").select("row", "doc_id", "chunk", part.alias("text")).mapInArrow(
        _encode_column(ranks), "row string, doc_id long, chunk int, ids array<int>"
    )
    ordered = F.sort_array(F.collect_list(F.struct("chunk", "ids")))
    stitched = encoded.groupBy("row", "doc_id").agg(F.flatten(F.transform(ordered, lambda x: x["ids"])).alias("ids"))

    body = F.struct("chunk", F.when(F.col("last"), F.col("text")).otherwise(F.substring("text", 1, size)).alias("text"))
    whole = joined.where("whole").groupBy("row", "doc_id").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(body)), lambda x: x["text"]), "").alias("text")
    )
    return stitched.select("doc_id", "ids").unionByName(
        whole.select("doc_id", "text").mapInArrow(_encode_column(ranks), "doc_id long, ids array<int>")
    )


def encode(docs: DataFrame, ranks: bytes | None = None, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """``(doc_id, ids)``: the token ids of every whole text of ``docs(doc_id, text)``.

    The ids are those of encoding the text in one go, without special tokens.
    A null text counts as empty and has no ids. Repeated rows get a row each.
    """
    ranks = ranks or rank_file()
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    short = texts.where(F.length("text") <= chunk + overlap).mapInArrow(_encode_column(ranks), "doc_id long, ids array<int>")
    return short.unionByName(_encode_long(texts.where(F.length("text") > chunk + overlap), ranks, chunk, overlap))


def _small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about PIECE_IDS token ids; a longer text stays whole."""
    for batch in batches:
        if batch.num_rows:
            part = np.cumsum(pc.fill_null(pc.list_value_length(batch["ids"]), 0).to_numpy(zero_copy_only=False), dtype=np.int64) // PIECE_IDS
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
            yield from (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:], strict=False))


def _texts(ids: pa.ListArray, ranks: bytes) -> list[bytes]:
    decode_bytes = encoding(ranks).decode_bytes
    return [decode_bytes(x.values.to_numpy().tolist()) for x in ids]


def decode(encoded: DataFrame, ranks: bytes | None = None) -> DataFrame:
    """``(doc_id, ids, decoded)``: the raw bytes of the ids, one token's after the other's."""
    ranks = ranks or rank_file()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _small(batches):
            decoded = pa.array(_texts(part["ids"], ranks), pa.binary())
            yield pa.RecordBatch.from_arrays([part["doc_id"], part["ids"], decoded], names=["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, decoded binary")


def round_trip_digests(docs: DataFrame, ranks: bytes | None = None) -> DataFrame:
    """Encode and decode every text; token count and digests of the ids (little-endian, 32 bits) and decoded bytes.

    The ids are stored first, so that no task holds the encoder's and the decoder's Python process at once.
    """
    ranks = ranks or rank_file()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _small(batches):
            ids = [x.values.to_numpy().astype("<u4") for x in part["ids"]]
            columns = [
                part["doc_id"],
                pa.array([len(x) for x in ids], pa.int64()),
                pa.array([hashlib.sha256(x.tobytes()).hexdigest() for x in ids], pa.string()),
                pa.array([hashlib.sha256(text).hexdigest() for text in _texts(part["ids"], ranks)], pa.string()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    encoded = written(encode(docs, ranks), "token-ids")
    return encoded.mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def round_trip_documents(spark, data_dir: str) -> DataFrame:
    """Token digests of the ``documents`` table."""
    return round_trip_digests(spark.read.parquet(os.path.join(data_dir, "documents.parquet")))
