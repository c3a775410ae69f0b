"""Nearest neighbours by inner product, found through randomly rotated one-bit codes.

A code holds the signs of a vector's components after a random rotation into more
dimensions, and two scalars: the vector's length, and how well the signs agree with
its direction. Both together estimate the inner product with any query without
bias, and the second also says how far the estimate can be off. Rows whose upper
bound reaches the k-th highest lower bound are compared exactly; all others are
ruled out by their codes alone.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm import vectors
from tidemark.llm.tables import written

#: Neighbours of a query.
NEIGHBOURS = 20
#: Code bits for each component. More bits make closer estimates: errors shrink with their square root.
BITS = 4
#: Half the width of the error bounds, in standard deviations.
DEVIATIONS = 3.0
#: Added to them for the rounding of single-precision estimates.
ROUNDING = 1e-5
#: Every row whose vec_id is divisible by this is a query of the ``embeddings`` job.
QUERY_STEP = 20
#: Pairs of vectors that are multiplied at once.
PAIRS = 1 << 18


def rotation(length: int, seed: int = 1) -> np.ndarray:
    """A random map of vectors of this length into BITS times as many dimensions that keeps inner products."""
    bits = -(-length * BITS // 8) * 8
    return np.linalg.qr(np.random.default_rng(seed).standard_normal((bits, length)))[0].T


def encode(values: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs, length and agreement (the inner product of unit code and unit vector) of each vector."""
    length = np.linalg.norm(values, axis=1)
    turned = values @ turn
    agreement = np.abs(turned).sum(axis=1) / (np.sqrt(turned.shape[1]) * length)
    return np.packbits(turned > 0, axis=1), length, agreement


def _encoded(batches):
    for batch in batches:
        if batch.num_rows == 0:
            continue
        lengths = batch["vector"].value_lengths().to_numpy()
        for n in np.unique(lengths):
            rows = batch.filter(pa.array(lengths == n))
            codes, length, agreement = encode(vectors.matrix(rows["vector"]), rotation(int(n)))
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(length), pa.array(agreement)],
                names=[*rows.schema.names, "code", "norm", "agreement"],
            )


def index(rows: DataFrame) -> DataFrame:
    """``rows(vec_id, vector)`` with their codes. Vectors that are null, zero, empty or hold null or non-finite components are left out."""
    known = rows.where(vectors.usable("vector") & F.exists("vector", lambda x: x != 0) & F.col("vec_id").isNotNull())
    known = known.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<double>"))
    return known.mapInArrow(_encoded, "vec_id long, vector array<double>, code binary, norm double, agreement double")


def _bounds(turned: np.ndarray, size: np.ndarray, codes: np.ndarray, norm: np.ndarray, agreement: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bounds of the inner products of coded rows with rotated queries (of length ``size``)."""
    bits = codes.shape[1] * 8
    signs = np.unpackbits(codes, axis=1).astype(np.float32) * 2 - 1
    estimate = (signs @ turned.T) * (norm / (np.sqrt(bits) * agreement)).astype(np.float32)[:, None]
    error = norm * (DEVIATIONS * np.sqrt(np.maximum(1 - agreement**2, 0) / (bits - 1)) / agreement + ROUNDING)
    margin = error.astype(np.float32)[:, None] * size
    return estimate - margin, estimate + margin


def _search(k: int):
    def compare(queries: pa.Table, rows: pa.Table) -> pa.Table:
        wanted, values = vectors.matrix(queries["vector"]), vectors.matrix(rows["vector"])
        ids, query_ids = rows["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
        codes = np.frombuffer(b"".join(rows["code"].to_pylist()), np.uint8).reshape(len(ids), -1)
        norm, agreement = rows["norm"].to_numpy(), rows["agreement"].to_numpy()
        turned = (wanted @ rotation(wanted.shape[1])).astype(np.float32)
        size = np.linalg.norm(wanted, axis=1).astype(np.float32)
        reached = np.full(len(wanted), -np.inf, np.float32)
        found = [np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)]
        for at in range(0, len(ids), vectors.STEP):
            part = slice(at, at + vectors.STEP)
            low, high = _bounds(turned, size, codes[part], norm[part], agreement[part])
            itself = ids[part, None] == query_ids
            low[itself] = high[itself] = -np.inf
            if len(low) >= k:
                reached = np.maximum(reached, np.partition(low, len(low) - k, axis=0)[len(low) - k])
            row, column = np.nonzero((high >= reached) & ~itself)
            for some in range(0, len(row), PAIRS):
                r, q = row[some : some + PAIRS], column[some : some + PAIRS]
                score = np.einsum("ij,ij->i", values[at + r], wanted[q])
                found = [np.concatenate(x) for x in zip(found, (q, score, ids[at + r]), strict=True)]
                keep = vectors.best(*found, k)
                found = [x[keep] for x in found]
            # The k-th exact score so far rules out more rows than estimates do.
            count = np.bincount(found[0], minlength=len(wanted))
            full = count >= k
            reached[full] = np.maximum(reached[full], found[1][np.cumsum(count)[full] - 1].astype(np.float32))
        return pa.table({"query_id": query_ids[found[0]], "vec_id": found[2], "score": found[1]})

    return compare


def search(queries: DataFrame, rows: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` rows with the largest inner product for each query; both tables have vec_id and vector.

    Returns query_id, rank (from 1), vec_id and score, the exact inner product.
    Ties go to the smaller vec_id; a row with the query's own vec_id is no
    neighbour, and fewer than ``k`` others are all returned. A true neighbour is
    missed only if its error lies beyond DEVIATIONS. Vectors that are null, zero,
    empty or hold null or non-finite components take no part, and vectors of different
    lengths never meet. Rows with one vec_id count once; other columns are ignored.
    """
    coded = written(index(rows), "vector-codes")
    wanted = index(queries).select("vec_id", "vector")
    found = vectors.by_tiles(wanted, coded, _search(k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbours of every QUERY_STEP-th row of the ``embeddings`` table among all its rows."""
    rows = spark.read.parquet(os.path.join(data_dir, "embeddings.parquet")).select("vec_id", F.col("embedding").alias("vector"))
    return search(rows.where(F.col("vec_id") % QUERY_STEP == 0), rows)
