"""k-means over vectors in Hilbert order, with zone maps.

A Hilbert curve through all dimensions brings near vectors together. Runs of it
form blocks, and each block keeps the smallest and largest value of every component.
From this box follow the least and the greatest distance of any of its vectors to a
centroid: a centroid whose least distance exceeds another's greatest can be nearest
to none of them. Only the remaining ones are compared with the block's vectors. All
arithmetic is on whole numbers, so results don't depend on how the table is spread.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import vectors
from tidemark.llm.tables import thinned, written

#: Clusters, rounds, components of a vector, and the seed that chooses the first centroids.
CLUSTERS, ROUNDS, LENGTH, SEED = 40, 5, 64, 2
#: Vectors in a block, and bits of each component on the curve.
BLOCK, CURVE_BITS = 256, 4
#: Rows from which the curve's scale is taken. It decides the order of vectors, never a result.
SCALE_ROWS = 10_000


def hilbert_keys(cells: np.ndarray, bits: int = CURVE_BITS) -> np.ndarray:
    """Places on a Hilbert curve, as rows of bytes in sorting order, of points with whole coordinates below 2**bits."""
    x = cells.T.astype(np.uint32)
    for level in range(bits - 1, 0, -1):
        below = np.uint32((1 << level) - 1)
        for axis in x:
            turned = (axis >> np.uint32(level) & np.uint32(1)).astype(bool)
            swapped = np.where(turned, np.uint32(0), (x[0] ^ axis) & below)
            x[0] ^= np.where(turned, below, swapped)
            axis ^= swapped
    np.bitwise_xor.accumulate(x, axis=0, out=x)
    flips = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flips ^= np.where(x[-1] >> np.uint32(level) & np.uint32(1), np.uint32((1 << level) - 1), np.uint32(0))
    x ^= flips
    planes = [(x.T >> np.uint32(level)) & np.uint32(1) for level in range(bits - 1, -1, -1)]
    return np.packbits(np.concatenate(planes, axis=1).astype(np.uint8), axis=1)


def _keyed(center: np.ndarray, spread: np.ndarray):
    """Adds each vector's whole components and its place on a curve over two standard deviations around the mean."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows == 0:
                continue
            whole = vectors.whole_steps(vectors.matrix(batch["vector"]))
            cells = np.clip((whole - center) / spread * 0.25 + 0.5, 0, 1 - 1e-9) * (1 << CURVE_BITS)
            keys = [k.tobytes() for k in hilbert_keys(cells.astype(np.uint32))]
            yield pa.RecordBatch.from_arrays([batch["vec_id"], _lists(whole), pa.array(keys, pa.binary())], names=["vec_id", "whole", "place"])

    return run


def _lists(rows: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]), pa.array(rows.astype(np.int64).reshape(-1))
    )


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of ordered vectors, with the bounds of their components."""
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            part = batch.slice(at, BLOCK)
            whole = vectors.matrix(part["whole"])
            rows = [part["vec_id"].to_numpy()[None], whole.reshape(1, -1), whole.min(axis=0)[None], whole.max(axis=0)[None]]
            yield pa.RecordBatch.from_arrays([_lists(r) for r in rows], names=["vec_ids", "members", "low", "high"])


def block_table(rows: DataFrame) -> DataFrame:
    """Blocks ``(vec_ids, members, low, high)`` of ``rows(vec_id, vector)``, all of one length, in Hilbert order."""
    sample = thinned(rows, SCALE_ROWS).select("vector").limit(2 * SCALE_ROWS).toArrow()["vector"]
    whole = vectors.whole_steps(vectors.matrix(sample))
    keyed = rows.mapInArrow(_keyed(whole.mean(axis=0), np.maximum(whole.std(axis=0), 1)), "vec_id long, whole array<long>, place binary")
    # The id spreads vectors that share one place over several tasks.
    ordered = keyed.repartitionByRange("place", "vec_id").sortWithinPartitions("place", "vec_id").select("vec_id", "whole")
    return written(ordered.mapInArrow(_blocks, "vec_ids array<long>, members array<long>, low array<long>, high array<long>"), "vector-blocks")


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Which centroids can be nearest to a vector inside the box."""
    below, above = low - centroids, centroids - high
    least = (np.maximum(np.maximum(below, above), 0) ** 2).sum(axis=1)
    greatest = (np.maximum(np.abs(below), np.abs(above)) ** 2).sum(axis=1)
    return np.flatnonzero(least <= greatest.min())


def _nearest(batch: pa.RecordBatch, centroids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, components, nearest centroid (the smaller number in a tie) and squared distance of each block's vectors."""
    width = centroids.shape[1]
    for i in range(batch.num_rows):
        ids, members, low, high = (batch[c][i].values.to_numpy() for c in ("vec_ids", "members", "low", "high"))
        members = members.reshape(-1, width).astype(np.float64)
        near = candidates(low.astype(np.float64), high.astype(np.float64), centroids)
        some = centroids[near]
        squares = [np.array([vectors.products(x[None], x[None])[0, 0] for x in some]), vectors.products(members, some)]
        own = (members.astype(np.int64) ** 2).sum(axis=1)
        distance = own[:, None] - 2 * squares[1] + squares[0]
        chosen = distance.argmin(axis=1)
        yield ids, members, near[chosen], distance[np.arange(len(ids)), chosen]


def _sums(centroids: np.ndarray):
    """Count and component sums of each cluster, one row for each task and cluster."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for batch in batches:
            for _, members, cluster, _ in _nearest(batch, centroids):
                count += np.bincount(cluster, minlength=len(count))
                np.add.at(total, cluster, members.astype(np.int64))
        some = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(count[some]), _lists(total[some])], names=["cluster", "members", "total"])

    return run


def _assigned(centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, _, cluster, distance in _nearest(batch, centroids):
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(cluster.astype(np.int32)), pa.array(distance)], names=["vec_id", "cluster", "distance"])

    return run


def cluster(rows: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, length: int = LENGTH, seed: int = SEED) -> DataFrame:
    """Cluster, squared distance and sums of distances for every row of ``rows(vec_id, vector)``.

    Components count in whole steps of 1/256, rounded down. The first centroids are
    the vectors whose ids, after the seed and a colon, have the smallest SHA-256.
    Each round assigns every vector to its nearest centroid (the smaller number in
    a tie) and moves centroids to the rounded-down mean of their vectors; empty ones
    stay. Returns vec_id, cluster, distance, cluster_inertia and inertia (distance summed over
    the cluster and over all rows) and centroid_sha256 (of the final centroid's
    components, joined by commas). Rows with a null id, and vectors that are null, of
    another length or hold null or non-finite components, take no part. Repeated
    rows each count; other columns are ignored. Squared distances must fit in a long.
    """
    spark = rows.sparkSession
    kept = rows.where(vectors.usable("vector") & (F.size("vector") == length) & F.col("vec_id").isNotNull())
    kept = kept.select(F.col("vec_id").cast("long"), "vector")
    first = kept.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256), "vector").limit(clusters).toArrow()
    if first.num_rows == 0:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    centroids = vectors.whole_steps(vectors.matrix(first["vector"]))
    blocks = block_table(kept)
    for _ in range(rounds):
        sums = blocks.mapInArrow(_sums(centroids), "cluster long, members long, total array<long>")
        total = F.array(*(F.sum(F.get("total", F.lit(i))) for i in range(length)))
        for row in sums.groupBy("cluster").agg(F.sum("members").alias("members"), total.alias("total")).collect():
            centroids[row.cluster] = [x // row.members for x in row.total]
    found = written(blocks.mapInArrow(_assigned(centroids), "vec_id long, cluster int, distance long"), "clusters")
    inertia = {row.cluster: row.total for row in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [hashlib.sha256(",".join(str(int(x)) for x in c).encode()).hexdigest() for c in centroids]
    about = [(c, total, sum(inertia.values()), digests[c]) for c, total in inertia.items()]
    about = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def cluster_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of the ``embeddings`` table."""
    rows = spark.read.parquet(os.path.join(data_dir, "embeddings.parquet"))
    return cluster(rows.select("vec_id", F.col("embedding").alias("vector")))
