"""Tables of vectors, compared tile by tile as numpy matrices."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Queries and rows of a tile. Larger tiles move fewer copies of the rows and take more memory.
TILE_QUERIES, TILE_ROWS = 4096, 16_384
#: Rows compared at once with all queries of a tile.
STEP = 1024


def usable(vector: str) -> Column:
    """True for vectors with at least one component, all of them finite numbers."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.col(vector).isNotNull() & (F.size(vector) > 0) & ~odd


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long vectors as a matrix of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def whole_steps(values: np.ndarray) -> np.ndarray:
    """Components in whole steps of 1/256, rounded down; doubles hold them exactly."""
    return np.floor(values * 256)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of the rows of ``a`` and ``b``, which hold whole numbers, as exact 64-bit integers.

    Doubles add up exactly below 2**53; larger sums take the slower integer product.
    """
    if a.size and b.size and np.abs(a).max() * np.abs(b).max() * a.shape[1] >= 2**53:
        return a.astype(np.int64) @ b.astype(np.int64).T
    return (a @ b.T).astype(np.int64)


def best(group: np.ndarray, score: np.ndarray, vec_id: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores of each group, in order; ties go to the smaller id."""
    order = np.lexsort((vec_id, -score, group))
    ordered = group[order]
    starts = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]]) if len(order) else np.zeros(0, np.int64)
    rank = np.arange(len(order)) - np.repeat(starts, np.diff(np.r_[starts, len(order)]))
    return order[rank < k]


def highest(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of all allowed entries that reach the ``k``-th highest allowed score of their column."""
    if len(scores) > k:
        least = np.iinfo(scores.dtype).min
        masked = np.where(allowed, scores, least)
        allowed = allowed & (masked >= np.partition(masked, len(scores) - k, axis=0)[len(scores) - k])
    return np.nonzero(allowed)


def _one_of_each(table: pa.Table) -> pa.Table:
    """One row for each vec_id, the one with the smallest label and vector."""
    ids = table["vec_id"].to_numpy()
    if len(np.unique(ids)) == len(ids):
        return table
    label = [table["label"].to_numpy()] if "label" in table.column_names else []
    order = np.lexsort((*matrix(table["vector"]).T[::-1], *label, ids))
    return table.take(pa.array(order[np.r_[True, np.diff(ids[order]) != 0]]))


def by_tiles(queries: DataFrame, rows: DataFrame, compare: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``compare(queries, rows)`` over tiles that together hold every query with every row once.

    Both tables have vec_id (long) and vector. Queries are dealt into groups and rows
    into blocks by a hash of vec_id, so a tile holds a bounded number of each,
    whatever vectors are frequent. Only vectors of equal length meet. Rows that
    share a vec_id count once, with their smallest label and vector.
    """

    def dealt(table: DataFrame, own: str, own_parts: int, other: str, other_parts: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(other_parts - 1))).alias(other)
        # Both sides' keys need one type: a long and an int of the same value go to different tasks.
        part = F.pmod(F.xxhash64("vec_id"), F.lit(own_parts)).cast("int").alias(own)
        return table.select("*", F.size("vector").alias("length"), part, every)

    groups, blocks = (max(1, -(-t.count() // most)) for t, most in ((queries, TILE_QUERIES), (rows, TILE_ROWS)))
    keys = ["length", "group", "block"]
    left = dealt(queries, "group", groups, "block", blocks).groupBy(*keys)
    right = dealt(rows, "block", blocks, "group", groups).groupBy(*keys)

    def run(some: pa.Table, others: pa.Table) -> pa.Table:
        if some.num_rows == 0 or others.num_rows == 0:
            return pa.table({})
        return compare(_one_of_each(some), _one_of_each(others))

    return left.cogroup(right).applyInArrow(run, schema)
