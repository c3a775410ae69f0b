"""Intermediate tables and batch slicing shared by the text operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tidemark.sources.storage import checkpoint_root

#: Bytes of text that one numpy step works on; its temporaries take about 40 times as much.
PIECE_BYTES = 2 << 20


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a Parquet table in the shared folder of ``spark.checkpoint.dir``.

    Cuts the lineage: a lost executor costs only the tasks it was running, and
    a table that several steps read is computed once. Each call takes a new
    folder, so nothing is overwritten.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/text-steps/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def thinned(df: DataFrame, rows: int) -> DataFrame:
    """A random part of ``df`` of about twice ``rows`` rows; all of a smaller table.

    Ordering and limiting this part sends few rows to the driver however many tasks there are.
    """
    total = df.count()
    return df.sample(fraction=2 * rows / total, seed=1) if total > 2 * rows else df


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` bytes of ``column``; a longer text stays whole."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(size, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:], strict=False):
            yield batch.slice(a, b - a)


def as_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of every text; null counts as empty."""
    return pc.fill_null(column.cast(pa.binary()), b"").to_pylist()
