"""Size-balanced shards by sampled splitters, with DataFrame functions only.

Records are put in order of a key built from their text's checksum, so equal
texts lie side by side. A size-weighted sample of keys gives quantile
boundaries that cut this order into many ranges of similar size; ranges that
turn out overfull are subdivided. Exact sizes per range then place every
record, and equal cuts of the running size are the shards.
"""

from __future__ import annotations

import os

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import written

#: Rows that one range, the unit sorted by one task, should hold at most.
RANGE_ROWS = 200_000
#: Sampled keys per range.
SAMPLE_PER_RANGE = 16
_TIES = 1 << 20


def subdivided(ranged: DataFrame, most: int) -> DataFrame:
    """``ranged(range, key, ...)`` with ``part``: ranges of more than ``most`` rows are cut at quantiles of their own keys.

    Parts follow the order of keys and hold about ``most`` rows at most, however unevenly the keys lie.
    """
    fullest = ranged.groupBy("range").count().agg(F.max("count")).first()[0] or 0
    parts = max(2, -(-fullest // most))
    quantiles = F.percentile_approx("key", [i / parts for i in range(1, parts)], max(10_000, 20 * parts))
    cuts = ranged.groupBy("range").agg(F.when(F.count("*") > most, quantiles).otherwise(F.array().cast("array<double>")).alias("cuts"))
    part = F.size(F.filter("cuts", lambda cut: cut < F.col("key"))).alias("part")
    return ranged.join(cuts, "range").select(*ranged.columns, part)


def shard_by_size(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Put every row of ``docs(doc_id, text)`` into one of ``shards`` shards of nearly equal size.

    A row's size is its text's UTF-8 bytes plus 8; a null text has none. Shard
    sizes differ from the mean by less than one row's size at either end.
    Returns doc_id, size, text_crc32, shard and slot, the row's place in its
    shard from 0 on. Equal texts share a shard unless they are too many; a
    group of any size is spread by its doc_ids. Repeated rows get slots of
    their own; an empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    slim = written(
        docs.select(F.col("doc_id").cast("long"), (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
        # 32 bits of text checksum, then 20 bits of the id: exact in a double.
        .withColumn("key", (F.col("text_crc32") * _TIES + F.pmod(F.xxhash64("doc_id"), F.lit(_TIES))).cast("double")),
        "sizes",
    )
    rows, total = slim.agg(F.count("*"), F.sum("size")).first()
    ranges = max(4 * shards, -(-rows // RANGE_ROWS))

    # Weighted sampling without replacement: the smallest -ln(u) / size win.
    uniform = (F.pmod(F.xxhash64("doc_id", "text_crc32", F.lit("draw")), F.lit(1 << 40)) + 0.5) / (1 << 40)
    drawn = slim.orderBy(-F.ln(uniform) / F.col("size"), "key").select("key").limit(ranges * SAMPLE_PER_RANGE)
    keys = sorted(r.key for r in drawn.collect())
    cuts = sorted({keys[i * len(keys) // ranges] for i in range(1, ranges)}) if keys else [0.0]
    splits = [-1.0, *cuts, float(_TIES << 32)]
    ranged = Bucketizer(splits=splits, inputCol="key", outputCol="range").transform(slim)

    divided = subdivided(ranged, RANGE_ROWS)

    before = Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    held = divided.groupBy("range", "part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    offsets = held.select(
        "range", "part",
        F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
    )
    inside = Window.partitionBy("range", "part").orderBy("key", "doc_id", "size")
    upto = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = divided.withColumns({"bytes_here": F.sum("size").over(upto), "row_here": F.row_number().over(inside)}).join(offsets, ["range", "part"])
    middle = F.col("bytes_before") + F.col("bytes_here") - F.expr("size div 2")
    placed = written(
        placed.select(
            "doc_id", "size", "text_crc32",
            F.least((middle * shards / F.lit(max(total or 0, 1))).cast("int"), F.lit(shards - 1)).alias("shard"),
            (F.col("rows_before") + F.col("row_here")).alias("place"),
        ),
        "places",
    )
    starts = placed.groupBy("shard").agg(F.min("place").alias("start"))
    return placed.join(F.broadcast(starts), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("start")).alias("slot")
    )


def shard_documents(spark, data_dir: str) -> DataFrame:
    """The ``documents`` table in 24 shards of nearly equal size."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    return shard_by_size(docs).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
