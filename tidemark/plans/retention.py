"""Shrinking the raw delivery table without losing any bars that are still wanted."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import VALUE_COLUMNS
from tidemark.functions.dates import utc_instant
from tidemark.operators import deliveries
from tidemark.sources import storage, tables

#: Bars as of this instant and later ones stay reproducible.
KEEP_FROM = "2027-01-01 00:00:00"
RAW_COLUMNS = ["source_file", "delivery_id", "line_no", "trade_date", *VALUE_COLUMNS, "delivered_at", "delivery_time"]


def needed_lines(rows: DataFrame, keep_from: str = KEEP_FROM) -> DataFrame:
    """The raw lines that ``current_bars`` returns as of ``keep_from`` or any later instant, each once.

    Of all deliveries up to that instant only the latest of a file and day counts, and
    of later ones every one except those outranked at the same moment. Values stay
    as delivered. ``delivery_time`` is kept, as a delivery may lose its earliest line.
    """
    timed = deliveries.with_delivery_time(rows).dropDuplicates(["delivery_id", "line_no"])
    timed = timed.withColumn("_from", F.greatest("delivery_time", utc_instant(keep_from)))
    return deliveries.latest_lines(timed, ["source_file", "trade_date", "_from"]).select(*RAW_COLUMNS)


def prune_stored(spark: SparkSession, table: str, keep_from: str = KEEP_FROM) -> DataFrame:
    """Replace the raw table stored at ``table`` by its needed lines, and return them.

    The new version counts once it is written in full, so a stop before that leaves the
    old table whole. The old version's files stay until no reader uses them.
    """
    old = storage.latest_version(spark, table)
    if old is None:
        raise FileNotFoundError(f"no stored table at {table}")
    rows = spark.read.parquet(storage.version_path(table, old))
    return spark.read.parquet(storage.commit_version(needed_lines(rows, keep_from), table, old + 1))


def prune_raw_deliveries(spark: SparkSession, data_dir: str, keep_from: str = KEEP_FROM) -> DataFrame:
    """Store the delivered lines as a table of their own and prune it; the input stays as it is."""
    table = storage.work_dir(spark, data_dir, "raw_deliveries", uuid.uuid4().hex[:12], inputs=["price_rows"])
    storage.commit_version(tables.price_rows(spark, data_dir), table, 1)
    return prune_stored(spark, table, keep_from)


NEEDED_LINES_SQL = f"""
WITH times AS (SELECT delivery_id, min(delivered_at) AS delivery_time FROM price_rows GROUP BY delivery_id),
held AS (SELECT DISTINCT source_file, trade_date, delivery_id, delivery_time FROM price_rows JOIN times USING (delivery_id))
SELECT DISTINCT {", ".join(RAW_COLUMNS)}
FROM price_rows l JOIN times t USING (delivery_id)
WHERE NOT EXISTS (
  SELECT 1 FROM held h
  WHERE h.source_file = l.source_file AND h.trade_date = l.trade_date
    AND (h.delivery_time > t.delivery_time OR (h.delivery_time = t.delivery_time AND h.delivery_id > l.delivery_id))
    AND h.delivery_time <= greatest(t.delivery_time, TIMESTAMPTZ '{KEEP_FROM}+00'))
"""
