"""Streaming ingest of price lines, landed CSV files and zip drops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import BAR_COLUMNS
from tidemark.operators import deliveries
from tidemark.sources import archives, landing, tables
from tidemark.streaming.common import batch_folder, read_file_stream, run_available

# Parts by file path in which landed lines are stored.
LINE_BUCKETS = 64
LINES = "file_path string, line_no int, line string"


def bars_stream_ingest(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    files_per_batch: int = 1,
) -> None:
    """Append delivered price lines to the raw landing table at ``sink``, exactly once.

    Re-sent copies of a line (same delivery_id and line_no, identical rows)
    are dropped with streaming deduplication. There is no watermark: a line
    counts however late it comes, so the state holds every line's key (keep it
    in RocksDB on a large stream). The Parquet
    file sink commits through the checkpoint, so restarts neither lose nor
    repeat rows.
    """
    rows = read_file_stream(spark, source, tables.PRICE_ROWS_SCHEMA, files_per_batch)
    unique = rows.dropDuplicates(["delivery_id", "line_no", "delivered_at"])
    out = deliveries.finite_values(deliveries.with_symbol(unique)).select(*BAR_COLUMNS)
    writer = out.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    run_available(writer.outputMode("append"))


def landing_stream_ingest(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    files_per_batch: int = 1,
) -> None:
    """Parse landed CSV files as they arrive into accepted rows and quarantined lines.

    A file may arrive in parts, in any order: each micro-batch stores its raw
    lines, then parses every file it touches again from all lines stored so
    far. Readers take each file's outcome of its last batch. Lines are stored
    in LINE_BUCKETS parts by file, so a batch reads back only the parts it
    touches. A batch replayed after a restart rewrites its own folders.
    """
    lines = read_file_stream(spark, source, tables.LANDING_LINES_SCHEMA, files_per_batch)

    def handle(batch: DataFrame, batch_id: int) -> None:
        bucket = F.pmod(F.xxhash64("file_path"), F.lit(LINE_BUCKETS)).cast("int")
        batch.withColumn("bucket", bucket).write.mode("overwrite").partitionBy("bucket").parquet(batch_folder(f"{sink}/lines", batch_id))
        stored = spark.read.schema(f"{LINES}, batch long, bucket int").parquet(f"{sink}/lines").where(F.col("batch") <= batch_id)
        new = stored.where(F.col("batch") == batch_id)
        touched = [row.bucket for row in new.select("bucket").distinct().collect()]
        whole = stored.where(F.col("bucket").isin(touched)).join(new.select("file_path").distinct(), "file_path", "left_semi")
        classified = landing.classify_lines(whole.select("file_path", "line_no", "line").distinct(), ["file_path"])
        parsed = landing.with_outcome(classified, ["file_path"], "file_path")
        parsed.write.mode("overwrite").partitionBy("outcome").parquet(batch_folder(f"{sink}/parsed", batch_id))

    writer = lines.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    run_available(writer)


def read_landing_outcome(spark: SparkSession, sink: str, outcome: str = "accepted") -> DataFrame:
    """Accepted rows (or quarantined lines) of all files that ``landing_stream_ingest`` has seen."""
    values = ", ".join(f"{c} double" for c in landing.CSV_COLUMNS)
    schema = f"file_path string, line_no int, symbol string, trade_date date, {values}, reason string, line string, batch long, outcome string"
    parsed = spark.read.schema(schema).parquet(f"{sink}/parsed")
    last = parsed.groupBy("file_path").agg(F.max("batch").alias("batch"))
    df = parsed.where(F.col("outcome") == outcome).join(last, ["file_path", "batch"], "left_semi")
    if outcome == "accepted":
        return df.select("file_path", "line_no", "symbol", "trade_date", *landing.CSV_COLUMNS.keys())
    return df.select("file_path", "line_no", "reason", "line")


def archive_stream_ingest(
    spark: SparkSession, source: str, sink: str, checkpoint: str, files_per_batch: int = 1
) -> None:
    """Read zip drops as they arrive into member lines and error rows (see ``archive_lines``)."""
    drops = read_file_stream(spark, source, tables.ARCHIVE_FILES_SCHEMA, files_per_batch)

    def handle(batch: DataFrame, batch_id: int) -> None:
        archives.archive_lines(batch).write.mode("overwrite").parquet(batch_folder(sink, batch_id))

    run_available(drops.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint))


def read_batches(spark: SparkSession, sink: str, schema=None) -> DataFrame:
    """All micro-batch folders of a ``foreachBatch`` sink, without the batch column."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    df = reader.parquet(sink)
    return df.drop("batch") if "batch" in df.columns else df


# Plain SQL of the final table ``bars_stream_ingest`` builds from all input
# (one row per distinct delivered line), for comparison in tests.
DELIVERED_LINES_SQL = """
SELECT DISTINCT source_file,
       split_part(regexp_extract(source_file, '[^/]*$'), '.', 1) AS symbol,
       trade_date,
       CASE WHEN isfinite(open_px) THEN open_px END AS open_px,
       CASE WHEN isfinite(high_px) THEN high_px END AS high_px,
       CASE WHEN isfinite(low_px) THEN low_px END AS low_px,
       CASE WHEN isfinite(close_px) THEN close_px END AS close_px,
       CASE WHEN isfinite(adj_close) THEN adj_close END AS adj_close,
       CASE WHEN isfinite(volume) THEN volume END AS volume,
       delivery_id, line_no, delivered_at
FROM price_rows
"""
