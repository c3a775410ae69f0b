"""Streaming validation and scoring of prediction requests, and live status counts."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.dates import utc_date
from tidemark.functions.requests import request_status
from tidemark.plans import requests
from tidemark.sources import storage, tables
from tidemark.streaming.common import read_file_stream, run_available

COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("status", T.StringType()),
        T.StructField("requests", T.LongType()),
    ]
)


def score_stream(
    spark: SparkSession, source: str, model: PipelineModel, sink: str, checkpoint: str, files_per_batch: int = 1
) -> None:
    """Validate and score each arriving request with ``model`` (loaded once by the caller).

    Scoring is stateless, so every request row yields one output row whatever
    the batch boundaries; the Parquet sink and checkpoint make it exactly once.
    """
    stream = read_file_stream(spark, source, tables.SCORE_REQUESTS_SCHEMA, files_per_batch)
    scored = requests.score(stream, model)
    writer = scored.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    run_available(writer.outputMode("append"))


def request_status_stream(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    lateness: str = "4 days",
    files_per_batch: int = 1,
) -> None:
    """Keep per-day request counts by status current in the versioned table at ``table``.

    A streaming aggregation over one-day event-time windows holds the running
    counts; the watermark (``lateness`` behind the latest request seen) keeps
    days open long enough for requests logged up to three days late and then
    lets Spark drop their state. In update mode each micro-batch emits the
    changed (day, status) totals, which replace the stored ones; the batch
    id is the table version, so a replayed batch rewrites the same version.
    """
    stream = read_file_stream(spark, source, tables.SCORE_REQUESTS_SCHEMA, files_per_batch)
    counts = (
        stream.withWatermark("received_at", lateness)
        .withColumn("status", request_status(F.col("vol_moving_avg"), F.col("adj_close_rolling_med")))
        .groupBy(F.window("received_at", "1 day"), "status")
        .agg(F.count("*").alias("requests"))
        .select(utc_date(F.col("window.start")).alias("day"), "status", "requests")
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        # One row per changed (day, status): persisted so the stateful batch runs once.
        changed = batch.select(*COUNTS_SCHEMA.fieldNames()).persist()
        before = storage.read_version_before(spark, table, batch_id, COUNTS_SCHEMA)
        kept = before.join(changed.select("day", "status"), ["day", "status"], "left_anti")
        storage.commit_version(kept.unionByName(changed), table, batch_id)
        changed.unpersist()

    writer = counts.writeStream.outputMode("update").foreachBatch(upsert).option("checkpointLocation", checkpoint)
    run_available(writer)


def read_counts(spark: SparkSession, table: str) -> DataFrame:
    return storage.read_latest(spark, table, COUNTS_SCHEMA)
