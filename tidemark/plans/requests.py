"""Prediction requests: validation, scoring with the stored model, and monitoring.

Requests arrive as text pairs (vol_moving_avg, adj_close_rolling_med).
Validation is a chain of built-in expressions (no Python per row); scoring
loads the stored model once and runs it over the whole request table, with
rejected requests kept and given a NULL prediction.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.dates import utc_date
from tidemark.functions.requests import parse_request_value, request_status
from tidemark.plans import model as volume_model
from tidemark.sources import csv_io, storage, tables


def validate(requests: DataFrame) -> DataFrame:
    """Add ``status`` and the parsed inputs (NULL unless the status is ``ok``)."""
    status = request_status(F.col("vol_moving_avg"), F.col("adj_close_rolling_med"))
    ok = F.col("status") == "ok"
    return requests.withColumn("status", status).withColumns(
        {
            "vol_moving_avg_value": F.when(ok, parse_request_value(F.col("vol_moving_avg"))),
            "adj_close_value": F.when(ok, parse_request_value(F.col("adj_close_rolling_med"))),
        }
    )


def score(requests: DataFrame, model: PipelineModel) -> DataFrame:
    """Validate and score: one output row per request, prediction only for ``ok`` rows."""
    return score_with_inputs(requests, model).select("request_id", "received_at", "status", F.col("vol_prediction").alias("prediction"))


def score_with_inputs(requests: DataFrame, model: PipelineModel) -> DataFrame:
    """Like ``score``, with both inputs as they were sent.

    The model runs over every row in a single pass (rejected rows get zeros
    as inputs and their prediction is then blanked), which avoids splitting
    the table and unioning it back.
    """
    checked = validate(requests)
    sent = F.struct("vol_moving_avg", "adj_close_rolling_med")
    inputs = checked.withColumn("sent", sent).withColumns(
        {
            "vol_moving_avg": F.coalesce(F.col("vol_moving_avg_value"), F.lit(0.0)),
            "adj_close_rolling_med": F.coalesce(F.col("adj_close_value"), F.lit(0.0)),
        }
    )
    scored = volume_model.predict(model, inputs)
    return scored.select(
        "request_id",
        "received_at",
        "sent.*",
        "status",
        F.when(F.col("status") == "ok", F.col("prediction")).alias("vol_prediction"),
    )


def status_counts(requests: DataFrame) -> DataFrame:
    """Requests per UTC day and validation status (every row counts)."""
    checked = requests.withColumn("status", request_status(F.col("vol_moving_avg"), F.col("adj_close_rolling_med")))
    return checked.groupBy(utc_date(F.col("received_at")).alias("day"), "status").agg(
        F.count("*").alias("requests")
    )


def dedupe(requests: DataFrame) -> DataFrame:
    """One row per request id: the earliest copy's inputs, copies and the last arrival."""
    first = F.min(F.struct("received_at", "vol_moving_avg", "adj_close_rolling_med"))
    return requests.groupBy("request_id").agg(
        first.alias("_first"),
        F.count("*").alias("copies"),
        F.max("received_at").alias("last_received_at"),
    ).select(
        "request_id",
        F.col("_first.received_at").alias("received_at"),
        F.col("_first.vol_moving_avg").alias("vol_moving_avg"),
        F.col("_first.adj_close_rolling_med").alias("adj_close_rolling_med"),
        "copies",
        "last_received_at",
    )


# ------------------------------------------------------------ jobs


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request with its status and parsed inputs, without scoring."""
    return validate(tables.score_requests(spark, data_dir)).select(
        "request_id", "received_at", "status", "vol_moving_avg_value", "adj_close_value"
    )


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the request table and score the valid rows with the stored model."""
    model = volume_model.stored_model(spark, data_dir)
    return score(tables.score_requests(spark, data_dir), model)


def scored_requests_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every request with its inputs, status and prediction as CSV, and read the rows back."""
    scored = score_with_inputs(tables.score_requests(spark, data_dir), volume_model.stored_model(spark, data_dir))
    path = storage.work_dir(spark, data_dir, "scored_requests_csv", inputs=[*tables.PRICE_INPUTS, "score_requests"])
    csv_io.write_exact_csv(scored, path)
    return csv_io.read_exact_csv(spark, path, scored.schema)


def request_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return status_counts(tables.score_requests(spark, data_dir))


def requests_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe(tables.score_requests(spark, data_dir))


REQUEST_STATUS_SQL = r"""
WITH t AS (
  SELECT request_id, received_at,
         regexp_replace(vol_moving_avg, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS v,
         regexp_replace(adj_close_rolling_med, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS p,
         vol_moving_avg IS NULL OR adj_close_rolling_med IS NULL AS miss
  FROM score_requests
), c AS (
  SELECT *,
    regexp_matches(v, '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') AS nv,
    regexp_matches(p, '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') AS np,
    regexp_matches(lower(v), '^[+-]?(nan|inf|infinity)$') AS iv,
    regexp_matches(lower(p), '^[+-]?(nan|inf|infinity)$') AS ip
  FROM t
)
SELECT request_id, received_at,
  CASE WHEN miss THEN 'missing'
       WHEN NOT (nv OR iv) OR NOT (np OR ip) THEN 'not_numeric'
       WHEN iv OR ip THEN 'not_finite'
       WHEN TRY_CAST(v AS DOUBLE) < 0 THEN 'negative'
       ELSE 'ok' END AS status,
  CASE WHEN NOT miss AND nv AND np AND TRY_CAST(v AS DOUBLE) >= 0 THEN TRY_CAST(v AS DOUBLE) END
    AS vol_moving_avg_value,
  CASE WHEN NOT miss AND nv AND np AND TRY_CAST(v AS DOUBLE) >= 0 THEN TRY_CAST(p AS DOUBLE) END AS adj_close_value
FROM c
"""

REQUEST_STATUS_COUNTS_SQL = f"""
WITH v AS ({REQUEST_STATUS_SQL})
SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day, status, count(*) AS requests
FROM v GROUP BY 1, 2
"""

REQUESTS_DEDUPE_SQL = """
WITH g AS (
  SELECT request_id, min(received_at) AS received_at,
         arg_min({'v': vol_moving_avg, 'p': adj_close_rolling_med}, received_at) AS first_inputs,
         count(*) AS copies, max(received_at) AS last_received_at
  FROM score_requests GROUP BY request_id
)
SELECT request_id, received_at, first_inputs.v AS vol_moving_avg, first_inputs.p AS adj_close_rolling_med,
       copies, last_received_at
FROM g
"""


# ------------------------------------------------------------ small inputs and outputs


def requests_from_values(spark: SparkSession, pairs: list[tuple[float, float]]) -> DataFrame:
    """A request table from literal feature pairs (vol_moving_avg, adj_close_rolling_med).

    For scoring a handful of values through the same path as the request log.
    """
    rows = [(i, str(v), str(p)) for i, (v, p) in enumerate(pairs)]
    return spark.createDataFrame(
        rows, "request_id long, vol_moving_avg string, adj_close_rolling_med string"
    ).withColumn("received_at", F.current_timestamp())


def probe_requests(
    spark: SparkSession, rows: int, seed: int = 0, max_volume: int = 2_326_635_323, price_bound: int = 100_000
) -> DataFrame:
    """Seeded pseudo-random requests for load-testing the scorer, of any size.

    Volumes are whole numbers in [0, max_volume] and prices in
    [-price_bound, price_bound], drawn from a hash of (seed, id), so the
    table is the same on every run and cluster. Values are longs, as the
    volume bound exceeds 32 bits.
    """
    ids = spark.range(rows)
    h1 = F.abs(F.xxhash64(F.lit(seed), F.col("id"), F.lit(1)))
    h2 = F.abs(F.xxhash64(F.lit(seed), F.col("id"), F.lit(2)))
    volume = F.pmod(h1, F.lit(max_volume + 1))
    price = F.pmod(h2, F.lit(2 * price_bound + 1)) - F.lit(price_bound)
    return ids.select(
        F.col("id").alias("request_id"),
        F.current_timestamp().alias("received_at"),
        volume.cast("string").alias("vol_moving_avg"),
        price.cast("string").alias("adj_close_rolling_med"),
    )
