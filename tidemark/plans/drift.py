"""Whether callers still send the kind of inputs that the model was trained on.

The distance between two distributions is the largest gap between their shares at or
below a value. It needs running counts over all values. The values are therefore
cut into ranges: each range is summed up by itself, and the totals of the ranges
before it, a small table, are added. No task ever holds all values of an input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import FEATURE_COLUMNS
from tidemark.functions.dates import utc_date
from tidemark.plans import model, requests
from tidemark.sources import storage, tables

#: Decimals to which values are compared.
DECIMALS = 6


def _counts(rows: DataFrame, inputs: dict[str, str]) -> DataFrame:
    """Number of rows for each month, input and value."""
    each = F.explode(F.array(*(F.struct(F.lit(name).alias("input"), F.round(column, DECIMALS).alias("value")) for name, column in inputs.items())))
    return rows.select("month", each.alias("x")).groupBy("month", "x.input", "x.value").agg(F.count("*").alias("n"))


def monthly_drift(checked: DataFrame, training: DataFrame, path: str) -> DataFrame:
    """Per month of ``checked`` (request_validation rows) and input: requests, how many lie outside
    the training values, and the distance to their distribution (0 equal, 1 disjoint).

    Only valid requests count, retries included; repeated training rows count each
    time. Without training rows the last two are null. ``path`` takes the counts per
    value, laid out in ranges.
    """
    asked = checked.where("status = 'ok'").withColumn("month", F.trunc(utc_date(F.col("received_at")), "month"))
    asked = _counts(asked, dict(zip(FEATURE_COLUMNS, ("vol_moving_avg_value", "adj_close_value"), strict=True)))
    known = _counts(training.withColumn("month", F.lit(None).cast("date")), {c: c for c in FEATURE_COLUMNS})
    counts = asked.unionByName(known).repartitionByRange("input", "value").withColumn("part", F.spark_partition_id())
    storage.write_parquet(counts, path)
    counts = checked.sparkSession.read.schema(counts.schema).parquet(path)

    # Rows of one input and month (null: training), summed up over the ranges before each.
    totals = counts.groupBy("part", "input", "month").agg(F.sum("n").alias("own"))
    parts = counts.select("part", "input").distinct().join(totals.select("input", "month").distinct(), "input")
    sums = totals.select(F.col("part").alias("p"), F.col("input").alias("i"), F.col("month").alias("m"), "own")
    totals = parts.join(sums, F.expr("part = p AND input = i AND month <=> m"), "left").drop("p", "i", "m")
    series = Window.partitionBy("input", "month")
    earlier = F.coalesce(F.sum("own").over(series.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    totals = totals.select("part", "input", "month", earlier.alias("earlier"), F.sum("own").over(series).alias("total"))
    trained = totals.where("month IS NULL").select("part", "input", F.col("earlier").alias("known_earlier"), F.col("total").alias("known"))

    values = Window.partitionBy("part", "input").orderBy("value")
    learned = F.when(F.col("month").isNull(), F.col("n")).otherwise(0)
    upto = F.sum(learned).over(values.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    same = F.sum(learned).over(Window.partitionBy("part", "input", "value"))
    rows = counts.select("*", upto.alias("known_upto"), same.alias("known_same")).where("month IS NOT NULL")
    own = F.sum("n").over(Window.partitionBy("part", "input", "month").orderBy("value"))
    rows = rows.withColumn("upto", own).join(totals, ["part", "input", "month"]).join(trained, ["part", "input"], "left")

    # Between two values of a month its own share stands still, so the gap is largest at a value or just below one.
    share, known_share = F.col("earlier") + F.col("upto"), F.col("known_earlier") + F.col("known_upto")
    at = F.abs(share / F.col("total") - known_share / F.col("known"))
    below = F.abs((share - F.col("n")) / F.col("total") - (known_share - F.col("known_same")) / F.col("known"))
    outside = (known_share == 0) | (known_share - F.col("known_same") == F.col("known"))
    return rows.groupBy("month", "input").agg(
        F.sum("n").alias("requests"),
        F.sum(F.when(F.col("known").isNotNull(), F.when(outside, F.col("n")).otherwise(0))).alias("out_of_range"),
        F.max(F.greatest(at, below)).alias("distance"),
    )


def request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the valid requests of each month with the model's training rows."""
    path = storage.work_dir(spark, data_dir, "request_drift", inputs=[*tables.PRICE_INPUTS, "score_requests"])
    training = model.split_rows_of(spark, data_dir).where("NOT is_test")
    return monthly_drift(requests.request_validation(spark, data_dir), training, path)


REQUEST_DRIFT_SQL = f"""
WITH s AS ({model.SPLIT_ASSIGNMENT_SQL}),
q AS ({requests.REQUEST_STATUS_SQL}),
t AS (
  SELECT 'vol_moving_avg' AS input, round(vol_moving_avg, {DECIMALS}) AS x FROM s WHERE NOT is_test
  UNION ALL SELECT 'adj_close_rolling_med', round(adj_close_rolling_med, {DECIMALS}) FROM s WHERE NOT is_test
),
r AS (
  SELECT CAST(date_trunc('month', received_at AT TIME ZONE 'UTC') AS DATE) AS month, input, round(x, {DECIMALS}) AS x
  FROM (SELECT received_at, 'vol_moving_avg' AS input, vol_moving_avg_value AS x FROM q WHERE status = 'ok'
        UNION ALL SELECT received_at, 'adj_close_rolling_med', adj_close_value FROM q WHERE status = 'ok')
),
m AS (SELECT month, input, count(*) AS requests FROM r GROUP BY ALL),
k AS (SELECT input, count(*) AS known, min(x) AS low, max(x) AS high FROM t GROUP BY input),
both_sides AS (
  SELECT month, input, x, 1 AS a, 0 AS b FROM r
  UNION ALL SELECT m.month, t.input, t.x, 0, 1 FROM t JOIN m ON m.input = t.input
),
steps AS (
  SELECT month, input, sum(a) OVER w AS a, sum(b) OVER w AS b
  FROM both_sides WINDOW w AS (PARTITION BY month, input ORDER BY x)
),
gaps AS (
  SELECT month, input, max(abs(steps.a / m.requests - steps.b / k.known)) AS distance
  FROM steps JOIN m USING (month, input) JOIN k USING (input) GROUP BY ALL
)
SELECT m.month, m.input, m.requests,
       CASE WHEN k.known > 0 THEN (SELECT count(*) FROM r WHERE r.month = m.month AND r.input = m.input AND (r.x < k.low OR r.x > k.high)) END
         AS out_of_range,
       gaps.distance
FROM m LEFT JOIN k USING (input) LEFT JOIN gaps USING (month, input)
"""
