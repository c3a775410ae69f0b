"""Data-quality reports over deliveries, current bars, the lookup and clean prices.

All of them are aggregates that Spark combines map-side before the shuffle,
so a hot file or symbol costs one partial row per task, not one huge group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.dates import utc_date
from tidemark.functions.symbols import symbol_from_path
from tidemark.operators import cleaning, deliveries, lookup, profile
from tidemark.plans import prices
from tidemark.sources import tables


def current_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.current_bars(tables.price_rows(spark, data_dir))


# ------------------------------------------------------------ deliveries


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery: size, lines, date span, empty rows and whether lines were loaded twice."""
    return deliveries.delivery_audit(tables.price_rows(spark, data_dir))


def late_deliveries(spark: SparkSession, data_dir: str, max_lag_days: int = 5) -> DataFrame:
    """Deliveries that arrived more than ``max_lag_days`` after their last trading day."""
    rows = tables.price_rows(spark, data_dir)
    per = rows.groupBy("delivery_id").agg(
        F.min("source_file").alias("source_file"),
        F.max(F.to_date("trade_date", "yyyy-MM-dd")).alias("last_trade_date"),
        F.min("delivered_at").alias("delivered_at"),
    )
    lag = F.datediff(utc_date(F.col("delivered_at")), F.col("last_trade_date"))
    return per.withColumn("lag_days", lag.cast("int")).where(F.col("lag_days") > max_lag_days).select(
        "delivery_id", "source_file", "last_trade_date", "delivered_at", "lag_days"
    )


def restatement_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """First versus current values of every trading day delivered more than once."""
    return deliveries.restatement_diff(tables.price_rows(spark, data_dir))


def delivery_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery, in delivery order: trading days it adds and days it restates."""
    return deliveries.delivery_replay(tables.price_rows(spark, data_dir))


def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per price file: deliveries, lines, and the span of trading days currently held."""
    rows = tables.price_rows(spark, data_dir)
    per_delivery = rows.groupBy("source_file", "delivery_id").agg(
        F.count_distinct("line_no").alias("_lines"), F.max("delivered_at").alias("_last")
    )
    per_file = per_delivery.groupBy("source_file").agg(
        F.count("*").alias("deliveries"),
        F.sum("_lines").alias("lines"),
        F.max("_last").alias("last_delivered_at"),
    )
    held = current_bars(spark, data_dir).groupBy("source_file").agg(
        F.count_distinct("trade_date").alias("current_days"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
    )
    return per_file.join(held, "source_file", "left").select(
        "source_file",
        symbol_from_path(F.col("source_file")).alias("symbol"),
        "deliveries",
        F.col("lines").cast("bigint").alias("lines"),
        F.coalesce("current_days", F.lit(0)).cast("bigint").alias("current_days"),
        "first_date",
        "last_date",
        "last_delivered_at",
    )


# ------------------------------------------------------------ keys and names


def dotted_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbols that several price files collapse into (class shares, both folders)."""
    files = (
        tables.price_rows(spark, data_dir)
        .select("source_file")
        .distinct()
        .withColumn("symbol", symbol_from_path(F.col("source_file")))
    )
    # One entry per distinct file name: a short list per symbol by construction.
    return (
        files.groupBy("symbol")
        .agg(F.count("*").alias("files"), F.sort_array(F.collect_list("source_file")).alias("source_files"))
        .where(F.col("files") > 1)
    )


def duplicate_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """(symbol, trade_date) pairs held more than once in the current bars."""
    return (
        current_bars(spark, data_dir)
        .groupBy("symbol", "trade_date")
        .agg(F.count("*").alias("rows"), F.count_distinct("source_file").alias("files"))
        .where(F.col("rows") > 1)
    )


def unmatched_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price symbols without an exact lookup row, flagging near matches (case, spaces)."""
    return lookup.unmatched_symbols(prices.raw_table(spark, data_dir), tables.symbol_meta(spark, data_dir))


def lookup_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbols listed more than once in the lookup."""
    return lookup.lookup_key_conflicts(tables.symbol_meta(spark, data_dir))


# ------------------------------------------------------------ series


def series_gaps(spark: SparkSession, data_dir: str, min_gap_days: int = 5) -> DataFrame:
    """Gaps of more than ``min_gap_days`` calendar days between a symbol's trading days.

    The window runs over distinct (symbol, date) pairs, so a symbol's group is
    bounded by its calendar span however many rows it has.
    """
    days = cleaning.clean(prices.raw_table(spark, data_dir), sort=False).select("symbol", "trade_date").distinct()
    w = Window.partitionBy("symbol").orderBy("trade_date")
    gaps = days.withColumn("prev_date", F.lag("trade_date").over(w)).where(F.col("prev_date").isNotNull())
    gaps = gaps.withColumn("gap_days", F.datediff("trade_date", "prev_date").cast("int"))
    return gaps.where(F.col("gap_days") > min_gap_days).select("symbol", "prev_date", "trade_date", "gap_days")


def volume_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate volume quantiles per symbol (clean rows with a volume)."""
    clean_rows = cleaning.clean(prices.raw_table(spark, data_dir), sort=False)
    return profile.approx_quantiles(clean_rows, "volume", key="symbol")


def distinct_symbols_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct symbols and exact bar count per calendar year."""
    return profile.approx_distinct_per_year(current_bars(spark, data_dir))


# ------------------------------------------------------------ reference SQL
# Plain SQL of the exact results, over the input tables; the tests compare
# the Spark jobs with them in DuckDB.

_SYMBOL_SQL = "split_part(regexp_extract(source_file, '[^/]*$'), '.', 1)"
_EMPTY_SQL = " AND ".join(f"({c} IS NULL OR isnan({c}))" for c in ("open_px", "high_px", "low_px", "close_px", "adj_close", "volume"))
_TIMES_SQL = "SELECT delivery_id, min(delivered_at) AS dt FROM price_rows GROUP BY delivery_id"

DELIVERY_AUDIT_SQL = f"""
SELECT delivery_id, min(source_file) AS source_file, min(delivered_at) AS delivered_at, count(*) AS rows,
       count(DISTINCT line_no) AS lines, min(trade_date) AS first_date, max(trade_date) AS last_date,
       count_if({_EMPTY_SQL}) AS all_null_rows, count(*) > count(DISTINCT line_no) AS resent
FROM price_rows GROUP BY delivery_id
"""

LATE_DELIVERIES_SQL = """
WITH d AS (
  SELECT delivery_id, min(source_file) AS source_file, max(CAST(trade_date AS DATE)) AS last_trade_date,
         min(delivered_at) AS delivered_at
  FROM price_rows GROUP BY delivery_id
), l AS (
  SELECT *, CAST(date_diff('day', last_trade_date, CAST(delivered_at AT TIME ZONE 'UTC' AS DATE)) AS INTEGER) AS lag_days
  FROM d
)
SELECT delivery_id, source_file, last_trade_date, delivered_at, lag_days FROM l WHERE lag_days > 5
"""

RESTATEMENT_DIFF_SQL = f"""
WITH t AS ({_TIMES_SQL}),
l AS (
  SELECT p.source_file, p.trade_date, p.delivery_id, t.dt,
         CASE WHEN isfinite(open_px) THEN open_px END AS o, CASE WHEN isfinite(high_px) THEN high_px END AS h,
         CASE WHEN isfinite(low_px) THEN low_px END AS lo, CASE WHEN isfinite(close_px) THEN close_px END AS c,
         CASE WHEN isfinite(adj_close) THEN adj_close END AS a, CASE WHEN isfinite(volume) THEN volume END AS v,
         row_number() OVER (PARTITION BY p.source_file, p.trade_date, p.delivery_id ORDER BY p.line_no) AS k
  FROM price_rows p JOIN t USING (delivery_id)
), f AS (
  SELECT *, count(*) OVER (PARTITION BY source_file, trade_date) AS n,
         row_number() OVER (PARTITION BY source_file, trade_date ORDER BY dt, delivery_id) AS first_rank,
         row_number() OVER (PARTITION BY source_file, trade_date ORDER BY dt DESC, delivery_id DESC) AS last_rank
  FROM l WHERE k = 1
)
SELECT x.source_file, x.trade_date, x.n AS deliveries, x.a AS first_adj_close, y.a AS latest_adj_close,
       x.v AS first_volume, y.v AS latest_volume,
       (x.o IS DISTINCT FROM y.o OR x.h IS DISTINCT FROM y.h OR x.lo IS DISTINCT FROM y.lo
        OR x.c IS DISTINCT FROM y.c OR x.a IS DISTINCT FROM y.a OR x.v IS DISTINCT FROM y.v) AS changed
FROM f x JOIN f y ON x.source_file = y.source_file AND x.trade_date = y.trade_date
WHERE x.first_rank = 1 AND y.last_rank = 1 AND x.n > 1
"""

DELIVERY_REPLAY_SQL = f"""
WITH t AS ({_TIMES_SQL}),
l AS (SELECT DISTINCT source_file, trade_date, delivery_id FROM price_rows),
r AS (
  SELECT l.*, row_number() OVER (PARTITION BY source_file, trade_date ORDER BY t.dt, l.delivery_id) AS rn
  FROM l JOIN t USING (delivery_id)
),
d AS (SELECT delivery_id, count(*) AS days, count_if(rn = 1) AS new_days FROM r GROUP BY delivery_id),
x AS (
  SELECT delivery_id, min(source_file) AS source_file, min(delivered_at) AS delivered_at,
         count(DISTINCT line_no) AS lines
  FROM price_rows GROUP BY delivery_id
)
SELECT x.delivery_id, x.source_file, x.delivered_at, x.lines, d.days, d.new_days, d.days - d.new_days AS replaced_days
FROM x JOIN d USING (delivery_id)
"""

FILE_INVENTORY_SQL = f"""
WITH bars AS ({prices.CURRENT_BARS_SQL}),
p AS (
  SELECT source_file, count(DISTINCT delivery_id) AS deliveries,
         count(DISTINCT CAST(delivery_id AS VARCHAR) || '|' || CAST(line_no AS VARCHAR)) AS lines,
         max(delivered_at) AS last_delivered_at
  FROM price_rows GROUP BY source_file
),
b AS (
  SELECT source_file, count(DISTINCT trade_date) AS current_days, min(trade_date) AS first_date,
         max(trade_date) AS last_date
  FROM bars GROUP BY source_file
)
SELECT p.source_file, {_SYMBOL_SQL.replace("source_file", "p.source_file")} AS symbol, deliveries, lines,
       coalesce(current_days, 0) AS current_days, first_date, last_date, last_delivered_at
FROM p LEFT JOIN b USING (source_file)
"""

DOTTED_KEY_COLLISIONS_SQL = f"""
WITH f AS (SELECT DISTINCT source_file, {_SYMBOL_SQL} AS symbol FROM price_rows)
SELECT symbol, count(*) AS files, list_sort(list(source_file)) AS source_files
FROM f GROUP BY symbol HAVING count(*) > 1
"""

DUPLICATE_BARS_SQL = f"""
WITH bars AS ({prices.CURRENT_BARS_SQL})
SELECT symbol, trade_date, count(*) AS rows, count(DISTINCT source_file) AS files
FROM bars GROUP BY symbol, trade_date HAVING count(*) > 1
"""

UNMATCHED_SYMBOLS_SQL = f"""
WITH raw AS ({prices.RAW_PRICES_SQL}),
s AS (SELECT symbol, count(*) AS rows FROM raw GROUP BY symbol)
SELECT symbol, rows,
       EXISTS (SELECT 1 FROM symbol_meta m WHERE lower(trim(m.symbol)) = lower(trim(s.symbol))) AS near_match
FROM s WHERE NOT EXISTS (SELECT 1 FROM symbol_meta m WHERE m.symbol = s.symbol)
"""

LOOKUP_KEY_CONFLICTS_SQL = """
SELECT symbol, count(*) AS listings, count(DISTINCT security_name) AS distinct_names
FROM symbol_meta GROUP BY symbol HAVING count(*) > 1
"""

SERIES_GAPS_SQL = f"""
WITH clean AS ({prices.CLEAN_PRICES_SQL}),
d AS (SELECT DISTINCT symbol, trade_date FROM clean),
g AS (SELECT symbol, lag(trade_date) OVER (PARTITION BY symbol ORDER BY trade_date) AS prev_date, trade_date FROM d)
SELECT symbol, prev_date, trade_date, CAST(date_diff('day', prev_date, trade_date) AS INTEGER) AS gap_days
FROM g WHERE prev_date IS NOT NULL AND date_diff('day', prev_date, trade_date) > 5
"""
