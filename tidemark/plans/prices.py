"""From delivered price lines to the raw, clean and feature tables.

combine  current bars (latest delivery per file and day) + security names
clean    drop rows without an open price, type the date, fill missing names
features two 30-row rolling means per symbol (volume, adjusted close)

Each stage has a DataFrame function and a stored-table job. Stored tables
are read back by later stages, which cuts lineage and lets a restarted run
reuse finished stages.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.columns import FEATURE_COLUMNS, PRICE_COLUMNS, TIE_BREAK_COLUMNS
from tidemark.operators import cleaning, deliveries, lookup, rolling
from tidemark.sources import storage, tables

RAW_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("security_name", T.StringType()),
        T.StructField("trade_date", T.StringType()),
        *[T.StructField(c, T.DoubleType()) for c in ("open_px", "high_px", "low_px", "close_px", "adj_close", "volume")],
    ]
)

CLEAN_SCHEMA = T.StructType(
    [f if f.name != "trade_date" else T.StructField("trade_date", T.DateType()) for f in RAW_SCHEMA.fields]
)

FEATURE_SCHEMA = T.StructType(
    [*CLEAN_SCHEMA.fields, *[T.StructField(c, T.DoubleType()) for c in FEATURE_COLUMNS]]
)

# Row order within a symbol for the rolling windows: the date, then every
# value and the name, ascending with NULLs first, so repeated dates are
# ordered the same way on any partitioning.
FEATURE_ORDER = ["trade_date", *TIE_BREAK_COLUMNS]

WINDOW_ROWS = 30


# ------------------------------------------------------------ DataFrame level


def combine(rows: DataFrame, meta: DataFrame, as_of: str | None = None) -> DataFrame:
    """Raw price table: current bars joined to security names (before cleaning)."""
    bars = deliveries.current_bars(rows, as_of=as_of)
    return lookup.attach_names(bars, meta).select(*PRICE_COLUMNS)


def add_features(
    clean_rows: DataFrame,
    window: int = WINDOW_ROWS,
    sorted_output: bool = False,
    split_keys: bool = False,
) -> DataFrame:
    """Add ``vol_moving_avg`` and ``adj_close_rolling_med`` (a mean, despite its name).

    Each is the mean over the row and the ``window - 1`` rows before it in its
    symbol, NULL unless all ``window`` values are present.
    """
    return rolling.rolling_row_stats(
        clean_rows,
        {"vol_moving_avg": "volume", "adj_close_rolling_med": "adj_close"},
        window=window,
        min_count=window,
        stat="mean",
        key="symbol",
        order=FEATURE_ORDER,
        bucket=rolling.month_bucket("trade_date"),
        split_keys=split_keys,
        sorted_output=sorted_output,
    )


def features(rows: DataFrame, meta: DataFrame, as_of: str | None = None, sorted_output: bool = False) -> DataFrame:
    """Feature table straight from price lines and the lookup."""
    clean_rows = cleaning.clean(combine(rows, meta, as_of=as_of), sort=False)
    return add_features(clean_rows, sorted_output=sorted_output)


# ------------------------------------------------------------ stored tables


def ensure_table(
    spark: SparkSession, path: str, build: Callable[[], DataFrame], schema: T.StructType, rebuild: bool = False
) -> DataFrame:
    """Read the table at ``path``, building and writing it first when it is missing."""
    if rebuild or not storage.is_complete(spark, path):
        storage.write_parquet(build(), path)
    return storage.read_parquet(spark, path, schema)


def raw_table_path(spark: SparkSession, data_dir: str) -> str:
    return storage.work_dir(spark, data_dir, "raw_prices", inputs=tables.PRICE_INPUTS)


def feature_table_path(spark: SparkSession, data_dir: str) -> str:
    return storage.work_dir(spark, data_dir, "features", inputs=tables.PRICE_INPUTS)


def raw_table(spark: SparkSession, data_dir: str, rebuild: bool = False) -> DataFrame:
    """The stored raw table (built from the input tables when missing)."""
    return ensure_table(
        spark,
        raw_table_path(spark, data_dir),
        lambda: combine(tables.price_rows(spark, data_dir), tables.symbol_meta(spark, data_dir)),
        RAW_SCHEMA,
        rebuild,
    )


def write_feature_table(feature_rows: DataFrame, path: str) -> None:
    """Store the feature table ordered by symbol and trade_date (range-partitioned files)."""
    storage.write_parquet(feature_rows, path)


def feature_table(spark: SparkSession, data_dir: str, rebuild: bool = False) -> DataFrame:
    """The stored feature table (built from the stored raw table when missing)."""
    path = feature_table_path(spark, data_dir)
    if rebuild or not storage.is_complete(spark, path):
        clean_rows = cleaning.clean(raw_table(spark, data_dir), sort=False)
        write_feature_table(add_features(clean_rows, sorted_output=True), path)
    return storage.read_parquet(spark, path, FEATURE_SCHEMA)


# ------------------------------------------------------------ jobs


def combine_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine price deliveries and the lookup into the raw table, replacing earlier output."""
    return raw_table(spark, data_dir, rebuild=True)


def clean_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned prices ordered by symbol and date; an invalid date fails the job."""
    return cleaning.clean(raw_table(spark, data_dir))


def clean_prices_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned prices keeping only rows with all six price and volume values."""
    return cleaning.clean_strict(raw_table(spark, data_dir))


def clean_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-symbol counts of rows dropped for a missing open price; the rows are stored aside."""
    rejects = cleaning.rejected_rows(raw_table(spark, data_dir))
    path = storage.work_dir(spark, data_dir, "clean_rejects", inputs=tables.PRICE_INPUTS)
    storage.write_parquet(rejects, path)
    return cleaning.reject_counts(storage.read_parquet(spark, path, RAW_SCHEMA))


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the feature table from the stored raw table."""
    return feature_table(spark, data_dir, rebuild=True)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL count per column of the raw table."""
    from tidemark.operators.profile import null_profile as profile

    return profile(raw_table(spark, data_dir), PRICE_COLUMNS)


def partition_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the cleaned prices with one partition folder per symbol and read them back.

    Range partitioning on (symbol, date) before the write keeps about one file
    per symbol while a hot symbol is still written by several tasks.
    """
    path = storage.work_dir(spark, data_dir, "prices_by_symbol", inputs=tables.PRICE_INPUTS)
    clean_rows = cleaning.clean(raw_table(spark, data_dir), sort=False)
    laid_out = clean_rows.repartitionByRange("symbol", "trade_date")
    storage.write_parquet(laid_out, path, partition_by=["symbol"])
    return read_symbol_partitions(spark, path)


def read_symbol_partitions(spark: SparkSession, path: str, symbol: str | None = None) -> DataFrame:
    """Read a symbol-partitioned price table; a ``symbol`` filter prunes to its folder.

    The declared schema keeps ``symbol`` a string (no type inference of
    partition values such as ``NA`` or digits).
    """
    df = spark.read.schema(CLEAN_SCHEMA).parquet(path).select(*PRICE_COLUMNS)
    if symbol is not None:
        df = df.where(F.col("symbol") == symbol)
    return df


# ------------------------------------------------------------ reference SQL
# Plain SQL statements of what the stages compute, over tables registered
# under their own names (price_rows, symbol_meta). The tests run them in
# DuckDB and compare the results with the Spark jobs.

CURRENT_BARS_SQL = """
WITH lines AS (SELECT DISTINCT * FROM price_rows),
times AS (SELECT delivery_id, min(delivered_at) AS delivery_time FROM price_rows GROUP BY delivery_id
          /*as_of*/),
ranked AS (
  SELECT l.*, dense_rank() OVER (
           PARTITION BY l.source_file, l.trade_date
           ORDER BY t.delivery_time DESC, l.delivery_id DESC) AS rk
  FROM lines l JOIN times t USING (delivery_id)
)
SELECT source_file,
       split_part(regexp_extract(source_file, '[^/]*$'), '.', 1) AS symbol,
       trade_date,
       CASE WHEN isfinite(open_px) THEN open_px END AS open_px,
       CASE WHEN isfinite(high_px) THEN high_px END AS high_px,
       CASE WHEN isfinite(low_px) THEN low_px END AS low_px,
       CASE WHEN isfinite(close_px) THEN close_px END AS close_px,
       CASE WHEN isfinite(adj_close) THEN adj_close END AS adj_close,
       CASE WHEN isfinite(volume) THEN volume END AS volume,
       delivery_id, line_no, delivered_at
FROM ranked WHERE rk = 1
"""

RAW_PRICES_SQL = f"""
WITH bars AS ({CURRENT_BARS_SQL})
SELECT b.symbol, m.security_name, b.trade_date,
       b.open_px, b.high_px, b.low_px, b.close_px, b.adj_close, b.volume
FROM bars b LEFT JOIN symbol_meta m ON b.symbol = m.symbol
"""

CLEAN_PRICES_SQL = f"""
WITH raw AS ({RAW_PRICES_SQL})
SELECT symbol, coalesce(security_name, 'nan') AS security_name, CAST(trade_date AS DATE) AS trade_date,
       open_px, high_px, low_px, close_px, adj_close, volume
FROM raw WHERE open_px IS NOT NULL
ORDER BY symbol, trade_date
"""

FEATURE_TABLE_SQL = f"""
WITH clean AS ({CLEAN_PRICES_SQL}),
w AS (
  SELECT *,
    count(volume) OVER f AS n_vol, avg(volume) OVER f AS m_vol,
    count(adj_close) OVER f AS n_adj, avg(adj_close) OVER f AS m_adj
  FROM clean
  WINDOW f AS (PARTITION BY symbol ORDER BY trade_date NULLS FIRST, open_px NULLS FIRST,
               high_px NULLS FIRST, low_px NULLS FIRST, close_px NULLS FIRST,
               adj_close NULLS FIRST, volume NULLS FIRST, security_name NULLS FIRST
               ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
)
SELECT symbol, security_name, trade_date, open_px, high_px, low_px, close_px, adj_close, volume,
       CASE WHEN n_vol = 30 THEN m_vol END AS vol_moving_avg,
       CASE WHEN n_adj = 30 THEN m_adj END AS adj_close_rolling_med
FROM w
"""


# ------------------------------------------------------------ rolling variants


def rolling_median_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """The true 30-row rolling median of adjusted close beside its rolling mean."""
    clean_rows = cleaning.clean(raw_table(spark, data_dir), sort=False)
    both = rolling.rolling_row_stats(
        clean_rows,
        {"adj_close_rolling_mean": ("adj_close", "mean"), "adj_close_rolling_median": ("adj_close", "median")},
        window=WINDOW_ROWS,
        min_count=WINDOW_ROWS,
        key="symbol",
        order=FEATURE_ORDER,
    )
    return both.select(
        "symbol", "security_name", "trade_date", "adj_close", "adj_close_rolling_mean", "adj_close_rolling_median"
    )


def rolling_window_stats(
    spark: SparkSession, data_dir: str, window: int = 20, min_count: int = 15, stat: str = "median"
) -> DataFrame:
    """Rolling ``stat`` (mean or median) of volume and adjusted close over ``window`` rows,
    NULL below ``min_count`` values. With 30, 30 and mean it equals the feature table."""
    clean_rows = cleaning.clean(raw_table(spark, data_dir), sort=False)
    out = rolling.rolling_row_stats(
        clean_rows,
        {"volume_stat": "volume", "adj_close_stat": "adj_close"},
        window=window,
        min_count=min_count,
        stat=stat,
        key="symbol",
        order=FEATURE_ORDER,
    )
    return out.select("symbol", "security_name", "trade_date", "volume", "adj_close", "volume_stat", "adj_close_stat")


def rolling_calendar_mean(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Means of volume and adjusted close over the ``days`` calendar days ending on each row's date."""
    clean_rows = cleaning.clean(raw_table(spark, data_dir), sort=False)
    out = rolling.rolling_calendar_mean(
        clean_rows, {"vol_mean_30d": "volume", "adj_close_mean_30d": "adj_close"}, days=days
    )
    return out.select("symbol", "security_name", "trade_date", "volume", "adj_close", "vol_mean_30d", "adj_close_mean_30d")


ROLLING_MEDIAN_PRICE_SQL = f"""
WITH clean AS ({CLEAN_PRICES_SQL}),
w AS (
  SELECT *, count(adj_close) OVER f AS n, avg(adj_close) OVER f AS m,
         list_sort(list(adj_close) OVER f) AS vals
  FROM clean
  WINDOW f AS (PARTITION BY symbol ORDER BY trade_date NULLS FIRST, open_px NULLS FIRST,
               high_px NULLS FIRST, low_px NULLS FIRST, close_px NULLS FIRST,
               adj_close NULLS FIRST, volume NULLS FIRST, security_name NULLS FIRST
               ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
)
SELECT symbol, security_name, trade_date, adj_close,
       CASE WHEN n = 30 THEN m END AS adj_close_rolling_mean,
       CASE WHEN n = 30 THEN (vals[15] + vals[16]) / 2 END AS adj_close_rolling_median
FROM w
"""

ROLLING_CALENDAR_MEAN_SQL = f"""
WITH clean AS ({CLEAN_PRICES_SQL})
SELECT symbol, security_name, trade_date, volume, adj_close,
       avg(volume) OVER f AS vol_mean_30d, avg(adj_close) OVER f AS adj_close_mean_30d
FROM clean
WINDOW f AS (PARTITION BY symbol ORDER BY trade_date RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW)
"""

ROLLING_WINDOW_STATS_SQL = f"""
WITH clean AS ({CLEAN_PRICES_SQL}),
w AS (
  SELECT *,
    list_sort(list_filter(list(volume) OVER f, lambda x: x IS NOT NULL)) AS v,
    list_sort(list_filter(list(adj_close) OVER f, lambda x: x IS NOT NULL)) AS a
  FROM clean
  WINDOW f AS (PARTITION BY symbol ORDER BY trade_date NULLS FIRST, open_px NULLS FIRST,
               high_px NULLS FIRST, low_px NULLS FIRST, close_px NULLS FIRST,
               adj_close NULLS FIRST, volume NULLS FIRST, security_name NULLS FIRST
               ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
)
SELECT symbol, security_name, trade_date, volume, adj_close,
  CASE WHEN len(v) >= 15 THEN CASE WHEN len(v) % 2 = 1 THEN v[(len(v) + 1) // 2]
       ELSE (v[len(v) // 2] + v[len(v) // 2 + 1]) / 2 END END AS volume_stat,
  CASE WHEN len(a) >= 15 THEN CASE WHEN len(a) % 2 = 1 THEN a[(len(a) + 1) // 2]
       ELSE (a[len(a) // 2] + a[len(a) // 2 + 1]) / 2 END END AS adj_close_stat
FROM w
"""

CLEAN_PRICES_STRICT_SQL = CLEAN_PRICES_SQL.replace(
    "WHERE open_px IS NOT NULL",
    "WHERE open_px IS NOT NULL AND high_px IS NOT NULL AND low_px IS NOT NULL AND close_px IS NOT NULL"
    " AND adj_close IS NOT NULL AND volume IS NOT NULL",
)

CLEAN_REJECTS_SQL = f"""
WITH raw AS ({RAW_PRICES_SQL})
SELECT symbol, count(*) AS rejected,
       count_if(open_px IS NULL AND high_px IS NULL AND low_px IS NULL AND close_px IS NULL
                AND adj_close IS NULL AND volume IS NULL) AS all_null,
       min(trade_date) AS first_date, max(trade_date) AS last_date
FROM raw WHERE open_px IS NULL GROUP BY symbol
"""

NULL_PROFILE_SQL = f"""
WITH raw AS ({RAW_PRICES_SQL})
SELECT 'symbol' AS column_name, count_if(symbol IS NULL) AS null_count, count(*) AS rows FROM raw
UNION ALL SELECT 'security_name', count_if(security_name IS NULL), count(*) FROM raw
UNION ALL SELECT 'trade_date', count_if(trade_date IS NULL), count(*) FROM raw
UNION ALL SELECT 'open_px', count_if(open_px IS NULL), count(*) FROM raw
UNION ALL SELECT 'high_px', count_if(high_px IS NULL), count(*) FROM raw
UNION ALL SELECT 'low_px', count_if(low_px IS NULL), count(*) FROM raw
UNION ALL SELECT 'close_px', count_if(close_px IS NULL), count(*) FROM raw
UNION ALL SELECT 'adj_close', count_if(adj_close IS NULL), count(*) FROM raw
UNION ALL SELECT 'volume', count_if(volume IS NULL), count(*) FROM raw
"""
