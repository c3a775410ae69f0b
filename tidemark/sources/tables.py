"""Declared schemas and readers for the input tables.

Schemas are declared rather than inferred: no inference pass over the files,
and a file with a different layout fails instead of silently changing types.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PRICE_ROWS_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("delivery_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("trade_date", T.StringType()),
        T.StructField("open_px", T.DoubleType()),
        T.StructField("high_px", T.DoubleType()),
        T.StructField("low_px", T.DoubleType()),
        T.StructField("close_px", T.DoubleType()),
        T.StructField("adj_close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("delivered_at", T.TimestampType()),
    ]
)

SYMBOL_META_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("security_name", T.StringType()),
        T.StructField("listing_exchange", T.StringType()),
        T.StructField("market_category", T.StringType()),
        T.StructField("etf", T.StringType()),
        T.StructField("round_lot_size", T.DoubleType()),
        T.StructField("test_issue", T.StringType()),
        T.StructField("financial_status", T.StringType()),
        T.StructField("cqs_symbol", T.StringType()),
        T.StructField("nasdaq_symbol", T.StringType()),
    ]
)

LANDING_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

ARCHIVE_FILES_SCHEMA = T.StructType(
    [
        T.StructField("archive_path", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("content", T.BinaryType()),
    ]
)

SCORE_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("vol_moving_avg", T.StringType()),
        T.StructField("adj_close_rolling_med", T.StringType()),
    ]
)

# Price lines as fed in numbered batches.
PRICE_FEED_SCHEMA = T.StructType([T.StructField("batch_no", T.IntegerType()), *PRICE_ROWS_SCHEMA.fields])

SCHEMAS = {
    "price_rows": PRICE_ROWS_SCHEMA,
    "symbol_meta": SYMBOL_META_SCHEMA,
    "landing_lines": LANDING_LINES_SCHEMA,
    "archive_files": ARCHIVE_FILES_SCHEMA,
    "score_requests": SCORE_REQUESTS_SCHEMA,
    "price_feed": PRICE_FEED_SCHEMA,
}


#: The tables from which raw prices, features and models are built.
PRICE_INPUTS = ("price_rows", "symbol_meta")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def price_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_rows")


def symbol_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "symbol_meta")


def landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_lines")


def archive_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "archive_files")


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_requests")


def price_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_feed")
