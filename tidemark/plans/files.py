"""File round-trips: the lookup as CSV, and the current bars as per-symbol CSV files."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import PRICE_COLUMNS
from tidemark.operators import deliveries, lookup
from tidemark.plans import prices
from tidemark.sources import csv_io, landing, storage, tables


def lookup_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the symbol lookup as CSV with a header and read it back with declared types."""
    path = storage.work_dir(spark, data_dir, "symbol_meta_csv", inputs=["symbol_meta"])
    csv_io.write_exact_csv(tables.symbol_meta(spark, data_dir), path)
    return csv_io.read_exact_csv(spark, path, tables.SYMBOL_META_SCHEMA)


def export_root(spark: SparkSession, data_dir: str) -> str:
    """A new folder per export: earlier exports stay as they are."""
    return storage.work_dir(spark, data_dir, "price_files", uuid.uuid4().hex[:12], inputs=["price_rows"])


def export_bars(spark: SparkSession, data_dir: str) -> str:
    """Write the current bars as per-symbol CSV files; returns the export folder."""
    root = export_root(spark, data_dir)
    bars = deliveries.current_bars(tables.price_rows(spark, data_dir))
    csv_io.write_price_files(spark, bars, root)
    return root


def export_symbol_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current bars as one CSV per source file and return the lines read back."""
    return csv_io.read_price_files_with_lines(spark, export_bars(spark, data_dir))


def price_folders(spark: SparkSession, root: str) -> list[str]:
    """The ``etfs`` and ``stocks`` folders that exist under ``root``."""
    return [f"{root}/{folder}" for folder in ("etfs", "stocks") if storage.path_exists(spark, f"{root}/{folder}")]


def scan_folders(spark: SparkSession, root: str) -> DataFrame:
    """Raw price rows, without names, of the CSV files in ``root``'s price folders."""
    rows = csv_io.scan_price_folders(spark, price_folders(spark, root))
    return rows.where("reason IS NULL").select("symbol", "trade_date", *landing.CSV_COLUMNS)


def combine_folders(spark: SparkSession, root: str, lookup_csv: str) -> DataFrame:
    """The raw price table from per-symbol CSV files under ``root`` and a lookup CSV.

    Stores the parsed lines, rejected ones with their reason, and from the
    accepted ones the raw table, replacing what an earlier run on the same files wrote.
    """
    parsed = csv_io.scan_price_folders(spark, price_folders(spark, root)).withColumn("accepted", F.col("reason").isNull())
    path = storage.work_dir(spark, root, "folder_lines")
    storage.write_parquet(parsed, path, partition_by=["accepted"])
    rows = storage.read_parquet(spark, path, parsed.schema).where("accepted")
    raw = lookup.attach_names(rows, csv_io.read_lookup(spark, lookup_csv)).select(*PRICE_COLUMNS)
    return prices.ensure_table(spark, storage.work_dir(spark, root, "raw_prices"), lambda: raw, prices.RAW_SCHEMA, rebuild=True)


# ------------------------------------------------------------ reference SQL

LOOKUP_CSV_ROUNDTRIP_SQL = "SELECT * FROM symbol_meta"

EXPORT_SYMBOL_CSV_SQL = f"""
WITH bars AS ({prices.CURRENT_BARS_SQL})
SELECT source_file,
       CAST(1 + row_number() OVER (PARTITION BY source_file ORDER BY trade_date, line_no) AS INTEGER) AS line_no,
       trade_date, open_px, high_px, low_px, close_px, adj_close, volume
FROM bars
"""
