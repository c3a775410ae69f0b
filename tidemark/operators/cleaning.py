"""Cleaning of the raw price table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import PRICE_COLUMNS, VALUE_COLUMNS
from tidemark.functions.dates import strict_date


def drop_null_subset(df: DataFrame, subset: Sequence[str] = ("open_px",)) -> DataFrame:
    """Drop rows where any column of ``subset`` is NULL.

    ``isNotNull`` filters reach the Parquet scan as pushed filters.
    """
    cond = F.lit(True)
    for c in subset:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def drop_incomplete_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a NULL (or NaN) in any of ``columns`` (all by default)."""
    return df.dropna(how="any", subset=list(columns) if columns else None)


def type_and_fill(df: DataFrame, missing_name: str = "nan") -> DataFrame:
    """Parse ``trade_date`` strictly (an invalid date fails the job) and fill missing names.

    A NULL ``security_name`` becomes the text ``missing_name``, so that later
    all-column NULL drops keep rows of unnamed symbols.
    """
    return df.withColumns(
        {
            "trade_date": strict_date(F.col("trade_date")),
            "security_name": F.coalesce(F.col("security_name"), F.lit(missing_name)),
        }
    )


def sort_by_symbol_date(df: DataFrame) -> DataFrame:
    """Global order by symbol (binary string order), then trade_date, NULL dates last."""
    return df.orderBy(F.col("symbol").asc(), F.col("trade_date").asc_nulls_last())


def clean(raw: DataFrame, subset: Sequence[str] = ("open_px",), sort: bool = True) -> DataFrame:
    """Raw table to cleaned rows: drop NULLs in ``subset``, type the date, fill names.

    ``sort=False`` leaves the order to the consumer; a window over symbols
    does its own partitioning, and an ``orderBy`` placed before it would cost
    a second shuffle.
    """
    out = type_and_fill(drop_null_subset(raw, subset)).select(*PRICE_COLUMNS)
    return sort_by_symbol_date(out) if sort else out


def clean_strict(raw: DataFrame, sort: bool = True) -> DataFrame:
    """Clean by the documented rule: all six price and volume values must be present."""
    return clean(raw, subset=VALUE_COLUMNS, sort=sort)


def rejected_rows(raw: DataFrame, subset: Sequence[str] = ("open_px",)) -> DataFrame:
    """The raw rows that ``clean`` drops."""
    cond = F.lit(False)
    for c in subset:
        cond = cond | F.col(c).isNull()
    return raw.where(cond)


def reject_counts(rejects: DataFrame) -> DataFrame:
    """Per symbol: rejected rows, those with all six values NULL, and their date span."""
    all_null = F.lit(True)
    for c in VALUE_COLUMNS:
        all_null = all_null & F.col(c).isNull()
    return rejects.groupBy("symbol").agg(
        F.count("*").alias("rejected"),
        F.count_if(all_null).alias("all_null"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
    )
