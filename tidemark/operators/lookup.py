"""The security-name lookup join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_names(bars: DataFrame, meta: DataFrame) -> DataFrame:
    """Left join on the exact symbol text to add ``security_name``.

    Unmatched symbols keep a NULL name; a symbol listed k times yields k rows,
    as an equi-join does. Spark chooses the join by the lookup's size in bytes.
    """
    names = meta.select("symbol", "security_name")
    return bars.join(names, "symbol", "left")


def unmatched_symbols(raw: DataFrame, meta: DataFrame) -> DataFrame:
    """Price symbols with no exact lookup row, and whether a near match exists.

    A near match equals after trimming white space and ignoring case. Both lookup
    key sets are distinct symbol lists, one row per listing at most.
    """
    per_symbol = raw.groupBy("symbol").agg(F.count("*").alias("rows"))
    exact = meta.select("symbol").distinct()
    missing = per_symbol.join(exact, "symbol", "left_anti")
    def bare(symbol: str):
        return F.lower(F.regexp_replace(symbol, r"^\s+|\s+\z", ""))

    norm = meta.select(bare("symbol").alias("_norm")).distinct()
    return (
        missing.withColumn("_norm", bare("symbol"))
        .join(norm.withColumn("near_match", F.lit(True)), "_norm", "left")
        .select("symbol", "rows", F.coalesce("near_match", F.lit(False)).alias("near_match"))
    )


def lookup_key_conflicts(meta: DataFrame) -> DataFrame:
    """Symbols listed more than once, with the number of distinct names among them."""
    return (
        meta.groupBy("symbol")
        .agg(F.count("*").alias("listings"), F.count_distinct("security_name").alias("distinct_names"))
        .where(F.col("listings") > 1)
    )
