"""Data-quality profiles and approximate statistics (single-pass, partial aggregates)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILE_PROBABILITIES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def null_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per column: its NULL count and the total row count, in one scan."""
    cols = list(columns or df.columns)
    counts = df.agg(
        F.count("*").alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)],
    )
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count")) for i, c in enumerate(cols)])
    )
    return counts.select(stacked.alias("_s"), "_rows").select(
        "_s.column_name", "_s.null_count", F.col("_rows").alias("rows")
    )


def approx_quantiles(
    df: DataFrame,
    value: str,
    key: str = "symbol",
    probabilities: Sequence[float] = QUANTILE_PROBABILITIES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate quantiles of ``value`` per ``key`` from mergeable sketches.

    ``percentile_approx`` aggregates partially on each task, so a hot key costs
    one small sketch per task rather than a single huge group. Rank error is
    at most ``1/accuracy`` of the group size.
    """
    probs = list(probabilities)
    agg = df.where(F.col(value).isNotNull()).groupBy(key).agg(
        F.count("*").alias("rows"),
        F.percentile_approx(value, probs, accuracy).alias("_q"),
    )
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("probability"), F.col("_q").alias("q"))
    return agg.select(key, "rows", F.explode(pairs).alias("_p")).select(
        key,
        F.col("_p.probability").alias("probability"),
        "rows",
        F.col("_p.q").cast("double").alias(f"{value}_quantile"),
    )


def approx_distinct_per_year(bars: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per calendar year of ``trade_date`` text: approximate distinct symbols and exact bars."""
    return bars.groupBy(F.substring("trade_date", 1, 4).cast("int").alias("year")).agg(
        F.approx_count_distinct("symbol", rsd).alias("symbols_approx"),
        F.count("*").alias("bars"),
    )
