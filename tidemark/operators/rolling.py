"""Rolling statistics per key over a fixed number of rows or calendar days.

Row windows (``rolling_row_stats``)
    For each row, the statistic of a column over the row and the ``window - 1``
    rows before it within its key, in a total order. The result is NULL unless
    at least ``min_count`` non-NULL values are in the frame; with
    ``min_count == window`` that means a full frame without gaps, which is
    how the 30-row features are defined.

Skew
    A plain ``Window.partitionBy(key)`` puts a whole series into one task, so a
    key holding a third of the data would hold a third of the work. Keys
    above a row threshold (found with a cheap per-key count) are therefore
    split; the others run as one plain window. For a split key every row
    first gets its global position
    within its key, computed in small buckets (per key and month): bucket
    sizes are a partial aggregate, their running offsets a window over that
    small table, and positions a ``row_number`` within each bucket. Rows are
    then cut into chunks of ``chunk_rows`` positions; the last ``window - 1``
    rows of each chunk are copied into the next chunk as a halo, so every
    frame lies inside one (key, chunk) partition. The results are exact, a
    hot key spreads over many tasks, and the halo adds ``(window-1)/chunk_rows``
    extra rows (under 1% by default).

Calendar windows (``rolling_calendar_mean``)
    The frame is the rows whose date lies in the ``days`` days ending on the
    row's date. Chunks are spans of calendar days with a ``days - 1`` day halo,
    so the same trick needs only one exchange.

Medians are exact: the frame's values are collected (at most ``window`` of
them), sorted, and the middle one, or the mean of the middle two, is taken.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STATS = ("mean", "median")


def _order_cols(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order]


def _frame_stat(value: Column, w: Window, stat: str, min_count: int) -> Column:
    """``stat`` of the non-NULL values of ``value`` in frame ``w``, NULL below ``min_count``."""
    if stat not in STATS:
        raise ValueError(f"stat must be one of {STATS}, got {stat!r}")
    n = F.count(value).over(w)
    if stat == "mean":
        result = F.avg(value).over(w)
    else:
        vals = F.array_sort(F.collect_list(value).over(w))
        k = F.size(vals)
        mid = F.floor((k + 1) / 2).cast("int")
        result = F.when(k % 2 == 1, F.try_element_at(vals, mid)).otherwise(
            (F.try_element_at(vals, mid) + F.try_element_at(vals, mid + 1)) / 2
        )
    return F.when(n >= F.lit(min_count), result)


def month_bucket(c: str | Column) -> Column:
    """Months since year 0 of a date or timestamp column: a bucket that follows date order."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.year(col) * 12 + F.month(col), F.lit(-(2**31)))


def with_position(
    df: DataFrame,
    key: str,
    order: Sequence[str | Column],
    bucket: Column,
    position_col: str = "_pos",
) -> DataFrame:
    """Add each row's 0-based position within its key in ``order``.

    ``bucket`` must be non-decreasing along ``order`` (e.g. the month of the
    first order column); it only bounds the size of the ``row_number`` groups.
    """
    x = df.withColumn("_bucket", bucket)
    sizes = x.groupBy(key, "_bucket").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        F.col(key).alias("_okey"),
        F.col("_bucket").alias("_obucket"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
    )
    joined = x.join(
        offsets,
        F.col(key).eqNullSafe(F.col("_okey")) & (F.col("_bucket") == F.col("_obucket")),
    )
    within = Window.partitionBy(key, "_bucket").orderBy(*_order_cols(order))
    return joined.withColumn(
        position_col, F.col("_offset") + F.row_number().over(within) - F.lit(1)
    ).drop("_bucket", "_okey", "_obucket", "_offset")


def _stat_columns(columns: dict[str, str | tuple[str, str]], stat: str) -> dict[str, tuple[str, str]]:
    return {o: (v, stat) if isinstance(v, str) else v for o, v in columns.items()}


def _plain_window(
    df: DataFrame, specs: dict, window: int, min_count: int, key: str, order: Sequence, sorted_output: bool
) -> DataFrame:
    """One window partition per key: a single exchange (range-partitioned when sorted)."""
    x = df.repartitionByRange(F.col(key).asc_nulls_first()) if sorted_output else df
    w = Window.partitionBy(key).orderBy(*_order_cols(order)).rowsBetween(-(window - 1), 0)
    out = x.withColumns({o: _frame_stat(F.col(i), w, st, min_count) for o, (i, st) in specs.items()})
    if sorted_output:
        out = out.sortWithinPartitions(F.col(key).asc_nulls_first(), *_order_cols(order))
    return out


def _split_window(
    df: DataFrame,
    specs: dict,
    window: int,
    min_count: int,
    key: str,
    order: Sequence,
    bucket: Column,
    chunk_rows: int,
    sorted_output: bool,
) -> DataFrame:
    """Positions per key, chunks of ``chunk_rows`` with a ``window - 1`` row halo."""
    base_cols = df.columns
    chunk = max(chunk_rows, window)
    x = with_position(df, key, order, bucket)
    halo = (F.col("_pos") % chunk) >= F.lit(chunk - (window - 1)) if window > 1 else F.lit(False)
    x = x.withColumn("_shift", F.explode(F.when(halo, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))))
    x = x.withColumn("_chunk", F.floor(F.col("_pos") / chunk) + F.col("_shift"))
    if sorted_output:
        x = x.repartitionByRange(F.col(key).asc_nulls_first(), F.col("_chunk"))
    w = Window.partitionBy(key, "_chunk").orderBy("_pos").rowsBetween(-(window - 1), 0)
    out = x.withColumns({o: _frame_stat(F.col(i), w, st, min_count) for o, (i, st) in specs.items()})
    out = out.where(F.col("_shift") == 0)
    if sorted_output:
        out = out.sortWithinPartitions(F.col(key).asc_nulls_first(), "_pos")
    return out.select(*base_cols, *specs.keys())


def rolling_row_stats(
    df: DataFrame,
    columns: dict[str, str | tuple[str, str]],
    window: int = 30,
    min_count: int | None = None,
    stat: str = "mean",
    key: str = "symbol",
    order: Sequence[str | Column] = ("trade_date",),
    bucket: Column | None = None,
    split_keys: bool = False,
    chunk_rows: int = 4096,
    sorted_output: bool = False,
) -> DataFrame:
    """Add rolling ``stat`` columns over ``window`` rows per ``key``.

    ``columns`` maps output column name to an input column name (using
    ``stat``) or to an (input column, stat) pair. ``order`` is the row order
    within a key (ascending, nulls first). With ``sorted_output`` the result
    is globally ordered by key and ``order``, sharing the window's exchange.

    Each key is one window partition. For series too long for one task,
    ``split_keys`` cuts every key into chunks of ``chunk_rows`` rows, with equal results.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    min_count = window if min_count is None else min_count
    if not 1 <= min_count <= window:
        raise ValueError("min_count must be between 1 and window")
    specs = _stat_columns(columns, stat)
    bucket = month_bucket(order[0]) if bucket is None else bucket

    if split_keys:
        return _split_window(df, specs, window, min_count, key, order, bucket, chunk_rows, sorted_output)
    return _plain_window(df, specs, window, min_count, key, order, sorted_output)


def rolling_calendar_mean(
    df: DataFrame,
    columns: dict[str, str],
    days: int = 30,
    key: str = "symbol",
    date_col: str = "trade_date",
    chunk_days: int = 366,
) -> DataFrame:
    """Add means over the ``days`` calendar days ending on each row's date.

    All rows of the key dated from ``date - (days-1)`` to ``date`` are in the
    frame, including every row of the same date; NULLs are skipped, and a
    frame without values gives NULL. Chunks of ``chunk_days`` days carry a
    ``days - 1`` day halo so a hot key spreads over many tasks.
    """
    base_cols = df.columns
    chunk = max(chunk_days, days)
    x = df.withColumn("_day", F.unix_date(F.col(date_col)))
    halo = F.pmod(F.col("_day"), F.lit(chunk)) >= F.lit(chunk - (days - 1)) if days > 1 else F.lit(False)
    x = x.withColumn("_shift", F.explode(F.when(halo, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))))
    x = x.withColumn("_chunk", F.floor(F.col("_day") / chunk) + F.col("_shift"))
    w = Window.partitionBy(key, "_chunk").orderBy("_day").rangeBetween(-(days - 1), 0)
    out = x.withColumns({o: F.avg(F.col(i)).over(w) for o, i in columns.items()})
    return out.where(F.col("_shift") == 0).select(*base_cols, *columns.keys())
