"""Deliveries of per-symbol price files, and the current bars they add up to.

A *delivery* is one arrival of one file (``delivery_id``); its time is its
earliest ``delivered_at``, ties going to the larger ``delivery_id``. Later
deliveries restate earlier ones: for each (source_file, trade_date) the
*current bars* are the lines of the latest delivery that holds the pair.

Plan shape: identical copies of a line are combined map-side first
(``distinct``); the delivery times are a partial aggregate (one row per
delivery), joined back to the lines, where AQE splits a hot delivery. The
winner per (source_file, trade_date) is a window over that key: a group holds
one line per re-delivery of one day of one file, so even a file re-delivered
many times spreads over its trading days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import BAR_COLUMNS, VALUE_COLUMNS
from tidemark.functions.dates import utc_instant
from tidemark.functions.numbers import finite_or_null
from tidemark.functions.symbols import symbol_from_path


def finite_values(df: DataFrame, columns: list[str] = VALUE_COLUMNS) -> DataFrame:
    """Replace NaN and infinities with NULL in ``columns``."""
    return df.withColumns({c: finite_or_null(F.col(c)) for c in columns})


def with_symbol(df: DataFrame, path_col: str = "source_file") -> DataFrame:
    return df.withColumn("symbol", symbol_from_path(F.col(path_col)))


def delivery_times(rows: DataFrame) -> DataFrame:
    """One row per delivery: ``delivery_id``, ``delivery_time`` (its earliest line)."""
    return rows.groupBy("delivery_id").agg(F.min("delivered_at").alias("delivery_time"))


def with_delivery_time(rows: DataFrame) -> DataFrame:
    """Attach each line's delivery time (shuffle join on ``delivery_id``); rows that carry it keep it."""
    if "delivery_time" in rows.columns:
        return rows
    return rows.join(delivery_times(rows), "delivery_id")


def delivery_order(time_col: str = "delivery_time") -> Column:
    """A sortable key for deliveries: time, then the larger id wins ties."""
    return F.struct(F.col(time_col), F.col("delivery_id"))


def latest_lines(timed: DataFrame, key: list[str]) -> DataFrame:
    """Keep, per ``key``, the lines of the latest delivery holding it (all of them).

    Copies of a line (same delivery_id and line_no) are identical rows in the
    same key group; ordering the group by (delivery_id, line_no) puts them
    next to each other, so one window both finds the winning delivery and
    drops the copies, with a single exchange and sort.
    """
    ordered = Window.partitionBy(*key).orderBy("delivery_id", "line_no")
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    line_id = F.struct(F.col("delivery_id"), F.col("line_no"))
    ranked = timed.withColumns(
        {"_winner": F.max(delivery_order()).over(whole), "_prev": F.lag(line_id).over(ordered)}
    )
    first_copy = F.col("_prev").isNull() | (F.col("_prev") != line_id)
    return ranked.where((delivery_order() == F.col("_winner")) & first_copy).drop("_winner", "_prev")


def current_bars(rows: DataFrame, as_of: str | None = None, combine_copies: bool = True) -> DataFrame:
    """The current price bars from raw price lines.

    ``as_of`` (a time, in UTC when it names no zone) restricts the input to deliveries whose
    time is at or before it, which rebuilds the bars as they were then.
    Values are as delivered, NaN and infinities as NULL; ``symbol`` is the
    file's base name up to its first dot.

    ``combine_copies`` first removes identical copies of a line with
    ``distinct()``, a hash aggregate that combines copies on each map task
    before its shuffle, so even a line loaded millions of times reaches the
    window as a handful of rows. Without it the window still drops copies,
    one exchange cheaper, but all copies of a line meet in one task.
    """
    timed = with_delivery_time(rows.distinct() if combine_copies else rows)
    if as_of is not None:
        timed = timed.where(F.col("delivery_time") <= utc_instant(as_of))
    bars = latest_lines(timed, ["source_file", "trade_date"])
    bars = finite_values(with_symbol(bars))
    return bars.select(*BAR_COLUMNS)


def delivery_replay(rows: DataFrame) -> DataFrame:
    """For each delivery in time order: its days, and how many are new or restated.

    Replaying deliveries one by one against a (source_file, trade_date) state
    is the same as asking, for every pair, which delivery held it first: that
    one adds the day, every later one replaces it. So the replay is one window
    per pair and a per-delivery aggregate, with no sequential loop.
    """
    timed = with_delivery_time(rows)
    per_day = timed.groupBy("source_file", "trade_date", "delivery_id", "delivery_time").agg(
        F.lit(1).alias("_one")
    )
    w = Window.partitionBy("source_file", "trade_date").orderBy("delivery_time", "delivery_id")
    first = per_day.withColumn("_is_new", F.row_number().over(w) == 1)
    day_counts = first.groupBy("delivery_id").agg(
        F.count("*").alias("days"),
        F.count_if("_is_new").alias("new_days"),
    )
    line_counts = timed.groupBy("delivery_id").agg(
        F.min("source_file").alias("source_file"),
        F.min("delivery_time").alias("delivered_at"),
        F.count_distinct("line_no").alias("lines"),
    )
    return (
        line_counts.join(day_counts, "delivery_id")
        .withColumn("replaced_days", F.col("days") - F.col("new_days"))
        .select("delivery_id", "source_file", "delivered_at", "lines", "days", "new_days", "replaced_days")
    )


def restatement_diff(rows: DataFrame) -> DataFrame:
    """First versus current values of every (file, day) delivered more than once.

    Each delivery contributes its line with the smallest line_no for the day;
    the earliest and latest deliveries are compared on the six values, NULL
    equal to NULL. Both steps are partial aggregates, safe for hot files.
    """
    timed = finite_values(with_delivery_time(rows))
    vals = F.struct(*[F.col(c) for c in VALUE_COLUMNS])
    per_delivery = timed.groupBy("source_file", "trade_date", "delivery_id", "delivery_time").agg(
        F.min(F.struct(F.col("line_no"), vals.alias("v"))).getField("v").alias("v")
    )
    ordered = F.struct(F.col("delivery_time"), F.col("delivery_id"), F.col("v"))
    per_day = per_delivery.groupBy("source_file", "trade_date").agg(
        F.count("*").alias("deliveries"),
        F.min(ordered).getField("v").alias("first"),
        F.max(ordered).getField("v").alias("latest"),
    )
    changed = F.lit(False)
    for c in VALUE_COLUMNS:
        changed = changed | ~F.col(f"first.{c}").eqNullSafe(F.col(f"latest.{c}"))
    return per_day.where(F.col("deliveries") > 1).select(
        "source_file",
        "trade_date",
        "deliveries",
        F.col("first.adj_close").alias("first_adj_close"),
        F.col("latest.adj_close").alias("latest_adj_close"),
        F.col("first.volume").alias("first_volume"),
        F.col("latest.volume").alias("latest_volume"),
        changed.alias("changed"),
    )


def delivery_audit(rows: DataFrame) -> DataFrame:
    """One row per delivery: size, date span, empty lines and whether lines were re-sent."""
    # A value is empty when it is NULL or NaN.
    all_null = F.lit(True)
    for c in VALUE_COLUMNS:
        all_null = all_null & (F.col(c).isNull() | F.isnan(F.col(c)))
    per_line = rows.groupBy("delivery_id", "line_no").agg(
        F.count("*").alias("_copies"),
        F.min("source_file").alias("source_file"),
        F.min("delivered_at").alias("_at"),
        F.min("trade_date").alias("_min_date"),
        F.max("trade_date").alias("_max_date"),
        F.count_if(all_null).alias("_all_null"),
    )
    return per_line.groupBy("delivery_id").agg(
        F.min("source_file").alias("source_file"),
        F.min("_at").alias("delivered_at"),
        F.sum("_copies").alias("rows"),
        F.count("*").alias("lines"),
        F.min("_min_date").alias("first_date"),
        F.max("_max_date").alias("last_date"),
        F.sum("_all_null").alias("all_null_rows"),
        F.max(F.col("_copies") > 1).alias("resent"),
    )
