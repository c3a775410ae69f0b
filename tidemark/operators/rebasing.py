"""Adjusted closes of one file on one basis.

A delivery adjusts its closes for distributions up to its own last day, so where bars of
two deliveries meet, the adjusted close jumps although the price did not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rebase_adj_close(bars: DataFrame) -> DataFrame:
    """``bars`` with ``factor`` and ``adj_close_rebased``, their adjusted close on the file's last basis.

    A run is an unbroken stretch of a file's dates from one delivery. Its ratio of
    adjusted to plain close, at its last usable bar, is brought to that of the next
    run's first one. Only the first line of a date with both closes above zero is
    usable. Runs without such a line are passed over and get a null factor.

    Every window covers one file's current bars: at most one per trading day, but for
    a few repeated dates, however often the file was delivered.
    """
    file = Window.partitionBy("source_file")
    onwards = file.orderBy("trade_date", "line_no")
    later = file.orderBy(F.desc("trade_date"), F.desc("line_no")).rowsBetween(Window.unboundedPreceding, -1)
    first_line = F.coalesce(F.lag("trade_date").over(onwards) != F.col("trade_date"), F.lit(True))
    usable = first_line & (F.col("close_px") > 0) & (F.col("adj_close") > 0)
    switched = F.coalesce(F.lag("delivery_id").over(onwards) != F.col("delivery_id"), F.lit(False))
    rows = bars.withColumns({"_ratio": F.when(usable, F.col("adj_close") / F.col("close_px")), "_switched": switched.cast("int")})
    rows = rows.withColumn("_run", F.sum("_switched").over(onwards))
    here = F.when(F.col("_ratio").isNotNull(), F.struct(F.col("_ratio").alias("ratio"), F.col("_run").alias("run")))
    rows = rows.withColumn("_next", F.last(here, ignorenulls=True).over(later))
    # Logarithms turn the product over all later runs into a running sum; equal bases add exactly nothing.
    step = F.when(F.col("_next.run") != F.col("_run"), F.log(F.col("_next.ratio") / F.col("_ratio"))).otherwise(0.0)
    rows = rows.withColumn("_step", F.coalesce(step, F.lit(0.0)))
    total = F.sum("_step").over(file.orderBy(F.desc("_run")))
    has_usable = F.count("_ratio").over(Window.partitionBy("source_file", "_run")) > 0
    rows = rows.withColumn("factor", F.when(has_usable, F.exp(total)))
    rows = rows.withColumn("adj_close_rebased", F.col("adj_close") * F.col("factor"))
    return rows.drop("_ratio", "_switched", "_run", "_next", "_step")
