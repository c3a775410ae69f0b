"""tidemark: a Spark-native pipeline for daily per-symbol price data.

It reads delivered price lines, landed CSV files and zipped drops, keeps the
current bars per file and trading day, joins security names, cleans the rows,
computes 30-row rolling features per symbol, trains and evaluates a random
forest that predicts volume, and validates and scores prediction requests,
in batch or as Structured Streaming jobs.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions; callers own the ``SparkSession``.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
