"""Composed jobs. Each public job takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the input tables as ``<name>.parquet``. Stored outputs
(raw table, feature table, model, metrics) go under the session's
``spark.checkpoint.dir``; see ``tidemark.sources.storage``.
"""
