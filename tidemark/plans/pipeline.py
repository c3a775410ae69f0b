"""The whole batch application: deliveries and lookup to raw table, features, model, metrics.

Stages hand over through stored tables. A stage whose output is complete
(committed ``_SUCCESS``) is skipped on a rerun and an unfinished one is
rewritten from scratch; every stage is deterministic, so a rerun after a
stop at any point leaves the same tables, model and metrics as an
uninterrupted run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import cleaning
from tidemark.plans import model as volume_model
from tidemark.plans import prices
from tidemark.sources import storage, tables


def run_pipeline(spark: SparkSession, data_dir: str, out: str, resume: bool = True) -> DataFrame:
    """Run all stages into ``out`` (raw/, features/, model/, metrics/); return the metrics row."""
    raw_path, feature_path = f"{out}/raw", f"{out}/features"
    model_path, metrics_path = f"{out}/model", f"{out}/metrics"

    if not (resume and storage.is_complete(spark, raw_path)):
        rows, meta = tables.price_rows(spark, data_dir), tables.symbol_meta(spark, data_dir)
        storage.write_parquet(prices.combine(rows, meta), raw_path)
    raw = storage.read_parquet(spark, raw_path, prices.RAW_SCHEMA)

    if not (resume and storage.is_complete(spark, feature_path)):
        clean_rows = cleaning.clean(raw, sort=False)
        prices.write_feature_table(prices.add_features(clean_rows, sorted_output=True), feature_path)
    feature_rows = storage.read_parquet(spark, feature_path, prices.FEATURE_SCHEMA)

    if not (resume and storage.is_complete(spark, metrics_path)):
        split_rows = volume_model.split_assignment(feature_rows)
        model = volume_model.fit(split_rows)
        volume_model.save_model(model, model_path)
        storage.write_parquet(volume_model.evaluate(model, split_rows), metrics_path)
    return storage.read_parquet(spark, metrics_path, volume_model.METRICS_SCHEMA)


def end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price deliveries and lookup to stored raw table, feature table, model and metrics."""
    return run_pipeline(spark, data_dir, storage.work_dir(spark, data_dir, "pipeline", inputs=tables.PRICE_INPUTS))
