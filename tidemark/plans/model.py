"""The volume model: training rows, stable split, random forests, metrics, storage.

Training rows are feature-table rows without a NULL in any column (which
drops the warm-up rows). The split hashes (seed, symbol, date), so it is the
same on any cluster. The forest is a Spark ML ``Pipeline`` of a
``VectorAssembler`` (vol_moving_avg, adj_close_rolling_med) and a
``RandomForestRegressor`` with label ``volume``; trees are built in parallel
by Spark ML over the cached, binned training rows.

Note that each feature includes the current row, so the label is 1/30 of its
own moving average: the errors measure fit, not forecasting skill.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import QuantileDiscretizer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.columns import FEATURE_COLUMNS
from tidemark.functions.split import is_test_row
from tidemark.operators.cleaning import drop_incomplete_rows
from tidemark.plans import prices
from tidemark.sources import storage, tables

LABEL = "volume"

# Forest settings. The main preset considers every feature at each split and
# uses 256 candidate thresholds, which matters for a label spanning several
# orders of magnitude; "defaults" is Spark ML's stock forest (depth 5, 32
# thresholds, a random third of the features per split) with 100 trees.
PRESETS = {
    "depth6_all_features": dict(numTrees=100, maxDepth=6, seed=42, featureSubsetStrategy="all", maxBins=256),
    "defaults": dict(numTrees=100, seed=42),
}
MAIN_PRESET = "depth6_all_features"

#: Rows that a forest is fitted on. Larger training tables are gathered into about so many weighted rows.
FIT_ROWS = 1_000_000
#: Equally full bands of the first feature within which rows are gathered: four for each candidate threshold.
BANDS = 1_000
WEIGHT = "weight"

#: Training rows per task. Spark ML holds each row with its count in every tree, about 500 bytes.
TASK_ROWS = 100_000

METRICS_SCHEMA = T.StructType(
    [
        T.StructField("train_rows", T.LongType()),
        T.StructField("test_rows", T.LongType()),
        T.StructField("mae", T.DoubleType()),
        T.StructField("mse", T.DoubleType()),
    ]
)

# ------------------------------------------------------------ DataFrame level

def split_assignment(feature_rows: DataFrame, seed: int = 42, test_percent: int = 20) -> DataFrame:
    """Complete training rows with their stable ``is_test`` flag."""
    complete = drop_incomplete_rows(feature_rows)
    return complete.select(
        "symbol",
        "trade_date",
        *FEATURE_COLUMNS,
        LABEL,
        is_test_row(F.col("symbol"), F.col("trade_date"), seed, test_percent).alias("is_test"),
    )

def random_split(feature_rows: DataFrame, seed: int = 42, test_fraction: float = 0.2) -> DataFrame:
    """Row-random split with ``randomSplit`` semantics, as ``is_test``.

    Each row draws a seeded uniform number; the outcome depends on the
    partitioning of the input, unlike ``split_assignment``.
    """
    complete = drop_incomplete_rows(feature_rows)
    return complete.select(
        "symbol", "trade_date", *FEATURE_COLUMNS, LABEL, (F.rand(seed) < test_fraction).alias("is_test")
    )

def forest_pipeline(preset: str = MAIN_PRESET, **overrides) -> Pipeline:
    params = {**PRESETS[preset], **overrides}
    assembler = VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features")
    forest = RandomForestRegressor(featuresCol="features", labelCol=LABEL, weightCol=WEIGHT, predictionCol="prediction", **params)
    return Pipeline(stages=[assembler, forest])

def fit(split_rows: DataFrame, preset: str = MAIN_PRESET, **overrides) -> PipelineModel:
    """Fit a forest preset on the training side of ``split_rows``."""
    return forest_pipeline(preset, **overrides).fit(spread(gathered(split_rows.where(~F.col("is_test")))))

def gathered(train: DataFrame) -> DataFrame:
    """Every training row, in at most about ``FIT_ROWS`` rows of equal ``WEIGHT``, which hold means.

    A forest tells rows apart by its candidate thresholds only, at most 256 for a feature. Rows
    that lie closer together than those, next to each other in the second feature within a
    band of the first, share a weighted row. Sums over a tree node stay the same, and so
    do the gains by which splits are chosen; a tree's random draw takes such rows together.
    The time of a fit is bounded, as only this step sees all rows. Up to ``FIT_ROWS`` rows stay as they are.
    """
    train = train.select(*FEATURE_COLUMNS, LABEL)
    share = -(-train.count() // FIT_ROWS)
    if share <= 1:
        return train.withColumn(WEIGHT, F.lit(1.0))
    first, second = FEATURE_COLUMNS
    bands = QuantileDiscretizer(inputCol=first, outputCol="band", numBuckets=BANDS, relativeError=0.25 / BANDS, handleInvalid="keep")
    order = ["band", second, first, LABEL]
    rows = bands.fit(train).transform(train).repartitionByRange(*order).sortWithinPartitions(*order)
    rows = rows.withColumn("place", F.floor(F.monotonically_increasing_id() / share))
    means = [F.avg(c).alias(c) for c in train.columns]
    return rows.groupBy("band", "place").agg(*means, F.count("*").cast("double").alias(WEIGHT)).drop("band", "place")

def spread(train: DataFrame) -> DataFrame:
    """The training rows in tasks of about ``TASK_ROWS`` rows.

    A stored table comes in few tasks, as its files are small for their number of
    rows. Similar rows share a task, so that each fills few of the
    tree nodes. Up to ``TASK_ROWS`` rows stay as they are.
    """
    tasks = -(-train.count() // TASK_ROWS)
    return train.repartitionByRange(tasks, *train.columns).sortWithinPartitions(*train.columns) if tasks > 1 else train

def predict(model: PipelineModel, rows: DataFrame, prediction_col: str = "prediction") -> DataFrame:
    """Append the model's prediction to ``rows`` (which carry the two feature columns)."""
    out = model.transform(rows).drop("features")
    return out.withColumnRenamed("prediction", prediction_col) if prediction_col != "prediction" else out

def error_metrics(scored: DataFrame, label: str = LABEL, prediction: str = "prediction") -> DataFrame:
    """Row count, MAE and MSE in one aggregate pass."""
    err = F.col(label) - F.col(prediction)
    return scored.agg(
        F.count("*").alias("rows"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err * err).alias("mse"),
    )

def evaluate(model: PipelineModel, split_rows: DataFrame) -> DataFrame:
    """One row: train_rows, test_rows, and MAE and MSE over the test rows."""
    counts = split_rows.agg(
        F.count_if(~F.col("is_test")).alias("train_rows"),
        F.count_if(F.col("is_test")).alias("test_rows"),
    )
    errors = error_metrics(predict(model, split_rows.where(F.col("is_test")))).select("mae", "mse")
    return counts.crossJoin(errors).select(
        F.col("train_rows").cast("bigint"), F.col("test_rows").cast("bigint"), "mae", "mse"
    )

def baseline_metrics(split_rows: DataFrame) -> DataFrame:
    """The naive predictor (volume equals its own moving average) on both sides of the split."""
    err = F.col(LABEL) - F.col("vol_moving_avg")
    return split_rows.groupBy(F.when(F.col("is_test"), "test").otherwise("train").alias("split")).agg(
        F.count("*").alias("rows"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err * err).alias("mse"),
    )

def latest_features(feature_rows: DataFrame) -> DataFrame:
    """Each symbol's last row (in feature order) that has both features.

    A max over a struct of the order columns is a partial aggregate, so a
    long series costs one small state per task.
    """
    both = feature_rows.where(F.col("vol_moving_avg").isNotNull() & F.col("adj_close_rolling_med").isNotNull())
    order_key = F.struct(
        *[F.col(c) for c in prices.FEATURE_ORDER], F.col("vol_moving_avg"), F.col("adj_close_rolling_med")
    )
    last = both.groupBy("symbol").agg(F.max(order_key).alias("_last"))
    return last.select(
        "symbol",
        F.col("_last.trade_date").alias("trade_date"),
        F.col("_last.vol_moving_avg").alias("vol_moving_avg"),
        F.col("_last.adj_close_rolling_med").alias("adj_close_rolling_med"),
        F.col("_last.security_name").alias("security_name"),
    )

# ------------------------------------------------------------ stored model

def model_path(spark: SparkSession, data_dir: str, preset: str = MAIN_PRESET) -> str:
    return storage.work_dir(spark, data_dir, "models", preset, inputs=tables.PRICE_INPUTS)

def metrics_path(spark: SparkSession, data_dir: str, preset: str = MAIN_PRESET) -> str:
    return storage.work_dir(spark, data_dir, "metrics", preset, inputs=tables.PRICE_INPUTS)

def save_model(model: PipelineModel, path: str) -> None:
    """Store a fitted model, replacing an earlier one."""
    model.write().overwrite().save(path)

def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)

def split_rows_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stable split of the stored feature table."""
    return split_assignment(prices.feature_table(spark, data_dir))

def train_and_store(spark: SparkSession, data_dir: str, preset: str = MAIN_PRESET) -> DataFrame:
    """Fit on the stored feature table, store model and metrics, return the metrics row."""
    rows = split_rows_of(spark, data_dir)
    model = fit(rows, preset)
    save_model(model, model_path(spark, data_dir, preset))
    mpath = metrics_path(spark, data_dir, preset)
    storage.write_parquet(evaluate(model, rows), mpath)
    return storage.read_parquet(spark, mpath, METRICS_SCHEMA)

def stored_model(spark: SparkSession, data_dir: str, preset: str = MAIN_PRESET) -> PipelineModel:
    """Load the stored model once; train and store it first if there is none.

    The metrics are written after the model, so where they are complete, so is the model.
    """
    path = model_path(spark, data_dir, preset)
    if not storage.is_complete(spark, metrics_path(spark, data_dir, preset)):
        train_and_store(spark, data_dir, preset)
    return load_model(path)

# ------------------------------------------------------------ jobs

def split_assignment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows with their stable train/test side."""
    return split_rows_of(spark, data_dir)

def train_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the main forest, store model and metrics, return train/test counts, MAE and MSE."""
    return train_and_store(spark, data_dir, MAIN_PRESET)

def forest_fit_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and evaluate the stock-settings forest (100 trees, seed 42), storing it."""
    return train_and_store(spark, data_dir, "defaults")

def compare_forest_presets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both presets fitted on the same training rows, their hold-out errors side by side.

    Uses each preset's stored model for this input (fitting and storing it
    when there is none), so a comparison after training costs no refit.
    """
    rows = split_rows_of(spark, data_dir)
    results = []
    for preset in PRESETS:
        model = stored_model(spark, data_dir, preset)
        results.append(evaluate(model, rows).select(F.lit(preset).alias("preset"), "*"))
    return results[0].unionByName(results[1])

def random_split_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main forest evaluated on a seeded row-random 80/20 split instead of the hash split."""
    rows = random_split(prices.feature_table(spark, data_dir))
    path = storage.work_dir(spark, data_dir, "random_split_rows", inputs=tables.PRICE_INPUTS)
    storage.write_parquet(rows, path)  # fixes the random draw for fit and evaluation
    rows = spark.read.parquet(path)
    return evaluate(fit(rows), rows)

def baseline_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the moving-average predictor on the train and test rows."""
    return baseline_metrics(split_rows_of(spark, data_dir))

def prediction_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every test row with the stored model's prediction and its absolute error."""
    model = stored_model(spark, data_dir)
    test = split_rows_of(spark, data_dir).where(F.col("is_test"))
    scored = predict(model, test)
    return scored.select(
        "symbol",
        "trade_date",
        LABEL,
        *FEATURE_COLUMNS,
        "prediction",
        F.abs(F.col(LABEL) - F.col("prediction")).alias("abs_error"),
    )

def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trained model predicts the test rows, is stored, reloaded and predicts again:
    both predictions side by side."""
    rows = split_rows_of(spark, data_dir)
    model = fit(rows, MAIN_PRESET)
    path = storage.work_dir(spark, data_dir, "models", "roundtrip", inputs=tables.PRICE_INPUTS)
    save_model(model, path)
    reloaded = load_model(path)
    test = rows.where(F.col("is_test"))
    assembled = model.stages[0].transform(test)
    before = model.stages[1].transform(assembled)
    forest_after = reloaded.stages[1].copy().setPredictionCol("reloaded_prediction")
    both = forest_after.transform(before)
    return both.select("symbol", "trade_date", LABEL, "prediction", "reloaded_prediction")

def score_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict volume for every feature-table row with both features; the result is stored."""
    model = stored_model(spark, data_dir)
    rows = prices.feature_table(spark, data_dir).where(
        F.col("vol_moving_avg").isNotNull() & F.col("adj_close_rolling_med").isNotNull()
    )
    scored = predict(model, rows).select("symbol", "trade_date", *FEATURE_COLUMNS, LABEL, "prediction")
    path = storage.work_dir(spark, data_dir, "scored_features", inputs=tables.PRICE_INPUTS)
    storage.write_parquet(scored, path)
    return spark.read.parquet(path)

def latest_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's most recent pair of features."""
    return latest_features(prices.feature_table(spark, data_dir))

def score_latest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored model's next-volume prediction per symbol from its latest features."""
    model = stored_model(spark, data_dir)
    latest = latest_features(prices.feature_table(spark, data_dir))
    return predict(model, latest).select("symbol", "trade_date", *FEATURE_COLUMNS, "prediction")

def feature_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: rows, rows with both features, rows with NULL volume, first feature date."""
    f = prices.feature_table(spark, data_dir)
    both = F.col("vol_moving_avg").isNotNull() & F.col("adj_close_rolling_med").isNotNull()
    return f.groupBy("symbol").agg(
        F.count("*").alias("rows"),
        F.count_if(both).alias("feature_rows"),
        F.count_if(F.col("volume").isNull()).alias("null_volume_rows"),
        F.min(F.when(both, F.col("trade_date"))).alias("first_feature_date"),
    )


# ------------------------------------------------------------ reference SQL
# Plain SQL of the exact results, over the input tables; the tests compare
# the Spark jobs with them in DuckDB.

SPLIT_ASSIGNMENT_SQL = f"""
WITH f AS ({prices.FEATURE_TABLE_SQL})
SELECT symbol, trade_date, vol_moving_avg, adj_close_rolling_med, volume,
       CAST(('0x' || substr(md5('42|' || symbol || '|' || strftime(trade_date, '%Y-%m-%d')), 1, 8)) AS BIGINT) % 100 >= 80
         AS is_test
FROM f
WHERE symbol IS NOT NULL AND security_name IS NOT NULL AND trade_date IS NOT NULL AND open_px IS NOT NULL
  AND high_px IS NOT NULL AND low_px IS NOT NULL AND close_px IS NOT NULL AND adj_close IS NOT NULL
  AND volume IS NOT NULL AND vol_moving_avg IS NOT NULL AND adj_close_rolling_med IS NOT NULL
"""

BASELINE_METRICS_SQL = f"""
WITH s AS ({SPLIT_ASSIGNMENT_SQL})
SELECT CASE WHEN is_test THEN 'test' ELSE 'train' END AS split, count(*) AS rows,
       avg(abs(volume - vol_moving_avg)) AS mae, avg((volume - vol_moving_avg) * (volume - vol_moving_avg)) AS mse
FROM s GROUP BY 1
"""

LATEST_FEATURES_SQL = f"""
WITH f AS ({prices.FEATURE_TABLE_SQL}),
r AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC NULLS LAST, open_px DESC NULLS LAST,
           high_px DESC NULLS LAST, low_px DESC NULLS LAST, close_px DESC NULLS LAST, adj_close DESC NULLS LAST,
           volume DESC NULLS LAST, security_name DESC NULLS LAST) AS rn
  FROM f WHERE vol_moving_avg IS NOT NULL AND adj_close_rolling_med IS NOT NULL
)
SELECT symbol, trade_date, vol_moving_avg, adj_close_rolling_med, security_name FROM r WHERE rn = 1
"""

FEATURE_COVERAGE_SQL = f"""
WITH f AS ({prices.FEATURE_TABLE_SQL})
SELECT symbol, count(*) AS rows,
       count_if(vol_moving_avg IS NOT NULL AND adj_close_rolling_med IS NOT NULL) AS feature_rows,
       count_if(volume IS NULL) AS null_volume_rows,
       min(CASE WHEN vol_moving_avg IS NOT NULL AND adj_close_rolling_med IS NOT NULL THEN trade_date END)
         AS first_feature_date
FROM f GROUP BY symbol
"""
