"""Forest presets, metrics, storage and scoring on a step function the forest can learn exactly."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tidemark.plans import drift, model, requests
from tidemark.sources import csv_io


@pytest.fixture(scope="module")
def steps(spark):
    """Made-up training rows: label = 1000*a + 100*b on an 8-point grid, many rows per point."""
    rows = []
    for i in range(4000):
        a, b = i % 4, (i // 4) % 2
        rows.append((f"S{i % 13}", dt.date(2020, 1, 1) + dt.timedelta(days=i), float(a), float(b), 1000.0 * a + 100.0 * b))
    df = spark.createDataFrame(
        rows, "symbol string, trade_date date, vol_moving_avg double, adj_close_rolling_med double, volume double"
    )
    return df.withColumn("is_test", F.lit(False)).unionByName(
        df.limit(400).withColumn("is_test", F.lit(True))
    )


def test_main_forest_recovers_step(spark, steps, scratch):
    fitted = model.fit(steps)
    forest = fitted.stages[1]
    assert forest.getNumTrees == 100
    assert forest.getOrDefault("maxDepth") == 6
    assert forest.getOrDefault("featureSubsetStrategy") == "all"
    scored = model.predict(fitted, steps.where("is_test"))
    assert scored.where(F.abs(F.col("prediction") - F.col("volume")) > 1e-6).count() == 0
    metrics = model.evaluate(fitted, steps).first()
    assert (metrics.train_rows, metrics.test_rows) == (4000, 400)
    assert metrics.mae < 1e-6 and metrics.mse < 1e-9

    path = f"{scratch}/model"
    model.save_model(fitted, path)
    model.save_model(fitted, path)  # replacing an earlier model works
    reloaded = model.load_model(path)
    a = sorted(r.prediction for r in model.predict(fitted, steps.where("is_test")).collect())
    b = sorted(r.prediction for r in model.predict(reloaded, steps.where("is_test")).collect())
    assert a == b


def test_default_preset_settings(steps):
    pipeline = model.forest_pipeline("defaults")
    forest = pipeline.getStages()[1]
    assert forest.getOrDefault("numTrees") == 100
    assert forest.getOrDefault("maxDepth") == 5
    assert forest.getOrDefault("maxBins") == 32
    assert forest.getOrDefault("featureSubsetStrategy") == "auto"
    assert forest.getOrDefault("seed") == 42


def test_error_metrics(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 4.0), (3.0, 0.0)], "volume double, prediction double")
    m = model.error_metrics(df).first()
    assert m.rows == 3
    assert abs(m.mae - 5 / 3) < 1e-12 and abs(m.mse - 13 / 3) < 1e-12


def test_baseline_metrics_sides(spark):
    df = spark.createDataFrame(
        [(10.0, 8.0, False), (10.0, 13.0, True), (4.0, 4.0, False)],
        "volume double, vol_moving_avg double, is_test boolean",
    )
    got = {r.split: (r.rows, r.mae, r.mse) for r in model.baseline_metrics(df).collect()}
    assert got == {"train": (2, 1.0, 2.0), "test": (1, 3.0, 9.0)}


def test_score_requests_keeps_rejects(spark, steps):
    fitted = model.fit(steps)
    # Made-up request log.
    reqs = spark.createDataFrame(
        [
            (1, dt.datetime(2026, 1, 1), "2", "1"),
            (2, dt.datetime(2026, 1, 1), "-1", "1"),
            (3, dt.datetime(2026, 1, 1), None, "1"),
            (4, dt.datetime(2026, 1, 1), "abc", "1"),
            (5, dt.datetime(2026, 1, 1), "nan", "1"),
            (6, dt.datetime(2026, 1, 1), " 3 ", "-0"),
        ],
        "request_id long, received_at timestamp, vol_moving_avg string, adj_close_rolling_med string",
    )
    got = {r.request_id: (r.status, r.prediction) for r in requests.score(reqs, fitted).collect()}
    assert got[1] == ("ok", pytest.approx(2100.0))
    assert got[2] == ("negative", None)
    assert got[3] == ("missing", None)
    assert got[4] == ("not_numeric", None)
    assert got[5] == ("not_finite", None)
    assert got[6] == ("ok", pytest.approx(3000.0))


def test_latest_features_takes_last_row_in_order(spark):
    rows = [
        ("A", "n", dt.date(2020, 1, 2), 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 10.0, 1.0),
        ("A", "n", dt.date(2020, 1, 3), 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 20.0, 2.0),
        ("A", "n", dt.date(2020, 1, 4), 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, None, 3.0),
        ("B", "n", dt.date(2020, 1, 4), 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, None, None),
    ]
    schema = (
        "symbol string, security_name string, trade_date date, open_px double, high_px double, low_px double, "
        "close_px double, adj_close double, volume double, vol_moving_avg double, adj_close_rolling_med double"
    )
    got = model.latest_features(spark.createDataFrame(rows, schema)).collect()
    assert [(r.symbol, str(r.trade_date), r.vol_moving_avg) for r in got] == [("A", "2020-01-03", 20.0)]


def test_literal_pairs_and_probes(spark, steps, scratch):
    fitted = model.fit(steps)
    scored = requests.score(requests.requests_from_values(spark, [(1.0, 0.0), (3.0, 1.0)]), fitted)
    assert sorted(round(r.prediction) for r in scored.collect()) == [1000, 3100]
    probes = requests.probe_requests(spark, 200, seed=5)
    again = requests.probe_requests(spark, 200, seed=5)
    cols = ["request_id", "vol_moving_avg", "adj_close_rolling_med"]
    assert sorted(probes.select(*cols).collect()) == sorted(again.repartition(3).select(*cols).collect())
    vals = probes.select(F.col("vol_moving_avg").cast("long").alias("v"), F.col("adj_close_rolling_med").cast("long").alias("p"))
    bounds = vals.agg(F.min("v"), F.max("v"), F.min("p"), F.max("p")).first()
    assert bounds[0] >= 0 and bounds[1] <= 2_326_635_323 and bounds[2] >= -100_000 and bounds[3] <= 100_000
    out = f"{scratch}/scored_csv"
    scored = requests.score_with_inputs(probes.withColumn("received_at", F.timestamp_micros("request_id")), fitted)
    csv_io.write_exact_csv(scored, out)
    back = csv_io.read_exact_csv(spark, out, scored.schema)
    assert back.columns == ["request_id", "received_at", "vol_moving_avg", "adj_close_rolling_med", "status", "vol_prediction"]
    assert back.count() == 200 and sorted(back.collect(), key=str) == sorted(scored.collect(), key=str)


def test_drift_against_brute_force(spark, scratch):
    draw = random.Random(4)
    at = [dt.datetime(2026, m, 3) for m in (1, 2, 3)]
    asked = [(at[draw.randrange(3)], "ok", float(draw.randrange(-3, 25)), draw.random()) for _ in range(400)] + [(at[0], "negative", None, None)]
    known = [(float(draw.randrange(20)), 2.0) for _ in range(300)]
    checked = spark.createDataFrame(asked, "received_at timestamp, status string, vol_moving_avg_value double, adj_close_value double")
    training = spark.createDataFrame(known, "vol_moving_avg double, adj_close_rolling_med double")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # several ranges
    found = drift.monthly_drift(checked, training, f"{scratch}/counts").collect()
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(found) == 6
    for r in found:
        side = r.input == "adj_close_rolling_med"
        mine = [(x[3] if side else x[2]) for x in asked if x[1] == "ok" and x[0].date().replace(day=1) == r.month]
        learned = [k[side] for k in known]
        gaps = [abs(sum(v <= x for v in mine) / len(mine) - sum(v <= x for v in learned) / len(learned)) for x in {*mine, *learned}]
        assert r.requests == len(mine) and r.distance == pytest.approx(max(gaps))
        assert r.out_of_range == sum(not min(learned) <= v <= max(learned) for v in mine)
    empty = drift.monthly_drift(checked, training.limit(0), f"{scratch}/none").collect()
    assert len(empty) == 6 and {(r.out_of_range, r.distance) for r in empty} == {(None, None)}


def test_training_rows_are_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(model, "TASK_ROWS", 100)
    rows = spark.range(950).selectExpr("id * 1.5D AS vol_moving_avg", "id % 7 * 1D AS adj_close_rolling_med", "id AS volume", "id % 2 = 1 AS is_test").coalesce(1)
    forest = model.fit(rows, numTrees=2, maxDepth=2)
    assert model.predict(forest, rows).count() == 950
    spread = model.spread(rows)
    assert spread.rdd.getNumPartitions() == 10 and max(spread.rdd.glom().map(len).collect()) < 300
    assert sorted(r.volume for r in spread.collect()) == list(range(950))
    assert model.spread(rows.limit(100)).count() == 100


def test_large_training_tables_are_gathered_into_weighted_rows(spark, monkeypatch):
    rows = spark.range(60_000).selectExpr("pmod(hash(id), 5000) / 10D AS vol_moving_avg", "pmod(hash(id, 1), 3000) / 10D AS adj_close_rolling_med")
    rows = rows.selectExpr("*", "floor(vol_moving_avg / 100) * 1000D + floor(adj_close_rolling_med / 100) * 50 AS volume", "false AS is_test").cache()
    plain = model.gathered(rows)
    assert plain.count() == 60_000 and plain.where("weight <> 1").count() == 0
    exact = model.predict(model.fit(rows, numTrees=20), rows, "exact")
    monkeypatch.setattr(model, "FIT_ROWS", 12_000)
    monkeypatch.setattr(model, "BANDS", 100)
    few = model.gathered(rows).cache()
    assert 12_000 <= few.count() < 13_000 and few.agg(F.max("weight")).first()[0] == 5
    # No row is lost, and no sum changes.
    for column in ("1", "volume", "vol_moving_avg", "adj_close_rolling_med"):
        assert few.selectExpr(f"sum(weight * {column})").first()[0] == pytest.approx(rows.selectExpr(f"sum({column})").first()[0] if column != "1" else 60_000)
    both = model.predict(model.fit(rows, numTrees=20), exact)
    errors = both.selectExpr("avg(abs(volume - exact)) AS exact", "avg(abs(volume - prediction)) AS gathered", "avg(volume) AS mean").first()
    assert errors.gathered < errors.exact + 0.01 * errors.mean
