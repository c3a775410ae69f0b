"""Jobs without a plain-SQL statement of their result, checked by brute force or round trips."""

import datetime as dt
import math
import os
import shutil
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same, duck, multiset
from tidemark.operators import deliveries, lookup
from tidemark.plans import audits, files, ingest, model, pipeline, prices, requests
from tidemark.sources import csv_io, storage, tables


def test_volume_quantiles_within_rank_error(spark, odd_dir):
    got = audits.volume_quantiles_approx(spark, odd_dir).collect()
    clean = prices.clean_prices(spark, odd_dir).where("volume IS NOT NULL").select("symbol", "volume").collect()
    by_symbol = {}
    for r in clean:
        by_symbol.setdefault(r.symbol, []).append(r.volume)
    seen = {}
    for r in got:
        vals = sorted(by_symbol[r.symbol])
        n = len(vals)
        assert r.rows == n
        target = math.ceil(r.probability * n)
        ranks = [i + 1 for i, v in enumerate(vals) if v == r.volume_quantile]
        assert ranks, "quantile must be a value of the symbol"
        assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9
        seen.setdefault(r.symbol, []).append((r.probability, r.volume_quantile))
    for pairs in seen.values():
        qs = [q for _, q in sorted(pairs)]
        assert qs == sorted(qs)
    assert set(seen) == set(by_symbol)


def test_distinct_symbols_within_five_percent(spark, odd_dir):
    got = {r.year: (r.symbols_approx, r.bars) for r in audits.distinct_symbols_approx(spark, odd_dir).collect()}
    exact = duck(odd_dir).sql(
        f"SELECT CAST(substr(trade_date, 1, 4) AS INTEGER) AS y, count(DISTINCT symbol), count(*) "
        f"FROM ({prices.CURRENT_BARS_SQL}) GROUP BY 1"
    ).fetchall()
    assert set(got) == {y for y, _, _ in exact}
    for y, symbols, bars in exact:
        approx, n = got[y]
        assert n == bars
        assert abs(approx - symbols) <= 0.05 * symbols


def test_model_jobs_agree(spark, sf_small):
    metrics = model.train_evaluate(spark, sf_small).first()
    split = model.split_assignment_job(spark, sf_small)
    assert metrics.train_rows == split.where("NOT is_test").count()
    assert metrics.test_rows == split.where("is_test").count()
    assert metrics.mse >= metrics.mae ** 2

    residuals = model.prediction_residuals(spark, sf_small)
    agg = residuals.agg(F.avg("abs_error").alias("mae"), F.avg(F.col("abs_error") ** 2).alias("mse")).first()
    assert agg.mae == pytest.approx(metrics.mae, rel=1e-9)
    assert agg.mse == pytest.approx(metrics.mse, rel=1e-9)

    roundtrip = model.model_roundtrip(spark, sf_small)
    assert roundtrip.count() == metrics.test_rows
    assert roundtrip.where("prediction <> reloaded_prediction").count() == 0

    presets = {r.preset: r for r in model.compare_forest_presets(spark, sf_small).collect()}
    assert set(presets) == {"depth6_all_features", "defaults"}
    assert {(r.train_rows, r.test_rows) for r in presets.values()} == {(metrics.train_rows, metrics.test_rows)}

    scored = model.score_feature_table(spark, sf_small)
    both = prices.feature_table(spark, sf_small).where("vol_moving_avg IS NOT NULL AND adj_close_rolling_med IS NOT NULL")
    assert scored.count() == both.count()
    # Equal features give equal predictions.
    assert scored.groupBy(*["vol_moving_avg", "adj_close_rolling_med"]).agg(
        F.count_distinct("prediction").alias("k")
    ).where("k > 1").count() == 0

    latest = model.score_latest_features(spark, sf_small)
    assert latest.count() == model.latest_features_job(spark, sf_small).count()

    rand = model.random_split_evaluate(spark, sf_small).first()
    total = rand.train_rows + rand.test_rows
    assert total == metrics.train_rows + metrics.test_rows
    assert 0.1 < rand.test_rows / total < 0.3


def test_end_to_end_rerun_gives_same_outputs(spark, sf_small, scratch):
    out = f"{scratch}/pipeline"
    first = pipeline.run_pipeline(spark, sf_small, out).first()
    raw_before = multiset(spark.read.parquet(f"{out}/raw").collect())
    # A rerun after a stop before training: the model stage is redone, the rest reused.
    rerun = pipeline.run_pipeline(spark, sf_small, out, resume=True).first()
    assert (first.train_rows, first.test_rows) == (rerun.train_rows, rerun.test_rows)
    fresh = pipeline.run_pipeline(spark, sf_small, f"{scratch}/pipeline2", resume=False).first()
    assert (fresh.train_rows, fresh.test_rows) == (first.train_rows, first.test_rows)
    assert fresh.mae == pytest.approx(first.mae, rel=1e-9)
    assert multiset(spark.read.parquet(f"{scratch}/pipeline2/raw").collect()) == raw_before


def test_new_requests_keep_the_model_and_new_prices_renew_it(spark, sf_small, scratch):
    for name in ("price_rows", "symbol_meta", "score_requests"):
        os.makedirs(f"{scratch}/{name}.parquet")
        shutil.copy(f"{sf_small}/{name}.parquet", f"{scratch}/{name}.parquet/part-0.parquet")
    once = requests.score_requests(spark, scratch).count()
    stored = storage.list_files(spark, model.model_path(spark, scratch))
    shutil.copy(f"{sf_small}/score_requests.parquet", f"{scratch}/score_requests.parquet/part-1.parquet")
    assert requests.score_requests(spark, scratch).count() == 2 * once
    assert storage.list_files(spark, model.model_path(spark, scratch)) == stored
    path = prices.feature_table_path(spark, scratch), model.model_path(spark, scratch)
    shutil.copy(f"{sf_small}/price_rows.parquet", f"{scratch}/price_rows.parquet/part-1.parquet")
    assert not {prices.feature_table_path(spark, scratch), model.model_path(spark, scratch)} & {*path}


def test_partition_by_key_reads_one_symbol(spark, odd_dir):
    stored = prices.partition_by_key(spark, odd_dir)
    path = storage.work_dir(spark, odd_dir, "prices_by_symbol", inputs=tables.PRICE_INPUTS)
    clean = prices.clean_prices(spark, odd_dir)
    for symbol in ["NA", "H1VJU#", "C3PUJ"]:
        one = prices.read_symbol_partitions(spark, path, symbol)
        assert multiset(one.collect()) == multiset(clean.where(F.col("symbol") == symbol).collect())
    assert stored.count() == clean.count()


def test_archive_bars_match_lines(spark, odd_dir):
    lines = ingest.archive_ingest(spark, odd_dir)
    bars = ingest.archive_bars(spark, odd_dir)
    # Every accepted row is a data line of a readable member, parsed by the landing rules.
    joined = bars.join(lines.where("NOT failed"), ["archive_path", "member", "line_no"])
    assert joined.count() == bars.count()
    sample = joined.where("volume IS NOT NULL").select("line", "trade_date", "volume").limit(50).collect()
    for r in sample:
        fields = r.line.split(",")
        assert str(r.trade_date) in r.line
        assert any(f.strip() and float(f) == r.volume for f in fields[1:] if _is_number(f.strip()))
    summary = {r.archive_path: r for r in ingest.archive_summary(spark, odd_dir).collect()}
    assert set(summary) == {r.archive_path for r in tables.archive_files(spark, odd_dir).collect()}


def _is_number(text):
    try:
        float(text)
        return True
    except ValueError:
        return False


def test_csv_folder_scan_reads_export(spark, sf_small):
    scanned = files.scan_folders(spark, files.export_bars(spark, sf_small))
    exported = deliveries.with_symbol(files.export_symbol_csv(spark, sf_small)).select(scanned.columns)
    assert multiset(scanned.collect()) == multiset(exported.collect())


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_folders_and_lookup_give_the_raw_table(spark, request, which):
    data_dir = request.getfixturevalue(which)
    root = files.export_bars(spark, data_dir)
    csv_io.write_exact_csv(tables.symbol_meta(spark, data_dir), f"{root}/lookup")
    assert_same(files.combine_folders(spark, root, f"{root}/lookup"), duck(data_dir), prices.RAW_PRICES_SQL)


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_scored_csv_keeps_requests(spark, request, which):
    data_dir = request.getfixturevalue(which)
    back = requests.scored_requests_csv(spark, data_dir)
    sent = tables.score_requests(spark, data_dir)
    assert sorted(map(tuple, back.select(sent.columns).collect()), key=str) == sorted(map(tuple, sent.collect()), key=str)
    scored = requests.score_requests(spark, data_dir)
    got = back.select("request_id", "received_at", "status", "vol_prediction")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, scored.collect()), key=str)


def test_archive_features_follow_the_archive_received_last(spark, sf_small):
    built = ingest.archive_features(spark, sf_small)
    bars, drops = ingest.archive_bars(spark, sf_small).collect(), tables.archive_files(spark, sf_small).collect()
    received = {d.archive_path: d.received_at for d in drops}
    latest = {}
    for bar in bars:
        key = (*bar.member.split("/")[-2:], bar.trade_date)
        latest[key] = max(latest.get(key, (dt.datetime.min, "")), (received[bar.archive_path], bar.archive_path))
    names = Counter(r.symbol for r in tables.symbol_meta(spark, sf_small).collect())
    expected = Counter()
    for bar in bars:
        if latest[(*bar.member.split("/")[-2:], bar.trade_date)][1] == bar.archive_path and bar.open_px is not None:
            expected[bar.symbol, bar.trade_date, bar.open_px] += names.get(bar.symbol, 1)
    assert Counter((r.symbol, r.trade_date, r.open_px) for r in built.collect()) == expected
