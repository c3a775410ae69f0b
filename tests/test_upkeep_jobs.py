"""Pruning raw deliveries, choosing and replacing the volume model, and its export as rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.helpers import multiset
from tidemark.operators import deliveries, rebasing
from tidemark.plans import model, retention
from tidemark.sources import storage, tables


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_pruned_table_gives_the_same_bars(spark, request, which):
    data_dir = request.getfixturevalue(which)
    keep_from = "2025-03-01 00:00:00"
    rows = tables.price_rows(spark, data_dir)
    pruned = retention.needed_lines(rows, keep_from)
    assert pruned.count() < rows.count()
    for instant in (keep_from, "2025-09-01 00:00:00", None):
        before, after = (deliveries.current_bars(r, as_of=instant) for r in (rows, pruned))
        assert multiset(before.collect()) == multiset(after.collect())
    assert multiset(retention.needed_lines(pruned, keep_from).collect()) == multiset(pruned.collect())


def test_pruning_cut_short_leaves_the_old_table(spark, sf_small, scratch, monkeypatch):
    storage.commit_version(tables.price_rows(spark, sf_small), scratch, 1)

    def stopped(df, base, version):
        df.limit(10).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(storage.version_path(base, version))
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(storage, "commit_version", stopped)
        with pytest.raises(InterruptedError):
            retention.prune_stored(spark, scratch)
    assert storage.latest_version(spark, scratch) == 1
    assert retention.prune_stored(spark, scratch).count() > 10
    assert storage.latest_version(spark, scratch) == 2


def test_rebasing_passes_over_runs_without_a_usable_line(spark):
    lines = [
        # delivery, line, date, close, adjusted close
        (1, 2, "2020-01-01", 10.0, 5.0),
        (1, 3, "2020-01-02", 10.0, 5.0),
        (1, 9, "2020-01-02", 10.0, 1.0),  # a repeated date: not the first line
        (2, 2, "2020-01-03", 0.0, 7.0),
        (3, 2, "2020-01-04", 10.0, 8.0),
        (3, 3, "2020-01-05", 10.0, None),
        (1, 4, "2020-01-06", 10.0, 9.0),
    ]
    bars = spark.createDataFrame([("stocks/A.csv", *x) for x in lines], "source_file string, delivery_id long, line_no int, trade_date string, close_px double, adj_close double")
    got = {(r.delivery_id, r.line_no): (r.factor, r.adj_close_rebased) for r in rebasing.rebase_adj_close(bars).collect()}
    last = 0.9 / 0.8
    first = last * 0.8 / 0.5
    expected = {(1, 2): (first, 5 * first), (1, 3): (first, 5 * first), (1, 9): (first, first), (2, 2): (None, None), (3, 2): (last, 8 * last), (3, 3): (last, None), (1, 4): (1.0, 9.0)}
    assert got.keys() == expected.keys()
    for key, values in expected.items():
        assert got[key] == tuple(v if v is None else pytest.approx(v, rel=1e-12) for v in values)


@pytest.fixture(scope="module")
def curve(spark):
    """Made-up training rows on a smooth curve, so that deeper trees fit it better."""
    i = F.col("id")
    return spark.range(3000).select(
        F.concat(F.lit("S"), i % 17).alias("symbol"),
        F.date_add(F.lit(dt.date(2020, 1, 1)), (i / 17).cast("int")).alias("trade_date"),
        (i % 101).cast("double").alias("vol_moving_avg"),
        (i % 53).cast("double").alias("adj_close_rolling_med"),
        ((i % 101) * (i % 53)).cast("double").alias("volume"),
        (i % 5 == 0).alias("is_test"),
    )
