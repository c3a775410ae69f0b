"""Rolling windows: the 30-row features' edge cases and a brute-force check of the chunked plan."""

import datetime as dt
import random

import pytest

from tidemark.operators.rolling import rolling_calendar_mean, rolling_row_stats
from tidemark.plans.prices import FEATURE_ORDER, add_features

SCHEMA = (
    "symbol string, security_name string, trade_date date, open_px double, high_px double, low_px double, "
    "close_px double, adj_close double, volume double"
)


def ramp(symbol="RMP", n=32, start=dt.date(2020, 1, 1)):
    """Made-up rows i = 1..n with volume 100*i and adjusted close i*i, one per day."""
    return [
        (symbol, "Ramp Co", start + dt.timedelta(days=i), 1.0, 1.0, 1.0, 1.0, float(i * i), float(100 * i))
        for i in range(1, n + 1)
    ]


def features_of(spark, rows, **kw):
    df = spark.createDataFrame(rows, SCHEMA)
    out = add_features(df, **kw).orderBy("symbol", "trade_date").collect()
    return out


@pytest.mark.parametrize("split", [True, False])
def test_warm_up_and_means(spark, split):
    out = features_of(spark, ramp(), split_keys=split)
    vols = [r.vol_moving_avg for r in out]
    assert vols[:29] == [None] * 29
    assert vols[29:] == [1550.0, 1650.0, 1750.0]
    prices = [round(r.adj_close_rolling_med, 6) for r in out[29:]]
    assert prices == [315.166667, 347.166667, 381.166667]


def test_median_is_true_median(spark):
    df = spark.createDataFrame(ramp(), SCHEMA)
    out = rolling_row_stats(df, {"m": "adj_close"}, window=30, stat="median", order=FEATURE_ORDER)
    got = [r.m for r in out.orderBy("trade_date").collect()][29:]
    assert got == [240.5, 272.5, 306.5]


def test_short_series_next_to_ramp(spark):
    rows = ramp() + ramp("SHORT", n=29)
    out = features_of(spark, rows)
    short = [r for r in out if r.symbol == "SHORT"]
    assert all(r.vol_moving_avg is None for r in short)
    assert [r.vol_moving_avg for r in out if r.symbol == "RMP"][29:] == [1550.0, 1650.0, 1750.0]


def test_gaps_and_input_order_do_not_matter(spark):
    rows = ramp()
    rows[10] = rows[10][:2] + (rows[10][2] + dt.timedelta(days=365 * 0),) + rows[10][3:]
    shifted = [r[:2] + (r[2] + dt.timedelta(days=400 if i >= 15 else 0),) + r[3:] for i, r in enumerate(rows)]
    random.Random(7).shuffle(shifted)
    out = features_of(spark, shifted)
    assert [r.vol_moving_avg for r in out][29:] == [1550.0, 1650.0, 1750.0]


@pytest.mark.parametrize("bad", [None, float("nan"), float("inf")])
def test_bad_volume_blanks_windows(spark, bad):
    from tidemark.operators.deliveries import finite_values

    rows = ramp()
    rows[0] = rows[0][:8] + (bad,)
    df = finite_values(spark.createDataFrame(rows, SCHEMA))
    out = add_features(df).orderBy("trade_date").collect()
    assert len(out) == 32
    assert out[29].vol_moving_avg is None
    assert out[30].vol_moving_avg == 1650.0


def test_duplicate_dates_are_kept_and_stable(spark):
    rows = ramp()
    rows.append(rows[5][:3] + (2.0, 2.0, 2.0, 2.0, 36.0, 600.0))
    df = spark.createDataFrame(rows, SCHEMA)
    a = sorted(add_features(df.repartition(1)).collect())
    b = sorted(add_features(df.repartition(7)).collect())
    assert len(a) == 33
    assert a == b


def _brute_force(rows, window, min_count, stat, value_idx):
    """Per symbol, sort by the feature order and take the stat over the last ``window`` rows."""
    def key(r):
        return tuple((v is not None, v) for v in (r[2], r[3], r[4], r[5], r[6], r[7], r[8], r[1]))

    out = {}
    by_symbol = {}
    for r in rows:
        by_symbol.setdefault(r[0], []).append(r)
    for sym, rs in by_symbol.items():
        rs.sort(key=key)
        for i, r in enumerate(rs):
            vals = [x[value_idx] for x in rs[max(0, i - window + 1) : i + 1] if x[value_idx] is not None]
            if len(vals) < min_count:
                res = None
            elif stat == "mean":
                res = sum(vals) / len(vals)
            else:
                s = sorted(vals)
                k = len(s)
                res = s[k // 2] if k % 2 else (s[k // 2 - 1] + s[k // 2]) / 2
            out.setdefault((sym, r[2], r[3], r[8]), []).append(None if res is None else round(res, 6))
    return {k: sorted(v, key=lambda x: (x is None, x)) for k, v in out.items()}


@pytest.mark.parametrize("split", [True, False])
@pytest.mark.parametrize("window,min_count,stat", [(30, 30, "mean"), (7, 3, "median"), (5, 1, "mean"), (1, 1, "median")])
def test_chunked_windows_match_brute_force(spark, window, min_count, stat, split):
    rnd = random.Random(window * 31 + min_count)
    rows = []
    # One hot symbol with many rows, some short ones, repeated dates and NULL values.
    for sym, n in [("HOT", 700), ("B", 40), ("C", 12), ("D", 1)]:
        day = dt.date(2000, 1, 1)
        for i in range(n):
            day += dt.timedelta(days=rnd.choice([0, 1, 1, 1, 3, 40]))
            vol = None if rnd.random() < 0.03 else float(rnd.randint(0, 1000))
            adj = None if rnd.random() < 0.03 else round(rnd.uniform(1, 50), 2)
            rows.append((sym, "n", day, float(rnd.randint(1, 9)), 1.0, 1.0, 1.0, adj, vol))
    df = spark.createDataFrame(rows, SCHEMA)
    out = rolling_row_stats(
        df,
        {"v": "volume"},
        window=window,
        min_count=min_count,
        stat=stat,
        order=FEATURE_ORDER,
        chunk_rows=32,
        split_keys=split,
    )
    got = {}
    for r in out.collect():
        got.setdefault((r.symbol, r.trade_date, r.open_px, r.volume), []).append(None if r.v is None else round(r.v, 6))
    got = {k: sorted(v, key=lambda x: (x is None, x)) for k, v in got.items()}
    assert got == _brute_force(rows, window, min_count, stat, 8)


@pytest.mark.parametrize("split", [True, False])
def test_sorted_output_is_globally_ordered(spark, split):
    rows = ramp("B", 100) + ramp("A", 90) + ramp("C", 5)
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    out = rolling_row_stats(
        df, {"v": "volume"}, window=30, order=FEATURE_ORDER, chunk_rows=32, sorted_output=True,
        split_keys=split,
    )
    keys = [(r.symbol, r.trade_date) for r in out.collect()]
    assert keys == sorted(keys)


def test_calendar_mean_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = []
    day = dt.date(2001, 1, 1)
    for i in range(900):
        day += dt.timedelta(days=rnd.choice([0, 1, 2, 5, 30]))
        vol = None if rnd.random() < 0.05 else float(rnd.randint(0, 100))
        rows.append(("S", "n", day, 1.0, 1.0, 1.0, 1.0, 1.0, vol))
    df = spark.createDataFrame(rows, SCHEMA)
    out = rolling_calendar_mean(df, {"m": "volume"}, days=30, chunk_days=40).collect()
    for r in out:
        vals = [x[8] for x in rows if r.trade_date - dt.timedelta(days=29) <= x[2] <= r.trade_date and x[8] is not None]
        want = sum(vals) / len(vals) if vals else None
        assert (r.m is None and want is None) or abs(r.m - want) < 1e-9
    assert len(out) == len(rows)
