import pytest
from pyspark.sql import functions as F

from tidemark.functions import (
    finite_or_null,
    is_test_row,
    parse_request_value,
    request_status,
    strict_date,
    symbol_from_path,
    utc_date,
)


def test_symbol_from_path(spark):
    paths = ["stocks/XY.A.csv", "stocks/XY.B.csv", "etfs/UT#.csv", "stocks/A+B.csv", "stocks/NA.csv", "etfs/lower.csv"]
    df = spark.createDataFrame([(p,) for p in paths], "p string")
    got = [r[0] for r in df.select(symbol_from_path(F.col("p"))).collect()]
    assert got == ["XY", "XY", "UT#", "A+B", "NA", "lower"]
    kept = [r[0] for r in df.select(symbol_from_path(F.col("p"), keep_class_suffix=True)).collect()]
    assert kept == ["XY.A", "XY.B", "UT#", "A+B", "NA", "lower"]


def test_finite_or_null(spark):
    df = spark.createDataFrame([(1.5,), (float("nan"),), (float("inf"),), (float("-inf"),), (None,)], "v double")
    assert [r[0] for r in df.select(finite_or_null(F.col("v"))).collect()] == [1.5, None, None, None, None]


@pytest.mark.parametrize(
    "vol,price,status",
    [
        ("0", "-7", "ok"),
        ("-1", "5", "negative"),
        (None, "5", "missing"),
        ("5", None, "missing"),
        ("abc", "5", "not_numeric"),
        ("nan", "5", "not_finite"),
        ("5", "-Infinity", "not_finite"),
        (" 12.5\t", "3", "ok"),
        ("12,5", "3", "not_numeric"),
        ("１２", "3", "not_numeric"),  # full-width digits are not ASCII numbers
        ("", "3", "not_numeric"),
        ("-0", "3", "ok"),
        ("1.5e3", "+2", "ok"),
        ("5.", "1", "not_numeric"),
        ("abc", "inf", "not_numeric"),
    ],
)
def test_request_status(spark, vol, price, status):
    df = spark.createDataFrame([(vol, price)], "v string, p string")
    row = df.select(request_status(F.col("v"), F.col("p")).alias("s"), parse_request_value(F.col("v")).alias("x")).first()
    assert row.s == status
    if status == "ok":
        assert row.x == float(vol.strip())


def test_strict_date_rejects_invalid(spark):
    ok = spark.createDataFrame([("2020-02-29",)], "d string").select(strict_date(F.col("d"))).first()[0]
    assert str(ok) == "2020-02-29"
    for bad in ["2020-13-45", "2026-02-30", "01/02/2020"]:
        with pytest.raises(Exception, match="invalid trade_date"):
            spark.createDataFrame([(bad,)], "d string").select(strict_date(F.col("d"))).collect()


def test_split_is_stable_across_partitionings(spark):
    rows = [(f"S{i % 7}", f"2020-01-{1 + i % 28:02d}") for i in range(500)]
    base = spark.createDataFrame(rows, "symbol string, d string").withColumn("trade_date", F.to_date("d"))
    flag = is_test_row(F.col("symbol"), F.col("trade_date")).alias("t")
    a = sorted(base.repartition(2).select("symbol", "d", flag).collect())
    b = sorted(base.repartition(5).select("symbol", "d", flag).collect())
    assert a == b
    share = sum(r.t for r in a) / len(a)
    assert 0.1 < share < 0.3


def test_split_hash_value(spark):
    # md5('42|S00001|2020-01-02') read as hex, first 8 digits, modulo 100.
    import hashlib

    h = int(hashlib.md5(b"42|S00001|2020-01-02").hexdigest()[:8], 16) % 100
    df = spark.createDataFrame([("S00001", "2020-01-02")], "symbol string, d string")
    got = df.select(is_test_row(F.col("symbol"), F.to_date("d"))).first()[0]
    assert got == (h >= 80)


def test_utc_date_ignores_session_zone(spark):
    df = spark.createDataFrame([("2026-01-01 23:30:00",)], "s string").select(F.to_timestamp("s").alias("ts"))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        shifted = df.select(F.to_timestamp(F.lit("2026-01-01 23:30:00")).alias("ts"))
        got = shifted.select(utc_date(F.col("ts"))).first()[0]
        assert str(got) == "2026-01-02"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
