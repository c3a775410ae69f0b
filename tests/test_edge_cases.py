"""Rare inputs: odd line ends in numbers, damaged archives, late files, other session time zones."""

import io
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from tidemark.functions.dates import utc_instant
from tidemark.functions.requests import request_status
from tidemark.operators import lookup
from tidemark.sources import archives, landing, storage


@pytest.mark.parametrize("end", ["\u0085", " ", " "])
def test_numbers_with_a_unicode_line_end_are_rejected(spark, end):
    row = spark.createDataFrame([("5" + end, "1")], "a string, b string").select(request_status(F.col("a"), F.col("b")).alias("s")).first()
    assert row.s == "not_numeric"


def _damaged_zip(compression: int, encrypted: bool = False) -> bytes:
    """A made-up archive whose first member can't be read and whose second can."""
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("prices/etfs/BAD.csv", "Date,Open\n" * 50, compression)
        z.writestr("prices/etfs/GOOD.csv", "Date,Open\n1,2\n")
    data = bytearray(out.getvalue())
    if encrypted:
        data[6] |= 1
        at = data.find(b"PK\x01\x02")
        data[at + 8] |= 1
    else:
        start = 30 + len("prices/etfs/BAD.csv")
        data[start : start + 12] = b"\xff" * 12
    return bytes(data)


def test_unreadable_members_give_one_error_row_each(spark):
    rows = [("lzma.zip", bytearray(_damaged_zip(zipfile.ZIP_LZMA))), ("secret.zip", bytearray(_damaged_zip(zipfile.ZIP_STORED, True)))]
    found = archives.archive_lines(spark.createDataFrame(rows, "archive_path string, content binary")).collect()
    for name, _ in rows:
        own = [r for r in found if r.archive_path == name]
        assert [r.member for r in own if r.failed] == ["prices/etfs/BAD.csv"]
        assert sorted(r.line for r in own if not r.failed) == ["1,2", "Date,Open"]


def test_instants_are_utc_in_every_session(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        micros = set()
        for other in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", other)
            micros.add(spark.range(1).select(F.unix_micros(utc_instant("2025-01-01 00:00:00"))).first()[0])
        assert micros == {1_735_689_600_000_000}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_a_new_file_at_any_depth_changes_the_fingerprint(spark, scratch):
    spark.range(3).write.parquet(f"{scratch}/price_rows.parquet/day=1")
    before = storage.input_fingerprint(spark, scratch)
    assert storage.input_fingerprint(spark, scratch) == before
    spark.range(1).write.mode("append").parquet(f"{scratch}/price_rows.parquet/day=1")
    assert os.listdir(scratch) == ["price_rows.parquet"] and storage.input_fingerprint(spark, scratch) != before


def test_near_matches_ignore_all_white_space(spark):
    raw, meta = spark.createDataFrame([("ABC\t",)], "symbol string"), spark.createDataFrame([(" abc", "A")], "symbol string, security_name string")
    assert lookup.unmatched_symbols(raw, meta).first().near_match


def test_lines_of_white_space_are_skipped(spark):
    lines = [("landing/d/b/etfs/X.csv", 1, "Date,Open,High,Low,Close,Adj Close,Volume"), ("landing/d/b/etfs/X.csv", 2, "\t"), ("landing/d/b/etfs/X.csv", 3, " ")]
    _, quarantine = landing.parse_landing(spark.createDataFrame(lines, "file_path string, line_no int, line string"))
    assert quarantine.count() == 0
