"""Landed CSV parsing, zip members, CSV round-trips and per-symbol files."""

import io
import os
import pathlib
import re
import shutil
import zipfile

import pytest
from pyspark.sql import functions as F

from tidemark.sources import archives, csv_io, landing, storage, tables

HEADER = "Date,Open,High,Low,Close,Adj Close,Volume"


def lines_df(spark, files):
    rows = []
    for path, lines in files.items():
        for i, line in enumerate(lines, start=1):
            rows.append((path, i, line))
    return spark.createDataFrame(rows, "file_path string, line_no int, line string")


def test_landing_parse_rules(spark):
    # Landed files made up for the test, one defect per line.
    files = {
        "landing/2026-01-02/b1/stocks/AAA.csv": [
            "﻿" + HEADER + "\r",
            "2026-01-02,1,2,0.5,1.5,1.4,100\r",
            '2026-01-05, 12.50 ,2,1,1,1,"1,234"',  # quoted thousands: not a number
            "2026-13-45,1,1,1,1,1,1",
            "01/02/2026,1,1,1,1,1,1",
            "2026-01-06,1,1,1",
            "2026-01-07,null,N/A,NaN,,None,1.234E+06",
            "2026-01-08,-,1,1,1,1,1",
            "",
            "   ",
        ],
        "landing/2026-01-02/b1/etfs/BBB.A.csv": [
            "Volume,Date,Close,Low,High,Open,Dividends",  # reordered, no Adj Close, an extra column
            "10,2026-01-02,4,3,5,3.5,0.1",
        ],
        "landing/2026-01-02/b1/etfs/NOHEAD.csv": ["2026-01-02,1,1,1,1,1,1", "2026-01-03,1,1,1,1,1,1"],
        "landing/2026-01-02/b1/etfs/ONLYHEAD.csv": [HEADER],
    }
    accepted, quarantine = landing.parse_landing(lines_df(spark, files))
    acc = {(r.file_path.split("/")[-1], r.line_no): r for r in accepted.collect()}
    assert set(acc) == {("AAA.csv", 2), ("AAA.csv", 7), ("BBB.A.csv", 2)}
    assert acc[("AAA.csv", 2)].volume == 100.0 and acc[("AAA.csv", 2)].symbol == "AAA"
    r7 = acc[("AAA.csv", 7)]
    assert (r7.open_px, r7.high_px, r7.low_px, r7.close_px, r7.adj_close, r7.volume) == (
        None, None, None, None, None, 1234000.0,
    )
    b = acc[("BBB.A.csv", 2)]
    assert (b.symbol, b.open_px, b.high_px, b.low_px, b.close_px, b.adj_close, b.volume) == (
        "BBB", 3.5, 5.0, 3.0, 4.0, None, 10.0,
    )
    q = {(r.file_path.split("/")[-1], r.line_no): r.reason for r in quarantine.collect()}
    assert q == {
        ("AAA.csv", 3): "bad_number",
        ("AAA.csv", 4): "bad_date",
        ("AAA.csv", 5): "bad_date",
        ("AAA.csv", 6): "bad_field_count",
        ("AAA.csv", 8): "bad_number",
        ("NOHEAD.csv", 1): "bad_header",
        ("NOHEAD.csv", 2): "bad_header",
    }
    report = {(r.file_path.split("/")[-1], r.reason): r.lines for r in landing.quarantine_report(quarantine, ["file_path"]).collect()}
    assert report[("NOHEAD.csv", "bad_header")] == 2


def _zip_with_corrupt_member():
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", compression=zipfile.ZIP_DEFLATED) as zf:
        zf.writestr("prices/", "")
        zf.writestr("prices/README.txt", "not a price file")
        zf.writestr("prices/etfs/GOOD.csv", "﻿" + HEADER + "\r\n2020-01-02,1,1,1,1,1,5\r\n\r\n")
        zf.writestr("prices/etfs/EMPTY.csv", "")
        zf.writestr("prices/stocks/BAD.csv", HEADER + "\n" + "2020-01-02,1,1,1,1,1,5\n" * 50)
        zf.writestr("__MACOSX/prices/etfs/._GOOD.csv", "junk")
    data = bytearray(buf.getvalue())
    # Flip bytes inside BAD.csv's compressed data so its checksum or inflate fails (made-up damage).
    marker = data.find(b"prices/stocks/BAD.csv") + len("prices/stocks/BAD.csv")
    for k in range(5, 25):
        data[marker + k] ^= 0xFF
    return bytes(data)


def test_archive_members_and_damage(spark):
    import datetime as dt

    df = spark.createDataFrame(
        [("drops/a.zip", dt.datetime(2026, 1, 1), _zip_with_corrupt_member())], tables.ARCHIVE_FILES_SCHEMA
    )
    lines = archives.archive_lines(df).collect()
    good = sorted((r.member, r.line_no, r.line) for r in lines if not r.failed)
    assert good == [
        ("prices/etfs/GOOD.csv", 1, HEADER),
        ("prices/etfs/GOOD.csv", 2, "2020-01-02,1,1,1,1,1,5"),
        ("prices/etfs/GOOD.csv", 3, ""),
    ]
    failed = [r for r in lines if r.failed]
    assert len(failed) == 1 and failed[0].member == "prices/stocks/BAD.csv"
    assert failed[0].error and failed[0].line_no is None and failed[0].line is None
    summary = archives.archive_summary(df, archives.member_chunks(df)).first()
    assert (summary.members, summary.failed, summary.lines) == (3, 1, 3)


def test_lookup_csv_roundtrip_keeps_text(spark, scratch):
    # Made-up listings with awkward text.
    rows = [
        ("NA", 'Bar, "Q" Inc', "Q", None, "N", 100.0, "N", None, None, "NA"),
        ("SP ", "  Leading and trailing  ", "N", "", "Y", 100.0, "N", "", "SP", "SP"),
        ("X.A", None, "A", None, "N", 1.5, "Y", None, "X A", "X-A"),
        ("ÜML", "Ærø Café", "P", None, "N", 100.0, "N", None, "ÜML", "ÜML"),
    ]
    df = spark.createDataFrame(rows, tables.SYMBOL_META_SCHEMA)
    path = f"{scratch}/meta_csv"
    csv_io.write_exact_csv(df, path)
    back = csv_io.read_exact_csv(spark, path, tables.SYMBOL_META_SCHEMA)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_price_files_roundtrip_with_odd_names(spark, scratch):
    # Bars made up for the test, with awkward file names and values.
    rows = [
        ("etfs/UT#.csv", "2020-01-03", 1.0, 2.0, 0.5, 1.5, 1.25, 100.0, 3),
        ("etfs/UT#.csv", "2020-01-02", None, 2.0, 0.5, 1.5, 1.25, 1e10, 2),
        ("stocks/A+B.csv", "2020-01-02", 0.1234, 0.2, 0.1, 0.15, 0.1499999, None, 2),
        ("stocks/E%F.csv", "2020-01-02", 3.0, 3.0, 3.0, 3.0, 3.0, 0.0, 2),
        ("stocks/X.A.csv", "2020-01-02", 3.0, 3.0, 3.0, 3.0, 3.0, 7.0, 2),
    ]
    bars = spark.createDataFrame(
        rows,
        "source_file string, trade_date string, open_px double, high_px double, low_px double, close_px double, "
        "adj_close double, volume double, line_no int",
    )
    root = f"{scratch}/export"
    written = csv_io.write_price_files(spark, bars, root)
    assert sorted(p.rsplit("/", 2)[-2] + "/" + p.rsplit("/", 1)[-1] for p in written) == sorted(
        {r[0] for r in rows}
    )
    back = {(r.source_file, r.line_no): r for r in csv_io.read_price_files_with_lines(spark, root).collect()}
    assert back[("etfs/UT#.csv", 2)].trade_date == "2020-01-02" and back[("etfs/UT#.csv", 2)].open_px is None
    assert back[("etfs/UT#.csv", 3)].trade_date == "2020-01-03"
    assert back[("stocks/A+B.csv", 2)].adj_close == 0.1499999 and back[("stocks/A+B.csv", 2)].volume is None
    assert back[("etfs/UT#.csv", 2)].volume == 1e10
    scanned = csv_io.scan_price_folders(spark, [f"{root}/etfs", f"{root}/stocks"])
    assert sorted({r.symbol for r in scanned.collect()}) == ["A+B", "E%F", "UT#", "X"]


def test_scan_rejects_empty_folder(spark, scratch):
    import os

    import pytest

    os.makedirs(f"{scratch}/empty")
    with pytest.raises(FileNotFoundError):
        csv_io.scan_price_folders(spark, [f"{scratch}/empty"])


def test_folder_scan_goes_by_header_names(spark, scratch):
    import os

    # Files made up for the test: reordered columns, none for Adj Close, odd values, a cut-off line.
    os.makedirs(f"{scratch}/etfs")
    with open(f"{scratch}/etfs/AB.X.csv", "w") as f:
        f.write("Volume,Date,Close,Low,High,Open,Extra\n10,2020-01-02,4,3,5,NaN,x\nabc,2020-01-03,4,3,5,3,x\n10,2020-01-06,4\n")
    with open(f"{scratch}/etfs/NA.csv", "w") as f:
        f.write(HEADER + "\r\n2020-01-02,1,2,0.5,1.5,1.25,1E3\r\n")
    rows = {(r.symbol, r.reason): r for r in csv_io.scan_price_folders(spark, [f"{scratch}/etfs"]).collect()}
    assert set(rows) == {("AB", None), ("AB", "bad_number"), ("AB", "bad_field_count"), ("NA", None)}
    first = rows["AB", None]
    assert (first.trade_date, first.open_px, first.high_px, first.low_px, first.close_px, first.adj_close, first.volume) == (
        "2020-01-02", None, 5.0, 3.0, 4.0, None, 10.0,
    )
    assert (rows["NA", None].adj_close, rows["NA", None].volume) == (1.25, 1000.0)
    with open(f"{scratch}/lookup.csv", "w") as f:
        f.write('security_name,other,symbol\n"A, ""B""",1,NA\n,2,AB\n')
    assert sorted(map(tuple, csv_io.read_lookup(spark, f"{scratch}/lookup.csv").collect())) == [("AB", None), ("NA", 'A, "B"')]


def test_member_manifest(spark):
    import datetime as dt

    empty = io.BytesIO()
    zipfile.ZipFile(empty, "w").close()
    when = dt.datetime(2026, 1, 1, 2, 3, 4, 567891)
    # The last archive is cut off on purpose.
    contents = {"a.zip": _zip_with_corrupt_member(), "b.zip": empty.getvalue(), "c.zip": _zip_with_corrupt_member()[:200]}
    df = spark.createDataFrame([(name, when, data) for name, data in contents.items()], tables.ARCHIVE_FILES_SCHEMA)
    rows = sorted(archives.member_manifest(df).collect(), key=lambda r: (r.archive_path, r.member_no))
    assert [(r.archive_path, r.member_no, r.member, r.price_member, r.failed) for r in rows] == [
        ("a.zip", 1, "prices/", False, False),
        ("a.zip", 2, "prices/README.txt", False, False),
        ("a.zip", 3, "prices/etfs/GOOD.csv", True, False),
        ("a.zip", 4, "prices/etfs/EMPTY.csv", True, False),
        ("a.zip", 5, "prices/stocks/BAD.csv", True, True),
        ("a.zip", 6, "__MACOSX/prices/etfs/._GOOD.csv", False, False),
        ("c.zip", 0, None, False, True),
    ]
    assert all(bool(r.error) == r.failed and r.received_at == when for r in rows)
    assert rows[1].size_bytes == len("not a price file") and rows[-1].size_bytes is None


def test_landed_file_in_two_parts(spark, scratch):
    from tidemark.streaming import ingest

    path = "landing/2026-01-02/b1/stocks/AAA.csv"
    lines = [(path, 1, HEADER), (path, 2, "2026-01-02,1,2,0.5,1.5,1.4,100"), (path, 3, "2026-01-05,1,2,0.5,1.5,1.4,x")]
    for name, order in {"header first": (lines[:2], lines[2:]), "header last": (lines[1:], lines[:1])}.items():
        root = f"{scratch}/{name}"
        for i, part in enumerate(order):
            spark.createDataFrame(part, tables.LANDING_LINES_SCHEMA).coalesce(1).write.parquet(f"{root}/drop/{i}")
            ingest.landing_stream_ingest(spark, f"{root}/drop/*/*.parquet", f"{root}/sink", f"{root}/checkpoint")
        accepted = ingest.read_landing_outcome(spark, f"{root}/sink").collect()
        rejected = ingest.read_landing_outcome(spark, f"{root}/sink", "quarantined").collect()
        assert [r.line_no for r in accepted] == [2]
        assert [(r.line_no, r.reason) for r in rejected] == [(3, "bad_number")]


def test_members_of_one_archive_are_read_apart(spark):
    # A made-up drop: many members in one archive, one of them damaged, and an archive with an impossible version.
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as z:
        for i in range(12):
            z.writestr(f"prices/etfs/S{i}é.csv", f"Date,Open\r\n{i},1\r\r\n\u2028")
    whole = bytearray(buffer.getvalue())
    whole[whole.index(b"S5") + 12] ^= 0xFF
    late = bytearray(buffer.getvalue())
    at = late.index(b"PK\x01\x02")
    late[at + 6] = 99
    table = spark.createDataFrame([("a", bytes(whole)), ("b", bytes(late)), ("c", None or b"")], "archive_path string, content binary")
    chunks = archives.member_chunks(table.where("archive_path = 'a'"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert chunks.select(F.spark_partition_id()).distinct().count() > 1
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    rows = archives.archive_lines(table).collect()
    first = [r for r in rows if r.archive_path == "a"]
    assert [r.member for r in first if r.failed] == ["prices/etfs/S5é.csv"]
    assert [r.line for r in sorted(first, key=lambda r: (r.member, r.line_no or 0)) if r.member == "prices/etfs/S3é.csv"] == ["Date,Open", "3,1\r", "\u2028"]
    assert sum(not r.failed for r in first) == 33
    assert [(r.member, r.failed) for r in rows if r.archive_path != "a"] == [(None, True)] * 2


def test_no_csv_line_or_file_is_left_out_silently(spark, scratch):
    os.makedirs(f"{scratch}/etfs")
    header = "Date,Open,High,Low,Close,Volume"
    with open(f"{scratch}/etfs/A.csv", "w") as f:
        f.write(f"{header}\n2020-01-02,1,1,1,1,1\n{header}\n")
    rows = csv_io.scan_price_folders(spark, [f"{scratch}/etfs"]).collect()
    assert sorted((r.trade_date, r.reason) for r in rows) == [("2020-01-02", None), ("Date", "bad_number")]
    shutil.copy(f"{scratch}/etfs/A.csv", f"{scratch}/etfs/_B.csv")
    with pytest.raises(ValueError, match="_B.csv"):
        csv_io.scan_price_folders(spark, [f"{scratch}/etfs"])


def test_folder_scan_moves_no_lines(spark, scratch):
    with_header = "Date,Open,High,Low,Close,Adj Close,Volume\n2020-01-02,1,2,3,4,5,6\n"
    pathlib.Path(f"{scratch}/etfs").mkdir()
    for name in ("A", "B#1"):
        pathlib.Path(f"{scratch}/etfs/{name}.csv").write_text(with_header)
    scanned = csv_io.scan_price_folders(spark, [f"{scratch}/etfs"]).where("reason IS NULL")
    assert {(r.symbol, r.volume) for r in scanned.collect()} == {("A", 6.0), ("B#1", 6.0)}
    plan = scanned._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "SortAggregate" not in plan
    # Each line is cut at its commas in one place, not once for every field.
    assert scanned._jdf.queryExecution().optimizedPlan().toString().count(", ,, -1)") <= 3


def test_line_parsing_stays_short_enough_to_be_compiled(spark, scratch, capsys):
    pathlib.Path(f"{scratch}/etfs").mkdir()
    pathlib.Path(f"{scratch}/etfs/A.csv").write_text("Date,Open,High,Low,Close,Volume\n2020-01-02,1,nan,NaN,N/A,\n2020-01-03,1,2,3,NAN,5\n")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        scanned = csv_io.scan_price_folders(spark, [f"{scratch}/etfs"])
        scanned.explain(mode="codegen")
        rows = {r.trade_date: r for r in scanned.collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    # Java interprets longer methods, and Spark functions that test every element of an array.
    assert len(sizes) > 2 and max(sizes) < 8000, sizes
    assert "forall(" not in scanned._jdf.queryExecution().optimizedPlan().toString()
    assert [rows["2020-01-02"][c] for c in ("open_px", "high_px", "low_px", "close_px", "adj_close", "volume", "reason")] == [1.0, *[None] * 6]
    assert rows["2020-01-03"].reason == "bad_number"


def test_files_move_to_new_and_old_folders(spark, scratch):
    names = [f"{scratch}/{i}.txt" for i in range(4)]
    for name in names:
        pathlib.Path(name).write_text(name)
    pathlib.Path(f"{scratch}/old").mkdir()
    storage.rename_files(spark, scratch, {name: f"{scratch}/{'old' if i % 2 else 'new/deep'}/{i}" for i, name in enumerate(names)})
    found = {f.removeprefix(f"file:{scratch}/") for f in storage.list_files(spark, scratch)}
    assert found == {"new/deep/0", "old/1", "new/deep/2", "old/3"} and storage.list_files(spark, scratch, recursive=False) == []
