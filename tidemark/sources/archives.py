"""Zip drops of price files, read member by member.

Decompression is the one step Spark has no built-in for, so it runs in
``mapInPandas``. A first step reads each archive's directory only and cuts out its
price members, still packed. They are dealt to tasks one by one, so a single large
archive keeps many tasks busy. Each gives its text in chunks of whole lines, or one
error row when it fails its checksum or decompression. Splitting the chunks into
numbered lines is then done by Spark (``split`` and ``posexplode``), which keeps the
Python part to decompression only and bounds the size of any single row.
"""

from __future__ import annotations

import bisect
import io
import struct
import sys
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Members whose last two path segments are etfs/<name>.csv or stocks/<name>.csv.
PRICE_FOLDERS = ("etfs", "stocks")

# Characters of member text per emitted chunk (bounds the size of one row).
CHUNK_BYTES = 4 << 20

MEMBER_CHUNK_SCHEMA = T.StructType(
    [
        T.StructField("archive_path", T.StringType()),
        T.StructField("member", T.StringType()),
        T.StructField("first_line", T.IntegerType()),
        T.StructField("text", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

MANIFEST_SCHEMA = "archive_path string, received long, member_no int, member string, size_bytes long, price_member boolean, failed boolean, error string"

LINES_SCHEMA = T.StructType(
    [
        T.StructField("archive_path", T.StringType()),
        T.StructField("member", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("failed", T.BooleanType()),
        T.StructField("error", T.StringType()),
    ]
)


def is_price_member(name: str) -> bool:
    """True for ``.../etfs/<name>.csv`` and ``.../stocks/<name>.csv``, outside ``__MACOSX``."""
    if name.endswith("/") or name.startswith("__MACOSX/") or "/__MACOSX/" in name:
        return False
    parts = name.split("/")
    return len(parts) >= 2 and parts[-2] in PRICE_FOLDERS and parts[-1].endswith(".csv") and len(parts[-1]) > 4


def _alone(content: bytes, info: zipfile.ZipInfo, end: int) -> bytes:
    """An archive of just this entry: its stretch of the file, up to ``end``, and a directory that names it."""
    name = info.orig_filename.encode("utf-8" if info.flag_bits & 0x800 else "cp437")
    data = content[info.header_offset : end]
    year, month, day, hour, minute, second = info.date_time
    entry = struct.pack(
        zipfile.structCentralDir, zipfile.stringCentralDir, info.create_version, info.create_system, info.extract_version, 0,
        info.flag_bits, info.compress_type, hour << 11 | minute << 5 | second // 2, (year - 1980) << 9 | month << 5 | day,
        info.CRC, info.compress_size, info.file_size, len(name), 0, 0, 0, 0, 0, 0,
    )
    close = struct.pack(zipfile.structEndArchive, zipfile.stringEndArchive, 0, 0, 1, 1, len(entry + name), len(data), 0)
    return data + entry + name + close


def _split_archive(content: bytes) -> Iterator[tuple]:
    """(member_no, member, packed, error) of each price member; only the directory is read."""
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
    except Exception as exc:  # a broken directory can fail in many ways, and then no member can be listed
        yield 0, None, None, f"unreadable archive: {exc}"
        return
    with zf:
        starts = sorted({info.header_offset for info in zf.infolist()} | {zf.start_dir})
        for number, info in enumerate(zf.infolist(), start=1):
            if not info.is_dir() and is_price_member(info.filename):
                try:
                    yield number, info.filename, _alone(content, info, starts[bisect.bisect(starts, info.header_offset)]), None
                except Exception as exc:  # directory fields that no archive can have
                    yield number, info.filename, None, f"{type(exc).__name__}: {exc}"


def _member_chunks(archive_path: str, member: str, packed: bytes) -> Iterator[tuple]:
    """(archive_path, member, first_line, text, error) of one price member."""
    try:
        with zipfile.ZipFile(io.BytesIO(packed)) as zf:
            data = zf.read(zf.infolist()[0])
    except Exception as exc:  # every codec has its own errors; encrypted members raise RuntimeError
        yield archive_path, member, None, None, f"{type(exc).__name__}: {exc}"
        return
    text = data.decode("utf-8", errors="replace").removeprefix("\ufeff")
    if text == "":
        # An empty member: read, but without lines.
        yield archive_path, member, None, None, None
        return
    lines = text.removesuffix("\n").split("\n")
    start, size, first = 0, 0, 1
    for i, line in enumerate(lines):
        size += len(line) + 1
        if size >= CHUNK_BYTES:
            yield archive_path, member, first, "\n".join(lines[start : i + 1]), None
            start, size, first = i + 1, 0, i + 2
    if start < len(lines):
        yield archive_path, member, first, "\n".join(lines[start:]), None


def _split_archives(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, content in zip(batch["archive_path"], batch["content"]):
            for row in _split_archive(bytes(content)):
                yield pd.DataFrame([(path, *row)], columns=["archive_path", "member_no", "member", "packed", "error"])


def _read_members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cols = [f.name for f in MEMBER_CHUNK_SCHEMA.fields]
    for batch in batches:
        for path, member, packed, error in zip(batch["archive_path"], batch["member"], batch["packed"], batch["error"]):
            rows = [(path, member, None, None, error)] if packed is None else _member_chunks(path, member, bytes(packed))
            for row in rows:
                yield pd.DataFrame([row], columns=cols)


def member_chunks(archives: DataFrame) -> DataFrame:
    """Price-member text chunks and error rows of each archive; its members are unpacked by several tasks."""
    # Ship this module's code with the task, so executors need no install of it.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    packed = archives.select("archive_path", "content").mapInPandas(
        _split_archives, "archive_path string, member_no int, member string, packed binary, error string"
    )
    return packed.repartition("archive_path", "member_no").mapInPandas(_read_members, MEMBER_CHUNK_SCHEMA)


def _manifest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["member_no", "member", "size_bytes", "price_member", "failed", "error"]
    for batch in batches:
        for path, received, content in zip(batch["archive_path"], batch["received"], batch["content"]):
            rows = pd.DataFrame(_entries(bytes(content)), columns=columns, dtype=object)
            rows.insert(0, "archive_path", path)
            rows.insert(1, "received", received)
            yield rows


def _entries(content: bytes) -> Iterator[tuple]:
    """Number, name, size, kind and state of every entry; its data is read in pieces and not kept."""
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
    except Exception as exc:  # a broken directory can fail in many ways
        yield 0, None, None, False, True, f"unreadable archive: {exc}"
        return
    with zf:
        for number, info in enumerate(zf.infolist(), start=1):
            error = None
            try:
                with zf.open(info) as data:
                    while data.read(1 << 20):
                        pass
            except Exception as exc:  # as in _member_chunks
                error = f"{type(exc).__name__}: {exc}"
            yield number, info.filename, info.file_size, is_price_member(info.filename), error is not None, error


def member_manifest(archives: DataFrame) -> DataFrame:
    """One row per entry of each archive, in directory order, and whether its data can be read.

    An archive whose directory can't be read gives one failed row with
    ``member_no`` 0; one without entries gives none.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    given = archives.select("archive_path", F.unix_micros("received_at").alias("received"), "content")
    found = given.repartition("archive_path").mapInPandas(_manifest, MANIFEST_SCHEMA)
    received = F.timestamp_micros("received").alias("received_at")
    return found.select("archive_path", received, "member_no", "member", "size_bytes", "price_member", "failed", "error")


def archive_lines(archives: DataFrame) -> DataFrame:
    """One row per line of each readable price member, one error row per unreadable member.

    Line rows have ``failed`` false and a NULL ``error``; an error row has
    ``failed`` true, NULL ``line_no`` and ``line``, and a message. Lines are
    split at newlines with a trailing carriage return removed; a final
    newline starts no extra line and empty lines count.
    """
    return lines_from_chunks(member_chunks(archives))


def lines_from_chunks(chunks: DataFrame) -> DataFrame:
    """Numbered lines and error rows from ``member_chunks`` output (split by Spark)."""
    ok = chunks.where(F.col("error").isNull() & F.col("text").isNotNull()).select(
        "archive_path", "member", "first_line", F.posexplode(F.split("text", "\n", -1)).alias("_i", "_line")
    )
    lines = ok.select(
        "archive_path",
        "member",
        (F.col("first_line") + F.col("_i")).cast("int").alias("line_no"),
        F.regexp_replace("_line", r"\r\z", "").alias("line"),
        F.lit(False).alias("failed"),
        F.lit(None).cast("string").alias("error"),
    )
    errors = chunks.where(F.col("error").isNotNull()).select(
        "archive_path",
        "member",
        F.lit(None).cast("int").alias("line_no"),
        F.lit(None).cast("string").alias("line"),
        F.lit(True).alias("failed"),
        "error",
    )
    return lines.unionByName(errors)


def archive_summary(archives: DataFrame, chunks: DataFrame) -> DataFrame:
    """Per archive (all of them): price members, failed members and recovered lines.

    Counted from ``member_chunks`` output, so empty members count as read.
    """
    line_counts = F.when(
        F.col("error").isNull() & F.col("text").isNotNull(), F.size(F.split("text", "\n", -1))
    ).otherwise(F.lit(0))
    per_archive = chunks.where(F.col("member").isNotNull()).groupBy("archive_path").agg(
        F.count_distinct("member").alias("members"),
        F.count_if(F.col("error").isNotNull()).alias("failed"),
        F.sum(line_counts).alias("lines"),
    )
    return (
        archives.select("archive_path", "received_at")
        .join(per_archive, "archive_path", "left")
        .select(
            "archive_path",
            "received_at",
            F.coalesce("members", F.lit(0)).cast("bigint").alias("members"),
            F.coalesce("failed", F.lit(0)).cast("bigint").alias("failed"),
            F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        )
    )
