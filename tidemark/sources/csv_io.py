"""CSV sources and sinks: the symbol lookup, per-symbol price files, scored output.

Spark's CSV defaults lose information on these files: the writer trims
leading and trailing spaces, the default escape is a backslash, and an
unquoted ``NA`` can be mistaken for a missing value by other readers. The
options below keep text exact: spaces are kept, quotes are doubled, NULL is
an empty unquoted field and an empty text is ``""``.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.symbols import symbol_from_path
from tidemark.sources import landing, storage
from tidemark.sources.landing import CSV_COLUMNS

# Stands for NULL while parsing; a control character that text fields do not hold.
NULL_MARKER = "\u0000"
# Keeps microseconds and the instant, whatever the session's time zone.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_exact_csv(df: DataFrame, path: str, quote_all: bool = False) -> None:
    """Write ``df`` as CSV with a header, keeping text exact (see module doc)."""
    writer = df.write.mode("overwrite").option("header", "true").option("quote", '"').option("escape", '"')
    writer = writer.option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
    writer = writer.option("timestampFormat", TIMESTAMP_FORMAT)
    writer = writer.option("emptyValue", '""').option("quoteAll", "true" if quote_all else "false")
    writer.csv(path)


def read_exact_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV written by ``write_exact_csv`` back with declared types.

    An empty unquoted field reads as NULL and ``""`` as empty text; no other
    token (such as ``NA``) is treated as missing. (The parser hands an empty
    unquoted field over as ``nullValue``, a quoted one as ``emptyValue``;
    a marker that cannot occur in text keeps the two apart.)
    """
    return _exact_reader(spark).schema(schema).csv(path)


def _exact_reader(spark: SparkSession) -> DataFrameReader:
    return (
        spark.read.option("header", "true")
        .option("nullValue", NULL_MARKER)
        .option("emptyValue", "")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("mode", "FAILFAST")
        .option("multiLine", "true")
    )


# ------------------------------------------------------------ per-symbol price files

def write_price_files(spark: SparkSession, bars: DataFrame, root: str) -> list[str]:
    """Write one CSV per ``source_file`` at ``<root>/<source_file>``.

    Rows of a file are ordered by trade_date, then line_no, under the header
    ``Date,Open,High,Low,Close,Adj Close,Volume``; NULLs are empty fields.
    Spark writes the files in parallel into ``_file=<source_file>``
    partitions (each file's rows in one task, one part file per file), then
    each part file is renamed into the original layout. Returns the written
    paths.
    """
    staging = f"{root}/_staging"
    out = bars.select(
        F.col("source_file").alias("_file"),
        F.col("trade_date").alias("Date"),
        *[F.col(col).alias(name) for col, name in CSV_COLUMNS.items()],
        "line_no",
    )
    laid_out = out.repartition("_file").sortWithinPartitions("_file", "Date", "line_no").drop("line_no")
    (
        laid_out.write.mode("overwrite")
        .partitionBy("_file")
        .option("maxRecordsPerFile", 0)
        .option("header", "true")
        .option("escape", '"')
        .option("nullValue", "")
        .csv(staging)
    )
    targets = {}
    for part in storage.list_files(spark, staging):
        name = part.rsplit("/", 1)[-1]
        if not name.startswith("part-"):
            continue
        folder = part.rsplit("/", 2)[-2]
        if not folder.startswith("_file="):
            continue
        source_file = _unescape_partition_value(folder[len("_file=") :])
        targets[part] = f"{root}/{source_file}"
    storage.rename_files(spark, root, targets)
    storage.delete_own(spark, staging)
    return list(targets.values())


def _unescape_partition_value(text: str) -> str:
    """Undo Spark's escaping of partition folder names (``%XX`` sequences)."""
    return unquote(text)


def decoded_file_path(col: str = "_metadata.file_path"):
    """A scanned file's path as text: Spark reports it URL-encoded (``#`` as ``%23``)."""
    return F.expr(f"url_decode(replace({col}, '+', '%2B'))")


def read_price_files_with_lines(spark: SparkSession, root: str) -> DataFrame:
    """Read the per-symbol CSV files under ``root`` with their line numbers.

    Each file is read whole (one file is one symbol's history), split into
    lines and numbered, so ``line_no`` is the true line in the file (the
    first data line is 2). ``source_file`` is ``<folder>/<file name>``.
    """
    text = (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.csv")
        .text(root, wholetext=True)
        .select(decoded_file_path().alias("_path"), "value")
    )
    body = F.regexp_replace("value", "\n$", "")
    lines = text.select("_path", F.posexplode(F.split(body, "\n", -1)).alias("_i", "_line")).where(F.col("_i") > 0)
    csv_schema = "Date STRING, Open DOUBLE, High DOUBLE, Low DOUBLE, Close DOUBLE, `Adj Close` DOUBLE, Volume DOUBLE"
    parts = F.split("_path", "/")
    parsed = lines.select(
        F.concat_ws("/", F.try_element_at(parts, F.lit(-2)), F.try_element_at(parts, F.lit(-1))).alias(
            "source_file"
        ),
        (F.col("_i") + 1).cast("int").alias("line_no"),
        F.from_csv("_line", csv_schema, {"nullValue": "", "escape": '"'}).alias("r"),
    )
    return parsed.select(
        "source_file",
        "line_no",
        F.col("r.Date").alias("trade_date"),
        *[F.col(f"r.`{name}`").alias(col) for col, name in CSV_COLUMNS.items()],
    )


def scan_price_folders(spark: SparkSession, folders: list[str]) -> DataFrame:
    """Parse every ``*.csv`` directly inside the given folders by the rules of landed files.

    Columns are found by each file's own header. Returns every line but the
    headers with file_path, symbol, trade_date (text as written), the six values,
    and the ``reason`` and ``line`` of rejected ones. Large files are read in
    parts, so lines carry no numbers; a header repeated inside its file is a
    rejected line. An empty folder raises, like a missing one, and so does a file whose
    name starts with ``_`` or ``.``, which Spark would leave out.
    """
    for folder in folders:
        names = [p.rsplit("/", 1)[-1] for p in storage.list_files(spark, folder, recursive=False) if p.endswith(".csv")]
        if not names:
            raise FileNotFoundError(f"no CSV files in {folder}")
        if hidden := [n for n in names if n[0] in "_."]:
            raise ValueError(f"rename the hidden files in {folder}: {', '.join(hidden[:5])}")
    lines = (
        spark.read.option("pathGlobFilter", "*.csv")
        .text(folders)
        .select(
            F.col("_metadata.file_path").alias("scanned"),
            F.col("_metadata.file_block_start").alias("start"),
            F.monotonically_increasing_id().alias("place"),
            F.col("value").alias("line"),
        )
    )
    # One row per file, as Spark's list of files has: small enough to go to every task, so no line has to move.
    tops = lines.where("start = 0").groupBy("scanned").agg(F.min("place").alias("top"))
    # As the path is never null, Spark does not test the decoded one on every line.
    tops = tops.select("scanned", "top", F.coalesce(decoded_file_path("scanned"), "scanned").alias("file_path"))
    numbered = lines.join(F.broadcast(tops), "scanned").select("file_path", F.when(F.col("place") == F.col("top"), 1).otherwise(2).alias("line_no"), "line")
    classified = landing.classify_lines(numbered, ["file_path"], check_dates=False, broadcast_headers=True)
    # Of the headers only bad ones have a reason. Asking for that would work out every line's reason twice.
    return classified.where("line_no > 1 OR NOT _header_ok").select(
        "file_path",
        symbol_from_path(F.col("file_path")).alias("symbol"),
        F.col("date_text").alias("trade_date"),
        *CSV_COLUMNS,
        "reason",
        "line",
    )


def read_lookup(spark: SparkSession, path: str, symbol: str = "symbol", name: str = "security_name") -> DataFrame:
    """``(symbol, security_name)`` of a lookup CSV, its columns found by header name in any order."""
    return _exact_reader(spark).csv(path).select(F.col(f"`{symbol}`").alias("symbol"), F.col(f"`{name}`").alias("security_name"))
