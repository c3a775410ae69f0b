"""Parsing of per-symbol price CSV files that arrive as text lines.

Input is one row per line: file key column(s), ``line_no`` (1-based) and
``line``. Line 1 is the header; columns are found by name, so reordered
headers, a missing ``Adj Close`` and extra columns all parse. Everything is
built-in expressions: the header becomes an array of names joined to the data
lines of its file, and each field is picked by its position in that array.

Rejected input is kept with a reason, first match in this order:
``bad_header`` (a required column is missing: the whole file, header
included), ``bad_field_count``, ``bad_date`` (not a real yyyy-MM-dd date) and
``bad_number`` (a value that is neither an ASCII number nor a null token).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.dates import valid_iso_date
from tidemark.functions.numbers import is_number_or_null_token
from tidemark.functions.symbols import symbol_from_path

# Header names of the value columns, paired with our column names.
CSV_COLUMNS = {
    "open_px": "Open",
    "high_px": "High",
    "low_px": "Low",
    "close_px": "Close",
    "adj_close": "Adj Close",
    "volume": "Volume",
}
REQUIRED_HEADER = ["Date", "Open", "High", "Low", "Close", "Volume"]
OPTIONAL_HEADER = ["Adj Close"]
CSV_HEADER_LINE = "Date,Open,High,Low,Close,Adj Close,Volume"

REASONS = ["bad_header", "bad_field_count", "bad_date", "bad_number"]

# Split at commas that are outside double quotes.
_FIELD_SPLIT = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def _clean_text(line: Column, first: Column) -> Column:
    """Drop trailing carriage returns, and a byte order mark at the start of the file."""
    # Few files have carriage returns, and looking for one is much cheaper than the expression.
    text = F.when(line.contains("\r"), F.regexp_replace(line, r"\r+$", "")).otherwise(line)
    return F.when(first, F.regexp_replace(text, "^\ufeff", "")).otherwise(text)


def _unquote(field: Column) -> Column:
    inner = F.regexp_replace(field, r'^\s*"(.*)"\s*$', "$1")
    return F.when(field.rlike(r'^\s*".*"\s*$'), F.regexp_replace(inner, '""', '"')).otherwise(field)


def _pos_col(name: str) -> str:
    return "_pos_" + name.replace(" ", "_")


def _pos(name: str) -> Column:
    """1-based position of a header name in its file (0 when absent), computed per file."""
    return F.col(_pos_col(name))


def classify_lines(lines: DataFrame, file_keys: Sequence[str], check_dates: bool = True, broadcast_headers: bool = False) -> DataFrame:
    """Every non-blank line with its file's header, parsed fields and ``reason`` (NULL if accepted).

    Without ``check_dates`` any text passes as a date; ``date_text`` holds it as written.
    ``broadcast_headers`` sends all headers to every task, for few files with many lines each.
    """
    keys = list(file_keys)

    def with_text(rows: DataFrame) -> DataFrame:
        text = rows.withColumn("_text", _clean_text(F.col("line"), F.col("line_no") == 1))
        return text.where(F.col("_text").rlike(r"\S"))

    # One row per file: header size and the position of every known column,
    # so each data line only indexes into its fields.
    names = F.transform(F.split(F.col("_text"), ",", -1), lambda x: F.trim(x, F.lit(" \t")))
    headers = (
        with_text(lines.where(F.col("line_no") == 1))
        .select(*keys, names.alias("_names"))
        .select(
            *keys,
            F.size("_names").alias("_n_header"),
            *[
                F.array_position(F.col("_names"), F.lit(n)).cast("int").alias(_pos_col(n))
                for n in ["Date", *CSV_COLUMNS.values()]
            ],
        )
    )
    x = with_text(lines).join(F.broadcast(headers) if broadcast_headers else headers, keys, "left")
    header_ok = F.col("_n_header").isNotNull()
    for name in REQUIRED_HEADER:
        header_ok = header_ok & (_pos(name) > 0)

    # Most lines hold no quotes: a plain comma split is much cheaper than the
    # quote-aware split and per-field unquoting, which run only when needed.
    quoted = F.transform(F.split(F.col("_text"), _FIELD_SPLIT, -1), _unquote)
    fields = F.when(F.col("_text").contains('"'), quoted).otherwise(F.split(F.col("_text"), ",", -1))
    # A filter on the reason would repeat these steps for every field; it cannot pass the explode of a single element.
    x = x.withColumn("_header_ok", header_ok).select("*", F.explode(F.array(fields)).alias("_fields"))

    def value(name: str) -> Column:
        return F.when(_pos(name) > 0, F.trim(F.try_element_at(F.col("_fields"), _pos(name)), F.lit(" \t")))

    # Spark compiles an expression for each column, and Java compiles that again only while it is short: functions over
    # arrays, long lists of constants or repeated steps make every line take several times as long.
    values = {"date": value("Date"), **{col: value(name) for col, name in CSV_COLUMNS.items()}}
    x = x.select("*", F.explode(F.array(F.struct(*(v.alias(c) for c, v in values.items())))).alias("_values"))
    date_text = F.col("_values.date")
    numbers_ok = F.lit(True)
    for col in CSV_COLUMNS:
        v = F.col(f"_values.{col}")
        numbers_ok = numbers_ok & (v.isNull() | is_number_or_null_token(v))
    reason = (
        F.when(~F.col("_header_ok"), F.lit("bad_header"))
        .when(F.col("line_no") == 1, F.lit(None))
        .when(F.size("_fields") != F.col("_n_header"), F.lit("bad_field_count"))
        .when(F.lit(check_dates) & valid_iso_date(date_text).isNull(), F.lit("bad_date"))
        .when(~numbers_ok, F.lit("bad_number"))
    )
    parsed = {"trade_date": valid_iso_date(date_text), "date_text": date_text}
    for col in CSV_COLUMNS:
        v = F.col(f"_values.{col}")
        # The other null tokens are no numbers anyway.
        parsed[col] = F.when(~v.isin("NaN", "nan"), v.try_cast("double"))
    return x.withColumn("reason", reason).withColumns(parsed)


def accepted_rows(classified: DataFrame, file_keys: Sequence[str], path_col: str) -> DataFrame:
    """Typed price rows of the accepted data lines."""
    return classified.where(F.col("reason").isNull() & (F.col("line_no") > 1)).select(
        *file_keys,
        "line_no",
        symbol_from_path(F.col(path_col)).alias("symbol"),
        "trade_date",
        *CSV_COLUMNS.keys(),
    )


def quarantined_lines(classified: DataFrame, file_keys: Sequence[str]) -> DataFrame:
    """Rejected lines with their reason and original text."""
    return classified.where(F.col("reason").isNotNull()).select(*file_keys, "line_no", "reason", "line")


def quarantine_report(quarantine: DataFrame, file_keys: Sequence[str]) -> DataFrame:
    """Quarantined line counts per file and reason."""
    return quarantine.groupBy(*file_keys, "reason").agg(F.count("*").alias("lines"))


def with_outcome(classified: DataFrame, file_keys: Sequence[str], path_col: str) -> DataFrame:
    """Accepted and quarantined lines in one table, with ``outcome`` ('accepted' or
    'quarantined'); valid header lines are left out. Lets one parse pass feed
    both outputs (write it partitioned by ``outcome``)."""
    outcome = F.when(F.col("reason").isNotNull(), F.lit("quarantined")).otherwise(F.lit("accepted"))
    return classified.where(~F.col("_header_ok") | (F.col("line_no") > 1)).select(
        *file_keys,
        "line_no",
        symbol_from_path(F.col(path_col)).alias("symbol"),
        "trade_date",
        *CSV_COLUMNS.keys(),
        "reason",
        "line",
        outcome.alias("outcome"),
    )


def parse_landing(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rows, quarantined lines) of ``landing_lines``-shaped input."""
    classified = classify_lines(lines, ["file_path"])
    return accepted_rows(classified, ["file_path"], "file_path"), quarantined_lines(classified, ["file_path"])


def landing_source_file(file_path: Column) -> Column:
    """``landing/<date>/<batch>/<folder>/<file>`` to ``<folder>/<file>``."""
    parts = F.split(file_path, "/")
    return F.concat_ws("/", F.try_element_at(parts, F.lit(-2)), F.try_element_at(parts, F.lit(-1)))
