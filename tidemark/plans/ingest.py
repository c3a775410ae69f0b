"""Ingest of landed CSV files and zipped drops into typed price rows.

Accepted rows and quarantined lines are both written, so bad input can be
chased with its sender while good rows flow on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import PRICE_COLUMNS
from tidemark.operators import cleaning, deliveries, lookup
from tidemark.plans import prices
from tidemark.sources import archives, landing, storage, tables


def landing_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse landed CSV lines once; store accepted rows and the quarantine side by side
    (one table partitioned by outcome); return the accepted rows."""
    classified = landing.classify_lines(tables.landing_lines(spark, data_dir), ["file_path"])
    path = storage.work_dir(spark, data_dir, "landing", "parsed", inputs=["landing_lines"])
    parsed = landing.with_outcome(classified, ["file_path"], "file_path")
    storage.write_parquet(parsed, path, partition_by=["outcome"])
    stored = storage.read_parquet(spark, path, parsed.schema)
    return stored.where(F.col("outcome") == "accepted").select(
        "file_path", "line_no", "symbol", "trade_date", *landing.CSV_COLUMNS.keys()
    )


def landing_quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined landing lines per file and reason."""
    _, quarantine = landing.parse_landing(tables.landing_lines(spark, data_dir))
    return landing.quarantine_report(quarantine, ["file_path"])


def archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of each readable price member of the zip drops, one error row per unreadable member.

    Reads the archives afresh and stores their decompressed members for the
    jobs downstream.
    """
    return archives.lines_from_chunks(archive_chunks_table(spark, data_dir, rebuild=True))


def archive_chunks_table(spark: SparkSession, data_dir: str, rebuild: bool = False) -> DataFrame:
    """Decompressed member text of the zip drops, written once (one Python pass per archive)."""
    path = storage.work_dir(spark, data_dir, "archive_chunks", inputs=["archive_files"])
    if rebuild or not storage.is_complete(spark, path):
        storage.write_parquet(archives.member_chunks(tables.archive_files(spark, data_dir)), path)
    return storage.read_parquet(spark, path, archives.MEMBER_CHUNK_SCHEMA)


def archive_lines_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the stored decompressed members (decompressing only when none are stored)."""
    return archives.lines_from_chunks(archive_chunks_table(spark, data_dir))


def archive_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed price rows of the zip drops: each readable member parsed as a landed CSV file."""
    lines = archive_lines_table(spark, data_dir).where(~F.col("failed"))
    keys = ["archive_path", "member"]
    classified = landing.classify_lines(lines, keys)
    quarantine = landing.quarantined_lines(classified, keys)
    storage.write_parquet(quarantine, storage.work_dir(spark, data_dir, "archive_quarantine", inputs=["archive_files"]))
    return landing.accepted_rows(classified, keys, "member")


def archive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zip drop: price members read, members that failed, lines recovered."""
    return archives.archive_summary(tables.archive_files(spark, data_dir), archive_chunks_table(spark, data_dir))


def archive_member_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every member of the zip drops with its size and whether it can be read."""
    return archives.member_manifest(tables.archive_files(spark, data_dir))


def latest_archive_bars(bars: DataFrame, drops: DataFrame) -> DataFrame:
    """Of each file and day the rows of the archive received last; ties go to the larger path."""
    dated = bars.join(drops.select("archive_path", "received_at"), "archive_path")
    dated = dated.withColumn("source_file", landing.landing_source_file(F.col("member")))
    newest = Window.partitionBy("source_file", "trade_date").orderBy(F.desc("received_at"), F.desc("archive_path"))
    return dated.withColumn("_rank", F.rank().over(newest)).where("_rank = 1").drop("_rank")


def archive_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table straight from zip drops and the lookup, by way of a stored raw table."""
    bars = deliveries.finite_values(latest_archive_bars(archive_bars(spark, data_dir), tables.archive_files(spark, data_dir)))
    named = lookup.attach_names(bars.withColumn("trade_date", F.col("trade_date").cast("string")), tables.symbol_meta(spark, data_dir))
    raw_path = storage.work_dir(spark, data_dir, "archive_raw_prices", inputs=["archive_files", "symbol_meta"])
    raw = prices.ensure_table(spark, raw_path, lambda: named.select(*PRICE_COLUMNS), prices.RAW_SCHEMA, rebuild=True)
    path = storage.work_dir(spark, data_dir, "archive_features", inputs=["archive_files", "symbol_meta"])
    prices.write_feature_table(prices.add_features(cleaning.clean(raw, sort=False), sorted_output=True), path)
    return storage.read_parquet(spark, path, prices.FEATURE_SCHEMA)


# ------------------------------------------------------------ reference SQL
# Plain SQL of the landing parser's results over ``landing_lines``; the tests
# compare the Spark jobs with them in DuckDB.

_NUMBER_OR_NULL_SQL = (
    "({v} IS NULL OR regexp_full_match({v}, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')"
    " OR {v} IN ('', 'null', 'NULL', 'N/A', 'n/a', 'NA', 'NaN', 'nan', 'None'))"
)
_VALUE_SQL = "CASE WHEN {v} IN ('', 'null', 'NULL', 'N/A', 'n/a', 'NA', 'NaN', 'nan', 'None') THEN NULL ELSE TRY_CAST({v} AS DOUBLE) END"
_VALUE_COLS = {"o": "open_px", "h": "high_px", "lo": "low_px", "c": "close_px", "a": "adj_close", "v": "volume"}

LANDING_CLASSIFIED_SQL = f"""
WITH t AS (
  SELECT file_path, line_no, line,
         CASE WHEN line_no = 1 THEN regexp_replace(regexp_replace(line, '\\r+$', ''), '^\\x{{FEFF}}', '')
              ELSE regexp_replace(line, '\\r+$', '') END AS txt
  FROM landing_lines
), nb AS (SELECT * FROM t WHERE trim(txt) <> ''),
hn AS (SELECT file_path, list_transform(string_split(txt, ','), lambda x: trim(x)) AS names FROM nb WHERE line_no = 1),
hp AS (
  SELECT file_path AS hf, len(names) AS n_header,
         coalesce(list_position(names, 'Date'), 0) AS p_d, coalesce(list_position(names, 'Open'), 0) AS p_o,
         coalesce(list_position(names, 'High'), 0) AS p_h, coalesce(list_position(names, 'Low'), 0) AS p_lo,
         coalesce(list_position(names, 'Close'), 0) AS p_c, coalesce(list_position(names, 'Adj Close'), 0) AS p_a,
         coalesce(list_position(names, 'Volume'), 0) AS p_v
  FROM hn
), j AS (
  SELECT nb.file_path, nb.line_no, nb.line, hp.*,
         CASE WHEN contains(nb.txt, '"') THEN list_transform(
                regexp_extract_all(nb.txt || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
                lambda f: CASE WHEN regexp_matches(f, '^\\s*".*"\\s*$')
                               THEN replace(regexp_replace(f, '^\\s*"(.*)"\\s*$', '\\1'), '""', '"') ELSE f END)
              ELSE string_split(nb.txt, ',') END AS fields
  FROM nb LEFT JOIN hp ON nb.file_path = hp.hf
), v AS (
  SELECT *,
    CASE WHEN p_d > 0 THEN trim(fields[p_d]) END AS d,
    CASE WHEN p_o > 0 THEN trim(fields[p_o]) END AS o,
    CASE WHEN p_h > 0 THEN trim(fields[p_h]) END AS h,
    CASE WHEN p_lo > 0 THEN trim(fields[p_lo]) END AS lo,
    CASE WHEN p_c > 0 THEN trim(fields[p_c]) END AS c,
    CASE WHEN p_a > 0 THEN trim(fields[p_a]) END AS a,
    CASE WHEN p_v > 0 THEN trim(fields[p_v]) END AS v
  FROM j
)
SELECT *,
  CASE WHEN n_header IS NULL OR p_d = 0 OR p_o = 0 OR p_h = 0 OR p_lo = 0 OR p_c = 0 OR p_v = 0 THEN 'bad_header'
       WHEN line_no = 1 THEN NULL
       WHEN len(fields) <> n_header THEN 'bad_field_count'
       WHEN d IS NULL OR NOT regexp_full_match(d, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            OR TRY_STRPTIME(d, '%Y-%m-%d') IS NULL THEN 'bad_date'
       WHEN NOT ({" AND ".join(_NUMBER_OR_NULL_SQL.format(v=k) for k in _VALUE_COLS)}) THEN 'bad_number'
  END AS reason
FROM v
"""

LANDING_ACCEPTED_SQL = f"""
WITH c AS ({LANDING_CLASSIFIED_SQL})
SELECT file_path, line_no, split_part(regexp_extract(file_path, '[^/]*$'), '.', 1) AS symbol,
       CAST(d AS DATE) AS trade_date,
       {", ".join(_VALUE_SQL.format(v=k) + " AS " + col for k, col in _VALUE_COLS.items())}
FROM c WHERE reason IS NULL AND line_no > 1
"""

LANDING_QUARANTINE_REPORT_SQL = f"""
WITH c AS ({LANDING_CLASSIFIED_SQL})
SELECT file_path, reason, count(*) AS lines FROM c WHERE reason IS NOT NULL GROUP BY file_path, reason
"""
