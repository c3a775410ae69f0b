"""Bar store merges: idempotent, order-independent, and equal to the batch definition."""

import datetime as dt

import pytest
from tidemark.functions.columns import VALUE_COLUMNS
from tidemark.operators import deliveries
from tidemark.sources import tables


def price_rows(spark, rows):
    return spark.createDataFrame(rows, tables.PRICE_ROWS_SCHEMA)


def line(file, delivery, line_no, date, close, at, volume=100.0):
    return (file, delivery, line_no, date, 1.0, 2.0, 0.5, close, close, volume, at)


T0 = dt.datetime(2026, 1, 1, 12, 0, 0)


def test_latest_delivery_wins_and_copies_collapse(spark):
    # Deliveries made up for the test.
    rows = [
        line("stocks/X.csv", 1, 2, "2026-01-02", 10.0, T0),
        line("stocks/X.csv", 1, 3, "2026-01-05", 11.0, T0 + dt.timedelta(seconds=1)),
        line("stocks/X.csv", 2, 2, "2026-01-05", 12.0, T0 + dt.timedelta(days=1)),
        line("stocks/X.csv", 2, 2, "2026-01-05", 12.0, T0 + dt.timedelta(days=1)),  # loaded twice
        line("stocks/X.csv", 2, 3, "2026-01-05", 12.5, T0 + dt.timedelta(days=1, seconds=1)),  # date repeated
        # Same time as delivery 2: the larger id wins the tie.
        line("stocks/X.csv", 3, 2, "2026-01-06", 13.0, T0 + dt.timedelta(days=1)),
        line("stocks/X.csv", 1, 4, "2026-01-06", 9.0, T0 + dt.timedelta(seconds=2)),
        line("stocks/Y.csv", 4, 2, "2026-01-02", float("nan"), T0, volume=float("inf")),
    ]
    bars = deliveries.current_bars(price_rows(spark, rows)).collect()
    got = sorted((r.source_file, r.trade_date, r.delivery_id, r.line_no, r.close_px, r.volume) for r in bars)
    assert got == [
        ("stocks/X.csv", "2026-01-02", 1, 2, 10.0, 100.0),
        ("stocks/X.csv", "2026-01-05", 2, 2, 12.0, 100.0),
        ("stocks/X.csv", "2026-01-05", 2, 3, 12.5, 100.0),
        ("stocks/X.csv", "2026-01-06", 3, 2, 13.0, 100.0),
        ("stocks/Y.csv", "2026-01-02", 4, 2, None, None),
    ]


BAR_KEYS = ["source_file", "symbol", "trade_date", *VALUE_COLUMNS, "delivery_id", "line_no", "delivered_at"]


def _series(file, delivery, days, at):
    start = dt.date(2025, 1, 1)
    return [line(file, delivery, i + 2, str(start + dt.timedelta(days=i)), 10.0 + i, at, volume=100.0 + i) for i in days]
