"""Spark jobs against plain SQL statements of their results, run in DuckDB."""

import pytest

from tests.helpers import duck
from tidemark.plans import  model, prices, requests


def test_expected_counts(spark, odd_dir):
    con = duck(odd_dir)
    raw = prices.combine_prices(spark, odd_dir)
    assert raw.count() == con.sql(f"SELECT count(*) FROM ({prices.RAW_PRICES_SQL})").fetchall()[0][0]
    # Unnamed symbols are kept through the training-row filter ('nan' names).
    split = model.split_assignment_job(spark, odd_dir)
    assert split.join(raw.where("security_name IS NULL").select("symbol").distinct(), "symbol").count() > 0
