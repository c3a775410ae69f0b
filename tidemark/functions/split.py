"""A train/test split that depends only on the row's key.

``randomSplit`` draws per row in partition order, so its result changes with
partitioning and cluster size. Hashing (seed, symbol, date) instead gives every
row the same side on any cluster, and rows sharing a symbol and date stay
together.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_bucket(symbol: Column, trade_date: Column, seed: int = 42) -> Column:
    """0..99: the first 8 hex digits of md5('seed|symbol|yyyy-MM-dd'), modulo 100."""
    text = F.concat(F.lit(f"{seed}|"), symbol, F.lit("|"), F.date_format(trade_date, "yyyy-MM-dd"))
    h = F.substring(F.md5(text), 1, 8)
    return F.pmod(F.conv(h, 16, 10).cast("bigint"), F.lit(100))


def is_test_row(symbol: Column, trade_date: Column, seed: int = 42, test_percent: int = 20) -> Column:
    """True for the held-out share of rows (about ``test_percent`` percent)."""
    return split_bucket(symbol, trade_date, seed) >= F.lit(100 - test_percent)
