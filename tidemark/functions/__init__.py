"""Column expressions shared by the operators and jobs.

Everything here returns a ``pyspark.sql.Column`` built from built-in Spark SQL
functions, so it stays inside whole-stage code generation.
"""

from tidemark.functions.columns import (
    BAR_COLUMNS,
    FEATURE_COLUMNS,
    PRICE_COLUMNS,
    TIE_BREAK_COLUMNS,
    VALUE_COLUMNS,
)
from tidemark.functions.dates import strict_date, utc_date
from tidemark.functions.numbers import ascii_trim, finite_or_null, is_ascii_number, is_null_token, is_number_or_null_token
from tidemark.functions.requests import parse_request_value, request_status
from tidemark.functions.split import split_bucket, is_test_row
from tidemark.functions.symbols import file_name, symbol_from_path

__all__ = [
    "BAR_COLUMNS",
    "FEATURE_COLUMNS",
    "PRICE_COLUMNS",
    "TIE_BREAK_COLUMNS",
    "VALUE_COLUMNS",
    "ascii_trim",
    "file_name",
    "finite_or_null",
    "is_ascii_number",
    "is_null_token",
    "is_number_or_null_token",
    "is_test_row",
    "parse_request_value",
    "request_status",
    "split_bucket",
    "strict_date",
    "symbol_from_path",
    "utc_date",
]
