"""Number handling: non-finite values, ASCII numbers and null tokens."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits, optionally a point and digits, optionally an exponent.
ASCII_NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

# Texts that a price file uses for a missing value.
NULL_TOKENS = ["", "null", "NULL", "N/A", "n/a", "NA", "NaN", "nan", "None"]

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
_ASCII_SPACE = r"[ \t\n\x0B\f\r]"


def finite_or_null(c: Column) -> Column:
    """NaN and infinities become NULL, so windows and aggregates skip them."""
    return F.when(F.isnan(c) | (F.abs(c) == float("inf")), F.lit(None).cast("double")).otherwise(c)


def ascii_trim(c: Column) -> Column:
    """Remove leading and trailing ASCII white space (not other Unicode spaces)."""
    return F.regexp_replace(c, rf"^{_ASCII_SPACE}+|{_ASCII_SPACE}+\z", "")


def is_ascii_number(c: Column) -> Column:
    """True when the text is a plain ASCII decimal number."""
    return c.rlike(ASCII_NUMBER_PATTERN)


def is_null_token(c: Column) -> Column:
    """True when the text is one of the missing-value tokens."""
    return c.isin(*NULL_TOKENS)


def is_number_or_null_token(c: Column) -> Column:
    """``is_ascii_number`` or ``is_null_token``, as one short expression."""
    return c.rlike(rf"{ASCII_NUMBER_PATTERN}|^({'|'.join(NULL_TOKENS)})\z")
