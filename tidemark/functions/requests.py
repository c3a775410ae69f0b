"""Validation of prediction requests, whose two inputs arrive as text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.numbers import ascii_trim, is_ascii_number

_NON_FINITE_PATTERN = r"(?i)^[+-]?(nan|inf|infinity)\z"

# Validation outcomes, in the order they are tested.
STATUSES = ["missing", "not_numeric", "not_finite", "negative", "ok"]


def _is_non_finite(c: Column) -> Column:
    return c.rlike(_NON_FINITE_PATTERN)


def parse_request_value(text: Column) -> Column:
    """The double value of a request input, or NULL when it is not a finite number."""
    t = ascii_trim(text)
    return F.when(is_ascii_number(t), t.try_cast("double"))


def request_status(vol_text: Column, price_text: Column) -> Column:
    """The first defect of a request, or ``ok``.

    Inputs are trimmed of ASCII white space. ``missing``: either is NULL;
    ``not_numeric``: either is neither an ASCII number nor nan/inf/infinity;
    ``not_finite``: either is nan/inf/infinity (any case, optional sign);
    ``negative``: the volume average is below zero (``-0`` is not); else ``ok``.
    Zero and negative prices are valid.
    """
    v, p = ascii_trim(vol_text), ascii_trim(price_text)
    numeric_v, numeric_p = is_ascii_number(v), is_ascii_number(p)
    inf_v, inf_p = _is_non_finite(v), _is_non_finite(p)
    return (
        F.when(vol_text.isNull() | price_text.isNull(), F.lit("missing"))
        .when(~(numeric_v | inf_v) | ~(numeric_p | inf_p), F.lit("not_numeric"))
        .when(inf_v | inf_p, F.lit("not_finite"))
        .when(v.try_cast("double") < 0, F.lit("negative"))
        .otherwise(F.lit("ok"))
    )
