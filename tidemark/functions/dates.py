"""Date handling that does not depend on the session time zone."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def valid_iso_date(text: Column) -> Column:
    """The date of a ``yyyy-MM-dd`` text, or NULL when it is not a real date."""
    return F.when(text.rlike(_ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def strict_date(text: Column, what: str = "trade_date") -> Column:
    """Parse ``yyyy-MM-dd`` text; an invalid value fails the query.

    The check is explicit, so it raises whether or not ANSI mode is on.
    """
    parsed = valid_iso_date(text)
    return F.when(
        text.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"invalid {what}: "), text)),
    ).otherwise(parsed)


def utc_instant(when: str | dt.datetime) -> Column:
    """A fixed instant; without a zone it is UTC, whatever the session time zone."""
    at = dt.datetime.fromisoformat(when) if isinstance(when, str) else when
    at = at if at.tzinfo else at.replace(tzinfo=dt.timezone.utc)
    return F.timestamp_micros(F.lit((at - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    days = F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int")
    return F.date_from_unix_date(days)
