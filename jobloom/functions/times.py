"""Strict parsing of scraped timestamps and dates, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    date_from_unix_date,
    floor,
    lit,
    trunc,
    unix_seconds,
    when,
)

SECONDS_PER_DAY = 86_400

_DATE = r"(?!0000)\d{4}-\d{2}-\d{2}"
_LOCAL_TIME = rf"{_DATE}[ T]\d{{2}}:\d{{2}}:\d{{2}}(?:\.\d{{1,6}})?"
_ZONE = r"(?:Z|[+-]\d{2}(?::\d{2})?)"


def parse_instant(text: Column | str) -> Column:
    """Parse an ISO timestamp, assuming UTC if it has no offset. Return null for invalid input."""
    text = col(text) if isinstance(text, str) else text
    zoned = when(text.rlike(rf"\A{_LOCAL_TIME}{_ZONE}\z"), text)
    return zoned.when(
        text.rlike(rf"\A{_LOCAL_TIME}\z"), concat(text, lit("Z"))
    ).try_cast("timestamp")


def parse_date(text: Column | str) -> Column:
    """Parse a ``yyyy-MM-dd`` string, returning null if it is not a valid date."""
    text = col(text) if isinstance(text, str) else text
    return when(text.rlike(rf"\A{_DATE}\z"), text).try_cast("date")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return trunc(day, "week")
