"""Date and time expressions. Timestamps use TIMESTAMP_NTZ, so the session time zone has no effect."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimflow.functions import ColumnOrName, as_column
from claimflow.functions.text import cast_if_matches

# The two accepted formats are yyyy-MM-dd HH:mm:ss and yyyy-MM-dd.
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r" [0-9]{2}:[0-9]{2}:[0-9]{2}"


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal. A date is converted to midnight on that day."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-dd`` as a timestamp, returning null if invalid."""
    return cast_if_matches(
        text, f"{_DATE_PATTERN}(?:{_TIME_PATTERN})?", "timestamp_ntz"
    )


def parse_midnight(text: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-dd`` as a timestamp at midnight, returning null if invalid."""
    return cast_if_matches(text, _DATE_PATTERN, "timestamp_ntz")


def month_start(date_col: ColumnOrName) -> Column:
    """Return the first day of the month."""
    return F.trunc(date_col, "month")


def quarter_start(date_col: ColumnOrName) -> Column:
    """Return the first day of the quarter."""
    return F.trunc(date_col, "quarter")


def month_number(date_col: ColumnOrName) -> Column:
    """Return the number of months since year 0, for computing calendar month differences."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def date_key(date_col: ColumnOrName) -> Column:
    """Return the date as an integer in yyyyMMdd format."""
    return F.year(date_col) * 10_000 + F.month(date_col) * 100 + F.dayofmonth(date_col)


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional number of hours from ``start`` to ``end``."""
    seconds = (as_column(end) - as_column(start)).cast("decimal(20,6)")
    return seconds.cast("double") / 3600
