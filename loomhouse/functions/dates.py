"""Date and time expressions, all independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder that the order systems store for an unknown birthday.
UNKNOWN_BIRTHDAY = date(1900, 1, 1)
_EPOCH_DATE = date(1970, 1, 1)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal, the type used to store load timestamps."""
    if timestamp.tzinfo is not None:
        raise ValueError(f"load times carry no time zone, got {timestamp.isoformat()}")
    return F.to_timestamp_ntz(F.lit(timestamp.isoformat()))


def start_of_day(day: date) -> Column:
    """Return the start of the day as a timestamp comparable with load timestamps."""
    return timestamp_ntz_literal(datetime.combine(day, time.min))


def date_to_period(date_col: Column | str) -> Column:
    """Format a date as its reporting period, such as 2024-11."""
    return F.date_format(date_col, "yyyy-MM")


def month_number(date_col: Column | str) -> Column:
    """Return the number of months since January 1970, so consecutive months differ by one."""
    return (
        F.year(date_col) * 12
        + F.month(date_col)
        - (_EPOCH_DATE.year * 12 + _EPOCH_DATE.month)
    )


def month_number_to_period(months_since_epoch: Column | str) -> Column:
    """Convert a `month_number` to its reporting period."""
    return date_to_period(F.add_months(F.lit(_EPOCH_DATE), months_since_epoch))


def nullify_unknown_birthday(birthday: Column | str) -> Column:
    """Replace the `UNKNOWN_BIRTHDAY` placeholder with null."""
    return F.nullif(birthday, F.lit(UNKNOWN_BIRTHDAY))
