"""Calendar text parsing: day-month-year dates and hour:minute times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DMY = r"^[0-9]{1,2}-[0-9]{1,2}-(?!0000)[0-9]{4}\z"
_HM = r"^[0-9]{1,2}:[0-9]{1,2}\z"


def parse_dmy(col: Column) -> Column:
    """Parse ``d-m-yyyy`` text (one or two digit day and month) to a date.

    Null unless the text is exactly that shape and names a real date; nothing is trimmed.
    """
    return F.when(col.rlike(_DMY), F.try_to_date(col, "d-M-yyyy"))


def parse_minutes(col: Column) -> Column:
    """Parse ``h:m`` text (one or two digits each, hour 0-23, minute 0-59) to minutes of day."""
    hour = F.substring_index(col, ":", 1).try_cast("int")
    minute = F.substring_index(col, ":", -1).try_cast("int")
    return F.when(col.rlike(_HM) & (hour <= 23) & (minute <= 59), hour * 60 + minute)


def is_weekend(date: Column) -> Column:
    """True on Saturday and Sunday."""
    return F.weekday(date) >= 5


def week_end(as_of: Column) -> Column:
    """The Sunday that closes the week of ``as_of`` (``as_of`` itself on a Sunday)."""
    return F.date_add(as_of, 6 - F.weekday(as_of))
