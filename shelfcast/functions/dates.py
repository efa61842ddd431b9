"""Date and time helpers that are independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.schemas import INTEGER, TIMESTAMP


def year_month(date_col: str) -> tuple[Column, Column]:
    """Extract the report columns ``ano`` (year) and ``mes`` (month, 1-12) from a date or timestamp."""
    return F.year(date_col).cast(INTEGER).alias("ano"), F.month(date_col).cast(
        INTEGER
    ).alias("mes")


def month_index(year: Column, month: Column) -> Column:
    """Return the number of months since January of year 0, so consecutive months differ by one."""
    return year * 12 + month - 1


def month_index_from_date(date_col: str) -> Column:
    """Return the :func:`month_index` of a date or timestamp."""
    return month_index(F.year(date_col), F.month(date_col))


def month_start(index: Column) -> Column:
    """Convert a :func:`month_index` to the first day of that month."""
    return F.make_date(F.floor(index / 12), F.pmod(index, F.lit(12)) + 1, F.lit(1))


def hour_start(timestamp_col: str) -> Column:
    """Truncate a timestamp to the hour."""
    return F.timestamp_add(
        "HOUR", F.hour(timestamp_col), F.to_date(timestamp_col).cast(TIMESTAMP)
    )


def is_before(timestamp_col: str, cutoff_date: date) -> Column:
    """Check whether a timestamp is before the start of ``cutoff_date``."""
    return F.col(timestamp_col) < F.lit(cutoff_date.isoformat()).cast(TIMESTAMP)
