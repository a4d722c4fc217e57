"""Date and time arithmetic on wall-clock timestamps.

``date_format``, ``timestamp_diff`` and a ``sequence`` of months all use the session time zone, so they
give incorrect results around daylight-saving transitions. These expressions are time zone independent.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the month, which is cheaper to shuffle and group by than a string label."""
    return F.trunc(F.to_date(timestamp), "month")


def month_label(timestamp: Column | str) -> Column:
    """Format the month as yyyy-MM."""
    return F.substring(F.to_date(timestamp).cast("string"), 1, 7)


def calendar_months(start: Column | str, end: Column | str) -> Column:
    """Return the number of month boundaries crossed from ``start`` to ``end``."""
    return 12 * (F.year(end) - F.year(start)) + F.month(end) - F.month(start)


def month_range(start: Column | str, end: Column | str) -> Column:
    """Return an array of month start dates, from the month of ``start`` to the month of ``end`` inclusive."""
    offsets = F.sequence(F.lit(0), calendar_months(start, end))
    return F.transform(offsets, lambda offset: F.add_months(month_start(start), offset))


def day_number(timestamp: Column | str) -> Column:
    """Return the number of days since the Unix epoch."""
    return F.unix_date(F.to_date(timestamp))


def calendar_days(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar days from ``start`` to ``end``, ignoring the time of day."""
    return F.datediff(F.to_date(end), F.to_date(start))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole wall-clock seconds from ``start`` to ``end``."""
    return F.try_subtract(end, start).cast("bigint")


def age_in_years(birth_date: Column | str, as_of: Column | date) -> Column:
    """Return the age in completed years, or null if ``as_of`` is before ``birth_date``.

    A 29 February birthday is treated as 1 March in non-leap years.
    """
    birth_date = F.to_date(birth_date)
    as_of = F.to_date(F.lit(as_of))

    def to_month_day(date_col: Column) -> Column:
        return F.month(date_col) * 100 + F.dayofmonth(date_col)

    is_before_birthday = (to_month_day(as_of) < to_month_day(birth_date)).cast("int")
    return F.when(
        birth_date <= as_of, F.year(as_of) - F.year(birth_date) - is_before_birthday
    )


def holds_on(period: Column, as_of: Column) -> Column:
    """Check whether ``as_of`` falls within a struct of ``start_date`` and ``end_date``.

    Both bounds are inclusive. A null ``end_date`` means the period is open-ended.
    """
    return as_of.between(period["start_date"], F.coalesce(period["end_date"], as_of))
