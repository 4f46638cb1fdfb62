"""Column expressions for date keys and calendar attributes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    datediff,
    dayname,
    dayofmonth,
    expr,
    month,
    monthname,
    quarter,
    weekday,
    weekofyear,
    year,
)

_SATURDAY = 5


def month_key(day: Column | str) -> Column:
    """Return the date's month as a yyyymm integer."""
    return year(day) * 100 + month(day)


def date_key(day: Column | str) -> Column:
    """Return the date as a yyyymmdd integer."""
    return month_key(day) * 100 + dayofmonth(day)


def date_from_key(key: str) -> Column:
    """Convert a :func:`date_key`, given as a column name or a string of digits, to a date."""
    return expr(f"make_date({key} DIV 10000, {key} DIV 100 % 100, {key} % 100)")


def year_and_month(day: Column | str) -> list[Column]:
    """Extract ``year`` and ``month`` columns from a date."""
    return [year(day).alias("year"), month(day).alias("month")]


def count_days_inclusive(start_date: Column, end_date: Column) -> Column:
    """Count the days from ``start_date`` to ``end_date``, inclusive."""
    return datediff(end_date, start_date) + 1


# Date dimension attributes, in column order. ``week`` is the ISO week while ``year`` is the
# calendar year, so 2022-01-01 has week 52 and year 2022.
CALENDAR_ATTRIBUTES: dict[str, Callable[[Column], Column]] = {
    "date_key": date_key,
    "full_date": lambda day: day,
    "year": year,
    "quarter": quarter,
    "month": month,
    "month_name": monthname,
    "week": weekofyear,
    "day_name": dayname,
    "is_weekend": lambda day: weekday(day) >= _SATURDAY,
}
