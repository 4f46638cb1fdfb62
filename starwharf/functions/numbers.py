"""Ratios and rounding for reports. All rounding is half away from zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, nullif, try_divide, when

# Result type of summing line amounts. Re-aggregated sums are cast back to this type.
AMOUNT_TYPE = "decimal(28,2)"


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide without rounding. Return null if the denominator is zero or either operand is null."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def whole_units(amount: Column) -> Column:
    """Round an amount to whole currency units."""
    return F.round(amount).cast("decimal(28,0)")


def rounded_mean(total: Column, count: Column, scale: int) -> Column:
    """Return ``total / count`` as a decimal rounded to ``scale`` places, or null if count is zero.

    Dividing first would round twice, once to the quotient's own scale, and a double cannot exactly
    represent a tie such as 0.285. Subtracting the remainder first makes the division exact.
    """
    scale_factor = 10**scale
    count = nullif(count, lit(0)).cast("decimal(19,0)")
    numerator = F.abs(total) * (2 * scale_factor) + count
    scaled_mean = (numerator - numerator % (2 * count)) / (2 * count)
    return (when(total < 0, -scaled_mean).otherwise(scaled_mean) / scale_factor).cast(
        f"decimal(28,{scale})"
    )


def percentage(total: Column, count: Column) -> Column:
    """Return ``total / count`` as a percentage rounded to one decimal place."""
    return rounded_mean(total * 100, count, 1).cast("double")


def mean_percentage(column: str) -> Column:
    """Return the mean of a column's non-null values as a percentage, to one decimal place."""
    return percentage(F.sum(column), F.count(column))
