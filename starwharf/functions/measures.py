"""Named business measures, defined as aggregates over fact rows.

Each measure is defined once here and recomputed for every group, because distinct counts and
ratios are non-additive.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

# Report status colours and the minimum on-time rates for amber and green.
RED, AMBER, GREEN = "#D64550", "#E9C46A", "#2A9D8F"
AMBER_FROM, GREEN_FROM = 0.90, 0.95

# Regions with this many orders or fewer are excluded when computing the worst on-time rate.
SMALL_REGION_ORDERS = 100


@dataclass(frozen=True)
class Measure:
    """A Spark SQL aggregate. Calling it returns a column aliased to the measure's name."""

    name: str
    sql: str
    without_lines: int | str | None = None

    def __call__(self) -> Column:
        return expr(f"{self.sql} AS {self.name}")

    @property
    def parts(self) -> list[Measure]:
        """The ``ADDITIVE_MEASURES`` that this measure is computed from."""
        return [part for part in ADDITIVE_MEASURES if part.sql in self.sql]

    def from_parts(self) -> Column:
        """Compute the measure from pre-aggregated subtotals of its :attr:`parts`."""
        if total_orders.sql in self.sql:
            raise ValueError(
                f"{self.name} counts distinct orders, which do not add up."
            )
        sql = self.sql
        for part in self.parts:
            sql = sql.replace(part.sql, f"sum({part.name})")
        return expr(f"{sql} AS {self.name}")

    def or_empty(self) -> Column:
        """Fill nulls in the computed measure column with its default for empty groups."""
        return coalesce(self.name, lit(self.without_lines)).alias(self.name)


def status_colour_sql(rate: str) -> str:
    """Return SQL that maps an on-time rate to its status colour. A null rate maps to red."""
    return f"""CASE WHEN {rate} >= {GREEN_FROM} THEN '{GREEN}'
                    WHEN {rate} >= {AMBER_FROM} THEN '{AMBER}'
                    ELSE '{RED}' END"""


def _ratio_sql(numerator: Measure, denominator: Measure) -> str:
    return f"try_divide(double({numerator.sql}), double({denominator.sql}))"


line_count = Measure("line_count", "count(*)", without_lines=0)
total_sales = Measure("total_sales", "sum(sales)")
total_profit = Measure("total_profit", "sum(profit)")
total_units = Measure("total_units", "sum(quantity)")
total_orders = Measure("total_orders", "count(DISTINCT order_id)", without_lines=0)
profit_margin = Measure("profit_margin", _ratio_sql(total_profit, total_sales))
avg_order_value = Measure("avg_order_value", _ratio_sql(total_sales, total_orders))

late_lines = Measure("late_lines", "count_if(is_late)", without_lines=0)
# The delivery report labels these as orders, but they count order lines.
late_orders = Measure("late_orders", late_lines.sql, without_lines=0)
on_time_orders = Measure("on_time_orders", "count_if(NOT is_late)", without_lines=0)
on_time_rate = Measure("on_time_rate", _ratio_sql(on_time_orders, line_count))

_risk_sum = Measure("risk_sum", "sum(late_delivery_risk)")
_risk_count = Measure("risk_count", "count(late_delivery_risk)")
_days_sum = Measure("days_sum", "sum(delivery_days)")
_days_count = Measure("days_count", "count(delivery_days)")
late_risk_rate = Measure("late_risk_rate", _ratio_sql(_risk_sum, _risk_count))
avg_delivery_days = Measure("avg_delivery_days", _ratio_sql(_days_sum, _days_count))

# An empty selection has no on-time lines, so its late rate is 1 and its status is red.
late_rate = Measure(
    "late_rate", f"coalesce({_ratio_sql(late_lines, line_count)}, 1)", without_lines=1
)
status_colour = Measure(
    "status_colour", status_colour_sql(on_time_rate.sql), without_lines=RED
)

ADDITIVE_MEASURES = (
    *(line_count, total_sales, total_profit, total_units, late_lines, on_time_orders),
    *(_risk_sum, _risk_count, _days_sum, _days_count),
)
COMMERCIAL_MEASURES = (
    total_sales,
    total_profit,
    total_orders,
    total_units,
    profit_margin,
    avg_order_value,
)
DELIVERY_MEASURES = (
    on_time_orders,
    late_orders,
    on_time_rate,
    late_rate,
    late_risk_rate,
    avg_delivery_days,
)


def is_worst_region(
    *partition_cols: str, small_region_orders: int = SMALL_REGION_ORDERS
) -> Column:
    """Return 1 for regions with the lowest on-time rate in their window partition, else 0.

    Expects rows already aggregated by region, with ``on_time_rate`` and ``total_orders`` columns.
    Small regions are excluded from the minimum, but are still flagged if they tie with it.
    """
    rate = col("on_time_rate")
    eligible_rate = when(col("total_orders") > small_region_orders, rate)
    worst_rate = F.min(eligible_rate).over(Window.partitionBy(*partition_cols))
    return when(rate == worst_rate, 1).otherwise(0).alias("is_worst_region")
