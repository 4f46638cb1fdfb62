"""Row-level business rules for typed order lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def delivery_days() -> Column:
    """Return the days from order to shipment, or 0 if unshipped or shipped before the order."""
    return expr("greatest(datediff(shipping_date, order_date), 0)")


def is_shipped_late() -> Column:
    """Return whether shipping took longer than scheduled, or null if either duration is null."""
    return expr("days_ship_real > days_ship_sched")


def is_late() -> Column:
    """Return whether the line is known to be late. Reports count all other lines as on time."""
    return is_shipped_late().eqNullSafe(True)


def profit_margin() -> Column:
    """Return profit divided by line total, to 4 decimal places; 0 for free lines and returns."""
    margin = expr("if(order_item_total > 0, round(profit / order_item_total, 4), 0)")
    return margin.cast("decimal(24,4)")


def derived_columns() -> dict[str, Column]:
    """Return the clean layer's derived columns as a mapping for ``withColumns``."""
    return {
        "delivery_days": delivery_days(),
        "is_late": is_late(),
        "profit_margin": profit_margin(),
    }
