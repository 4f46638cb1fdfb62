"""Schemas of all tables the warehouse reads."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from enum import StrEnum

# Snake-case column names of an order export, in file order.
RAW_COLUMNS = (
    "type",
    "days_for_shipping_real",
    "days_for_shipment_scheduled",
    "benefit_per_order",
    "sales_per_customer",
    "delivery_status",
    "late_delivery_risk",
    "category_id",
    "category_name",
    "customer_city",
    "customer_country",
    "customer_email",
    "customer_fname",
    "customer_id",
    "customer_lname",
    "customer_password",
    "customer_segment",
    "customer_state",
    "customer_street",
    "customer_zipcode",
    "department_id",
    "department_name",
    "latitude",
    "longitude",
    "market",
    "order_city",
    "order_country",
    "order_customer_id",
    "order_date_dateorders",
    "order_id",
    "order_item_cardprod_id",
    "order_item_discount",
    "order_item_discount_rate",
    "order_item_id",
    "order_item_product_price",
    "order_item_profit_ratio",
    "order_item_quantity",
    "sales",
    "order_item_total",
    "order_profit_per_order",
    "order_region",
    "order_state",
    "order_status",
    "order_zipcode",
    "product_card_id",
    "product_category_id",
    "product_description",
    "product_image",
    "product_name",
    "product_price",
    "product_status",
    "shipping_date_dateorders",
    "shipping_mode",
)
RAW_SCHEMA = ", ".join(f"{name} string" for name in RAW_COLUMNS)


class ColumnKind(StrEnum):
    """How a raw string column is parsed."""

    INTEGER = "integer"
    FLAG = "flag"
    NUMBER = "number"
    DATE = "date"
    LABEL = "label"
    UPPER_LABEL = "upper_label"
    TITLE_LABEL = "title_label"


@dataclass(frozen=True)
class CleanColumn:
    """A clean-layer column and the raw source column it is parsed from."""

    name: str
    source: str
    kind: ColumnKind

    @property
    def is_label(self) -> bool:
        return self.kind in (
            ColumnKind.LABEL,
            ColumnKind.UPPER_LABEL,
            ColumnKind.TITLE_LABEL,
        )


# Clean-layer columns, in table order. PII columns are deliberately excluded.
CLEAN_COLUMNS = (
    CleanColumn("order_id", "order_id", ColumnKind.INTEGER),
    CleanColumn("order_item_id", "order_item_id", ColumnKind.INTEGER),
    CleanColumn("customer_id", "customer_id", ColumnKind.INTEGER),
    CleanColumn("product_id", "product_card_id", ColumnKind.INTEGER),
    CleanColumn("category_id", "category_id", ColumnKind.INTEGER),
    CleanColumn("order_date", "order_date_dateorders", ColumnKind.DATE),
    CleanColumn("shipping_date", "shipping_date_dateorders", ColumnKind.DATE),
    CleanColumn("days_ship_real", "days_for_shipping_real", ColumnKind.NUMBER),
    CleanColumn("days_ship_sched", "days_for_shipment_scheduled", ColumnKind.NUMBER),
    CleanColumn("late_delivery_risk", "late_delivery_risk", ColumnKind.FLAG),
    CleanColumn("delivery_status", "delivery_status", ColumnKind.LABEL),
    CleanColumn("shipping_mode", "shipping_mode", ColumnKind.LABEL),
    CleanColumn("sales", "sales", ColumnKind.NUMBER),
    CleanColumn("order_item_total", "order_item_total", ColumnKind.NUMBER),
    CleanColumn("quantity", "order_item_quantity", ColumnKind.NUMBER),
    CleanColumn("discount", "order_item_discount", ColumnKind.NUMBER),
    CleanColumn("profit", "order_profit_per_order", ColumnKind.NUMBER),
    CleanColumn("unit_price", "order_item_product_price", ColumnKind.NUMBER),
    CleanColumn("customer_segment", "customer_segment", ColumnKind.TITLE_LABEL),
    CleanColumn("category_name", "category_name", ColumnKind.TITLE_LABEL),
    CleanColumn("product_name", "product_name", ColumnKind.LABEL),
    CleanColumn("department_name", "department_name", ColumnKind.TITLE_LABEL),
    CleanColumn("market", "market", ColumnKind.UPPER_LABEL),
    CleanColumn("order_region", "order_region", ColumnKind.TITLE_LABEL),
    CleanColumn("order_country", "order_country", ColumnKind.TITLE_LABEL),
    CleanColumn("order_city", "order_city", ColumnKind.TITLE_LABEL),
    CleanColumn("order_status", "order_status", ColumnKind.LABEL),
)
CLEAN_BY_NAME = {column.name: column for column in CLEAN_COLUMNS}
TYPED_COLUMNS = tuple(column for column in CLEAN_COLUMNS if not column.is_label)
LABEL_COLUMNS = tuple(column for column in CLEAN_COLUMNS if column.is_label)

# Maps each redundant raw column that the clean layer drops to the clean column it duplicates.
REDUNDANT_COLUMNS = {
    "order_customer_id": "customer_id",
    "order_item_cardprod_id": "product_id",
    "product_category_id": "category_id",
    "sales_per_customer": "order_item_total",
    "benefit_per_order": "profit",
    "product_price": "unit_price",
}


def group_sources_by_kind(
    columns: Iterable[CleanColumn],
) -> dict[ColumnKind, list[str]]:
    """Group the raw source names of the given clean columns by column kind."""
    sources: dict[ColumnKind, list[str]] = {}
    for column in columns:
        sources.setdefault(column.kind, []).append(column.source)
    return sources


@dataclass(frozen=True)
class Dimension:
    """A star schema dimension with a surrogate key.

    It has one member per distinct combination of ``attributes``. Lines join to it on the
    ``match_on`` columns and get a null key if any of those columns is null.
    """

    table: str
    key: str
    attributes: tuple[str, ...]
    match_on: tuple[str, ...]


CUSTOMERS = Dimension(
    table="dim_customers",
    key="customer_key",
    attributes=("customer_id", "customer_segment"),
    match_on=("customer_id", "customer_segment"),
)
PRODUCTS = Dimension(
    table="dim_products",
    key="product_key",
    attributes=("product_id", "product_name", "category_name", "department_name"),
    match_on=("product_id", "product_name"),
)
GEOGRAPHY = Dimension(
    table="dim_geography",
    key="geo_key",
    attributes=("market", "order_region", "order_country"),
    match_on=("market", "order_region", "order_country"),
)
DIMENSIONS = (CUSTOMERS, PRODUCTS, GEOGRAPHY)

# Columns stored in the fact table in addition to the ids and dimension keys.
LINE_VALUE_COLUMNS = (
    "order_date",
    "shipping_date",
    "days_ship_real",
    "days_ship_sched",
    "late_delivery_risk",
    "delivery_status",
    "shipping_mode",
    "sales",
    "order_item_total",
    "quantity",
    "discount",
    "profit",
)

# Sort key for feed messages about the same line; greater values are newer.
FEED_VERSION_COLUMNS = ("sent_at", "feed_id")

# Clean columns that must be non-null for a feed message to be valid.
FEED_REQUIRED_COLUMNS = ("order_item_id", "order_id", "order_date", "sales")

_LINE_VALUE_SCHEMA = """
    order_date date, shipping_date date,
    days_ship_real decimal(18,2), days_ship_sched decimal(18,2),
    late_delivery_risk int, delivery_status string, shipping_mode string,
    sales decimal(18,2), order_item_total decimal(18,2), quantity decimal(18,2),
    discount decimal(18,2), profit decimal(18,2)
"""

INPUT_SCHEMAS = {
    "order_exports": "file_name string, received_at timestamp_ntz, content binary",
    "orders_raw": RAW_SCHEMA,
    "order_feed": f"feed_id bigint, sent_at timestamp_ntz, received_at timestamp_ntz, {RAW_SCHEMA}",
    "order_lines": f"""
        order_item_id bigint, order_id bigint,
        customer_id bigint, product_id bigint, category_id bigint,
        {_LINE_VALUE_SCHEMA}, unit_price decimal(18,2),
        customer_segment string, category_name string, product_name string, department_name string,
        market string, order_region string, order_country string, order_city string,
        order_status string
    """,
    "fact_lines": f"""
        order_item_id bigint, order_id bigint,
        customer_key bigint, product_key bigint, geo_key bigint,
        {_LINE_VALUE_SCHEMA}
    """,
    "dim_customers": "customer_key bigint, customer_id bigint, customer_segment string",
    "dim_products": """
        product_key bigint, product_id bigint,
        product_name string, category_name string, department_name string
    """,
    "dim_geography": "geo_key bigint, market string, order_region string, order_country string",
    "report_requests": """
        request_id bigint, measures array<string>, group_by array<string>,
        filters array<struct<field string, allowed array<string>>>, from_date date, to_date date
    """,
    "report_periods": "period_id bigint, from_date date, to_date date",
}
