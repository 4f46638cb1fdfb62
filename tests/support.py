"""Helpers for building test DataFrames and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from importlib import import_module
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starwharf.catalog import JOBS
from starwharf.functions.line_facts import derived_columns
from starwharf.schemas import INPUT_SCHEMAS, RAW_COLUMNS
from starwharf.sources.star import StarSchema

Record = Mapping[str, Any] | Sequence[Any]

_DEFAULT_LABELS = {
    "delivery_status": "Delivered",
    "shipping_mode": "Road",
    "customer_segment": "Retail",
    "category_name": "Tents",
    "product_name": "Dome",
    "department_name": "Camping",
    "market": "EAST",
    "order_region": "North",
    "order_country": "Aland",
    "order_city": "Port",
    "order_status": "OPEN",
}
_RAW_ROW_DEFAULTS = {
    **_DEFAULT_LABELS,
    "order_id": "1",
    "customer_id": "1",
    "product_card_id": "1",
    "category_id": "1",
    "order_date_dateorders": "1/5/2023 9:05",
    "shipping_date_dateorders": "1/8/2023 9:05",
    "days_for_shipping_real": "3",
    "days_for_shipment_scheduled": "4",
    "late_delivery_risk": "0",
    "sales": "100",
    "order_item_total": "90",
    "order_item_quantity": "1",
    "order_item_discount": "10",
    "order_profit_per_order": "9",
    "order_item_product_price": "100",
}
_TYPED_ROW_DEFAULTS = {
    **_DEFAULT_LABELS,
    **dict.fromkeys(["order_id", "customer_id", "product_id", "category_id"], 1),
    **dict.fromkeys(["customer_key", "product_key", "geo_key"], 1),
    "order_date": "2023-01-05",
    "shipping_date": "2023-01-08",
    "days_ship_real": 3,
    "days_ship_sched": 4,
    "late_delivery_risk": 0,
    "sales": 100,
    "order_item_total": 90,
    "quantity": 1,
    "discount": 10,
    "profit": 9,
    "unit_price": 100,
}
LATE_SHIPMENT = {"days_ship_real": 5}

DEFAULT_DIMENSION_ROWS = {
    "dim_customers": [
        (1, 1, "Retail"),
        (2, 2, "Trade"),
        (3, 1, "Trade"),
        (7, None, None),
    ],
    "dim_products": [
        (1, 1, "Dome", "Tents", "Camping"),
        (2, 2, "Kettle", "Pots", "Camping"),
        (3, 3, "Oar", "Boats", "Water"),
    ],
    "dim_geography": [
        (1, "EAST", "North", "Aland"),
        (2, "WEST", "South", "Beland"),
        (3, "WEST", "North", "Celand"),
        (4, "WEST", "Isles", "Deland"),
    ],
}


def raw_row(item_id: object, **texts: str | None) -> dict[str, Any]:
    """Build a raw-layer row from valid defaults, overridden by ``texts``."""
    return {
        **_RAW_ROW_DEFAULTS,
        "order_item_id": None if item_id is None else str(item_id),
        **texts,
    }


def make_feed_message(
    feed_id: int, sent_at: str, item_id: object, **texts: str | None
) -> dict[str, Any]:
    """Build a feed message. ``received_at`` defaults to ``sent_at``."""
    envelope = {"feed_id": feed_id, "sent_at": sent_at, "received_at": sent_at}
    return envelope | raw_row(item_id, **texts)


def line(item_id: int | None, **values: Any) -> dict[str, Any]:
    """Build an order line, on time by default, for either ``order_lines`` or ``fact_lines``."""
    return {**_TYPED_ROW_DEFAULTS, "order_item_id": item_id, **values}


def csv_bytes(
    records: Iterable[Mapping[str, Any]], header: Sequence[str] = RAW_COLUMNS
) -> bytes:
    """Serialize raw rows as Latin-1 CSV. Values must not require quoting."""
    body = [[record.get(name) or "" for name in header] for record in records]
    return "".join(",".join(fields) + "\n" for fields in [header, *body]).encode(
        "latin-1"
    )


def write_files(folder: Path, files: Mapping[str, bytes]) -> str:
    folder.mkdir(exist_ok=True)
    for name, content in files.items():
        (folder / name).write_bytes(content)
    return str(folder)


def create_dataframe(schema: str, records: Iterable[Record]) -> DataFrame:
    """Create a DataFrame from tuples or dicts, coercing ISO strings to dates and numbers to decimals."""
    return SparkSession.builder.getOrCreate().createDataFrame(
        _to_arrow_table(schema, records), schema
    )


def table(name: str, records: Iterable[Record]) -> DataFrame:
    return create_dataframe(INPUT_SCHEMAS[name], records)


def star(lines: Iterable[Record]) -> StarSchema:
    """Build a star schema from the given fact rows and ``DEFAULT_DIMENSION_ROWS``."""
    fact_df = table("fact_lines", lines).withColumns(derived_columns())
    return StarSchema(
        fact_df,
        lambda dimension: table(
            dimension.table, DEFAULT_DIMENSION_ROWS[dimension.table]
        ),
    )


def write_dataset(folder: Path, **tables: Iterable[Record]) -> str:
    """Write all input tables as Parquet. Omitted tables use ``DEFAULT_DIMENSION_ROWS`` or are empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        records = tables.get(name, DEFAULT_DIMENSION_ROWS.get(name, []))
        pq.write_table(_to_arrow_table(schema, records), folder / f"{name}.parquet")
    return str(folder)


def collect_in_order(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows in DataFrame order, converting decimals to floats and dates to ISO strings."""
    selected_df = df.select(*columns) if columns else df
    return [tuple(map(_normalize_value, row)) for row in selected_df.collect()]


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows with :func:`collect_in_order` and sort them with nulls last."""
    return sorted(collect_in_order(df, *columns), key=_sort_key)


def assert_same_rows(found: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order: floats within a 1e-9 tolerance, other values exactly."""
    found = sorted(found, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(found) == len(expected)
    for row, wanted in zip(found, expected):
        assert len(row) == len(wanted) and all(map(_values_match, row, wanted)), (
            tuple(row),
            wanted,
        )


def get_reference_sql(job_name: str) -> str | None:
    """Return the job's DuckDB reference query, or ``None`` if it has none."""
    package = JOBS[job_name].__module__.rpartition(".")[0]
    return getattr(import_module(f"{package}.duckdb_sql"), job_name.upper(), None)


def run_sql(data_dir: str | Path, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(df: DataFrame, data_dir: str | Path, sql: str) -> None:
    columns, expected = run_sql(data_dir, sql)
    assert df.columns == columns
    assert_same_rows(df.collect(), expected)


def get_parquet_mtimes(folder: str | Path) -> dict[Path, int]:
    """Map each Parquet file under ``folder`` to its modification time in nanoseconds."""
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("*.parquet")}


def _to_arrow_table(schema: str, records: Iterable[Record]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    record_dicts = [
        r if isinstance(r, Mapping) else dict(zip(arrow_schema.names, r))
        for r in records
    ]
    columns = [
        [_coerce_value(record.get(f.name), f.type) for record in record_dicts]
        for f in arrow_schema
    ]
    return pa.table(columns, schema=arrow_schema)


def _coerce_value(value: Any, data_type: pa.DataType) -> Any:
    if value is None:
        return None
    if pa.types.is_decimal(data_type):
        return Decimal(str(value))
    if pa.types.is_date(data_type):
        return date.fromisoformat(str(value))
    if pa.types.is_timestamp(data_type):
        return datetime.fromisoformat(str(value))
    return value


def _normalize_value(value: Any) -> Any:
    if isinstance(value, Decimal):
        return float(value)
    return str(value) if isinstance(value, date) else value


def _sort_key(row: Sequence) -> list[tuple]:
    return [(v is None, round(v, 6) if isinstance(v, float) else v) for v in row]


def _values_match(found: Any, wanted: Any) -> bool:
    if isinstance(found, float) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
