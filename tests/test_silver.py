"""Tests for silver-layer cleaning and data quality reports. The dirty values are synthetic."""

import pytest
from pyspark.sql import Observation

from starwharf.errors import UnparseableValuesError
from starwharf.operators.dedup import flag_first_per_key
from starwharf.plans.silver import clean, validation, values, versions
from starwharf.sources.tables import read_table
from starwharf.sources.warehouse import CLEAN_TABLE
from tests.awkward import write_edge_case_dataset
from tests.support import LATE_SHIPMENT, line, raw_row, rows, table

SHIPPED_IN_SEPTEMBER = {"shipping_date_dateorders": "9/9/2023 0:00"}
SHIPPED_IN_OCTOBER = {"shipping_date_dateorders": "10/10/2023 0:00"}

RAW_ROWS = [
    # Compared as strings, the September date sorts after the October date.
    raw_row(1, sales="11", **SHIPPED_IN_SEPTEMBER),
    raw_row("001", sales="12", **SHIPPED_IN_OCTOBER),
    # A missing shipping date ranks last, although "nan" sorts after any date string.
    raw_row(2, sales="21", shipping_date_dateorders="nan"),
    raw_row(2, sales="22", **SHIPPED_IN_OCTOBER),
    # The top-ranked row has unparseable sales, and there is no fallback to the next row.
    raw_row(3, sales="1,204.50", **SHIPPED_IN_SEPTEMBER),
    raw_row(3, sales="32", **SHIPPED_IN_OCTOBER),
    # A row without an order id is dropped before deduplication.
    raw_row(4, sales="41", order_id="nan", **SHIPPED_IN_SEPTEMBER),
    raw_row(4, sales="42", **SHIPPED_IN_OCTOBER),
    # Ties are broken by the greater value, and exact duplicates do not affect the result.
    raw_row(5, sales="9"),
    raw_row(5, sales="52"),
    raw_row(5, sales="52"),
    raw_row(6, sales="61", order_date_dateorders="2/30/2023 9:05"),
    # Missing and unparseable line ids share the null deduplication key.
    raw_row(None, sales="71"),
    raw_row("17.0", sales="72"),
]


@pytest.fixture(scope="module")
def raw():
    return table("orders_raw", RAW_ROWS)


@pytest.mark.parametrize(
    "records", [RAW_ROWS, RAW_ROWS[::-1]], ids=["forwards", "backwards"]
)
def test_deduplicates_lines_regardless_of_input_order(records):
    result = rows(
        clean.clean_orders(table("orders_raw", records)), "order_item_id", "sales"
    )
    assert result == [(1, 11), (2, 22), (4, 42), (5, 52), (None, 72)]


def test_deduplication_can_order_by_parsed_date(raw):
    result = rows(clean.clean_orders(raw, by_calendar=True), "order_item_id", "sales")
    assert result[:3] == [(1, 12), (2, 22), (3, 32)]


def test_clean_layer_writes_report_and_excludes_pii(raw, warehouse):
    columns = clean.rebuild_clean_layer(raw, warehouse).columns
    assert len(columns) == 30
    assert [name for name in columns if "customer" in name] == [
        "customer_id",
        "customer_segment",
    ]
    report = warehouse.read_report("clean_layer")
    assert report["rows"] == len(report["sample"]) == 5
    unparseable = {
        name: count for name, count in report["unreadable_values"].items() if count
    }
    assert unparseable == {"order_item_id": 1, "order_date_dateorders": 1, "sales": 1}


def test_metrics_inflated_by_task_retry_are_not_reported(raw, warehouse, monkeypatch):
    monkeypatch.setattr(Observation, "get", {"rows": 2 * len(RAW_ROWS), "sales": 2})
    clean.rebuild_clean_layer(raw, warehouse)
    assert warehouse.read_report("clean_layer")["unreadable_values"]["sales"] == 1


def test_unparseable_values_are_counted_when_all_rows_are_dropped(warehouse):
    clean.rebuild_clean_layer(
        table("orders_raw", [raw_row(1, order_id="x")]), warehouse
    )
    assert warehouse.read_report("clean_layer")["unreadable_values"]["order_id"] == 1


def test_strict_rebuild_fails_before_writing(raw, warehouse):
    with pytest.raises(UnparseableValuesError, match="sales"):
        clean.rebuild_clean_layer(raw, warehouse, strict=True)
    assert not warehouse.has(CLEAN_TABLE)


def test_reconciliation_accounts_for_every_raw_row(raw, warehouse):
    assert rows(versions.reconcile_rows(raw, warehouse)) == [
        ("duplicate", 6, 12 + 21 + 32 + 9 + 52 + 71),
        ("kept", 5, 11 + 22 + 42 + 52 + 72),
        ("no_order_date", 1, 61),
        ("no_order_id", 1, 41),
        ("no_sales", 1, None),
    ]
    quarantined = rows(
        warehouse.read(versions.QUARANTINE_TABLE), "outcome", "sales_text"
    )
    assert len(quarantined) == 9
    assert ("no_sales", "1,204.50") in quarantined


@pytest.mark.usefixtures("no_broadcast")
def test_complete_rows_with_unique_keys_skip_deduplication(warehouse, monkeypatch):
    dedup_input_counts = []

    def spy_flag_first_per_key(df, *args):
        dedup_input_counts.append(df.count())
        return flag_first_per_key(df, *args)

    monkeypatch.setattr(versions, "flag_first_per_key", spy_flag_first_per_key)
    raw = table("orders_raw", [*RAW_ROWS, *map(raw_row, range(100, 300))])
    assert ("kept", 205) in rows(
        versions.reconcile_rows(raw, warehouse), "outcome", "row_count"
    )
    assert dedup_input_counts == [len(RAW_ROWS)]


def test_quarantine_matches_rows_rejected_by_full_classification(
    spark, warehouse, tmp_path
):
    raw = read_table(spark, write_edge_case_dataset(tmp_path / "awkward"), "orders_raw")
    versions.reconcile_rows(raw, warehouse)
    expected = versions.classify_rows(raw).where("outcome != 'kept'")
    assert rows(warehouse.read(versions.QUARANTINE_TABLE)) == rows(expected)


@pytest.mark.parametrize(
    ("records", "expected"),
    [
        ([], {}),
        ([raw_row(None)], {"kept": 1}),
        ([raw_row(None), raw_row("x")], {"kept": 1, "duplicate": 1}),
        (
            [
                raw_row(1, order_id=""),
                raw_row(2, order_date_dateorders=""),
                raw_row(3, sales="x"),
            ],
            {"no_order_id": 1, "no_order_date": 1, "no_sales": 1},
        ),
    ],
    ids=["no rows", "one null id", "two null ids", "incomplete"],
)
def test_reconciliation_handles_unique_rows_and_null_ids(warehouse, records, expected):
    result = versions.reconcile_rows(table("orders_raw", records), warehouse)
    counts = dict(rows(result, "outcome", "row_count"))
    assert counts == dict.fromkeys(versions.OUTCOMES, 0) | expected


def test_latest_shipment_can_differ_between_date_and_string_ordering(raw):
    result = rows(versions.get_latest_shipments(raw).drop("order_id", "order_date"))
    assert result[:2] == [
        (1, 2, "2023-10-10", 12, "2023-09-09", True),
        (2, 2, "2023-10-10", 22, "2023-10-10", False),
    ]


def test_distinguishes_unparseable_from_missing_values():
    raw_values = ["1", "b", "b", "a", "a", "0x", None, " nan", ""]
    report = values.unreadable_values(
        table("orders_raw", [raw_row(1, sales=v) for v in raw_values])
    )
    stats_by_column = {name: stats for name, *stats in rows(report)}
    assert len(stats_by_column) == 16
    assert stats_by_column["sales"] == ["number", 3, 1, 5, "a"]
    assert stats_by_column["late_delivery_risk"] == ["integer", 0, 9, 0, None]


def test_spelling_map_counts_variants_per_normalized_value():
    records = [
        raw_row(1, market=text) for text in ["east", "east", " East", "nan", "", None]
    ]
    result = values.build_spelling_map(table("orders_raw", records)).where(
        "column_name = 'market'"
    )
    assert rows(result.drop("column_name")) == [
        ("", None, 1, 2),
        (" East", "EAST", 1, 2),
        ("east", "EAST", 2, 2),
        ("nan", None, 1, 2),
    ]


def test_redundant_columns_are_compared_by_parsed_value():
    id_pairs = [
        ("7", "7"),
        ("7", "007"),
        ("7", "8"),
        ("7.0", "7"),
        (None, "7"),
        ("7", None),
    ]
    raw = table(
        "orders_raw",
        [raw_row(1, customer_id=a, order_customer_id=b) for a, b in id_pairs],
    )
    assert ("order_customer_id", "customer_id", 1, 2, 6) in rows(
        values.compare_redundant_columns(raw)
    )


def test_validation_summary():
    lines = [
        line(1, order_date="2022-12-31", **LATE_SHIPMENT),
        line(2, customer_id=None, profit=None),
        line(3, order_id=2, order_item_total=0),
    ]
    result = rows(validation.summary(table("order_lines", lines)))
    assert result == [(3, "2022-12-31", "2023-01-05", 33.3, 5.0, 1, 0, 2, 1, 1)]


def test_order_conflicts_ignore_nulls():
    lines = [
        line(1),
        line(2, customer_id=None),
        line(3, order_id=2),
        line(4, order_id=2, shipping_mode="road", order_region=None),
    ]
    result = rows(validation.find_order_conflicts(table("order_lines", lines)))
    assert result == [(2, 2, 1, 1, 1, 2, 200)]


def test_rules_skip_rows_with_null_inputs():
    lines = [
        line(1, order_item_total=90.01),
        line(2, order_item_total=80, shipping_date=None, **LATE_SHIPMENT),
        line(3, quantity=None, shipping_date="2023-01-01"),
    ]
    assert rows(validation.count_rule_violations(table("order_lines", lines))) == [
        ("discount_within_sales", 3, 0, 0),
        ("risk_flag_matches_days", 3, 1, 100),
        ("sales_are_price_times_quantity", 2, 0, 0),
        ("ships_after_ordering", 2, 1, 100),
        ("total_is_sales_less_discount", 3, 1, 100),
    ]
