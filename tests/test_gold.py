"""Tests for building and validating the star schema and resuming interrupted rebuilds."""

from dataclasses import replace

import pytest

from starwharf.errors import DataQualityError, IncompleteTableError
from starwharf.plans.gold import build, checks, lookups
from starwharf.plans.refresh import rebuild
from starwharf.schemas import CUSTOMERS
from starwharf.sources.star import StarSchema
from starwharf.sources.warehouse import FACT_TABLE, Warehouse, dimension_table
from tests.support import (
    get_parquet_mtimes,
    create_dataframe,
    line,
    raw_row,
    rows,
    star,
    table,
)

LINES = [
    line(1, customer_id=10),
    line(
        2,
        customer_id=9,
        customer_segment=None,
        order_date="2023-01-09",
        product_id=None,
    ),
    line(3, customer_id=9, product_id=2, market=None),
    line(4, customer_id=9, product_id=2, category_name="Shelters"),
]


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("star")))
    build.build_star(table("order_lines", LINES), warehouse)
    return warehouse


def test_surrogate_keys_are_assigned_in_attribute_order_with_nulls_last(built):
    actual = rows(built.read(dimension_table(CUSTOMERS)))
    assert actual == [(1, 9, "Retail"), (2, 9, None), (3, 10, "Retail")]


def test_null_join_keys_do_not_match_and_recategorized_product_causes_fanout(built):
    key_columns = (
        "order_item_id",
        "customer_key",
        "product_key",
        "geo_key",
        "date_key",
    )
    assert rows(built.read(FACT_TABLE), *key_columns) == [
        (1, 3, 1, 1, 20230105),
        (2, None, None, 1, 20230109),
        (3, 1, 2, None, 20230105),
        (3, 1, 3, None, 20230105),
        (4, 1, 2, 1, 20230105),
        (4, 1, 3, 1, 20230105),
    ]


def test_strict_mode_reports_all_failed_checks_before_raising(built):
    results = checks.star_checks(table("order_lines", LINES), built)
    with pytest.raises(DataQualityError, match="fact_rows is 6, expected 4"):
        checks.record("checks", results, built, strict=True)
    reported_checks = built.read_report("checks")["checks"]
    assert len(reported_checks) == 10
    failed_checks = {
        check["check_name"]: check["observed"]
        for check in reported_checks
        if not check["passed"]
    }
    assert failed_checks == {
        "fact_key": 2,
        "fact_rows": 6,
        "null_customer_key": 1,
        "null_product_key": 1,
        "null_geo_key": 2,
    }


def test_primary_key_must_be_unique_and_not_null():
    tables = {"bad": [(1,), (1,), (None,)], "good": [(1,), (2,)], "empty": []}
    result_df = checks.check_primary_keys(
        {name: (create_dataframe("k int", keys), "k") for name, keys in tables.items()}
    )
    assert rows(result_df) == [
        ("bad", 2, 0, False),
        ("empty", 0, 0, True),
        ("good", 0, 0, True),
    ]


def test_calendar_checks_detect_missing_dates():
    dates_df = create_dataframe(
        "date_key int, full_date date", [(1, "2023-01-01"), (3, "2023-01-03")]
    )
    assert ("calendar_days", 2, 3, False) in rows(checks.calendar_checks(dates_df))


def test_fanout_report_predicts_extra_fact_rows():
    assert rows(lookups.find_product_fanout(table("order_lines", LINES))) == [
        (2, "Dome", 2, 2, 2, 200)
    ]


def test_orphans_are_split_into_null_and_unknown_keys():
    lines = [line(1), line(2, geo_key=None, sales=5), line(3, geo_key=99, sales=7)]
    assert rows(lookups.count_orphans(star(lines))) == [
        ("customer_key", 3, 0, 0, 0, 3),
        ("geo_key", 1, 1, 1, 12, 3),
        ("product_key", 3, 0, 0, 0, 2),
    ]


def test_resumed_rebuild_skips_complete_tables_and_overwrites_partial_writes(
    warehouse, tmp_path
):
    raw_df = table(
        "orders_raw", [raw_row(n % 5, customer_id=str(n % 3)) for n in range(8)]
    )
    resumed_warehouse = replace(
        warehouse, root=str(tmp_path / "resumed"), run_id="night-1"
    )
    rebuild.rebuild_from_raw(raw_df, resumed_warehouse, stop_after="dimensions")
    mtimes_before_resume = get_parquet_mtimes(resumed_warehouse.root)
    # Simulate a partial write left by a crashed writer.
    create_dataframe("order_item_id bigint", [(999,)]).write.parquet(
        resumed_warehouse.path(FACT_TABLE)
    )
    assert not resumed_warehouse.has(FACT_TABLE)

    rebuild.rebuild_from_raw(raw_df, resumed_warehouse)
    rebuild.rebuild_from_raw(raw_df, warehouse, strict=True)
    assert (
        mtimes_before_resume.items()
        <= get_parquet_mtimes(resumed_warehouse.root).items()
    )
    for name in rebuild.TABLE_KEYS:
        assert rows(resumed_warehouse.read(name)) == rows(warehouse.read(name))


def test_joining_stale_fact_to_rebuilt_dimension_raises(warehouse):
    warehouse.replace(
        FACT_TABLE,
        create_dataframe("customer_key bigint, date_key int", [(1, 20230105)]),
    )
    build.build_dimension(table("order_lines", LINES), CUSTOMERS, warehouse)
    with pytest.raises(IncompleteTableError, match="finish the rebuild"):
        StarSchema.built(warehouse).lines("customer_segment")


def test_unknown_stage_raises_value_error(warehouse):
    with pytest.raises(ValueError, match="gold"):
        rebuild.rebuild_from_raw(table("orders_raw", []), warehouse, stop_after="gold")
