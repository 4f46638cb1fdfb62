"""Tests for incremental loads: in-place table updates, idempotency and failure recovery."""

import pytest

from starwharf.plans.analysis.revenue import get_revenue_by_region
from starwharf.plans.incremental import backfill, queries, star_load
from starwharf.plans.incremental.clean_table import CurrentOrders
from starwharf.plans.incremental.history import build_scd2_history
from starwharf.plans.incremental.restatements import MonthlySummary, changed_lines
from starwharf.plans.silver.clean import clean_orders
from starwharf.schemas import GEOGRAPHY
from starwharf.sources.star import StarSchema
from tests.support import (
    LATE_SHIPMENT,
    get_parquet_mtimes,
    write_dataset,
    line,
    make_feed_message,
    raw_row,
    rows,
    star,
    table,
)


def test_merge_keeps_latest_valid_message_regardless_of_arrival_order(warehouse):
    orders = CurrentOrders(warehouse)
    orders.start_from(clean_orders(table("orders_raw", [raw_row(1), raw_row(2)])))
    first_batch = [
        make_feed_message(10, "2024-11-02", 1, sales="1"),
        make_feed_message(11, "2024-11-02", 2, sales="n/a"),
    ]
    second_batch = [
        make_feed_message(12, "2024-11-01", 1, sales="2"),
        make_feed_message(14, "2024-11-03", 3, sales="4"),
        make_feed_message(13, "2024-11-03", 3, sales="3"),
    ]
    for batch_id, messages in [
        (1, first_batch),
        (2, second_batch),
        (1, first_batch),
        (3, second_batch),
    ]:
        orders.merge(table("order_feed", messages), batch_id)

    actual = rows(orders.read(), "order_item_id", "sales", "feed_id")
    assert actual == [(1, 1, 10), (2, 100, None), (3, 4, 14)]
    assert rows(orders.rejected.read(), "feed_id", "reason") == [(11, "no_sales")]


def test_dimension_merge_continues_from_max_surrogate_key_and_is_idempotent(
    spark, warehouse, tmp_path
):
    members = [(1, "Retail"), (None, None), (1, None), (0, "Retail")]
    lines = [
        line(n, customer_id=c, customer_segment=s) for n, (c, s) in enumerate(members)
    ]
    data_dir = write_dataset(tmp_path / "data", order_lines=lines)
    for _ in range(2):
        merged = rows(
            queries.dim_customers_stable_merge(spark, data_dir, warehouse.root)
        )
        assert merged[3:] == [
            (7, None, None, False),
            (8, 0, "Retail", True),
            (9, 1, None, True),
        ]


def test_star_load_recovers_after_loading_only_one_dimension(warehouse):
    star_load.copy_star(star([line(1), line(2)]), warehouse)
    incoming = [
        line(2, sales=5, order_region="Coast"),
        line(3, sales=7, category_name=None, customer_segment=None),
        line(None),
    ]
    lines_df = table("order_lines", incoming)
    star_load.extend_dimension(lines_df, GEOGRAPHY, warehouse)

    fact_df = star_load.upsert_lines(lines_df, warehouse, batch_id=1)
    keys = rows(fact_df, "order_item_id", "customer_key", "product_key", "geo_key")
    assert keys == [(1, 1, 1, 1), (2, 1, 1, 5), (3, None, 4, 1)]
    report_df = get_revenue_by_region(StarSchema.at(warehouse.spark, warehouse.root))
    assert rows(report_df, "order_region", "total_sales") == [
        ("Coast", 5),
        ("North", 107),
    ]


def test_backfill_writes_only_missing_month_partitions(spark, warehouse, tmp_path):
    february = {"order_date": "2023-02-10", "sales": 7}
    lines = [line(2), line(1, **february), line(3, **february), line(None, **february)]
    data_dir = write_dataset(tmp_path / "data", order_lines=lines)
    backfill.partition_by_month(table("fact_lines", [line(1)]), warehouse)
    for _ in range(2):
        mtimes_before = get_parquet_mtimes(warehouse.root)
        actual = rows(queries.fact_month_backfill(spark, data_dir, warehouse.root))
        assert actual == [(2023, 1, 1, 100, False), (2023, 2, 1, 7, True)]
        assert mtimes_before.items() <= get_parquet_mtimes(warehouse.root).items()


def test_restated_line_is_retracted_from_previous_group_exactly_once(warehouse):
    existing_df = table(
        "fact_lines", [line(1, **LATE_SHIPMENT), line(2, shipping_mode=None)]
    )
    incoming_df = table(
        "order_lines", [line(1, order_date="2023-02-01", sales=30), line(None)]
    )
    summary = MonthlySummary(warehouse)
    summary.start_from(existing_df)
    for _ in range(2):
        summary.apply(existing_df, incoming_df, batch_id=1)
    assert rows(summary.read()) == [
        (2023, 1, "Road", 0, 0, 0, -1, -100),
        (2023, 1, None, 1, 100, 0, 0, 0),
        (2023, 2, "Road", 1, 30, 0, 1, 30),
    ]


def test_audit_lists_changed_columns():
    existing_df = table("fact_lines", [line(1, profit=None), line(2), line(3)])
    incoming_df = table(
        "order_lines",
        [line(1, profit=None), line(2, profit=None, sales=90, **LATE_SHIPMENT)],
    )
    actual = rows(changed_lines(existing_df, incoming_df))
    assert actual == [(2, "days_ship_real,sales,profit", -10, False, True)]


def test_scd2_history_tracks_most_frequent_value_per_day():
    segments_by_day = {1: "A", 2: "ABB", 3: "B", 4: "BA", 5: [None]}
    lines = [
        line(day, order_date=f"2023-01-0{day}", customer_segment=segment)
        for day, segments in segments_by_day.items()
        for segment in segments
    ]
    history_df = build_scd2_history(
        table("order_lines", lines), "customer_id", "customer_segment"
    )
    assert rows(history_df) == [
        (1, 1, "A", "2023-01-01", "2023-01-02", False),
        (1, 2, "B", "2023-01-02", "2023-01-04", False),
        (1, 3, "A", "2023-01-04", None, True),
    ]


def test_restart_with_different_batch_count_and_new_messages_loses_no_data(
    spark, tmp_path, monkeypatch
):
    feed = [
        make_feed_message(n, f"2024-11-0{n}", n, sales="1" if n > 1 else "n/a")
        for n in range(1, 9)
    ]
    output_dir = str(tmp_path / "out")
    original_merge = CurrentOrders.merge

    def merge_then_fail(orders, messages, batch_id):
        original_merge(orders, messages, batch_id)
        raise RuntimeError("made-up crash")

    data_dir = write_dataset(tmp_path / "first", order_feed=feed)
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="made-up crash"
    ):
        patch.setattr(CurrentOrders, "merge", merge_then_fail)
        queries.silver_incremental_upsert(spark, data_dir, output_dir, batches=4)

    data_dir = write_dataset(
        tmp_path / "grown", order_feed=[*feed, make_feed_message(9, "2024-11-01", 9)]
    )
    result_df = queries.silver_incremental_upsert(
        spark, data_dir, output_dir, batches=2
    )
    assert rows(result_df, "feed_id") == [(n,) for n in range(2, 10)]
    assert spark.read.parquet(f"{output_dir}/silver/rejected_messages").count() == 1


@pytest.fixture
def after_three_loads(spark, tmp_path):
    """Return a function that runs a job on one batch, then twice on another. Both restate line 1."""
    first_batch = [
        line(1, sales=30, order_date="2023-02-01", customer_id=5),
        line(3, sales=3),
    ]
    second_batch = [
        line(1, sales=7, order_date="2023-03-01", customer_id=4),
        line(4, sales=4),
    ]

    def run_loads(job):
        for name, lines in [
            ("a", first_batch),
            ("b", second_batch),
            ("again", second_batch[::-1]),
        ]:
            data_dir = write_dataset(
                tmp_path / name, order_lines=lines, fact_lines=map(line, (1, 2))
            )
            result_df = job(spark, data_dir, str(tmp_path / "out"))
        assert not list(tmp_path.rglob("batch_id=3"))
        return result_df

    return run_loads


def test_second_load_extends_dimension_exactly_once(after_three_loads):
    merged = rows(after_three_loads(queries.dim_customers_stable_merge))
    assert merged[4:] == [(8, 5, "Retail", True), (9, 4, "Retail", True)]


def test_second_load_upserts_fact_rows_exactly_once(after_three_loads):
    fact_df = after_three_loads(queries.star_incremental_load)
    expected = [(1, 9, 7), (2, 1, 100), (3, 1, 3), (4, 1, 4)]
    assert rows(fact_df, "order_item_id", "customer_key", "sales") == expected


def test_second_load_retracts_previous_restatement_from_summary(after_three_loads):
    assert rows(after_three_loads(queries.monthly_summary_maintenance)) == [
        (2023, 1, "Road", 3, 107, 0, 1, -93),
        (2023, 2, "Road", 0, 0, 0, 0, 0),
        (2023, 3, "Road", 1, 7, 0, 1, 7),
    ]
