"""Tests for streaming jobs, covering late data, redelivery and crash recovery."""

import pytest
from pyspark.errors import StreamingQueryException

from starwharf.catalog import JOBS
from starwharf.sources import exports
from starwharf.sources.inbox import split_by_arrival_date, create_file_stream_reader
from starwharf.streaming.fulfilment import OrderProgress, OverdueLines
from starwharf.streaming.landing import ExportLanding, FeedDedup
from starwharf.streaming.monitors import DailySales, FeedQuality, RegionOnTime
from tests.support import (
    LATE_SHIPMENT,
    DEFAULT_DIMENSION_ROWS,
    assert_matches_sql,
    csv_bytes,
    write_dataset,
    line,
    make_feed_message,
    raw_row,
    rows,
    get_reference_sql,
    table,
    write_files,
)

UNSHIPPED = {"shipping_date_dateorders": None}


def feed(*batches):
    return [table("order_feed", messages) for messages in batches]


def region_on_time(warehouse):
    return RegionOnTime(
        warehouse, table("dim_geography", DEFAULT_DIMENSION_ROWS["dim_geography"])
    )


def inject_crash_before_commit(job):
    """Patch the job to fail after writing a batch but before Spark commits it."""
    write_batch = job.write_batch

    def write_then_fail(batch_df, batch_id):
        write_batch(batch_df, batch_id)
        raise RuntimeError("made-up crash")

    job.write_batch = write_then_fail
    return job


@pytest.mark.parametrize(
    ("days", "sizes"),
    [([1, 2, 3, 6, None], [2, 1, 2]), ([4], [0, 0, 1]), ([None], [0, 0, 1])],
)
def test_every_row_arrives_in_exactly_one_batch(days, sizes):
    lines = table(
        "fact_lines", [line(1, shipping_date=day and f"2023-01-0{day}") for day in days]
    )
    assert [
        batch.count() for batch in split_by_arrival_date(lines, "shipping_date", 3)
    ] == sizes


def test_daily_sales_counts_retried_batch_once_and_includes_late_data(warehouse):
    batches = [
        table(
            "order_lines",
            [line(1), line(2, order_date="2024-06-01", market=None, profit=None)],
        ),
        table("order_lines", [line(3, **LATE_SHIPMENT)]),
    ]
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        inject_crash_before_commit(DailySales(warehouse)).replay(batches)
    assert rows(DailySales(warehouse).replay(batches)) == [
        ("2023-01-05", "EAST", 2, 200, 18, 2, 1),
        ("2024-06-01", None, 1, 100, None, 1, 0),
    ]


def test_running_query_processes_new_files(spark, warehouse, tmp_path):
    inbox = str(tmp_path / "in")
    lines = table("order_lines", [line(1)])
    job = DailySales(warehouse)
    lines.write.parquet(inbox)
    query = job.start(
        create_file_stream_reader(spark, lines.schema).parquet(inbox),
        every="100 milliseconds",
    )
    try:
        query.processAllAvailable()
        lines.write.mode("append").parquet(inbox)
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows(job.read(), "line_count") == [(2,)]


def test_exports_are_ingested_exactly_once_regardless_of_size(
    spark, warehouse, tmp_path
):
    inbox = write_files(
        tmp_path / "in", {"a.csv": csv_bytes([raw_row(1)]) + b"too,short\n"}
    )

    def create_stream():
        return exports.stream_new_files(spark, inbox)

    with pytest.raises(StreamingQueryException, match="made-up crash"):
        inject_crash_before_commit(ExportLanding(warehouse)).catch_up(create_stream())
    large_csv = csv_bytes(raw_row(n, order_id=str(n % 7)) for n in range(50))
    write_files(tmp_path / "in", {"b [50%].csv": large_csv})
    job = ExportLanding(warehouse, large_file_bytes=2000)
    job.catch_up(create_stream())
    assert rows(job.read()) == [("a.csv", 1, 1, 1), ("b [50%].csv", 50, 0, 7)]


def test_redelivered_messages_are_deduplicated_regardless_of_delay(warehouse):
    oldest, middle, newest = (
        make_feed_message(n, f"202{n}-01-01", 1) for n in (1, 2, 5)
    )
    result = FeedDedup(warehouse).replay(
        feed([oldest, oldest, newest], [], [oldest, middle, newest])
    )
    assert rows(result, "feed_id") == [(1,), (2,), (5,)]


def test_order_progress_uses_latest_version_of_each_line(warehouse):
    batches = feed(
        [
            make_feed_message(2, "2023-01-08", 1, sales="5"),
            make_feed_message(3, "2023-01-05", 2, **UNSHIPPED),
        ],
        [
            make_feed_message(1, "2023-01-05", 1, **UNSHIPPED),
            make_feed_message(5, "2023-01-09", None),
        ],
        [make_feed_message(4, "2023-01-05", 2, days_for_shipping_real="9")],
    )
    job = OrderProgress(warehouse)
    assert rows(job.replay(batches[:2])) == [
        (1, 2, 1, 0, 105, "2023-01-08 00:00:00", False)
    ]
    assert rows(job.replay(batches)) == [(1, 2, 2, 1, 105, "2023-01-08 00:00:00", True)]


def test_overdue_alert_fires_on_timeout_and_is_retracted_by_late_message(warehouse):
    batches = feed(
        [make_feed_message(n, "2023-01-09", n, **UNSHIPPED) for n in (1, 2)],
        [make_feed_message(3, "2023-01-10", None)],
        [make_feed_message(4, "2023-01-09", 1), make_feed_message(5, "2023-01-10", 2)],
    )
    job = OverdueLines(warehouse)
    assert rows(job.replay(batches[:1])) == []
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        inject_crash_before_commit(OverdueLines(warehouse)).replay(batches[:2])
    assert rows(job.read()) == [(1, "2023-01-09", None), (2, "2023-01-09", None)]
    assert rows(job.replay(batches)) == [(2, "2023-01-09", "2023-01-10")]


def test_line_falls_in_four_monday_aligned_sliding_windows(warehouse):
    job = region_on_time(warehouse)
    sunday = line(1, order_date="2023-01-29")
    monday = line(2, order_date="2023-01-30", **LATE_SHIPMENT)
    result = job.replay([table("fact_lines", [monday]), table("fact_lines", [sunday])])
    assert rows(result, "window_start", "on_time_rate") == [
        ("2023-01-02", 1),
        ("2023-01-09", 0.5),
        ("2023-01-16", 0.5),
        ("2023-01-23", 0.5),
        ("2023-01-30", 0),
    ]


def test_empty_input_dir_produces_no_rows(spark, warehouse, tmp_path):
    job = ExportLanding(warehouse)
    job.catch_up(exports.stream_new_files(spark, write_files(tmp_path / "in", {})))
    assert rows(job.read()) == []


def test_restart_with_different_batch_boundaries_and_new_rows_counts_each_row_once(
    warehouse,
):
    lines = [line(n, shipping_date=f"2023-01-0{n}") for n in range(1, 9)]
    initial_batches = split_by_arrival_date(
        table("order_lines", lines), "shipping_date", 4
    )
    DailySales(warehouse).replay(initial_batches[:1])
    all_lines = [
        *lines,
        line(9, shipping_date="2023-01-01"),
        line(None, shipping_date=None),
    ]
    restart_batches = split_by_arrival_date(
        table("order_lines", all_lines), "shipping_date", 2
    )
    assert rows(DailySales(warehouse).replay(restart_batches), "line_count") == [(10,)]


@pytest.mark.parametrize(
    ("name", "make_job", "source", "arrival"),
    [
        ("stream_feed_dedup", FeedDedup, "order_feed", "received_at"),
        ("stream_order_progress", OrderProgress, "order_feed", "received_at"),
        ("stream_overdue_lines", OverdueLines, "order_feed", "received_at"),
        ("stream_region_on_time", region_on_time, "fact_lines", "shipping_date"),
    ],
)
def test_job_resumed_with_new_rows_matches_reference_sql(
    spark, warehouse, tmp_path, monkeypatch, name, make_job, source, arrival
):
    # Use Spark's default checkpoint handling, as on a cluster.
    monkeypatch.setattr(
        "starwharf.streaming.job.is_single_machine", lambda spark: False
    )

    def make_record(n, day):
        if source == "fact_lines":
            return line(n, shipping_date=day, geo_key=n % 3, days_ship_real=n)
        return make_feed_message(
            n, day, n % 5, order_id=str(n % 2), **(UNSHIPPED if n % 3 else {})
        )

    initial_records = [make_record(n, f"2023-01-{5 + n:02}") for n in range(1, 9)]
    make_job(warehouse).replay(
        split_by_arrival_date(table(source, initial_records), arrival, 4)[:1]
    )
    all_records = [
        *initial_records,
        make_record(9, "2023-01-05"),
        make_record(10, "2023-01-20"),
    ]
    data_dir = write_dataset(tmp_path / "data", **{source: all_records})
    assert_matches_sql(
        JOBS[name](spark, data_dir, warehouse.root), data_dir, get_reference_sql(name)
    )


def test_feed_quality_counts_redeliveries_after_restart(warehouse):
    valid = make_feed_message(1, "2023-01-02", 1)
    delayed = make_feed_message(
        2, "2023-01-01", None, received_at="2023-01-02 00:00:01", sales="1,5"
    )
    FeedQuality(warehouse).replay(feed([valid]))
    result = FeedQuality(warehouse).replay(feed([valid, valid], [delayed]))
    assert rows(result) == [("2023-01-02", 3, 1, 86_401, 0, 1, 0, 1, 2)]


def test_skips_writing_lines_never_overdue_or_watched(warehouse):
    job = OverdueLines(warehouse)
    shipped = [make_feed_message(n, "2023-01-06", n) for n in range(1, 20)]
    job.replay(feed([make_feed_message(0, "2023-01-05", 1, **UNSHIPPED)], shipped))
    assert rows(job.watched.read_batch(1), "order_item_id") == [(1,)]
    assert job.watched.read().isEmpty() and job.alerts.read_batch(1).isEmpty()
