"""Tests for measures under arbitrary groupings and filters, including time intelligence."""

from datetime import date, timedelta
from random import Random

import pandas as pd
import pytest

from starwharf.functions.measures import AMBER, GREEN, RED
from starwharf.plans.reporting import (
    cube,
    date_selections,
    pages,
    queries,
    slices,
    time_series,
)
from starwharf.plans.reporting.requests import evaluate_requests
from starwharf.plans.reporting.selection import evaluate
from starwharf.plans.silver.queries import delivery_status_counts
from tests.support import (
    LATE_SHIPMENT,
    assert_same_rows,
    write_dataset,
    line,
    rows,
    star,
    table,
)


@pytest.fixture(scope="module")
def sales():
    """Star schema where order 1 spans two regions, February is empty and a geo_key is unmatched."""
    return star(
        [
            line(1, order_date="2022-12-30", sales=10),
            line(2, order_date="2023-01-02", sales=20, geo_key=2, **LATE_SHIPMENT),
            line(3, order_date="2023-01-03", sales=40, order_id=2),
            line(
                4,
                order_date="2023-03-01",
                sales=80,
                order_id=3,
                geo_key=99,
                **LATE_SHIPMENT
            ),
        ]
    )


def test_totals_are_recomputed_and_unmatched_lines_group_under_null(sales):
    result = evaluate(
        sales, ["total_orders", "avg_order_value"], ["order_region"], totals=True
    )
    assert rows(result) == [
        ("North", 0, 2, 25),
        ("South", 0, 1, 20),
        (None, 0, 1, 80),
        (None, 1, 3, 50),
    ]


@pytest.mark.parametrize(
    ("where", "expected"),
    [
        ({"year": 2023}, 140),
        ({"market": ["WEST", None]}, 100),
        ({"market": None}, 80),
        ({"sales": lambda sales: sales < 30, "category_name": "Tents"}, 30),
        ({"market": []}, None),
    ],
)
def test_filters(sales, where, expected):
    assert rows(evaluate(sales, ["total_sales"], where=where)) == [(expected,)]


def test_empty_selection_has_late_rate_of_one_and_red_status(sales):
    result = evaluate(
        sales, ["on_time_rate", "late_rate", "status_colour"], where={"year": 1999}
    )
    assert rows(result) == [(None, 1, RED)]


@pytest.mark.parametrize(
    ("measures", "by", "complaint"),
    [
        (["turnover"], [], "turnover"),
        ([], [], "at least one"),
        (["total_sales"], ["planet"], "planet"),
        (["is_worst_region"], ["market"], "order_region"),
    ],
)
def test_invalid_request_raises_descriptive_error(sales, measures, by, complaint):
    with pytest.raises(ValueError, match=complaint):
        evaluate(sales, measures, by)


def test_time_measures_keep_attribute_filters_and_override_date_filters(sales):
    measures = ["total_sales", *date_selections.TIME_MEASURES]
    result = evaluate(
        sales, measures, where={"market": "EAST", "year": 2023, "month": 1}
    )
    assert rows(result) == [(40, 40, 10, 3, 25)]


def test_empty_period_still_has_time_measures(sales):
    measures = ["line_count", "total_sales", "sales_ytd", "sales_mom"]
    assert rows(evaluate(sales, measures, ["month"], {"year": 2023})) == [
        (1, 2, 60, 60, 5),
        (2, 0, None, 60, -1),
        (3, 1, 80, 140, None),
    ]


def test_period_with_only_null_measures_is_omitted(sales):
    result = evaluate(sales, ["sales_ytd"], ["year", "month"], {"market": None})
    assert rows(result) == [(2023, 3, 80)]


def test_status_colours_change_exactly_at_thresholds():
    late_counts_by_mode = {"a": 1, "b": 2, "c": 3}
    lines = [
        line(n, shipping_mode=mode, **(LATE_SHIPMENT if n < late_count else {}))
        for mode, late_count in late_counts_by_mode.items()
        for n in range(20)
    ]
    result = slices.build_status_matrix(
        star([*lines, line(99, shipping_mode="a", geo_key=2)])
    )
    assert rows(result) == [
        ("North", "a", 20, 0.95, GREEN),
        ("North", "b", 20, 0.9, AMBER),
        ("North", "c", 20, 0.85, RED),
        ("South", "a", 1, 1, GREEN),
        ("South", "b", 0, None, RED),
        ("South", "c", 0, None, RED),
    ]


@pytest.mark.parametrize(
    ("guard", "flagged"), [(0, ["Isles"]), (3, ["North", "South"]), (4, [])]
)
def test_low_volume_region_cannot_set_worst_rate_but_can_tie(guard, flagged):
    outcomes = [
        (1, {}),
        (1, {}),
        (1, LATE_SHIPMENT),
        (1, LATE_SHIPMENT),
        (2, {}),
        (2, LATE_SHIPMENT),
        (4, LATE_SHIPMENT),
    ]
    lines = [
        line(n, order_id=n, geo_key=key, **overrides)
        for n, (key, overrides) in enumerate(outcomes)
    ]
    result = slices.flag_worst_regions(star(lines), guard).where(
        "is_worst_region = 1 AND year IS NULL"
    )
    assert [region for (region,) in rows(result, "order_region")] == flagged


def test_on_time_reconciliation_differs_only_on_unmatched_lines(sales):
    result = rows(slices.reconcile_on_time(sales), "order_region", "agrees")
    assert result == [("North", True), ("South", True), (None, False)]


def test_year_to_date_carries_over_days_without_sales_and_resets_yearly(sales):
    assert rows(time_series.compute_year_to_date(sales, by=[]))[:6] == [
        ("2022-12-30", 10, 10),
        ("2022-12-31", None, 10),
        ("2023-01-01", None, None),
        ("2023-01-02", 20, 20),
        ("2023-01-03", 40, 60),
        ("2023-01-04", None, 60),
    ]


def test_month_over_month_uses_previous_calendar_month(sales):
    assert rows(time_series.compute_month_over_month(sales, by=[])) == [
        (2022, 12, 10, None, None),
        (2023, 1, 60, 10, 5),
        (2023, 2, None, 60, -1),
        (2023, 3, 80, None, None),
    ]


def test_rolling_mean_excludes_days_without_sales(sales):
    assert rows(time_series.compute_rolling_daily_mean(sales, by=[])) == [
        (2022, 12, 1, 10),
        (2023, 1, 3, 70 / 3),
        (2023, 2, 3, 70 / 3),
        (2023, 3, 3, 140 / 3),
    ]


def test_period_measures_match_reference_implementation():
    rng = Random(6)
    days = [date(2023, 10, 20) + timedelta(n) for n in range(200)]
    daily_sales = {
        day: rng.randint(1, 99) for day in [days[0], days[-1], *rng.sample(days, 150)]
    }

    def get_sales_between(start, end):
        return [amount for day, amount in daily_sales.items() if start <= day <= end]

    def subtract_months(day, months, *, keep_month_end):
        is_month_end = keep_month_end and pd.Timestamp(day).is_month_end
        offset = (
            pd.offsets.MonthEnd(months)
            if is_month_end
            else pd.DateOffset(months=months)
        )
        return (day - offset).date()

    def compute_expected(start, end):
        current = sum(get_sales_between(start, end))
        prior_start = subtract_months(start, 1, keep_month_end=False)
        prior = sum(
            get_sales_between(
                prior_start, subtract_months(end, 1, keep_month_end=start < end)
            )
        )
        rolling = get_sales_between(
            subtract_months(end, 3, keep_month_end=True) + timedelta(1), end
        )
        ytd = sum(get_sales_between(date(end.year, 1, 1), end))
        growth = (current - prior) / prior if prior else None
        return (
            current or None,
            ytd or None,
            prior or None,
            growth,
            sum(rolling) / len(rolling),
        )

    lines = [
        line(n, order_date=day, sales=sales)
        for n, (day, sales) in enumerate(daily_sales.items())
    ]
    ranges = {"winter": (date(2023, 12, 21), date(2024, 3, 20))}
    result = date_selections.compute_period_measures(
        star(lines), ranges=ranges
    ).collect()
    assert len(result) == 200 + 30 + 8 + 3 + 2 + 3 + 1
    assert_same_rows(
        result, [(*row[:3], *compute_expected(*row[1:3])) for row in result]
    )


@pytest.mark.parametrize("period", ["full_date", "month"])
def test_time_measures_for_non_contiguous_dates_match_reference_implementation(period):
    rng = Random(7)
    days = [date(2023, 10, 20) + timedelta(n) for n in range(200)]
    daily_sales = {day: rng.randint(1, 99) for day in days}
    month_ends = [
        date(2024, 2, 28),
        date(2024, 2, 29),
        date(2024, 3, 31),
        date(2024, 4, 30),
    ]
    selected_days = {*rng.sample(days, 90), *month_ends} - {
        date(2024, 3, 29),
        date(2024, 4, 29),
    }

    def subtract_months(day, months, to_month_end=False):
        offset = (
            pd.offsets.MonthEnd(months)
            if to_month_end
            else pd.DateOffset(months=months)
        )
        return (day - offset).date()

    def compute_expected(selection):
        end, prior_days = max(selection), {subtract_months(day, 1) for day in selection}
        for day in selection:
            if pd.Timestamp(day).is_month_end and day - timedelta(1) in selection:
                prior_days |= {
                    d
                    for d in days
                    if subtract_months(day, 1) <= d <= subtract_months(day, 1, True)
                }
        start = subtract_months(end, 3, pd.Timestamp(end).is_month_end)
        rolling = [daily_sales[day] for day in days if start < day <= end]
        ytd = sum(
            daily_sales[day] for day in days if day.year == end.year and day <= end
        )
        return (
            ytd,
            sum(daily_sales.get(day, 0) for day in prior_days) or None,
            sum(rolling) / len(rolling),
        )

    selections = {}
    for day in selected_days:
        selections.setdefault(day.month if period == "month" else day, set()).add(day)
    lines = [
        line(n, order_date=day, sales=sales)
        for n, (day, sales) in enumerate(daily_sales.items())
    ]
    measures = ["sales_ytd", "sales_last_month", "sales_rolling_avg"]
    result = evaluate(
        star(lines), measures, [period], {"full_date": sorted(selected_days)}
    )
    assert_same_rows(
        result.collect(), [(key, *compute_expected(s)) for key, s in selections.items()]
    )


def test_daily_grouping_supports_ancient_dates():
    model = star([line(1, order_date="1523-01-05", sales=1), line(2)])
    result = evaluate(model, ["sales_ytd"], ["full_date"]).groupBy("sales_ytd").count()
    assert rows(result) == [(1, 361), (100, 1)]


def test_period_measures_include_every_day_since_ancient_date():
    model = star([line(1, order_date="1523-01-05", sales=1), line(2)])
    result = date_selections.compute_period_measures(model, ["day"], [])
    summary = result.selectExpr("count(*)", "sum(total_sales)", "count(sales_ytd)")
    assert rows(summary) == [((date(2023, 1, 5) - date(1523, 1, 5)).days + 1, 101, 362)]


def test_date_ranges_are_clamped_to_fact_table_dates(sales):
    ranges = [
        (1, "2023-01-01", "2023-01-31"),
        (2, None, None),
        (3, "2023-02-02", "2023-02-01"),
    ]
    result = date_selections.compute_date_range_measures(
        sales, table("report_periods", ranges)
    )
    assert rows(result) == [
        (1, "2023-01-01", "2023-01-31", 60, 60, 10, 5, 70 / 3),
        (2, "2022-12-30", "2023-03-01", 150, 140, 70, 8 / 7, 37.5),
        (3, *[None] * 7),
    ]


def test_on_time_and_late_counts_override_is_late_filter_context(sales):
    measures = ["line_count", "on_time_orders", "late_orders", "on_time_rate"]
    late_in_2023 = {"is_late": True, "year": 2023}
    assert rows(evaluate(sales, measures, where=late_in_2023)) == [(2, 1, 2, 0.5)]
    assert rows(evaluate(sales, measures, ["market"], late_in_2023)) == [
        ("EAST", 0, 1, 0, None),
        ("WEST", 1, 0, 1, 0),
        (None, 1, 0, 1, 0),
    ]
    assert rows(
        evaluate(sales, measures, ["is_late"], {"year": 2023}, totals=True)
    ) == [
        (False, 0, 1, 1, 2, 1),
        (True, 0, 2, 1, 2, 0.5),
        (None, 1, 3, 1, 2, 1 / 3),
    ]


def test_empty_selection_returns_grand_total_row(sales):
    result = evaluate(
        sales, ["line_count", "total_sales"], ["market"], {"year": 1999}, totals=True
    )
    assert rows(result) == [(None, 1, 0, None)]


def test_profit_margin_can_be_both_grouping_key_and_measure(sales):
    result = evaluate(sales, ["profit_margin"], ["profit_margin"])
    assert (result.columns, rows(result)) == (
        ["line_profit_margin", "profit_margin"],
        [(0.1, 0.24)],
    )


def test_scorecard_flags_worst_region_per_year(spark, tmp_path):
    late_counts = {1: 10, 2: 20, 4: 5}
    lines = [
        line(
            200 * key + n,
            order_id=200 * key + n,
            geo_key=key,
            **(LATE_SHIPMENT if n < late_counts[key] else {})
        )
        for key, order_count in [(1, 101), (2, 101), (4, 5)]
        for n in range(order_count)
    ]
    result = queries.measures_for_any_selection(
        spark, write_dataset(tmp_path, fact_lines=lines)
    )
    assert rows(
        result, "request", "year", "order_region", "total_orders", "is_worst_region"
    ) == [
        ("scorecard", 2023, "Isles", 5, 0),
        ("scorecard", 2023, "North", 101, 0),
        ("scorecard", 2023, "South", 101, 1),
        ("scorecard", 2023, None, 207, 0),
        ("scorecard", None, None, 207, 0),
        ("weekend_losses", None, None, 0, None),
    ]


def test_requests_return_results_or_error_message(sales):
    market_filters = [("market", ["EAST", None, "WEST"]), ("market", ["EAST", None])]
    requests = [
        (
            1,
            ["total_sales", "total_sales"],
            ["market"],
            market_filters,
            "2023-01-01",
            None,
        ),
        (2, ["status_colour"], [], [("sales", ["10.00"])], None, None),
        (3, ["total_sales"], ["planet"], [], None, None),
    ]
    assert rows(evaluate_requests(sales, table("report_requests", requests))) == [
        (1, '["EAST"]', "total_sales", 40, None),
        (1, "[]", "total_sales", 120, None),
        (1, "[null]", "total_sales", 80, None),
        (2, "[]", "status_colour", None, GREEN),
        (3, None, None, None, "The star has no column named planet."),
    ]


def test_core_measures_by_slice(sales):
    result = slices.core_measures(sales).where("slice_name IN ('market', 'total')")
    assert rows(result) == [
        ("market", "EAST", 50, 18, 2, 2, 0.36, 25),
        ("market", "WEST", 20, 9, 1, 1, 0.45, 20),
        ("market", None, 80, 9, 1, 1, 0.1125, 80),
        ("total", None, 150, 36, 3, 4, 0.24, 50),
    ]


def test_delivery_measures_by_slice(sales):
    result = slices.compute_delivery_measures(sales).where(
        "slice_name IN ('market', 'total')"
    )
    assert rows(result) == [
        ("market", "EAST", 2, 0, 1, 0, 0, 7),
        ("market", "WEST", 0, 1, 0, 1, 0, 6),
        ("market", None, 0, 1, 0, 1, 0, 0),
        ("total", None, 2, 2, 0.5, 0.5, 0, 5),
    ]


@pytest.mark.usefixtures("no_broadcast")
def test_delivery_measures_preaggregated_by_customer_weight_lines_equally():
    lines = [
        *[line(n, customer_key=2, late_delivery_risk=1) for n in (1, 2, 3)],
        line(4, customer_key=3, shipping_date="2023-01-12", **LATE_SHIPMENT),
        line(5, customer_key=None, late_delivery_risk=None),
        line(6, customer_key=99, late_delivery_risk=None, **LATE_SHIPMENT),
    ]
    assert rows(
        slices.compute_delivery_measures(star(lines), ["customer_segment"])
    ) == [
        ("customer_segment", "Trade", 3, 1, 0.75, 0.25, 0.75, 4),
        ("customer_segment", None, 1, 1, 0.5, 0.5, None, 3),
        ("total", None, 4, 2, 4 / 6, 2 / 6, 0.75, 22 / 6),
    ]


def test_cube_counts_distinct_orders_at_every_level(sales):
    summary = cube.summary_cube(sales, ["year", "order_region"])
    result = rows(summary, "order_region", "total_sales", "total_orders")
    assert {row[1:] for row in result if row[0] == "North"} == {
        (10, 1),
        (40, 1),
        (50, 2),
    }
    assert {row[1:] for row in result if row[1] > 50} == {(80, 1), (140, 3), (150, 3)}


def test_executive_page(sales):
    assert rows(pages.build_executive_page(sales)) == [
        ("card", "profit_margin", 0.24),
        ("card", "total_orders", 3),
        ("card", "total_profit", 36),
        ("card", "total_sales", 150),
        ("profit_by_category", "Tents", 36),
        ("sales_by_region", "North", 50),
        ("sales_by_region", "South", 20),
        ("sales_by_region", None, 80),
        ("sales_by_year", "2022", 10),
        ("sales_by_year", "2023", 140),
    ]


def test_delivery_page(sales):
    assert rows(pages.build_delivery_page(sales)) == [
        ("card", "avg_delivery_days", 5),
        ("card", "late_orders", 2),
        ("card", "on_time_rate", 0.5),
        ("late_by_mode", "Road", 0.5),
        ("on_time_by_region", "North", 1),
        ("on_time_by_region", "South", 0),
        ("on_time_by_region", None, 0),
    ]


def test_customer_product_page():
    lines = [
        line(1),
        line(2, product_key=2, profit=1),
        line(3, product_key=9, customer_key=9),
    ]
    assert rows(pages.build_customer_product_page(star(lines), top=2)) == [
        ("segments", "Retail", 200, 10, 2, 1, 200),
        ("segments", None, 100, 9, 1, 1, 100),
        ("top_products", "Dome", 100, 9, 1, 1, 100),
        ("top_products", None, 100, 9, 1, 1, 100),
    ]


def test_export_keeps_lines_with_unmatched_dimension_keys(warehouse):
    lines = [
        line(1),
        line(2, customer_key=None, product_key=9, geo_key=9, **LATE_SHIPMENT),
    ]
    attributes = (1, "Retail", "Dome", "Tents", "Camping", "EAST", "North", "Aland")
    assert rows(pages.export_model(star(lines), warehouse)) == [
        (1, 1, 20230105, *attributes, "Road", 1, 100, 9, 3, False),
        (2, 1, 20230105, *[None] * 8, "Road", 1, 100, 9, 3, True),
    ]


def test_delivery_status_counts_include_nulls(spark, tmp_path):
    lines = [line(1), line(2), line(3, delivery_status=None)]
    result = delivery_status_counts(spark, write_dataset(tmp_path, order_lines=lines))
    assert [row[:2] for row in rows(result)] == [("Delivered", 2), (None, 1)]
