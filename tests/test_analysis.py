"""Tests for the business analyses, using small inputs with hand-calculated results."""

import math

import pytest

from starwharf.plans.analysis import customers, delivery, products, revenue
from tests.support import (
    LATE_SHIPMENT,
    assert_same_rows,
    line,
    collect_in_order,
    rows,
    star,
)


def build_star_from_lines(*overrides):
    """Build a star schema with one fact row per override dict, each in its own order by default."""
    return star(
        [line(n, **{"order_id": n, **values}) for n, values in enumerate(overrides)]
    )


def build_star_from_daily_sales(daily_sales):
    return build_star_from_lines(
        *[{"order_date": day, "sales": sales} for day, sales in daily_sales.items()]
    )


def test_regions_aggregate_across_markets_and_exclude_unmatched_lines():
    star_schema = build_star_from_lines(
        {"geo_key": 1, "sales": 0.25, "profit": 45},
        {
            "geo_key": 3,
            "sales": 0.25,
            "order_item_total": 900,
            "late_delivery_risk": None,
        },
        {"geo_key": 2, "profit": None, "late_delivery_risk": 1, **LATE_SHIPMENT},
        {"geo_key": 99},
        {"geo_key": None},
    )
    assert collect_in_order(revenue.get_revenue_by_region(star_schema)) == [
        ("South", 100, None, None),
        ("North", 1, 54, 25.5),
    ]
    assert collect_in_order(delivery.on_time_by_region(star_schema)) == [
        ("South", 1, 0, 100),
        ("North", 2, 100, 0),
    ]


def test_cumulative_revenue_share_ranks_null_region_last_on_ties():
    shares_df = revenue.compute_revenue_shares(
        build_star_from_lines({"geo_key": 99}, {"geo_key": 2}, {"sales": 200})
    )
    assert rows(shares_df, "sales_rank", "order_region", "cumulative_share") == [
        (1, "North", 0.5),
        (2, "South", 0.75),
        (3, None, 1),
    ]


def test_margin_spread_excludes_regions_with_null_margin():
    star_schema = build_star_from_lines(
        {"profit": 25}, {"geo_key": 2, "profit": -50}, {"geo_key": 4, "sales": 0}
    )
    assert rows(revenue.margin_spread(star_schema)) == [
        (2, "South", -0.5, "North", 0.25, 0.75)
    ]


def test_moving_average_skips_empty_months_and_uses_unrounded_sums():
    star_schema = build_star_from_daily_sales(
        {"2022-11-01": 0.5, "2023-02-01": 0.4, "2023-03-01": 9, "2023-04-01": 20}
    )
    assert collect_in_order(revenue.compute_monthly_moving_average(star_schema)) == [
        (2022, 11, 1, 1),
        (2023, 2, 0, 0),
        (2023, 3, 9, 3),
        (2023, 4, 20, 10),
    ]
    assert collect_in_order(revenue.monthly_sales(star_schema))[:2] == [
        (2022, 11, "Nov", 1),
        (2023, 2, "Feb", 0),
    ]


def test_yearly_sales_and_date_gaps_include_days_without_sales():
    star_schema = build_star_from_daily_sales(
        {"2023-12-30": 4, "2023-12-31": 6, "2025-01-01": 7}
    )
    assert rows(revenue.get_yearly_sales(star_schema)) == [
        (2023, 10, 2, False, 5),
        (2024, None, 366, True, None),
        (2025, 7, 1, False, 7),
    ]
    assert rows(revenue.find_date_gaps(star_schema)) == [
        ("2024-01-01", "2024-12-31", 366)
    ]


def test_lateness_by_mode_includes_all_lines_and_sorts_by_late_rate_descending():
    star_schema = build_star_from_lines(
        {"geo_key": None},
        {"shipping_date": None},
        {"shipping_mode": None, **LATE_SHIPMENT},
    )
    assert collect_in_order(delivery.lateness_by_mode(star_schema)) == [
        (None, 1, 3, 100),
        ("Road", 2, 1.5, 0),
    ]


def test_order_is_late_if_any_line_is_late():
    star_schema = build_star_from_lines(
        {"order_id": 9}, {"order_id": 9, **LATE_SHIPMENT}, LATE_SHIPMENT, {}, {}
    )
    assert rows(delivery.whole_order_on_time_by_region(star_schema)) == [
        ("North", 4, 1, 1, 0.5, 0.6)
    ]


def test_lane_review_flag_requires_sufficient_sample_size():
    star_schema = build_star_from_lines(
        *[{}] * 60,
        *[{"geo_key": 2, **LATE_SHIPMENT}] * 20,
        {"geo_key": 4, **LATE_SHIPMENT}
    )
    assert rows(
        delivery.lane_review(star_schema), "order_country", "late_rate", "needs_review"
    ) == [
        ("Aland", 0, False),
        ("Beland", 1, True),
        ("Deland", 1, False),
    ]


def test_regional_lateness_adjusts_for_shipping_mode_mix():
    late_air = {"shipping_mode": "Air", **LATE_SHIPMENT}
    star_schema = build_star_from_lines(
        late_air,
        late_air,
        LATE_SHIPMENT,
        {},
        {"geo_key": 2, **LATE_SHIPMENT},
        {"geo_key": 2},
    )
    assert rows(delivery.mix_adjusted_lateness(star_schema)) == [
        ("North", 4, 3, 3, 1, 0, False),
        ("South", 2, 1, 1, 1, 0, False),
    ]


def test_promise_calibration_uses_discrete_percentiles():
    star_schema = build_star_from_lines(
        *[{"days_ship_real": days} for days in [*range(1, 11), None]]
    )
    assert rows(delivery.promise_calibration(star_schema)) == [
        ("Road", 4, 10, 0.4, 5, 9, 10)
    ]


def test_lateness_trend_requires_two_dates():
    trend_df = delivery.lateness_trend(
        build_star_from_lines(
            {}, {"order_date": "2023-01-07", **LATE_SHIPMENT}, {"geo_key": 2}
        )
    )
    assert rows(trend_df, "late_rate_change_per_year") == [(365.25 / 2,), (None,)]


def test_backlog_counts_lines_from_order_date_until_shipping_date():
    star_schema = build_star_from_lines(
        {"shipping_date": "2023-01-07", "sales": 1},
        {"order_date": "2023-01-06", "shipping_date": None, "sales": 10},
        {"order_date": "2023-01-08", "shipping_date": "2023-01-02"},
    )
    assert rows(delivery.open_backlog(star_schema.fact).drop("shipping_mode")) == [
        ("2023-01-05", 1, 1),
        ("2023-01-06", 2, 11),
        ("2023-01-07", 1, 10),
        ("2023-01-08", 1, 10),
    ]


def test_products_rank_by_profit():
    star_schema = build_star_from_lines(
        {"profit": 10},
        {"product_key": 2, "profit": 10.4},
        {"product_key": 3, "profit": None},
    )
    assert collect_in_order(products.top_by_profit(star_schema, 2), "product_name") == [
        ("Oar",),
        ("Dome",),
    ]
    expected_gap = ("Kettle", 10.4, "Dome", 10, None, None, 0.04, None)
    assert_same_rows(rows(products.leader_gap(star_schema)), [expected_gap])
    ranks = rows(products.category_ranking(star_schema), "profit_rank", "category_name")
    assert ranks == [(1, "Pots"), (2, "Tents"), (None, "Boats")]


def test_weekly_demand_includes_zero_demand_weeks_through_end_of_dataset():
    star_schema = build_star_from_lines(
        {"order_date": "2022-12-01", "product_key": None},
        {"order_date": "2023-01-08", "quantity": 6},
        {"order_date": "2023-01-16", "quantity": 6},
        {"order_date": "2023-01-23", "product_key": None},
    )
    expected = (1, 4, 2, 12, 3, math.sqrt(12), 6, "2023-01-02")
    assert_same_rows(rows(products.weekly_demand(star_schema)), [expected])


def test_discounts_are_bucketed_into_five_percent_bands():
    star_schema = build_star_from_lines(
        *[{"sales": 0.6, "discount": d} for d in [-1, 0.02, 0.03, 0.09, 9, None]]
    )
    bands = rows(
        products.margin_by_discount(star_schema), "discount_band", "line_count"
    )
    assert bands == [(0, 2), (5, 1), (15, 1), (100, 1), (None, 1)]


def test_loss_outliers_are_strictly_below_lower_iqr_bound():
    star_schema = build_star_from_lines(
        *[{"profit": profit} for profit in [-5.01, -5, *[1] * 5, *[3] * 5]]
    )
    assert rows(products.find_loss_outliers(star_schema)) == [(0, 1, 100, -5.01, 1, 3)]


def test_multi_segment_order_is_counted_in_each_segment():
    star_schema = build_star_from_lines(
        {"order_id": 5}, {"order_id": 5, "customer_key": 2}, {"sales": 2.01}
    )
    assert collect_in_order(customers.value_by_segment(star_schema)) == [
        ("Retail", 2, 102, 51.01),
        ("Trade", 1, 100, 100),
    ]


def test_segment_comparison_uses_welch_t_statistic():
    trade_lines = [{"customer_key": 2, "sales": sales} for sales in (10, 18)]
    (actual,) = rows(
        customers.compare_segments(
            build_star_from_lines({"sales": 1}, {"sales": 7}, *trade_lines)
        )
    )
    assert actual == ("Retail", "Trade", 2, 2, 4, 14, pytest.approx(-2))


def test_profit_concentration_groups_by_customer_id_and_share_exceeds_one_with_losses():
    profits = {1: 20, 3: 10, 2: -10, 7: 500}
    star_schema = build_star_from_lines(
        *[{"customer_key": key, "profit": profit} for key, profit in profits.items()]
    )
    assert rows(customers.profit_concentration(star_schema)) == [
        (1, 2, 30, 1, 30, 1.5),
        (2, 1, -10, 2, 20, 1),
    ]
