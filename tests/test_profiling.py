"""Test exact profiles on known rows, and approximate profiles against exact results."""

import numpy as np
import pytest

from starwharf.functions.duckdb_sql import is_present
from starwharf.plans.profiling import approximate, exact, queries
from starwharf.plans.profiling.duckdb_sql import CELLS, MEASURE_CELLS
from tests.support import create_dataframe, collect_in_order, rows, run_sql


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.1")


def is_close(estimate, truth):
    return abs(estimate - truth) <= max(0.05 * truth, 2)


def test_inferred_type_fits_every_value():
    raw_df = create_dataframe(
        "a string, b string, c string, `d, e.f` string",
        [
            (" 007\t", "1", "1", None),
            ("nan", "9" * 20, "1,5", " "),
            ("-2", "1e400", "2.", "nan"),
        ],
    )
    assert rows(exact.column_types(raw_df)) == [
        ("a", 1, 2, 2, 2, "integer"),
        ("b", 2, 3, 1, 3, "number"),
        ("c", 3, 3, 1, 2, "text"),
        ("d, e.f", 4, 0, 0, 0, "empty"),
    ]


def test_columns_are_sorted_by_missing_count_descending():
    raw_df = create_dataframe(
        "full string, z string, a string, void string", [("x", "", "nan", None), "xyz "]
    )
    actual = collect_in_order(exact.missing_values(raw_df, top=2))
    assert actual == [("void", 2, 100, True), ("a", 1, 50, False)]


def test_duplicate_detection_normalizes_only_missing_values():
    records = [
        ("7", None),
        ("7", "nan"),
        ("7", ""),
        ("007", None),
        (None, "1"),
        ("", "2"),
    ]
    raw_df = create_dataframe("order_item_id string, order_id string", records)
    assert rows(exact.duplicates(raw_df)) == [(6, 2, 2, 3, 3)]


def test_numeric_summary_interpolates_quartiles_and_skips_absent_columns():
    records = [
        ("1", "0.285", "x"),
        ("2", None, None),
        ("4", "", None),
        ("10", "1,0", None),
    ]
    raw_df = create_dataframe(
        "sales string, order_item_total string, order_item_quantity string", records
    )
    assert rows(exact.numeric_summary(raw_df)) == [
        ("order_item_quantity", 0, *[None] * 7),
        ("order_item_total", 1, 0.29, None, 0.29, 0.29, 0.29, 0.29, 0.29),
        ("sales", 4, 4.25, 4.03, 1, 1.75, 3, 5.5, 10),
    ]


def test_approximate_cardinalities_are_within_tolerance(spark, data_dir):
    non_missing_filter = f"FILTER ({is_present('cell')})"
    _, expected = run_sql(
        data_dir,
        f"SELECT column_name, count(*) {non_missing_filter}, count(DISTINCT cell) {non_missing_filter} FROM {CELLS} GROUP BY 1",
    )
    actual = rows(queries.approx_column_cardinality(spark, data_dir))
    assert [row[:2] for row in actual] == [row[:2] for row in sorted(expected)]
    assert all(
        is_close(row[2], expected_row[2])
        for row, expected_row in zip(actual, sorted(expected))
    )
    assert ("product_description", 0, 0) in actual


def test_approximate_quartiles_are_input_values_within_rank_tolerance(spark, data_dir):
    sql = f"SELECT column_name, list(x ORDER BY x) FROM {MEASURE_CELLS} WHERE x NOTNULL GROUP BY 1"
    values_by_column = {
        name: np.array(values, dtype=float)
        for name, values in run_sql(data_dir, sql)[1]
    }
    actual = rows(queries.approx_numeric_quartiles(spark, data_dir))
    assert len(actual) == len(exact.KEY_MEASURES)
    for name, count, min_value, *quartiles, max_value in actual:
        values, rank_tolerance = values_by_column[name], 0.001 * count + 1
        assert (count, min_value, max_value) == (len(values), values[0], values[-1])
        for probability, value in zip([0.25, 0.5, 0.75], quartiles):
            ranks = np.flatnonzero(values == value) + 1
            assert abs(ranks - probability * count).min() <= rank_tolerance


def test_finds_heavy_hitters_among_many_rare_keys(spark):
    key_expr = """CASE WHEN id % 3 = 0 THEN 'third' WHEN id % 300 IN (1, 2, 4) THEN 'one percent'
        WHEN id % 300 = 5 THEN 'too light' WHEN id % 30 = 7 THEN 'nan' WHEN id % 30 = 8 THEN NULL
        ELSE string(id) END AS order_id"""
    actual = rows(
        approximate.find_heavy_hitters(spark.range(90_000).selectExpr(key_expr))
    )
    assert [row[1] for row in actual] == ["one percent", "third"]
    assert [row[2] for row in actual] == pytest.approx([900, 30_000], abs=450)


def test_sketch_rollup_distinct_counts_are_within_tolerance(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    sql = """
        SELECT DISTINCT order_region, year(order_date), month(order_date), count(*) OVER own,
            count(DISTINCT order_id) OVER own, count(DISTINCT customer_id) OVER own,
            count(DISTINCT order_id) OVER so_far, count(DISTINCT customer_id) OVER so_far
        FROM order_lines
        WINDOW own AS (PARTITION BY order_region, year(order_date), month(order_date)),
            so_far AS (PARTITION BY order_region, year(order_date) ORDER BY month(order_date))
    """
    expected = {row[:4]: row[4:] for row in run_sql(data_dir, sql)[1]}
    actual = {
        row[:4]: row[4:]
        for row in rows(queries.approx_distinct_rollup(spark, data_dir))
    }
    assert actual.keys() == expected.keys()
    assert all(all(map(is_close, actual[group], expected[group])) for group in expected)
