"""Test each distributed operator against a simple reference implementation on skewed data."""

from collections import Counter
from itertools import accumulate, combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    desc,
    grouping_id,
    spark_partition_id,
    struct,
)

from starwharf.operators import rollup, sizing
from starwharf.operators.calendar import calendar, fill_missing_periods
from starwharf.operators.components import find_connected_components
from starwharf.operators.dedup import deduplicate_by_key, flag_first_per_key
from starwharf.operators.joins import (
    find_hot_keys,
    join_null_safe,
    join_lookups,
    salted_join,
)
from starwharf.operators.quantiles import (
    cumulative_value_counts,
    interpolated_quantile,
    quantile,
)
from starwharf.operators.reshape import unpivot_columns, fill_missing_labels
from starwharf.operators.rollup import aggregate_grouping_sets
from starwharf.operators.running import with_row_number, with_running_totals
from starwharf.operators.sifting import prefilter_by_keys
from tests.support import assert_same_rows, create_dataframe, collect_in_order, rows

# A third of the rows have key 1 and another third have a null key.
SKEWED_ROWS = [(row_id, [1, None, row_id % 40][row_id % 3]) for row_id in range(900)]


@pytest.fixture
def skewed():
    return create_dataframe("id bigint, key bigint", SKEWED_ROWS).repartition(5)


@pytest.fixture
def many_partitions(settings):
    """Prevent AQE from coalescing a test's small shuffle partitions."""
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_regular_join(skewed, how):
    labels_df = create_dataframe(
        "key bigint, label string", [(1, "a"), (1, "b"), (2, "c"), (None, "d")]
    )
    expected = rows(skewed.join(labels_df, "key", how), "id", "key", "label")
    hot_keys = find_hot_keys(skewed, ["key"], rows_per_share=20)
    salted_df = salted_join(skewed, labels_df, ["key"], hot_keys, "id", how)
    assert rows(salted_df, "id", "key", "label") == expected
    enriched_df = join_lookups(skewed, [(labels_df, ["key"])], spread_by="id", how=how)
    assert rows(enriched_df, "id", "key", "label") == expected


@pytest.mark.usefixtures("no_broadcast", "many_partitions")
def test_salting_splits_hot_keys_across_partitions(skewed):
    hot_keys = find_hot_keys(skewed, ["key"], rows_per_share=10)
    joined_df = salted_join(
        skewed,
        create_dataframe("key bigint", [(1,), (2,)]),
        ["key"],
        hot_keys,
        "id",
        "left",
    )
    key_partition_counts = Counter(
        collect_in_order(joined_df.select("key", spark_partition_id()))
    )
    assert max(key_partition_counts.values()) < 100


def test_null_safe_full_join_matches_null_keys_and_keeps_unmatched_rows():
    left_df = create_dataframe("key string, a int", [(None, 1), ("x", 2)])
    right_df = create_dataframe("key string, b int", [(None, 3), ("y", 4)])
    joined_df = join_null_safe(left_df, right_df, ["key"], "full")
    assert rows(joined_df) == [("x", 2, None), ("y", None, 4), (None, 1, 3)]


def test_deduplication_treats_nulls_as_one_key(skewed):
    last_ids = {key: row_id for row_id, key in SKEWED_ROWS}
    deduplicated_df = deduplicate_by_key(skewed, ["key"], [desc("id")])
    assert_same_rows(rows(deduplicated_df, "key", "id"), last_ids.items())


@pytest.mark.parametrize("rows_per_share", [20, 10_000])
def test_flag_first_keeps_all_rows_and_flags_one_per_key(skewed, rows_per_share):
    duplicated_df = skewed.union(skewed)
    hot_keys = find_hot_keys(duplicated_df, ["key"], rows_per_share)
    flagged = rows(
        flag_first_per_key(duplicated_df, "key", [desc("id")], "wins", hot_keys)
    )
    assert_same_rows([row[:2] for row in flagged], SKEWED_ROWS * 2)
    first_rows = [(key, row_id) for row_id, key, is_first in flagged if is_first]
    assert_same_rows(first_rows, {key: row_id for row_id, key in SKEWED_ROWS}.items())


@pytest.mark.parametrize("keys", [[], [1], [None, 2, 5, 99]])
def test_prefilter_keeps_all_rows_with_matching_keys(skewed, keys):
    keys_df = create_dataframe("key bigint", [(key,) for key in keys])
    filtered_df = prefilter_by_keys(
        skewed.union(skewed), col("key"), keys_df, lambda df: df
    )
    assert_same_rows(
        rows(filtered_df), [row for row in SKEWED_ROWS * 2 if row[1] in keys]
    )


def test_prefilter_over_capacity_has_bounded_broadcast_and_no_false_negatives(spark):
    def check_broadcast_size(df):
        assert df.count() == 4
        return df

    filtered_df = prefilter_by_keys(
        spark.range(-900, 900),
        col("id"),
        spark.range(-900, 900, 3),
        check_broadcast_size,
        buckets=4,
    )
    assert (
        set(range(-900, 900, 3))
        <= {key for (key,) in rows(filtered_df)}
        < set(range(-900, 900))
    )


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_are_consecutive_regardless_of_partitioning(settings, partitions):
    settings("spark.sql.shuffle.partitions", partitions)
    names = sorted([f"n{i}" for i in range(200)] + ["Z", "é", ""])
    shuffled_df = create_dataframe(
        "name string", [(name,) for name in [None, *names]]
    ).repartition(3)
    numbered_df = with_row_number(shuffled_df, "key", [asc_nulls_last("name")])
    assert rows(numbered_df) == list(enumerate([*names, None], start=1))


@pytest.mark.usefixtures("many_partitions")
def test_running_totals_span_range_partitions_and_reset_per_group(skewed):
    expected = []
    for key in {key for _, key in SKEWED_ROWS}:
        ids = sorted(
            (row_id for row_id, row_key in SKEWED_ROWS if row_key == key), reverse=True
        )
        expected += [
            (row_id, running_sum, sum(ids))
            for row_id, running_sum in zip(ids, accumulate(ids))
        ]
    result_df = with_running_totals(skewed, {"sum": col("id")}, [desc("id")], ["key"])
    assert rows(result_df, "id", "running_sum", "overall_sum") == sorted(expected)


def test_quantiles_are_exact():
    rng = Random(2)
    percentiles = [0, 25, 50, 75, 90, 100]
    groups = {
        "wide": [round(rng.gauss(0, 500), 2) for _ in range(700)],
        "tied": [rng.choice([-1, 0, 0, 2.5]) for _ in range(101)],
        None: [7],
    }
    records = [(name, x) for name, values in groups.items() for x in [*values, None]]
    result_df = (
        cumulative_value_counts(
            create_dataframe("name string, x decimal(18,2)", records), "x", ["name"]
        )
        .groupBy("name")
        .agg(*map(quantile, percentiles), *map(interpolated_quantile, percentiles))
    )
    expected = [
        (
            name,
            *np.percentile(values, percentiles, method="inverted_cdf"),
            *np.percentile(values, percentiles),
        )
        for name, values in groups.items()
    ]
    assert_same_rows(rows(result_df), expected)


def test_grouping_sets_match_cube_with_distinct_count():
    rng, columns = Random(3), ["a", "b", "c"]
    records = [
        (
            rng.choice([1, rng.randrange(150)]),
            *rng.choices(["x", "x", "y", None], k=3),
            n,
        )
        for n in range(500)
    ]
    lines_df = create_dataframe(
        "id bigint, a string, b string, c string, n bigint", records
    )
    grouping_sets = [
        subset for size in range(4) for subset in combinations(columns, size)
    ]
    result_df = aggregate_grouping_sets(
        lines_df, columns, grouping_sets, [F.sum("n").alias("n")], "id"
    )
    cube_df = lines_df.cube(*columns).agg(
        grouping_id(), F.sum("n"), count_distinct("id")
    )
    assert rows(result_df, *columns, "rolled_up", "n", "distinct_count") == rows(
        cube_df
    )


@pytest.mark.parametrize("hot_from", [20, 10_000])
@pytest.mark.parametrize(
    "levels",
    [["abcd", "abc", "bcd", "ac", "bd", "a", "d", ""], ["", *"abcd"], ["ad", "bc"]],
    ids=["nested", "single", "apart"],
)
def test_grouping_sets_match_spark_when_ids_span_groups(monkeypatch, levels, hot_from):
    monkeypatch.setattr(rollup, "MAX_ROWS_PER_ID", hot_from)
    rng, columns, levels = Random(6), list("abcd"), [list(level) for level in levels]

    def make_record(key, varying_mask):
        labels = [
            rng.choice(["x", "", None]) if varying_mask & 2**n else "x"
            for n in range(4)
        ]
        return key, *labels, None if labels[0] == "" else rng.choice([None, 1, 30])

    records = [
        make_record(key, key % 16) for key in range(160) for _ in range(1 + key % 7)
    ]
    records += [make_record(key, 15) for key in (None, 999) for _ in range(60)]
    schema = "id bigint, a string, b string, c string, d string, n bigint"
    lines_df = create_dataframe(schema, records + records[::3]).repartition(5)
    result_df = aggregate_grouping_sets(
        lines_df, columns, levels, [F.sum("n").alias("n")], "id"
    )
    grouped = lines_df.groupingSets(levels, *columns)
    expected_df = grouped.agg(grouping_id(), F.sum("n"), count_distinct(struct("id")))
    assert rows(result_df, *columns, "rolled_up", "n", "distinct_count") == rows(
        expected_df
    )


def test_grouping_sets_return_no_rows_for_empty_input():
    empty_df = create_dataframe("id bigint, a string", [])
    assert aggregate_grouping_sets(
        empty_df, ["a"], [[], ["a"]], [count("*").alias("n")], "id"
    ).isEmpty()


@pytest.mark.usefixtures("many_partitions")
def test_connected_components_handle_long_chains_and_large_star_graphs():
    chain = Random(4).sample(range(100), 40)
    edges = [
        *zip(chain, chain[1:]),
        *[(999, leaf) for leaf in range(500, 700)],
        (800, 800),
    ]
    expected = [(node, min(chain)) for node in chain if node != min(chain)]
    expected += [(node, 500) for node in [*range(501, 700), 999]]
    assert rows(
        find_connected_components(create_dataframe("a bigint, b bigint", edges * 2))
    ) == sorted(expected)


def test_calendar_has_no_gaps_and_pairs_iso_weeks_with_calendar_years():
    calendar_df = calendar(
        create_dataframe("order_date date", [("2022-01-03",), ("2021-12-31",)])
    )
    assert rows(calendar_df) == [
        (20211231, "2021-12-31", 2021, 4, 12, "Dec", 52, "Fri", False),
        (20220101, "2022-01-01", 2022, 1, 1, "Jan", 52, "Sat", True),
        (20220102, "2022-01-02", 2022, 1, 1, "Jan", 52, "Sun", True),
        (20220103, "2022-01-03", 2022, 1, 1, "Jan", 1, "Mon", False),
    ]


def test_calendar_is_empty_for_empty_input():
    assert calendar(create_dataframe("order_date date", [])).isEmpty()


def test_fills_missing_periods_for_every_group():
    totals = [("a", "2023-12-01", 1), ("a", "2024-02-01", 2), (None, "2024-01-01", 3)]
    filled_df = fill_missing_periods(
        create_dataframe("g string, start date, n int", totals), ["g"], "start", "month"
    )
    assert rows(filled_df) == [
        ("a", "2023-12-01", 1),
        ("a", "2024-01-01", None),
        ("a", "2024-02-01", 2),
        (None, "2023-12-01", None),
        (None, "2024-01-01", 3),
        (None, "2024-02-01", None),
    ]


def test_unpivot_covers_every_column_of_wide_table():
    record = {f"c{i}": None if i == 3 else str(i) for i in range(20)}
    wide_df = create_dataframe(", ".join(f"{name} string" for name in record), [record])
    assert_same_rows(rows(unpivot_columns(wide_df)), record.items())


def test_fills_missing_labels_with_null_measures():
    summary_df = create_dataframe("label string, n int", [("b", 1)])
    assert rows(fill_missing_labels(summary_df, "label", ["a", "b"])) == [
        ("a", None),
        ("b", 1),
    ]


def test_broadcasting_depends_on_size(spark):
    assert sizing.fits_broadcast(spark.range(1000))
    assert not sizing.fits_broadcast(spark.range(10**9))


def test_coalesced_partition_count_scales_with_input_size(spark):
    scan_df = spark.range(0, 5000, numPartitions=5000)
    cores = spark.sparkContext.defaultParallelism
    assert sizing.coalesce_scan(scan_df, 1000).rdd.getNumPartitions() == cores
    assert (
        sizing.coalesce_scan(
            scan_df, 2000 * sizing.ROW_GROUP_BYTES
        ).rdd.getNumPartitions()
        == 2000
    )
    assert sizing.coalesce_scan(scan_df, 2**63).rdd.getNumPartitions() == 5000


def test_repartitions_only_tables_that_underutilize_cores(spark, data_root):
    single_row_group_df = spark.read.parquet(
        str(data_root / "sf0.1" / "orders_raw.parquet")
    )
    nonempty_partitions = (
        sizing.spread(single_row_group_df)
        .select(spark_partition_id())
        .distinct()
        .count()
    )
    assert 3 * nonempty_partitions >= spark.sparkContext.defaultParallelism
    for df in (spark.range(10), spark.range(10**15)):
        assert sizing.spread(df) is df
