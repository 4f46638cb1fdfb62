"""Tests that job results are unchanged when Spark recomputes lost partitions."""

import pytest

from starwharf.catalog import JOBS
from tests.support import assert_matches_sql, get_reference_sql


@pytest.mark.parametrize(
    "name", ["gold_star_schema", "customer_profit_concentration", "stream_daily_sales"]
)
def test_keys_ranks_and_stream_totals_are_correct_after_executor_loss(
    spark, data_root, name, settings, lose_work
):
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    data_dir = str(data_root / "sf0.01")
    with lose_work(every=0.7):
        assert_matches_sql(
            JOBS[name](spark, data_dir), data_dir, get_reference_sql(name)
        )
