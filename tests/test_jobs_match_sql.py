"""Compare every job that has reference SQL against DuckDB, row for row.

Broadcast joins are disabled for the edge-case dataset, so those runs use the large-table plans.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from starwharf.catalog import JOBS
from tests.awkward import write_edge_case_dataset
from tests.support import assert_matches_sql, get_reference_sql


@pytest.fixture(scope="module")
def comparisons(request, spark, data_root, tmp_path_factory):
    """Yield futures for the selected comparisons, run concurrently as each uses only one core."""
    data_dirs = {
        "realistic": str(data_root / "sf0.001"),
        "awkward": write_edge_case_dataset(tmp_path_factory.mktemp("awkward")),
    }

    def compare(name, data):
        session = spark.newSession()
        if data == "awkward":
            session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
        assert_matches_sql(
            JOBS[name](session, data_dirs[data]),
            data_dirs[data],
            get_reference_sql(name),
        )

    cases = [
        test.callspec.params
        for test in request.session.items
        if test.path == request.path
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {(case["name"], case["data"]): pool.submit(compare, **case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in JOBS if get_reference_sql(name)])
@pytest.mark.parametrize("data", ["realistic", "awkward"])
def test_job_matches_reference_sql(comparisons, name, data):
    comparisons[name, data].result()
