"""End-to-end CLI tests, from CSV ingestion to query results."""

import re

import pytest

from starwharf.catalog import JOBS
from starwharf.cli import main
from starwharf.sources.increments import clean_store
from tests.support import (
    csv_bytes,
    write_dataset,
    make_feed_message,
    raw_row,
    rows,
    write_files,
)

EXPORT_CSV = csv_bytes(
    [
        raw_row(1, order_region="são north"),
        raw_row(2, order_region=" SÃO NORTH", days_for_shipping_real="9", order_id="2"),
        raw_row(3, order_region="south", order_date_dateorders="2/1/2023 0:00"),
        raw_row(4, order_id=""),
    ]
)


@pytest.fixture(scope="module")
def exports(tmp_path_factory):
    return write_files(
        tmp_path_factory.mktemp("exports"), {"a.csv": EXPORT_CSV, "b.csv": EXPORT_CSV}
    )


@pytest.fixture(scope="module")
def refreshed(exports, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("refreshed") / "the team's warehouse")
    assert main(["refresh", exports, root, "--strict"]) == 0
    return root


@pytest.fixture
def result_of(spark, tmp_path_factory):
    def run_cli(*arguments):
        output_path = str(tmp_path_factory.mktemp("result") / "rows")
        assert main([*arguments, "--save", output_path]) == 0
        return rows(spark.read.parquet(output_path))

    return run_cli


def test_every_job_is_listed_with_description(capsys):
    assert main(["list"]) == 0
    listed_jobs = dict(
        entry.split(maxsplit=1) for entry in capsys.readouterr().out.splitlines()
    )
    assert list(listed_jobs) == list(JOBS)


def test_every_job_is_documented(pytestconfig):
    documentation = (pytestconfig.rootpath / "docs" / "jobs.md").read_text()
    assert re.findall(r"### `(\w+)`", documentation) == list(JOBS)


def test_analyses_run_on_refreshed_warehouse(refreshed, result_of):
    actual = result_of("run", "region_on_time_rate", refreshed)
    assert actual == [("South", 1, 100, 0), ("São North", 2, 50, 0)]


def test_all_layers_can_be_queried_in_sql(refreshed, result_of):
    query = """
        SELECT month_name, sum(sales), (SELECT count(*) FROM bronze.orders_raw) AS raw,
            (SELECT count(*) FROM silver.orders_clean) AS clean
        FROM gold.fact_sales JOIN gold.dim_date USING (date_key) GROUP BY month_name
    """
    assert result_of("sql", refreshed, query) == [
        ("Feb", 100, 8, 3),
        ("Jan", 200, 8, 3),
    ]


def test_measures_support_grouping_and_filtering(refreshed, result_of):
    arguments = [
        "total_orders",
        "--by",
        "month",
        "--where",
        "year=2023",
        "is_late=false",
        "--totals",
    ]
    assert result_of("measures", refreshed, *arguments) == [
        (1, 0, 1),
        (2, 0, 1),
        (None, 1, 1),
    ]


@pytest.mark.parametrize(
    ("load", "rebuild"),
    [(["load", "--by-position"], ["rebuild"]), (["land"], ["rebuild", "--landed"])],
)
def test_layers_can_be_built_step_by_step(exports, warehouse, result_of, load, rebuild):
    result_of(*load, exports, warehouse.root)
    assert ("fact_sales", 3, 3, 300) in result_of(*rebuild, warehouse.root)


def test_audit_runs_on_export_directory(exports, result_of):
    assert [row[2:7] for row in result_of("audit", exports)] == [
        (0, 0, False, 4, 0)
    ] * 2


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["refresh", "{folder}/none", "{folder}"], "the path is missing"),
        (["rebuild", "{folder}"], "No complete table"),
        (["run", "calendar_gaps", "{folder}"], "fact_lines"),
        (
            ["run", "calendar_gaps", "{folder}", "--output", "{folder}"],
            "writes no tables",
        ),
    ],
)
def test_invalid_input_prints_error_and_returns_nonzero_exit_code(
    tmp_path, capsys, arguments, complaint
):
    assert main([argument.format(folder=tmp_path) for argument in arguments]) == 1
    assert complaint in capsys.readouterr().err


@pytest.mark.parametrize(
    "job",
    ["open_line_backlog", "lateness_definition_agreement", "shipping_days_attribution"],
)
def test_shipping_jobs_run_on_refreshed_warehouse(refreshed, result_of, job):
    assert result_of("run", job, refreshed)


def test_incremental_feed_loads_propagate_to_all_reports(
    warehouse, tmp_path, result_of
):
    # The product has two categories, so the rebuild fans each line out to two fact rows.
    raw_rows = [raw_row(1), raw_row(2, category_name="Domes")]
    march_overrides = {
        "order_date_dateorders": "3/1/2023 0:00",
        "order_region": "coast",
    }
    feed = [
        make_feed_message(1, "2024-11-02", 1, sales="5"),
        make_feed_message(2, "2024-11-02", 3, sales="7", **march_overrides),
    ]
    data_dir = write_dataset(tmp_path / "a", orders_raw=raw_rows, order_feed=feed)
    report = result_of(
        "run", "warehouse_incremental_refresh", data_dir, "--output", warehouse.root
    )
    assert report == [(2023, 1, "North", 3, 1, 205, 1), (2023, 3, "Coast", 1, 1, 7, 1)]

    clean_store(warehouse).compact()
    stale_message = make_feed_message(3, "2024-11-01", 1)
    invalid_message = make_feed_message(4, "2024-11-03", 2, sales="n/a")
    feed += [
        stale_message,
        invalid_message,
        make_feed_message(5, "2024-11-03", 3, sales="8", **march_overrides),
    ]
    update_dir = write_dataset(tmp_path / "b", order_feed=feed)
    result_of("update", f"{update_dir}/order_feed.parquet", warehouse.root)
    sales_by_region = result_of(
        "measures", warehouse.root, "total_sales", "--by", "order_region"
    )
    assert sales_by_region == [("Coast", 8), ("North", 205)]
    query = """
        SELECT month_name, order_region, sum(sales), (SELECT count(*) FROM gold.dim_date) AS days,
            (SELECT sum(sales) FROM silver.orders_clean) AS clean
        FROM gold.fact_sales JOIN gold.dim_date USING (date_key)
            JOIN gold.dim_geography USING (geo_key)
        GROUP BY 1, 2
    """
    expected = [("Jan", "North", 205, 56, 113), ("Mar", "Coast", 8, 56, 113)]
    assert result_of("sql", warehouse.root, query) == expected
