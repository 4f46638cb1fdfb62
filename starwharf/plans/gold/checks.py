"""Data quality checks that take the place of database constraints.

Each check produces a row of ``check_name``, ``observed``, ``expected`` and ``passed``. All checks
are evaluated and reported before an error is raised, so a single run shows every failure.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from starwharf.errors import DataQualityError
from starwharf.operators.reshape import union_all, fill_missing_labels
from starwharf.schemas import DIMENSIONS
from starwharf.sources.warehouse import (
    CALENDAR_TABLE,
    FACT_TABLE,
    Warehouse,
    as_dicts,
    dimension_table,
)

log = logging.getLogger(__name__)


def check_primary_keys(primary_keys: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Count duplicate or null primary keys for each ``name: (table, key)`` entry."""
    key_values = union_all(
        table.selectExpr(f"'{name}' AS check_name", f"{key} AS key")
        for name, (table, key) in primary_keys.items()
    )
    violation_counts = key_values.groupBy("check_name").agg(
        expr("count(*) - count(DISTINCT key) AS observed")
    )
    all_checks = fill_missing_labels(violation_counts, "check_name", list(primary_keys))
    return _build_check_results(all_checks, "coalesce(observed, 0)", "0")


def calendar_checks(dim_date: DataFrame) -> DataFrame:
    """Check that the date dimension has no duplicate dates or gaps."""
    checks = {
        "dim_date_key": ("count(*) - count(DISTINCT date_key)", "0"),
        "calendar_days": ("count(*)", _date_span_sql("full_date")),
    }
    return _build_check_results(_run_aggregate_checks(dim_date, checks))


def star_checks(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Validate the persisted star schema against its source order lines."""
    fact = warehouse.read(FACT_TABLE)
    dim_date = warehouse.read(CALENDAR_TABLE)
    primary_keys = {
        f"{d.table}_key": (warehouse.read(dimension_table(d)), d.key)
        for d in DIMENSIONS
    }
    primary_keys |= {
        "dim_date_key": (dim_date, "date_key"),
        "fact_key": (fact, "order_item_id"),
    }

    # In cross-table checks, each table supplies either observed or expected, and 0 for the other.
    null_key_checks = {
        f"null_{d.key}": (f"count_if({d.key} IS NULL)", "0") for d in DIMENSIONS
    }
    source_checks = {
        "fact_rows": ("0", "count(*)"),
        "calendar_days": ("0", _date_span_sql("order_date")),
    }
    partial_results = [
        _run_aggregate_checks(
            fact, {**null_key_checks, "fact_rows": ("count(*)", "0")}
        ),
        _run_aggregate_checks(dim_date, {"calendar_days": ("count(*)", "0")}),
        _run_aggregate_checks(lines, source_checks),
    ]
    sum_exprs = [F.sum(column).alias(column) for column in ("observed", "expected")]
    return check_primary_keys(primary_keys).union(
        _build_check_results(
            union_all(partial_results).groupBy("check_name").agg(*sum_exprs)
        )
    )


def record(
    name: str, checks: DataFrame, warehouse: Warehouse, *, strict: bool = False
) -> None:
    """Report check results under ``name``. On failure, log a warning, or raise if ``strict``."""
    results = as_dicts(checks)
    warehouse.report(name, checks=results)
    failures = "; ".join(
        "{check_name} is {observed}, expected {expected}".format(**result)
        for result in results
        if not result["passed"]
    )
    if failures and strict:
        raise DataQualityError(failures)
    if failures:
        log.warning("%s: %s", name, failures)


def _run_aggregate_checks(
    table: DataFrame, checks: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Evaluate the SQL aggregates of ``name: (observed, expected)`` in one pass over a table."""
    structs_sql = ", ".join(
        f"('{name}' AS check_name, bigint({observed}) AS observed, bigint({expected}) AS expected)"
        for name, (observed, expected) in checks.items()
    )
    return table.selectExpr(f"inline(array({structs_sql}))")


def _build_check_results(
    df: DataFrame, observed: str = "observed", expected: str = "expected"
) -> DataFrame:
    return df.selectExpr(
        "check_name",
        f"bigint({observed}) AS observed",
        f"bigint({expected}) AS expected",
        f"{observed} = {expected} AS passed",
    )


def _date_span_sql(date_column: str) -> str:
    return f"coalesce(datediff(max({date_column}), min({date_column})) + 1, 0)"
