"""Evaluate a table of report requests, each specifying measures, grouping columns and filters."""

from __future__ import annotations

import operator
from collections import defaultdict
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    map_from_arrays,
    struct,
    to_json,
    when,
)

from starwharf.functions.literals import isin_null_safe, string_array
from starwharf.operators.reshape import union_all
from starwharf.plans.reporting.selection import evaluate
from starwharf.sources.star import StarSchema

# Each request is collected to the driver and becomes a separate query, so cap the batch size.
MAX_REQUESTS = 1000

_RESPONSE_SCHEMA = (
    "request_id bigint, members string, measure string, figure double, label string"
)


def evaluate_requests(star: StarSchema, requests_df: DataFrame) -> DataFrame:
    """Return one row per request, group and measure, with a ``figure`` or a colour ``label``.

    ``members`` holds the grouping values as a JSON array; total rows omit the rolled-up fields.
    Filters compare fields as strings, and multiple filters on a field are combined with AND. An
    invalid request produces one row with a null measure and the error message in ``label``.
    """
    requests = requests_df.limit(MAX_REQUESTS + 1).collect()
    if len(requests) > MAX_REQUESTS:
        raise ValueError(f"Send at most {MAX_REQUESTS} requests at a time.")
    result_dfs, error_rows = [], []
    for request in requests:
        try:
            result_dfs.append(_evaluate_request(star, request))
        except ValueError as error:
            error_rows.append((request.request_id, None, None, None, str(error)))
    return union_all(
        [
            requests_df.sparkSession.createDataFrame(error_rows, _RESPONSE_SCHEMA),
            *result_dfs,
        ]
    )


def _evaluate_request(star: StarSchema, request: Row) -> DataFrame:
    measures = list(dict.fromkeys(request.measures))
    by = list(dict.fromkeys(request.group_by))
    predicates = defaultdict(list)
    for field, allowed in (entry or (None, None) for entry in request.filters):
        predicates[field].append(partial(_is_allowed, allowed or []))
    if None in (*measures, *by, *predicates):
        raise ValueError("A measure or field has no name.")
    if request.from_date:
        predicates["order_date"].append(lambda day: day >= request.from_date)
    if request.to_date:
        predicates["order_date"].append(lambda day: day <= request.to_date)

    where = {
        field: partial(_matches_all, field_predicates)
        for field, field_predicates in predicates.items()
    }
    result_df = evaluate(star, measures, by, where, totals=True)
    members = array(
        *[col(name).cast("string") for name in result_df.columns[: len(by)]]
    )
    values = [
        struct(
            col(name).try_cast("double").alias("figure"),
            when(lit(name == "status_colour"), col(name).cast("string")).alias("label"),
        )
        for name in measures
    ]
    return result_df.select(
        lit(request.request_id).cast("bigint").alias("request_id"),
        to_json(F.slice(members, 1, len(by) - col("rolled_up"))).alias("members"),
        explode(map_from_arrays(string_array(measures), array(*values))).alias(
            "measure", "is"
        ),
    ).select("request_id", "members", "measure", "is.*")


def _is_allowed(allowed: list[str | None], field: Column) -> Column:
    return isin_null_safe(field.cast("string"), allowed)


def _matches_all(tests: list, field: Column) -> Column:
    return reduce(operator.and_, [predicate(field) for predicate in tests])
