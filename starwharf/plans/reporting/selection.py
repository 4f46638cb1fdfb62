"""Evaluate report measures for arbitrary grouping columns and filters."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date, timedelta
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, expr, grouping_id, lit, when

from starwharf.functions import measures as m
from starwharf.functions.dates import CALENDAR_ATTRIBUTES
from starwharf.functions.literals import isin_null_safe
from starwharf.functions.numbers import zero_if_null, safe_divide
from starwharf.operators.calendar import calendar
from starwharf.operators.joins import join_null_safe
from starwharf.operators.ranges import compute_key_ranges
from starwharf.operators.reshape import union_all
from starwharf.plans.reporting.date_selections import (
    TIME_MEASURES,
    compute_time_measures,
)
from starwharf.sources.star import StarSchema
from starwharf.storage import checkpoint

AGGREGATES = {
    measure.name: measure
    for measure in (
        m.line_count,
        *m.COMMERCIAL_MEASURES,
        *m.DELIVERY_MEASURES,
        m.status_colour,
    )
}
WORST_REGION = "is_worst_region"
MEASURES = (*AGGREGATES, *TIME_MEASURES, WORST_REGION)

_DATE_COLUMNS = {*CALENDAR_ATTRIBUTES, "order_date"}

# Filters on these columns select absolute date ranges rather than days that recur every year.
_DATE_ANCHORS = {"year", "date_key", "full_date", "order_date"}

_PUNCTUALITY_MEASURES = (
    "on_time_orders",
    "late_orders",
    "on_time_rate",
    "late_rate",
    "status_colour",
)


def evaluate(
    star: StarSchema,
    measures: Sequence[str],
    by: Sequence[str] = (),
    where: Mapping[str, Any] | None = None,
    totals: bool = False,
) -> DataFrame:
    """Evaluate any of ``MEASURES`` for each group of the filtered order lines.

    ``by`` and ``where`` may reference any fact, dimension or calendar column. A filter is a single
    value, a list of values (``None`` matches null), or a function from the column to a predicate.
    Time measures respect non-date filters but read beyond the filtered dates, so a period without
    lines still gets a row if any requested time measure is non-null.

    ``on_time_orders`` and ``late_orders`` override any filter or grouping on ``is_late``. The
    on-time rate still divides by the filtered line count, so it may then exceed 1.

    With ``totals``, the ``by`` columns are rolled up from right to left and every measure is
    recomputed at each level. ``rolled_up`` is the number of columns rolled up in a row, and the
    grand total is returned even for empty input. A ``by`` column whose name collides with a
    requested measure is returned as ``line_<name>``.
    """
    fields, where = list(by), dict(where or {})
    _validate(measures, fields)
    aliased_cols = {f"line_{name}": col(name) for name in fields if name in measures}
    by = [f"line_{name}" if name in measures else name for name in fields]
    levels = [by[:depth] for depth in range(len(by) + 1)] if totals else [by]
    if aliased_cols:
        star = replace(
            star,
            fact=star.lines(*set(fields) & set(measures)).withColumns(aliased_cols),
        )

    aggregate_names = [name for name in measures if name in AGGREGATES]
    if WORST_REGION in measures:
        aggregate_names += ["on_time_rate", "total_orders"]
    lines_df = _push_down_date_filters(star, where).lines(*by, *where)
    if "is_late" in (*by, *where) and set(aggregate_names) & set(_PUNCTUALITY_MEASURES):
        result_df = _aggregate_ignoring_late_filter(
            lines_df, where, levels, aggregate_names
        )
    else:
        result_df = _aggregate_levels(
            _apply_filters(lines_df, where), levels, aggregate_names
        )

    if time_measures := [name for name in measures if name in TIME_MEASURES]:
        time_measures_df = _evaluate_time_measures(star, by, where, levels).dropna(
            how="all", subset=time_measures
        )
        result_df = join_null_safe(
            result_df, time_measures_df, [*by, "rolled_up"], "full"
        ).withColumns({name: AGGREGATES[name].or_empty() for name in aggregate_names})
    if WORST_REGION in measures:
        partition_cols = [name for name in by if name != "order_region"]
        is_grouped_by_region = col("rolled_up") < len(by) - by.index("order_region")
        flag = when(
            is_grouped_by_region, m.is_worst_region("rolled_up", *partition_cols)
        ).otherwise(0)
        result_df = result_df.withColumn(WORST_REGION, flag)
    return result_df.select(*by, *(["rolled_up"] if totals else []), *measures)


def _validate(measures: Sequence[str], by: Sequence[str]) -> None:
    if unknown := [name for name in measures if name not in MEASURES]:
        raise ValueError(
            f"Unknown measure {', '.join(unknown)}; choose from {MEASURES}."
        )
    if not measures:
        raise ValueError("Name at least one measure.")
    if WORST_REGION in measures and "order_region" not in by:
        raise ValueError(f"{WORST_REGION} compares regions, so group by order_region.")


def _aggregate_levels(
    lines_df: DataFrame, levels: Sequence[list[str]], measures: Sequence[str]
) -> DataFrame:
    """Aggregate the measures at each rollup level. The last level holds all grouping columns."""
    by = levels[-1]
    aggregates = [AGGREGATES[name]() for name in dict.fromkeys(measures)]
    if len(levels) == 1:
        return lines_df.groupBy(*by).agg(lit(0).alias("rolled_up"), *aggregates)
    # Grouping sets return no rows for empty input, so compute the grand total separately.
    rolled_up = bit_count(grouping_id()).alias("rolled_up")
    grouped_df = lines_df.groupingSets(levels[1:], *by).agg(rolled_up, *aggregates)
    return union_all(
        [grouped_df, lines_df.agg(lit(len(by)).alias("rolled_up"), *aggregates)]
    )


def _aggregate_ignoring_late_filter(
    lines_df: DataFrame,
    where: Mapping[str, Any],
    levels: Sequence[list[str]],
    measures: Sequence[str],
) -> DataFrame:
    """Like :func:`_aggregate_levels`, but on-time and late counts override ``is_late``."""
    count_measures = _PUNCTUALITY_MEASURES[:2]
    base_measures = [
        "line_count",
        *[name for name in measures if name not in _PUNCTUALITY_MEASURES],
    ]
    base_df = _aggregate_levels(_apply_filters(lines_df, where), levels, base_measures)

    other_filters = {
        name: condition for name, condition in where.items() if name != "is_late"
    }
    join_keys = [*[name for name in levels[-1] if name != "is_late"], "rolled_up"]
    counts = _aggregate_levels(
        _apply_filters(lines_df, other_filters), levels, count_measures
    ).groupBy(*join_keys)
    counts = counts.agg(*[F.sum(name).alias(name) for name in count_measures])

    on_time_rate = safe_divide(col("on_time_orders"), col("line_count"))
    # Keep the counts for groups with no matching lines, unless is_late is a grouping column.
    join_type = "left" if "is_late" in levels[-1] else "full"
    return join_null_safe(base_df, counts, join_keys, join_type).withColumns(
        {
            **{name: AGGREGATES[name].or_empty() for name in base_measures},
            "on_time_rate": on_time_rate,
            "late_rate": 1 - zero_if_null(on_time_rate),
            "status_colour": expr(
                m.status_colour_sql("try_divide(on_time_orders, line_count)")
            ),
        }
    )


def _push_down_date_filters(star: StarSchema, where: Mapping[str, Any]) -> StarSchema:
    """Apply the date filters to all possible dates and limit the scan to ranges with matches."""
    date_filters = {
        name: condition for name, condition in where.items() if name in _DATE_COLUMNS
    }
    if not _DATE_ANCHORS & date_filters.keys():
        return star
    day = expr(f"date_add(DATE '{date.min}', int(id))")
    attributes = {name: derive(day) for name, derive in CALENDAR_ATTRIBUTES.items()}
    days_df = star.fact.sparkSession.range(date.max.toordinal())
    matching_days_df = _apply_filters(
        days_df.withColumns({**attributes, "order_date": day}), date_filters
    )
    ranges = compute_key_ranges(matching_days_df, "id")
    return star.ordered_within(
        [tuple(date.min + timedelta(offset) for offset in bounds) for bounds in ranges]
    )


def _apply_filters(df: DataFrame, where: Mapping[str, Any]) -> DataFrame:
    for name, condition in where.items():
        column = col(name)
        if callable(condition):
            df = df.where(condition(column))
        else:
            values = (
                list(condition)
                if isinstance(condition, (list, tuple, set))
                else [condition]
            )
            df = df.where(isin_null_safe(column, values))
    return df


def _evaluate_time_measures(
    star: StarSchema,
    by: Sequence[str],
    where: Mapping[str, Any],
    levels: Sequence[Sequence[str]],
) -> DataFrame:
    """Evaluate the time measures at each rollup level.

    Date filters and groupings apply to the calendar; all others apply to the order lines.
    """
    date_filters = {
        name: condition for name, condition in where.items() if name in _DATE_COLUMNS
    }
    line_filters = {
        name: condition
        for name, condition in where.items()
        if name not in _DATE_COLUMNS
    }
    non_date_cols = [name for name in by if name not in _DATE_COLUMNS]
    lines_df = _apply_filters(
        star.lines("full_date", *non_date_cols, *line_filters), line_filters
    )
    daily_df = checkpoint(
        lines_df.groupBy("full_date", *non_date_cols).agg(m.total_sales())
    )
    calendar_df = calendar(star.fact).withColumn("order_date", col("full_date"))
    matching_days_df = checkpoint(_apply_filters(calendar_df, date_filters))

    def evaluate_level(level: Sequence[str]) -> DataFrame:
        group_cols = [name for name in level if name in non_date_cols]
        period_cols = [name for name in level if name not in non_date_cols]
        sales_df = daily_df.groupBy("full_date", *group_cols).agg(
            F.sum("total_sales").alias("total_sales")
        )
        selected_df = matching_days_df.select(
            *period_cols, col("full_date").alias("selected_day")
        )
        time_measures_df = compute_time_measures(
            sales_df, selected_df, group_cols
        ).drop("total_sales")
        return time_measures_df.withColumn("rolled_up", lit(len(by) - len(level)))

    return union_all(map(evaluate_level, levels))
