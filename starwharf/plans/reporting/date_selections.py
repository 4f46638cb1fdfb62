"""Time measures for arbitrary date selections, such as a day, a week, a range, or weekends only.

Each measure maps the selected dates to another set of dates and aggregates sales over that set:

* ``sales_ytd``: sales from 1 January through the last selected date.
* ``sales_last_month``: sales on the selected dates shifted back one month, clamped to month end.
  A selection that includes a month's last two days extends to the end of the previous month, so
  a full February is compared with a full January. ``sales_mom`` is the growth rate against it.
* ``sales_rolling_avg``: the mean of the daily totals over the three months ending on the last
  selected date. Days without order lines are excluded.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bit_count,
    bit_or,
    col,
    collect_list,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    map_from_arrays,
    sequence,
    stack,
    struct,
    trunc,
    when,
    year,
)

from starwharf.functions.literals import string_array
from starwharf.functions.measures import total_sales
from starwharf.functions.numbers import AMOUNT_TYPE, zero_if_null, safe_divide
from starwharf.operators.calendar import calendar, get_date_range
from starwharf.operators.running import with_running_totals
from starwharf.plans.reporting.time_series import ROLLING_MONTHS, growth_rate
from starwharf.sources.star import StarSchema
from starwharf.storage import checkpoint

TIME_MEASURES = ("sales_ytd", "sales_last_month", "sales_mom", "sales_rolling_avg")
GRAINS = ("day", "week", "month", "quarter", "year")
TRAILING_DAYS = (7, 30, 90)


def compute_time_measures(
    daily_df: DataFrame, selected_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``total_sales`` and the time measures for each date selection and group.

    ``daily_df`` holds ``total_sales`` per group and ``full_date``. ``selected_df`` has a row for
    each ``selected_day``; its other columns identify the selection. The two are joined on month,
    with days encoded as a bitmask, so a selected day expands to at most 18 rows.
    """
    selection_cols = [name for name in selected_df.columns if name != "selected_day"]

    def group_by_month(
        df: DataFrame, date_col: str, group_cols: Sequence[str]
    ) -> GroupedData:
        encoded_df = df.withColumn(
            "bit", _day_bitmask(F.day(date_col), F.day(date_col))
        )
        return encoded_df.groupBy(*group_cols, trunc(date_col, "month").alias("_month"))

    daily_entries = collect_list(struct("bit", "total_sales")).alias("_sold")
    monthly_sales_df = group_by_month(daily_df, "full_date", by).agg(daily_entries)
    months_df = group_by_month(selected_df, "selected_day", selection_cols).agg(
        bit_or("bit").alias("_days"), F.max("selected_day").alias("_last")
    )
    end_dates_df = months_df.groupBy(*selection_cols).agg(F.max("_last").alias("_last"))
    masks_df = months_df.select(
        *selection_cols, _current_and_previous_month_masks()
    ).unionByName(_build_ytd_and_rolling_masks(end_dates_df, selection_cols))
    matching_entries = F.filter(
        "_sold", lambda entry: entry["bit"].bitwiseAND(col("_days")) != 0
    )

    def sales_in(window_name: str) -> Column:
        return when(col("_use") == window_name, col("total_sales"))

    def sum_sales(window_name: str) -> Column:
        return F.sum(sales_in(window_name)).cast(AMOUNT_TYPE)

    return (
        masks_df.join(monthly_sales_df, "_month")
        .select(*selection_cols, *by, "_use", inline(matching_entries))
        .groupBy(*selection_cols, *by)
        .agg(
            *_build_measure_columns(
                sum_sales,
                safe_divide(F.sum(sales_in("rolling")), count(sales_in("rolling"))),
            )
        )
    )


def compute_period_measures(
    star: StarSchema,
    grains: Sequence[str] = GRAINS,
    trailing_days: Sequence[int] = TRAILING_DAYS,
    ranges: Mapping[str, tuple[object, object]] | None = None,
) -> DataFrame:
    """Compute the time measures for each grain's periods, trailing windows and named date ranges.

    ``period_start`` and ``period_end`` are clamped to the fact table's date range.
    """
    if unknown := set(grains) - set(GRAINS):
        raise ValueError(
            f"Unknown grain {', '.join(sorted(unknown))}; choose from {GRAINS}."
        )
    day = col("full_date")
    daily_df = checkpoint(star.lines("full_date").groupBy(day).agg(total_sales()))
    days_from_end = datediff(get_date_range(daily_df, "full_date").last, day)

    # For each period type, the anchor date is the grouping key; it is null outside any period.
    anchors = {grain: day if grain == "day" else trunc(day, grain) for grain in grains}
    for num_days in trailing_days:
        is_recent = col("age") < num_days
        anchors[f"last_{num_days}_days"] = when(is_recent, date_add(day, col("age")))
    for name, (start, end) in (ranges or {}).items():
        anchors[name] = when(day.between(start, end), lit(start).cast("date"))

    anchor_map = map_from_arrays(string_array(anchors), array(*anchors.values()))
    periods_df = (
        calendar(daily_df, "full_date")
        .withColumn("age", days_from_end)
        .select(day, explode(anchor_map).alias("period", "anchor"))
        .where(isnotnull("anchor"))
        .groupBy("period", "anchor")
        .agg(F.min(day).alias("period_start"), F.max(day).alias("period_end"))
        .drop("anchor")
    )
    return _compute_from_running_sums(daily_df, periods_df)


def compute_date_range_measures(star: StarSchema, ranges_df: DataFrame) -> DataFrame:
    """Compute the time measures for each ``period_id`` from ``from_date`` to ``to_date``.

    A null bound is open-ended. ``period_start`` and ``period_end`` are clamped to the fact table's
    date range. A range that does not overlap it gets null bounds and measures.
    """
    daily_df = checkpoint(
        star.lines("full_date").groupBy("full_date").agg(total_sales())
    )
    date_range = get_date_range(daily_df, "full_date")
    start = greatest("from_date", date_range.first)
    end = least("to_date", date_range.last)
    periods_df = ranges_df.select(
        "period_id", start.alias("period_start"), end.alias("period_end")
    )
    measures_df = _compute_from_running_sums(
        daily_df, periods_df.where("period_start <= period_end")
    )
    return ranges_df.select("period_id").join(measures_df, "period_id", "left")


def _compute_from_running_sums(daily_df: DataFrame, periods_df: DataFrame) -> DataFrame:
    """Compute the measures from ``period_start`` to ``period_end`` using running sums.

    Both bounds must lie within the date range of ``daily_df``. A range sum is the running sum at
    its end minus the running sum on the day before its start, so each period needs a constant
    number of lookups regardless of period or calendar length.
    """
    day = col("full_date")
    start = col("period_start")
    end = col("period_end")
    dense_daily_df = (
        calendar(daily_df, "full_date").select(day).join(daily_df, "full_date", "left")
    )
    metrics = {
        "sales": zero_if_null("total_sales"),
        "days": isnotnull("total_sales").cast("int"),
    }
    running_totals_df = with_running_totals(
        dense_daily_df, metrics, [day], ranges=year(day)
    )

    def shift_to_previous_month(bound: Column) -> Column:
        return when(start < end, _subtract_months(bound, 1)).otherwise(
            add_months(bound, -1)
        )

    # Each interval is (window name, exclusive start, inclusive end). A period starting on a month's
    # last day covers only that day of the month, so it skips the rest of a longer previous month.
    intervals = [
        ("selected", date_sub(start, 1), end),
        ("year", date_sub(trunc(end, "year"), 1), end),
        ("last_month", date_sub(add_months(start, -1), 1), add_months(start, -1)),
        ("last_month", shift_to_previous_month(start), shift_to_previous_month(end)),
        ("rolling", _subtract_months(end, ROLLING_MONTHS), end),
    ]
    lookups = [
        struct(
            lit(window_name).alias("use"),
            lit(sign).alias("sign"),
            bound.alias("full_date"),
        )
        for window_name, *bounds in intervals
        for sign, bound in zip((-1, 1), bounds)
    ]

    def sum_metric(window_name: str, metric: str) -> Column:
        return F.sum(
            when(col("use") == window_name, col("sign") * col(f"running_{metric}"))
        )

    def sum_sales(window_name: str) -> Column:
        return when(
            sum_metric(window_name, "days") > 0, sum_metric(window_name, "sales")
        ).cast(AMOUNT_TYPE)

    # The inner join can safely drop dates before the calendar starts: their running sum is zero.
    return (
        periods_df.select("*", inline(array(*lookups)))
        .join(running_totals_df, "full_date")
        .groupBy(*periods_df.columns)
        .agg(
            *_build_measure_columns(
                sum_sales,
                safe_divide(
                    sum_metric("rolling", "sales"), sum_metric("rolling", "days")
                ),
            )
        )
    )


def _build_measure_columns(
    sum_sales: Callable[[str], Column], rolling_mean: Column
) -> list[Column]:
    return [
        sum_sales("selected").alias("total_sales"),
        sum_sales("year").alias("sales_ytd"),
        sum_sales("last_month").alias("sales_last_month"),
        growth_rate(sum_sales("selected"), sum_sales("last_month")).alias("sales_mom"),
        rolling_mean.alias("sales_rolling_avg"),
    ]


def _subtract_months(day: Column, months: int) -> Column:
    """Subtract ``months`` from a date, mapping a month end to the end of the target month."""
    shifted = add_months(day, -months)
    return when(day == F.last_day(day), F.last_day(shifted)).otherwise(shifted)


def _current_and_previous_month_masks() -> Column:
    """Expand each ``_month`` and its ``_days`` bitmask into current- and previous-month masks."""
    month, day_mask = col("_month"), col("_days")
    month_length = F.day(F.last_day(month))
    prev_month_length = F.day(date_sub(month, 1))

    def restrict_mask(first_day: Column, last_day: Column) -> Column:
        return day_mask.bitwiseAND(_day_bitmask(first_day, last_day))

    same_days_mask = restrict_mask(lit(1), prev_month_length)
    has_last_two_days = bit_count(restrict_mask(month_length - 1, month_length)) == 2
    month_end_mask = _day_bitmask(
        least(month_length, prev_month_length), prev_month_length
    )
    extended_mask = when(
        has_last_two_days | (same_days_mask != day_mask),
        same_days_mask.bitwiseOR(month_end_mask),
    )
    current_month_row = lit("selected"), month, day_mask
    prev_month_row = (
        lit("last_month"),
        add_months(month, -1),
        extended_mask.otherwise(same_days_mask),
    )
    return stack(lit(2), *current_month_row, *prev_month_row).alias(
        "_use", "_month", "_days"
    )


def _build_ytd_and_rolling_masks(
    end_dates_df: DataFrame, selection_cols: Sequence[str]
) -> DataFrame:
    """Build monthly day bitmasks for the year-to-date and rolling windows ending on ``_last``."""
    start = col("_first")
    end = col("_last")
    month = col("_month")
    window_starts = {
        "year": trunc(end, "year"),
        "rolling": date_add(_subtract_months(end, ROLLING_MONTHS), 1),
    }
    window_start_map = map_from_arrays(
        string_array(window_starts), array(*window_starts.values())
    )
    month_diff = 12 * (year(end) - year(start)) + F.month(end) - F.month(start)
    day_mask = _day_bitmask(
        F.day(greatest(start, month)), F.day(least(end, F.last_day(month)))
    )
    return (
        end_dates_df.select("*", explode(window_start_map).alias("_use", "_first"))
        .withColumn("_step", explode(sequence(lit(0), month_diff)))
        .withColumn("_month", add_months(trunc(start, "month"), col("_step")))
        .select(*selection_cols, "_use", "_month", day_mask.alias("_days"))
    )


def _day_bitmask(first_day: Column, last_day: Column) -> Column:
    """Return a bitmask for an inclusive day-of-month range, with day 1 as the lowest bit."""
    return (F.pow(2.0, last_day) - F.pow(2.0, first_day - 1)).cast("long")
