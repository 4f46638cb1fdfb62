"""Running totals and consecutive row numbers for data too large to sort in one task.

A plain window would sort each group, or the whole input, in one task. Instead, the rows are range
partitioned. Each range is summed independently and then offset by the total of preceding ranges.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from starwharf.functions.numbers import zero_if_null
from starwharf.storage import checkpoint


def with_running_totals(
    df: DataFrame,
    measures: Mapping[str, Column],
    order_by: Sequence[Column | str],
    group_by: Sequence[str] = (),
    ranges: Column | None = None,
) -> DataFrame:
    """Add ``running_<name>`` and ``overall_<name>`` for each of the non-null ``measures``.

    ``order_by`` must be unique within a group. ``ranges`` is a bucketing expression that must be
    non-decreasing in that order. If it is omitted, Spark chooses ranges of about equal size.
    """
    if ranges is None:
        # Spark samples range bounds at random, so checkpoint before two branches depend on them.
        range_key = struct(spark_partition_id().alias("range"), *group_by)
        partitioned = df.repartitionByRange(*group_by, *order_by)
        partitioned = checkpoint(partitioned.withColumn("_stretch", range_key))
    else:
        partitioned = df.withColumn(
            "_stretch", struct(ranges.alias("range"), *group_by)
        )

    group_window = Window.partitionBy(*[f"_stretch.{name}" for name in group_by])
    preceding_window = group_window.orderBy("_stretch.range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned.groupBy("_stretch")
        .agg(*[F.sum(measure).alias(name) for name, measure in measures.items()])
        .select(
            "_stretch",
            *[
                zero_if_null(F.sum(name).over(preceding_window)).alias(
                    f"running_{name}"
                )
                for name in measures
            ],
            *[
                F.sum(name).over(group_window).alias(f"overall_{name}")
                for name in measures
            ],
        )
    )

    running_window = (
        Window.partitionBy("_stretch")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        f"running_{name}": col(f"running_{name}") + F.sum(measure).over(running_window)
        for name, measure in measures.items()
    }
    return (
        partitioned.join(offsets, "_stretch", "left")
        .withColumns(running_totals)
        .drop("_stretch")
    )


def with_row_number(
    df: DataFrame, output_col: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Prepend a bigint ``output_col`` with consecutive 1-based row numbers in the given order.

    ``monotonically_increasing_id`` has no gaps within a partition, so this needs only one shuffle.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    # This collects only one row per partition, regardless of input size.
    partition_stats = (
        partitioned.groupBy("_range").agg(count("*"), F.max("_id")).collect()
    )
    offsets, running_count = {}, 0
    for partition_id, row_count, max_id in sorted(partition_stats):
        running_count += row_count
        offsets[partition_id] = running_count - max_id
    offsets_sql = ", ".join(
        f"{offsets.get(partition_id, 0)}L"
        for partition_id in range(max(offsets, default=0) + 1)
    )
    return partitioned.select(
        expr(f"_id + array({offsets_sql})[_range]").alias(output_col), *df.columns
    )
