"""Size-based broadcast and partitioning decisions."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

# Typical maximum size of a Parquet row group, which cannot be split across tasks.
ROW_GROUP_BYTES = 128 * 2**20

# Below this size, processing in a single task is faster than shuffling.
SMALL_INPUT_BYTES = 4 * 2**20

_MAX_TASKS = 2**31 - 1


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows``, based on file sizes for a stored table."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether ``rows`` is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(rows) <= threshold


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a stored table across all cores if its scan would leave most of them idle.

    The shuffle is worthwhile before expensive per-row work. A table large enough to have a row
    group per core is returned unchanged, without being scanned.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    if not SMALL_INPUT_BYTES <= estimated_bytes(rows) < num_cores * ROW_GROUP_BYTES:
        return rows
    num_nonempty_partitions = len(
        rows.select(spark_partition_id()).distinct().collect()
    )
    return (
        rows.repartition(num_cores) if 3 * num_nonempty_partitions < num_cores else rows
    )


def coalesce_scan(rows: DataFrame, file_bytes: int) -> DataFrame:
    """Coalesce a scan of ``file_bytes`` to about one row group of input per partition.

    Spark counts every file as at least 4 MiB, so each task reads only a few dozen small files and
    would write a tiny output file. This needs no shuffle and never coalesces below the core count.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.coalesce(
        min(max(num_cores, math.ceil(file_bytes / ROW_GROUP_BYTES)), _MAX_TASKS)
    )
