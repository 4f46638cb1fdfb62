"""Incremental inputs: streaming file sources, and stored tables batched by arrival date."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType


def create_file_stream_reader(
    spark: SparkSession, schema: StructType | str
) -> DataStreamReader:
    """Create a file stream reader that ingests every new file, regardless of modification time.

    By default Spark ignores files more than a week older than the newest one it has seen.
    """
    return spark.readStream.schema(schema).option("maxFileAge", "36500d")


def split_by_arrival_date(
    df: DataFrame, arrival_col: str, num_batches: int
) -> list[DataFrame]:
    """Split ``df`` into ``num_batches`` equal date ranges of ``arrival_col``, earliest first.

    Every row is in exactly one batch; null arrivals go in the last. The boundaries depend on the
    data and ``num_batches``, so a job must track progress by rows processed, not by batch count.
    """
    arrived_at = col(arrival_col)
    min_date, max_date = df.agg(
        F.min(arrived_at).cast("date"), F.max(arrived_at).cast("date")
    ).first()
    batches = []
    for batch_number in range(1, num_batches):
        cutoff = min_date and min_date + timedelta(
            ((max_date - min_date).days + 1) * batch_number // num_batches
        )
        batches.append(df.where(arrived_at < cutoff))
        df = df.where(arrived_at.isNull() | (arrived_at >= cutoff))
    return [*batches, df]
