"""Input tables, each stored as a ``<name>.parquet`` file or directory in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starwharf.schemas import INPUT_SCHEMAS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
