"""Bronze layer jobs over the export archive in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starwharf.plans.bronze import audit, load
from starwharf.sources.archive import restored_exports
from starwharf.sources.tables import read_table
from starwharf.sources.warehouse import Warehouse


def bronze_profile_and_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Profile the exports, then load them as strings, matching columns by header name."""
    with restored_exports(spark, data_dir) as folder:
        return load.load_by_header(folder, Warehouse.at(spark, output))


def bronze_declared_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the exports as strings, mapping fields to the declared schema by position."""
    with restored_exports(spark, data_dir) as folder:
        return load.load_by_position(folder, Warehouse.at(spark, output))


def export_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the exports for header drift, malformed records and duplicate files."""
    return audit.audit_files(read_table(spark, data_dir, "order_exports"))
