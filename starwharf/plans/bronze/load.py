"""Ingest CSV exports into the bronze layer.

All columns are loaded as strings without cleaning, so dirty data never fails the load and
downstream layers can always be rebuilt from bronze.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count, explode, split, when

from starwharf.plans.profiling import exact
from starwharf.schemas import RAW_COLUMNS
from starwharf.session import run_in_parallel
from starwharf.sources import exports
from starwharf.sources.warehouse import (
    BRONZE_EXPORTS_PATH,
    Warehouse,
    as_dicts,
    require_row_count,
)
from starwharf.storage import staged

QUARANTINE_TABLE = f"{BRONZE_EXPORTS_PATH}/table=quarantine"
QUARANTINE_COLUMNS = ("file_name", "problem", "record")
PREVIEW_COLUMNS = ("order_id", "order_item_id", "sales", "order_region")


def load_by_header(
    folder: str, warehouse: Warehouse, *, profile: bool = True
) -> DataFrame:
    """Overwrite the raw table with the exports in ``folder``, matching columns by header name."""
    parsed = exports.read_by_header(warehouse.spark, folder)
    if not profile:
        return _write_bronze_tables(parsed.drop("clean_header"), warehouse)
    # Stage the parsed records: profiling takes several passes, each over a subset of columns.
    with staged(parsed, "export-records") as records:
        present_columns = _get_present_columns(records) or RAW_COLUMNS
        warehouse.report(
            "export_profile",
            **exact.profile(filter_valid_records(records).select(*present_columns)),
        )
        return _write_bronze_tables(records.drop("clean_header"), warehouse)


def load_by_position(folder: str, warehouse: Warehouse) -> DataFrame:
    """Overwrite the raw table with the exports in ``folder``, matching columns by position."""
    return _write_bronze_tables(
        exports.read_by_position(warehouse.spark, folder), warehouse
    )


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Return the valid records to load into the raw table."""
    return records.where(col("problem").isNull())


def rejected(records: DataFrame) -> DataFrame:
    """Return invalid records for quarantine, with file name, rejection reason and raw text."""
    return records.where(col("problem").isNotNull()).select(*QUARANTINE_COLUMNS)


def _get_present_columns(records: DataFrame) -> list[str]:
    """Return the declared columns present in at least one loaded file."""
    headers = filter_valid_records(records).select("clean_header").distinct()
    column_names = headers.select(explode(split("clean_header", ",")).alias("name"))
    declared_names = column_names.where(col("name").isin(*RAW_COLUMNS)).distinct()
    return sorted((row.name for row in declared_names.collect()), key=RAW_COLUMNS.index)


def _write_bronze_tables(records: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write the raw and quarantine tables in one pass; fail if read and written counts differ."""
    observation = Observation()
    target_table = when(col("problem").isNull(), "orders_raw").otherwise("quarantine")
    raw, quarantine = warehouse.replace_split(
        BRONZE_EXPORTS_PATH,
        records.observe(observation, count("*").alias("records")).withColumn(
            "table", target_table
        ),
        {"orders_raw": RAW_COLUMNS, "quarantine": QUARANTINE_COLUMNS},
    )
    raw_count, quarantine_count, sample = run_in_parallel(
        warehouse.spark,
        raw.count,
        quarantine.count,
        lambda: as_dicts(exact.sample_rows(raw, PREVIEW_COLUMNS, 5)),
    )
    records_read = observation.get["records"]
    require_row_count("The raw layer", raw_count + quarantine_count, records_read)
    warehouse.report(
        "raw_layer",
        records_read=records_read,
        records_quarantined=quarantine_count,
        rows=raw_count,
        sample=sample,
    )
    return raw
