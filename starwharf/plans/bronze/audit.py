"""Audit CSV exports before ingestion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, nullif, size, struct

from starwharf.functions import csv_text
from starwharf.operators.joins import join_lookups
from starwharf.operators.sizing import spread
from starwharf.sources.records import read_batches_with_digest
from starwharf.storage import materialise


def audit_files(files: DataFrame) -> DataFrame:
    """Audit each file, given its ``file_name``, ``received_at`` and ``content`` or ``path``.

    The result reports header drift from the declared schema, the number of malformed records
    (such as a field count that differs from the header), and any earlier byte-identical file.
    """
    # Materialise one narrow row per file so duplicate detection does not reread the contents.
    summaries = materialise(_summarize_files(spread(files)), "export-audit")
    originals = summaries.groupBy("digest").agg(
        F.min(struct("received_at", "file_name")).file_name.alias("original")
    )
    return join_lookups(
        summaries, [(originals, ["digest"])], spread_by="file_name"
    ).select(
        "file_name",
        "clean_header",
        "absent_columns",
        "unknown_columns",
        "has_collision",
        "record_count",
        "malformed_records",
        nullif("original", "file_name").alias("copy_of"),
    )


def _summarize_files(files: DataFrame) -> DataFrame:
    def is_malformed(record: Column, index: Column) -> Column:
        return col("is_broken")[index] | (
            size(csv_text.fields(record)) != size("names")
        )

    return (
        read_batches_with_digest(files)
        .withColumn("names", csv_text.parse_header(col("header")))
        .groupBy("file_name", "received_at", "digest")
        .agg(
            F.min("names").alias("header"),
            F.sum(size("records")).alias("record_count"),
            F.sum(size(F.filter("records", is_malformed))).alias("malformed_records"),
        )
        .select("*", inline(array(csv_text.layout(col("header")))))
        .drop("header", "positions")
    )
