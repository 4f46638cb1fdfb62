"""Value-level cleaning reports: parse errors, label normalisation and redundant columns."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from starwharf.functions.numbers import zero_if_null
from starwharf.functions.raw_text import (
    is_present,
    is_readable,
    parse_as,
    null_if_missing,
)
from starwharf.operators.joins import join_lookups
from starwharf.operators.reshape import unpivot_columns, fill_missing_labels
from starwharf.plans.profiling.exact import row_count
from starwharf.schemas import (
    CLEAN_BY_NAME,
    LABEL_COLUMNS,
    REDUNDANT_COLUMNS,
    TYPED_COLUMNS,
    CleanColumn,
    ColumnKind,
    group_sources_by_kind,
)
from starwharf.storage import materialise


def unreadable_values(raw: DataFrame) -> DataFrame:
    """Count missing, parseable and unparseable values per typed column.

    Also reports each column's most frequent unparseable value.
    """
    names = [column.source for column in TYPED_COLUMNS]
    frequency = col("rows")
    invalid_value = col("offender")
    most_frequent_first = when(
        invalid_value.isNotNull(), struct(-frequency, invalid_value)
    )
    error_stats = (
        unpivot_columns(raw, names)
        .where(
            ~_apply_rule_by_kind(TYPED_COLUMNS, lambda kind: is_readable(kind, "value"))
        )
        .groupBy("column_name", null_if_missing("value").alias("offender"))
        .agg(count("*").alias("rows"))
        .groupBy("column_name")
        .agg(
            F.sum(when(invalid_value.isNull(), frequency)).alias("missing"),
            F.sum(when(invalid_value.isNotNull(), frequency)).alias("unreadable"),
            F.min(most_frequent_first).offender.alias("top_unreadable"),
        )
    )
    missing_count = zero_if_null("missing")
    error_count = zero_if_null("unreadable")
    expected_type = _apply_rule_by_kind(
        TYPED_COLUMNS,
        lambda kind: lit(
            (ColumnKind.INTEGER if kind is ColumnKind.FLAG else kind).value
        ),
    )
    return fill_missing_labels(error_stats, "column_name", names).select(
        "column_name",
        expected_type.alias("expected_type"),
        missing_count.alias("missing_values"),
        (row_count(raw) - missing_count - error_count).alias("readable_values"),
        error_count.alias("unreadable_values"),
        "top_unreadable",
    )


def count_parse_errors(raw: DataFrame) -> dict[str, int]:
    """Count only the unparseable values per typed column, without shuffling the rows."""
    counts = {
        c.source: count_if(~is_readable(c.kind, c.source) & is_present(c.source))
        for c in TYPED_COLUMNS
    }
    return dict(zip(counts, raw.agg(*counts.values()).first()))


def build_spelling_map(raw: DataFrame) -> DataFrame:
    """Map each raw label spelling to its normalised value, and count the spellings per value."""
    normalised = _apply_rule_by_kind(
        LABEL_COLUMNS, lambda kind: parse_as(kind, "raw_value")
    )
    spellings = materialise(
        unpivot_columns(raw, [column.source for column in LABEL_COLUMNS])
        .where(col("value").isNotNull())
        .groupBy("column_name", col("value").alias("raw_value"))
        .agg(count("*").alias("row_count"))
        .withColumn("label", struct("column_name", normalised.alias("clean_value"))),
        "spellings",
    )
    spelling_counts = spellings.groupBy("label").agg(count("*").alias("spellings"))
    return join_lookups(
        spellings, [(spelling_counts, ["label"])], spread_by="raw_value"
    ).select("column_name", "raw_value", "label.clean_value", "row_count", "spellings")


def compare_redundant_columns(raw: DataFrame) -> DataFrame:
    """Compare each redundant raw column with its retained counterpart to measure data loss.

    A row is conflicting if both columns have a value and the values differ, and recoverable if
    only the dropped column has one. Parsing is skipped for identical strings, which covers nearly
    all rows.
    """

    def compare_pair(dropped: str, retained: CleanColumn) -> Column:
        differs = ~col(dropped).eqNullSafe(col(retained.source))
        redundant = parse_as(retained.kind, dropped)
        value = parse_as(retained.kind, retained.source)
        return struct(
            lit(dropped).alias("dropped_column"),
            lit(retained.source).alias("kept_column"),
            count_if(differs & (redundant != value)).alias("conflicting_rows"),
            count_if(differs & redundant.isNotNull() & value.isNull()).alias(
                "recoverable_rows"
            ),
        )

    pairs = [
        compare_pair(dropped, CLEAN_BY_NAME[name])
        for dropped, name in REDUNDANT_COLUMNS.items()
    ]
    totals = raw.agg(array(*pairs).alias("pairs"), count("*").alias("row_count"))
    return totals.select(inline("pairs"), "row_count")


def _apply_rule_by_kind(
    columns: Sequence[CleanColumn], rule: Callable[[ColumnKind], Column]
) -> Column:
    """Apply ``rule`` to each unpivoted row, based on the kind of its ``column_name``."""
    sources = group_sources_by_kind(columns)
    return coalesce(
        *[
            when(col("column_name").isin(names), rule(kind))
            for kind, names in sources.items()
        ]
    )
