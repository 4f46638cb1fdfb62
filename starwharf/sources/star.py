"""The star schema used by reports: fact rows that can be enriched from any dimension."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starwharf.errors import IncompleteTableError
from starwharf.functions.dates import CALENDAR_ATTRIBUTES, date_from_key
from starwharf.functions.line_facts import derived_columns
from starwharf.operators.joins import join_lookups
from starwharf.operators.sizing import fits_broadcast
from starwharf.schemas import DIMENSIONS, Dimension
from starwharf.sources.increments import dimension_store, fact_store
from starwharf.sources.tables import read_table
from starwharf.sources.warehouse import (
    FACT_PARTITION,
    FACT_TABLE,
    Warehouse,
    dimension_table,
)


@dataclass(frozen=True)
class StarSchema:
    """A sales fact table and a reader for its dimensions.

    Regardless of source, ``fact`` has ``order_date``, ``delivery_days``, ``is_late`` and
    ``profit_margin`` in addition to the keys and measures.
    """

    fact: DataFrame
    members: Callable[[Dimension], DataFrame]

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> StarSchema:
        """Read the current star schema from a rebuilt warehouse, star load output or data folder."""
        warehouse = Warehouse(spark, path)
        if warehouse.has(FACT_TABLE):
            return cls.built(warehouse)
        if not (fact_table := fact_store(warehouse)).exists():
            return cls.stored(spark, path)
        fact_df = fact_table.read().withColumns(derived_columns())
        return cls(
            fact_df,
            lambda dimension: dimension_store(warehouse, dimension)
            .read()
            .drop("batch_id"),
        )

    @classmethod
    def stored(cls, spark: SparkSession, data_dir: str) -> StarSchema:
        """Read the star schema from ``fact_lines`` and three dimension tables in a data folder."""
        fact_df = read_table(spark, data_dir, "fact_lines").withColumns(
            derived_columns()
        )
        return cls(
            fact_df, lambda dimension: read_table(spark, data_dir, dimension.table)
        )

    @classmethod
    def built(cls, warehouse: Warehouse) -> StarSchema:
        """Read the star schema from a rebuilt warehouse's gold layer, including all later loads.

        A rebuild reassigns surrogate keys and writes the fact table last. A dimension newer than
        the fact table would join the wrong attributes to its rows, so reading it raises an error.
        """

        def read_dimension(dimension: Dimension) -> DataFrame:
            table = dimension_table(dimension)
            if warehouse.completed_at(table) > warehouse.completed_at(FACT_TABLE):
                raise IncompleteTableError(
                    f"{table} is newer than the fact; finish the rebuild."
                )
            return dimension_store(warehouse, dimension).read().drop("batch_id")

        if not warehouse.has(FACT_TABLE):
            raise IncompleteTableError(
                f"No complete table at {warehouse.path(FACT_TABLE)}."
            )
        fact_df = (
            fact_store(warehouse)
            .read()
            .withColumnRenamed(FACT_PARTITION, "year")
            .withColumn("order_date", date_from_key("date_key"))
        )
        return cls(fact_df, read_dimension)

    def ordered_within(self, date_ranges: Sequence[tuple[date, date]]) -> StarSchema:
        """Return a copy with the fact table filtered to these inclusive order date ranges.

        The filters use the fact table's stored columns to allow predicate pushdown.
        """

        def build_predicate(column: str, to_literal: Callable[[date], object]) -> str:
            conditions = [
                f"{column} >= {to_literal(start)} AND {column} <= {to_literal(end)}"
                for start, end in date_ranges
            ]
            return " OR ".join(dict.fromkeys(conditions)) or "false"

        if "date_key" in self.fact.columns:
            pruned_df = self.fact.where(build_predicate("year", lambda day: day.year))
            fact_df = pruned_df.where(
                build_predicate("date_key", lambda day: int(f"{day:%Y%m%d}"))
            )
        else:
            fact_df = self.fact.where(
                build_predicate("order_date", lambda day: f"DATE '{day}'")
            )
        return replace(self, fact=fact_df)

    def lines(self, *columns: str, matched_only: bool = False) -> DataFrame:
        """Return the fact table enriched with the requested dimension and calendar columns.

        Only the dimensions containing those columns are read. A row with a null or unmatched
        foreign key gets null attributes, or is dropped if ``matched_only`` is set.
        """
        missing_cols = set(columns) - set(self.fact.columns)
        unknown_cols = missing_cols.difference(
            CALENDAR_ATTRIBUTES, *[d.attributes for d in DIMENSIONS]
        )
        if unknown_cols:
            raise ValueError(
                f"The star has no column named {', '.join(sorted(unknown_cols))}."
            )

        lookups = [
            (
                self.members(dimension).select(dimension.key, *attributes),
                [dimension.key],
            )
            for dimension in DIMENSIONS
            if (
                attributes := [
                    name for name in dimension.attributes if name in missing_cols
                ]
            )
        ]
        join_type = "inner" if matched_only else "left"
        calendar_cols = [
            derive(col("order_date")).alias(name)
            for name, derive in CALENDAR_ATTRIBUTES.items()
            if name in missing_cols
        ]
        return join_lookups(
            self.fact, lookups, spread_by="order_item_id", how=join_type
        ).select("*", *calendar_cols)

    def is_small(self, dimension: Dimension, *attributes: str) -> bool:
        """Return whether the dimension's key and these attributes are small enough to broadcast."""
        return fits_broadcast(
            self.members(dimension).select(dimension.key, *attributes)
        )
