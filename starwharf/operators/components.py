"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never grows, and a chain of n nodes converges in about log n iterations rather than n. Before the
first iteration, each task contracts its edges locally, which resolves most small components.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from starwharf.operators.joins import join_lookups
from starwharf.storage import materialise, staged


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the ``root`` of its component, which is the smallest node in it.

    ``edges`` has two bigint columns of node ids, in either order. Root nodes have no output row.
    Each iteration deletes the previous one's staged edges, so only the result remains in shared
    storage.
    """
    src, dst = edges.columns
    current_edges = edges.where(col(src) != col(dst)).select(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    )
    with ExitStack() as stack:
        current_edges = stack.enter_context(
            staged(_contract_batches(current_edges.distinct()), "links")
        )
        while not _is_star_forest(current_edges):
            with staged(_large_star(current_edges), "links") as large_star_edges:
                stack.close()
                current_edges = stack.enter_context(
                    staged(_small_star(large_star_edges), "links")
                )
        return materialise(current_edges.toDF("node", "root"), "roots")


def _contract_batches(edges: DataFrame) -> DataFrame:
    """Replace each Arrow batch of edges with a star forest that has the same components."""

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, endpoints = np.unique(
                np.concatenate(batch.columns), return_inverse=True
            )
            endpoints = endpoints.reshape(2, -1)
            parent = np.arange(len(nodes))
            while (endpoints[0] != endpoints[1]).any():
                np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
                while (parent[parent] != parent).any():
                    parent = parent[parent]
                endpoints = parent[endpoints]
            is_leaf = nodes[parent] != nodes
            yield pa.record_batch(
                [nodes[is_leaf], nodes[parent][is_leaf]], names=["high", "low"]
            )

    return edges.sortWithinPartitions("low").mapInArrow(
        contract, "high bigint, low bigint"
    )


def _lowest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = _lowest_neighbours(edges).withColumnRenamed("high", "low")
    joined = join_lookups(edges, [(min_neighbours, ["low"])], spread_by="high")
    return joined.select("high", coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = join_lookups(
        edges, [(_lowest_neighbours(edges), ["high"])], spread_by="low"
    )
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined.select(new_high.alias("high"), col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    is_unconverged = (count("*") > 1) & bool_or(col("end") == "high")
    return (
        endpoints.groupBy("node")
        .agg(is_unconverged.alias("unsettled"))
        .where("unsettled")
        .isEmpty()
    )
