"""Group near-duplicate documents with MinHash LSH, avoiding all-pairs comparison within buckets.

1. Exact duplicates collapse into one *node*, whose signature assigns it to one bucket per band.
2. A bucket's most central node is its *centre*. The other members of a centre's buckets form its
   *candidate group*. Each is compared with the centre, first by signature and then by shingle set.
3. Connected components are computed from the edges by alternating large-star and small-star steps.
4. A candidate group that lies in a single component is resolved. In the others, an upper bound on
   overlap prunes nodes that cannot match any other component. Remaining nodes outside the group's
   largest component are *probes*, whose shingle sets are compared with those of the group's
   members in tiles of bounded size. Each tile returns only edges that merge components.

This connects every pair that an all-pairs comparison within each bucket would, yet a cluster of a
million near-duplicates costs only about a million comparisons.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from starwharf.llm.minhash import MinHash
from starwharf.llm.rows import unpack_row, pack_row
from starwharf.llm.words import group_offsets
from starwharf.operators.components import find_connected_components
from starwharf.operators.joins import join_lookups
from starwharf.storage import Stage, materialise, staging

# Each side of a tile holds about this many shingles.
TILE_SHINGLES = 100_000

# The first pass over a candidate group processes one column of tiles, which usually connects most
# of it. Each later pass multiplies the column limit by this factor, until no probes remain.
COLUMN_GROWTH = 32


def near_duplicate_groups(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    A component is identified by its smallest id, and that document is kept. A text that is null or
    has no words has no shingles and forms a singleton component. Long texts are not truncated.

    Null ids sort last, and different texts with the same id are ordered by fingerprint. Duplicate
    rows each get the same result. Empty input returns no rows, and other columns are ignored.
    """
    return _build_duplicate_groups(docs, minhash).select(
        "key.doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows kept by :func:`near_duplicate_groups`, deduplicated and with all columns."""
    kept_keys = _build_duplicate_groups(docs, minhash).where("kept").select("key")
    return unpack_row(
        pack_row(docs, key=_key())
        .dropDuplicates(["key"])
        .join(kept_keys, "key", "semi")
    )


def _key() -> Column:
    """Build a row key from the id and a 128-bit text digest, wide enough to ignore collisions."""
    return struct(
        "doc_id", unhex(substring(sha2("text", 256), 1, 32)).alias("fingerprint")
    )


def _build_duplicate_groups(docs: DataFrame, minhash: MinHash) -> DataFrame:
    rows = docs.select(_key().alias("key"), "text")
    sketches = rows.select("key", minhash.sketch("text").alias("sketch"))
    sort_key = struct(col("key.doc_id").isNull().alias("unnamed"), "key")
    with staging("near-duplicates") as stage:
        sketches = stage(sketches.select("key", "key.fingerprint", "sketch.*"))
        nodes = stage(
            sketches.where("size > 0")
            .groupBy("fingerprint", "size")
            .agg(F.min(sort_key).alias("first"), first("signature").alias("signature"))
            .withColumn("node", monotonically_increasing_id())
        )
        clustered = stage(
            _with_roots(
                nodes.drop("signature"), _cluster_nodes(rows, nodes, minhash, stage)
            )
        )
        representatives = stage(
            clustered.groupBy("root").agg(F.min("first")["key"].alias("head"))
        )
        assignments = join_lookups(
            clustered, [(representatives, ["root"])], spread_by="node"
        )
        assignments = stage(assignments.select("fingerprint", "head"))

        representative = coalesce("head", "key")
        groups = join_lookups(
            sketches, [(assignments, ["fingerprint"])], spread_by="key"
        ).select(
            "key",
            col("size").alias("n_shingles"),
            representative["doc_id"].alias("component_id"),
            (representative == col("key")).alias("kept"),
        )
        return materialise(groups, "near-duplicate-groups")


def _cluster_nodes(
    rows: DataFrame, nodes: DataFrame, minhash: MinHash, stage: Stage
) -> DataFrame:
    """Return the component ``root`` of every non-root ``node``."""
    candidates = stage(_build_candidate_groups(nodes, minhash, stage))
    # Compute and store full shingle sets only for texts that share a bucket.
    candidate_nodes = candidates.select(
        explode(array("node", "centre")).alias("node")
    ).distinct()
    candidate_keys = nodes.join(candidate_nodes, "node").select("node", "first.key")
    texts = rows.dropDuplicates(["key"]).join(candidate_keys, "key")
    shingle_sets = stage(
        texts.select("node", minhash.shingles("text").alias("shingles"))
    )

    signatures = nodes.select("node", "signature")
    roots = find_connected_components(
        _find_centre_edges(candidates, signatures, shingle_sets, minhash, stage)
    )
    pending = _find_unresolved_groups(candidates, roots, stage)
    if pending.isEmpty():
        return roots

    size = col("size")
    max_overlap = col("foreign")
    bounds = _overlap_bounds(
        shingle_sets.join(pending.select("node", "root").distinct(), "node"), stage
    )
    viable_nodes = bounds.where(minhash.is_similar(max_overlap, size, max_overlap))
    pending = stage(pending.join(viable_nodes, "node", "semi"))
    max_columns = 1
    while not pending.isEmpty():
        unresolved = _find_unresolved_groups(
            pending.select(*candidates.columns), roots, stage
        )
        tile_column = pmod(xxhash64("node", lit(max_columns)), col("columns"))
        is_probe = (col("root") != col("leader")) & (tile_column < max_columns)
        unresolved = unresolved.withColumn("column", when(is_probe, tile_column))
        edges = stage(
            _find_tile_edges(
                stage(unresolved.join(shingle_sets, "node")), max_columns, minhash
            )
        )
        if not edges.isEmpty():
            roots = find_connected_components(roots.union(edges))
        pending = unresolved.where(
            col("column").isNull() & (col("columns") > max_columns)
        )
        max_columns *= COLUMN_GROWTH
    return roots


def _build_candidate_groups(
    nodes: DataFrame, minhash: MinHash, stage: Stage
) -> DataFrame:
    """Return each ``centre`` with every ``node`` in its candidate group and that node's ``size``.

    A bucket's centre is the member with the most collisions across all its buckets. Among variants
    of one text this is the original, which all of them are likely to match.
    """
    bucket = explode(minhash.buckets(col("signature"))).alias("bucket")
    node_buckets = nodes.select("node", "size", bucket)
    shared_buckets = stage(
        node_buckets.groupBy("bucket").agg(count("*").alias("crowd")).where("crowd > 1")
    )
    members = stage(
        join_lookups(
            node_buckets, [(shared_buckets, ["bucket"])], spread_by="node", how="inner"
        )
    )
    collision_counts = members.groupBy("node").agg(F.sum("crowd").alias("meetings"))
    centre = F.max(struct("meetings", "node"))["node"].alias("centre")
    centres = stage(
        members.join(collision_counts, "node").groupBy("bucket").agg(centre)
    )
    pairs = join_lookups(
        members, [(centres, ["bucket"])], spread_by="node", how="inner"
    )
    return pairs.where("node != centre").select("centre", "node", "size").distinct()


def _find_centre_edges(
    candidates: DataFrame,
    signatures: DataFrame,
    shingle_sets: DataFrame,
    minhash: MinHash,
    stage: Stage,
) -> DataFrame:
    """Find nodes similar to their centre. Shingle sets are joined only where signatures agree."""
    node_value = col("mine")
    centre_value = col("theirs")

    def filter_pairs(
        pairs: DataFrame, values: DataFrame, condition: Column
    ) -> DataFrame:
        centre_lookups = [(values.toDF("centre", "theirs"), ["centre"])]
        joined = join_lookups(pairs, centre_lookups, spread_by="node", how="inner")
        return (
            joined.join(values.toDF("node", "mine"), "node")
            .where(condition)
            .select("node", "centre")
        )

    likely_pairs = stage(
        filter_pairs(
            candidates, signatures, minhash.signatures_agree(node_value, centre_value)
        )
    )
    sizes = [
        F.size(s).cast("long")
        for s in (array_intersect(node_value, centre_value), node_value, centre_value)
    ]
    return filter_pairs(likely_pairs, shingle_sets, minhash.is_similar(*sizes))


def _find_unresolved_groups(
    candidates: DataFrame, roots: DataFrame, stage: Stage
) -> DataFrame:
    """Return the members of candidate groups that span multiple components, with their ``root``.

    ``leader`` is the group's largest component. ``rows`` is the number of tile rows needed for all
    members, and ``columns`` the number of tile columns needed for those outside ``leader``.
    """
    labelled = stage(_with_roots(candidates, roots))
    components = labelled.groupBy("centre", "root").agg(F.sum("size").alias("shingles"))
    group_stats = components.groupBy("centre").agg(
        F.max(struct("shingles", "root"))["root"].alias("leader"),
        ceil(F.sum("shingles") / TILE_SHINGLES).alias("rows"),
        ceil((F.sum("shingles") - F.max("shingles")) / TILE_SHINGLES).alias("columns"),
    )
    unresolved = stage(group_stats.where("columns > 0"))
    return stage(
        join_lookups(
            labelled, [(unresolved, ["centre"])], spread_by="node", how="inner"
        )
    )


def _overlap_bounds(shingle_sets: DataFrame, stage: Stage) -> DataFrame:
    """Return each node's ``size`` and its count of shingles also in other components, ``foreign``.

    That count is an upper bound on its overlap with any node it is not yet connected to.
    """
    size = F.size("shingles").cast("long").alias("size")
    node_shingles = stage(shingle_sets).select("node", "root", size, "shingles")
    node_shingles = node_shingles.select(
        "node", "root", "size", explode("shingles").alias("shingle")
    )
    shingle_flags = node_shingles.groupBy("shingle").agg(
        (F.min("root") < F.max("root")).alias("several")
    )
    shared_shingles = stage(shingle_flags.where("several").select("shingle"))
    overlaps = join_lookups(
        node_shingles, [(shared_shingles, ["shingle"])], spread_by="node", how="inner"
    )
    return overlaps.groupBy("node", "size").agg(count("*").alias("foreign"))


def _find_tile_edges(
    contest: DataFrame, max_columns: int, minhash: MinHash
) -> DataFrame:
    """Compare each probe (a node with a ``column``) with its group's members, tile by tile."""
    all_rows = sequence(lit(0), col("rows") - 1)
    active_columns = sequence(lit(0), least("columns", lit(max_columns)) - 1)
    probes = contest.dropna(subset="column").withColumn("row", explode(all_rows))
    members = contest.withColumn("column", explode(active_columns)).withColumn(
        "row", pmod(xxhash64("node"), col("rows"))
    )
    tile_keys = ["centre", "row", "column"]
    left, right = (
        side.select(*tile_keys, "root", "shingles") for side in (probes, members)
    )

    def compare_tile(tile_probes: pa.Table, tile_members: pa.Table) -> pa.Table:
        return _find_spanning_edges(tile_probes, tile_members, minhash)

    tiles = left.groupBy(*tile_keys).cogroup(right.groupBy(*tile_keys))
    return tiles.applyInArrow(compare_tile, "node bigint, root bigint")


def _find_spanning_edges(
    probes: pa.Table, members: pa.Table, minhash: MinHash
) -> pa.Table:
    """Return a minimal set of edges between roots connecting each probe to all similar members."""
    combined = pa.concat_tables(
        [side.select(["root", "shingles"]) for side in (members, probes)]
    )
    roots = np.array(combined["root"].to_numpy())
    sizes = pc.list_value_length(combined["shingles"]).to_numpy().astype(np.int64)
    distinct, codes = np.unique(
        pc.list_flatten(combined["shingles"]), return_inverse=True
    )
    offsets = group_offsets(sizes)
    num_members = len(members)
    edges = []
    for index in range(num_members, len(combined) if num_members else 0):
        in_probe = np.zeros(len(distinct), np.int64)
        in_probe[codes[offsets[index] : offsets[index + 1]]] = 1
        overlaps = np.add.reduceat(
            in_probe[codes[: offsets[num_members]]], offsets[:num_members]
        )
        matched_roots = roots[:num_members][
            minhash.is_similar(overlaps, sizes[index], sizes[:num_members])
        ]
        for root in set(matched_roots) - {roots[index]}:
            edges.append((root, roots[index]))
            roots[roots == root] = roots[index]
    return pa.table(
        list(np.array(edges, np.int64).reshape(-1, 2).T), names=["node", "root"]
    )


def _with_roots(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return rows.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))
