"""Split a corpus into size-bounded shards using extendible hashing.

A bucket contains the documents whose hash starts with its prefix. An oversized bucket is split on
the next bit without affecting other buckets, so growing the corpus only ever splits shards.
The directory maps hash prefixes to buckets. It is stored in levels, each covering only the slots
that were still oversized in the previous level, so a few deep buckets do not double its size.

A shard id is its prefix with a 1 bit prepended: prefix 011 is shard 0b1011.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    shiftright,
    shiftrightunsigned,
    struct,
    substr,
    when,
    xxhash64,
)

from starwharf.functions.literals import quoted
from starwharf.llm.rows import unpack_row, pack_row
from starwharf.operators.joins import join_lookups
from starwharf.operators.running import with_row_number
from starwharf.storage import Stage, materialise, staging

SHARD_BYTES = 16 * 2**20
HASH_BITS = 62

# Capping the bits added per level bounds the number of slots one task aggregates for a bucket.
MAX_BITS_PER_LEVEL = 12


class DirectoryLevel(NamedTuple):
    """One directory level, mapping each ``slot`` (the first ``bits`` of a hash) to a ``bucket``."""

    bits: int
    entries: DataFrame


def assign_shards(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Add ``shard``, ``shard_prefix``, ``shard_bytes`` and the row's ``n_bytes`` to every row.

    Sizes are UTF-8 bytes of text. A shard's rows are colocated in one partition and keep their
    storage order, so each shard of a sorted corpus is a sorted sample of it.

    A shard exceeds ``max_bytes`` only if a single text does; that text is not split and gets its
    own shard. Null and empty texts count as 0 bytes, and null ids are hashed like any other.
    Duplicate rows are preserved, in one shard if they fit and across several otherwise. Empty input
    produces no shards. Other columns pass through unless an added column has the same name.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    rows = pack_row(
        docs,
        hash=_hash("doc_id", "text"),
        n_bytes=coalesce(octet_length("text"), lit(0)).cast("long"),
        arrival=_storage_order_key(docs),
    )
    with staging("sharding") as stage:
        sizes = stage(_sizes_by_hash(rows))
        oversized_duplicates = sizes.where(
            (col("copies") > 1) & (col("n_bytes") > max_bytes)
        )
        if not oversized_duplicates.isEmpty():
            rows = _salt_duplicate_hashes(rows, oversized_duplicates)
            sizes = stage(_sizes_by_hash(rows))
        directory = _build_directory(sizes, max_bytes, stage)

    for bits, entries in directory:
        slot_col = f"slot_{bits}"
        bucket_col = f"bucket_{bits}"
        rows = rows.withColumn(slot_col, _hash_prefix(bits))
        rows = join_lookups(
            rows, [(entries.toDF(slot_col, bucket_col), [slot_col])], spread_by="hash"
        )
    bucket_col = coalesce(*[f"bucket_{level.bits}" for level in directory])
    sharded = (
        rows.select("row", "n_bytes", "arrival", bucket_col.alias("bucket"))
        .select("row", "n_bytes", "arrival", "bucket.*")
        .repartition("shard")
        .sortWithinPartitions("shard", "arrival")
        .withColumn("shard_prefix", substr(F.bin("shard"), lit(2)))
    )
    return unpack_row(sharded, "shard", "shard_prefix", "shard_bytes", "n_bytes")


def write_shards(sharded: DataFrame, output_dir: str) -> DataFrame:
    """Write one Parquet file per shard to ``shard=<id>`` in a new directory, and read it back."""
    sharded.write.partitionBy("shard").parquet(output_dir)
    written = sharded.sparkSession.read.schema(sharded.schema).parquet(output_dir)
    return written.select(*map(quoted, sharded.columns))


def _build_directory(
    sizes: DataFrame, max_bytes: int, stage: Stage
) -> list[DirectoryLevel]:
    """Split buckets until all fit. Each level adds the bits its largest bucket is expected to need."""
    directory, bits = [], 0
    largest_bytes = sizes.agg(F.sum("n_bytes")).first()[0] or 0
    while True:
        split_bits = math.ceil(math.log2(max(largest_bytes / max_bytes, 1)))
        depths = range(
            bits, min(bits + min(split_bits + 1, MAX_BITS_PER_LEVEL), HASH_BITS) + 1
        )
        bits = depths[-1]
        slots = materialise(
            _first_fitting_buckets(sizes, depths, max_bytes), "shard-directory"
        )
        directory.append(DirectoryLevel(bits, slots.select("slot", "bucket")))
        oversized = slots.where(col("bucket").isNull())
        largest_bytes = oversized.agg(F.max("n_bytes")).first()[0]
        if largest_bytes is None:
            return directory
        sizes = stage(
            sizes.join(oversized, _hash_prefix(bits) == oversized["slot"], "semi")
        )


def _first_fitting_buckets(
    sizes: DataFrame, depths: range, max_bytes: int
) -> DataFrame:
    """Return each slot's byte size and its shortest-prefix bucket that needs no split, if any."""
    bits = depths[-1]
    slots = sizes.groupBy(_hash_prefix(bits).alias("slot")).agg(
        F.sum("n_bytes").alias("n_bytes"), count("*").alias("hashes")
    )
    leaf_shard = col("slot") + lit(1 << bits)
    candidate_shards = array(
        *[shiftright(leaf_shard, bits - depth) for depth in depths]
    )
    window = Window.partitionBy("shard")
    buckets = slots.withColumn("shard", explode(candidate_shards)).withColumns(
        {
            "shard_bytes": F.sum("n_bytes").over(window),
            "hashes": F.sum("hashes").over(window),
        }
    )
    is_final = (col("shard_bytes") <= max_bytes) | (col("hashes") == 1)
    shallowest_bucket = F.min(when(is_final, struct("shard", "shard_bytes")))
    return buckets.groupBy("slot", "n_bytes").agg(shallowest_bucket.alias("bucket"))


def _salt_duplicate_hashes(
    rows: DataFrame, oversized_duplicates: DataFrame
) -> DataFrame:
    """Salt each row's hash in oversized duplicate groups, since no prefix can split equal hashes."""
    oversized_duplicates = materialise(
        oversized_duplicates.select("hash", "copies"), "shard-piles"
    )
    joined = join_lookups(rows, [(oversized_duplicates, ["hash"])], spread_by="arrival")
    numbered = with_row_number(
        joined.where("copies IS NOT NULL"), "copy", ["hash", "arrival"]
    )
    salted = numbered.withColumn(
        "hash", _hash("hash", col("copy") % col("copies"))
    ).drop("copy")
    return joined.where("copies IS NULL").unionByName(salted).drop("copies")


def _sizes_by_hash(rows: DataFrame) -> DataFrame:
    return rows.groupBy("hash").agg(
        F.sum("n_bytes").alias("n_bytes"), count("*").alias("copies")
    )


def _hash(*columns: Column | str) -> Column:
    return shiftrightunsigned(xxhash64(*columns), 64 - HASH_BITS)


def _hash_prefix(bits: int) -> Column:
    return shiftright("hash", HASH_BITS - bits)


def _storage_order_key(docs: DataFrame) -> Column:
    """Build a sort key for storage order, since Spark reads a table's files by size, not by name."""
    row_id = monotonically_increasing_id()
    try:
        metadata = docs.metadataColumn("_metadata")
    except AnalysisException:
        return row_id
    return struct(
        length(metadata["file_name"]),
        metadata["file_name"],
        metadata["file_block_start"],
        row_id,
    )
