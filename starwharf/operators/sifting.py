"""Prefilter a table by key with a broadcast Bloom filter, without shuffling the table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    floor,
    lit,
    pmod,
    xxhash64,
)

from starwharf.storage import Stage

# The bitmap is broadcast, so its bucket count is fixed: at most 8 MiB of values.
NUM_BUCKETS = 2**19
_BITS_PER_BUCKET = 64


def prefilter_by_keys(
    df: DataFrame,
    key: Column,
    target_keys: DataFrame,
    stage: Stage,
    buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Return all rows whose ``key`` is in ``target_keys``, plus some false positives.

    ``target_keys`` has one column, of the same type as ``key``; null is a valid key. It grows with
    the data and cannot be broadcast, so its keys are hashed into a bitmap (a single-hash Bloom
    filter). A key whose bit is set keeps all its rows. The false positive rate is 3% for a million
    target keys and 50% for 23 million.
    """
    bucket, bit = _bucket_and_bit(target_keys[0], buckets)
    bitmap = stage(
        target_keys.groupBy(bucket.alias("_bucket")).agg(bit_or(bit).alias("_marks"))
    )
    bucket, bit = _bucket_and_bit(key, buckets)
    is_bit_set = (bucket == col("_bucket")) & (bit.bitwiseAND(col("_marks")) != 0)
    return df.join(broadcast(bitmap), is_bit_set, "left_semi")


def _bucket_and_bit(key: Column, buckets: int) -> tuple[Column, Column]:
    """Hash a key to a bucket index and a single-bit mask within that bucket."""
    bit_index = pmod(xxhash64(key), lit(buckets * _BITS_PER_BUCKET))
    bit_offset = (bit_index % _BITS_PER_BUCKET).cast("int")
    bit = call_function("shiftleft", lit(1).cast("long"), bit_offset)
    return floor(bit_index / _BITS_PER_BUCKET), bit
