"""Tests for sharding against a reference that splits hash buckets recursively."""

from collections import Counter
from pathlib import Path

from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, lpad, octet_length, xxhash64

from starwharf.llm import queries, sharding
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, write_corpus_dataset, documents
from tests.support import assert_same_rows, collect_in_order, rows


def split(entries, max_bytes, prefix=""):
    total_bytes = sum(n_bytes for *_, n_bytes in entries)
    if total_bytes <= max_bytes or len(entries) == 1:
        return [
            (doc_id, int("1" + prefix, 2), prefix, total_bytes)
            for doc_id, *_ in entries
        ]
    child_buckets = {
        prefix + bit: [e for e in entries if e[1].startswith(prefix + bit)]
        for bit in "01"
    }
    return [
        row
        for child_prefix, bucket in child_buckets.items()
        for row in split(bucket, max_bytes, child_prefix)
    ]


def test_only_oversized_buckets_are_split(realistic):
    docs = documents([*realistic, *EDGE_CASE_DOCUMENTS])
    hash_bits = lpad(F.bin(xxhash64("doc_id", "text")), 64, "0")
    entries = docs.select(
        "doc_id", hash_bits, coalesce(octet_length("text"), lit(0))
    ).collect()
    sharded_df = sharding.assign_shards(docs, 90_000)
    actual = rows(sharded_df, "doc_id", "shard", "shard_prefix", "shard_bytes")
    assert_same_rows(actual, split(entries, 90_000))
    assert [doc_id for doc_id, *_, size in actual if size > 90_000] == [9005, 9006]


def test_duplicate_rows_are_distributed_across_shards_within_size_limit(no_broadcast):
    records = [(1, "x" * 10)] * 150 + [(n, "y" * 10) for n in range(2, 300)]
    actual = rows(
        sharding.assign_shards(documents(records), 900),
        "doc_id",
        "shard",
        "shard_bytes",
    )
    assert [row[0] for row in actual] == [doc_id for doc_id, _ in records]
    rows_per_shard = Counter(shard for _, shard, _ in actual)
    assert all(size == 10 * rows_per_shard[shard] <= 900 for _, shard, size in actual)


def test_shard_files_preserve_input_order(spark, tmp_path):
    docs = documents([(n, "x" * n) for n in range(400)])
    sorted_df = docs.repartitionByRange(5, "doc_id").sortWithinPartitions("doc_id")
    sorted_df.write.parquet(f"{tmp_path}/in")
    sharded_df = sharding.assign_shards(spark.read.parquet(f"{tmp_path}/in"), 30_000)
    written_df = sharding.write_shards(sharded_df, f"{tmp_path}/out")
    assert rows(written_df, "doc_id", "text") == rows(docs, "doc_id", "text")
    files = list(tmp_path.glob("out/shard=*/*.parquet"))
    assert len(files) == len({file.parent for file in files}) == 4
    for file in files:
        ids = collect_in_order(spark.read.parquet(str(file)), "doc_id")
        assert ids == sorted(ids)


def test_job_returns_manifest_of_written_documents(spark, tmp_path):
    output_dir = Path(tmp_path, "shards")
    manifest_df = queries.corpus_shards(
        spark, write_corpus_dataset(tmp_path, EDGE_CASE_DOCUMENTS), str(output_dir)
    )
    doc_sizes = [
        (doc_id, len((text or "").encode())) for doc_id, text, *_ in EDGE_CASE_DOCUMENTS
    ]
    total_bytes = sum(size for _, size in doc_sizes)
    assert_same_rows(
        manifest_df.collect(), [(*entry, 1, "", total_bytes) for entry in doc_sizes]
    )
    assert [partition_dir.name for partition_dir in output_dir.glob("shard=*")] == [
        "shard=1"
    ]
