"""Score documents with a stupid-backoff n-gram model of the whole corpus (Brants et al., 2007).

1. Documents are stored in *blocks* of dictionary-encoded words. N-gram counts are pre-aggregated
   per block, so even the most frequent n-gram produces only one row per block.
2. The n-grams are hash-partitioned, and each partition is aggregated into a count table.
3. The same shuffle output is reused, exploded and joined to the count table of its partition.
4. The counts are regrouped by block, where backoff is applied and scores are summed per document.

N-grams are shuffled as arrays, which take half the space of rows. The job runs in waves that each
clean up their own shuffle files, which limits peak disk usage.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode_outer,
    try_divide,
    xxhash64,
)

from starwharf.llm.words import (
    WHITESPACE,
    to_list_array,
    is_run_start,
    chunk_texts,
    extend_hashes,
    group_offsets,
    group_indices,
    positions_in_group,
    split_words,
)
from starwharf.session import default_settings
from starwharf.storage import materialise, staging

BLOCK_BYTES = 4 * 2**20

# Target number of n-grams per count table partition, including duplicates within a block.
NGRAMS_PER_PARTITION = 1_500_000

_SPARK_CONF = {
    # Lets a join on (partition, gram) reuse a shuffle keyed on partition alone.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}

_BLOCK_SCHEMA = (
    "doc_ids array<bigint>, counts array<bigint>, vocabulary binary, codes binary"
)
_NGRAMS_SCHEMA = "partition int not null, block long, first_slot int, grams array<long>, counts array<int>"
_COUNTS_SCHEMA = "partition int not null, gram bigint, total bigint"
_TOTALS_SCHEMA = "block bigint, entries binary"
_ENTRY_DTYPE = np.dtype([("slot", np.int32), ("outside", np.int64)])
_SCORES_SCHEMA = "doc_id bigint, n_words bigint, n_backoffs bigint, n_unknown bigint, log10_score double"


def score_documents(
    docs: DataFrame,
    *,
    order: int = 3,
    penalty: float = 0.4,
    waves: int = 3,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score each document with leave-one-out n-gram counts, so that no text predicts itself.

    Text is split on ASCII whitespace and A-Z are lowercased. A word's score is the count of the
    longest n-gram that ends with it and occurs in other rows, divided by the count of that
    n-gram's context, times ``penalty`` for each context word dropped. Unigram counts are divided
    by the total word count of the other rows, and an unknown word gets a count of ``penalty``.

    Returns ``doc_id``, ``n_words``, ``n_backoffs`` (penalties applied), ``n_unknown``,
    ``log10_score`` (summed over the words) and ``perplexity``. ``waves`` and ``block_bytes`` trade
    run time for disk and memory usage and do not affect the results.

    Null and empty texts get zero words, a score of 0 and a null perplexity. Long texts are not
    truncated. Each row is a separate document, even with a null id, so duplicate rows contribute
    to each other's counts. Empty input returns no rows, and other columns are ignored.
    """
    spark = docs.sparkSession
    with default_settings(spark, _SPARK_CONF), staging("backoff") as stage:
        blocks = stage(_encode_blocks(docs, block_bytes))
        n_words = (
            blocks.select(explode("counts").alias("n")).agg(F.sum("n")).first()[0] or 0
        )
        min_partitions = math.ceil(n_words * order / waves / NGRAMS_PER_PARTITION)
        n_partitions = max(min_partitions, spark.sparkContext.defaultParallelism)

        def compute_wave_totals(wave: int) -> DataFrame:
            ngrams = _partition_ngrams(blocks, order, wave, waves, n_partitions)
            counts = ngrams.mapInArrow(_count_ngrams, _COUNTS_SCHEMA).repartitionById(
                n_partitions, "partition"
            )
            totals = _join_counts(ngrams, counts).mapInArrow(
                _pack_totals, _TOTALS_SCHEMA
            )
            return stage(totals).withColumn("wave", lit(wave))

        def score_cogroup(block: pa.Table, totals: pa.Table) -> pa.Table:
            loo_counts = _leave_one_out_counts(block, totals, order, waves)
            return _score_block(block, loo_counts, n_words, penalty)

        def compute_wave_scores(wave: int) -> DataFrame:
            in_wave = pmod(xxhash64("block"), lit(waves)) == wave
            grouped_blocks, grouped_totals = (
                df.where(in_wave).groupBy("block") for df in (blocks, totals)
            )
            return materialise(
                grouped_blocks.cogroup(grouped_totals).applyInArrow(
                    score_cogroup, _SCORES_SCHEMA
                ),
                "scores",
            )

        totals = reduce(DataFrame.union, map(compute_wave_totals, range(waves)))
        scores = reduce(DataFrame.union, map(compute_wave_scores, range(waves)))
    return scores.withColumn(
        "perplexity", F.pow(10.0, -try_divide("log10_score", "n_words"))
    )


def _encode_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"]
            for texts in chunk_texts(batch["text"], block_bytes):
                words = split_words(texts, WHITESPACE)
                yield pa.record_batch(
                    {
                        "doc_ids": to_list_array(ids[: len(texts)], [len(texts)]),
                        "counts": [words.counts],
                        "vocabulary": [words.vocabulary_hashes().tobytes()],
                        "codes": [words.codes.astype(np.int32).tobytes()],
                    }
                )
                ids = ids[len(texts) :]

    input_df = docs.select(
        col("doc_id").cast("long").alias("doc_id"), col("text").alias("text")
    )
    return input_df.mapInArrow(encode, _BLOCK_SCHEMA).withColumn(
        "block", monotonically_increasing_id()
    )


def _partition_ngrams(
    blocks: DataFrame, order: int, wave: int, waves: int, n_partitions: int
) -> DataFrame:
    """Hash-partition each block's distinct n-grams for one wave.

    An n-gram's *slot* is its rank by hash within its block and wave.
    """

    def extract_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            hashes, is_valid = _hash_ngrams(block, order)
            wave_hashes = hashes[
                is_valid & (_assign_hash_ranges(hashes, waves) == wave)
            ]
            ngrams, counts = np.unique(wave_hashes, return_counts=True)
            partition_ids = (
                _assign_hash_ranges(ngrams, waves * n_partitions) - wave * n_partitions
            )
            run_starts = np.flatnonzero(is_run_start(partition_ids))
            sizes = np.diff(run_starts, append=len(ngrams))
            yield pa.record_batch(
                {
                    "partition": partition_ids[run_starts].astype(np.int32),
                    "block": np.full(len(run_starts), block["block"][0].as_py()),
                    "first_slot": run_starts.astype(np.int32),
                    "grams": to_list_array(ngrams.view(np.int64), sizes),
                    "counts": to_list_array(counts.astype(np.int32), sizes),
                }
            )

    block_ngrams = blocks.drop("doc_ids").mapInArrow(extract_ngrams, _NGRAMS_SCHEMA)
    return block_ngrams.repartitionById(n_partitions, "partition")


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build a partition's count table, dropping singletons since no other block looks them up."""

    def merge_counts(partial_counts: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
        ngrams, counts = map(np.concatenate, zip(*partial_counts))
        order = np.argsort(ngrams, kind="stable")
        run_starts = np.flatnonzero(is_run_start(ngrams[order]))
        return ngrams[order[run_starts]], np.add.reduceat(
            counts[order], run_starts, dtype=np.int64
        )

    partial_counts = []
    for batch in batches:
        partition = batch["partition"][0]
        partial_counts.append(
            (batch["grams"].flatten().to_numpy(), batch["counts"].flatten().to_numpy())
        )
        if sum(len(ngrams) for ngrams, _ in partial_counts) > 2 * NGRAMS_PER_PARTITION:
            partial_counts = [merge_counts(partial_counts)]
    if partial_counts:
        ngrams, totals = merge_counts(partial_counts)
        columns = {
            "partition": pa.repeat(partition, len(ngrams)),
            "gram": ngrams,
            "total": totals,
        }
        yield pa.record_batch(columns).filter(totals > 1)


def _join_counts(ngrams: DataFrame, counts: DataFrame) -> DataFrame:
    """Return each n-gram's count ``outside`` its block, by block and slot, omitting zeros.

    Spark reuses the shuffle of ``ngrams`` for the count table only if both branches read it
    identically. This function therefore uses every column, and an outer explode so that the
    optimizer does not infer a filter.
    """
    position = col("place")
    exploded = ngrams.select(
        "*", posexplode_outer("grams").alias("place", "gram")
    ).withColumns(
        {"inside": col("counts")[position], "slot": col("first_slot") + position}
    )
    joined = exploded.join(counts.hint("shuffle_hash"), ["partition", "gram"])
    return joined.selectExpr("block", "slot", "total - inside AS outside").where(
        "outside > 0"
    )


def _pack_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack consecutive rows of a block into one binary value, which Spark only has to copy."""
    for batch in batches:
        block_ids = batch["block"].to_numpy()
        run_starts = np.flatnonzero(is_run_start(block_ids))
        entries = np.rec.fromarrays(
            [batch[name].to_numpy() for name in _ENTRY_DTYPE.names], _ENTRY_DTYPE
        )
        offsets = (
            np.append(run_starts, len(block_ids)) * _ENTRY_DTYPE.itemsize
        ).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(entries.tobytes())]
        packed = pa.Array.from_buffers(pa.binary(), len(run_starts), buffers)
        yield pa.record_batch({"block": block_ids[run_starts], "entries": packed})


def _leave_one_out_counts(
    block: pa.Table, totals: pa.Table, order: int, waves: int
) -> np.ndarray:
    """Return each n-gram's count in other documents, indexed by length and end position."""
    hashes, is_valid = _hash_ngrams(block, order)
    indices = np.flatnonzero(is_valid)
    indices = indices[_stable_argsort(hashes.ravel()[indices])]
    ngrams = hashes.ravel()[indices]
    doc_indices = np.tile(group_indices(_get_word_counts(block)), order)[indices]

    is_new_ngram = is_run_start(ngrams)
    block_counts = np.diff(np.flatnonzero(is_new_ngram), append=len(ngrams))
    doc_counts = np.diff(
        np.flatnonzero(is_new_ngram | is_run_start(doc_indices)), append=len(ngrams)
    )

    corpus_counts = block_counts.copy()
    wave_offsets = group_offsets(
        np.bincount(_assign_hash_ranges(ngrams[is_new_ngram], waves), minlength=waves)
    )
    sizes = pc.binary_length(totals["entries"]).to_numpy() // _ENTRY_DTYPE.itemsize
    entries = np.frombuffer(b"".join(totals["entries"].to_numpy()), _ENTRY_DTYPE)
    slots = np.repeat(wave_offsets[totals["wave"].to_numpy()], sizes) + entries["slot"]
    corpus_counts[slots] += entries["outside"]

    loo_counts = np.zeros(hashes.size, np.int64)
    loo_counts[indices] = np.repeat(corpus_counts, block_counts) - np.repeat(
        doc_counts, doc_counts
    )
    return loo_counts.reshape(hashes.shape)


def _score_block(
    block: pa.Table, loo_counts: np.ndarray, n_words: int, penalty: float
) -> pa.Table:
    word_counts = _get_word_counts(block)
    doc_indices = group_indices(word_counts)
    ratios = (
        np.maximum(loo_counts[0], 1) / np.maximum(n_words - word_counts, 1)[doc_indices]
    )
    for lower_order, higher_order in zip(loo_counts, loo_counts[1:]):
        np.divide(
            higher_order, np.roll(lower_order, 1), out=ratios, where=higher_order > 0
        )
    backoffs = np.minimum(positions_in_group(word_counts) + 1, len(loo_counts)) - (
        loo_counts > 0
    ).sum(axis=0)

    def sum_by_doc(values: np.ndarray, dtype: type) -> np.ndarray:
        return np.bincount(doc_indices, values, len(word_counts)).astype(dtype)

    return pa.table(
        {
            "doc_id": block["doc_ids"][0].values,
            "n_words": word_counts,
            "n_backoffs": sum_by_doc(backoffs, np.int64),
            "n_unknown": sum_by_doc(loo_counts[0] == 0, np.int64),
            "log10_score": sum_by_doc(
                np.log10(ratios) + backoffs * math.log10(penalty), np.float64
            ),
        }
    )


def _get_word_counts(block: pa.Table | pa.RecordBatch) -> np.ndarray:
    return block["counts"][0].values.to_numpy()


def _hash_ngrams(
    block: pa.Table | pa.RecordBatch, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return n-gram hashes by length and end position, and a mask of those within one document."""
    vocabulary = np.frombuffer(block["vocabulary"][0].as_py(), np.uint64)
    hashes = [vocabulary[np.frombuffer(block["codes"][0].as_py(), np.int32)]]
    while len(hashes) < order:
        hashes.append(extend_hashes(np.roll(hashes[-1], 1), hashes[0]))
    return (
        np.stack(hashes),
        positions_in_group(_get_word_counts(block)) >= np.arange(order)[:, None],
    )


def _assign_hash_ranges(hashes: np.ndarray, n_ranges: int) -> np.ndarray:
    """Map each hash to one of ``n_ranges`` equal-width ranges."""
    return ((hashes >> 32) * np.uint64(n_ranges) >> 32).view(np.int64)


def _stable_argsort(hashes: np.ndarray) -> np.ndarray:
    """Return a stable argsort. Presorting with the index in the low bits gives a 3x speedup."""
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed_keys = np.sort(
        hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    )
    presorted_indices = (packed_keys & index_mask).view(np.int64)
    return presorted_indices[np.argsort(hashes[presorted_indices], kind="stable")]
