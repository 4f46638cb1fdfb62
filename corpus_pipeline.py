"""Five-stage pipeline that turns raw documents into training shards.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA OUTPUT

Each stage takes a session, the previous stage's output and the data directory. Every stage except
the last preserves its input columns, including any extra ones. Empty input produces empty output.
Document text is always processed in full, without truncation.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from starwharf.llm import decontamination, language, mixing, near_duplicates, sharding
from starwharf.llm.queries import read_corpus_table
from starwharf.llm.words import CHUNK_BYTES
from starwharf.session import default_settings, start_session
from starwharf.storage import make_unique_path

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are not confidently classified as one of the labelled languages.

    Documents with null text or no letters are always dropped. A null label only excludes a row
    from model training. Duplicate rows get the same result, and retained rows are unchanged.
    """
    _limit_arrow_batch_size(spark)
    return language.filter_by_language(docs, language.train_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles.

    Each group keeps its smallest id (nulls last). Documents with null text or no words never match
    other documents and are retained. Exact duplicate rows are reduced to one.
    """
    _limit_arrow_batch_size(spark)
    return near_duplicates.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove benchmark passages and drop documents that are mostly benchmark text.

    All other rows pass through unchanged, including duplicates and rows with null or empty text.
    """
    _limit_arrow_batch_size(spark)
    return decontamination.decontaminate(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Order documents for training, sampling each 0 to 2 times according to the curriculum.

    Null is treated as a separate source. Documents with no words are dropped, duplicate rows count
    as one document, and ties in position are broken by id.
    """
    curriculum = mixing.plan_curriculum(docs, mixing.assign_schedules_round_robin(docs))
    return mixing.apply_curriculum(docs, curriculum)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row to a shard, preserving training order within each shard.

    Null and empty texts count as zero bytes, and a document over the size limit gets its own
    shard. The added columns overwrite existing columns of the same name.
    """
    return sharding.assign_shards(docs)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at the text chunk size, unless the session already sets a limit."""
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, CHUNK_BYTES)


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the shards.

    Each stage writes Parquet to a new subdirectory of ``output`` named after the stage, and the
    next stage reads it back. ``output`` defaults to a path in shared storage. The final directory
    contains one file per shard. The session config is restored afterwards.
    """
    output = output or make_unique_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    *upstream_stages, (last_name, last_stage) = STAGES
    with default_settings(spark, {_ARROW_BATCH_BYTES_KEY: str(CHUNK_BYTES)}):
        for name, stage in upstream_stages:
            stage(spark, docs, sf_dir).write.parquet(f"{output}/{name}")
            docs = spark.read.parquet(f"{output}/{name}")
    return sharding.write_shards(
        last_stage(spark, docs, sf_dir), f"{output}/{last_name}"
    )


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="folder for the result of each stage")
    args = parser.parse_args()
    shards_df = run(start_session(), args.data, args.output)
    agg_exprs = count_distinct("shard"), count("*"), F.sum("n_bytes")
    shards_df.agg(*agg_exprs).toDF("shards", "documents", "bytes").show()


if __name__ == "__main__":
    main()
