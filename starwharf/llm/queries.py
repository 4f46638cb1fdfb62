"""Jobs that run the corpus operators on a data directory, returning one row per document or page.

The directory contains ``documents`` (doc_id, text, lang, source), ``benchmark`` (item_id, text)
and ``pages`` (page_id, url), each stored as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    crc32,
    inline,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from starwharf.llm import (
    backoff,
    decontamination,
    language,
    licenses,
    mixing,
    near_duplicates,
    personal_data,
    quality,
    sharding,
    url_rules,
)
from starwharf.llm.minhash import MinHash
from starwharf.operators.sizing import spread
from starwharf.storage import make_unique_path

# Crawl policy as (verdict, host, path) tuples.
CRAWL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and first occurrence in a mix 1.5x the corpus size."""
    docs = _read_documents(spark, data_dir)
    plan = mixing.plan_curriculum(
        docs, mixing.assign_schedules_round_robin(docs), budget=1.5, max_epochs=2
    )
    sampling_stats = plan.steps.groupBy("key").agg(
        count("*").alias("readings"),
        F.min("step").alias("first_step"),
        F.min("position").alias("first_position"),
    )
    sampled_words = coalesce(col("size") * col("readings"), lit(0)).alias("taken")
    return plan.documents.join(sampling_stats, "key", "left").select(
        "key.doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "first_step",
        "first_position",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the known formats."""
    spans = col("spans")

    def filter_spans(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    def format_spans(selected_spans: Column) -> Column:
        formatted = transform(
            selected_spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return personal_data.find_personal_data(
        _read_documents(spark, data_dir)
    ).documents.select(
        "key.doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in personal_data.SEED_FORMATS
        ],
        sha2(format_spans(filter_spans(*personal_data.SEED_FORMATS)), 256).alias(
            "base_sha256"
        ),
        format_spans(spans).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram from a benchmark item."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(
        _read_documents(spark, data_dir), benchmark
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def corpus_shards(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the documents as shards of at most 16 MiB of text, and return the shard assignments."""
    sharded = sharding.assign_shards(read_corpus_table(spark, data_dir, "documents"))
    written = sharding.write_shards(
        sharded, output or make_unique_path(spark, "shards")
    )
    return written.select("doc_id", "n_bytes", "shard", "shard_prefix", "shard_bytes")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents that share at least 80% of their four-word shingles."""
    docs = _read_documents(spark, data_dir)
    return near_duplicates.near_duplicate_groups(
        docs, MinHash(shingle_words=4, min_percent=80)
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = _read_documents(spark, data_dir).select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    model = language.train_language_model(docs.where(~col("held_out")))
    predictions = language.identify_languages(docs, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the longest crawl rule that matches its URL."""
    rule_structs = array(*[struct(*map(lit, rule)) for rule in CRAWL_RULES])
    rules = spark.range(1).select(inline(rule_structs)).toDF("verdict", "host", "path")
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return url_rules.apply_url_rules(pages, rules).drop("url")


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licenses by name or notice text, scored by the best notice match."""

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    return licenses.scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size("places").cast("long").alias("n_base"),
        array_min("places.word").alias("first_word"),
        array_max("places.word").alias("last_word"),
        format_labels(col("places.label")).alias("base_labels"),
        format_labels(concat("places.label", "matches.label")).alias("labels"),
        coalesce(array_max("matches.containment"), lit(0.0)).alias("score"),
    )


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a leave-one-out trigram model."""
    return backoff.score_documents(_read_documents(spark, data_dir))


def fertility_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document passes the length, repetition and tokenizer fertility checks."""
    return quality.apply_quality_rules(
        quality.compute_text_metrics(_read_documents(spark, data_dir))
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "script",
        *quality.FERTILITY_METRICS,
        array_join("out_of_band", ",").alias("out_of_band"),
    )


JOBS = {
    job.__name__: job
    for job in (
        curriculum_mix,
        personal_data_spans,
        benchmark_contamination,
        corpus_shards,
        near_duplicate_components,
        language_predictions,
        url_verdicts,
        license_labels,
        backoff_scores,
        fertility_verdicts,
    )
}


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_corpus_table(spark, data_dir, "documents"))
