"""End-to-end tests for the corpus pipeline, and empty-input tests for all jobs."""

from collections import Counter
from functools import partial

import corpus_pipeline
from starwharf.llm import queries
from starwharf.session import run_in_parallel
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    write_corpus_dataset,
    generate_text,
    spaced_words,
)
from tests.support import assert_same_rows, rows

JOBS = (*queries.JOBS.values(), corpus_pipeline.run)


def test_pipeline_applies_every_stage_despite_injected_failures(
    spark, realistic, tmp_path, lose_work
):
    base_records = [record for record in realistic if len(record[1]) > 1500][:150]
    passage = " ".join(reversed(base_records[1][1].split()[:30]))
    extra_records = [
        (20_000, *base_records[0][1:]),
        (20_001, base_records[0][1] + " and", *base_records[0][2:]),
        (
            20_002,
            f"{base_records[2][1][:600]} {passage} {base_records[2][1][-600:]}",
            base_records[2][2],
            "a",
        ),
        (20_003, passage, *base_records[1][2:]),
    ]
    data_dir = write_corpus_dataset(
        tmp_path, base_records + extra_records + EDGE_CASE_DOCUMENTS, [(1, passage)]
    )
    conf_before = spark.conf.getAll
    with lose_work(every=2.0):
        shards_df = corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out")
    assert spark.conf.getAll == conf_before

    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    assert all(df.schema == input_df.schema for df in stage_dfs[:-1])
    language_filtered, deduplicated, decontaminated, mixed = (
        rows(df, "doc_id", "text") for df in stage_dfs[:-1]
    )

    assert {record[0] for record in base_records + extra_records} <= dict(
        language_filtered
    ).keys()
    assert not {9000, 9001, 9002, 9003} & dict(language_filtered).keys()
    assert (
        base_records[0][0] in dict(deduplicated)
        and not {20_000, 20_001} & dict(deduplicated).keys()
    )
    assert {doc_id for doc_id, _ in set(deduplicated) - set(decontaminated)} == {
        20_002,
        20_003,
    }
    assert len(dict(decontaminated)[20_002]) < 1210 and 20_003 not in dict(
        decontaminated
    )
    assert set(mixed) <= set(decontaminated) and set(Counter(mixed).values()) == {1, 2}
    assert_same_rows(rows(shards_df, "doc_id", "text"), mixed)


def test_each_stage_handles_edge_cases_in_isolation(spark, tmp_path):
    data_dir = write_corpus_dataset(
        tmp_path, EDGE_CASE_DOCUMENTS, [(1, generate_text("unseen", 30)), (None, None)]
    )
    docs = queries.read_corpus_table(spark, data_dir, "documents")

    def count_output_rows(stage):
        result = stage(spark, docs, data_dir)
        assert stage is corpus_pipeline.shard or result.dtypes == docs.dtypes
        return Counter(rows(result, "doc_id", "text", "lang", "source"))

    tasks = [partial(count_output_rows, stage) for _, stage in corpus_pipeline.STAGES]
    language_filtered, deduplicated, decontaminated, mixed, sharded = run_in_parallel(
        spark, *tasks
    )
    assert language_filtered == Counter(
        row for row in EDGE_CASE_DOCUMENTS if any(map(str.isalpha, row[1] or ""))
    )
    assert deduplicated == Counter(set(EDGE_CASE_DOCUMENTS))
    assert decontaminated == sharded == Counter(EDGE_CASE_DOCUMENTS)
    # Small sources are sampled twice. Repeating the long book would put its source further from the target.
    non_blank_rows = {row for row in EDGE_CASE_DOCUMENTS if spaced_words(row[1])}
    assert mixed == {row: 1 if row[3] == "books" else 2 for row in non_blank_rows}


def test_empty_tables_give_empty_results(spark, tmp_path):
    data_dir = write_corpus_dataset(tmp_path)
    tasks = [
        lambda job=job: job(spark.newSession(), data_dir).collect() for job in JOBS
    ]
    assert run_in_parallel(spark, *tasks) == [[]] * len(JOBS)
