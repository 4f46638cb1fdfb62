"""Tests for benchmark contamination detection against a brute-force search, and for span removal."""

import hashlib
import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from starwharf.llm import queries
from starwharf.llm.decontamination import (
    ContaminationConfig,
    decontaminate,
    find_contamination,
)
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    write_corpus_dataset,
    documents,
    plain_words,
    generate_text,
    word_ngrams,
    stored,
)
from tests.support import assert_same_rows, get_parquet_mtimes, create_dataframe, rows


def reference_contamination(records, items, config=ContaminationConfig()):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        for ngram in word_ngrams(
            plain_words(text), config.window_words(len(plain_words(text)))
        ):
            item_ids_by_ngram[ngram].add("" if item_id is None else str(item_id))
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text, *_ in records:
        words = plain_words(text)
        matched_positions = set()
        matched_item_ids = set()
        for ngram_size in ngram_sizes:
            for start, ngram in enumerate(word_ngrams(words, ngram_size)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + ngram_size))
                    matched_item_ids |= item_ids_by_ngram[ngram]
        yield doc_id, len(words), len(matched_positions), sorted(matched_item_ids)


def test_contamination_matches_reference(spark, realistic, data_root, tmp_path):
    items = stored(data_root / "sf0.01", "benchmark", "item_id", "text")
    suffix = " ".join(EDGE_CASE_DOCUMENTS[5][1].split()[-12:])
    items += [
        items[0],
        (100, suffix),
        (99, suffix.upper()),
        (None, "École"),
        (7, None),
        (8, "?!"),
    ]
    records = [*realistic, *EDGE_CASE_DOCUMENTS]
    expected = [
        (
            *counts,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            counts[2] > 0,
        )
        for *counts, ids in reference_contamination(records, items)
    ]
    result = queries.benchmark_contamination(
        spark, write_corpus_dataset(tmp_path, records, items)
    )
    assert sum(row[-1] for row in expected) > 10
    assert_same_rows(result.collect(), expected)


@pytest.mark.parametrize(
    "limits",
    [
        ContaminationConfig(6),
        ContaminationConfig(6, item_coverage=0.8),
        ContaminationConfig(6, automaton_bytes=120),
        ContaminationConfig(6, automaton_bytes=200, sieve_bytes=1),
    ],
)
def test_overlapping_items_match_reference_for_any_automaton_count(limits):
    rng = random.Random(2)
    items = [(n, " ".join(rng.choices("abc", k=rng.randint(3, 12)))) for n in range(20)]
    records = [
        (n, ",".join(rng.choices("aAbcd", k=rng.randint(0, 60)))) for n in range(300)
    ]
    result = find_contamination(
        documents(records), create_dataframe(BENCHMARK_SCHEMA, items), limits
    )
    assert_same_rows(
        result.drop("spans").collect(), reference_contamination(records, items, limits)
    )


@pytest.mark.parametrize(
    "limits", [ContaminationConfig(), ContaminationConfig(automaton_bytes=16)]
)
def test_removes_matched_spans_and_drops_heavily_contaminated_documents(limits):
    texts = [
        "É😀 one, two; RED green\nblue! Three é four",
        "red green blue and little",
        "so it is: red green red green blue blue, and so it was",
        "red green and blue",
    ]
    docs = documents([*enumerate(texts), *EDGE_CASE_DOCUMENTS]).withColumn(
        "n_chars", lit(-1)
    )
    benchmark_df = create_dataframe(
        BENCHMARK_SCHEMA, [(1, "Red, green, blue."), (2, "pink or grey")]
    )
    clean_df = decontaminate(docs, benchmark_df, limits)
    assert clean_df.dtypes == docs.dtypes
    unchanged = [
        (doc_id, text, -1) for doc_id, text, *_ in [(3, texts[3]), *EDGE_CASE_DOCUMENTS]
    ]
    expected = [(0, "É😀 one, two; ! Three é four", 27), *unchanged]
    assert_same_rows(rows(clean_df, "doc_id", "text", "n_chars"), expected)


def test_partitioned_benchmark_materializes_only_candidate_documents(
    monkeypatch, tmp_path
):
    monkeypatch.setattr("starwharf.storage.shared_folder", lambda spark: str(tmp_path))
    items = [(n, generate_text(("item", n), 30)) for n in range(12)]
    records = [(n, generate_text(n, 40)) for n in range(200)] + [
        (200, f"{items[0][1]} {items[9][1]}")
    ]
    config = ContaminationConfig(automaton_bytes=1000)
    result = find_contamination(
        documents(records), create_dataframe(BENCHMARK_SCHEMA, items), config
    )
    assert_same_rows(
        result.drop("spans").collect(), reference_contamination(records, items)
    )
    assert pq.read_table(list(get_parquet_mtimes(tmp_path)))["doc_id"].to_pylist() == [
        200
    ]


def test_empty_benchmark_produces_no_matches():
    result = find_contamination(
        documents([(1, "a b")]), create_dataframe(BENCHMARK_SCHEMA, [])
    )
    assert rows(result) == [(1, 2, 0, [], [])]
