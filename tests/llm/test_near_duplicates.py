"""Tests for near-duplicate connected components against an all-pairs comparison."""

import random
from itertools import combinations

from starwharf.llm import near_duplicates, queries
from starwharf.llm.minhash import MinHash
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    write_corpus_dataset,
    documents,
    ascii_lower,
    generate_text,
    word_ngrams,
    spaced_words,
)
from tests.support import assert_same_rows, rows


def reference_duplicate_clusters(records, shingle_size):
    shingle_sets = {}
    for doc_id, text, *_ in records:
        words = spaced_words(ascii_lower(text))
        shingle_sets[doc_id] = (
            set(map(hash, word_ngrams(words, min(shingle_size, len(words)))))
            if words
            else set()
        )
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (left_id, left_shingles), (right_id, right_shingles) in combinations(
        shingle_sets.items(), 2
    ):
        sizes = sorted([len(left_shingles), len(right_shingles)])
        if 5 * sizes[0] >= 4 * sizes[1] > 0 and 9 * len(
            left_shingles & right_shingles
        ) >= 4 * sum(sizes):
            merged = components[left_id] | components[right_id]
            components.update(dict.fromkeys(merged, merged))
    return [
        (n, len(shingle_sets[n]), min(components[n]), n == min(components[n]))
        for n in shingle_sets
    ]


def make_near_duplicate(text, seed, n_edits):
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = rng.choice(["this", "that"])
    return " ".join(words)


def test_components_match_all_pairs_reference(spark, realistic, tmp_path):
    words = [f"w{n}" for n in range(400)]
    chained_texts = [
        " ".join(words[start : start + 100]) for start in range(100, 300, 8)
    ]
    threshold_texts = [" ".join(words[:length]) for length in (13, 11, 9)]
    short_texts = ["a b", "A\tB", "b a", "a b c d", "É", "é", "", "", None]
    long_texts = [
        generate_text("long", 30_000),
        generate_text("long", 24_500),
        generate_text("long", 15_000),
    ]
    records = [
        *realistic,
        *enumerate(
            chained_texts[::-1] + threshold_texts + short_texts + long_texts, 20_000
        ),
    ]
    result = queries.near_duplicate_components(
        spark, write_corpus_dataset(tmp_path, records)
    )
    assert_same_rows(result.collect(), reference_duplicate_clusters(records, 4))


def test_finds_edges_between_non_center_documents_in_skewed_bucket(
    no_broadcast, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "TILE_SHINGLES", 3_000)
    original = generate_text("crowd", 100)
    outliers = [make_near_duplicate(original, seed, 3) for seed in range(120)]
    texts = (
        [original] * 100
        + outliers
        + [make_near_duplicate(text, text, 1) for text in outliers[:60]]
    )
    records = list(enumerate(reversed(texts)))
    expected = reference_duplicate_clusters(records, 5)
    assert len({component for _, _, component, _ in expected}) > 30
    assert_same_rows(
        near_duplicates.near_duplicate_groups(documents(records)).collect(), expected
    )


def test_deduplication_keeps_one_row_per_cluster():
    duplicates = [
        (10_000, generate_text("no id", 40)),
        (10_001, generate_text("repeated", 40).upper()),
    ]
    docs = documents([*EDGE_CASE_DOCUMENTS, *duplicates])
    deduplicated_df = near_duplicates.drop_near_duplicates(docs)
    expected = {record[:2] for record in EDGE_CASE_DOCUMENTS} - {
        (None, duplicates[0][1])
    } | {duplicates[0]}
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(rows(deduplicated_df, "doc_id", "text"), expected)


def test_minhash_signatures_estimate_jaccard_similarity():
    word_lists = [[f"{pair}-{n}" for n in range(104)] for pair in range(100)]
    texts = [" ".join(words[:length]) for words in word_lists for length in (104, 84)]
    signatures_df = documents(enumerate(texts)).select(
        "doc_id", MinHash().sketch("text")["signature"]
    )
    signatures = [signature for _, signature in rows(signatures_df)]
    pairs = zip(signatures[::2], signatures[1::2])
    similarities = [sum(a == b for a, b in zip(*pair)) / 160 for pair in pairs]
    assert (
        0.79 < sum(similarities) / len(similarities) < 0.81 and min(similarities) > 0.68
    )
