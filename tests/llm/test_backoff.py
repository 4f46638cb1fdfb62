"""Test n-gram backoff scores against a reference implementation of the recursive definition."""

import math
from collections import Counter

import pytest

from starwharf.llm import queries
from starwharf.llm.backoff import score_documents
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    write_corpus_dataset,
    documents,
    ascii_lower,
    word_ngrams,
    spaced_words,
)
from tests.support import assert_same_rows, rows


def reference_backoff_scores(records, order, backoff_factor=0.4):
    tokenized_docs = [spaced_words(ascii_lower(record[1])) for record in records]
    counts_per_doc = [
        Counter(ngram for n in range(order) for ngram in word_ngrams(words, n + 1))
        for words in tokenized_docs
    ]
    corpus_counts = Counter()
    for words, doc_counts in zip(tokenized_docs, counts_per_doc):
        doc_counts[()] = len(words)
        corpus_counts.update(doc_counts)
    for (doc_id, *_), words, doc_counts in zip(records, tokenized_docs, counts_per_doc):
        score, n_backoffs, n_oov = 0.0, 0, 0
        for end in range(1, len(words) + 1):
            ngram = tuple(words[max(end - order, 0) : end])
            while ngram and corpus_counts[ngram] == doc_counts[ngram]:
                ngram, n_backoffs, score = (
                    ngram[1:],
                    n_backoffs + 1,
                    score + math.log10(backoff_factor),
                )
            ngram_count = corpus_counts[ngram] - doc_counts[ngram] if ngram else 1
            score += math.log10(
                ngram_count / max(corpus_counts[ngram[:-1]] - doc_counts[ngram[:-1]], 1)
            )
            n_oov += not ngram
        perplexity = 10 ** (-score / len(words)) if words else None
        yield doc_id, len(words), n_backoffs, n_oov, score, perplexity


def test_trigram_scores_match_reference(spark, realistic, tmp_path):
    records = [*realistic[:200], *EDGE_CASE_DOCUMENTS]
    scores_df = queries.backoff_scores(spark, write_corpus_dataset(tmp_path, records))
    assert_same_rows(scores_df.collect(), reference_backoff_scores(records, 3))


@pytest.mark.parametrize("order, waves", [(1, 1), (4, 2)])
def test_aggregates_ngram_counts_across_blocks(realistic, order, waves):
    records = [
        *EDGE_CASE_DOCUMENTS[:5],
        *realistic[:150],
        realistic[0],
        *EDGE_CASE_DOCUMENTS[6:],
    ]
    scores_df = score_documents(
        documents(records), order=order, waves=waves, block_bytes=9_000
    )
    assert_same_rows(scores_df.collect(), reference_backoff_scores(records, order))


def test_score_matches_hand_computed_value():
    docs_df = documents([(1, "A b c d"), (2, "a b x"), (3, "b c"), (4, None)])
    first_row = rows(
        score_documents(docs_df, waves=1), "doc_id", "n_backoffs", "log10_score"
    )[0]
    word_scores = [1 / 5, 1 / 1, 0.4 * 1 / 2, 0.4**3 / 5]
    assert first_row == (1, 4, pytest.approx(math.log10(math.prod(word_scores))))
