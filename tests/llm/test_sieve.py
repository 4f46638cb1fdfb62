"""Tests for the n-gram Bloom filter against a brute-force search."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from starwharf.llm.sieve import NgramBloomFilter
from starwharf.llm.words import WHITESPACE, split_words
from tests.llm.corpus import generate_text, word_ngrams

SEQUENCES_STRATEGY = st.lists(st.lists(st.sampled_from("abc"), max_size=8), max_size=6)


def words_of(sequences):
    return split_words([" ".join(words).encode() for words in sequences], WHITESPACE)


def build_sieve(batches, max_ngram_size, n_bytes):
    bloom_filter = NgramBloomFilter.empty(n_bytes)
    for items in map(words_of, batches):
        bloom_filter.add(items, np.clip(items.counts, 1, max_ngram_size))
    return bloom_filter


@settings(deadline=None)
@given(st.lists(SEQUENCES_STRATEGY, max_size=3), SEQUENCES_STRATEGY)
def test_large_filter_is_exact_and_small_filter_has_no_false_negatives(batches, texts):
    items = [item for batch in batches for item in batch if item]
    item_ngrams = {
        ngram for item in items for ngram in word_ngrams(item, min(len(item), 4))
    }
    expected = np.array(
        [
            any(ngram in word_ngrams(text, len(ngram)) for ngram in item_ngrams)
            for text in texts
        ],
        bool,
    )
    assert (
        build_sieve(batches, 4, 100_000).may_hold(words_of(texts)) == expected
    ).all()
    assert build_sieve(batches, 4, 3).may_hold(words_of(texts))[expected].all()


def test_false_positive_rate_is_low_at_four_bytes_per_ngram():
    items = [generate_text(("item", n), 59).split() for n in range(400)]
    texts = [generate_text(("text", n), 500).split() for n in range(400)]
    assert (
        build_sieve([items], 10, 4 * 50 * 400).may_hold(words_of(texts)).mean() < 0.03
    )
