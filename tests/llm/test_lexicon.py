"""Tests that word features are independent of batch contents and cache state."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starwharf.llm import vocabularies
from starwharf.llm.lexicon import WordFeatureCache

# The alphabet includes non-ASCII whitespace and the SentencePiece space marker.
WORD_STRATEGY = st.text("as'1.Ж😀\xa0\x85\u2003▁", min_size=1, max_size=5).map(
    str.encode
)


@pytest.fixture(scope="module")
def loaded():
    files = vocabularies.read_tokenizer_files(vocabularies.DEFAULT_TOKENIZER_FILES)
    return [vocabularies.load(*file) for file in files]


def describe_words(cache, words):
    return cache.describe(np.array(words, object)).to_pylist()


@settings(deadline=None, max_examples=50)
@given(chunks=st.lists(st.lists(WORD_STRATEGY, unique=True, max_size=8), max_size=4))
def test_batched_features_match_single_word_features(loaded, chunks):
    small_cache = WordFeatureCache(loaded, capacity=3)
    for words in chunks * 2:
        expected = [
            describe_words(WordFeatureCache(loaded), [word])[0] for word in words
        ]
        assert describe_words(small_cache, words) == expected


def test_length_counts_code_points_and_script_uses_first_letter(loaded):
    # The last word is deliberately invalid UTF-8.
    features = describe_words(
        WordFeatureCache(loaded), ["1Жa".encode(), "😀!".encode(), b"a\xff"]
    )
    assert [(word["length"], word["script"]) for word in features] == [
        (3, "cyrillic"),
        (2, ""),
        (2, "latin"),
    ]
