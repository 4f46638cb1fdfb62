"""Property-based tests for word splitting and the suffix automaton against pure-Python references."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starwharf.llm.suffix_automaton import SuffixAutomaton
from starwharf.llm.words import (
    NON_ALPHANUMERIC,
    WHITESPACE,
    chunk_texts,
    group_indices,
    split_words,
)
from tests.llm.corpus import ascii_lower, plain_words, word_ngrams, spaced_words

deterministic_settings = settings(database=None, derandomize=True, deadline=None)
SEQUENCE_STRATEGY = st.lists(st.integers(0, 2), max_size=12)


@deterministic_settings
@given(st.lists(st.text("aZÉ7 _\t\x00\x1c\u00a0😀"), max_size=5))
def test_split_words_matches_reference_regexes(texts):
    encoded = [text.encode() for text in texts]
    for separators, reference_split in [
        (WHITESPACE, spaced_words),
        (NON_ALPHANUMERIC, plain_words),
    ]:
        words, expected = split_words(encoded, separators), [
            reference_split(ascii_lower(t)) for t in texts
        ]
        actual = list(words.vocabulary[words.codes])
        assert actual == [word.encode() for text in expected for word in text]
        assert list(words.counts) == [len(text) for text in expected]
        spans = zip(group_indices(words.counts), words.starts, words.lengths)
        assert [
            encoded[text_index][start : start + length].lower()
            for text_index, start, length in spans
        ] == actual


def test_chunking_keeps_texts_intact_and_treats_null_as_empty():
    texts = pa.array(["abcdef", None, "a", "b", "c"])
    assert list(chunk_texts(texts, 4, 3)) == [[b"abcdef"], [b"", b"a", b"b"], [b"c"]]


@deterministic_settings
@given(st.lists(SEQUENCE_STRATEGY, max_size=4), SEQUENCE_STRATEGY)
def test_automaton_tracks_longest_match(items, text):
    item_ngrams = {
        ngram
        for item in items
        for ngram_size in range(13)
        for ngram in word_ngrams(item, ngram_size)
    } | {()}
    expected = [
        max(
            ngram_size
            for ngram_size in range(end + 1)
            if tuple(text[end - ngram_size : end]) in item_ngrams
        )
        for end in range(1, len(text) + 1)
    ]
    automaton = SuffixAutomaton.of(items)
    assert [length for _, length in automaton.walk(text)] == expected
    assert len(automaton.links) <= 1 + 2 * sum(map(len, items))


@deterministic_settings
@given(st.lists(SEQUENCE_STRATEGY, min_size=1, max_size=4), st.integers(1, 5))
def test_window_states_match_walking_each_ngram_separately(items, ngram_size):
    automaton = SuffixAutomaton.of(items)
    expected = [
        list(automaton.walk(ngram))[-1][0]
        for ngram in word_ngrams(items[0], ngram_size)
    ]
    assert list(automaton.window_states(items[0], ngram_size)) == expected
