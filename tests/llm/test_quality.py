"""Tests for quality metrics against pure-Python and tokenizer references, and for quality filtering."""

import math
import os
import random
from collections import Counter

import pytest
import sentencepiece

from starwharf.llm import quality, queries, vocabularies
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    write_corpus_dataset,
    documents,
    generate_text,
    word_ngrams,
    spaced_words,
    stored,
)
from tests.support import assert_same_rows, rows


def reference_quality_metrics(doc_id, text):
    words = spaced_words(text)
    lines = [line for line in (text or "").split("\n") if spaced_words(line)]
    counts = Counter(word_ngrams(words, 8))
    repeated_positions = {
        n + k
        for n, ngram in enumerate(word_ngrams(words, 8))
        if counts[ngram] > 1
        for k in range(8)
    }
    symbol_count = sum((text or "").count(symbol) for symbol in "#*$%&|<>")
    metrics = (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return (
        doc_id,
        *metrics,
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_metrics_match_reference_and_filter_agrees_with_labels(
    spark, realistic, data_root, tmp_path
):
    texts = [
        "a " * 8,
        "a " * 9,
        "x\n \n \nx\r\nx\n<&>",
        "A b c d e f g h a b c d e f g h",
    ]
    records = [*realistic, *EDGE_CASE_DOCUMENTS, *enumerate(texts, 20_000)]
    result = queries.fertility_verdicts(
        spark, write_corpus_dataset(tmp_path, records)
    ).collect()
    assert_same_rows(
        [row[:7] for row in result],
        [reference_quality_metrics(*record[:2]) for record in records],
    )
    assert not any(row.kept for row in result if row.base_failed)

    labels = dict(stored(data_root / "sf0.01", "labels", "doc_id", "quality"))
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.kept) for row in result if not row.base_failed
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, False] >= 3 * confusion_matrix[0, True]


def test_fertility_metrics_match_full_text_tokenization():
    filename = vocabularies.DEFAULT_TOKENIZER_FILES[0]
    path = os.path.join(os.environ[vocabularies.TOKENIZER_DIR_ENV_VAR], filename)
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=path)
    script_by_text = {
        "The cat saw the 𓀀 cat.": "latin",
        "Кошка и a собака": "cyrillic",
        "12 %": None,
    }
    expected = []
    for doc_id, (text, script) in enumerate(script_by_text.items()):
        tokens = tokenizer.encode(text)
        token_probs = [count / len(tokens) for count in Counter(tokens).values()]
        chars_per_token = len(text.replace(" ", "")) / len(tokens)
        fallback_share = sum(map(tokenizer.is_byte, tokens)) / len(tokens)
        entropy = -sum(prob * math.log2(prob) for prob in token_probs)
        expected.append((doc_id, script, chars_per_token, fallback_share, entropy))
    metrics_df = quality.compute_text_metrics(
        documents(enumerate([*script_by_text, " "])), [filename]
    )
    actual = rows(metrics_df, "doc_id", "script", *quality.FERTILITY_METRICS[:3])
    assert_same_rows(actual, [*expected, (3, None, None, None, None)])


def test_thresholds_are_per_language_with_script_fallback(no_broadcast):
    greek_syllables = "κα λο μι νυ πε ρα".split()
    rng = random.Random(5)
    valid_records = [(n, generate_text(n, 200), "aa") for n in range(40)]
    valid_records += [
        (n, generate_text(n, 200, greek_syllables), "bb" if n < 60 else None)
        for n in range(40, 65)
    ]
    # Deliberately corrupted text: mojibake, random characters and a two-syllable vocabulary.
    corrupt_records = [
        (
            100,
            generate_text(0, 200)
            .encode("utf-16-le")
            .decode("utf-16-be")
            .replace("\u2000", " "),
            "aa",
        ),
        (101, " ".join("".join(rng.choices("qXz7#J", k=8)) for _ in range(200)), "aa"),
        (102, " ".join(rng.choices(["kalo", "loka", "kaka", "lolo"], k=200)), "aa"),
    ]
    result = quality.apply_quality_rules(
        quality.compute_text_metrics(
            documents(valid_records + corrupt_records + corrupt_records[1:2] * 40)
        )
    )
    failed_metrics = dict(rows(result.where("NOT kept"), "doc_id", "out_of_band"))
    assert list(failed_metrics) == [100, 101, 102]
    assert (
        "fallback_share" in failed_metrics[100]
        and "chars_per_token" in failed_metrics[101]
    )
    assert "evenness" in failed_metrics[102]


def test_rejects_unsupported_vocabulary_format(tmp_path):
    with pytest.raises(ValueError, match="vocabulary files"):
        vocabularies.read_tokenizer_files(["words.txt"], str(tmp_path))
