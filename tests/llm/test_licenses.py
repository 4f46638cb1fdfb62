"""Tests for license phrase matching and the template similarity join against a brute-force search."""

import random

import pytest

from starwharf.llm import queries
from starwharf.llm.licenses import TEMPLATES, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    write_corpus_dataset,
    documents,
    plain_words,
    generate_text,
    word_ngrams,
)
from tests.support import assert_same_rows, rows

LICENSE_LABELS_BY_NAME = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}


def find_template_matches(text, templates, min_percent):
    words = plain_words(text)
    template_word_sets = [(label, set(plain_words(t))) for label, t in templates]
    stride = max(len(plain_words(template)) for _, template in templates)
    starts = range(0, max(len(words) - stride, 1), stride)
    return sorted(
        (start, label, len(template & block) / len(template))
        for start, block in (
            (start, set(words[start : start + 2 * stride])) for start in starts
        )
        for label, template in template_word_sets
        if 100 * len(template & block) >= min_percent * len(template)
    )


def reference_license_matches(doc_id, text):
    words = plain_words(text)
    matches = find_template_matches(text, TEMPLATES, 90)
    phrases = [
        (n, " ".join(ngram))
        for ngram_size in (2, 3)
        for n, ngram in enumerate(word_ngrams(words, ngram_size))
    ]
    starts = [start for start, phrase in phrases if phrase in LICENSE_LABELS_BY_NAME]
    phrase_labels = {
        LICENSE_LABELS_BY_NAME[phrase]
        for _, phrase in phrases
        if phrase in LICENSE_LABELS_BY_NAME
    }
    labels = [
        ",".join(sorted(label_set))
        for label_set in (phrase_labels, phrase_labels | {m[1] for m in matches})
    ]
    start_bounds = min(starts, default=None), max(starts, default=None)
    return (
        doc_id,
        len(words),
        len(starts),
        *start_bounds,
        *labels,
        max([0.0, *(m[2] for m in matches)]),
    )


def test_phrase_and_template_labels_match_reference(spark, realistic, tmp_path):
    texts = [
        *(
            "the MIT",
            "License",
            "MIT-LICENSE, mit license",
            "permit license",
            "mit licenseé",
        ),
        *("General\nPublic_License or Apache License", "general public"),
        generate_text(1, 50_000) + " Licensed under CC BY-SA 4.0",
    ]
    records = [*realistic, *EDGE_CASE_DOCUMENTS, *enumerate(texts, 20_000)]
    result = queries.license_labels(spark, write_corpus_dataset(tmp_path, records))
    assert_same_rows(
        result.collect(), [reference_license_matches(*record[:2]) for record in records]
    )


@pytest.mark.parametrize("min_percent", [40, 75, 100])
def test_candidate_filters_have_no_false_negatives(min_percent):
    rng = random.Random(4)
    words = [f"w{n}" for n in range(25)]

    def make_random_text(length):
        return " ".join(rng.choices(words, [1 / (n + 1) for n in range(25)], k=length))

    templates = [(f"t{n}", make_random_text(rng.randint(4, 12))) for n in range(12)]
    records = [(n, make_random_text(rng.randint(0, 80))) for n in range(150)]
    result = scan_licenses(
        documents(records), templates=templates, min_percent=min_percent
    )
    expected = [
        (n, find_template_matches(text, templates, min_percent)) for n, text in records
    ]
    assert any(matches for _, matches in expected)
    assert rows(result, "doc_id", "matches") == expected


def test_detects_reworded_notice_at_any_offset():
    notice = (
        dict(TEMPLATES)["bsd"].replace("permitted", "allowed").replace(", ", ",\n * ")
    )
    docs = documents(
        [
            (n, f"{generate_text(n, n)} {notice} {generate_text(0, 70)}")
            for n in range(70)
        ]
    )
    assert all(
        set(labels) == {"bsd"}
        for (labels,) in rows(scan_licenses(docs), "matches.label")
    )


def test_empty_templates_and_phrases_produce_no_matches():
    result = scan_licenses(
        documents([(1, "MIT License")]), templates=[("none", "")], phrases=[]
    )
    assert rows(result) == [(1, 2, [], [])]
