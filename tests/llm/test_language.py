"""Tests for language identification, including accuracy on held-out documents."""

import zlib

import pytest
from pyspark.sql.functions import upper

from starwharf.llm import language, queries
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    write_corpus_dataset,
    documents,
    generate_text,
)
from tests.support import rows

# Synthetic languages labeled with real language codes. Related languages differ by one syllable.
SYLLABLES_BY_LANGUAGE = {
    "da": "sk en et or hv".split(),
    "no": "sk en et or kj".split(),
    "sv": "sk en et or ö".split(),
    "ru": "ст но ра ко ы".split(),
    "uk": "ст но ра ко ї".split(),
    "xx": "qua zip wum".split(),
}


def sample(seeds):
    pairs = [(seed, lang) for seed in seeds for lang in SYLLABLES_BY_LANGUAGE]
    return [
        (n, generate_text(pair, 25, SYLLABLES_BY_LANGUAGE[pair[1]]), pair[1])
        for n, pair in enumerate(pairs)
    ]


@pytest.fixture(scope="module")
def model():
    unusable_records = [*EDGE_CASE_DOCUMENTS, (1, "some words", "und")]
    return language.train_language_model(
        documents(sample(range(60)) + unusable_records), texts_per_side=45
    )


def test_predicts_held_out_documents_without_label_leakage(spark, realistic, tmp_path):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 4 == 2

    true_labels = {doc_id: lang for doc_id, _, lang, _ in realistic}
    records = [
        (n, text, "wrong" if is_held_out(n) else lang) for n, text, lang, _ in realistic
    ]
    result = queries.language_predictions(
        spark, write_corpus_dataset(tmp_path, records)
    ).collect()
    assert len(result) == len(records)
    assert all(
        row.held_out == is_held_out(row.doc_id) and 0 <= row.score <= 1
        for row in result
    )
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in result if row.held_out
    ]
    assert sum(is_correct) / len(is_correct) > 0.98


def test_distinguishes_languages_within_a_family(model):
    assert model.families == [("da", "no", "sv"), ("ru", "uk"), ("xx",)]
    assert len(model.machines) == 3 + 3 + 1
    held_out_df = documents(sample(range(100, 130))).withColumn("text", upper("text"))
    predictions = rows(
        language.identify_languages(held_out_df, model), "lang", "lang_pred"
    )
    assert all(label == prediction for label, prediction in predictions)


def test_classifies_long_document_using_full_text(model):
    text = (
        generate_text(1, 5_000, SYLLABLES_BY_LANGUAGE["sv"])
        + " "
        + generate_text(2, 100_000, SYLLABLES_BY_LANGUAGE["uk"])
    )
    predictions_df = language.identify_languages(documents([(1, text)]), model)
    assert rows(predictions_df, "lang_pred") == [("uk",)]


def test_only_texts_without_letters_are_undetermined(model):
    predictions_df = language.identify_languages(documents(EDGE_CASE_DOCUMENTS), model)
    assert (
        predictions_df.count() == len(EDGE_CASE_DOCUMENTS)
        and predictions_df.columns.count("score") == 1
    )
    undetermined = rows(predictions_df.where("lang_pred = 'und'"), "doc_id", "score")
    assert undetermined == [(doc_id, 0.0) for doc_id in (9000, 9001, 9002, 9003, None)]


def test_filter_keeps_confident_predictions_in_requested_languages(model):
    docs = documents([*sample([200]), (10, None), (11, "42"), (12, "x7")])
    assert rows(language.filter_by_language(docs, model), "doc_id") == [
        (n,) for n in range(6)
    ]
    filtered_df = language.filter_by_language(docs, model, wanted=["no", "ru"])
    assert filtered_df.columns == docs.columns and rows(filtered_df, "lang") == [
        ("no",),
        ("ru",),
    ]


@pytest.mark.parametrize("label, expected", [(None, ("und", 0.0)), ("en", ("en", 1.0))])
def test_handles_unlabeled_or_single_class_training_data(label, expected):
    docs = documents([(1, "some words", label), (2, "...", label)])
    model = language.train_language_model(docs)
    assert (
        rows(language.identify_languages(docs, model), "lang_pred", "score")[0]
        == expected
    )
    assert rows(language.filter_by_language(docs, model), "doc_id") == [(1,)]
