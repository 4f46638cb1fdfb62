"""Tests for seed PII detection against reference regexes, and for pattern bootstrapping.

All addresses, numbers and keys in this module are synthetic.
"""

import hashlib
import random
import re

from starwharf.llm import personal_data, queries
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, write_corpus_dataset, documents
from tests.support import assert_same_rows, rows


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def is_card(value):
    luhn_terms = [
        sum(divmod(digit * (1 + n % 2), 10))
        for n, digit in enumerate(extract_digits(value)[::-1])
    ]
    return 13 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


def is_address(value):
    return all(float(octet) <= 255 for octet in value.split("."))


PII_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", is_address),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_pii_matches(doc_id, text):
    candidate_text = text if re.search("[0-9@]", text or "") else ""
    spans_by_type = [
        [
            f"{pii_type}:{m.start()}:{m.end()}"
            for m in re.finditer(pattern, candidate_text)
            if is_valid(m[0])
        ]
        for pii_type, (pattern, is_valid) in PII_FORMATS.items()
    ]
    spans = ",".join(span for type_spans in spans_by_type for span in type_spans)
    return (
        doc_id,
        *map(len, spans_by_type),
        hashlib.sha256(spans.encode()).hexdigest(),
        spans,
    )


def test_seed_spans_match_reference_regexes(spark, realistic, tmp_path):
    fragments = "a@b.c|_|@|.|1.2.3.4|256|0|4111 1111-1111 1111|+1 (2| |😀".split("|")
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=12)) for _ in range(600)]
    texts += [
        "a@b.c_d@e.f",
        "0001.2.3.00000000000255",
        "1.2.3.99999999999",
        "é x@y.zz " * 700,
    ]
    records = [*realistic, *EDGE_CASE_DOCUMENTS, *enumerate(texts, 20_000)]
    result = queries.personal_data_spans(
        spark, write_corpus_dataset(tmp_path, records)
    ).collect()
    actual = [(*row[:-1], re.sub(",?identifier:.*", "", row.spans)) for row in result]
    assert_same_rows(actual, [reference_pii_matches(*record[:2]) for record in records])


def test_long_inputs_scan_in_linear_time_without_stack_overflow():
    texts = [
        "7" * 200_000 + ".",
        "a" * 200_000 + "@",
        "1 " * 100_000,
        "a@" + "b." * 100_000 + "c",
    ]
    result = personal_data.find_personal_data(documents(enumerate(texts))).documents
    assert rows(result, "key.doc_id", "spans.end") == [
        (0, []),
        (1, []),
        (2, []),
        (3, [200_003]),
    ]


def test_bootstrapping_learns_patterns_and_new_identifiers_from_seeds(no_broadcast):
    texts = [f"Reach me at user{n}@example.org" for n in range(200)]
    texts += [f"reach me at @nick{n:02}" for n in range(20)]
    texts += [f"my alias: @nick{n:02}" for n in range(20)]
    texts += [f"released on 2024-01-{n:02}" for n in range(1, 21)]
    texts += ["released on admin@example.org"] * 100
    texts += ["😀 my alias: Fox_1984", "and so Fox_1984 left", "released on 1999-12-31"]
    findings = personal_data.find_personal_data(documents(enumerate(texts)))

    generations = dict(rows(findings.patterns, "pattern", "generation"))
    assert generations == {"at _": 1, "me at _": 1, "alias: _": 2, "my alias: _": 2}
    spans = [
        list(map(tuple, s)) for _, s in rows(findings.documents, "key.doc_id", "spans")
    ]
    assert spans[0] == [("email", 12, 29)]
    assert spans[-3:] == [[("identifier", 12, 20)], [("identifier", 7, 15)], []]


def test_redaction_merges_overlapping_spans_into_one_mask():
    texts = ["a@b.cc é😀 +4222222222222 and 10.0.0.1", "nothing", None]
    docs = documents([*enumerate(texts), (0, texts[0])])
    redacted_df = personal_data.redact(
        docs, personal_data.find_personal_data(docs), "#"
    )
    assert redacted_df.columns == docs.columns
    masked_row = (0, "# é😀 # and #")
    assert rows(redacted_df, "doc_id", "text") == [
        masked_row,
        masked_row,
        (1, "nothing"),
        (2, None),
    ]
