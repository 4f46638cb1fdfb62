"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, lit

from tests.support import create_dataframe

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
BENCHMARK_SCHEMA = "item_id bigint, text string"
PAGES_SCHEMA = "page_id bigint, url string"

# Names that collide with the operators' own columns, plus some that need escaping.
CONFLICTING_COLUMNS = (
    *(
        "key",
        "row",
        "size",
        "hash",
        "node",
        "root",
        "bucket",
        "spans",
        "found",
        "step",
        "lot",
    ),
    *("Host", "score", "shard", "count", "block", "_salt", "_shares", "a.b", "c`d"),
)

_SYLLABLES = ("ka", "lo", "mi", "nu", "pe", "ra")
_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(
    seed: object, n_words: int, syllables: Sequence[str] = _SYLLABLES
) -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


EDGE_CASE_DOCUMENTS = [
    (9000, None, "en", "web"),
    (9001, "", None, "web"),
    (9002, " \t\n\r\f\v ", "en", None),
    (9003, "12345 !?", "en", "web"),
    (9004, "ÉCOLE école\u00a0K\u212a İ 😀 a\x00b \x1c x\x85y", None, None),
    (9005, generate_text("long", 60_000), None, "books"),
    (9006, "z" * 100_000, None, "web"),
    (9007, generate_text("repeated", 40), None, "web"),
    (9007, generate_text("repeated", 40), None, "web"),
    (9007, generate_text("same id", 40), None, "web"),
    (None, generate_text("no id", 40), None, "web"),
    (None, None, None, None),
]


def documents(records: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame with extra columns that test for name collisions."""
    extra_columns = [
        create_map(lit(1), lit(name)).alias(name) for name in CONFLICTING_COLUMNS
    ]
    return create_dataframe(DOCUMENTS_SCHEMA, records).select("*", *extra_columns)


def write_corpus_dataset(data_dir: Path, documents=(), benchmark=(), pages=()) -> str:
    """Write the corpus tables as Parquet, adding ``CONFLICTING_COLUMNS`` to each."""
    tables = {"documents": documents, "benchmark": benchmark, "pages": pages}
    for (name, records), schema in zip(
        tables.items(), (DOCUMENTS_SCHEMA, BENCHMARK_SCHEMA, PAGES_SCHEMA)
    ):
        table = create_dataframe(schema, records).toArrow()
        for column in CONFLICTING_COLUMNS:
            table = table.append_column(
                column, pa.array([column] * len(table), pa.string())
            )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def stored(data_dir: Path, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as a list of row tuples."""
    table = pq.read_table(data_dir / f"{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_TO_LOWER)


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def word_ngrams(words: Sequence[str], n: int) -> list[tuple[str, ...]]:
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]
