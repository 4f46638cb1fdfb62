"""Represent texts as arrays of words for vectorised processing inside Spark tasks.

Texts are processed in bounded chunks, so memory usage is independent of both partition size and
Arrow batch size. A text is never split across chunks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Word separators: ASCII whitespace, or every non-alphanumeric ASCII byte.
WHITESPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# Matches a word delimited by WHITESPACE, for use with Spark's regex functions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

CHUNK_BYTES = 2 * 2**20
CHUNK_TEXTS = 10_000

# An odd number near 2**64 divided by the golden ratio, which gives good bit mixing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# UTF-8 encoded texts, with nulls represented as empty bytes.
Chunk = list[bytes]


class WordBatch(NamedTuple):
    """The dictionary-encoded words of a batch of texts, flattened in text order."""

    vocabulary: np.ndarray  # distinct words, as bytes
    codes: np.ndarray  # vocabulary index of each word
    starts: np.ndarray  # byte offset of each word within its text
    lengths: np.ndarray  # byte length of each word
    counts: np.ndarray  # word count of each text

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word, stable across tasks."""
        return np.fromiter(map(xxhash.xxh3_64_intdigest, self.vocabulary), np.uint64)

    def numbered_by(self, word_to_id: dict[bytes, int]) -> np.ndarray:
        """Map each word to its id in another vocabulary, or -1 if it is out of vocabulary."""
        return np.array(
            [word_to_id.get(word, -1) for word in self.vocabulary], np.int64
        )[self.codes]


def split_words(
    texts: Chunk, separators: bytes, *, fold_case: bool = True
) -> WordBatch:
    """Split texts on ASCII ``separators``, which must include space. Case folding is ASCII-only."""
    joined = b" ".join([b"", *texts, b""])
    if fold_case:
        joined = joined.lower()
    in_word = np.frombuffer(
        joined.translate(bytes(b not in separators for b in range(256))), bool
    )
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    word_bytes = joined.translate(None, separators)
    buffers = [None, pa.py_buffer(group_offsets(lengths)), pa.py_buffer(word_bytes)]
    words = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    text_starts = group_offsets([len(text) + 1 for text in texts])
    counts = np.diff(np.searchsorted(starts, text_starts))
    return WordBatch(
        vocabulary=words.dictionary.to_numpy(zero_copy_only=False),
        codes=words.indices.to_numpy(),
        starts=starts - np.repeat(text_starts[:-1], counts),
        lengths=lengths,
        counts=counts,
    )


def rolling_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the ``width``-word n-gram ending at each word. N-grams may cross text boundaries."""
    ngram_hashes = word_hashes
    for _ in range(width - 1):
        ngram_hashes = extend_hashes(np.roll(ngram_hashes, 1), word_hashes)
    return ngram_hashes


def extend_hashes(prefix_hashes: np.ndarray, next_hashes: np.ndarray) -> np.ndarray:
    """Return the hash of each sequence after appending one element."""
    return (prefix_hashes ^ (prefix_hashes >> 29)) * _HASH_MULTIPLIER + next_hashes


def group_offsets(counts: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive groups of the given sizes, plus the end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def group_indices(counts: np.ndarray) -> np.ndarray:
    """Return each element's group index, given the sizes of consecutive groups."""
    return np.repeat(np.arange(len(counts)), counts)


def positions_in_group(counts: np.ndarray) -> np.ndarray:
    """Return each element's index within its group, given the sizes of consecutive groups."""
    offsets = group_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Much faster than ``numpy.unique`` on hashes."""
    sorted_values = np.sort(values)
    return sorted_values[is_run_start(sorted_values)]


def to_list_array(
    values: np.ndarray | pa.Array, counts: Sequence[int] | np.ndarray
) -> pa.ListArray:
    """Split values into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(group_offsets(counts).astype(np.int32), values)


def chunk_texts(
    texts: pa.Array | pa.ChunkedArray,
    max_bytes: int = CHUNK_BYTES,
    max_texts: int = CHUNK_TEXTS,
) -> Iterator[Chunk]:
    """Yield chunks of texts in input order. A chunk ends once it reaches or exceeds either limit."""
    chunk, n_bytes = [], 0
    for text in texts.cast(pa.large_binary()):
        chunk.append(text.as_py() or b"")
        n_bytes += len(chunk[-1])
        if n_bytes >= max_bytes or len(chunk) == max_texts:
            yield chunk
            chunk, n_bytes = [], 0
    if chunk:
        yield chunk


def map_texts(
    text_col: Column | str,
    schema_ddl: str,
    compute: Callable[[Iterator[Chunk]], Iterator[Sequence]],
    max_texts: int = CHUNK_TEXTS,
) -> Column:
    """Map each text to a ``schema_ddl`` struct. For each chunk, ``compute`` yields an array per field."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        chunks = (
            chunk
            for batch in batches
            for chunk in chunk_texts(batch, max_texts=max_texts)
        )
        for values in compute(chunks):
            arrays = [pa.array(v, field.type) for v, field in zip(values, arrow_fields)]
            yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)
        # Spark reuses the Python worker for later tasks, so release buffers before it goes idle.
        pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so the optimizer does not copy it into a filter and run it twice.
    return arrow_udf(process_batches, schema).asNondeterministic()(text_col)
