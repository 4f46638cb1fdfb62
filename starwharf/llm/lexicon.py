"""Compute the length, script and tokens of words in batches, and cache them per task."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starwharf.llm.vocabularies import Vocabulary

WORD_CACHE_SIZE = 2**18


class WordFeatureCache:
    """A least-frequently-used (LFU) cache of features for up to ``capacity`` words."""

    def __init__(
        self, vocabularies: Sequence[Vocabulary], capacity: int = WORD_CACHE_SIZE
    ):
        self._vocabularies = vocabularies
        self._capacity = capacity
        self._known = self._work_out([])
        self._uses = np.zeros(0, np.int32)

    def describe(self, words: np.ndarray) -> pa.RecordBatch:
        """Return ``length``, ``script`` and per-vocabulary ``tokens`` for distinct UTF-8 words."""
        requested = pa.array(words, pa.binary())
        positions = pc.index_in(self._known["word"], requested).fill_null(-1).to_numpy()
        row_indices = np.full(len(words), -1)
        row_indices[positions[positions >= 0]] = np.flatnonzero(positions >= 0)

        misses = np.flatnonzero(row_indices < 0)
        row_indices[misses] = len(self._known) + np.arange(len(misses))
        entries = pa.concat_batches(
            [self._known, self._work_out(words[misses].tolist())]
        )
        access_counts = np.pad(self._uses, (0, len(misses)))
        access_counts[row_indices] += 1

        self._known, self._uses = entries, access_counts
        if len(entries) > self._capacity:
            top_indices = np.sort(
                np.argpartition(-access_counts, self._capacity)[: self._capacity]
            )
            self._known, self._uses = (
                entries.take(top_indices),
                access_counts[top_indices],
            )
        return entries.drop_columns("word").take(row_indices)

    def _work_out(self, words: list[bytes]) -> pa.RecordBatch:
        decoded = [word.decode(errors="replace") for word in words]
        texts = pa.array(decoded, pa.string())
        tokens = [vocabulary.encode(decoded) for vocabulary in self._vocabularies]
        return pa.record_batch(
            {
                "word": pa.array(words, pa.binary()),
                "length": pc.utf8_length(texts),
                "script": _detect_scripts(texts),
                "tokens": pc.make_struct(*tokens),
            }
        )


def _detect_scripts(words: pa.Array) -> pa.Array:
    """Detect each word's script from the prefix of its first letter's Unicode name.

    Words without letters get an empty string.
    """
    matches = pc.extract_regex(words, r"(?P<letter>\pL)")
    letters = pc.struct_field(matches, "letter").dictionary_encode()
    names = [unicodedata.name(letter, "") for letter in letters.dictionary.to_pylist()]
    scripts = pa.array([name.partition(" ")[0].lower() for name in names], pa.string())
    return scripts.take(letters.indices).fill_null("")
