"""A Bloom filter over word n-grams, used to rule out texts that cannot contain any of them."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from starwharf.llm.words import (
    WordBatch,
    extend_hashes,
    group_indices,
    positions_in_group,
)

# At four bytes per n-gram, this many probes give a false positive rate of about 6 in a million.
_NUM_PROBES = 8


class NgramBloomFilter(NamedTuple):
    """A filter for n-grams of several ``widths``. Overfilling adds false positives, never negatives."""

    bits: np.ndarray
    widths: set[int]

    @classmethod
    def empty(cls, n_bytes: int) -> NgramBloomFilter:
        return cls(np.zeros(max(n_bytes, 1), np.uint8), set())

    def add(self, words: WordBatch, widths: np.ndarray) -> None:
        """Insert the n-grams of a batch of texts. ``widths`` gives the n-gram width for each text."""
        self.widths.update(widths[words.counts > 0].tolist())
        target_widths = np.repeat(widths, words.counts)
        for width, ends, hashes in self._runs(words):
            selected_hashes = hashes[target_widths[ends] == width]
            for probe in range(_NUM_PROBES):
                np.bitwise_or.at(self.bits, *self._locate(selected_hashes, probe))

    def may_hold(self, words: WordBatch) -> np.ndarray:
        """Return whether each text might contain one of the inserted n-grams."""
        text_indices = group_indices(words.counts)
        is_candidate = np.zeros(len(words.counts), bool)
        for _, ends, hashes in self._runs(words):
            for probe in range(_NUM_PROBES):
                byte_indices, masks = self._locate(hashes, probe)
                is_set = (self.bits[byte_indices] & masks) > 0
                ends, hashes = ends[is_set], hashes[is_set]
            is_candidate[text_indices[ends]] = True
        return is_candidate

    def _runs(self, words: WordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each width with the end indices and hashes of the n-grams that lie within one text."""
        ngram_hashes = word_hashes = words.vocabulary_hashes()[words.codes]
        positions = positions_in_group(words.counts)
        for width in range(1, max(self.widths, default=0) + 1):
            if width in self.widths:
                ends = np.flatnonzero(positions >= width - 1)
                yield width, ends, ngram_hashes[ends]
            ngram_hashes = extend_hashes(np.roll(ngram_hashes, 1), word_hashes)

    def _locate(self, hashes: np.ndarray, probe: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte index and bit mask of each hash for the given probe."""
        bit_indices = (hashes + probe * (hashes >> 32 | 1)) % (8 * len(self.bits))
        return (bit_indices >> 3).astype(np.int64), np.uint8(1) << (
            bit_indices & 7
        ).astype(np.uint8)
