"""Shingle sets, MinHash signatures and LSH banding for finding similar texts."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_remove, lit, size, xxhash64, zip_with

from starwharf.llm.words import (
    WHITESPACE,
    Chunk,
    to_list_array,
    group_offsets,
    map_texts,
    sorted_unique,
    split_words,
    rolling_hashes,
)

# Prune a pair if its signature agreement is this many standard deviations below the value expected
# at the threshold. This causes fewer false negatives than LSH banding does.
_DEVIATIONS = 6

Numbers = Column | np.ndarray


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and LSH parameters for MinHash.

    A text's shingle set holds its distinct n-grams of ``shingle_words`` words as 64-bit hashes; a
    shorter text is a single shingle. Two sets are similar if their Jaccard similarity is at least
    ``min_percent``. With the default bands, the false negative rate is 3 in a million at exactly
    80% similarity and 7 in a billion at 85%. A lower threshold needs shorter or more bands.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 32
    band_length: int = 5
    seed: int = 0

    def shingles(self, text: Column | str) -> Column:
        """Return the full shingle set of a text."""

        def compute_shingles(chunks: Iterator[Chunk]) -> Iterator[list]:
            for sets in map(self._sets, chunks):
                yield [
                    to_list_array(
                        np.concatenate(sets).view(np.int64), [len(s) for s in sets]
                    )
                ]

        return map_texts(text, "shingles array<bigint>", compute_shingles)["shingles"]

    def sketch(self, text: Column | str) -> Column:
        """Return a struct with the ``size`` and MinHash ``signature`` of a text's shingle set."""

        def compute_sketches(chunks: Iterator[Chunk]) -> Iterator[list]:
            for sets in map(self._sets, chunks):
                signatures = self._signatures(sets)
                widths = [signatures.shape[1]] * len(sets)
                yield [
                    [len(s) for s in sets],
                    to_list_array(signatures.ravel(), widths),
                ]

        return map_texts(
            text, "size bigint, signature array<smallint>", compute_sketches
        )

    def buckets(self, signature: Column) -> Column:
        """Return an array with one LSH bucket per band."""
        band_starts = range(1, self.bands * self.band_length + 1, self.band_length)
        band_hashes = [
            xxhash64(lit(i), F.slice(signature, i, self.band_length))
            for i in band_starts
        ]
        return array(*band_hashes)

    def signatures_agree(self, left: Column, right: Column) -> Column:
        """Check whether two signatures match in enough positions to justify an exact comparison."""
        num_hashes = self.bands * self.band_length
        threshold = self.min_percent / 100
        min_matches = num_hashes * threshold - _DEVIATIONS * math.sqrt(
            num_hashes * threshold * (1 - threshold)
        )
        matches = zip_with(left, right, lambda x, y: x == y)
        return size(array_remove(matches, False)) >= min_matches

    def is_similar(
        self, overlap: Numbers, left_size: Numbers, right_size: Numbers
    ) -> Numbers:
        """Check whether two sets sharing ``overlap`` elements meet the Jaccard threshold."""
        return 100 * overlap >= self.min_percent * (left_size + right_size - overlap)

    def _sets(self, texts: Chunk) -> list[np.ndarray]:
        words = split_words(texts, WHITESPACE)
        hashes = words.vocabulary_hashes()[words.codes]
        shingles = rolling_hashes(hashes, self.shingle_words)
        offsets = group_offsets(words.counts)
        return [
            (
                sorted_unique(shingles[start + self.shingle_words - 1 : end])
                if end - start >= self.shingle_words
                else rolling_hashes(hashes[start:end], end - start)[-1:]
            )
            for start, end in zip(offsets.tolist(), offsets[1:].tolist())
        ]

    def _signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return 16 bits of each set's minimum under each hash ``(a * x + b) mod 2**32``, a odd."""
        num_hashes = self.bands * self.band_length
        coefficients = np.random.RandomState(self.seed).randint(
            2**32, size=(num_hashes, 2), dtype="u4"
        )
        sizes = np.array([len(shingles) for shingles in sets])
        non_empty = sizes > 0
        offsets = group_offsets(sizes)[:-1][sizes > 0]
        elements = (np.concatenate(sets) >> 32).astype(np.uint32)
        hashed = np.empty_like(elements)
        minima = np.zeros((len(sets), num_hashes), np.uint32)
        for index, (multiplier, increment) in enumerate(coefficients):
            np.multiply(elements, multiplier | 1, out=hashed)
            hashed += increment
            minima[non_empty, index] = np.minimum.reduceat(hashed, offsets)
        return minima.astype(np.int16)
