"""Find license notices with an exact set-similarity join between text blocks and templates.

A block matches a template if it contains a given fraction of the template's distinct words. Blocks
overlap by half, with a stride equal to the length of the longest template, so every notice is
fully contained in at least one block regardless of line wrapping.

Words are ranked by ascending corpus frequency. A block and a template with enough overlap must
then share one of the first few words of each (prefix filter), the block must be large enough
(length filter), and enough words must follow the shared word (positional filter). These filters,
from Xiao et al. (2008), cause no false negatives and leave few candidate pairs to verify.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    transform,
)

from starwharf.llm.words import (
    NON_ALPHANUMERIC,
    Chunk,
    to_list_array,
    group_offsets,
    group_indices,
    map_texts,
    positions_in_group,
    sorted_unique,
    split_words,
)
from starwharf.storage import materialise, staged

# (label, text) pairs.
Notices = Sequence[tuple[str, str]]

# License names, matched as exact sequences of consecutive words.
PHRASES: Notices = (
    ("mit", "MIT License"),
    ("apache", "Apache License"),
    ("gpl", "General Public License"),
)

# Sentences from the standard notices of common licenses, and their usual one-line forms. A
# Creative Commons license with further terms also requires attribution, so it matches cc-by too.
TEMPLATES: Notices = (
    ("all-rights-reserved", "All rights reserved"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("apache", "SPDX-License-Identifier: Apache-2.0"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    ("cc-by", "Creative Commons Attribution License"),
    ("cc-by", "Licensed under CC BY"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial License"),
    ("cc-by-nc", "Licensed under CC BY-NC"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike License"),
    ("cc-by-sa", "Licensed under CC BY-SA"),
    ("cc0", "CC0 1.0 Universal Public Domain Dedication"),
    (
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
    ),
    ("gpl", "Licensed under the GNU General Public License"),
    ("gpl", "SPDX-License-Identifier: GPL"),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without restriction",
    ),
    ("mit", "Released under the MIT License"),
    ("mit", "SPDX-License-Identifier: MIT"),
    (
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

_SCAN_SCHEMA = "n_words long, places array<struct<word long, label string>>, blocks array<array<int>>"


def scan_licenses(
    docs: DataFrame,
    *,
    templates: Notices = TEMPLATES,
    phrases: Notices = PHRASES,
    min_percent: int = 90,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, phrase ``places`` and template ``matches`` for each row.

    Text is split on ASCII punctuation, whitespace and control characters, A to Z is lowercased,
    and words are indexed from 0. Each entry in ``places`` has a phrase's starting ``word`` and its
    ``label``. Each entry in ``matches`` has the first ``word`` of a block containing at least
    ``min_percent`` of a template, the template's ``label`` and the ``containment`` from 0 to 1.
    Both arrays are sorted and include every match, even ties. Templates and phrases with no words
    are skipped.

    Every input row produces a result, including duplicates and null ids. Null and empty texts have
    no words, and long texts are not truncated. Empty input returns no rows, and other columns are
    ignored.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must be above 0 and at most 100")
    word_ids: dict[bytes, int] = {}
    template_words = _encode_notices(templates, word_ids)
    phrase_words = _encode_notices(phrases, word_ids)
    stride = max((len(words) for _, words in template_words), default=1)

    def scan_chunks(chunks: Iterator[Chunk]) -> Iterator[list]:
        for texts in chunks:
            words = split_words(texts, NON_ALPHANUMERIC)
            codes = words.numbered_by(word_ids)
            counts = words.counts
            phrase_matches = _find_phrases(codes, counts, phrase_words)
            yield [counts, phrase_matches, _build_blocks(codes, counts, stride)]

    scanned = docs.select(
        "doc_id", map_texts("text", _SCAN_SCHEMA, scan_chunks).alias("read")
    )
    scanned = scanned.select(
        monotonically_increasing_id().alias("row"), "doc_id", "read.*"
    )
    with staged(scanned, "licenses") as scanned:
        blocks = scanned.select("row", posexplode("blocks").alias("block", "words"))
        first_word = col("block").cast("long") * stride
        match = struct(first_word.alias("word"), "label", "containment")
        matches = (
            _match_templates(blocks, template_words, len(word_ids), min_percent)
            .groupBy("row")
            .agg(sort_array(collect_list(match)).alias("matches"))
        )
        result = scanned.join(matches, "row", "left").select(
            "doc_id", "n_words", "places", coalesce("matches", array()).alias("matches")
        )
        return materialise(result, "license-matches")


def _match_templates(
    blocks: DataFrame, templates: list, vocab_size: int, min_percent: int
) -> DataFrame:
    """Join blocks to the templates they contain. Broadcast size depends only on the templates."""
    occurrences = blocks.select(explode("words").alias("word"))
    frequency = dict(occurrences.groupBy("word").count().collect())
    words_by_frequency = sorted(
        range(vocab_size), key=lambda word: frequency.get(word, 0)
    )
    ranks = np.argsort(words_by_frequency).tolist()

    prefixes = []
    for label, words in templates:
        ranked = sorted({ranks[word] for word in words})
        required_overlap = math.ceil(len(ranked) * min_percent / 100)
        prefixes += [
            (rank, label, ranked, required_overlap)
            for rank in ranked[: len(ranked) - required_overlap + 1]
        ]
    prefix_index = blocks.sparkSession.createDataFrame(
        prefixes, "rank int, label string, template array<int>, needed int"
    )

    size, required_overlap = F.size("words"), col("needed")
    min_overlap = min((entry[-1] for entry in prefixes), default=1)
    rank_lookup = lit(ranks).cast("array<int>")
    prefix = F.slice("words", 1, size - min_overlap + 1)
    probes = (
        blocks.where(size >= min_overlap)
        .withColumn(
            "words", sort_array(transform("words", lambda word: rank_lookup[word]))
        )
        .select("*", posexplode(prefix).alias("place", "rank"))
    )
    candidates = probes.join(broadcast(prefix_index), "rank").where(
        (size >= required_overlap) & (size - col("place") >= required_overlap)
    )
    # Deduplicate pairs that share several prefix words by keeping only the first shared word.
    overlap = array_intersect("words", "template")
    verified = candidates.where(
        (F.size(overlap) >= required_overlap) & (array_min(overlap) == col("rank"))
    )
    return verified.withColumn("containment", F.size(overlap) / F.size("template"))


def _encode_notices(
    notices: Notices, word_ids: dict[bytes, int]
) -> list[tuple[str, list[int]]]:
    """Encode each notice as word ids, adding new words to ``word_ids`` in place."""
    encoded = []
    for label, text in notices:
        words = split_words([(text or "").encode()], NON_ALPHANUMERIC)
        if codes := [
            word_ids.setdefault(w, len(word_ids)) for w in words.vocabulary[words.codes]
        ]:
            encoded.append((label, codes))
    return encoded


def _build_blocks(codes: np.ndarray, counts: np.ndarray, stride: int) -> pa.ListArray:
    """Return distinct word ids per text and block, dropping unknown words, which cannot match."""
    blocks_per_text = np.maximum(-(-counts // stride) - 1, 1)
    block_offsets = group_offsets(blocks_per_text)
    in_vocab = codes >= 0
    text_indices = group_indices(counts)[in_vocab]
    stride_indices = positions_in_group(counts)[in_vocab] // stride
    entries = [
        (
            block_offsets[text_indices]
            + np.clip(block, 0, blocks_per_text[text_indices] - 1)
        )
        << 32
        | codes[in_vocab]
        for block in (stride_indices - 1, stride_indices)
    ]
    distinct = sorted_unique(np.concatenate(entries))
    sizes = np.bincount(distinct >> 32, minlength=block_offsets[-1])
    return to_list_array(
        to_list_array(distinct.astype(np.int32), sizes), blocks_per_text
    )


def _find_phrases(
    codes: np.ndarray, counts: np.ndarray, phrases: list
) -> list[list[tuple]]:
    """Return the start position and label of every phrase occurrence in each text."""
    matches = [[] for _ in counts]
    offsets = group_offsets(counts)
    for label, phrase in phrases:
        starts = np.flatnonzero(codes == phrase[0])
        starts = starts[
            starts + len(phrase) <= offsets[np.searchsorted(offsets, starts, "right")]
        ]
        for position, word in enumerate(phrase):
            starts = starts[codes[starts + position] == word]
        for start, text_index in zip(
            starts, np.searchsorted(offsets, starts, "right") - 1
        ):
            matches[text_index].append((start - offsets[text_index], label))
    return [sorted(text_matches) for text_matches in matches]
