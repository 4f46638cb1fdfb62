"""Detect and remove benchmark passages in training documents.

Benchmark items are indexed in a suffix automaton. Documents are scanned word by word, giving the
longest match against any item at each position. A match counts once it reaches a minimum length,
or covers a given fraction of a shorter item. Words are delimited by ASCII punctuation, whitespace
and control characters, and A-Z are lowercased.

Automata are broadcast, so each one indexes a size-limited partition of the benchmark. With
multiple partitions, a size-limited Bloom filter first rules out documents that cannot match, and
only the remaining candidates are searched with every automaton. Documents that are ruled out are
neither shuffled nor stored, and the corpus is read at most twice regardless of benchmark size.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    flatten,
    floor,
    lit,
    monotonically_increasing_id,
    octet_length,
    size,
    sort_array,
    substr,
    transform,
    when,
)

from starwharf.llm.matches import bind, gaps_between
from starwharf.llm.rows import unpack_row, pack_row
from starwharf.llm.sieve import NgramBloomFilter
from starwharf.llm.suffix_automaton import SuffixAutomaton
from starwharf.llm.words import (
    NON_ALPHANUMERIC,
    Chunk,
    WordBatch,
    is_run_start,
    group_offsets,
    group_indices,
    map_texts,
    split_words,
)
from starwharf.operators.reshape import union_all
from starwharf.operators.running import with_running_totals
from starwharf.storage import Stage, materialise, staging

# A span is a run of hit words, given as word offsets and byte offsets. End offsets are exclusive.
# `rejoins` is true if the text matches another window after its spans are removed.
_MATCH_SCHEMA = (
    "rejoins boolean, n_words bigint, items array<string>, "
    "spans array<struct<first_word int, end_word int, first_byte int, end_byte int>>"
)


@dataclass(frozen=True)
class ContaminationConfig:
    """Match thresholds, and size limits for benchmark partitions and the Bloom filter.

    An item's *windows* are its n-grams of ``match_words`` words, or of ``item_coverage`` times its
    word count if that is smaller. A document word is a *hit* if it falls within such a window.
    """

    match_words: int = 10
    item_coverage: float = 1.0
    automaton_bytes: int = 2 * 2**20
    sieve_bytes: int = 64 * 2**20

    def window_words(self, item_words: int) -> int:
        return max(
            1,
            min(self.match_words, math.ceil(round(self.item_coverage * item_words, 9))),
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, hit ``spans`` and matched ``items`` for each row.

    ``benchmark`` must have ``item_id`` and ``text`` columns. ``items`` holds the ids of all items
    with a window in the document, as sorted, distinct strings; a null id becomes an empty string.
    Items without text or words never match, and an empty benchmark produces no matches.

    Every row gets a result, including duplicates and null ids. Null and empty texts have zero
    words, and long texts are not truncated. Empty input returns no rows, and other columns are
    ignored.
    """
    indexes, bloom_filter = _broadcast_benchmark(benchmark, config)
    input_df = docs.select("doc_id", "text")
    if bloom_filter is None:
        scanned = _search_index(input_df, indexes[0])
    else:
        non_candidates, candidates = _split_by_bloom_filter(input_df, bloom_filter)
        unmatched = non_candidates.withColumns({"items": array(), "spans": array()})
        scanned = _search_indexes(candidates, indexes).unionByName(unmatched)
    return scanned.select(
        "doc_id",
        "n_words",
        _count_hit_words().alias("n_hit"),
        sort_array("spans").alias("spans"),
        sort_array("items").alias("items"),
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
    max_hit_share: float = 0.5,
) -> DataFrame:
    """Remove the spans found by :func:`find_contamination` from ``docs``, keeping all columns.

    A document is dropped if its fraction of hit words exceeds ``max_hit_share``, or if removing a
    span creates a new match from the surrounding text. ``n_chars``, if present, is recomputed for
    modified texts. All other rows are unchanged, including duplicates and rows without text.
    """

    def filter_and_redact(scanned: DataFrame) -> DataFrame:
        retained = scanned.where(_count_hit_words() <= max_hit_share * col("n_words"))
        text = when(size("spans") > 0, _remove_hit_spans())
        return retained.withColumn("text", text).drop("items", "spans")

    indexes, bloom_filter = _broadcast_benchmark(benchmark, config)
    packed = pack_row(docs, text=col("text"))
    if bloom_filter is None:
        clean = filter_and_redact(_search_index(packed, indexes[0])).where(
            ~col("rejoins")
        )
    else:
        non_candidates, candidates = _split_by_bloom_filter(packed, bloom_filter)
        # Each index is searched without the other indexes' removals, so rescan the modified texts.
        rescanned = _search_indexes(
            filter_and_redact(_search_indexes(candidates, indexes)), indexes
        )
        clean = union_all(
            [non_candidates.select("row"), rescanned.where("size(spans) = 0")]
        )

    updated_row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", length)
    row = when(col("text").isNull(), col("row")).otherwise(updated_row)
    return unpack_row(clean.select(row.alias("row")))


def _count_hit_words() -> Column:
    spans, n_words = col("spans"), col("n_words")
    gaps = gaps_between(spans["first_word"], spans["end_word"], n_words)
    return aggregate(gaps, n_words, lambda acc, gap: acc - (gap["end"] - gap["start"]))


def _remove_hit_spans() -> Column:
    def remove_spans(text: Column) -> Column:
        spans = col("spans")
        segments = transform(
            gaps_between(spans["first_byte"], spans["end_byte"], F.length(text)),
            lambda gap: substr(text, gap["start"] + 1, gap["end"] - gap["start"]).cast(
                "string"
            ),
        )
        return array_join(segments, "")

    return bind(col("row.text").cast("binary"), remove_spans)


def _broadcast_benchmark(
    benchmark: DataFrame, config: ContaminationConfig
) -> tuple[list[Broadcast], Broadcast | None]:
    """Broadcast one index per partition and, if there are several, a Bloom filter of all windows."""
    items = benchmark.where(col("text") != "").select(
        coalesce(col("item_id").cast("string"), lit("")).alias("item_id"), "text"
    )
    items = items.withColumn("size", octet_length("item_id") + octet_length("text"))
    n_bytes = items.agg(F.sum("size")).first()[0] or 0
    sc = benchmark.sparkSession.sparkContext
    indexes = []
    bloom_filter = NgramBloomFilter.empty(min(n_bytes, config.sieve_bytes))
    with staging("benchmark-parts") as stage:
        for partition in _partition_benchmark(
            items, n_bytes, config.automaton_bytes, stage
        ):
            rows = partition.select("item_id", "text").collect()
            words = split_words([text.encode() for _, text in rows], NON_ALPHANUMERIC)
            widths = [config.window_words(count) for count in words.counts.tolist()]
            index = _build_index([item_id for item_id, _ in rows], words, widths)
            indexes.append(sc.broadcast(index))
            bloom_filter.add(words, np.array(widths, np.int64))
    return indexes, sc.broadcast(tuple(bloom_filter)) if len(indexes) > 1 else None


def _partition_benchmark(
    items: DataFrame, n_bytes: int, partition_bytes: int, stage: Stage
) -> list[DataFrame]:
    """Split the items into partitions that exceed ``partition_bytes`` by at most one item."""
    if n_bytes <= partition_bytes:
        return [items]
    with_totals = with_running_totals(
        items.distinct(), {"size": col("size")}, ["item_id", "text"]
    )
    partition_id = floor((col("running_size") - col("size")) / partition_bytes)
    staged = stage(with_totals.withColumn("part", partition_id))
    return [
        staged.where(col("part") == n)
        for n in range(math.ceil(n_bytes / partition_bytes))
    ]


def _build_index(item_ids: list[str], words: WordBatch, widths: list[int]) -> tuple:
    """Build the word-to-code mapping, the suffix automaton and the windows ending at each state.

    Each window is stored as its length and the ids of the items that contain it.
    """
    sequences = [
        codes.tolist() for codes in np.split(words.codes, np.cumsum(words.counts))[:-1]
    ]
    automaton = SuffixAutomaton.of(sequences)

    items_by_state = defaultdict(lambda: defaultdict(set))
    for item_id, sequence, width in zip(item_ids, sequences, widths):
        for state in automaton.window_states(sequence, width):
            items_by_state[state][width].add(item_id)

    windows = [()] * len(automaton.links)
    for state in sorted(range(1, len(windows)), key=automaton.longest.__getitem__):
        state_windows = [
            (width, frozenset(ids))
            for width, ids in items_by_state.get(state, {}).items()
        ]
        windows[state] = (*windows[automaton.links[state]], *state_windows)
    return (
        {word: code for code, word in enumerate(words.vocabulary)},
        tuple(automaton),
        windows,
    )


def _split_by_bloom_filter(
    df: DataFrame, bloom_filter: Broadcast
) -> tuple[DataFrame, DataFrame]:
    """Split rows into definite non-matches and candidate matches, adding ``n_words`` to both."""

    def probe_chunks(chunks: Iterator[Chunk]) -> Iterator[list]:
        for texts in chunks:
            words = split_words(texts, NON_ALPHANUMERIC)
            yield [words.counts, NgramBloomFilter(*bloom_filter.value).may_hold(words)]

    flagged = _with_struct_fields(
        df, map_texts("text", "n_words bigint, is_suspect boolean", probe_chunks)
    )
    non_candidates = flagged.where("NOT is_suspect")
    candidates = flagged.where("is_suspect")
    return non_candidates.drop("is_suspect"), candidates.drop("is_suspect")


def _search_indexes(candidates: DataFrame, indexes: list[Broadcast]) -> DataFrame:
    """Add the ``items`` and ``spans`` matched across all indexes.

    Each index is searched in a separate job, so a task holds only one index in memory.
    """
    with staging("decontamination") as stage:
        with_ids = stage(
            candidates.withColumn("suspect", monotonically_increasing_id())
        )
        texts = with_ids.select("suspect", "text")
        index_hits = (
            _search_index(texts, index).where("size(spans) > 0") for index in indexes
        )
        hits = union_all(
            [stage(df.select("suspect", "items", "spans")) for df in index_hits]
        )
        merged = hits.groupBy("suspect").agg(
            array_distinct(flatten(collect_list("items"))).alias("items"),
            flatten(collect_list("spans")).alias("spans"),
        )
        coalesced_cols = {name: coalesce(name, array()) for name in ("items", "spans")}
        scanned = (
            with_ids.join(merged, "suspect", "left")
            .withColumns(coalesced_cols)
            .drop("suspect")
        )
        return materialise(scanned, "suspect-documents")


def _search_index(df: DataFrame, index: Broadcast) -> DataFrame:
    """Search ``text`` with one index and add the ``_MATCH_SCHEMA`` columns."""

    def search_chunks(chunks: Iterator[Chunk]) -> Iterator[list]:
        word_to_code, automaton_fields, windows = index.value
        automaton = SuffixAutomaton(*automaton_fields)
        min_width = min(
            (width for state_windows in windows for width, _ in state_windows),
            default=1,
        )

        def find_matches(texts: Chunk) -> tuple:
            words = split_words(texts, NON_ALPHANUMERIC)
            codes = words.numbered_by(word_to_code)
            offsets = group_offsets(words.counts)
            items = [set() for _ in texts]
            spans = [[] for _ in texts]
            for text_idx, start, end in _find_candidate_runs(
                codes, words.counts, min_width
            ):
                hits, item_id_sets = _find_hit_spans(
                    automaton, windows, codes[start:end].tolist(), start
                )
                items[text_idx].update(*item_id_sets)
                for first, last in hits:
                    word_span = (
                        first - offsets[text_idx],
                        last - offsets[text_idx] + 1,
                    )
                    byte_span = (
                        words.starts[first],
                        words.starts[last] + words.lengths[last],
                    )
                    spans[text_idx].append(word_span + byte_span)
            return words.counts, [list(ids) for ids in items], spans

        for texts in chunks:
            counts, items, spans = find_matches(texts)
            *_, residual_spans = find_matches(
                list(map(_text_without_spans, texts, spans))
            )
            yield [list(map(bool, residual_spans)), counts, items, spans]

    return _with_struct_fields(df, map_texts("text", _MATCH_SCHEMA, search_chunks))


def _with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    return df.withColumn("fields", struct_col).select(*df.columns, "fields.*")


def _text_without_spans(text: bytes, spans: list[tuple]) -> bytes:
    """Remove sorted spans from a text. With no spans, return empty bytes, as no rescan is needed."""
    offsets = [
        0,
        *(offset for span in spans for offset in span[2:]),
        len(text) if spans else 0,
    ]
    return b"".join(text[start:end] for start, end in zip(offsets[::2], offsets[1::2]))


def _find_candidate_runs(
    codes: np.ndarray, counts: np.ndarray, min_width: int
) -> Iterator[tuple]:
    """Return (text index, start, end) for each run of benchmark words long enough to match.

    Out-of-vocabulary words reset the automaton to its root, so only these runs need scanning.
    """
    text_indices = np.where(codes >= 0, group_indices(counts), -1)
    starts = np.flatnonzero(is_run_start(text_indices))
    lengths = np.diff(starts, append=len(codes))
    is_candidate = (text_indices[starts] >= 0) & (lengths >= min_width)
    starts, ends = starts[is_candidate], (starts + lengths)[is_candidate]
    return zip(text_indices[starts].tolist(), starts.tolist(), ends.tolist())


def _find_hit_spans(
    automaton: SuffixAutomaton, windows: list, codes: list[int], start: int
) -> tuple:
    """Return the first and last word index of each merged span, and the sets of matched item ids."""
    hits, item_id_sets = [], set()
    for last, (state, match_length) in enumerate(automaton.walk(codes), start):
        for width, ids in windows[state]:
            if width <= match_length:
                item_id_sets.add(ids)
                first = last - width + 1
                while hits and hits[-1][1] + 1 >= first:
                    first = min(first, hits.pop()[0])
                hits.append((first, last))
    return hits, item_id_sets
