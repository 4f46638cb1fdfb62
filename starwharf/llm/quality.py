"""Score text quality from the tokenization statistics of public tokenizers.

Natural prose has an average token length that is typical of its language. Gibberish, symbols and
all-caps text split into short tokens, corrupted encodings trigger byte fallback, and repetitive
text has low token diversity. Normal ranges vary by language, so each language gets its own
tolerance bands from quartiles computed over the whole corpus. A rare or missing language falls
back to the bands of its script.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    greatest,
    lit,
    map_from_entries,
    regexp_count,
    size,
    split,
    struct,
    when,
)

from starwharf.llm import vocabularies
from starwharf.llm.lexicon import WordFeatureCache
from starwharf.llm.matches import bind
from starwharf.llm.words import (
    WORD_PATTERN,
    WHITESPACE,
    Chunk,
    WordBatch,
    group_offsets,
    group_indices,
    map_texts,
    positions_in_group,
    split_words,
    rolling_hashes,
)
from starwharf.operators.joins import join_lookups
from starwharf.storage import materialise

FERTILITY_METRICS = ("chars_per_token", "fallback_share", "token_entropy", "evenness")
SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WORDS = 8

# Entropy grows with text length up to about this many tokens, then levels off.
_EVEN_TOKENS = 256

_METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_repeat_words bigint, script string, "
    + ", ".join(f"{name} double" for name in FERTILITY_METRICS)
)


@dataclass(frozen=True)
class ToleranceBand:
    """Allowed deviation from the median: the largest of a relative, absolute and IQR tolerance."""

    share_of_median: float = 0.0
    absolute: float = 0.0
    interquartile_ranges: float = 2.0
    open_above: bool = False

    def holds(self, value: Column, quartiles: Column) -> Column:
        q1, median, q3 = (quartiles[index] for index in range(3))
        iqr_tolerance = self.interquartile_ranges * (q3 - q1)
        tolerance = greatest(
            self.share_of_median * median, lit(self.absolute), iqr_tolerance
        )
        return (
            median - value if self.open_above else F.abs(median - value)
        ) <= tolerance


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds, and the minimum number of valid documents for per-language bands."""

    min_words: int = 20
    max_repeat_percent: int = 30
    min_documents: int = 10
    bands: Mapping[str, ToleranceBand] = field(
        default_factory=lambda: {
            "chars_per_token": ToleranceBand(share_of_median=0.15),
            "fallback_share": ToleranceBand(share_of_median=0.5, absolute=0.05),
            "evenness": ToleranceBand(share_of_median=0.11, open_above=True),
        }
    )


def compute_text_metrics(
    docs: DataFrame,
    tokenizer_files: Sequence[str] = vocabularies.DEFAULT_TOKENIZER_FILES,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``lang`` and these metrics for each row, splitting words on whitespace.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols``;
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words covered by an 8-gram that occurs more than once in the text;
    - ``script``: the dominant script by character count, classifying each word by its first
      letter, or null if there are no letters;
    - ``chars_per_token``, ``fallback_share``, ``token_entropy`` (in bits) and ``evenness``, the
      entropy normalised by log2 of the token count, with the count capped at 256. Each is averaged
      over the ``tokenizer_files`` in ``tokenizer_dir``, and is null for a text without words.

    Words are tokenized individually, so the amount of whitespace between them has no effect.
    """
    broadcast_files = docs.sparkSession.sparkContext.broadcast(
        vocabularies.read_tokenizer_files(tokenizer_files, tokenizer_dir)
    )

    def compute(chunks: Iterator[Chunk]) -> Iterator[list]:
        tokenizers = [vocabularies.load(*file) for file in broadcast_files.value]
        feature_cache = WordFeatureCache(tokenizers)
        for texts in chunks:
            words = split_words(texts, WHITESPACE, fold_case=False)
            yield _compute_metrics(
                words, feature_cache.describe(words.vocabulary), tokenizers
            )

    text = coalesce("text", lit(""))
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    n_dup_lines = bind(lines, lambda arr: size(arr) - size(array_distinct(arr)))
    metrics = docs.select(
        "doc_id",
        "lang",
        regexp_count(text, lit(SYMBOL_PATTERN)).cast("long").alias("n_symbols"),
        n_dup_lines.cast("long").alias("n_dup_lines"),
        map_texts("text", _METRICS_SCHEMA, compute).alias("measures"),
    )
    return metrics.select("doc_id", "lang", "n_symbols", "n_dup_lines", "measures.*")


def apply_quality_rules(
    metrics: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add ``base_failed``, ``out_of_band`` and ``kept`` to the output of :func:`compute_text_metrics`.

    ``base_failed`` flags documents with too few words or too much repetition, and ``out_of_band``
    lists the metrics outside their tolerance band. Bands are computed from the documents that pass
    the base checks, counting duplicates once. Quartiles are exact to three decimals, with ties
    resolved to the lower value. Band limits are inclusive, and a value with no band always passes.

    Every row gets a result, including duplicates and null ids. Null and empty texts have no words
    and fail; long texts are not truncated. Empty input returns no rows, and other columns are
    ignored.
    """
    n_words = col("n_words")
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    metrics = metrics.withColumn(
        "base_failed", (n_words < rules.min_words) | too_repetitive
    )
    metrics = materialise(metrics, "quality-measures")

    valid_metrics = (
        metrics.where(~col("base_failed"))
        .select("lang", "script", *FERTILITY_METRICS)
        .distinct()
    )
    quartile_lookups = [
        (
            _quartiles(valid_metrics, "lang", list(rules.bands), rules.min_documents),
            ["lang"],
        ),
        (_quartiles(valid_metrics, "script", list(rules.bands), 1), ["script"]),
    ]
    quartiles = coalesce("lang_quartiles", "script_quartiles")
    violations = [
        when(~band.holds(col(name), quartiles[name]), name)
        for name, band in rules.bands.items()
    ]
    return (
        join_lookups(metrics, quartile_lookups, spread_by="doc_id")
        .select(
            *metrics.columns, array_compact(array(*violations)).alias("out_of_band")
        )
        .withColumn("kept", ~col("base_failed") & (size("out_of_band") == 0))
    )


def _quartiles(
    metrics: DataFrame, group_col: str, metric_cols: list[str], min_documents: int
) -> DataFrame:
    """Compute each metric's quartiles per group, using histograms that do not grow with group size."""
    histograms = (
        metrics.unpivot(group_col, metric_cols, "measure", "value")
        .dropna()
        .groupBy(group_col, "measure", F.round("value", 3).alias("value"))
        .count()
    )
    window = Window.partitionBy(group_col, "measure")
    quartile_rank = 4 * col("so_far") / col("documents")
    quartiles = array(
        *[F.min(when(quartile_rank >= n, col("value"))) for n in (1, 2, 3)]
    )
    group_quartiles = (
        histograms.withColumn("so_far", F.sum("count").over(window.orderBy("value")))
        .withColumn("documents", F.sum("count").over(window))
        .where(col("documents") >= min_documents)
        .groupBy(group_col, "measure")
        .agg(quartiles.alias("quartiles"))
        .groupBy(group_col)
        .agg(map_from_entries(collect_list(struct("measure", "quartiles"))))
    )
    return materialise(
        group_quartiles.toDF(group_col, f"{group_col}_quartiles"), "quality-quartiles"
    )


def _compute_metrics(
    words: WordBatch,
    word_features: pa.RecordBatch,
    tokenizers: list[vocabularies.Vocabulary],
) -> list:
    text_indices = group_indices(words.counts)
    char_counts = word_features["length"].to_numpy()[words.codes]
    word_chars = np.bincount(text_indices, char_counts, len(words.counts)).astype(
        np.int64
    )

    fertility = np.mean(
        [
            _compute_fertility(
                words, text_indices, word_chars, tokens, tokenizer.is_fallback
            )
            for tokens, tokenizer in zip(word_features["tokens"].flatten(), tokenizers)
        ],
        axis=0,
    )
    return [
        words.counts,
        word_chars,
        _count_repeated_words(words),
        _find_dominant_scripts(
            words, text_indices, char_counts, word_features["script"]
        ),
        *(np.ma.array(values, mask=words.counts == 0) for values in fertility),
    ]


def _compute_fertility(
    words: WordBatch,
    text_indices: np.ndarray,
    word_chars: np.ndarray,
    encodings: pa.ListArray,
    is_fallback: np.ndarray,
) -> list[np.ndarray]:
    """Compute ``FERTILITY_METRICS`` for each text from the tokens of each distinct word."""
    encoding_lengths = encodings.value_lengths().to_numpy()
    tokens_per_word = encoding_lengths[words.codes]
    n_texts = len(words.counts)
    token_positions = np.repeat(
        group_offsets(encoding_lengths)[words.codes], tokens_per_word
    ) + positions_in_group(tokens_per_word)
    tokens = encodings.flatten().to_numpy()[token_positions]

    text_token_keys = (
        np.repeat(text_indices, tokens_per_word) * len(is_fallback) + tokens
    )
    text_token_keys = text_token_keys.astype(
        np.min_scalar_type(n_texts * len(is_fallback))
    )
    text_token_keys, counts = np.unique(text_token_keys, return_counts=True)
    token_text_indices, tokens = np.divmod(
        text_token_keys.astype(np.int64), len(is_fallback)
    )
    n_tokens = np.maximum(np.bincount(token_text_indices, counts, n_texts), 1)
    probs = counts / n_tokens[token_text_indices]
    entropy = np.bincount(token_text_indices, -probs * np.log2(probs), n_texts)
    return [
        word_chars / n_tokens,
        np.bincount(token_text_indices, probs * is_fallback[tokens], n_texts),
        entropy,
        entropy / np.log2(np.clip(n_tokens, 2, _EVEN_TOKENS)),
    ]


def _count_repeated_words(words: WordBatch) -> np.ndarray:
    ngram_hashes = rolling_hashes(words.vocabulary_hashes()[words.codes], REPEAT_WORDS)
    repeat_counts = np.zeros(len(words.counts), np.int64)
    offsets = group_offsets(words.counts).tolist()
    for text_index, (start, end) in enumerate(zip(offsets, offsets[1:])):
        hashes = ngram_hashes[start + REPEAT_WORDS - 1 : end]
        sorted_hashes = np.sort(hashes)
        if len(
            duplicates := sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
        ):
            ngram_ends = np.flatnonzero(
                duplicates.take(np.searchsorted(duplicates, hashes), mode="clip")
                == hashes
            )
            repeat_counts[text_index] = (
                REPEAT_WORDS + np.minimum(np.diff(ngram_ends), REPEAT_WORDS).sum()
            )
    return repeat_counts


def _find_dominant_scripts(
    words: WordBatch,
    text_indices: np.ndarray,
    char_counts: np.ndarray,
    scripts: pa.Array,
) -> list[str | None]:
    """Return the script with the most characters in each text, breaking ties alphabetically."""
    names = sorted({"", *scripts.unique().to_pylist()})
    script_ids = pc.index_in(scripts, pa.array(names)).to_numpy()[words.codes]
    n_bins = len(words.counts) * len(names)
    totals = np.bincount(
        text_indices * len(names) + script_ids, char_counts * (script_ids > 0), n_bins
    )
    return [
        names[script_id] or None
        for script_id in totals.reshape(-1, len(names)).argmax(axis=1)
    ]
