"""Identify languages in two steps: first the family, then the language within it.

Both steps use one-vs-one voting between linear support vector machines (SVMs) on hashed byte
n-grams of the full text. The classifier for two related languages is trained on only those two,
so its weights focus on what distinguishes them. Each classifier is trained in its own task, which
receives the features of a bounded sample rather than raw text, so its cost does not depend on
text length.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, row_number, when, xxhash64

from starwharf.llm.rows import unpack_row, pack_row
from starwharf.llm.words import Chunk, map_texts
from starwharf.session import default_settings

UNDETERMINED = "und"

# ISO 639-1 codes by language family. An unlisted label is treated as its own family.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayo-polynesian": ("id", "jv", "ms", "tl"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "semitic": ("am", "ar", "he", "mt"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "tr", "uz"),
}

FEATURE_BITS = 13
NGRAM_BYTES = (2, 3, 4)

# Caps the broadcast model size. This many SVMs, enough for about 200 languages, take 128 MiB.
MAX_MACHINES = 4096

_TEXTS_PER_CHUNK = 128
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_DIGITS = b"0123456789"
_LETTERS_ONLY = bytes(b if b > 127 or chr(b).isalpha() else 0 for b in range(256))

# The SVM penalty for margin violations (C), and the stopping criteria for training.
_PENALTY, _TOLERANCE, _MAX_EPOCHS = 1.0, 0.01, 50

# Languages treated as a single class by a pairwise classifier.
LanguageGroup = tuple[str, ...]


class LanguageModel(NamedTuple):
    """The learned families and the SVM weights per class pair, with the first class positive."""

    families: list[LanguageGroup]
    machines: dict[tuple[LanguageGroup, LanguageGroup], np.ndarray]


def train_language_model(
    labelled: DataFrame,
    *,
    texts_per_side: int = 1000,
    families: Mapping[str, Sequence[str]] = FAMILIES,
) -> LanguageModel:
    """Train on ``text`` and ``lang``, with at most ``texts_per_side`` texts per class of each SVM.

    Texts are deduplicated and sampled by their hash, so the sample depends on no other column.
    Rows without letters, or with a null or ``und`` label, are ignored. If no rows remain, the
    model is empty.
    """
    examples = labelled.where(_has_letter() & (col("lang") != UNDETERMINED)).select(
        "lang", "text", xxhash64("text").alias("lot")
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy("lot"))
    ranked = examples.select("lang", "lot").distinct().withColumn("rank", rank)
    max_hashes = (
        ranked.where(col("rank") <= texts_per_side).groupBy("lang").agg(F.max("lot"))
    )
    # Push the rank limit below the shuffle, so each task sends only its top rows per language.
    group_limit_conf = {
        "spark.sql.optimizer.windowGroupLimitThreshold": str(texts_per_side)
    }
    with default_settings(labelled.sparkSession, group_limit_conf):
        max_hash_by_lang = dict(max_hashes.limit(MAX_MACHINES + 2).collect())

    known_families = _group_by_family(max_hash_by_lang, families)
    class_sets = [
        known_families,
        *([(language,) for language in family] for family in known_families),
    ]
    if (
        sum(len(classes) * (len(classes) - 1) // 2 for classes in class_sets)
        > MAX_MACHINES
    ):
        raise ValueError(
            f"These labels need over {MAX_MACHINES} machines; list them in families."
        )
    class_pairs = [pair for classes in class_sets for pair in combinations(classes, 2)]
    if not class_pairs:
        return LanguageModel(known_families, {})

    assignment_rows = [
        (
            language,
            max_hash_by_lang[language],
            pair_id,
            sign,
            max(1, texts_per_side // len(group)),
        )
        for pair_id, pair in enumerate(class_pairs)
        for group, sign in zip(pair, (1, -1))
        for language in group
    ]
    assignments = labelled.sparkSession.createDataFrame(
        assignment_rows,
        "lang string, last_lot bigint, contest int, sign int, quota int",
    )
    cutoffs = broadcast(assignments.select("lang", "last_lot").distinct())
    sample = (
        examples.join(cutoffs, "lang")
        .where("lot <= last_lot")
        .dropDuplicates(["lang", "lot"])
    )
    trained = (
        sample.select("lang", "lot", _compressed_features().alias("point"))
        .withColumn("rank", rank)
        .join(broadcast(assignments), "lang")
        .where("rank <= quota")
        .groupBy("contest")
        .applyInArrow(_train_svm, "contest int, weights binary")
    )
    classifiers = {
        class_pairs[n]: np.frombuffer(weights, np.float32)
        for n, weights in trained.collect()
    }
    return LanguageModel(known_families, classifiers)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a confidence ``score`` from 0 to 1, based only on the text.

    The score increases with the predicted language's smallest pairwise margin, and is near 0 if
    the text is ambiguous or resembles no known language. Ties are broken by the larger margin,
    then by label order. Null texts and texts without letters get ``und`` with score 0, as do all
    texts if the model is empty. Long texts are not truncated.

    Every row is returned, including duplicates and nulls, and empty input returns no rows. Other
    columns pass through, except that existing ``lang_pred`` and ``score`` columns are replaced.
    """
    return unpack_row(_with_predictions(docs, model), "lang_pred", "score")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    *,
    wanted: Sequence[str] | None = None,
    min_score: float = 0.05,
) -> DataFrame:
    """Keep rows that score at least ``min_score`` for a ``wanted`` language (any, by default).

    Rows are returned unchanged. Texts without letters are always dropped. An empty model cannot
    score the remaining texts, so they are kept unless ``wanted`` is specified.
    """
    condition = _has_letter("row.text")
    if model.families:
        condition &= col("score") >= min_score
    if wanted is not None:
        condition &= col("lang_pred").isin(*wanted)
    return unpack_row(_with_predictions(docs, model).where(condition))


def _with_predictions(docs: DataFrame, model: LanguageModel) -> DataFrame:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def predict_chunks(chunks: Iterator[Chunk]) -> Iterator[tuple]:
        return (
            _predict(LanguageModel(*broadcast_model.value), texts) for texts in chunks
        )

    text = when(_has_letter(), col("text"))
    predicted = map_texts(
        text, "lang_pred string, score double", predict_chunks, _TEXTS_PER_CHUNK
    )
    return pack_row(docs, predicted=predicted).select("row", "predicted.*")


def _has_letter(column: str = "text") -> Column:
    return col(column).rlike(r"\p{L}")


def _group_by_family(
    languages: Mapping[str, int], families: Mapping[str, Sequence[str]]
) -> list[LanguageGroup]:
    family_by_lang = {
        language: tuple(members)
        for members in families.values()
        for language in members
    }
    groups = defaultdict(list)
    for language in sorted(languages):
        groups[family_by_lang.get(language, (language,))].append(language)
    return [tuple(members) for members in groups.values()]


def _extract_features(texts: Chunk) -> np.ndarray:
    """Return a unit vector per text: the square roots of its relative n-gram frequencies.

    Non-letter ASCII characters are replaced with a zero byte before n-grams are hashed.
    """
    padding = bytes(max(NGRAM_BYTES) - 1)
    padded_texts = [_normalize_text(text) + padding for text in texts]
    data = np.frombuffer(b"".join(padded_texts).translate(_LETTERS_ONLY), np.uint8)
    row_offsets = np.repeat(
        np.arange(len(texts)) << FEATURE_BITS, [len(text) for text in padded_texts]
    )

    counts = np.zeros(len(texts) << FEATURE_BITS, np.int64)
    ngrams = data.astype(np.uint32)
    for length in range(2, max(NGRAM_BYTES) + 1):
        ngrams = np.roll(ngrams, 1) << 8 | data
        if length in NGRAM_BYTES:
            buckets = row_offsets + (ngrams * _HASH_MULTIPLIER >> (32 - FEATURE_BITS))
            counts += np.bincount(buckets, minlength=len(counts))
    frequencies = counts.reshape(len(texts), -1).astype(np.float32)
    # Ignore n-grams without letters, which are all zero bytes and hash to bucket 0.
    frequencies[:, 0] = 0
    return np.sqrt(frequencies / np.maximum(frequencies.sum(axis=1, keepdims=True), 1))


def _compressed_features() -> Column:
    """Return each text's feature vector, compressed because short texts have sparse features."""

    def featurize_chunks(chunks: Iterator[Chunk]) -> Iterator[list]:
        return (
            [[zlib.compress(vector, 1) for vector in _extract_features(texts)]]
            for texts in chunks
        )

    return map_texts("text", "point binary", featurize_chunks, _TEXTS_PER_CHUNK)[
        "point"
    ]


def _normalize_text(text: bytes) -> bytes:
    """Lowercase the text and drop ASCII words that contain digits, such as keys and addresses."""
    if len(text.translate(None, _DIGITS)) < len(text):
        words = [
            w
            for w in text.split()
            if not w.isascii() or w.translate(None, _DIGITS) == w
        ]
        text = b" ".join(words)
    return text.decode(errors="replace").lower().encode()


def _train_svm(sample: pa.Table) -> pa.Table:
    """Fit one linear SVM by dual coordinate descent on the hinge loss (Hsieh et al., 2008)."""
    sample = sample.sort_by([("lang", "ascending"), ("rank", "ascending")])
    features = [
        np.frombuffer(zlib.decompress(blob.as_py()), np.float32)
        for blob in sample["point"]
    ]
    labels = sample["sign"].to_pylist()

    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    alphas = [0.0] * len(features)
    rng = np.random.RandomState(0)
    for _ in range(_MAX_EPOCHS):
        max_step = 0.0
        for index in rng.permutation(len(features)):
            residual = 1 - labels[index] * float(features[index] @ weights)
            if step := min(max(residual, -alphas[index]), _PENALTY - alphas[index]):
                alphas[index] += step
                weights += step * labels[index] * features[index]
                max_step = max(max_step, abs(step))
        if max_step < _TOLERANCE:
            break
    return pa.table({"contest": sample["contest"][:1], "weights": [weights.tobytes()]})


def _predict(model: LanguageModel, texts: Chunk) -> tuple[np.ndarray, np.ndarray]:
    languages = np.full(len(texts), UNDETERMINED, object)
    margins = np.zeros(len(texts))
    if model.families:
        features = _extract_features(texts)
        has_text = np.array([bool(text) for text in texts])
        family_indices, family_margins = _vote(features, model.families, model)
        for index, family in enumerate(model.families):
            in_family = has_text & (family_indices == index)
            lang_indices, lang_margins = _vote(
                features[in_family], [(member,) for member in family], model
            )
            languages[in_family] = np.array(family, object)[lang_indices]
            margins[in_family] = np.minimum(family_margins[in_family], lang_margins)
    return languages, np.round(np.tanh(2 * np.maximum(margins, 0)), 6)


def _vote(
    features: np.ndarray, classes: list[LanguageGroup], model: LanguageModel
) -> tuple:
    """Return, per row, the index of the class with the most pairwise votes and its minimum margin."""
    margins = np.full((len(features), len(classes), len(classes)), np.inf)
    # Use double precision so that scores do not depend on which texts share a chunk.
    features_f64 = features.astype(np.float64)
    for i, j in combinations(range(len(classes)), 2):
        margins[:, i, j] = features_f64 @ model.machines[classes[i], classes[j]]
        margins[:, j, i] = -margins[:, i, j]
    votes = (margins > 0).sum(axis=2)
    min_margins = margins.min(axis=2)
    top_margins = np.where(
        votes == votes.max(axis=1, keepdims=True), min_margins, -np.inf
    )
    return top_margins.argmax(axis=1), top_margins.max(axis=1)
