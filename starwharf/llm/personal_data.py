"""Detect personal data (PII) by matching known formats, then bootstrapping from their contexts.

Email addresses, IP addresses, card numbers and phone numbers are the *seeds*. Every token that
could be an identifier is an *instance*, and the words around it are its *patterns*, such as
``reach me at _``. Instances and patterns form a bipartite graph over which confidence propagates
iteratively: a pattern is trusted once most of its instances are known to be PII, and its other
instances then inherit its confidence. This is the bootstrapping of Brin (1998) and of Agichtein
and Gravano (2000). A pattern that also matches dates, prices or versions is never trusted.

The texts are read once and never shuffled. The graph stores instance hashes, not raw values.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    exists,
    explode,
    forall,
    inline,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from starwharf.llm.matches import bind, find_all_matches, gaps_between
from starwharf.llm.rows import document_key, unpack_row, pack_row
from starwharf.operators.joins import join_lookups
from starwharf.storage import Stage, materialise, staging

# The kind assigned to spans detected from context alone.
DISCOVERED_KIND = "identifier"

# A pattern is scored as if it had this many extra non-PII instances, so that a few chance matches
# cannot make it trusted.
CONFIDENCE_SMOOTHING = 2

# Minimum fraction of a value's patterns that must be trusted. Below this it is treated as a common
# term, regardless of any single pattern's confidence.
MIN_TRUSTED_SHARE = 0.1

_CONTEXT_CHARACTERS = 48

# Six or more characters: digits in groups, or one token with a digit or an at sign.
_CANDIDATE_PATTERN = (
    r"(?<![\w.%+@-])(?:\+?\(?[0-9][0-9 ().-]{4,}[0-9](?![\w@])"
    r"|(?=[\w.%+-]*?[0-9@])[\w@][\w.%+@-]{4,}\w)"
)


class SeedFormat(NamedTuple):
    """A known PII format: a substring every match contains, a regex and a match validator."""

    clue: str
    pattern: str
    is_valid: Callable[[Column], Column]


class PiiFindings(NamedTuple):
    """``documents`` has a ``key`` and ``spans`` per input row; ``patterns`` has trusted patterns.

    A span is a struct of ``kind``, ``start`` and ``end`` (exclusive), with offsets in code points.
    Spans are sorted by kind (``SEED_FORMATS`` order, discovered spans last) and then by start.
    """

    documents: DataFrame
    patterns: DataFrame


def _extract_digits(value: Column) -> Column:
    return regexp_extract_all(value, lit("[0-9]"), 0)


def _has_valid_octets(value: Column) -> Column:
    octets = split(value, r"\.")
    return forall(octets, lambda octet: (octet.try_cast("int") <= 255).eqNullSafe(True))


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index_from_right: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(index_from_right % 2 == 1, doubled).otherwise(digit).cast("int")

    terms = transform(reverse(_extract_digits(value)), luhn_term)
    checksum = aggregate(terms, lit(0), lambda acc, term: acc + term)
    return size(_extract_digits(value)).between(13, 19) & (checksum % 10 == 0)


# The anchors and possessive quantifiers do not change what matches. Without them a long run of
# letters or digits would take quadratic time or overflow the stack.
SEED_FORMATS = {
    "email": SeedFormat(
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    "ip": SeedFormat(".", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _has_valid_octets),
    "card": SeedFormat("", r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    "phone": SeedFormat(
        "+",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: size(_extract_digits(value)).between(9, 15),
    ),
}


def find_personal_data(
    docs: DataFrame, *, min_confidence: float = 0.7, generations: int = 5
) -> PiiFindings:
    """Find the seeds in every text, plus other identifiers that appear in the same contexts.

    Confidence propagates for at most ``generations`` iterations and decays with each. Patterns are
    scored on distinct instances, so duplicate documents add no evidence. Every occurrence of a
    discovered value is flagged. Spans of different kinds may overlap.

    Every input row produces a result, including duplicates and null ids. Null and empty texts have
    no spans, and long texts are not truncated. The ``min_confidence`` threshold is inclusive. Empty
    input returns empty tables, and other columns are ignored.
    """
    # Every seed and every instance has a digit or an at sign, and most texts have neither.
    text = when(col("text").rlike("[0-9@]"), col("text"))
    scanned = docs.select(document_key().alias("key"), text.alias("text")).select(
        monotonically_increasing_id().alias("row"),
        "key",
        _find_seed_spans(col("text")).alias("spans"),
        _find_mentions(col("text")).alias("mentions"),
    )
    with staging("personal-data") as stage:
        scanned = stage(scanned)
        mentions = scanned.select("row", inline("mentions"))
        edges = mentions.select(
            "instance", "is_seed", explode("patterns").alias("pattern")
        )
        pii_instances, patterns = _bootstrap(
            stage(edges.distinct()), min_confidence, generations, stage
        )

        non_seed_mentions = mentions.where(~col("is_seed"))
        span = struct(lit(DISCOVERED_KIND).alias("kind"), "start", "end")
        discovered = (
            join_lookups(
                non_seed_mentions,
                [(pii_instances, ["instance"])],
                spread_by="row",
                how="inner",
            )
            .groupBy("row")
            .agg(sort_array(collect_list(span)).alias("discovered"))
        )
        spans = concat("spans", coalesce("discovered", array()))
        documents = scanned.join(discovered, "row", "left").select(
            "key", spans.alias("spans")
        )
        return PiiFindings(
            materialise(documents, "personal-spans"), materialise(patterns, "patterns")
        )


def redact(
    docs: DataFrame, findings: PiiFindings, mask: str = "[removed]"
) -> DataFrame:
    """Replace each contiguous run of PII spans with ``mask``, keeping all rows and columns."""
    flagged = findings.documents.where(size("spans") > 0).dropDuplicates(["key"])
    text = col("row.text")

    def mask_spans(characters: Column) -> Column:
        def extract_gap_text(gap: Column) -> Column:
            segment = F.slice(characters, gap["start"] + 1, gap["end"] - gap["start"])
            return array_join(segment, "")

        gaps = gaps_between(col("spans.start"), col("spans.end"), size(characters))
        return array_join(transform(gaps, extract_gap_text), mask)

    redacted = when(col("spans").isNull(), text).otherwise(
        bind(split(text, ""), mask_spans)
    )
    joined = pack_row(docs, key=document_key()).join(flagged, "key", "left")
    return unpack_row(joined.withColumn("row", col("row").withField("text", redacted)))


def _bootstrap(
    edges: DataFrame, min_confidence: float, generations: int, stage: Stage
) -> tuple[DataFrame, DataFrame]:
    """Return the PII instances and the trusted patterns, each with a ``confidence``.

    Confidence is fixed when an instance or pattern is accepted, which prevents self-reinforcement.
    """
    seeds = edges.where("is_seed").select("instance").distinct()
    pii_instances = stage(seeds.withColumn("confidence", lit(1.0)))
    trusted_patterns = edges.sparkSession.range(0).select(
        lit("").alias("pattern"),
        lit(0.0).alias("confidence"),
        lit(0).alias("generation"),
    )
    for generation in range(1, generations + 1):
        new_patterns = stage(
            join_lookups(edges, [(pii_instances, ["instance"])], spread_by="pattern")
            .groupBy("pattern")
            .agg(
                F.round(
                    F.sum("confidence") / (count("*") + CONFIDENCE_SMOOTHING), 6
                ).alias("confidence")
            )
            .where(col("confidence") >= min_confidence)
            .join(trusted_patterns, "pattern", "anti")
            .withColumn("generation", lit(generation))
        )
        if new_patterns.isEmpty():
            break
        trusted_patterns = trusted_patterns.unionByName(new_patterns)
        has_min_support = count("confidence") / count("*") >= MIN_TRUSTED_SHARE
        accepted = (
            join_lookups(
                edges.where(~col("is_seed")),
                [(trusted_patterns, ["pattern"])],
                spread_by="instance",
            )
            .groupBy("instance")
            .agg(when(has_min_support, F.max("confidence")).alias("confidence"))
            .dropna()
        )
        pii_instances = pii_instances.unionByName(
            stage(accepted.join(pii_instances, "instance", "anti"))
        )
    return pii_instances, trusted_patterns


def _find_seed_spans(text: Column) -> Column:
    def find_spans(kind: str, seed_format: SeedFormat) -> Column:
        matches = find_all_matches(
            when(text.contains(seed_format.clue), text), seed_format.pattern
        )
        return transform(
            F.filter(matches, lambda match: seed_format.is_valid(match["value"])),
            lambda match: struct(
                lit(kind).alias("kind"),
                match["start"].alias("start"),
                match["end"].alias("end"),
            ),
        )

    return concat(
        *[find_spans(kind, seed_format) for kind, seed_format in SEED_FORMATS.items()]
    )


def _find_mentions(text: Column) -> Column:
    """Return every occurrence of a candidate identifier, with its context patterns."""

    def contains_seed(value: Column) -> Column:
        checks = [
            exists(
                regexp_extract_all(value, lit(seed_format.pattern), 0),
                seed_format.is_valid,
            )
            for seed_format in SEED_FORMATS.values()
        ]
        return array_contains(array(*checks), True)

    return transform(
        find_all_matches(text, _CANDIDATE_PATTERN),
        lambda match: struct(
            match["start"].alias("start"),
            match["end"].alias("end"),
            xxhash64(lower(match["value"])).alias("instance"),
            contains_seed(match["value"]).alias("is_seed"),
            _context_patterns(match["before"], match["after"]).alias("patterns"),
        ),
    )


def _context_patterns(before: Column, after: Column) -> Column:
    """Build patterns from the previous word, previous two words, next word and one on each side."""

    def extract_words(context: Column, pattern: str) -> Column:
        return regexp_substr(regexp_replace(lower(context), r"\s+", " "), lit(pattern))

    left = right(before, lit(_CONTEXT_CHARACTERS))
    prev_word, prev_bigram = (
        extract_words(left, rf"(?<!\p{{L}})(?:\p{{L}}++\P{{L}}*+){{{n}}}\z")
        for n in (1, 2)
    )
    next_word = extract_words(
        F.left(after, lit(_CONTEXT_CHARACTERS)), r"\A\P{L}*+\p{L}++"
    )
    slot = lit("_")
    templates = [
        (prev_word, slot),
        (prev_bigram, slot),
        (slot, next_word),
        (prev_word, slot, next_word),
    ]
    return F.filter(
        array(*[concat(*template) for template in templates]), lambda p: p.isNotNull()
    )
