"""Mix sources to target weights that change over the course of training.

A *schedule* lists a source's weight at evenly spaced times from the start of training (0) to
its end (1), with linear interpolation in between. Its integral is the source's overall weight,
which determines its target word count. Integrating up to a given time yields the cumulative demand
in words, and a document's *position* is the time at which that demand reaches its word offset.

Planning uses only ids and sizes. Running totals are computed over sorted range partitions, so no
source has to fit into a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    element_at,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from starwharf.llm.rows import document_key, unpack_row, pack_row
from starwharf.llm.words import WORD_PATTERN
from starwharf.operators.joins import join_lookups
from starwharf.operators.running import with_row_number, with_running_totals
from starwharf.storage import materialise, staging

# One schedule decays, one ramps up and one peaks midway. Their overall weights are 3, 1 and 2.
DEFAULT_SCHEDULES = ((4.5, 2.5, 2.5), (0.0, 1.0, 2.0), (1.5, 2.5, 1.5))


class Curriculum(NamedTuple):
    """A data mixing plan. Both tables identify documents by ``key``, a struct with id and source.

    ``documents`` has one row per document, with ``size``, ``source_size`` and ``target`` in words.
    ``steps`` has one row per document read: ``step`` from 1, ``position`` and ``epoch`` from 0.
    """

    documents: DataFrame
    steps: DataFrame


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]] = DEFAULT_SCHEDULES
) -> DataFrame:
    """Assign schedules to sources round-robin, in code point order with nulls last."""
    sources = with_row_number(
        docs.select("source").distinct(), "turn", [asc_nulls_last("source")]
    )
    schedule_array = array(
        *[lit([float(weight) for weight in weights]) for weights in schedules]
    )
    schedule = schedule_array[((col("turn") - 1) % len(schedules)).cast("int")]
    return sources.select("source", schedule.alias("weights"))


def plan_curriculum(
    docs: DataFrame,
    schedules: DataFrame,
    *,
    budget: float = 1.5,
    max_epochs: int = 2,
    seed: int = 0,
) -> Curriculum:
    """Build a deterministic plan of how often and when each document is read.

    ``schedules`` has ``source`` and ``weights``. A total of ``budget`` times the corpus word count
    is allocated to sources by weight. Each is capped at ``max_epochs`` times its own word count,
    and the excess is redistributed to the others. A source is reshuffled every epoch. Its last
    epoch is a sample of whole documents that misses the target by at most half a document, usually
    a short one.

    Null sources and ids are treated as ordinary values. A document with no text or words has size
    0 and is never read; long documents are never truncated. Rows are deduplicated on id, source
    and text. Missing schedules and null or negative weights count as 0, and if a source has several
    schedules the greatest is used. Ties in position are broken by id. Empty input returns empty
    tables, and other columns are ignored.
    """
    size = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    source_key = struct("source").alias("origin")
    with staging("mixing") as stage:
        key = document_key("source").alias("key")
        doc_sizes = stage(docs.select(key, source_key, size.alias("size")).distinct())
        source_sizes = doc_sizes.groupBy("origin").agg(
            F.sum("size").alias("source_size")
        )
        source_schedules = schedules.groupBy(source_key).agg(
            F.max("weights").alias("weights")
        )
        sources = source_sizes.join(source_schedules, "origin", "left").withColumn(
            "weights", _sanitize_weights()
        )
        targets = stage(_with_targets(stage(sources), budget, max_epochs))
        documents = join_lookups(doc_sizes, [(targets, ["origin"])], spread_by="key")
        documents = materialise(documents, "mix-documents")
    positions = _assign_positions(_sample_epochs(documents, seed), seed)
    steps = with_row_number(positions, "step", ["position", "key", "epoch"])
    return Curriculum(documents.select("key", "size", "source_size", "target"), steps)


def apply_curriculum(docs: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Return one row of ``docs`` per step, with all columns, globally sorted by position."""
    # Match the stored key type exactly, so the join needs no cast and avoids a second shuffle.
    key = document_key("source").cast(curriculum.steps.schema["key"].dataType)
    deduplicated = pack_row(docs, key=key).dropDuplicates(["key"])
    return unpack_row(deduplicated.join(curriculum.steps, "key").orderBy("step"))


def overall_weight(weights: Column) -> Column:
    """Integrate a schedule of two or more weights over all of training (trapezoidal rule)."""
    total = aggregate(weights, lit(0.0), lambda acc, weight: acc + weight)
    return (total - (weights[0] + element_at(weights, -1)) / 2) / (F.size(weights) - 1)


def schedule_inverse_cdf(weights: Column, fraction: Column) -> Column:
    """Return the time at which a schedule's cumulative demand reaches ``fraction`` of its total."""
    num_segments = F.size(weights) - 1

    def advance_segment(state: Column, index: Column) -> Column:
        remaining = state["left"]
        w0 = weights[index]
        w1 = weights[index + 1]
        area = (w0 + w1) / 2
        # Solve w0 * t + (w1 - w0) * t**2 / 2 = remaining in a form that also handles flat segments.
        sqrt_discriminant = sqrt(
            greatest(w0 * w0 + 2 * (w1 - w0) * remaining, lit(0.0))
        )
        segment_time = 2 * remaining / (w0 + sqrt_discriminant)
        elapsed = (
            when(remaining <= 0, 0.0)
            .when(remaining >= area, 1.0)
            .otherwise(segment_time)
        )
        return struct(
            (remaining - area).alias("left"), (state["time"] + elapsed).alias("time")
        )

    target_area = fraction * overall_weight(weights) * num_segments
    initial = struct(target_area.alias("left"), lit(0.0).alias("time"))
    return (
        aggregate(sequence(lit(0), num_segments - 1), initial, advance_segment)["time"]
        / num_segments
    )


def _sanitize_weights() -> Column:
    """Coerce the schedule to an array of at least two non-negative weights."""
    weights = transform(
        "weights", lambda weight: greatest(weight.cast("double"), lit(0.0))
    )
    constant_weights = array_repeat(coalesce(get(weights, 0), lit(0.0)), 2)
    return when(F.size("weights") > 1, weights).otherwise(constant_weights)


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Allocate the budget by weight, up to each source's cap (water-filling).

    Sources reach their caps in order of cap-to-weight ratio. For each source, assuming all earlier
    ones are capped gives a candidate rate of words per unit of weight for the rest. The actual rate
    is the maximum of these.
    """
    size = col("source_size")
    weight = col("weight")
    weighted = sources.withColumn("weight", overall_weight(col("weights")))
    order = [try_divide(size, weight).asc_nulls_last(), "origin"]
    cumulative = with_running_totals(
        weighted, {"size": size, "weight": weight}, order
    ).where(weight > 0)
    remaining_words = budget * col("overall_size") - max_epochs * (
        col("running_size") - size
    )
    remaining_weight = col("overall_weight") - col("running_weight") + weight
    words_per_weight = (
        cumulative.agg(F.max(try_divide(remaining_words, remaining_weight))).first()[0]
        or 0.0
    )
    return weighted.withColumn(
        "target", least(max_epochs * size, words_per_weight * weight)
    )


def _sample_epochs(documents: DataFrame, seed: int) -> DataFrame:
    """Return one row for each document and ``epoch`` in which it is read.

    The target remaining after full epochs is sampled by hash, except for documents whose length
    forces their inclusion or exclusion. The shortest documents are then added or removed until the
    word count fits the target.
    """
    size = col("size")
    source_size = col("source_size")
    sample_hash = xxhash64("key", lit(seed))
    full_epochs = floor(col("target") / source_size).cast("int")
    remainder = col("target") - full_epochs * source_size
    is_long = size > least(remainder, source_size - remainder)
    is_sampled = when(is_long, 2 * remainder > source_size).otherwise(
        pmod(sample_hash, source_size) < remainder
    )
    order = [when(is_sampled, -size).otherwise(size), sample_hash, "key"]
    eligible = documents.where("size > 0 AND target > 0")
    cumulative = with_running_totals(eligible, {"size": size}, order, ["origin"])
    num_epochs = full_epochs + (col("running_size") - size / 2 <= remainder).cast("int")
    epoch = explode(sequence(lit(0), num_epochs - 1)).alias("epoch")
    return cumulative.where(num_epochs > 0).select(
        "key", "origin", "size", "weights", epoch
    )


def _assign_positions(samples: DataFrame, seed: int) -> DataFrame:
    """Order each source's samples by epoch and hash, and map word offsets to schedule positions."""
    order = ["epoch", xxhash64("key", "epoch", lit(seed)), "key"]
    cumulative = with_running_totals(samples, {"size": col("size")}, order, ["origin"])
    fraction = (col("running_size") - col("size") / 2) / col("overall_size")
    return cumulative.select(
        "key", "epoch", schedule_inverse_cdf(col("weights"), fraction).alias("position")
    )
