"""Find regex matches with their offsets, and gaps between spans, using built-in Spark functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    element_at,
    flatten,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

# Appending to an array copies it, so long arrays are summed in blocks of this many elements.
_SUM_BLOCK = 256


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often it is referenced."""
    return transform(array(value), lambda bound: func(bound))[0]


def find_all_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches. ``pattern`` must not match the empty string.

    Each match is a struct of its ``value``, its ``start`` and ``end`` as 0-based code point
    offsets, and the text ``before`` and ``after`` it up to the adjacent matches. Null text yields
    an empty array.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        segment_lengths = transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return transform(
            bind(segment_lengths, running_sums),
            lambda end, i: struct(
                values[i].alias("value"),
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                gaps[i].alias("before"),
                gaps[i + 1].alias("after"),
            ),
        )

    def build_matches_or_empty(values: Column) -> Column:
        matches = bind(split(text, pattern), lambda gaps: build_matches(values, gaps))
        return when(size(values) > 0, matches).otherwise(array())

    return bind(regexp_extract_all(text, lit(pattern), 0), build_matches_or_empty)


def running_sums(numbers: Column) -> Column:
    """Return the inclusive prefix sums of a non-empty integer array."""

    def append_sum(acc: Column, number: Column) -> Column:
        return concat(acc, array(element_at(acc, -1) + number))

    def accumulate_block(block: Column, initial: Column) -> Column:
        return F.slice(aggregate(block, array(initial), append_sum), 2, _SUM_BLOCK)

    def append_block(acc: Column, block_start: Column) -> Column:
        running_total = element_at(element_at(acc, -1), -1)
        block = F.slice(numbers, block_start, _SUM_BLOCK)
        return concat(acc, array(accumulate_block(block, running_total)))

    block_starts = sequence(lit(1), size(numbers), lit(_SUM_BLOCK))
    blocks = aggregate(block_starts, array(array(lit(0))), append_block)
    return F.slice(flatten(blocks), 2, size(numbers))


def gaps_between(starts: Column, ends: Column, length: Column) -> Column:
    """Return the ranges in 0 to ``length`` that no span covers, as ``start``/``end`` structs.

    Spans may overlap. There is always a leading and a trailing gap, possibly empty, plus one
    between consecutive spans that neither touch nor overlap.
    """
    last_index = size(starts)
    gaps = zip_with(
        concat(array(lit(0)), sort_array(ends)),
        concat(sort_array(starts), array(length.cast("int"))),
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )
    return F.filter(
        gaps, lambda gap, i: (gap["start"] < gap["end"]) | (i == 0) | (i == last_index)
    )
