"""Regular expression matches with their places, from built-in functions and within the row.

A span is a struct of ``start`` and ``end`` in code points, the end exclusive, and its ``kind``. Its
``rank`` orders the kinds that start together.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    concat_ws,
    element_at,
    flatten,
    greatest,
    length,
    lit,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    split,
    struct,
    transform,
    when,
)

SPANS_TYPE = "array<struct<start: bigint, rank: int, end: bigint, kind: string>>"

_SUMS_PER_BLOCK = 256


def map_matches(
    text: Column,
    pattern: str,
    describe: Callable[[Column, Column, Column, Column], Column],
) -> Column:
    """An array with ``describe(value, start, before, after)`` for each match in the text.

    Matches are leftmost and do not overlap, and the pattern must not match the empty string.
    ``before`` and ``after`` are the text up to the neighbouring matches.
    """

    def locate(values: Column, gaps: Column) -> Column:
        steps = transform(values, lambda value, at: length(gaps[at]) + length(value))
        return let(
            _running_sums(steps),
            lambda ends: transform(
                values,
                lambda value, at: describe(
                    value, ends[at] - length(value), gaps[at], gaps[at + 1]
                ),
            ),
        )

    def locate_any(values: Column) -> Column:
        gaps = when(size(values) > 0, split(text, pattern))
        return let(gaps, lambda gaps: locate(values, gaps))

    return let(regexp_extract_all(text, lit(pattern), 0), locate_any)


def find_spans(
    text: Column,
    kind: str,
    rank: int,
    pattern: str,
    is_valid: Callable[[Column], Column],
) -> Column:
    """The spans of a pattern's valid matches. What an invalid match covers is not tried again."""

    def describe(
        value: Column, start: Column, _before: Column, _after: Column
    ) -> Column:
        return when(is_valid(value), span(start, start + length(value), kind, rank))

    return F.filter(
        map_matches(text, pattern, describe), lambda found: found.isNotNull()
    )


def span(start: Column, end: Column, kind: str, rank: int) -> Column:
    """A span whose fields are in the order by which spans are sorted."""
    return struct(
        start.alias("start"),
        lit(rank).alias("rank"),
        end.alias("end"),
        lit(kind).alias("kind"),
    )


def empty_spans() -> Column:
    """An empty array of spans."""
    return array().cast(SPANS_TYPE)


def span_report_columns(spans: Column, kinds: Sequence[str]) -> list[Column]:
    """A count ``n_<kind>`` of each given kind, a digest of those spans, and all spans as text."""

    def listed(some: Column) -> Column:
        return array_join(
            transform(some, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def among(*wanted: str) -> Column:
        return F.filter(spans, lambda each: each["kind"].isin(*wanted))

    counts = [size(among(kind)).cast("bigint").alias(f"n_{kind}") for kind in kinds]
    digest = sha2(listed(among(*kinds)), 256).alias("base_sha256")
    return [*counts, digest, listed(spans).alias("spans")]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with the value computed once however often the body uses it."""
    return transform(array(value), lambda bound: body(bound))[0]


def _running_sums(numbers: Column) -> Column:
    """The running sums of an array. Each step copies the sums so far, hence the two levels."""

    def sums_from(first: Column, some: Column) -> Column:
        return aggregate(
            some,
            array(first.cast("bigint")),
            lambda sums, number: array_append(sums, element_at(sums, -1) + number),
        )

    def in_blocks(numbers: Column) -> Column:
        starts = sequence(lit(1), greatest(size(numbers), lit(1)), lit(_SUMS_PER_BLOCK))
        return transform(starts, lambda start: F.slice(numbers, start, _SUMS_PER_BLOCK))

    def across(blocks: Column) -> Column:
        totals = transform(
            blocks, lambda block: aggregate(block, lit(0), lambda a, b: a + b)
        )
        return let(
            sums_from(lit(0), totals),
            lambda bases: transform(
                blocks,
                lambda block, at: F.slice(
                    sums_from(bases[at], block), 2, _SUMS_PER_BLOCK
                ),
            ),
        )

    return flatten(let(let(numbers, in_blocks), across))
