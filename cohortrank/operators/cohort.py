"""Exact ranking of rows against their group's cohort, without a pairwise join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cohortrank.operators.ordered import RunningAggregate, with_running_aggregates


def rank_against_cohort(
    df: DataFrame,
    *,
    group: Sequence[str],
    value: str,
    member: str,
    identity: str,
    **extra_aggs: RunningAggregate,
) -> DataFrame:
    """Add ``cohort_size`` and ``cohort_rank`` to every row.

    A group's cohort consists of its rows where the boolean column ``member`` is true. For members,
    ``cohort_rank`` is the 1-based rank within the cohort, ordered by ``value`` and ``identity``.
    For non-members it is the number of members with a strictly lower value. One running count
    gives both, because non-members sort before members on ties. ``extra_aggs`` are computed with
    the same ordering.
    """
    member_indicator = f"IF({member}, 1L, 0L)"
    return with_running_aggregates(
        df,
        group,
        [value, member, identity],
        cohort_rank=RunningAggregate("sum", member_indicator),
        cohort_size=RunningAggregate("sum", member_indicator, "overall"),
        **extra_aggs,
    )


def nearest_rank(size: str, percentile: int | str) -> str:
    """Return SQL for the exact nearest rank of a percentile: ``ceil(size * percentile / 100)``."""
    return f"(({size} * {percentile} + 99) div 100)"


def sets_bar(member: str, percentile: int | str) -> str:
    """Return a SQL predicate matching the ranked member at the cohort's percentile."""
    return f"({member} AND cohort_rank = {nearest_rank('cohort_size', percentile)})"


def exceeds_threshold(member: str, percentile: int | str) -> str:
    """Return a SQL predicate matching ranked non-members strictly above the cohort's percentile.

    Exceeding the k-th lowest member is equivalent to exceeding at least k members, so the threshold
    value itself is not needed. The predicate is false for an empty cohort.
    """
    threshold_rank = nearest_rank("cohort_size", percentile)
    return f"(NOT {member} AND cohort_size > 0 AND cohort_rank >= {threshold_rank})"
