"""Exact cumulative percentiles over a sequence of steps, such as years."""

from pyspark.sql import DataFrame

from cohortrank.functions.columns import named_columns
from cohortrank.operators.cohort import nearest_rank


def running_percentile(
    ranked: DataFrame, *, group: str, step: str, percentile: int
) -> DataFrame:
    """Return the row at the cumulative nearest-rank percentile for each group and step.

    ``ranked`` must contain complete cohorts with ``cohort_rank`` and ``cohort_size``, and ``step``
    should be a low-cardinality column such as a year. In the result, ``step`` is the reporting
    step, ``joined`` is its row count and ``members`` is the cumulative row count. The remaining
    columns come from the selected row.

    To avoid replicating every row to all later steps, a cohort of n rows is split by rank into
    blocks of sqrt(n). Counts per block and step identify the block containing the percentile, and
    only that block is searched.
    """
    ranked_with_blocks = ranked.selectExpr(
        "*", "(cohort_rank - 1) div ceil(sqrt(cohort_size)) AS _block"
    )
    target_blocks = _find_percentile_blocks(
        ranked_with_blocks, group, step, percentile
    ).withColumnRenamed(step, "_step")
    rank_expr = f"row_number() OVER (PARTITION BY {group}, _step ORDER BY cohort_rank)"
    return (
        ranked_with_blocks.join(target_blocks, [group, "_block"])
        .filter(f"{step} <= _step")
        .selectExpr("*", f"{rank_expr} AS _place")
        .filter("_place = _wanted")
        .drop(step, "_block", "_place", "_wanted")
        .withColumnRenamed("_step", step)
    )


def _find_percentile_blocks(
    ranked_with_blocks: DataFrame, group: str, step: str, percentile: int
) -> DataFrame:
    """Find the percentile row's block and its rank within that block, for each group and step."""
    block_counts = ranked_with_blocks.groupBy(group, "_block", step).agg(
        *named_columns(arrived="count(*)")
    )
    group_steps = block_counts.groupBy(group).agg(
        *named_columns(steps=f"collect_set({step})")
    )
    counts_by_step = f"map_from_entries(collect_list(struct({step}, arrived)))"
    step_window = f"PARTITION BY {group}, {step}"
    cumulative_window = f"PARTITION BY {group}, _block ORDER BY {step}"
    return (
        block_counts.groupBy(group, "_block")
        .agg(*named_columns(by_step=counts_by_step))
        .join(group_steps, group)
        .selectExpr(group, "_block", "by_step", f"explode(steps) AS {step}")
        .selectExpr(group, "_block", step, f"coalesce(by_step[{step}], 0) AS arrived")
        .selectExpr("*", f"sum(arrived) OVER ({cumulative_window}) AS held")
        .selectExpr(
            "*",
            f"sum(arrived) OVER ({step_window}) AS joined",
            f"sum(held) OVER ({step_window}) AS members",
            f"sum(held) OVER ({step_window} ORDER BY _block) - held AS held_below",
        )
        .selectExpr(
            "*", f"{nearest_rank('members', percentile)} - held_below AS _wanted"
        )
        .filter("_wanted BETWEEN 1 AND held")
        .select(group, "_block", step, "joined", "members", "_wanted")
    )
