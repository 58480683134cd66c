"""Running aggregates over groups that are too large for one task.

A window partitioned by fielding position would sort a third of all players in one task. Instead,
rows are range-partitioned into consecutive slices. Each slice evaluates its window locally, then
merges in partial aggregates from the other slices of its group (one small row per slice).
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from cohortrank.functions.columns import named_columns
from cohortrank.limits import TASK_ROWS
from cohortrank.operators.joins import join_lookup
from cohortrank.storage.workspace import checkpoint, checkpoint_with_count

# SQL templates for merging two partial aggregates, either of which may be null.
_MERGE_TEMPLATES = {
    "sum": "coalesce({0} + {1}, {0}, {1})",
    "min": "least({0}, {1})",
    "max": "greatest({0}, {1})",
}


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of a SQL expression over a window frame within a group.

    ``span`` selects the frame: ``"so_far"`` is the first row through the current row,
    ``"from_here"`` is the current row through the last, and ``"overall"`` is the whole group.
    """

    function: Literal["sum", "min", "max"]
    value: str
    span: Literal["so_far", "from_here", "overall"] = "so_far"

    def over(
        self,
        value: str,
        group: Sequence[str],
        order: Sequence[str],
        last: str = "CURRENT ROW",
    ) -> str:
        """Build the SQL window expression that applies this aggregate to ``value``."""
        window = f"PARTITION BY {', '.join(group)}"
        if self.span != "overall":
            # Spark evaluates UNBOUNDED FOLLOWING in quadratic time, so reverse the sort instead.
            direction = "ASC" if self.span == "so_far" else "DESC"
            ordering = ", ".join(f"{column} {direction}" for column in order)
            window += (
                f" ORDER BY {ordering} ROWS BETWEEN UNBOUNDED PRECEDING AND {last}"
            )
        return f"{self.function}({value}) OVER ({window})"


def with_running_aggregates(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per aggregate, partitioned by ``group`` and sorted ascending by ``order``.

    The order columns must uniquely identify a row within its group. This makes the result
    deterministic and lets tied values span several slices. The input is materialized once, eagerly.
    """
    spark = df.sparkSession
    checkpointed, row_count = checkpoint_with_count(df)
    if row_count <= TASK_ROWS.of(spark):
        window_exprs = {
            name: agg.over(agg.value, group, order) for name, agg in aggregates.items()
        }
        return checkpointed.select("*", *named_columns(**window_exprs))

    target_partitions = max(
        math.ceil(row_count / TASK_ROWS.of(spark)),
        spark.sparkContext.defaultParallelism,
    )
    num_partitions = min(
        target_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    # Range bounds are sampled, so checkpoint to give both branches below the same partitioning.
    range_partitioned = checkpointed.repartitionByRange(num_partitions, *group, *order)
    sliced = checkpoint(range_partitioned.withColumn("_slice", spark_partition_id()))
    slice_keys = [*group, "_slice"]

    partial_aggs = {}
    carry_exprs = {}
    local_exprs = {}
    merged_exprs = {}
    for name, agg in aggregates.items():
        carry_col = f"_{name}_outside"
        partial_aggs[name] = f"{agg.function}({agg.value})"
        carry_exprs[carry_col] = agg.over(name, group, ["_slice"], last="1 PRECEDING")
        merged_exprs[name] = carry_col
        if agg.span != "overall":
            local_exprs[name] = agg.over(agg.value, slice_keys, order)
            merged_exprs[name] = _MERGE_TEMPLATES[agg.function].format(carry_col, name)

    carry_lookup = (
        sliced.groupBy(*slice_keys)
        .agg(*named_columns(**partial_aggs))
        .select(*slice_keys, *named_columns(**carry_exprs))
    )
    local_results = sliced.repartitionById(num_partitions, "_slice").select(
        "*", *named_columns(**local_exprs)
    )
    return join_lookup(local_results, carry_lookup, slice_keys).select(
        *df.columns, *named_columns(**merged_exprs)
    )
