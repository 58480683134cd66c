"""Deduplicate and apply the change feed of batting corrections."""

from pyspark.sql import DataFrame

from cohortrank.functions.columns import named_columns
from cohortrank.operators.joins import join_lookup
from cohortrank.sources.schemas import BATTING_SCHEMA, STINT_KEY

# Ordering by these columns determines the latest change per key, regardless of arrival order.
_PRECEDENCE_COLUMNS = ("issued_at", "update_id")
_PAYLOAD_COLUMNS = (
    "op",
    *(name for name in BATTING_SCHEMA.names if name not in STINT_KEY),
)


def get_latest_changes(
    changes: DataFrame, /, *group_cols: str, **aggregates: str
) -> DataFrame:
    """Return the latest change (including deletes) and aggregates per stint and ``group_cols``."""
    latest_expr = f"max(struct({', '.join(_PRECEDENCE_COLUMNS + _PAYLOAD_COLUMNS)}))"
    latest_changes = changes.groupBy(*STINT_KEY, *group_cols).agg(
        *named_columns(winner=latest_expr, **aggregates)
    )
    return latest_changes.select(*STINT_KEY, *group_cols, "winner.*", *aggregates)


def get_upsert_rows(latest_changes: DataFrame) -> DataFrame:
    """Return the batting rows to upsert from the latest changes, excluding deletes."""
    return latest_changes.filter("op != 'delete'").selectExpr(*BATTING_SCHEMA.names)


def apply_changes(batting: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Remove all batting rows for the changed stints, then append the upsert rows."""
    changed_keys = latest_changes.select(*STINT_KEY)
    unchanged_rows = join_lookup(
        batting, changed_keys, STINT_KEY, "left_anti", few_match=True
    )
    return unchanged_rows.unionByName(get_upsert_rows(latest_changes))
