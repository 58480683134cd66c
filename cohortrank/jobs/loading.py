"""Validate inputs and load them into warehouse tables."""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

from cohortrank.concurrency import run_concurrently
from cohortrank.functions.columns import literal, named_columns, total
from cohortrank.plans.quality import with_rule_violations
from cohortrank.sources.deliveries import (
    REJECTED_OUTCOMES,
    check_lines,
    find_headers,
    header_names,
    infer_export_types,
    text_documents,
)
from cohortrank.sources.schemas import DATASET_SCHEMAS
from cohortrank.storage.warehouse import RoutedFiles, Warehouse

QUARANTINE = "quarantine"
SKIPPED = "skipped_lines"
INFERRED_TYPES = "inferred_types"

_LINEAGE_COLUMNS = ("file_name", "line_no")
_EXCLUDED_LINE_COLUMNS = ("dataset", *_LINEAGE_COLUMNS, "line", "reason")


def load_documents(delivery: DataFrame, warehouse: Warehouse) -> dict[str, DataFrame]:
    """Load each dataset in a delivery unchanged into an all-string table and return the tables.

    Column names come from the headers. A dataset missing from the delivery yields an empty table.
    """
    headers = find_headers(delivery)
    fields = {
        name: schema.names for name, schema in DATASET_SCHEMAS.items()
    } | header_names(headers)
    return warehouse.save_all(
        {
            name: text_documents(delivery, name, fields[name], headers)
            for name in DATASET_SCHEMAS
        }
    )


def load_typed(
    delivery: DataFrame,
    warehouse: Warehouse,
    datasets: Sequence[str] = tuple(DATASET_SCHEMAS),
    *,
    strict: bool = False,
) -> None:
    """Load each dataset in a delivery into a typed table, parsing every line once.

    Invalid lines go to ``quarantine``, and headers and empty lines to ``skipped_lines``, each with
    its file name, line number, raw text and reason. With ``strict``, an invalid line fails the
    load instead and existing tables are left unchanged.
    """
    headers = find_headers(delivery)
    _validate_and_store(
        partial(check_lines, delivery, headers=headers), warehouse, datasets, strict
    )


def load_exports(delivery: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Load DataFrame CSV exports as in :func:`load_typed` and return the inferred column types.

    A line requires only a player ID and an integer year. Any other unparseable number becomes
    null. The types are also saved to the ``inferred_types`` table.
    """
    headers = find_headers(delivery)
    check = partial(check_lines, delivery, headers=headers, lenient=True)
    actions = [
        partial(warehouse.save, INFERRED_TYPES, infer_export_types(delivery, headers)),
        partial(
            _validate_and_store, check, warehouse, tuple(DATASET_SCHEMAS), strict=False
        ),
    ]
    return run_concurrently(warehouse.spark, actions)[0]


def _validate_and_store(
    check: Callable[[str], DataFrame],
    warehouse: Warehouse,
    datasets: Sequence[str],
    strict: bool,
) -> None:
    error_expr = "raise_error(concat(outcome, ' in line ', line_no, ' of ', file_name))"
    routing_columns = named_columns(
        line="IF(outcome = 'loaded', NULL, line)",
        reason="nullif(outcome, 'loaded')",
        destination=f"""
            CASE WHEN outcome = 'loaded' THEN dataset
                 WHEN outcome IN {REJECTED_OUTCOMES} THEN {error_expr if strict else literal(QUARANTINE)}
                 ELSE '{SKIPPED}' END""",
    )

    def write_dataset(name: str) -> RoutedFiles:
        routed = check(name).select("dataset", *_table_columns(name), *routing_columns)
        return warehouse.write_routed(routed, "destination")

    outputs = run_concurrently(
        warehouse.spark, [partial(write_dataset, name) for name in datasets]
    )
    excluded_lines = [
        files.rows.filter(f"destination != '{name}'").select(
            *_EXCLUDED_LINE_COLUMNS, "destination"
        )
        for name, files in zip(datasets, outputs, strict=True)
    ]
    tables = {QUARANTINE: _EXCLUDED_LINE_COLUMNS, SKIPPED: _EXCLUDED_LINE_COLUMNS}
    warehouse.save_routed(
        reduce(DataFrame.unionByName, excluded_lines), "destination", tables
    )
    for name, files in zip(datasets, outputs, strict=True):
        warehouse.register_route(name, files, _table_columns(name))


def reconcile_load(
    warehouse: Warehouse, datasets: Sequence[str] = tuple(DATASET_SCHEMAS)
) -> DataFrame:
    """Return per-file line counts by outcome and two control totals for :func:`load_typed` output.

    ``null_cells`` counts nulls in the loaded rows, and ``integer_sum`` sums their integer columns.
    """
    lines = warehouse.table(QUARANTINE).unionByName(warehouse.table(SKIPPED))
    lines = lines.selectExpr(
        "file_name", "dataset", "reason", "0 AS nulls", "0L AS integers"
    )
    for name in datasets:
        schema = DATASET_SCHEMAS[name]
        null_count = " + ".join(
            f"CAST({column} IS NULL AS INT)" for column in schema.names
        )
        integer_sum = " + ".join(
            f"coalesce({field.name}, 0L)"
            for field in schema
            if isinstance(field.dataType, IntegralType)
        )
        metrics = named_columns(
            dataset=literal(name),
            reason="'loaded'",
            nulls=null_count,
            integers=integer_sum,
        )
        lines = lines.unionByName(warehouse.table(name).select("file_name", *metrics))
    counts = {
        outcome: f"count_if(reason = '{outcome}')"
        for outcome in ("loaded", "skipped", *REJECTED_OUTCOMES)
    }
    totals = named_columns(
        **counts, null_cells=total("nulls"), integer_sum=total("integers")
    )
    return lines.groupBy("file_name", "dataset").agg(*totals)


def validate_batting(batting: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Split batting into ``batting_valid`` and ``batting_quarantine``, and return the latter.

    Quarantined rows retain all their columns and list their violations in ``broken_rules``.
    """
    destination = "IF(size(broken_rules) = 0, 'batting_valid', 'batting_quarantine') AS destination"
    tables = {
        "batting_valid": batting.columns,
        "batting_quarantine": [*batting.columns, "broken_rules"],
    }
    routed = with_rule_violations(batting).selectExpr("*", destination)
    warehouse.save_routed(routed, "destination", tables)
    return warehouse.table("batting_quarantine")


def _table_columns(dataset: str) -> list[str]:
    return [*_LINEAGE_COLUMNS, *DATASET_SCHEMAS[dataset].names]
