"""Readers for well-formed CSV files with headers. For malformed files, see ``deliveries``."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from cohortrank.concurrency import run_concurrently
from cohortrank.sources.schemas import (
    APPEARANCES_SCHEMA,
    BALLOTS_SCHEMA,
    BATTING_SCHEMA,
    WEIGHTS_SCHEMA,
    column_name,
)
from cohortrank.sources.tables import Records

# RFC 4180: quotes are escaped by doubling, backslashes are literal, and whitespace is preserved.
CSV_DIALECT = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Validate each file's header against the schema, and fail fast when a malformed value is read.
STRICT_CSV = {
    **CSV_DIALECT,
    "header": "true",
    "enforceSchema": "false",
    "mode": "FAILFAST",
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    *,
    multiline: bool = False,
) -> DataFrame:
    """Read a CSV file, directory or glob, matching columns to the schema by header name.

    Columns may be in any order, provided it is the same in all files. Columns not in the schema
    are dropped, and empty values become null. Integers may be formatted as ``12.0``, as DataFrame
    libraries often write them. A value that does not match its type fails the job that reads it.
    Set ``multiline`` if quoted fields may contain newlines; this makes the files non-splittable.
    Without a schema, all columns are kept and their types are inferred in an extra pass.
    """
    options = {**STRICT_CSV, "multiLine": multiline}
    raw_df = spark.read.options(**options, inferSchema=schema is None).csv(path)
    header = raw_df.columns
    names = [column_name(raw_name) for raw_name in header]
    if schema is None:
        return raw_df.toDF(*names)
    read_types = {
        field.name: (
            DoubleType() if isinstance(field.dataType, IntegralType) else field.dataType
        )
        for field in schema
    }
    read_fields = [
        StructField(raw_name, read_types.get(name, StringType()))
        for raw_name, name in zip(header, names, strict=True)
    ]
    df = (
        spark.read.options(**options)
        .schema(StructType(read_fields))
        .csv(path)
        .toDF(*names)
    )
    return df.selectExpr(
        *(_cast_to_declared_type(field) for field in schema if field.name in names)
    )


def _cast_to_declared_type(field: StructField) -> str:
    """Build a column's select expression, with a checked cast for integers read as doubles."""
    name = field.name
    if not isinstance(field.dataType, IntegralType):
        return name
    error_sql = f"raise_error(concat('{name} is not a whole number: ', {name}))"
    cast_sql = f"CAST({name} AS {field.dataType.simpleString()})"
    return f"IF({name} != {cast_sql} OR abs({name}) >= {2**53}, {error_sql}, {cast_sql}) AS {name}"


def read_csv_records(
    spark: SparkSession,
    *,
    weights: str,
    ballots: str,
    batting: str,
    appearances: str,
    multiline_notes: bool = False,
) -> Records:
    """Read the inputs of the candidate search from four CSV paths.

    Set ``multiline_notes`` if free-text ballot fields may contain newlines.
    """
    read_tasks = [
        partial(read_csv, spark, weights, WEIGHTS_SCHEMA),
        partial(read_csv, spark, ballots, BALLOTS_SCHEMA, multiline=multiline_notes),
        partial(read_csv, spark, batting, BATTING_SCHEMA),
        partial(read_csv, spark, appearances, APPEARANCES_SCHEMA),
    ]
    return Records(*run_concurrently(spark, read_tasks))
