"""Parse raw CSV deliveries, whose files may differ in column order and contain malformed lines.

A delivery is a DataFrame of ``dataset``, ``file_name``, ``line_no`` and ``line``, where line 1 of
each file is its header. Lines are joined to their header and parsed in parallel, so a file never
has to fit in a single partition. Jobs that read a delivery more than once should call
:func:`find_headers` first and pass the result to each step.
"""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, IntegralType, NumericType

from cohortrank.concurrency import run_concurrently
from cohortrank.functions.columns import literal, named_columns, evaluate_once
from cohortrank.functions.text import (
    DECIMAL,
    INTEGER,
    NUMBER_OF_ANY_LENGTH,
    WHOLE,
    blank_or_matching,
    parse_csv_fields,
    matches,
)
from cohortrank.operators.joins import join_lookup
from cohortrank.operators.sizes import repartition_if_small
from cohortrank.sources.schemas import DATASET_SCHEMAS, HEADER_ALIASES
from cohortrank.storage.workspace import checkpoint

REJECTED_OUTCOMES = ("bad_shape", "bad_value")
REQUIRED_COLUMNS = ("playerid", "yearid")


def read_delivery(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read each dataset's CSV file, directory or glob into a single delivery DataFrame."""
    line_dfs = run_concurrently(
        spark, [partial(_read_numbered_lines, spark, p) for p in paths.values()]
    )
    tagged_dfs = [
        lines.selectExpr(f"{literal(dataset)} AS dataset", "*")
        for dataset, lines in zip(paths, line_dfs, strict=True)
    ]
    return reduce(DataFrame.unionByName, tagged_dfs)


def find_headers(delivery: DataFrame) -> DataFrame:
    """Extract and checkpoint each file's header so later steps do not rescan the lines for it."""
    return checkpoint(_extract_headers(delivery))


def check_lines(
    delivery: DataFrame,
    dataset: str,
    headers: DataFrame | None = None,
    *,
    lenient: bool = False,
) -> DataFrame:
    """Validate each line of a dataset, adding its ``outcome`` and, if loaded, its typed columns.

    The outcome is the first match among ``header``, ``skipped`` (empty line or repeated header),
    ``bad_shape`` (field count differs from the header), ``bad_value`` (missing player or year, or
    a malformed number) and ``loaded``. Values are not trimmed. Empty values and columns missing
    from the header become null.

    Use ``lenient`` for files exported by DataFrame tools: integers may be written as ``12.0``, and
    a malformed number other than the year becomes null instead of causing the line to be rejected.
    """
    schema = DATASET_SCHEMAS[dataset]
    raw_columns = {name: f"_value_{index}" for index, name in enumerate(schema.names)}
    integer_pattern = WHOLE if lenient else INTEGER
    patterns = {
        field.name: (
            DECIMAL if isinstance(field.dataType, DoubleType) else integer_pattern
        )
        for field in schema
        if isinstance(field.dataType, NumericType)
    }
    numeric_checks = [
        (raw_columns[name], patterns[name])
        for name in (["yearid"] if lenient else patterns)
    ]
    required_checks = [
        f"{raw_columns[name]} != ''" for name in REQUIRED_COLUMNS if name in raw_columns
    ]
    outcome_expr = f"""
        CASE WHEN line_no = 1 THEN 'header'
             WHEN line IN ('', header) THEN 'skipped'
             WHEN size(fields) != size(header_fields) THEN 'bad_shape'
             WHEN {" AND ".join(required_checks)} AND {blank_or_matching(numeric_checks)} THEN 'loaded'
             ELSE 'bad_value' END"""
    typed_exprs = []
    for field in schema:
        value_expr = raw_columns[field.name]
        is_valid = f"{raw_columns[field.name]} != ''"
        if lenient and field.name in patterns:
            is_valid = matches(value_expr, patterns[field.name])
        if lenient and isinstance(field.dataType, IntegralType):
            value_expr = f"substring_index({value_expr}, '.', 1)"
        cast_expr = f"CAST({value_expr} AS {field.dataType.simpleString()})"
        typed_exprs.append(
            f"IF(outcome = 'loaded' AND {is_valid}, {cast_expr}, NULL) AS {field.name}"
        )
    return (
        _with_field_values(delivery, headers, dataset, schema.names, HEADER_ALIASES)
        .select("*", *named_columns(outcome=evaluate_once(outcome_expr)))
        .selectExpr("dataset", "file_name", "line_no", "line", "outcome", *typed_exprs)
    )


def typed_records(delivery: DataFrame, dataset: str) -> DataFrame:
    """Return a dataset's loaded lines as typed rows, with their source file and line number."""
    loaded_df = check_lines(delivery, dataset).filter("outcome = 'loaded'")
    return loaded_df.select("file_name", "line_no", *DATASET_SCHEMAS[dataset].names)


def header_names(headers: DataFrame) -> dict[str, list[str]]:
    """Return each dataset's header field names, deduplicated case-insensitively.

    Every dataset has a year column, so a first line without one is data rather than a header.
    Such a file raises ``ValueError``.
    """
    year_names = [
        "yearid",
        *(alias for alias, name in HEADER_ALIASES.items() if name == "yearid"),
    ]
    has_year = f"exists(header_fields, f -> lower(f) IN ({', '.join(map(literal, year_names))}))"
    if invalid_header := headers.filter(f"NOT {has_year}").orderBy("file_name").first():
        raise ValueError(f"{invalid_header.file_name} does not start with a header")
    field_rows = (
        headers.selectExpr("dataset", "posexplode(header_fields) AS (place, field)")
        .selectExpr("*", "lower(field) AS name")
        .groupBy("dataset", "name")
        .agg(*named_columns(place="min(place)", field="min(field)"))
        .orderBy("dataset", "place", "field")
        .collect()
    )
    fields_by_dataset: dict[str, list[str]] = {}
    for row in field_rows:
        fields_by_dataset.setdefault(row.dataset, []).append(row.field)
    return fields_by_dataset


def text_documents(
    delivery: DataFrame,
    dataset: str,
    fields: Sequence[str],
    headers: DataFrame | None = None,
) -> DataFrame:
    """Return each non-empty line after the header as a row of raw strings.

    Empty values stay ``''``, fields missing from a short line are null, and extras are ignored.
    """
    lines = _with_field_values(
        delivery, headers, dataset, [name.lower() for name in fields], aliases={}
    )
    raw_columns = (f"_value_{index}" for index in range(len(fields)))
    return (
        lines.filter("line_no > 1 AND line != ''")
        .selectExpr(*raw_columns)
        .toDF(*fields)
    )


def infer_schemas(delivery: DataFrame) -> DataFrame:
    """Infer each file's field types from all lines that have the expected field count.

    A field is ``int`` or ``double`` if it has non-empty values and all of them match that type,
    otherwise ``string``. ``non_numeric`` counts the values that rule out a numeric type.
    """
    pattern_counts = _count_value_patterns(
        delivery, _extract_headers(delivery), r"array_join(fields, '\n')"
    )
    is_number = matches("value", NUMBER_OF_ANY_LENGTH)
    count_columns = named_columns(
        blank="sum(IF(value = '', lines, 0))",
        ints="sum(IF(value IN ('0', '-0'), lines, 0))",
        numbers=f"sum(IF({is_number}, lines, 0))",
        non_numeric=f"sum(IF(value = '' OR {is_number}, 0, lines))",
    )
    type_expr = """
        CASE WHEN non_numeric > 0 OR numbers = 0 THEN 'string'
             WHEN numbers = ints THEN 'int'
             ELSE 'double' END AS inferred_type"""
    return (
        pattern_counts.groupBy(
            "file_name", *named_columns(field="names[place]", ordinal="place + 1")
        )
        .agg(*count_columns)
        .selectExpr("file_name", "field", "ordinal", type_expr, "blank", "non_numeric")
    )


def infer_export_types(delivery: DataFrame, headers: DataFrame) -> DataFrame:
    """Infer each dataset's column types across all its files, as exported by DataFrame tools.

    Empty and ``NA`` values count as ``missing``. A column is numeric if most remaining values are
    numbers: ``int`` if most of those are ``whole`` (with or without ``.0``), otherwise ``double``.
    """
    fields_expr = (
        r"regexp_replace(array_join(fields, '\n'), '(?md)(?<=[0-9])[.]0+$|^NA$', '')"
    )
    is_integer = "value IN ('0', '-0')"
    is_number = matches("value", NUMBER_OF_ANY_LENGTH)
    count_columns = named_columns(
        missing="sum(IF(value = '', lines, 0))",
        whole=f"sum(IF({is_integer}, lines, 0))",
        other_numbers=f"sum(IF({is_number} AND NOT {is_integer}, lines, 0))",
        texts=f"sum(IF(value = '' OR {is_number}, 0, lines))",
    )
    type_expr = """
        CASE WHEN texts >= whole + other_numbers THEN 'string'
             WHEN whole > other_numbers THEN 'int'
             ELSE 'double' END AS inferred_type"""
    name_column = named_columns(
        column_name=_normalize_column_name("names[place]", HEADER_ALIASES)
    )
    stats_df = (
        _count_value_patterns(delivery, headers, fields_expr)
        .groupBy("dataset", *name_column)
        .agg(*count_columns)
    )
    return stats_df.selectExpr(*stats_df.columns[:2], type_expr, *stats_df.columns[2:])


def _count_value_patterns(
    delivery: DataFrame, headers: DataFrame, fields_expr: str
) -> DataFrame:
    """Count each file's ``lines`` by ``value`` pattern and field position (``place``).

    ``fields_expr`` is a SQL expression for a line's fields joined by line feeds.
    """
    # Most lines share a pattern once runs of up to nine digits are replaced with "0" and other text
    # with "x". Aggregate by pattern first so that only the few distinct patterns are exploded.
    pattern_expr = f"regexp_replace({fields_expr}, '[0-9]{{1,9}}', '0')"
    pattern_expr = rf"regexp_replace({pattern_expr}, '[^-.0\n][^\n]*', 'x')"
    # Keep the header with a count of 0 so that a file without data rows still reports its fields.
    return (
        _split_and_join_headers(delivery, headers)
        .filter(
            "line_no = 1 OR (line != header AND size(fields) = size(header_fields))"
        )
        .groupBy("dataset", "file_name", "header", *named_columns(shape=pattern_expr))
        .agg(*named_columns(lines="count_if(line_no > 1)"))
        .select("*", *named_columns(names=parse_csv_fields("header")))
        .selectExpr("*", r"posexplode(split(shape, '\n', -1)) AS (place, value)")
    )


def _read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files in parallel blocks as ``file_name``, ``line_no`` and ``line``.

    A line's number is its position in its block plus the line count of the file's preceding
    blocks. Only the per-block counts are materialized, not the text.
    """
    scan_df = spark.read.text(path).selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS serial",
        "value AS line",
    )
    # Plan the scan once so every pass uses the same file splits, even if the cluster scales up.
    pinned_jdf = spark._jsparkSession.createDataFrame(
        scan_df._jdf.rdd(), scan_df._jdf.schema()
    )
    lines = DataFrame(pinned_jdf, spark)
    preceding_count = (
        "sum(length) OVER (PARTITION BY file_name ORDER BY block) - length"
    )
    offsets_df = (
        lines.groupBy("file_name", "block")
        .agg(*named_columns(length="count(*)", first="min(serial)"))
        .selectExpr("file_name", "block", f"{preceding_count} - first + 1 AS shift")
    )
    joined_df = join_lookup(lines, offsets_df, ["file_name", "block"])
    return joined_df.selectExpr("file_name", "serial + shift AS line_no", "line")


def _extract_headers(lines: DataFrame) -> DataFrame:
    return lines.filter("line_no = 1").selectExpr(
        "dataset",
        "file_name",
        "line AS header",
        f"{parse_csv_fields('line')} AS header_fields",
    )


def _split_and_join_headers(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Join each line to its file's header and split the line into ``fields``."""
    joined_df = join_lookup(
        repartition_if_small(lines, "line_no"), headers.drop("dataset"), ["file_name"]
    )
    return joined_df.select(
        "*", *named_columns(fields=evaluate_once(parse_csv_fields("line")))
    )


def _normalize_column_name(field: str, aliases: Mapping[str, str]) -> str:
    renames = ", ".join(
        f"{literal(alias)}, {literal(name)}" for alias, name in aliases.items()
    )
    return (
        f"decode(lower({field}), {renames}, lower({field}))"
        if renames
        else f"lower({field})"
    )


def _with_field_values(
    delivery: DataFrame,
    headers: DataFrame | None,
    dataset: str,
    column_names: Sequence[str],
    aliases: Mapping[str, str],
) -> DataFrame:
    """Return a dataset's lines with the raw value of ``column_names[i]`` in ``_value_<i>``."""
    dataset_filter = f"dataset = {literal(dataset)}"
    lines = delivery.filter(dataset_filter)
    headers = (
        _extract_headers(lines) if headers is None else headers.filter(dataset_filter)
    )
    name_expr = _normalize_column_name("f", aliases)
    names_array = f"array({', '.join(literal(name) for name in column_names)})"
    position_expr = f"CAST(array_position(transform(header_fields, f -> {name_expr}), wanted) - 1 AS INT)"
    headers = headers.selectExpr(
        "*", f"transform({names_array}, wanted -> {position_expr}) AS places"
    )
    value_exprs = [
        f"get(fields, get(places, {index})) AS _value_{index}"
        for index in range(len(column_names))
    ]
    return _split_and_join_headers(lines, headers).selectExpr("*", *value_exprs)
