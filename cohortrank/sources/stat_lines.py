"""Parse text files that mix batting and appearances records, distinguished by field count.

Routing is row by row, so it works on both batch and streaming DataFrames.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from cohortrank.functions.columns import named_columns, evaluate_once
from cohortrank.functions.text import INTEGER, matches, strip_white_space
from cohortrank.storage.workspace import checkpoint_as_parquet

HEADER_PREFIX = "playerID"

# The comma-separated fields of each record type. A dash marks an ignored field.
LAYOUTS = {
    "batting": "playerid yearid ab h h2b h3b hr".split(),
    "appearances": (
        "playerid yearid - - - g_p g_c g_1b g_2b g_3b g_ss g_lf g_cf g_rf - g_dh - - - - - -"
    ).split(),
}
RECORD_COLUMNS = {
    record_type: [f for f in layout if f != "-"]
    for record_type, layout in LAYOUTS.items()
}

# Split on line feeds only. Carriage returns are stripped as whitespace.
TEXT_OPTIONS = {"lineSep": "\n"}


def read_stat_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read text files as ``file_name`` and ``line``."""
    return select_line_columns(spark.read.options(**TEXT_OPTIONS).text(path))


def select_line_columns(text_df: DataFrame) -> DataFrame:
    """Select ``file_name`` and ``line`` from the output of Spark's text source."""
    return text_df.selectExpr("_metadata.file_path AS file_name", "value AS line")


def route_lines(lines: DataFrame) -> DataFrame:
    """Add each line's ``route`` and parsed record fields; fields that do not apply are null.

    The route is the first match among ``header``, ``empty``, ``bad_shape`` (unrecognized field
    count), ``bad_number``, ``batting`` and ``appearances``.
    """
    record_cases = " ".join(
        f"WHEN {matches('_text', _layout_regex(layout))} THEN '{record_type}'"
        for record_type, layout in LAYOUTS.items()
    )
    field_counts = ", ".join(str(len(layout)) for layout in LAYOUTS.values())
    route_expr = f"""
        CASE WHEN startswith(line, '{HEADER_PREFIX}') THEN 'header'
             WHEN _text = '' THEN 'empty'
             {record_cases}
             WHEN size(split(_text, ',', -1)) IN ({field_counts}) THEN 'bad_number'
             ELSE 'bad_shape' END"""
    field_names = dict.fromkeys(
        name for columns in RECORD_COLUMNS.values() for name in columns
    )
    return (
        lines.select("*", *named_columns(_text=strip_white_space("line")))
        .select("*", *named_columns(route=evaluate_once(route_expr)))
        .selectExpr("*", "split(_text, ',', -1) AS _fields")
        .selectExpr(
            *lines.columns, "route", *(_field_expr(name) for name in field_names)
        )
    )


def tagged_records(lines: DataFrame) -> DataFrame:
    """Return valid lines as typed records, summing the three outfield positions into ``g_of``."""
    return _records(route_lines(lines), lines.columns)


def split_records_and_rejects(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the :func:`tagged_records` and the rejected non-header lines with their ``reason``.

    The input is read and parsed once, eagerly. Raw text is checkpointed only for rejected lines.
    """
    routed_df = route_lines(lines).filter("route != 'header'")
    rejected_text = expr(f"IF(route IN {tuple(LAYOUTS)}, NULL, line)")
    routed_df = checkpoint_as_parquet(
        routed_df.withColumn("line", rejected_text), "routed-lines"
    )
    rejected_df = routed_df.filter("line IS NOT NULL").selectExpr(
        *lines.columns, "route AS reason"
    )
    return _records(routed_df, lines.columns), rejected_df


def _records(routed_df: DataFrame, line_columns: list[str]) -> DataFrame:
    return routed_df.filter(f"route IN {tuple(LAYOUTS)}").selectExpr(
        *(column for column in line_columns if column != "line"),
        "route AS record_type",
        *RECORD_COLUMNS["batting"],
        *("g_c", "g_p", "g_1b", "g_2b", "g_3b", "g_ss"),
        "g_lf + g_cf + g_rf AS g_of",
        "g_dh",
    )


def _layout_regex(layout: list[str]) -> str:
    return ",".join(
        "[^,]*+" if name in ("playerid", "-") else INTEGER for name in layout
    )


def _field_expr(name: str) -> str:
    cases = " ".join(
        f"WHEN '{record_type}' THEN get(_fields, {layout.index(name)})"
        for record_type, layout in LAYOUTS.items()
        if name in layout
    )
    sql_type = "STRING" if name == "playerid" else "BIGINT"
    return f"CAST(CASE route {cases} END AS {sql_type}) AS {name}"
