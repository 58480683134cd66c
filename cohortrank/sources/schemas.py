"""Schema definitions for the input datasets."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()


def _build_schema(*groups: tuple[DataType, str]) -> StructType:
    return StructType(
        [StructField(name, dtype) for dtype, names in groups for name in names.split()]
    )


def as_text(schema: StructType) -> StructType:
    """Return a schema with the same columns, all typed as strings."""
    return StructType([StructField(name, _TEXT) for name in schema.names])


WEIGHTS_SCHEMA = _build_schema(
    (_LONG, "yearid"),
    (_DOUBLE, "woba wobascale wbb whbp w1b w2b w3b whr runsb runcs r_pa r_w cfip"),
)
BATTING_SCHEMA = _build_schema(
    (_TEXT, "playerid"),
    (_LONG, "yearid"),
    (_INT, "stint"),
    (_TEXT, "teamid lgid"),
    (_INT, "g ab r h h2b h3b hr rbi sb cs bb so ibb hbp sh sf gidp"),
)
APPEARANCES_SCHEMA = _build_schema(
    (_TEXT, "playerid"),
    (_LONG, "yearid"),
    (_TEXT, "teamid lgid"),
    (_INT, "g_all gs g_batting g_defense g_p g_c g_1b g_2b g_3b g_ss"),
    (_INT, "g_lf g_cf g_rf g_of g_dh g_ph g_pr"),
)
BALLOTS_SCHEMA = _build_schema(
    (_TEXT, "playerid"),
    (_LONG, "yearid"),
    (_TEXT, "votedby"),
    (_INT, "ballots needed votes"),
    (_TEXT, "inducted category needed_note"),
)
_CHANGE_METADATA_SCHEMA = _build_schema(
    (_LONG, "update_id"), (TimestampNTZType(), "issued_at received_at"), (_TEXT, "op")
)
BATTING_UPDATES_SCHEMA = StructType([*_CHANGE_METADATA_SCHEMA, *BATTING_SCHEMA])
CSV_LINES_SCHEMA = _build_schema(
    (_LONG, "line_id"),
    (_TEXT, "dataset file_name"),
    (_LONG, "line_no"),
    (_TEXT, "line"),
)
STAT_LINES_SCHEMA = _build_schema((_LONG, "line_id"), (_TEXT, "line"))

# Composite key for a player's stint with a team. Stint and team are nullable.
STINT_KEY = ("playerid", "yearid", "stint", "teamid")

# Schemas of the tables in a data directory, keyed by table name.
TABLE_SCHEMAS = {
    "woba_weights": WEIGHTS_SCHEMA,
    "batting": BATTING_SCHEMA,
    "appearances": APPEARANCES_SCHEMA,
    "halloffame": BALLOTS_SCHEMA,
    "batting_docs": as_text(BATTING_SCHEMA),
    "appearances_docs": as_text(APPEARANCES_SCHEMA),
    "batting_updates": BATTING_UPDATES_SCHEMA,
    "csv_lines": CSV_LINES_SCHEMA,
    "export_lines": CSV_LINES_SCHEMA,
    "stat_lines": STAT_LINES_SCHEMA,
}

# The four candidate search datasets, keyed by the name used in deliveries, views and databases.
DATASET_SCHEMAS = {
    "woba": WEIGHTS_SCHEMA,
    "halloffame": BALLOTS_SCHEMA,
    "batting": BATTING_SCHEMA,
    "appearances": APPEARANCES_SCHEMA,
}

# CSV headers are case-insensitive. These four columns have different names in headers, and some
# files use "season" for the year column.
HEADER_SPELLINGS = {"h2b": "2b", "h3b": "3b", "r_pa": "r/pa", "r_w": "r/w"}
HEADER_ALIASES = {"season": "yearid"} | {
    field: name for name, field in HEADER_SPELLINGS.items()
}


def column_name(header_field: str) -> str:
    """Return the canonical column name for a CSV header field."""
    return HEADER_ALIASES.get(header_field.lower(), header_field.lower())
