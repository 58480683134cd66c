"""Queries over raw CSV deliveries."""

from pyspark.sql import DataFrame, SparkSession

from cohortrank.jobs.loading import reconcile_load, load_documents, load_typed
from cohortrank.jobs.search import search_delivery, search_exports
from cohortrank.jobs.staged import read_loaded_documents, search_documents
from cohortrank.plans.quality import profile_fields
from cohortrank.queries import documents, shared_sql
from cohortrank.queries.defaults import new_report_path
from cohortrank.queries.shared_sql import is_integer
from cohortrank.sources.deliveries import infer_schemas, typed_records
from cohortrank.sources.tables import read_table, read_tables
from cohortrank.storage.warehouse import Warehouse

DATABASE = "cohortrank_delivery"

# `lines` holds every line after a file's header; `cells` explodes it to one row per header field.
_CELLS = """
    split AS (
        SELECT *, [
            CASE WHEN starts_with(x, '"') THEN replace(x[2:-2], '""', '"') ELSE x END
            FOR x IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        ] AS fields
        FROM csv_lines
    ), headers AS (
        SELECT dataset, file_name, line AS header, fields AS names FROM split WHERE line_no = 1
    ), lines AS (
        SELECT *, len(fields) = len(names) AS well_shaped
        FROM split JOIN headers USING (dataset, file_name) WHERE line_no > 1
    ), cells AS (
        SELECT line_id, dataset, file_name, line_no, well_shaped, line = '' AS is_empty,
               line = header AS is_header, unnest(names) AS field,
               unnest(fields[:len(names)]) AS cell
        FROM lines
    )"""

_IS_DECIMAL = "regexp_full_match(cell, '-?[0-9]{1,9}([.][0-9]+)?')"

_LOADED = f"""
    {_CELLS}, typed AS (
        SELECT *, lower(field) AS name,
               CASE WHEN name IN ('playerid', 'teamid', 'lgid', 'votedby', 'inducted', 'category',
                                  'needed_note') THEN 'text'
                    WHEN dataset = 'woba' AND name != 'yearid' THEN 'double'
                    ELSE 'int' END AS kind,
               CASE WHEN cell = '' THEN name NOT IN ('playerid', 'yearid')
                    WHEN kind = 'int' THEN {is_integer("cell")}
                    WHEN kind = 'double' THEN {_IS_DECIMAL}
                    ELSE true END AS sound
        FROM cells
    ), outcomes AS (
        SELECT line_id, file_name,
               CASE WHEN bool_or(is_empty OR is_header) THEN 'skipped'
                    WHEN NOT bool_or(well_shaped) THEN 'bad_shape'
                    WHEN NOT bool_and(sound) THEN 'bad_value'
                    ELSE 'loaded' END AS outcome
        FROM typed GROUP BY line_id, file_name
    ), loaded AS (
        SELECT typed.* REPLACE (nullif(cell, '') AS cell)
        FROM typed JOIN outcomes USING (line_id) WHERE outcome = 'loaded'
    )"""

_SPELLED = {"h2b": "2b", "h3b": "3b"}


def _records_sql(dataset: str, texts: str, numbers: str) -> str:
    """Build SQL that pivots a dataset's loaded cells into the given text and integer columns."""
    column_types = dict.fromkeys(texts.split(), "VARCHAR") | dict.fromkeys(
        numbers.split(), "INT"
    )
    columns = ", ".join(
        f"(max(cell) FILTER (name = '{_SPELLED.get(name, name)}'))::{dtype} AS {name}"
        for name, dtype in {"yearid": "BIGINT", **column_types}.items()
    )
    return f"""(
        SELECT file_name, line_no, {columns}
        FROM loaded WHERE dataset = '{dataset}' GROUP BY line_id, file_name, line_no
    )"""


_BATTING = _records_sql("batting", "playerid", "ab h h2b h3b hr bb ibb hbp sf")
_APPEARANCES = _records_sql(
    "appearances", "playerid", "g_c g_p g_1b g_2b g_3b g_ss g_dh g_lf g_cf g_rf"
)
_BALLOTS = _records_sql(
    "halloffame",
    "playerid votedby inducted category needed_note",
    "ballots needed votes",
)


def load_csv_documents(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the CSV files unchanged into all-string tables and profile their fields."""
    warehouse = warehouse or Warehouse(spark, documents.DATABASE)
    return profile_fields(
        load_documents(read_table(spark, data_dir, "csv_lines"), warehouse)
    )


LOAD_CSV_DOCUMENTS_SQL = f"""
WITH {_CELLS}
SELECT dataset, field, count(*) AS documents, count(*) - count(cell) AS missing,
       count(*) FILTER (cell = '') AS blank, count(DISTINCT cell) AS distinct_values,
       coalesce(sum(length(cell)), 0)::BIGINT AS total_chars
FROM cells WHERE NOT is_empty GROUP BY dataset, field
"""


def csv_typed_load(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the CSV files into typed tables, quarantine invalid lines and reconcile line counts."""
    warehouse = warehouse or Warehouse(spark, DATABASE)
    load_typed(read_table(spark, data_dir, "csv_lines"), warehouse, strict=strict)
    return reconcile_load(warehouse)


CSV_TYPED_LOAD_SQL = f"""
WITH {_LOADED}, counts AS (
    SELECT file_name, dataset, count(*) FILTER (outcome = 'loaded') AS loaded,
           count(*) FILTER (outcome = 'skipped') AS skipped,
           count(*) FILTER (outcome = 'bad_shape') AS bad_shape,
           count(*) FILTER (outcome = 'bad_value') AS bad_value
    FROM headers LEFT JOIN outcomes USING (file_name) GROUP BY file_name, dataset
), totals AS (
    SELECT file_name, count(*) - count(cell) AS null_count,
           sum(CASE WHEN kind = 'int' THEN cell::BIGINT END)::BIGINT AS integers
    FROM loaded GROUP BY file_name
)
SELECT counts.*, coalesce(null_count, 0) AS null_cells, coalesce(integers, 0) AS integer_sum
FROM counts LEFT JOIN totals USING (file_name)
"""


def csv_typed_ballots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the CSV ballots into typed rows, preserving quoted notes."""
    return typed_records(read_table(spark, data_dir, "csv_lines"), "halloffame")


CSV_TYPED_BALLOTS_SQL = f"""
WITH {_LOADED}
SELECT file_name, line_no, playerid, yearid, votedby, ballots, needed, votes, inducted, category,
       needed_note
FROM {_BALLOTS}
"""


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV file's schema and count the non-numeric values in each field."""
    return infer_schemas(read_table(spark, data_dir, "csv_lines"))


CSV_INFER_SCHEMA_SQL = f"""
WITH {_CELLS}, listed AS (
    SELECT file_name, unnest(names) AS field, generate_subscripts(names, 1)::INT AS ordinal
    FROM headers
), used AS (
    SELECT *, regexp_full_match(cell, '-?[0-9]+([.][0-9]+)?') AS is_number
    FROM cells WHERE well_shaped AND NOT is_header
)
SELECT file_name, field, ordinal,
       CASE WHEN bool_and({is_integer("cell")}) FILTER (cell != '') THEN 'int'
            WHEN bool_and(is_number) FILTER (cell != '') THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(*) FILTER (cell = '') AS blank,
       count(*) FILTER (cell != '' AND NOT is_number) AS non_numeric
FROM listed LEFT JOIN used USING (file_name, field) GROUP BY file_name, field, ordinal
"""


def hall_candidates_raw_csv(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    output: str | None = None,
) -> DataFrame:
    """Run the candidate search on the raw CSV files, quarantining invalid lines."""
    return search_delivery(
        *read_tables(spark, data_dir, "csv_lines", "woba_weights"),
        warehouse=warehouse or Warehouse(spark, DATABASE),
        output=output or new_report_path(spark),
    )


HALL_CANDIDATES_RAW_CSV_SQL = f"""
WITH {_LOADED}, appeared AS {_APPEARANCES},
{shared_sql.players_cte(_BATTING, "appeared", _BALLOTS)}, {shared_sql.search()}
SELECT playerid, most_played_position, woba, percentage FROM candidates
"""


def hall_candidates_inferred_csv(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    output: str | None = None,
) -> DataFrame:
    """Run the candidate search on DataFrame exports, using their own full-precision weights."""
    return search_exports(
        read_table(spark, data_dir, "export_lines"),
        warehouse=warehouse or Warehouse(spark, "cohortrank_exports"),
        output=output or new_report_path(spark),
    )


_EXPORTED_WEIGHTS = ", ".join(
    f"(max(cell) FILTER (name = '{name}'))::DOUBLE AS {name}"
    for name in "wbb whbp w1b w2b w3b whr".split()
)

HALL_CANDIDATES_INFERRED_CSV_SQL = f"""
WITH csv_lines AS (FROM export_lines), {_CELLS}, loaded AS (
    SELECT line_id, dataset, file_name, line_no, lower(field) AS name,
           CASE WHEN name IN ('playerid', 'inducted') THEN nullif(cell, '')
                WHEN dataset = 'woba' AND name != 'yearid' THEN if({_IS_DECIMAL}, cell, NULL)
                ELSE nullif(regexp_extract(cell, '^(-?[0-9]{{1,9}})([.]0+)?$', 1), '') END AS value,
           value AS cell
    FROM cells WHERE well_shaped
    QUALIFY bool_and(name NOT IN ('playerid', 'yearid') OR value IS NOT NULL)
        OVER (PARTITION BY line_id)
), woba_weights AS (
    SELECT *, NULL AS woba, NULL AS wobascale
    FROM (
        SELECT file_name, line_no, (max(cell) FILTER (name = 'yearid'))::BIGINT AS yearid,
               {_EXPORTED_WEIGHTS}
        FROM loaded WHERE dataset = 'woba' GROUP BY line_id, file_name, line_no
    )
    WHERE COLUMNS(*) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY yearid ORDER BY file_name DESC, line_no DESC) = 1
), appeared AS {_APPEARANCES},
{shared_sql.players_cte(_BATTING, "appeared", _BALLOTS, decimals=5)}, {shared_sql.search()}
SELECT playerid, most_played_position, woba, percentage FROM candidates
"""


def hall_candidates_csv_documents(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    output: str | None = None,
) -> DataFrame:
    """Load all four datasets as untyped documents, then run the staged candidate search."""
    warehouse = warehouse or Warehouse(spark, documents.DATABASE)
    load_documents(read_table(spark, data_dir, "csv_lines"), warehouse)
    output = output or new_report_path(spark)
    return search_documents(
        read_loaded_documents(warehouse), warehouse=warehouse, output=output
    )


def _documents_sql(dataset: str, **columns_by_type: str) -> str:
    """Build SQL that parses a dataset's non-empty lines into the columns given per SQL type."""
    cast_guards = {"text": "true", "bigint": is_integer("cell"), "double": _IS_DECIMAL}
    columns = ", ".join(
        f"(max(cell) FILTER (lower(field) = '{_SPELLED.get(name, name)}' AND {cast_guards[dtype]}))"
        f"::{dtype} AS {name}"
        for dtype, names in columns_by_type.items()
        for name in names.split()
    )
    return f"""(
        SELECT {columns} FROM cells WHERE dataset = '{dataset}' AND NOT is_empty GROUP BY line_id
    )"""


HALL_CANDIDATES_CSV_DOCUMENTS_SQL = f"""
WITH {_CELLS},
batting_docs AS
    {_documents_sql("batting", text="playerid yearid ab h h2b h3b hr bb ibb hbp sf")},
appearances_docs AS
    {_documents_sql("appearances", text="playerid g_c g_p g_1b g_2b g_3b g_ss g_dh g_of")},
halloffame AS
    {_documents_sql("halloffame", text="playerid inducted category", bigint="yearid")},
woba_weights AS (
    SELECT DISTINCT *, NULL AS woba, NULL AS wobascale
    FROM {_documents_sql("woba", bigint="yearid", double="wbb whbp w1b w2b w3b whr")}
    WHERE COLUMNS(*) IS NOT NULL
)
SELECT * FROM ({documents.HALL_CANDIDATES_STAGED_SQL})
"""
