"""Queries over untyped document-store records."""

from pyspark.sql import DataFrame, SparkSession

from cohortrank.jobs.staged import search_documents
from cohortrank.plans import documents, quality
from cohortrank.plans.ballots import inducted_players
from cohortrank.queries import shared_sql
from cohortrank.queries.defaults import new_report_path
from cohortrank.queries.shared_sql import INDUCTED_FLAG, is_integer, lenient_int
from cohortrank.sources.tables import Records, read_table, read_tables
from cohortrank.storage.warehouse import Warehouse

DATABASE = "cohortrank_documents"


def _lenient_columns(names: str) -> str:
    return ", ".join(f"{lenient_int(name)} AS {name}" for name in names.split())


_POSITIONS = f"""
    appeared AS (
        SELECT playerid, {_lenient_columns("g_c g_p g_1b g_2b g_3b g_ss g_dh g_of")}
        FROM appearances_docs
    ), {shared_sql.positions("appeared", outfield="g_of")}"""

_CAREERS = f"""
    batted AS (
        SELECT playerid, w.yearid, {_lenient_columns("ab h h2b h3b hr bb ibb hbp sf")}
        FROM batting_docs b JOIN woba_weights w ON b.yearid = w.yearid::VARCHAR
    ), {shared_sql.scored_cte("batted")}, careers AS (
        SELECT *, CASE WHEN d != 0 THEN woba END AS career_woba
        FROM ({shared_sql.rates_sql("playerid")})
        JOIN (
            SELECT playerid, max(yearid::VARCHAR) AS retirement_year FROM batted GROUP BY playerid
        ) USING (playerid)
    )"""

_PLAYERS = f"""
    {_CAREERS}, {_POSITIONS}, players AS (
        SELECT *, {INDUCTED_FLAG} AS inducted, coalesce(first_category, 'player') AS category
        FROM careers
        LEFT JOIN positions USING (playerid)
        LEFT JOIN (
            SELECT playerid, first(category ORDER BY yearid, category NULLS LAST) AS first_category
            FROM halloffame WHERE inducted = 'Y' GROUP BY playerid
        ) USING (playerid)
    )"""


def _read_documents(spark: SparkSession, data_dir: str) -> Records:
    names = ("woba_weights", "halloffame", "batting_docs", "appearances_docs")
    return Records(*read_tables(spark, data_dir, *names))


def _save_table(name: str, df: DataFrame, warehouse: Warehouse | None) -> DataFrame:
    warehouse = warehouse or Warehouse(df.sparkSession, DATABASE)
    return warehouse.save(name, df).drop(*documents.EXACT_SUMS)


def docs_player_position(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Save each player's most played position from the documents as a (label, games) struct."""
    positions = documents.player_position(
        read_table(spark, data_dir, "appearances_docs")
    )
    return _save_table("player_position", positions, warehouse)


DOCS_PLAYER_POSITION_SQL = f"""
WITH {_POSITIONS}
SELECT playerid, struct_pack(k := most_played_position, v := games) AS most_played_position
FROM positions
"""


def docs_career_woba(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Save each player's career wOBA from the documents, treating unparseable counts as zero."""
    careers = documents.career_woba(
        *read_tables(spark, data_dir, "batting_docs", "woba_weights")
    )
    return _save_table("career_woba", careers, warehouse)


DOCS_CAREER_WOBA_SQL = f"""
WITH {_CAREERS} SELECT playerid, career_woba, retirement_year, total_ab FROM careers
"""


def docs_player_stats(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Save career stats from the documents, left-joined to position and first induction."""
    records = _read_documents(spark, data_dir)
    stats = documents.player_stats(
        documents.career_woba(records.batting, records.weights),
        documents.player_position(records.appearances),
        inducted_players(records.ballots),
    )
    return _save_table("player_stats", stats, warehouse)


DOCS_PLAYER_STATS_SQL = f"""
WITH {_PLAYERS}
SELECT playerid, career_woba, retirement_year, total_ab, most_played_position,
       games AS position_games, inducted, category
FROM players
"""


def hall_candidates_staged(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    output: str | None = None,
) -> DataFrame:
    """Run the candidate search on the documents via four staging tables and write a CSV report."""
    return search_documents(
        _read_documents(spark, data_dir),
        warehouse=warehouse or Warehouse(spark, DATABASE),
        output=output or new_report_path(spark),
    )


_KEPT = "career_woba IS NOT NULL AND retirement_year < '2017' AND most_played_position != 'P'"

HALL_CANDIDATES_STAGED_SQL = f"""
WITH {_PLAYERS}, {shared_sql.search(_KEPT, "inducted = 'Y' AND category = 'Player'")}
SELECT playerid, most_played_position, career_woba, percentage AS players_beaten_percentage
FROM candidates
"""


def docs_cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report document values that fail a strict cast and are coerced to 0 by a lenient cast."""
    names = ("batting_docs", "appearances_docs")
    return quality.find_cast_failures(
        {name: read_table(spark, data_dir, name) for name in names}
    )


_CELLS = (
    "ON COLUMNS(* EXCLUDE (playerid, teamid, lgid)) INTO NAME field VALUE bad_value"
)

DOCS_CAST_FAILURES_SQL = f"""
SELECT table_name, field, bad_value, count(*) AS documents, count(DISTINCT playerid) AS players
FROM (
    SELECT 'batting_docs' AS table_name, * FROM (UNPIVOT batting_docs {_CELLS})
    UNION ALL SELECT 'appearances_docs', * FROM (UNPIVOT appearances_docs {_CELLS})
)
WHERE bad_value != '' AND NOT {is_integer("bad_value")}
GROUP BY ALL
"""


def docs_batting_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return player-seasons that differ between the documents and the typed batting table."""
    return quality.reconcile_documents(
        *read_tables(spark, data_dir, "batting_docs", "batting")
    )


DOCS_BATTING_RECONCILE_SQL = f"""
WITH sums AS (
    SELECT playerid, yearid, coalesce(sum(COLUMNS('^(docs|typed)_')), 0)::BIGINT
    FROM (
        SELECT playerid, yearid, 1 AS docs_rows, {lenient_int("ab")} AS docs_ab,
               {lenient_int("h")} AS docs_h, {lenient_int("bb")} AS docs_bb
        FROM batting_docs
        UNION ALL BY NAME
        SELECT playerid, yearid::VARCHAR AS yearid, 1 AS typed_rows, ab AS typed_ab, h AS typed_h,
               bb AS typed_bb
        FROM batting WHERE playerid IN (SELECT playerid FROM batting_docs)
    ) GROUP BY playerid, yearid
)
SELECT * FROM sums
WHERE docs_rows != typed_rows OR docs_ab != typed_ab OR docs_h != typed_h OR docs_bb != typed_bb
"""
