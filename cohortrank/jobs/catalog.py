"""Run the candidate search as a SQL job over catalog tables."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cohortrank.functions import woba
from cohortrank.functions.columns import quote_identifier, total
from cohortrank.functions.positions import game_total_aggregates, most_played
from cohortrank.functions.ratios import register_sql_functions
from cohortrank.jobs.search import publish_candidates
from cohortrank.operators.cohort import exceeds_threshold, rank_against_cohort
from cohortrank.plans.ballots import IS_INDUCTION
from cohortrank.plans.players import POSITION
from cohortrank.rules import MAIN_RULES, CandidateRules
from cohortrank.sources.schemas import DATASET_SCHEMAS
from cohortrank.sources.tables import RECORD_TABLES, read_table, table_path
from cohortrank.storage.warehouse import Warehouse

_CONTENDERS_SQL = f"""
SELECT playerid, most_played_position, woba, in_cohort, {woba.EXACT_RATE} AS rate
FROM IDENTIFIER(:player_stats)
WHERE most_played_position IN ({{positions}})
  AND max_yearid < :before_year
  AND (in_cohort OR (inducted = 'N' AND total_ab > :min_at_bats))
"""

_CANDIDATES_SQL = f"""
SELECT playerid, most_played_position, woba,
       calculate_percentage(cohort_rank, cohort_size) AS percentage
FROM IDENTIFIER(:ranked)
WHERE {exceeds_threshold("in_cohort", ":percentile")}
"""


def register_data_folder(warehouse: Warehouse, folder: str) -> None:
    """Register a data folder's four search inputs as external tables, without copying the data."""
    for name, table in RECORD_TABLES.items():
        schema = read_table(warehouse.spark, folder, table).schema
        warehouse.register(name, table_path(folder, table), schema)


def search_catalog(
    spark: SparkSession,
    database: str,
    output: str,
    rules: CandidateRules = MAIN_RULES,
    *,
    single_file: bool = True,
) -> DataFrame:
    """Run the candidate search on a database and publish the results as CSV.

    Reads the woba, halloffame, batting and appearances tables. Table names, positions and
    thresholds are passed as bound parameters. ``calculate_woba`` and ``calculate_percentage``
    stay registered; temporary views are dropped, even on failure.
    """
    register_sql_functions(spark)
    tables = {name: f"{quote_identifier(database)}.{name}" for name in DATASET_SCHEMAS}
    stats = spark.sql(
        _player_stats_query(rules), {**tables, "category": rules.cohort_category}
    )
    positions = {
        f"position_{index}": label for index, label in enumerate(rules.positions)
    }
    thresholds = {"before_year": rules.before_year, "min_at_bats": rules.min_at_bats}
    with _temporary_view(stats, "player_stats") as stats_view:
        contenders = spark.sql(
            _CONTENDERS_SQL.format(
                positions=", ".join(f":{name}" for name in positions)
            ),
            {"player_stats": stats_view, **positions, **thresholds},
        )
        # Use the ranking operator: a SQL window would send all rows for a position to one task.
        ranked = rank_against_cohort(
            contenders,
            group=[POSITION],
            value="rate",
            member="in_cohort",
            identity="playerid",
        )
        with _temporary_view(ranked, "ranked") as ranked_view:
            candidates = spark.sql(
                _CANDIDATES_SQL, {"ranked": ranked_view, "percentile": rules.percentile}
            )
            return publish_candidates(
                candidates, output, rules, single_file=single_file
            )


@contextmanager
def _temporary_view(query: DataFrame, prefix: str) -> Iterator[str]:
    name = f"{prefix}_{uuid.uuid4().hex}"
    query.createTempView(name)
    try:
        yield name
    finally:
        query.sparkSession.catalog.dropTempView(name)


def _player_stats_query(rules: CandidateRules) -> str:
    def to_select_list(expressions: dict[str, str]) -> str:
        return ", ".join(f"{sql} AS {name}" for name, sql in expressions.items())

    game_totals = to_select_list(game_total_aggregates(rules.position_scheme))
    last_season_cte = "careers" if rules.last_season_from == "batting" else "positions"
    return f"""
        WITH weights AS (
            SELECT yearid, {to_select_list(woba.SPLIT_WEIGHTS)}
            FROM IDENTIFIER(:woba)
        ), careers AS (
            SELECT playerid, max(yearid) AS max_yearid, {total("ab")} AS total_ab,
                   {to_select_list(woba.fine_rate_sums())}
            FROM IDENTIFIER(:batting) JOIN weights USING (yearid)
            GROUP BY playerid
        ), positions AS (
            SELECT playerid, max(yearid) AS max_yearid, {game_totals}
            FROM IDENTIFIER(:appearances)
            GROUP BY playerid
        ), inductees AS (
            SELECT playerid, bool_or(:category IS NULL OR category <=> :category) AS counts
            FROM IDENTIFIER(:halloffame)
            WHERE {IS_INDUCTION}
            GROUP BY playerid
        )
        SELECT playerid, {most_played(rules.position_scheme)} AS most_played_position,
               {last_season_cte}.max_yearid, total_ab, points, denominator,
               calculate_woba(points, {woba.POINTS_PER_UNIT}D * denominator) AS woba,
               IF(counts IS NULL, 'N', 'Y') AS inducted, counts IS TRUE AS in_cohort
        FROM careers LEFT JOIN inductees USING (playerid) JOIN positions USING (playerid)
    """
