"""Queries for Hall of Fame inductees and their ballots."""

from pyspark.sql import DataFrame, SparkSession

from cohortrank.plans import ballots
from cohortrank.queries.shared_sql import INDUCTED_FLAG, INDUCTEES
from cohortrank.sources.tables import read_table, read_tables
from cohortrank.storage.warehouse import Warehouse


def inducted_players(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Save the inductees, deduplicated by player and category."""
    inductees = ballots.inducted_players(read_table(spark, data_dir, "halloffame"))
    warehouse = warehouse or Warehouse(spark)
    return warehouse.save("inducted_players", inductees.drop("induction_year"))


INDUCTED_PLAYERS_SQL = """
SELECT DISTINCT playerid, category, inducted FROM halloffame WHERE inducted = 'Y'
"""


def inductee_ballot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each inductee's full ballot history, including unsuccessful ballots."""
    return ballots.inductee_ballot_history(read_table(spark, data_dir, "halloffame"))


INDUCTEE_BALLOT_HISTORY_SQL = f"""
SELECT DISTINCT playerid, yearid, votedby, category, inducted, ballots, votes,
       CASE WHEN votes IS NULL THEN NULL
            WHEN ballots = 0 THEN 0
            ELSE 100 * votes::DOUBLE / ballots END AS vote_pct
FROM halloffame WHERE playerid IN {INDUCTEES}
"""


def first_ballot_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batter's ballot count and first ballot, if any."""
    return ballots.first_ballot_lookup(
        *read_tables(spark, data_dir, "batting", "halloffame")
    )


FIRST_BALLOT_LOOKUP_SQL = f"""
WITH firsts AS (
    SELECT playerid, yearid, votedby, votes, count(*) OVER (PARTITION BY playerid) AS stood
    FROM halloffame
    QUALIFY row_number() OVER (
        PARTITION BY playerid ORDER BY yearid, votes DESC NULLS LAST, votedby NULLS LAST
    ) = 1
)
SELECT playerid, coalesce(stood, 0) AS ballot_rows, yearid AS first_year,
       votedby AS first_votedby, votes AS first_votes, {INDUCTED_FLAG} AS inducted
FROM (SELECT DISTINCT playerid FROM batting) LEFT JOIN firsts USING (playerid)
"""
