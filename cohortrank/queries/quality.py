"""Data quality checks for the typed tables."""

from pyspark.sql import DataFrame, SparkSession

from cohortrank.jobs.loading import validate_batting
from cohortrank.plans import quality
from cohortrank.queries.shared_sql import INDUCTED_FLAG
from cohortrank.sources.tables import read_records, read_table, read_tables
from cohortrank.storage.warehouse import Warehouse

_VOID = (
    "ab IS NULL OR h IS NULL OR h2b IS NULL OR h3b IS NULL OR hr IS NULL OR bb IS NULL"
)


def batting_rule_violations(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store valid and invalid batting rows separately, and return the rule violations."""
    batting = read_table(spark, data_dir, "batting")
    return quality.rule_violations(
        validate_batting(batting, warehouse or Warehouse(spark))
    )


BATTING_RULE_VIOLATIONS_SQL = f"""
SELECT playerid, yearid, stint, teamid, rule_name
FROM (
    SELECT *, 'missing_count' AS rule_name FROM batting WHERE {_VOID}
    UNION ALL SELECT *, 'negative_count' FROM batting
              WHERE ab < 0 OR h < 0 OR h2b < 0 OR h3b < 0 OR hr < 0 OR bb < 0
                 OR ibb < 0 OR hbp < 0 OR sf < 0
    UNION ALL SELECT *, 'hits_over_ab' FROM batting WHERE h > ab
    UNION ALL SELECT *, 'extra_bases_over_hits' FROM batting WHERE h2b::BIGINT + h3b + hr > h
    UNION ALL SELECT *, 'ibb_over_bb' FROM batting WHERE ibb > bb
)
"""


def batting_repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate stint keys, distinguishing exact duplicates from conflicting versions."""
    return quality.find_duplicate_keys(read_table(spark, data_dir, "batting"))


BATTING_REPEATED_KEYS_SQL = """
SELECT playerid, yearid, stint, teamid, count(*) FILTER (sign = 1) AS row_count,
       count(*) FILTER (sign = -1) AS versions, coalesce(sum(sign * ab), 0)::BIGINT AS surplus_ab
FROM (SELECT *, 1::BIGINT AS sign FROM batting UNION ALL SELECT DISTINCT *, -1 FROM batting)
GROUP BY playerid, yearid, stint, teamid HAVING row_count > 1
"""


def season_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weight coverage and counts of rows missing optional or required stats per season."""
    return quality.season_coverage(
        *read_tables(spark, data_dir, "batting", "woba_weights")
    )


SEASON_COVERAGE_SQL = f"""
SELECT yearid, bool_or(wbb IS NOT NULL) AS has_weights, count(playerid) AS batting_rows,
       count(DISTINCT playerid) AS players, coalesce(sum(ab), 0)::BIGINT AS total_ab,
       count(playerid) - count(ibb) AS null_ibb, count(playerid) - count(hbp) AS null_hbp,
       count(playerid) - count(sf) AS null_sf, count(playerid) FILTER ({_VOID}) AS voided_rows
FROM batting FULL JOIN woba_weights USING (yearid) GROUP BY yearid
"""


def players_left_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find players excluded from the player stats because a source table has no matching rows."""
    return quality.find_excluded_players(read_records(spark, data_dir))


PLAYERS_LEFT_OUT_SQL = f"""
WITH counts AS (
    SELECT playerid, count(*) FILTER (origin = 'b') AS batting_rows,
           count(*) FILTER (origin = 'a') AS appearance_rows,
           count(*) FILTER (origin = 'h') AS ballot_rows,
           bool_or(origin = 'b' AND yearid IN (SELECT yearid FROM woba_weights)) AS weighted
    FROM (
        SELECT playerid, yearid, 'b' AS origin FROM batting
        UNION ALL SELECT playerid, yearid, 'a' FROM appearances
        UNION ALL SELECT playerid, yearid, 'h' FROM halloffame
    ) GROUP BY playerid
)
SELECT playerid,
       CASE WHEN batting_rows = 0 THEN 'no_batting'
            WHEN NOT weighted THEN 'no_weights'
            WHEN appearance_rows = 0 THEN 'no_appearances' END AS reason,
       batting_rows, appearance_rows, ballot_rows, {INDUCTED_FLAG} AS inducted
FROM counts WHERE reason IS NOT NULL
"""


def season_games_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile game counts between batting and appearances for each player season."""
    return quality.reconcile_season_games(
        *read_tables(spark, data_dir, "batting", "appearances")
    )


SEASON_GAMES_RECONCILE_SQL = """
SELECT playerid, yearid, count(batted) AS batting_rows, count(appeared) AS appearance_rows,
       sum(batted)::BIGINT AS batting_games, sum(appeared)::BIGINT AS appearance_games,
       batting_games = appearance_games AS games_agree
FROM (
    SELECT playerid, yearid, coalesce(g, 0) AS batted FROM batting
    UNION ALL BY NAME SELECT playerid, yearid, coalesce(g_all, 0) AS appeared FROM appearances
)
GROUP BY playerid, yearid HAVING batting_rows > 0 AND appearance_rows > 0
"""
