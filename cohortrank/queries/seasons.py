"""Season-level queries for players, teams and leagues."""

from pyspark.sql import DataFrame, SparkSession

from cohortrank.plans import distributions, seasons
from cohortrank.queries.shared_sql import (
    INDUCTED_FLAG,
    INDUCTEES,
    SCORED_CTE,
    SEASONS_CTE,
    exact_quotient,
    safe_divide,
)
from cohortrank.sources.tables import read_table, read_tables


def season_woba(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each player's stints into season rows that sum to the career totals."""
    return seasons.season_woba(*read_tables(spark, data_dir, "batting", "woba_weights"))


SEASON_WOBA_SQL = f"""
WITH {SEASONS_CTE}
SELECT playerid, yearid, row_count AS stints, total_ab, n::DOUBLE AS numerator, d AS denominator,
       woba
FROM seasons
"""


def peak_five_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each player's best window of five calendar years by wOBA."""
    return seasons.find_peak_periods(
        *read_tables(spark, data_dir, "batting", "woba_weights")
    )


PEAK_FIVE_YEARS_SQL = f"""
WITH {SEASONS_CTE}
SELECT a.playerid, a.yearid AS start_year, count(*) AS seasons, sum(b.d)::BIGINT AS denominator,
       sum(b.n)::DOUBLE / sum(b.d) AS peak_woba
FROM seasons a
JOIN seasons b ON b.playerid = a.playerid AND b.yearid BETWEEN a.yearid AND a.yearid + 4
GROUP BY a.playerid, a.yearid
HAVING sum(b.d) >= 1500
QUALIFY row_number() OVER (
    PARTITION BY a.playerid ORDER BY {exact_quotient("sum(b.n)", "sum(b.d)")} DESC, a.yearid
) = 1
"""


def career_trajectory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's cumulative at-bats and wOBA after every season."""
    return seasons.career_trajectory(
        *read_tables(spark, data_dir, "batting", "woba_weights")
    )


CAREER_TRAJECTORY_SQL = f"""
WITH {SEASONS_CTE}, running AS (
    SELECT a.playerid, a.yearid, count(*)::INT AS season_no, sum(b.total_ab)::BIGINT AS career_ab,
           {safe_divide("sum(b.n)", "sum(b.d)")} AS career_woba
    FROM seasons a JOIN seasons b ON b.playerid = a.playerid AND b.yearid <= a.yearid
    GROUP BY a.playerid, a.yearid
)
SELECT *, yearid IS NOT DISTINCT FROM
          min(yearid) FILTER (career_ab > 4000) OVER (PARTITION BY playerid) AS passed_minimum
FROM running
"""


def season_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each season's top ten hitters by wOBA, flagging those ever inducted."""
    tables = read_tables(spark, data_dir, "batting", "halloffame", "woba_weights")
    return seasons.season_leaders(*tables)


SEASON_LEADERS_SQL = f"""
WITH {SEASONS_CTE}
SELECT yearid, playerid, rank() OVER (PARTITION BY yearid ORDER BY rate DESC)::INT AS place,
       d AS denominator, woba, {INDUCTED_FLAG} AS inducted
FROM seasons WHERE d >= 400 QUALIFY place <= 10
"""


def league_season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up observed wOBA by season and league, with season subtotals and a grand total."""
    return seasons.league_season_totals(
        *read_tables(spark, data_dir, "batting", "woba_weights")
    )


_TOTALS = f"""count(DISTINCT playerid) AS players, sum(d)::BIGINT AS denominator,
       {safe_divide("sum(n)", "sum(d)")} AS woba FROM scored"""

LEAGUE_SEASON_TOTALS_SQL = f"""
WITH {SCORED_CTE}
SELECT 'league' AS grain, yearid, lgid, {_TOTALS} GROUP BY yearid, lgid
UNION ALL SELECT 'season', yearid, NULL, {_TOTALS} GROUP BY yearid
UNION ALL SELECT 'all', NULL, NULL, {_TOTALS} HAVING count(*) > 0
"""


def team_season_sql_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute wOBA and inductee percentage per team season using the public SQL functions."""
    tables = read_tables(spark, data_dir, "batting", "halloffame", "woba_weights")
    return seasons.team_seasons(*tables)


TEAM_SEASON_SQL_FUNCTIONS_SQL = f"""
WITH {SCORED_CTE}
SELECT yearid, teamid, {safe_divide("sum(n)", "sum(d)")} AS woba, count(DISTINCT playerid) AS players,
       count(DISTINCT playerid) FILTER (honoured) AS inductees,
       100 * inductees / players AS percentage
FROM (SELECT *, playerid IN {INDUCTEES} AS honoured FROM scored)
GROUP BY yearid, teamid
"""


def approx_distinct_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct batter counts by league and decade, by decade, and overall."""
    return distributions.approx_distinct_players(read_table(spark, data_dir, "batting"))
