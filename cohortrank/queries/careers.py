"""Queries for career rate statistics and player-level tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortrank.plans import careers, players
from cohortrank.queries.defaults import read_players
from cohortrank.queries.shared_sql import (
    CAREERS_CTE,
    PLAYERS_CTE,
    SCORED_CTE,
    safe_divide,
)
from cohortrank.sources.tables import read_table, read_tables
from cohortrank.storage.warehouse import Warehouse


def career_woba(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's career wOBA using season-specific weights."""
    return careers.career_woba(*read_tables(spark, data_dir, "batting", "woba_weights"))


CAREER_WOBA_SQL = f"""
WITH {CAREERS_CTE}
SELECT playerid, n::DOUBLE AS numerator, d AS denominator, woba, total_ab, max_yearid FROM careers
"""


def batting_weighted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the wOBA numerator and denominator for each batting row whose season has weights."""
    return careers.batting_weighted_rows(
        *read_tables(spark, data_dir, "batting", "woba_weights")
    )


BATTING_WEIGHTED_ROWS_SQL = f"""
WITH {SCORED_CTE}
SELECT playerid, yearid, ab, row_n::DOUBLE AS woba_numerator, row_d AS woba_denominator FROM scored
"""


def era_adjusted_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each career to the league average of its seasons for comparison across eras."""
    return careers.era_adjusted_careers(
        *read_tables(spark, data_dir, "batting", "woba_weights")
    )


ERA_ADJUSTED_CAREERS_SQL = f"""
WITH {SCORED_CTE}, usable AS (
    SELECT *, average::DECIMAL(9, 3) * d AS par, (n - par)::DOUBLE / wobascale AS runs
    FROM scored WHERE average > 0 AND wobascale > 0
)
SELECT playerid, sum(d)::BIGINT AS denominator,
       100 * sum(n)::DOUBLE / nullif(sum(par), 0) AS woba_plus,
       CASE WHEN abs(sum(runs)) <= 1e-9 THEN 0 ELSE sum(runs) END AS runs_above_average
FROM usable GROUP BY playerid
"""


def career_custom_rates(
    spark: SparkSession,
    data_dir: str,
    rates: Sequence[careers.RateFormula] = careers.SLASH_LINE,
) -> DataFrame:
    """Evaluate the given rate formulas on career totals (AVG, OBP and SLG by default)."""
    return careers.career_custom_rates(read_table(spark, data_dir, "batting"), rates)


CAREER_CUSTOM_RATES_SQL = f"""
WITH sums AS (
    SELECT playerid, coalesce(sum(COLUMNS('^(ab|h|h2b|h3b|hr|bb|hbp|sf)$')), 0)
    FROM batting GROUP BY playerid
)
SELECT playerid, {safe_divide("h", "ab")} AS batting_average,
       {safe_divide("h + bb + hbp", "ab + bb + hbp + sf")} AS on_base,
       {safe_divide("h + h2b + 2 * h3b + 3 * hr", "ab")} AS slugging
FROM sums
"""


def player_stats(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Save each player's position, last season, career wOBA, at-bats and induction flag."""
    stats = players.player_stats(read_players(spark, data_dir))
    return (warehouse or Warehouse(spark)).save("player_stats", stats)


PLAYER_STATS_SQL = f"""
WITH {PLAYERS_CTE}
SELECT playerid, most_played_position, max_yearid, woba, total_ab, inducted FROM players
"""


def player_documents(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Save one nested document per batter, with their seasons, weights and ballots."""
    tables = read_tables(spark, data_dir, "batting", "halloffame", "woba_weights")
    documents = players.player_documents(*tables)
    return (warehouse or Warehouse(spark)).save("player_documents", documents)


PLAYER_DOCUMENTS_SQL = """
WITH sums AS (
    SELECT playerid, yearid, coalesce(sum(COLUMNS('^(ab|h|hr)$')), 0)::BIGINT
    FROM batting GROUP BY playerid, yearid
), nested AS (
    SELECT yearid, struct_pack(wbb, whbp, w1b, w2b, w3b, whr) AS weights FROM woba_weights
), careers AS (
    SELECT playerid, list(struct_pack(yearid, ab, h, hr, weights) ORDER BY yearid) AS seasons
    FROM sums LEFT JOIN nested USING (yearid) GROUP BY playerid
), stood AS (
    SELECT playerid,
           list(struct_pack(yearid, inducted, category)
                ORDER BY yearid, inducted NULLS FIRST, category NULLS FIRST) AS ballot_list
    FROM halloffame GROUP BY playerid
)
SELECT playerid, seasons, coalesce(ballot_list, []) AS ballot_list
FROM careers LEFT JOIN stood USING (playerid)
"""
