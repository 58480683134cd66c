"""Queries for the candidate search, its variants and related reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortrank.jobs.catalog import register_data_folder, search_catalog
from cohortrank.plans import candidates, comparisons
from cohortrank.plans.players import player_careers
from cohortrank.queries import shared_sql
from cohortrank.queries.defaults import new_report_path, read_players
from cohortrank.queries.shared_sql import (
    CAREERS_CTE,
    CORRECTED_CTE,
    PLAYERS_CTE,
    SEARCH_CTE,
    SEARCHED_POSITIONS,
    safe_divide,
)
from cohortrank.rules import MAIN_RULES, PLAYER_CATEGORY_RULES, CandidateRules
from cohortrank.sources.tables import read_records, read_table
from cohortrank.storage.warehouse import Warehouse


def hall_candidates(
    spark: SparkSession, data_dir: str, rules: CandidateRules = MAIN_RULES
) -> DataFrame:
    """Return non-inductees above the 25th-percentile wOBA of inductees at their position."""
    return candidates.find_candidates(
        player_careers(read_records(spark, data_dir), rules), rules
    )


HALL_CANDIDATES_SQL = f"""
WITH {SEARCH_CTE} SELECT playerid, most_played_position, woba, percentage FROM candidates
"""


def hall_candidates_catalog(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the candidate search as a SQL job over catalog tables and write a CSV report."""
    warehouse = Warehouse(spark, "cohortrank_records")
    register_data_folder(warehouse, data_dir)
    return search_catalog(spark, warehouse.database, output or new_report_path(spark))


HALL_CANDIDATES_CATALOG_SQL = HALL_CANDIDATES_SQL


def hall_candidates_player_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the search with thresholds from Player-category inductees only, and DH as a position."""
    return hall_candidates(spark, data_dir, PLAYER_CATEGORY_RULES)


_PLAYER_CATEGORY_SEARCH = f"""
    {CAREERS_CTE}, {shared_sql.positions(outfield="g_of", tie_order=shared_sql.TIE_BREAK_ORDER_OF_BEFORE_DH)},
    players AS (
        SELECT playerid, lower(most_played_position) AS most_played_position, woba, rate, total_ab,
               last_year, {shared_sql.INDUCTED_FLAG} AS inducted,
               playerid IN (
                   SELECT playerid FROM halloffame WHERE inducted = 'Y' AND category = 'Player'
               ) AS as_player
        FROM careers
        JOIN positions USING (playerid)
        JOIN (SELECT playerid, max(yearid) AS last_year FROM appearances GROUP BY playerid)
            USING (playerid)
    ), {shared_sql.search("last_year < 2017 AND most_played_position != 'p'", "as_player")}"""

HALL_CANDIDATES_PLAYER_CATEGORY_SQL = f"""
WITH {_PLAYER_CATEGORY_SEARCH}
SELECT playerid, most_played_position, woba, percentage FROM candidates
"""


def era_cohort_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidates using inductee cohorts grouped by position and 20-year era."""
    return candidates.era_cohort_candidates(read_players(spark, data_dir))


ERA_COHORT_CANDIDATES_SQL = f"""
WITH {PLAYERS_CTE}, {shared_sql.search(peers="most_played_position || floor(max_yearid / 20)")}
SELECT playerid, most_played_position, 20 * floor(max_yearid / 20)::BIGINT AS era, woba,
       inductees AS cohort_size, percentage
FROM candidates
"""


def era_adjusted_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidates using wOBA normalized to the league average of the seasons they played."""
    return comparisons.era_adjusted_candidates(read_records(spark, data_dir))


ERA_ADJUSTED_CANDIDATES_SQL = f"""
WITH {shared_sql.SCORED_CTE}, {shared_sql.positions()}, players AS (
    SELECT *, {shared_sql.exact_quotient("n", "par")} AS rate, {safe_divide("100000 * n", "par")} AS woba,
           {shared_sql.INDUCTED_FLAG} AS inducted
    FROM (
        SELECT playerid, coalesce(sum(n) FILTER (average > 0), 0) AS n,
               coalesce(sum(round(1000 * average)::BIGINT * d) FILTER (average > 0), 0) AS par,
               sum(ab) AS total_ab, max(yearid) AS max_yearid
        FROM scored GROUP BY playerid
    ) JOIN positions USING (playerid)
), {shared_sql.search()}
SELECT playerid, most_played_position, woba AS woba_plus, percentage FROM candidates
"""


def inductees_beaten_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each player, count the retired inductees at the same position with a lower wOBA."""
    return candidates.count_inductees_outranked(read_players(spark, data_dir))


INDUCTEES_BEATEN_ALL_SQL = f"""
WITH {PLAYERS_CTE}
SELECT p.playerid, p.most_played_position, p.woba, count(c.playerid) AS cohort_size,
       count(*) FILTER (c.rate < p.rate) AS beaten,
       {safe_divide("100 * beaten", "cohort_size")} AS percentage
FROM players p
LEFT JOIN (FROM players WHERE inducted = 'Y' AND max_yearid < 2017) c USING (most_played_position)
GROUP BY p.playerid, p.most_played_position, p.woba
"""


def candidate_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the players remaining after each search filter, by position."""
    return candidates.candidate_funnel(read_players(spark, data_dir))


CANDIDATE_FUNNEL_SQL = f"""
WITH {SEARCH_CTE}, counts AS (
    SELECT most_played_position, count(*) AS players,
           count(*) FILTER (max_yearid < 2017) AS retired,
           count(*) FILTER (max_yearid < 2017 AND inducted = 'N') AS not_inducted,
           count(*) FILTER (max_yearid < 2017 AND inducted = 'N' AND total_ab > 4000)
               AS long_careers,
           count(*) FILTER (playerid IN (SELECT playerid FROM candidates)) AS candidates
    FROM players WHERE most_played_position IN {SEARCHED_POSITIONS} GROUP BY most_played_position
)
SELECT *, {safe_divide("100 * candidates", "long_careers")} AS candidate_pct FROM counts
"""


def near_miss_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return players above the threshold who played too recently or are just short of at-bats."""
    return candidates.near_miss_players(read_players(spark, data_dir))


NEAR_MISS_PLAYERS_SQL = f"""
WITH {SEARCH_CTE}
SELECT playerid, most_played_position, woba, threshold, total_ab, max_yearid,
       CASE WHEN max_yearid >= 2017 THEN 'too_recent' ELSE 'too_few_ab' END AS obstacle
FROM players JOIN bars ON peers = most_played_position
WHERE inducted = 'N' AND rate > bar AND total_ab > 3000
  AND (max_yearid >= 2017)::INT + (total_ab <= 4000)::INT = 1
"""


def top_unballoted_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each position's top ten candidates among those who never appeared on a ballot."""
    records = read_records(spark, data_dir)
    return candidates.top_unballoted_candidates(
        player_careers(records), records.ballots
    )


TOP_UNBALLOTED_CANDIDATES_SQL = f"""
WITH {SEARCH_CTE}
SELECT most_played_position,
       row_number() OVER (PARTITION BY peers ORDER BY rate DESC, playerid)::INT AS place,
       playerid, woba, percentage
FROM candidates WHERE playerid NOT IN (SELECT playerid FROM halloffame)
QUALIFY place <= 10
"""


def nearest_inductees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest inductees below and at or above each candidate's career wOBA."""
    return candidates.nearest_inductees(read_players(spark, data_dir))


NEAREST_INDUCTEES_SQL = f"""
WITH {SEARCH_CTE}
SELECT k.playerid, k.most_played_position, k.woba,
       first(c.playerid ORDER BY c.rate DESC, c.playerid) FILTER (c.rate < k.rate) AS below_id,
       max(c.woba) FILTER (c.rate < k.rate) AS below_woba,
       first(c.playerid ORDER BY c.rate, c.playerid) FILTER (c.rate >= k.rate) AS above_id,
       min(c.woba) FILTER (c.rate >= k.rate) AS above_woba
FROM candidates k JOIN cohort c USING (peers)
GROUP BY k.playerid, k.most_played_position, k.woba
"""


def candidate_scenarios(
    spark: SparkSession,
    data_dir: str,
    percentiles: Sequence[int] = (10, 25, 50),
    at_bat_minimums: Sequence[int] = (3000, 4000, 5000),
    before_years: Sequence[int] = (2000, 2017),
) -> DataFrame:
    """Compute thresholds and candidate counts per percentile, at-bat minimum and cutoff year."""
    players = read_players(spark, data_dir)
    return comparisons.candidate_scenarios(
        players, percentiles, at_bat_minimums, before_years
    )


CANDIDATE_SCENARIOS_SQL = f"""
WITH {PLAYERS_CTE}, grid AS (
    SELECT *, unnest([10, 25, 50]) AS pct
    FROM (
        SELECT *, unnest([3000, 4000, 5000]) AS min_ab
        FROM (SELECT *, unnest([2000, 2017]) AS before_year FROM players)
    )
    WHERE max_yearid < before_year AND most_played_position IN {SEARCHED_POSITIONS}
), bars AS (
    SELECT pct, min_ab, before_year, most_played_position,
           count(*) OVER scenario AS inductees, woba AS threshold, rate AS bar
    FROM grid WHERE inducted = 'Y'
    WINDOW scenario AS (PARTITION BY pct, min_ab, before_year, most_played_position)
    QUALIFY row_number() OVER (scenario ORDER BY rate) = ceil(inductees * pct / 100)
)
SELECT pct, min_ab, before_year, most_played_position, inductees, threshold,
       count(*) FILTER (inducted = 'N' AND total_ab > min_ab AND rate > bar) AS candidates
FROM grid JOIN bars USING (pct, min_ab, before_year, most_played_position)
GROUP BY ALL
"""


def candidate_backtest(
    spark: SparkSession, data_dir: str, as_of_years: Sequence[int] = (1960, 1980, 2000)
) -> DataFrame:
    """Backtest the search on point-in-time data and report any later inductions."""
    return comparisons.candidate_backtest(read_records(spark, data_dir), as_of_years)


def _backtest_sql(as_of: int) -> str:
    tables = ("batting", "appearances", "halloffame")
    as_of_cte = shared_sql.players_cte(
        *(f"(FROM {table} WHERE yearid <= {as_of})" for table in tables)
    )
    eligibility_filter = (
        f"max_yearid < {as_of - 5} AND most_played_position IN {SEARCHED_POSITIONS}"
    )
    return f"""(
    WITH {as_of_cte}, {shared_sql.search(eligibility_filter)}
    SELECT {as_of} AS as_of, playerid, most_played_position, woba, percentage,
           (SELECT min(yearid) FROM halloffame h
            WHERE h.playerid = k.playerid AND h.inducted = 'Y' AND yearid > {as_of}
           ) AS inducted_later
    FROM candidates k)"""


CANDIDATE_BACKTEST_SQL = " UNION ALL ".join(
    _backtest_sql(year) for year in (1960, 1980, 2000)
)


def variant_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return players whose results differ between the main and player-category rules."""
    return comparisons.variant_disagreements(read_records(spark, data_dir))


VARIANT_DISAGREEMENTS_SQL = f"""
SELECT playerid,
       CASE WHEN v.woba IS NULL THEN 'only_main'
            WHEN m.woba IS NULL THEN 'only_variant'
            WHEN m.peers != upper(v.peers) THEN 'position'
            WHEN m.beaten * v.inductees != v.beaten * m.inductees THEN 'percentage'
       END AS difference,
       m.peers AS main_position, upper(v.peers) AS variant_position,
       m.percentage AS main_percentage, v.percentage AS variant_percentage
FROM (WITH {SEARCH_CTE} FROM candidates) m
FULL JOIN (WITH {_PLAYER_CATEGORY_SEARCH} FROM candidates) v USING (playerid)
WHERE difference IS NOT NULL
"""


def candidate_changes_after_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidates added, removed or rescored after applying batting updates."""
    updates = read_table(spark, data_dir, "batting_updates")
    return comparisons.candidate_changes_after_updates(
        read_records(spark, data_dir), updates
    )


_CHANGES = f"""
SELECT playerid,
       CASE WHEN o.woba IS NULL THEN 'added'
            WHEN c.woba IS NULL THEN 'removed'
            WHEN o.beaten * c.inductees != c.beaten * o.inductees THEN 'rescored' END AS outcome,
       coalesce(o.peers, c.peers) AS most_played_position, o.woba AS old_woba, c.woba AS new_woba,
       o.percentage AS old_percentage, c.percentage AS new_percentage
FROM (WITH {SEARCH_CTE} FROM candidates) o
FULL JOIN (
    WITH {shared_sql.players_cte("corrected")}, {shared_sql.search()} FROM candidates
) c USING (playerid)
WHERE outcome IS NOT NULL
"""

CANDIDATE_CHANGES_AFTER_UPDATES_SQL = f"WITH {CORRECTED_CTE} {_CHANGES}"


def candidate_changes_after_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidates added, removed or rescored after dropping invalid batting rows."""
    return comparisons.candidate_changes_after_validation(read_records(spark, data_dir))


CANDIDATE_CHANGES_AFTER_VALIDATION_SQL = f"""
WITH corrected AS (
    FROM batting
    WHERE h2b >= 0 AND h3b >= 0 AND hr >= 0 AND h BETWEEN h2b::BIGINT + h3b + hr AND ab
      AND coalesce(ibb, 0) BETWEEN 0 AND bb AND coalesce(hbp, 0) >= 0 AND coalesce(sf, 0) >= 0
) {_CHANGES}"""
