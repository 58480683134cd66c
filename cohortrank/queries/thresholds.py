"""Queries for position thresholds and career wOBA distributions."""

from pyspark.sql import DataFrame, SparkSession

from cohortrank.plans import distributions, thresholds
from cohortrank.queries.defaults import read_players
from cohortrank.queries.shared_sql import PLAYERS_CTE, SEARCH_CTE


def position_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and 25th-percentile career wOBA of retired inductees per position."""
    return thresholds.position_thresholds(read_players(spark, data_dir))


POSITION_THRESHOLDS_SQL = f"""
WITH {SEARCH_CTE} SELECT peers AS most_played_position, inductees, threshold FROM bars
"""


def inductee_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each position's inductees by career wOBA, flagging the one who sets the threshold."""
    return thresholds.rank_inductees(read_players(spark, data_dir))


INDUCTEE_LADDER_SQL = f"""
WITH {SEARCH_CTE}
SELECT most_played_position, place, playerid, woba, place = ceil(inductees / 4) AS sets_threshold
FROM cohort
"""


def thresholds_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each position's threshold as of each induction year."""
    return thresholds.thresholds_by_year(read_players(spark, data_dir))


THRESHOLDS_BY_YEAR_SQL = f"""
WITH {SEARCH_CTE}, years AS (SELECT peers, induction_year, count(*) AS joined FROM cohort GROUP BY ALL)
SELECT y.peers AS most_played_position, y.induction_year, joined, count(*) AS inductees,
       list(woba ORDER BY rate)[ceil(count(*) / 4)::BIGINT] AS threshold
FROM years y JOIN cohort c ON c.peers = y.peers AND c.induction_year <= y.induction_year
GROUP BY y.peers, y.induction_year, joined
"""


def threshold_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each position's threshold with a 90% bootstrap confidence interval."""
    return thresholds.threshold_confidence(read_players(spark, data_dir))


def induction_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate inducting the top half of the candidates each round until none remain."""
    return thresholds.simulate_induction_rounds(read_players(spark, data_dir))


INDUCTION_ROUNDS_SQL = f"""
WITH RECURSIVE start AS (
    WITH {SEARCH_CTE}
    SELECT peers, list(struct_pack(rate, woba) ORDER BY rate) FILTER (inducted = 'Y') AS hall,
           coalesce(list(struct_pack(rate, woba) ORDER BY rate DESC)
                    FILTER (inducted = 'N' AND total_ab > 4000), []) AS waiting
    FROM kept GROUP BY peers HAVING bool_or(inducted = 'Y')
), history AS (
    SELECT peers, 0 AS round_no, hall, waiting, 0::DOUBLE AS threshold, 0::BIGINT AS candidates
    FROM start
    UNION ALL
    SELECT peers, round_no + 1, grown, rest, bar.woba, len([w FOR w IN rest IF w.rate > bar.rate])
    FROM (
        SELECT peers, round_no, (candidates + 1) // 2 AS admitted,
               list_sort(hall || waiting[:admitted]) AS grown, waiting[admitted + 1:] AS rest,
               grown[ceil(len(grown) / 4)::BIGINT] AS bar
        FROM history WHERE round_no = 0 OR candidates > 0
    )
)
SELECT peers AS most_played_position, round_no, len(hall) AS inductees, threshold, candidates,
       (candidates + 1) // 2 AS admitted
FROM history WHERE round_no > 0
"""


def woba_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count players in career wOBA bins of width 0.01, by position and induction status."""
    return distributions.woba_histogram(read_players(spark, data_dir))


WOBA_HISTOGRAM_SQL = f"""
WITH {PLAYERS_CTE}
SELECT most_played_position, inducted, least(greatest(rate // {10**22}, 0), 60)::INT AS bin,
       count(*) AS players, count(*) FILTER (total_ab > 4000) AS long_careers
FROM players GROUP BY ALL
"""


def approx_position_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate career wOBA percentiles by position for inductees and non-inductees."""
    return distributions.approx_position_quantiles(read_players(spark, data_dir))


def approx_percentage_beaten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each player's career wOBA percentile rank within their position."""
    return distributions.approx_percentage_beaten(read_players(spark, data_dir))
