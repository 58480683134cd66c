"""Queries for regression, clustering, statistical analysis and record linkage."""

from pyspark.sql import DataFrame, SparkSession

from cohortrank.jobs.weights import store_completed_weights
from cohortrank.models import (
    duplicates,
    forecast,
    induction,
    leagues,
    profiles,
    run_weights,
    season_weights,
    significance,
    waiting,
)
from cohortrank.queries.candidates import HALL_CANDIDATES_SQL, hall_candidates
from cohortrank.queries.defaults import read_players
from cohortrank.queries.shared_sql import INDUCTEES, SCORED_CTE, SEARCH_CTE, rates_sql
from cohortrank.sources.tables import read_records, read_table, read_tables
from cohortrank.storage.warehouse import Warehouse


def similar_inductees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three nearest inductees by hitting profile for each long-career non-inductee."""
    return profiles.similar_inductees(
        *read_tables(spark, data_dir, "batting", "halloffame")
    )


def hitter_archetypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster players with long careers into five hitter archetypes."""
    return profiles.hitter_archetypes(read_table(spark, data_dir, "batting"))


def induction_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each long-career player's induction probability from past inductions."""
    return induction.induction_probability(read_records(spark, data_dir))


def next_season_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare regular players' seasons from 2017 on with forecasts from their prior seasons."""
    return forecast.next_season_forecast(
        *read_tables(spark, data_dir, "batting", "woba_weights")
    )


def fit_run_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the run values of the six wOBA events to each decade's team seasons."""
    return run_weights.fit_run_weights(read_table(spark, data_dir, "batting"))


def complete_season_weights(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Derive and store missing season weights, then recompute career wOBA for every player."""
    batting, weights = read_tables(spark, data_dir, "batting", "woba_weights")
    completed_weights = store_completed_weights(
        batting, weights, warehouse or Warehouse(spark)
    )
    return season_weights.careers_with_derived_seasons(batting, completed_weights)


def candidate_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test which candidates significantly exceed their threshold, adjusted for multiple testing."""
    return significance.candidate_significance(read_records(spark, data_dir))


def induction_waiting_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate induction probability by years since retirement, above and below each threshold."""
    ballots = read_table(spark, data_dir, "halloffame")
    return waiting.induction_waiting_times(read_players(spark, data_dir), ballots)


INDUCTION_WAITING_TIMES_SQL = f"""
WITH {SEARCH_CTE}, waits AS (
    SELECT most_played_position, rate > bar AS above_bar,
           greatest(coalesce(induction_year, (SELECT max(yearid) FROM halloffame)) - max_yearid, 0)
               AS wait_years,
           count(induction_year) AS inductees, count(*) - count(induction_year) AS still_waiting
    FROM players JOIN (SELECT peers, bar FROM bars) ON peers = most_played_position
    WHERE total_ab > 4000 GROUP BY ALL
), risks AS (
    SELECT *, (sum(inductees + still_waiting) OVER (
        PARTITION BY most_played_position, above_bar ORDER BY wait_years DESC))::BIGINT AS at_risk
    FROM waits
)
SELECT most_played_position, above_bar, wait_years, at_risk, inductees, still_waiting,
       1 - product(1 - inductees / at_risk) OVER (
           PARTITION BY most_played_position, above_bar ORDER BY wait_years) AS inducted_share
FROM risks
"""


def league_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each league's wOBA inflation factor from players who batted in multiple leagues."""
    return leagues.league_strength(
        *read_tables(spark, data_dir, "batting", "woba_weights")
    )


LEAGUE_STRENGTH_SQL = f"""
WITH RECURSIVE {SCORED_CTE}, cells AS (
    SELECT playerid, lgid, n::DOUBLE AS n, d FROM ({rates_sql("playerid, lgid")})
    WHERE lgid IS NOT NULL AND playerid != 'unknown00' AND n > 0 AND d > 0
), factors AS (
    SELECT DISTINCT 0 AS step, lgid, 1::DOUBLE AS factor FROM cells
    UNION ALL
    SELECT step + 1, lgid, sum(n) / sum(d * ability)
    FROM (
        SELECT *, sum(n) OVER player / sum(d * factor) OVER player AS ability
        FROM cells JOIN factors USING (lgid) WHERE step < 20
        WINDOW player AS (PARTITION BY playerid)
    ) GROUP BY step, lgid
)
SELECT lgid, count(*) AS players, sum(d)::BIGINT AS denominator,
       factor * sum(sum(d)) OVER () / sum(sum(d) * factor) OVER () AS factor
FROM cells JOIN factors USING (lgid) WHERE step = 20 GROUP BY lgid, factors.factor
"""


def duplicate_career_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of player IDs whose records belong to the same career."""
    tables = read_tables(spark, data_dir, "batting", "halloffame")
    return duplicates.find_duplicate_careers(*tables)


DUPLICATE_CAREER_GROUPS_SQL = f"""
WITH RECURSIVE stints AS (
    SELECT DISTINCT playerid, yearid, teamid, g, ab, r, h, h2b, h3b, hr, bb
    FROM batting WHERE ab >= 100 AND playerid != 'unknown00'
), links AS (
    SELECT DISTINCT a.playerid, b.playerid AS other
    FROM stints a JOIN stints b USING (yearid, teamid, g, ab, r, h, h2b, h3b, hr, bb)
    WHERE a.playerid != b.playerid
), reached AS (
    SELECT playerid, other FROM links
    UNION
    SELECT reached.playerid, links.other FROM reached JOIN links ON links.playerid = reached.other
)
SELECT playerid, min(other) AS group_id, count(*) AS group_size,
       bool_or(other IN {INDUCTEES}) AS group_inducted
FROM reached GROUP BY playerid
"""


def vetted_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidates, flagging careers duplicated under another ID, inducted or not."""
    duplicate_groups = duplicate_career_groups(spark, data_dir)
    return duplicates.flag_duplicate_candidates(
        hall_candidates(spark, data_dir), duplicate_groups
    )


VETTED_CANDIDATES_SQL = f"""
SELECT c.*, group_id,
       CASE group_inducted WHEN true THEN 'inducted_alias' WHEN false THEN 'shared_career'
            ELSE 'sole_id' END AS verdict
FROM ({HALL_CANDIDATES_SQL}) c LEFT JOIN ({DUPLICATE_CAREER_GROUPS_SQL}) USING (playerid)
"""
