"""Queries for games played by fielding position."""

from pyspark.sql import DataFrame, SparkSession

from cohortrank.plans import positions
from cohortrank.queries import shared_sql
from cohortrank.sources.tables import read_table, table_path


def primary_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's games per position and most played position."""
    return positions.primary_position(read_table(spark, data_dir, "appearances"))


PRIMARY_POSITION_SQL = f"""
WITH {shared_sql.positions()}
SELECT playerid,
       max(games) FILTER (label = 'C') AS total_g_c, max(games) FILTER (label = 'P') AS total_g_p,
       max(games) FILTER (label = '1B') AS total_g_1b,
       max(games) FILTER (label = '2B') AS total_g_2b,
       max(games) FILTER (label = '3B') AS total_g_3b,
       max(games) FILTER (label = 'SS') AS total_g_ss,
       max(games) FILTER (label = 'DH') AS total_g_dh,
       max(games) FILTER (label = 'OF') AS total_g_of,
       max(label) FILTER (place = 1) AS most_played_position
FROM games GROUP BY playerid
"""


def appearance_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return career totals for every position column present in the appearances files."""
    # Infer the schema from the files so that newly added columns are summed too.
    return positions.appearance_totals(
        spark.read.parquet(table_path(data_dir, "appearances"))
    )


APPEARANCE_TOTALS_SQL = """
SELECT playerid, max(yearid) AS yearid,
       coalesce(sum(COLUMNS('^g_(p|c|1b|2b|3b|ss|lf|cf|rf|of|dh)$')), 0)::BIGINT
FROM appearances GROUP BY playerid
"""


def position_games_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per player and position played, with its share of games and its rank."""
    return positions.position_games_long(read_table(spark, data_dir, "appearances"))


POSITION_GAMES_LONG_SQL = f"""
WITH {shared_sql.positions()}
SELECT playerid, label AS position_code, games,
       100 * games / sum(games) OVER (PARTITION BY playerid) AS share_pct, place::INT AS place
FROM games WHERE games > 0
"""


def position_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between primary positions in consecutive seasons."""
    return positions.position_transitions(read_table(spark, data_dir, "appearances"))


POSITION_TRANSITIONS_SQL = f"""
WITH {shared_sql.positions(key="playerid, yearid")}
SELECT a.most_played_position AS from_position, b.most_played_position AS to_position,
       count(*) AS transitions, count(DISTINCT a.playerid) AS players,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY a.most_played_position) AS share_pct
FROM positions a JOIN positions b ON b.playerid = a.playerid AND b.yearid = a.yearid + 1
WHERE a.games > 0 AND b.games > 0
GROUP BY a.most_played_position, b.most_played_position
"""
