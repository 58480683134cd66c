"""Incremental batch and streaming updates to stored tables.

Each query stores its tables under ``folder``. Rerunning with the same folder resumes from the
saved state, so a stream reads only the files added to its source table since the last run.
"""

from collections.abc import Sequence
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession

from cohortrank.jobs.history import CareerHistory
from cohortrank.jobs.stores import BattingStore, CareerStore
from cohortrank.queries import shared_sql
from cohortrank.queries.lines import ROUTED_LINES
from cohortrank.queries.shared_sql import (
    CAREERS_CTE,
    CORRECTED_CTE,
    SEARCH_CTE,
    LATEST_CHANGES_CTE,
    safe_divide,
)
from cohortrank.sources.schemas import TABLE_SCHEMAS
from cohortrank.sources.tables import read_records, read_table, read_tables, table_path
from cohortrank.storage.workspace import new_folder_path
from cohortrank.streaming import aggregates
from cohortrank.streaming.ballots import CandidateStream
from cohortrank.streaming.base import read_file_stream
from cohortrank.streaming.lines import LineIngest


def _read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_file_stream(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def batting_upsert(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Initialize the batting store, merge the change feed into it, and return the merged table."""
    store = BattingStore(spark, folder or new_folder_path(spark, "batting"))
    store.initialize(read_table(spark, data_dir, "batting"))
    store.merge(read_table(spark, data_dir, "batting_updates"))
    return store.read()


BATTING_UPSERT_SQL = f"WITH {CORRECTED_CTE} SELECT * FROM corrected"


def career_refresh_new_seasons(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    delivery_starts: Sequence[int] = (2017, 2021),
) -> DataFrame:
    """Initialize career stats from the early seasons, then add each later batch incrementally."""
    batting, weights = read_tables(spark, data_dir, "batting", "woba_weights")
    store = CareerStore(spark, folder or new_folder_path(spark, "careers"))
    start_years = sorted(delivery_starts)
    store.initialize(batting.filter(f"yearid < {start_years[0]:d}"), weights)
    for start, end in zip_longest(start_years, start_years[1:]):
        season_filter = f"yearid >= {start:d}" + (
            "" if end is None else f" AND yearid < {end:d}"
        )
        store.add(f"from-{start}", batting.filter(season_filter), weights)
    return store.read()


CAREER_REFRESH_NEW_SEASONS_SQL = f"""
WITH {CAREERS_CTE}, early AS (
    SELECT playerid, {safe_divide("sum(n)", "sum(d)")} AS woba_before
    FROM scored WHERE yearid < 2017 GROUP BY playerid
)
SELECT playerid, woba_before, woba, total_ab, max_yearid
FROM careers LEFT JOIN early USING (playerid)
"""


def career_revision_history(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Build and store the SCD Type 2 history of career stats from the change feed."""
    batting, weights = read_tables(spark, data_dir, "batting", "woba_weights")
    history = CareerHistory(
        batting, weights, folder or new_folder_path(spark, "history")
    )
    history.apply(read_table(spark, data_dir, "batting_updates"))
    return history.read()


CAREER_REVISION_HISTORY_SQL = f"""
WITH days AS (
    SELECT playerid, DATE '-infinity' AS day FROM batting
    UNION SELECT playerid, unnest([DATE '-infinity', issued_at::DATE]) FROM batting_updates
), winners AS (
    SELECT * FROM days JOIN batting_updates USING (playerid) WHERE issued_at::DATE <= day
    QUALIFY row_number() OVER (
        PARTITION BY day, playerid, yearid, stint, teamid ORDER BY issued_at DESC, update_id DESC
    ) = 1
), merged AS (
    SELECT * FROM (FROM days JOIN batting USING (playerid)) b
    WHERE NOT EXISTS (
        SELECT 1 FROM winners w
        WHERE w.day = b.day AND w.playerid = b.playerid AND w.yearid = b.yearid
          AND w.stint IS NOT DISTINCT FROM b.stint AND w.teamid IS NOT DISTINCT FROM b.teamid
    )
    UNION ALL BY NAME
    SELECT * FROM winners WHERE op != 'delete'
), {shared_sql.scored_cte("merged")}, versions AS (
    SELECT *, (rate, total_ab, max_yearid) AS state
    FROM days LEFT JOIN ({shared_sql.rates_sql("playerid, day")}) USING (playerid, day)
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY playerid ORDER BY day)
)
SELECT playerid, (row_number() OVER career - 1)::INT AS version_no,
       nullif(day, DATE '-infinity') AS valid_from, lead(day) OVER career AS valid_to,
       woba, total_ab, max_yearid
FROM versions WINDOW career AS (PARTITION BY playerid ORDER BY day)
"""


def stream_career_woba(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Incrementally update each player's career wOBA from a stream of batting files."""
    return aggregates.career_woba_stream(
        _read_table_stream(spark, data_dir, "batting"),
        read_table(spark, data_dir, "woba_weights"),
        folder or new_folder_path(spark, "career-woba"),
    ).catch_up()


STREAM_CAREER_WOBA_SQL = f"""
WITH {CAREERS_CTE} SELECT playerid, woba, total_ab, max_yearid, row_count AS batting_rows FROM careers
"""


def stream_primary_position(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Incrementally update each player's primary position from a stream of appearances files."""
    return aggregates.primary_position_stream(
        _read_table_stream(spark, data_dir, "appearances"),
        folder or new_folder_path(spark, "positions"),
    ).catch_up()


STREAM_PRIMARY_POSITION_SQL = f"""
WITH {shared_sql.positions()}
SELECT playerid, most_played_position, games AS position_games, max(yearid) AS last_year
FROM positions JOIN appearances USING (playerid) GROUP BY ALL
"""


def stream_ballot_candidates(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Update the candidates and their position thresholds from a stream of ballot files."""
    ballots = _read_table_stream(spark, data_dir, "halloffame")
    records = read_records(spark, data_dir)._replace(ballots=ballots)
    return CandidateStream(
        records, folder or new_folder_path(spark, "candidates")
    ).catch_up()


STREAM_BALLOT_CANDIDATES_SQL = f"""
WITH {SEARCH_CTE} SELECT playerid, most_played_position, woba, threshold, percentage FROM candidates
"""


def stream_lines_ingest(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Route incoming text lines to their tables or to quarantine, and count them by route."""
    lines = _read_table_stream(spark, data_dir, "stat_lines")
    return LineIngest(lines, folder or new_folder_path(spark, "lines")).catch_up()


STREAM_LINES_INGEST_SQL = f"""
WITH {ROUTED_LINES}
SELECT route, yearid, count(*) AS line_count,
       sum(coalesce(ab, g_c + g_p + g_1b + g_2b + g_3b + g_ss + g_of + g_dh, 0))::BIGINT AS volume
FROM routed LEFT JOIN records USING (line_id) GROUP BY route, yearid
"""


def stream_batting_latest(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the latest version of each corrected stint, handling late and duplicate events."""
    return aggregates.latest_change_stream(
        _read_table_stream(spark, data_dir, "batting_updates"),
        folder or new_folder_path(spark, "changes"),
    ).catch_up()


STREAM_BATTING_LATEST_SQL = f"""
WITH {LATEST_CHANGES_CTE}
SELECT * EXCLUDE (update_id, issued_at, received_at, op, changes), update_id, op, changes
FROM winners
"""


def stream_update_activity(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Count total and late-arriving changes by issue date and operation."""
    return aggregates.update_activity_stream(
        _read_table_stream(spark, data_dir, "batting_updates"),
        folder or new_folder_path(spark, "activity"),
    ).catch_up()


STREAM_UPDATE_ACTIVITY_SQL = """
SELECT issued_at::DATE AS issue_date, op, count(*) AS changes,
       count(*) FILTER (received_at > issued_at + INTERVAL 1 HOUR) AS late_changes,
       floor(max(epoch_us(received_at) - epoch_us(issued_at)) / 1e6)::BIGINT AS max_delay_seconds,
       min(yearid) AS oldest_season
FROM (SELECT DISTINCT * FROM batting_updates) GROUP BY ALL
"""
