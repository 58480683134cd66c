"""Queries over raw text lines with mixed record types."""

from pyspark.sql import DataFrame, SparkSession

from cohortrank.operators.sizes import repartition_if_small
from cohortrank.plans.lines import format_candidates, build_players_from_lines
from cohortrank.plans.players import player_stats
from cohortrank.queries import shared_sql
from cohortrank.queries.shared_sql import (
    INDUCTED_FLAG,
    exact_quotient,
    is_integer,
    safe_divide,
)
from cohortrank.sources.stat_lines import split_records_and_rejects, tagged_records
from cohortrank.sources.tables import read_table, read_tables
from cohortrank.storage.warehouse import Warehouse

ROUTED_LINES = rf"""
    split AS (
        SELECT *, regexp_replace(line, '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g') AS bare,
               string_split(bare, ',') AS f,
               CASE len(f) WHEN 7 THEN f[2:7] ELSE [f[2]] || f[6:14] || [f[16]] END AS numbers
        FROM stat_lines
    ), routed AS (
        SELECT line_id, f, [TRY_CAST(x AS BIGINT) FOR x IN f] AS v,
               CASE WHEN starts_with(line, 'playerID') THEN 'header'
                    WHEN bare = '' THEN 'empty'
                    WHEN len(f) NOT IN (7, 22) THEN 'bad_shape'
                    WHEN false IN [{is_integer("x")} FOR x IN numbers] THEN 'bad_number'
                    WHEN len(f) = 7 THEN 'batting'
                    ELSE 'appearances' END AS route
        FROM split
    ), records AS (
        SELECT line_id, route AS record_type, f[1] AS playerid, v[2] AS yearid,
               v[3] AS ab, v[4] AS h, v[5] AS h2b, v[6] AS h3b, v[7] AS hr
        FROM routed WHERE route = 'batting'
        UNION ALL BY NAME
        SELECT line_id, route AS record_type, f[1] AS playerid, v[2] AS yearid,
               v[7] AS g_c, v[6] AS g_p, v[8] AS g_1b, v[9] AS g_2b, v[10] AS g_3b, v[11] AS g_ss,
               v[12] + v[13] + v[14] AS g_of, v[16] AS g_dh
        FROM routed WHERE route = 'appearances'
    )"""

_PLAYERS = f"""
    {ROUTED_LINES}, appeared AS (
        FROM records WHERE record_type = 'appearances'
    ), {shared_sql.positions("appeared", "g_of", shared_sql.TIE_BREAK_ORDER_OF_BEFORE_DH)}, years AS (
        SELECT playerid, yearid, sum(COLUMNS('^(ab|h|h2b|h3b|hr)$'))::BIGINT,
               0 AS bb, 0 AS ibb, 0 AS hbp, 0 AS sf
        FROM records WHERE record_type = 'batting' GROUP BY playerid, yearid
    ), {shared_sql.scored_cte("(FROM years WHERE ab != 0)")}, players AS (
        SELECT playerid, most_played_position, max_yearid, total_ab, {INDUCTED_FLAG} AS inducted,
               coalesce(top, 0) AS n, coalesce(bottom, 0) AS d,
               {safe_divide("n * 1000", "d * 1000")} AS woba, {exact_quotient("n", "d")} AS rate
        FROM (
            SELECT playerid, max(yearid) AS max_yearid, sum(ab)::BIGINT AS total_ab
            FROM years GROUP BY playerid
        )
        JOIN positions USING (playerid)
        LEFT JOIN (
            SELECT playerid, sum(n) AS top, sum(d) AS bottom FROM scored GROUP BY playerid
        ) USING (playerid)
    )"""


def _read_line_players(spark: SparkSession, data_dir: str) -> DataFrame:
    lines, *lookups = read_tables(
        spark, data_dir, "stat_lines", "halloffame", "woba_weights"
    )
    return build_players_from_lines(
        tagged_records(repartition_if_small(lines, "line_id")), *lookups
    )


def lines_tagged_records(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Parse lines into typed batting and appearances records, saving rejects to rejected_lines."""
    lines = repartition_if_small(read_table(spark, data_dir, "stat_lines"), "line_id")
    records, rejected = split_records_and_rejects(lines)
    (warehouse or Warehouse(spark)).save("rejected_lines", rejected)
    return records


LINES_TAGGED_RECORDS_SQL = f"WITH {ROUTED_LINES} SELECT * FROM records"


def lines_player_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stats from text lines for players with both batting and appearances records."""
    return player_stats(_read_line_players(spark, data_dir))


LINES_PLAYER_STATS_SQL = f"""
WITH {_PLAYERS}
SELECT playerid, most_played_position, max_yearid, woba, total_ab, inducted FROM players
"""


def hall_candidates_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the candidate search on raw lines and format each candidate as a line of text."""
    return format_candidates(_read_line_players(spark, data_dir))


def _half_even_sql(top: str, bottom: str, places: int) -> str:
    scaled = f"abs(({top}) * {10**places})::HUGEINT"
    divisor = f"greatest(abs({bottom}), 1)"
    quotient = f"({scaled} // {divisor})"
    twice_remainder = f"2 * ({scaled} % {divisor})"
    round_up = f"({twice_remainder} > {divisor} OR ({twice_remainder} = {divisor} AND {quotient} % 2 = 1))"
    signed = f"(sign({top}) * sign({bottom}) * ({quotient} + {round_up}::INT))"
    return f"({signed}::DECIMAL(20, 0) * {10**-places:.{places}f})::VARCHAR"


HALL_CANDIDATES_TEXT_LINES_SQL = f"""
WITH {_PLAYERS}, {shared_sql.search()}
SELECT playerid, most_played_position, woba, percentage,
       concat_ws(',', playerid, most_played_position, {_half_even_sql("n", "d", 6)},
                 {_half_even_sql("100 * beaten", "inductees", 2)}) AS line
FROM candidates
"""
