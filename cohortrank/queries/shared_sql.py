"""Common table expressions (CTEs) and SQL helpers shared by the DuckDB queries."""

SEARCHED_POSITIONS = "('C', 'OF', '1B', '2B', '3B', 'SS')"
TIE_BREAK_ORDER = ("C", "P", "1B", "2B", "3B", "SS", "DH", "OF")
TIE_BREAK_ORDER_OF_BEFORE_DH = ("C", "P", "1B", "2B", "3B", "SS", "OF", "DH")
OUTFIELD_GAMES_SUM = "coalesce(g_lf, 0)::BIGINT + coalesce(g_cf, 0) + coalesce(g_rf, 0)"

INDUCTEES = "(SELECT playerid FROM halloffame WHERE inducted = 'Y')"
INDUCTED_FLAG = f"CASE WHEN playerid IN {INDUCTEES} THEN 'Y' ELSE 'N' END"


def safe_divide(numerator: str, denominator: str) -> str:
    """Build a double-precision division that returns 0 when the denominator is 0."""
    return f"CASE WHEN {denominator} = 0 THEN 0 ELSE ({numerator})::DOUBLE / ({denominator}) END"


def exact_quotient(numerator: str, denominator: str) -> str:
    """Build a fixed-point quotient (an integer scaled by 10**24) for comparing fractions."""
    return f"coalesce((({numerator}) * 100000)::HUGEINT * {10**19} // nullif({denominator}, 0), 0)"


def is_integer(expr: str) -> str:
    """Build a predicate matching an optional minus sign followed by one to nine ASCII digits."""
    return f"regexp_full_match({expr}, '-?[0-9]{{1,9}}')"


def lenient_int(expr: str) -> str:
    """Build a string-to-integer cast that returns 0 for null or invalid input."""
    return f"CASE WHEN {is_integer(expr)} THEN {expr}::BIGINT ELSE 0 END"


def scored_cte(batting_table: str = "batting", decimals: int = 3) -> str:
    """Build the ``scored`` CTE: batting joined to weights, with raw and zero-filled wOBA terms."""
    return f"""
    scored AS (
        SELECT b.*, w.woba AS average, w.wobascale,
               wbb::DECIMAL(9, {decimals}) * (bb::BIGINT - coalesce(ibb, 0))
                   + whbp::DECIMAL(9, {decimals}) * coalesce(hbp, 0)::BIGINT
                   + w1b::DECIMAL(9, {decimals}) * (h::BIGINT - h2b - h3b - hr)
                   + w2b::DECIMAL(9, {decimals}) * h2b::BIGINT
                   + w3b::DECIMAL(9, {decimals}) * h3b::BIGINT
                   + whr::DECIMAL(9, {decimals}) * hr::BIGINT AS row_n,
               ab::BIGINT + bb - coalesce(ibb, 0) + coalesce(hbp, 0) + coalesce(sf, 0) AS row_d,
               coalesce(row_n, 0) AS n,
               coalesce(row_d, 0) AS d
        FROM {batting_table} b JOIN woba_weights w ON w.yearid = b.yearid
    )"""


def rates_sql(key: str) -> str:
    """Build a query that aggregates ``scored`` into totals and wOBA by ``key``."""
    return f"""
        SELECT {key}, sum(n) AS n, sum(d)::BIGINT AS d, count(*) AS row_count,
               {safe_divide("sum(n) * 1000", "sum(d) * 1000")} AS woba,
               {exact_quotient("sum(n)", "sum(d)")} AS rate,
               sum(coalesce(ab, 0))::BIGINT AS total_ab, max(yearid) AS max_yearid
        FROM scored GROUP BY {key}"""


def positions(
    appearances_table: str = "appearances",
    outfield: str = OUTFIELD_GAMES_SUM,
    tie_order: tuple[str, ...] = TIE_BREAK_ORDER,
    key: str = "playerid",
) -> str:
    """Build the ``games`` (per key and position) and ``positions`` (most played per key) CTEs."""
    games_exprs = {
        label: outfield if label == "OF" else f"g_{label.lower()}"
        for label in tie_order
    }
    totals_sql = " UNION ALL ".join(
        f"SELECT {key}, '{label}' AS label, {tie_rank} AS tie,"
        f" coalesce(sum({games_expr}), 0)::BIGINT AS games"
        f" FROM {appearances_table} GROUP BY {key}"
        for tie_rank, (label, games_expr) in enumerate(games_exprs.items())
    )
    return f"""
    games AS (
        SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY games DESC, tie) AS place
        FROM ({totals_sql})
    ), positions AS (
        SELECT {key}, label AS most_played_position, games FROM games WHERE place = 1
    )"""


def players_cte(
    batting_table: str = "batting",
    appearances_table: str = "appearances",
    ballots_table: str = "halloffame",
    decimals: int = 3,
) -> str:
    """Build the ``players`` CTE: career stats with primary position and induction status."""
    return f"""
    {scored_cte(batting_table, decimals)}, {positions(appearances_table)}, players AS (
        SELECT *, CASE WHEN induction_year IS NULL THEN 'N' ELSE 'Y' END AS inducted
        FROM ({rates_sql("playerid")})
        JOIN positions USING (playerid)
        LEFT JOIN (
            SELECT playerid, min(yearid) AS induction_year
            FROM {ballots_table} WHERE inducted = 'Y' GROUP BY playerid
        ) USING (playerid)
    )"""


def search(
    player_filter: str = f"max_yearid < 2017 AND most_played_position IN {SEARCHED_POSITIONS}",
    cohort_filter: str = "inducted = 'Y'",
    peers: str = "most_played_position",
) -> str:
    """Build the ``cohort``, ``bars`` (thresholds) and ``candidates`` CTEs from ``players``."""
    return f"""
    kept AS (
        SELECT *, {peers} AS peers FROM players WHERE {player_filter}
    ), cohort AS (
        SELECT *, row_number() OVER (PARTITION BY peers ORDER BY rate, playerid) AS place,
               count(*) OVER (PARTITION BY peers) AS inductees
        FROM kept WHERE {cohort_filter}
    ), bars AS (
        SELECT peers, inductees, woba AS threshold, rate AS bar
        FROM cohort WHERE place = ceil(inductees / 4)
    ), candidates AS (
        SELECT *, 100 * beaten / inductees AS percentage
        FROM (
            SELECT k.*, inductees, threshold,
                   (SELECT count(*) FROM cohort c WHERE c.peers = k.peers AND c.rate < k.rate)
                       AS beaten
            FROM kept k JOIN bars USING (peers)
            WHERE inducted = 'N' AND total_ab > 4000 AND rate > bar
        )
    )"""


SCORED_CTE = scored_cte()
CAREERS_CTE = f"{SCORED_CTE}, careers AS ({rates_sql('playerid')})"
SEASONS_CTE = f"{SCORED_CTE}, seasons AS ({rates_sql('playerid, yearid')})"
PLAYERS_CTE = players_cte()
SEARCH_CTE = f"{PLAYERS_CTE}, {search()}"

LATEST_CHANGES_CTE = """
    winners AS (
        SELECT *, count(*) OVER (PARTITION BY playerid, yearid, stint, teamid) AS changes
        FROM (SELECT DISTINCT * FROM batting_updates)
        QUALIFY row_number() OVER (
            PARTITION BY playerid, yearid, stint, teamid ORDER BY issued_at DESC, update_id DESC
        ) = 1
    )"""
CORRECTED_CTE = f"""
    {LATEST_CHANGES_CTE}, corrected AS (
        SELECT * FROM batting b
        WHERE NOT EXISTS (
            SELECT 1 FROM winners w
            WHERE w.playerid = b.playerid AND w.yearid = b.yearid
              AND w.stint IS NOT DISTINCT FROM b.stint AND w.teamid IS NOT DISTINCT FROM b.teamid
        )
        UNION ALL BY NAME
        SELECT * EXCLUDE (update_id, issued_at, received_at, op, changes)
        FROM winners WHERE op != 'delete'
    )"""
