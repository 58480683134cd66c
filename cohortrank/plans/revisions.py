"""Versioned career history (SCD Type 2) built from the corrections feed.

Careers are computed incrementally rather than rebuilt for each day. Each change becomes a delta
from its stint's previous version, and deltas are summed by player, season and day before the
career windows run. Window partition size therefore depends on the number of seasons and days, not
on how many stints or changes a player has.
"""

from pyspark.sql import DataFrame

from cohortrank.functions import woba
from cohortrank.functions.columns import named_columns, total
from cohortrank.operators.joins import join_lookup
from cohortrank.plans.careers import weights_in_points, with_rates
from cohortrank.plans.corrections import get_latest_changes
from cohortrank.sources.schemas import STINT_KEY

# A batting row's contribution to each career sum.
_SUMS = {
    "points": woba.ROW_POINTS,
    "fine": woba.ROW_FINE,
    "denominator": woba.ROW_DENOMINATOR,
    "total_ab": "ab",
    "counted": "1",
}

# The initial state has a null day, which sorts first.
_PLAYER_DAY_WINDOW = "OVER (PARTITION BY playerid ORDER BY day)"


def career_versions(
    batting: DataFrame, changes: DataFrame, weights: DataFrame
) -> DataFrame:
    """Return each player's initial career as ``version_no`` 0, plus a version per day it changed.

    A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive); null is unbounded.
    Its ``woba``, ``total_ab`` and ``max_yearid`` are null while the player has no contributing rows.
    """
    season_deltas = _compute_career_deltas(batting, changes, weights).groupBy(
        "playerid", "yearid", "day"
    )
    season_deltas = season_deltas.agg(
        *named_columns(**{name: total(name) for name in _SUMS})
    ).repartition("playerid")
    season_window = "OVER (PARTITION BY playerid, yearid ORDER BY day)"
    interval_end = f"lead(day) {season_window}"
    # The date interval during which a season has contributing rows.
    interval = f"IF(sum(counted) {season_window} > 0, struct(yearid, {interval_end} AS until), NULL)"
    daily_deltas = season_deltas.select("*", *named_columns(spell=interval)).groupBy(
        "playerid", "day"
    )
    daily_deltas = daily_deltas.agg(
        *named_columns(
            **{name: total(name) for name in _SUMS}, spells="collect_list(spell)"
        )
    )

    running_totals = {name: f"sum({name}) {_PLAYER_DAY_WINDOW}" for name in _SUMS}
    states = daily_deltas.select(
        "playerid",
        "day",
        *named_columns(
            **running_totals,
            spells=f"flatten(collect_list(spells) {_PLAYER_DAY_WINDOW})",
        ),
    )
    active_intervals = "filter(spells, each -> coalesce(day < each.until, true))"
    state_fields = f"rate, total_ab, array_max({active_intervals}.yearid) AS max_yearid"
    state = named_columns(state=f"IF(counted > 0, struct({state_fields}), NULL)")
    states = with_rates(states).select("*", *state)
    is_new = f"day IS NULL OR NOT state <=> lag(state) {_PLAYER_DAY_WINDOW}"
    version_cols = named_columns(
        version_no=f"row_number() {_PLAYER_DAY_WINDOW} - 1",
        valid_from="day",
        valid_to=f"lead(day) {_PLAYER_DAY_WINDOW}",
        woba="IF(counted > 0, woba, NULL)",
        total_ab="state.total_ab",
        max_yearid="state.max_yearid",
    )
    return (
        states.select("*", *named_columns(is_new=is_new))
        .filter("is_new")
        .select("playerid", *version_cols)
    )


def _compute_career_deltas(
    batting: DataFrame, changes: DataFrame, weights: DataFrame
) -> DataFrame:
    """Return each batting row's initial career contribution and the daily deltas from changes."""
    initial = _compute_row_contributions(
        batting.selectExpr("*", "DATE(NULL) AS day"), weights, exists="true"
    )
    daily_changes = get_latest_changes(
        changes.selectExpr("*", "DATE(issued_at) AS day"), "day"
    )
    changed_keys = changes.select(*STINT_KEY).distinct()
    superseded = join_lookup(
        initial, changed_keys, STINT_KEY, "left_semi", few_match=True
    )
    superseded = superseded.groupBy(*STINT_KEY, "day").agg(
        *named_columns(**{n: total(n) for n in _SUMS})
    )

    stint_window = f"OVER (PARTITION BY {', '.join(STINT_KEY)} ORDER BY day)"
    delta_cols = named_columns(
        **{name: f"{name} - lag({name}, 1, 0) {stint_window}" for name in _SUMS}
    )
    versions = superseded.unionByName(
        _compute_row_contributions(daily_changes, weights, exists="op != 'delete'")
    )
    corrections = versions.select(*STINT_KEY, "day", *delta_cols).filter(
        "day IS NOT NULL"
    )
    # Key-only rows provide an initial state for players who appear only in the change feed.
    return initial.unionByName(corrections).unionByName(
        changed_keys, allowMissingColumns=True
    )


def _compute_row_contributions(
    df: DataFrame, weights: DataFrame, exists: str
) -> DataFrame:
    """Return each row's career contributions, or zeros if ``exists`` is false or weights are missing."""
    is_included = f"{exists} AND whr IS NOT NULL"
    contributions = {
        name: f"IF({is_included}, coalesce({sql}, 0L), 0L)"
        for name, sql in _SUMS.items()
    }
    weighted = df.join(weights_in_points(weights), "yearid", "left")
    return weighted.select(*STINT_KEY, "day", *named_columns(**contributions))
