"""Season-level stats and derived aggregates for players, teams and leagues.

Stints are first aggregated to one row per player and season. A window over a player's career then
contains at most one row per calendar year, regardless of the number of batting rows.
"""

from pyspark.sql import DataFrame

from cohortrank.functions import woba
from cohortrank.functions.columns import named_columns, total, yes_no
from cohortrank.functions.ratios import register_sql_functions
from cohortrank.operators.joins import join_lookup, join_aggregates, bloom_prefilter
from cohortrank.plans.ballots import flag_inductees, aggregate_inductions
from cohortrank.plans.careers import score_rows, with_fractional_points, with_rates
from cohortrank.rules import MAIN_RULES
from cohortrank.storage.workspace import checkpoint

_CAREER_WINDOW = "PARTITION BY playerid ORDER BY yearid"


def season_sums(
    batting: DataFrame, weights: DataFrame, *within: str, **extra_aggregates: str
) -> DataFrame:
    """Aggregate ``stints``, ``total_ab`` and ``woba.RATE_SUMS`` by player, season and ``within``.

    Any ``extra_aggregates`` are computed over the same scored rows.
    """
    aggregates = named_columns(
        stints="count(*)", total_ab=total("ab"), **woba.RATE_SUMS, **extra_aggregates
    )
    return (
        score_rows(batting, weights)
        .groupBy("playerid", "yearid", *within)
        .agg(*aggregates)
    )


def season_woba(batting: DataFrame, weights: DataFrame) -> DataFrame:
    """Compute wOBA per player and season. Numerators and denominators sum to the career totals."""
    return with_fractional_points(season_sums(batting, weights)).selectExpr(
        *("playerid", "yearid", "stints", "total_ab"),
        f"{woba.NUMERATOR} AS numerator",
        "denominator",
        f"{woba.WOBA} AS woba",
    )


def find_peak_periods(
    batting: DataFrame, weights: DataFrame, years: int = 5, min_denominator: int = 1500
) -> DataFrame:
    """Return each player's highest-wOBA period of calendar years, breaking ties by earliest start."""
    period_window = (
        f"OVER ({_CAREER_WINDOW} RANGE BETWEEN CURRENT ROW AND {years - 1:d} FOLLOWING)"
    )
    periods = season_sums(batting, weights).selectExpr(
        "playerid",
        "yearid AS start_year",
        f"count(*) {period_window} AS seasons",
        *(f"sum({name}) {period_window} AS {name}" for name in woba.RATE_SUMS),
    )
    rank_window = "PARTITION BY playerid ORDER BY rate DESC, start_year"
    return (
        with_rates(periods.filter(f"denominator >= {min_denominator:d}"))
        .selectExpr("*", f"row_number() OVER ({rank_window}) AS place")
        .filter("place = 1")
        .select(
            "playerid",
            "start_year",
            "seasons",
            "denominator",
            *named_columns(peak_woba="woba"),
        )
    )


def career_trajectory(
    batting: DataFrame, weights: DataFrame, min_at_bats: int = MAIN_RULES.min_at_bats
) -> DataFrame:
    """Compute cumulative at-bats and wOBA by season, flagging the first to exceed ``min_at_bats``."""
    cumulative_window = f"OVER ({_CAREER_WINDOW} ROWS UNBOUNDED PRECEDING)"
    exceeds_minimum = f"career_ab > {min_at_bats:d}"
    running_totals = season_sums(batting, weights).selectExpr(
        "playerid",
        "yearid",
        f"row_number() {cumulative_window} AS season_no",
        f"sum(total_ab) {cumulative_window} AS career_ab",
        *(f"sum({name}) {cumulative_window} AS {name}" for name in woba.RATE_SUMS),
    )
    return with_fractional_points(running_totals).selectExpr(
        *("playerid", "yearid", "season_no", "career_ab"),
        f"{woba.WOBA} AS career_woba",
        f"{exceeds_minimum} AND count_if({exceeds_minimum}) {cumulative_window} = 1 AS passed_minimum",
    )


def season_leaders(
    batting: DataFrame,
    ballots: DataFrame,
    weights: DataFrame,
    top_n: int = 10,
    min_denominator: int = 400,
) -> DataFrame:
    """Return each season's top hitters by wOBA. Tied players share a rank and are all included.

    The top rates come from each season's first ``top_n`` rows, which Spark selects per partition
    before the shuffle. These rates are then joined back to the players, so a large group of ties
    is never collected in a single task.
    """
    eligible_seasons = season_sums(batting, weights).filter(
        f"denominator >= {min_denominator:d}"
    )
    season_rates = checkpoint(
        with_rates(eligible_seasons).select(
            "yearid", "playerid", "denominator", "woba", "rate"
        )
    )
    rank_window = "OVER (PARTITION BY yearid ORDER BY rate DESC)"
    top_rates = (
        season_rates.selectExpr(
            "yearid", "rate", f"row_number() {rank_window} AS row_no"
        )
        .filter(f"row_no <= {top_n:d}")
        .groupBy("yearid", "rate")
        .agg(*named_columns(place="min(row_no)"))
    )
    leaders = flag_inductees(
        join_lookup(season_rates, top_rates, ["yearid", "rate"]), ballots
    )
    inducted = named_columns(inducted=yes_no("is_inducted"))
    return leaders.select(
        "yearid", "playerid", "place", "denominator", "woba", *inducted
    )


def league_season_totals(batting: DataFrame, weights: DataFrame) -> DataFrame:
    """Compute player counts and observed wOBA by season and league, by season, and overall."""
    # A rollup duplicates its input for each grain, so pre-aggregate by season and league.
    stints = score_rows(batting, weights)
    leagues = stints.groupBy("yearid", "lgid").agg(*named_columns(**woba.RATE_SUMS))
    leagues = leagues.unionByName(_player_counts(stints), allowMissingColumns=True)
    grain_index = "1 + grouping(yearid) + grouping(lgid)"
    player_counts = ", ".join(map(total, ("in_league", "new_in_season", "debuts")))
    aggregates = named_columns(
        grain=f"element_at(array('league', 'season', 'all'), {grain_index})",
        players=f"element_at(array({player_counts}), {grain_index})",
        **woba.RATE_SUMS,
    )
    totals = with_fractional_points(leagues.rollup("yearid", "lgid").agg(*aggregates))
    rate = named_columns(woba=woba.WOBA)
    return totals.select("grain", "yearid", "lgid", "players", "denominator", *rate)


def _player_counts(stints: DataFrame) -> DataFrame:
    """Compute counts by season and league that sum to the distinct player count at each grain.

    A player is counted once per season and league in ``in_league``, once per season in
    ``new_in_season``, and once overall in ``debuts``.
    """
    distinct_keys = (
        stints.filter("playerid IS NOT NULL")
        .select("playerid", "yearid", "lgid")
        .distinct()
    )
    lagged = distinct_keys.selectExpr(
        "*", f"lag(yearid) OVER ({_CAREER_WINDOW}, lgid) AS previous"
    )
    counts = named_columns(
        in_league="count(*)",
        new_in_season="count_if(previous IS DISTINCT FROM yearid)",
        debuts="count_if(previous IS NULL)",
    )
    return lagged.groupBy("yearid", "lgid").agg(*counts)


def team_seasons(
    batting: DataFrame, ballots: DataFrame, weights: DataFrame
) -> DataFrame:
    """Compute wOBA and inductee percentage by team and season using the registered SQL functions.

    The functions remain registered, so later SQL queries in the session can call them.
    """
    spark = batting.sparkSession
    register_sql_functions(spark)
    return spark.sql(
        f"""
        SELECT yearid, teamid,
               calculate_woba({total("points")} + {total("fine")} / {woba.FINE_PER_POINT}D,
                              {woba.POINTS_PER_UNIT}D * {total("denominator")}) AS woba,
               coalesce(sum(roster_size), 0) AS players,
               count(induction_year) AS inductees,
               calculate_percentage(count(induction_year), sum(roster_size)) AS percentage
        FROM {{parts}}
        GROUP BY yearid, teamid
        """,
        parts=_team_season_contributions(batting, ballots, weights),
    )


def _team_season_contributions(
    batting: DataFrame, ballots: DataFrame, weights: DataFrame
) -> DataFrame:
    """Return each team season's input rows: one per stint, one per inductee and one ``roster_size``.

    They are computed separately so that stints are aggregated by team map-side, rosters are
    shuffled without the sums, and only possible inductees are joined to the inductions.
    """
    group_keys = ["yearid", "teamid"]
    stints = score_rows(batting, weights).select(*group_keys, *woba.RATE_SUMS)
    rosters = season_sums(batting, weights, "teamid")
    roster_sizes = rosters.groupBy(*group_keys).agg(
        *named_columns(roster_size="count(*)")
    )
    inductions = aggregate_inductions(ballots)
    possible_inductees = season_sums(
        bloom_prefilter(batting, inductions, ["playerid"]), weights, "teamid"
    )
    inductees = join_aggregates(possible_inductees, inductions, ["playerid"]).select(
        *group_keys, "induction_year"
    )
    players = roster_sizes.unionByName(inductees, allowMissingColumns=True)
    return stints.unionByName(players, allowMissingColumns=True)
