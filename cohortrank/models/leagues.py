"""Estimate each league's wOBA inflation factor from players who batted in multiple leagues.

A player's rate in a league is modelled as their ability times the league's factor. Abilities and
factors are fitted by alternating updates, each from the current values of the other.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

from cohortrank.functions import woba
from cohortrank.functions.columns import double_array, literal, named_columns
from cohortrank.limits import TASK_ROWS
from cohortrank.operators.joins import join_lookup
from cohortrank.plans.careers import score_rows, with_fractional_points
from cohortrank.rules import UNIDENTIFIED_PLAYER
from cohortrank.storage.workspace import (
    checkpoint,
    checkpoint_with_count,
    checkpoint_with_metrics,
)


def league_strength(
    batting: DataFrame,
    weights: DataFrame,
    iterations: int = 20,
    few_leagues: int = 1000,
) -> DataFrame:
    """Estimate each league's ``factor``, normalized to a weighted mean of 1.

    A factor above 1 means easier hitting. With at most ``few_leagues`` leagues, the factors are
    held in a vector on the driver between iterations; otherwise they stay in a DataFrame.
    """
    valid_batting = batting.filter(
        f"lgid IS NOT NULL AND playerid != '{UNIDENTIFIED_PLAYER}'"
    )
    rate_sums = (
        score_rows(valid_batting, weights)
        .groupBy("playerid", "lgid")
        .agg(*named_columns(**woba.RATE_SUMS))
    )
    player_leagues = checkpoint(
        with_fractional_points(rate_sums).filter("points > 0 AND denominator > 0")
    )
    league_totals = player_leagues.groupBy("lgid").agg(
        *named_columns(
            players="count(*)", points="sum(points)", denominator="sum(denominator)"
        )
    )
    leagues = league_totals.take(few_leagues + 1)
    if 0 < len(leagues) <= few_leagues:
        fitted = league_totals.selectExpr(
            "*", f"{_fit_factor_vector(player_leagues, leagues, iterations)} AS factor"
        )
    else:
        fitted = league_totals.join(
            _fit_factor_table(player_leagues, iterations if leagues else 0), "lgid"
        )
    weighted_mean = "sum(factor * denominator) / sum(denominator)"
    fitted, metrics = checkpoint_with_metrics(fitted, mean=weighted_mean)
    factor = (col("factor") / metrics["mean"]).alias("factor")
    return fitted.select("lgid", "players", "denominator", factor)


def _fit_factor_vector(
    player_leagues: DataFrame, leagues: Sequence[Row], iterations: int
) -> str:
    """Fit the factors as a driver-side vector and return a SQL lookup expression on ``lgid``.

    The model fits single-league players exactly, so they reduce to one number per league. Each
    iteration scans the multi-league players once, without shuffling player rows.
    """
    map_entries = ", ".join(
        f"{literal(row.lgid)}, {index}" for index, row in enumerate(leagues)
    )
    league_index = f"map({map_entries})[lgid]"
    career_aggs = named_columns(
        career_points="sum(points)",
        cells=f"collect_list(struct({league_index} AS league, points, denominator))",
    )
    careers = player_leagues.groupBy("playerid").agg(*career_aggs)
    multi_league, multi_league_count = checkpoint_with_count(
        careers.filter("size(cells) > 1").drop("playerid")
    )
    multi_league = multi_league.coalesce(
        1 + multi_league_count // TASK_ROWS.of(player_leagues.sparkSession)
    )
    points = np.array([row.points for row in leagues], dtype=float)
    factors = np.ones(len(leagues))
    for _ in range(iterations):
        factor_array = double_array(factors)
        exposure = f"aggregate(cells, 0D, (sum, c) -> sum + c.denominator * {factor_array}[c.league])"
        residual_expr = f"sum(denominator * ability - points / {factor_array}[league])"
        residuals = (
            multi_league.selectExpr("cells", f"career_points / {exposure} AS ability")
            .selectExpr("ability", "inline(cells)")
            .groupBy("league")
            .agg(*named_columns(surplus=residual_expr))
        )
        expected = points / factors
        for index, residual in residuals.collect():
            expected[index] += residual
        factors = points / expected
    return f"{double_array(factors)}[{league_index}]"


def _fit_factor_table(player_leagues: DataFrame, iterations: int) -> DataFrame:
    """Fit the factors as a DataFrame keyed by ``lgid``, for any number of leagues."""
    factors = (
        player_leagues.select("lgid").distinct().selectExpr("lgid", "1D AS factor")
    )
    for _ in range(iterations):
        by_player = join_lookup(player_leagues, factors, ["lgid"]).groupBy("playerid")
        abilities = by_player.agg(
            *named_columns(ability="sum(points) / sum(denominator * factor)")
        )
        by_league = join_lookup(player_leagues, abilities, ["playerid"]).groupBy("lgid")
        factors = checkpoint(
            by_league.agg(
                *named_columns(factor="sum(points) / sum(denominator * ability)")
            )
        )
    return factors
