"""Fielding positions derived from the appearances table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from cohortrank.functions.columns import literal, named_columns, quote_identifier, total
from cohortrank.functions.positions import (
    SUMMED_OUTFIELD,
    PositionScheme,
    game_total_aggregates,
    max_position_games,
    most_played,
    total_column,
)
from cohortrank.functions.ratios import percentage

# Appearances columns unrelated to any specific fielding position.
UNUSED_COLUMNS = (
    "teamid",
    "lgid",
    "g_all",
    "gs",
    "g_batting",
    "g_defense",
    "g_ph",
    "g_pr",
)


def primary_position(
    appearances: DataFrame,
    scheme: PositionScheme = SUMMED_OUTFIELD,
    within: Sequence[str] = (),
    **extra_aggregates: str,
) -> DataFrame:
    """Games at each position and the ``most_played_position``, by player and ``within``.

    Further ``aggregates`` are taken in the same pass.
    """
    aggregates = named_columns(**game_total_aggregates(scheme), **extra_aggregates)
    totals = appearances.groupBy("playerid", *within).agg(*aggregates)
    return totals.select("*", *named_columns(most_played_position=most_played(scheme)))


def appearance_totals(
    appearances: DataFrame, exclude_cols: Sequence[str] = UNUSED_COLUMNS
) -> DataFrame:
    """Return each player's latest season and the sum of each count column not in ``exclude_cols``."""
    sums = {
        field.name: total(quote_identifier(field.name))
        for field in appearances.drop("playerid", "yearid", *exclude_cols).schema
        if isinstance(field.dataType, NumericType)
    }
    return appearances.groupBy("playerid").agg(
        *named_columns(yearid="max(yearid)", **sums)
    )


def position_games_long(
    appearances: DataFrame, scheme: PositionScheme = SUMMED_OUTFIELD
) -> DataFrame:
    """Return one row per player and position played, with its percentage of games and its rank."""
    position_structs = ", ".join(
        f"struct({total_column(label)} AS games, {-order} AS precedence, {literal(label)} AS code)"
        for order, label in enumerate(scheme)
    )
    total_games = " + ".join(f"greatest({total_column(label)}, 0)" for label in scheme)
    return (
        primary_position(appearances, scheme)
        .selectExpr(
            "playerid",
            f"{total_games} AS played",
            f"posexplode(sort_array(array({position_structs}), false)) AS (index, entry)",
        )
        .filter("entry.games > 0")
        .selectExpr(
            "playerid",
            "entry.code AS position_code",
            "entry.games",
            f"{percentage('entry.games', 'played')} AS share_pct",
            "index + 1 AS place",
        )
    )


def position_transitions(
    appearances: DataFrame, scheme: PositionScheme = SUMMED_OUTFIELD
) -> DataFrame:
    """Count primary position transitions between consecutive years, including unchanged positions."""
    career_window = "OVER (PARTITION BY playerid ORDER BY yearid)"
    share_pct = percentage(
        "transitions", "sum(transitions) OVER (PARTITION BY from_position)"
    )
    return (
        primary_position(appearances, scheme, within=["yearid"])
        .filter(f"{max_position_games(scheme)} > 0")
        .selectExpr(
            "playerid",
            f"yearid - lag(yearid) {career_window} AS years_apart",
            f"lag(most_played_position) {career_window} AS from_position",
            "most_played_position AS to_position",
        )
        .filter("years_apart = 1")
        .groupBy("from_position", "to_position")
        .agg(*named_columns(transitions="count(*)", players="count(DISTINCT playerid)"))
        .select("*", *named_columns(share_pct=share_pct))
    )
