"""Distributions over all players: a histogram and estimates from mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from cohortrank.functions import woba
from cohortrank.functions.columns import floor_to, named_columns, yes_no
from cohortrank.functions.ratios import fraction_floor, percentage
from cohortrank.plans.players import POSITION, player_stats
from cohortrank.rules import MAIN_RULES
from cohortrank.storage.workspace import checkpoint

# Histogram bins are 0.01 wOBA wide, and the last bin is open-ended.
_BINS_PER_UNIT = 100
_LAST_BIN = 60

# The relative rank error of a quantile sketch is at most 1 / accuracy.
_SKETCH_ACCURACY = 2000

# 2**7 - 1 cut points add at most 0.4 percentage points of error to the sketch's 0.05.
_SEARCH_STEPS = 7

# 2**14 HyperLogLog registers estimate distinct counts with a standard error of 0.8%.
_REGISTER_BITS = 14


def woba_histogram(
    players: DataFrame, min_at_bats: int = MAIN_RULES.min_at_bats
) -> DataFrame:
    """Count players and long careers by position, induction status and 0.01 career wOBA bin."""
    bin_index = fraction_floor(
        "points", f"{woba.POINTS_PER_UNIT // _BINS_PER_UNIT} * denominator"
    )
    group_cols = named_columns(
        inducted=yes_no("is_inducted"),
        bin=f"CAST(least(greatest({bin_index}, 0), {_LAST_BIN}) AS INT)",
    )
    counts = named_columns(
        players="count(*)", long_careers=f"count_if(total_ab > {min_at_bats:d})"
    )
    return players.groupBy(POSITION, *group_cols).agg(*counts)


def approx_position_quantiles(
    players: DataFrame, percentiles: Sequence[int] = (10, 25, 50, 75, 90)
) -> DataFrame:
    """Estimate career wOBA percentiles by position and induction status, without sorting."""
    percentiles_sql = ", ".join(f"{percentile:d}" for percentile in percentiles)
    estimates = _quantiles([percentile / 100 for percentile in percentiles])
    return (
        player_stats(players)
        .groupBy(POSITION, "inducted")
        .agg(
            *named_columns(
                players="count(*)", pct=f"array({percentiles_sql})", estimate=estimates
            )
        )
        .selectExpr(
            POSITION, "inducted", "players", "inline(arrays_zip(pct, estimate))"
        )
        .select(POSITION, "inducted", "pct", "players", "estimate")
    )


def approx_percentage_beaten(players: DataFrame) -> DataFrame:
    """Estimate, for each player, the percentage of players at their position with a lower wOBA.

    The error is within one percentage point. A sketch yields evenly spaced quantile cut points per
    position, so the broadcast size is fixed. A binary search over the cut points then ranks each
    player without another shuffle.
    """
    stats = checkpoint(
        player_stats(players).select("playerid", POSITION, "inducted", "woba")
    )
    cut_count = 2**_SEARCH_STEPS - 1
    probabilities = [(index + 0.5) / cut_count for index in range(cut_count)]
    cut_points = stats.groupBy(POSITION).agg(
        *named_columns(cuts=_quantiles(probabilities), passed="0")
    )
    ranked = stats.join(broadcast(cut_points), POSITION)
    for stride in (2**step for step in reversed(range(_SEARCH_STEPS))):
        probe_index = f"passed + {stride}"
        next_index = expr(
            f"IF(element_at(cuts, {probe_index}) < woba, {probe_index}, passed)"
        )
        ranked = ranked.withColumn("passed", next_index)
    return ranked.select(
        *stats.columns, *named_columns(percentage=percentage("passed", str(cut_count)))
    )


def approx_distinct_players(batting: DataFrame) -> DataFrame:
    """Estimate distinct batter counts by decade and league, by decade, and overall.

    Batting is scanned once to build a sketch per decade and league. The rollup merges the sketches.
    """
    sketches = batting.groupBy(
        *named_columns(decade=floor_to("yearid", 10)), "lgid"
    ).agg(
        *named_columns(
            batting_rows="count(*)",
            sketch=f"hll_sketch_agg(playerid, {_REGISTER_BITS})",
        )
    )
    aggregates = named_columns(
        grain="element_at(array('league', 'decade', 'all'), 1 + grouping(decade) + grouping(lgid))",
        batting_rows="sum(batting_rows)",
        players="hll_sketch_estimate(hll_union_agg(sketch))",
    )
    totals = sketches.rollup("decade", "lgid").agg(*aggregates)
    return totals.select("grain", "decade", "lgid", "batting_rows", "players")


def _quantiles(probabilities: Sequence[float]) -> str:
    probabilities_sql = ", ".join(f"{probability}D" for probability in probabilities)
    return f"percentile_approx(woba, array({probabilities_sql}), {_SKETCH_ACCURACY})"
