"""Player stats and candidates from text lines with mixed record types.

These records have no walks or sacrifice flies, so their rate is weighted hits divided by at-bats.
"""

from pyspark.sql import DataFrame

from cohortrank.functions import woba
from cohortrank.functions.columns import named_columns, total
from cohortrank.functions.positions import (
    OUTFIELD_FIRST,
    game_total_aggregates,
    most_played,
)
from cohortrank.functions.ratios import format_fraction
from cohortrank.plans.candidates import (
    CANDIDATE_COLUMNS,
    filter_above_threshold,
    filter_eligible_players,
    rank_by_woba,
)
from cohortrank.plans.careers import weights_in_points
from cohortrank.plans.players import POSITION, with_induction
from cohortrank.rules import MAIN_RULES, CandidateRules


def build_players_from_lines(
    records: DataFrame,
    ballots: DataFrame,
    weights: DataFrame,
    rules: CandidateRules = MAIN_RULES,
) -> DataFrame:
    """Build the players DataFrame for players with both batting and appearances records.

    Both record types share two aggregations, by season and then by player, so the text is parsed
    once and no join is needed between them. A season contributes to the rate only if it has
    weights and at-bats; ``total_ab`` and ``max_yearid`` cover all batting seasons.
    """
    game_totals = game_total_aggregates(OUTFIELD_FIRST)
    counts = {
        column: total(column) if column in records.columns else "0L"
        for column in woba.COUNTS
    }
    type_flags = {
        "has_batting": "bool_or(record_type = 'batting')",
        "has_appearances": "bool_or(record_type = 'appearances')",
    }
    seasons = records.groupBy("playerid", "yearid").agg(
        *named_columns(**counts, **game_totals, **type_flags)
    )

    terms = (woba.ROW_POINTS, woba.ROW_FINE, woba.ROW_DENOMINATOR)
    aggregates = named_columns(
        **woba.fine_rate_sums(
            *(f"IF(whr IS NOT NULL AND ab != 0, {term}, 0)" for term in terms)
        ),
        total_ab="sum(ab)",
        max_yearid="max(yearid) FILTER (WHERE has_batting)",
        has_both="bool_or(has_batting) AND bool_or(has_appearances)",
        **{column: f"sum({column})" for column in game_totals},
    )
    position = named_columns(most_played_position=most_played(OUTFIELD_FIRST))
    careers = (
        seasons.join(weights_in_points(weights), "yearid", "left")
        .groupBy("playerid")
        .agg(*aggregates)
        .filter("has_both")
        .select(
            "playerid", "points", "denominator", "total_ab", "max_yearid", *position
        )
    )
    return with_induction(careers, ballots, rules)


def format_candidates(
    players: DataFrame, rules: CandidateRules = MAIN_RULES
) -> DataFrame:
    """Return the candidates with a CSV ``line`` column, such as ``abc,SS,0.351200,87.50``."""
    woba_text = format_fraction(
        "points", f"{woba.POINTS_PER_UNIT} * denominator", places=6
    )
    percentage_text = format_fraction("100 * cohort_rank", "cohort_size", places=2)
    line = named_columns(
        line=f"concat_ws(',', playerid, {POSITION}, {woba_text}, {percentage_text})"
    )
    candidates = filter_above_threshold(
        rank_by_woba(filter_eligible_players(players, rules)), rules
    )
    return candidates.select(*CANDIDATE_COLUMNS, *line)
