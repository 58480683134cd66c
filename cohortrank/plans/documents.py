"""Player stats from untyped documents, in which every value is a string.

Each unparseable count defaults to 0 instead of invalidating its document. Years remain strings.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from cohortrank.functions import woba
from cohortrank.functions.columns import literal, named_columns, total, yes_no
from cohortrank.functions.positions import max_position_games
from cohortrank.functions.text import integer_or_zero, lexicographic_sort_key
from cohortrank.plans.candidates import (
    filter_above_threshold,
    filter_eligible_players,
    rank_by_woba,
)
from cohortrank.plans.careers import weights_in_points
from cohortrank.plans.players import POSITION
from cohortrank.plans.positions import primary_position
from cohortrank.rules import DOCUMENT_RULES, CandidateRules

# Category for players who were not inducted, or were inducted without a category.
DEFAULT_CATEGORY = "player"

# Stored alongside each rate so that downstream stages can compare rates exactly.
EXACT_SUMS = ("points", "denominator")


def with_lenient_counts(documents: DataFrame, counts: Iterable[str]) -> DataFrame:
    """Select ``playerid``, the string ``yearid``, and ``counts`` as integers (0 if unparseable)."""
    cast_exprs = (f"{integer_or_zero(column)} AS {column}" for column in counts)
    return documents.selectExpr("playerid", "yearid", *cast_exprs)


def player_position(
    documents: DataFrame, rules: CandidateRules = DOCUMENT_RULES
) -> DataFrame:
    """Return each player's most played position as a struct of label ``k`` and games ``v``."""
    scheme = rules.position_scheme
    games = with_lenient_counts(
        documents, (c for columns in scheme.values() for c in columns)
    )
    position_struct = (
        f"struct({POSITION} AS k, {max_position_games(scheme)} AS v) AS {POSITION}"
    )
    return primary_position(games, scheme).selectExpr("playerid", position_struct)


def career_woba(documents: DataFrame, weights: DataFrame) -> DataFrame:
    """Aggregate career stats from documents whose year string exactly matches a year with weights.

    ``career_woba`` is null when the denominator is zero.
    """
    string_keyed_weights = weights.selectExpr(
        "CAST(yearid AS STRING) AS yearid", *woba.EVENTS
    )
    season_weights = weights_in_points(
        string_keyed_weights,
        year="CAST(yearid AS BIGINT)",
        year_order=lexicographic_sort_key("yearid"),
    )
    weighted = with_lenient_counts(documents, woba.COUNTS).join(
        season_weights, "yearid"
    )
    last_year = "CAST(max_by(year, year_order) AS STRING)"
    aggregates = named_columns(
        retirement_year=last_year, total_ab=total("ab"), **woba.fine_rate_sums()
    )
    rate = named_columns(career_woba=woba.WOBA_OR_NULL)
    careers = weighted.groupBy("playerid").agg(*aggregates)
    return careers.select("playerid", *rate, "retirement_year", "total_ab", *EXACT_SUMS)


def player_stats(
    careers: DataFrame, positions: DataFrame, inductees: DataFrame
) -> DataFrame:
    """Left join each career to the player's position and first induction.

    The inputs come from :func:`career_woba`, :func:`player_position` and
    :func:`cohortrank.plans.ballots.inducted_players`.
    """
    nulls_last = "induction_year IS NULL, induction_year, category IS NULL, category"
    first_induction = named_columns(first=f"min(struct({nulls_last}))")
    joined = careers.join(positions, "playerid", "left").join(
        inductees.groupBy("playerid").agg(*first_induction), "playerid", "left"
    )
    return joined.selectExpr(
        *("playerid", "career_woba", "retirement_year", "total_ab"),
        f"{POSITION}.k AS {POSITION}",
        f"{POSITION}.v AS position_games",
        f"{yes_no('first IS NOT NULL')} AS inducted",
        f"coalesce(first.category, '{DEFAULT_CATEGORY}') AS category",
        *EXACT_SUMS,
    )


def find_candidates(
    stats: DataFrame, rules: CandidateRules = DOCUMENT_RULES
) -> DataFrame:
    """Find candidates in :func:`player_stats` output. The cutoff year is compared as a string."""
    category = rules.cohort_category
    matches_category = "true" if category is None else f"category = {literal(category)}"
    flags = named_columns(
        is_inducted="inducted = 'Y'", in_cohort=f"inducted = 'Y' AND {matches_category}"
    )
    players = stats.filter("career_woba IS NOT NULL").select(
        "playerid", POSITION, "retirement_year", "total_ab", *EXACT_SUMS, *flags
    )
    eligible = filter_eligible_players(
        players, rules, retired=f"retirement_year < '{rules.before_year:d}'"
    )
    return filter_above_threshold(rank_by_woba(eligible), rules).selectExpr(
        "playerid",
        POSITION,
        "woba AS career_woba",
        "percentage AS players_beaten_percentage",
    )
