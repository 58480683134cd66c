"""Inductions and ballot histories.

A person can appear on many ballots, so ballots are always aggregated to one row per person before
being joined to another table. This prevents joins from duplicating players.
"""

from pyspark.sql import DataFrame

from cohortrank.functions.columns import named_columns, yes_no
from cohortrank.functions.ratios import percentage
from cohortrank.operators.joins import join_lookup

# Only an exact match counts as an induction; lower-case, padded and null flags do not.
IS_INDUCTION = "inducted = 'Y'"


def aggregate_inductions(
    ballots: DataFrame, *group_cols: str, **aggregates: str
) -> DataFrame:
    """Compute ``induction_year`` and ``aggregates`` of inductions by person and ``group_cols``."""
    grouped_inductions = ballots.filter(IS_INDUCTION).groupBy("playerid", *group_cols)
    return grouped_inductions.agg(
        *named_columns(induction_year="min(yearid)", **aggregates)
    )


def flag_inductees(df: DataFrame, ballots: DataFrame) -> DataFrame:
    """Add a boolean ``is_inducted`` column. The input may be heavily skewed on ``playerid``."""
    inductees = aggregate_inductions(ballots).selectExpr(
        "playerid", "true AS is_inducted"
    )
    return join_lookup(df, inductees, ["playerid"], "left").fillna(
        {"is_inducted": False}
    )


def inducted_players(ballots: DataFrame) -> DataFrame:
    """Return one row per inductee and category, with the earliest induction year."""
    return aggregate_inductions(ballots, "category", "inducted")


def inductee_ballot_history(ballots: DataFrame) -> DataFrame:
    """Return the deduplicated ballot history of every inductee, with vote percentages."""
    columns = [
        "playerid",
        "yearid",
        "votedby",
        "category",
        "inducted",
        "ballots",
        "votes",
    ]
    inductees = aggregate_inductions(ballots).select("playerid")
    history = join_lookup(
        ballots.select(*columns), inductees, ["playerid"], "left_semi"
    )
    vote_pct = f"IF(votes IS NULL, NULL, {percentage('votes', 'ballots')})"
    return history.distinct().select("*", *named_columns(vote_pct=vote_pct))


def first_ballot_lookup(batting: DataFrame, ballots: DataFrame) -> DataFrame:
    """Return each batter's ballot count and first ballot, with defaults if they have no ballots.

    Ties within the first year are broken by highest vote count, then by voting body name.
    """
    sort_keys = (
        "yearid, votes IS NULL, -CAST(votes AS BIGINT), votedby IS NULL, votedby, votes"
    )
    summaries = ballots.groupBy("playerid").agg(
        *named_columns(
            ballot_rows="count(*)",
            first=f"min(struct({sort_keys}))",
            is_inducted=f"bool_or({IS_INDUCTION})",
        )
    )
    batters = batting.select("playerid").distinct()
    return batters.join(summaries, "playerid", "left").selectExpr(
        "playerid",
        "coalesce(ballot_rows, 0) AS ballot_rows",
        "first.yearid AS first_year",
        "first.votedby AS first_votedby",
        "first.votes AS first_votes",
        f"{yes_no('is_inducted')} AS inducted",
    )
