"""Entity resolution for careers that are split across multiple player ids."""

from pyspark.sql import DataFrame

from cohortrank.functions.columns import named_columns
from cohortrank.operators.components import connected_components
from cohortrank.operators.joins import join_lookup
from cohortrank.plans.ballots import aggregate_inductions
from cohortrank.rules import UNIDENTIFIED_PLAYER
from cohortrank.storage.workspace import checkpoint

# Rows that match on all of these columns are treated as duplicates of the same stint.
STINT_SIGNATURE = ("yearid", "teamid", "g", "ab", "r", "h", "h2b", "h3b", "hr", "bb")


def find_duplicate_careers(
    batting: DataFrame, ballots: DataFrame, min_at_bats: int = 100
) -> DataFrame:
    """Group player ids that are transitively linked by identical stints.

    Stints below ``min_at_bats`` are ignored because they often match by chance. Each linked id is
    returned with its group's smallest id, the group size, and whether any member was inducted.
    """
    components = connected_components(_build_shared_stint_edges(batting, min_at_bats))
    members = checkpoint(components.withColumnRenamed("node", "playerid"))
    aggregations = named_columns(
        group_id="min(playerid)",
        group_size="count(*)",
        group_inducted="count(induction_year) > 0",
    )
    members_with_inductions = members.join(
        aggregate_inductions(ballots), "playerid", "left"
    )
    groups = members_with_inductions.groupBy("component").agg(*aggregations)
    return join_lookup(members, groups, ["component"]).drop("component")


def flag_duplicate_candidates(candidates: DataFrame, groups: DataFrame) -> DataFrame:
    """Add each candidate's ``group_id``, if any, and their duplicate status as ``verdict``.

    The verdict is 'inducted_alias' if another id for the same career is in the Hall of Fame,
    'shared_career' if other ids exist but none was inducted, and 'sole_id' otherwise.
    """
    verdict_expr = """
        CASE WHEN group_id IS NULL THEN 'sole_id'
             WHEN group_inducted THEN 'inducted_alias'
             ELSE 'shared_career' END AS verdict"""
    return candidates.join(groups, "playerid", "left").selectExpr(
        *candidates.columns, "group_id", verdict_expr
    )


def _build_shared_stint_edges(batting: DataFrame, min_at_bats: int) -> DataFrame:
    """Link each id sharing a stint to the smallest such id, to avoid generating all pairs."""
    stints = (
        batting.filter(f"ab >= {min_at_bats:d} AND playerid != '{UNIDENTIFIED_PLAYER}'")
        .select("playerid", *STINT_SIGNATURE)
        .dropna()
    )
    shared_stints = (
        stints.groupBy(*STINT_SIGNATURE)
        .agg(*named_columns(target="min(playerid)", last_holder="max(playerid)"))
        .filter("target != last_holder")
        .drop("last_holder")
    )
    return join_lookup(stints, shared_stints, STINT_SIGNATURE).selectExpr(
        "playerid AS source", "target"
    )
