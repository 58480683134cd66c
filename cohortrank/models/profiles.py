"""Hitting profiles of long careers, with similarity search and archetype clustering."""

from pyspark.sql import DataFrame

from cohortrank.functions.columns import named_columns
from cohortrank.operators.kmeans import k_means
from cohortrank.operators.neighbours import nearest_neighbours
from cohortrank.plans.careers import career_counts
from cohortrank.plans.players import with_induction
from cohortrank.rules import MAIN_RULES, CandidateRules
from cohortrank.storage.workspace import checkpoint

# A profile consists of the per-at-bat rates of these events.
PROFILE_FEATURES = {
    "singles": "h - h2b - h3b - hr",
    "doubles": "h2b",
    "triples": "h3b",
    "home_runs": "hr",
    "walks": "bb",
}


def build_hitting_profiles(batting: DataFrame, min_at_bats: int) -> DataFrame:
    """Return ``total_ab`` and the profile of each player with more than ``min_at_bats`` at-bats."""
    rates = named_columns(
        total_ab="ab",
        **{name: f"({events}) / ab" for name, events in PROFILE_FEATURES.items()},
    )
    return (
        career_counts(batting)
        .filter(f"ab > {min_at_bats:d}")
        .select("playerid", *rates)
    )


def similar_inductees(
    batting: DataFrame,
    ballots: DataFrame,
    rules: CandidateRules = MAIN_RULES,
    count: int = 3,
) -> DataFrame:
    """Find the nearest inductees by profile for each non-inducted player with a long career."""
    profiles = build_hitting_profiles(batting, rules.min_at_bats)
    flagged = checkpoint(
        with_induction(profiles, ballots, rules).withColumnRenamed("playerid", "id")
    )
    neighbours = nearest_neighbours(
        flagged.filter("NOT is_inducted"),
        flagged.filter("in_cohort"),
        list(PROFILE_FEATURES),
        count,
    )
    return neighbours.withColumnsRenamed({"id": "playerid", "neighbour": "inductee_id"})


def hitter_archetypes(
    batting: DataFrame, num_clusters: int = 5, min_at_bats: int = MAIN_RULES.min_at_bats
) -> DataFrame:
    """Return each long career's hitting archetype and standardized distance to its centroid."""
    clustered = k_means(
        build_hitting_profiles(batting, min_at_bats),
        list(PROFILE_FEATURES),
        "playerid",
        num_clusters,
    )
    return clustered.selectExpr(
        "playerid", "total_ab", "cluster AS archetype", "distance"
    )
