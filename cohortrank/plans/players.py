"""Combine the four input tables into one row per player."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cohortrank.functions import woba
from cohortrank.functions.columns import literal, named_columns, total, yes_no
from cohortrank.operators.joins import broadcast_if_small
from cohortrank.plans.ballots import aggregate_inductions
from cohortrank.plans.careers import career_fractions
from cohortrank.plans.positions import primary_position
from cohortrank.rules import MAIN_RULES, CandidateRules
from cohortrank.sources.tables import Records

POSITION = "most_played_position"


def player_careers(
    records: Records,
    rules: CandidateRules = MAIN_RULES,
    *,
    within: Sequence[str] = (),
    careers: DataFrame | None = None,
) -> DataFrame:
    """Build the *players* DataFrame used by every search and ranking.

    It has one row per player with both scored batting rows and appearances. Its columns are those
    of :func:`career_fractions` and :func:`with_induction`, plus ``most_played_position``. The
    three inputs are each shuffled once by player, so the joins are co-partitioned.

    ``within`` lists additional key columns present in all three inputs. Pass ``careers`` to reuse
    precomputed career sums.
    """
    if careers is None:
        careers = career_fractions(records.batting, records.weights, *within)
    # Join inductions first so that a search can filter out short careers before the larger join.
    flagged = with_induction(careers, records.ballots, rules, within)
    return with_position(flagged, records.appearances, rules, within)


def with_position(
    players: DataFrame,
    appearances: DataFrame,
    rules: CandidateRules,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``most_played_position``, and drop the players who have no appearances.

    Where the rules say so, appearances also replace ``max_yearid``.
    """
    join_keys = ["playerid", *within]
    last_season_agg = (
        {"max_yearid": "max(yearid)"} if rules.last_season_from == "appearances" else {}
    )
    positions = primary_position(
        appearances, rules.position_scheme, within, **last_season_agg
    )
    return players.drop(*last_season_agg).join(
        positions.select(*join_keys, POSITION, *last_season_agg), join_keys
    )


def with_induction(
    players: DataFrame,
    ballots: DataFrame,
    rules: CandidateRules,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``induction_year``, ``is_inducted`` and ``in_cohort`` (per ``rules.cohort_category``)."""
    category = rules.cohort_category
    matches_category = (
        "true" if category is None else f"bool_or(category = {literal(category)})"
    )
    inductees = aggregate_inductions(ballots, *within, _counts=matches_category)
    flags = named_columns(
        is_inducted="induction_year IS NOT NULL", in_cohort="_counts IS TRUE"
    )
    joined = players.join(inductees, ["playerid", *within], "left")
    return joined.select("*", *flags).drop("_counts")


def player_stats(players: DataFrame) -> DataFrame:
    """Project a players DataFrame to the published schema."""
    return players.selectExpr(
        "playerid",
        POSITION,
        "max_yearid",
        f"{woba.WOBA} AS woba",
        "total_ab",
        f"{yes_no('is_inducted')} AS inducted",
    )


def player_documents(
    batting: DataFrame, ballots: DataFrame, weights: DataFrame
) -> DataFrame:
    """Build one nested document per batter with their seasons, season weights and ballots.

    Batting is summed by season and duplicate ballots are counted before ``collect_list``, so the
    collected arrays grow with the number of years rather than input rows. The sums are
    repartitioned by player before joining the weights, which would more than double the shuffle size.
    """
    # Without an explicit count, Spark would coalesce partitions by their size before the weights join.
    num_partitions = int(batting.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    weights_lookup = weights.selectExpr(
        "yearid", f"struct({', '.join(woba.EVENTS)}) AS weights"
    )
    seasons = (
        batting.groupBy("playerid", "yearid")
        .agg(*named_columns(ab=total("ab"), h=total("h"), hr=total("hr")))
        .repartition(num_partitions, "playerid")
        .join(broadcast_if_small(weights_lookup), "yearid", "left")
        .groupBy("playerid")
        .agg(
            *named_columns(
                seasons="sort_array(collect_list(struct(yearid, ab, h, hr, weights)))"
            )
        )
    )
    ballot_counts = (
        ballots.selectExpr("playerid", "struct(yearid, inducted, category) AS ballot")
        .groupBy("playerid", "ballot")
        .agg(*named_columns(copies="CAST(count(*) AS INT)"))
        .groupBy("playerid")
        .agg(*named_columns(counted="sort_array(collect_list(struct(ballot, copies)))"))
    )
    expanded_ballots = (
        "flatten(transform(counted, each -> array_repeat(each.ballot, each.copies)))"
    )
    return seasons.join(ballot_counts, "playerid", "left").selectExpr(
        "playerid", "seasons", f"coalesce({expanded_ballots}, array()) AS ballot_list"
    )
