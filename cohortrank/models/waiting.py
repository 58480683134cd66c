"""Survival analysis of the time from a player's last season to induction."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, greatest, lit, product

from cohortrank.functions.columns import named_columns
from cohortrank.operators.cohort import exceeds_threshold
from cohortrank.plans.candidates import (
    filter_searched_positions,
    is_retired,
    rank_by_woba,
)
from cohortrank.plans.players import POSITION
from cohortrank.rules import MAIN_RULES, CandidateRules


def induction_waiting_times(
    players: DataFrame, ballots: DataFrame, rules: CandidateRules = MAIN_RULES
) -> DataFrame:
    """Compute Kaplan-Meier induction curves for long careers, by position and ``above_bar``.

    Waiting time runs from the last season to induction and is never negative. Players who are
    ``still_waiting`` are right-censored at the latest ballot year overall. ``inducted_share``
    estimates the probability of induction within ``wait_years``. Players are aggregated by waiting
    time before the curves are computed.
    """
    is_long_career = f"total_ab > {rules.min_at_bats:d}"
    # Cohort members with long careers get two rows: one in the cohort and one ranked against it.
    cohort_flags = f"IF(in_cohort AND {is_retired(rules)}, true, NULL), IF({is_long_career}, false, NULL)"
    population = filter_searched_positions(players, rules).select(
        *(
            "playerid",
            POSITION,
            "points",
            "denominator",
            "max_yearid",
            "induction_year",
        ),
        *named_columns(in_cohort=f"explode(array_compact(array({cohort_flags})))"),
    )
    ranked = rank_by_woba(population).filter("NOT in_cohort AND cohort_size > 0")

    latest_ballot_year = ballots.agg(F.max("yearid")).scalar()
    wait_years = greatest(
        coalesce("induction_year", latest_ballot_year) - col("max_yearid"), lit(0)
    )
    above_threshold = expr(exceeds_threshold("in_cohort", rules.percentile))
    waits = ranked.withColumns({"above_bar": above_threshold, "wait_years": wait_years})
    waits = waits.groupBy(POSITION, "above_bar", "wait_years").agg(
        *named_columns(
            inductees="count(induction_year)",
            still_waiting="count_if(induction_year IS NULL)",
        )
    )

    window = Window.partitionBy(POSITION, "above_bar")
    exit_count = col("inductees") + col("still_waiting")
    waits = waits.withColumn(
        "at_risk", F.sum(exit_count).over(window.orderBy(desc("wait_years")))
    )
    survival = product(expr("1 - inductees / at_risk")).over(
        window.orderBy("wait_years")
    )
    return waits.select(
        *(POSITION, "above_bar", "wait_years", "at_risk", "inductees", "still_waiting"),
        (1 - survival).alias("inducted_share"),
    )
