"""Per-position wOBA thresholds: current values, history and confidence intervals."""

from statistics import NormalDist

from pyspark.sql import DataFrame

from cohortrank.functions.columns import named_columns
from cohortrank.operators.cohort import nearest_rank, sets_bar
from cohortrank.operators.ordered import RunningAggregate
from cohortrank.operators.running_percentile import running_percentile
from cohortrank.plans.candidates import (
    get_thresholds,
    filter_eligible_players,
    rank_by_woba,
)
from cohortrank.plans.players import POSITION
from cohortrank.rules import MAIN_RULES, CandidateRules
from cohortrank.storage.workspace import checkpoint


def position_thresholds(
    players: DataFrame, rules: CandidateRules = MAIN_RULES
) -> DataFrame:
    """Return each position's inductee count and their nearest-rank percentile of career wOBA."""
    return get_thresholds(_rank_cohorts(players, rules), rules)


def rank_inductees(players: DataFrame, rules: CandidateRules = MAIN_RULES) -> DataFrame:
    """Rank each position's cohort by ascending wOBA and flag the player who sets the threshold."""
    return _rank_cohorts(players, rules).selectExpr(
        POSITION,
        "cohort_rank AS place",
        "playerid",
        "woba",
        f"{sets_bar('in_cohort', rules.percentile)} AS sets_threshold",
    )


def thresholds_by_year(
    players: DataFrame, rules: CandidateRules = MAIN_RULES
) -> DataFrame:
    """Return each position's threshold after every year in which its cohort grew."""
    yearly_thresholds = running_percentile(
        _rank_cohorts(players, rules),
        group=POSITION,
        step="induction_year",
        percentile=rules.percentile,
    )
    return yearly_thresholds.selectExpr(
        POSITION,
        "induction_year",
        "joined",
        "members AS inductees",
        "woba AS threshold",
    )


def threshold_confidence(
    players: DataFrame, rules: CandidateRules = MAIN_RULES, confidence: float = 0.9
) -> DataFrame:
    """Compute each position's threshold and its bootstrap confidence interval without resampling.

    The k-th lowest value of a resample is at most the cohort's j-th lowest if and only if at least
    k of the n draws come from the lowest j members. This is a binomial tail probability, so each
    interval bound corresponds to a known rank in the cohort.
    """
    z_score = _binomial_tail_score(
        trials="cohort_size",
        chance="cohort_rank / cohort_size",
        at_least=nearest_rank("cohort_size", rules.percentile),
    )
    z_critical = NormalDist().inv_cdf((1 + confidence) / 2)
    aggregates = named_columns(
        inductees="max(cohort_size)",
        threshold=f"min(woba) FILTER (WHERE {sets_bar('in_cohort', rules.percentile)})",
        low=f"min(woba) FILTER (WHERE score >= {-z_critical}D)",
        high=f"min(woba) FILTER (WHERE score >= {z_critical}D OR cohort_rank = cohort_size)",
    )
    scored = _rank_cohorts(players, rules).select("*", *named_columns(score=z_score))
    return scored.groupBy(POSITION).agg(*aggregates)


def simulate_induction_rounds(
    players: DataFrame, rules: CandidateRules = MAIN_RULES
) -> DataFrame:
    """Induct the top half of each position's candidates and update the threshold until none remain.

    Players are ranked once. Each round inducts the highest-ranked non-cohort players, so the state
    is a single count per position, and the next threshold is the row at the percentile rank among
    existing and new inductees. The candidate count at least halves each round, which keeps the
    recursion within Spark's default depth limit for any number of players.
    """
    non_cohort_count = RunningAggregate("sum", "IF(in_cohort, 0L, 1L)", "from_here")
    ranked = rank_by_woba(
        filter_eligible_players(players, rules), outsiders=non_cohort_count
    ).selectExpr(
        f"{POSITION} AS position",
        "woba",
        "in_cohort",
        "cohort_rank",
        "cohort_size",
        "outsiders - IF(in_cohort, 0, 1) AS outsiders_above",
    )
    return players.sparkSession.sql(
        f"""
        WITH RECURSIVE history(position, round_no, inductees, threshold, candidates, let_in) AS (
            SELECT position, 1, cohort_size, woba, outsiders_above, (outsiders_above + 1) div 2
            FROM {{ranked}}
            WHERE {sets_bar("in_cohort", rules.percentile)}
            UNION ALL
            SELECT /*+ BROADCAST(last) */
                   last.position, round_no + 1, cohort_size + let_in, woba,
                   greatest(outsiders_above - let_in, 0),
                   let_in + (greatest(outsiders_above - let_in, 0) + 1) div 2
            FROM history AS last JOIN {{ranked}} AS ranked ON ranked.position = last.position
            WHERE candidates > 0
              AND (in_cohort OR outsiders_above < let_in)
              AND cohort_rank + greatest(let_in - outsiders_above, 0)
                  = {nearest_rank("(cohort_size + let_in)", rules.percentile)}
        )
        SELECT position AS {POSITION}, round_no, inductees, threshold, candidates,
               (candidates + 1) div 2 AS admitted
        FROM history
        """,
        ranked=checkpoint(ranked),
    )


def _rank_cohorts(players: DataFrame, rules: CandidateRules) -> DataFrame:
    return rank_by_woba(filter_eligible_players(players, rules).filter("in_cohort"))


def _binomial_tail_score(trials: str, chance: str, at_least: str) -> str:
    """Return SQL for the Camp-Paulson z-score of P(Binomial(trials, chance) >= at_least)."""
    tail_size = f"({trials} - {at_least} + 1)"
    cube_root = f"cbrt({at_least} * (1 - {chance}) / ({tail_size} * ({chance})))"
    std_dev = f"sqrt(pow({cube_root}, 2) / (9D * {at_least}) + 1 / (9D * {tail_size}))"
    return f"(1 - 1 / (9D * {tail_size}) - (1 - 1 / (9D * {at_least})) * {cube_root}) / {std_dev}"
