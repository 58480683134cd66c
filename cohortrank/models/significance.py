"""Test whether candidates exceed their threshold by a statistically significant margin."""

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, greatest, lit, pandas_udf, when

from cohortrank.functions import woba
from cohortrank.functions.columns import named_columns, total
from cohortrank.operators.ordered import RunningAggregate, with_running_aggregates
from cohortrank.plans.candidates import (
    filter_above_and_attach_threshold,
    filter_eligible_players,
    rank_by_woba,
)
from cohortrank.plans.careers import CAREER_SUMS, as_fractions, score_rows
from cohortrank.plans.players import POSITION, player_careers
from cohortrank.rules import MAIN_RULES, CandidateRules
from cohortrank.sources.tables import Records

_MIN_P_VALUE = 1e-12

# Variance up to this fraction of the mean square may be rounding error and is treated as zero.
_VARIANCE_EPSILON = 1e-14


def candidate_significance(
    records: Records,
    rules: CandidateRules = MAIN_RULES,
    false_discovery_rate: float = 0.05,
) -> DataFrame:
    """Test each candidate against the threshold (one-sided), correcting for multiple comparisons.

    Each plate appearance is modelled as an independent draw of one of the six weights or zero, and
    the threshold is treated as fixed. A career with zero variance cannot be tested and gets a
    ``p_value`` of 1. ``q_value`` is the Benjamini-Hochberg adjusted p-value across all positions.
    """
    squared_weight = f"pow({{0}} + fine_{{0}} / {woba.FINE_PER_POINT}D, 2)"
    career_aggs = named_columns(
        **CAREER_SUMS, squares=total(woba.weighted_events(squared_weight))
    )
    scaled_variance = f"(squares * denominator - pow({woba.POINTS_WITH_FINE}, 2))"
    has_variance = f"denominator > 0 AND {scaled_variance} > {_VARIANCE_EPSILON} * abs(squares) * denominator"
    std_error = (
        f"sqrt({scaled_variance} / pow(denominator, 3)) / {woba.POINTS_PER_UNIT}"
    )
    careers = (
        score_rows(records.batting, records.weights)
        .groupBy("playerid")
        .agg(*career_aggs)
    )
    careers = as_fractions(
        careers.select(
            "*", *named_columns(std_error=f"IF({has_variance}, {std_error}, 0)")
        )
    )
    ranked = rank_by_woba(
        filter_eligible_players(player_careers(records, rules, careers=careers), rules)
    )

    candidates = filter_above_and_attach_threshold(ranked, rules)
    candidates = candidates.select(
        "playerid", POSITION, "woba", "threshold", "std_error"
    )
    tail_probability = pandas_udf(_normal_tail, "double")(
        expr("try_divide(woba - threshold, std_error)")
    )
    p_value = when(col("std_error") > 0, greatest(tail_probability, lit(_MIN_P_VALUE)))
    tested = _with_q_values(candidates.withColumn("p_value", p_value.otherwise(1.0)))
    return tested.withColumn("significant", col("q_value") <= false_discovery_rate)


def _normal_tail(deviations: pd.Series) -> pd.Series:
    return (deviations / math.sqrt(2)).map(math.erfc) / 2


def _with_q_values(tests: DataFrame) -> DataFrame:
    partition_by = ["family"]
    order_by = ["p_value", "playerid"]
    rank_aggs = {
        "place": RunningAggregate("sum", "1L"),
        "tests": RunningAggregate("sum", "1L", "overall"),
    }
    ranked = with_running_aggregates(
        tests.withColumn("family", lit(0)), partition_by, order_by, **rank_aggs
    )
    suffix_min = RunningAggregate("min", "tests * p_value / place", "from_here")
    adjusted = with_running_aggregates(
        ranked, partition_by, order_by, q_value=suffix_min
    )
    return adjusted.select(*tests.columns, "q_value")
