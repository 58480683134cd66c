"""Estimate induction probability for long careers, as a cross-check on the percentile rule."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from cohortrank.functions import woba
from cohortrank.functions.columns import literal, named_columns, total, yes_no
from cohortrank.functions.ratios import ratio
from cohortrank.plans.candidates import filter_searched_positions, is_retired
from cohortrank.plans.careers import CAREER_SUMS, as_fractions, score_rows
from cohortrank.plans.players import POSITION, player_careers
from cohortrank.rules import MAIN_RULES, CandidateRules
from cohortrank.sources.tables import Records
from cohortrank.storage.workspace import checkpoint_with_metrics

# Just enough regularization to keep coefficients from diverging on small or separable samples.
_REG_PARAM = 1e-3


def induction_probability(
    records: Records, rules: CandidateRules = MAIN_RULES, holdout_modulus: int = 5
) -> DataFrame:
    """Score each long, completed career using logistic regression on its playing record alone.

    Careers whose final year is divisible by ``holdout_modulus`` form a holdout set: they are scored
    but excluded from training. If the training set does not contain both classes, every career
    gets the smoothed induction rate of the training set.
    """
    examples, train_counts = checkpoint_with_metrics(
        _build_features(records, rules, holdout_modulus),
        careers="count_if(NOT held_out)",
        inductees="count_if(NOT held_out AND inducted = 'Y')",
    )
    if 0 < train_counts["inductees"] < train_counts["careers"]:
        examples = examples.withColumn("features", array_to_vector("inputs"))
        model = LogisticRegression(regParam=_REG_PARAM, tol=1e-5).fit(
            examples.filter("NOT held_out")
        )
        examples = model.transform(examples)
        probability = vector_to_array("probability")[1]
    else:
        probability = lit(
            (train_counts["inductees"] + 1) / (train_counts["careers"] + 2)
        )
    return examples.select(
        "playerid", "inducted", "held_out", probability.alias("probability")
    )


def _build_features(
    records: Records, rules: CandidateRules, holdout_modulus: int
) -> DataFrame:
    counting_stats = ("h", "hr", "r")
    points_above_average = total(f"{woba.POINTS_WITH_FINE} - average * denominator")
    aggregations = named_columns(
        **CAREER_SUMS,
        **{stat: total(stat) for stat in counting_stats},
        above_average=ratio(points_above_average, total("denominator")),
    )
    scored_rows = score_rows(
        records.batting, records.weights, average=woba.to_points("woba")
    )
    careers = as_fractions(scored_rows.groupBy("playerid").agg(*aggregations))
    players = filter_searched_positions(
        player_careers(records, rules, careers=careers), rules
    )
    feature_exprs = [
        woba.WOBA,
        "above_average",
        "ln(total_ab)",
        *(ratio(stat, "total_ab") for stat in counting_stats),
        "max_yearid",
        *(
            f"IF({POSITION} = {literal(position)}, 1, 0)"
            for position in rules.positions
        ),
    ]
    return players.filter(
        f"{is_retired(rules)} AND total_ab > {rules.min_at_bats:d}"
    ).selectExpr(
        "playerid",
        f"{yes_no('is_inducted')} AS inducted",
        f"max_yearid % {holdout_modulus:d} = 0 AS held_out",
        "IF(is_inducted, 1D, 0D) AS label",
        f"array({', '.join(feature_exprs)}) AS inputs",
    )
