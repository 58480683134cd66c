"""Career rate statistics computed from batting rows.

Each plan is a single aggregation by player. Sums are partially aggregated before the shuffle, so
skew on a player id adds no extra cost.
"""

import inspect
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, pandas_udf
from pyspark.sql.types import NumericType

from cohortrank.functions import woba
from cohortrank.functions.columns import named_columns, quote_identifier, total
from cohortrank.functions.ratios import fraction_key, ratio
from cohortrank.operators.joins import broadcast_if_small
from cohortrank.sources.schemas import STINT_KEY

CAREER_SUMS = {**woba.RATE_SUMS, "total_ab": total("ab"), "max_yearid": "max(yearid)"}
MERGED_CAREER_SUMS = {
    **woba.RATE_SUMS,
    "total_ab": total("total_ab"),
    "max_yearid": "max(max_yearid)",
}

# Tolerance for floating-point error in sums whose exact result is 0.
_RUNS_EPSILON = 1e-9


def weights_in_points(weights: DataFrame, **season_exprs: str) -> DataFrame:
    """Build a per-season lookup table of ``woba.SPLIT_WEIGHTS`` and any ``season_exprs``."""
    return broadcast_if_small(
        weights.select("yearid", *named_columns(**woba.SPLIT_WEIGHTS, **season_exprs))
    )


def score_rows(
    batting: DataFrame, weights: DataFrame, **season_exprs: str
) -> DataFrame:
    """Inner-join batting rows to season weights and add ``points``, ``fine`` and ``denominator``.

    ``season_exprs`` defines additional output columns computed from the weights.
    """
    woba_cols = named_columns(
        points=woba.ROW_POINTS, fine=woba.ROW_FINE, denominator=woba.ROW_DENOMINATOR
    )
    return batting.join(weights_in_points(weights, **season_exprs), "yearid").select(
        "*", *woba_cols
    )


def career_sums(batting: DataFrame, weights: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate ``CAREER_SUMS`` by player and ``group_cols``. Results can be merged losslessly."""
    return (
        score_rows(batting, weights)
        .groupBy("playerid", *group_cols)
        .agg(*named_columns(**CAREER_SUMS))
    )


def as_fractions(sums: DataFrame) -> DataFrame:
    """Convert rate sums to an exact, scaled ``points`` / ``denominator`` fraction for ranking."""
    fraction_cols = named_columns(**woba.fine_fraction(*woba.RATE_SUMS))
    return sums.select(
        *(name for name in sums.columns if name not in woba.RATE_SUMS), *fraction_cols
    )


def with_rates(sums: DataFrame) -> DataFrame:
    """Add ``woba`` and a ``rate`` sort key that preserves the ordering of the exact fraction."""
    numerator, denominator = woba.fine_fraction(*woba.RATE_SUMS).values()
    rate_cols = named_columns(
        woba=ratio("top", f"{woba.POINTS_PER_UNIT}D * bottom"),
        rate=fraction_key("top", "bottom"),
    )
    return sums.select("*", *named_columns(top=numerator, bottom=denominator)).select(
        *sums.columns, *rate_cols
    )


def with_fractional_points(scored: DataFrame) -> DataFrame:
    """Merge the ``fine`` component into ``points`` for output. Apply only after all aggregation."""
    return scored.withColumn("points", expr(woba.POINTS_WITH_FINE)).drop("fine")


def career_fractions(
    batting: DataFrame, weights: DataFrame, *group_cols: str
) -> DataFrame:
    """Compute :func:`career_sums` for callers that only need ``points / denominator`` as a ratio."""
    return as_fractions(career_sums(batting, weights, *group_cols))


def career_woba(batting: DataFrame, weights: DataFrame) -> DataFrame:
    """Compute each player's career wOBA using per-season weights, or 0 if the denominator is 0."""
    return with_fractional_points(career_sums(batting, weights)).selectExpr(
        "playerid",
        f"{woba.NUMERATOR} AS numerator",
        "denominator",
        f"{woba.WOBA} AS woba",
        "total_ab",
        "max_yearid",
    )


def batting_weighted_rows(batting: DataFrame, weights: DataFrame) -> DataFrame:
    """Compute each row's wOBA numerator and denominator; each is null if a required count is null."""
    woba_cols = named_columns(
        woba_numerator=woba.NUMERATOR, woba_denominator="denominator"
    )
    scored = with_fractional_points(score_rows(batting, weights))
    return scored.select("playerid", "yearid", "ab", *woba_cols)


def careers_against_average(batting: DataFrame, weights: DataFrame) -> DataFrame:
    """Aggregate career sums over seasons with a valid published league average and wOBA scale.

    ``average_points`` is the expected points for a league-average hitter with the same
    denominator. ``runs`` is the difference from that, converted to runs using each season's scale.
    """
    valid_weights = weights.where("woba > 0 AND wobascale > 0")
    season_exprs = {
        "average": woba.to_points("woba"),
        "scale": woba.to_points("wobascale"),
    }
    average_points = "average * coalesce(denominator, 0)"
    agg_cols = named_columns(
        **CAREER_SUMS,
        average_points=f"sum({average_points})",
        runs=f"sum((coalesce({woba.POINTS_WITH_FINE}, 0) - {average_points}) / scale)",
    )
    scored = score_rows(batting, valid_weights, **season_exprs)
    return with_fractional_points(scored.groupBy("playerid").agg(*agg_cols))


def era_adjusted_careers(batting: DataFrame, weights: DataFrame) -> DataFrame:
    """Compute each player's career ``woba_plus`` (100 is league average) and runs above average."""
    adjusted_cols = named_columns(
        woba_plus=ratio("100D * points", "average_points", undefined="NULL"),
        runs_above_average=f"IF(abs(runs) <= {_RUNS_EPSILON}, 0D, runs)",
    )
    return careers_against_average(batting, weights).select(
        "playerid", "denominator", *adjusted_cols
    )


def career_counts(batting: DataFrame) -> DataFrame:
    """Sum every count column by player across all seasons, including seasons without weights."""
    count_cols = [
        field.name
        for field in batting.schema
        if isinstance(field.dataType, NumericType) and field.name not in STINT_KEY
    ]
    return batting.groupBy("playerid").agg(
        *named_columns(**{c: total(quote_identifier(c)) for c in count_cols})
    )


@dataclass(frozen=True)
class RateFormula:
    """A user-defined formula over a player's career totals.

    The formula is a SQL expression or, for logic SQL cannot express, a function of pandas Series
    whose parameter names match the count columns it reads.
    """

    name: str
    formula: str | Callable
    result_type: str = "double"

    def column(self) -> Column:
        """Return the formula as a Column of type ``result_type``, aliased to ``name``."""
        if isinstance(self.formula, str):
            return expr(self.formula).cast(self.result_type).alias(self.name)
        input_cols = inspect.signature(self.formula).parameters
        return pandas_udf(self.formula, self.result_type)(*input_cols).alias(self.name)


SLASH_LINE = (
    RateFormula("batting_average", ratio("h", "ab"), "double"),
    RateFormula("on_base", ratio("h + bb + hbp", "ab + bb + hbp + sf"), "double"),
    RateFormula("slugging", ratio("h + h2b + 2 * h3b + 3 * hr", "ab"), "double"),
)


def career_custom_rates(
    batting: DataFrame, formulas: Sequence[RateFormula]
) -> DataFrame:
    """Apply the given formulas to every player's career totals."""
    return career_counts(batting).select(
        "playerid", *(formula.column() for formula in formulas)
    )
