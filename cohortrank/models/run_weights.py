"""Estimate the run values of the six wOBA events by regression on team seasons."""

from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations_with_replacement
from math import sqrt

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline, pandas_udf

from cohortrank.functions import woba
from cohortrank.functions.columns import floor_to, named_columns, total

# Maps each weight column to the run value column for the same event.
RUN_VALUES = {weight: f"run_{weight.removeprefix('w')}" for weight in woba.EVENTS}

_FEATURES = {
    RUN_VALUES[weight]: event.format(**{count: total(count) for count in woba.COUNTS})
    for weight, event in woba.EVENTS.items()
}
_VARIABLES = (*_FEATURES, "runs")
_VARIABLE_PAIRS = list(combinations_with_replacement(range(len(_VARIABLES)), 2))


def fit_run_weights(batting: DataFrame, min_team_seasons: int = 20) -> DataFrame:
    """Regress team runs on the six events per decade, using least squares with no intercept.

    Spark aggregates each decade into exact sums of cross products. The resulting small system is
    solved in rational arithmetic, so decades without a unique solution are reliably detected and
    dropped.
    """
    team_seasons = (
        batting.where("teamid IS NOT NULL")
        .groupBy("teamid", "yearid")
        .agg(*named_columns(**_FEATURES, runs=total("r")))
    )
    products = ", ".join(
        f"sum(CAST({_VARIABLES[i]} AS DECIMAL(19, 0)) * {_VARIABLES[j]})"
        for i, j in _VARIABLE_PAIRS
    )
    decades = (
        team_seasons.groupBy(*named_columns(decade=floor_to("yearid", 10)))
        .agg(*named_columns(team_seasons="count(*)", products=f"array({products})"))
        .where(f"team_seasons >= {min_team_seasons:d}")
    )
    fields = ", ".join(f"{name}: DOUBLE" for name in (*_FEATURES, "rmse"))
    solve_udf = pandas_udf(_solve_per_decade, f"ARRAY<STRUCT<{fields}>>")
    return decades.select(
        "decade", "team_seasons", inline(solve_udf("products", "team_seasons"))
    )


def _solve_per_decade(products: pd.Series, observations: pd.Series) -> pd.Series:
    return pd.Series(
        [_solve_normal_equations(*decade) for decade in zip(products, observations)],
        dtype=object,
    )


def _solve_normal_equations(
    products: Sequence, observations: int
) -> list[dict[str, float]]:
    """Return the unique solution as a one-element list, or an empty list for a singular system."""
    size = len(_VARIABLES)
    matrix = [[Fraction(0)] * size for _ in range(size)]
    for (i, j), product in zip(_VARIABLE_PAIRS, products):
        matrix[i][j] = matrix[j][i] = Fraction(product)
    # A zero pivot in a Gram matrix means that the features are linearly dependent.
    for col in range(size - 1):
        if matrix[col][col] == 0:
            return []
        pivot_row = [value / matrix[col][col] for value in matrix[col]]
        matrix = [
            [value - row[col] * p for value, p in zip(row, pivot_row)] for row in matrix
        ]
        matrix[col] = pivot_row
    *coefficients, squared_residuals = (float(row[-1]) for row in matrix)
    return [
        {
            **dict(zip(_FEATURES, coefficients)),
            "rmse": sqrt(squared_residuals / observations),
        }
    ]
