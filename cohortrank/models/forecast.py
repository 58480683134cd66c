"""Forecast next-season wOBA for regular players."""

import numpy as np
from pyspark.sql import DataFrame

from cohortrank.functions import woba
from cohortrank.functions.columns import named_columns, total
from cohortrank.plans.careers import with_fractional_points
from cohortrank.plans.seasons import season_sums
from cohortrank.rules import MAIN_RULES, UNIDENTIFIED_PLAYER
from cohortrank.storage.workspace import checkpoint_with_metrics

_CAREER_WINDOW = "PARTITION BY playerid ORDER BY yearid"

# Lookback windows for the model's features, in years.
_LOOKBACK_YEARS = {"last": 1, "recent": 3, "career": "UNBOUNDED"}

# Experience is capped at this many seasons in the linear ageing term.
_MAX_CAREER_YEARS = 25

# Sample size at which an observed rate is about half signal and half noise.
_SHRINKAGE_CONSTANT = 400

# Noise variance over prior variance. Features are scaled so that a coefficient of about 0.3 is
# plausible, and the noise in a single season is about 0.03.
_RIDGE_PENALTY = (0.03 / 0.3) ** 2


def next_season_forecast(
    batting: DataFrame,
    weights: DataFrame,
    first_forecast_year: int = MAIN_RULES.before_year,
    min_denominator: int = 200,
) -> DataFrame:
    """Forecast each qualifying season that follows another, from ``first_forecast_year`` on.

    Fits a ridge regression of the year-over-year change in wOBA on such seasons before that year.
    The features are the player's past rates, each shrunk according to its sample size, and their
    years of experience. With fewer training examples, forecasts stay closer to last year's rate.
    """
    is_training = f"yearid < {first_forecast_year:d}"
    examples, feature_names = _build_features(batting, weights, min_denominator)
    terms = [*feature_names, "(actual_woba - previous_woba)"]
    products = (
        total(f"IF({is_training}, {a} * {b}, 0)") for a in feature_names for b in terms
    )
    examples, sums = checkpoint_with_metrics(
        examples, **{f"sum_{n}": sql for n, sql in enumerate(products)}
    )
    moments = np.array([value or 0.0 for value in sums.values()]).reshape(
        len(feature_names), -1
    )
    coefficients = np.linalg.solve(
        moments[:, :-1] + _RIDGE_PENALTY * np.eye(len(feature_names)), moments[:, -1]
    )
    delta_expr = " + ".join(
        f"{value}D * {name}"
        for value, name in zip(coefficients.tolist(), feature_names)
    )
    forecast = named_columns(predicted_woba=f"previous_woba + {delta_expr}")
    return examples.filter(f"NOT {is_training}").select(
        "playerid", "yearid", "previous_woba", "actual_woba", *forecast
    )


def _build_features(
    batting: DataFrame, weights: DataFrame, min_denominator: int
) -> tuple[DataFrame, list[str]]:
    """Return the seasons used for training and forecasting, and their feature column names."""
    # A row with a missing count has a null numerator or denominator, so it gives no usable rate.
    is_complete = "points IS NOT NULL AND denominator IS NOT NULL"
    seasons = season_sums(
        batting.filter(f"playerid != '{UNIDENTIFIED_PLAYER}'"),
        weights,
        sound_points=total(f"IF({is_complete}, {woba.POINTS_WITH_FINE}, 0)"),
        sound_chances=total(f"IF({is_complete}, denominator, 0)"),
    )
    history_exprs = {
        "experience": f"row_number() OVER ({_CAREER_WINDOW})",
        "previous_woba": _trailing_sum(woba.WOBA, years=1),
        "previous_denominator": _trailing_sum("denominator", years=1),
    }
    ageing_terms = [
        "ln(experience) / 10",
        f"least(experience, {_MAX_CAREER_YEARS}) / 50",
    ]
    feature_exprs = ["1D", "previous_woba", *ageing_terms]
    for lookback, years in _LOOKBACK_YEARS.items():
        history_exprs[f"{lookback}_points"] = _trailing_sum("sound_points", years)
        history_exprs[f"{lookback}_chances"] = _trailing_sum("sound_chances", years)
        # Pairing the shrunk rate with its reliability lets the model learn the mean to regress to.
        smoothed_denominator = f"(abs({lookback}_chances) + {_SHRINKAGE_CONSTANT})"
        shrunk_rate = (
            f"{lookback}_points / {woba.POINTS_PER_UNIT} / {smoothed_denominator}"
        )
        feature_exprs += [shrunk_rate, f"{lookback}_chances / {smoothed_denominator}"]
    feature_columns = {f"input_{i}": sql for i, sql in enumerate(feature_exprs)}
    examples = (
        with_fractional_points(seasons)
        .select("*", *named_columns(**history_exprs))
        .filter(f"denominator >= {min_denominator:d}")
        .filter(f"previous_denominator >= {min_denominator:d}")
        .select(
            "playerid",
            "yearid",
            "previous_woba",
            *named_columns(actual_woba=woba.WOBA, **feature_columns),
        )
    )
    return examples, list(feature_columns)


def _trailing_sum(expr: str, years: int | str) -> str:
    return f"sum({expr}) OVER ({_CAREER_WINDOW} RANGE BETWEEN {years} PRECEDING AND 1 PRECEDING)"
