"""Impute weights for seasons that have none published, such as the latest season."""

from pyspark.sql import DataFrame

from cohortrank.functions import woba
from cohortrank.functions.columns import floor_to, named_columns, total
from cohortrank.functions.ratios import ratio
from cohortrank.models.run_weights import RUN_VALUES, fit_run_weights
from cohortrank.operators.joins import broadcast_if_small

PUBLISHED = "published"
DERIVED = "derived"
MISSING = "missing"


def impute_missing_weights(batting: DataFrame, weights: DataFrame) -> DataFrame:
    """Return the six weights and their ``origin`` for every published or played season.

    A season without published weights uses its decade's fitted run values, scaled so that the
    season's events have a mean weight of 1. It stays ``missing``, with null weights, if its decade
    has no fit or its total event count or run value is not positive. Published weights are
    returned unchanged.
    """
    count_sums = {column: total(column) for column in woba.COUNTS}
    event_sums = {
        weight: event.format(**count_sums) for weight, event in woba.EVENTS.items()
    }
    unpublished = (
        batting.groupBy("yearid")
        .agg(*named_columns(**event_sums))
        .join(weights, "yearid", "left_anti")
    )
    unpublished = unpublished.select("*", *named_columns(decade=floor_to("yearid", 10)))

    event_count = " + ".join(woba.EVENTS)
    runs = " + ".join(
        f"{weight} * {run_value}" for weight, run_value in RUN_VALUES.items()
    )
    scale = named_columns(
        scale=f"IF({event_count} > 0 AND {runs} > 0, ({event_count}) / ({runs}), NULL)"
    )
    scaled = unpublished.join(fit_run_weights(batting), "decade", "left").select(
        "*", *scale
    )
    derived_columns = named_columns(
        **{weight: f"{run_value} * scale" for weight, run_value in RUN_VALUES.items()},
        origin=f"IF(scale IS NULL, '{MISSING}', '{DERIVED}')",
    )
    published = weights.selectExpr("yearid", *woba.EVENTS, f"'{PUBLISHED}' AS origin")
    return published.unionByName(scaled.select("yearid", *derived_columns))


def careers_with_derived_seasons(
    batting: DataFrame, imputed_weights: DataFrame
) -> DataFrame:
    """Compute each player's career wOBA both with and without the seasons that use derived weights.

    Published seasons are summed in points; derived seasons are summed without rounding.
    """
    is_published = f"origin = '{PUBLISHED}'"
    point_exprs = {
        f"{w}_points": f"IF({is_published}, {woba.to_points(w)}, NULL)"
        for w in woba.EVENTS
    }
    season_weights = broadcast_if_small(
        imputed_weights.select("*", *named_columns(**point_exprs))
    )
    subtotal_aggs = named_columns(
        points=total(woba.weighted_events("{}_points")),
        denominator=f"sum(coalesce({woba.ROW_DENOMINATOR}, 0)) FILTER (WHERE {is_published})",
        derived=total(f"IF({is_published}, 0, {woba.ROW_POINTS})"),
        chances=total(woba.ROW_DENOMINATOR),
        total_ab=total("ab"),
        max_yearid="max(yearid)",
    )
    # Aggregate each derived season separately and all published seasons together.
    joined = batting.join(season_weights, "yearid")
    subtotals = joined.groupBy(
        "playerid", *named_columns(gap=f"IF({is_published}, NULL, yearid)")
    ).agg(*subtotal_aggs)
    points_per_unit = f"{woba.POINTS_PER_UNIT}D"
    career_aggs = named_columns(
        woba=ratio(
            f"sum(points) + {points_per_unit} * sum(derived)",
            f"{points_per_unit} * sum(chances)",
        ),
        total_ab="sum(total_ab)",
        max_yearid="max(max_yearid)",
        derived_seasons="count(gap)",
        published_woba=ratio("sum(points)", f"{points_per_unit} * sum(denominator)"),
    )
    return subtotals.groupBy("playerid").agg(*career_aggs)
