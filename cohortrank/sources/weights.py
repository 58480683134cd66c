"""Build one row of weights per season from input lines that may be duplicated or malformed."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from cohortrank.functions.columns import named_columns
from cohortrank.functions.woba import EVENTS
from cohortrank.storage.workspace import checkpoint_with_metrics

log = logging.getLogger(__name__)


def deduplicate_weights(
    lines: DataFrame, *, latest_by: Sequence[str] = (), allow_unreadable: bool = False
) -> DataFrame:
    """Deduplicate rows of ``yearid`` and six weights (null if unparseable) to one row per season.

    Exact duplicates and rows without a year, such as repeated headers, are dropped. Two cases
    would silently change the rates, so they raise a ``ValueError`` listing the affected seasons:

    * Valid rows conflict. With ``latest_by``, the latest row by those columns is kept instead.
    * A season has no valid row. With ``allow_unreadable``, the season is omitted instead.

    When either case is allowed, the affected seasons are logged as a warning.
    """
    weights = ", ".join(EVENTS)
    valid_filter = (
        f"FILTER (WHERE {' AND '.join(f'{name} IS NOT NULL' for name in EVENTS)})"
    )
    aggregates = named_columns(
        chosen=f"max(struct({', '.join([*latest_by, weights])})) {valid_filter}",
        conflicting=f"min(struct({weights})) {valid_filter} != max(struct({weights})) {valid_filter}",
    )
    seasons_df, years_by_issue = checkpoint_with_metrics(
        lines.filter("yearid IS NOT NULL").groupBy("yearid").agg(*aggregates),
        conflicting=_years_where("conflicting"),
        unreadable=_years_where("chosen IS NULL"),
    )
    for issue, allowed in (
        ("conflicting", latest_by),
        ("unreadable", allow_unreadable),
    ):
        if years_by_issue[issue]:
            message = f"the weights of {years_by_issue[issue]} are {issue}"
            if not allowed:
                raise ValueError(message)
            log.warning(message)
    valid_df = seasons_df.filter("chosen IS NOT NULL")
    return valid_df.select("yearid", *(f"chosen.{name}" for name in EVENTS))


def _years_where(condition: str) -> str:
    return f"array_join(sort_array(collect_list(IF({condition}, yearid, NULL))), ', ')"
