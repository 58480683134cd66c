"""Publish weights for all seasons."""

import logging

from pyspark.sql import DataFrame

from cohortrank.functions.woba import EVENTS
from cohortrank.models.season_weights import MISSING, impute_missing_weights
from cohortrank.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

COMPLETED = "completed_weights"
WITHOUT_WEIGHTS = "seasons_without_weights"


def store_completed_weights(
    batting: DataFrame, weights: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Save and return ``completed_weights``, which any search accepts as its weights input.

    Seasons whose weights cannot be imputed are written to ``seasons_without_weights`` and logged
    in a warning.
    """
    destination = (
        f"IF(origin = '{MISSING}', '{WITHOUT_WEIGHTS}', '{COMPLETED}') AS destination"
    )
    seasons = impute_missing_weights(batting, weights).selectExpr("*", destination)
    columns_by_table = {
        COMPLETED: ["yearid", *EVENTS, "origin"],
        WITHOUT_WEIGHTS: ["yearid"],
    }
    warehouse.save_routed(seasons, "destination", columns_by_table)
    if missing_years := sorted(
        row.yearid for row in warehouse.table(WITHOUT_WEIGHTS).collect()
    ):
        log.warning(
            "No weights could be derived for %s", ", ".join(map(str, missing_years))
        )
    return warehouse.table(COMPLETED)
