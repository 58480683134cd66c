"""Streaming aggregations of batting, appearances and corrections.

They reuse the formulas of the batch plans and set no watermark, since a season may arrive years
late. Results are therefore independent of arrival order and micro-batch boundaries.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortrank.functions import woba
from cohortrank.functions.columns import named_columns
from cohortrank.functions.positions import (
    SUMMED_OUTFIELD,
    PositionScheme,
    max_position_games,
)
from cohortrank.plans.careers import CAREER_SUMS, score_rows, with_fractional_points
from cohortrank.plans.corrections import get_latest_changes
from cohortrank.plans.players import POSITION
from cohortrank.plans.positions import primary_position
from cohortrank.sources.schemas import BATTING_SCHEMA, STINT_KEY
from cohortrank.streaming.base import UpsertStream


def career_woba_stream(
    batting: DataFrame, weights: DataFrame, folder: str
) -> UpsertStream:
    """Build a stream that maintains each player's career wOBA. The weights are static."""
    sums = named_columns(**CAREER_SUMS, batting_rows="count(*)")
    careers_df = score_rows(batting, weights).groupBy("playerid").agg(*sums)
    woba_df = with_fractional_points(careers_df).select(
        "playerid",
        *named_columns(woba=woba.WOBA),
        "total_ab",
        "max_yearid",
        "batting_rows",
    )
    return UpsertStream(woba_df, folder, ["playerid"])


def primary_position_stream(
    appearances: DataFrame, folder: str, scheme: PositionScheme = SUMMED_OUTFIELD
) -> UpsertStream:
    """Build a stream that maintains each player's most played position."""
    positions_df = primary_position(
        appearances, scheme, last_year="max(yearid)"
    ).select(
        "playerid",
        POSITION,
        *named_columns(position_games=max_position_games(scheme)),
        "last_year",
    )
    return UpsertStream(positions_df, folder, ["playerid"])


def latest_change_stream(changes: DataFrame, folder: str) -> UpsertStream:
    """Build a stream that maintains the latest change and distinct change count per stint.

    Deletes are retained as tombstones, so that an older upsert cannot restore a deleted stint.
    """
    latest_df = get_latest_changes(_deduplicate_changes(changes), changes="count(*)")
    output_df = latest_df.select(*BATTING_SCHEMA.names, "update_id", "op", "changes")
    return UpsertStream(output_df, folder, STINT_KEY)


def update_activity_stream(
    changes: DataFrame, folder: str, late_after_seconds: int = 3600
) -> UpsertStream:
    """Build a stream that counts distinct changes and late arrivals by issue date and operation."""
    delays_df = changes.selectExpr(
        *("update_id", "op", "yearid"),
        "CAST(issued_at AS DATE) AS issue_date",
        "CAST(received_at - issued_at AS DECIMAL(20, 6)) AS delay",
    )
    metrics = named_columns(
        changes="count(*)",
        late_changes=f"count_if(delay > {late_after_seconds:d})",
        max_delay_seconds="CAST(floor(max(delay)) AS BIGINT)",
        oldest_season="min(yearid)",
    )
    key = ["issue_date", "op"]
    activity_df = _deduplicate_changes(delays_df).groupBy(*key).agg(*metrics)
    return UpsertStream(activity_df, folder, key)


def _deduplicate_changes(changes: DataFrame) -> DataFrame:
    """Deduplicate redelivered changes by ``update_id``.

    Streaming ``dropDuplicates`` has no map-side combine, so a change that is resent in a loop
    would skew the shuffle onto one task. Each Arrow batch is therefore deduplicated first.
    """
    return changes.mapInArrow(_deduplicate_batches, changes.schema).dropDuplicates(
        ["update_id"]
    )


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.take(np.unique(batch["update_id"].to_numpy(), return_index=True)[1])
