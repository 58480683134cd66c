"""Tests for six-decimal weights, generated by scaling all weights by the same factor.

Every rate must scale by that factor, while ranks, ties and percentages stay unchanged.
"""

from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from cohortrank.functions.woba import EVENTS
from cohortrank.queries.index import QUERIES
from cohortrank.sources.schemas import TABLE_SCHEMAS
from tests.comparison import assert_rows_equal, fetch_sql_rows
from tests.test_queries_match_sql import SQL_BY_QUERY

SCALE_FACTOR = 1.001

REPORTS = [
    "candidate_changes_after_updates",
    "career_revision_history",
    "career_refresh_new_seasons",
    "career_trajectory",
    "era_adjusted_candidates",
    "era_adjusted_careers",
    "league_strength",
    "peak_five_years",
    "season_leaders",
    "stream_ballot_candidates",
    "stream_career_woba",
    "team_season_sql_functions",
    "variant_disagreements",
]
MODEL_COLUMNS = {
    "candidate_significance": ["playerid", "woba", "threshold", "std_error", "p_value"],
    "induction_probability": ["playerid", "round(probability, 4)"],
    "next_season_forecast": ["playerid", "yearid", "previous_woba", "actual_woba"],
}


@pytest.fixture(scope="module")
def fine_dir(small_dir, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("fine")
    for name in TABLE_SCHEMAS.keys() - {"woba_weights"}:
        (output_dir / f"{name}.parquet").symlink_to(
            Path(small_dir, f"{name}.parquet").resolve()
        )
    weights = pq.read_table(f"{small_dir}/woba_weights.parquet")
    for name in (*EVENTS, "woba", "wobascale"):
        column_index = weights.column_names.index(name)
        weights = weights.set_column(
            column_index, name, pc.multiply(weights[name], SCALE_FACTOR)
        )
    pq.write_table(weights, output_dir / "woba_weights.parquet")
    return str(output_dir)


def scale_rates(columns: Sequence[str], rows: Iterable[Sequence]) -> list[list]:
    rate_cols = {name for name in columns if "woba" in name} - {"woba_plus"}
    rate_cols |= {"threshold", "std_error"}
    return [
        [
            value * SCALE_FACTOR if value and name in rate_cols else value
            for name, value in zip(columns, row)
        ]
        for row in rows
    ]


@pytest.mark.parametrize("name", REPORTS)
def test_scaling_weights_changes_only_report_rates(spark, small_dir, fine_dir, name):
    actual_df = QUERIES[name](spark, fine_dir)
    assert_rows_equal(
        actual_df,
        scale_rates(actual_df.columns, fetch_sql_rows(SQL_BY_QUERY[name], small_dir)),
    )


@pytest.mark.parametrize("name", MODEL_COLUMNS)
def test_scaling_weights_changes_only_model_rates(spark, small_dir, fine_dir, name):
    columns = MODEL_COLUMNS[name]
    baseline_df, actual_df = (
        QUERIES[name](spark, path).selectExpr(*columns)
        for path in (small_dir, fine_dir)
    )
    assert_rows_equal(actual_df, scale_rates(columns, baseline_df.collect()))
