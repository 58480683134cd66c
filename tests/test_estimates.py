"""Compare approximate results with exact values."""

import math
from bisect import bisect_left
from collections import defaultdict

import numpy as np
import pytest

from cohortrank.plans import distributions
from cohortrank.plans.thresholds import threshold_confidence
from cohortrank.queries import careers, seasons, thresholds
from cohortrank.rules import CandidateRules
from tests.builders import make_df
from tests.comparison import assert_matches_sql, fetch_sql_rows


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def group_and_sort_values(pairs) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return {key: sorted(values) for key, values in groups.items()}


def bootstrap_quartile_rank(size: int, probability: float) -> int:
    """Return the lowest rank where the lower quartile's exact bootstrap CDF reaches `probability`."""
    quartile_rank = math.ceil(size / 4)

    def cdf(rank: int) -> float:
        terms = (
            math.comb(size, k) * rank**k * (size - rank) ** (size - k)
            for k in range(quartile_rank)
        )
        return 1 - sum(terms) / size**size

    return bisect_left(range(1, size + 1), probability, key=cdf) + 1


def test_approx_quantiles_are_within_one_percent_rank_error(spark, data_dir):
    stats = fetch_sql_rows(careers.PLAYER_STATS_SQL, data_dir)
    groups = group_and_sort_values(((row[1], row[5]), row[3]) for row in stats)
    actual = thresholds.approx_position_quantiles(spark, data_dir).collect()
    assert sorted(row[:3] for row in actual) == sorted(
        (*group, pct) for group in groups for pct in (10, 25, 50, 75, 90)
    )
    for position, inducted, pct, player_count, estimate in actual:
        values = groups[position, inducted]
        rank = math.ceil(len(values) * pct / 100)
        tolerance = math.ceil(len(values) / 100)
        assert player_count == len(values)
        min_rank = max(rank - tolerance, 1)
        max_rank = min(rank + tolerance, player_count)
        assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def assert_within_one_percentile(rows) -> None:
    groups = group_and_sort_values(
        (r.most_played_position, (r.woba, r.percentage)) for r in rows
    )
    for pairs in groups.values():
        values, percentages = np.array(pairs).T
        assert (
            np.abs(
                percentages - 100 * np.searchsorted(values, values) / len(values)
            ).max()
            <= 1
        )
        assert (
            (np.diff(percentages) >= 0).all()
            and 0 <= percentages[0]
            and percentages[-1] <= 100
        )


def test_approx_percentages_are_within_one_point_and_monotonic(spark, data_dir):
    actual_df = thresholds.approx_percentage_beaten(spark, data_dir)
    columns = "playerid, most_played_position, inducted, woba"
    stats_sql = f"SELECT {columns} FROM ({careers.PLAYER_STATS_SQL})"
    assert_matches_sql(actual_df.drop("percentage"), stats_sql, data_dir)
    assert_within_one_percentile(actual_df.collect())


def test_approx_percentages_handle_single_player_groups_and_many_ties(spark):
    players_df = spark.range(30_000).selectExpr(
        "CAST(id AS STRING) AS playerid",
        "CASE WHEN id = 0 THEN 'P' WHEN id < 4 THEN 'DH' ELSE 'C' END AS most_played_position",
        "IF(id % 3 = 0, 300, id % 997) AS points",
        *(
            "1L AS denominator",
            "1L AS total_ab",
            "2000L AS max_yearid",
            "false AS is_inducted",
        ),
    )
    assert_within_one_percentile(
        distributions.approx_percentage_beaten(players_df).collect()
    )


def test_approx_distinct_player_counts_are_within_five_percent(spark, data_dir):
    exact_sql = """
        SELECT ['league', 'decade', NULL, 'all'][grouping(decade, lgid) + 1], decade, lgid,
               count(*), count(DISTINCT playerid)
        FROM (SELECT *, 10 * floor(yearid / 10)::BIGINT AS decade FROM batting)
        GROUP BY ROLLUP (decade, lgid)"""
    expected = {row[:4]: row[4] for row in fetch_sql_rows(exact_sql, data_dir)}
    actual = {
        row[:4]: row[4]
        for row in seasons.approx_distinct_players(spark, data_dir).collect()
    }
    assert actual == pytest.approx(expected, rel=0.05, abs=2)


def test_confidence_intervals_contain_published_thresholds(spark, data_dir):
    actual_df = thresholds.threshold_confidence(spark, data_dir)
    assert_matches_sql(
        actual_df.drop("low", "high"), thresholds.POSITION_THRESHOLDS_SQL, data_dir
    )
    assert actual_df.filter("NOT threshold BETWEEN low AND high").isEmpty()


def test_confidence_intervals_match_exact_bootstrap_across_cohort_sizes(spark):
    sizes = [*range(1, 101), 250, 600]
    players_df = make_df(
        spark,
        "playerid string, most_played_position string, points long",
        [
            (f"{size} {rank}", str(size), rank)
            for size in sizes
            for rank in range(1, size + 1)
        ],
    ).selectExpr(
        "*",
        *("1L AS denominator", "1L AS total_ab", "2000L AS max_yearid"),
        *("true AS in_cohort", "true AS is_inducted"),
    )
    scheme = {str(size): () for size in sizes}
    rules = CandidateRules(positions=tuple(scheme), position_scheme=scheme)
    actual = threshold_confidence(players_df, rules).collect()
    assert len(actual) == len(sizes)
    for _, size, _, low, high in actual:
        assert (
            bootstrap_quartile_rank(size, 0.04)
            <= round(low * 1000)
            <= bootstrap_quartile_rank(size, 0.06)
        )
        assert (
            bootstrap_quartile_rank(size, 0.94)
            <= round(high * 1000)
            <= bootstrap_quartile_rank(size, 0.96)
        )
