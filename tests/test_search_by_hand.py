"""Test the candidate search against hand-calculated results for a small set of careers."""

from dataclasses import replace

import pytest

from cohortrank.plans.candidates import find_candidates, count_inductees_outranked
from cohortrank.plans.comparisons import candidate_scenarios
from cohortrank.plans.players import player_careers, player_stats
from cohortrank.plans.thresholds import simulate_induction_rounds, position_thresholds
from cohortrank.rules import MAIN_RULES, PLAYER_CATEGORY_RULES, CandidateRules
from cohortrank.sources.tables import read_records
from tests.builders import make_df
from tests.comparison import assert_rows_equal
from tests.hand_records import EXPECTED_CANDIDATES


@pytest.fixture
def records(spark, hand_dir):
    return read_records(spark, hand_dir)


def search(records, rules):
    return find_candidates(player_careers(records, rules), rules)


def test_main_rules(records, either_route):
    assert_rows_equal(search(records, MAIN_RULES), EXPECTED_CANDIDATES)


def test_player_category_excludes_managers_from_thresholds_and_candidates(records):
    result = search(records, replace(MAIN_RULES, cohort_category="Player"))
    assert_rows_equal(
        result, [row for row in EXPECTED_CANDIDATES if row[0] != "above_manager"]
    )


def test_player_category_rules_derive_last_season_from_appearances(records):
    shared_candidates = [
        (i, p.lower(), w, pct)
        for i, p, w, pct in EXPECTED_CANDIDATES
        if i != "above_manager"
    ]
    recent_batter = ("too_recent", "c", 2005 / 5010, 100.0)
    assert_rows_equal(
        search(records, PLAYER_CATEGORY_RULES), [*shared_candidates, recent_batter]
    )


def test_eligibility_criteria_are_configurable(records):
    rules = CandidateRules(
        positions=("C",), percentile=100, min_at_bats=3999, before_year=2018
    )
    expected_ids = {"at_minimum", "too_recent", "two_seasons", "tied_positions"}
    assert {row.playerid for row in search(records, rules).collect()} == expected_ids


def test_thresholds_use_cohort_values_without_interpolation(records):
    assert_rows_equal(
        position_thresholds(player_careers(records)), [("C", 4, 0.3), ("1B", 2, 0.2)]
    )


def test_player_stats_edge_cases(records):
    rows = player_stats(player_careers(records)).collect()
    stats = {row.playerid: tuple(row)[1:] for row in rows}
    assert len(stats) == len(rows)
    assert "no_appearances" not in stats
    assert stats["second_ballot"] == ("C", 2000, 0.36, 5000, "Y")
    assert stats["no_at_bats"] == ("C", 2000, 0.0, 0, "N")
    assert stats["null_walks"] == ("C", 2000, 0.0, 5000, "N")
    assert stats["unweighted_year"] == ("C", 2000, 0.34, 5000, "N")
    assert stats["dh_or_outfield"][0] == "DH"


def test_induction_rounds_raise_threshold_until_no_candidates_remain(records):
    history = simulate_induction_rounds(player_careers(records)).filter(
        "most_played_position = 'C'"
    )
    assert_rows_equal(
        history.drop("most_played_position"),
        [
            (1, 4, 0.30, 5, 3),
            (2, 7, 0.32, 2, 1),
            (3, 8, 0.32, 1, 1),
            (4, 9, 0.33, 0, 0),
        ],
    )


def test_scenarios_accept_custom_parameter_grid(records):
    scenarios = candidate_scenarios(player_careers(records), [75, 75], [3999], [2001])
    assert_rows_equal(
        scenarios,
        [(75, 3999, 2001, "C", 4, 0.34, 3), (75, 3999, 2001, "1B", 2, 0.3, 1)],
    )


def test_ranking_distinguishes_rates_equal_at_double_precision(spark):
    scale = 10**13
    low = (300 * (scale + 1) + 1, scale + 1)
    high = (300 * scale + 1, scale)
    assert low[0] / low[1] == high[0] / high[1]
    players = make_df(
        spark,
        "playerid string, most_played_position string, max_yearid long, in_cohort boolean,"
        " points long, denominator long",
        [("member", "C", 2000, True, *low), ("higher", "C", 2000, False, *high)],
    )
    result = count_inductees_outranked(players).select("playerid", "beaten")
    assert_rows_equal(result, [("member", 0), ("higher", 1)])


@pytest.mark.parametrize(
    "mistake",
    [
        {"percentile": 0},
        {"percentile": 0.25},
        {"positions": ("LF",)},
        {"last_season_from": "x"},
    ],
)
def test_invalid_rules_raise_value_error(mistake):
    with pytest.raises(ValueError):
        CandidateRules(**mistake)
