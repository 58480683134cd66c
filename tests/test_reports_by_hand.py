"""Test reports against hand-calculated results, covering ties, nulls and boundary values.

Tests extend the synthetic careers in ``hand_records`` with the rows each report needs.
"""

from datetime import datetime

import pytest

from cohortrank.plans.comparisons import candidate_backtest
from cohortrank.queries import (
    ballots,
    candidates,
    models,
    positions,
    seasons,
    thresholds,
)
from cohortrank.sources.tables import read_records
from tests.builders import make_ballot, season_weights, make_stint, write_data_folder
from tests.comparison import assert_rows_equal
from tests.hand_records import EXPECTED_CANDIDATES, TABLES


@pytest.fixture
def extended(tmp_path):
    def make_data_dir(catchers: list[dict] = (), **extra_rows: list[dict]) -> str:
        tables = {
            name: [*TABLES.get(name, []), *extra_rows.get(name, [])]
            for name in {*TABLES, *extra_rows}
        }
        tables["batting"] += catchers
        tables["appearances"] += [{**row, "g_c": 1} for row in catchers]
        return write_data_folder(tmp_path, tables)

    return make_data_dir


def test_candidate_funnel(spark, hand_dir):
    assert_rows_equal(
        candidates.candidate_funnel(spark, hand_dir),
        [
            ("C", 14, 13, 9, 7, 5, 500 / 7),
            ("1B", 4, 4, 2, 2, 2, 100.0),
            ("SS", 1, 1, 1, 1, 0, 0.0),
        ],
    )


def test_near_miss_players(spark, extended):
    extra_stints = [("too_short", 2000, 3000, 1200), ("tied", 2000, 4000, 1200)]
    extra_stints += [("both", 2017, 4000, 1600)]
    assert_rows_equal(
        candidates.near_miss_players(
            spark, extended([make_stint(*args) for args in extra_stints])
        ),
        [
            ("at_minimum", "C", 0.4, 0.3, 4000, 2000, "too_few_ab"),
            ("too_recent", "C", 2005 / 5010, 0.3, 5010, 2017, "too_recent"),
        ],
    )


def test_top_unballoted_candidates(spark, extended):
    tied_stints = [make_stint(f"twin_{n}", 2000, 5000, 1650) for n in range(7)]
    top_catchers = [("two_seasons", 0.45, 100.0), ("tied_positions", 0.37, 100.0)]
    top_catchers += [("unweighted_year", 0.34, 50.0), ("plain", 0.33, 50.0)]
    top_catchers += [(f"twin_{n}", 0.33, 50.0) for n in range(6)]
    assert_rows_equal(
        candidates.top_unballoted_candidates(spark, extended(tied_stints)),
        [("C", rank, *row) for rank, row in enumerate(top_catchers, start=1)]
        + [
            ("1B", 1, "first_baseman", 0.31, 100.0),
            ("1B", 2, "above_manager", 0.25, 50.0),
        ],
    )


def test_era_cohorts(spark, extended):
    hits = {"old_inductee": 1250, "old_tie": 1250, "old": 1300}
    data_dir = extended(
        [make_stint(name, 1999, 5000, h) for name, h in hits.items()],
        woba_weights=[season_weights(1999)],
        halloffame=[make_ballot("old_inductee", "Y")],
    )
    recent_era_rows = [
        (i, p, 2000, w, 4 if p == "C" else 2, pct)
        for i, p, w, pct in EXPECTED_CANDIDATES
    ]
    earlier_era_row = ("old", "C", 1980, 0.26, 1, 100.0)
    assert_rows_equal(
        candidates.era_cohort_candidates(spark, data_dir),
        [*recent_era_rows, earlier_era_row],
    )


def test_season_without_league_average_still_counts_toward_at_bats_and_last_season(
    spark, tmp_path
):
    split_stints = [
        make_stint("split", 2000, 3000, 1200),
        make_stint("split", 2001, 1001, 0),
    ]
    tables = TABLES | {
        "woba_weights": [
            season_weights(2000) | {"woba": 0.25},
            *TABLES["woba_weights"][1:],
        ],
        "batting": TABLES["batting"] + split_stints,
        "appearances": [*TABLES["appearances"], split_stints[0] | {"g_c": 1}],
    }
    # Without its second season, two_seasons exactly equals the threshold and does not qualify.
    expected = [
        (i, p, 400 * w, pct)
        for i, p, w, pct in EXPECTED_CANDIDATES
        if i != "two_seasons"
    ]
    result = candidates.era_adjusted_candidates(
        spark, write_data_folder(tmp_path, tables)
    )
    assert_rows_equal(result, [*expected, ("split", "C", 160.0, 100.0)])


def test_backtest(spark, extended):
    data_dir = extended(
        [make_stint("waited_five_years", 2005, 5000, 2000)],
        woba_weights=[season_weights(2005)],
        halloffame=[make_ballot("plain", "Y", yearid=2011)],
    )
    expected = [*EXPECTED_CANDIDATES, ("too_recent", "C", 0.4, 100.0)]
    assert_rows_equal(
        candidate_backtest(read_records(spark, data_dir), [2009, 2010]),
        [(2010, *row, 2011 if row[0] == "plain" else None) for row in expected],
    )


def test_variant_disagreements(spark, hand_dir):
    assert_rows_equal(
        candidates.variant_disagreements(spark, hand_dir),
        [
            ("above_manager", "only_main", "1B", None, 50.0, None),
            ("too_recent", "only_variant", None, "C", None, 100.0),
        ],
    )


def test_changes_after_updates(spark, extended):
    changes = [
        ("upsert", make_stint("sets_bar", 2000, 5000, 1)),
        ("upsert", make_stint("sets_bar", 2000, 5000, 1650)),
        ("upsert", make_stint("at_minimum", 2000, 4001, 1600)),
        ("delete", make_stint("first_baseman", 2000, None, None)),
    ]
    change_feed = [
        {"update_id": update_id, "issued_at": datetime(2025, 8, 1), "op": op, **row}
        for update_id, (op, row) in enumerate(changes)
    ]
    assert_rows_equal(
        candidates.candidate_changes_after_updates(
            spark, extended(batting_updates=change_feed)
        ),
        [
            ("plain", "rescored", "C", 0.33, 0.33, 50.0, 25.0),
            ("at_minimum", "added", "C", None, 1600 / 4001, None, 100.0),
            ("first_baseman", "removed", "1B", 0.31, None, 100.0, None),
        ],
    )


def test_changes_after_validation(spark, extended):
    invalid_stints = [
        make_stint("on_the_bar", 2000, 0, 100),
        make_stint("plain", 2000, 1000, -1),
    ]
    all_hits_stint = make_stint("tied_positions", 2000, 1, 1)
    query = candidates.candidate_changes_after_validation
    assert_rows_equal(
        query(spark, extended(batting=[*invalid_stints, all_hits_stint])),
        [
            ("on_the_bar", "removed", "C", 0.32, None, 25.0, None),
            ("plain", "added", "C", None, 0.33, None, 50.0),
        ],
    )


def test_vetted_candidates(spark, extended):
    def make_shared_stint(playerid: str, at_bats: int) -> dict:
        return make_stint(playerid, 2030, at_bats, 30, teamid="T", g=1, r=1)

    links = [
        ("plain", "manager", 100),
        ("two_seasons", "alias", 101),
        ("lost_ballots", "x", 99),
    ]
    data_dir = extended(
        batting=[make_shared_stint(name, ab) for *names, ab in links for name in names]
    )
    expected_flags = {
        "plain": ("manager", "inducted_alias"),
        "two_seasons": ("alias", "shared_career"),
    }
    assert_rows_equal(
        models.vetted_candidates(spark, data_dir),
        [
            (*row, *expected_flags.get(row[0], (None, "sole_id")))
            for row in EXPECTED_CANDIDATES
        ],
    )


def test_trajectories(spark, hand_dir):
    expected = [
        ("two_seasons", 2000, 1, 3000, 0.3, False),
        ("two_seasons", 2001, 2, 6000, 0.45, True),
        ("at_minimum", 2000, 1, 4000, 0.4, False),
        ("null_walks", 2000, 1, 5000, 0.0, True),
        ("too_recent", 2000, 1, 5000, 0.4, True),
        ("too_recent", 2017, 2, 5010, 2005 / 5010, False),
        ("unweighted_year", 2000, 1, 5000, 0.34, True),
    ]
    result = seasons.career_trajectory(spark, hand_dir)
    assert_rows_equal(
        result.filter(result.playerid.isin([row[0] for row in expected])), expected
    )


def test_season_leaders(spark, extended):
    extra_stints = [
        ("third_ninth", 2000, 500, 170),
        ("enough", 2001, 400, 100),
        ("short", 2001, 399, 399),
    ]
    tied_leaders = ("too_recent", "no_cohort", "dh_or_outfield", "no_appearances")
    assert_rows_equal(
        seasons.season_leaders(
            spark, extended([make_stint(*args) for args in extra_stints])
        ),
        [
            *((2000, name, 1, 5000, 0.4, "N") for name in tied_leaders),
            (2000, "at_minimum", 1, 4000, 0.4, "N"),
            (2000, "tied_positions", 6, 5000, 0.37, "N"),
            (2000, "second_ballot", 7, 5000, 0.36, "Y"),
            (2000, "lost_ballots", 8, 5000, 0.35, "N"),
            (2000, "inductee_3", 9, 5000, 0.34, "Y"),
            (2000, "unweighted_year", 9, 5000, 0.34, "N"),
            (2000, "third_ninth", 9, 500, 0.34, "N"),
            (2001, "two_seasons", 1, 3000, 0.6, "N"),
            (2001, "enough", 2, 400, 0.375, "N"),
        ],
    )


def test_position_transitions(spark, tmp_path):
    games = {
        2000: {"g_c": 5, "g_1b": 5},
        2001: {"g_c": 1},
        2002: {"g_c": 1},
        2003: {"g_lf": 2, "g_rf": 2, "g_c": 3},
        2004: {"g_c": 0},
        2005: {"g_ss": 1},
        2007: {"g_p": 1},
    }
    rows = [
        {"playerid": "a", "yearid": year, **counts} for year, counts in games.items()
    ]
    assert_rows_equal(
        positions.position_transitions(
            spark, write_data_folder(tmp_path, {"appearances": rows})
        ),
        [("C", "C", 2, 1, 200 / 3), ("C", "OF", 1, 1, 100 / 3)],
    )


def test_first_ballots(spark, tmp_path):
    ballot_entries = [
        (2000, "A", None),
        (2000, None, 7),
        (2000, "C", 7),
        (2000, "B", 7),
        (2001, "A", 9),
    ]
    tables = {
        "batting": [
            make_stint(name, 1990, 1, 1) for name in ("tied", "tied", "blank", "never")
        ],
        "halloffame": [
            *(
                make_ballot("tied", "y", yearid=y) | {"votedby": voted_by, "votes": n}
                for y, voted_by, n in ballot_entries
            ),
            *[make_ballot("blank", "Y")] * 2,
        ],
    }
    assert_rows_equal(
        ballots.first_ballot_lookup(spark, write_data_folder(tmp_path, tables)),
        [
            ("tied", 5, 2000, "B", 7, "N"),
            ("blank", 2, 2010, None, None, "Y"),
            ("never", 0, None, None, None, "N"),
        ],
    )


def test_histogram(spark, tmp_path):
    careers = [
        (4000, 1160),
        (5000, 1450),
        (5000, 1449),
        (10, 9),
        (10, -1),
        (4001, None),
    ]
    batting = [make_stint(f"p{n}", 2000, *career) for n, career in enumerate(careers)]
    tables = {
        "woba_weights": [season_weights(2000)],
        "batting": batting,
        "appearances": [row | {"g_p": 1} for row in batting],
        "halloffame": [make_ballot("p3", "Y")],
    }
    assert_rows_equal(
        thresholds.woba_histogram(spark, write_data_folder(tmp_path, tables)),
        [
            ("P", "N", 29, 2, 1),
            ("P", "N", 28, 1, 1),
            ("P", "Y", 60, 1, 0),
            ("P", "N", 0, 2, 1),
        ],
    )


def test_waiting_times(spark, extended):
    data_dir = extended(halloffame=[make_ballot("above_manager", "Y", yearid=1999)])
    result = models.induction_waiting_times(spark, data_dir).filter(
        "most_played_position != 'C'"
    )
    assert_rows_equal(
        result,
        [
            ("1B", False, 10, 1, 1, 0, 1.0),
            ("1B", True, 0, 3, 1, 0, 1 / 3),
            ("1B", True, 10, 2, 1, 0, 2 / 3),
            ("1B", True, 11, 1, 0, 1, 2 / 3),
        ],
    )
