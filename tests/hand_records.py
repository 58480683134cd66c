"""Handwritten synthetic careers, each named after its test case, and the expected candidates.

All hits are singles, weighted 1 in 2000 and 2017 and 1.5 in 2001. The inducted catchers have wOBAs
of .30, .32, .34 and .36, and the inducted first basemen .20 and .30.
"""

from tests.builders import make_ballot, season_weights, make_stint

CATCHER = [{"g_c": 100}]
FIRST_BASE = [{"g_1b": 100}]

# Each player's appearances rows, and their batting as (year, at-bats, hits).
_CAREERS = {
    "sets_bar": (CATCHER, [(2000, 5000, 1500)]),
    "inductee_2": (CATCHER, [(2000, 5000, 1600)]),
    "inductee_3": (CATCHER, [(2000, 5000, 1700)]),
    "second_ballot": (CATCHER, [(2000, 5000, 1800)]),
    "inducted_twice": (FIRST_BASE, [(2000, 5000, 1500)]),
    "manager": (FIRST_BASE, [(2000, 5000, 1000)]),
    "plain": (CATCHER, [(2000, 5000, 1650)]),
    "on_the_bar": (CATCHER, [(2000, 5000, 1500)]),
    "at_minimum": (CATCHER, [(2000, 4000, 1600)]),
    "too_recent": (CATCHER, [(2000, 5000, 2000), (2017, 10, 5)]),
    "two_seasons": (
        [{"g_c": 60}, {"g_c": 40}],
        [(2000, 3000, 900), (2001, 3000, 1200)],
    ),
    "lost_ballots": (CATCHER, [(2000, 5000, 1750)]),
    "unweighted_year": (CATCHER, [(2000, 5000, 1700), (2020, 9999, 9999)]),
    "tied_positions": ([{"g_c": 50, "g_1b": 50}], [(2000, 5000, 1850)]),
    "no_cohort": ([{"g_ss": 100}], [(2000, 5000, 2000)]),
    "first_baseman": (FIRST_BASE, [(2000, 5000, 1550)]),
    "above_manager": (FIRST_BASE, [(2000, 5000, 1250)]),
    "no_at_bats": (CATCHER, [(2000, 0, 0)]),
    "null_walks": (CATCHER, []),
    "dh_or_outfield": (
        [{"g_lf": 5, "g_cf": 5, "g_dh": 10, "g_of": 8}],
        [(2000, 5000, 2000)],
    ),
    "no_appearances": ([], [(2000, 5000, 2000)]),
}

TABLES = {
    "woba_weights": [
        season_weights(2000),
        season_weights(2001, w1b=1.5),
        season_weights(2017),
    ],
    "batting": [
        *(
            make_stint(name, *season)
            for name, (_, seasons) in _CAREERS.items()
            for season in seasons
        ),
        make_stint("null_walks", 2000, 5000, 1750, bb=None),
    ],
    "appearances": [
        {"playerid": name, "yearid": 2000, **games}
        for name, (rows, _) in _CAREERS.items()
        for games in rows
    ],
    "halloffame": [
        *(make_ballot(name, "Y") for name in ("sets_bar", "inductee_2", "inductee_3")),
        *(make_ballot("second_ballot", flag) for flag in ("N", "Y")),
        *(make_ballot("inducted_twice", "Y", yearid=year) for year in (2010, 2011)),
        *(make_ballot("lost_ballots", flag) for flag in ("N", "N", "y", "Y ", None)),
        make_ballot("manager", "Y", "Manager"),
    ],
}

# Listed in the order of the published report.
EXPECTED_CANDIDATES = [
    ("lost_ballots", "C", 0.35, 75.0),
    ("plain", "C", 0.33, 50.0),
    ("tied_positions", "C", 0.37, 100.0),
    ("two_seasons", "C", 0.45, 100.0),
    ("unweighted_year", "C", 0.34, 50.0),
    ("above_manager", "1B", 0.25, 50.0),
    ("first_baseman", "1B", 0.31, 100.0),
]
REPORT_HEADER = "playerID,most_played_position,woba,percentage"
EXPECTED_REPORT = [
    REPORT_HEADER,
    *(",".join(map(str, row)) for row in EXPECTED_CANDIDATES),
]
