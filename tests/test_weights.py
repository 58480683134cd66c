"""Tests for ingested, high-precision and derived wOBA weights. All malformed lines are synthetic."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from cohortrank.functions.woba import EVENTS
from cohortrank.jobs.loading import load_documents
from cohortrank.jobs.search import search_exports
from cohortrank.jobs.staged import read_loaded_documents
from cohortrank.plans import documents
from cohortrank.plans.candidates import find_candidates
from cohortrank.plans.players import player_careers
from cohortrank.queries import models
from cohortrank.sources.tables import read_records
from tests.builders import make_delivery_rows, read_rows, season_weights, table
from tests.comparison import assert_rows_equal

HEADER = "yearID,wBB,wHBP,w1B,w2B,w3B,wHR"
VALID_WEIGHTS_LINES = [HEADER, "1989,1,1,1,2,3,4", "1990,1,1,1,2,3,4"]
BATTING_LINES = [
    "playerID,yearID,AB,H,2B,3B,HR,BB,IBB,HBP,SF",
    "a,1989,10,1",
    "a,1990,30,9",
]


@pytest.fixture
def document_careers(spark, warehouse):
    def compute_careers(weight_lines: list[str], **options):
        lines = make_delivery_rows("woba", "w.csv", weight_lines) + make_delivery_rows(
            "batting", "b.csv", BATTING_LINES
        )
        load_documents(table(spark, "csv_lines", lines), warehouse)
        records = read_loaded_documents(warehouse, **options)
        careers_df = documents.career_woba(records.batting, records.weights)
        return careers_df.select("career_woba", "total_ab")

    return compute_careers


def test_ignores_repeated_headers_and_equivalent_or_malformed_duplicates(
    document_careers,
):
    extra_lines = [
        HEADER,
        VALID_WEIGHTS_LINES[2],
        "1990,1.0,1.00,1,2,3,4",
        "1990,NA,1,1,2,3,4",
    ]
    assert_rows_equal(document_careers(VALID_WEIGHTS_LINES + extra_lines), [(0.25, 40)])


def test_conflicting_weights_raise_error_naming_season(document_careers):
    with pytest.raises(ValueError, match="weights of 1990 are conflicting"):
        document_careers([*VALID_WEIGHTS_LINES, "1990,1,1,1.1,2,3,4"])


def test_season_with_unreadable_weights_is_skipped_only_when_allowed(
    document_careers, caplog
):
    weight_lines = [HEADER, "1989,1,1,1.00005,2,3,4", "1990,NA,1,1,2,3,4"]
    with pytest.raises(ValueError, match="weights of 1990 are unreadable"):
        document_careers(weight_lines)
    assert_rows_equal(
        document_careers(weight_lines, allow_unreadable_weights=True), [(0.100005, 10)]
    )
    assert "weights of 1990 are unreadable" in caplog.text


def test_five_decimal_weights_preserve_exact_ties(spark, hand_dir):
    weights_df = table(spark, "woba_weights", [season_weights(2000, w1b=0.88553)])
    candidates_df = find_candidates(
        player_careers(read_records(spark, hand_dir)._replace(weights=weights_df))
    )
    stats_by_player = {
        row.playerid: (row.woba, row.percentage) for row in candidates_df.collect()
    }
    assert "on_the_bar" not in stats_by_player
    assert stats_by_player["unweighted_year"] == (0.3010802, 50.0)


def test_search_exports_uses_last_valid_weights_per_season(spark, warehouse, tmp_path):
    batting_lines = [
        "in,1989,5000.0,1500,0,0,0,0,NA,,?",
        "out,1990.0,5000,1500.00,0,0,0,0,,,1.5",
    ]
    appearance_lines = [
        "playerID,yearID,G_c",
        "in,1989,1.0",
        "out,1990,1",
        ",1990,1",
        "out,1990.5,1",
        "out",
    ]
    lines = [
        *make_delivery_rows("woba", "w1.csv", VALID_WEIGHTS_LINES),
        *make_delivery_rows(
            "woba", "w2.csv", [HEADER, "1990,1,1,1.00001,2,3,4", "1990,1,1,NaN,2,3,4"]
        ),
        *make_delivery_rows("batting", "b.csv", [BATTING_LINES[0], *batting_lines]),
        *make_delivery_rows("appearances", "a.csv", appearance_lines),
        *make_delivery_rows(
            "halloffame", "h.csv", ["playerID,yearID,inducted", "in,2000,Y"]
        ),
    ]
    lines_df = table(spark, "csv_lines", lines)
    output_path = str(tmp_path / "out.csv")
    candidates_df = search_exports(lines_df, warehouse=warehouse, output=output_path)
    assert_rows_equal(candidates_df, [("out", "C", 0.300003, 100.0)])
    assert_rows_equal(
        warehouse.table("quarantine").select("file_name", "line_no", "reason"),
        [
            ("a.csv", 4, "bad_value"),
            ("a.csv", 5, "bad_value"),
            ("a.csv", 6, "bad_shape"),
        ],
    )
    assert_rows_equal(
        warehouse.table("inferred_types")
        .filter("dataset = 'appearances'")
        .drop("dataset"),
        [
            ("playerid", "string", 1, 0, 0, 3),
            ("yearid", "int", 0, 3, 1, 0),
            ("g_c", "int", 0, 4, 0, 0),
        ],
    )


def get_event_counts(row: dict) -> np.ndarray:
    h, h2b, h3b, hr, bb, ibb, hbp = (
        row[c] or 0 for c in "h h2b h3b hr bb ibb hbp".split()
    )
    return np.array([bb - ibb, hbp, h - h2b - h3b - hr, h2b, h3b, hr], float)


def compute_woba(rows: list[dict], weights: dict[int, np.ndarray]) -> float | None:
    rows = [row for row in rows if row["yearid"] in weights]
    numerator_rows = [
        r for r in rows if None not in (r["h"], r["h2b"], r["h3b"], r["hr"], r["bb"])
    ]
    denominator_rows = [r for r in rows if None not in (r["ab"], r["bb"])]
    denominator = sum(
        r["ab"] + get_event_counts(r)[:2].sum() + (r["sf"] or 0)
        for r in denominator_rows
    )
    numerator = sum(
        get_event_counts(row) @ weights[row["yearid"]] for row in numerator_rows
    )
    return (float(numerator / denominator) if denominator else 0.0) if rows else None


def test_derived_weights_match_reference_woba_for_careers_and_candidates(
    spark, small_dir, warehouse
):
    weight_rows = read_rows(small_dir, "woba_weights")
    published_weights = {
        row["yearid"]: np.array([row[name] for name in EVENTS]) for row in weight_rows
    }
    decade_weights = {
        r.decade: np.array(r[2:8])
        for r in models.fit_run_weights(spark, small_dir).collect()
    }
    rows_by_player = defaultdict(list)
    events_by_missing_year = Counter()
    for row in read_rows(small_dir, "batting"):
        rows_by_player[row["playerid"]].append(row)
        if (
            row["yearid"] not in published_weights
            and row["yearid"] // 10 * 10 in decade_weights
        ):
            events_by_missing_year[row["yearid"]] += get_event_counts(row)
    derived_weights = {
        year: decade_weights[year // 10 * 10]
        * events.sum()
        / (events @ decade_weights[year // 10 * 10])
        for year, events in events_by_missing_year.items()
    }
    expected = {}
    all_weights = published_weights | derived_weights
    for playerid, rows in rows_by_player.items():
        if weighted_rows := [row for row in rows if row["yearid"] in all_weights]:
            years = {row["yearid"] for row in weighted_rows}
            expected[playerid] = (
                *(
                    playerid,
                    compute_woba(rows, all_weights),
                    sum(row["ab"] or 0 for row in weighted_rows),
                ),
                *(
                    max(years),
                    len(years & derived_weights.keys()),
                    compute_woba(rows, published_weights),
                ),
            )
    assert derived_weights
    assert_rows_equal(
        models.complete_season_weights(spark, small_dir, warehouse), expected.values()
    )

    records = read_records(spark, small_dir)._replace(
        weights=warehouse.table("completed_weights")
    )
    candidates = find_candidates(player_careers(records)).collect()
    assert candidates and all(
        r.woba == pytest.approx(expected[r.playerid][1], abs=1e-9) for r in candidates
    )
