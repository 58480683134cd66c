"""Test the persisted career history with a small set of synthetic updates."""

from datetime import date, datetime

import pytest

from cohortrank.jobs.history import CareerHistory
from tests.builders import season_weights, make_stint, table
from tests.comparison import assert_rows_equal


def make_update(update_id: int, day: int, op: str, row: dict) -> dict:
    return {
        "update_id": update_id,
        "issued_at": datetime(2025, 8, day, 23, 59),
        "op": op,
        **row,
    }


def august_date(day: int) -> date:
    return date(2025, 8, day)


BATTING = [
    make_stint("a", 2000, 10, 2),
    *[make_stint("a", 2001, 5, 2)] * 2,
    make_stint("b", 2000, 4, 1),
]
INITIAL_UPDATES = [
    make_update(1, 5, "delete", make_stint("a", 2001, None, None)),
    make_update(2, 6, "upsert", make_stint("b", 2000, 4, 1)),
    make_update(3, 6, "upsert", make_stint("unweighted", 2030, 4, 1)),
]
LATE_UPDATES = [
    make_update(4, 2, "upsert", make_stint("a", 2000, 10, 6)),
    make_update(5, 9, "delete", make_stint("a", 2000, None, None)),
]


def test_late_arriving_updates_revise_history_after_interrupted_run(
    spark, tmp_path, monkeypatch
):
    def open_history() -> CareerHistory:
        weights_df = table(spark, "woba_weights", map(season_weights, (2000, 2001)))
        return CareerHistory(
            table(spark, "batting", BATTING), weights_df, str(tmp_path)
        )

    def simulate_crash(*_):
        raise InterruptedError

    history = open_history()
    history.apply(table(spark, "batting_updates", INITIAL_UPDATES))
    monkeypatch.setattr(history.careers, "upsert", simulate_crash)
    with pytest.raises(InterruptedError):
        history.apply(table(spark, "batting_updates", LATE_UPDATES * 2))
    open_history().apply(table(spark, "batting_updates", LATE_UPDATES))

    other_players = [
        ("b", 0, None, None, 0.25, 4, 2000),
        ("unweighted", 0, *[None] * 5),
    ]
    versions = [
        ("a", 0, None, august_date(2), 0.3, 20, 2001),
        ("a", 1, august_date(2), august_date(5), 0.5, 20, 2001),
        ("a", 2, august_date(5), august_date(9), 0.6, 10, 2000),
        ("a", 3, august_date(9), None, None, None, None),
    ]
    assert_rows_equal(history.read(), versions + other_players)
    assert_rows_equal(history.as_of(august_date(5)), [versions[2], *other_players])

    open_history().apply(
        table(spark, "batting_updates", INITIAL_UPDATES + LATE_UPDATES)
    )
    assert history.careers.labels() == ["changes-0", "changes-1"]
