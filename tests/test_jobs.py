"""Test batch job outputs (files, tables and views), including after reruns and crashes."""

import csv
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.errors import PySparkException

from cohortrank.jobs.catalog import register_data_folder, search_catalog
from cohortrank.jobs.loading import load_documents, load_typed, validate_batting
from cohortrank.jobs.search import search_csv, search_text_lines
from cohortrank.jobs.stores import BattingStore, CareerStore, Layout
from cohortrank.queries import (
    candidates,
    careers,
    deliveries,
    documents,
    lines,
    updates,
)
from cohortrank.rules import DOCUMENT_RULES, MAIN_RULES, PLAYER_CATEGORY_RULES
from cohortrank.sources.tables import read_table, read_tables
from tests.builders import write_csv_inputs, make_delivery_rows, read_rows, table
from tests.comparison import assert_matches_sql, assert_rows_equal, fetch_sql_rows
from tests.hand_records import EXPECTED_REPORT, REPORT_HEADER

RULE_SETS = [
    pytest.param(MAIN_RULES, candidates.HALL_CANDIDATES_SQL, id="main"),
    pytest.param(
        PLAYER_CATEGORY_RULES,
        candidates.HALL_CANDIDATES_PLAYER_CATEGORY_SQL,
        id="player",
    ),
]
BALLOT_HEADER = (
    "playerID,yearID,votedBy,ballots,needed,votes,inducted,category,needed_note"
)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed mid-run."""


def stop(*_, **__):
    raise SimulatedCrash


def assert_report(path, rules, expected: list[tuple]) -> None:
    with path.open(newline="", encoding="utf-8") as file:
        rows = [
            (playerid, pos, float(woba), float(pct))
            for playerid, pos, woba, pct in list(csv.reader(file))[1:]
        ]
    assert rows == sorted(rows, key=lambda row: (rules.positions.index(row[1]), row[0]))
    assert expected
    assert_rows_equal(rows, expected)


def list_temp_views(spark) -> set[str]:
    return {t.name for t in spark.catalog.listTables() if t.isTemporary}


@pytest.mark.parametrize(("rules", "sql"), RULE_SETS)
def test_csv_search_writes_single_sorted_file(spark, odd_dir, tmp_path, rules, sql):
    output = tmp_path / "candidates.csv"
    actual_df = search_csv(
        spark, **write_csv_inputs(odd_dir, tmp_path), output=str(output), rules=rules
    )
    assert_matches_sql(actual_df, sql, odd_dir)
    assert_report(output, rules, fetch_sql_rows(sql, odd_dir))


def test_csv_search_registers_temp_views_and_overwrites_output(
    spark, hand_dir, tmp_path
):
    output = tmp_path / "candidates.csv"
    output.write_text("an earlier and much longer report\n" * 100)
    search_csv(spark, **write_csv_inputs(hand_dir, tmp_path), output=str(output))
    assert output.read_text().splitlines() == EXPECTED_REPORT
    assert {"woba", "halloffame", "batting", "appearances"} < list_temp_views(spark)
    assert_matches_sql(
        spark.sql("SELECT * FROM player_stats"), careers.PLAYER_STATS_SQL, hand_dir
    )


@pytest.mark.parametrize(("rules", "sql"), RULE_SETS)
def test_catalog_search_applies_rules(spark, odd_dir, warehouse, tmp_path, rules, sql):
    register_data_folder(warehouse, odd_dir)
    search_catalog(spark, warehouse.database, str(tmp_path / "out.csv"), rules)
    assert_report(tmp_path / "out.csv", rules, fetch_sql_rows(sql, odd_dir))


def test_catalog_search_reports_empty_result(
    spark, hand_dir, warehouse, tmp_path, caplog
):
    register_data_folder(warehouse, hand_dir)
    no_match_rules = replace(MAIN_RULES, min_at_bats=10**6)
    assert search_catalog(
        spark, warehouse.database, str(tmp_path / "out.csv"), no_match_rules
    ).isEmpty()
    assert (tmp_path / "out.csv").read_text() == REPORT_HEADER + "\n"
    assert "no candidates" in caplog.text


def test_catalog_search_drops_temp_views_on_error(spark, hand_dir, warehouse, tmp_path):
    register_data_folder(warehouse, hand_dir)
    views_before = list_temp_views(spark)
    with pytest.raises(IsADirectoryError):
        search_catalog(spark, warehouse.database, str(tmp_path))
    assert list_temp_views(spark) == views_before


def test_register_data_folder_raises_on_missing_table(warehouse, tmp_path):
    with pytest.raises(PySparkException, match="PATH_NOT_FOUND"):
        register_data_folder(warehouse, str(tmp_path / "nowhere"))


def test_text_search_writes_candidates_and_quarantines_rejects(
    spark, odd_dir, tmp_path
):
    raw_lines = [row["line"] for row in read_rows(odd_dir, "stat_lines")]
    paths = [tmp_path / "one.txt", tmp_path / "two.txt"]
    for path, file_lines in zip(paths, (raw_lines[::2], raw_lines[1::2])):
        path.write_bytes("".join(f"{line}\n" for line in file_lines).encode())
    inputs = write_csv_inputs(odd_dir, tmp_path)
    output = tmp_path / "output"
    lookup_paths = {name: inputs[name] for name in ("weights", "ballots")}
    search_text_lines(spark, lines=str(paths[0]), **lookup_paths, output=str(output))
    search_text_lines(
        spark, lines=list(map(str, paths)), **lookup_paths, output=str(output)
    )

    output_lines = [
        line
        for part in output.glob("candidates/part-*")
        for line in part.read_text().splitlines()
    ]
    expected = fetch_sql_rows(lines.HALL_CANDIDATES_TEXT_LINES_SQL, odd_dir)
    assert sorted(output_lines) == sorted(row[-1] for row in expected)
    rejected_sql = f"""
        WITH {lines.ROUTED_LINES} SELECT line, route AS reason FROM routed NATURAL JOIN stat_lines
        WHERE route IN ('empty', 'bad_shape', 'bad_number')"""
    assert_matches_sql(
        spark.read.parquet(f"{output}/rejected").drop("file_name"),
        rejected_sql,
        odd_dir,
    )


def test_every_non_header_line_is_accepted_or_rejected(spark, odd_dir, warehouse):
    accepted_df = lines.lines_tagged_records(spark, odd_dir, warehouse).select(
        "line_id"
    )
    rejected_df = warehouse.table("rejected_lines").select("line_id")
    non_header_sql = (
        "SELECT line_id FROM stat_lines WHERE NOT starts_with(line, 'playerID')"
    )
    assert_matches_sql(accepted_df.union(rejected_df), non_header_sql, odd_dir)


def test_staged_search_ignores_stale_data_from_previous_and_failed_runs(
    spark, tiny_dir, odd_dir, warehouse, tmp_path, monkeypatch
):
    output = tmp_path / "out.csv"
    documents.hall_candidates_staged(spark, tiny_dir, warehouse, str(output))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr("cohortrank.plans.documents.player_stats", stop)
        documents.hall_candidates_staged(spark, odd_dir, warehouse, str(output))
    documents.hall_candidates_staged(spark, odd_dir, warehouse, str(output))

    header = "playerID,most_played_position,career_woba,players_beaten_percentage\n"
    assert output.read_text().startswith(header)
    assert_report(
        output,
        DOCUMENT_RULES,
        fetch_sql_rows(documents.HALL_CANDIDATES_STAGED_SQL, odd_dir),
    )
    table_names = {
        t.name
        for t in spark.catalog.listTables(warehouse.database)
        if not t.isTemporary
    }
    assert table_names == {
        "inducted_players",
        "player_position",
        "career_woba",
        "player_stats",
    }


def test_delivery_search_overwrites_report_and_quarantine(
    spark, tiny_dir, odd_dir, warehouse, tmp_path
):
    output = tmp_path / "out.csv"
    for data_dir in (tiny_dir, odd_dir):
        deliveries.hall_candidates_raw_csv(spark, data_dir, warehouse, str(output))
    assert_report(
        output,
        MAIN_RULES,
        fetch_sql_rows(deliveries.HALL_CANDIDATES_RAW_CSV_SQL, odd_dir),
    )

    raw_lines = {
        (r["file_name"], r["line_no"]): r["line"]
        for r in read_rows(odd_dir, "csv_lines")
    }
    quarantined = warehouse.table("quarantine").collect()
    assert all(row.line == raw_lines[row.file_name, row.line_no] for row in quarantined)
    from_clause = f"FROM ({deliveries.CSV_TYPED_LOAD_SQL}) WHERE dataset != 'woba'"
    [(bad_shape_count, bad_value_count)] = fetch_sql_rows(
        f"SELECT sum(bad_shape), sum(bad_value) {from_clause}", odd_dir
    )
    assert Counter(row.reason for row in quarantined) == {
        "bad_shape": bad_shape_count,
        "bad_value": bad_value_count,
    }


def test_strict_load_reports_invalid_line_and_preserves_existing_tables(
    spark, warehouse
):
    def load_ballots(*rows):
        lines_df = table(
            spark,
            "csv_lines",
            make_delivery_rows("halloffame", "f.csv", [BALLOT_HEADER, *rows]),
        )
        load_typed(lines_df, warehouse, ["halloffame"], strict=True)

    load_ballots("a,2000,,,,,Y,,", "")
    with pytest.raises(PySparkException, match="bad_value in line 3 of f.csv"):
        load_ballots("b,2000,,,,,Y,,", "c,MMI,,,,,Y,,")
    assert_rows_equal(
        warehouse.table("halloffame").select("playerid", "yearid"), [("a", 2000)]
    )


def test_load_documents_distinguishes_empty_from_null_and_is_idempotent(
    spark, warehouse
):
    first_file = make_delivery_rows(
        "woba", "a.csv", ["YearID,R/PA", "2000,", "2001", "", " x ,1,surplus"]
    )
    second_file = make_delivery_rows("woba", "b.csv", ["R/PA,yearID", '"1,5",2002'])
    for _ in range(2):
        load_documents(table(spark, "csv_lines", first_file + second_file), warehouse)
    stored_df = warehouse.table("woba").select("YearID", "R/PA")
    assert_rows_equal(
        stored_df, [("2000", ""), ("2001", None), (" x ", "1"), ("2002", "1,5")]
    )


def test_load_documents_reports_file_with_missing_header(spark, warehouse):
    rows = make_delivery_rows("woba", "good.csv", ["Season,wBB"]) + make_delivery_rows(
        "woba", "cut.csv", ["2000,1"]
    )
    with pytest.raises(ValueError, match="cut.csv does not start with a header"):
        load_documents(table(spark, "csv_lines", rows), warehouse)


def test_every_batting_row_is_stored_as_valid_or_quarantined(spark, odd_dir, warehouse):
    batting_df = read_table(spark, odd_dir, "batting")
    quarantined_df = validate_batting(batting_df, warehouse)
    assert quarantined_df.filter("size(broken_rules) = 0").isEmpty()
    assert_rows_equal(
        warehouse.table("batting_valid").union(quarantined_df.drop("broken_rules")),
        batting_df,
    )


@pytest.fixture
def batting_store(spark, odd_dir, tmp_path) -> BattingStore:
    store = BattingStore(spark, str(tmp_path))
    store.initialize(read_table(spark, odd_dir, "batting"))
    return store


def test_merge_is_order_independent_and_idempotent(spark, odd_dir, batting_store):
    changes_df = read_table(spark, odd_dir, "batting_updates")
    batting_store.merge(changes_df.filter("update_id % 2 = 0"))
    batting_store.merge(changes_df.filter("update_id % 2 = 1"))
    assert_matches_sql(batting_store.read(), updates.BATTING_UPSERT_SQL, odd_dir)
    files_before = sorted(batting_store.read().inputFiles())
    batting_store.merge(changes_df)
    assert sorted(batting_store.read().inputFiles()) == files_before


def test_merging_single_change_rewrites_one_partition(spark, hand_dir, tmp_path):
    def make_delete_df(update_id: int, playerid: str, yearid: int):
        key = {"playerid": playerid, "yearid": yearid}
        return table(
            spark, "batting_updates", [{"update_id": update_id, "op": "delete", **key}]
        )

    store = BattingStore(spark, str(tmp_path))
    batting_df = read_table(spark, hand_dir, "batting")
    store.initialize(batting_df, Layout(seasons=1, buckets=3))
    files_before = set(store.read().inputFiles())
    BattingStore(spark, str(tmp_path)).merge(make_delete_df(1, "plain", 2000))
    files_after = set(store.read().inputFiles())
    assert (
        len(files_before),
        len(files_before - files_after),
        len(files_after - files_before),
    ) == (6, 1, 1)
    store.merge(make_delete_df(2, "too_recent", 2017))
    assert_rows_equal(
        store.read(), batting_df.filter("playerid != 'plain' AND yearid != 2017")
    )


def test_interrupted_merge_leaves_table_unchanged_and_succeeds_on_rerun(
    spark, odd_dir, batting_store, tmp_path, monkeypatch
):
    batting_df, changes_df = read_tables(spark, odd_dir, "batting", "batting_updates")
    monkeypatch.setattr(batting_store.rows, "replace", stop)
    with pytest.raises(SimulatedCrash):
        batting_store.merge(changes_df)
    assert_rows_equal(batting_store.read(), batting_df)
    merged_df = updates.batting_upsert(spark, odd_dir, str(tmp_path))
    assert_matches_sql(merged_df, updates.BATTING_UPSERT_SQL, odd_dir)


def test_career_store_applies_each_delivery_exactly_once(spark, odd_dir, tmp_path):
    batting_df, weights_df = read_tables(spark, odd_dir, "batting", "woba_weights")
    store = CareerStore(spark, str(tmp_path))
    store.initialize(batting_df.filter("yearid < 2017"), weights_df)
    for delivery_id, year_filter in [("a", "= 2017"), ("b", "> 2017"), ("a", "= 2017")]:
        CareerStore(spark, str(tmp_path)).add(
            delivery_id, batting_df.filter(f"yearid {year_filter}"), weights_df
        )
    store.initialize(batting_df, weights_df)
    assert_matches_sql(store.read(), updates.CAREER_REFRESH_NEW_SEASONS_SQL, odd_dir)


def test_uninitialized_stores_reject_changes(spark, tiny_dir, tmp_path):
    batting_df, weights_df, changes_df = read_tables(
        spark, tiny_dir, "batting", "woba_weights", "batting_updates"
    )
    with pytest.raises(ValueError, match="no batting"):
        BattingStore(spark, str(tmp_path)).merge(changes_df)
    with pytest.raises(ValueError, match="no careers"):
        CareerStore(spark, str(tmp_path)).add("a", batting_df, weights_df)
