"""Tests that streaming results match batch results regardless of input order or restarts."""

import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cohortrank.queries import updates
from cohortrank.sources.schemas import TABLE_SCHEMAS
from cohortrank.sources.tables import read_records, read_table
from cohortrank.streaming import aggregates
from cohortrank.streaming.ballots import CandidateStream
from cohortrank.streaming.base import read_file_stream, read_line_stream
from cohortrank.streaming.lines import LineIngest
from tests.builders import (
    make_arrow_table,
    make_ballot,
    read_rows,
    make_stint,
    write_csv,
)
from tests.comparison import assert_matches_sql, assert_rows_equal

# Per stream: input table, factory taking (source DataFrame, static records, path), and reference SQL.
STREAMS = {
    "careers": (
        "batting",
        lambda df, records, path: aggregates.career_woba_stream(
            df, records.weights, path
        ),
        updates.STREAM_CAREER_WOBA_SQL,
    ),
    "positions": (
        "appearances",
        lambda df, _, path: aggregates.primary_position_stream(df, path),
        updates.STREAM_PRIMARY_POSITION_SQL,
    ),
    "candidates": (
        "halloffame",
        lambda df, records, path: CandidateStream(records._replace(ballots=df), path),
        updates.STREAM_BALLOT_CANDIDATES_SQL,
    ),
    "lines": (
        "stat_lines",
        lambda df, _, path: LineIngest(df, path),
        updates.STREAM_LINES_INGEST_SQL,
    ),
    "latest changes": (
        "batting_updates",
        lambda df, _, path: aggregates.latest_change_stream(df, path),
        updates.STREAM_BATTING_LATEST_SQL,
    ),
    "update activity": (
        "batting_updates",
        lambda df, _, path: aggregates.update_activity_stream(df, path),
        updates.STREAM_UPDATE_ACTIVITY_SQL,
    ),
}


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def write_input_batch(inbox, table_name: str, rows: list[dict]) -> None:
    pq.write_table(
        make_arrow_table(table_name, rows),
        inbox / f"{len(list(inbox.iterdir()))}.parquet",
    )


@pytest.mark.parametrize("kind", STREAMS)
def test_exactly_once_with_failures_before_and_after_write(
    spark, odd_dir, inbox, tmp_path, kind
):
    table_name, stream_factory, reference_sql = STREAMS[kind]
    rows = read_rows(odd_dir, table_name)
    random.Random(8).shuffle(rows)

    def create_stream():
        source_df = read_file_stream(
            spark, str(inbox), TABLE_SCHEMAS[table_name], maxFilesPerTrigger="1"
        )
        return stream_factory(
            source_df, read_records(spark, odd_dir), str(tmp_path / "stream")
        )

    def run_with_injected_failure(fail_after_write: bool):
        stream = create_stream()
        original_store = stream.store

        def failing_store(batch, label):
            if fail_after_write:
                original_store(batch, label)
            raise RuntimeError("killed")

        stream.store = failing_store
        with pytest.raises(StreamingQueryException, match="killed"):
            stream.catch_up()

    write_input_batch(inbox, table_name, rows[0::3])
    create_stream().catch_up()
    write_input_batch(inbox, table_name, rows[1::3])
    run_with_injected_failure(fail_after_write=False)
    run_with_injected_failure(fail_after_write=True)
    write_input_batch(inbox, table_name, rows[2::3])
    assert_matches_sql(create_stream().catch_up(), reference_sql, odd_dir)


def test_micro_batch_writes_only_updated_players(spark, hand_dir, inbox, tmp_path):
    source_df = read_file_stream(spark, str(inbox), TABLE_SCHEMAS["batting"])
    weights_df = read_table(spark, hand_dir, "woba_weights")
    stream = aggregates.career_woba_stream(
        source_df, weights_df, str(tmp_path / "stream")
    )
    write_input_batch(
        inbox, "batting", [make_stint("a", 2000, 10, 1), make_stint("b", 2000, 10, 2)]
    )
    query = stream.start("1 second")
    try:
        query.processAllAvailable()
        existing_files = set(stream.read().inputFiles())
        write_input_batch(inbox, "batting", [make_stint("b", 2001, 10, 4)])
        query.processAllAvailable()
    finally:
        query.stop()
    written_df = spark.read.parquet(*(set(stream.read().inputFiles()) - existing_files))
    assert_rows_equal(written_df, [("b", 0.4, 20, 2001, 2)])
    assert_rows_equal(stream.read(), [("a", 0.1, 10, 2000, 1), ("b", 0.4, 20, 2001, 2)])


def test_processes_files_regardless_of_modification_time(spark, inbox, tmp_path):
    source_df = read_file_stream(spark, str(inbox), TABLE_SCHEMAS["appearances"])
    stream = aggregates.primary_position_stream(source_df, str(tmp_path / "stream"))
    write_input_batch(
        inbox, "appearances", [{"playerid": "a", "yearid": 2000, "g_c": 1}]
    )
    stream.catch_up()
    write_input_batch(
        inbox, "appearances", [{"playerid": "a", "yearid": 1990, "g_ss": 2}]
    )
    os.utime(inbox / "1.parquet", (10**9, 10**9))
    assert_rows_equal(stream.catch_up(), [("a", "SS", 2, 2000)])


def test_induction_removes_candidate_and_updates_threshold(
    spark, hand_dir, inbox, tmp_path
):
    source_df = read_file_stream(spark, str(inbox), TABLE_SCHEMAS["halloffame"])
    records = read_records(spark, hand_dir)._replace(ballots=source_df)
    stream = CandidateStream(records, str(tmp_path / "stream"))
    assert stream.read().isEmpty()

    write_input_batch(inbox, "halloffame", [make_ballot("inducted_twice", "Y")])
    assert_rows_equal(stream.catch_up(), [("first_baseman", "1B", 0.31, 0.30, 100.0)])
    write_input_batch(
        inbox,
        "halloffame",
        [make_ballot("first_baseman", "Y"), make_ballot("manager", "Y")],
    )
    assert_rows_equal(stream.catch_up(), [("above_manager", "1B", 0.25, 0.20, 100 / 3)])


def test_line_ingest_routes_lines_to_target_tables(spark, inbox, tmp_path):
    # Synthetic input with one line per route.
    appearance_line = "a,2000,x,x,x,1,2,3,4,5,6,7,8,9,x,10,,,,,,"
    lines = [
        "playerID,yearID",
        "",
        "a,2000,9,3,1,0,1\r",
        appearance_line,
        "a,b",
        " a,x,1,1,0,0,0",
    ]
    (inbox / "lines.txt").write_bytes("\n".join(lines).encode())
    stream = LineIngest(read_line_stream(spark, str(inbox)), str(tmp_path / "stream"))
    assert sum(row.line_count for row in stream.catch_up().collect()) == len(lines)
    assert_rows_equal(stream.tables["batting"].read(), [("a", 2000, 9, 3, 1, 0, 1)])
    assert_rows_equal(stream.tables["appearances"].read(), [("a", 2000, *range(1, 11))])
    quarantined_df = stream.tables["quarantine"].read().drop("file_name")
    assert_rows_equal(
        quarantined_df, [("a,b", "bad_shape"), (" a,x,1,1,0,0,0", "bad_number")]
    )


def test_csv_source_requires_column_order_to_match_schema(spark, inbox, tmp_path):
    schema = TABLE_SCHEMAS["appearances"]
    rows = [{"playerid": "a ", "yearid": 2000, "g_ss": 5}]
    source_df = read_file_stream(spark, str(inbox), schema, "csv")
    stream = aggregates.primary_position_stream(source_df, str(tmp_path / "stream"))
    write_csv(inbox / "good.csv", schema.names, rows)
    assert_rows_equal(stream.catch_up(), [("a ", "SS", 5, 2000)])
    write_csv(inbox / "swapped.csv", [*schema.names[:4], *schema.names[:3:-1]], rows)
    with pytest.raises(StreamingQueryException, match="swapped.csv"):
        stream.catch_up()


def test_stream_preserves_session_conf(spark, hand_dir):
    original_conf = spark.conf.getAll
    updates.stream_primary_position(spark, hand_dir)
    assert spark.conf.getAll == original_conf
