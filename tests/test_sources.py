"""Test the readers for CSV files, raw deliveries and text lines. Malformed lines are synthetic."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from cohortrank.sources.csv_files import read_csv
from cohortrank.sources.deliveries import check_lines, infer_schemas, read_delivery
from cohortrank.sources.schemas import BALLOTS_SCHEMA, WEIGHTS_SCHEMA
from cohortrank.sources.stat_lines import read_stat_lines, route_lines
from tests.builders import (
    make_delivery_rows,
    read_rows,
    session_settings,
    table,
    write_csv,
)
from tests.comparison import assert_rows_equal

BALLOT_HEADER = (
    "yearID,playerID,votedBy,ballots,needed,votes,inducted,category,needed_note"
)


def test_csv_round_trip_preserves_spaces_quotes_and_backslashes(
    spark, odd_dir, tmp_path
):
    rows = read_rows(odd_dir, "halloffame")
    path = write_csv(
        tmp_path / "ballots.csv", [*BALLOTS_SCHEMA.names[::-1], "surplus"], rows
    )
    blank_as_null = [
        [None if value == "" else value for value in row.values()] for row in rows
    ]
    assert_rows_equal(read_csv(spark, path, BALLOTS_SCHEMA), blank_as_null)


def test_csv_reads_multiline_fields_when_enabled(spark, tmp_path):
    rows = [{"playerid": "a", "needed_note": "two\nlines"}]
    path = write_csv(tmp_path / "ballots.csv", ["needed_note", "playerid"], rows)
    assert_rows_equal(
        read_csv(spark, path, BALLOTS_SCHEMA, multiline=True), [("a", "two\nlines")]
    )


def test_csv_infers_schema_when_none_is_given(spark, tmp_path):
    (tmp_path / "any.csv").write_text("playerID,2B,Speed\na,1,2\nb,,2.5\n")
    result = read_csv(spark, str(tmp_path / "any.csv"))
    assert result.dtypes == [
        ("playerid", "string"),
        ("h2b", "int"),
        ("speed", "double"),
    ]
    assert_rows_equal(result, [("a", 1, 2.0), ("b", None, 2.5)])


def test_csv_integer_columns_accept_decimal_notation_but_reject_fractions(
    spark, tmp_path
):
    path = tmp_path / "ballots.csv"
    path.write_text("yearID,votes\n2000.0,12.0\n2001,\n")
    assert read_csv(spark, str(path), BALLOTS_SCHEMA).dtypes == [
        ("yearid", "bigint"),
        ("votes", "int"),
    ]
    assert_rows_equal(
        read_csv(spark, str(path), BALLOTS_SCHEMA), [(2000, 12), (2001, None)]
    )
    path.write_text("yearID,votes\n2000,12.5\n")
    with pytest.raises(PySparkException, match="votes is not a whole number: 12.5"):
        read_csv(spark, str(path), BALLOTS_SCHEMA).collect()


def test_weights_csv_accepts_season_as_alias_for_yearid(spark, tmp_path):
    (tmp_path / "woba.csv").write_text("Season,wBB,R/PA\n2000,.7,0.1\n")
    weights = read_csv(spark, str(tmp_path / "woba.csv"), WEIGHTS_SCHEMA)
    assert weights.first().asDict() == {"yearid": 2000, "wbb": 0.7, "r_pa": 0.1}


@pytest.mark.parametrize(
    "second_file", ["votes,needed\n1,many\n", "needed,votes\n1,2\n"]
)
def test_csv_read_fails_on_invalid_value_or_inconsistent_column_order(
    spark, tmp_path, second_file
):
    (tmp_path / "a.csv").write_text("votes,needed\n1,2\n")
    (tmp_path / "b.csv").write_text(second_file)
    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), BALLOTS_SCHEMA).collect()


def test_line_numbers_are_consecutive_across_file_splits(spark, either_route, tmp_path):
    files = {
        "long.csv": [str(n) * (n % 4) for n in range(1, 3001)],
        "short.csv": ["only"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes("".join(f"{line}\r\n" for line in lines).encode())
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "997",
        "spark.sql.files.openCostInBytes": "1",
    }
    with session_settings(spark, small_split_conf):
        rows = read_delivery(spark, {"batting": str(tmp_path)}).collect()
    assert_rows_equal(
        [(row.file_name.rpartition("/")[2], row.line_no, row.line) for row in rows],
        [
            (name, *line)
            for name, lines in files.items()
            for line in enumerate(lines, start=1)
        ],
    )


def test_check_lines_assigns_first_matching_outcome(spark):
    cases = [
        (BALLOT_HEADER, "header"),
        (BALLOT_HEADER, "skipped"),
        ("", "skipped"),
        (" ", "bad_shape"),
        ("x,a,,,,,,", "bad_shape"),
        ("2000,a,,,,,,,,", "bad_shape"),
        ('2000,"",,,,,,,', "bad_value"),
        (",a,,,,,,,", "bad_value"),
        ("2000,a,, 5,,,,,", "bad_value"),
        ("2000,a,,1234567890,,,,,", "bad_value"),
        ('"2000", ,NA,-5,"",,Y,,"x,""y""\\"', "loaded"),
    ]
    lines = table(
        spark,
        "csv_lines",
        make_delivery_rows("halloffame", "f", [line for line, _ in cases]),
    )
    result = check_lines(lines, "halloffame").orderBy("line_no").collect()
    assert [(row.line, row.outcome) for row in result] == cases
    assert result[-1][5:] == (" ", 2000, "NA", -5, None, None, "Y", None, 'x,"y"\\')


def test_types_are_inferred_from_all_values(spark):
    lines = [
        "whole,long,mixed,spoiled,empty",
        "1,1234567890,1,1,",
        "-2,1,1.5,NA,",
        "too,short",
    ]
    result = infer_schemas(
        table(spark, "csv_lines", make_delivery_rows("batting", "f", lines))
    )
    assert_rows_equal(
        result.drop("file_name"),
        [
            ("whole", 1, "int", 0, 0),
            ("long", 2, "double", 0, 0),
            ("mixed", 3, "double", 0, 0),
            ("spoiled", 4, "string", 0, 1),
            ("empty", 5, "string", 2, 0),
        ],
    )


def test_route_lines_assigns_first_matching_route(spark, tmp_path):
    routes = {
        "playerID,2000,1,1,0,0,0": "header",
        " playerID,2000,1,1,0,0,0": "batting",
        "\ta,2000,1,1,0,0,0\r": "batting",
        "a,2000,1,1,0,0,0\rb": "bad_number",
        "a,2000,1, 1,0,0,0": "bad_number",
        "a,2000,,1,0,0,0": "bad_number",
        '"a,b",2000,1,1,0,0,0': "bad_shape",
        " \r": "empty",
        "a,2000,x,x,x,1,2,3,4,5,6,7,8,9,x,10,,,,,,": "appearances",
    }
    (tmp_path / "lines.txt").write_bytes("\n".join(routes).encode())
    result = route_lines(read_stat_lines(spark, str(tmp_path)))
    assert_rows_equal(result.select("line", "route"), routes.items())
