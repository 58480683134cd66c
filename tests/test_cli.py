"""End-to-end tests for each CLI command, from argument parsing to output."""

import shutil
from pathlib import Path

import pytest

from cohortrank import cli
from cohortrank.jobs.stores import BattingStore, CareerStore
from cohortrank.queries import updates
from cohortrank.queries.index import QUERIES
from tests.builders import write_csv_inputs
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.hand_records import EXPECTED_CANDIDATES, EXPECTED_REPORT


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


@pytest.fixture
def inputs(hand_dir, tmp_path) -> dict[str, str]:
    return write_csv_inputs(hand_dir, tmp_path)


def run(*words: str, **options) -> None:
    cli.main(
        [
            *words,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


def test_list_prints_one_line_per_query(capsys):
    run("list")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )


def test_readme_lists_every_query():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in QUERIES if f"| `{name}` |" not in readme] == []


def test_query(spark, hand_dir, tmp_path):
    run("query", "hall_candidates", data=hand_dir, output=tmp_path / "result")
    assert_rows_equal(spark.read.parquet(str(tmp_path / "result")), EXPECTED_CANDIDATES)


def test_search_csv_with_custom_positions_and_percentile(inputs, tmp_path):
    run(
        "search-csv",
        **inputs,
        output=tmp_path / "out.csv",
        positions="1B",
        percentile=100,
    )
    assert (tmp_path / "out.csv").read_text().splitlines() == [
        EXPECTED_REPORT[0],
        EXPECTED_REPORT[-1],
    ]


def test_search_delivery(inputs, tmp_path):
    run(
        "search-delivery",
        **inputs,
        folder=tmp_path / "tables",
        output=tmp_path / "out.csv",
    )
    assert (tmp_path / "out.csv").read_text().splitlines() == EXPECTED_REPORT


def test_search_documents_treats_null_walks_as_zero_and_ignores_managers(
    inputs, tmp_path
):
    run(
        "search-documents",
        **inputs,
        folder=tmp_path / "tables",
        output=tmp_path / "out.csv",
    )
    expected = {*EXPECTED_REPORT[1:], "null_walks,C,0.35,75.0"} - {
        "above_manager,1B,0.25,50.0"
    }
    assert set((tmp_path / "out.csv").read_text().splitlines()[1:]) == expected


def test_load_then_search_catalog(inputs, tmp_path, capsys):
    run("load", "--strict", **inputs, database="loaded", folder=tmp_path / "tables")
    assert "bad_shape" in capsys.readouterr().out
    run("search-catalog", database="loaded", output=tmp_path / "out.csv")
    assert (tmp_path / "out.csv").read_text().splitlines() == EXPECTED_REPORT


def test_search_loaded_reads_persisted_documents_without_source_files(inputs, tmp_path):
    run("load", "--as-text", **inputs, database="earlier", folder=tmp_path / "tables")
    for path in inputs.values():
        Path(path).write_text("")
    run(
        "search-loaded",
        database="later",
        folder=tmp_path / "tables",
        output=tmp_path / "out.csv",
    )
    assert EXPECTED_REPORT[1] in (tmp_path / "out.csv").read_text().splitlines()


def test_load_summary_includes_every_input_file(inputs, tmp_path):
    (tmp_path / "many").mkdir()
    for i in range(101):
        shutil.copy(inputs["batting"], tmp_path / "many" / f"{i}.csv")
    summary_path = tmp_path / "account.csv"
    run(
        "load",
        **inputs | {"batting": tmp_path / "many"},
        folder=tmp_path / "t",
        account=summary_path,
    )
    assert summary_path.read_text().count(",batting,24,0,0,0,") == 101


def test_search_exports(inputs, tmp_path, caplog):
    run(
        "search-exports",
        **inputs,
        folder=tmp_path / "tables",
        output=tmp_path / "out.csv",
    )
    assert (tmp_path / "out.csv").read_text().splitlines() == EXPECTED_REPORT
    assert "Columns of batting: ab int," in caplog.text


def test_complete_weights_logs_seasons_still_missing_weights(
    hand_dir, tmp_path, caplog
):
    run(
        "complete-weights",
        data=hand_dir,
        folder=tmp_path / "tables",
        output=tmp_path / "w.csv",
    )
    assert (tmp_path / "w.csv").read_text().count("published") == 3
    assert "No weights could be derived for 2020" in caplog.text


def test_career_history(hand_dir, tmp_path, capsys):
    changes_path = f"{hand_dir}/batting_updates.parquet"
    run(
        "career-history",
        data=hand_dir,
        folder=tmp_path,
        changes=changes_path,
        as_of="2025-08-01",
    )
    assert "two_seasons" in capsys.readouterr().out


def test_search_lines(spark, inputs, tmp_path):
    catcher_fields = "2000,0,0,0,0,9,0,0,0,0,0,0,0,0,0,,,,,,"
    hits_by_player = {"sets_bar": 1000, "abc": 1756}
    lines = [
        f"{name},2000,5000,{hits},0,0,0\n{name},{catcher_fields}\n"
        for name, hits in hits_by_player.items()
    ]
    (tmp_path / "lines.txt").write_text("".join(lines))
    lookup_paths = {name: inputs[name] for name in ("weights", "ballots")}
    run(
        "search-lines",
        lines=tmp_path / "lines.txt",
        **lookup_paths,
        output=tmp_path / "out",
    )
    assert_rows_equal(
        spark.read.text(str(tmp_path / "out/candidates")), [("abc,C,0.351200,100.00",)]
    )


def test_merge_corrections(spark, odd_dir, tmp_path):
    paths = {
        "batting": f"{odd_dir}/batting.parquet",
        "changes": f"{odd_dir}/batting_updates.parquet",
    }
    run("merge-corrections", folder=tmp_path, **paths)
    assert_matches_sql(
        BattingStore(spark, str(tmp_path)).read(), updates.BATTING_UPSERT_SQL, odd_dir
    )


def test_refresh_careers(spark, hand_dir, tmp_path):
    paths = {
        "batting": f"{hand_dir}/batting.parquet",
        "weights": f"{hand_dir}/woba_weights.parquet",
    }
    run("refresh-careers", folder=tmp_path, **paths)
    run("refresh-careers", folder=tmp_path, **paths, delivery="the-same-again")
    stored_df = CareerStore(spark, str(tmp_path)).read().filter("playerid = 'plain'")
    assert_rows_equal(stored_df, [("plain", 0.33, 0.33, 10_000, 2000)])


@pytest.mark.parametrize(
    ("kind", "table"),
    [
        ("careers", "batting"),
        ("positions", "appearances"),
        ("candidates", "halloffame"),
        ("latest-changes", "batting_updates"),
        ("update-activity", "batting_updates"),
        ("lines", None),
    ],
)
def test_stream(tiny_dir, tmp_path, kind, table):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    if table:
        shutil.copy(Path(tiny_dir) / f"{table}.parquet", input_dir)
    else:
        (input_dir / "lines.txt").write_text("a,2000,9,3,1,0,1\n")
    run("stream", kind, input=input_dir, folder=tmp_path / "stream", data=tiny_dir)
    assert list(tmp_path.glob("stream/*/_commits/*batch-0*"))


def test_stream_with_static_tables_requires_data_option(tmp_path, capsys):
    with pytest.raises(SystemExit):
        run("stream", "careers", input=tmp_path, folder=tmp_path)
    assert "needs --data" in capsys.readouterr().err
