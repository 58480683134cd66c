"""Tests for CSV reports, catalog tables, versioned tables and the shared working directory."""

from pathlib import Path
from unittest.mock import DEFAULT, Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from cohortrank.operators.sizes import estimated_bytes
from cohortrank.storage.files import FileSystem
from cohortrank.storage.reports import write_csv_report
from cohortrank.storage.versioned import VersionedTable
from cohortrank.storage.workspace import (
    checkpoint,
    checkpoint_with_metrics,
    new_folder_path,
    shared_folder,
)
from tests.builders import make_df, session_settings
from tests.comparison import assert_rows_equal

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
KEY_VALUE_SCHEMA = "key string, value int"


def create_failing_df(spark):
    """Return a key-value DataFrame that fails in one task after others have written their output."""
    value_expr = "IF(id = 99, raise_error('lost'), CAST(id AS INT)) AS value"
    return spark.range(100).selectExpr("CAST(id AS STRING) AS key", value_expr)


def create_mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_new_folder_path_uses_configured_checkpoint_dir():
    session = create_mock_session("yarn", "hdfs:///shared/")
    assert new_folder_path(session, "report").startswith(
        "hdfs:///shared/cohortrank/report-"
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(create_mock_session("yarn", None))


def test_shared_folder_falls_back_to_temp_dir_in_local_mode():
    assert Path(shared_folder(create_mock_session("local[2]", None))).is_dir()


def test_checkpoint_with_metrics_returns_data_and_metrics(spark):
    checkpointed_df, metrics = checkpoint_with_metrics(
        spark.range(10), rows="count(*)", mean="avg(id)"
    )
    assert metrics == {"rows": 10, "mean": 4.5}
    assert checkpointed_df.count() == 10


def test_checkpoint_bounds_size_estimate_in_iterative_joins(spark):
    df = spark.range(0, 100, numPartitions=1)
    for _ in range(5):
        df = checkpoint(df.join(df.selectExpr("id + 0 AS id"), "id"))
    assert estimated_bytes(df) < 2**63 and df.count() == 100


def test_report_merges_partitions_into_single_sorted_file(spark, tmp_path):
    path = tmp_path / "new folder" / "report.csv"
    df = spark.range(500).selectExpr("499 - id AS place")
    with session_settings(spark, NO_COALESCE_CONF):
        write_csv_report(df, str(path), header={"place": "Place"}, order=["place"])
    assert path.read_text().splitlines() == ["Place", *map(str, range(500))]
    assert [entry.name for entry in path.parent.iterdir() if entry.name[0] != "."] == [
        "report.csv"
    ]


def test_multi_file_report_writes_sorted_part_files(spark, tmp_path):
    path = tmp_path / "report"
    df = spark.range(500).selectExpr("499 - id AS place")
    with session_settings(spark, NO_COALESCE_CONF):
        write_csv_report(
            df, str(path), header={"place": "P"}, order=["place"], single_file=False
        )
    parts = [part.read_text().splitlines() for part in sorted(path.glob("part-*"))]
    assert len(parts) > 1 and all(part[0] == "P" for part in parts)
    assert [line for part in parts for line in part[1:]] == list(map(str, range(500)))


def test_report_is_overwritten_only_on_successful_write(spark, tmp_path):
    path = tmp_path / "report.csv"

    def write_report(df):
        write_csv_report(
            df, str(path), header={"key": "K", "value": "V"}, order=["key"]
        )

    write_report(make_df(spark, KEY_VALUE_SCHEMA, [("old", 1)]))
    with pytest.raises(PySparkException, match="lost"):
        write_report(create_failing_df(spark))
    assert path.read_text() == "K,V\nold,1\n"
    write_report(make_df(spark, KEY_VALUE_SCHEMA, [(' a,"b"\\ ', 2)]))
    assert path.read_text() == 'K,V\n" a,""b""\\ ",2\n'
    assert spark.read.text(str(path)).count() == 2


def test_report_does_not_overwrite_directory(spark, tmp_path):
    (tmp_path / "precious.txt").write_text("kept")
    with pytest.raises(IsADirectoryError):
        write_csv_report(
            spark.range(1), str(tmp_path), header={"id": "id"}, order=["id"]
        )
    assert (tmp_path / "precious.txt").read_text() == "kept"


def test_concatenate_uses_native_concat_when_supported(spark, tmp_path):
    for name, text in {"a": "1\n", "b": "", "c": "2\n"}.items():
        (tmp_path / name).write_text(text)
    native_concat_conf = {
        "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "fs.file.impl.disable.cache": "true",
    }
    with session_settings(spark, native_concat_conf):
        fs = FileSystem(spark, str(tmp_path))
    fs.concatenate([str(tmp_path / name) for name in "abc"], str(tmp_path / "whole"))
    assert (tmp_path / "whole").read_text() == "1\n2\n"


def test_catalog_table_is_overwritten_only_on_successful_write(spark, warehouse):
    original_df = warehouse.save(
        "pairs", make_df(spark, KEY_VALUE_SCHEMA, [("old", 1)])
    )
    with pytest.raises(PySparkException, match="lost"):
        warehouse.save("pairs", create_failing_df(spark))
    assert_rows_equal(warehouse.table("pairs"), [("old", 1)])
    warehouse.save("pairs", spark.range(2))
    assert_rows_equal(
        spark.sql(f"SELECT id FROM {warehouse.database}.pairs"), [(0,), (1,)]
    )
    assert_rows_equal(original_df, [("old", 1)])


def test_failed_catalog_swap_preserves_previous_table(spark, warehouse, monkeypatch):
    warehouse.save("pairs", make_df(spark, KEY_VALUE_SCHEMA, [("old", 1)]))
    mock_create_table = Mock(
        wraps=spark.catalog.createTable, side_effect=[OSError("lost"), DEFAULT]
    )
    monkeypatch.setattr(spark.catalog, "createTable", mock_create_table)
    with pytest.raises(OSError, match="lost"):
        warehouse.save("pairs", spark.range(2))
    assert_rows_equal(warehouse.table("pairs"), [("old", 1)])
    warehouse.save("pairs", make_df(spark, KEY_VALUE_SCHEMA, [("new", 2)]))
    assert_rows_equal(warehouse.table("pairs"), [("new", 2)])
    assert mock_create_table.call_count == 2


def test_save_does_not_overwrite_managed_table(spark, warehouse):
    spark.range(3).write.saveAsTable(f"{warehouse.database}.precious")
    with pytest.raises(ValueError, match="not an external table"):
        warehouse.save("precious", spark.range(1))
    assert warehouse.table("precious").count() == 3


def test_save_routed_creates_empty_table_for_route_without_rows(spark, warehouse):
    df = make_df(spark, KEY_VALUE_SCHEMA, [("left", 1), ("left", 1)])
    warehouse.save_routed(df, "key", {"left": ["value"], "right": ["value"]})
    assert_rows_equal(warehouse.table("left"), [(1,), (1,)])
    assert warehouse.table("right").isEmpty()


def create_versioned_table(spark, path, **options) -> VersionedTable:
    return VersionedTable(
        spark, str(path), StructType.fromDDL(KEY_VALUE_SCHEMA), **options
    )


def test_upsert_keeps_latest_row_per_key_across_compactions(spark, tmp_path):
    expected = {}
    for step in range(6):
        changes = {None: -step, f"key {step % 4}": None if step == 4 else step}
        table = create_versioned_table(spark, tmp_path, key=["key"], compact_every=2)
        assert table.upsert(
            make_df(spark, KEY_VALUE_SCHEMA, changes.items()), f"step-{step}"
        )
        expected |= changes
        assert_rows_equal(table.read(), expected.items())
    active_files = table.read().inputFiles()
    assert table.obsolete_folders()
    assert not any(
        folder in file for folder in table.obsolete_folders() for file in active_files
    )
    assert table.labels() == [f"step-{step}" for step in range(6)]


def test_repeated_appends_are_compacted_without_directory_listings(
    spark, tmp_path, monkeypatch
):
    table = create_versioned_table(spark, tmp_path, compact_every=8)
    listing_spy = Mock(wraps=FileSystem.names)
    for step in range(100):
        batch_df = spark.range(0, 1, numPartitions=1).selectExpr(
            "'a' AS key", f"{step} AS value"
        )
        table.upsert(batch_df, f"batch-{step}")
        monkeypatch.setattr(FileSystem, "names", lambda *args: listing_spy(*args))
    assert listing_spy.call_count == 0
    reopened = create_versioned_table(spark, tmp_path)
    assert_rows_equal(reopened.read(), [("a", step) for step in range(100)])
    assert (
        len({file.rpartition("/")[0] for file in reopened.read().inputFiles()})
        == 1 + 4 + 4
    )
    assert not reopened.upsert(batch_df, "batch-3")


def test_read_filters_keys_before_merging_versions(spark, tmp_path):
    table = create_versioned_table(spark, tmp_path, key=["key"])
    table.replace(
        make_df(spark, KEY_VALUE_SCHEMA, [("a", 1), ("b", 1), (None, 1)]), "first"
    )
    table.upsert(make_df(spark, KEY_VALUE_SCHEMA, [("a", 2), ("b", 2)]), "second")
    filtered_df = table.read(among=make_df(spark, "key string", [("a",), (None,)]))
    plan = filtered_df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("LeftSemi")
    assert_rows_equal(filtered_df, [("a", 2), (None, 1)])


def test_commits_are_idempotent_per_label(spark, tmp_path):
    table = create_versioned_table(spark, tmp_path)
    df = make_df(spark, KEY_VALUE_SCHEMA, [("a", 1)])
    assert [table.upsert(df, label) for label in ("one", "two", "one")] == [
        True,
        True,
        False,
    ]
    assert not table.replace(df, "two")
    assert_rows_equal(table.read(), [("a", 1), ("a", 1)])
    with pytest.raises(ValueError, match="label"):
        table.upsert(df, "../elsewhere")


def test_failed_commit_leaves_table_unchanged_and_can_be_retried(spark, tmp_path):
    table = create_versioned_table(spark, tmp_path, key=["key"])
    table.replace(make_df(spark, KEY_VALUE_SCHEMA, [("old", 1)]), "first")
    with pytest.raises(PySparkException, match="lost"):
        table.replace(create_failing_df(spark), "second")
    assert_rows_equal(table.read(), [("old", 1)])
    assert table.replace(make_df(spark, KEY_VALUE_SCHEMA, [("new", 2)]), "second")
    assert_rows_equal(table.read(), [("new", 2)])
