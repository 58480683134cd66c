"""Test the pipeline stages in sequence on a corpus with a synthetic test case for each stage."""

import pyarrow as pa
import pytest

import corpus_pipeline
from cohortrank.storage.workspace import checkpoint_as_parquet
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    SYLLABLES,
    replace_words,
    generate_text,
    write_table,
)

BENCHMARK_ITEM = generate_text(30, "item")
CLEAN_ROWS = [
    (n, generate_text(200, n, lang), lang) for n, lang in enumerate([*SYLLABLES] * 10)
]
RETAINED_ROWS = [
    *CLEAN_ROWS,
    (50, generate_text(20_000, 50), None),
    (None, generate_text(90, "no id"), "aa"),
]
DROPPED_ROWS_BY_STAGE = {
    "language_id": [(100, None, "aa"), (101, "", None), (102, "12345 ...", "bb")],
    "exact_dedup": [(200, CLEAN_ROWS[0][1].replace(" ", "\n"), "aa"), CLEAN_ROWS[1]],
    "near_dedup": [(300, replace_words(CLEAN_ROWS[3][1], [50, 120]), "aa")],
    "decontamination": [
        (400, f"{generate_text(200, 400)} {replace_words(BENCHMARK_ITEM, [9])}", "aa")
    ],
}


@pytest.fixture
def data_folder(tmp_path):
    def write_dataset(rows: list[tuple]) -> str:
        column_types = {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()}
        column_types |= dict.fromkeys(CLASHING_COLUMNS, pa.string())
        write_table(
            tmp_path,
            "benchmark",
            [(1, BENCHMARK_ITEM)],
            item_id=pa.int64(),
            text=pa.string(),
        )
        return write_table(tmp_path, "documents", rows, **column_types)

    return write_dataset


def test_each_stage_drops_only_expected_rows(spark, data_folder):
    remaining_rows = [
        *RETAINED_ROWS,
        *(row for rows in DROPPED_ROWS_BY_STAGE.values() for row in rows),
    ]
    data_dir = data_folder(remaining_rows)
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    columns, (*filter_stages, (_, packing_stage)) = (
        docs_df.columns,
        corpus_pipeline.STAGES,
    )
    for name, stage in filter_stages:
        docs_df = checkpoint_as_parquet(stage(spark, docs_df, data_dir), name)
        for row in DROPPED_ROWS_BY_STAGE[name]:
            remaining_rows.remove(row)
        assert docs_df.columns == columns
        assert sorted((row[:3] for row in docs_df.collect()), key=str) == sorted(
            remaining_rows, key=str
        )
    assert {
        row.doc_id for row in packing_stage(spark, docs_df, data_dir).collect()
    } == {row[0] for row in RETAINED_ROWS}


def test_pipeline_handles_empty_input(spark, data_folder):
    assert corpus_pipeline.run(spark, data_folder([])).collect() == []
