"""Test language identification on held-out documents and edge cases."""

import zlib

import pyarrow as pa
import pytest

from cohortrank.llm.language_id import (
    SamplingConfig,
    drop_unidentified,
    identify_languages,
    train_dictionaries,
)
from cohortrank.llm.queries import predicted_languages
from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    SYLLABLES,
    documents,
    generate_text,
    read_rows,
    table,
    write_table,
)

COLUMN_TYPES = {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()}
LABELLED_ROWS = [
    (n, generate_text(150, n, lang), lang) for n, lang in enumerate([*SYLLABLES] * 30)
]


@pytest.fixture(scope="module")
def dictionaries(spark) -> dict[str, bytes]:
    edge_case_rows = [
        (None, None, "aa"),
        (100, "12 34", "digits"),
        (101, "unlabelled", None),
        LABELLED_ROWS[0],
    ]
    return train_dictionaries(
        table(spark, LABELLED_ROWS + edge_case_rows, **COLUMN_TYPES)
    )


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_classifies_held_out_documents_without_label_leakage(
    spark, small_dir, tmp_path
):
    source_rows = read_rows(small_dir)
    true_labels = {row["doc_id"]: row["lang"] for row in source_rows}
    masked_labels = {
        doc_id: "zz" if is_held_out(doc_id) else lang
        for doc_id, lang in true_labels.items()
    }
    rows = [
        (row["doc_id"], row["text"], masked_labels[row["doc_id"]])
        for row in source_rows
    ]
    predictions = predicted_languages(
        spark, write_table(tmp_path, "documents", rows, **COLUMN_TYPES)
    ).collect()
    assert len(predictions) == len(source_rows) and "zz" not in {
        row.lang_pred for row in predictions
    }
    assert all(
        row.held_out == is_held_out(row.doc_id) and 0 <= row.score <= 1
        for row in predictions
    )
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)
    assert sum(row.rejected for row in predictions) <= 0.01 * len(predictions)


def test_handles_edge_case_texts(spark, dictionaries):
    rows = [(1, None), (2, ""), (3, "12 — ½ ..."), (4, generate_text(50_000, 4, "bb"))]
    rows += [
        (None, generate_text(30, "new", "cc").upper()),
        *[(5, generate_text(30, "new"))] * 2,
    ]
    result_df = identify_languages(documents(spark, rows), dictionaries)
    assert list(dictionaries) == list(SYLLABLES)
    assert_rows_equal(
        result_df.drop("margin"),
        [(n, "und", True) for n in (1, 2, 3)]
        + [(4, "bb", False), (None, "cc", False), (5, "aa", False), (5, "aa", False)],
    )


def test_prediction_uses_full_text_not_just_prefix(spark, dictionaries):
    docs_df = documents(
        spark, [(1, f"{generate_text(3000, 1, 'cc')} {generate_text(12_000, 2, 'bb')}")]
    )
    assert identify_languages(docs_df, dictionaries).first().lang == "bb"


def test_drops_text_in_unknown_language(spark, dictionaries):
    greek_text = " ".join(
        "".join(chr(945 + n * m % 23) for m in range(3, 9)) for n in range(300)
    )
    docs_df = documents(
        spark, [(1, greek_text), (2, generate_text(40, "new")), (3, None)]
    )
    assert_rows_equal(
        drop_unidentified(docs_df, dictionaries), docs_df.filter("doc_id = 2")
    )


@pytest.mark.parametrize(
    ("names", "verdict"),
    [([], ("und", False)), (["x"], ("x", False)), (["y", "x"], ("x", True))],
    ids=["no language", "one language", "a tie"],
)
def test_handles_fewer_than_two_distinct_dictionaries(
    spark, dictionaries, names, verdict
):
    docs_df = documents(spark, [(1, generate_text(40, "new"))])
    result_df = identify_languages(docs_df, dict.fromkeys(names, dictionaries["aa"]))
    assert_rows_equal(result_df.select("lang", "rejected"), [verdict])


def test_model_respects_size_limits_and_is_independent_of_row_order(spark):
    config = SamplingConfig(documents=10, languages=2, dictionary_bytes=500)
    first, second = (
        train_dictionaries(table(spark, rows, **COLUMN_TYPES), config)
        for rows in (LABELLED_ROWS, LABELLED_ROWS[::-1])
    )
    assert first == second and list(first) == ["aa", "bb"]
    assert all(400 < len(content) <= 500 for content in first.values())


def test_empty_input_returns_empty_model_and_no_rows(spark):
    assert train_dictionaries(table(spark, [], **COLUMN_TYPES)) == {}
    assert identify_languages(documents(spark, []), {}).collect() == []
