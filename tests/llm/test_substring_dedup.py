"""Test content-defined chunking and substring deduplication."""

from itertools import groupby, pairwise

import numpy as np

from cohortrank.llm.queries import texts_without_repeats
from cohortrank.llm.substring_dedup import Chunks, gear_hashes, remove_repeated_passages
from tests.comparison import assert_rows_equal
from tests.llm.corpora import documents, generate_text, read_rows


def split_into_chunks(text: str) -> list[bytes]:
    chunks = Chunks.cut([text.encode()], reach=2)
    return [chunks.data[start:end] for start, end in pairwise(chunks.bounds)]


def test_gear_hashes_match_reference_rolling_hash():
    values = np.random.default_rng(1).integers(0, 256, 200, np.uint8)
    rolling_hash, expected = 0, []
    for value in values:
        rolling_hash = (
            2 * rolling_hash + int(gear_hashes(np.array([value]))[0])
        ) % 2**16
        expected.append(rolling_hash)
    assert gear_hashes(values).tolist() == expected


def test_insertion_changes_only_adjacent_chunks():
    prefix = generate_text(500, 1)
    suffix = generate_text(500, 2)
    before = split_into_chunks(f"{prefix} {suffix}")
    after = split_into_chunks(f"{prefix} inserted {suffix}")
    assert len(before) > 150 and len(set(before) - set(after)) <= 3


def test_chunk_boundaries_are_independent_of_other_texts_in_batch():
    texts = [generate_text(count, count) for count in (0, 1, 40, 3, 0, 90, 5)] + [
        " \n",
        "中文字" * 30,
    ]
    chunks = Chunks.cut([text.encode() for text in texts], reach=2)
    batched_chunks = [chunks.data[start:end] for start, end in pairwise(chunks.bounds)]
    assert batched_chunks == [
        chunk for text in texts for chunk in split_into_chunks(text)
    ]


def test_removes_fifty_word_passages_from_all_but_first_document(spark):
    def make_document(doc_id: int, passage: str) -> tuple[int, str]:
        return (
            doc_id,
            f"{generate_text(doc_id % 90, doc_id, 'bb')}\n{passage} {generate_text(30, -doc_id, 'cc')}",
        )

    rows = [
        make_document(100 * copy_index + n, generate_text(51, n, "cc"))
        for n in range(1, 100)
        for copy_index in range(3)
    ]
    rows += [
        make_document(1000 + n, generate_text(15, "a short phrase")) for n in range(20)
    ]
    texts_by_id = dict(rows)
    for row in remove_repeated_passages(documents(spark, rows)).collect():
        assert (row.repeated_chars > 0) == (row.doc_id < 1000)
        assert (row.removed_chars > 0) == (100 < row.doc_id < 1000)
        remaining_text = texts_by_id[row.doc_id]
        for start, end in reversed(row.removed_spans):
            assert remaining_text[start:end].strip() in generate_text(
                51, row.doc_id % 100, "cc"
            )
            remaining_text = remaining_text[:start] + remaining_text[end:]
        assert (row.text, row.removed_chars) == (
            remaining_text,
            len(texts_by_id[row.doc_id]) - len(remaining_text),
        )


def test_removed_chars_match_single_pass_reference(spark, tiny_dir):
    seen, expected = set(), []

    def check_and_mark_seen(chunk: bytes) -> bool:
        return chunk in seen or bool(seen.add(chunk))

    for row in sorted(read_rows(tiny_dir), key=lambda row: row["doc_id"]):
        duplicate_runs = [
            b"".join(run)
            for is_duplicate, run in groupby(
                split_into_chunks(row["text"]), check_and_mark_seen
            )
            if is_duplicate
        ]
        expected.append(
            (
                row["doc_id"],
                sum(len(r.decode()) for r in duplicate_runs if len(r.split()) >= 25),
            )
        )
    assert_rows_equal(
        texts_without_repeats(spark, tiny_dir).select("doc_id", "removed_chars"),
        expected,
    )


def test_handles_edge_case_rows(spark):
    text = generate_text(80, 1)
    long_text = generate_text(60_000, 2)
    rows = [
        (1, None),
        (2, ""),
        (3, text),
        (3, text),
        (3, "another"),
        (4, f"{long_text} {long_text}"),
    ]
    rows += [(None, generate_text(80, 5)), (5, generate_text(80, 5))]
    result_rows = remove_repeated_passages(documents(spark, rows)).collect()
    [deduplicated_text] = (row.text for row in result_rows if row.doc_id == 4)
    assert (
        deduplicated_text.startswith(long_text)
        and len(deduplicated_text) < len(long_text) + 200
    )
    assert_rows_equal(
        [row[:2] for row in result_rows if row.doc_id != 4],
        [
            (1, ""),
            (2, ""),
            (3, text),
            (3, text),
            (3, "another"),
            (None, generate_text(80, 5)),
            (5, ""),
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
