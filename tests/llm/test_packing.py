"""Test tokenization against the reference tokenizer, and sequence packing with exact round trips."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from cohortrank.llm.packing import (
    PackingConfig,
    Piece,
    assemble_sequences,
    pack_harmonic_bins,
    pack_documents,
)
from cohortrank.llm.queries import packed_pieces
from cohortrank.llm.tokens import Encoder, read_tokenizer
from tests.llm.corpora import documents, generate_text, read_rows

FRAGMENTS = [*" \n\t\r\x1c\x85\xa0 　aZé'.7中😀", "  ", "'s", "the", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer())


@pytest.fixture(scope="module", params=["by words", "whole texts"])
def encoder_and_tokenizer(request) -> tuple[Encoder, Tokenizer]:
    reference_tokenizer = Tokenizer.from_str(read_tokenizer())
    if request.param == "whole texts":
        reference_tokenizer.normalizer = normalizers.Strip()
    return Encoder(reference_tokenizer.to_str()), reference_tokenizer


def encode_with_eos(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join), min_size=2)
)
def test_encoder_matches_reference_tokenizer(encoder_and_tokenizer, texts):
    encoder, reference_tokenizer = encoder_and_tokenizer
    ids, offsets = encoder.encode(pa.array(texts).slice(1))
    actual = [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]
    assert actual == [
        encode_with_eos(reference_tokenizer, text)[:-1] for text in texts[1:]
    ]


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 300)),
    st.builds(
        PackingConfig, st.integers(1, 128), st.integers(1, 12), st.integers(0, 20)
    ),
)
def test_bins_contain_every_token_once_and_respect_capacity(lengths, config):
    unsplit_pieces = [
        Piece(doc_id, b"", 0, length) for doc_id, length in enumerate(lengths)
    ]
    bins = list(pack_harmonic_bins(unsplit_pieces, config))
    assert all(
        0 < sum(piece.length for piece in bin_pieces) <= config.capacity
        for bin_pieces in bins
    )
    assert all(piece.length > 0 for bin_pieces in bins for piece in bin_pieces)
    packed_positions = [
        (p.doc_id, p.start + i)
        for bin_pieces in bins
        for p in bin_pieces
        for i in range(p.length)
    ]
    assert sorted(packed_positions) == [
        (p.doc_id, i) for p in unsplit_pieces for i in range(p.length)
    ]


def test_bin_of_size_class_k_holds_k_documents():
    lengths = [60, 40, 30, 50, 26, 33]
    unsplit_pieces = [
        Piece(doc_id, b"", 0, length) for doc_id, length in enumerate(lengths)
    ]
    bins = pack_harmonic_bins(unsplit_pieces, PackingConfig(capacity=100, max_gap=100))
    assert [[piece.length for piece in bin_pieces] for bin_pieces in bins] == [
        [60],
        [40, 50],
        [30, 26, 33],
    ]


@pytest.mark.parametrize("lengths", [range(1, 3000), [513], [342], range(1, 40)])
def test_padding_stays_low_across_length_distributions(lengths):
    sampled_lengths = random.Random(1).choices(lengths, k=5000)
    bins = list(
        pack_harmonic_bins(
            (Piece(0, b"", 0, length) for length in sampled_lengths), PackingConfig()
        )
    )
    assert sum(sampled_lengths) / (1024 * len(bins)) > 0.985


def test_edge_case_documents_round_trip_through_packed_sequences(spark, tokenizer):
    rows = [
        (1, None),
        (2, ""),
        (3, generate_text(20_000, 1)),
        (4, "é 中\n"),
        (4, "é 中\n"),
        (None, "a"),
    ]
    rows += [(10 + n, generate_text(30 * n, n)) for n in range(1, 20)]
    packed_df = pack_documents(documents(spark, rows)).persist()
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, pad_id=7).collect()
    }
    unpacked_tokens = Counter()
    for piece in packed_df.collect():
        ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")[piece.offset :][
            : piece.length
        ]
        unpacked_tokens.update(
            (piece.doc_id, position, token)
            for position, token in enumerate(ids, piece.start)
        )
    packed_df.unpersist()
    assert unpacked_tokens == Counter(
        (doc_id, position, token)
        for doc_id, text in rows
        for position, token in enumerate(encode_with_eos(tokenizer, text))
    )
    for row in sequences.values():
        padding = np.frombuffer(row.ids, "<u4")[row.n_tokens :].tolist()
        assert padding == (
            [] if row.n_tokens.bit_count() == 1 else [7] * (1024 - row.n_tokens)
        )


def test_packed_pieces_are_contiguous_and_have_valid_checksums(
    spark, tiny_dir, tokenizer
):
    ids_by_doc = {
        row["doc_id"]: encode_with_eos(tokenizer, row["text"])
        for row in read_rows(tiny_dir)
    }
    sequence_lengths = defaultdict(int)
    for piece in sorted(
        packed_pieces(spark, tiny_dir).collect(), key=lambda row: row.offset
    ):
        piece_ids = np.array(
            ids_by_doc[piece.doc_id][piece.start :][: piece.length], "<u4"
        )
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(piece_ids),
            len(ids_by_doc[piece.doc_id]),
        )
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert (
        sum(sequence_lengths.values())
        == sum(map(len, ids_by_doc.values()))
        > 0.98 * 1024 * len(sequence_lengths)
    )


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(documents(spark, [])).collect() == []


def test_packing_is_independent_of_row_order_within_partition(spark):
    rows = [(i // 2, "word " * (37 * i % 400)) for i in range(40)]

    def pack_rows(input_rows):
        docs_df = spark.createDataFrame(
            input_rows, "doc_id long, text string"
        ).coalesce(1)
        return sorted(pack_documents(docs_df).collect())

    assert pack_rows(rows) == pack_rows(rows[::-1])
