"""Pack documents into training sequences using harmonic bin packing (Lee and Lee, 1985).

A piece with a length in (capacity / (k + 1), capacity / k] belongs to size class k, and a sequence
of that class holds exactly k pieces. The smallest pieces, in the last class, are packed next-fit.
No decision depends on other documents' lengths, so each task packs its own partition, with one
open sequence per class and no shuffle.

Standard harmonic packing wastes about a fifth of the capacity on padding. Here, a piece that would
leave much of its slot unused is split again, into a full slot of the next class and a remainder.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cohortrank.functions.columns import named_columns
from cohortrank.llm.batches import rows_to_batches, map_batches, slice_text_batches
from cohortrank.llm.corpus import select_document_texts
from cohortrank.llm.tokens import BYTES_PER_CALL, Encoder, read_tokenizer

ID_BYTES = 4

_PIECE_INT_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
)
_PIECE_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _PIECE_INT_COLUMNS), ("ids", pa.binary())]
)


@dataclass(frozen=True)
class PackingConfig:
    """Settings for packing sequences of ``capacity`` tokens using ``classes`` size classes.

    A piece may leave up to ``max_gap`` tokens of its slot unused: a larger gap means fewer splits
    and more padding. The ``end_id`` token is appended to every document.
    """

    capacity: int = 1024
    classes: int = 12
    max_gap: int = 8
    end_id: int = 0

    def __post_init__(self) -> None:
        if self.capacity < 1 or self.classes < 1 or self.max_gap < 0:
            raise ValueError(
                "capacity and classes must be positive, and max_gap not negative"
            )


class Piece(NamedTuple):
    """A contiguous token range of a document. ``ids`` holds the whole document's token ids."""

    doc_id: int | None
    ids: bytes
    start: int
    length: int

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        """Split the piece into its first ``length`` tokens and the remainder."""
        doc_id, ids, start, total_length = self
        return Piece(doc_id, ids, start, length), Piece(
            doc_id, ids, start + length, total_length - length
        )


def pack_documents(
    docs: DataFrame,
    settings: PackingConfig = PackingConfig(),
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize the documents and assign every token to exactly one piece of one sequence.

    Returns one row per piece: ``doc_id``, its ``start`` and ``length`` within the document's
    ``doc_tokens``, its ``sequence_id`` and ``offset`` in that sequence, and its ``ids`` as
    little-endian 32-bit integers. A null or empty text yields only the end token. Duplicate rows
    and rows with a null id are packed normally. Sequence ids are unique but not consecutive.
    Placement depends on the partitioning, but not on row order within a partition.
    """
    pack = partial(
        _pack_partition, settings=settings, tokenizer=read_tokenizer(tokenizer_path)
    )
    # Sort so that a retried task reproduces the sequences downstream tasks may have partly read.
    return map_batches(
        select_document_texts(docs).sortWithinPartitions("doc_id", "text"),
        pack,
        _PIECE_SCHEMA,
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into sequences: ``sequence_id``, ``n_tokens``, ``piece_offsets``, ``ids``.

    The ids are padded to ``capacity``, unless the token count is already a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        *named_columns(
            n_tokens="sum(length)",
            piece_offsets="sort_array(collect_list(`offset`))",
            ids="listagg(ids) WITHIN GROUP (ORDER BY `offset`)",
        )
    )
    padded_ids = f"rpad(ids, {capacity * ID_BYTES:d}, X'{pad_id.to_bytes(ID_BYTES, 'little').hex()}')"
    return sequences.withColumn(
        "ids", expr(f"IF(bit_count(n_tokens) = 1, ids, {padded_ids})")
    )


def pack_harmonic_bins(
    documents: Iterable[Piece], settings: PackingConfig
) -> Iterator[list[Piece]]:
    """Yield each packed sequence as a list of pieces. Only the last may be far below capacity."""
    open_bins: dict[int, list[Piece]] = defaultdict(list)
    next_fit = _NextFit(settings)
    for piece in chain.from_iterable(
        _split_to_slots(document, settings) for document in documents
    ):
        size_class = settings.capacity // piece.length
        if size_class >= settings.classes:
            yield from next_fit.add(piece)
            continue
        open_bins[size_class].append(piece)
        if len(open_bins[size_class]) == size_class:
            yield open_bins.pop(size_class)
    for piece in chain.from_iterable(open_bins.values()):
        yield from next_fit.add(piece)
    yield from next_fit.close()


def _split_to_slots(piece: Piece, settings: PackingConfig) -> Iterator[Piece]:
    capacity = settings.capacity
    while (size_class := capacity // piece.length) < settings.classes:
        if size_class and capacity // size_class - piece.length <= settings.max_gap:
            break
        full_slot, piece = piece.cut(capacity // (size_class + 1))
        yield full_slot
    yield piece


class _NextFit:
    """Next-fit bin packer that appends pieces to a single open sequence in arrival order."""

    def __init__(self, settings: PackingConfig) -> None:
        self._settings = settings
        self._pieces: list[Piece] = []
        self._room = settings.capacity

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        if piece.length > self._room:
            if self._room > self._settings.max_gap:
                head, piece = piece.cut(self._room)
                self._pieces.append(head)
            yield from self.close()
        self._pieces.append(piece)
        self._room -= piece.length

    def close(self) -> Iterator[list[Piece]]:
        if self._pieces:
            yield self._pieces
        self._pieces, self._room = [], self._settings.capacity


def _pack_partition(
    batches: Iterator[pa.RecordBatch], settings: PackingConfig, tokenizer: str
) -> Iterator[pa.RecordBatch]:
    documents = _tokenize_documents(batches, Encoder(tokenizer), settings.end_id)
    first_sequence_id = TaskContext.get().partitionId() << 32
    sequences = enumerate(pack_harmonic_bins(documents, settings), first_sequence_id)
    rows = chain.from_iterable(
        _pieces_to_rows(pieces, sequence_id) for sequence_id, pieces in sequences
    )
    return rows_to_batches(rows, _PIECE_SCHEMA, size=1024)


def _tokenize_documents(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, end_id: int
) -> Iterator[Piece]:
    end_token = end_id.to_bytes(ID_BYTES, "little")
    for batch in slice_text_batches(batches, BYTES_PER_CALL):
        ids, offsets = encoder.encode(batch["text"])
        bounds = offsets.tolist()
        for doc_id, start, stop in zip(batch["doc_id"].to_pylist(), bounds, bounds[1:]):
            yield Piece(
                doc_id, ids[start:stop].tobytes() + end_token, 0, stop - start + 1
            )


def _pieces_to_rows(pieces: list[Piece], sequence_id: int) -> Iterator[tuple]:
    offset = 0
    for doc_id, ids, start, length in pieces:
        piece_ids = ids[start * ID_BYTES : (start + length) * ID_BYTES]
        yield doc_id, start, length, len(
            ids
        ) // ID_BYTES, sequence_id, offset, piece_ids
        offset += length
