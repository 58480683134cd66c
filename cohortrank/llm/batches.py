"""Helpers for processing Arrow batches in bounded chunks within a task."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

# Arrays derived from this much text fit in the CPU cache.
CACHE_SIZED_BYTES = 512 * 1024

_BATCH_GROUP_BYTES = 32 * 1024 * 1024

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "4m"


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: pa.Schema | str,
) -> DataFrame:
    """Apply ``mapInArrow`` while limiting memory overhead outside the executor heap.

    Spark reuses Python workers, whose allocators would otherwise retain the peak memory of
    earlier tasks.
    """

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        pa.default_memory_pool().release_unused()
        if sys.platform == "linux" and hasattr(
            libc := ctypes.CDLL(None), "malloc_trim"
        ):
            libc.malloc_trim(0)

    set_default_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(
        map_partition, schema if isinstance(schema, str) else from_arrow_schema(schema)
    )


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size unless already set, since each batch gets copied."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def group_text_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[list[pa.RecordBatch]]:
    """Yield ``slice_text_batches`` output in groups large enough for efficient bulk processing."""
    group, group_bytes = [], 0
    for batch in slice_text_batches(batches):
        group.append(batch)
        group_bytes += batch["text"].nbytes
        if group_bytes >= _BATCH_GROUP_BYTES:
            yield group
            group, group_bytes = [], 0
    if group:
        yield group


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CACHE_SIZED_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices with at most ``max_bytes`` of ``text``. An oversized row gets its own slice."""
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        )
        start = 0
        while start < batch.num_rows:
            stop_within_limit = (
                int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
            )
            stop = max(stop_within_limit, start + 1)
            yield batch.slice(start, stop - start)
            start = stop


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes."""
    return texts.cast(pa.large_binary()).to_pylist()


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield rows as tuples, converting them in small chunks."""
    chunk_size = 256
    for batch in batches:
        for start in range(0, batch.num_rows, chunk_size):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(start, chunk_size).columns
                )
            )


def rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema, size: int
) -> Iterator[pa.RecordBatch]:
    """Convert tuples to record batches of at most ``size`` rows."""
    for chunk in batched(rows, size):
        columns = [
            pa.array(values, field.type) for values, field in zip(zip(*chunk), schema)
        ]
        yield pa.record_batch(columns, schema=schema)
