"""Shared streaming components: file sources, checkpointing and exactly-once writes."""

import re
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from cohortrank.sources.csv_files import STRICT_CSV
from cohortrank.sources.schemas import HEADER_SPELLINGS
from cohortrank.sources.stat_lines import TEXT_OPTIONS, select_line_columns
from cohortrank.storage.files import FileSystem
from cohortrank.storage.versioned import VersionedTable

_SOURCE_DEFAULTS = {
    # Split a large backlog into micro-batches, so that an interruption does not lose all progress.
    "maxFilesPerTrigger": "10000",
    # By default Spark skips a late-arriving file written more than a week before the newest one.
    "maxFileAge": "36500d",
}

# Without a watermark, state is never evicted, so store it on disk rather than on the heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read a directory or a single file as a stream with an explicit schema.

    ``options`` are passed to Spark's file source; ``maxFilesPerTrigger`` limits micro-batch size.
    A CSV file fails the stream unless its header matches the schema's columns in order.
    """
    read_schema = schema
    options = _SOURCE_DEFAULTS | options
    if file_format == "csv":
        options = STRICT_CSV | options
        read_schema = StructType(
            [
                StructField(HEADER_SPELLINGS.get(f.name, f.name), f.dataType)
                for f in schema
            ]
        )
    reader = spark.readStream.format(file_format).schema(read_schema).options(**options)
    return reader.load(_to_stream_source_path(spark, path)).toDF(*schema.names)


def read_line_stream(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Read a directory of text files as a stream with ``file_name`` and ``line`` columns."""
    reader = spark.readStream.options(**(_SOURCE_DEFAULTS | TEXT_OPTIONS | options))
    return select_line_columns(reader.text(_to_stream_source_path(spark, path)))


class StoredStream(ABC):
    """A stream that stores its output tables and checkpoint under one directory.

    A new instance on the same directory resumes from the checkpoint. Spark may then replay the
    last micro-batch, but writes are idempotent: each table commits a batch label only once.
    """

    def __init__(self, changes: DataFrame, folder: str) -> None:
        self.spark = changes.sparkSession
        self.folder = folder
        self._changes = changes

    @abstractmethod
    def store(self, batch_df: DataFrame, label: str) -> None:
        """Apply one micro-batch to the output tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result committed so far."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Trigger at an interval such as ``"1 minute"``, or process available files and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self._changes.writeStream.outputMode("update")
            .foreachBatch(
                lambda batch_df, batch_id: self.store(batch_df, f"batch-{batch_id}")
            )
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
        )
        with _apply_state_defaults(self.spark):
            return writer.start()

    def catch_up(self) -> DataFrame:
        """Process all available input and return the result."""
        self.start().awaitTermination()
        return self.read()


class UpsertStream(StoredStream):
    """A streaming aggregate whose changed rows are upserted into a table by key."""

    def __init__(self, changes: DataFrame, folder: str, key: Sequence[str]) -> None:
        super().__init__(changes, folder)
        self.table = VersionedTable(self.spark, f"{folder}/table", changes.schema, key)

    def store(self, batch_df: DataFrame, label: str) -> None:
        if not self.table.upsert(batch_df, label):
            # Force evaluation: Spark commits a micro-batch's state only if the batch is computed.
            batch_df.write.format("noop").mode("append").save()

    def read(self) -> DataFrame:
        return self.table.read()


@contextmanager
def _apply_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state configs, so that a starting query copies them."""
    defaults = dict(_STATE_DEFAULTS)
    if spark.sparkContext.master.startswith("local"):
        # State partitions are never coalesced, and Spark's default of 200 is too many locally.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_configs = [name for name in defaults if spark.conf.get(name, None) is None]
    for name in unset_configs:
        spark.conf.set(name, defaults[name])
    try:
        yield
    finally:
        for name in unset_configs:
            spark.conf.unset(name)


def _to_stream_source_path(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to a glob, since Spark streams only from directories and globs."""
    fs = FileSystem(spark, path)
    if not fs.exists(path) or fs.is_folder(path):
        return path
    folder, slash, name = re.sub(r"([\\*?\[\]{},])", r"\\\1", path).rpartition("/")
    return f"{folder}{slash}{{{name}}}"
