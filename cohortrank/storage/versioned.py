"""Parquet tables with atomic, idempotent writes.

Each write has a label, such as a batch ID or delivery name, that serves as its idempotency key.
A label is applied only once, so a write can safely be retried after an interruption.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct
from pyspark.sql.types import StringType, StructField, StructType

from cohortrank.operators.joins import join_lookup
from cohortrank.storage.commits import COMMIT_COLUMN, Commit, CommitLog

# A commit is a full snapshot or a delta. Each "+" after "delta" marks one level of compaction.
_FULL, _DELTA, _MERGED = "full", "delta", "+"


class _BaseTable:
    def __init__(self, spark: SparkSession, folder: str, schema: StructType) -> None:
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self._log = CommitLog(spark, folder)

    def labels(self) -> list[str]:
        """Return the distinct committed labels, oldest first."""
        return self._log.labels()

    def _rows(self, paths: Collection[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], self.schema).limit(0)
        return self.spark.read.schema(self.schema).parquet(*paths)


class VersionedTable(_BaseTable):
    """A table that supports upserts by key, or appends if it has no key.

    Upserts are merge-on-read: only changed rows are written, and readers take the latest row per
    key. The table is compacted into a full snapshot every ``compact_every`` upserts. Appends use
    tiered compaction, ``compact_every`` commits at a time, so the number of active directories
    grows only logarithmically with the number of writes.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        key: Sequence[str] = (),
        compact_every: int = 32,
    ) -> None:
        super().__init__(spark, folder, schema)
        self.key = list(key)
        self.compact_every = compact_every

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Read the table as of its latest commit.

        ``among`` holds distinct values for a subset of the key columns. Non-matching rows are
        filtered out on read, so only matching rows are shuffled to find their latest version.
        """
        paths = [self._log.path(commit) for commit in self._live()]
        needs_merge = self.key and len(paths) > 1
        if needs_merge:
            schema = StructType(
                [*self.schema, StructField(COMMIT_COLUMN, StringType())]
            )
            df = (
                self.spark.read.schema(schema)
                .option("basePath", self.folder)
                .parquet(*paths)
            )
        else:
            df = self._rows(paths)
        if among is not None:
            df = join_lookup(df, among, among.columns, "left_semi", few_match=True)
        if not needs_merge:
            return df
        value_columns = [name for name in self.schema.names if name not in self.key]
        latest_record = F.max(struct(COMMIT_COLUMN, *value_columns)).alias("newest")
        merged_df = (
            df.groupBy(*self.key).agg(latest_record).select(*self.key, "newest.*")
        )
        return merged_df.select(*self.schema.names)

    def upserted(self, labels: Collection[str]) -> DataFrame:
        """Return the rows that were upserted under the given labels."""
        delta_commits = (
            c for c in self._log.commits() if c.kind == _DELTA and c.label in labels
        )
        return self._rows([self._log.path(commit) for commit in delta_commits])

    def replace(self, df: DataFrame, label: str) -> bool:
        """Overwrite the table with ``df``. Returns False if the label was already applied."""
        if label in self.labels():
            return False
        self._commit(df, _FULL, label)
        return True

    def upsert(self, df: DataFrame, label: str) -> bool:
        """Upsert rows by key, or append them if the table has no key.

        ``df`` must have at most one row per key. Returns False if the label was already applied.
        """
        if label in self.labels():
            return False
        self._commit(df, _DELTA, label)
        if not self.key:
            self._merge_appends(_DELTA, label)
        elif len(self._live()) > self.compact_every:
            self._commit(self.read(), _FULL, label)
        return True

    def obsolete_folders(self) -> list[str]:
        """Return superseded commit directories. Deleting them loses neither rows nor labels."""
        active = set(self._live())
        paths = (
            self._log.path(commit)
            for commit in self._log.commits()
            if commit not in active
        )
        return [path for path in paths if self._log.files.exists(path)]

    def _merge_appends(self, kind: str, label: str) -> None:
        paths = [
            self._log.path(commit) for commit in self._live() if commit.kind == kind
        ]
        if len(paths) >= max(self.compact_every, 2):
            self._commit(self._rows(paths).hint("rebalance"), kind + _MERGED, label)
            self._merge_appends(kind + _MERGED, label)

    def _live(self) -> list[Commit]:
        """Return the active commits: those not superseded by a later commit."""
        active: list[Commit] = []
        for commit in self._log.commits():
            if commit.kind == _FULL:
                active = []
            elif commit.kind != _DELTA:
                active = [
                    previous
                    for previous in active
                    if previous.kind + _MERGED != commit.kind
                ]
            active.append(commit)
        return active

    def _commit(self, df: DataFrame, kind: str, label: str) -> None:
        self._log.commit(kind, label, df.selectExpr(*self.schema.names).write.parquet)


class PartitionedTable(_BaseTable):
    """A partitioned table in which each commit overwrites only the affected partitions."""

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the latest version of the given partitions, or of all partitions by default."""
        latest_paths = {
            name.removeprefix("part="): f"{folder}/{name}"
            for folder in map(self._log.path, self._log.commits())
            for name in self._log.files.names(folder)
            if name.startswith("part=")
        }
        selected = (
            latest_paths.keys()
            if partitions is None
            else latest_paths.keys() & set(partitions)
        )
        return self._rows([latest_paths[partition] for partition in sorted(selected)])

    def replace(
        self,
        df: DataFrame,
        label: str,
        partition_column: Column,
        emptied: Collection[str] = (),
    ) -> bool:
        """Overwrite the partitions present in ``df`` and truncate any others in ``emptied``.

        Returns False if the label was already applied.
        """

        def write_partitions(folder: str) -> None:
            output_df = df.select(
                *self.schema.names, partition_column.alias("part")
            ).hint("rebalance", "part")
            output_df.write.partitionBy("part").parquet(folder)
            for name in emptied:
                self._log.files.make_folder(f"{folder}/part={name}")

        if label in self.labels():
            return False
        self._log.commit("parts", label, write_partitions)
        return True
