"""External catalog tables that are replaced on each run."""

import json
from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortrank.concurrency import run_concurrently
from cohortrank.functions.columns import literal, quote_identifier
from cohortrank.storage.files import FileSystem
from cohortrank.storage.workspace import new_folder_path, unique_name

DEFAULT_DATABASE = "cohortrank"


class RoutedFiles(NamedTuple):
    """Parquet output partitioned by a route column."""

    location: str
    route: str
    rows: DataFrame


class Warehouse:
    """A catalog database of external Parquet tables under one root directory.

    Each table is written to a new directory, and the catalog is updated only after the write
    completes. A failed run therefore leaves the previous table intact, and active readers keep
    their files. Cleaning up old directories is left to the deployment's retention policy.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: str = DEFAULT_DATABASE,
        folder: str | None = None,
    ) -> None:
        self.spark = spark
        self.database = database
        self.folder = self._absolute(folder or new_folder_path(spark, "tables"))
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)} LOCATION {literal(self.folder)}"
        )

    def table(self, name: str) -> DataFrame:
        """Read a table from the catalog."""
        return self.spark.table(self._qualified(name))

    def reopen(self, name: str) -> DataFrame:
        """Read a table written by :meth:`save`, re-registering it if missing from the catalog."""
        if not self.spark.catalog.tableExists(self._qualified(name)):
            fs = FileSystem(self.spark, self.folder)
            folder = f"{self.folder}/{name}"
            versions = (f"{folder}/{version}" for version in reversed(fs.names(folder)))
            latest_path = next(
                (path for path in versions if fs.exists(f"{path}/_SUCCESS")), None
            )
            if latest_path is None:
                raise FileNotFoundError(
                    f"no table {name} has been stored in {self.folder}"
                )
            self.register(
                name, latest_path, self.spark.read.parquet(latest_path).schema
            )
        return self.table(name)

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Create or replace a table from a DataFrame and read it back."""
        location = f"{self.folder}/{name}/{unique_name()}"
        df.write.parquet(location)
        self.register(name, location, df.schema)
        return self.table(name)

    def save_all(self, dfs: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Save multiple DataFrames concurrently and read them back."""
        save_tasks = [partial(self.save, name, df) for name, df in dfs.items()]
        return dict(zip(dfs, run_concurrently(self.spark, save_tasks), strict=True))

    def save_routed(
        self,
        df: DataFrame,
        route_column: str,
        columns_by_table: Mapping[str, Sequence[str]],
    ) -> None:
        """Write multiple tables in a single pass, routing each row to exactly one of them.

        ``route_column`` holds each row's target table; ``columns_by_table`` lists its columns.
        """
        routed = self.write_routed(df, route_column)
        for name, columns in columns_by_table.items():
            self.register_route(name, routed, columns)

    def write_routed(self, df: DataFrame, route_column: str) -> RoutedFiles:
        """Write a DataFrame partitioned by ``route_column`` without registering any tables."""
        location = f"{self.folder}/loads/{unique_name()}"
        df.write.partitionBy(route_column).parquet(location)
        return RoutedFiles(
            location, route_column, self.spark.read.schema(df.schema).parquet(location)
        )

    def register_route(
        self, name: str, routed: RoutedFiles, columns: Sequence[str]
    ) -> None:
        """Register a route's partition, which may be empty, as a table of the same name."""
        location = f"{routed.location}/{routed.route}={name}"
        FileSystem(self.spark, location).make_folder(location)
        self.register(
            name,
            location,
            StructType([routed.rows.schema[column] for column in columns]),
        )

    def register(self, name: str, location: str, schema: StructType) -> None:
        """Register existing Parquet files as an external table without copying them.

        If the schema is unchanged, the table location is updated atomically. Otherwise the table
        is dropped and recreated, and the previous table is restored if that fails.
        """
        catalog = self.spark.catalog
        table = self._qualified(name)
        location = self._absolute(location)
        if not catalog.tableExists(table):
            catalog.createTable(table, location, "parquet", schema)
            return
        old_metadata = json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {table} AS JSON").collect()[0][0]
        )
        if old_metadata["type"] != "EXTERNAL":
            raise ValueError(
                f"{table} is not an external table; replacing it would destroy it"
            )
        old_schema = self.table(name).schema
        if old_schema.simpleString() == schema.simpleString():
            self.spark.sql(f"ALTER TABLE {table} SET LOCATION {literal(location)}")
            catalog.refreshTable(table)
            return
        self.spark.sql(f"DROP TABLE {table}")
        try:
            catalog.createTable(table, location, "parquet", schema)
        except BaseException:
            catalog.createTable(table, old_metadata["location"], "parquet", old_schema)
            raise

    def _absolute(self, path: str) -> str:
        # Unlike Spark's writers, the catalog resolves relative paths against its own directory.
        return FileSystem(self.spark, path).absolute(path)

    def _qualified(self, name: str) -> str:
        return f"{quote_identifier(self.database)}.{quote_identifier(name)}"
