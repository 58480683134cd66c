"""Read typed tables from a directory of Parquet files or from the catalog."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from cohortrank.functions.columns import quote_identifier
from cohortrank.sources.schemas import DATASET_SCHEMAS, TABLE_SCHEMAS

# Maps each of the four datasets to its table in the data directory, in `Records` field order.
RECORD_TABLES = {
    "woba": "woba_weights",
    "halloffame": "halloffame",
    "batting": "batting",
    "appearances": "appearances",
}


class Records(NamedTuple):
    """The four input DataFrames for the candidate search."""

    weights: DataFrame
    ballots: DataFrame
    batting: DataFrame
    appearances: DataFrame

    def create_views(self) -> None:
        """Register the inputs as the temp views woba, halloffame, batting and appearances."""
        for name, df in zip(DATASET_SCHEMAS, self, strict=True):
            df.createOrReplaceTempView(name)


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path in a data directory: a Parquet file or a directory of them."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a data directory using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables from a data directory."""
    return [read_table(spark, data_dir, name) for name in names]


def read_records(spark: SparkSession, data_dir: str) -> Records:
    """Read the candidate search inputs from a data directory."""
    return Records(*read_tables(spark, data_dir, *RECORD_TABLES.values()))


def catalog_records(spark: SparkSession, database: str) -> Records:
    """Read the woba, halloffame, batting and appearances tables from a catalog database."""
    return Records(
        *(
            spark.table(f"{quote_identifier(database)}.{name}")
            for name in DATASET_SCHEMAS
        )
    )
