"""Helpers that build small test inputs from plain Python rows."""

import csv
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortrank import limits
from cohortrank.sources.schemas import TABLE_SCHEMAS

LARGE_DATA_SETTINGS = {
    limits.BROADCAST_BYTES.setting: "-1",
    limits.BROADCAST_ROWS.setting: "0",
    limits.TASK_ROWS.setting: "12",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

HEADER_SPELLING = {
    "playerid": "playerID",
    "yearid": "yearID",
    "h2b": "2B",
    "h3b": "3B",
    "r_pa": "R/PA",
    "r_w": "R/W",
}


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def make_df(
    spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence]
) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named table's schema. Missing columns are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[name]))


def table(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), TABLE_SCHEMAS[name])


def write_data_folder(folder: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write every table to ``folder`` as Parquet. Tables that are not supplied are empty."""
    folder.mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def make_csv_header(columns: Iterable[str]) -> list[str]:
    return [HEADER_SPELLING.get(column, column.upper()) for column in columns]


def write_csv(path: Path, columns: Sequence[str], rows: Iterable[Mapping]) -> str:
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file)
        writer.writerow(make_csv_header(columns))
        writer.writerows([row.get(column) for column in columns] for row in rows)
    return str(path)


def write_csv_inputs(data_dir: str, folder: Path) -> dict[str, str]:
    """Export the four input tables in ``data_dir`` as CSV, with their column order reversed."""
    tables = {
        "weights": "woba_weights",
        "ballots": "halloffame",
        "batting": "batting",
        "appearances": "appearances",
    }
    return {
        key: write_csv(
            folder / f"{name}.csv",
            TABLE_SCHEMAS[name].names[::-1],
            read_rows(data_dir, name),
        )
        for key, name in tables.items()
    }


def make_stint(
    playerid: str, yearid: int, ab: int | None, h: int | None, **overrides
) -> dict:
    counts = {"ab": ab, "h": h, "h2b": 0, "h3b": 0, "hr": 0, "bb": 0}
    return {"playerid": playerid, "yearid": yearid, **counts, **overrides}


def season_weights(yearid: int, w1b: float = 1.0) -> dict:
    return {
        "yearid": yearid,
        "wbb": 0.5,
        "whbp": 0.5,
        "w1b": w1b,
        "w2b": 2,
        "w3b": 3,
        "whr": 4,
    }


def make_ballot(
    playerid: str, inducted: str | None, category: str = "Player", yearid: int = 2010
) -> dict:
    return {
        "playerid": playerid,
        "yearid": yearid,
        "inducted": inducted,
        "category": category,
    }


def make_delivery_rows(
    dataset: str, file_name: str, lines: Iterable[str]
) -> list[dict]:
    return [
        {"dataset": dataset, "file_name": file_name, "line_no": line_no, "line": line}
        for line_no, line in enumerate(lines, start=1)
    ]
