"""Helpers that build small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka mi to ru na shi ko ya ho ne su wa".split(),
    "bb": "ber ung sch lich ver keit ach ein zü gö pf tz".split(),
    "cc": "eau oi ier ment qué les eux çon pré vie aux lè".split(),
}

# Names that collide with the operators' intermediate and output columns.
CLASHING_COLUMNS = (
    "row name block kept count score lang_pred text_sha256 spans label start length version"
    " _salt _route _lookup_doc_id _other_0"
).split()


def words(count: int, seed: object, lang: str = "aa") -> list[str]:
    """Generate random words in the given language."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4))) for _ in range(count)
    ]


def generate_text(count: int, seed: object, lang: str = "aa") -> str:
    """Generate a space-separated string of random words in the given language."""
    return " ".join(words(count, seed, lang))


def replace_words(text: str, positions: Iterable[int], mark: object = "x") -> str:
    """Replace the words at the given positions with new words prefixed by ``mark``."""
    indices = set(positions)
    return " ".join(
        f"{mark}n{i}" if i in indices else w for i, w in enumerate(text.split())
    )


def table(
    spark: SparkSession, rows: Iterable[tuple], **types: pa.DataType
) -> DataFrame:
    """Build a DataFrame of at most two partitions, with extra columns to test name collisions."""
    df = spark.createDataFrame(_to_arrow_table(rows, types)).coalesce(2)
    extra_columns = (lit("extra").alias(name) for name in CLASHING_COLUMNS)
    return df.select("*", *extra_columns)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text)`` rows."""
    return table(spark, rows, doc_id=pa.int64(), text=pa.string())


def write_table(
    folder: Path, name: str, rows: Iterable[tuple], /, **types: pa.DataType
) -> str:
    """Write rows as a Parquet table in ``folder`` and return the directory path."""
    pq.write_table(_to_arrow_table(rows, types), folder / f"{name}.parquet")
    return str(folder)


def write_documents(folder: Path, rows: Iterable[tuple]) -> str:
    """Write ``(doc_id, text)`` rows as the ``documents`` table and return the directory path."""
    return write_table(folder, "documents", rows, doc_id=pa.int64(), text=pa.string())


def read_rows(data_dir: str, name: str = "documents") -> list[dict]:
    """Read a Parquet table from ``data_dir`` into a list of dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def sql_rows(sql: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query against the ``documents`` table in ``data_dir`` and return its rows."""
    with duckdb.connect() as connection:
        connection.sql(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
        return connection.sql(sql).fetchall()


def _to_arrow_table(rows: Iterable[tuple], types: dict[str, pa.DataType]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(types, row)) for row in rows], pa.schema(types)
    )
