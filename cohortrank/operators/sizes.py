"""DataFrame size estimates for broadcast and repartitioning decisions."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from cohortrank.functions.columns import quote_identifier
from cohortrank.limits import BROADCAST_BYTES

_MIN_BYTES_PER_TASK = 400 * 1024

# Spark's default minimum file split size.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the broadcast threshold."""
    return estimated_bytes(df) <= BROADCAST_BYTES.of(df.sparkSession)


def repartition_if_small(df: DataFrame, partition_col: str) -> DataFrame:
    """Repartition a small input by a high-cardinality column so it can be parsed in parallel.

    A few megabytes of Parquet can hold hundreds of thousands of text lines, all read by one task.
    Inputs that are already large enough to use every core are not shuffled.
    """
    size_bytes = estimated_bytes(df)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(size_bytes // _MIN_BYTES_PER_TASK, num_cores)
    if num_partitions > 1 and size_bytes < num_cores * _MIN_SPLIT_BYTES:
        return df.repartition(num_partitions, partition_col)
    return df


def row_bytes(schema: StructType, prefix: str = "") -> str:
    """Build a SQL expression estimating row size: 8 bytes per value plus variable-length data."""
    field_sizes = (
        _value_bytes(prefix + quote_identifier(field.name), field.dataType)
        for field in schema
    )
    return f"({' + '.join(['0L', *field_sizes])})"


def _value_bytes(value_expr: str, data_type: DataType) -> str:
    match data_type:
        case StringType() | BinaryType():
            payload_size = f"octet_length({value_expr})"
        case StructType():
            payload_size = row_bytes(data_type, f"{value_expr}.")
        case ArrayType(elementType=element_type):
            element_size = _value_bytes("item", element_type)
            payload_size = (
                f"aggregate({value_expr}, 0L, (total, item) -> total + {element_size})"
            )
        case MapType(keyType=key_type, valueType=value_type):
            keys_size = _value_bytes(f"map_keys({value_expr})", ArrayType(key_type))
            payload_size = f"{keys_size} + {_value_bytes(f'map_values({value_expr})', ArrayType(value_type))}"
        case _:
            return "8"
    return f"8 + coalesce({payload_size}, 0)"


def estimated_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate, based on input file sizes, or a very large value if unknown."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
