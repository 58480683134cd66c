"""Joins with size-checked broadcasts and skew handling for hot keys."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, xxhash64

from cohortrank.functions.columns import quote_identifier
from cohortrank.limits import BROADCAST_BYTES, BROADCAST_ROWS
from cohortrank.operators.sizes import fits_broadcast, row_bytes
from cohortrank.storage.workspace import checkpoint, checkpoint_with_metrics

# A key is hot if it accounts for at least this fraction of the sampled rows, and for enough rows to
# rule out sampling noise. At most 1 / fraction keys can be hot.
_HOT_KEY_MIN_FRACTION = 0.001
_HOT_KEY_MIN_SAMPLE_ROWS = 20
_SAMPLE_FRACTION = 0.05

# The Bloom filter is capped at this many 64-bit cells, regardless of lookup size. Above this many
# keys per cell, most non-matching rows would pass as false positives.
_FILTER_CELLS = 1 << 20
_BLOOM_KEYS_PER_CELL = 32


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the estimated size is within the limit; otherwise Spark shuffles."""
    return broadcast(df) if fits_broadcast(df) else df


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: Literal["inner", "left", "left_semi", "left_anti"] = "inner",
    *,
    few_match: bool = False,
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with one row per join key.

    The join is null-safe. A lookup within both the row and byte limits is broadcast to avoid
    shuffling ``df``. Otherwise both sides are shuffled, and each hot key is salted across all
    shuffle partitions. Set ``few_match`` when few rows are expected to match: a Bloom filter then
    keeps most non-matching rows out of the shuffle, at the cost of scanning ``df`` twice.
    """
    spark = df.sparkSession
    if fits_broadcast(lookup):
        return _join_null_safe(df, broadcast(lookup), on, how)
    lookup, lookup_size = checkpoint_with_metrics(
        lookup, rows="count(*)", bytes=f"coalesce(sum({row_bytes(lookup.schema)}), 0)"
    )
    if lookup_size["rows"] <= BROADCAST_ROWS.of(spark) and lookup_size[
        "bytes"
    ] <= BROADCAST_BYTES.of(spark):
        return _join_null_safe(df, broadcast(lookup), on, how)
    if not few_match or lookup_size["rows"] > _FILTER_CELLS * _BLOOM_KEYS_PER_CELL:
        return _join_salted(df, lookup, on, how)

    possible_matches, unmatched = _split_by_bloom_filter(df, lookup, on)
    joined = _join_salted(possible_matches, lookup, on, how)
    keeps_unmatched = how in ("left", "left_anti")
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if keeps_unmatched
        else joined
    )


def join_aggregates(
    df: DataFrame,
    aggregates: DataFrame,
    on: Sequence[str],
    how: Literal["inner", "left", "left_semi"] = "inner",
) -> DataFrame:
    """Join rows to per-key aggregates so that adaptive query execution can split a hot key.

    Spark splits a skewed partition only if both sides were shuffled for the join itself, but the
    aggregates are already partitioned by key. Adding a hash of the key to the join condition forces
    a new shuffle. Unlike ``join_lookup``, this triggers no Spark job. The join is null-safe.
    """
    key_hash = xxhash64(*on).alias("_route")
    joined = _join_null_safe(
        df.select("*", key_hash), aggregates.select("*", key_hash), [*on, "_route"], how
    )
    return joined.drop("_route")


def bloom_prefilter(df: DataFrame, lookup: DataFrame, on: Sequence[str]) -> DataFrame:
    """Keep the rows whose key may be in the lookup, without shuffling ``df``.

    Only a Bloom filter of bounded size is broadcast, never the lookup. All matching rows are kept,
    but false positives increase with lookup size, so an exact join or aggregation must follow.
    Null keys match. The lookup is scanned twice.
    """
    if lookup.count() > _FILTER_CELLS * _BLOOM_KEYS_PER_CELL:
        return df
    possible_matches, _ = _split_by_bloom_filter(df, lookup, on)
    return possible_matches


def _split_by_bloom_filter(
    df: DataFrame, lookup: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match the lookup and rows that definitely do not."""
    key_hash = _key_hash(on)
    cell_expr = f"shiftrightunsigned({key_hash}, 12) % {_FILTER_CELLS} AS _cell"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))" for shift in (0, 6)
    )
    bloom_filter = lookup.groupBy(expr(cell_expr)).agg(
        expr(f"bit_or({bitmask}) AS _bits")
    )
    probed = df.selectExpr("*", cell_expr).join(
        broadcast(bloom_filter), "_cell", "left"
    )
    may_match = expr(f"(({bitmask}) & ~coalesce(_bits, 0L)) = 0")
    columns = [quote_identifier(column) for column in df.columns]
    return probed.filter(may_match).select(*columns), probed.filter(~may_match).select(
        *columns
    )


def _join_salted(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    salt_count = _salt_count_expr(df, on)
    # Salt by input partition ID, because a content-based salt cannot separate exact duplicates.
    salted = df.selectExpr("*", f"spark_partition_id() % {salt_count} AS _salt")
    replicated_lookup = lookup.selectExpr(
        "*", f"explode(sequence(0, {salt_count} - 1)) AS _salt"
    )
    # Without the merge hint, Spark might underestimate the lookup's size and broadcast it anyway.
    return _join_null_safe(
        salted, replicated_lookup.hint("merge"), [*on, "_salt"], how
    ).drop("_salt")


def _salt_count_expr(df: DataFrame, on: Sequence[str]) -> str:
    """Return SQL for a key's salt count: the number of shuffle partitions if it is hot, else 1."""
    key_hash = _key_hash(on)
    sample = (
        df.select(*on).sample(_SAMPLE_FRACTION, seed=0).selectExpr(f"{key_hash} AS key")
    )
    hot_keys = _find_hot_keys(checkpoint(sample))
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        f"IF({_in_list_expr(key_hash, hot_keys)}, {num_partitions}, 1)"
        if hot_keys
        else "1"
    )


def _find_hot_keys(sample: DataFrame) -> list[int]:
    """Find hot ``key`` values with a frequent-items sketch, then verify them with exact counts."""
    candidate_keys = sample.freqItems(["key"], _HOT_KEY_MIN_FRACTION).first()[0]
    if not candidate_keys:
        return []
    group_key = expr(
        f"IF({_in_list_expr('key', candidate_keys)}, key, NULL) AS proposed"
    )
    counts = dict(sample.groupBy(group_key).count().collect())
    min_count = max(
        _HOT_KEY_MIN_FRACTION * sum(counts.values()), _HOT_KEY_MIN_SAMPLE_ROWS
    )
    return sorted(
        key for key, count in counts.items() if key is not None and count >= min_count
    )


def _key_hash(on: Sequence[str]) -> str:
    """Return SQL for a join key hash that is equal on both sides, even if integer widths differ."""
    return f"xxhash64({', '.join(f'CAST({column} AS STRING)' for column in on)})"


def _in_list_expr(key: str, values: Sequence[int]) -> str:
    return f"{key} IN ({', '.join(map(str, values))})"


def _join_null_safe(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    aliases = {column: f"_lookup_{column}" for column in on}
    join_condition = " AND ".join(
        f"{column} <=> {alias}" for column, alias in aliases.items()
    )
    joined = df.join(lookup.withColumnsRenamed(aliases), expr(join_condition), how)
    return joined.drop(*aliases.values())
