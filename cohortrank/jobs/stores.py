"""Incrementally updated tables for batting records and career aggregates."""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from cohortrank.functions import woba
from cohortrank.functions.columns import floor_to
from cohortrank.operators.sizes import estimated_bytes
from cohortrank.plans.careers import career_sums, with_rates
from cohortrank.plans.corrections import apply_changes, get_latest_changes
from cohortrank.sources.schemas import BATTING_SCHEMA, BATTING_UPDATES_SCHEMA, STINT_KEY
from cohortrank.storage.versioned import PartitionedTable, VersionedTable
from cohortrank.storage.workspace import checkpoint, checkpoint_with_count

_INITIAL = "initial"

_PART_BYTES = 256 * 1024 * 1024
_TYPICAL_SEASONS = 150
_MAX_BUCKETS = 4096


class Layout(NamedTuple):
    """Batting partition layout: ranges of ``seasons`` years, hash-bucketed by stint key."""

    seasons: int
    buckets: int

    @classmethod
    def suiting(cls, batting: DataFrame) -> "Layout":
        """Choose a layout for the target file size, or partition by decade if that is smaller."""
        files_per_season = estimated_bytes(batting) / _PART_BYTES / _TYPICAL_SEASONS
        return (
            cls(10, 1)
            if files_per_season < 0.1
            else cls(1, min(math.ceil(files_per_season), _MAX_BUCKETS))
        )

    def part(self) -> Column:
        """Return an expression for a row's partition name."""
        bucket = (
            f"pmod(xxhash64(concat_ws(',', {', '.join(STINT_KEY)})), {self.buckets:d})"
        )
        return expr(f"concat({floor_to('yearid', self.seasons)}, '_', {bucket})")


class BattingStore:
    """The batting table, with a ledger of the latest change to each corrected stint.

    The ledger prevents a late-arriving change from overwriting one that was issued after it.
    A merge rewrites only the partitions affected by new changes.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        ledger_schema = StructType(
            [field for field in BATTING_UPDATES_SCHEMA if field.name != "received_at"]
        )
        self.rows = PartitionedTable(spark, f"{folder}/batting", BATTING_SCHEMA)
        self.ledger = VersionedTable(
            spark, f"{folder}/ledger", ledger_schema, STINT_KEY
        )

    def initialize(self, batting: DataFrame, layout: Layout | None = None) -> None:
        """Write the initial rows and set the permanent layout. No-op if already initialized."""
        if not self.rows.labels():
            layout = layout or Layout.suiting(batting)
            # Persist the layout in the version label.
            label = f"{_INITIAL}-{layout.seasons}-{layout.buckets}"
            self.rows.replace(batting, label, layout.part())

    def merge(self, changes: DataFrame) -> None:
        """Apply a change feed of upserts and deletes. Writes nothing if no changes are new.

        The ledger is committed first and the table second, each atomically. If a run fails
        between the two commits, the table is unchanged and the next run completes the merge.
        """
        if not self.rows.labels():
            raise ValueError(f"no batting has been stored in {self.rows.folder} yet")
        self._record(changes)
        (initial, *applied), recorded = self.rows.labels(), self.ledger.labels()
        pending = recorded[recorded.index(applied[-1]) + 1 :] if applied else recorded
        if pending:
            partition_expr = Layout(*map(int, initial.split("-")[1:])).part()
            pending_changes = self.ledger.upserted(pending)
            affected_partitions = [
                name
                for (name,) in pending_changes.select(partition_expr)
                .distinct()
                .collect()
            ]
            latest_changes = (
                pending_changes
                if len(pending) == 1
                else get_latest_changes(pending_changes)
            )
            merged = apply_changes(self.rows.read(affected_partitions), latest_changes)
            self.rows.replace(
                merged, pending[-1], partition_expr, emptied=affected_partitions
            )

    def read(self) -> DataFrame:
        """Return the table as of its last completed merge."""
        return self.rows.read()

    def _record(self, changes: DataFrame) -> None:
        n_versions = len(self.ledger.labels())
        if n_versions == 0:
            self.ledger.upsert(get_latest_changes(changes), "changes-0")
            return
        existing = checkpoint(
            self.ledger.read(among=changes.select(*STINT_KEY).distinct())
        )
        latest_changes = get_latest_changes(
            existing.unionByName(changes.select(*existing.columns))
        )
        new_changes, count = checkpoint_with_count(
            latest_changes.join(existing.select("update_id"), "update_id", "anti")
        )
        if count:
            self.ledger.upsert(new_changes, f"changes-{n_versions}")


class CareerStore:
    """Career sums updated incrementally with new seasons, without rescanning historical batting.

    The sums are integers, so the result exactly matches a full recomputation.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = StructType.fromDDL(
            "playerid STRING, points BIGINT, fine BIGINT, denominator BIGINT, total_ab BIGINT,"
            " max_yearid BIGINT, woba_before DOUBLE"
        )
        self.sums = VersionedTable(spark, folder, schema, ["playerid"])

    def initialize(self, batting: DataFrame, weights: DataFrame) -> None:
        """Write the initial career sums, keeping their baseline wOBA as ``woba_before``.

        No-op if already initialized.
        """
        careers = with_rates(career_sums(batting, weights)).drop("rate")
        self.sums.replace(careers.withColumnRenamed("woba", "woba_before"), _INITIAL)

    def add(self, delivery_id: str, batting: DataFrame, weights: DataFrame) -> None:
        """Add a batting delivery, upserting only its players. Idempotent per ``delivery_id``."""
        if not self.sums.labels():
            raise ValueError(f"no careers have been stored in {self.sums.folder} yet")
        label = f"delivery-{delivery_id}"
        if label in self.sums.labels():
            return
        added = career_sums(batting, weights).alias("added")
        stored = self.sums.read(among=batting.select("playerid").distinct()).alias(
            "stored"
        )
        merged = added.join(stored, "playerid", "left").selectExpr(
            "playerid",
            *(
                f"added.{column} + coalesce(stored.{column}, 0) AS {column}"
                for column in (*woba.RATE_SUMS, "total_ab")
            ),
            "greatest(added.max_yearid, stored.max_yearid) AS max_yearid",
            "woba_before",
        )
        self.sums.upsert(merged, label)

    def read(self) -> DataFrame:
        """Return every stored career with its baseline and current wOBA."""
        # Stores written by an earlier version lack the ``fine`` column.
        careers = with_rates(self.sums.read().fillna({"fine": 0}))
        return careers.select(
            "playerid", "woba_before", "woba", "total_ab", "max_yearid"
        )
