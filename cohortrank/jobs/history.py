"""Versioned career history (SCD Type 2), updated incrementally from batches of corrections."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, inline, sort_array, struct
from pyspark.sql.types import StructType

from cohortrank.operators.joins import join_lookup
from cohortrank.plans.revisions import career_versions
from cohortrank.sources.schemas import BATTING_UPDATES_SCHEMA
from cohortrank.storage.versioned import VersionedTable
from cohortrank.storage.workspace import checkpoint, checkpoint_with_count

_VERSION_SCHEMA = (
    "version_no INT, valid_from DATE, valid_to DATE,"
    " woba DOUBLE, total_ab BIGINT, max_yearid BIGINT"
)


class CareerHistory:
    """Version history of all careers, derived from a fixed batting snapshot and a change ledger.

    Each player's versions (at most one per day) are stored in a single row, so a backdated
    change replaces them all in one upsert.
    """

    def __init__(self, batting: DataFrame, weights: DataFrame, folder: str) -> None:
        spark = batting.sparkSession
        schema = StructType.fromDDL(
            f"playerid STRING, versions ARRAY<STRUCT<{_VERSION_SCHEMA}>>"
        )
        self._batting, self._weights = batting, weights
        self.ledger = VersionedTable(spark, f"{folder}/ledger", BATTING_UPDATES_SCHEMA)
        self.careers = VersionedTable(spark, f"{folder}/careers", schema, ["playerid"])

    def apply(self, changes: DataFrame) -> None:
        """Apply a batch of changes idempotently and recompute the affected players' histories.

        The ledger is committed first, so if a run fails after that, the next run completes it.
        """
        self._record(changes)
        recorded = self.ledger.labels()
        applied = self.careers.labels()
        if not applied:
            self.careers.replace(
                self._histories(self._batting, self.ledger.read()), recorded[-1]
            )
        elif pending := recorded[recorded.index(applied[-1]) + 1 :]:
            players = checkpoint(
                self.ledger.upserted(pending).select("playerid").distinct()
            )
            batting = join_lookup(
                self._batting, players, ["playerid"], "left_semi", few_match=True
            )
            self.careers.upsert(
                self._histories(batting, self.ledger.read(players)), pending[-1]
            )

    def read(self) -> DataFrame:
        """Return one row per player and version."""
        return self.careers.read().select("playerid", inline("versions"))

    def as_of(self, as_of_date: date) -> DataFrame:
        """Return each player's career with all changes issued on or before the given date."""
        has_started = col("valid_from").isNull() | (col("valid_from") <= as_of_date)
        has_not_ended = col("valid_to").isNull() | (col("valid_to") > as_of_date)
        return self.read().filter(has_started & has_not_ended)

    def _record(self, changes: DataFrame) -> None:
        commit_count = len(self.ledger.labels())
        unseen_changes = changes.distinct().join(
            self.ledger.read(), "update_id", "anti"
        )
        new_changes, row_count = checkpoint_with_count(unseen_changes)
        if row_count or not commit_count:
            self.ledger.upsert(new_changes, f"changes-{commit_count}")

    def _histories(self, batting: DataFrame, changes: DataFrame) -> DataFrame:
        versions = career_versions(batting, changes, self._weights)
        sorted_versions = sort_array(collect_list(struct(*versions.columns[1:])))
        return versions.groupBy("playerid").agg(sorted_versions.alias("versions"))
