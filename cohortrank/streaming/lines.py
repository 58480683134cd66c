"""Streaming ingestion of text lines."""

from functools import partial

from pyspark.sql import DataFrame

from cohortrank.concurrency import run_concurrently
from cohortrank.functions.columns import named_columns
from cohortrank.sources.stat_lines import RECORD_COLUMNS, route_lines
from cohortrank.storage.versioned import VersionedTable
from cohortrank.streaming.base import StoredStream


class LineIngest(StoredStream):
    """Appends each line to the ``batting``, ``appearances`` or ``quarantine`` table.

    Headers and empty lines are dropped, but are counted with all other lines in the
    ``line_counts`` table.
    """

    def __init__(self, lines: DataFrame, folder: str) -> None:
        routed_df = route_lines(lines)
        super().__init__(routed_df, folder)
        self._origin = lines.columns
        self.tables = {
            name: VersionedTable(self.spark, f"{folder}/{name}", df.schema)
            for name, df in self._split(routed_df).items()
        }

    def store(self, batch_df: DataFrame, label: str) -> None:
        batch_df.persist()
        try:
            write_tasks = [
                partial(self.tables[name].upsert, df, label)
                for name, df in self._split(batch_df).items()
            ]
            run_concurrently(self.spark, write_tasks)
        finally:
            batch_df.unpersist()

    def read(self) -> DataFrame:
        """Return line counts by route and season, with total at-bats or games as ``volume``."""
        sums = named_columns(line_count="sum(line_count)", volume="sum(volume)")
        return self.tables["line_counts"].read().groupBy("route", "yearid").agg(*sums)

    def _split(self, routed_df: DataFrame) -> dict[str, DataFrame]:
        games = " + ".join(
            name for name in RECORD_COLUMNS["appearances"] if name.startswith("g_")
        )
        counts = named_columns(
            line_count="count(*)", volume=f"sum(coalesce(ab, {games}, 0))"
        )
        malformed_df = routed_df.filter("route IN ('bad_shape', 'bad_number')")
        return {
            **{
                route: routed_df.filter(f"route = '{route}'").select(*columns)
                for route, columns in RECORD_COLUMNS.items()
            },
            "quarantine": malformed_df.selectExpr(*self._origin, "route AS reason"),
            "line_counts": routed_df.groupBy("route", "yearid").agg(*counts),
        }
