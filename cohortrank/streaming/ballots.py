"""Streaming job that refreshes the candidate list as new ballots arrive."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from cohortrank.plans.ballots import IS_INDUCTION
from cohortrank.plans.candidates import (
    filter_above_and_attach_threshold,
    filter_searched_positions,
    filter_eligible_players,
    is_retired,
    rank_by_woba,
)
from cohortrank.plans.careers import career_fractions
from cohortrank.plans.players import POSITION, with_induction, with_position
from cohortrank.rules import MAIN_RULES, CandidateRules
from cohortrank.sources.tables import Records
from cohortrank.storage.versioned import VersionedTable
from cohortrank.storage.workspace import checkpoint
from cohortrank.streaming.base import StoredStream


class CandidateStream(StoredStream):
    """Republishes the candidates after every micro-batch of ballots.

    ``records.ballots`` is streaming; the other inputs are static. One new inductee shifts the
    threshold and every percentage at their position, so the list is fully overwritten. Careers
    do not change and are computed only once.
    """

    def __init__(
        self, records: Records, folder: str, rules: CandidateRules = MAIN_RULES
    ) -> None:
        key = ["playerid", "yearid", "category", "inducted"]
        inducted_df = records.ballots.filter(IS_INDUCTION).select(*key)
        super().__init__(inducted_df, folder)
        candidate_schema = StructType.fromDDL(
            f"playerid STRING, {POSITION} STRING, woba DOUBLE, threshold DOUBLE, percentage DOUBLE"
        )
        self.inductees = VersionedTable(
            self.spark, f"{folder}/inductees", inducted_df.schema, key
        )
        self.candidates = VersionedTable(
            self.spark, f"{folder}/candidates", candidate_schema
        )
        self._records = records
        self._rules = rules

    def store(self, batch_df: DataFrame, label: str) -> None:
        self.inductees.upsert(batch_df.distinct(), label)
        players_df = with_induction(
            self._retired_players, self.inductees.read(), self._rules
        )
        ranked_df = rank_by_woba(filter_eligible_players(players_df, self._rules))
        self.candidates.replace(
            filter_above_and_attach_threshold(ranked_df, self._rules), label
        )

    def read(self) -> DataFrame:
        return self.candidates.read()

    @cached_property
    def _retired_players(self) -> DataFrame:
        careers_df = career_fractions(self._records.batting, self._records.weights)
        players_df = with_position(careers_df, self._records.appearances, self._rules)
        filtered_df = filter_searched_positions(players_df, self._rules)
        return checkpoint(filtered_df.filter(is_retired(self._rules)))
