"""Rule sets that define cohort membership, position thresholds and candidate eligibility."""

from dataclasses import dataclass, field
from typing import Literal

from cohortrank.functions.positions import (
    OUTFIELD_FIRST,
    SUMMED_OUTFIELD,
    PositionScheme,
)

# Placeholder ID shared by all unidentified players in the source data.
UNIDENTIFIED_PLAYER = "unknown00"


@dataclass(frozen=True)
class CandidateRules:
    """Configuration for the candidate search.

    Attributes:
        positions: The positions to search, in report order.
        percentile: The nearest-rank percentile of the cohort's career wOBA used as the threshold.
        min_at_bats: Exclusive lower bound on a candidate's career at-bats.
        before_year: Exclusive upper bound on the last season of candidates and cohort members.
        cohort_category: If set, restricts the cohort to inductees in this category. Other
            inductees are excluded from both the cohort and the candidates.
        last_season_from: The table used to determine a player's last season.
        position_scheme: Maps positions to their game count columns, in tie-break order.
    """

    positions: tuple[str, ...] = ("C", "OF", "1B", "2B", "3B", "SS")
    percentile: int = 25
    min_at_bats: int = 4000
    before_year: int = 2017
    cohort_category: str | None = None
    last_season_from: Literal["batting", "appearances"] = "batting"
    position_scheme: PositionScheme = field(default_factory=lambda: SUMMED_OUTFIELD)

    def __post_init__(self) -> None:
        if self.percentile not in range(1, 101):
            raise ValueError(
                f"percentile must be a whole number in 1..100: {self.percentile!r}"
            )
        if self.last_season_from not in ("batting", "appearances"):
            raise ValueError(
                f"no table {self.last_season_from!r} can date a last season"
            )
        unknown = [
            label for label in self.positions if label not in self.position_scheme
        ]
        if unknown:
            raise ValueError(
                f"unknown positions {unknown}; known: {list(self.position_scheme)}"
            )


MAIN_RULES = CandidateRules()

# Restricts the cohort to the Player category, includes designated hitters, and takes the last
# season from appearances. This rule set uses lowercase position labels.
PLAYER_CATEGORY_RULES = CandidateRules(
    positions=("c", "of", "1b", "2b", "3b", "ss", "dh"),
    cohort_category="Player",
    last_season_from="appearances",
    position_scheme={
        label.lower(): columns for label, columns in OUTFIELD_FIRST.items()
    },
)

# Rules for searching untyped documents. A game played at two outfield positions counts once.
DOCUMENT_RULES = CandidateRules(
    positions=(*MAIN_RULES.positions, "DH"),
    cohort_category="Player",
    position_scheme={**SUMMED_OUTFIELD, "OF": ("g_of",)},
)
