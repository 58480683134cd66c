"""Hall of Fame candidate search and related reports.

A position's *cohort* is its retired inductees, and its *threshold* is a low percentile of their
career wOBA. A *candidate* is a retired, non-inducted player with a long career and a wOBA above
that threshold. ``players`` is always the output of :func:`cohortrank.plans.players.player_careers`.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from cohortrank.functions import woba
from cohortrank.functions.columns import floor_to, named_columns
from cohortrank.functions.ratios import fraction_key, percentage
from cohortrank.operators.cohort import exceeds_threshold, rank_against_cohort, sets_bar
from cohortrank.operators.ordered import RunningAggregate
from cohortrank.plans.players import POSITION
from cohortrank.rules import MAIN_RULES, CandidateRules
from cohortrank.storage.workspace import checkpoint

CANDIDATE_COLUMNS = ("playerid", POSITION, "woba", "percentage")


def filter_searched_positions(players: DataFrame, rules: CandidateRules) -> DataFrame:
    """Keep players whose position is in ``rules.positions``."""
    return players.filter(col(POSITION).isin(*rules.positions))


def is_retired(rules: CandidateRules) -> str:
    """Build a SQL predicate checking that a player's last season is before the cut-off year."""
    return f"(max_yearid < {rules.before_year:d})"


def filter_eligible_players(
    players: DataFrame, rules: CandidateRules, retired: str | None = None
) -> DataFrame:
    """Keep only the players a search needs to rank: cohort members and eligible non-inductees.

    ``retired`` is an optional SQL predicate that overrides the cut-off year in ``rules``.
    """
    is_eligible_non_inductee = f"NOT is_inducted AND total_ab > {rules.min_at_bats:d}"
    is_eligible = f"({retired or is_retired(rules)}) AND (in_cohort OR {is_eligible_non_inductee})"
    return filter_searched_positions(players, rules).filter(is_eligible)


def rank_by_woba(
    players: DataFrame, *group_cols: str, **extra_aggs: RunningAggregate
) -> DataFrame:
    """Rank players by exact wOBA against the cohort for their position and ``group_cols``.

    Adds ``rate`` (the exact sort key), ``cohort_rank``, ``cohort_size``, ``woba`` and
    ``percentage``. For non-members, ``percentage`` is the share of the cohort with a lower wOBA.
    """
    ranked = rank_against_cohort(
        players.select("*", *named_columns(rate=woba.EXACT_RATE)),
        group=[*group_cols, POSITION],
        value="rate",
        member="in_cohort",
        identity="playerid",
        **extra_aggs,
    )
    score_cols = named_columns(
        woba=woba.WOBA, percentage=percentage("cohort_rank", "cohort_size")
    )
    return ranked.select("*", *score_cols)


def filter_above_threshold(ranked: DataFrame, rules: CandidateRules) -> DataFrame:
    """Keep ranked non-members whose wOBA is strictly above the cohort threshold."""
    return ranked.filter(exceeds_threshold("in_cohort", rules.percentile))


def get_thresholds(ranked: DataFrame, rules: CandidateRules) -> DataFrame:
    """Return one row per position with its ``inductees`` count and wOBA ``threshold``."""
    threshold_rows = ranked.filter(sets_bar("in_cohort", rules.percentile))
    return threshold_rows.selectExpr(
        POSITION, "cohort_size AS inductees", "woba AS threshold"
    )


def filter_above_and_attach_threshold(
    ranked: DataFrame, rules: CandidateRules
) -> DataFrame:
    """Apply :func:`filter_above_threshold` and join each position's ``threshold``."""
    return filter_above_threshold(ranked, rules).join(
        broadcast(get_thresholds(ranked, rules)), POSITION
    )


def find_candidates(
    players: DataFrame, rules: CandidateRules = MAIN_RULES
) -> DataFrame:
    """Return candidates with the percentage of their position's cohort that has a lower wOBA."""
    return filter_above_threshold(
        rank_by_woba(filter_eligible_players(players, rules)), rules
    ).select(*CANDIDATE_COLUMNS)


def era_cohort_candidates(
    players: DataFrame, rules: CandidateRules = MAIN_RULES, era_years: int = 20
) -> DataFrame:
    """Find candidates using cohorts grouped by both position and retirement era."""
    eligible_players = filter_eligible_players(players, rules).select(
        "*", *named_columns(era=floor_to("max_yearid", era_years))
    )
    candidates = filter_above_threshold(rank_by_woba(eligible_players, "era"), rules)
    return candidates.select(
        "playerid", POSITION, "era", "woba", "cohort_size", "percentage"
    )


def count_inductees_outranked(
    players: DataFrame, rules: CandidateRules = MAIN_RULES
) -> DataFrame:
    """For each player at any position, count that position's cohort with strictly lower wOBA."""
    # Emit cohort members twice: once as a reference row and once as a non-member to be scored.
    membership_expr = f"explode(IF(in_cohort AND {is_retired(rules)}, array(false, true), array(false)))"
    exploded_players = players.select(
        "playerid",
        POSITION,
        "points",
        "denominator",
        *named_columns(in_cohort=membership_expr),
    )
    scored = rank_by_woba(exploded_players).filter("NOT in_cohort")
    return scored.selectExpr(
        "playerid",
        POSITION,
        "woba",
        "cohort_size",
        "cohort_rank AS beaten",
        "percentage",
    )


def candidate_funnel(
    players: DataFrame, rules: CandidateRules = MAIN_RULES
) -> DataFrame:
    """Count the players remaining after each successive candidate filter, by position."""
    filtered_players = checkpoint(filter_searched_positions(players, rules))
    is_retired_non_inductee = f"{is_retired(rules)} AND NOT is_inducted"
    stage_counts = filtered_players.groupBy(POSITION).agg(
        *named_columns(
            players="count(*)",
            retired=f"count_if({is_retired(rules)})",
            not_inducted=f"count_if({is_retired_non_inductee})",
            long_careers=f"count_if({is_retired_non_inductee} AND total_ab > {rules.min_at_bats:d})",
        )
    )
    candidate_counts = (
        find_candidates(filtered_players, rules)
        .groupBy(POSITION)
        .agg(*named_columns(candidates="count(*)"))
    )
    funnel = stage_counts.join(candidate_counts, POSITION, "left").fillna(
        {"candidates": 0}
    )
    return funnel.select(
        "*", *named_columns(candidate_pct=percentage("candidates", "long_careers"))
    )


def near_miss_players(
    players: DataFrame,
    rules: CandidateRules = MAIN_RULES,
    near_miss_at_bats: int = 3000,
) -> DataFrame:
    """Find players above the threshold who fail exactly one of the retirement and at-bat checks."""
    has_long_career = f"(total_ab > {rules.min_at_bats:d})"
    fails_one_check = f"{is_retired(rules)} != {has_long_career}"
    is_near_miss = (
        f"NOT is_inducted AND total_ab > {near_miss_at_bats:d} AND {fails_one_check}"
    )
    players_to_rank = filter_searched_positions(players, rules).filter(
        f"(in_cohort AND {is_retired(rules)}) OR ({is_near_miss})"
    )
    reason_cols = named_columns(
        obstacle=f"IF({has_long_career}, 'too_recent', 'too_few_ab')"
    )
    return filter_above_and_attach_threshold(
        rank_by_woba(players_to_rank), rules
    ).select(
        "playerid",
        POSITION,
        "woba",
        "threshold",
        "total_ab",
        "max_yearid",
        *reason_cols,
    )


def top_unballoted_candidates(
    players: DataFrame,
    ballots: DataFrame,
    rules: CandidateRules = MAIN_RULES,
    top_n: int = 10,
) -> DataFrame:
    """Return the ``top_n`` candidates per position among those who never appeared on a ballot."""
    balloted_players = (
        ballots.select("playerid").distinct().selectExpr("*", "true AS stood")
    )
    eligible_players = filter_eligible_players(players, rules).join(
        balloted_players, "playerid", "left"
    )
    candidates = filter_above_threshold(
        rank_by_woba(eligible_players.filter("in_cohort OR stood IS NULL")), rules
    )
    # Spark applies the limit within each partition before shuffling by position.
    rank_expr = f"row_number() OVER (PARTITION BY {POSITION} ORDER BY rate DESC, playerid) AS place"
    ranked = candidates.selectExpr(
        POSITION, rank_expr, "playerid", "woba", "percentage"
    )
    return ranked.filter(f"place <= {top_n:d}")


def nearest_inductees(
    players: DataFrame, rules: CandidateRules = MAIN_RULES
) -> DataFrame:
    """Find the nearest cohort member below each candidate's wOBA and the nearest at or above it."""

    def build_min_member_agg(sort_key: str, span: str) -> RunningAggregate:
        member_struct = f"struct({sort_key} AS key, playerid, {woba.WOBA} AS woba)"
        return RunningAggregate("min", f"IF(in_cohort, {member_struct}, NULL)", span)

    # Negate the rate so that min selects the highest rate and still breaks ties by smallest id.
    ranked = rank_by_woba(
        filter_eligible_players(players, rules),
        below=build_min_member_agg(fraction_key("-points", "denominator"), "so_far"),
        above=build_min_member_agg("rate", "from_here"),
    )
    neighbour_cols = named_columns(
        below_id="below.playerid",
        below_woba="below.woba",
        above_id="above.playerid",
        above_woba="above.woba",
    )
    return filter_above_threshold(ranked, rules).select(
        "playerid", POSITION, "woba", *neighbour_cols
    )
