"""Compare candidate searches across different parameters, rules, dates and input data.

Each variant is handled as an extra grouping column in a single ranking, avoiding separate searches.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from cohortrank.functions import woba
from cohortrank.functions.columns import named_columns, total
from cohortrank.functions.ratios import fraction_key, percentage
from cohortrank.operators.cohort import exceeds_threshold, sets_bar
from cohortrank.operators.joins import join_lookup
from cohortrank.plans.ballots import aggregate_inductions
from cohortrank.plans.candidates import (
    CANDIDATE_COLUMNS,
    filter_above_threshold,
    filter_eligible_players,
    rank_by_woba,
)
from cohortrank.plans.careers import (
    CAREER_SUMS,
    MERGED_CAREER_SUMS,
    as_fractions,
    career_fractions,
    career_sums,
    score_rows,
)
from cohortrank.plans.corrections import get_upsert_rows, get_latest_changes
from cohortrank.plans.players import POSITION, player_careers
from cohortrank.plans.quality import with_rule_violations
from cohortrank.rules import MAIN_RULES, PLAYER_CATEGORY_RULES, CandidateRules
from cohortrank.sources.schemas import STINT_KEY
from cohortrank.sources.tables import Records
from cohortrank.storage.workspace import checkpoint


def candidate_scenarios(
    players: DataFrame,
    percentiles: Sequence[int],
    at_bat_minimums: Sequence[int],
    cutoff_years: Sequence[int],
    rules: CandidateRules = MAIN_RULES,
) -> DataFrame:
    """Compute each position's threshold and candidate count for every parameter combination.

    Only the cut-off year affects the ranking, which is reused across percentiles and at-bat
    minimums.
    """
    if any(percentile not in range(1, 101) for percentile in percentiles):
        raise ValueError(
            f"percentiles must be whole numbers in 1..100: {percentiles!r}"
        )
    eligible_players = filter_eligible_players(
        _explode_parameter_values(players, "before_year", cutoff_years),
        replace(rules, min_at_bats=min(at_bat_minimums)),
        retired="max_yearid < before_year",
    )
    ranked = rank_by_woba(eligible_players, "before_year").filter("cohort_size > 0")
    agg_cols = named_columns(
        inductees="max(cohort_size)",
        threshold=f"min(woba) FILTER (WHERE {sets_bar('in_cohort', 'pct')})",
        candidates=f"count_if({exceeds_threshold('in_cohort', 'pct')} AND total_ab > min_ab)",
    )
    scenario_grid = _explode_parameter_values(
        _explode_parameter_values(ranked, "pct", percentiles), "min_ab", at_bat_minimums
    )
    return scenario_grid.groupBy("pct", "min_ab", "before_year", POSITION).agg(
        *agg_cols
    )


def candidate_backtest(
    records: Records,
    as_of_years: Sequence[int],
    rules: CandidateRules = MAIN_RULES,
    waiting_years: int = 5,
) -> DataFrame:
    """Find point-in-time candidates for each as-of year, with their later induction year, if any.

    Each row is aggregated once, under the earliest as-of year that includes it. Only those partial
    sums are replicated to later years.
    """
    as_of_cases = ", ".join(
        f"IF(yearid <= {year:d}, {year:d}, NULL)" for year in sorted(as_of_years)
    )

    def with_first_as_of_year(df: DataFrame) -> DataFrame:
        rows_in_range = df.filter(f"yearid <= {max(as_of_years):d}")
        return rows_in_range.select(
            "*", *named_columns(since=f"coalesce({as_of_cases})")
        )

    def explode_as_of_years(df: DataFrame) -> DataFrame:
        return _explode_parameter_values(df, "as_of", as_of_years).filter(
            "since <= as_of"
        )

    period_sums = explode_as_of_years(
        career_sums(with_first_as_of_year(records.batting), records.weights, "since")
    )
    cumulative_sums = period_sums.groupBy("playerid", "as_of").agg(
        *named_columns(**MERGED_CAREER_SUMS)
    )
    game_aggs = {
        column: total(column)
        for position_cols in rules.position_scheme.values()
        for column in position_cols
    }
    appearances = with_first_as_of_year(records.appearances).groupBy(
        "playerid", "since"
    )
    appearances = appearances.agg(*named_columns(yearid="max(yearid)", **game_aggs))
    as_of_records = Records(
        records.weights,
        explode_as_of_years(with_first_as_of_year(records.ballots)),
        records.batting,
        explode_as_of_years(appearances),
    )
    players = player_careers(
        as_of_records, rules, within=["as_of"], careers=as_fractions(cumulative_sums)
    )
    eligible_players = filter_eligible_players(
        players, rules, retired=f"max_yearid < as_of - {waiting_years:d}"
    )
    candidates = filter_above_threshold(rank_by_woba(eligible_players, "as_of"), rules)
    later_ballots = _explode_parameter_values(
        records.ballots, "as_of", as_of_years
    ).filter("yearid > as_of")
    later_inductions = aggregate_inductions(later_ballots, "as_of").withColumnRenamed(
        "induction_year", "inducted_later"
    )
    return candidates.select("as_of", *CANDIDATE_COLUMNS).join(
        later_inductions, ["as_of", "playerid"], "left"
    )


def variant_disagreements(
    records: Records,
    main: CandidateRules = MAIN_RULES,
    variant: CandidateRules = PLAYER_CATEGORY_RULES,
) -> DataFrame:
    """Return players whose results differ between two rule sets, with the first ``difference``."""
    careers = checkpoint(career_fractions(records.batting, records.weights))

    def build_ranking_input(side: str, rules: CandidateRules) -> DataFrame:
        players = player_careers(records, rules, careers=careers)
        return filter_eligible_players(players, rules).selectExpr(
            f"'{side}' AS side",
            f"{rules.percentile} AS percentile",
            f"upper({POSITION}) AS {POSITION}",
            *("playerid", "points", "denominator", "in_cohort"),
        )

    ranked = rank_by_woba(
        build_ranking_input("main", main).unionByName(
            build_ranking_input("variant", variant)
        ),
        "side",
    )
    difference_expr = """
        CASE WHEN variant IS NULL THEN 'only_main'
             WHEN main IS NULL THEN 'only_variant'
             WHEN main.position != variant.position THEN 'position'
             WHEN main.share != variant.share THEN 'percentage' END"""
    output_cols = named_columns(
        difference=difference_expr,
        main_position="main.position",
        variant_position="variant.position",
        main_percentage="main.percentage",
        variant_percentage="variant.percentage",
    )
    pivoted = _pivot_by_side(
        ranked.filter(exceeds_threshold("in_cohort", "percentile")), "main", "variant"
    )
    return pivoted.select("playerid", *output_cols).filter("difference IS NOT NULL")


def era_adjusted_candidates(
    records: Records, rules: CandidateRules = MAIN_RULES
) -> DataFrame:
    """Find candidates by ranking careers on ``woba_plus`` to remove era bias.

    Only the ranking changes. Seasons without a published league average are excluded from
    ``woba_plus``, but still count towards a player's at-bats and last active year.
    """
    scored = score_rows(
        records.batting, records.weights, **woba.split_constants(average="woba")
    )
    terms = ("points", "fine", "average * denominator", "fine_average * denominator")
    adjusted_aggs = woba.fine_fraction(
        *(total(f"IF(average > 0, {term}, 0)") for term in terms)
    )
    careers = scored.groupBy("playerid").agg(
        *named_columns(**CAREER_SUMS | adjusted_aggs)
    )
    ranked = rank_by_woba(
        filter_eligible_players(player_careers(records, rules, careers=careers), rules)
    )
    woba_plus = named_columns(woba_plus=percentage("points", "denominator"))
    return filter_above_threshold(ranked, rules).select(
        "playerid", POSITION, *woba_plus, "percentage"
    )


def candidate_changes_after_updates(
    records: Records, changes: DataFrame, rules: CandidateRules = MAIN_RULES
) -> DataFrame:
    """Return candidates that are added, removed or rescored when corrections are applied."""
    changed_keys = (
        changes.select(*STINT_KEY).distinct().selectExpr("*", "'old' AS counts_in")
    )
    flagged_batting = join_lookup(
        records.batting, changed_keys, STINT_KEY, "left", few_match=True
    )
    existing_rows = flagged_batting.fillna({"counts_in": "both"})
    upsert_rows = get_upsert_rows(get_latest_changes(changes)).selectExpr(
        "*", "'new' AS counts_in"
    )
    combined_batting = existing_rows.unionByName(upsert_rows, allowMissingColumns=True)
    return _candidate_changes(records._replace(batting=combined_batting), rules)


def candidate_changes_after_validation(
    records: Records, rules: CandidateRules = MAIN_RULES
) -> DataFrame:
    """Return candidates that are added, removed or rescored when invalid rows are dropped."""
    counts_in_expr = "IF(size(broken_rules) = 0, 'both', 'old') AS counts_in"
    flagged_batting = with_rule_violations(records.batting).selectExpr(
        "*", counts_in_expr
    )
    return _candidate_changes(records._replace(batting=flagged_batting), rules)


def _candidate_changes(records: Records, rules: CandidateRules) -> DataFrame:
    """Diff two searches in one pass. ``counts_in`` tags batting rows as 'old', 'new' or 'both'."""
    side_expr = (
        "explode(IF(counts_in = 'both', array('old', 'new'), array(counts_in))) AS side"
    )
    careers = (
        career_sums(records.batting, records.weights, "counts_in")
        .repartition("playerid")
        .selectExpr("*", side_expr)
        .groupBy("playerid", "side")
        .agg(*named_columns(**MERGED_CAREER_SUMS))
    )
    eligible_players = filter_eligible_players(
        player_careers(records, rules, careers=as_fractions(careers)), rules
    )
    outcome_expr = """
        CASE WHEN old IS NULL THEN 'added'
             WHEN new IS NULL THEN 'removed'
             WHEN old.share != new.share THEN 'rescored' END"""
    output_cols = named_columns(
        outcome=outcome_expr,
        most_played_position="coalesce(new.position, old.position)",
        old_woba="old.woba",
        new_woba="new.woba",
        old_percentage="old.percentage",
        new_percentage="new.percentage",
    )
    pivoted = _pivot_by_side(
        filter_above_threshold(rank_by_woba(eligible_players, "side"), rules),
        "old",
        "new",
    )
    return pivoted.select("playerid", *output_cols).filter("outcome IS NOT NULL")


def _pivot_by_side(candidates: DataFrame, *sides: str) -> DataFrame:
    """Pivot to one row per player with a struct per ``side``, null where the player is absent."""
    share_key = fraction_key("cohort_rank", "cohort_size")
    candidate_struct = (
        f"struct({POSITION} AS position, woba, percentage, {share_key} AS share)"
    )
    pivot_aggs = {
        side: f"max(listing) FILTER (WHERE side = '{side}')" for side in sides
    }
    pivot_input = candidates.select(
        "playerid", "side", *named_columns(listing=candidate_struct)
    )
    return pivot_input.groupBy("playerid").agg(*named_columns(**pivot_aggs))


def _explode_parameter_values(
    df: DataFrame, column: str, values: Sequence[int]
) -> DataFrame:
    """Replicate each row once per distinct parameter value. Intended for short lists of values."""
    values_sql = ", ".join(f"{value:d}" for value in sorted(set(values)))
    return df.selectExpr("*", f"explode(array({values_sql})) AS {column}")
