"""Data quality checks for invalid, duplicate, missing and inconsistent records."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import get, lit, xxhash64

from cohortrank.functions import woba
from cohortrank.functions.columns import (
    literal,
    named_columns,
    quote_identifier,
    total,
    yes_no,
)
from cohortrank.functions.text import INTEGER, blank_or_matching, matches
from cohortrank.operators.joins import broadcast_if_small, bloom_prefilter
from cohortrank.plans.ballots import IS_INDUCTION
from cohortrank.plans.documents import with_lenient_counts
from cohortrank.sources.schemas import STINT_KEY
from cohortrank.sources.tables import Records
from cohortrank.storage.workspace import checkpoint_with_metrics

# Predicates that detect violations of the wOBA formula's assumptions. A null result is not a violation.
BATTING_RULES = {
    "missing_count": woba.ROW_MISSING_REQUIRED_COUNTS,
    "negative_count": f"least({', '.join(woba.COUNTS)}) < 0",
    "hits_over_ab": "h > ab",
    "extra_bases_over_hits": "CAST(h2b AS BIGINT) + h3b + hr > h",
    "ibb_over_bb": "ibb > bb",
}

# Document fields that are not expected to be numeric.
TEXT_FIELDS = ("playerid", "teamid", "lgid")


def with_rule_violations(
    batting: DataFrame, rules: Mapping[str, str] = BATTING_RULES
) -> DataFrame:
    """Add ``broken_rules``, an array naming the rules that each row violates."""
    violation_arrays = ", ".join(
        f"IF({predicate}, array({literal(name)}), array())"
        for name, predicate in rules.items()
    )
    return batting.selectExpr("*", f"concat({violation_arrays}) AS broken_rules")


def rule_violations(checked_batting: DataFrame) -> DataFrame:
    """Explode ``broken_rules`` into one row per batting row and violated rule."""
    return checked_batting.selectExpr(*STINT_KEY, "explode(broken_rules) AS rule_name")


def find_duplicate_keys(batting: DataFrame) -> DataFrame:
    """Return duplicate stint keys with row and version counts and surplus at-bats from exact copies."""
    # Spark hashes and compares one struct much faster than eighteen separate keys.
    value_cols = ", ".join(
        quote_identifier(column)
        for column in batting.columns
        if column not in STINT_KEY
    )
    rows = _find_possible_duplicates(batting).select(
        *STINT_KEY, *named_columns(version=f"struct({value_cols})")
    )
    versions = rows.groupBy(*rows.columns).agg(*named_columns(copies="count(*)"))
    metrics = named_columns(
        row_count="sum(copies)",
        versions="count(*)",
        surplus_ab=total("(copies - 1) * version.ab"),
    )
    return versions.groupBy(*STINT_KEY).agg(*metrics).filter("row_count > 1")


def _find_possible_duplicates(batting: DataFrame) -> DataFrame:
    """Return a superset of the rows with duplicate keys, shuffling only key hashes."""
    hashed = batting.withColumn("_key", xxhash64(*STINT_KEY))
    key_counts = hashed.groupBy("_key").agg(*named_columns(filed="count(*)"))
    # Keys that occur once are only needed as a total count, so group them under a null key.
    duplicate_keys, metrics = checkpoint_with_metrics(
        key_counts.groupBy(*named_columns(_key="IF(filed > 1, _key, NULL)")).agg(
            *named_columns(filed="sum(filed)")
        ),
        mostly_once="sum(IF(_key IS NULL, filed, 0)) > sum(filed) / 2",
    )
    # A Bloom filter that passes most rows would use more memory than it saves.
    if not metrics["mostly_once"]:
        return batting
    return bloom_prefilter(hashed, duplicate_keys, ["_key"]).drop("_key")


def season_coverage(batting: DataFrame, weights: DataFrame) -> DataFrame:
    """Report gaps affecting career rates by season: missing weights, defaulted nulls and invalid rows."""
    metrics = {
        "batting_rows": "count(*)",
        "players": "count(DISTINCT playerid)",
        "total_ab": total("ab"),
        **{
            f"null_{column}": f"count_if({column} IS NULL)"
            for column in woba.OPTIONAL_COUNTS
        },
        "voided_rows": f"count_if({woba.ROW_MISSING_REQUIRED_COUNTS})",
    }
    seasons = batting.groupBy("yearid").agg(*named_columns(**metrics))
    weighted_years = weights.selectExpr("yearid", "true AS has_weights")
    return weighted_years.join(seasons, "yearid", "full").fillna(False).fillna(0)


def find_excluded_players(records: Records) -> DataFrame:
    """Return the players excluded from player stats, with the first applicable ``reason``."""
    weighted_years = broadcast_if_small(
        records.weights.selectExpr("yearid", "true AS has_weights")
    )
    batting = (
        records.batting.join(weighted_years, "yearid", "left")
        .groupBy("playerid")
        .agg(
            *named_columns(batting_rows="count(*)", weighted_rows="count(has_weights)")
        )
    )
    appearances = records.appearances.groupBy("playerid").agg(
        *named_columns(appearance_rows="count(*)")
    )
    ballots = records.ballots.groupBy("playerid").agg(
        *named_columns(ballot_rows="count(*)", is_inducted=f"bool_or({IS_INDUCTION})")
    )
    reason = """
        CASE WHEN batting_rows = 0 THEN 'no_batting'
             WHEN weighted_rows = 0 THEN 'no_weights'
             WHEN appearance_rows = 0 THEN 'no_appearances' END AS reason"""
    count_cols = ("batting_rows", "appearance_rows", "ballot_rows")
    sums = {column: total(column) for column in (*count_cols, "weighted_rows")}
    return (
        _union_by_name(batting, appearances, ballots)
        .groupBy("playerid")
        .agg(*named_columns(**sums, inducted=yes_no("bool_or(is_inducted)")))
        .selectExpr("playerid", reason, *count_cols, "inducted")
        .filter("reason IS NOT NULL")
    )


def reconcile_season_games(batting: DataFrame, appearances: DataFrame) -> DataFrame:
    """Compare game totals for each player season present in both tables."""
    join_keys = ["playerid", "yearid"]
    batting_seasons = batting.groupBy(*join_keys).agg(
        *named_columns(batting_rows="count(*)", batting_games=total("g"))
    )
    appearance_seasons = appearances.groupBy(*join_keys).agg(
        *named_columns(appearance_rows="count(*)", appearance_games=total("g_all"))
    )
    return batting_seasons.join(appearance_seasons, join_keys).selectExpr(
        *join_keys,
        *("batting_rows", "appearance_rows", "batting_games", "appearance_games"),
        "batting_games = appearance_games AS games_agree",
    )


def reconcile_documents(documents: DataFrame, batting: DataFrame) -> DataFrame:
    """Return the seasons where documents and typed rows differ, for players with documents."""
    join_keys = ["playerid", "yearid"]
    count_cols = ("ab", "h", "bb")
    metrics = {"rows": "count(*)", **{column: total(column) for column in count_cols}}

    def aggregate_seasons(df: DataFrame, prefix: str) -> DataFrame:
        return df.groupBy(*join_keys).agg(
            *named_columns(**{f"{prefix}_{m}": sql for m, sql in metrics.items()})
        )

    typed = aggregate_seasons(batting, "typed").join(
        documents.select("playerid").distinct(), "playerid", "left_semi"
    )
    typed = typed.withColumn("yearid", typed["yearid"].cast("string"))
    joined = aggregate_seasons(with_lenient_counts(documents, count_cols), "docs").join(
        typed, join_keys, "full"
    )
    return joined.fillna(0).filter(
        " OR ".join(f"docs_{m} != typed_{m}" for m in metrics)
    )


def find_cast_failures(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report numeric field values in document tables that are neither blank nor a plain integer."""

    def find_table_failures(name: str, documents: DataFrame) -> DataFrame:
        fields = [
            quote_identifier(field)
            for field in documents.columns
            if field not in TEXT_FIELDS
        ]
        # Check the whole document first to avoid unpivoting valid ones.
        is_valid = blank_or_matching([(field, INTEGER) for field in fields])
        return (
            documents.filter(f"NOT {is_valid}")
            .unpivot("playerid", fields, "field", "bad_value")
            .filter(f"bad_value != '' AND NOT {matches('bad_value', INTEGER)}")
            .selectExpr(f"{literal(name)} AS table_name", "*")
        )

    return (
        _union_by_name(
            *(
                find_table_failures(name, documents)
                for name, documents in tables.items()
            )
        )
        .groupBy("table_name", "field", "bad_value")
        .agg(*named_columns(documents="count(*)", players="count(DISTINCT playerid)"))
    )


def profile_fields(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each field of all-string tables: null, blank and distinct counts, and total length."""
    metrics = {
        "documents": "sum(copies)",
        "missing": "sum(IF(value IS NULL, copies, 0))",
        "blank": "sum(IF(value = '', copies, 0))",
        "distinct_values": "count(value)",
        "total_chars": total("copies * length(value)"),
    }

    def profile_table(name: str, documents: DataFrame) -> DataFrame:
        field = get(lit(documents.columns), "place")
        return (
            documents.selectExpr("posexplode(array(*)) AS (place, value)")
            .groupBy("place", "value")
            .agg(*named_columns(copies="count(*)"))
            .groupBy("place")
            .agg(*named_columns(**metrics))
            .select(lit(name).alias("dataset"), field.alias("field"), *metrics)
        )

    return _union_by_name(
        *(profile_table(name, documents) for name, documents in tables.items())
    )


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
