"""Test plan customization and the structure of the resulting Spark physical plans."""

import re

import numpy as np
import pytest
from pyspark.sql.functions import broadcast

from cohortrank.plans import comparisons, documents
from cohortrank.plans.ballots import flag_inductees, inducted_players
from cohortrank.plans.careers import (
    RateFormula,
    batting_weighted_rows,
    career_custom_rates,
    career_woba,
)
from cohortrank.plans.players import player_careers, player_documents
from cohortrank.plans.positions import appearance_totals
from cohortrank.plans.quality import find_duplicate_keys
from cohortrank.plans.seasons import league_season_totals, season_woba, team_seasons
from cohortrank.queries import candidates, deliveries, lines, seasons
from cohortrank.sources.tables import read_records, read_tables
from cohortrank.storage.workspace import shared_folder
from tests.builders import (
    make_ballot,
    make_df,
    season_weights,
    session_settings,
    make_stint,
    table,
)
from tests.comparison import assert_rows_equal


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_nodes(plan: str, node: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node}\b", plan, re.MULTILINE))


def get_shuffle_inputs(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) Exchange\nInput .*", plan, re.MULTILINE)


def count_shuffled_rows_with_column(df, column: str) -> int:
    """Execute the DataFrame and count the rows written by shuffles that include ``column``."""
    df.collect()
    rows_written = 0
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        elif node.nodeName() == "Exchange" and column in node.schema().fieldNames():
            rows_written += node.metrics().apply("shuffleRecordsWritten").value()
        nodes += map(node.children().apply, range(node.children().size()))
    return rows_written


def test_custom_rates_accept_sql_expressions_and_callables(spark):
    batting = table(
        spark, "batting", [make_stint("a", 1900, 10, 4), make_stint("a", 1901, 6, None)]
    )
    rates = [
        RateFormula("outs", "ab - h", "int"),
        RateFormula("root", lambda h, ab: np.sqrt(ab) + h, "float"),
    ]
    result = career_custom_rates(batting, rates)
    assert result.dtypes == [("playerid", "string"), ("outs", "int"), ("root", "float")]
    assert_rows_equal(result, [("a", 12, 8.0)])


def test_appearance_totals_sum_new_count_columns_automatically(spark):
    schema = "playerid string, yearid long, teamid string, g_all int, g_rover int"
    df = make_df(spark, schema, [("a", 2000, "T", 9, 2), ("a", 2003, "T", 9, None)])
    assert appearance_totals(df).first().asDict() == {
        "playerid": "a",
        "yearid": 2003,
        "g_rover": 2,
    }


def test_induction_with_null_year_is_not_selected_as_earliest(spark, hand_dir):
    [weights] = read_tables(spark, hand_dir, "woba_weights")
    batting_docs = table(spark, "batting_docs", [{"playerid": "a", "yearid": "2000"}])
    ballots = [
        make_ballot("a", "Y", "Manager", yearid=None),
        make_ballot("a", "Y", "Player"),
    ]
    stats = documents.player_stats(
        documents.career_woba(batting_docs, weights),
        documents.player_position(table(spark, "appearances_docs", [])),
        inducted_players(table(spark, "halloffame", ballots)),
    )
    assert_rows_equal(stats, [("a", None, "2000", 0, None, None, "Y", "Player", 0, 0)])


def test_player_careers_inputs_are_pruned_and_shuffled_once(spark, tiny_dir, plan_of):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = plan_of(player_careers(read_records(spark, tiny_dir)))
    assert count_nodes(plan, "Exchange") == 3
    assert count_nodes(plan, "BroadcastExchange") == 1
    assert "EqualTo(inducted,Y)" in plan
    assert not re.search("teamid|needed_note|rbi|g_all|Python", plan)


def test_weights_above_size_limit_are_not_broadcast(
    spark, tiny_dir, as_large_data, plan_of
):
    plan = plan_of(
        career_woba(*read_tables(spark, tiny_dir, "batting", "woba_weights"))
    )
    assert "Broadcast" not in plan


def test_salted_join_preserves_column_pruning(spark, tiny_dir, as_large_data, plan_of):
    flagged = flag_inductees(*read_tables(spark, tiny_dir, "batting", "halloffame"))
    plan = plan_of(flagged.select("teamid", "is_inducted"))
    assert "_salt" in plan and "rbi" not in plan


def test_team_seasons_aggregate_batting_before_shuffle(
    spark, tiny_dir, as_large_data, plan_of, monkeypatch
):
    # The weights table has one row per season, so it can be broadcast at any data volume.
    monkeypatch.setattr("cohortrank.plans.careers.broadcast_if_small", broadcast)
    plan = plan_of(seasons.team_season_sql_functions(spark, tiny_dir))
    assert get_shuffle_inputs(plan) and not any(
        "h2b" in columns for columns in get_shuffle_inputs(plan)
    )


def test_team_seasons_preaggregate_by_team_and_prefilter_inductee_join(spark):
    stints = [make_stint(f"p{i}", 1900, 10, 4, teamid="T") for i in range(2000)]
    ballots = table(
        spark, "halloffame", [make_ballot("p0", "Y"), make_ballot("p1", "N")]
    )
    weights = table(spark, "woba_weights", [season_weights(1900)])
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        teams = team_seasons(
            table(spark, "batting", stints).coalesce(4), ballots, weights
        )
        assert_rows_equal(teams, [(1900, "T", 0.4, 2000, 1, 0.05)])
        assert 0 < count_shuffled_rows_with_column(teams, "sum") < 20
        assert 0 < count_shuffled_rows_with_column(teams, "_route") < 20


def test_team_seasons_preserve_null_keys_and_count_distinct_players(
    spark, either_route
):
    stint_keys = [("a", 1900, "T")] * 2 + [
        ("b", 1900, "T"),
        ("c", 1900, "T"),
        (None, 1900, "T"),
    ]
    stint_keys += [("a", 1900, None), ("a", 1899, "T"), ("a", None, "T")]
    stints = [
        make_stint(player, year, 10, 4, teamid=team)
        for player, year, team in stint_keys
    ]
    batting = table(
        spark, "batting", [*stints, make_stint("b", 1900, None, None, teamid="V")]
    )
    inductions = [
        make_ballot("a", "Y"),
        make_ballot("a", "Y"),
        make_ballot(None, "Y"),
        make_ballot("z", "Y"),
    ]
    ballots = table(
        spark,
        "halloffame",
        [*inductions, make_ballot("b", "y"), make_ballot("c", "Y", yearid=None)],
    )
    weights = table(spark, "woba_weights", [season_weights(1900)])
    expected = [(1900, "T", 0.4, 4, 2, 50.0), (1900, None, 0.4, 1, 1, 100.0)]
    expected += [(1900, "V", 0.0, 1, 0, 0.0)]
    assert_rows_equal(team_seasons(batting, ballots, weights), expected)
    without_ballots = team_seasons(batting, table(spark, "halloffame", []), weights)
    assert_rows_equal(without_ballots, [(*team[:4], 0, 0.0) for team in expected])


@pytest.mark.parametrize("weight", [0.875, 0.87654])
def test_rate_reports_preserve_weight_precision(spark, weight):
    stints = [
        make_stint("a", 1900, 10, 4, lgid="L"),
        make_stint("a", 1900, 10, None, lgid="L"),
    ]
    batting = table(spark, "batting", stints)
    weights = table(spark, "woba_weights", [season_weights(1900, w1b=weight)])
    numerator, rate = 4 * weight, 4 * weight / 20
    assert_rows_equal(
        career_woba(batting, weights), [("a", numerator, 20, rate, 20, 1900)]
    )
    assert_rows_equal(
        season_woba(batting, weights), [("a", 1900, 2, 20, numerator, 20, rate)]
    )
    assert_rows_equal(
        batting_weighted_rows(batting, weights),
        [("a", 1900, 10, numerator, 10), ("a", 1900, 10, None, 10)],
    )
    grains = [("league", 1900, "L"), ("season", 1900, None), ("all", None, None)]
    assert_rows_equal(
        league_season_totals(batting, weights), [(*key, 1, 20, rate) for key in grains]
    )


def test_league_totals_aggregate_before_expand(spark, tiny_dir, plan_of):
    tree = plan_of(seasons.league_season_totals(spark, tiny_dir)).partition("\n\n")[0]
    assert "HashAggregate" in tree.partition("Expand")[2]


def test_league_totals_count_distinct_players_without_expanding_player_rows(
    spark, plan_of
):
    stint_keys = [
        ("a", 1900, "L"),
        ("a", 1900, "L"),
        ("a", 1900, None),
        ("a", 1901, "L"),
    ]
    stint_keys += [
        ("b", 1899, "L"),
        ("b", 1901, "L"),
        ("b", 1901, "NA"),
        ("c", 1899, "L"),
    ]
    stint_keys += [(None, 1900, "L"), (None, 1902, "L")]
    batting = table(
        spark,
        "batting",
        [make_stint(p, year, 10, 4, lgid=lg) for p, year, lg in stint_keys],
    )
    weights = [season_weights(year, w1b=0.5) for year in (1900, 1901, 1902)]
    totals = league_season_totals(batting, table(spark, "woba_weights", weights))
    counts = [("league", 1900, "L", 1, 30), ("league", 1900, None, 1, 10)]
    counts += [("league", 1901, "L", 2, 20), ("league", 1901, "NA", 1, 10)]
    counts += [("league", 1902, "L", 0, 10), ("season", 1902, None, 0, 10)]
    counts += [("season", 1900, None, 1, 40), ("season", 1901, None, 2, 30)]
    assert_rows_equal(
        totals, [(*row, 0.2) for row in [*counts, ("all", None, None, 2, 80)]]
    )
    expand_inputs = re.findall(
        r"^\(\d+\) Expand.*\nInput .*", plan_of(totals), re.MULTILINE
    )
    assert expand_inputs and not any("playerid" in columns for columns in expand_inputs)


def test_duplicate_detection_avoids_shuffling_full_rows_for_unique_keys(
    spark, either_route
):
    stints = [make_stint(f"p{i}", 1900, 10, 4) for i in range(2000)]
    result = find_duplicate_keys(
        table(spark, "batting", [*stints, stints[0], make_stint("p1", 1900, 10, 5)])
    )
    assert_rows_equal(
        result, [("p0", 1900, None, None, 2, 1, 10), ("p1", 1900, None, None, 2, 2, 0)]
    )
    assert 0 < count_shuffled_rows_with_column(result, "version") < 20


def test_duplicate_detection_skips_prefilter_when_all_rows_are_duplicated(
    spark, plan_of
):
    result = find_duplicate_keys(
        table(spark, "batting", [make_stint("a", 1900, 10, 4)] * 2)
    )
    assert "Broadcast" not in plan_of(result)
    assert_rows_equal(result, [("a", 1900, None, None, 2, 1, 10)])


@pytest.mark.parametrize(
    ("cells", "filtered"), [(1 << 20, True), (16, True), (1, False)]
)
def test_duplicate_detection_handles_nulls_and_hash_collisions_at_any_filter_saturation(
    spark, monkeypatch, plan_of, cells, filtered
):
    monkeypatch.setattr("cohortrank.operators.joins._FILTER_CELLS", cells)
    duplicate_rows = [make_stint(f"p{i}", 1900, 7, 1) for i in range(300)] * 3
    null_key_rows = [{}, {}, {"ab": 5}, {"ab": 5}, {"h": 5}]
    unique_rows = [make_stint(f"p{i}", 1901, 7, 1) for i in range(1000)]
    # Spark's hash functions skip nulls, so these two distinct keys collide.
    unique_rows += [{"playerid": "a"}, {"teamid": "a"}]
    assert_rows_equal(find_duplicate_keys(table(spark, "batting", unique_rows)), [])
    result = find_duplicate_keys(
        table(spark, "batting", [*duplicate_rows, *null_key_rows, *unique_rows])
    )
    expected = [(f"p{i}", 1900, None, None, 3, 1, 14) for i in range(300)]
    assert_rows_equal(result, [*expected, (None, None, None, None, 5, 3, 5)])
    assert ("Broadcast" in plan_of(result)) == filtered


def test_player_documents_join_weights_after_last_shuffle(spark, tiny_dir, plan_of):
    tables = read_tables(spark, tiny_dir, "batting", "halloffame", "woba_weights")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        tree = plan_of(player_documents(*tables)).partition("\n\n")[0]
    downstream_plan, broadcast_join, _ = tree.partition("BroadcastHashJoin")
    assert broadcast_join and "Exchange" not in downstream_plan


def test_player_documents_preserve_null_keys_and_duplicate_rows(spark, either_route):
    stints = [make_stint("a", 1900, 10, 4)] * 2 + [
        make_stint("a", 1899, None, None),
        make_stint("a", None, 1, 1),
    ]
    batting = table(
        spark,
        "batting",
        [*stints, make_stint(None, 1900, 3, 1), make_stint("b", 1901, 2, 1)],
    )
    ballots = [make_ballot("a", "Y")] * 2 + [
        make_ballot("a", None),
        make_ballot(None, "Y"),
        make_ballot("z", "Y"),
    ]
    weights = [season_weights(1900), season_weights(None), *[season_weights(1901)] * 2]
    result = player_documents(
        batting,
        table(spark, "halloffame", ballots),
        table(spark, "woba_weights", weights),
    )
    expected_weights = (0.5, 0.5, 1.0, 2.0, 3.0, 4.0)
    expected_seasons = [
        (None, 1, 1, 0, None),
        (1899, 0, 0, 0, None),
        (1900, 20, 8, 0, expected_weights),
    ]
    expected_ballots = [
        (2010, None, "Player"),
        (2010, "Y", "Player"),
        (2010, "Y", "Player"),
    ]
    other_players = [
        (None, [(1900, 3, 1, 0, expected_weights)], []),
        ("b", [(1901, 2, 1, 0, expected_weights)] * 2, []),
    ]
    assert_rows_equal(
        result, [("a", expected_seasons, expected_ballots), *other_players]
    )


def test_large_change_feed_shuffles_only_potentially_affected_batting_rows(
    spark, tiny_dir, as_large_data, plan_of, monkeypatch
):
    monkeypatch.setattr(
        comparisons, "_candidate_changes", lambda records, rules: records.batting
    )
    plan = plan_of(candidates.candidate_changes_after_updates(spark, tiny_dir))
    tree, raw_shuffles = plan.partition("\n\n")[0], [
        c for c in get_shuffle_inputs(plan) if " h2b#" in c
    ]
    assert len(raw_shuffles) == 1 and "_salt" in raw_shuffles[0]
    assert re.search(r"Exchange.*\n.*Project.*\n.*Filter.*\n.*BroadcastHashJoin", tree)


def test_top_candidates_apply_partial_limit_before_shuffle(
    spark, tiny_dir, as_large_data, plan_of
):
    assert "10, Partial" in plan_of(
        candidates.top_unballoted_candidates(spark, tiny_dir)
    )


def test_sql_functions_run_inside_the_jvm(spark, tiny_dir, plan_of):
    assert "Python" not in plan_of(seasons.team_season_sql_functions(spark, tiny_dir))


def test_filtering_parsed_lines_does_not_repeat_parsing(spark, tiny_dir, plan_of):
    assert plan_of(deliveries.csv_typed_ballots(spark, tiny_dir)).count("RLIKE") == 1
    assert plan_of(lines.lines_player_stats(spark, tiny_dir)).count("RLIKE") == 2


def test_search_uses_reliable_checkpoint_instead_of_executor_cache(
    spark, tiny_dir, as_large_data
):
    result = candidates.hall_candidates(spark, tiny_dir)
    lineage = result.rdd.toDebugString().decode()
    assert "ReliableCheckpointRDD" in lineage
    assert "CachedPartitions" not in lineage and "FileScanRDD" not in lineage
    assert shared_folder(spark) in spark.sparkContext.getCheckpointDir()


@pytest.mark.parametrize(
    "query", [candidates.nearest_inductees, seasons.team_season_sql_functions]
)
def test_recomputing_lost_shuffle_output_gives_same_result(
    spark, odd_dir, as_large_data, query
):
    rdd = query(spark, odd_dir).rdd
    before = rdd.collect()
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_rows_equal(rdd.collect(), before)
