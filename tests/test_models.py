"""Validate the models against brute-force results, exact solutions and held-out data."""

import math

import numpy as np
import pandas as pd
import pytest

from cohortrank.models import forecast, induction, leagues, profiles, run_weights
from cohortrank.queries import careers, models, seasons
from cohortrank.queries.shared_sql import SEARCH_CTE
from cohortrank.sources.tables import read_records, read_tables
from tests.builders import season_weights, make_stint, table
from tests.comparison import assert_matches_sql, assert_rows_equal, fetch_sql_rows

PROFILES_SQL = """
    SELECT playerid, playerid IN (SELECT playerid FROM halloffame WHERE inducted = 'Y'), ab,
           (h - h2b - h3b - hr) / ab, h2b / ab, h3b / ab, hr / ab, bb / ab
    FROM (
        SELECT playerid, coalesce(sum(COLUMNS('^(ab|h|h2b|h3b|hr|bb)$')), 0) FROM batting GROUP BY 1
    ) WHERE ab > 4000"""


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def pairwise_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    return np.linalg.norm(points[:, None] - other_points[None], axis=2)


def area_under_curve(score: pd.Series, is_positive: pd.Series) -> float:
    ranks = score.rank()[is_positive]
    return (ranks.mean() - (len(ranks) + 1) / 2) / (~is_positive).sum()


def best_split_cost(points: np.ndarray, k: int, num_restarts: int = 30) -> float:
    rng, costs = np.random.default_rng(0), []
    for _ in range(num_restarts):
        centroids = points[rng.choice(len(points), 1)]
        while len(centroids) < k:
            weights = pairwise_distances(points, centroids).min(axis=1) ** 2
            centroids = np.vstack(
                [centroids, rng.choice(points, p=weights / weights.sum())]
            )
        for _ in range(40):
            labels = pairwise_distances(points, centroids).argmin(axis=1)
            centroids = np.array(
                [points[labels == i].mean(axis=0) for i in np.unique(labels)]
            )
        costs.append((pairwise_distances(points, centroids).min(axis=1) ** 2).sum())
    return min(costs)


def test_similar_inductees_match_brute_force_knn(spark, data_dir, either_route):
    rows = fetch_sql_rows(PROFILES_SQL, data_dir)
    inductees = {row[0]: np.array(row[3:]) for row in rows if row[1]}
    non_inductees = {row[0]: np.array(row[3:]) for row in rows if not row[1]}
    expected = np.sort(
        pairwise_distances(
            np.array([*non_inductees.values()]), np.array([*inductees.values()])
        ),
        axis=1,
    )
    result = models.similar_inductees(spark, data_dir).collect()
    assert_rows_equal(
        [(row.playerid, row.place, row.distance) for row in result],
        [
            (name, n + 1, float(row[n]))
            for name, row in zip(non_inductees, expected)
            for n in range(3)
        ],
    )
    for row in result:
        distance = np.linalg.norm(
            non_inductees[row.playerid] - inductees[row.inductee_id]
        )
        assert row.distance == pytest.approx(distance)


def test_archetypes_form_five_clusters_with_near_optimal_cost(spark, data_dir):
    rows = sorted(fetch_sql_rows(PROFILES_SQL, data_dir))
    points = np.array([row[3:] for row in rows])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    result = sorted(models.hitter_archetypes(spark, data_dir).collect())
    assert [row[:2] for row in result] == [(row[0], row[2]) for row in rows]

    labels = np.array([row.archetype for row in result])
    assert set(labels) == set(range(5))
    distances = pairwise_distances(
        points, np.array([points[labels == i].mean(axis=0) for i in range(5)])
    )
    assigned_distances = distances[np.arange(len(points)), labels]
    np.testing.assert_allclose(
        [row.distance for row in result], assigned_distances, atol=1e-9
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (assigned_distances**2).sum() <= 1.1 * best_split_cost(points, 5)


@pytest.mark.parametrize("hits", [[1500], [1500, 1500, 1500], [1500, 1500, 1600]])
def test_archetypes_handle_fewer_distinct_profiles_than_clusters(spark, hits):
    batting = table(
        spark,
        "batting",
        [make_stint(str(n), 2000, 5000, h) for n, h in enumerate(hits)],
    )
    result = profiles.hitter_archetypes(batting).collect()
    assert [row.distance for row in result] == pytest.approx([0] * len(hits))
    assert len({row.archetype for row in result}) == len(set(hits))


def test_induction_model_scores_all_eligible_players(spark, data_dir):
    result = models.induction_probability(spark, data_dir)
    eligible_sql = f"""
        SELECT playerid, inducted, max_yearid % 5 = 0 AS held_out FROM ({careers.PLAYER_STATS_SQL})
        WHERE max_yearid < 2017 AND total_ab > 4000 AND most_played_position NOT IN ('P', 'DH')"""
    assert_matches_sql(result.drop("probability"), eligible_sql, data_dir)
    result = result.toPandas()
    assert result.probability.between(0, 1).all()
    means = result[~result.held_out].groupby("inducted").probability.mean()
    assert means["Y"] > means["N"]


def test_induction_model_outperforms_single_feature_baselines_on_holdout(
    spark, medium_dir
):
    stats = fetch_sql_rows(
        f"SELECT playerid, woba, total_ab FROM ({careers.PLAYER_STATS_SQL})", medium_dir
    )
    holdout = (
        models.induction_probability(spark, medium_dir).where("held_out").toPandas()
    )
    holdout = holdout.merge(
        pd.DataFrame(stats, columns=["playerid", "woba", "total_ab"])
    )
    inducted = holdout.inducted == "Y"
    auc_scores = {
        c: area_under_curve(holdout[c], inducted)
        for c in ("probability", "woba", "total_ab")
    }
    assert max(auc_scores, key=auc_scores.get) == "probability"
    assert holdout.probability.mean() == pytest.approx(inducted.mean(), abs=0.05)


def test_holdout_labels_do_not_leak_into_induction_model(spark, small_dir):
    records = read_records(spark, small_dir)
    baseline = induction.induction_probability(records)
    training_ballots = records.ballots.join(
        baseline.where("held_out"), "playerid", "anti"
    )
    retrained = induction.induction_probability(
        records._replace(ballots=training_ballots)
    )
    before, after = (
        dict(df.select("playerid", "probability").collect())
        for df in (baseline, retrained)
    )
    assert after == pytest.approx(before, abs=1e-6)


def test_induction_model_predicts_constant_low_probability_without_inductees(
    spark, tiny_dir
):
    records = read_records(spark, tiny_dir)
    result = induction.induction_probability(
        records._replace(ballots=records.ballots.limit(0))
    )
    [(probability,)] = result.select("probability").distinct().collect()
    assert 0 < probability < 0.1


CASES_SQL = f"""
    WITH lines AS (FROM ({seasons.SEASON_WOBA_SQL}) WHERE denominator >= 200)
    SELECT b.playerid, b.yearid, a.woba AS previous_woba, b.woba AS actual_woba
    FROM lines a JOIN lines b ON b.playerid = a.playerid AND b.yearid = a.yearid + 1
    WHERE b.playerid != 'unknown00'"""


def test_forecast_covers_all_eligible_player_seasons(spark, data_dir):
    result = models.next_season_forecast(spark, data_dir)
    assert_matches_sql(
        result.drop("predicted_woba"), f"{CASES_SQL} AND b.yearid >= 2017", data_dir
    )
    assert np.isfinite(result.toPandas().predicted_woba).all()


@pytest.mark.parametrize("folder", ["small_dir", "medium_dir"])
def test_forecast_outperforms_previous_season_and_mean_baselines(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    [(mean,)] = fetch_sql_rows(
        f"SELECT avg(actual_woba) FROM ({CASES_SQL} AND b.yearid < 2017)", data_dir
    )
    result = models.next_season_forecast(spark, data_dir).toPandas()
    model_mse, *baseline_mses = (
        ((prediction - result.actual_woba) ** 2).mean()
        for prediction in (result.predicted_woba, result.previous_woba, mean)
    )
    assert model_mse < min(baseline_mses)


def test_forecast_has_no_leakage_from_target_or_later_seasons(spark, small_dir):
    batting, weights = read_tables(spark, small_dir, "batting", "woba_weights")
    perturbed = batting.withColumn(
        "hr", batting.hr + 9 * (batting.yearid >= 2019).cast("int")
    )
    before, after = (
        forecast.next_season_forecast(df, weights).where("yearid <= 2019").collect()
        for df in (batting, perturbed)
    )
    assert before
    assert {r[:2]: r.predicted_woba for r in after} == pytest.approx(
        {r[:2]: r.predicted_woba for r in before}
    )


def test_run_weights_match_least_squares_solution(spark, medium_dir):
    team_seasons_sql = """
        SELECT 10 * (yearid // 10), bb - ibb, hbp, h - h2b - h3b - hr, h2b, h3b, hr, r
        FROM (
            SELECT yearid, coalesce(sum(COLUMNS('^(r|h|h2b|h3b|hr|bb|ibb|hbp)$')), 0)
            FROM batting WHERE teamid IS NOT NULL GROUP BY teamid, yearid
        )"""
    rows = np.array(fetch_sql_rows(team_seasons_sql, medium_dir), dtype=float)
    expected = {}
    for decade in np.unique(rows[:, 0]):
        features = rows[rows[:, 0] == decade, 1:-1]
        runs = rows[rows[:, 0] == decade, -1]
        coefficients, rss, rank, _ = np.linalg.lstsq(features, runs)
        if rank == 6 and len(runs) >= 20:
            expected[decade] = (len(runs), *coefficients, np.sqrt(rss[0] / len(runs)))
    result = {
        row[0]: row[1:] for row in models.fit_run_weights(spark, medium_dir).collect()
    }
    assert result.keys() == expected.keys()
    assert all(result[decade] == pytest.approx(expected[decade]) for decade in result)


def test_run_weights_recover_known_coefficients_and_skip_small_or_rank_deficient_decades(
    spark,
):
    rng = np.random.default_rng(9)

    def generate_team_stints(year: int, num_teams: int, hbp_fn):
        for team in range(num_teams):
            bb, random_hbp, singles, h2b, h3b, hr = rng.integers(1, 10**7, 6).tolist()
            hbp = hbp_fn(random_hbp, hr)
            runs = bb + 2 * (hbp or 0) + 3 * singles + 4 * h2b + 5 * h3b + 6 * hr
            counts = {"h2b": h2b, "h3b": h3b, "hr": hr, "bb": bb, "hbp": hbp, "r": runs}
            yield make_stint(
                "a", year, 0, singles + h2b + h3b + hr, teamid=str(team), **counts
            )

    rows = [
        *generate_team_stints(1909, 20, lambda random_hbp, hr: random_hbp),
        *generate_team_stints(1910, 19, lambda random_hbp, hr: random_hbp),
        *generate_team_stints(1920, 30, lambda random_hbp, hr: None),
        *generate_team_stints(1930, 30, lambda random_hbp, hr: 3 * hr),
        make_stint("no team", 1909, 0, 0, r=1000),
    ]
    result = run_weights.fit_run_weights(table(spark, "batting", rows))
    assert_rows_equal(result, [(1900, 20, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 0.0)])


def test_league_factors_match_between_vector_and_table_implementations(spark, odd_dir):
    tables = read_tables(spark, odd_dir, "batting", "woba_weights")
    assert_rows_equal(
        leagues.league_strength(*tables, 3, few_leagues=1),
        leagues.league_strength(*tables, 3),
    )


def test_league_factor_doubles_when_hit_rates_double(spark, hand_dir):
    rows = [
        make_stint(player, 2000, 1000, hits * multiplier, lgid=league)
        for player, hits in (("weak", 100), ("strong", 200))
        for league, multiplier in (("hard", 1), ("easy", 2))
    ]
    [weights] = read_tables(spark, hand_dir, "woba_weights")
    result = leagues.league_strength(
        table(spark, "batting", rows), weights, iterations=2
    )
    assert_rows_equal(result, [("hard", 2, 2000, 2 / 3), ("easy", 2, 2000, 4 / 3)])


def test_forecast_changes_gradually_with_training_set_size(spark):
    weights = table(
        spark, "woba_weights", map(season_weights, (2000, 2001, 2016, 2017))
    )

    def predict_woba(num_samples: int) -> float:
        rows = [make_stint("star", year, 500, 200) for year in (2016, 2017)]
        for n in range(num_samples):
            rows += [
                make_stint(f"p{n}", 2000, 500, 120 + n * 7 % 40),
                make_stint(f"p{n}", 2001, 500, 140),
            ]
        [row] = forecast.next_season_forecast(
            table(spark, "batting", rows), weights
        ).collect()
        return row.predicted_woba

    untrained, trained_on_29, trained_on_30 = map(predict_woba, (0, 29, 30))
    assert untrained == 0.4
    assert trained_on_29 < 0.35 and trained_on_30 == pytest.approx(
        trained_on_29, abs=0.003
    )


def test_significance_matches_z_test_with_benjamini_hochberg_correction(
    spark, data_dir
):
    squares_expr = """
        wbb^2 * (bb::BIGINT - coalesce(ibb, 0)) + whbp^2 * coalesce(hbp, 0) + w2b^2 * h2b
        + w1b^2 * (h::BIGINT - h2b - h3b - hr) + w3b^2 * h3b + whr^2 * hr"""
    totals_sql = f"""
        WITH {SEARCH_CTE} SELECT playerid, most_played_position, c.woba, threshold, d, sum({squares_expr})
        FROM candidates c JOIN batting USING (playerid) JOIN woba_weights USING (yearid)
        GROUP BY ALL"""
    z_tests = []
    for *keys, rate, threshold, sample_size, sum_squares in fetch_sql_rows(
        totals_sql, data_dir
    ):
        variance = (
            (sum_squares / sample_size - rate**2) / sample_size
            if sample_size > 0
            else 0
        )
        std_error = math.sqrt(max(variance, 0))
        p_value = (
            math.erfc((rate - threshold) / std_error / math.sqrt(2)) / 2
            if std_error
            else 1.0
        )
        z_tests.append((*keys, rate, threshold, std_error, max(p_value, 1e-12)))
    z_tests.sort(key=lambda test: test[-1])
    bounds = [
        len(z_tests) * test[-1] / rank for rank, test in enumerate(z_tests, start=1)
    ]
    q_values = [min(bounds[i:]) for i in range(len(z_tests))]
    expected = [(*test, q, q <= 0.05) for test, q in zip(z_tests, q_values)]
    assert_rows_equal(models.candidate_significance(spark, data_dir), expected)
