"""Tests that compare trained models with simple baselines on holdout data."""

import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from matchprint.operators.copies.verdicts import predict_copies
from matchprint.operators.learning import evaluate_probabilities
from matchprint.operators.matches import models
from matchprint.operators.matches.models import (
    RATES,
    cluster_styles,
    predict_roles,
    predict_winners,
)
from matchprint.plans import learning
from matchprint.plans.definitions import FILE_PAIRS, PARTICIPATIONS
from matchprint.plans.learning import MATCH_CUTOFF, REVIEW_CUTOFF
from matchprint.sources.tables import read_league, read_table
from tests.awkward_tables import write_tables
from tests.comparing import parametrize_jobs, collect_sorted_rows, fetch_sql_rows


def area_under_roc(scores, labels):
    score_diffs = scores[labels][:, None] - scores[~labels]
    return np.mean((score_diffs > 0) + (score_diffs == 0) / 2)


def get_holdout_scores(outcome, query):
    """Return model scores, baseline scores and labels for the query's labeled (id, baseline, label) rows."""
    predictions = dict(zip(*outcome.table.to_pydict().values()))
    rows = fetch_sql_rows(query, outcome.data_dir)
    assert sorted(predictions) == sorted(row[0] for row in rows)
    assert all(0 <= probability <= 1 for probability in predictions.values())
    ids, baseline, labels = zip(*(row for row in rows if row[2] is not None))
    return (
        np.array([predictions[key] for key in ids]),
        np.array(baseline),
        np.array(labels),
    )


@parametrize_jobs([learning.match_winner_model], "medium")
def test_winner_model_is_comparable_to_win_rate_baseline(outcome):
    scores, baseline, labels = get_holdout_scores(
        outcome,
        f"""
        WITH {PARTICIPATIONS},
        edges AS (
            SELECT player_id, (count(*) FILTER (is_winner) + 5) / (count(is_winner) + 10) - 0.5 AS edge
            FROM participations WHERE finished_at < '2025-10-01' GROUP BY ALL)
        SELECT match_id, coalesce(sum(edge * (2 * is_radiant::INT - 1)), 0), radiant_won
        FROM game_matches m LEFT JOIN participations USING (match_id) LEFT JOIN edges USING (player_id)
        WHERE m.finished_at >= '2025-10-01' GROUP BY ALL
        """,
    )
    assert area_under_roc(scores, labels) >= area_under_roc(baseline, labels) - 0.02
    assert np.mean((scores - labels) ** 2) < 0.25


@parametrize_jobs([learning.copy_pair_classifier], "medium")
def test_copy_classifier_is_comparable_to_containment_baseline(outcome):
    scores, baseline, labels = get_holdout_scores(
        outcome,
        f"""
        WITH {FILE_PAIRS}
        SELECT review_id, coalesce(containment, 0), is_copy
        FROM pair_reviews LEFT JOIN file_overlaps USING (inspected, instance)
        WHERE reviewed_at >= '2026-04-01'
        """,
    )
    base_rate_sql = (
        "SELECT avg(is_copy::INT) FROM pair_reviews WHERE reviewed_at < '2026-04-01'"
    )
    [(base_rate,)] = fetch_sql_rows(base_rate_sql, outcome.data_dir)
    assert area_under_roc(scores, labels) >= area_under_roc(baseline, labels) - 0.03
    assert np.mean((scores - labels) ** 2) < np.mean((base_rate - labels) ** 2)


@parametrize_jobs([learning.position_classifier], "medium")
def test_role_classifier_meets_nearest_mean_income_baseline(outcome):
    [(row_count, baseline_accuracy)] = fetch_sql_rows(
        """
        WITH seats AS (
            SELECT row_number() OVER () AS seat, pos, gold / duration_sec AS income,
                   finished_at < '2025-10-01' AS is_earlier
            FROM player_results JOIN game_matches USING (match_id)
            WHERE gold + kill + death + assist IS NOT NULL AND duration_sec > 0),
        roles AS (
            SELECT pos AS role, avg(income) AS usual FROM seats
            WHERE is_earlier AND pos BETWEEN 1 AND 5 GROUP BY ALL),
        guesses AS (
            SELECT seat, pos, arg_min(role, abs(income - usual)) AS guess
            FROM seats, roles WHERE NOT is_earlier GROUP BY ALL)
        SELECT count(*), avg((pos = guess)::INT) FILTER (pos BETWEEN 1 AND 5) FROM guesses
        """,
        outcome.data_dir,
    )
    predictions = outcome.table.to_pandas()
    assert (
        len(predictions) == row_count and predictions.predicted_pos.between(1, 5).all()
    )
    labeled = predictions[predictions.pos.between(1, 5)]
    assert (labeled.pos == labeled.predicted_pos).mean() >= baseline_accuracy


@parametrize_jobs([learning.playstyle_clusters], "small", "medium")
def test_style_cluster_inertia_does_not_exceed_quartile_baselines(outcome):
    players = outcome.table.to_pandas().sort_values("player_id")
    expected = fetch_sql_rows(
        f"""
        WITH {PARTICIPATIONS}
        SELECT player_id, 60 * sum(COLUMNS('^(gold|kill|death|assist)$')) / sum(duration_sec)
        FROM participations WHERE gold + kill + death + assist IS NOT NULL AND duration_sec > 0
        GROUP BY player_id HAVING count(*) >= 5 ORDER BY player_id
        """,
        outcome.data_dir,
    )
    np.testing.assert_allclose(players[["player_id", *RATES]], expected, rtol=1e-12)

    features = players[list(RATES)] / players[list(RATES)].std(ddof=0)

    def compute_inertia(labels):
        return (
            ((features - features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = features.groupby(players.cluster_id).mean()
    nearest_centroid = (
        ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert np.mean(nearest_centroid == players.cluster_id) >= 0.95
    for rate in RATES:
        quartiles = (features[rate].rank(method="first") - 1) * 4 // len(features)
        assert compute_inertia(players.cluster_id) <= compute_inertia(quartiles)


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    """Write a synthetic league with known patterns and return its data directory.

    The team with the higher sum of player IDs wins, gold depends on role, and each player has one of four styles.
    """
    rng = random.Random(9)
    styles = [(20, 2, 2), (2, 20, 2), (2, 2, 20), (20, 20, 20)]
    matches = [(900, None, None, None, None, MATCH_CUTOFF), (901, 0, 0, 0, True, None)]
    results = [
        (None,) * 8,
        (3, -1, 0, 0, 0, 901, None, 6),
        (77, 99_999, 0, 0, 0, 1, True, 0),
    ]
    for match in range(400):
        lineup = rng.sample(range(24), 10)
        finished_at = MATCH_CUTOFF + timedelta(hours=match - 300)
        matches.append(
            (match, 600, 0, 0, sum(lineup[:5]) > sum(lineup[5:]), finished_at)
        )
        for slot, player in enumerate(lineup):
            role = player % 4 + 1
            gold = 1000 * role + rng.randrange(99)
            results.append((player, gold, *styles[role - 1], match, slot < 5, role))
    players = [(player, None) for player in range(24)]
    tables = {"players": players, "game_matches": matches, "player_results": results}
    return write_tables(tmp_path_factory.mktemp("planted"), tables)


def test_winner_model_learns_synthetic_skill(spark, planted):
    predictions = dict(learning.match_winner_model(spark, planted).collect())
    assert (
        sorted(predictions) == [*range(300, 400), 900] and 0.3 < predictions[900] < 0.7
    )
    assert spark.table("match_winner_model_summary").first().area_under_roc > 0.9


def test_role_classifier_learns_synthetic_roles(spark, planted):
    assert (
        learning.position_classifier(spark, planted)
        .where("pos = predicted_pos")
        .count()
        == 1000
    )


def test_clustering_recovers_synthetic_styles(spark, planted):
    clusters = learning.playstyle_clusters(spark, planted).selectExpr(
        "player_id % 4", "cluster_id"
    )
    assert sorted(cluster for _, cluster in clusters.distinct().collect()) == [
        0,
        1,
        2,
        3,
    ]


def test_no_style_cluster_is_empty_when_most_profiles_are_identical(spark, tmp_path):
    player_gold = list(enumerate([1000] * 200 + [1001, 1100, 90_000]))
    tables = {
        "players": [(player, None) for player, _ in player_gold],
        "game_matches": [(0, 600, 0, 0, True, MATCH_CUTOFF)],
        "player_results": [
            (player, gold, 0, 0, 0, 0, True, 1) for player, gold in player_gold
        ]
        * 5,
    }
    clusters = learning.playstyle_clusters(spark, write_tables(tmp_path, tables))
    styles = clusters.select("cluster_id", "gold_per_min").distinct()
    assert [cluster for cluster, _ in collect_sorted_rows(styles)] == [0, 1, 2, 3]


def test_role_classifier_trains_on_all_eligible_rows(spark, data_dirs, monkeypatch):
    league = read_league(spark, data_dirs["small"])
    fit_class = models.fit_class
    training_counts = []

    def fit_class_spy(training_df, *args):
        if training_df.sparkSession is spark:
            training_counts.append(training_df.count())
        return fit_class(training_df, *args)

    monkeypatch.setattr(models, "fit_class", fit_class_spy)
    predict_roles(league.matches, league.results, MATCH_CUTOFF)
    eligible_count_sql = """
        SELECT count(*) FROM player_results JOIN game_matches USING (match_id)
        WHERE gold + kill + death + assist IS NOT NULL AND duration_sec > 0 AND pos BETWEEN 1 AND 5
            AND finished_at < '2025-10-01'"""
    assert [tuple(training_counts)] == fetch_sql_rows(
        eligible_count_sql, data_dirs["small"]
    )


@parametrize_jobs([learning.copy_pair_classifier], "awkward")
def test_copy_classifier_handles_empty_files_and_noisy_labels(outcome):
    scores, _, labels = get_holdout_scores(
        outcome,
        """
        SELECT review_id, 0, is_copy FROM pair_reviews SEMI JOIN source_files ON path = instance
        WHERE reviewed_at >= '2026-04-01'
        """,
    )
    assert area_under_roc(scores, labels) > 0.6


def test_style_clusters_do_not_depend_on_row_order(spark, data_dirs):
    league = read_league(spark, data_dirs["small"])
    shuffled = league.with_results(league.results.repartition(5, "gold"))
    assert collect_sorted_rows(
        cluster_styles(league).predictions
    ) == collect_sorted_rows(cluster_styles(shuffled).predictions)


def test_holdout_labels_do_not_leak_into_winner_predictions(spark, data_dirs):
    league = read_league(spark, data_dirs["small"])
    flipped_label = col("radiant_won") != (col("finished_at") >= lit(MATCH_CUTOFF))
    flipped_league = league.with_matches(
        league.matches.withColumn("radiant_won", flipped_label)
    )
    expected, actual = (
        collect_sorted_rows(predict_winners(variant, MATCH_CUTOFF).predictions)
        for variant in (league, flipped_league)
    )
    assert expected == actual


def test_holdout_labels_do_not_leak_into_role_predictions(spark, data_dirs):
    league = read_league(spark, data_dirs["small"])
    masked_label = when(col("finished_at") < lit(MATCH_CUTOFF), col("pos"))
    masked_results = (
        league.outcomes()
        .withColumn("pos", masked_label)
        .select(*league.results.columns)
    )
    expected, actual = (
        collect_sorted_rows(
            predict_roles(league.matches, results, MATCH_CUTOFF).predictions.drop("pos")
        )
        for results in (league.results, masked_results)
    )
    assert expected == actual


def test_holdout_labels_do_not_leak_into_copy_predictions(spark, data_dirs):
    files = read_table(spark, data_dirs["small"], "source_files")
    reviews = read_table(spark, data_dirs["small"], "pair_reviews")
    flipped_label = col("is_copy") != (col("reviewed_at") >= lit(REVIEW_CUTOFF))
    expected, actual = (
        collect_sorted_rows(predict_copies(files, variant, REVIEW_CUTOFF).predictions)
        for variant in (reviews, reviews.withColumn("is_copy", flipped_label))
    )
    assert expected == actual


def test_evaluation_metrics(spark):
    rows = [(0.9, True), (0.5, True), (0.5, False), (0.1, False), (0.7, None)]
    predictions = spark.createDataFrame(rows, "p double, label boolean")
    assert tuple(
        evaluate_probabilities(predictions, "p", "label").first()
    ) == pytest.approx((4, 0.875, 0.13))
