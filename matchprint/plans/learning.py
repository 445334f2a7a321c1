"""Jobs that train and evaluate models on historical matches and teacher-labelled file pairs.

Training jobs log the model summary and publish it as the `<job_name>_summary` view.
"""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from matchprint.operators.copies import verdicts
from matchprint.operators.learning import TrainingResult
from matchprint.operators.matches import models
from matchprint.plans.definitions import FILE_PAIRS, percent
from matchprint.sources.tables import read_league, read_table, read_texts
from matchprint.sources.views import publish

MATCH_CUTOFF = datetime(2025, 10, 1, tzinfo=UTC)
REVIEW_CUTOFF = datetime(2026, 4, 1, tzinfo=UTC)

logger = logging.getLogger(__name__)


def _report_training_result(job_name: str, result: TrainingResult) -> DataFrame:
    for row in publish(f"{job_name}_summary", result.summary).collect():
        logger.info("%s: %s", job_name, row.asDict())
    return result.predictions


def match_winner_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = MATCH_CUTOFF
) -> DataFrame:
    """Predict the Radiant win probability for each match from `cutoff` onwards, using only its lineups."""
    result = models.predict_winners(read_league(spark, data_dir), cutoff)
    return _report_training_result("match_winner_model", result)


def position_classifier(
    spark: SparkSession, data_dir: str, cutoff: datetime = MATCH_CUTOFF
) -> DataFrame:
    """Predict each participant's role from their match statistics, to impute or validate the recorded role."""
    matches = read_table(spark, data_dir, "game_matches")
    result = models.predict_roles(
        matches, read_table(spark, data_dir, "player_results"), cutoff
    )
    return _report_training_result("position_classifier", result)


def playstyle_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster players into four play styles by per-minute statistics; the summary lists the centroids."""
    return _report_training_result(
        "playstyle_clusters", models.cluster_styles(read_league(spark, data_dir))
    )


def copy_pair_classifier(
    spark: SparkSession, data_dir: str, cutoff: datetime = REVIEW_CUTOFF
) -> DataFrame:
    """Predict the probability that each pair reviewed from `cutoff` onwards is a true copy."""
    reviews = read_table(spark, data_dir, "pair_reviews")
    result = verdicts.predict_copies(read_texts(spark, data_dir), reviews, cutoff)
    return _report_training_result("copy_pair_classifier", result)


def threshold_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall at each alert threshold, using teacher reviews as ground truth."""
    reviews = read_table(spark, data_dir, "pair_reviews")
    return verdicts.compute_confusion_by_threshold(read_texts(spark, data_dir), reviews)


THRESHOLD_EVALUATION_SQL = f"""
WITH {FILE_PAIRS},
scored AS (
    SELECT is_copy, coalesce({percent("coalesce(shared, 0)", "a.size")}, -1) AS score
    FROM pair_reviews r
    JOIN file_sizes a ON a.doc = r.inspected
    JOIN file_sizes b ON b.doc = r.instance
    LEFT JOIN file_overlaps USING (inspected, instance))
SELECT threshold::INT AS threshold_pct,
       count(*) FILTER (score >= threshold AND is_copy) AS true_positives,
       count(*) FILTER (score >= threshold AND NOT is_copy) AS false_positives,
       count(*) FILTER (score < threshold AND is_copy) AS false_negatives,
       count(*) FILTER (score < threshold AND NOT is_copy) AS true_negatives,
       true_positives / nullif(true_positives + false_positives, 0) AS precision_rate,
       true_positives / nullif(true_positives + false_negatives, 0) AS recall_rate
FROM range(0, 101, 5) thresholds(threshold) LEFT JOIN scored ON is_copy IS NOT NULL
GROUP BY threshold
"""
