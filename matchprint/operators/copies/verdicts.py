"""Use teacher-labelled file pairs to tune a threshold and train a classifier."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    inline_outer,
    lit,
    size,
    struct,
    try_divide,
    when,
)

from matchprint.functions.overlaps import count_shared_tokens
from matchprint.functions.shares import percent
from matchprint.functions.text import mask_identifiers, normalize_source
from matchprint.functions.winnowing import STANDARD, Winnowing
from matchprint.operators.copies.pairs import with_pair_columns
from matchprint.operators.learning import (
    TrainingResult,
    fit_logistic_regression,
    evaluate_probabilities,
)
from matchprint.sources.scratch import materialize

_PATH_COLUMN_BY_SIDE = {"inspected": "inspected_path", "instance": "instance_path"}


def compute_confusion_by_threshold(
    files: DataFrame, reviews: DataFrame, step: int = 5, scheme: Winnowing = STANDARD
) -> DataFrame:
    """Compute the confusion matrix of labelled reviews at each integer percentage threshold."""
    labelled_reviews = reviews.dropna(subset="is_copy").withColumnsRenamed(
        _PATH_COLUMN_BY_SIDE
    )
    pairs = with_pair_columns(
        labelled_reviews, files, tokens=scheme.tokens(normalize_source("content"))
    )
    score = percent(
        count_shared_tokens("inspected_tokens", "instance_tokens"),
        size("inspected_tokens"),
    )
    # There are only 101 scores (plus null) and two labels, so the whole histogram fits in one row.
    bins = pairs.groupBy(score.alias("score"), "is_copy").count()
    histogram = bins.agg(collect_list(struct(*bins.columns)).alias("bins"))

    is_flagged = (col("score") >= col("threshold_pct")).eqNullSafe(True)
    is_copy = col("is_copy")
    outcomes = {
        "true_positives": is_flagged & is_copy,
        "false_positives": is_flagged & ~is_copy,
        "false_negatives": ~is_flagged & is_copy,
        "true_negatives": ~is_flagged & ~is_copy,
    }
    return (
        histogram.withColumn("threshold_pct", explode(lit(list(range(0, 101, step)))))
        .select("threshold_pct", inline_outer("bins"))
        .groupBy("threshold_pct")
        .agg(
            *(
                F.sum(when(condition, col("count")).otherwise(0)).alias(name)
                for name, condition in outcomes.items()
            )
        )
        .selectExpr(
            "*",
            "try_divide(true_positives, true_positives + false_positives) AS precision_rate",
            "try_divide(true_positives, true_positives + false_negatives) AS recall_rate",
        )
    )


def predict_copies(
    files: DataFrame, reviews: DataFrame, cutoff: datetime, scheme: Winnowing = STANDARD
) -> TrainingResult:
    """Train on labelled reviews before `cutoff` and predict `p_copy` for reviews at or after it.

    The features are the containment in each direction, with and without identifier masking.
    """
    text = normalize_source("content")
    token_variants = {
        "plain": scheme.tokens(text),
        "masked": scheme.tokens(mask_identifiers(text)),
    }
    pairs = with_pair_columns(
        reviews.withColumnsRenamed(_PATH_COLUMN_BY_SIDE), files, **token_variants
    )
    features = {
        f"{side}_{variant}_share": coalesce(
            try_divide(
                count_shared_tokens(f"inspected_{variant}", f"instance_{variant}"),
                size(f"{side}_{variant}"),
            ),
            lit(0.0),
        )
        for variant in token_variants
        for side in _PATH_COLUMN_BY_SIDE
    }
    examples = materialize(
        pairs.withColumns(features).select(
            "review_id", "reviewed_at", "is_copy", *features
        )
    )
    is_before_cutoff = col("reviewed_at") < lit(cutoff)
    training = examples.where(is_before_cutoff).dropna(subset="is_copy")
    p_copy = F.round(fit_logistic_regression(training, list(features), "is_copy"), 9)
    predictions = examples.where(~is_before_cutoff).withColumn("p_copy", p_copy)
    return TrainingResult(
        predictions.select("review_id", "p_copy"),
        evaluate_probabilities(predictions, "p_copy", "is_copy"),
    )
