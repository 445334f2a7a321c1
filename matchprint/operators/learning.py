"""Shared helpers for fitting Spark ML models and evaluating them on held-out data."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    coalesce,
    col,
    collect_list,
    count_if,
    exp,
    floor,
    greatest,
    lit,
    sort_array,
    struct,
    try_divide,
)

# Partial sums are merged in a nondeterministic order, which adds floating-point noise to the
# coefficients. Rounding them makes predictions reproducible.
_COEFFICIENT_DIGITS = 6
_ROC_BINS = 10_000


class TrainingResult(NamedTuple):
    """A model's predictions and a small summary of the model or its evaluation metrics."""

    predictions: DataFrame
    summary: DataFrame


def with_feature_vector(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Assemble the given columns into the `features` vector column that Spark ML expects."""
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(df)


def _linear_score(
    features: Sequence[str], weights: Sequence[float], intercept: float
) -> Column:
    score = lit(round(float(intercept), _COEFFICIENT_DIGITS))
    for name, weight in zip(features, weights):
        score += col(name) * round(float(weight), _COEFFICIENT_DIGITS)
    return score


def fit_logistic_regression(
    training: DataFrame, features: Sequence[str], label: str
) -> Column:
    """Fit a logistic regression for a boolean label; return its probability as an expression.

    Regularization is weighted like two rows, so it only matters for small training sets. If either
    class has no examples, the result is the Laplace-smoothed positive rate.
    """
    row_count, positive_count = training.agg(F.count("*"), count_if(label)).first()
    if positive_count in (0, row_count):
        return lit((positive_count + 1) / (row_count + 2))
    examples = with_feature_vector(training, features).withColumn(
        "label", col(label).cast("int")
    )
    model = LogisticRegression(regParam=2 / row_count, maxIter=30, tol=1e-5).fit(
        examples
    )
    return 1 / (1 + exp(-_linear_score(features, model.coefficients, model.intercept)))


def fit_class(
    training: DataFrame, features: Sequence[str], label: str, classes: Sequence[int]
) -> Column:
    """Fit a multinomial logistic regression; return the predicted class as an expression."""
    class_counts = training.agg(
        *(count_if(col(label) == value) for value in classes)
    ).first()
    observed_classes = [value for value, count in zip(classes, class_counts) if count]
    if len(observed_classes) < 2:
        return lit((observed_classes or classes)[0])
    label_index = array_position(lit(observed_classes), col(label)) - 1
    examples = with_feature_vector(training, features).withColumn("label", label_index)
    estimator = LogisticRegression(
        family="multinomial", regParam=2 / sum(class_counts), maxIter=40, tol=1e-4
    )
    model = estimator.fit(examples)
    class_scores = [
        struct(
            _linear_score(features, weights, intercept).alias("score"),
            lit(value).alias("value"),
        )
        for value, weights, intercept in zip(
            observed_classes, model.coefficientMatrix.toArray(), model.interceptVector
        )
    ]
    return greatest(*class_scores)["value"]


def evaluate_probabilities(
    predictions: DataFrame, probability_col: str, label: str
) -> DataFrame:
    """Return one row with the labelled row count (`rows`), ROC AUC and mean squared error.

    Probabilities are first aggregated into a fixed number of bins, which bounds the size of the sort.
    """
    is_positive = col(label)
    bins = (
        predictions.where(is_positive.isNotNull())
        .groupBy(floor(col(probability_col) * _ROC_BINS).alias("bin"))
        .agg(
            count_if(is_positive).alias("positives"),
            count_if(~is_positive).alias("negatives"),
            F.sum(F.pow(col(probability_col) - is_positive.cast("int"), 2)).alias(
                "squared_error"
            ),
        )
    )
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    concordant_pairs = aggregate(
        sort_array(collect_list(struct("bin", "positives", "negatives"))),
        struct(lit(0.0).alias("lower"), lit(0.0).alias("pairs")),
        lambda acc, counts: struct(
            (acc["lower"] + counts["negatives"]).alias("lower"),
            (
                acc["pairs"]
                + counts["positives"] * (acc["lower"] + counts["negatives"] / 2)
            ).alias("pairs"),
        ),
    )["pairs"]
    return bins.agg(
        coalesce(positives + negatives, lit(0)).alias("rows"),
        try_divide(concordant_pairs, positives.cast("double") * negatives).alias(
            "area_under_roc"
        ),
        try_divide(F.sum("squared_error"), positives + negatives).alias(
            "mean_squared_error"
        ),
    )
