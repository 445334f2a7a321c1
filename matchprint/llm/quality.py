"""Filter out documents whose statistics are outliers for their language and source.

The baseline is the reweighted minimum covariance determinant (MCD) estimate, which is robust to
low-quality documents. As in RT-DetMCD (De Ketelaere et al., 2020), large groups are randomly
partitioned into blocks that are fitted in parallel, and their inliers are pooled. This avoids
sampling while keeping at most one block in memory per task.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)

from matchprint.llm import mcd
from matchprint.llm.frames import document_key, exclude_keys
from matchprint.llm.tasks import map_rows
from matchprint.llm.text_statistics import COUNTS, text_statistics
from matchprint.operators.skew import join_group_totals, with_group_totals
from matchprint.session import task_count
from matchprint.sources.scratch import materialize_as_table

# Maps each feature expression, transformed to be roughly normal, to its smallest meaningful spread.
FEATURES = {
    "ln(word_chars / n_words)": 0.05,
    "sqrt(n_symbols / word_chars)": 0.03,
    "sqrt(n_capitals / word_chars)": 0.05,
    "sqrt(n_digits / word_chars)": 0.1,
    "sqrt(n_stops / word_chars)": 0.05,
    "n_dup_lines / n_lines": 0.08,
    "n_repeat_words / n_words": 0.06,
}

# Word count at which a text's feature ratios have twice the variance of a very long text's.
_SHORT_TEXT_NOISE_WORDS = 20

_MOMENT_MATRIX_DIM = len(FEATURES) + 1


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the base rules and the outlier test.

    `false_alarms` is the test's false positive rate on normally distributed documents. An estimate
    requires `min_documents` distinct feature vectors, and a task fits about `block_documents` at a time.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    false_alarms: float = 1e-6
    min_documents: int = 30
    block_documents: int = 10_000

    @property
    def max_distance(self) -> float:
        """The Mahalanobis distance beyond which a document is an outlier."""
        return mcd.chi_square_quantile(1 - self.false_alarms, len(FEATURES)) ** 0.5

    def base_failed(self) -> Column:
        """Flag texts that are too short or too repetitive to qualify for the outlier test."""
        is_short = col("n_words") < max(self.min_words, 1)
        return is_short | (
            100 * col("n_repeat_words") > self.max_repeat_percent * col("n_words")
        )


DEFAULT_RULES = QualityRules()


def _encode_labels(*columns: str) -> Column:
    """Hash the given columns into a numeric group key, treating null as a distinct value."""
    return xxhash64(to_json(struct(*columns), {"ignoreNullFields": "false"}))


def _quality_row_key() -> Column:
    return document_key("text", _encode_labels("lang", "source"))


def _fit_blocks(rows: Iterator[tuple]) -> Iterator[tuple]:
    for (language, pool, _), block in groupby(rows, itemgetter(0, 1, 2)):
        vectors = np.array([row[3] for row in block])
        yield language, pool, len(vectors), mcd.inlier_moments(vectors).ravel()


def _compute_whitening(rows: Iterator[tuple]) -> Iterator[tuple]:
    for pool, moments in rows:
        centre, scatter = mcd.estimate(
            np.reshape(moments, (_MOMENT_MATRIX_DIM, _MOMENT_MATRIX_DIM))
        )
        yield pool, centre, np.linalg.inv(np.linalg.cholesky(scatter))[
            np.tril_indices(len(centre))
        ]


def _estimate_distributions(features_df: DataFrame, rules: QualityRules) -> DataFrame:
    """Return (`origin`, `documents`, `centre`, `whitening`) for each language and source."""
    # Deduplicate vectors, or a large group of duplicates would form the minimum-determinant subset.
    vectors_df = materialize_as_table(
        features_df.groupBy("language", "origin", "vector").count()
    )
    origins_df = vectors_df.groupBy("language", "origin").agg(
        F.sum("count").alias("documents"), F.count("vector").alias("different")
    )
    pool_key = when(col("different") >= rules.min_documents, col("origin")).otherwise(
        col("language")
    )
    num_blocks = greatest(ceil(F.sum("different") / rules.block_documents), lit(1))
    origins_df = materialize_as_table(origins_df.withColumn("pool", pool_key))
    origins_df = materialize_as_table(
        with_group_totals(origins_df, ["pool"], "origin", blocks=num_blocks)
    )

    partitioned_df = (
        join_group_totals(
            vectors_df.dropna(),
            origins_df.drop("language"),
            ["origin"],
            "documents",
            "vector",
        )
        .selectExpr(
            "language", "pool", "pmod(xxhash64(vector), blocks) AS block", "vector"
        )
        .repartition(task_count(features_df.sparkSession), "pool", "block")
        .sortWithinPartitions("pool", "block")
    )
    block_moments_df = map_rows(
        partitioned_df,
        _fit_blocks,
        "language long, pool long, fitted long, sums array<double>",
    )
    pool_moments_df = (
        block_moments_df.selectExpr(
            "explode(array_distinct(array(pool, language))) AS pool", "fitted", "sums"
        )
        .groupBy("pool")
        .agg(
            F.sum("fitted").alias("fitted"),
            expr(
                f"array({', '.join(f'sum(sums[{i}])' for i in range(_MOMENT_MATRIX_DIM**2))}) AS sums"
            ),
        )
        .where(col("fitted") >= rules.min_documents)
    )
    schema = "pool long, centre array<double>, whitening array<double>"
    whitening_df = map_rows(pool_moments_df.drop("fitted"), _compute_whitening, schema)
    estimates_df = origins_df.join(materialize_as_table(whitening_df), "pool", "left")
    return materialize_as_table(
        estimates_df.select("origin", "documents", "centre", "whitening")
    )


def _mahalanobis_distance() -> Column:
    """Build the Mahalanobis distance expression, scaled down for the higher variance of short texts."""
    flat_idx = count()
    coordinates = [
        " + ".join(
            f"whitening[{next(flat_idx)}] * (vector[{i}] - centre[{i}])"
            for i in range(row + 1)
        )
        for row in range(len(FEATURES))
    ]
    squared_norm = " + ".join(f"pow({coordinate}, 2)" for coordinate in coordinates)
    return expr(
        f"sqrt(({squared_norm}) * n_words / (n_words + {_SHORT_TEXT_NOISE_WORDS}))"
    )


def evaluate_quality(
    documents_df: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Compute `text_statistics` and quality flags for each (`doc_id`, `text`, `lang`, `source`) row.

    Returns `doc_id`, the counts, `base_failed`, the Mahalanobis `distance`, `kept` and the row's `key`.
    Texts that fail the base rules, including null or empty ones, are rejected, get a null distance and
    are excluded from estimation. A source with too few documents falls back to its language's estimate.
    If the language also has too few, the distance is null and only the base rules apply.

    A null language or source forms its own group. Ids do not affect scoring, so duplicate rows get the
    same result. Other columns are ignored, and empty input gives empty output.
    """
    texts_df = documents_df.select(
        _quality_row_key().alias("key"),
        _encode_labels("lang").alias("language"),
        _encode_labels("lang", "source").alias("origin"),
        "text",
    )
    feature_vector = array(
        *(expr(feature) / spread for feature, spread in FEATURES.items())
    )
    features_df = (
        materialize_as_table(text_statistics(texts_df))
        .withColumn("base_failed", rules.base_failed())
        .withColumn("vector", when(~col("base_failed"), feature_vector))
    )
    joined_df = join_group_totals(
        features_df,
        _estimate_distributions(features_df, rules),
        ["origin"],
        "documents",
        "key",
    )
    is_outlier = coalesce(col("distance") > rules.max_distance, lit(False))
    return joined_df.withColumn("distance", _mahalanobis_distance()).select(
        "key.doc_id",
        *COUNTS,
        "base_failed",
        "distance",
        (~col("base_failed") & ~is_outlier).alias("kept"),
        "key",
    )


def drop_low_quality(
    documents_df: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Drop the rows that `evaluate_quality` rejects, preserving all input columns."""
    return exclude_keys(
        documents_df,
        _quality_row_key(),
        evaluate_quality(documents_df, rules).where("NOT kept").select("key"),
    )
