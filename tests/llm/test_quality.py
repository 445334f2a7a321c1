"""Tests for robust covariance estimation (MCD) and the quality filter that uses it."""

import numpy as np
import pytest

from matchprint.llm import mcd
from matchprint.llm.quality import QualityRules, evaluate_quality
from matchprint.llm.text_statistics import COUNTS
from tests.llm.samples import prose


def test_chi_square_quantiles_match_reference_values():
    assert mcd.chi_square_quantile(0.975, 7) == pytest.approx(16.013, abs=1e-3)
    assert mcd.chi_square_quantile(0.5, 2) == pytest.approx(2 * np.log(2))


def test_estimate_is_robust_to_one_third_outliers():
    rng = np.random.default_rng(0)
    covariance = np.array([[100.0, 90], [90, 100]])
    inliers = rng.multivariate_normal([5, -5], covariance, 4000)
    # Multivariate outliers: neither coordinate is extreme on its own.
    outliers = rng.normal([25, -25], 3, (2000, 2))
    samples = rng.permutation(np.vstack([inliers, outliers]))
    centre, scatter = mcd.estimate(sum(map(mcd.inlier_moments, np.split(samples, 3))))
    np.testing.assert_allclose(centre, [5, -5], atol=1)
    np.testing.assert_allclose(scatter, covariance, rtol=0.15)
    assert mcd.squared_distances(
        outliers, centre, scatter
    ).min() > mcd.chi_square_quantile(0.999, 2)


def test_estimate_handles_identical_vectors():
    centre, scatter = mcd.estimate(mcd.inlier_moments(np.full((5, 3), 2.0)))
    np.testing.assert_allclose(
        mcd.squared_distances(np.array([[2.0, 2, 5]]), centre, scatter), [9]
    )


def test_quality_is_evaluated_per_source(tight):
    def make_table_text(seed):
        return prose(seed, 120).replace(" ", " | ")

    valid_rows = [(n, prose(n, 60 + n), "en", "news") for n in range(90)]
    valid_rows += [(100 + n, make_table_text(n), "en", None) for n in range(40)]
    valid_rows += [(200 + n, prose(n, 60 + n), None, f"blog{n % 9}") for n in range(45)]
    valid_rows += [
        (300, prose("long", 60_000), "en", "news"),
        (None, prose(1, 80), "en", "news"),
        valid_rows[0],
    ]
    valid_rows += [(301, make_table_text("alone"), "xx", "news")]
    low_quality_rows = [
        (400 + n, make_table_text("mass"), "en", "news") for n in range(150)
    ]
    low_quality_rows += [
        (600, prose(2, 90).upper(), "en", "news"),
        (601, make_table_text(5), None, "blog1"),
    ]
    low_quality_rows += [(602, None, "en", "news"), (603, "", None, None)]
    low_quality_rows += [(604, "é #1\n \né #1\n" + "A b c. " * 3, "en", "x")]

    documents_df = tight.createDataFrame(
        valid_rows + low_quality_rows,
        "doc_id long, text string, lang string, source string",
    )
    rules = QualityRules(block_documents=50)
    actual = evaluate_quality(
        documents_df.selectExpr("*", "true AS kept", "1 AS vector"), rules
    ).collect()
    assert len(actual) == len(valid_rows + low_quality_rows)
    assert sorted(row.doc_id for row in actual if not row.kept) == [
        row[0] for row in low_quality_rows
    ]
    by_id = {row.doc_id: row for row in actual}
    assert (
        by_id[301].distance is None
        and by_id[602].base_failed
        and not by_id[600].base_failed
    )
    assert [by_id[604][name] for name in COUNTS] == [13, 18, 2, 3, 2, 3, 3, 1, 9]
