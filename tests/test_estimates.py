"""Tests that compare the approximate jobs with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import permutations
from statistics import mean

from matchprint.operators.copies.containment import find_sampled_pairs
from matchprint.operators.copies.pairs import containment, pair_paths
from matchprint.operators.copies.statistics import find_frequent_grams
from matchprint.plans.copy_search import approx_containment_pairs
from matchprint.plans.corpus_audits import approx_common_kgrams, approx_distinct_kgrams
from matchprint.plans.definitions import FILE_PAIRS, MEETINGS, PARTICIPATIONS
from matchprint.plans.rivalries import approx_distinct_opponents
from matchprint.plans.standings import approx_stat_quantiles
from matchprint.sources.tables import read_texts
from tests import by_hand
from tests.comparing import parametrize_jobs, collect_sorted_rows, fetch_sql_rows


def assert_counts_and_estimates(actual, expected, max_relative_error):
    """Assert that total counts match exactly and estimated distinct counts are within tolerance.

    Both dicts map a key to (total count, distinct count). The distinct counts in `actual` are estimates.
    """
    assert {key: value[0] for key, value in actual.items()} == {
        key: value[0] for key, value in expected.items()
    }
    errors = [
        (abs(actual[key][1] - distinct), distinct)
        for key, (_, distinct) in expected.items()
    ]
    assert mean(error <= max(1, 0.05 * distinct) for error, distinct in errors) >= 0.95
    assert all(
        error <= max(3, max_relative_error * distinct) for error, distinct in errors
    )


def key_by_first_column(rows):
    return {key: tuple(rest) for key, *rest in rows}


def to_tuples(table):
    return [tuple(row.values()) for row in table.to_pylist()]


def grams_by_folder(data_dir):
    gram_counts = defaultdict(Counter)
    for path, text in by_hand.read_normalized_files(data_dir).items():
        for folder in (path.rpartition("/")[0], None) if text else ():
            gram_counts[folder].update(
                text[i : i + 10] for i in range(max(1, len(text) - 9))
            )
    return gram_counts


@parametrize_jobs([approx_distinct_opponents], "awkward", "medium")
def test_distinct_opponents(outcome):
    query = f"""
        WITH {PARTICIPATIONS}, {MEETINGS}
        SELECT player_id, count(*), count(DISTINCT opponent_id) FROM meetings GROUP BY ALL"""
    expected = key_by_first_column(fetch_sql_rows(query, outcome.data_dir))
    assert_counts_and_estimates(
        key_by_first_column(to_tuples(outcome.table)), expected, 0.2
    )


@parametrize_jobs([approx_distinct_kgrams], "awkward", "small", "medium")
def test_distinct_kgrams(outcome):
    gram_counts = grams_by_folder(outcome.data_dir)
    expected = {
        folder: (counts.total(), len(counts)) for folder, counts in gram_counts.items()
    }
    assert_counts_and_estimates(
        key_by_first_column(to_tuples(outcome.table)), expected, 0.15
    )


@parametrize_jobs([approx_common_kgrams], "awkward", "medium")
def test_common_kgrams(outcome):
    counts = grams_by_folder(outcome.data_dir)[None]
    min_count = counts.total() / 10_000
    assert dict(to_tuples(outcome.table)) == {
        gram: n for gram, n in counts.items() if n >= min_count
    }


def test_common_kgrams_are_found_from_sparse_sample(spark, data_dirs):
    counts = grams_by_folder(data_dirs["medium"])[None]
    min_count = counts.total() / 1000
    expected = {gram: n for gram, n in counts.items() if n >= min_count}
    actual = find_frequent_grams(read_texts(spark, data_dirs["medium"]), one_in=1000)
    assert expected and dict(actual.collect()) == expected


@parametrize_jobs([approx_stat_quantiles], "awkward", "medium")
def test_quantile_rank_error_is_within_tolerance(outcome):
    query = """
        SELECT pos, stat, list(amount ORDER BY amount)
        FROM (UNPIVOT player_results ON gold, kill, death, assist INTO NAME stat VALUE amount)
        WHERE pos BETWEEN 1 AND 5 GROUP BY ALL"""
    values_by_group = {
        (pos, stat): values
        for pos, stat, values in fetch_sql_rows(query, outcome.data_dir)
    }
    assert outcome.table.num_rows == len(values_by_group)
    for pos, stat, n_values, *estimates in to_tuples(outcome.table):
        values = values_by_group[pos, stat]
        assert n_values == len(values)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = range(
                bisect_left(values, estimate) + 1, bisect_right(values, estimate) + 1
            )
            assert (
                min(abs(rank - quantile * n_values) for rank in ranks)
                <= 0.001 * n_values + 1
            )


@parametrize_jobs([approx_containment_pairs], "awkward", "medium")
def test_approx_containment_has_high_recall_and_low_error(outcome):
    query = f"WITH {FILE_PAIRS} SELECT inspected_path, instance_path, containment FROM file_pairs"
    expected = {
        (inspected, instance): score
        for inspected, instance, score in fetch_sql_rows(query, outcome.data_dir)
    }
    actual = {
        (inspected, instance): score
        for inspected, instance, score in to_tuples(outcome.table)
    }
    assert len(actual) == outcome.table.num_rows
    assert all(
        expected[pair] > 0 and 0.5 <= estimate <= 1 for pair, estimate in actual.items()
    )
    assert (
        mean(
            abs(estimate - expected[pair]) <= 0.15 for pair, estimate in actual.items()
        )
        >= 0.99
    )
    assert (
        mean(pair in actual for pair, score in expected.items() if score >= 0.6) >= 0.9
    )
    assert all(actual[pair] == 1 for pair, score in expected.items() if score == 1)


def test_sampling_finds_small_document_in_large_one_and_all_duplicate_pairs(cramped):
    tokens_by_path = {"small": range(40), "huge": range(10, 50_000), "empty": ()}
    tokens_by_path |= {f"copy {n}": range(-300, 0) for n in range(30)}
    rows = [
        (doc_id, path, list(tokens))
        for doc_id, (path, tokens) in enumerate(tokens_by_path.items())
    ]
    pairs = find_sampled_pairs(
        cramped.createDataFrame(rows, "id long, path string, tokens array<long>")
    )
    duplicate_pairs = [
        (*pair, 1.0)
        for pair in permutations([path for path in tokens_by_path if "copy" in path], 2)
    ]
    assert collect_sorted_rows(pairs.select(*pair_paths(), containment())) == sorted(
        [*duplicate_pairs, ("small", "huge", 0.75)]
    )
