"""Tests of text normalization and winnowing against known examples and reference implementations."""

import random
import sys
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, struct

from matchprint.functions.overlaps import common_passages, with_overlap_matrix
from matchprint.functions.paths import parent_folder, solution_name
from matchprint.functions.shares import min_count_for_ratio, rounded_ratio
from matchprint.functions.text import (
    collapse_whitespace,
    normalize_source,
    register_sql_functions,
)
from matchprint.functions.winnowing import STANDARD, Winnowing, hash_counts_to_tokens
from matchprint.operators.copies.corpus import explode_kgrams
from tests import by_hand
from tests.awkward_tables import BOM, EMOJI


def evaluate_column(spark, texts, column):
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    return [value for _, value in sorted(df.select("id", column).collect())]


def random_texts(alphabet, lengths):
    rng = random.Random(3)
    return ["".join(rng.choices(alphabet, k=length)) for length in lengths]


def test_normalize_source_on_known_examples(spark):
    examples = {
        "a \n\tB\n": "a B ",
        "a/* x\ny */b": "ab",
        "a /* x": "a /* x",
        "it's Bo's": "its",
        's = "hi";': 's = "hi";',
        'u = "http://h";\nv': 'u = "http: v',
        'f("", "")': "f()",
        "// it's\nx = 'y';": " x = ;",
        "/*/ a": "/*/ a",
        f"{BOM}a": f"{BOM}a",
        None: "",
    }
    assert evaluate_column(spark, examples, normalize_source("text")) == list(
        examples.values()
    )


def test_normalize_source_matches_reference_in_python_and_sql(spark):
    texts = random_texts([*"a\\/*'\" \n\r", '""', chr(0x85)], [30] * 3000)
    expected = [by_hand.normalize(text) for text in texts]
    register_sql_functions(spark)
    assert evaluate_column(spark, texts, normalize_source("text")) == expected
    assert evaluate_column(spark, texts, expr("normalize_source(text)")) == expected
    assert evaluate_column(spark, texts, expr("source_characters(text)")) == list(
        map(list, expected)
    )


def test_masking_unclosed_delimiters_preserves_results(spark):
    fragments = [*"a\\/*'\" \n\x01sm", '""', "/*", "/*", "\\'", "\\'", "\\'"]
    texts = [
        "//" + "/*" * 20 + "\n" + text for text in random_texts(fragments, [25] * 4000)
    ]
    expected = [by_hand.normalize(text) for text in texts]
    register_sql_functions(spark)
    assert evaluate_column(spark, texts, normalize_source("text")) == expected
    assert evaluate_column(spark, texts, expr("normalize_source(text)")) == expected


def test_unclosed_spans_take_linear_time(spark):
    examples = {
        "/* ": "/* ",
        "\\'": "\\'",
        "\\'/**/": "\\'",
        '""\\"a"': '""\\"a"',
        "\\\n/*": "\\ /*",
    }
    texts, expected = (
        [(fragment + "x") * 80_000 for fragment in fragments]
        for fragments in (examples, examples.values())
    )
    register_sql_functions(spark)
    start_time = time.monotonic()
    assert evaluate_column(spark, texts, normalize_source("text")) == expected
    assert evaluate_column(spark, texts, expr("normalize_source(text)")) == expected
    # Rescanning for each opening delimiter would take many minutes.
    assert time.monotonic() - start_time < 60


def test_very_long_spans_do_not_overflow_the_stack(spark):
    texts = ["a'" + "\\x" * 200_000 + "'b", "a/*" + "* " * 200_000 + "*/b"]
    assert evaluate_column(spark, texts, normalize_source("text")) == ["ab", "ab"]


def test_collapse_whitespace_matches_python_isspace(spark):
    characters = [
        chr(c) for c in range(sys.maxunicode // 16) if not 0xD800 <= c <= 0xDFFF
    ]
    expected = "x".join(
        " " if character.isspace() else character for character in characters
    )
    assert evaluate_column(
        spark, ["x".join(characters)], collapse_whitespace("text")
    ) == [expected]


def test_extracts_solution_name_and_parent_folder(spark):
    paths = ["d/e/A.cs", "d.cs/A.csv", "A.cs.bak", "d/A.txt", "d/A.CS"]
    assert evaluate_column(spark, paths, solution_name("text")) == [
        "A",
        "A",
        "A",
        "A.txt",
        "A.CS",
    ]
    assert evaluate_column(spark, paths, parent_folder("text")) == [
        "d/e",
        "d.cs",
        "",
        "d",
        "d",
    ]


@pytest.mark.parametrize("k, w", [(10, 10), (1, 1), (3, 7), (20, 5), (4, 64)])
def test_fingerprints_match_reference_winnowing(spark, k, w):
    texts = random_texts(f"aabé語{EMOJI}", [*range(90), 40_000, 0, 700]) + ["a" * 200]
    actual = evaluate_column(
        spark, texts, Winnowing(k, w).fingerprints("text", with_grams=True)
    )
    for text, fingerprints in zip(texts, actual):
        assert sorted((fp.position, fp.gram_hash) for fp in fingerprints) == sorted(
            by_hand.fingerprints(text, k, w)
        )
        assert all(
            fp.k_gram == text[fp.position : fp.position + k] for fp in fingerprints
        )


def test_winnowing_selects_rightmost_kgram_on_ties(spark):
    (fingerprints,) = evaluate_column(spark, ["a" * 25], STANDARD.fingerprints("text"))
    assert [(fp.position, fp.repeat_no) for fp in fingerprints] == [
        (9 + i, i) for i in range(7)
    ]


def test_kgram_hash_matches_spark_hash(spark):
    texts = ["abcdefghij", *random_texts(f"abé語{EMOJI}", range(1, 11))]
    hashes = evaluate_column(
        spark, texts, STANDARD.fingerprints("text")[0]["gram_hash"]
    )
    assert hashes == evaluate_column(spark, texts, F.hash("text"))
    assert hashes[0] == -1837419305


def test_null_and_empty_texts_have_no_fingerprints(spark):
    assert evaluate_column(spark, [None, ""], STANDARD.tokens("text")) == [[], []]


@pytest.mark.parametrize("scheme", [STANDARD, Winnowing(hash_bits=64)])
def test_token_overlap_equals_hash_multiset_intersection(spark, scheme):
    phrase, suffix = random_texts("abcdefgh", [40, 60])
    columns = [
        scheme.fingerprints("text")["gram_hash"],
        scheme.tokens("text"),
        hash_counts_to_tokens(scheme.hash_counts("text")),
    ]
    a, b = evaluate_column(spark, [phrase * 3 + suffix, phrase * 5], struct(*columns))
    assert sorted(a[1]) == sorted(a[2]) and len(set(a[1])) == len(a[0])
    assert len(set(a[1]) & set(b[1])) == (Counter(a[0]) & Counter(b[0])).total() > 0


def test_winnowing_rejects_invalid_parameters():
    for params in ({"k": 0}, {"w": 0}, {"hash_bits": 48}):
        with pytest.raises(ValueError):
            Winnowing(**params)


def test_kgrams_span_block_boundaries(spark):
    (text,) = random_texts(f"ab\n{EMOJI}", [8200])
    kgrams_df = explode_kgrams(
        spark.createDataFrame([(text,)], "text string"), 10
    ).select("position", "k_gram")
    assert sorted(map(tuple, kgrams_df.collect())) == [
        (pos, text[pos : pos + 10]) for pos in range(8200)
    ]


def test_overlap_matrix_matches_set_intersection_sizes(spark):
    rng = random.Random(5)
    left = [rng.sample(range(50_000), size) for size in (0, 1, 30_000, 40_000)]
    right = [rng.sample(range(50_000), size) for size in (45_000, 0, 9)]
    cases = [(left, right), (left, left), ([[]], [[]])]
    blocks_df = spark.createDataFrame(
        cases, "a array<array<long>>, b array<array<long>>"
    )
    actual = [row.matrix for row in with_overlap_matrix(blocks_df, "a", "b").collect()]
    assert actual == [[len(set(x) & set(y)) for x in a for y in b] for a, b in cases]


def test_adjacent_matches_merge_into_one_passage(spark):
    passages = common_passages("text", lit("def.abc.ghij"), 3)
    actual = evaluate_column(spark, ["abcdef-ghij", "ab"], passages)
    assert actual == [[(0, 6, "abcdef"), (7, 4, "ghij")], []]


def test_ratio_rounding_and_thresholds_are_exact(spark):
    counts_df = spark.createDataFrame(
        [(57, 200), (2, 3), (0, 0), (1, 35)], "part long, whole long"
    )
    result_df = counts_df.select(
        rounded_ratio(counts_df.part, counts_df.whole),
        min_count_for_ratio(counts_df.whole, 0.8),
    )
    assert [tuple(row) for row in result_df.collect()] == [
        (0.29, 160),
        (0.67, 3),
        (None, 1),
        (0.03, 28),
    ]
