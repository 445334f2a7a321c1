"""Tests for near-duplicate clustering against a brute-force all-pairs reference."""

import pytest

from matchprint.llm.jaccard import drop_near_duplicates, cluster_near_duplicates
from matchprint.llm.shingles import Similarity
from tests.comparing import collect_sorted_rows
from tests.llm.samples import (
    TEXT_SCHEMA,
    replace_random_words,
    cluster_by_jaccard,
    prose,
)


def test_clusters_are_exact_when_neighbourhoods_are_split_into_blocks(tight):
    # The original is omitted and these variants are near the threshold, so many are left unmatched.
    texts = [replace_random_words(prose("mass", 90), n, 1 + n % 3) for n in range(60)]
    texts += [prose("copy", 40)] * 30 + [
        prose("copy", 40).upper().replace("É", "é").replace(" ", "\n")
    ]
    chain_words = prose("chain", 200).split()
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 100, 5)]
    texts += [f"{prose('passage', 70)} {prose(n, 2 * n)}" for n in range(15)]
    threshold_words = [f"w{n}" for n in range(12)]
    texts += [
        " ".join(threshold_words),
        " ".join(threshold_words[:10]),
        "one",
        "ONE",
        "one two",
        "",
        " ",
        " ",
        None,
        None,
    ]
    texts += [
        prose("long", 30_000),
        replace_random_words(prose("long", 30_000), 0, 500),
    ]
    texts_by_id = {(n * 37) % 211 - 50: text for n, text in enumerate(texts)}

    duplicate_row = (24, texts_by_id[24])
    null_id_row = (None, "one")
    documents_df = tight.createDataFrame(
        [*texts_by_id.items(), duplicate_row, null_id_row], TEXT_SCHEMA
    )
    clusters_df = cluster_near_duplicates(
        documents_df.selectExpr("*", "0 AS component_id"), Similarity(3, 80)
    )
    expected = cluster_by_jaccard(texts_by_id, 3, 80)
    assert collect_sorted_rows(clusters_df) == [
        (None, 1, None),
        *sorted(expected + [row for row in expected if row[0] == 24]),
    ]


@pytest.mark.parametrize("session", ["spark", "tight"])
def test_keeps_one_row_per_duplicate_id(request, session):
    conflicting_rows = [
        (n, prose((n, version), 30)) for n in range(12) for version in range(2)
    ]
    other_rows = [(20, prose(20, 30)), (21, None), (None, "no id"), (None, "no id")]
    rows = [
        *conflicting_rows,
        *other_rows,
        conflicting_rows[0],
        (3, None),
        (22, prose(20, 30)),
    ]
    documents_df = (
        request.getfixturevalue(session)
        .createDataFrame(rows, TEXT_SCHEMA)
        .selectExpr("*", "1 AS carried")
    )
    expected = [
        (*row, 1)
        for row in [
            *map(max, conflicting_rows[::2], conflicting_rows[1::2]),
            *other_rows,
        ]
    ]
    assert sorted(
        map(tuple, drop_near_duplicates(documents_df).collect()), key=repr
    ) == sorted(expected, key=repr)
