"""Searches through an index in shards, on made-up sets of tokens."""

import random

from matchprint.operators.copies.containment import (
    containment_self_join,
    find_sampled_pairs,
)
from matchprint.session import ROWS_PER_TASK
from tests.comparing import collect_sorted_rows


def create_skewed_sets(session):
    rng = random.Random(5)
    sets = [
        {int(rng.paretovariate(0.5)) - 9 for _ in range(rng.randrange(60))}
        for _ in range(150)
    ]
    sets += [set(range(1000, 1100)), set(range(1010, 1105)), set(range(1050, 1150))]
    rng.shuffle(sets)
    return sets, session.createDataFrame(
        list(enumerate(map(sorted, sets))), "id long, tokens array<long>"
    )


def assert_all_pairs(pairs, sets, percent):
    assert collect_sorted_rows(
        pairs.selectExpr("inspected.id AS a", "instance.id AS b", "shared")
    ) == [
        (a, b, len(own & other))
        for a, own in enumerate(sets)
        for b, other in enumerate(sets)
        if own and a != b and 100 * len(own & other) >= percent * len(own)
    ]


def test_screening_shuffles_no_candidates_and_misses_no_small_document(cramped, capsys):
    cramped.conf.set(ROWS_PER_TASK, "200")
    sets, documents = create_skewed_sets(cramped)
    pairs = find_sampled_pairs(documents)
    pairs.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert_all_pairs(pairs, sets, 50)


def test_a_corpus_in_many_shards_is_searched_without_a_row_per_token(cramped, capsys):
    cramped.conf.set(ROWS_PER_TASK, "10")
    sets, documents = create_skewed_sets(cramped)
    pairs = containment_self_join(documents, key="id")
    pairs.explain()
    assert "term#" not in capsys.readouterr().out
    assert_all_pairs(pairs, sets, 80)
