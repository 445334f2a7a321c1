"""The array code that runs inside tasks, against plain Python."""

import re
from itertools import combinations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from matchprint.llm.count_tree import CountTree
from matchprint.llm.shingles import Similarity
from matchprint.llm.words import ALPHANUMERIC_LOWER, Words
from tests.llm.samples import (
    cluster_by_jaccard,
    lowercase_ascii,
    sliding_windows,
    words_of,
)

FRAGMENTS = st.sampled_from(
    ["a", "B", "é", "É", "\0", "-", "\u00a0", " ", "\n", "\x0b", "x" * 8, "y" * 31]
)
TEXT_LISTS = st.lists(
    st.lists(FRAGMENTS, max_size=30).map("".join), min_size=1, max_size=6
)
property_test_settings = settings(deadline=None, database=None, derandomize=True)


def _split_words_by_text(words: Words) -> list[list[str]]:
    every = [
        words.data[start:end].decode() for start, end in zip(words.starts, words.ends)
    ]
    return [every[first:last] for first, last in zip(words.bounds, words.bounds[1:])]


@property_test_settings
@given(TEXT_LISTS)
def test_words_are_those_of_the_patterns(texts):
    raw = [text.encode() for text in texts]
    assert _split_words_by_text(Words(raw)) == list(map(words_of, texts))
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    assert _split_words_by_text(Words(raw, ALPHANUMERIC_LOWER)) == [
        re.findall(pattern, lowercase_ascii(text)) for text in texts
    ]


@property_test_settings
@given(TEXT_LISTS, st.integers(1, 3))
def test_windows_have_equal_hashes_exactly_if_they_are_equal(texts, width):
    words = Words([text.encode() for text in texts * 2])
    hashes = words.run_hashes(words.window_starts(width), width).tolist()
    windows = [
        window
        for text in texts * 2
        for window in sliding_windows(words_of(text), width)
    ]
    assert (
        len(set(hashes))
        == len(set(windows))
        == len(set(zip(hashes, windows, strict=True)))
    )


@property_test_settings
@given(TEXT_LISTS)
def test_shingle_sets_have_the_right_sizes(texts):
    sets = Similarity(shingle_words=3).sets([text.encode() for text in texts * 2])
    assert list(map(len, sets)) == [
        size for _, size, _ in cluster_by_jaccard(dict(enumerate(texts * 2)), 3, 90)
    ]


def test_count_tree_prunes_most_pairs_and_no_link():
    draw = np.random.default_rng(1)
    bases = [draw.integers(1 << 50, size=size) for size in draw.integers(1, 400, 25)]
    sets = [
        np.unique(np.append(b[draw.random(len(b)) < 0.93], b[0]))
        for b in bases
        for _ in range(6)
    ]
    tree = CountTree(sets, 85)
    everything = np.ones(len(sets), bool)
    candidates = {
        (a, b)
        for a in range(len(sets))
        for b in tree.candidates(a, everything)
        if a < b
    }
    plain = [set(tokens.tolist()) for tokens in sets]
    pairs = combinations(range(len(sets)), 2)
    links = {
        (a, b)
        for a, b in pairs
        if 100 * len(plain[a] & plain[b]) >= 85 * len(plain[a] | plain[b])
    }
    assert links == {pair for pair in candidates if tree.is_linked(*pair)}
    assert 100 < len(links) <= len(candidates) < 2 * len(links)
