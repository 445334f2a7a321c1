"""Tests for tokenization, histogram-based packing plans and sequence packing."""

import os
from collections import Counter
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matchprint.llm.jobs import get_default_tokenizer
from matchprint.llm.packing import assemble_sequences, pack_pieces, tokenize_into_pieces
from matchprint.llm.packing_plan import (
    best_fit_decreasing,
    find_exact_patterns,
    fit_pattern_counts,
    plan_packing,
)
from matchprint.llm.tokenizing import Encoder
from tests.llm.samples import TEXT_SCHEMA, prose

FRAGMENTS = [" ", "  ", "\n", "\n\n", "\t", " ", " ", "\x1c", "<|endoftext|>"]
FRAGMENTS += ["the", " zyx", "'s", "É", "7", "!", ".", ","]
property_test_settings = settings(deadline=None, database=None, derandomize=True)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoder(request):
    return Encoder(Path(os.environ["TOKENIZER_DIR"], request.param).read_text("utf-8"))


def _count_sequences(plan):
    return sum(count for _, count in plan)


@settings(property_test_settings, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join), max_size=4)
)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    ids, offsets = encoder.encode([text.encode() for text in texts])
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


@settings(property_test_settings, max_examples=25)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 10**10) | st.integers(1, 9)))
def test_plan_packs_each_piece_exactly_once(histogram):
    packed_counts = Counter()
    for lengths, count in plan_packing(histogram, 24):
        assert 0 < sum(lengths) <= 24 and count > 0
        packed_counts.update(
            {length: count * lengths.count(length) for length in lengths}
        )
    assert packed_counts == histogram


def test_least_squares_recovers_pattern_counts():
    lengths = np.array([0, 2, 3, 4, 7, 8])
    patterns = find_exact_patterns(lengths, 10)
    assert lengths[patterns].T.tolist() == [[0, 2, 8], [0, 3, 7], [2, 4, 4], [3, 3, 4]]
    pattern_counts = fit_pattern_counts(
        patterns, np.array([0.0, 50, 80, 30, 20, 50]), lengths / 10
    )
    np.testing.assert_allclose(pattern_counts, [50, 20, 0, 30], atol=0.01)


def test_pattern_packing_uses_fewer_sequences_when_best_fit_is_suboptimal():
    histogram = {40: 3000, 30: 6000}
    assert (
        _count_sequences(plan_packing(histogram, 100))
        == 3000
        < _count_sequences(best_fit_decreasing(histogram, 100))
    )


def test_assembled_sequences_round_trip_every_document(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, prose(3, 5000)),
        (None, "no id"),
        (4, "twice"),
        (4, "twice"),
    ]
    rows += [(10 + n, prose(n, n)) for n in range(30)]
    documents_df = spark.createDataFrame(rows, TEXT_SCHEMA).selectExpr("*", "1 AS ids")
    pieces_df = tokenize_into_pieces(documents_df, get_default_tokenizer(), 32)
    packed_df = pack_pieces(
        pieces_df.selectExpr("*", "'own' AS rank", "-1 AS offset"), 32
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    assert (
        sorted(sequences) == list(range(len(sequences)))
        and max(map(len, sequences.values())) == 32
    )

    actual, expected = {}, {}
    for row in packed_df.where("rank = 'own'").orderBy("piece").collect():
        actual.setdefault(row.doc_id, []).extend(
            sequences[row.sequence_id][row.offset :][: row.length]
        )
    tokenizer = Encoder(Path(get_default_tokenizer()).read_text("utf-8")).tokenizer
    for doc_id, text in rows:
        expected.setdefault(doc_id, []).extend(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        )
    assert actual == expected


def test_rejects_piece_exceeding_sequence_length(spark):
    with pytest.raises(ValueError, match="length from 1 to 8"):
        pack_pieces(spark.sql("SELECT 1 AS doc_id, 0 AS piece, 9 AS length"), 8)
