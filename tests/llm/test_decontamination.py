"""Tests for benchmark contamination detection, validated against a brute-force n-gram search."""

import random
import re
import time

from matchprint.llm.decontamination import find_benchmark_hits
from tests.llm.samples import TEXT_SCHEMA, lowercase_ascii, prose, sliding_windows

BENCHMARK_ITEM_SCHEMA = "item_id long, text string"


def _tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def _compute_expected_hits(text, items):
    words = _tokenize(text)
    hit_positions = set()
    matched_item_ids = set()
    for item_id, item_text in items:
        width = min(10, len(_tokenize(item_text)))
        item_ngrams = set(sliding_windows(_tokenize(item_text), width)) if width else ()
        for start, ngram in enumerate(sliding_windows(words, width)):
            if ngram in item_ngrams:
                hit_positions.update(range(start, start + width))
                matched_item_ids.add(item_id)
    return (
        len(words),
        sorted(hit_positions),
        len(hit_positions),
        sorted(matched_item_ids - {None}),
    )


def test_finds_all_matching_ngrams_and_ignores_shorter_overlaps(tight):
    rng = random.Random(3)
    item_words = prose("item", 40).split()
    items = [
        (1, " ".join(item_words)),
        (1, " ".join(item_words)),
        (2, "Zz"),
        (3, "x-y z"),
        (4, None),
        (5, "?!"),
    ]
    items += [
        (None, "no id here"),
        (6, "so " * 30),
        (7, " ".join(rng.choices("ab", k=25))),
        (8, prose(8, 7)),
    ]
    texts = [
        f"q {' '.join(item_words[start : start + n]).upper()}, q"
        for start in range(0, 31, 5)
        for n in (9, 10, 17)
    ]
    texts += [f"q {' '.join(item_words[start : start + 10])}" for start in range(31)]
    texts += [
        None,
        "",
        "zz",
        "zzz",
        "X Y/Z!",
        "x y",
        "no id here",
        "so " * 9,
        "so " * 3000,
        prose(8, 7),
    ]
    texts += [" ".join(rng.choices("ab", k=400)), f"{prose('long', 20_000)} zz"]
    rows = [*enumerate(texts), (None, "zz top"), (0, texts[1]), (1, texts[1])]

    documents = tight.createDataFrame(rows, TEXT_SCHEMA).selectExpr(
        "*", "1 AS key", "2 AS seeds"
    )
    actual = [
        (
            *row[:2],
            [pos for span in row.hit_spans for pos in range(*span)],
            row.n_hit,
            row.item_ids,
        )
        for row in find_benchmark_hits(
            documents, tight.createDataFrame(items, BENCHMARK_ITEM_SCHEMA)
        ).collect()
    ]
    expected = [(doc_id, *_compute_expected_hits(text, items)) for doc_id, text in rows]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_empty_benchmark_produces_no_hits(spark):
    hits = find_benchmark_hits(
        spark.createDataFrame([(1, "a b")], TEXT_SCHEMA),
        spark.createDataFrame([], BENCHMARK_ITEM_SCHEMA),
    )
    assert tuple(hits.drop("key").first()) == (1, 2, 0, [], [])


def test_common_phrase_does_not_cause_join_explosion(spark):
    # The nine-word phrase is one word short of a full n-gram. Joining on it could produce 600 million rows.
    phrase = "which of the following is the best answer to"
    items = spark.range(20_000).selectExpr(
        "id AS item_id", f"concat('i', id, ' {phrase} j', id) AS text"
    )
    suffix_expr = "concat(if(id % 1000 = 0, 'j', 'e'), id)"
    documents = spark.range(30_000).selectExpr(
        "id AS doc_id", f"concat('d {phrase} ', {suffix_expr}) AS text"
    )
    start_time = time.perf_counter()
    hits = (
        find_benchmark_hits(documents, items)
        .where("n_hit > 0")
        .select("doc_id", "n_hit", "item_ids")
        .collect()
    )
    assert time.perf_counter() - start_time < 120
    assert sorted(map(tuple, hits)) == [(n, 10, [n]) for n in range(0, 20_000, 1000)]
