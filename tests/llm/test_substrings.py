"""Tests for substring deduplication."""

from matchprint.llm.substrings import remove_repeats
from tests.comparing import collect_sorted_rows
from tests.llm.samples import TEXT_SCHEMA, remove_duplicate_windows, prose, words_of


def test_deduplication_matches_reference_with_two_stage_partitioning(tight):
    shared_passage = prose("common", 30)
    texts = {
        n - 5: f"{prose(n, n)}\n{shared_passage if n % 3 == 0 else ''}\t{prose(-n, 9)}"
        for n in range(45)
    }
    texts |= {
        100: None,
        101: "",
        102: " \n",
        103: "echo " * 50_000,
        104: shared_passage.upper(),
        1 << 62: texts[4],
    }
    actual = remove_repeats(
        tight.createDataFrame(list(texts.items())[::-1], TEXT_SCHEMA), window=6
    ).collect()
    assert {
        row.doc_id: words_of(row.text) for row in actual
    } == remove_duplicate_windows(texts, 6)
    for row in actual:
        assert (
            row.n_words
            == len(words_of(texts[row.doc_id]))
            == row.n_removed + len(words_of(row.text))
        )
        assert all(
            a.end < b.start for a, b in zip(row.removed_spans, row.removed_spans[1:])
        )


def test_handles_whitespace_null_and_duplicate_ids_and_column_collisions(spark):
    rows = [
        (1, "a b c\nd"),
        (1, "a b c\nd"),
        (2, " x\n\ny a b c\tz\n"),
        (None, "w a  b c "),
        (3, None),
    ]
    rows += [(4, "p q r s"), (4, "b c d t")]
    documents_df = spark.createDataFrame(rows, TEXT_SCHEMA).selectExpr(
        "*", "'own' AS spans", "-1 AS n_words"
    )
    assert collect_sorted_rows(
        remove_repeats(documents_df, window=3).select(
            "doc_id", "text", "n_words", "spans"
        )
    ) == [
        (None, "w", 4, "own"),
        (1, "a b c\nd", 4, "own"),
        (1, "a b c\nd", 4, "own"),
        (2, " x\n\ny z\n", 6, "own"),
        (3, None, 0, "own"),
        (4, "p q r s", 4, "own"),
        (4, "t", 4, "own"),
    ]
