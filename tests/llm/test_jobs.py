"""Tests for job output on the sample data against reference SQL or expected invariants."""

import html
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from matchprint.llm import jobs
from matchprint.plans.catalog import get_job_sql
from tests.comparing import assert_matches_sql, parametrize_jobs, fetch_sql_rows

EXACT_JOBS = [
    jobs.close_copy_classes,
    jobs.deduplicated_passages,
    jobs.archived_pages,
    jobs.url_verdicts,
    jobs.benchmark_contamination,
]


@parametrize_jobs(EXACT_JOBS, "medium")
def test_job_matches_reference_sql(outcome):
    assert_matches_sql(outcome.table, get_job_sql(outcome.job), outcome.data_dir)


@parametrize_jobs([jobs.document_shards], "medium")
def test_shards_are_complete_and_balanced(outcome):
    rows = outcome.table.to_pylist()
    texts = fetch_sql_rows(
        "SELECT doc_id, encode(coalesce(text, '')) FROM documents", outcome.data_dir
    )
    actual = sorted((row["doc_id"], row["size"], row["text_crc32"]) for row in rows)
    assert actual == sorted(
        (doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in texts
    )
    counts = Counter(row["shard"] for row in rows)
    assert (
        sorted(counts) == list(range(24))
        and max(counts.values()) - min(counts.values()) <= 1
    )
    shard_slots = {(row["shard"], row["slot"]) for row in rows}
    assert shard_slots == {
        (shard, slot) for shard, count in counts.items() for slot in range(count)
    }


@parametrize_jobs([jobs.page_articles], "medium")
def test_extracted_text_matches_article_elements(outcome):
    def get_article_text(page: str) -> str:
        markup = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", markup)).split())

    pages = fetch_sql_rows(
        "SELECT page_id, html FROM pages WHERE html LIKE '%<article>%'",
        outcome.data_dir,
    )
    actual = {
        row["page_id"]: (row["text"], row["n_chars"])
        for row in outcome.table.to_pylist()
    }
    assert pages and all(
        actual[page_id] == (get_article_text(page), len(get_article_text(page)))
        for page_id, page in pages
    )


@parametrize_jobs([jobs.packed_pieces], "medium")
def test_pieces_match_tokenizer_ids_and_are_densely_packed(outcome):
    tokenizer = Tokenizer.from_file(jobs.get_default_tokenizer())
    texts = dict(
        fetch_sql_rows(
            "SELECT doc_id, coalesce(text, '') FROM documents", outcome.data_dir
        )
    )
    encoded = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    ids_by_doc = {
        doc_id: np.array([*encoding.ids, 0], "<u4")
        for doc_id, encoding in zip(texts, encoded)
    }
    rows = outcome.table.to_pylist()
    doc_lengths = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row["piece"]):
        assert row["start"] == doc_lengths[row["doc_id"]] and (
            row["piece"] == 0 or row["length"] == 2048
        )
        assert row["ids_crc32"] == zlib.crc32(
            ids_by_doc[row["doc_id"]][row["start"] :][: row["length"]]
        )
        doc_lengths[row["doc_id"]] += row["length"]
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert doc_lengths == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert (
        max(sequence_lengths.values()) <= 2048
        and len(sequence_lengths) <= 1.005 * sum(sequence_lengths.values()) / 2048 + 1
    )


@parametrize_jobs([jobs.quality_verdicts], "medium")
def test_quality_counts_are_exact_and_verdicts_agree_with_held_out_labels(outcome):
    counts = outcome.table.drop_columns(["kept", "distance"])
    assert_matches_sql(counts, jobs.QUALITY_COUNTS_SQL, outcome.data_dir)
    labels = dict(
        fetch_sql_rows("SELECT doc_id, quality FROM labels", outcome.data_dir)
    )
    kept_by_label = defaultdict(list)
    for row in outcome.table.to_pylist():
        kept_by_label[
            "failed" if row["base_failed"] else labels.get(row["doc_id"])
        ].append(row["kept"])
    assert (
        not any(kept_by_label["failed"])
        and np.mean(kept_by_label[1]) >= 0.99
        and np.mean(kept_by_label[0]) <= 0.15
    )
