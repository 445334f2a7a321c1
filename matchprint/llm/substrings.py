"""Deduplicate substrings across a corpus, keeping the first occurrence of each.

Every fixed-size word window gets two Rabin-Karp hashes: one selects its bucket, and the other, of 64
bits, identifies it within that bucket. Occurrences are grouped by hash across the whole corpus, and
all but the first are merged into maximal spans, which are removed from their texts.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    octet_length,
    size,
    xxhash64,
)

from matchprint.llm.frames import select_with_passthrough, covered_length
from matchprint.llm.repeats import (
    BLOCK_SCHEMA,
    Records,
    bucket_count,
    find_repeats,
    map_buckets,
    to_blocks,
)
from matchprint.llm.tasks import Batches, extend_schema, map_batches, slice_text_batches
from matchprint.llm.words import SECONDARY_HASH_BASE, Words, mix64, utf8_texts
from matchprint.operators.skew import broadcast_if_small
from matchprint.sources.scratch import materialize_as_table

WINDOW_WORDS = 20

_ORDER_COLUMNS = ["place", "variant"]
_MAX_ORDER_KEY = (1 << 63) - 1
_BYTES_PER_WORD = 6


def _corpus_order(documents: DataFrame) -> dict[str, Column]:
    """Return the two document sort keys. If ids are unique, the tiebreaker is a constant and costs nothing."""
    order_key = coalesce(col("doc_id").cast("long"), lit(_MAX_ORDER_KEY))
    is_unique = (
        documents.groupBy(order_key.alias("place")).count().where("count > 1").isEmpty()
    )
    return {
        "place": order_key,
        "variant": lit(0).cast("long") if is_unique else xxhash64("text"),
    }


def _select_later_occurrences(later: Records, first: Records) -> Records:
    locations = later[1:].compress((later != first).any(axis=0), axis=1)
    return locations.take(np.lexsort(locations[::-1]), axis=1)


def _merged(locations: Records, window: int) -> Iterable:
    """Merge duplicate windows into maximal spans per document, as (`place`, `variant`, `spans`) columns."""
    locations = locations.take(np.lexsort(locations[::-1]), axis=1)
    is_new_document = np.append(True, np.diff(locations[:2]).any(axis=0))
    first_indices = np.flatnonzero(
        is_new_document | (np.diff(locations[2], prepend=0) > window)
    )
    last_indices = np.append(first_indices[1:], locations.shape[1]) - 1
    bounds = [
        locations[2, first_indices].astype(np.int32),
        (locations[2, last_indices] + window).astype(np.int32),
    ]
    offsets = np.flatnonzero(np.append(is_new_document[first_indices], True)).astype(
        np.int32
    )
    spans = pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(bounds, ["start", "end"])
    )
    return locations[0, is_new_document], locations[1, is_new_document], spans


def _find_repeated_spans(texts: DataFrame, window: int) -> DataFrame:
    """Return (`place`, `variant`, `spans`) for each text containing a window that also occurs earlier."""

    def hash_windows(batches: Batches) -> Iterator[tuple]:
        for batch in slice_text_batches(batches):
            words = Words(utf8_texts(batch["text"]))
            starts = words.window_starts(window)
            order_keys = [
                batch[name].to_numpy()[words.text_no[starts]] for name in _ORDER_COLUMNS
            ]
            records = [
                words.run_hashes(starts, window).view(np.int64),
                *order_keys,
                words.position[starts],
            ]
            yield words.run_hashes(starts, window, SECONDARY_HASH_BASE), records

    estimated_windows = (
        texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // _BYTES_PER_WORD
    # Fewer buckets suffice: location records are smaller than window records, and few corpora are all duplicates.
    num_buckets = bucket_count(texts.sparkSession, estimated_windows // 3)

    def bucket_by_document(locations: Records) -> Iterable:
        return to_blocks(
            (mix64((locations[0] + locations[1]).view(np.uint64)) % num_buckets).view(
                np.int64
            ),
            locations,
        )

    return map_buckets(
        find_repeats(
            texts,
            hash_windows,
            estimated_windows,
            _select_later_occurrences,
            bucket_by_document,
            BLOCK_SCHEMA,
        ),
        lambda _, parts: [_merged(np.hstack(list(parts)), window)],
        "place long, variant long, spans array<struct<start:int,end:int>>",
    )


def _remove_spans(batches: Batches) -> Iterator[Iterable]:
    for batch in slice_text_batches(batches):
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        words = Words([text or b"" for text in texts])
        for row, spans in enumerate(batch["spans"].to_pylist()):
            if spans:
                word_slice = slice(words.bounds[row], words.bounds[row + 1])
                offsets = np.append(
                    words.starts[word_slice] - words.origins[row], len(texts[row])
                )
                split_points = [
                    0,
                    *(
                        offsets[span[field]]
                        for span in spans
                        for field in ("start", "end")
                    ),
                    None,
                ]
                deduplicated = b"".join(
                    texts[row][start:end]
                    for start, end in zip(split_points[::2], split_points[1::2])
                )
                texts[row] = (
                    deduplicated.rstrip()
                    if spans[-1]["end"] == words.counts[row]
                    else deduplicated
                )
        yield batch["carried"], batch["spans"], texts, words.counts


def remove_repeats(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove from (`doc_id`, `text`) rows every word in a window that duplicates an earlier window.

    Words are split on ASCII whitespace and compared exactly. An earlier window is in a document with a
    smaller id, or starts earlier in the same document; duplicates are detected on the input. Every row
    is returned, with the remaining `text` keeping its formatting, plus `n_words` (the input word count),
    `n_removed` and `removed_spans`, as (start, end) word positions. Input columns with those names are
    replaced.

    A null text stays null and has no words. Texts shorter than `window` words are never changed. Null
    ids sort last. Different texts with the same id are ordered by hash; rows with identical id and text
    are not deduplicated against each other. Empty input produces empty output.
    """
    if window < 1:
        raise ValueError("window must be positive")
    added_columns = ["n_words", "n_removed", "removed_spans"]
    texts = select_with_passthrough(
        documents,
        ["text", *added_columns],
        text=col("text"),
        **_corpus_order(documents)
    )
    spans = materialize_as_table(_find_repeated_spans(texts.drop("carried"), window))
    span_count = spans.agg(F.sum(size("spans"))).first()[0] or 0
    with_spans = texts.join(
        broadcast_if_small(spans, span_count), _ORDER_COLUMNS, "left"
    ).drop(*_ORDER_COLUMNS)
    schema = extend_schema(
        with_spans.select("carried", "spans"), "text string, n_words long"
    )
    deduplicated = map_batches(with_spans, _remove_spans, schema)
    removed_spans = coalesce("spans", array())
    return deduplicated.select(
        "carried.*",
        "text",
        "n_words",
        covered_length(removed_spans).alias("n_removed"),
        removed_spans.alias("removed_spans"),
    )
