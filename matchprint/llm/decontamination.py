"""Find benchmark items in a corpus by winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003).

Each window of words contains several shorter n-grams, and the one with the minimum hash is its
fingerprint. A window shared by a document and an item produces the same fingerprint at the same offset
in both. The join therefore only needs seeds (fingerprints with a few words of context), and each match
is extended to the full windows that contain it. No shared window is missed, and no text is shuffled.

Documents are joined to item ids only after a full window has matched. A phrase common to many documents
and many items therefore costs one lookup per occurrence instead of causing a many-to-many join.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    inline,
    lit,
    sequence,
    shiftright,
    sort_array,
    xxhash64,
)

from matchprint.llm.frames import (
    covered_length,
    document_key,
    merge_spans,
    exclude_keys,
)
from matchprint.llm.tasks import Batches, extend_schema, map_batches, slice_text_batches
from matchprint.llm.words import ALPHANUMERIC_LOWER, Words, utf8_texts
from matchprint.operators.skew import Crowds, broadcast_if_small
from matchprint.sources.scratch import materialize_as_table

WINDOW_WORDS = 10

_SEEDS_SCHEMA = (
    "seeds array<struct<fingerprint:long,width:int,position:long,context:array<long>>>"
)
_WINDOW_KEYS = ["fingerprint", "passage"]
_BITS_PER_WINDOW = 256
_MAX_FILTER_BITS = 1 << 28

# Sentinel hash for context positions that fall outside the text.
_PADDING_HASH = 0


def _window_margin(width: int | Column) -> int | Column:
    """Return the window length minus the n-gram length, which bounds how far a match is extended."""
    return width // 2 if isinstance(width, int) else shiftright(width, 1)


def _compute_fingerprints(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and hashes of the minimum-hash n-grams in each window of `width` words."""
    margin = _window_margin(width)
    num_windows = len(words) - width + 1
    if num_windows < 1:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    hashes = words.run_hashes(np.arange(num_windows + margin), width - margin)
    min_hashes = hashes[:num_windows].copy()
    for shift in range(1, margin + 1):
        np.minimum(min_hashes, hashes[shift : shift + num_windows], out=min_hashes)
    is_full_window = words.remaining[:num_windows] >= width
    is_selected = np.zeros(len(hashes), bool)
    for shift in range(margin + 1):
        is_selected[shift : shift + num_windows] |= is_full_window & (
            hashes[shift : shift + num_windows] == min_hashes
        )
    starts = np.flatnonzero(is_selected)
    return starts, hashes[starts].view(np.int64) + width


def _build_seed_lists(
    words: Words, fingerprints: Iterable[tuple[int, np.ndarray, np.ndarray]]
) -> pa.Array:
    """Build one seed list per text by adding context words to the (width, starts, hashes) fingerprints."""
    text_index_chunks, seeds = [], []
    for width, starts, hashes in fingerprints:
        shifts = np.arange(-_window_margin(width), width)
        in_bounds = (shifts >= -words.position[starts, None]) & (
            shifts < words.remaining[starts, None]
        )
        context_hashes = np.where(
            in_bounds,
            words.hashes.take(starts[:, None] + shifts, mode="clip"),
            _PADDING_HASH,
        )
        offsets = np.arange(len(starts) + 1, dtype=np.int32) * len(shifts)
        contexts = pa.ListArray.from_arrays(
            offsets, context_hashes.ravel().view(np.int64)
        )
        fields = [
            hashes,
            np.full(len(starts), width, np.int32),
            words.position[starts],
            contexts,
        ]
        seeds.append(
            pa.StructArray.from_arrays(
                fields, ["fingerprint", "width", "position", "context"]
            )
        )
        text_index_chunks.append(words.text_no[starts])
    text_indices = np.concatenate(text_index_chunks)
    order = np.argsort(text_indices, kind="stable")
    bounds = np.searchsorted(text_indices[order], np.arange(len(words.bounds))).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(bounds, pa.concat_arrays(seeds).take(order))


def _extend_seeds(seeds: DataFrame) -> DataFrame:
    """Explode each seed into the full windows containing its n-gram, adding `start` and a `passage` hash."""
    margin = _window_margin(col("width"))
    return (
        seeds.withColumn("back", explode(sequence(lit(0), margin)))
        .withColumn("words", F.slice("context", margin - col("back") + 1, col("width")))
        .where(~array_contains("words", _PADDING_HASH))
        .withColumns(
            {"start": col("position") - col("back"), "passage": xxhash64("words")}
        )
        .drop("back", "words", "context", "position")
    )


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return the benchmark's distinct (`item_id`, `fingerprint`, `width`, `passage`) rows."""

    def winnow(batches: Batches) -> Iterator[Iterable]:
        for batch in slice_text_batches(batches):
            words = Words(utf8_texts(batch["text"]), ALPHANUMERIC_LOWER)
            widths = np.clip(words.counts, 1, window)
            fingerprints = []
            for width in np.unique(widths).tolist():
                starts, hashes = _compute_fingerprints(words, width)
                matches_width = widths[words.text_no[starts]] == width
                fingerprints.append(
                    (width, starts[matches_width], hashes[matches_width])
                )
            yield batch["item_id"], _build_seed_lists(words, fingerprints)

    items = benchmark.select("item_id", "text")
    seeds = map_batches(items, winnow, extend_schema(items.drop("text"), _SEEDS_SCHEMA))
    return (
        _extend_seeds(seeds.select("item_id", inline("seeds"))).drop("start").distinct()
    )


def _build_bloom_filter(item_windows: DataFrame, num_windows: int) -> np.ndarray:
    """Build a Bloom filter of the benchmark fingerprints, stored as 64-bit words and capped at 32 MiB."""
    num_bits = min(
        1 << ((num_windows + 1) * _BITS_PER_WINDOW).bit_length(), _MAX_FILTER_BITS
    )
    bitmasks = item_windows.groupBy(
        expr(f"shiftright(fingerprint & {num_bits - 1}, 6) AS word")
    )
    bitmasks = bitmasks.agg(
        expr("bit_or(shiftleft(1L, int(fingerprint & 63))) AS bits")
    ).toArrow()
    bloom_filter = np.zeros(num_bits // 64, np.int64)
    bloom_filter[bitmasks["word"].to_numpy()] = bitmasks["bits"].to_numpy()
    return bloom_filter


def _extract_document_seeds(
    documents: DataFrame, widths: list[int], bloom_filter: np.ndarray
) -> DataFrame:
    """Return (`key`, `n_words`, `seeds`) for every row, keeping only seeds that pass the Bloom filter."""
    broadcast_filter = documents.sparkSession.sparkContext.broadcast(bloom_filter)

    def winnow(batches: Batches) -> Iterator[Iterable]:
        bitset = broadcast_filter.value
        for batch in slice_text_batches(batches):
            words = Words(utf8_texts(batch["text"]), ALPHANUMERIC_LOWER)
            fingerprints = []
            for width in widths:
                starts, hashes = _compute_fingerprints(words, width)
                is_candidate = (
                    bitset[(hashes >> 6) & len(bitset) - 1] >> (hashes & 63)
                ) & 1 == 1
                fingerprints.append((width, starts[is_candidate], hashes[is_candidate]))
            yield batch["key"], words.counts, _build_seed_lists(words, fingerprints)

    texts = documents.select(document_key("text").alias("key"), "text")
    return map_batches(
        texts,
        winnow,
        extend_schema(texts.drop("text"), f"n_words long, {_SEEDS_SCHEMA}"),
    )


def _join_benchmark(
    df: DataFrame, lookup_df: DataFrame, join_keys: list[str], max_rows: int
) -> DataFrame:
    """Join a benchmark lookup of at most `max_rows` rows. Broadcast it if small, otherwise salt hot keys."""
    return Crowds.for_lookups(df, join_keys, max_rows).lookup(
        df, broadcast_if_small(lookup_df, max_rows), "key"
    )


def _find_contaminated_spans(
    seeds: DataFrame, item_windows: DataFrame, num_windows: int
) -> DataFrame:
    """Return (`key`, `spans`, `item_ids`) for documents that contain at least one benchmark window."""
    hits = _join_benchmark(
        seeds,
        item_windows.select("fingerprint").distinct(),
        ["fingerprint"],
        num_windows,
    )
    matched_windows = materialize_as_table(
        _join_benchmark(
            _extend_seeds(hits),
            item_windows.select(_WINDOW_KEYS).distinct(),
            _WINDOW_KEYS,
            num_windows,
        )
    )
    position_ranges = collect_set(expr("sequence(start, start + width - 1)"))
    hit_positions = matched_windows.groupBy("key").agg(
        sort_array(array_distinct(flatten(position_ranges))).alias("words")
    )
    matched_items = _join_benchmark(
        matched_windows.select("key", *_WINDOW_KEYS).distinct(),
        item_windows.drop("width"),
        _WINDOW_KEYS,
        num_windows,
    )
    item_ids = matched_items.groupBy("key").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    return hit_positions.join(item_ids, "key").select(
        "key", merge_spans("words", 1).alias("spans"), "item_ids"
    )


def find_benchmark_hits(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Locate windows of the (`item_id`, `text`) benchmark items in each (`doc_id`, `text`) document.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is
    `window` consecutive words of an item, or the whole item if it is shorter. Returns `doc_id`, `n_words`,
    `n_hit`, `hit_spans` as (start, end) word positions, the sorted `item_ids`, and the row's `key`.

    Null texts have no words. Each row is matched on its own text, even if its id is null or duplicated.
    Duplicate item ids are listed once. Items with a null id produce hits but are omitted from `item_ids`.
    Other columns are ignored. An empty benchmark produces no hits; an empty corpus produces no rows.
    """
    if window < 1:
        raise ValueError("window must be positive")
    item_windows = materialize_as_table(_build_benchmark_windows(benchmark, window))
    num_windows, widths = item_windows.agg(count("*"), collect_set("width")).first()
    document_seeds = materialize_as_table(
        _extract_document_seeds(
            documents,
            widths or [window],
            _build_bloom_filter(item_windows, num_windows),
        )
    )
    hits = materialize_as_table(
        _find_contaminated_spans(
            document_seeds.select("key", inline("seeds")), item_windows, num_windows
        )
    )
    spans = coalesce("spans", array())
    return document_seeds.join(hits, "key", "left").select(
        "key.doc_id",
        "n_words",
        covered_length(spans).alias("n_hit"),
        spans.alias("hit_spans"),
        coalesce("item_ids", array()).alias("item_ids"),
        "key",
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the rows in which `find_benchmark_hits` finds a match, preserving all columns."""
    contaminated = find_benchmark_hits(documents, benchmark, window).where("n_hit > 0")
    return exclude_keys(documents, document_key("text"), contaminated.select("key"))
