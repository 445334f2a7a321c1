"""Compute the overlap between two documents or two bounded blocks of documents."""

import sys
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_intersect, arrow_udf, size
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from matchprint.functions.packed import portions

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TOKENS_PER_PRODUCT = 1 << 14
_TILES_PER_PORTION = 32
_BYTES_PER_SLICE = 1 << 19


def count_shared_tokens(left: Column | str, right: Column | str) -> Column:
    """Count the tokens present in both sets."""
    return size(array_intersect(left, right)).cast("long")


def with_overlap_matrix(tiles_df: DataFrame, rows: str, columns: str) -> DataFrame:
    """Replace two arrays of sets with `matrix`, their pairwise `count_shared_tokens` in row-major order.

    The result is the product of the two blocks' incidence matrices, so each set is read once rather
    than once per pair. Matrices can be far larger than their inputs, so they are yielded in small
    batches.
    """
    passthrough_schema = tiles_df.drop(rows, columns).schema

    def multiply_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _TILES_PER_PORTION):
                chunk = batch.slice(start, _TILES_PER_PORTION)
                block_pairs = zip(chunk[rows], chunk[columns])
                products = [
                    _incidence_product(a.values, b.values).ravel()
                    for a, b in block_pairs
                ]
                matrices = pa.array(products, pa.list_(pa.int64()))
                yield chunk.select(passthrough_schema.names).append_column(
                    "matrix", matrices
                )

    return tiles_df.mapInArrow(
        multiply_blocks,
        StructType([*passthrough_schema, StructField("matrix", ArrayType(LongType()))]),
    )


def _incidence_product(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    if left.equals(right):
        tokens, doc_freqs = pc.value_counts(left.flatten()).flatten()
        shared_tokens = tokens.filter(pc.greater(doc_freqs, 1))
    else:
        shared_tokens = pc.unique(
            left.flatten().filter(pc.is_in(left.flatten(), right.flatten()))
        )
    incidences = []
    for sets in (left, right):
        set_ids = np.repeat(np.arange(len(sets)), sets.value_lengths().to_numpy())
        incidences.append(
            (
                len(sets),
                set_ids,
                pc.index_in(sets.flatten(), shared_tokens).fill_null(-1).to_numpy(),
            )
        )

    product = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(shared_tokens), _TOKENS_PER_PRODUCT):
        width = min(_TOKENS_PER_PRODUCT, len(shared_tokens) - start)
        factors = []
        for n_sets, set_ids, token_ids in incidences:
            in_chunk = (token_ids >= start) & (token_ids < start + width)
            factors.append(np.zeros((n_sets, width), np.float32))
            factors[-1][set_ids[in_chunk], token_ids[in_chunk] - start] = 1
        product += (factors[0] @ factors[1].T).astype(np.int64)
    if left.equals(right):
        np.fill_diagonal(product, left.value_lengths().to_numpy())
    return product


def _encode_ngrams(
    texts: pa.Array, length: int
) -> tuple[list[np.ndarray], list[np.ndarray], int]:
    """Return each text's code points and dictionary-encoded n-grams, plus the dictionary size."""
    codepoints = np.frombuffer(
        "".join([*texts.to_pylist(), " " * length]).encode("utf-32-le"), np.uint32
    )
    windows = np.ascontiguousarray(
        sliding_window_view(
            codepoints.astype(np.min_scalar_type(codepoints.max())), length
        )
    )
    ngrams = pa.Array.from_buffers(
        pa.binary(windows[0].nbytes), len(windows), [None, pa.py_buffer(windows)]
    )
    encoded = ngrams.dictionary_encode()
    ngram_ids = encoded.indices.to_numpy()
    bounds = list(pairwise(np.append(0, np.cumsum(pc.utf8_length(texts).to_numpy()))))
    ids_per_text = [
        ngram_ids[start : max(start, end - length + 1)] for start, end in bounds
    ]
    return (
        [codepoints[start:end] for start, end in bounds],
        ids_per_text,
        len(encoded.dictionary),
    )


def _iter_match_masks(
    texts: pa.Array, others: pa.Array, length: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's code points and a mask of those in a `length`-gram shared with its paired text.

    A text that appears in several pairs of the batch is split into n-grams only once.
    """
    encoded_texts = pa.concat_arrays([texts, others]).dictionary_encode()
    codepoints, ngram_ids, n_distinct = _encode_ngrams(encoded_texts.dictionary, length)
    last_seen_in = np.full(n_distinct, -1)
    for text_id, other_id in encoded_texts.indices.to_numpy().reshape(2, -1).T:
        last_seen_in[ngram_ids[other_id]] = other_id
        starts = np.flatnonzero(last_seen_in[ngram_ids[text_id]] == other_id)
        coverage_deltas = np.zeros(len(codepoints[text_id]) + 1, np.int32)
        coverage_deltas[starts] = 1
        coverage_deltas[starts + length] -= 1
        yield codepoints[text_id], np.cumsum(coverage_deltas[:-1]) > 0


def _slice_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[list[pa.Array]]:
    """Split batches into slices based on the byte size of their two leading text columns."""
    for columns in batches:
        sizes = pc.add(*map(pc.binary_length, columns[:2])).to_numpy()
        for row_slice in portions(sizes, _BYTES_PER_SLICE):
            yield [column[row_slice] for column in columns]


def common_passages(text: Column | str, other: Column | str, length: int) -> Column:
    """Return the maximal matched spans of `text` as an array of (start_position, n_chars, passage)."""

    def extract_spans(codepoints: np.ndarray, mask: np.ndarray) -> list[tuple]:
        bounds = (
            np.flatnonzero(np.diff(mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        return [
            (start, end - start, codepoints[start:end].tobytes().decode("utf-32-le"))
            for start, end in bounds
        ]

    def find_passages(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        span_type = pa.struct(
            {
                "start_position": pa.int32(),
                "n_chars": pa.int32(),
                "passage": pa.string(),
            }
        )
        for texts, others in _slice_batches(batches):
            yield pa.array(
                [
                    extract_spans(*match)
                    for match in _iter_match_masks(texts, others, length)
                ],
                pa.list_(span_type),
            )

    return arrow_udf(
        find_passages, "array<struct<start_position:int,n_chars:int,passage:string>>"
    )(text, other)


def matched_chars_per_line(
    text: Column | str, other: Column | str, chars_per_line: Column | str, length: int
) -> Column:
    """Count matched non-space characters per raw line, given each line's non-space count in `text`."""

    def count_per_line(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, others, line_lengths in _slice_batches(batches):
            masks = [
                mask[codepoints != ord(" ")]
                for codepoints, mask in _iter_match_masks(texts, others, length)
            ]
            prefix_sums = np.cumsum(np.concatenate([[False], *masks]), dtype=np.int32)
            counts = np.diff(
                prefix_sums[np.append(0, np.cumsum(line_lengths.flatten().to_numpy()))]
            )
            yield pa.ListArray.from_arrays(
                pc.subtract(line_lengths.offsets, line_lengths.offsets[0]), counts
            )

    return arrow_udf(count_per_line, "array<int>")(text, other, chars_per_line)
