"""The inner loop of winnowing, vectorized over an Arrow batch of texts.

This is the only step with a per-character cost. Spark array expressions take about four times as
long, and a window function would need one row per character.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Murmur3 (x86, 32 bits): Spark's seed, the block constants and the final mixing constants.
SEED = 42
_C1, _C2, _C3 = 0xCC9E2D51, 0x1B873593, 0xE6546B64
_MIX1, _MIX2 = 0x85EBCA6B, 0xC2B2AE35


class Grams(NamedTuple):
    """All n-grams in a batch, in text order. Each field has one element per n-gram."""

    text_no: np.ndarray
    position: np.ndarray
    following: np.ndarray
    first_byte: np.ndarray
    n_bytes: np.ndarray


def utf8_bytes(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated UTF-8 bytes and their boundary offsets."""
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def extract_ngrams(data: np.ndarray, bounds: np.ndarray, k: int) -> Grams:
    """Extract all n-grams of `k` code points. A shorter, non-empty text yields a single n-gram."""
    char_starts = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    char_bounds = np.searchsorted(char_starts, bounds)
    lengths = np.diff(char_bounds)
    counts = np.maximum(lengths - k + 1, np.minimum(lengths, 1))
    position = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    first_char = np.repeat(char_bounds[:-1], counts) + position
    first_byte = char_starts[first_char]
    return Grams(
        text_no=np.repeat(np.arange(len(counts)), counts),
        position=position.astype(np.int32),
        following=(np.repeat(counts - 1, counts) - position).astype(np.int32),
        first_byte=first_byte,
        n_bytes=char_starts[first_char + np.repeat(np.minimum(lengths, k), counts)]
        - first_byte,
    )


def _rotate_left(words: np.ndarray, bits: int) -> np.ndarray:
    return words << bits | words >> (32 - bits)


def murmur3(data: np.ndarray, grams: Grams, seed: int) -> np.ndarray:
    """Hash each n-gram. As in Spark, each byte after the last full word is mixed as a signed block."""
    padded = np.append(data, np.zeros(4, np.uint8))
    words = np.ndarray(len(data), "<u4", padded, strides=1)
    words, tails = (
        _rotate_left(b * _C1, 15) * _C2
        for b in (words, data.view(np.int8).astype(np.uint32))
    )
    hashes = np.empty(len(grams.n_bytes), np.uint32)
    for length in np.flatnonzero(np.bincount(grams.n_bytes)).tolist():
        indices = np.flatnonzero(grams.n_bytes == length)
        starts = grams.first_byte[indices]
        state = np.uint32(seed)
        aligned_length = length - length % 4
        for offset in [*range(0, aligned_length, 4), *range(aligned_length, length)]:
            blocks = words if offset < aligned_length else tails
            state = _rotate_left(state ^ blocks[offset:][starts], 13) * 5 + _C3
        state ^= length
        state = (state ^ state >> 16) * _MIX1
        state = (state ^ state >> 13) * _MIX2
        hashes[indices] = state ^ state >> 16
    return hashes.view(np.int32)


def sliding_window_argmin(hashes: np.ndarray, grams: Grams, w: int) -> np.ndarray:
    """Return the index of the rightmost minimum in the window starting at each n-gram, in log2(w) passes."""
    minima = hashes.copy()
    min_offsets = np.zeros(len(hashes), np.int32)
    width = 1
    while width < w:
        step = min(width, w - width)
        left = slice(None, -step)
        right = slice(step, None)
        use_right = (minima[right] <= minima[left]) & (grams.following[left] >= step)
        minima[left] += use_right * (minima[right] - minima[left])
        min_offsets[left] += use_right * (min_offsets[right] + step - min_offsets[left])
        width += step
    return np.arange(len(hashes)) + min_offsets


def select_fingerprint_indices(hashes: np.ndarray, grams: Grams, w: int) -> np.ndarray:
    """Return the distinct argmin indices of all full windows and of each short text's single partial window."""
    min_indices = sliding_window_argmin(hashes, grams, w)[
        (grams.following >= w - 1) | (grams.position == 0)
    ]
    return min_indices[np.diff(min_indices, prepend=-1) > 0]
