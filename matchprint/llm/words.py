"""Vectorised word tokenisation and n-gram hashing for batches of texts."""

from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import xxhash

# Bases for two independent polynomial hashes. Both must be odd to be invertible modulo 2**64.
HASH_BASE = 0x9E3779B97F4A7C15
SECONDARY_HASH_BASE = 0xD6E8FEB86659FD93

_SPACE = ord(" ")
_LANE = 8
_LANE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(_LANE + 1)], np.uint64)
_LONG_WORD = 4 * _LANE


@dataclass(frozen=True)
class WordRule:
    """Tokenisation settings: split on the ASCII `separators` and, if `lower` is set, lowercase A-Z."""

    separators: bytes = b" \t\n\v\f\r"
    lower: bool = False

    @cached_property
    def translation(self) -> bytes:
        """The byte translation table that maps separators to spaces and optionally lowercases."""
        table = bytes(
            _SPACE if byte in self.separators else byte for byte in range(256)
        )
        return table.lower() if self.lower else table


WHITESPACE_DELIMITED = WordRule()
WHITESPACE_DELIMITED_LOWER = WordRule(lower=True)
ALPHANUMERIC_LOWER = WordRule(
    bytes(byte for byte in range(128) if not chr(byte).isalnum()), lower=True
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection where each input bit affects all output bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def utf8_texts(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes, treating nulls as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum `values` over each segment between consecutive `bounds`."""
    return np.diff(np.append(0, np.cumsum(values))[bounds])


@lru_cache(maxsize=8)
def _powers(base: int, bits: int) -> np.ndarray:
    return np.cumprod(np.full(1 << bits, base, np.uint64))


class Words:
    """A tokenised batch of texts. Text `t` spans the batch-wide word indices `bounds[t]:bounds[t + 1]`.

    `starts` and `ends` are the words' byte offsets in `data`, where text `t` begins at `origins[t]`.
    """

    def __init__(
        self, texts: list[bytes], rule: WordRule = WHITESPACE_DELIMITED
    ) -> None:
        self.data = b" ".join([b"", *texts, b" " * _LANE]).translate(rule.translation)
        is_word_byte = np.frombuffer(self.data, np.uint8) != _SPACE
        word_boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts = word_boundaries[::2]
        self.ends = word_boundaries[1::2]
        self.origins = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self.bounds = np.searchsorted(self.starts, self.origins)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def text_no(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def position(self) -> np.ndarray:
        """The zero-based position of each word within its text."""
        return np.arange(len(self)) - np.repeat(self.bounds[:-1], self.counts)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self))

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed eight bytes at a time."""
        lanes = np.ndarray(len(self.data) - _LANE + 1, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        first_lanes = lanes[self.starts] & _LANE_MASKS[np.minimum(lengths, _LANE)]
        hashes = mix64(first_lanes + lengths.astype(np.uint64) * np.uint64(HASH_BASE))
        pending = np.flatnonzero(lengths > _LANE)
        for offset in range(_LANE, _LONG_WORD, _LANE):
            remaining_bytes = lengths[pending] - offset
            lane = (
                lanes[self.starts[pending] + offset]
                & _LANE_MASKS[np.minimum(remaining_bytes, _LANE)]
            )
            hashes[pending] = mix64(hashes[pending] ^ lane)
            pending = pending[remaining_bytes > _LANE]
        for index in pending:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[index] : self.ends[index]]
            )
        return hashes

    def run_hashes(
        self, start_indices: np.ndarray, width: np.ndarray | int, base: int = HASH_BASE
    ) -> np.ndarray:
        """Return Rabin-Karp hashes of the n-grams of `width` words that begin at `start_indices`.

        Each hash is a difference of two polynomial prefix sums, so its cost is independent of `width`.
        """
        size = len(self)
        prefix_sums = np.zeros(size + 1, np.uint64)
        np.cumsum(
            self.hashes * _powers(base, size.bit_length())[:size], out=prefix_sums[1:]
        )
        inverse_powers = _powers(pow(base, -1, 1 << 64), size.bit_length())
        return (
            prefix_sums[start_indices + width] - prefix_sums[start_indices]
        ) * inverse_powers[start_indices]

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of `width` words that fits within a single text."""
        return np.flatnonzero(self.remaining >= width)
