"""Winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003) as column functions.

Each text is split into overlapping k-grams of `k` code points, and the minimum hash is selected from
every window of `w` consecutive k-grams (the rightmost on ties). Texts with a common substring of
`k + w - 1` characters are guaranteed to share a fingerprint. Rows are processed independently, so
fingerprinting a corpus requires no shuffle and also works on streaming DataFrames.
"""

import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    concat,
    flatten,
    greatest,
    least,
    lit,
    sequence,
    transform,
)

from matchprint.functions import winnow_batch
from matchprint.functions.packed import portions
from matchprint.functions.winnow_batch import SEED, Grams, murmur3

# Pickle both modules by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(winnow_batch)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A flattened array column: the text index and the value of each element.
Elements = tuple[np.ndarray, pa.Array]

# Process texts and yield their much larger results in slices that fit in the CPU cache.
# A text is never split across slices.
_BYTES_PER_SLICE = 1 << 16

# Offset between the tokens for consecutive occurrences of the same hash.
_OCCURRENCE_STEP = 1 << 32


@dataclass(frozen=True)
class Winnowing:
    """A fingerprinting scheme: k-gram length, window size and hash width. Null text is treated as empty.

    The 32-bit hash matches Spark's built-in `hash`. Use 64 bits for corpora with billions of distinct
    k-grams, where 32-bit collisions cause false matches between unrelated files.
    """

    k: int = 10
    w: int = 10
    hash_bits: int = 32

    def __post_init__(self) -> None:
        if self.k < 1 or self.w < 1 or self.hash_bits not in (32, 64):
            raise ValueError("k and w must be positive, and hash_bits 32 or 64")

    @property
    def settings(self) -> dict:
        """The metadata to store with fingerprints so that new ones can be compared against them."""
        return {
            "gram_length": self.k,
            "window_size": self.w,
            "hash": f"murmur3, {self.hash_bits} bits",
        }

    @property
    def guaranteed_match(self) -> int:
        """The minimum common substring length that guarantees a shared fingerprint."""
        return self.k + self.w - 1

    @property
    def density(self) -> float:
        """The expected fraction of k-grams selected as fingerprints."""
        return 2 / (self.w + 1)

    def gram_count(self, text: Column | str) -> Column:
        """Count the k-grams in a text: zero if it is empty, one if it is shorter than `k`."""
        length = F.length(text)
        return greatest(length - (self.k - 1), least(length, lit(1)))

    def window_minima(self, text: Column | str) -> Column:
        """Return an array of (window_position, min_hash, min_position), including partial trailing windows."""

        def build_elements(data: np.ndarray, grams: Grams) -> Elements:
            hashes = self._hash(data, grams)
            min_indices = winnow_batch.sliding_window_argmin(hashes, grams, self.w)
            return grams.text_no, _to_struct_array(
                window_position=grams.position,
                min_hash=hashes[min_indices],
                min_position=grams.position[min_indices],
            )

        return self._per_text(
            text,
            build_elements,
            "struct<window_position:int,min_hash:{},min_position:int>",
        )

    def fingerprints(self, text: Column | str, with_grams: bool = False) -> Column:
        """Return an array of (gram_hash, position, repeat_no), plus `k_gram` if `with_grams` is set.

        `repeat_no` is the zero-based occurrence index of the hash among the text's fingerprints.
        """

        def build_elements(data: np.ndarray, grams: Grams) -> Elements:
            selected, hashes, repeat_nos = self._pick(self._hash(data, grams), grams)
            fields = {
                "gram_hash": hashes,
                "position": grams.position[selected],
                "repeat_no": repeat_nos,
            }
            if with_grams:
                raw = data.tobytes()
                spans = zip(
                    grams.first_byte[selected].tolist(),
                    grams.n_bytes[selected].tolist(),
                )
                fields["k_gram"] = pa.array(
                    [raw[start : start + size] for start, size in spans], pa.string()
                )
            return grams.text_no[selected], _to_struct_array(**fields)

        k_gram = ",k_gram:string" if with_grams else ""
        return self._per_text(
            text,
            build_elements,
            f"struct<gram_hash:{{}},position:int,repeat_no:int{k_gram}>",
        )

    def hash_counts(self, text: Column | str) -> Column:
        """Return an array of (gram_hash, occurrences, first_position), one per distinct fingerprint hash."""

        def build_elements(data: np.ndarray, grams: Grams) -> Elements:
            selected, hashes, repeat_nos = self._pick(self._hash(data, grams), grams)
            first_indices = np.flatnonzero(repeat_nos == 0)
            return grams.text_no[selected[first_indices]], _to_struct_array(
                gram_hash=hashes[first_indices],
                occurrences=np.diff(first_indices, append=len(selected)),
                first_position=grams.position[selected[first_indices]],
            )

        return self._per_text(
            text,
            build_elements,
            "struct<gram_hash:{},occurrences:bigint,first_position:int>",
        )

    def counts_by_window(self, text: Column | str, windows: Sequence[int]) -> Column:
        """Return an array of (gram_hash, w<size>, ...) with the occurrence count for each window size.

        Every size must be at least `w`. The fingerprints for a larger window are a subset of those
        for a smaller one, so the text is hashed once and each element covers all sizes.
        """

        def build_elements(data: np.ndarray, grams: Grams) -> Elements:
            all_hashes = self._hash(data, grams)
            selected, hashes, repeat_nos = self._pick(all_hashes, grams)
            is_first = repeat_nos == 0
            counts = {}
            for w in windows:
                is_retained = np.isin(
                    selected,
                    winnow_batch.select_fingerprint_indices(all_hashes, grams, w),
                )
                counts[f"w{w}"] = np.bincount(
                    np.cumsum(is_first)[is_retained] - 1, minlength=is_first.sum()
                )
            return grams.text_no[selected[is_first]], _to_struct_array(
                gram_hash=hashes[is_first], **counts
            )

        fields = ",".join(f"w{w}:bigint" for w in windows)
        return self._per_text(text, build_elements, f"struct<gram_hash:{{}},{fields}>")

    def tokens(self, text: Column | str) -> Column:
        """Encode the fingerprints as a set of integer tokens, one per occurrence of each hash.

        The size of the intersection of two token sets equals the multiset overlap of the texts'
        fingerprints: the smaller of the two counts, summed over all hashes.
        """

        def build_elements(data: np.ndarray, grams: Grams) -> Elements:
            selected, hashes, repeat_nos = self._pick(self._hash(data, grams), grams)
            return grams.text_no[selected], pa.array(
                hashes + repeat_nos * np.int64(_OCCURRENCE_STEP)
            )

        return self._per_text(text, build_elements, "bigint")

    def _hash(self, data: np.ndarray, grams: Grams) -> np.ndarray:
        hashes = murmur3(data, grams, SEED)
        if self.hash_bits == 32:
            return hashes
        return (hashes.astype(np.int64) << 32) + murmur3(data, grams, SEED + 1)

    def _pick(self, hashes: np.ndarray, grams: Grams) -> tuple[np.ndarray, ...]:
        """Return each fingerprint's k-gram index, hash and repeat number, sorted by text, hash and position."""
        selected = winnow_batch.select_fingerprint_indices(hashes, grams, self.w)
        selected = selected[np.lexsort((hashes[selected], grams.text_no[selected]))]
        hashes = hashes[selected]
        index = np.arange(len(selected), dtype=np.int32)
        is_first = (np.diff(hashes, prepend=0) != 0) | (
            np.diff(grams.text_no[selected], prepend=-1) > 0
        )
        return selected, hashes, index - np.maximum.accumulate(index * is_first)

    def _per_text(
        self, text: Column | str, build_elements: Callable[..., Elements], kind: str
    ) -> Column:
        """Apply `build_elements` in an Arrow UDF that returns one array per text.

        `kind` is the element type as a DDL string, with `{}` as a placeholder for the hash type.
        """

        def winnow(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for row_slice in portions(
                    pc.binary_length(batch).fill_null(0).to_numpy(), _BYTES_PER_SLICE
                ):
                    texts = batch[row_slice].fill_null("").cast(pa.large_string())
                    data, bounds = winnow_batch.utf8_bytes(texts)
                    text_no, values = build_elements(
                        data, winnow_batch.extract_ngrams(data, bounds, self.k)
                    )
                    offsets = np.append(
                        0, np.cumsum(np.bincount(text_no, minlength=len(texts)))
                    )
                    yield pa.ListArray.from_arrays(
                        pa.array(offsets, pa.int32()), values
                    )

        element_type = kind.format("int" if self.hash_bits == 32 else "bigint")
        return arrow_udf(winnow, f"array<{element_type}>")(text)


def _to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def hash_to_tokens(gram_hash: Column, occurrences: Column) -> Column:
    """Expand a hash into an array with one token per occurrence."""
    step = lit(_OCCURRENCE_STEP)
    return sequence(gram_hash.cast("long"), gram_hash + (occurrences - 1) * step, step)


def hash_counts_to_tokens(hash_counts: Column) -> Column:
    """Convert `hash_counts` to the same tokens as `Winnowing.tokens`, in a different order."""
    repeat_tokens = transform(
        F.filter(hash_counts, lambda entry: entry["occurrences"] > 1),
        lambda entry: hash_to_tokens(
            entry["gram_hash"] + _OCCURRENCE_STEP, entry["occurrences"] - 1
        ),
    )
    return concat(
        hash_counts["gram_hash"].cast("array<bigint>"), flatten(repeat_tokens)
    )


def fingerprint_count(hash_counts: str) -> Column:
    """Count each row's fingerprints by summing the occurrences in its `hash_counts` array."""
    return aggregate(
        f"{hash_counts}.occurrences", lit(0).cast("long"), lambda acc, x: acc + x
    )


STANDARD = Winnowing()
