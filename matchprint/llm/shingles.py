"""Word shingling and prefix-filter candidate generation for a Jaccard similarity join.

Shingles are sorted in a global order, rarest first. Two sets with a Jaccard index of at least `t` have
their first common shingle within the leading `1 - t` of each, their *prefix* (Bayardo, Ma and Srikant,
WWW 2007). Documents of similar size that share a prefix shingle form a candidate group (`cell`), and
cells with the same minimum document id are merged into a neighbourhood (`hood`). Any ordering finds
all matching pairs; a good one keeps cells small.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchprint.llm.repeats import Records, find_repeats
from matchprint.llm.tasks import Batches, map_batches, map_rows, slice_text_batches
from matchprint.llm.words import WHITESPACE_DELIMITED_LOWER, Words, mix64, utf8_texts
from matchprint.operators.skew import with_group_totals
from matchprint.sources.scratch import materialize_as_table

# A shingle is packed into an integer: the hash in the low bits, then the inverted length, so that longer
# (rarer) shingles sort first. The frequency level, once known, goes in the high bits.
_HASH_BITS = 53
_LENGTH_BITS = 6
_MAX_FREQUENCY_LEVEL = 15

_BYTES_PER_WORD = 6
_SHINGLES_PER_COUNTER = 32
_MAX_COUNTER_BITS = 24
_COUNTERS_PER_SLICE = 1 << 14


@dataclass(frozen=True)
class Similarity:
    """Match documents whose `shingle_words`-word shingle sets have a Jaccard index of at least `percent`%.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than `shingle_words` yields
    a single shingle of all its words, and a text without words yields none.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingle_words must be positive, and percent from 1 to 100"
            )

    def reach(self, sizes: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Return the maximum size of a matching set, given the rank of the first common shingle."""
        return (sizes - ranks) * (100 + self.percent) // self.percent - sizes

    def band(self, sizes: np.ndarray) -> np.ndarray:
        """Bucket set sizes so that matching sets fall in the same band or in adjacent bands."""
        return (np.log(sizes) / (2 * math.log(101 / self.percent))).astype(np.int64)

    def shingles(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of all shingles, including duplicates, and each text's offsets into it."""
        words = Words(texts, WHITESPACE_DELIMITED_LOWER)
        is_start = words.remaining >= self.shingle_words
        is_start[words.bounds[:-1][words.counts > 0]] = True
        starts = np.flatnonzero(is_start)
        widths = np.minimum(words.remaining[starts], self.shingle_words)
        cum_bytes = np.append(0, np.cumsum(words.ends - words.starts))
        inverted_lengths = np.maximum(
            (1 << _LENGTH_BITS) - (cum_bytes[starts + widths] - cum_bytes[starts]), 0
        )
        hashes = (words.run_hashes(starts, widths) >> 64 - _HASH_BITS).view(np.int64)
        return inverted_lengths << _HASH_BITS | hashes, np.searchsorted(
            starts, words.bounds
        )

    def sets(
        self, texts: list[bytes], frequency_levels: np.ndarray | None = None
    ) -> list[np.ndarray]:
        """Return each text's sorted distinct shingles, rarest first if `frequency_levels` is given."""
        shingles, bounds = self.shingles(texts)
        if frequency_levels is not None:
            levels = frequency_levels[shingles & len(frequency_levels) - 1].astype(
                np.int64
            )
            shingles |= levels << _HASH_BITS + _LENGTH_BITS
        for start, end in pairwise(bounds.tolist()):
            shingles[start:end].sort()
        is_first = np.append(np.diff(shingles, prepend=-1) != 0, True)
        is_first[bounds] = True
        first_indices = np.flatnonzero(is_first[:-1])
        distinct = shingles[first_indices]
        return [
            distinct[start:end]
            for start, end in pairwise(np.searchsorted(first_indices, bounds).tolist())
        ]


def _estimate_frequency_levels(
    texts: DataFrame, similarity: Similarity, shingle_count: int
) -> np.ndarray:
    """Count shingles in at most 16 Mi hashed counters and return each one's log2 level above the median."""
    bits = min((shingle_count // _SHINGLES_PER_COUNTER).bit_length(), _MAX_COUNTER_BITS)
    width = max(1 << bits, _COUNTERS_PER_SLICE)

    def count_shingles(batches: Batches) -> Iterator[Iterable]:
        counters = np.zeros(width, np.uint32)
        for batch in slice_text_batches(batches):
            np.add.at(
                counters,
                similarity.shingles(utf8_texts(batch["text"]))[0] & width - 1,
                np.uint32(1),
            )
        if counters.any():
            slices = counters.reshape(-1, _COUNTERS_PER_SLICE)
            yield np.arange(len(slices)), [
                zstandard.compress(part.tobytes(), 1) for part in slices
            ]

    def compute_levels(rows: Iterator[tuple]) -> Iterator[tuple]:
        for slice_id, parts in groupby(rows, itemgetter(0)):
            total = np.zeros(_COUNTERS_PER_SLICE)
            for _, part in parts:
                total += np.frombuffer(zstandard.decompress(part), np.uint32)
            log_ratios = np.log2(np.maximum(total / (np.median(total) + 1), 1))
            yield slice_id, np.minimum(log_ratios, _MAX_FREQUENCY_LEVEL).astype(
                np.uint8
            ).tobytes()

    partial_counts = map_batches(
        texts.select("text"), count_shingles, "slice long, counters binary"
    )
    partial_counts = partial_counts.repartition("slice").sortWithinPartitions("slice")
    levels = np.zeros((width // _COUNTERS_PER_SLICE, _COUNTERS_PER_SLICE), np.uint8)
    for slice_id, slice_levels in map_rows(
        partial_counts, compute_levels, "slice long, levels binary"
    ).collect():
        levels[slice_id] = np.frombuffer(slice_levels, np.uint8)
    return levels.ravel()


def _collect_duplicate_records(later: Records, first: Records) -> Records:
    return np.hstack(
        [later, first.take(np.unique(first[0], return_index=True)[1], axis=1)]
    )


def find_shared_prefixes(
    texts: DataFrame, similarity: Similarity, corpus_bytes: int
) -> DataFrame:
    """Return (`cell`, `doc_id`, `size`, `rank`, `reach`) for each member of a multi-document cell."""
    shingle_count = corpus_bytes // _BYTES_PER_WORD
    levels_bc = texts.sparkSession.sparkContext.broadcast(
        _estimate_frequency_levels(texts, similarity, shingle_count)
    )
    prefix_percent = 100 - similarity.percent

    def generate_prefix_records(batches: Batches) -> Iterator[tuple]:
        for batch in slice_text_batches(batches):
            sets = similarity.sets(utf8_texts(batch["text"]), levels_bc.value)
            sizes = np.array([len(shingles) for shingles in sets])
            lengths = np.minimum(sizes * prefix_percent // 100 + 1, sizes)
            prefixes = np.concatenate(
                [shingles[:length] for shingles, length in zip(sets, lengths)]
            )
            ranks = np.arange(len(prefixes)) - np.repeat(
                np.cumsum(lengths) - lengths, lengths
            )
            doc_columns = [
                np.repeat(values, lengths)
                for values in (batch["doc_id"].to_numpy(), sizes)
            ]
            bands = similarity.band(doc_columns[1])
            records = np.vstack(
                [
                    mix64(prefixes.view(np.uint64)).view(np.int64) + bands,
                    *doc_columns,
                    ranks,
                ]
            )
            next_band_records = records.compress(
                similarity.band(similarity.reach(*records[2:])) > bands, axis=1
            )
            next_band_records[0] += 1
            records = np.hstack([records, next_band_records])
            yield records[0].view(np.uint64), records

    def with_reach(records: Records) -> list[np.ndarray]:
        return [*records, similarity.reach(*records[2:])]

    estimated_records = shingle_count * (prefix_percent + 1) // 100
    schema = "cell long, doc_id long, size long, rank long, reach long"
    return find_repeats(
        texts,
        generate_prefix_records,
        estimated_records,
        _collect_duplicate_records,
        with_reach,
        schema,
    )


def build_neighbourhoods(prefixes: DataFrame) -> DataFrame:
    """Return (`hood`, `doc_id`, `size`, `rank`) such that any two matching documents share a `hood`.

    A mostly unique document has a small `reach` (maximum match size), so the size filter prunes it from
    the cells of its common passages.
    """
    cell_members = with_group_totals(
        materialize_as_table(prefixes),
        ["cell"],
        salt_by="doc_id",
        having="is_shared",
        is_shared=F.min("doc_id") < F.max("doc_id"),
        hood=F.min("doc_id"),
        smallest=F.min("size"),
        farthest=F.max("reach"),
    )
    return (
        cell_members.where("reach >= smallest AND size <= farthest")
        .groupBy("hood", "doc_id", "size")
        .agg(F.min("rank").alias("rank"))
    )
