"""Per-task operations on shards, which are inverted indexes over a bounded number of token sets.

A shard stores its sorted distinct tokens in `terms`, each term's document frequency in `holders`,
and the posting lists of set indices, concatenated in term order, in `postings`.
"""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from matchprint.functions.packed import Arrays, portions

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Set indices and document frequencies are stored in 16 bits.
MAX_SETS = (1 << 16) - 1

_FILTER_BITS = 24
_LOOKUPS_PER_CHUNK = 1 << 17
_TABLE_CELLS = 1 << 25

# A candidate must match 1 / _EVIDENCE_RATIO of the required tokens to pass the prefix filter.
_EVIDENCE_RATIO = 8


def build_inverted_index(token_sets: pa.ListArray) -> Arrays:
    """Build a shard from the given token sets."""
    tokens = token_sets.flatten().to_numpy().astype(np.int64, copy=False)
    set_ids = np.repeat(
        np.arange(len(token_sets), dtype=np.uint16),
        token_sets.value_lengths().to_numpy(),
    )
    terms, doc_freqs = np.unique(tokens, return_counts=True)
    return {
        "terms": terms,
        "holders": doc_freqs.astype(np.uint16),
        "postings": set_ids[np.argsort(tokens)],
    }


def _bloom_bit_positions(terms: np.ndarray) -> np.ndarray:
    return (
        terms.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> (64 - _FILTER_BITS)
    ).astype(np.int32)


def build_term_filter(shard: Arrays) -> np.ndarray:
    """Build a Bloom filter over a shard's terms, setting one bit per term."""
    bits = np.zeros(1 << _FILTER_BITS, bool)
    bits[_bloom_bit_positions(shard["terms"])] = True
    return np.packbits(bits, bitorder="little")


def check_bloom_filters(
    probes: Arrays, min_overlap: np.ndarray, filters: Iterable[np.ndarray]
) -> np.ndarray:
    """Return whether at least `min_overlap` tokens pass, per probe and filter. No probe may be empty."""
    bits = np.repeat(_bloom_bit_positions(probes["terms"]), probes["holders"])
    bits = bits[np.argsort(probes["postings"], kind="stable")]
    sizes = np.bincount(probes["postings"])
    starts = np.cumsum(sizes) - sizes
    byte_offsets = (bits >> 3).astype(np.intp)
    masks = np.uint8(1 << (bits & 7))
    hit_counts = (
        np.add.reduceat(bloom.take(byte_offsets) & masks > 0, starts, dtype=np.int32)
        for bloom in filters
    )
    return np.column_stack([count >= min_overlap for count in hit_counts])


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def _find_candidate_terms(
    probes: Arrays, min_overlap: np.ndarray, shard: Arrays
) -> tuple[np.ndarray, np.ndarray]:
    """Return (probe index, shard term index) for probes with at least `min_overlap` terms in the shard.

    Results are sorted by probe, then by descending document frequency.
    """
    term_ids = np.minimum(
        np.searchsorted(shard["terms"], probes["terms"]), len(shard["terms"]) - 1
    )
    in_shard = shard["terms"][term_ids] == probes["terms"]
    probe_ids = probes["postings"][np.repeat(in_shard, probes["holders"])]
    is_candidate = (np.bincount(probe_ids, minlength=len(min_overlap)) >= min_overlap)[
        probe_ids
    ]
    term_ids = np.repeat(
        term_ids[in_shard].astype(np.int32), probes["holders"][in_shard]
    )[is_candidate]
    keys = (
        probe_ids[is_candidate].astype(np.uint64) << 16 | ~shard["holders"][term_ids]
    ) << 32 | term_ids.view(np.uint32)
    keys.sort()
    return (keys >> 48).astype(np.uint32), keys.astype(np.uint32)


def matches(
    probes: Arrays, min_overlap: np.ndarray, shard: Arrays
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield chunks of (probe index, set index, shared token count) for pairs that reach `min_overlap`.

    Only the posting lists of a probe's prefix and rare terms are scanned. The shard's most frequent
    terms are stored in a lookup table, which is used to complete the candidates' overlap counts.
    """
    probe_ids, term_ids = _find_candidate_terms(probes, min_overlap, shard)
    if not len(probe_ids):
        return
    doc_freqs = shard["holders"].astype(np.int32)
    postings = shard["postings"]
    offsets = np.cumsum(doc_freqs) - doc_freqs
    n_sets = int(postings.max()) + 1
    probe_sizes = np.bincount(probe_ids, minlength=len(min_overlap))
    probe_starts = np.cumsum(probe_sizes) - probe_sizes
    suffix_lengths = min_overlap - -(-min_overlap // _EVIDENCE_RATIO)
    in_suffix = np.arange(len(probe_ids)) < (probe_starts + suffix_lengths)[probe_ids]

    top_terms = np.flatnonzero(np.bincount(term_ids[in_suffix]))
    top_terms = top_terms[
        np.argsort(-doc_freqs[top_terms], kind="stable")[: _TABLE_CELLS // n_sets]
    ]
    table = np.zeros((n_sets, len(top_terms)), bool)
    term_to_col = np.full(len(doc_freqs), -1, np.int32)
    term_to_col[top_terms] = np.arange(len(top_terms))
    for terms in (
        top_terms[chunk] for chunk in portions(doc_freqs[top_terms], _LOOKUPS_PER_CHUNK)
    ):
        table[
            postings[_concat_ranges(offsets[terms], doc_freqs[terms])],
            term_to_col[terms].repeat(doc_freqs[terms]),
        ] = True

    # The table and probes use the same term order, so a probe's table lookups are its leading terms.
    columns = term_to_col[term_ids]
    use_lookup = in_suffix & (columns >= 0)
    lookup_counts = np.bincount(probe_ids[use_lookup], minlength=len(min_overlap))
    scan_lengths = np.where(use_lookup, 0, doc_freqs[term_ids])
    for group in portions(np.bincount(probe_ids, scan_lengths), _LOOKUPS_PER_CHUNK):
        span = slice(
            probe_starts[group.start],
            probe_starts[group.start] + probe_sizes[group].sum(),
        )
        hits = postings[_concat_ranges(offsets[term_ids[span]], scan_lengths[span])]
        pair_keys, counts = np.unique(
            np.repeat(probe_ids[span] << 16, scan_lengths[span]) | hits,
            return_counts=True,
        )
        is_candidate = (
            counts + lookup_counts[pair_keys >> 16] >= min_overlap[pair_keys >> 16]
        )
        pair_keys = pair_keys[is_candidate].astype(np.int64)
        counts = counts[is_candidate]
        for chunk in portions(lookup_counts[pair_keys >> 16] + 1, _LOOKUPS_PER_CHUNK):
            probe_idx = pair_keys[chunk] >> 16
            set_idx = pair_keys[chunk] & MAX_SETS
            n_lookups = lookup_counts[probe_idx]
            is_hit = table.take(
                np.repeat(set_idx * len(top_terms), n_lookups)
                + columns[_concat_ranges(probe_starts[probe_idx], n_lookups)]
            )
            overlap = counts[chunk] + np.diff(
                np.append(0, np.cumsum(is_hit))[np.cumsum(n_lookups)], prepend=0
            )
            if (is_match := overlap >= min_overlap[probe_idx]).any():
                yield probe_idx[is_match], set_idx[is_match], overlap[is_match]


def filter_by_evidence(
    match_chunks: Iterable[tuple[np.ndarray, ...]],
    rare_tokens: pa.ListArray,
    min_hits: np.ndarray,
    shard: Arrays,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Filter a shard's `matches` to sets containing at least `min_hits` of the probe's `rare_tokens`."""
    valid_keys = [
        probe_idx << 16 | set_idx
        for probe_idx, set_idx, _ in matches(
            build_inverted_index(rare_tokens), min_hits, shard
        )
    ]
    valid_keys = np.concatenate([*valid_keys, [np.iinfo(np.int64).max]])
    for probe_idx, set_idx, overlap in match_chunks:
        pair_keys = probe_idx << 16 | set_idx
        if (
            is_valid := (min_hits[probe_idx] == 0)
            | (valid_keys[np.searchsorted(valid_keys, pair_keys)] == pair_keys)
        ).any():
            yield probe_idx[is_valid], set_idx[is_valid], overlap[is_valid]
