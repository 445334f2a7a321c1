"""Plan sequence packing using only the histogram of piece lengths (Krell et al., 2021).

A pattern is a combination of up to three piece lengths that fills a sequence exactly. Non-negative
least squares finds the pattern counts that best match the histogram. The counts are rounded, and the
remaining pieces are packed with best-fit decreasing. The cost does not grow with corpus size.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping

import numpy as np

# Each entry is (piece lengths in a sequence, number of such sequences).
Plan = list[tuple[tuple[int, ...], int]]

# Patterns use only the most frequent lengths. This limit gives at most about 500,000 patterns.
_PATTERN_LENGTHS = 2048

_PRICING_PASSES = 24
_DESCENT_STEPS = 100


def find_exact_patterns(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Find triples of the sorted `lengths` that sum to `capacity`.

    Returns one column of three indexes per triple. A length of 0 marks an unused slot.
    """
    patterns = []
    for first, shortest in enumerate(lengths):
        second = first + np.flatnonzero(shortest + 2 * lengths[first:] <= capacity)
        remainder = capacity - shortest - lengths[second]
        third = np.minimum(np.searchsorted(lengths, remainder), len(lengths) - 1)
        patterns.append(
            np.stack([np.full_like(second, first), second, third])[
                :, lengths[third] == remainder
            ]
        )
    return np.ascontiguousarray(np.hstack(patterns))


def _count_used_pieces(
    patterns: np.ndarray, pattern_counts: np.ndarray, num_lengths: int
) -> np.ndarray:
    return sum(
        np.bincount(length_idx, pattern_counts, num_lengths) for length_idx in patterns
    )


def _run_gradient_descent(
    patterns: np.ndarray,
    pattern_counts: np.ndarray,
    piece_counts: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Run accelerated projected gradient descent, scaling each pattern's step by a curvature bound."""
    curvature = (
        weights
        * _count_used_pieces(patterns, np.ones(len(pattern_counts)), len(piece_counts))
    )[patterns].sum(axis=0)
    lookahead = pattern_counts
    for step in range(_DESCENT_STEPS):
        residual = weights * (
            piece_counts - _count_used_pieces(patterns, lookahead, len(piece_counts))
        )
        previous = pattern_counts
        pattern_counts = np.maximum(
            lookahead + residual[patterns].sum(axis=0) / curvature, 0
        )
        lookahead = pattern_counts + step / (step + 3) * (pattern_counts - previous)
    return pattern_counts


def fit_pattern_counts(
    patterns: np.ndarray, piece_counts: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit pattern counts to `piece_counts` by weighted non-negative least squares.

    Uses an active-set method: each pass adds the highest-gain pattern for every length, then runs
    gradient descent on the active set. The solution is sparse, so little is lost in rounding.
    """
    pattern_counts = np.zeros(patterns.shape[1])
    active = np.empty(0, np.int64)
    tie_breakers = 1 + np.random.default_rng(0).random(len(pattern_counts)) / 2
    for _ in range(_PRICING_PASSES):
        residual = weights * (
            piece_counts
            - _count_used_pieces(
                patterns[:, active], pattern_counts[active], len(piece_counts)
            )
        )
        gains = residual[patterns].sum(axis=0) * tie_breakers
        if not (gains > 1e-6).any():
            break
        max_gains = np.full(len(piece_counts), 1e-6)
        for length_idx in patterns:
            np.maximum.at(max_gains, length_idx, gains)
        active = np.flatnonzero(
            (pattern_counts > 0) | (gains >= max_gains[patterns]).any(axis=0)
        )
        pattern_counts[active] = _run_gradient_descent(
            patterns.take(active, axis=1), pattern_counts[active], piece_counts, weights
        )
    return pattern_counts


def best_fit_decreasing(histogram: Mapping[int, int], capacity: int) -> Plan:
    """Pack each piece, longest first, into the fullest sequence with room, batching identical sequences."""
    bins: list[tuple[int, tuple[int, ...], int]] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            idx = bisect_left(bins, (length,))
            free_space, lengths, num_sequences = (
                bins.pop(idx) if idx < len(bins) else (capacity, (), remaining)
            )
            pieces_per_sequence = min(free_space // length, remaining)
            num_filled = min(num_sequences, remaining // pieces_per_sequence)
            insort(
                bins,
                (
                    free_space - pieces_per_sequence * length,
                    lengths + (length,) * pieces_per_sequence,
                    num_filled,
                ),
            )
            if lengths and num_filled < num_sequences:
                insort(bins, (free_space, lengths, num_sequences - num_filled))
            remaining -= pieces_per_sequence * num_filled
    return [(lengths, num_sequences) for _, lengths, num_sequences in bins]


def plan_packing(histogram: Mapping[int, int], capacity: int) -> Plan:
    """Build a plan that packs exactly the pieces in a histogram of lengths from 1 to `capacity`."""
    remaining = Counter(dict(sorted(histogram.items())))
    lengths = np.array(
        [0, *sorted(length for length, _ in remaining.most_common(_PATTERN_LENGTHS))]
    )
    patterns = find_exact_patterns(lengths, capacity)
    # Weight residuals by length, because short leftover pieces are easy to pack.
    pattern_counts = fit_pattern_counts(
        patterns,
        np.array([remaining[length] for length in lengths], float),
        lengths / capacity,
    )

    plan = Counter()
    floor_counts = np.floor(pattern_counts)
    round_up_idx = np.flatnonzero(pattern_counts - floor_counts >= 0.5)
    candidates = [(idx, int(floor_counts[idx])) for idx in np.flatnonzero(floor_counts)]
    candidates += [
        (idx, 1)
        for idx in round_up_idx[
            np.argsort((floor_counts - pattern_counts)[round_up_idx], kind="stable")
        ]
    ]
    for idx, target_count in candidates:
        pattern = tuple(
            length for length in lengths[patterns[::-1, idx]].tolist() if length
        )
        num_sequences = min(
            target_count,
            *(remaining[length] // pattern.count(length) for length in pattern)
        )
        plan[pattern] += num_sequences
        for length in pattern:
            remaining[length] -= num_sequences
    return [*(+plan).items(), *best_fit_decreasing(+remaining, capacity)]
