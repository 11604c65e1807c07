"""Suffix arrays, longest-previous-factor arrays and minimizers over task-local byte buffers."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from clicksieve.llm.arrays import splitmix64
from clicksieve.llm.words import MULTIPLIER, uint64_windows

# Maximum substrings per `minimizers` call. Their positions are packed into the hashes' low bits.
MAX_STRINGS = 2**16


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, prefix_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at `starts` by their first `prefix_length` bytes; none may be shorter.

    Returns the suffix array, as indices into `starts`, and the LCP array: the length of each
    suffix's longest common prefix with the previous one, capped at `prefix_length`.
    """
    prefixes = sliding_window_view(data, prefix_length)[starts]
    order = np.argsort(prefixes.view(f"S{prefix_length}").ravel(), kind="stable")
    prefixes = prefixes[order]
    mismatches = np.ones((len(order), prefix_length + 1), bool)
    np.not_equal(prefixes[1:], prefixes[:-1], out=mismatches[1:, :prefix_length])
    return order, mismatches.argmax(axis=1)


def longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray, min_length: int = 1
) -> np.ndarray:
    """Return the length of each suffix's longest match at an earlier position, in suffix order.

    That match is with the nearest smaller position before or after it in suffix order
    (Crochemore and Ilie, 2008). Matches shorter than `min_length` are pruned and reported as 0.
    """
    before = _match_with_previous_smaller(positions, lcp, min_length)
    after = _match_with_previous_smaller(
        positions[::-1], np.roll(lcp, -1)[::-1], min_length
    )
    return np.maximum(before, after[::-1])


def minimizers(
    data: np.ndarray, length: int, gram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find the minimizer of each substring of `length` bytes.

    The minimizer is the leftmost n-gram of `gram_size` bytes with the smallest hash. Returns its
    position for each substring, and the hash of the n-gram at every position. Identical substrings
    have their minimizer at the same offset, and adjacent substrings usually share one.
    """
    width = min(gram_size, 8)
    hashes = splitmix64(
        uint64_windows(data)[: len(data) - width + 1] << (64 - 8 * width)
    )
    while step := min(width, gram_size - width):
        hashes = hashes[:-step] * pow(MULTIPLIER, step, 2**64) + hashes[step:]
        width += step

    position_mask = np.uint64(2 ** (MAX_STRINGS + length).bit_length() - 1)
    minima = (hashes & ~position_mask) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while step := min(width, length - gram_size + 1 - width):
        minima = np.minimum(minima[:-step], minima[step:])
        width += step
    return (minima & position_mask).view(np.int64), hashes


def _match_with_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Compute each suffix's minimum LCP back to the previous smaller position by pointer jumping."""
    previous = np.arange(len(positions)) - 1
    match_lengths = lcp.copy()
    active = np.flatnonzero(match_lengths >= min_length)
    while len(active := active[positions[previous[active]] > positions[active]]):
        skipped = previous[active]
        match_lengths[active] = np.minimum(
            match_lengths[active], match_lengths[skipped]
        )
        previous[active] = previous[skipped]
        active = active[match_lengths[active] >= min_length]
    return np.where(match_lengths >= min_length, match_lengths, 0)
