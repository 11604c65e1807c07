"""Jaccard similarity search within a single task, using DivideSkip (Li, Lu and Lu, 2008).

Two sets are similar only if they share at least T shingles, so a match must appear in at least T
of the query's posting lists. The short lists are merged with a heap, skipping ids that cannot reach
the required count, and only the remaining candidates are looked up in the long lists.
"""

import heapq
import math
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction

import numpy as np

from clicksieve.llm.arrays import (
    sizes_to_offsets,
    is_among,
    concat_ranges,
    offsets_to_row_indices,
    run_start_mask,
)

# The cost of a binary search relative to a heap step, as measured in the paper.
_PROBE_COST = 0.0085

# Maps a set id to the first id at or after it that still needs to be compared.
Seek = Callable[[int], int]


def merge_skip(
    postings: Sequence[int],
    list_ranges: Sequence[tuple[int, int]],
    min_count: int,
    seek: Seek,
) -> Iterator[tuple[int, int]]:
    """Yield (id, count) for the ids in at least `min_count` posting lists, in ascending order.

    Each entry of `list_ranges` delimits one sorted, non-empty list in `postings`.
    """
    heap = [(postings[start], start, stop) for start, stop in list_ranges]
    heapq.heapify(heap)
    while len(heap) >= min_count:
        top, popped = heap[0][0], []
        while heap and heap[0][0] == top:
            popped.append(heapq.heappop(heap))
        if len(popped) >= min_count:
            if seek(top) == top:
                yield top, len(popped)
            target = seek(top + 1)
        else:
            # No id below the head of the `min_count`-th list can appear in enough lists.
            popped += [heapq.heappop(heap) for _ in range(min_count - 1 - len(popped))]
            target = seek(heap[0][0])
        for _, start, stop in popped:
            if (start := bisect_left(postings, target, start, stop)) < stop:
                heapq.heappush(heap, (postings[start], start, stop))


class InvertedIndex:
    """An inverted index over non-empty sets, with set ids assigned in descending size order."""

    def __init__(self, shingles: np.ndarray, offsets: np.ndarray, threshold: Fraction):
        self._part, self._whole = threshold.as_integer_ratio()
        self._rows = np.argsort(-np.diff(offsets), kind="stable")
        sizes = np.diff(offsets)[self._rows]
        shingles = shingles[concat_ranges(offsets[self._rows], sizes)]
        self._sizes = sizes.tolist()
        self._bounds = sizes_to_offsets(sizes)
        # Length filter: for each set, the first id that is not too large to be similar to it.
        self._first_partners = np.searchsorted(
            -sizes * self._part, -sizes * self._whole
        ).tolist()

        order = np.argsort(shingles, kind="stable")
        is_list_start = run_start_mask(shingles[order])
        self._postings = offsets_to_row_indices(self._bounds)[order]
        self._list_starts = np.flatnonzero(is_list_start)[np.cumsum(is_list_start) - 1]
        self._keys = self._list_starts * len(sizes) + self._postings
        self._own_postings = np.empty_like(order)
        self._own_postings[order] = np.arange(len(order))

    def links(self) -> Iterator[tuple[int, int, float]]:
        """Yield each similar pair once, as two row indices and their Jaccard similarity."""
        for query in range(len(self._sizes)):
            for match_id, similarity in self._partners(query, lambda set_id: set_id):
                yield self._rows[query], self._rows[match_id], similarity

    def components(self) -> np.ndarray:
        """Return each row's connected component label in the similarity graph.

        The merge skips sets already connected to the query, so near-duplicates take linear time.
        """
        labels = np.arange(len(self._sizes))

        def skip_connected(set_id: int) -> int:
            if set_id >= query or labels[set_id] != labels[query]:
                return set_id
            return set_id + int(
                np.append(labels[set_id:query] != labels[query], True).argmax()
            )

        for query in range(len(labels)):
            for match_id, _ in self._partners(query, skip_connected):
                labels[labels == labels[query]] = labels[match_id]
        return labels[np.argsort(self._rows)]

    def _partners(self, query: int, seek: Seek) -> Iterator[tuple[int, float]]:
        """Yield (id, similarity) for each similar set with an id lower than `query`."""
        stops = self._own_postings[self._bounds[query] : self._bounds[query + 1]]
        lengths = stops - self._list_starts[stops]
        min_id = self._first_partners[query]
        num_non_empty = np.count_nonzero(lengths)
        min_count = self._overlap_needed(query, query - 1)
        if min_id == query or num_non_empty < min_count:
            return
        stops = stops[np.argsort(-lengths)[:num_non_empty]]
        starts = self._list_starts[stops]
        num_long = min(
            min_count - 1, int(min_count / (_PROBE_COST * math.log2(lengths.max()) + 1))
        )
        long_keys = np.sort(starts[:num_long]) * len(self._sizes)
        short_lists = list(zip(starts[num_long:].tolist(), stops[num_long:].tolist()))
        for set_id, overlap in merge_skip(
            memoryview(self._postings),
            short_lists,
            min_count - num_long,
            lambda i: seek(max(i, min_id)),
        ):
            required_overlap = self._overlap_needed(query, set_id)
            if overlap + num_long >= required_overlap:
                overlap += np.count_nonzero(is_among(long_keys + set_id, self._keys))
                if overlap >= required_overlap:
                    yield set_id, overlap / (
                        self._sizes[query] + self._sizes[set_id] - overlap
                    )

    def _overlap_needed(self, left_id: int, right_id: int) -> int:
        total_size = self._sizes[left_id] + self._sizes[right_id]
        return -(-total_size * self._part // (self._part + self._whole))
