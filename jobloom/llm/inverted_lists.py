"""T-occurrence search over a task-local inverted index, using DivideSkip (Li, Lu and Lu, ICDE 2008)."""

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from jobloom.llm.arrays import Ragged, sizes_to_offsets, ranges

# The paper's coefficient for the cost of a binary search probe relative to a heap operation.
PROBE_COST = 0.0085


def merge_skip(
    posting_lists: list[list[int]], min_count: int
) -> Iterator[tuple[int, int]]:
    """Yield (value, count) in ascending order for each value in at least ``min_count`` of the sorted lists.

    When a value misses the threshold, nothing below the ``min_count``-th smallest head can reach it, so skip to that head.
    """
    heap = [
        (entries[0], list_idx, 0)
        for list_idx, entries in enumerate(posting_lists)
        if entries
    ]
    heapq.heapify(heap)
    while len(heap) >= min_count:
        smallest, popped = heap[0][0], []
        while heap and heap[0][0] == smallest:
            popped.append(heapq.heappop(heap))
        if len(popped) >= min_count:
            yield smallest, len(popped)
            target = smallest + 1
        else:
            popped += [heapq.heappop(heap) for _ in range(min_count - 1 - len(popped))]
            target = heap[0][0]
        for _, list_idx, position in popped:
            position = bisect_left(posting_lists[list_idx], target, position)
            if position < len(posting_lists[list_idx]):
                heapq.heappush(
                    heap, (posting_lists[list_idx][position], list_idx, position)
                )


class InvertedLists:
    """Inverted index that maps each element to the sorted list of sets containing it."""

    def __init__(self, sets: Ragged, percent: int):
        self._percent, self._sizes = percent, sets.sizes
        _, terms, self._lengths = np.unique(
            sets.values, return_inverse=True, return_counts=True
        )
        self._terms = Ragged(terms, sets.offsets)
        # All posting lists are concatenated in one sorted array, with the term as the high digit of each entry.
        self._entries = np.sort(terms * len(self._sizes) + sets.rows)
        self._starts = sizes_to_offsets(self._lengths)
        self._shared = Ragged(
            (self._lengths[terms] > 1).astype(np.int64), sets.offsets
        ).sums()

    def _lists(self, terms: np.ndarray, candidate_mask: np.ndarray) -> list[list[int]]:
        set_indices = self._entries[
            ranges(self._starts[terms], self._lengths[terms])
        ] % len(self._sizes)
        offsets = sizes_to_offsets(candidate_mask[set_indices])[
            sizes_to_offsets(self._lengths[terms])
        ]
        entries = set_indices[candidate_mask[set_indices]].tolist()
        return [entries[start:stop] for start, stop in pairwise(offsets.tolist())]

    def _probe(self, terms: np.ndarray, candidate: int) -> int:
        """Count the terms whose posting lists contain the candidate, using binary search."""
        search_keys = terms * len(self._sizes) + candidate
        return np.count_nonzero(
            self._entries.take(np.searchsorted(self._entries, search_keys), mode="clip")
            == search_keys
        )

    def matches(
        self, query_idx: int, candidate_mask: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield (set index, overlap) in index order for candidates that meet the Jaccard threshold with the query."""
        required_overlap = -(
            -self._percent
            * (self._sizes + self._sizes[query_idx])
            // (100 + self._percent)
        )
        candidate_mask = candidate_mask & (
            required_overlap <= np.minimum(self._shared, self._shared[query_idx])
        )
        if not candidate_mask.any():
            return
        terms = self._terms.values[
            self._terms.offsets[query_idx] : self._terms.offsets[query_idx + 1]
        ]
        terms = terms[np.argsort(-self._lengths[terms], kind="stable")]
        min_overlap = int(required_overlap[candidate_mask].min())
        n_long = int(
            min_overlap / (PROBE_COST * math.log2(self._lengths[terms[0]]) + 1)
        )
        for candidate, short_list_hits in merge_skip(
            self._lists(terms[n_long:], candidate_mask), min_overlap - n_long
        ):
            n_missing = required_overlap[candidate] - short_list_hits
            if n_missing <= n_long and n_missing <= (
                long_list_hits := self._probe(terms[:n_long], candidate)
            ):
                yield candidate, short_list_hits + long_list_hits

    def first_match(self, query_idx: int, candidate_mask: np.ndarray) -> int | None:
        """Return the index of the first matching set, or None, without searching for further matches."""
        return next(
            (candidate for candidate, _ in self.matches(query_idx, candidate_mask)),
            None,
        )
