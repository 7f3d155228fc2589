"""T-occurrence search over posting lists, used for set similarity search within a single block.

DivideSkip and MergeSkip are from Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for Approximate String
Searches" (2008). Here, identical posting lists are deduplicated and weighted, since near duplicates share long runs
of shingles.
"""

from __future__ import annotations

import heapq
import itertools
import math
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from floatframe.llm import arrays

# Tuning coefficient from the paper. Higher values classify fewer posting lists as long.
MU = 0.0085


class PostingList(NamedTuple):
    """Sorted ids of the sets that contain a shingle. ``weight`` is the number of shingles with this same list."""

    members: Sequence[int]
    weight: int


def merge_skip(
    lists: Sequence[PostingList], min_weight: int, next_candidate: Callable[[int], int]
) -> Iterator[tuple[int, int]]:
    """Yield ``(set_id, weight)`` in id order for candidates whose total posting list weight is at least ``min_weight``.

    ``next_candidate(set_id)`` returns the first candidate at or after ``set_id``. Candidates may change between yields.
    """
    heap = [(members[0], list_idx, 0) for list_idx, (members, _) in enumerate(lists)]
    heapq.heapify(heap)
    while heap:
        set_id, popped, weight = heap[0][0], [], 0
        # Lists whose combined weight is below the threshold cannot match alone, so they skip to the next list's head.
        while heap and (
            heap[0][0] == set_id or weight + lists[heap[0][1]].weight < min_weight
        ):
            popped.append(heapq.heappop(heap))
            weight += lists[popped[-1][1]].weight
        if weight < min_weight and not heap:
            return
        if weight >= min_weight and next_candidate(set_id) == set_id:
            yield set_id, weight
        target = next_candidate(set_id + 1 if weight >= min_weight else heap[0][0])
        for _, list_idx, position in popped:
            members = lists[list_idx].members
            if (position := bisect_left(members, target, position)) < len(members):
                heapq.heappush(heap, (members[position], list_idx, position))


def divide_skip(
    lists: Sequence[PostingList], min_weight: int, next_candidate: Callable[[int], int]
) -> Iterator[tuple[int, int]]:
    """Like ``merge_skip``, but only probe the longest lists by binary search. ``lists`` must be sorted by length."""
    max_long_weight = (
        min(min_weight / (MU * math.log2(len(lists[-1].members)) + 1), min_weight - 1)
        if lists
        else 0
    )
    n_short, long_weight = len(lists), 0
    while n_short and long_weight + lists[n_short - 1].weight <= max_long_weight:
        n_short -= 1
        long_weight += lists[n_short].weight
    long_lists = lists[n_short:]
    for set_id, weight in merge_skip(
        lists[:n_short], min_weight - long_weight, next_candidate
    ):
        upper_bound = weight + long_weight
        for members, list_weight in long_lists:
            position = bisect_left(members, set_id)
            if position == len(members) or members[position] != set_id:
                upper_bound -= list_weight
                if upper_bound < min_weight:
                    break
        else:
            yield set_id, upper_bound


class InvertedIndex:
    """An inverted index over shingle sets. Shingles that occur in only one set are not indexed."""

    def __init__(self, shingles: np.ndarray, offsets: np.ndarray, sizes: np.ndarray):
        """Build the index. ``sizes`` are the full set sizes, including unshared shingles omitted from ``shingles``."""
        order = np.argsort(shingles)
        lengths = np.diff(arrays.run_offsets(shingles[order]))
        set_ids = arrays.row_indices(offsets)[order][np.repeat(lengths > 1, lengths)]
        lengths = lengths[lengths > 1]
        shared_counts = np.bincount(set_ids, minlength=len(sizes))
        # Give the lowest ids to sets with the highest fraction of shared shingles, so near duplicates match early.
        self._rows = np.argsort(-shared_counts / sizes, kind="stable")
        self._sizes, self._shared = sizes[self._rows], shared_counts[self._rows]
        set_ids = np.argsort(self._rows)[set_ids]
        list_offsets = arrays.lengths_to_offsets(lengths)

        signatures = arrays.row_sums(
            arrays.splitmix64(set_ids.astype(np.uint64) + np.uint64(1)), list_offsets
        )
        _, unique_idx, weights = np.unique(
            signatures, return_index=True, return_counts=True
        )
        self._lists: list[list[PostingList]] = [[] for _ in sizes]
        for _, list_idx, weight in sorted(
            zip(lengths[unique_idx].tolist(), unique_idx.tolist(), weights.tolist())
        ):
            postings = PostingList(
                sorted(
                    set_ids[
                        list_offsets[list_idx] : list_offsets[list_idx + 1]
                    ].tolist()
                ),
                weight,
            )
            for set_id in postings.members:
                self._lists[set_id].append(postings)

    def links(
        self, threshold: Fraction, labels: np.ndarray, merge: bool
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(row, other_row, overlap)`` for pairs with different ``labels`` that meet the similarity threshold.

        With ``merge``, each match merges the two labels. The matches then form a spanning forest, and a cluster of
        near duplicates costs one comparison per member instead of one per pair.
        """
        labels, candidates = labels[self._rows], np.zeros(0, np.int64)
        overlap_ratio = threshold / (1 + threshold)

        def next_candidate(set_id: int) -> int:
            position = candidates.searchsorted(set_id)
            return (
                candidates.item(position) if position < len(candidates) else len(labels)
            )

        is_eligible = (
            self._shared * threshold.denominator >= self._sizes * threshold.numerator
        )
        for query in itertools.compress(range(len(labels)), is_eligible):
            min_overlap = -(
                -(self._sizes[:query] + self._sizes[query])
                * overlap_ratio.numerator
                // overlap_ratio.denominator
            )
            can_match = (
                np.minimum(self._shared[:query], self._shared[query]) >= min_overlap
            )
            candidates = np.flatnonzero(can_match & (labels[:query] != labels[query]))
            if not len(candidates):
                continue
            for set_id, overlap in divide_skip(
                self._lists[query], int(min_overlap[candidates].min()), next_candidate
            ):
                if overlap >= min_overlap[set_id]:
                    yield self._rows[query], self._rows[set_id], overlap
                    if merge:
                        labels[labels == labels[query]] = labels[set_id]
                        candidates = candidates[labels[candidates] != labels[query]]
