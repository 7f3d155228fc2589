"""Vectorized byte-pair encoding (BPE) merges for batches of words stored as flat symbol arrays."""

from __future__ import annotations

import heapq
from collections.abc import Mapping

import numpy as np
import pandas as pd

from floatframe.llm import arrays

NO_MERGE = np.iinfo(np.int32).max
# One merge per round is quadratic in word length, so longer words use an equivalent heap-based algorithm.
MAX_ROUNDS = 512


class MergeTable:
    """Lookup table from adjacent symbol pairs to their merge rank and merged symbol. Symbol ids must be below 2**31."""

    def __init__(self, merges: Mapping[tuple[int, int], tuple[int, int]]):
        """Build the table from a mapping of ``(left, right)`` to ``(rank, merged_symbol)``."""
        self._pairs = pd.Index(
            [left << 32 | right for left, right in merges], dtype=np.int64
        )
        # Unknown pairs get index -1, which selects the trailing sentinel entry.
        self._ranks, self._results = np.array(
            [*merges.values(), (NO_MERGE, 0)], np.int32
        ).T.copy()

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer(left.astype(np.int64) << 32 | right)

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Repeatedly merge each word's lowest-ranked pair (leftmost on ties) until no merge applies."""
        # Each output symbol is written at the position of its first character. All other positions remain -1.
        merged = np.full(len(symbols), -1, np.int32)
        lengths = np.diff(offsets)
        is_short = (lengths > 0) & (lengths <= MAX_ROUNDS)
        positions = arrays.concat_ranges(offsets[:-1][is_short], lengths[is_short])
        self._in_rounds(symbols[positions], positions, lengths[is_short], merged)
        for word_index in np.flatnonzero(lengths > MAX_ROUNDS):
            span = slice(offsets[word_index], offsets[word_index + 1])
            merged[span] = self._from_heap(symbols[span].tolist())
        keep_mask = merged >= 0
        return merged[keep_mask], arrays.lengths_to_offsets(keep_mask)[offsets]

    def _in_rounds(
        self,
        symbols: np.ndarray,
        positions: np.ndarray,
        lengths: np.ndarray,
        merged: np.ndarray,
    ) -> None:
        pair_ids = self._find(symbols, np.roll(symbols, -1))
        while len(lengths):
            offsets = arrays.lengths_to_offsets(lengths)
            pair_ids[offsets[1:] - 1] = -1
            # Pack rank (high bits) and position (low bits) so each word's minimum is its leftmost lowest-ranked pair.
            best = np.minimum.reduceat(
                self._ranks[pair_ids].astype(np.int64) << 32 | np.arange(len(pair_ids)),
                offsets[:-1],
            )
            active = best >> 32 != NO_MERGE
            left = best[active] & 0xFFFFFFFF
            symbols[left] = self._results[pair_ids[left]]

            keep_mask = np.repeat(active, lengths)
            finished = np.flatnonzero(~keep_mask)
            merged[positions[finished]] = symbols[finished]
            keep_mask[left + 1] = False
            remaining = np.flatnonzero(keep_mask)
            symbols = symbols[remaining]
            positions = positions[remaining]
            pair_ids = pair_ids[remaining]
            lengths = lengths[active] - 1

            left += arrays.lengths_to_offsets(lengths)[:-1] - offsets[:-1][active]
            changed = np.concatenate([left - 1, left])
            pair_ids[changed] = self._find(
                symbols[changed], symbols.take(changed + 1, mode="clip")
            )

    def _from_heap(self, symbols: list[int]) -> list[int]:
        end = len(symbols)
        prev_index = list(range(-1, end))
        next_index = list(range(1, end + 1))
        heap = []

        def push_candidate(left: int) -> None:
            if (
                left >= 0
                and next_index[left] < end
                and (pair := symbols[left] << 32 | symbols[next_index[left]])
                in self._pairs
            ):
                pair_id = self._pairs.get_loc(pair)
                heapq.heappush(
                    heap,
                    (
                        int(self._ranks[pair_id]),
                        left,
                        pair,
                        int(self._results[pair_id]),
                    ),
                )

        for left in range(end):
            push_candidate(left)
        while heap:
            _, left, pair, merged_symbol = heapq.heappop(heap)
            right = next_index[left]
            if right < end and symbols[left] << 32 | symbols[right] == pair:
                symbols[left], symbols[right] = merged_symbol, -1
                next_index[left], prev_index[next_index[right]] = (
                    next_index[right],
                    left,
                )
                push_candidate(prev_index[left])
                push_candidate(left)
        return symbols
