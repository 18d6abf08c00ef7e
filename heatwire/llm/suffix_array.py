"""Blockwise suffix sorting with a difference cover (Burkhardt and Kärkkäinen 2003; Kärkkäinen 2007).

Only the sampled suffixes, those that start in the cover, are ranked up front. For any two positions
there is an offset below ``PERIOD`` that moves both to sampled positions. Each bucket can therefore be
sorted independently, reading at most ``PERIOD`` bytes per suffix regardless of common prefix length.
"""

from __future__ import annotations

import numpy as np

PERIOD = 64
# Residues whose pairwise differences cover every residue modulo the period.
DIFFERENCE_COVER = np.array([0, 1, 2, 5, 14, 16, 34, 42, 59])

_WORD_BYTES = 8
_SAMPLED = np.isin(
    np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD, DIFFERENCE_COVER
)
_OFFSET_TO_SAMPLE = (_SAMPLED[:, None, :] & _SAMPLED[None, :, :]).argmax(axis=2)
_COVER_INDEX = np.searchsorted(DIFFERENCE_COVER, np.arange(PERIOD))


class SuffixSorter:
    """Sorts buckets of suffixes of ``data``, retaining only the sampled suffixes' ranks between buckets."""

    def __init__(self, data: np.ndarray):
        padded = np.concatenate([data, np.zeros(PERIOD + _WORD_BYTES, np.uint8)])
        self._words = np.ndarray(len(data) + PERIOD, ">u8", padded, strides=1)
        positions = np.add.outer(
            np.arange(0, len(data), PERIOD), DIFFERENCE_COVER
        ).ravel()
        positions = positions[positions < len(data)]
        self._ranks = np.zeros(len(positions), np.int64)
        ranking = _PartialRanking(
            np.arange(len(positions)), np.array([0, len(positions)])
        )
        for offset in range(0, PERIOD, _WORD_BYTES):
            ranking.split(self._word_at(positions[ranking.tied] + offset))
        # Sampled positions repeat every period, so prefix doubling can resolve the remaining ties.
        stride = len(DIFFERENCE_COVER)
        self._ranks[ranking.items] = ranking.ranks
        while len(ranking.tied):
            ranking.split(self._rank_of(ranking.tied + stride))
            self._ranks[ranking.items] = ranking.ranks
            stride *= 2

    def sort(self, suffixes: np.ndarray, bucket_offsets: np.ndarray) -> np.ndarray:
        """Sort the distinct start positions in each bucket into lexicographic suffix order.

        Bucket ``i`` is ``suffixes[bucket_offsets[i]:bucket_offsets[i + 1]]``.
        """
        ranking = _PartialRanking(suffixes, bucket_offsets)
        for offset in range(0, PERIOD, _WORD_BYTES):
            ranking.split(self._word_at(ranking.tied + offset))
        while len(ranking.tied):
            ranking.split(self._compare(ranking.tied, ranking.pivots()))
        return ranking.items

    def _compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare pairs of suffixes that share their first ``PERIOD`` bytes, returning -1, 0 or 1 for each."""
        offset = _OFFSET_TO_SAMPLE[left % PERIOD, right % PERIOD]
        return np.sign(
            self._rank_of(_sample_index(left + offset))
            - self._rank_of(_sample_index(right + offset))
        )

    def _rank_of(self, indices: np.ndarray) -> np.ndarray:
        """Return the ranks of sampled suffixes.

        Indices past the end get decreasing negative ranks, so the shorter of two tied suffixes sorts first.
        """
        return np.where(
            indices < len(self._ranks), self._ranks.take(indices, mode="clip"), -indices
        )

    def _word_at(self, positions: np.ndarray) -> np.ndarray:
        return self._words[positions].astype(np.uint64)


def _sample_index(positions: np.ndarray) -> np.ndarray:
    return (
        positions // PERIOD * len(DIFFERENCE_COVER) + _COVER_INDEX[positions % PERIOD]
    )


class _PartialRanking:
    """A partially sorted array. Tied items form a contiguous group and share the rank of its first item."""

    def __init__(self, items: np.ndarray, group_offsets: np.ndarray):
        self.items = items.copy()
        self.ranks = np.repeat(group_offsets[:-1], np.diff(group_offsets))
        self.tied, self._places, self._groups = (
            items.copy(),
            np.arange(len(items)),
            self.ranks.copy(),
        )

    def split(self, keys: np.ndarray) -> None:
        """Sort and split each tied group by ``keys``, which is aligned with ``tied`` and modified in place."""
        same_group = self._groups[1:] == self._groups[:-1]
        needs_sort = np.zeros(len(self.items), bool)
        needs_sort[self._groups[1:][same_group & (keys[1:] != keys[:-1])]] = True
        indices = np.flatnonzero(needs_sort[self._groups])
        by_key = indices[np.argsort(keys[indices])]
        sorted_indices = by_key[
            np.sort(self._groups[by_key] << 32 | np.arange(len(by_key))) & 0xFFFFFFFF
        ]
        self.tied[indices], keys[indices] = (
            self.tied[sorted_indices],
            keys[sorted_indices],
        )
        self.items[self._places[indices]] = self.tied[indices]

        is_group_start = np.ones(len(keys) + 1, bool)
        is_group_start[1:-1] = ~same_group | (keys[1:] != keys[:-1])
        self._groups[indices] = np.maximum.accumulate(
            self._places[indices] * is_group_start[indices]
        )
        self.ranks[self._places[indices]] = self._groups[indices]
        is_tied = ~(is_group_start[:-1] & is_group_start[1:])
        self.tied, self._places, self._groups = (
            self.tied[is_tied],
            self._places[is_tied],
            self._groups[is_tied],
        )

    def pivots(self) -> np.ndarray:
        """Return the pivot for each tied item: the middle item of its group."""
        return self.items[self._groups + np.bincount(self._groups)[self._groups] // 2]
