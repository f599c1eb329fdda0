"""Suffix sorting by mergesort with logarithmic-time comparisons.

A binary search over polynomial prefix hashes finds the longest common prefix (LCP) of two suffixes; the next byte
determines their order. The final order is verified against the raw bytes. If a hash collision corrupted it, the sort
is retried with a different base, so the result is always exact.
"""

import random
from dataclasses import dataclass

import numpy as np

from marginlens.llm.arrays import run_starts

# The largest prime below 2**40. Sums of byte * power terms fit in 64 bits without modular reduction.
MODULUS = 2**40 - 87


@dataclass(frozen=True)
class SuffixArray:
    """Sorted suffix indices (``order``) and each suffix's LCP length with its predecessor in the group (``common``)."""

    order: np.ndarray
    common: np.ndarray


def sort_suffixes(
    suffixes: np.ndarray, lengths: np.ndarray, groups: np.ndarray
) -> SuffixArray:
    """Sort the rows of a byte matrix within each run of equal ``groups``. Row i is ``lengths[i]`` bytes long."""
    rng = random.Random(0)
    successor_idx = np.flatnonzero(groups[1:] == groups[:-1]) + 1
    while True:
        hashed = _HashedSuffixes(suffixes, lengths, rng.randrange(2, MODULUS))
        order = _mergesort(hashed, groups)
        prev_rows = order[successor_idx - 1]
        next_rows = order[successor_idx]
        lcp = np.zeros(len(order), np.int64)
        lcp[successor_idx] = hashed.common_extension(prev_rows, next_rows)
        if hashed.verify(prev_rows, next_rows, lcp[successor_idx]):
            return SuffixArray(order, lcp)


class _HashedSuffixes:
    """Vectorised pairwise suffix comparisons. ``a`` and ``b`` are arrays of row indices."""

    def __init__(self, suffixes: np.ndarray, lengths: np.ndarray, base: int):
        self._suffixes, self._lengths = suffixes, lengths
        self._width = suffixes.shape[1]
        powers = np.array(
            [pow(base, exponent, MODULUS) for exponent in range(self._width)], np.uint64
        )
        prefix_hashes = np.zeros((len(suffixes), self._width + 1), np.uint64)
        np.multiply(suffixes, powers, out=prefix_hashes[:, 1:])
        self._prefixes = np.cumsum(prefix_hashes, axis=1, out=prefix_hashes).ravel()

    def common_extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the LCP length of each pair, found by binary search over the prefix hashes."""
        max_lcp = np.minimum(self._lengths[a], self._lengths[b])
        offset_a = a * (self._width + 1)
        offset_b = b * (self._width + 1)
        lcp = np.zeros(len(a), np.int64)
        for bit in reversed(range(self._width.bit_length())):
            candidate = np.minimum(lcp + (1 << bit), max_lcp)
            lcp = np.where(
                self._prefixes[offset_a + candidate]
                == self._prefixes[offset_b + candidate],
                candidate,
                lcp,
            )
        return lcp

    def compare(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return negative, zero or positive where suffix ``a`` is less than, equal to or greater than suffix ``b``."""
        lcp = self.common_extension(a, b)
        return self._byte_after(a, lcp) - self._byte_after(b, lcp)

    def verify(self, a: np.ndarray, b: np.ndarray, lcp: np.ndarray) -> bool:
        """Check against the raw bytes that ``lcp`` is exact and that no ``a`` sorts after its ``b``."""
        mismatches = self._suffixes[a] != self._suffixes[b]
        actual_lcp = np.where(
            mismatches.any(axis=1), mismatches.argmax(axis=1), self._width
        )
        actual_lcp = np.minimum(
            actual_lcp, np.minimum(self._lengths[a], self._lengths[b])
        )
        return bool(
            (
                (actual_lcp == lcp)
                & (self._byte_after(a, lcp) <= self._byte_after(b, lcp))
            ).all()
        )

    def _byte_after(self, rows: np.ndarray, lcp: np.ndarray) -> np.ndarray:
        next_bytes = self._suffixes[rows, np.minimum(lcp, self._width - 1)].astype(
            np.int16
        )
        return np.where(lcp < self._lengths[rows], next_bytes, -1)


def _mergesort(suffixes: _HashedSuffixes, groups: np.ndarray) -> np.ndarray:
    """Run a stable bottom-up mergesort, ranking each suffix in its sibling run by binary search."""
    starts = run_starts(groups)
    sizes = np.diff(starts, append=len(groups))
    group_start = np.repeat(starts, sizes)
    group_size = np.repeat(sizes, sizes)
    order = np.arange(len(groups))
    pos_in_group = order - group_start
    for level in range(int(sizes.max(initial=1) - 1).bit_length()):
        run_length = 1 << level
        sibling_offset = (pos_in_group ^ run_length) & -run_length
        merge_idx = np.flatnonzero(sibling_offset < group_size)
        rows = order[merge_idx]
        sibling_start = (group_start + sibling_offset)[merge_idx]
        is_right_run = (pos_in_group[merge_idx] & run_length) > 0
        low = np.zeros(len(merge_idx), np.int64)
        high = np.minimum(run_length, (group_size - sibling_offset)[merge_idx])
        while len(active := np.flatnonzero(low < high)):
            mid = (low[active] + high[active]) // 2
            sign = suffixes.compare(order[sibling_start[active] + mid], rows[active])
            go_right = np.where(is_right_run[active], sign <= 0, sign < 0)
            low[active[go_right]], high[active[~go_right]] = (
                mid[go_right] + 1,
                mid[~go_right],
            )
        # Ranks are unique unless hashes collide. Sorting by rank ensures that a collision cannot drop a row.
        order[merge_idx] = rows[
            np.argsort(merge_idx - run_length * is_right_run + low, kind="stable")
        ]
    return order
