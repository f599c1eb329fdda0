"""Batched block-max WAND (Ding and Suel, 2011) over a small inverted index.

Each query term has a cursor in its posting list. Each step sorts a query's cursors by item and selects as pivot the
first item at which the sum of the terms' maximum impacts reaches the threshold. If the block maxima around the pivot
also reach it, the pivot is scored; otherwise the cursors skip those blocks. No item that could reach the
threshold is skipped. Steps are vectorized across all queries in a batch, so each takes only a few NumPy calls.

When thresholds are known in advance, each query first sums its terms' maximum impacts within each of a few item
ranges, and traverses only the ranges where that upper bound reaches the threshold (Dimopoulos et al., 2013).
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from marginlens.llm.arrays import concat_ranges, run_starts

# Added to upper bounds so that rounding errors never prune an item.
_SCORE_TOLERANCE = 1e-7
_CURSORS_PER_BATCH = 2**16
_ITEM_RANGES = 128
# Up to this many (term, item) pairs, cursor seeks use a precomputed skip table instead of binary search.
_MAX_SKIP_TABLE = 2**22

Threshold = Callable[[np.ndarray, np.ndarray], np.ndarray]


class SparseVectors(NamedTuple):
    """Sparse vectors in COO format: one entry per (row, term), sorted by row. Weights are non-negative."""

    row: np.ndarray
    term: np.ndarray
    weight: np.ndarray


class BlockMaxIndex:
    """Inverted index of ``n_items`` items over ``n_terms`` terms. Items are scored by dot product with a query."""

    def __init__(
        self, items: SparseVectors, n_items: int, n_terms: int, block_size: int = 4
    ):
        self._end = n_items
        self._stride = n_items + 1
        # A posting's key is term * stride + item. Every list ends with a zero-weight sentinel for item `_end`.
        keys = np.concatenate(
            [
                items.term * self._stride + items.row,
                np.arange(n_terms) * self._stride + n_items,
            ]
        )
        order = np.argsort(keys)
        self._keys = keys[order]
        self._impacts = np.concatenate([items.weight, np.zeros(n_terms)])[order]

        term, item = np.divmod(self._keys, self._stride)
        list_starts = run_starts(term)
        block_starts = np.flatnonzero(
            ((np.arange(len(keys)) - list_starts[term]) % block_size == 0)
            | (item == n_items)
        )
        self._first_item = item[list_starts]
        self._term_max = np.maximum.reduceat(self._impacts, list_starts)
        self._block_max = np.maximum.reduceat(self._impacts, block_starts)
        self._block_last = np.maximum.reduceat(self._keys, block_starts)
        self._block_of = np.repeat(
            np.arange(len(block_starts)), np.diff(block_starts, append=len(keys))
        )
        n_pairs = n_terms * self._stride
        self._skips = (
            self._keys.searchsorted(np.arange(n_pairs)).astype(np.int32)
            if n_pairs <= _MAX_SKIP_TABLE
            else None
        )

        # One entry per (term, item range) pair that has postings.
        self._range_width = max(-(-n_items // _ITEM_RANGES), 1)
        non_sentinel = np.flatnonzero(item < n_items)
        entry_starts = non_sentinel[
            run_starts(
                term[non_sentinel] * _ITEM_RANGES
                + item[non_sentinel] // self._range_width
            )
        ]
        self._entries_before = np.searchsorted(
            term[entry_starts], np.arange(n_terms + 1)
        )
        self._entry_item, self._entry_range = (
            item[entry_starts],
            item[entry_starts] // self._range_width,
        )
        self._entry_max = np.maximum.reduceat(self._impacts, entry_starts)

    def above(
        self, queries: SparseVectors, thresholds: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Yield each (query, item, score) that meets the item's threshold. Thresholds must be positive and ascending."""
        item_thresholds = np.append(thresholds, np.inf)

        def get_range_threshold(search_id: np.ndarray, item: np.ndarray) -> np.ndarray:
            return np.where(
                item // self._range_width == search_id % _ITEM_RANGES,
                item_thresholds[item],
                np.inf,
            )

        # Use smaller batches because a term may need a cursor in many ranges.
        for batch in _batch_queries(queries, _CURSORS_PER_BATCH // 8):
            for search_id, item, score in self._walk(
                *self._live_ranges(batch, item_thresholds), get_range_threshold
            ):
                is_hit = score >= item_thresholds[item]
                query = search_id // _ITEM_RANGES
                yield from zip(
                    query[is_hit].tolist(),
                    item[is_hit].tolist(),
                    score[is_hit].tolist(),
                    strict=True,
                )

    def top(
        self, queries: SparseVectors, n_queries: int, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top ``k`` items and scores in descending score order, breaking ties by lowest item id.

        If fewer than ``k`` items share a term with the query, the result is padded with item -1 and score 0.
        """
        items = np.full((n_queries, k), -1)
        scores = np.zeros((n_queries, k))
        for batch in _batch_queries(queries, _CURSORS_PER_BATCH):
            steps = self._walk(
                batch, self._first_item[batch.term], lambda query, _: scores[query, -1]
            )
            for query, item, score in steps:
                in_top_k = score > scores[query, -1]
                rows = query[in_top_k]
                items[rows, -1], scores[rows, -1] = item[in_top_k], score[in_top_k]
                order = rows[:, None], np.argsort(-scores[rows], axis=1, kind="stable")
                items[rows], scores[rows] = items[order], scores[order]
        return items, scores

    def _seek(self, keys: np.ndarray) -> np.ndarray:
        """Return the index of the first posting at or after each key."""
        return (
            self._keys.searchsorted(keys)
            if self._skips is None
            else self._skips[keys].astype(np.intp)
        )

    def _live_ranges(
        self, queries: SparseVectors, thresholds: np.ndarray
    ) -> tuple[SparseVectors, np.ndarray]:
        """Return a search for each (query, item range) that could contain a hit, and its cursors' starting items.

        Each search has the id ``query * _ITEM_RANGES + range`` and contains the query terms that occur in the range.
        """
        rows, row_idx = np.unique(queries.row, return_inverse=True)
        entry_offsets = self._entries_before[queries.term]
        counts = self._entries_before[queries.term + 1] - entry_offsets
        entry = concat_ranges(entry_offsets, counts)
        cell = np.repeat(row_idx * _ITEM_RANGES, counts) + self._entry_range[entry]
        bounds = np.bincount(
            cell,
            np.repeat(queries.weight, counts) * self._entry_max[entry],
            len(rows) * _ITEM_RANGES,
        )
        min_thresholds = thresholds.take(
            np.arange(_ITEM_RANGES) * self._range_width, mode="clip"
        )
        candidates = np.flatnonzero(
            (bounds.reshape(len(rows), -1) + _SCORE_TOLERANCE >= min_thresholds).take(
                cell
            )
        )
        entry = entry[candidates]
        cursor = np.cumsum(counts).searchsorted(candidates, "right")
        search_id = queries.row[cursor] * _ITEM_RANGES + self._entry_range[entry]
        return (
            SparseVectors(search_id, queries.term[cursor], queries.weight[cursor]),
            self._entry_item[entry],
        )

    def _walk(
        self, queries: SparseVectors, starts: np.ndarray, threshold: Threshold
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Traverse the posting lists from the items ``starts``, yielding each step's queries, pivots and exact scores.

        Cursors may be passed in any order, and the threshold may increase between steps.
        """
        rows, row_idx = np.unique(queries.row, return_inverse=True)
        bounds = queries.weight * self._term_max[queries.term]
        # Bit-pack query, current item and cursor into one integer, so a plain sort orders each query's cursors by item.
        cursor_bits = len(bounds).bit_length()
        item_bits = self._end.bit_length()
        state = (row_idx << item_bits | starts) << cursor_bits | np.arange(len(bounds))
        while len(state):
            state.sort()
            cursor = state & (1 << cursor_bits) - 1
            item = state >> cursor_bits & (1 << item_bits) - 1
            query_starts = run_starts(state >> cursor_bits + item_bits)
            query_idx = np.repeat(
                np.arange(len(query_starts)), np.diff(query_starts, append=len(state))
            )
            query = rows[state[query_starts] >> cursor_bits + item_bits]

            cursor_bound = bounds[cursor]
            cumulative_bound = np.cumsum(cursor_bound)
            cumulative_bound -= (
                cumulative_bound[query_starts]
                - cursor_bound[query_starts]
                - _SCORE_TOLERANCE
            )[query_idx]
            meets_threshold = cumulative_bound >= threshold(query[query_idx], item)
            pivot = np.minimum.reduceat(
                np.where(meets_threshold, item, self._end), query_starts
            )
            cursor_pivots = pivot[query_idx]
            is_active = cursor_pivots < self._end
            advancing = np.flatnonzero(is_active & (item <= cursor_pivots))
            cursor_query = query_idx[advancing]
            cursor = cursor[advancing]
            current_item = item[advancing]
            base_key = queries.term[cursor] * self._stride
            weight = queries.weight[cursor]

            pivot_key = base_key + cursor_pivots[advancing]
            posting = self._seek(pivot_key)
            block = self._block_of[posting]
            block_bound = (
                np.bincount(
                    cursor_query, weight * self._block_max[block], len(query_starts)
                )
                + _SCORE_TOLERANCE
            )
            is_candidate = (pivot < self._end) & (
                block_bound >= threshold(query, pivot)
            )
            # The bound is valid until one of these blocks ends or another cursor starts contributing.
            item[advancing] = np.minimum(
                self._block_last[block] - base_key + 1, self._end
            )
            target = np.where(
                is_candidate, pivot + 1, np.minimum.reduceat(item, query_starts)
            )

            matched = np.flatnonzero(
                is_candidate[cursor_query] & (self._keys[posting] == pivot_key)
            )
            score = np.bincount(
                cursor_query[matched],
                weight[matched] * self._impacts[posting[matched]],
                len(query_starts),
            )
            yield query[is_candidate], pivot[is_candidate], score[is_candidate].round(
                12
            )

            next_item = (
                self._keys[self._seek(base_key + target[cursor_query])] - base_key
            )
            state[advancing] += next_item - current_item << cursor_bits
            is_active[advancing] = next_item < self._end
            state = state[is_active]


def _batch_queries(
    queries: SparseVectors, cursors_per_batch: int
) -> Iterator[SparseVectors]:
    """Yield batches of about ``cursors_per_batch`` terms without splitting any query."""
    starts = run_starts(queries.row)
    split_points = starts[run_starts(starts // cursors_per_batch)][1:]
    for batch in zip(
        *(np.split(column, split_points) for column in queries), strict=True
    ):
        if len(batch[0]):
            yield SparseVectors(*batch)
