"""Select a sparse set of anchor positions at which a text's suffixes need to be compared.

The anchor of a window is its minimizer: the position whose next eight bytes have the smallest hash, with ties going to
the leftmost. A position whose eight bytes recur shortly after it ranks last, as in string synchronizing sets (Kempa and
Kociumaka, 2019), so periodic text does not get an anchor for every period.
"""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from marginlens.llm.arrays import HASH_MULTIPLIER, concat_bytes

MIN_WINDOW_BYTES = 24

_PREFIX_BYTES = 8
_MAX_KEY_BYTES = 48
_MAX_RANK = 2**16 - 1


def find_anchored_segments(
    texts: pa.Array, window: int
) -> tuple[np.ndarray, dict[str, pa.Array]]:
    """Group consecutive windows that share an anchor into segments. Each text must have at least ``window`` bytes.

    Returns each segment's text index and the columns ``start``, ``anchor`` and ``end`` (byte offsets in that text)
    and ``key`` (a hash of the bytes at the anchor). A fully periodic window forms its own segment. If it is
    duplicated within a text, the copies are returned as runs with a null key and need no further comparison.
    """
    data, offsets = concat_bytes(texts)
    key_bytes = min(_MAX_KEY_BYTES, window // 2)
    n_candidates = window - key_bytes + 1
    ranks = _rank_positions(data, key_bytes)
    min_ranks = _sliding_minimum(ranks, n_candidates)

    # Start a segment at each text boundary, when the minimum changes, or when the previous anchor leaves the window.
    is_start = np.ones(len(min_ranks), bool)
    is_start[1:] = (min_ranks[1:] != min_ranks[:-1]) | (
        ranks[: len(min_ranks) - 1] == min_ranks[:-1]
    )
    is_start[offsets[:-1]] = True
    starts = np.flatnonzero(is_start)
    text_ids = np.searchsorted(offsets, starts, side="right") - 1
    ends = np.minimum(
        np.append(starts[1:], len(min_ranks)) + window - 1, offsets[text_ids + 1]
    )
    has_full_window = ends - starts >= window
    starts, ends, text_ids = (
        starts[has_full_window],
        ends[has_full_window],
        text_ids[has_full_window],
    )

    is_copy, repeated = _flag_duplicate_segments(
        data, starts, text_ids, np.flatnonzero(min_ranks[starts] == _MAX_RANK), window
    )
    runs = [
        run
        for run in np.split(
            starts[repeated], np.flatnonzero(np.diff(starts[repeated]) > 1) + 1
        )
        if len(run)
    ]
    run_starts, run_ends = (
        np.array([(run[0], run[-1] + window) for run in runs], np.int64)
        .reshape(-1, 2)
        .T
    )

    starts, ends = starts[~is_copy], ends[~is_copy]
    anchors = starts + sliding_window_view(ranks, n_candidates)[starts].argmin(axis=1)
    keys = sliding_window_view(data, key_bytes)[anchors] @ np.cumprod(
        np.full(key_bytes, HASH_MULTIPLIER, np.uint64)
    )
    positions = {
        "start": (starts, run_starts),
        "anchor": (anchors, run_starts),
        "end": (ends, run_ends),
    }
    text_ids = (
        np.searchsorted(offsets, np.concatenate(positions["start"]), side="right") - 1
    )
    columns = {
        name: pa.array(np.concatenate(parts) - offsets[text_ids], pa.int32())
        for name, parts in positions.items()
    }
    return text_ids, columns | {
        "key": pa.concat_arrays(
            [pa.array(keys.view(np.int64)), pa.nulls(len(runs), pa.int64())]
        )
    }


def _rank_positions(data: np.ndarray, key_bytes: int) -> np.ndarray:
    """Rank every position with at least ``key_bytes`` bytes remaining, using only those ``key_bytes`` bytes."""
    prefix_hashes = sliding_window_view(data, _PREFIX_BYTES).view("<u8")[
        :, 0
    ] * np.uint64(HASH_MULTIPLIER)
    hashes = (prefix_hashes >> np.uint64(49)).astype(np.uint16)
    n_positions = len(data) - key_bytes + 1
    is_periodic = np.zeros(n_positions, bool)
    for distance in range(1, key_bytes - _PREFIX_BYTES + 1):
        is_periodic |= hashes[:n_positions] == hashes[distance : distance + n_positions]
    return np.where(is_periodic, np.uint16(_MAX_RANK), hashes[:n_positions])


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _flag_duplicate_segments(
    data: np.ndarray,
    starts: np.ndarray,
    text_ids: np.ndarray,
    periodic_ids: np.ndarray,
    window: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: periodic segments that match an earlier one in the same text, and those that match any other."""
    is_copy, repeated = np.zeros((2, len(starts)), bool)
    first_seen = {}
    for segment, text_id, start in np.column_stack(
        [periodic_ids, text_ids[periodic_ids], starts[periodic_ids]]
    ).tolist():
        first_segment = first_seen.setdefault(
            (text_id, data[start : start + window].tobytes()), segment
        )
        if first_segment != segment:
            is_copy[segment] = repeated[segment] = repeated[first_segment] = True
    return is_copy, repeated
