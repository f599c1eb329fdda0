"""Numpy views of a chunk of texts, for the work that tasks do on each byte or word.

A chunk holds whole texts, so a task's memory follows the chunk size or its longest text, whichever is larger.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2**18

# An odd multiplier, 2**64 divided by the golden ratio.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15

# Kana and Han characters, which are written without spaces between words.
_CJK_RANGE = (0x3040, 0x9FFF)


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Cut an array into runs of whole texts of about ``chunk_bytes`` each."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    return [
        slice(*bounds)
        for bounds in pairwise([*run_starts(ends // chunk_bytes).tolist(), len(texts)])
    ]


def run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    begins = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=begins[1:])
    return np.flatnonzero(begins)


def unique_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in ascending order, and how often each occurs."""
    ordered = np.sort(values)
    starts = run_starts(ordered)
    return ordered[starts], np.diff(starts, append=len(ordered))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of every range ``[start, start + length)``, one range after the other."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def lookup_indices(known: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Each value's index in ``known``, or -1."""
    return (
        pc.index_in(pa.array(values), pa.array(known))
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )


def concat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts, and the offsets at which each begins and the last ends. Null is empty."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = filled.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        filled.offset : filled.offset + len(filled) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def concat_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """The code points of the texts with one space before, between and after them, and where those spaces are."""
    points = np.frombuffer(" ".join(["", *texts, ""]).encode("utf-32-le"), np.uint32)
    return points, np.cumsum([0, *(len(text) + 1 for text in texts)])


def span_hashes(points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of code points, which does not depend on where the span lies."""
    powers = np.cumprod(np.full(len(points) + 1, HASH_MULTIPLIER, np.uint64))
    sums = np.zeros(len(points) + 1, np.uint64)
    np.cumsum(points * powers[:-1], out=sums[1:])
    shifted = (sums[ends] - sums[starts]) * powers[len(points) - starts]
    hashes = shifted * np.uint64(pow(HASH_MULTIPLIER, -len(points), 2**64))
    return (hashes ^ hashes >> np.uint64(32)) * np.uint64(HASH_MULTIPLIER)


def hash_search_terms(
    texts: pa.Array, stems: Sequence[int] = ()
) -> tuple[np.ndarray, np.ndarray]:
    """The hashed terms of the texts in order, and the offsets at which each text's terms begin and the last end.

    A term is a run of letters and digits in lower case, or a single Kana or Han character. With ``stems``, each term
    is a row of hashes: its own, then those of its first so many characters.
    """
    points, bounds = concat_code_points([text.casefold() for text in texts.to_pylist()])
    inside = np.strings.isalnum(
        np.arange(points.max() + 1, dtype=np.uint32).view("U1")
    ).take(points)
    joins = inside & ((points < _CJK_RANGE[0]) | (points > _CJK_RANGE[1]))
    apart = ~(joins[1:] & joins[:-1])
    starts = np.flatnonzero(inside[1:] & apart) + 1
    ends = np.flatnonzero(inside[:-1] & apart) + 1
    offsets = np.searchsorted(starts, bounds)
    if stems:
        starts, ends = starts[:, None], np.minimum(
            ends[:, None], starts[:, None] + [len(points), *stems]
        )
    return span_hashes(points, starts, ends).view(np.int64), offsets


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """One Arrow list for each pair of neighbouring offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
