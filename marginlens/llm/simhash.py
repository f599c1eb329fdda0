"""Near-duplicate detection using SimHash (Charikar, 2002), with exact, tiled fingerprint comparison.

The difference between two fingerprints' population counts is a lower bound on their Hamming distance. This also holds
per bit segment, and the bounds add up. Distinct fingerprints are therefore grouped into cells by their per-segment
population counts, cells are split into tiles, and only tiles whose counts are within the radius are compared, using
XOR and popcount. Larger corpora use more segments, which prunes more tile pairs without affecting the result.

Exact duplicates share a fingerprint and are compared once. Each tile pair emits a spanning forest instead of all edges.
Null, empty and blank texts have fingerprint zero and are matched like any other text.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit

from marginlens.llm.components import connected_components, local_connected_components
from marginlens.llm.corpus import document_key, limit_rows_per_key, map_texts, pack_rows
from marginlens.operators.frames import aggregate, with_columns
from marginlens.operators.lookup import lookup
from marginlens.sources.scratch import stage_as_parquet

_MAX_SEGMENTS = 12
_MAX_NEIGHBOUR_CELLS = 2000
_COMPARISON_BATCH_SIZE = 2**16


@dataclass(frozen=True)
class SimHashSettings:
    """SimHash parameters: ``shingle_words`` is the shingle size, ``radius`` the maximum Hamming distance of a match."""

    shingle_words: int = 3
    radius: int = 3
    seed: int = 42
    tile_size: int = 4096


def group_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a signed integer) and ``component_id`` for each row.

    ``component_id`` is the smallest id in the row's connected component, including its own; it is null only if all are.
    """
    fingerprints = _compute_fingerprints(docs, settings)
    grouped = lookup(
        fingerprints,
        stage_as_parquet(
            _select_representatives(fingerprints, settings).filter("shared")
        ),
        "fingerprint",
        spread_by="doc",
    )
    return grouped.selectExpr(
        "doc.doc_id", "fingerprint", "coalesce(leader, doc).doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep exactly one row per connected component, choosing the smallest id (nulls last) and preserving all columns."""
    representatives = (
        _select_representatives(_compute_fingerprints(docs, settings), settings)
        .filter("leads")
        .selectExpr("leader AS doc")
    )
    return (
        limit_rows_per_key(pack_rows(docs))
        .join(representatives, "doc", "left_semi")
        .select("row.*")
    )


def fingerprint(text: bytes, shingle_words: int, seed: int) -> int:
    """Compute the SimHash of the ASCII-lowercased text: the bits set in more than half of its shingles' XXH64 hashes."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(
        b" ".join,
        zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words)))),
            strict=False,
        ),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def link_fingerprints(
    fingerprints: DataFrame, radius: int, tile_size: int
) -> DataFrame:
    """Return edges ``(a, b)`` that form the same components as all pairs within ``radius``.

    The input must be staged and contain distinct ``fingerprint`` values.
    """
    widths = _segment_widths(fingerprints.count(), radius, tile_size)
    # A cell id has one digit per segment, in a base large enough that adding a neighbour offset never carries.
    base = max(widths) + radius + 1
    digit_exprs = [
        f"bit_count(shiftrightunsigned(shiftleft(fingerprint, {sum(widths[:i])}), {64 - width})) * {base**i}L"
        for i, width in enumerate(widths)
    ]
    with_cells = fingerprints.selectExpr(
        "fingerprint", f"{' + '.join(digit_exprs)} AS cell"
    )
    cells = stage_as_parquet(
        aggregate(with_cells, ["cell"], tiles=f"ceil(count(*) / {tile_size})")
    )
    with_tile_counts = lookup(with_cells, cells, "cell", spread_by="fingerprint")
    tiled = with_columns(
        with_tile_counts,
        tile="struct(cell, pmod(xxhash64(fingerprint), tiles) AS part)",
    )
    tiles = aggregate(tiled, ["tile"], members="collect_list(fingerprint)")

    cell_offsets = {
        sum(delta * base**i for i, delta in enumerate(deltas))
        for deltas in _popcount_deltas(len(widths), radius)
    }
    forward_offsets = explode(
        lit(sorted(offset for offset in cell_offsets if offset >= 0))
    )
    neighbours = cells.withColumn("step", forward_offsets).selectExpr(
        "cell", "tiles", "cell + step AS other"
    )
    tile_pairs = (
        neighbours.join(cells.toDF("other", "other_tiles"), "other")
        .selectExpr("*", "explode(sequence(0L, tiles - 1)) AS part")
        .selectExpr(
            "*",
            "explode(sequence(if(cell = other, part, 0L), other_tiles - 1)) AS other_part",
        )
        .selectExpr(
            "struct(cell, part) AS tile",
            "struct(other AS cell, other_part AS part) AS other_tile",
        )
    )
    with_members = tile_pairs.join(tiles, "tile").join(
        tiles.toDF("other_tile", "other_members"), "other_tile"
    )

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(*batch.columns, strict=True):
                a, b = _find_spanning_links(
                    left.values.to_numpy(), right.values.to_numpy(), radius
                )
                if len(a):
                    yield pa.record_batch([a, b], ["a", "b"])

    return with_members.select("members", "other_members").mapInArrow(
        compare_tiles, "a long, b long"
    )


def _compute_fingerprints(docs: DataFrame, settings: SimHashSettings) -> DataFrame:
    def fingerprint_chunks(chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in chunks:
            encoded = texts.cast(pa.large_binary()).to_pylist()
            yield pa.array(
                [
                    fingerprint(text, settings.shingle_words, settings.seed)
                    for text in encoded
                ],
                pa.int64(),
            )

    return stage_as_parquet(
        docs.select(
            document_key(), map_texts(fingerprint_chunks, "long").alias("fingerprint")
        )
    )


def _select_representatives(
    fingerprints: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Map each distinct ``fingerprint`` to ``leader``, the key of its component's representative document.

    ``leads`` flags the representative's own fingerprint, and ``shared`` flags fingerprints that belong to any other row.
    """
    distinct = stage_as_parquet(
        aggregate(
            fingerprints,
            ["fingerprint"],
            n="count(*)",
            own="min(struct(doc.doc_id IS NULL, doc))",
        )
    )
    roots = connected_components(
        link_fingerprints(distinct, settings.radius, settings.tile_size)
    )
    linked = stage_as_parquet(
        distinct.join(roots.toDF("fingerprint", "root"), "fingerprint")
    )
    representatives = lookup(
        linked,
        aggregate(linked, ["root"], best="min(own)"),
        "root",
        spread_by="fingerprint",
    )
    resolved = with_columns(
        distinct.join(
            representatives.select("fingerprint", "best"), "fingerprint", "left"
        ),
        best="coalesce(best, own)",
    )
    return resolved.selectExpr(
        "fingerprint",
        "best.doc AS leader",
        "best = own AS leads",
        "n > 1 OR best != own AS shared",
    )


def _segment_widths(n_fingerprints: int, radius: int, tile_size: int) -> list[int]:
    """Return bit widths for the fewest segments at which a typical cell of random fingerprints fits in one tile."""
    for n_segments in range(1, _MAX_SEGMENTS + 1):
        widths = [
            end - start
            for start, end in pairwise(
                64 * i // n_segments for i in range(n_segments + 1)
            )
        ]
        collision_prob = math.prod(
            math.comb(2 * width, width) / 4**width for width in widths
        )
        if (
            n_fingerprints * collision_prob <= tile_size
            or len(_popcount_deltas(n_segments + 1, radius)) > 2 * _MAX_NEIGHBOUR_CELLS
        ):
            break
    return widths


def _popcount_deltas(n_segments: int, radius: int) -> list[tuple[int, ...]]:
    """Enumerate all changes in per-segment population counts that flipping at most ``radius`` bits can produce."""
    if n_segments == 0:
        return [()]
    deltas = range(-radius, radius + 1)
    return [
        (delta, *rest)
        for delta in deltas
        for rest in _popcount_deltas(n_segments - 1, radius - abs(delta))
    ]


def _find_spanning_links(
    left: np.ndarray, right: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the edges of a spanning forest with the same components as the two tiles' pairs within ``radius``."""
    left_bits = left.view(np.uint64)[:, None]
    right_bits = right.view(np.uint64)
    batch_rows = max(1, _COMPARISON_BATCH_SIZE // len(right))
    matches = [
        np.flatnonzero(
            np.bitwise_count(left_bits[start : start + batch_rows] ^ right_bits)
            <= radius
        )
        + start * len(right)
        for start in range(0, len(left), batch_rows)
    ]
    left_indices, right_indices = np.divmod(np.concatenate(matches), len(right))
    nodes, roots = local_connected_components(left[left_indices], right[right_indices])
    return nodes[nodes != roots], roots[nodes != roots]
