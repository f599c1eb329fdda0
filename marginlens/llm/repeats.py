"""Exact substring deduplication: remove long substrings that occur more than once in the corpus (Lee et al., 2022).

A full suffix array is eight times the size of the corpus. This module uses a sparse one that is still exact:

1. Each window of ``min_bytes`` selects an anchor within it based only on its content, so identical windows select the
   same anchor. Consecutive windows that share an anchor form a segment (a row of ``pieces``).
2. Segments are keyed by the bytes at their anchor. Only segments with a duplicate key are joined to their text.
3. Within each key, the suffixes starting at the anchor and the reversed prefixes ending there are sorted. The two
   orderings give the match lengths between segments in both directions, which identify the repeated windows.

Hot keys with too many segments for one task are salted. Each task resolves its local matches and passes its distinct
segments to the next level, split into narrower window ranges. These have more bytes in common, allowing finer keys.

Texts are compared as UTF-8 bytes, with null treated as empty. Matches never cross document boundaries, but may occur
within one document and overlap. All occurrences are removed, including the first; duplicate rows also count as repeats.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, length
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marginlens.errors import SettingsError
from marginlens.llm.anchors import MIN_WINDOW_BYTES, find_anchored_segments
from marginlens.llm.arrays import chunk_slices, concat_bytes, run_starts
from marginlens.llm.corpus import (
    document_key,
    limit_rows_per_key,
    pack_rows,
    unpack_rows,
)
from marginlens.llm.suffix_sort import SuffixArray, sort_suffixes
from marginlens.operators.frames import aggregate, with_columns, union_by_name
from marginlens.operators.lookup import Lookup
from marginlens.sources.scratch import releasing_shuffles, stage_as_parquet

PIECES_PER_TASK = 8192

# Number of window ranges that a hot key's segments are split into at each level.
_FAN_OUT = 8


def remove_repeats(docs: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Add or replace ``removed``, the maximal repeated byte spans as (start, end), and ``kept``, the remaining bytes.

    ``kept`` is binary because a span may start or end inside a multi-byte character.
    """
    spans_by_doc = aggregate(
        find_repeated_spans(docs, min_bytes),
        ["doc"],
        removed="sort_array(collect_list(struct(start, end)))",
    )
    joined = pack_rows(docs).join(spans_by_doc, "doc", "left")
    joined = with_columns(
        joined,
        removed="coalesce(removed, array())",
        bytes="binary(coalesce(row.text, ''))",
    )
    starts = "concat(array(0), removed.end)"
    ends = "concat(removed.start, array(length(bytes)))"
    kept_slices = f"zip_with({starts}, {ends}, (start, end) -> string(substring(bytes, start + 1, end - start)))"
    return unpack_rows(
        joined,
        removed=col("removed"),
        kept=expr(f"binary(array_join({kept_slices}, ''))"),
    )


def find_repeated_spans(docs: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Return the maximal repeated byte spans as document key ``doc``, zero-based ``start`` and exclusive ``end``."""
    if min_bytes < MIN_WINDOW_BYTES:
        raise SettingsError(f"min_bytes must be at least {MIN_WINDOW_BYTES}")
    texts = docs.select(document_key(), col("text").cast("binary")).where(
        length("text") >= min_bytes
    )
    with releasing_shuffles(docs.sparkSession):
        return _merge_spans(union_by_name(_find_repeats_by_level(texts, min_bytes)))


def _find_repeats_by_level(texts: DataFrame, window_size: int) -> Iterator[DataFrame]:
    """Yield staged spans of repeated windows, first from anchoring and then from each refinement level."""
    anchored = stage_as_parquet(_build_anchored_segments(texts, window_size))
    yield anchored.where("key IS NULL").select("doc", "start", "end")

    segments = stage_as_parquet(
        _filter_duplicate_keys(anchored.where("key IS NOT NULL"))
    )
    n_segments = segments.count()
    segments = _with_segment_bytes(segments, texts)
    offsets_per_key = _FAN_OUT ** math.ceil(math.log(window_size, _FAN_OUT))
    while n_segments:
        compared = stage_as_parquet(
            _compare_segments(segments, n_segments, window_size)
        )
        yield compared.where("repeat_start IS NOT NULL").selectExpr(
            "doc", "repeat_start AS start", "repeat_end AS end"
        )
        unresolved = compared.where("bytes IS NOT NULL")
        if unresolved.isEmpty():
            return
        offsets_per_key = max(offsets_per_key // _FAN_OUT, 1)
        segments = stage_as_parquet(
            _filter_duplicate_keys(
                _split_by_offset_range(unresolved, offsets_per_key, window_size)
            )
        )
        n_segments = segments.count()


def _build_anchored_segments(texts: DataFrame, window_size: int) -> DataFrame:
    """Return ``doc``, ``start``, ``anchor``, ``end`` and ``key`` for each segment. A null key marks a known repeat."""

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(batch["text"]):
                text_indices, columns = find_anchored_segments(
                    batch["text"][chunk], window_size
                )
                yield pa.record_batch(
                    {"doc": batch["doc"][chunk].take(text_indices), **columns}
                )

    return texts.mapInArrow(
        extract_segments,
        f"{_doc_key_ddl(texts)}, start int, anchor int, end int, key long",
    )


def _doc_key_ddl(rows: DataFrame) -> str:
    return f"doc {rows.schema['doc'].dataType.simpleString()}"


def _filter_duplicate_keys(pieces: DataFrame) -> DataFrame:
    """Keep segments whose key occurs more than once, adding the number of ``salts`` that the key needs."""
    duplicate_keys = aggregate(pieces, ["key"], n="count(*)").where("n > 1")
    salt_counts = duplicate_keys.selectExpr(
        "key", f"int(ceil(n / {PIECES_PER_TASK})) AS salts"
    )
    return Lookup.salted(pieces, "key", spread_by="doc, start").join(
        pieces, salt_counts, "inner"
    )


def _with_segment_bytes(pieces: DataFrame, texts: DataFrame) -> DataFrame:
    """Extract each segment's bytes from its text. Two copies of a duplicate row suffice to mark it fully repeated."""
    segments_by_doc = aggregate(
        pieces, ["doc"], pieces="collect_set(struct(start, anchor, end, key, salts))"
    )
    segment_expr = "struct(p.start, p.anchor, p.key, p.salts, substring(text, p.start + 1, p.end - p.start) AS bytes)"
    return (
        limit_rows_per_key(texts, 2)
        .join(segments_by_doc, "doc")
        .selectExpr("doc", f"inline(transform(pieces, p -> {segment_expr}))")
    )


def _split_by_offset_range(
    pieces: DataFrame, offsets_per_key: int, window_size: int
) -> DataFrame:
    """Split segments into offset ranges and rekey each range by the bytes common to all its windows.

    A window's offset is the distance from its start to the anchor.
    """
    with_offsets = with_columns(
        pieces,
        nearest=f"anchor + {window_size} - start - length(bytes)",
        farthest="anchor - start",
    )
    range_starts = (
        f"sequence(nearest - nearest % {offsets_per_key}, farthest, {offsets_per_key})"
    )
    ranges = with_columns(
        with_offsets.selectExpr("*", f"explode({range_starts}) AS low"),
        high=f"low + {offsets_per_key - 1}",
    )
    ranges = with_columns(
        ranges, near="greatest(nearest, low)", far="least(farthest, high)"
    )
    return ranges.selectExpr(
        "doc",
        "anchor - far AS start",
        "anchor",
        f"xxhash64(key, low, substring(bytes, farthest - low + 1, {window_size - offsets_per_key + 1})) AS key",
        f"substring(bytes, farthest - far + 1, {window_size} + far - near) AS bytes",
    )


def _compare_segments(pieces: DataFrame, count: int, window_size: int) -> DataFrame:
    """Return matched segments with their repeated span, and unresolved segments with their ``bytes``."""
    schema_ddl = f"{_doc_key_ddl(pieces)}, start int, anchor int, key long, bytes binary, repeat_start int, repeat_end int"
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def compare(bucket: pa.Table) -> pa.Table:
        return _compare_bucket(bucket.sort_by("key"), window_size).cast(arrow_schema)

    bucket_expr = f"pmod(xxhash64(key, pmod(xxhash64(doc, start), salts)), {math.ceil(count / PIECES_PER_TASK)})"
    return (
        with_columns(pieces, bucket=bucket_expr)
        .groupBy("bucket")
        .applyInArrow(compare, schema_ddl)
    )


def _compare_bucket(pieces: pa.Table, window_size: int) -> pa.Table:
    keys = pieces["key"].to_numpy()
    anchors = pieces["anchor"].to_numpy()
    segment_bytes = pieces["bytes"].combine_chunks()
    data, offsets = concat_bytes(segment_bytes)
    prefix_lengths = anchors - pieces["start"].to_numpy()
    anchor_positions = offsets[:-1] + prefix_lengths
    windows = sliding_window_view(np.pad(data, window_size), window_size)
    backward = sort_suffixes(windows[anchor_positions][:, ::-1], prefix_lengths, keys)
    forward = sort_suffixes(
        windows[anchor_positions + window_size], offsets[1:] - anchor_positions, keys
    )
    min_offsets, max_offsets = _find_repeated_offsets(backward, forward, window_size)
    is_unique = max_offsets < 0

    # A salted key spans multiple tasks, so keep one copy of each distinct segment to compare at the next level.
    salted_rows = np.flatnonzero(pieces["salts"].to_numpy() > 1)
    representatives = {
        (keys[row], prefix_lengths[row], segment_bytes[row].as_py()): row
        for row in salted_rows
    }
    is_resolved = ~np.isin(np.arange(len(pieces)), list(representatives.values()))
    result = {name: pieces[name] for name in ("doc", "start", "anchor", "key")} | {
        "bytes": segment_bytes.take(pa.array(np.arange(len(pieces)), mask=is_resolved)),
        "repeat_start": pa.array(anchors - max_offsets, pa.int32(), mask=is_unique),
        "repeat_end": pa.array(
            anchors - min_offsets + window_size, pa.int32(), mask=is_unique
        ),
    }
    return pa.table(result).filter(~(is_unique & is_resolved))


def _find_repeated_offsets(
    backward: SuffixArray, forward: SuffixArray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum and maximum offset of each segment's repeated windows; the maximum is -1 if there are none.

    Two segments share the window at an offset if they match for that many bytes backwards and for the rest forwards.
    Segments that match for a given length are contiguous in the suffix array for that direction.
    """
    ranks = [np.argsort(suffix_array.order) for suffix_array in (backward, forward)]
    max_backward_lcp, max_forward_lcp = (
        np.maximum(suffix_array.common, np.append(suffix_array.common[1:], 0))[rank]
        for suffix_array, rank in zip((backward, forward), ranks, strict=True)
    )
    n_segments = len(max_backward_lcp)
    min_offsets = np.full(n_segments, window_size)
    max_offsets = np.full(n_segments, -1)
    for offset in range(window_size):
        candidates = np.flatnonzero(
            (max_backward_lcp >= offset) & (max_forward_lcp >= window_size - offset)
        )
        if len(candidates):
            backward_groups = np.cumsum(backward.common < offset)[ranks[0][candidates]]
            forward_groups = np.cumsum(forward.common < window_size - offset)[
                ranks[1][candidates]
            ]
            group_ids = forward_groups * (n_segments + 1) + backward_groups
            order = np.argsort(group_ids)
            group_sizes = np.diff(run_starts(group_ids[order]), append=len(candidates))
            repeated = candidates[order[np.repeat(group_sizes > 1, group_sizes)]]
            min_offsets[repeated], max_offsets[repeated] = (
                np.minimum(min_offsets[repeated], offset),
                offset,
            )
    return min_offsets, max_offsets


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping spans within each document."""
    over_clause = "OVER (PARTITION BY doc ORDER BY start, end ROWS BETWEEN UNBOUNDED PRECEDING AND"
    flagged = with_columns(
        spans.distinct(), opens=f"start > max(end) {over_clause} 1 PRECEDING)"
    )
    with_run_ids = with_columns(
        flagged, run=f"count_if(opens) {over_clause} CURRENT ROW)"
    )
    return aggregate(
        with_run_ids, ["doc", "run"], start="min(start)", end="max(end)"
    ).drop("run")
