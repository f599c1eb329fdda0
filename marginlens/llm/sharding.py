"""Partition an ordered corpus into shards, minimizing the size of the largest shard.

Documents with identical text form a group that is never split. Groups are ordered by their first row. A binary search
finds the minimum capacity at which greedy packing fits within the shard count, and the corpus is split at that
capacity. When a boundary has several valid positions, the one closest to an even split is used.

The groups' running totals stay in Spark. The search uses a coarse index of them and refines it only around shard
boundaries, so the driver collects a few thousand values per shard regardless of corpus size.
"""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    struct,
)

from marginlens.errors import SettingsError
from marginlens.llm.corpus import RANGE_ROWS, unpack_rows
from marginlens.operators.frames import aggregate, with_columns
from marginlens.operators.lookup import lookup
from marginlens.operators.running import with_running_aggregates
from marginlens.sources.scratch import stage_as_parquet

OUTLINE_CELLS = 1024


def assign_shards(
    docs: DataFrame,
    shards: int,
    order: Column | str = "doc_id",
    keep: Sequence[str] = ("*",),
) -> DataFrame:
    """Return the ``keep`` columns (all by default) with ``size``, ``shard`` and ``slot`` added or replaced.

    ``size`` is the text's UTF-8 byte length plus one for a separator. Shards and their slots are numbered consecutively
    from 0, by group and then by ``order``. Null texts form one group, nulls sort first, and tied rows get separate slots.
    Shards are empty only when there are fewer groups than shards, or a group exceeds the average shard size.
    """
    if shards < 1:
        raise SettingsError("there must be at least one shard")
    with_metadata = docs.select(
        struct(order).alias("place"),
        struct(*keep).alias("row"),
        expr("coalesce(unhex(sha2(text, 256)), X'') AS digest"),
        expr("coalesce(octet_length(text), 0) + 1L AS size"),
        monotonically_increasing_id().alias("arrival"),
    )
    staged = stage_as_parquet(with_metadata)
    duplicates = (
        aggregate(staged, ["digest"], first="min(place)", n="count(*)")
        .filter("n > 1")
        .drop("n")
    )
    grouped = with_columns(
        lookup(staged, stage_as_parquet(duplicates), "digest", spread_by="arrival"),
        first="coalesce(first, place)",
    )
    sort_keys = ["first", "digest", "place", "arrival"]
    ordered = with_running_aggregates(
        grouped, sort_keys, min_range_rows=RANGE_ROWS, bytes_upto="size", rows_upto="1L"
    )
    group_ends = stage_as_parquet(
        aggregate(
            ordered, ["digest"], end="max(bytes_upto)", rows="max(rows_upto)"
        ).drop("digest")
    )

    boundaries = find_minimax_boundaries(group_ends, shards)
    rows_before = dict(group_ends.filter(col("end").isin(boundaries)).collect())
    first_row_numbers = lit(
        [rows_before.get(boundary, 0) + 1 for boundary in [0, *boundaries]]
    )
    shard = F.size(
        F.filter(
            lit(boundaries).cast("array<long>"),
            lambda boundary: boundary < col("bytes_upto"),
        )
    )
    slot = col("rows_upto") - get(first_row_numbers, "shard")
    return unpack_rows(
        ordered.withColumn("shard", shard),
        size=col("size"),
        shard=col("shard"),
        slot=slot,
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new ``path``, partitioned by shard with each file sorted by slot."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def find_minimax_boundaries(group_ends: DataFrame, shards: int) -> list[int]:
    """Return the end offset of every shard but the last, given the staged running total ``end`` after each group.

    The index assumes that an unrefined cell can be split anywhere, so the resulting capacity is a lower bound. Once
    every boundary at that capacity falls on a group end, the capacity is optimal.
    """
    index = _BoundaryIndex(group_ends)
    while True:
        capacity = bisect_left(
            range(index.total + 1),
            True,
            key=lambda size: _fits_capacity(index, shards, size),
        )
        index.guessed.clear()
        _fits_capacity(index, shards, capacity)
        boundaries = _find_balanced_boundaries(index, shards, capacity)
        if not index.guessed:
            return boundaries
        index.refine()


class _GridCell(NamedTuple):
    """The first and last group end offsets in a grid cell of the given ``width``."""

    first: int
    last: int
    width: int


class _BoundaryIndex:
    """Coarse index of group end offsets. ``guessed`` tracks the cells in which a lookup was approximate."""

    def __init__(self, group_ends: DataFrame):
        self._ends = group_ends
        self.total = group_ends.agg(F.max("end")).first()[0] or 0
        self._stretches = [_GridCell(0, 0, 1)]
        self.guessed: set[_GridCell] = set()
        self._look_into({1 << self.total.bit_length(): [0]})

    def at_or_before(self, position: int) -> int:
        """Return the last group end at or before ``position``."""
        cell_index = (
            bisect_right(self._stretches, position, key=lambda cell: cell.first) - 1
        )
        return self._within(self._stretches[cell_index], position)

    def at_or_after(self, position: int) -> int:
        """Return the first group end at or after ``position``, which must not exceed ``total``."""
        cell_index = bisect_left(self._stretches, position, key=lambda cell: cell.last)
        return self._within(self._stretches[cell_index], position)

    def refine(self) -> None:
        """Replace the cells in ``guessed`` with finer-grained cells."""
        cell_ids_by_width = defaultdict(list)
        for cell in self.guessed:
            cell_ids_by_width[cell.width].append(cell.first // cell.width)
        self._stretches = [cell for cell in self._stretches if cell not in self.guessed]
        self._look_into(cell_ids_by_width)

    def _within(self, cell: _GridCell, position: int) -> int:
        if cell.first < position < cell.last:
            self.guessed.add(cell)
        return min(max(position, cell.first), cell.last)

    def _look_into(self, cells: dict[int, list[int]]) -> None:
        when_clauses = [
            f"WHEN end div {width} IN ({', '.join(map(str, cell_ids))}) THEN {max(width // OUTLINE_CELLS, 1)}L"
            for width, cell_ids in cells.items()
        ]
        selected_ends = with_columns(
            self._ends, width=f"CASE {' '.join(when_clauses)} END"
        ).filter("width IS NOT NULL")
        with_cells = with_columns(selected_ends, cell="end div width")
        for cell in aggregate(
            with_cells, ["width", "cell"], low="min(end)", high="max(end)", n="count(*)"
        ).collect():
            spans = (
                [(cell.low, cell.high)]
                if cell.n > 2
                else {(cell.low, cell.low), (cell.high, cell.high)}
            )
            self._stretches.extend(_GridCell(*span, cell.width) for span in spans)
        self._stretches.sort()


def _fits_capacity(index: _BoundaryIndex, shards: int, capacity: int) -> bool:
    """Return whether greedily filling each shard up to ``capacity`` covers the whole corpus."""
    position = 0
    for _ in range(shards):
        position = index.at_or_before(position + capacity)
    return position == index.total


def _find_balanced_boundaries(
    index: _BoundaryIndex, shards: int, capacity: int
) -> list[int]:
    """Choose boundaries that split the remaining bytes as evenly as possible with every shard within ``capacity``."""
    lower_bounds = [index.total]
    for _ in range(shards - 1):
        lower_bounds.append(index.at_or_after(lower_bounds[-1] - capacity))
    boundaries = [0]
    for remaining_shards in reversed(range(1, shards)):
        start = boundaries[-1]
        target = start - (start - index.total) // (remaining_shards + 1)
        before = index.at_or_before(target)
        after = index.at_or_after(target)
        nearest = (
            before if start < before and target - before <= after - target else after
        )
        boundaries.append(
            min(
                max(nearest, lower_bounds[remaining_shards]),
                index.at_or_before(start + capacity),
            )
        )
    return boundaries[1:]
