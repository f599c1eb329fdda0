"""Skew-aware joins between a large table and a dimension with one or a few rows per key."""

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast
from pyspark.sql.types import AtomicType, BinaryType, StringType

from marginlens.functions.sql import identifier
from marginlens.operators.frames import aggregate, join_summary, with_columns
from marginlens.session import shuffle_partitions
from marginlens.sources.scratch import checkpointed

MAX_BROADCAST_BYTES = 48 * 2**20

_HOT_KEY_SAMPLE = 0.02
_SALTS_PER_PARTITION = 4

# Maximum number of 64-bit words in the broadcast Bloom filter. Must be a power of two.
_FILTER_WORDS = 2**20


@dataclass(frozen=True)
class Lookup:
    """Join strategy for a pair of tables. Iterative jobs can choose it once and reuse it for many joins.

    A dimension whose estimated size fits in ``MAX_BROADCAST_BYTES`` is broadcast. A larger one uses a salted
    shuffle join, where each hot key gets a number of salts proportional to its share of the rows.

    The shuffle uses the session's partition count unless the caller sets ``tasks`` based on the table sizes. In that
    case a shuffle hash join is used: each task holds its dimension partition in memory, which avoids a sort.
    """

    key: str
    spread_by: str
    hot_keys: DataFrame | None
    tasks: int | None = None

    @classmethod
    def measure(
        cls,
        rows: DataFrame,
        dimension: DataFrame,
        key: str,
        spread_by: str,
        tasks: int | None = None,
    ) -> "Lookup":
        """Choose a broadcast or salted join. ``spread_by`` lists columns of ``rows`` that vary within a key."""
        if _estimate_size_bytes(dimension) <= MAX_BROADCAST_BYTES:
            return cls(key, spread_by, None)
        return cls.salted(rows, key, spread_by, tasks)

    @classmethod
    def salted(
        cls, rows: DataFrame, key: str, spread_by: str, tasks: int | None = None
    ) -> "Lookup":
        """Plan a salted shuffle join, for a dimension that is known to grow with ``rows``."""
        return cls(key, spread_by, _find_hot_keys(rows, key, tasks), tasks)

    @property
    def broadcasts(self) -> bool:
        """Whether this strategy uses a broadcast join."""
        return self.hot_keys is None

    def join(
        self, rows: DataFrame, dimension: DataFrame, how: str = "left"
    ) -> DataFrame:
        """Join on the key; ``how`` is 'left', 'inner', 'left_semi' or 'left_anti'."""
        if self.broadcasts:
            return rows.join(broadcast(dimension), self.key, how)
        hot_keys = broadcast(self.hot_keys)
        # Null keys never match, so they can be spread across all salts to avoid skew.
        salts = f"if({self.key} IS NULL, {_salt_budget(rows, self.tasks)}, coalesce(_salts, 1))"
        salted = with_columns(
            rows.join(hot_keys, self.key, "left"),
            _salt=f"pmod(xxhash64({self.spread_by}), {salts})",
        )
        replicated = dimension.join(hot_keys, self.key, "left").selectExpr(
            "* EXCEPT (_salts)",
            "explode(sequence(0L, coalesce(_salts, 1) - 1)) AS _salt",
        )
        keys = [self.key, "_salt"]
        if self.tasks:
            salted = salted.repartition(self.tasks, *keys)
            replicated = replicated.repartition(self.tasks, *keys).hint("shuffle_hash")
        return salted.join(replicated, keys, how).drop("_salt", "_salts")

    def join_busiest_in_place(
        self, rows: DataFrame, dimension: DataFrame, value: str, count: str
    ) -> DataFrame:
        """Look up one ``value`` per key. If the dimension is too large to broadcast in full, broadcast as many of the
        keys with the highest row ``count`` as fit, and shuffle only the remaining rows.
        """
        values = dimension.select(self.key, value)
        if self.broadcasts:
            return self.join(rows, values)
        # Safe to collect: counts that sum to n have fewer than sqrt(2n) distinct values.
        sizes = sorted(
            aggregate(dimension, [count], size=_total_size_expr(values)).collect(),
            reverse=True,
        )
        cutoff = sum(
            total <= MAX_BROADCAST_BYTES
            for total in accumulate(size for _, size in sizes)
        )
        if not cutoff:
            return self.join(rows, values)
        hot_values = dimension.filter(
            f"{count} >= {sizes[cutoff - 1][0]} AND {value} IS NOT NULL"
        ).select(self.key, value)
        broadcast_joined = rows.join(broadcast(hot_values), self.key, "left")
        shuffle_joined = self.join(
            broadcast_joined.filter(f"{value} IS NULL").drop(value), values
        )
        return broadcast_joined.filter(f"{value} IS NOT NULL").unionByName(
            shuffle_joined
        )


def lookup(
    rows: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "left",
    spread_by: str = "order_id",
) -> DataFrame:
    """Join ``rows`` to ``dimension``, which is read twice and so should be stored or checkpointed."""
    return Lookup.measure(rows, dimension, key, spread_by).join(rows, dimension, how)


def sparse_lookup(
    rows: DataFrame, dimension: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Run a 'left' or 'left_anti' ``lookup`` on an unskewed key. Rows ruled out by a Bloom filter skip the shuffle."""
    if _estimate_size_bytes(dimension) <= MAX_BROADCAST_BYTES:
        return rows.join(broadcast(dimension), key, how)
    flagged = with_bloom_filter_flag(rows, dimension, key, "_possible")
    joined = flagged.filter("_possible").join(dimension, key, how)
    return joined.unionByName(
        flagged.filter("NOT _possible"), allowMissingColumns=True
    ).drop("_possible")


def with_bloom_filter_flag(
    rows: DataFrame, keys: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, which is true for every row whose ``key`` is in ``keys``. False positives are possible.

    ``rows`` is not shuffled. The Bloom filter's size is bounded, so more keys mean more false positives.
    """
    key_hash = f"xxhash64(cast({key} AS {rows.schema[key].dataType.simpleString()}))"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (40, 48, 56)
    )
    word_index = f"{key_hash} & {_FILTER_WORDS - 1}"
    bloom_filter = aggregate(
        with_columns(keys, _word=word_index), ["_word"], _bits=f"bit_or({bitmask})"
    )
    joined = with_columns(rows, _word=word_index).join(
        broadcast(bloom_filter), "_word", "left"
    )
    return with_columns(
        joined, **{flag_col: f"(({bitmask}) & ~coalesce(_bits, 0L)) = 0"}
    ).drop("_word", "_bits")


def _estimate_size_bytes(dimension: DataFrame) -> int:
    return dimension.selectExpr(_total_size_expr(dimension)).first()[0] or 0


def _total_size_expr(dimension: DataFrame) -> str:
    """Return a SQL aggregate that estimates the rows' hash table size in bytes, erring on the high side."""
    size_exprs = [f"{16 * (len(dimension.columns) + 1)}L"]
    for field in dimension.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            size_exprs.append(f"coalesce(octet_length({identifier(field.name)}), 0)")
        elif not isinstance(field.dataType, AtomicType):
            size_exprs.append(
                f"coalesce(4L * octet_length(to_json({identifier(field.name)})), 0)"
            )
    return f"sum({' + '.join(size_exprs)})"


def _salt_budget(rows: DataFrame, tasks: int | None) -> int:
    return _SALTS_PER_PARTITION * (tasks or shuffle_partitions(rows.sparkSession))


def _find_hot_keys(rows: DataFrame, key: str, tasks: int | None) -> DataFrame:
    """Find the keys that need multiple salts. Shares sum to 1, so there are fewer such keys than the salt budget.

    Sampling affects only partition balance, never the join result.
    """
    counts = aggregate(
        rows.select(key).sample(_HOT_KEY_SAMPLE, seed=1), [key], seen="count(*)"
    )
    counts_with_total = join_summary(counts, aggregate(counts, total="sum(seen)"))
    salt_counts = counts_with_total.selectExpr(
        key, f"ceil({_salt_budget(rows, tasks)} * seen / total) AS _salts"
    )
    return checkpointed(salt_counts.filter("_salts > 1"))
