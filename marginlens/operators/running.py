"""Totals, running totals, ranks and exact medians for data too large to sort in one task.

An unpartitioned window runs in a single task. To avoid that, rows are range-partitioned by sort key,
the window is evaluated per range, and each result is combined with the aggregate of preceding ranges.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    from_json,
    lit,
    struct,
    try_element_at,
    when,
)

from marginlens.functions.sql import over
from marginlens.operators.frames import aggregate, join_summary, with_columns
from marginlens.operators.lookup import lookup
from marginlens.session import shuffle_partitions
from marginlens.sources.scratch import checkpointed

MIN_RANGE_ROWS = 50_000

_RANGES_PER_PARTITION = 4
_SAMPLES_PER_RANGE = 20

# SQL templates that combine a range's local running value with the offset from preceding ranges.
_COMBINE_TEMPLATES = {
    "sum": "{own} + coalesce({carried}, 0)",
    "max": "greatest({own}, {carried})",
}


def with_group_totals(
    df: DataFrame, by: Sequence[str] = (), **agg_exprs: str
) -> DataFrame:
    """Add ``agg_exprs``, computed per ``by`` group, to every row without moving a group into one partition."""
    checkpointed_df = checkpointed(df)
    return join_summary(
        checkpointed_df, aggregate(checkpointed_df, by, **agg_exprs), by
    )


def top(
    rows: DataFrame,
    order: Sequence[str],
    count: int,
    rank_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the first ``count`` rows per ``by`` group in ascending ``order``, ranked from 1 in ``rank_col``.

    With or without ``by``, Spark applies the limit within each task before the shuffle.
    """
    if not by:
        rows = rows.orderBy(*map(expr, order)).limit(count)
    return with_columns(
        rows, **{rank_col: f"row_number() {over(by, ', '.join(order))}"}
    ).filter(f"{rank_col} <= {count}")


def with_running_aggregates(
    rows: DataFrame,
    order: Sequence[str],
    by: Sequence[str] = (),
    function: str = "sum",
    min_range_rows: int | None = None,
    **value_exprs: str,
) -> DataFrame:
    """Add a running 'sum' or 'max' of each of ``value_exprs`` within each ``by`` group.

    The ``order`` columns sort ascending and must uniquely identify rows within a group. ``rows`` is scanned
    several times, so it should be materialized or checkpointed. Use a small ``min_range_rows`` for wide rows.
    """
    row_count = rows.count()
    max_ranges = _RANGES_PER_PARTITION * shuffle_partitions(rows.sparkSession)
    num_ranges = min(
        math.ceil(row_count / (min_range_rows or MIN_RANGE_ROWS)), max_ranges
    )
    partitioned = _with_range_number(rows, [*by, *order], row_count, num_ranges)
    running_window = over(["_range", *by], ", ".join(order), "ROWS UNBOUNDED PRECEDING")
    local_aggs = with_columns(
        partitioned,
        **{
            name: f"{function}({value}) {running_window}"
            for name, value in value_exprs.items()
        },
    )
    if num_ranges <= 1:
        return local_aggs.drop("_range")

    join_key = f"struct({', '.join(['_range', *by])})"
    preceding_window = over(
        by, "_range", "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    range_aggs = aggregate(
        partitioned,
        ["_range", *by],
        **{name: f"{function}({value})" for name, value in value_exprs.items()},
    )
    offsets = range_aggs.selectExpr(
        f"{join_key} AS _part",
        f"count(*) {preceding_window} AS _earlier_parts",
        *(
            f"{function}({name}) {preceding_window} AS _carried_{name}"
            for name in value_exprs
        ),
    )
    # Only a range's first group can start in an earlier range, so at most one row per range is broadcast.
    joined = with_columns(local_aggs, _part=join_key).join(
        broadcast(offsets.filter("_earlier_parts > 0")), "_part", "left"
    )
    combined_exprs = {
        name: _COMBINE_TEMPLATES[function].format(own=name, carried=f"_carried_{name}")
        for name in value_exprs
    }
    return with_columns(joined, **combined_exprs).drop("_range", *offsets.columns)


def with_row_number(
    rows: DataFrame, order: Sequence[str], output_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add a gapless, 1-based row number within each ``by`` group."""
    return with_running_aggregates(rows, order, by, **{output_col: "1L"})


def exact_median(counts: DataFrame, value: str, by: str | None = None) -> DataFrame:
    """Compute the exact ``median`` of ``value`` weighted by the count ``n``, overall or per non-null ``by``.

    Avoids Spark's built-in ``median``, which collects every distinct value of a group in one task.
    """
    group_cols = [by] if by else []
    histogram = checkpointed(
        aggregate(
            counts.dropna(subset=[*group_cols, value]), [*group_cols, value], n="sum(n)"
        )
    )
    totals = aggregate(histogram, group_cols, total="sum(n)")
    ranked = with_running_aggregates(histogram, [value], group_cols, seen="n")
    ranked = (
        lookup(ranked, totals, by, spread_by=value)
        if by
        else join_summary(ranked, totals)
    )
    median_rows = ranked.filter("2 * seen >= total AND 2 * (seen - n) <= total")
    # Average as decimals so that 33.54 and 33.56 give exactly the same double as parsing '33.55'.
    low, high = (
        f"try_cast({agg_func}({value}) AS DECIMAL(34, 18))"
        for agg_func in ("min", "max")
    )
    return aggregate(
        median_rows,
        group_cols,
        median=f"coalesce(double(({low} + {high}) * 0.5), min({value}) / 2 + max({value}) / 2)",
    )


def _with_range_number(
    rows: DataFrame, sort_cols: Sequence[str], size: int, num_ranges: int
) -> DataFrame:
    """Assign each row a ``_range`` by binary search over sampled range bounds.

    The bounds are a literal in the query plan, so assignment is deterministic across task retries.
    Sampling affects only how balanced the ranges are, never the final result.
    """
    partitioned = rows.withColumn("_range", lit(0))
    if num_ranges <= 1:
        return partitioned
    sort_key = struct(*sort_cols)
    sample = rows.select(sort_key.alias("key")).sample(
        min(1.0, num_ranges * _SAMPLES_PER_RANGE / size), seed=1
    )
    sorted_keys = aggregate(sample, keys="sort_array(collect_list(key))")
    bounds_expr = f"transform(sequence(1L, {num_ranges - 1}), i -> get(keys, int(i * size(keys) div {num_ranges})))"
    bounds = from_json(
        lit(sorted_keys.selectExpr(f"to_json({bounds_expr})").first()[0]),
        sorted_keys.schema["keys"].dataType,
    )
    for power in reversed(range((num_ranges - 1).bit_length())):
        candidate_range = col("_range") + 2**power
        meets_lower_bound = sort_key >= try_element_at(bounds, candidate_range)
        partitioned = partitioned.withColumn(
            "_range", when(meets_lower_bound, candidate_range).otherwise(col("_range"))
        )
    return partitioned
