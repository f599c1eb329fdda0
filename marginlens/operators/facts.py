"""Build the fact table: cleaned orders enriched with monetary columns, product return rate and customer segment."""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from marginlens.functions.calendar import month_start
from marginlens.operators.features import product_return_rates, with_order_features
from marginlens.operators.frames import aggregate, with_columns
from marginlens.operators.lookup import Lookup
from marginlens.operators.segments import assign_segments
from marginlens.session import run_concurrently
from marginlens.settings import SegmentSettings
from marginlens.sources.scratch import checkpointed

# Approximate number of orders a write task can sort without spilling to disk.
ORDERS_PER_TASK = 750_000

_REPAIR_FLAGS = ("quantity_adjusted", "unit_price_imputed")


def to_fact_rows(orders: DataFrame) -> DataFrame:
    """Add the row-level fact columns. Repair flags default to false for orders that skipped cleaning."""
    default_flags = {
        name: "false" for name in _REPAIR_FLAGS if name not in orders.columns
    }
    numeric_casts = {
        name: f"double({name})" for name in ("unit_price", "unit_cost", "discount_pct")
    }
    return with_order_features(with_columns(orders, **default_flags, **numeric_casts))


def compute_aggregate_columns(
    rows: DataFrame, settings: SegmentSettings = SegmentSettings()
) -> list[DataFrame]:
    """Compute product return rates and customer segments over all orders, as two (key, value, n_orders) tables."""

    def compute_segments() -> DataFrame:
        agg_exprs = {
            "orders": "count(*)",
            "first_order": "min(order_date)",
            "last_order": "max(order_date)",
        }
        customers = checkpointed(aggregate(rows, ["customer_id"], **agg_exprs))
        segmented = assign_segments(customers, customers, settings)
        return segmented.selectExpr(
            "customer_id", "customer_segment", "orders AS n_orders"
        )

    return_rates = product_return_rates(rows, n_orders="count(*)")
    return run_concurrently(
        rows.sparkSession, lambda: checkpointed(return_rates), compute_segments
    )


def with_aggregate_columns(
    rows: DataFrame, aggregates: Sequence[DataFrame]
) -> DataFrame:
    """Add or replace the columns produced by ``compute_aggregate_columns``."""
    return _apply_lookups(rows, _plan_lookups(rows, aggregates))


def build_facts(
    orders: DataFrame, settings: SegmentSettings = SegmentSettings()
) -> DataFrame:
    """All standard fact columns, and whatever extra columns the orders have, dealt out to tasks for writing.

    The orders are gathered by month unless a join has to shuffle them anyway. Either way, more orders make more tasks,
    not larger ones. The money columns, which would nearly double a shuffle, are worked out last.
    """
    aggregates = compute_aggregate_columns(orders, settings)
    lookups = _plan_lookups(orders, aggregates, _count_write_tasks(aggregates[0]))
    if shuffle_keys := [lookup.key for lookup, _ in lookups if not lookup.broadcasts]:
        return to_fact_rows(_apply_lookups(orders, lookups, deal_by=shuffle_keys[-1]))
    enriched = with_columns(
        _apply_lookups(orders, lookups), _month=month_start("order_date")
    )
    return to_fact_rows(enriched.hint("rebalance", "_month").drop("_month"))


def _count_write_tasks(counts: DataFrame) -> int:
    """Return the number of write tasks needed for the total ``n_orders`` in ``counts``, at least one per core."""
    order_count = counts.selectExpr("sum(n_orders)").first()[0] or 0
    return max(
        math.ceil(order_count / ORDERS_PER_TASK),
        counts.sparkSession.sparkContext.defaultParallelism,
    )


def _plan_lookups(
    rows: DataFrame, aggregates: Sequence[DataFrame], num_tasks: int | None = None
) -> list[tuple[Lookup, DataFrame]]:
    """Pair each table with its join strategy. Shuffle joins come first, while the rows are narrowest."""
    salt_cols = "order_id, line_no" if "line_no" in rows.columns else "order_id"
    planners = (
        partial(
            Lookup.measure,
            rows,
            table.drop("n_orders"),
            table.columns[0],
            salt_cols,
            num_tasks,
        )
        for table in aggregates
    )
    lookups = zip(
        run_concurrently(rows.sparkSession, *planners), aggregates, strict=True
    )
    return sorted(lookups, key=lambda pair: pair[0].broadcasts)


def _apply_lookups(
    rows: DataFrame,
    lookups: Sequence[tuple[Lookup, DataFrame]],
    deal_by: str | None = None,
) -> DataFrame:
    """Join each lookup table. The join on key ``deal_by`` shuffles every row; the others minimise shuffling."""
    for lookup, table in lookups:
        join_key, value_col = table.columns[:2]
        if join_key != deal_by and "n_orders" in table.columns:
            rows = lookup.join_busiest_in_place(
                rows.drop(value_col), table, value_col, "n_orders"
            )
        else:
            rows = lookup.join(rows.drop(value_col), table.select(join_key, value_col))
    segment_expr = "coalesce(customer_segment, raise_error('an order without a customer has no segment'))"
    return with_columns(rows, customer_segment=segment_expr)
