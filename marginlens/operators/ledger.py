"""Additive measures from which all metrics and findings are derived."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame

from marginlens.functions.calendar import month_start
from marginlens.functions.money import to_dollars, to_cents
from marginlens.functions.sql import max_by_weight, over, percent, ratio
from marginlens.operators.features import with_amounts
from marginlens.operators.frames import aggregate, with_columns
from marginlens.session import run_concurrently
from marginlens.sources.scratch import checkpointed

_KEYS = (
    "order_id",
    "order_date",
    "order_year_month",
    "customer_id",
    "customer_region",
    "customer_segment",
    "product_id",
    "product_name",
    "category",
)

# Per-order SQL expression for each additive measure.
_SUMS = {
    "orders": "1L",
    "returned_orders": "bigint(returned)",
    "units": "bigint(quantity)",
    "discount_sum": "double(discount_pct)",
    "gross_cents": "gross_cents",
    "net_cents": "if(returned, 0, gross_cents)",
    "cogs_cents": "cogs_cents",
    "profit_cents": "if(returned, -cogs_cents, sale_profit_cents)",
    "refund_cents": "if(returned, gross_cents, 0)",
    "writeoff_cents": "if(returned, cogs_cents, 0)",
}

# Reporting metrics, derived from the additive measures at any grain.
METRIC_EXPRESSIONS = {
    "gross_revenue": to_dollars("gross_cents"),
    "net_revenue": to_dollars("net_cents"),
    "cogs": to_dollars("cogs_cents"),
    "net_profit": to_dollars("profit_cents"),
    "refunded": to_dollars("refund_cents"),
    "writeoff": to_dollars("writeoff_cents"),
    "returns_cost": to_dollars("refund_cents + writeoff_cents"),
    "margin_pct": percent("profit_cents", "net_cents"),
    "return_rate_pct": percent("returned_orders", "orders"),
    "aov": ratio("net_cents", "100 * orders"),
    "avg_discount_pct": ratio("discount_sum", "orders"),
}

# Grouping keys of the summary tables that cover a full analysis, smallest table first.
CELL_KEYS = ("order_month", "customer_region", "category", "customer_segment")
PRODUCT_KEYS = ("product_id", "product_name", "category", "return_reason")
CUSTOMER_KEYS = ("customer_id", "customer_region", "customer_segment")
SUMMARY_KEYS = {
    "cells": CELL_KEYS,
    "products": PRODUCT_KEYS,
    "customers": CUSTOMER_KEYS,
}


def metric_select_exprs(*names: str) -> list[str]:
    """Build ``selectExpr`` arguments, expanding known metric names and passing anything else through."""
    return [
        f"{METRIC_EXPRESSIONS[name]} AS {name}" if name in METRIC_EXPRESSIONS else name
        for name in names
    ]


def roll_up(entries: DataFrame, *keys: str, **extra: str) -> DataFrame:
    """Aggregate ledger entries by ``keys``, producing ledger entries at a coarser grain."""
    sums = {name: f"coalesce(sum({name}), 0)" for name in _SUMS}
    return aggregate(
        entries,
        keys,
        **sums,
        first_order="min(first_order)",
        last_order="max(last_order)",
        **extra,
    )


def running_totals(totals: DataFrame, keys: Sequence[str], period: str) -> DataFrame:
    """Compute cumulative totals per ``keys`` over ``period`` and add ``next_<period>``, the next period with data."""
    window = over(keys, period)
    sums = {name: f"sum({name}) {window}" for name in _SUMS}
    next_period = {f"next_{period}": f"lead({period}) {window}"}
    return with_columns(
        totals, **sums, **next_period, first_order=f"min(first_order) {window}"
    )


@dataclass(frozen=True)
class Ledger:
    """Orders represented as additive measures (counts and cents) that can be aggregated by any dimension.

    ``by`` lists the columns that identify independent slices, such as saved dashboard views; every
    metric is then computed for all slices at once. ``whole`` is the unsliced source ledger.
    """

    entries: DataFrame
    by: tuple[str, ...] = ()
    whole: "Ledger | None" = None
    summaries: tuple[DataFrame, ...] = ()

    @classmethod
    def of(cls, orders: DataFrame) -> "Ledger":
        """Build a ledger from typed orders or a fact table. A fact table's stored amounts are not recomputed."""
        input_columns = set(orders.columns)
        if {"gross_revenue", "cogs", "net_profit"} <= input_columns:
            amounts = with_columns(
                orders,
                gross_cents=to_cents("gross_revenue"),
                cogs_cents=to_cents("cogs"),
                sale_profit_cents=to_cents("net_profit"),
            )
        else:
            amounts = with_amounts(
                orders, "gross_cents", "cogs_cents", "sale_profit_cents"
            )
        entries = amounts.selectExpr(
            *(name for name in _KEYS if name in input_columns),
            f"{month_start('order_date')} AS order_month",
            "if(returned, return_reason, NULL) AS return_reason",
            "order_date AS first_order",
            "order_date AS last_order",
            *(f"{expr} AS {name}" for name, expr in _SUMS.items()),
        )
        return cls(entries)

    def summarised(
        self,
        groupings: Sequence[tuple[str, ...]] = (CELL_KEYS, PRODUCT_KEYS, CUSTOMER_KEYS),
    ) -> "Ledger":
        """Materialise summary tables so that later metrics do not rescan the orders.

        It is cheaper to omit a grouping that will be used only once.
        """
        jobs = [
            partial(checkpointed, self.totals(*self.known(keys))) for keys in groupings
        ]
        return replace(
            self, summaries=tuple(run_concurrently(self.entries.sparkSession, *jobs))
        )

    def without_reasons(self) -> "Ledger":
        """Return a copy with ``return_reason`` set to null, to avoid the cost of aggregating by reason."""
        entries, *summaries = (
            with_columns(df, return_reason="string(NULL)")
            for df in (self.entries, *self.summaries)
        )
        return replace(self, entries=entries, summaries=tuple(summaries))

    def known(self, keys: Sequence[str]) -> list[str]:
        """Return the ``keys`` present in the entries' schema. Only fact tables include customer segments."""
        return [key for key in keys if key in self.entries.columns]

    def having(self, *keys: str) -> DataFrame:
        """Return the smallest summary table with the given columns, falling back to the full entries."""
        return next(
            (
                summary
                for summary in self.summaries
                if set(keys) <= set(summary.columns)
            ),
            self.entries,
        )

    def totals(self, *keys: str) -> DataFrame:
        """Sum the measures per slice and ``keys``. Spark prunes aggregates that are unused downstream."""
        return roll_up(self.having(*keys), *self.by, *keys)

    def totals_with_top_reason(self, *keys: str) -> DataFrame:
        """Return ``totals`` with each group's most frequent return reason as ``top_return_reason`` ('' if none)."""
        top_reason = (
            f"coalesce({max_by_weight('return_reason', 'returned_orders')}, '')"
        )
        return roll_up(
            self.totals(*keys, "return_reason"),
            *self.by,
            *keys,
            top_return_reason=top_reason,
        )

    def distinct(self, column: str, alias: str, *keys: str) -> DataFrame:
        """Compute the exact distinct count of ``column`` per slice and ``keys``."""
        return aggregate(
            self.having(column, *keys),
            [*self.by, *keys],
            **{alias: f"count(DISTINCT {column})"},
        )

    def across(self, order_by: str = "") -> str:
        """Return a window partitioned by slice. A slice runs in one task, so use only on month or segment totals."""
        return over(self.by, order_by)
