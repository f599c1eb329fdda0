"""Backfill the ranked findings as of every month end, computing all months at once."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from marginlens.functions.calendar import count_months_inclusive, year_month
from marginlens.operators.frames import aggregate, join_summary, with_columns
from marginlens.operators.insights import (
    collect_candidates,
    rank_candidates,
    standard_rules,
)
from marginlens.operators.ledger import CELL_KEYS, Ledger, running_totals
from marginlens.operators.metrics import LISTING_KEYS
from marginlens.operators.segments import with_segment
from marginlens.settings import Settings
from marginlens.sources.scratch import checkpointed


def build_month_end_ledger(ledger: Ledger, settings: Settings = Settings()) -> Ledger:
    """Build a cumulative snapshot for each ``month_end`` from the first order to the last.

    Orders are not replicated. Instead, running monthly totals per customer and product are forward-filled
    until their next order. Customers are segmented as of each snapshot's last order.
    """
    cells = checkpointed(
        ledger.totals(*(key for key in CELL_KEYS if key != "customer_segment"))
    )
    last_month = aggregate(cells, last_month="max(order_month)")

    def explode_months(totals: DataFrame, end: str) -> DataFrame:
        return with_columns(
            join_summary(totals, last_month),
            month_end=f"explode({count_months_inclusive('order_month', end)})",
        )

    def accumulate_totals(*keys: str) -> DataFrame:
        cumulative = running_totals(
            ledger.totals(*keys, "order_month"), keys, "order_month"
        )
        return explode_months(
            cumulative, "coalesce(add_months(next_order_month, -1), last_month)"
        ).drop("order_month")

    snapshots = checkpointed(explode_months(cells, "last_month"))
    # Safe to broadcast: there is only one row per month.
    snapshot_dates = broadcast(
        aggregate(snapshots, ["month_end"], snapshot="max(last_order)")
    )
    customers = with_segment(
        accumulate_totals("customer_id").join(snapshot_dates, "month_end"),
        settings.segmentation,
    )
    return Ledger(
        customers,
        ("month_end",),
        summaries=(snapshots, accumulate_totals(*LISTING_KEYS)),
    )


def build_ranking_history(ledger: Ledger, settings: Settings = Settings()) -> DataFrame:
    """Return, per month, the findings ranked in that month or the previous one, with both ranks and a status."""
    snapshots = build_month_end_ledger(ledger, settings).without_reasons()
    candidates = collect_candidates(
        snapshots, standard_rules(snapshots, settings)
    ).drop("details")
    keys = ["month_end", "insight_key"]
    ranked = rank_candidates(candidates, snapshots.by, settings.analysis).select(
        *keys, "insight_rank", "impact_usd"
    )
    ranked = checkpointed(ranked)
    previous = with_columns(ranked, month_end="add_months(month_end, 1)").toDF(
        *keys, "prev_rank", "prev_impact_usd"
    )
    joined = ranked.join(
        previous.join(snapshots.having().select("month_end"), "month_end", "left_semi"),
        keys,
        "full",
    )
    status_expr = """CASE
        WHEN prev_rank IS NULL THEN 'new'
        WHEN insight_rank IS NOT NULL THEN 'continuing'
        WHEN still_fires THEN 'outranked'
        ELSE 'cleared' END"""
    return join_summary(
        joined, aggregate(candidates, keys, still_fires="true"), keys
    ).selectExpr(
        f"{year_month('month_end')} AS snapshot_month",
        "insight_key",
        f"{status_expr} AS status",
        *("insight_rank", "impact_usd", "prev_rank", "prev_impact_usd"),
    )
