"""Post-load monitoring: revenue reconciliation, data freshness and drift detection."""

from pyspark.sql import DataFrame

from marginlens.functions.calendar import month_start, year_month
from marginlens.functions.money import to_dollars
from marginlens.functions.sql import (
    max_by_weight,
    over,
    percent,
    ratio,
    round_off_float_noise,
)
from marginlens.operators.cleaning import UNKNOWN_REASON
from marginlens.operators.features import with_amounts
from marginlens.operators.findings import MIN_SHARE_LOSS_PP
from marginlens.operators.frames import aggregate, join_summary, with_columns
from marginlens.operators.ledger import Ledger, metric_select_exprs
from marginlens.operators.lookup import lookup
from marginlens.operators.running import with_group_totals
from marginlens.sources.scratch import checkpointed

# Number of preceding months with data that form the drift baseline.
BASELINE_MONTHS = 3

_BASELINE_FRAME = f"BETWEEN {BASELINE_MONTHS} PRECEDING AND 1 PRECEDING"


def reconcile_revenue(orders: DataFrame) -> DataFrame:
    """Reconcile monthly list value, discounts and refunds with net revenue and profit.

    Profit is rounded from unrounded net revenue, so it can be off by a few cents. Revenue must match exactly.
    """
    amounts = with_amounts(
        orders, "list_cents", "gross_cents", "cogs_cents", "sale_profit_cents"
    )
    monthly_totals = aggregate(
        with_columns(amounts, order_month=month_start("order_date")),
        ["order_month"],
        list_cents="sum(list_cents)",
        gross_cents="sum(gross_cents)",
        refund_cents="sum(if(returned, gross_cents, 0))",
        net_cents="sum(if(returned, 0, gross_cents))",
        cogs_cents="sum(cogs_cents)",
        profit_cents="sum(if(returned, -cogs_cents, sale_profit_cents))",
    )
    return monthly_totals.selectExpr(
        f"{year_month('order_month')} AS order_year_month",
        f"{to_dollars('list_cents')} AS list_value",
        f"{to_dollars('list_cents - gross_cents')} AS discounts",
        *metric_select_exprs(
            "gross_revenue", "refunded", "net_revenue", "cogs", "net_profit"
        ),
        "gross_cents - net_cents - refund_cents AS revenue_gap_cents",
        "net_cents - cogs_cents - profit_cents AS profit_gap_cents",
        "gross_cents = net_cents + refund_cents AS reconciled",
    )


def compute_return_rate_drift(orders: DataFrame) -> DataFrame:
    """Compare each category's monthly return rate with the pooled rate of its baseline months."""
    baseline_window = over(["category"], "order_month", f"ROWS {_BASELINE_FRAME}")
    monthly_totals = Ledger.of(orders.filter("category IS NOT NULL")).totals(
        "category", "order_month"
    )
    rates = monthly_totals.selectExpr(
        "category",
        f"{year_month('order_month')} AS order_year_month",
        *metric_select_exprs("orders", "return_rate_pct"),
        f"coalesce(sum(orders) {baseline_window}, 0) AS baseline_orders",
        f"{percent(f'sum(returned_orders) {baseline_window}', f'sum(orders) {baseline_window}')} AS baseline_rate_pct",
    )
    return with_columns(rates, drift_pp="return_rate_pct - baseline_rate_pct")


def compute_return_reason_drift(orders: DataFrame) -> DataFrame:
    """Measure how far each category's monthly return reason distribution is from its baseline.

    Uses total variation distance: half the sum of absolute share differences. Share gains and losses
    cancel out, so this equals the sum of the gains, and reasons absent from a month need no rows.
    """
    returns = orders.filter("returned AND category IS NOT NULL").selectExpr(
        "category",
        f"{month_start('order_date')} AS order_month",
        f"coalesce(return_reason, '{UNKNOWN_REASON}') AS reason",
    )
    month_keys = ["category", "order_month"]
    reason_counts = checkpointed(
        aggregate(returns, [*month_keys, "reason"], n="count(*)")
    )
    monthly_totals = aggregate(reason_counts, month_keys, total="sum(n)").selectExpr(
        "struct(category, order_month) AS cell",
        "total",
        f"row_number() {over(['category'], 'order_month')} AS month_no",
        f"sum(total) {over(['category'], 'order_month', f'ROWS {_BASELINE_FRAME}')} AS baseline_total",
    )
    joined = lookup(
        with_columns(reason_counts, cell="struct(category, order_month)"),
        monthly_totals,
        "cell",
        spread_by="reason",
    )
    baseline_count_expr = f"coalesce(sum(n) {over(['category', 'reason'], 'month_no', f'RANGE {_BASELINE_FRAME}')}, 0)"
    share_changes = with_columns(
        joined,
        order_year_month=year_month("order_month"),
        gain=f"n / total - {ratio(baseline_count_expr, 'baseline_total')}",
    )
    return aggregate(
        share_changes,
        ["category", "order_year_month"],
        returned_orders="sum(n)",
        top_return_reason=max_by_weight("reason", "n"),
        top_reason_share_pct=percent("max(n)", "sum(n)"),
        mix_distance="if(count(gain) = 0, NULL, least(sum(greatest(gain, 0D)), 1D))",
    )


def flag_revenue_share_drops(orders: DataFrame) -> DataFrame:
    """Return the revenue share of every region-month pair, flagging drops of at least ``MIN_SHARE_LOSS_PP``."""
    region_months = Ledger.of(orders).totals("customer_region", "order_month")
    region_months = checkpointed(
        region_months.select("customer_region", "order_month", "orders", "net_cents")
    )
    monthly_totals = aggregate(
        region_months, ["order_month"], month_cents="sum(net_cents)"
    )
    calendar = aggregate(
        monthly_totals, calendar="collect_list(struct(order_month, month_cents))"
    )
    regions = region_months.select("customer_region").distinct()
    grid = join_summary(regions, calendar).selectExpr(
        "customer_region", "inline(calendar)"
    )
    filled = join_summary(
        grid, region_months, ["customer_region", "order_month"]
    ).fillna(0)
    shares = with_columns(filled, share_pct=percent("net_cents", "month_cents"))
    share_changes = with_columns(
        shares,
        share_change_pp=f"share_pct - lag(share_pct) {over(['customer_region'], 'order_month')}",
    )
    return share_changes.selectExpr(
        "customer_region",
        f"{year_month('order_month')} AS order_year_month",
        *metric_select_exprs("orders", "net_revenue", "share_pct", "share_change_pp"),
        f"({round_off_float_noise('share_change_pp')} <= -{MIN_SHARE_LOSS_PP}) IS TRUE AS alert",
    )


def check_freshness(booked_orders: DataFrame, typed_orders: DataFrame) -> DataFrame:
    """Report row count, date range and staleness for the booked orders and each sales channel of an export."""
    coverage_aggs = {
        "row_count": "count(*)",
        "first_order_date": "min(order_date)",
        "last_order_date": "max(order_date)",
    }
    booked_stats = with_columns(
        aggregate(booked_orders, **coverage_aggs),
        dataset="'booked_orders'",
        channel="'all'",
    )
    channel_stats = aggregate(
        with_columns(
            typed_orders,
            dataset="'raw_orders'",
            channel="coalesce(sales_channel, 'unknown')",
        ),
        ["dataset", "channel"],
        **coverage_aggs,
        last_received_at="max(received_at)",
        max_delay_days="max(datediff(date(received_at), order_date))",
    )
    source_stats = channel_stats.unionByName(booked_stats, allowMissingColumns=True)
    return with_group_totals(source_stats, newest="max(last_order_date)").selectExpr(
        "dataset",
        "channel",
        *coverage_aggs,
        "datediff(newest, last_order_date) AS days_behind",
        "last_received_at",
        "max_delay_days",
    )
