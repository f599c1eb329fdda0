"""Apply late-arriving return notices and updates to existing orders."""

from pyspark.sql import DataFrame

from marginlens.functions.money import to_dollars, to_cents
from marginlens.operators.cleaning import UNKNOWN_REASON
from marginlens.operators.frames import aggregate, with_columns, union_by_name
from marginlens.operators.lookup import lookup


def validate_notices(notices: DataFrame, orders: DataFrame) -> DataFrame:
    """Deduplicate return notices and add a ``reject_reason``, which is null for valid notices."""
    order_dates = orders.select("order_id", "order_date")
    reason_expr = """CASE
        WHEN order_id IS NULL THEN 'no_order_id'
        WHEN order_date IS NULL THEN 'unknown_order'
        WHEN returned_at IS NULL THEN 'no_return_time'
        WHEN date(returned_at) < order_date THEN 'before_order' END"""
    joined = lookup(notices.distinct(), order_dates, "order_id", spread_by="notice_id")
    return with_columns(joined, reject_reason=reason_expr).select(
        *notices.columns, "reject_reason"
    )


def get_earliest_notices(validated_notices: DataFrame) -> DataFrame:
    """Return the ``notice_reason`` of each order's earliest valid notice, breaking ties by lowest notice ID."""
    reason_expr = f"coalesce(min_by(return_reason, struct(returned_at, notice_id)), '{UNKNOWN_REASON}')"
    return aggregate(
        validated_notices.filter("reject_reason IS NULL"),
        ["order_id"],
        notice_reason=reason_expr,
    )


def get_newly_returned_orders(
    orders: DataFrame, earliest_notices: DataFrame
) -> DataFrame:
    """Return the updated rows for orders that a notice newly marks as returned. Existing returns are never reverted."""
    matched = lookup(
        orders.filter("NOT returned"), earliest_notices, "order_id", "inner"
    )
    return with_columns(matched, returned="true", return_reason="notice_reason").drop(
        "notice_reason"
    )


def monthly_summary(orders: DataFrame) -> DataFrame:
    """Aggregate order count, return count and net revenue by month. Requires the order feature columns."""
    net_revenue_expr = to_dollars(f"sum({to_cents('net_revenue')})")
    agg_exprs = {
        "orders": "count(*)",
        "returned_orders": "count_if(returned)",
        "net_revenue": net_revenue_expr,
    }
    return aggregate(orders, ["order_year_month"], **agg_exprs)


def compute_monthly_restatements(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute totals before and after an upsert for each month containing an update or an order it replaces.

    The merged table is never materialised: new totals are the old totals minus replaced orders plus updates.
    """
    flagged = lookup(
        existing, updates.selectExpr("order_id", "true AS touched"), "order_id"
    )
    versions = [
        with_columns(flagged, before="1", after="if(touched, 0, 1)"),
        with_columns(updates, touched="true", before="0", after="1"),
    ]
    monthly_totals = aggregate(
        with_columns(union_by_name(versions), net_cents=to_cents("net_revenue")),
        ["order_year_month"],
        touched="any(touched)",
        orders_before="sum(before)",
        orders_after="sum(after)",
        returned_before="sum(int(returned) * before)",
        returned_after="sum(int(returned) * after)",
        net_before=to_dollars("sum(net_cents * before)"),
        net_after=to_dollars("sum(net_cents * after)"),
    )
    return monthly_totals.filter("touched").drop("touched")
