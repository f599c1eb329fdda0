"""Customer retention: segment transitions, lapsed customers and reactivations."""

import numpy as np
from pyspark.sql import DataFrame

from marginlens.functions.calendar import (
    month_start,
    count_months_inclusive,
    year_month,
)
from marginlens.functions.money import to_dollars
from marginlens.functions.sql import max_by_weight, over, percent
from marginlens.operators.frames import aggregate, join_summary, with_columns
from marginlens.operators.ledger import Ledger, roll_up
from marginlens.operators.segments import SEGMENTS, build_segment_expr
from marginlens.settings import SegmentSettings

PERSONAL_OUTREACH_THRESHOLD_USD = 500
REACTIVATION_DAYS = 30

# Placeholder segment for a customer before their first order.
NO_SEGMENT = "None"


def filter_lapsed_customers(
    customers: DataFrame, orders: DataFrame, settings: SegmentSettings
) -> DataFrame:
    """Filter per-customer totals to customers inactive beyond the at-risk threshold, adding ``silence_days``."""
    with_snapshot = join_summary(
        customers, aggregate(orders, snapshot="max(order_date)")
    )
    with_recency = with_columns(
        with_snapshot, silence_days="datediff(snapshot, last_order)"
    )
    return with_recency.filter(f"silence_days > {settings.at_risk_recency_days}")


def build_winback_list(
    orders: DataFrame, settings: SegmentSettings = SegmentSettings()
) -> DataFrame:
    """List lapsed customers with their lifetime value, favourite category, latest region and outreach type."""
    latest_order_expr = "max(struct(order_date, order_id, customer_region))"
    by_category = roll_up(
        Ledger.of(orders).entries, "customer_id", "category", latest=latest_order_expr
    )
    customers = roll_up(
        by_category,
        "customer_id",
        latest="max(latest)",
        favourite_category=max_by_weight("category", "net_cents"),
    )
    return filter_lapsed_customers(customers, orders, settings).selectExpr(
        "customer_id",
        "silence_days",
        f"{to_dollars('net_cents')} AS lifetime_value",
        "favourite_category",
        "latest.customer_region AS last_region",
        f"if(net_cents > {100 * PERSONAL_OUTREACH_THRESHOLD_USD}, 'personal', 'email') AS outreach",
    )


def count_segment_transitions(
    orders: DataFrame, settings: SegmentSettings = SegmentSettings()
) -> DataFrame:
    """Count customers by previous and current segment at each month end.

    An inactive customer's segment stops changing once the longest day threshold has passed. Inactivity
    is therefore expanded month by month up to that point, and the remainder is stored as one interval.
    """
    day_thresholds = (
        settings.champion_recency_days,
        settings.new_customer_window_days,
        settings.at_risk_recency_days,
    )
    months_until_stable = max(day_thresholds) // 28 + 2

    def build_month_end_segment_expr(
        month: str, order_count: str, last_order: str
    ) -> str:
        as_of_date = f"least(last_day({month}), data_end)"
        return build_segment_expr(
            order_count,
            f"datediff({as_of_date}, {last_order})",
            f"datediff({as_of_date}, joined)",
            settings,
        )

    customer_window = over(["customer_id"], "order_month")
    history = with_columns(
        _aggregate_customer_months(orders),
        joined=f"min(first_order) {customer_window}",
        so_far=f"sum(orders) {customer_window}",
        order_before=f"lag(last_order) {customer_window}",
        silent_until=f"coalesce(add_months(lead(order_month) {customer_window}, -1), {month_start('data_end')})",
    )
    month_offsets = f"sequence(0, least({months_until_stable}, int(months_between(silent_until, order_month))))"
    customer_months = with_columns(
        with_columns(history, step=f"explode({month_offsets})"),
        run_start="add_months(order_month, step)",
    )
    previous_month = "add_months(run_start, -1)"
    intervals = customer_months.selectExpr(
        "run_start",
        f"if(step = {months_until_stable}, silent_until, run_start) AS run_end",
        f"""CASE WHEN step > 0 THEN {build_month_end_segment_expr(previous_month, "so_far", "last_order")}
            WHEN order_before IS NULL THEN '{NO_SEGMENT}'
            ELSE {build_month_end_segment_expr(previous_month, "so_far - orders", "order_before")} END AS from_segment""",
        f"{build_month_end_segment_expr('run_start', 'so_far', 'last_order')} AS to_segment",
    )
    interval_counts = aggregate(intervals, intervals.columns, customers="count(*)")
    monthly_counts = with_columns(
        interval_counts,
        month=f"explode({count_months_inclusive('run_start', 'run_end')})",
    )
    labelled = with_columns(monthly_counts, snapshot_month=year_month("month"))
    return aggregate(
        labelled,
        ["snapshot_month", "from_segment", "to_segment"],
        customers="sum(customers)",
    )


def forecast_segments(
    orders: DataFrame,
    horizon_months: int = 12,
    settings: SegmentSettings = SegmentSettings(),
) -> DataFrame:
    """Forecast segment sizes for existing customers with a Markov chain fitted to historical transitions.

    Spark reduces the history to at most 6 by 5 transition counts; only that matrix is multiplied on the driver.
    """
    transitions = aggregate(
        count_segment_transitions(orders, settings),
        ["from_segment", "to_segment"],
        customers="sum(customers)",
    )
    states = (*SEGMENTS, NO_SEGMENT)
    counts = np.zeros((len(states), len(SEGMENTS)))
    for from_segment, to_segment, customer_count in transitions.collect():
        counts[states.index(from_segment), states.index(to_segment)] = customer_count
    outgoing_counts = counts[: len(SEGMENTS)].sum(axis=1, keepdims=True)
    transition_matrix = np.divide(
        counts[: len(SEGMENTS)],
        outgoing_counts,
        out=np.eye(len(SEGMENTS)),
        where=outgoing_counts > 0,
    )
    # A segment's current size is its incoming transitions minus its outgoing transitions.
    current_sizes = counts.sum(axis=0) - outgoing_counts.ravel()
    rows = [
        (months_ahead, segment, float(expected))
        for months_ahead in range(horizon_months + 1)
        for segment, expected in zip(
            SEGMENTS,
            current_sizes @ np.linalg.matrix_power(transition_matrix, months_ahead),
        )
    ]
    schema = "months_ahead int, customer_segment string, expected_customers double"
    return orders.sparkSession.createDataFrame(rows, schema)


def count_reactivations(
    orders: DataFrame, settings: SegmentSettings = SegmentSettings()
) -> DataFrame:
    """Count lapsed customers at each month end, and how many of them ordered again within 30 days."""
    gaps = with_columns(
        _aggregate_customer_months(orders),
        next_order=f"lead(first_order) {over(['customer_id'], 'order_month')}",
    )
    # Represent each lapse by the month ends it covers, so identical intervals are aggregated before the explode.
    lapse_intervals = gaps.selectExpr(
        f"{month_start(f'last_order + {settings.at_risk_recency_days + 1}')} AS first_month",
        f"add_months({month_start('coalesce(next_order, data_end)')}, -1) AS last_month",
        f"{month_start(f'next_order - {REACTIVATION_DAYS}')} AS back_from",
    ).filter("first_month <= last_month")
    lapse_counts = aggregate(
        lapse_intervals, lapse_intervals.columns, customers="count(*)"
    )
    zero_fill_interval = aggregate(
        orders,
        first_month="min(order_date)",
        last_month="max(order_date)",
        customers="0L",
    )
    monthly_counts = with_columns(
        lapse_counts.unionByName(zero_fill_interval, allowMissingColumns=True),
        month=f"explode({count_months_inclusive('first_month', 'last_month')})",
    )
    cutoff_counts = aggregate(
        with_columns(monthly_counts, cutoff_date="last_day(month)"),
        ["cutoff_date"],
        lapsed_customers="sum(customers)",
        reactivated_customers="sum(if(month >= back_from, customers, 0))",
    )
    rates = with_columns(
        cutoff_counts,
        reactivation_rate_pct=percent("reactivated_customers", "lapsed_customers"),
    )
    return (
        join_summary(rates, _get_max_order_date(orders))
        .filter(f"cutoff_date + {REACTIVATION_DAYS} <= data_end")
        .drop("data_end")
    )


def _get_max_order_date(orders: DataFrame) -> DataFrame:
    return aggregate(orders, data_end="max(order_date)")


def _aggregate_customer_months(orders: DataFrame) -> DataFrame:
    """Aggregate to one row per customer and active month, keeping window partitions small even for resellers."""
    customer_months = aggregate(
        with_columns(orders, order_month=month_start("order_date")),
        ["customer_id", "order_month"],
        first_order="min(order_date)",
        last_order="max(order_date)",
        orders="count(*)",
    )
    return join_summary(customer_months, _get_max_order_date(orders))
