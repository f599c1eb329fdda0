"""Customer segmentation by recency and frequency, as of the latest order date rather than the current date."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from marginlens.functions.money import to_dollars
from marginlens.functions.sql import percent
from marginlens.operators.frames import join_summary, with_columns
from marginlens.operators.ledger import Ledger, metric_select_exprs, roll_up
from marginlens.settings import SegmentSettings

# Segment names, in rule evaluation order.
SEGMENTS = ("Champion", "New", "Loyal", "At Risk", "Occasional")
AT_RISK = "At Risk"


def build_segment_expr(
    order_count: str, recency: str, tenure: str, settings: SegmentSettings
) -> str:
    """Build the SQL expression that assigns a segment from order count and days since the last and first orders."""
    return f"""CASE
        WHEN {order_count} >= {settings.champion_min_orders} AND {recency} <= {settings.champion_recency_days}
            THEN 'Champion'
        WHEN {tenure} <= {settings.new_customer_window_days} THEN 'New'
        WHEN {recency} > {settings.at_risk_recency_days} THEN '{AT_RISK}'
        WHEN {order_count} >= {settings.loyal_min_orders} THEN 'Loyal'
        ELSE 'Occasional' END"""


def assign_segments(
    customers: DataFrame, overall_totals: DataFrame, settings: SegmentSettings
) -> DataFrame:
    """Add recency, tenure and segment to per-customer totals, as of the last order in ``overall_totals``."""
    return with_segment(
        join_summary(
            customers, overall_totals.selectExpr("max(last_order) AS snapshot")
        ),
        settings,
    )


def with_segment(customers: DataFrame, settings: SegmentSettings) -> DataFrame:
    """Add recency, tenure and segment to per-customer totals, as of each row's ``snapshot`` date."""
    with_recency = with_columns(
        customers,
        recency_days="datediff(snapshot, last_order)",
        tenure_days="datediff(snapshot, first_order)",
    )
    return with_columns(
        with_recency,
        customer_segment=build_segment_expr(
            "orders", "recency_days", "tenure_days", settings
        ),
    )


def select_profile_columns(segmented: DataFrame) -> DataFrame:
    """Select the published customer profile columns from the output of ``assign_segments``."""
    return segmented.selectExpr(
        "customer_id",
        "first_order",
        "last_order",
        "orders AS n_orders",
        f"{to_dollars('net_cents')} AS monetary",
        "recency_days",
        "tenure_days",
        "customer_segment",
    )


def build_customer_profiles(
    orders: DataFrame, settings: SegmentSettings = SegmentSettings()
) -> DataFrame:
    """Compute recency, frequency, monetary value (RFM) and segment for each customer."""
    ledger = Ledger.of(orders)
    return select_profile_columns(
        assign_segments(ledger.totals("customer_id"), ledger.entries, settings)
    )


def aggregate_segmented_customers(
    ledger: Ledger, settings: SegmentSettings = SegmentSettings()
) -> DataFrame:
    """Aggregate totals per slice and customer, with each customer's segment over the full period.

    Segments already stored with the orders are reused.
    """
    if "customer_segment" in ledger.entries.columns:
        return ledger.totals("customer_id", "customer_segment")
    customers = ledger.totals("customer_id")
    if ledger.whole is None:
        return assign_segments(customers, ledger.having(), settings)
    segments = aggregate_segmented_customers(ledger.whole, settings).select(
        "customer_id", "customer_segment"
    )
    return customers.join(segments, "customer_id")


def compute_segment_mix(
    ledger: Ledger, settings: SegmentSettings = SegmentSettings()
) -> DataFrame:
    """Compute customers, orders, net revenue and shares per segment, sorted by descending net revenue."""

    def build_share_expr(measure: str) -> str:
        return percent(measure, f"sum({measure}) {ledger.across()}")

    segment_totals = roll_up(
        aggregate_segmented_customers(ledger, settings),
        *ledger.by,
        "customer_segment",
        customers="count(*)",
    )
    return segment_totals.selectExpr(
        *metric_select_exprs(
            *ledger.by, "customer_segment", "customers", "orders", "net_revenue"
        ),
        f"{build_share_expr('orders')} AS order_share_pct",
        f"{build_share_expr('net_cents')} AS net_revenue_share_pct",
    ).orderBy(*ledger.by, desc("net_revenue"), "customer_segment")
