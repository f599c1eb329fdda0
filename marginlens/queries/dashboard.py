"""Dashboard queries for KPI cards, chart tables, filter options and saved views."""

from pyspark.sql import DataFrame, SparkSession

from marginlens.operators import dashboard, metrics, views
from marginlens.operators.ledger import Ledger
from marginlens.operators.segments import compute_segment_mix
from marginlens.queries.inputs import (
    load_booked_ledger,
    booked_orders,
    resolve_output_folder,
)
from marginlens.sources.tables import read_table, store


def kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the eight KPI cards, each with its latest month-over-month change and display text."""
    return dashboard.cards(load_booked_ledger(spark, data_dir))


def kpis_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the memo's KPIs in long format, with labels and display text."""
    return dashboard.format_kpi_lines(metrics.kpis(load_booked_ledger(spark, data_dir)))


def product_scorecard_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each product's revenue, profit and margin as compact labels for reports and chart axes."""
    return dashboard.format_product_labels(load_booked_ledger(spark, data_dir))


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly net revenue and revenue lost to returns, flagging sharp declines."""
    return dashboard.revenue_by_month(load_booked_ledger(spark, data_dir)).drop(
        "mom_pct"
    )


def category_quadrant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign categories to quadrants by return rate and margin to identify underperformers."""
    return dashboard.margin_against_returns(load_booked_ledger(spark, data_dir)).drop(
        "orders"
    )


def regional_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regions by revenue share lost between the first and second half of the year."""
    return dashboard.share_shift(load_booked_ledger(spark, data_dir))


def dashboard_cube(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a cube of metrics by month, region and category so dashboard filters avoid scanning orders."""
    return store(
        dashboard.build_cube(booked_orders(spark, data_dir)),
        f"{resolve_output_folder(spark, out_dir)}/dashboard_cube",
    )


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the available filter values: date bounds, regions and categories."""
    return views.get_view_options(booked_orders(spark, data_dir))


def filtered_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders that match each saved view."""
    saved_views = views.normalise_views(read_table(spark, data_dir, "saved_filters"))
    orders = booked_orders(spark, data_dir)
    matched = views.ViewMatcher(saved_views, orders).match(orders)
    return matched.selectExpr(
        "filter_id", "order_id", "order_date", "customer_region", "category"
    )


def saved_filter_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KPIs for each saved view."""
    return views.compute_saved_view_kpis(
        booked_orders(spark, data_dir), read_table(spark, data_dir, "saved_filters")
    )


def saved_filter_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the segment mix for each saved view, using segments assigned over the full period."""
    return compute_segment_mix(_load_saved_view_ledger(spark, data_dir)).drop(
        "order_share_pct"
    )


def saved_filter_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the KPI cards for each saved view, with the change between that view's last two months."""
    return dashboard.cards(_load_saved_view_ledger(spark, data_dir))


def saved_filter_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly trend for each saved view."""
    return metrics.monthly_scorecard(_load_saved_view_ledger(spark, data_dir))


def saved_filter_watchlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product watchlist for each saved view from that view's volumes and return rates."""
    return metrics.watchlist(_load_saved_view_ledger(spark, data_dir))


def saved_filter_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the category scorecard for each saved view, with quadrants relative to that view's margin."""
    ledger = _load_saved_view_ledger(spark, data_dir).summarised(
        [("category", "return_reason")]
    )
    return dashboard.scorecard_with_quadrants(ledger).select(
        *(
            "filter_id",
            "category",
            "orders",
            "net_revenue",
            "net_revenue_share_pct",
            "margin_pct",
            "return_rate_pct",
        ),
        *(
            "returns_cost",
            "top_return_reason",
            "low_volume",
            "company_margin_pct",
            "over_threshold",
            "quadrant",
        ),
    )


def _load_saved_view_ledger(spark: SparkSession, data_dir: str) -> Ledger:
    return views.slice_by_saved_views(
        load_booked_ledger(spark, data_dir),
        read_table(spark, data_dir, "saved_filters"),
    )
